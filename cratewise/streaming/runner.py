"""Shared streaming infrastructure: file source, state directory and micro-batch execution."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratewise.session import get_shuffle_partitions
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import SharedPath
from cratewise.sources.incremental import AppendTable, MergeTable
from cratewise.sources.schemas import SCHEMAS
from cratewise.sources.warehouse import DEFAULT_NAMESPACE, Warehouse

# State without a watermark grows with the data, so store it on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Source, state and trigger options for a streaming job.

    ``state_dir`` holds the checkpoint and the table files. Rerunning with the same directory resumes
    from the checkpoint; without one, the job starts from scratch. ``inbox`` is the input directory
    for Parquet files and defaults to the table's path in the data directory. Each micro-batch reads
    up to ``batch_bytes``, but always at least one file. The job returns after processing all available
    data unless ``every`` sets a trigger interval, such as ``"30 seconds"``, in which case it runs until
    stopped. ``state_partitions`` defaults to the session's shuffle partition count and cannot change
    after the first run, so size it for future data volumes.
    """

    state_dir: str | None = None
    inbox: str | None = None
    batch_bytes: int = 8 * 1024**3
    state_partitions: int | None = None
    every: str | None = None
    namespace: str = DEFAULT_NAMESPACE


class StreamJob:
    """A single run of a named streaming job over one input table."""

    def __init__(
        self, dataset: Dataset, table: str, name: str, options: StreamOptions
    ) -> None:
        self.data = dataset
        self._spark = dataset.spark
        self._table = table
        self._options = options
        self.warehouse = Warehouse(dataset.spark, options.namespace)
        self._state_dir = (
            options.state_dir
            or f"{self.warehouse.location}/{name}_state/{uuid.uuid4().hex}"
        )

    def source(self, *columns: str) -> DataFrame:
        """Read the input as a file stream, selecting ``columns`` or, by default, all declared columns."""
        input_dir = self._options.inbox
        schema = (
            SCHEMAS[self._table] if input_dir else self.data.table(self._table).schema
        )
        # By default Spark would skip a file that is a week older than the newest one.
        reader = self._spark.readStream.options(
            maxFileAge="36500d", maxBytesPerTrigger=self._options.batch_bytes
        )
        input_glob = _path_to_glob(input_dir or self.data.path(self._table))
        return (
            reader.schema(schema).parquet(input_glob).select(*columns or schema.names)
        )

    def append_table(self, name: str, schema: StructType) -> AppendTable:
        """Return an append-only output table for this job."""
        return AppendTable(self.warehouse, name, self._state_dir, schema)

    def merge_table(
        self, name: str, schema: StructType, date_column: str
    ) -> MergeTable:
        """Return an output table for this job that supports upserts."""
        return MergeTable(self.warehouse, name, self._state_dir, schema, date_column)

    def run(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch's updated rows and ID until the query terminates.

        On restart Spark replays the unfinished batch with the same rows and ID, so a handler that
        keys each table write by batch ID has exactly-once semantics. The handler must evaluate even
        a batch it has already written, because evaluation is what commits the state.
        """
        trigger_interval = self._options.every
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self._state_dir}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with _temporary_stream_settings(self._spark, self._options.state_partitions):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self._options.state_dir:
            # An auto-generated state directory is never resumed, so keep only its tables.
            SharedPath(self._spark, f"{self._state_dir}/checkpoint").remove_at_exit()

    def run_into(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        sink: AppendTable,
    ) -> None:
        """Run the stream, appending each transformed micro-batch to ``sink`` exactly once."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not sink.append(transform(batch), batch_id):
                batch.write.format("noop").mode("append").save()

        self.run(stream, process_batch)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context so that multiple writes evaluate it only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _path_to_glob(path: str) -> str:
    """Return a glob matching only this path. Without a glob, Spark can stream a directory but not a single file."""
    parent, separator, name = re.sub(
        r"[][{}*?,\\]", r"\\\g<0>", path.rstrip("/")
    ).rpartition("/")
    return f"{parent}{separator}{{{name}}}"


@contextmanager
def _temporary_stream_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily apply streaming settings to the session, which a query clones when it starts.

    State store settings already configured on the session are not overridden.
    """
    session_partitions = get_shuffle_partitions(spark)
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    spark.conf.set("spark.sql.shuffle.partitions", partitions or session_partitions)
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", session_partitions)
        for key in unset_keys:
            spark.conf.unset(key)
