"""Incremental Parquet tables that apply sequentially numbered batches exactly once.

These are regular catalog tables that any reader can query by name. They assume a single writer
and, like Spark checkpoints, a file system with atomic directory renames.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc
from pyspark.sql.types import StructType

from cratewise.operators.timeseries import filter_to_matching_days
from cratewise.sources.folders import SharedPath
from cratewise.sources.schemas import DATE, struct_of
from cratewise.sources.warehouse import Warehouse, sql_string_literal

_PARTITION_COLUMN = "year_start"


class AppendTable:
    """An append-only table under ``parent_dir``, with one subdirectory per batch."""

    def __init__(
        self, warehouse: Warehouse, name: str, parent_dir: str, schema: StructType
    ) -> None:
        self._spark = warehouse.spark
        self._schema = schema
        self._folder = SharedPath(self._spark, f"{parent_dir}/{name}").make_folder()
        self.name = warehouse.qualified(name)
        storage_clause = f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {sql_string_literal(self._folder)}"
        warehouse.expose(name, f"({schema.toDDL()}) {storage_clause}")

    @property
    def is_new(self) -> bool:
        """Whether no batch has been committed yet. Incomplete writes are ignored."""
        return all(
            name.startswith("_")
            for name in SharedPath(self._spark, self._folder).children()
        )

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._spark.table(self.name)

    def append(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Append ``df`` atomically unless the batch is already committed. Return whether it was written."""
        attempt_id = uuid.uuid4().hex
        batch_dir = (
            f"{self._folder}/batch-{attempt_id if batch_id is None else batch_id}"
        )
        if SharedPath(self._spark, batch_dir).exists():
            return False
        # Stage in a directory with a leading underscore, which readers ignore.
        df.select(*self._schema.names).write.parquet(f"{self._folder}/_{attempt_id}")
        SharedPath(self._spark, f"{self._folder}/_{attempt_id}").move_to(batch_dir)
        self._spark.catalog.refreshTable(self.name)
        return True


class MergeTable:
    """An updatable table of daily totals under ``parent_dir``, partitioned by the year of ``day``.

    A merge overwrites only the affected partitions. Their new rows are staged first, so an
    interrupted overwrite is completed from the staged data the next time the table is opened.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        parent_dir: str,
        schema: StructType,
        day: str,
    ) -> None:
        self._spark = warehouse.spark
        self._table = warehouse.qualified(name)
        self._columns = schema.names
        self._year = trunc(day, "year")
        self._stored = StructType([*schema, *struct_of(**{_PARTITION_COLUMN: DATE})])
        table_dir = SharedPath(self._spark, f"{parent_dir}/{name}").make_folder()
        warehouse.expose(
            name,
            f"({self._stored.toDDL()}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic')"
            f" PARTITIONED BY ({_PARTITION_COLUMN}) LOCATION {sql_string_literal(table_dir)}",
        )
        self._changes = f"{table_dir}/_changes"
        self._last = max(
            map(
                int,
                filter(str.isdigit, SharedPath(self._spark, self._changes).children()),
            ),
            default=-1,
        )
        self._own_change: SharedPath | None = None
        if not self.is_new:
            self._spark.catalog.recoverPartitions(self._table)
            self._finish_last_change()

    @property
    def is_new(self) -> bool:
        """Whether no batch has been committed yet."""
        return self._last < 0

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._spark.table(self._table).select(*self._columns)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``combine(existing_df, changes_df)``.

        Does nothing if ``batch_id`` is at or below the last committed ID. ``changes_df`` is read
        more than once, so it should be cheap to compute or already staged.
        """
        batch_id = self._last + 1 if batch_id is None else batch_id
        if batch_id <= self._last:
            return
        staging_dir = f"{self._changes}/attempt-{uuid.uuid4().hex}"
        merged_df = combine(self._read_touched(changes_df), changes_df)
        merged_df.withColumn(_PARTITION_COLUMN, self._year).to(
            self._stored
        ).write.parquet(f"{staging_dir}/rows")
        SharedPath(self._spark, staging_dir).move_to(f"{self._changes}/{batch_id}")
        self._last = batch_id
        self._finish_last_change()
        # Delete the staged rows but keep the batch directory, which records the last batch ID.
        SharedPath(self._spark, f"{self._changes}/{batch_id}/rows").remove()
        if self._own_change:
            self._own_change.remove()
        self._own_change = SharedPath(self._spark, f"{self._changes}/{batch_id}")

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Insert ``changes_df``, replacing all existing rows with matching keys."""

        def replace_matching_rows(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            return existing_df.join(incoming_df, list(keys), "left_anti").unionByName(
                incoming_df
            )

        self.merge(changes_df, replace_matching_rows, batch_id)

    def accumulate(
        self, deltas_df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> None:
        """Add ``deltas_df`` to the existing totals by key, summing every non-key column."""
        totals = [F.sum(name).alias(name) for name in self._columns if name not in keys]

        def sum_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return existing_df.unionByName(incoming_df).groupBy(*keys).agg(*totals)

        self.merge(deltas_df, sum_by_key, batch_id)

    def _read_touched(self, changes_df: DataFrame) -> DataFrame:
        if self.is_new:
            return self.read().limit(0)
        with_year_df = changes_df.withColumn(_PARTITION_COLUMN, self._year)
        return filter_to_matching_days(
            self._spark.table(self._table), with_year_df, _PARTITION_COLUMN
        ).select(*self._columns)

    def _finish_last_change(self) -> None:
        applied_marker = SharedPath(
            self._spark, f"{self._changes}/{self._last}/applied"
        )
        if not applied_marker.exists():
            staged_df = self._spark.read.schema(self._stored).parquet(
                f"{self._changes}/{self._last}/rows"
            )
            staged_df.hint("rebalance", _PARTITION_COLUMN).write.insertInto(
                self._table, overwrite=True
            )
            applied_marker.touch()
