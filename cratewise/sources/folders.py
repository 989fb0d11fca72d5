"""Helpers for managing paths and staging intermediate results on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cratewise.session import with_setting

# Concurrent writers let a task keep one file open per partition instead of sorting its output rows.
_OPEN_FILES_PER_TASK = ("spark.sql.maxConcurrentOutputFileWriters", "4")


class SharedPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, so that writers and the catalog resolve it identically."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def touch(self) -> None:
        """Create an empty file and its parent directories if the file does not exist."""
        self._files.createNewFile(self._path)

    def make_folder(self) -> str:
        """Create the directory if it does not exist and return its fully qualified path."""
        self._files.mkdirs(self._path)
        return self.absolute()

    def move_to(self, target: str) -> None:
        """Rename a fully written directory to ``target``, which must not already exist."""
        target_path = self._new_path(target)
        if self._files.exists(target_path) or not self._files.rename(
            self._path, target_path
        ):
            raise OSError(f"could not move {self.absolute()} to {target}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller wrote in this run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> str:
    """This package's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cratewise-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/cratewise"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared storage and read them back. The files are deleted on application exit.

    This truncates the lineage in a way that survives executor loss, gives downstream readers a
    stable snapshot, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = _new_scratch_path(spark)
    rows.write.parquet(path)
    SharedPath(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the staged files when the ``with`` block exits."""
    path = _new_scratch_path(spark)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        SharedPath(spark, path).remove()


@contextmanager
def safeguarded(
    spark: SparkSession, rows: DataFrame, split_by: str | None = None
) -> Iterator[DataFrame]:
    """Like ``staged``, but keep the files if the block fails, as it may have overwritten the source.

    If given, the boolean column ``split_by`` partitions the files so that filters on it prune them.
    """
    path = _new_scratch_path(spark)
    writer = (
        with_setting(rows, *_OPEN_FILES_PER_TASK).write.partitionBy(split_by)
        if split_by
        else rows.write
    )
    writer.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    except BaseException as error:
        error.add_note(f"The rows that were being stored are kept, complete, in {path}")
        raise
    SharedPath(spark, path).remove()


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/scratch/{uuid.uuid4().hex}"
