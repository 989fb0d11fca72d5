"""Temporary storage for the intermediate tables of multi-step operators."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from cratewise.sources.folders import staged

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that stages a DataFrame in the shared directory until the context exits.

    Staged data survives executor loss, so its shuffle files are no longer needed. Shuffle cleanup
    is enabled to delete them as each step ends, keeping only one step's shuffle files on disk at a time.
    """
    with ExitStack() as stack:
        stack.callback(
            spark.conf.set, _SHUFFLE_CLEANUP_CONF, spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        yield lambda df: stack.enter_context(staged(spark, df))
