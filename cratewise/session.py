"""Spark session creation and concurrency helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Batches and iterations reuse more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs do not require these settings."""
    builder = SparkSession.builder.appName("cratewise").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which jobs use as their target parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_setting(df: DataFrame, key: str, value: str) -> DataFrame:
    """Bind ``df`` to a cloned session with a config override that does not affect other threads."""
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(key, value)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(cloned_session, df._jdf.logicalPlan()), spark)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that small stages do not leave the cluster idle.

    Waits for all steps to finish, then returns their results or raises the first error in step order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
