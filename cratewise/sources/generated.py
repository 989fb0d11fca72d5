"""DataFrames generated from parameters: literal records, row ranges and date spines."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, inline
from pyspark.sql.types import StructType

from cratewise.functions.columns import literal
from cratewise.functions.dates import Period

_GENERATED_ROWS_PER_TASK = 5_000_000


def local_table(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Build a small typed DataFrame from records inlined as a literal, avoiding Python workers."""
    records_array = literal(list(records), f"array<{schema.simpleString()}>")
    return _one_row(spark).select(inline(records_array))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return local_table(spark, [], schema).limit(0)


def array_table(spark: SparkSession, column_name: str, values: Column) -> DataFrame:
    """Explode a constant array into a single-column DataFrame."""
    return _one_row(spark).select(explode(values).alias(column_name))


def value_table(
    spark: SparkSession, column_name: str, values: Iterable[str]
) -> DataFrame:
    """Build a single-column DataFrame from string values."""
    return array_table(spark, column_name, literal(list(values), "array<string>"))


def date_spine(spark: SparkSession, period: Period, column_name: str) -> DataFrame:
    """Return one row per day in the period."""
    return _one_row(spark).select(period.each_day().alias(column_name))


def row_range(
    spark: SparkSession, num_rows: int, column_name: str = "row_id"
) -> DataFrame:
    """Return the integers from 1 to ``num_rows``, partitioned for parallel data generation."""
    return spark.range(
        1, num_rows + 1, 1, get_generator_task_count(spark, num_rows)
    ).toDF(column_name)


def get_generator_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks to use for generating ``num_rows`` rows.

    Spark sizes tasks by their input, which does not reflect a generator's output size.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, num_rows // 10_000)
    return max(1, parallelism, num_rows // _GENERATED_ROWS_PER_TASK)


def _one_row(spark: SparkSession) -> DataFrame:
    return spark.range(0, 1, 1, 1)
