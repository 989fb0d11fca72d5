"""Jobs that copy or aggregate the raw files into warehouse tables for downstream queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from cratewise.functions.columns import quote_identifier
from cratewise.functions.dates import month_start
from cratewise.functions.numbers import sum_money, sum_or_zero
from cratewise.operators.aggregates import count_tables
from cratewise.operators.dedup import keep_last
from cratewise.operators.rows import stack_tables, replace_nan_with_null
from cratewise.plans import star
from cratewise.session import run_concurrently
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import PURCHASES, RAW_STAR_TABLES
from cratewise.sources.warehouse import DEFAULT_NAMESPACE, RowCountMismatch, Warehouse

RAW_NAMESPACE = "cratewise_raw"
DIRECTORY_NAMESPACE = "cratewise_directory"


def publish_star_tables(
    spark: SparkSession, data_dir: str, *, namespace: str = RAW_NAMESPACE
) -> DataFrame:
    """Load the four raw tables into a namespace, replacing NaN with null, and verify the row counts.

    All schemas are validated before anything is written.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, namespace)
    source_tables = {name: data.verified_table(name) for name in RAW_STAR_TABLES}
    writes = [
        partial(warehouse.replace, name, replace_nan_with_null(df))
        for name, df in source_tables.items()
    ]
    run_concurrently(spark, *writes)

    target_tables = {name: warehouse.read(name) for name in RAW_STAR_TABLES}
    expected, actual = (
        dict(count_tables(tables).collect())
        for tables in (source_tables, target_tables)
    )
    if actual != expected:
        raise RowCountMismatch(f"stored {actual}, but received {expected}")
    return stack_tables(
        {name: _profile_table(df) for name, df in target_tables.items()}
    )


def publish_center_directory(
    spark: SparkSession, data_dir: str, *, namespace: str = DIRECTORY_NAMESPACE
) -> DataFrame:
    """Write each center's latest dimension row to a dedicated namespace, with a unique join key."""
    directory = keep_last(Dataset(spark, data_dir).centers, ["dc_id"])
    return Warehouse(spark, namespace).replace("centers", directory)


def publish_monthly_sales(
    spark: SparkSession, data_dir: str, *, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Overwrite ``monthly_sales`` with each center's monthly totals from its latest reports."""
    reports = star.get_latest_reports(Dataset(spark, data_dir).sales)
    monthly_df = reports.groupBy(
        "dc_id", month_start("sale_date").alias("month_start")
    ).agg(
        count("*").alias("reported_days"),
        sum_or_zero("units_sold").alias("units_sold"),
        sum_money("revenue_cop").alias("revenue_cop"),
    )
    return Warehouse(spark, namespace).replace("monthly_sales", monthly_df)


def publish_purchases(
    spark: SparkSession, data_dir: str, *, namespace: str = RAW_NAMESPACE
) -> DataFrame:
    """Load only the purchases table into a namespace and read it back by its qualified name."""
    warehouse = Warehouse(spark, namespace)
    warehouse.replace(
        PURCHASES,
        replace_nan_with_null(Dataset(spark, data_dir).verified_table(PURCHASES)),
    )
    return warehouse.read(PURCHASES)


def _profile_table(df: DataFrame) -> DataFrame:
    null_count_sql = " + ".join(
        f"count_if({quote_identifier(name)} IS NULL)" for name in df.columns
    )
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).cast("long").alias("column_count"),
        expr(null_count_sql).alias("null_cells"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
