"""Jobs that profile the raw tables and quantify the impact of data quality defects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    median,
    try_divide,
    when,
)

from cratewise.functions.dates import Period
from cratewise.functions.numbers import sum_money
from cratewise.operators.aggregates import count_per_group
from cratewise.operators.checks import reconcile
from cratewise.operators.profiling import profile_columns
from cratewise.operators.rows import stack_tables
from cratewise.operators.timeseries import find_calendar_gaps
from cratewise.plans import star
from cratewise.sources.dataset import Dataset
from cratewise.sources.generated import date_spine
from cratewise.sources.schemas import PURCHASES, SALES, SALES_PERIOD, business_columns


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing, most frequent and extreme values of every business column in both fact tables."""
    data = Dataset(spark, data_dir)
    return stack_tables(
        {
            table: profile_columns(data.table(table), business_columns(table))
            for table in (SALES, PURCHASES)
        }
    )


def dq_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges between each center's first and last sales report."""
    return find_calendar_gaps(Dataset(spark, data_dir).sales, ["dc_id"], "sale_date")


def daily_report_counts(
    spark: SparkSession, data_dir: str, *, period: Period = SALES_PERIOD
) -> DataFrame:
    """Count the sales reports for each day in the period, including days with no reports."""
    days = date_spine(spark, period, "sale_date")
    return count_per_group(Dataset(spark, data_dir).sales, days, "sale_date", "reports")


def dq_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out would inflate the totals for each duplicate center id in the dimension.

    The facts are pre-aggregated by id, so this job does not trigger the fan-out itself.
    """
    data = Dataset(spark, data_dir)
    dimension_counts = data.centers.groupBy("dc_id").agg(
        count("*").alias("dimension_rows"), count_distinct("region").alias("regions")
    )
    sales = data.sales.groupBy("dc_id").agg(
        count("*").alias("sales_rows"), sum_money("revenue_cop").alias("revenue")
    )
    purchases = data.purchases.groupBy("dc_id").agg(
        count("*").alias("purchase_rows"), sum_money("ticket_value_cop").alias("value")
    )
    surplus_rows = col("dimension_rows") - 1
    duplicate_ids = dimension_counts.filter(surplus_rows > 0)
    return (
        duplicate_ids.join(sales, "dc_id", "left")
        .join(purchases, "dc_id", "left")
        .fillna(0)
        .select(
            *dimension_counts.columns,
            "sales_rows",
            "purchase_rows",
            (col("revenue") * surplus_rows).alias("surplus_revenue_cop"),
            (col("value") * surplus_rows).alias("surplus_value_cop"),
        )
    )


def dq_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the true revenue of reports with zero, negative or null revenue, using each center's unit price.

    The unit price is the exact median over the center's valid reports, at most one per date.
    """
    reports = star.get_latest_reports(Dataset(spark, data_dir).sales).filter(
        col("units_sold") > 0
    )
    has_valid_revenue = coalesce(col("revenue_cop") > 0, lit(False))
    unit_price = try_divide("revenue_cop", "units_sold")
    impact = reports.groupBy("dc_id").agg(
        count_if(~has_valid_revenue).alias("bad_rows"),
        F.sum(when(~has_valid_revenue, col("units_sold"))).alias("bad_units"),
        median(when(has_valid_revenue, unit_price)).alias("median_unit_price"),
    )
    estimated_revenue = col("bad_units") * col("median_unit_price")
    return impact.filter(col("bad_rows") > 0).withColumn(
        "estimated_revenue_cop", estimated_revenue
    )


def reconcile_rollup(
    stored: DataFrame, sales: DataFrame, centers: DataFrame, regions: Sequence[str]
) -> DataFrame:
    """Reconcile the orders, units and revenue of a stored regional KPI table against the current sales data."""
    measures = {
        "total_orders": "orders",
        "total_units": "units",
        "total_revenue_cop": "revenue",
    }
    actual = star.aggregate_daily_totals(
        star.get_regional_sales(sales, centers, regions)
    )
    return reconcile(
        stored.withColumnsRenamed(measures),
        actual.withColumnsRenamed(measures),
        star.KPI_KEY,
        list(measures.values()),
    )
