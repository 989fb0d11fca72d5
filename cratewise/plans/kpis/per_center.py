"""KPIs per distribution center."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cratewise.functions.dates import month_start
from cratewise.functions.numbers import (
    growth,
    safe_ratio,
    nan_to_null,
    sum_money,
    sum_or_zero,
    weighted_mean,
)
from cratewise.operators.dedup import get_first_occurrences
from cratewise.operators.timeseries import with_prior_year
from cratewise.plans import star
from cratewise.sources.dataset import Dataset


def kpi_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each center's monthly fill rate, weighted by delivered orders.

    All dated rows are used, without deduplication. Rows that lack a rate or a positive order count
    get no weight.
    """
    has_weight = (col("orders_delivered") > 0) & nan_to_null(
        "fill_rate_pct"
    ).isNotNull()
    weight = when(has_weight, col("orders_delivered"))
    sales = star.filter_dated_sales(Dataset(spark, data_dir).sales)
    return sales.groupBy("dc_id", month_start("sale_date").alias("month_start")).agg(
        sum_or_zero(weight).alias("weighted_orders"),
        weighted_mean("fill_rate_pct", weight).alias("fill_rate_pct"),
    )


def kpi_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in each center's daily revenue, including duplicate reports."""
    sales = star.filter_dated_sales(Dataset(spark, data_dir).sales)
    daily_df = sales.groupBy(*star.REPORT_KEY).agg(
        sum_money("revenue_cop").alias("revenue_cop")
    )
    yoy_df = with_prior_year(
        daily_df, ["dc_id"], "sale_date", "revenue_cop", "prior_revenue_cop"
    )
    return yoy_df.withColumn(
        "yoy_revenue_growth", growth("revenue_cop", "prior_revenue_cop")
    )


def kpi_new_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each center's newly supplied outlets per day, with a running total."""
    purchases = Dataset(spark, data_dir).purchases.filter(
        col("activity_date").isNotNull() & col("dc_id").isNotNull()
    )
    first_purchases = get_first_occurrences(
        purchases, ["dc_id", "pos_id"], "activity_date", "kpi_date"
    )
    daily_df = first_purchases.groupBy("dc_id", "kpi_date").agg(
        count("*").alias("new_pos")
    )
    cumulative_window = Window.partitionBy("dc_id").orderBy("kpi_date")
    return daily_df.withColumn("total_pos", F.sum("new_pos").over(cumulative_window))


def center_average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each center's revenue per order in whole pesos, with a minimum denominator of 1."""
    totals = (
        Dataset(spark, data_dir)
        .sales.groupBy("dc_id")
        .agg(
            sum_or_zero("orders_delivered").alias("total_orders"),
            sum_money("revenue_cop").alias("total_revenue_cop"),
        )
    )
    return totals.withColumn(
        "avg_ticket_cop", safe_ratio("total_revenue_cop", "total_orders")
    )
