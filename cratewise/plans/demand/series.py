"""Gap filling and calendar aggregates for the centers' daily time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, month, weekday, year

from cratewise.functions.dates import Period
from cratewise.functions.numbers import sum_money, sum_or_zero
from cratewise.operators.timeseries import fill_missing_days
from cratewise.plans import star
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import SALES_PERIOD


def join_fill_gaps(
    spark: SparkSession, data_dir: str, *, period: Period = SALES_PERIOD
) -> DataFrame:
    """Fill gaps in each center's series over the period, imputing missing days with its daily mean."""
    sales = Dataset(spark, data_dir).sales.filter(period.contains("sale_date"))
    daily_df = sales.groupBy(*star.REPORT_KEY).agg(
        sum_or_zero("orders_delivered").cast("double").alias("orders"),
        sum_money("revenue_cop").alias("revenue_cop"),
    )
    means = {"orders": avg("orders"), "revenue_cop": avg("revenue_cop")}
    return fill_missing_days(daily_df, ["dc_id"], "sale_date", period, means)


def orders_by_calendar_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the centers' daily orders by year, month and weekday (Monday = 0)."""
    orders = star.get_daily_orders(Dataset(spark, data_dir).sales)
    date_parts = {"year": year, "month": month, "weekday": weekday}
    calendar_cols = (
        extract("sale_date").cast("long").alias(f"sale_{name}")
        for name, extract in date_parts.items()
    )
    return orders.groupBy(*calendar_cols).agg(
        count("*").alias("center_days"), avg("orders_delivered").alias("mean_orders")
    )
