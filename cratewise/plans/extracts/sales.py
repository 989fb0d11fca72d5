"""Row-level extracts of the daily sales reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_date, month, try_divide, when, year

from cratewise.functions.dates import days_between
from cratewise.functions.numbers import clamp, nan_to_null, round_half_even, truncate
from cratewise.operators.rows import drop_missing, update_where
from cratewise.plans import star
from cratewise.plans.quality import rules
from cratewise.sources.dataset import Dataset

_ID_COLUMNS = ("row_id", *star.REPORT_KEY)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports with a missing date, revenue or fill rate, treating NaN as missing."""
    sales = Dataset(spark, data_dir).sales
    complete_df = drop_missing(sales, ["sale_date", "revenue_cop", "fill_rate_pct"])
    return complete_df.select(
        *_ID_COLUMNS, "units_sold", "revenue_cop", "fill_rate_pct"
    )


def report_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report's fill rate as ``good``, ``fair`` or ``low``; null if missing or invalid."""
    rate = when(~rules.is_implausible("fill_rate_pct"), nan_to_null("fill_rate_pct"))
    level = when(rate >= 0.95, "good").when(rate >= 0.9, "fair").when(rate < 0.9, "low")
    return Dataset(spark, data_dir).sales.select(
        *_ID_COLUMNS, level.alias("service_level")
    )


def blank_unusable_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set revenue, discount and cost to null where the revenue is negative or an invalid zero."""
    money_cols = ("revenue_cop", "discount_cop", "cogs_cop")
    is_invalid = rules.is_implausible("revenue_cop") | rules.has_zero_revenue()
    cleaned_df = update_where(
        Dataset(spark, data_dir).sales, is_invalid, dict.fromkeys(money_cols)
    )
    return cleaned_df.select(*_ID_COLUMNS, "units_sold", *money_cols)


def bound_report_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each report's fill rate and revenue to their valid ranges; missing values become null."""
    clamped_cols = (
        clamp(nan_to_null(name), *rules.LIMITS[name]).alias(name)
        for name in ("fill_rate_pct", "revenue_cop")
    )
    return Dataset(spark, data_dir).sales.select(*_ID_COLUMNS, *clamped_cols)


def report_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's revenue per unit in whole pesos and its discount rate to three decimals."""
    return Dataset(spark, data_dir).sales.select(
        *_ID_COLUMNS,
        round_half_even(try_divide("revenue_cop", "units_sold")).alias(
            "unit_price_cop"
        ),
        round_half_even(try_divide("discount_cop", "revenue_cop"), 3).alias(
            "discount_pct"
        ),
    )


def report_order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's units per delivered order, truncated to a whole number."""
    order_size = truncate(try_divide("units_sold", "orders_delivered"))
    return Dataset(spark, data_dir).sales.select(
        *_ID_COLUMNS, order_size.alias("units_per_order")
    )


def report_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's load date, the accounting month of that date, and the delay in days."""
    load_date = col("loaded_at").cast("date")
    return Dataset(spark, data_dir).sales.select(
        *_ID_COLUMNS,
        load_date.alias("loaded_date"),
        make_date(year(load_date), month(load_date), lit(1)).alias("booked_month"),
        days_between("sale_date", load_date).alias("delay_days"),
    )
