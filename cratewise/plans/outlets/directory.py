"""Outlet dimensions derived from purchases. IDs match exactly, so a malformed ID is a separate outlet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cratewise.operators.dedup import get_first_occurrences, keep_last
from cratewise.operators.ordering import number_rows
from cratewise.operators.timeseries import build_validity_periods
from cratewise.sources.dataset import Dataset


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an outlet directory from each outlet's last purchase row, preserving its null values."""
    columns = ("pos_id", "row_id", "activity_date", "dc_id", "region", "channel")
    return keep_last(Dataset(spark, data_dir).purchases.select(*columns), ["pos_id"])


def distinct_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the outlets by first occurrence; numbers remain stable when purchases are appended."""
    outlets = get_first_occurrences(
        Dataset(spark, data_dir).purchases, ["pos_id"], "row_id", "first_row_id"
    )
    return number_rows(outlets, ["first_row_id"], "outlet_no")


def outlet_center_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each outlet's supplying center from its last purchase of each day."""
    purchases = Dataset(spark, data_dir).purchases.filter(
        col("activity_date").isNotNull() & col("dc_id").isNotNull()
    )
    visit_keys = ["pos_id", "activity_date"]
    daily_df = keep_last(purchases.select("row_id", *visit_keys, "dc_id"), visit_keys)
    periods = build_validity_periods(daily_df, ["pos_id"], "activity_date", "dc_id")
    return periods.withColumnRenamed("days_seen", "purchase_days")
