"""Center revenue rankings and capacity utilization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from cratewise.functions.dates import month_start
from cratewise.functions.numbers import sum_money, sum_or_zero
from cratewise.operators.joins import lookup_join
from cratewise.plans import star
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import materialize

_RANK_PARTITION_KEYS = ["region", "month_start"]


def center_revenue_ranking(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """List each region's top centers by monthly revenue, with revenue share and previous rank.

    To avoid sorting a whole region in one task, each task emits only its local ``top`` rows, and
    the previous rank is computed by counting the centers that ranked higher that month.
    """
    dataset = Dataset(spark, data_dir)
    reports_df = star.get_latest_reports(dataset.sales)
    revenue_df = reports_df.groupBy(
        "dc_id", month_start("sale_date").alias("month_start")
    ).agg(sum_money("revenue_cop").alias("revenue_cop"))
    month_window = Window.partitionBy("dc_id").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    previous_revenue = when(is_consecutive_month, lag("revenue_cop").over(month_window))
    centers_df = star.get_latest_centers(dataset.centers, "region")
    valid_centers_df = centers_df.filter(
        col("region").isin(dataset.config.region_names)
    )
    monthly_df = materialize(
        revenue_df.withColumn("previous_revenue", previous_revenue).join(
            valid_centers_df, "dc_id"
        )
    )

    rank_window = Window.partitionBy(*_RANK_PARTITION_KEYS).orderBy(
        desc("revenue_cop"), "dc_id"
    )
    ranked_df = monthly_df.withColumn("revenue_rank", row_number().over(rank_window))
    top_centers_df = ranked_df.filter(col("revenue_rank") <= top)
    totals_df = monthly_df.groupBy(*_RANK_PARTITION_KEYS).agg(
        sum_money("revenue_cop").alias("league_revenue")
    )
    return (
        top_centers_df.join(totals_df, _RANK_PARTITION_KEYS)
        .join(
            _previous_ranks(monthly_df, top_centers_df),
            [*_RANK_PARTITION_KEYS, "dc_id"],
            "left",
        )
        .select(
            *_RANK_PARTITION_KEYS,
            col("revenue_rank").cast("long"),
            "dc_id",
            "revenue_cop",
            try_divide("revenue_cop", "league_revenue").alias("revenue_share"),
            "previous_rank",
        )
    )


def center_capacity_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each center's monthly capacity utilization and peak rolling 7-day units sold."""
    dataset = Dataset(spark, data_dir)
    rolling_7d_window = (
        Window.partitionBy("dc_id").orderBy(unix_date("sale_date")).rangeBetween(-6, 0)
    )
    daily_df = star.get_latest_reports(dataset.sales).select(
        *star.REPORT_KEY,
        "units_sold",
        F.sum("units_sold").over(rolling_7d_window).alias("week_units"),
    )
    monthly_df = daily_df.groupBy(
        "dc_id", month_start("sale_date").alias("month_start")
    ).agg(
        sum_or_zero("units_sold").alias("units_sold"),
        F.max(coalesce("week_units", lit(0))).alias("peak_7d_units"),
    )
    capacities_df = star.get_latest_centers(dataset.centers, "monthly_capacity_units")
    capacity = col("monthly_capacity_units")
    return monthly_df.join(capacities_df, "dc_id", "left").select(
        "dc_id",
        "month_start",
        "units_sold",
        capacity.alias("capacity_units"),
        when(capacity > 0, col("units_sold") / capacity).alias("utilization"),
        "peak_7d_units",
    )


def _previous_ranks(monthly_df: DataFrame, top_centers_df: DataFrame) -> DataFrame:
    """Return the previous month's rank for each top center that had sales in that month."""
    previous_month_df = top_centers_df.filter(
        col("previous_revenue").isNotNull()
    ).select(
        "region",
        add_months("month_start", -1).alias("month_start"),
        struct("dc_id", "month_start", "previous_revenue").alias("leader"),
    )
    peers_df = lookup_join(
        monthly_df, previous_month_df, _RANK_PARTITION_KEYS, spread_by=["dc_id"]
    )
    revenue_diff = col("revenue_cop") - col("leader.previous_revenue")
    ranks_higher = (revenue_diff > 0) | (
        (revenue_diff == 0) & (col("dc_id") < col("leader.dc_id"))
    )
    compared_df = peers_df.select(
        "region", "leader.month_start", "leader.dc_id", ranks_higher.alias("ahead")
    )
    return compared_df.groupBy(*_RANK_PARTITION_KEYS, "dc_id").agg(
        (count_if("ahead") + 1).alias("previous_rank")
    )
