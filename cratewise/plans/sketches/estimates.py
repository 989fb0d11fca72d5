"""Approximate aggregation jobs with small, documented errors, a single scan and minimal shuffle."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    xxhash64,
)

from cratewise.functions.dates import format_year_month
from cratewise.plans import star
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import ALL
from cratewise.sources.warehouse import DEFAULT_NAMESPACE, Warehouse

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8_192
# Each key's per-task sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 64


def build_outlet_sketches(visits: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of outlet ids per region and day."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("pos_id"), _HLL_PRECISION)
    return visits.groupBy(*star.KPI_KEY).agg(sketch.alias("sketch"))


def estimated_outlets() -> Column:
    """Return an aggregate expression estimating distinct outlets from ``build_outlet_sketches`` rows."""
    return hll_sketch_estimate(hll_union_agg("sketch"))


def approx_active_outlets(
    spark: SparkSession, data_dir: str, *, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Write daily outlet sketches, then merge them to estimate distinct outlets by region and month."""
    dataset = Dataset(spark, data_dir)
    sketches = build_outlet_sketches(
        star.get_regional_visits(dataset.purchases, dataset.config.region_names)
    )
    stored_sketches = Warehouse(spark, namespace).replace(
        "daily_outlet_sketches", sketches
    )
    sketches_with_month = stored_sketches.withColumn(
        "activity_month", format_year_month("kpi_date")
    )
    estimates = sketches_with_month.cube("region", "activity_month").agg(
        estimated_outlets().alias("active_pos")
    )
    return estimates.fillna(ALL)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile ticket value per configured channel and brand."""
    dataset = Dataset(spark, data_dir)
    valid_purchases = dataset.purchases.filter(
        col("channel").isin(dataset.config.labels("channel"))
        & col("brand").isin(dataset.config.brand_names)
        & col("ticket_value_cop").isNotNull()
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    partial_sketches = valid_purchases.groupBy(
        "channel", "brand", spark_partition_id() % _MERGE_GROUPS
    ).agg(
        count("*").alias("purchases"),
        kll_sketch_agg_double("ticket_value_cop", _QUANTILE_SKETCH_SIZE).alias(
            "sketch"
        ),
    )
    merged_sketch = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    return partial_sketches.groupBy("channel", "brand").agg(
        F.sum("purchases").alias("purchases"),
        *(
            kll_sketch_get_quantile_double(merged_sketch, lit(rank)).alias(name)
            for name, rank in quantiles.items()
        ),
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: center and outlet ids that appear in at least ``share`` of the purchases.

    Counts come from a frequent-items sketch, with an error below a quarter of that threshold. All
    ids at or above the threshold are reported, and none below half of it.
    """
    key_columns = ("dc_id", "pos_id")
    max_items_tracked = math.ceil(16 / share)
    k = math.ceil(2 / share)
    purchases = Dataset(spark, data_dir).purchases
    partial_sketches = purchases.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("rows"),
        *(
            expr(f"approx_top_k_accumulate({name}, {max_items_tracked}) AS {name}")
            for name in key_columns
        ),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    counts = (
        partial_sketches.unpivot("rows", list(key_columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), top_k.alias("top"))
        .select("column_name", "rows", inline("top"))
    )
    is_heavy_hitter = col("item").isNotNull() & (
        col("count") >= col("rows") * (0.75 * share)
    )
    return counts.filter(is_heavy_hitter).select(
        "column_name",
        col("item").alias("key_value"),
        col("count").alias("estimated_rows"),
    )
