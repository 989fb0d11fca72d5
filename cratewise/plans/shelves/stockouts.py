"""Estimate stockout losses from manually labelled photos and find each missing brand's last supplier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    coalesce,
    col,
    explode,
    forall,
    lit,
    max_by,
    size,
    struct,
    to_date,
    unix_date,
    when,
)

from cratewise.functions.numbers import sum_money
from cratewise.operators.joins import lookup_join
from cratewise.plans import star
from cratewise.plans.shelves.recognition import slot_labels
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import materialize
from cratewise.sources.schemas import EMPTY, OTHER

_LOOKBACK_DAYS = 28
_OUTLET_BRAND_KEY = ["pos_id", "brand"]


def shelf_stockout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily loss and last purchase of each listed brand missing from a fully labelled photo.

    The daily loss is the outlet's average daily spend on the brand in the four weeks before the
    photo. The fill rate is the supplying center's rate on the date of the last purchase.
    """
    dataset = Dataset(spark, data_dir)
    brands = dataset.config.brand_names
    labels = col("marks.label")
    is_fully_labelled = (
        size(labels) == col("shelves") * col("slots_per_shelf")
    ) & forall(labels, lambda label: label.isin(*brands, OTHER, EMPTY))
    labelled_photos = slot_labels(
        dataset.photos.filter(col("taken_at").isNotNull()), dataset.slot_labels
    ).filter(is_fully_labelled)
    missing_brands = array_except(
        array_intersect("listed_brands", lit(list(brands))), labels
    )
    stockouts = materialize(
        labelled_photos.select(
            "photo_id",
            "pos_id",
            to_date("taken_at").alias("day"),
            explode(missing_brands).alias("brand"),
        )
    )

    history = _summarize_prior_purchases(
        stockouts.drop("photo_id").distinct(), dataset.purchases
    )
    fill_rates = star.get_latest_reports(dataset.sales).select(
        "dc_id",
        col("sale_date").alias("last_purchase_date"),
        when(col("fill_rate_pct").between(0, 1), col("fill_rate_pct")).alias(
            "fill_rate_pct"
        ),
    )
    history_with_rates = history.join(
        fill_rates, ["dc_id", "last_purchase_date"], "left"
    )
    losses = lookup_join(
        stockouts,
        history_with_rates,
        [*_OUTLET_BRAND_KEY, "day"],
        spread_by=["photo_id"],
    )
    return losses.select(
        "photo_id",
        "brand",
        "daily_loss_cop",
        "last_purchase_date",
        "dc_id",
        "fill_rate_pct",
    )


def _summarize_prior_purchases(
    stockout_days: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return the trailing average daily spend and last prior purchase per outlet, brand and ``day``.

    Windows over a union of daily purchase totals and stockout days avoid a many-to-many join
    between a high-volume outlet's photos and purchases.
    """
    daily_purchases = (
        purchases.filter(
            (col("units_purchased") > 0) & col("activity_date").isNotNull()
        )
        .groupBy(*_OUTLET_BRAND_KEY, col("activity_date").alias("day"))
        .agg(
            sum_money("ticket_value_cop").alias("spend"),
            max_by("dc_id", "row_id").alias("dc_id"),
        )
        .join(stockout_days, _OUTLET_BRAND_KEY, "left_semi")
        .withColumn("last", struct(col("day").alias("last_purchase_date"), "dc_id"))
    )
    window = Window.partitionBy(_OUTLET_BRAND_KEY).orderBy(unix_date("day"))
    timeline = daily_purchases.unionByName(
        stockout_days, allowMissingColumns=True
    ).select(
        *_OUTLET_BRAND_KEY,
        "day",
        col("spend").isNull().alias("is_occasion"),
        F.sum("spend").over(window.rangeBetween(-_LOOKBACK_DAYS, -1)).alias("recent"),
        F.max("last")
        .over(window.rangeBetween(Window.unboundedPreceding, -1))
        .alias("last"),
    )
    daily_loss = (coalesce("recent", lit(0.0)) / _LOOKBACK_DAYS).alias("daily_loss_cop")
    return timeline.filter("is_occasion").select(
        *_OUTLET_BRAND_KEY, "day", daily_loss, "last.*"
    )
