"""Share of shelf, out-of-stocks and on-shelf availability, computed from recognised slots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    explode,
    expr,
    inline,
    lit,
    sha2,
    try_divide,
    when,
)

from cratewise.plans.shelves.recognition import (
    prepare_training_photos,
    train_slot_classifier,
)
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import EMPTY, UNKNOWN

_HOLDOUT_MODULUS = 5


def compute_shelf_availability(
    predictions: DataFrame, brands: Sequence[str]
) -> DataFrame:
    """Compute facings, share of shelf and on-shelf availability per ``region`` and ``brand``.

    Each readable photo counts as one check for each of its ``listed_brands``; a check with no
    facings is an out-of-stock. Share of shelf is relative to all filled slots, including competitors'.
    ``photos`` and ``unreadable_photos`` are region-level counts, repeated on every row for the region.
    """
    predicted_labels = col("seen")
    brand = col("brand")
    is_check = predicted_labels.isNotNull() & array_contains("listed_brands", brand)
    totals = (
        predictions.withColumn("brand", explode(lit(list(brands))))
        .groupBy("region", "brand")
        .agg(
            count("*").alias("photos"),
            count_if(predicted_labels.isNull()).alias("unreadable_photos"),
            F.sum(array_size(array_remove(predicted_labels, EMPTY))).alias("filled"),
            coalesce(
                F.sum(
                    array_size(F.filter(predicted_labels, lambda label: label == brand))
                ),
                lit(0),
            ).alias("facings"),
            count_if(is_check).alias("checks"),
            count_if(is_check & ~array_contains(predicted_labels, brand)).alias(
                "out_of_stocks"
            ),
        )
    )
    rates = {
        "share_of_shelf": try_divide("facings", "filled"),
        "osa_pct": 1 - try_divide("out_of_stocks", "checks"),
    }
    return totals.withColumns(rates).drop("filled")


def shelf_image_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recognise the products in all shelf photos, and report availability by region and brand.

    Resubmitted photos are deduplicated. Photos outside the configured regions are grouped under ``UNKNOWN``.
    """
    data = Dataset(spark, data_dir)
    brands = data.config.brand_names
    classifier = train_slot_classifier(
        prepare_training_photos(data.photos, data.slot_labels, brands), brands
    )
    hashed_photos = data.photos.drop("photo_id").withColumn(
        "digest", sha2("image", 256)
    )
    region = when(
        col("region").isin(data.config.region_names), col("region")
    ).otherwise(UNKNOWN)
    return compute_shelf_availability(
        classifier.recognise(hashed_photos).distinct().withColumn("region", region),
        brands,
    )


def shelf_recognition_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-label precision and recall on a holdout set of about 20% of the labelled photos.

    Photos are split by content hash, so duplicates cannot leak between the training and holdout sets.
    """
    data = Dataset(spark, data_dir)
    brands = data.config.brand_names
    labelled = prepare_training_photos(data.photos, data.slot_labels, brands)
    is_held_out = crc32("image") % _HOLDOUT_MODULUS == 0
    predictions = train_slot_classifier(
        labelled.filter(~is_held_out), brands
    ).recognise(labelled.filter(is_held_out))
    slots = predictions.filter(col("seen").isNotNull()).select("seen", inline("marks"))
    label_pairs = slots.select(
        col("label").alias("marked"), expr("seen[slot]").alias("found")
    )
    is_actual = col("marked") == col("label")
    is_predicted = col("found") == col("label")
    return (
        label_pairs.withColumn(
            "label", explode(array_distinct(array("marked", "found")))
        )
        .groupBy("label")
        .agg(
            count_if(is_actual).alias("labelled_slots"),
            try_divide(
                count_if(is_actual & is_predicted), count_if(is_predicted)
            ).alias("precision"),
            try_divide(count_if(is_actual & is_predicted), count_if(is_actual)).alias(
                "recall"
            ),
        )
    )
