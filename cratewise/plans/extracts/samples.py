"""Exact-size subsets of the purchases: a chronological split and random samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cratewise.functions.draws import DEFAULT_SEED, RandomColumns
from cratewise.operators.ordering import take_earliest_fraction, floor_fraction
from cratewise.operators.sampling import (
    ShortfallPolicy,
    sample_exactly,
    sample_per_group,
)
from cratewise.sources.dataset import Dataset


def limit_fraction(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.7
) -> DataFrame:
    """Return exactly the earliest ``fraction`` of the purchases, e.g. for a training split."""
    purchases = Dataset(spark, data_dir).purchases
    projected_df = purchases.select(
        "row_id", "activity_date", "pos_id", "ticket_value_cop"
    )
    return take_earliest_fraction(projected_df, fraction, "activity_date", ["row_id"])


def sample_exact_k(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample an exact ``fraction`` of the purchases without replacement, ranked in random order."""
    purchases = Dataset(spark, data_dir).purchases
    size = floor_fraction(purchases.count(), fraction)
    sample = sample_exactly(
        purchases, size, RandomColumns(seed, "purchase_sample", ["row_id"])
    )
    return sample.select("row_id", "sample_rank", "activity_date", "pos_id", "dc_id")


def sample_exact_k_where(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 5,
    seed: int = DEFAULT_SEED,
    on_short: ShortfallPolicy = ShortfallPolicy.SKIP,
) -> DataFrame:
    """Sample exactly ``size`` purchases per center for a promotion audit.

    Only promotional purchases of at least one unit are eligible. ``on_short`` controls whether a
    center with too few eligible rows is skipped, is included in full, or fails the job.
    """
    purchases = Dataset(spark, data_dir).purchases
    eligible_df = purchases.filter(col("promo_applied") & (col("units_purchased") >= 1))
    rng = RandomColumns(seed, "promotion_audit", ["row_id"])
    sample = sample_per_group(eligible_df, "dc_id", size, rng, on_short)
    return sample.select("dc_id", "sample_rank", "eligible_rows", "row_id", "pos_id")
