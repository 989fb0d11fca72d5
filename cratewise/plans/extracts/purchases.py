"""Row-level extracts of the purchases: filtered, joined to the centers, or numbered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit

from cratewise.functions.lookups import map_lookup
from cratewise.functions.text import format_id, zero_pad
from cratewise.operators.dedup import keep_last
from cratewise.operators.joins import lookup_with_default, semi_join
from cratewise.operators.ordering import number_within_groups
from cratewise.plans import star
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import OTHER

_TICKET_COLUMNS = ("row_id", "activity_date", "pos_id", "dc_id", "ticket_value_cop")


def promoted_purchases(
    spark: SparkSession, data_dir: str, *, region: str | None = None
) -> DataFrame:
    """Return promotional purchases of configured brands in one region (default: the first configured)."""
    data = Dataset(spark, data_dir)
    return data.purchases.filter(
        col("promo_applied")
        & (col("region") == (region or data.config.default_region))
        & col("brand").isin(data.config.brand_names)
    ).select(*_TICKET_COLUMNS, "brand")


def purchase_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each purchase's region prefix and brand category, defaulting to ``OTHER``."""
    data = Dataset(spark, data_dir)
    return data.purchases.select(
        "row_id",
        map_lookup("region", data.config.by_region("prefix"), default=OTHER).alias(
            "region_prefix"
        ),
        map_lookup("brand", data.config.brand_categories, default=OTHER).alias(
            "brand_category"
        ),
    )


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases supplied by a 24-hour center in a configured region."""
    data = Dataset(spark, data_dir)
    eligible_centers = data.centers.filter(
        col("is_24h") & col("region").isin(data.config.region_names)
    )
    return semi_join(data.purchases.select(*_TICKET_COLUMNS), eligible_centers, "dc_id")


def join_lookup_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the center's region for each purchase, using the default region for unmatched centers."""
    data = Dataset(spark, data_dir)
    regions = star.get_latest_centers(data.centers, "region").toDF(
        "dc_id", "center_region"
    )
    defaults = {"center_region": data.config.default_region}
    enriched_df = lookup_with_default(data.purchases, regions, "dc_id", defaults)
    region_matches = coalesce(col("region") == col("center_region"), lit(False))
    return enriched_df.select(
        "row_id",
        "dc_id",
        "matched",
        "center_region",
        region_matches.alias("region_agrees"),
    )


def supplying_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest dimension row of each center referenced by a purchase, ignoring unknown IDs."""
    data = Dataset(spark, data_dir)
    referenced_ids = data.purchases.select("dc_id").distinct()
    latest_centers = keep_last(data.centers, ["dc_id"])
    return latest_centers.join(referenced_ids, "dc_id", "left_semi").select(
        *latest_centers.columns
    )


def sequence_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchase gapless per-center and global sequence numbers, and a purchase code."""
    purchases = Dataset(spark, data_dir).purchases.select("row_id", "dc_id")
    numbered_df = number_within_groups(
        purchases, "dc_id", ["row_id"], "seq_in_group", "seq_global"
    )
    return numbered_df.withColumn(
        "purchase_code", format_id("PUR", zero_pad("seq_global", 4))
    )


def outlet_purchase_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each outlet's purchases from 1, ordered by date (nulls last) and then ``row_id``."""
    purchases = Dataset(spark, data_dir).purchases.select(
        "row_id", "pos_id", "activity_date"
    )
    order_by = [asc_nulls_last("activity_date"), "row_id"]
    return number_within_groups(
        purchases, "pos_id", order_by, "purchase_no", "_overall"
    ).drop("_overall")
