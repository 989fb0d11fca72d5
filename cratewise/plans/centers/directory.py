"""Reports derived only from the center dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, regexp_extract, try_divide, year

from cratewise.functions.dates import Period, date_literal, elapsed_years
from cratewise.functions.lookups import cyclic_array_lookup
from cratewise.functions.text import format_id, zero_pad
from cratewise.operators.aggregates import count_per_group
from cratewise.operators.joins import expand_by_count, with_calendar
from cratewise.operators.ordering import number_within_groups
from cratewise.plans import star
from cratewise.plans.quality.rules import is_implausible
from cratewise.sources.dataset import Dataset
from cratewise.sources.generated import local_table, row_range, value_table
from cratewise.sources.schemas import AS_OF, DOUBLE, PURCHASE_PERIOD, TEXT, struct_of


def centers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension rows per configured region, including regions with no centers."""
    dataset = Dataset(spark, data_dir)
    regions_df = value_table(spark, "region", dataset.config.region_names)
    return count_per_group(dataset.centers, regions_df, "region", "centers")


def center_plan_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's center count with its planned share of all dimension rows."""
    dataset = Dataset(spark, data_dir)
    planned_counts = dataset.config.by_region("planned_dcs")
    actual_total = dataset.centers.count()
    scale_factor = actual_total / max(sum(planned_counts.values()), 1)
    targets = [
        {"region": name, "planned": count * scale_factor}
        for name, count in planned_counts.items()
    ]
    targets_df = local_table(spark, targets, struct_of(region=TEXT, planned=DOUBLE))
    counts_df = count_per_group(dataset.centers, targets_df, "region", "centers")
    return counts_df.withColumn("attainment", try_divide("centers", "planned"))


def unused_center_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unused ID suffixes up to the dimension's row count, such as those of overwritten IDs."""
    centers_df = Dataset(spark, data_dir).centers
    id_suffix = (
        regexp_extract("dc_id", r"-([0-9]+)\z", 1).try_cast("long").alias("center_no")
    )
    expected_df = row_range(spark, centers_df.count(), "center_no")
    return expected_df.join(
        centers_df.select(id_suffix).distinct(), "center_no", "left_anti"
    )


def center_ages(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each center's age in 365-day years and the end date of its first year."""
    return Dataset(spark, data_dir).centers.select(
        "row_id",
        "dc_id",
        "opened_date",
        date_add("opened_date", 364).alias("first_year_end"),
        elapsed_years("opened_date", date_literal(as_of)).alias("age_years"),
    )


def center_asset_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each row's asset tag from its opening year and ``row_id``; null if the date is missing."""
    asset_tag = format_id("SITE", year("opened_date"), zero_pad("row_id", 3))
    return Dataset(spark, data_dir).centers.select(
        "row_id", "dc_id", asset_tag.alias("asset_tag")
    )


def center_operating_days(
    spark: SparkSession, data_dir: str, *, period: Period = PURCHASE_PERIOD
) -> DataFrame:
    """Return one row per center ID and day of the period, flagging whether the center had opened."""
    centers_df = star.get_latest_centers(
        Dataset(spark, data_dir).centers, "opened_date"
    )
    center_days_df = with_calendar(centers_df, period, "calendar_date")
    is_open = col("opened_date") <= col("calendar_date")
    return center_days_df.select("dc_id", "calendar_date", is_open.alias("is_open"))


def center_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loading docks, numbered from 1, of each center whose dock count is plausible."""
    centers_df = Dataset(spark, data_dir).centers.filter(~is_implausible("dock_count"))
    docks_df = expand_by_count(centers_df, "dock_count", "index")
    return docks_df.select("row_id", "dc_code", (col("index") + 1).alias("dock_no"))


def center_place_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each region's configured places to its centers round-robin, in ``row_id`` order."""
    dataset = Dataset(spark, data_dir)
    centers_df = dataset.centers.filter(col("region").isin(dataset.config.region_names))
    center_keys_df = centers_df.select("row_id", "dc_id", "region")
    numbered_df = number_within_groups(
        center_keys_df, "region", ["row_id"], "turn", "center_no"
    )
    place = cyclic_array_lookup(dataset.config.places_of("region"), col("turn") - 1)
    return numbered_df.withColumn("place", place).select(
        *center_keys_df.columns, "place.*"
    )
