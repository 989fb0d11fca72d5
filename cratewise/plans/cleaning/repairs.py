"""Validation rules and repairs for the raw tables."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

from cratewise.functions.geo import is_in_bounding_box
from cratewise.functions.lookups import map_lookup
from cratewise.functions.numbers import nan_to_null
from cratewise.functions.text import format_id, normalize_spelling, zero_pad
from cratewise.operators.checks import is_after, is_inverted_period, find_duplicate_keys
from cratewise.operators.dedup import with_key_aggregates
from cratewise.operators.joins import lookup_join, flag_matches
from cratewise.operators.rows import update_where
from cratewise.plans import star
from cratewise.plans.quality import rules
from cratewise.sources.configuration import Configuration
from cratewise.sources.folders import materialize
from cratewise.sources.schemas import PURCHASES, business_columns

OK = "ok"


def repair_centers(centers: DataFrame, config: Configuration, as_of: date) -> DataFrame:
    """Restore IDs and regions from ``dc_code``, normalize ``dc_type``, and null out invalid values.

    The repair is idempotent.
    """
    region_by_prefix = {
        prefix: name for name, prefix in config.by_region("prefix").items()
    }
    code_pattern = rf"\A{config.prefix_pattern}([0-9]+)\z"
    prefix, digits = (
        regexp_extract("dc_code", code_pattern, group) for group in (1, 2)
    )
    region_from_code = map_lookup(prefix, region_by_prefix)
    updates = {
        "region": region_from_code,
        "dc_id": format_id("DC", prefix, zero_pad(digits, 4)),
    }
    restored = update_where(centers, region_from_code.isNotNull(), updates)

    is_in_region = is_in_bounding_box(
        col("latitude"), col("longitude"), config.box_of("region")
    )
    return restored.withColumns(
        {
            "dc_type": normalize_spelling("dc_type", config.labels("dc_type")),
            "opened_date": when(~is_after("opened_date", as_of), col("opened_date")),
            "latitude": when(is_in_region, col("latitude")),
            "longitude": when(is_in_region, col("longitude")),
            "dock_count": when(~rules.is_implausible("dock_count"), col("dock_count")),
        }
    )


def validate_sales(sales: DataFrame, centers: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each sales report. At most one per center and day is ``ok``."""
    flagged = flag_matches(sales, centers, "dc_id", "is_known")
    with_last_row_id = with_key_aggregates(
        flagged, star.REPORT_KEY, last_row_id=F.max("row_id")
    )
    checks = {
        "null_date": col("sale_date").isNull(),
        "superseded": col("row_id") < col("last_row_id"),
        "unknown_center": ~col("is_known"),
        "bad_counts": _is_false_or_null(
            (col("orders_delivered") >= 0) & (col("units_sold") >= 0)
        ),
        "bad_revenue": _is_false_or_null(~rules.is_implausible("revenue_cop"))
        | rules.has_zero_revenue(),
        "bad_fill_rate": rules.is_implausible("fill_rate_pct"),
    }
    return with_last_row_id.select(
        *sales.columns, _first_violation(checks).alias("status")
    )


def sales_repairs() -> dict[str, Column]:
    """Return the column expression that replaces NaN fill rates with null."""
    return {"fill_rate_pct": nan_to_null("fill_rate_pct")}


def validate_promotions(promotions: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each promotion."""
    checks = {
        "inverted_period": is_inverted_period("start_date", "end_date"),
        "impossible_discount": rules.has_impossible_discount(),
    }
    return promotions.withColumn("status", _first_violation(checks))


def purchase_repairs(config: Configuration) -> dict[str, Column]:
    """Return expressions that normalize brand and channel, and derive the category from the brand."""
    brand = normalize_spelling("brand", config.brand_names)
    return {
        "brand": brand,
        "channel": normalize_spelling("channel", config.labels("channel")),
        "category": map_lookup(brand, config.brand_categories),
    }


def validate_purchases(
    purchases: DataFrame, centers: DataFrame, config: Configuration
) -> DataFrame:
    """Add a validation ``status`` to each purchase. Duplicates are detected before any repair."""
    flagged = flag_matches(purchases, centers, "dc_id", "is_known")
    duplicates = find_duplicate_keys(purchases, business_columns(PURCHASES)).filter(
        "row_id > first_row_id"
    )
    joined = lookup_join(
        flagged, materialize(duplicates.drop("copies")), ["row_id"], "left"
    )
    checks = {
        "resent": col("first_row_id").isNotNull(),
        **_attribution_checks(config.region_names),
        "unknown_brand": normalize_spelling("brand", config.brand_names).isNull(),
        "bad_units": _has_invalid_units(),
    }
    return joined.select(*purchases.columns, _first_violation(checks).alias("status"))


def screen_purchases(
    purchases: DataFrame, centers: DataFrame, regions: Sequence[str]
) -> DataFrame:
    """Add a validation ``status`` to already deduplicated purchases, without repairing them."""
    checks = {**_attribution_checks(regions), "bad_units": _has_invalid_units()}
    flagged = flag_matches(purchases, centers, "dc_id", "is_known")
    return flagged.select(*purchases.columns, _first_violation(checks).alias("status"))


def _attribution_checks(regions: Sequence[str]) -> dict[str, Column]:
    """Return checks that flag purchases that cannot be attributed to a date, region or center."""
    return {
        "null_date": col("activity_date").isNull(),
        "orphan_region": _is_false_or_null(col("region").isin(list(regions))),
        "unknown_center": ~col("is_known"),
    }


def _has_invalid_units() -> Column:
    return _is_false_or_null(~rules.is_implausible("units_purchased"))


def _is_false_or_null(condition: Column) -> Column:
    """Negate ``condition``, treating null as false."""
    return ~coalesce(condition, lit(False))


def _first_violation(checks: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(is_violated, name) for name, is_violated in checks.items()), lit(OK)
    )
