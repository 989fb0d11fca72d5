"""Data quality rules, named after the defect class they detect, and their thresholds."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cratewise.functions.geo import is_null_island
from cratewise.operators import checks
from cratewise.operators.checks import RuleSet
from cratewise.sources.configuration import Configuration
from cratewise.sources.schemas import AS_OF, CENTERS, KPIS, PROMOTIONS, PURCHASES, SALES

# Inclusive (min, max) bounds for plausible values; None means unbounded.
LIMITS = {
    "dock_count": (1, 48),
    "revenue_cop": (0, None),
    "fill_rate_pct": (0, 1),
    "units_purchased": (1, None),
    "yoy_revenue_growth": (-1, 1),
}


def is_implausible(column: str) -> Column:
    """Check whether the value is outside the column's range in ``LIMITS``."""
    return checks.is_out_of_range(column, *LIMITS[column])


def has_zero_revenue() -> Column:
    """Check whether a sales report has units sold but zero revenue."""
    return checks.violates_rule(col("units_sold") > 0, col("revenue_cop") != 0)


def has_impossible_discount() -> Column:
    """Check whether a promotion's percentage discount exceeds 100."""
    return checks.violates_rule(
        col("discount_type") == "percentage", col("discount_value") <= 100
    )


def build_star_rules(
    config: Configuration, centers: DataFrame, as_of: date = AS_OF
) -> dict[str, RuleSet]:
    """Build a rule set for each of the five tables. ``centers`` is the dimension that purchases reference."""
    return {
        CENTERS: RuleSet(
            {
                "null_region": col("region").isNull(),
                "future_date": checks.is_after("opened_date", as_of),
                "zero_coordinates": is_null_island(col("latitude"), col("longitude")),
                "wrong_case": checks.has_case_mismatch(
                    "dc_type", config.labels("dc_type")
                ),
                "dock_outlier": is_implausible("dock_count"),
            },
            {"duplicate_id": lambda df: checks.find_duplicate_keys(df, ["dc_id"])},
        ),
        SALES: RuleSet(
            {
                "zero_revenue": has_zero_revenue(),
                "negative_revenue": is_implausible("revenue_cop"),
                "null_date": col("sale_date").isNull(),
                "bad_fill_rate": is_implausible("fill_rate_pct"),
            }
        ),
        PURCHASES: RuleSet(
            {
                "wrong_case": checks.has_case_mismatch("brand", config.brand_names),
                "bad_units": is_implausible("units_purchased"),
                "orphan_region": checks.is_not_accepted("region", config.region_names),
            },
            {"unknown_center": lambda df: checks.find_orphans(df, centers, "dc_id")},
        ),
        PROMOTIONS: RuleSet(
            {
                "inverted_period": checks.is_inverted_period("start_date", "end_date"),
                "impossible_discount": has_impossible_discount(),
                "null_name": col("promo_name").isNull(),
            }
        ),
        KPIS: RuleSet(
            {
                "zero_units": col("total_units") == 0,
                "unknown_region": checks.is_not_accepted("region", config.region_names),
                "growth_sentinel": is_implausible("yoy_revenue_growth"),
            }
        ),
    }
