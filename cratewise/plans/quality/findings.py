"""Jobs that each list the violations of one type of rule. Duplicate rows are checked individually."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cratewise.functions.dates import date_literal, days_between
from cratewise.functions.geo import is_in_bounding_box, is_null_island
from cratewise.functions.lookups import map_lookup
from cratewise.functions.text import match_ignore_case
from cratewise.operators import checks
from cratewise.operators.rows import stack_tables
from cratewise.plans import star
from cratewise.plans.quality import rules
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import (
    ALL,
    AS_OF,
    CENTERS,
    PROMOTIONS,
    PURCHASES,
    RAW_STAR_TABLES,
    SALES,
    business_columns,
)

_OPTIONAL_COLUMNS = {(PROMOTIONS, "budget_cop")}


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every required value that is null or NaN. Only a promotion's budget is optional."""
    data = Dataset(spark, data_dir)

    def find_missing_values(table: str) -> DataFrame:
        df = data.table(table)
        required = [
            column
            for column in df.dtypes
            if (table, column[0]) not in _OPTIONAL_COLUMNS
        ]
        return checks.list_violations(
            df,
            {name: checks.is_missing(name, data_type) for name, data_type in required},
        )

    return stack_tables(
        {table: find_missing_values(table) for table in RAW_STAR_TABLES}
    )


def dq_future_date(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find the centers whose opening date is after the as-of date."""
    future_centers = Dataset(spark, data_dir).centers.filter(
        checks.is_after("opened_date", as_of)
    )
    days_ahead = days_between(date_literal(as_of), "opened_date")
    return future_centers.select(
        "row_id", "dc_id", "opened_date", days_ahead.alias("days_ahead")
    )


def dq_geo_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the centers located at (0, 0) or outside the bounding box of their region."""
    data = Dataset(spark, data_dir)
    latitude = col("latitude")
    longitude = col("longitude")
    reason = when(is_null_island(latitude, longitude), "zero_coordinates").when(
        ~is_in_bounding_box(latitude, longitude, data.config.box_of("region")),
        "outside_box",
    )
    checked_centers = data.centers.select(
        "row_id", "dc_id", "region", latitude, longitude, reason.alias("reason")
    )
    return checked_centers.filter(col("reason").isNotNull())


def dq_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the centers, daily sales reports and purchases that have duplicate business keys."""
    data = Dataset(spark, data_dir)
    tables_with_keys = {
        CENTERS: (data.centers, ["dc_id"]),
        SALES: (star.filter_dated_sales(data.sales), star.REPORT_KEY),
        PURCHASES: (data.purchases, business_columns(PURCHASES)),
    }
    return stack_tables(
        {
            table: checks.find_duplicate_keys(df, keys).select(
                "row_id", "copies", "first_row_id"
            )
            for table, (df, keys) in tables_with_keys.items()
        }
    )


def dq_canonical_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that differ from an accepted value only by case, and report the canonical value."""
    data = Dataset(spark, data_dir)
    accepted_values = {
        "dc_type": data.config.labels("dc_type"),
        "channel": data.config.labels("channel"),
        "brand": data.config.brand_names,
    }

    def build_details(name: str) -> list[Column]:
        canonical_value = match_ignore_case(name, accepted_values[name])
        return [
            col(name).alias("found_value"),
            canonical_value.alias("canonical_value"),
        ]

    def find_case_mismatches(df: DataFrame, *columns: str) -> DataFrame:
        conditions = {
            name: checks.has_case_mismatch(name, accepted_values[name])
            for name in columns
        }
        return checks.list_violations(df, conditions, details=build_details)

    return stack_tables(
        {
            CENTERS: find_case_mismatches(data.centers, "dc_type"),
            PURCHASES: find_case_mismatches(data.purchases, "channel", "brand"),
        }
    )


def dq_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range dock counts, revenues, fill rates and purchased units."""
    data = Dataset(spark, data_dir)

    def build_details(name: str) -> list[Column]:
        side = when(col(name) < rules.LIMITS[name][0], "below").otherwise("above")
        return [col(name).cast("double").alias("found_value"), side.alias("side")]

    def find_out_of_range(df: DataFrame, *columns: str) -> DataFrame:
        conditions = {name: rules.is_implausible(name) for name in columns}
        return checks.list_violations(df, conditions, details=build_details)

    return stack_tables(
        {
            CENTERS: find_out_of_range(data.centers, "dock_count"),
            SALES: find_out_of_range(data.sales, "revenue_cop", "fill_rate_pct"),
            PURCHASES: find_out_of_range(data.purchases, "units_purchased"),
        }
    )


def dq_conditional_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with units but zero revenue, purchases with value but zero units, and discounts above 100%."""
    data = Dataset(spark, data_dir)
    has_zero_units = checks.violates_rule(
        col("ticket_value_cop") > 0, col("units_purchased") != 0
    )
    conditions_by_table = {
        SALES: {"zero_revenue": rules.has_zero_revenue()},
        PURCHASES: {"zero_units": has_zero_units},
        PROMOTIONS: {"impossible_discount": rules.has_impossible_discount()},
    }
    return stack_tables(
        {
            table: checks.list_violations(data.table(table), conditions, "rule_name")
            for table, conditions in conditions_by_table.items()
        }
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions outside the configured list and outlet ids that do not match the expected pattern."""
    data = Dataset(spark, data_dir)
    regions = data.config.region_names
    conditions_by_table = {
        CENTERS: {"region": checks.is_not_accepted("region", regions)},
        PURCHASES: {
            "region": checks.is_not_accepted("region", regions),
            "pos_id": checks.violates_pattern(
                "pos_id", f"POS-{data.config.prefix_pattern}-[0-9]{{7}}"
            ),
        },
        PROMOTIONS: {"region": checks.is_not_accepted("region", [*regions, ALL])},
    }

    def build_details(name: str) -> list[Column]:
        return [col(name).alias("found_value")]

    return stack_tables(
        {
            table: checks.list_violations(
                data.table(table), conditions, details=build_details
            )
            for table, conditions in conditions_by_table.items()
        }
    )


def dq_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sales and purchases whose center is not in the dimension."""
    data = Dataset(spark, data_dir)
    facts = stack_tables(
        {
            table: data.table(table).select("row_id", "dc_id")
            for table in (SALES, PURCHASES)
        }
    )
    return checks.find_orphans(facts, data.centers, "dc_id")


def dq_interval_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the promotions whose period ends before it starts."""
    promotions = Dataset(spark, data_dir).promotions
    inverted = promotions.filter(checks.is_inverted_period("start_date", "end_date"))
    days_inverted = days_between("end_date", "start_date").alias("days_inverted")
    return inverted.select(
        "row_id", "promo_id", "start_date", "end_date", days_inverted
    )


def dq_mapping_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the purchases whose category differs from the one configured for their brand."""
    data = Dataset(spark, data_dir)
    categories = data.config.brand_categories
    mismatches = data.purchases.filter(
        checks.violates_mapping("brand", "category", categories)
    )
    expected = map_lookup("brand", categories).alias("expected_category")
    return mismatches.select("row_id", "brand", "category", expected)
