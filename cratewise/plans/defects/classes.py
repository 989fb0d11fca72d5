"""The twenty defect classes of the star schema, in injection order."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from cratewise.functions.dates import date_literal
from cratewise.functions.text import zero_pad
from cratewise.operators.defects import (
    Defect,
    copy_from_donor,
    end_before_start,
    set_round_robin,
    lower_case,
    set_from_row_number,
    set_constants,
    set_null,
    shift_by,
)
from cratewise.operators.sampling import ShortfallPolicy
from cratewise.sources.schemas import (
    CENTERS,
    KPIS,
    PROMOTIONS,
    PURCHASES,
    SALES,
    UNKNOWN,
)

# Invalid values to inject.
FUTURE_OPENING = date(2027, 9, 30)
DOCK_OUTLIERS = (0, 0, -3, 250, 320, 999, 1500, -7)
NEGATIVE_REVENUE = -1000.0
FILL_RATE_EXCESS = 0.25
NEGATIVE_UNITS = -50
ORPHAN_REGION = "XX"
PLACEHOLDER_OUTLET = "POS-XX-0000000"
UNKNOWN_CENTER_PREFIX = "DC-ZZ-9"
DAYS_INVERTED = 10
IMPOSSIBLE_PERCENTAGE = 150.0
GROWTH_SENTINEL = 999.99


def center_defects(scale: int, **also_copied: str) -> list[Defect]:
    """Return the center defects. ``also_copied`` maps a duplicate's extra columns to donor columns."""
    return [
        Defect("null_region", 15 * scale, set_null("region")),
        Defect(
            "future_date",
            8 * scale,
            set_constants(opened_date=date_literal(FUTURE_OPENING)),
        ),
        Defect(
            "zero_coordinates", 12 * scale, set_constants(latitude=0.0, longitude=0.0)
        ),
        Defect(
            "duplicate_id", 5 * scale, copy_from_donor(dc_id="dc_id", **also_copied)
        ),
        Defect("wrong_case", 20 * scale, lower_case("dc_type")),
        Defect(
            "dock_outlier",
            8 * scale,
            set_round_robin("dock_count", DOCK_OUTLIERS, "bigint"),
        ),
    ]


def sales_defects(scale: int) -> list[Defect]:
    """Return the daily sales defects."""
    return [
        Defect("zero_revenue", 200 * scale, set_constants(revenue_cop=0.0)),
        Defect(
            "negative_revenue", 50 * scale, set_constants(revenue_cop=NEGATIVE_REVENUE)
        ),
        Defect("null_date", 30 * scale, set_null("sale_date")),
        Defect(
            "bad_fill_rate", 40 * scale, shift_by("fill_rate_pct", FILL_RATE_EXCESS)
        ),
    ]


def purchase_defects(scale: int) -> list[Defect]:
    """Return the purchase defects."""
    set_orphan_region = set_constants(region=ORPHAN_REGION, pos_id=PLACEHOLDER_OUTLET)
    return [
        Defect("wrong_case", 100 * scale, lower_case("brand")),
        Defect("bad_units", 40 * scale, set_constants(units_purchased=NEGATIVE_UNITS)),
        Defect("orphan_region", 25 * scale, set_orphan_region),
        Defect(
            "unknown_center",
            80 * scale,
            set_from_row_number("dc_id", _unknown_center_id),
        ),
    ]


def promotion_defects(scale: int) -> list[Defect]:
    """Return the promotion defects."""
    return [
        Defect(
            "inverted_period",
            3 * scale,
            end_before_start("start_date", "end_date", DAYS_INVERTED),
        ),
        Defect(
            "impossible_discount",
            5 * scale,
            set_constants(discount_value=IMPOSSIBLE_PERCENTAGE),
            where=col("discount_type") == "percentage",
            on_short=ShortfallPolicy.SKIP,
        ),
        Defect("null_name", 10 * scale, set_null("promo_name")),
    ]


def get_kpi_defects() -> list[Defect]:
    """Return the KPI defects. Counts are fixed: the table has one row per region and day at any scale."""
    return [
        Defect(
            "zero_units",
            20,
            set_constants(total_units=0),
            on_short=ShortfallPolicy.FAIL,
        ),
        Defect(
            "unknown_region",
            5,
            set_constants(region=UNKNOWN),
            on_short=ShortfallPolicy.FAIL,
        ),
        Defect(
            "growth_sentinel",
            3,
            set_constants(yoy_revenue_growth=GROWTH_SENTINEL),
            where=col("yoy_revenue_growth").isNotNull(),
            on_short=ShortfallPolicy.FAIL,
        ),
    ]


def get_table_defects(table_name: str, scale: int) -> list[Defect]:
    """Return the defects for a table at the given scale factor."""
    if table_name == KPIS:
        return get_kpi_defects()
    defect_factories = {
        CENTERS: center_defects,
        SALES: sales_defects,
        PURCHASES: purchase_defects,
        PROMOTIONS: promotion_defects,
    }
    return defect_factories[table_name](scale)


def _unknown_center_id(number: Column) -> Column:
    return concat(lit(UNKNOWN_CENTER_PREFIX), zero_pad(number, 3))
