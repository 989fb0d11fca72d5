"""Table schemas and the date ranges that the tables cover.

``row_id`` is a row's position in its table: "first" and "last" mean lowest and highest. Columns
ending in ``_cop`` hold whole pesos and those ending in ``_pct`` hold fractions.
"""

from datetime import date

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cratewise.functions.dates import Period

SALES_PERIOD = Period(date(2024, 1, 1), date(2026, 4, 13))
PURCHASE_PERIOD = Period(date(2025, 10, 1), date(2026, 4, 13))
AS_OF = SALES_PERIOD.end

# Reserved values: ALL is a wildcard or subtotal; OTHER and UNKNOWN replace unconfigured values.
ALL = "ALL"
OTHER = "OTHER"
UNKNOWN = "UNKNOWN"
# Label for an empty shelf slot.
EMPTY = "EMPTY"

REGIONS = "cfg_regions"
BRANDS = "cfg_brands"
LABELS = "cfg_labels"
CENTERS = "dim_distribution_centers"
SALES = "fact_daily_sales"
PURCHASES = "fact_pos_activity"
PROMOTIONS = "fact_trade_promos"
KPIS = "fact_daily_kpis"
DOCUMENTS = "track_documents"
TOGGLES = "step_toggles"
PHOTOS = "shelf_photos"
SLOT_LABELS = "shelf_labels"

CONFIGURATION_TABLES = (REGIONS, BRANDS, LABELS)
RAW_STAR_TABLES = (CENTERS, SALES, PURCHASES, PROMOTIONS)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()


def struct_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SCHEMAS = {
    REGIONS: struct_of(
        region=TEXT,
        region_no=LONG,
        prefix=TEXT,
        planned_dcs=LONG,
        base_orders=LONG,
        lat_min=DOUBLE,
        lat_max=DOUBLE,
        lon_min=DOUBLE,
        lon_max=DOUBLE,
        places=ArrayType(struct_of(department=TEXT, city=TEXT)),
    ),
    BRANDS: struct_of(brand=TEXT, category=TEXT, weight=DOUBLE),
    LABELS: struct_of(label=TEXT, kind=TEXT, weight=DOUBLE),
    CENTERS: struct_of(
        row_id=LONG,
        dc_id=TEXT,
        dc_code=TEXT,
        dc_name=TEXT,
        dc_type=TEXT,
        region=TEXT,
        department=TEXT,
        city=TEXT,
        opened_date=DATE,
        latitude=DOUBLE,
        longitude=DOUBLE,
        is_24h=FLAG,
        dock_count=LONG,
        monthly_capacity_units=LONG,
    ),
    SALES: struct_of(
        row_id=LONG,
        sale_date=DATE,
        dc_id=TEXT,
        orders_delivered=LONG,
        orders_cancelled=LONG,
        units_sold=LONG,
        revenue_cop=DOUBLE,
        discount_cop=DOUBLE,
        cogs_cop=DOUBLE,
        fill_rate_pct=DOUBLE,
        returns_units=LONG,
        loaded_at=TIMESTAMP,
    ),
    PURCHASES: struct_of(
        row_id=LONG,
        activity_date=DATE,
        pos_id=TEXT,
        dc_id=TEXT,
        region=TEXT,
        channel=TEXT,
        brand=TEXT,
        category=TEXT,
        units_purchased=LONG,
        ticket_value_cop=DOUBLE,
        promo_applied=FLAG,
        sku_count=LONG,
        loaded_at=TIMESTAMP,
    ),
    PROMOTIONS: struct_of(
        row_id=LONG,
        promo_id=TEXT,
        promo_name=TEXT,
        start_date=DATE,
        end_date=DATE,
        region=TEXT,
        brand=TEXT,
        discount_type=TEXT,
        discount_value=DOUBLE,
        target_channel=TEXT,
        target_brand=TEXT,
        units_moved=LONG,
        budget_cop=DOUBLE,
    ),
    KPIS: struct_of(
        row_id=LONG,
        kpi_date=DATE,
        region=TEXT,
        total_dcs=LONG,
        total_orders=LONG,
        total_units=LONG,
        total_revenue_cop=DOUBLE,
        avg_ticket_cop=DOUBLE,
        fill_rate_pct=DOUBLE,
        osa_pct=DOUBLE,
        active_pos=LONG,
        new_pos=LONG,
        yoy_revenue_growth=DOUBLE,
        is_imputed=FLAG,
    ),
    DOCUMENTS: struct_of(doc_id=LONG, body=TEXT),
    TOGGLES: struct_of(
        toggle_id=LONG,
        user_id=LONG,
        doc_id=LONG,
        track_id=TEXT,
        step_id=TEXT,
        toggled_at=TIMESTAMP,
        loaded_at=TIMESTAMP,
    ),
    PHOTOS: struct_of(
        photo_id=LONG,
        pos_id=TEXT,
        region=TEXT,
        taken_at=TIMESTAMP,
        shelves=LONG,
        slots_per_shelf=LONG,
        listed_brands=ArrayType(TEXT),
        image=BinaryType(),
    ),
    SLOT_LABELS: struct_of(
        label_id=LONG, photo_id=LONG, shelf_no=LONG, slot_no=LONG, label=TEXT
    ),
}


def business_columns(table_name: str) -> list[str]:
    """Return a table's columns, excluding the ingestion metadata ``row_id`` and ``loaded_at``."""
    return [
        name
        for name in SCHEMAS[table_name].names
        if name not in ("row_id", "loaded_at")
    ]
