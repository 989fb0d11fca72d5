"""Generators for the five tables of the star schema.

Random values are derived from the seed and row key, so tables of any size are generated on the
executors and do not depend on partitioning. Each has its declared schema and a unique ``row_id``.
"""

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, make_date, max_by, when
from pyspark.sql.types import StructType

from cratewise.functions.dates import Period, date_literal, days_between
from cratewise.functions.draws import RandomColumns, Seasonality
from cratewise.functions.lookups import cyclic_array_lookup, map_lookup, list_index
from cratewise.functions.numbers import round_half_even, truncate
from cratewise.functions.text import format_id, zero_pad
from cratewise.operators.joins import expand_by_count, with_calendar
from cratewise.operators.ordering import floor_fraction, number_rows
from cratewise.operators.sampling import assign_random_parents
from cratewise.plans import star
from cratewise.plans.kpis.regional import build_daily_rollup
from cratewise.sources import schemas
from cratewise.sources.configuration import Configuration
from cratewise.sources.generated import get_generator_task_count, local_table, row_range
from cratewise.sources.schemas import ALL, LONG, TEXT, struct_of

# Centers: range of opening dates and distribution of loading dock counts.
OPENING_PERIOD = Period(date(1995, 1, 1), date(2022, 12, 24))
DOCK_COUNT_WEIGHTS = {4: 0.15, 6: 0.25, 8: 0.25, 12: 0.15, 18: 0.10, 30: 0.07, 48: 0.03}

# Demand: baseline daily orders for centers outside the configured regions, and seasonality.
FALLBACK_BASE_ORDERS = 120
DEMAND = Seasonality(
    weekday_factors=(1.05, 1.02, 1.00, 1.03, 1.12, 1.18, 0.80),
    month_factors=(
        1.15,
        1.10,
        1.08,
        0.98,
        0.95,
        0.92,
        0.94,
        0.96,
        0.97,
        1.00,
        1.05,
        1.28,
    ),
    yearly_growth=0.05,
    origin=schemas.SALES_PERIOD.start,
    noise=0.10,
)

# Unit price ranges in pesos, for center sales and outlet purchases.
WHOLESALE_PRICE = (1800, 2600)
OUTLET_PRICE = (1800, 3200)

# Promotions: year -> (count at scale 1, start date window in days from January 1).
PROMOTION_YEARS = {2024: (60, 330), 2025: (60, 330), 2026: (30, 100)}
DISCOUNT_TYPE_WEIGHTS = {
    "percentage": 0.45,
    "fixed_amount": 0.20,
    "bonus_units": 0.20,
    "rebate": 0.15,
}
DISCOUNT_VALUES = {
    "percentage": (10, 15, 20, 25, 30, 50),
    "fixed_amount": (500, 1000, 2000, 5000, 10000),
    "bonus_units": (6, 12, 24, 48),
    "rebate": (2, 3, 5, 8),
}


def generate_centers(
    spark: SparkSession, config: Configuration, scale: int, seed: int
) -> DataFrame:
    """Generate ``scale`` times each region's planned centers, assigning its locations round-robin."""
    blocks = [
        {"region": row.region, "prefix": row.prefix, "size": row.planned_dcs * scale}
        for row in config.regions
    ]
    base_rows = _generate_block_rows(spark, blocks, struct_of(region=TEXT, prefix=TEXT))
    rng = RandomColumns(seed, schemas.CENTERS, ["row_id"])
    centers = base_rows.select(
        "*",
        cyclic_array_lookup(config.places_of("region"), "index").alias("place"),
        config.box_of("region").alias("box"),
        rng.weighted_choice("dock_count", DOCK_COUNT_WEIGHTS, "bigint").alias(
            "dock_count"
        ),
    )
    capacity = col("dock_count") * rng.uniform("units_per_dock", 80_000, 220_000)
    columns = {
        "dc_id": format_id("DC", col("prefix"), zero_pad("row_id", 4)),
        "dc_code": concat("prefix", zero_pad("row_id", 3)),
        "dc_name": concat(lit("CD "), "place.city"),
        "dc_type": rng.weighted_choice("dc_type", config.label_weights("dc_type")),
        "department": col("place.department"),
        "city": col("place.city"),
        "opened_date": rng.date_in("opened_date", OPENING_PERIOD),
        **draw_position(rng, col("box")),
        "is_24h": rng.bernoulli("is_24h", 0.45),
        "monthly_capacity_units": truncate(capacity),
    }
    return _conform_to_schema(centers.withColumns(columns), schemas.CENTERS)


def select_selling_centers(centers: DataFrame, share: float) -> DataFrame:
    """Select the first ``share`` of the center ids that have a region, with a 1-based ``center_no``.

    Each id's ``region`` comes from its latest dimension row, so it can still be null.
    """
    distinct_centers = centers.groupBy("dc_id").agg(
        F.min(when(col("region").isNotNull(), col("row_id"))).alias("first_row_id"),
        max_by("region", "row_id").alias("region"),
    )
    centers_with_region = distinct_centers.filter(col("first_row_id").isNotNull())
    numbered_centers = number_rows(
        centers_with_region, ["first_row_id"], "center_no"
    ).drop("first_row_id")
    if share == 1:
        return numbered_centers
    return numbered_centers.filter(
        col("center_no") <= floor_fraction(numbered_centers.count(), share)
    )


def generate_sales(
    selling_centers: DataFrame, config: Configuration, period: Period, seed: int
) -> DataFrame:
    """Generate seasonal daily sales reports over ``period`` for centers from ``select_selling_centers``."""
    base_orders = map_lookup(
        "region",
        config.by_region("base_orders"),
        "bigint",
        default=FALLBACK_BASE_ORDERS,
    )
    base_price = RandomColumns(seed, schemas.SALES, ["dc_id"]).uniform(
        "base_price", *WHOLESALE_PRICE
    )
    num_partitions = get_generator_task_count(
        selling_centers.sparkSession, selling_centers.count() * period.days
    )
    repartitioned_centers = selling_centers.repartition(num_partitions)
    center_baselines = repartitioned_centers.withColumns(
        {"base_orders": base_orders, "base_price": base_price}
    )

    rng = RandomColumns(seed, schemas.SALES, star.REPORT_KEY)
    orders = col("orders_delivered")
    units = col("units_sold")
    revenue = col("revenue_cop")
    price = (
        col("base_price")
        * DEMAND.month_factor("sale_date")
        * rng.normal("price", 1, 0.08)
    )
    reports = (
        with_calendar(center_baselines, period, "sale_date")
        .withColumn(
            "orders_delivered",
            rng.seasonal_count("orders", "base_orders", "sale_date", DEMAND),
        )
        .withColumn("units_sold", orders * rng.integer("units_per_order", 60, 139))
        .withColumn("revenue_cop", round_half_even(units * price))
    )
    columns = {
        "row_id": _grid_row_id(col("center_no") - 1, "sale_date", period),
        "orders_cancelled": truncate(orders * rng.uniform("cancelled", 0, 0.06)),
        "discount_cop": round_half_even(revenue * rng.uniform("discount", 0.02, 0.12)),
        "cogs_cop": round_half_even(revenue * rng.uniform("cogs", 0.55, 0.70)),
        "fill_rate_pct": round_half_even(draw_fill_rate(rng), 3),
        "returns_units": truncate(units * rng.uniform("returns", 0, 0.02)),
    }
    return _conform_to_schema(reports.withColumns(columns), schemas.SALES)


def generate_purchases(
    selling_centers: DataFrame, config: Configuration, num_rows: int, seed: int
) -> DataFrame:
    """Generate ``num_rows`` independent purchases at ``selling_centers``; 10% get a random category."""
    is_configured_region = col("region").isin(config.region_names)
    suppliers = selling_centers.withColumn(
        "region",
        when(is_configured_region, col("region")).otherwise(config.default_region),
    ).withColumn("prefix", map_lookup("region", config.by_region("prefix")))

    rng = RandomColumns(seed, schemas.PURCHASES, ["row_id"])
    rows_with_supplier = assign_random_parents(
        row_range(selling_centers.sparkSession, num_rows), suppliers, "center_no", rng
    )
    purchases = rows_with_supplier.select(
        "*",
        rng.weighted_choice("brand", config.brand_weights).alias("brand"),
        rng.integer("units", 6, 239).alias("units_purchased"),
        rng.integer("outlet", 1, 7_999).alias("outlet_no"),
    )
    brand_category = map_lookup("brand", config.brand_categories)
    random_category = rng.choice("any_category", config.labels("category"))
    ticket_value = col("units_purchased") * rng.uniform("price", *OUTLET_PRICE)
    columns = {
        "activity_date": rng.date_in("activity_date", schemas.PURCHASE_PERIOD),
        "pos_id": format_id("POS", col("prefix"), zero_pad("outlet_no", 7)),
        "channel": rng.weighted_choice("channel", config.label_weights("channel")),
        "category": rng.mixture("keeps_category", 0.9, brand_category, random_category),
        "ticket_value_cop": round_half_even(ticket_value),
        "promo_applied": rng.bernoulli("promo_applied", 0.28),
        "sku_count": rng.integer("sku_count", 1, 11),
    }
    return _conform_to_schema(purchases.withColumns(columns), schemas.PURCHASES)


def generate_promotions(
    spark: SparkSession, config: Configuration, scale: int, seed: int
) -> DataFrame:
    """Generate ``scale`` times each year's promotions, with wildcard targets and optional budgets."""
    blocks = [
        {"year": year, "start_days": start_days, "size": count * scale}
        for year, (count, start_days) in PROMOTION_YEARS.items()
    ]
    base_rows = _generate_block_rows(
        spark, blocks, struct_of(year=LONG, start_days=LONG)
    )
    rng = RandomColumns(seed, schemas.PROMOTIONS, ["year", "index"])
    year_start = make_date(col("year").cast("int"), lit(1), lit(1))
    promotions = base_rows.select(
        "*",
        rng.date_after("start_date", year_start, 0, col("start_days") - 1).alias(
            "start_date"
        ),
        rng.choice("brand", config.brand_names).alias("brand"),
        rng.weighted_choice("discount_type", DISCOUNT_TYPE_WEIGHTS).alias(
            "discount_type"
        ),
    )
    random_region = rng.choice("region", config.region_names)
    random_channel = rng.weighted_choice("channel", config.label_weights("channel"))
    budget = round_half_even(rng.uniform("budget", 20_000_000, 900_000_000))
    columns = {
        "promo_id": format_id("PROMO", col("year"), zero_pad(col("index") + 1, 3)),
        "promo_name": rng.choice("promo_name", config.labels("promo_name")),
        "end_date": rng.date_after("duration", "start_date", 5, 39),
        "region": rng.mixture("all_regions", 0.34, ALL, random_region),
        "discount_value": draw_discount_value(rng, "discount_type"),
        "target_channel": rng.mixture("all_channels", 0.35, ALL, random_channel),
        "target_brand": rng.mixture("own_brand", 0.8, col("brand"), ALL),
        "units_moved": rng.integer("units_moved", 5_000, 799_999),
        "budget_cop": rng.mixture("has_budget", 0.8, budget),
    }
    return _conform_to_schema(promotions.withColumns(columns), schemas.PROMOTIONS)


def generate_kpis(
    sales: DataFrame,
    centers: DataFrame,
    config: Configuration,
    period: Period,
    seed: int,
) -> DataFrame:
    """Generate the regional KPI table, with actual totals where sales exist and random ones elsewhere.

    The other five metrics are always random. Growth is null in the period's first calendar year.
    """
    rng = RandomColumns(seed, schemas.KPIS, star.KPI_KEY)
    random_revenue = col("total_units") * rng.uniform("price", *WHOLESALE_PRICE)
    fallback_totals = {
        "total_orders": rng.integer("orders", 200, 899),
        "total_units": truncate(
            col("total_orders") * rng.uniform("units_per_order", 60, 140)
        ),
        "total_revenue_cop": round_half_even(random_revenue),
    }
    rollup = build_daily_rollup(
        sales, centers, config.region_names, period, fallback_totals
    )
    random_growth = round_half_even(rng.normal("growth", 0.05, 0.06), 4)
    columns = {
        "row_id": _grid_row_id(
            list_index("region", config.region_names), "kpi_date", period
        ),
        "fill_rate_pct": round_half_even(draw_fill_rate(rng), 3),
        "osa_pct": round_half_even(
            rng.normal("on_shelf", 0.92, 0.05, clip=(0.65, 1.0)), 3
        ),
        "active_pos": rng.integer("active_pos", 3_000, 44_999),
        "new_pos": rng.integer("new_pos", 20, 499),
        "yoy_revenue_growth": when(
            F.year("kpi_date") > period.start.year, random_growth
        ),
    }
    return _conform_to_schema(rollup.withColumns(columns), schemas.KPIS)


def draw_position(rng: RandomColumns, bbox: Column) -> dict[str, Column]:
    """Sample ``latitude`` and ``longitude`` uniformly in a bounding box, rounded to six decimals."""
    return {
        "latitude": round_half_even(
            rng.uniform("latitude", bbox["lat_min"], bbox["lat_max"]), 6
        ),
        "longitude": round_half_even(
            rng.uniform("longitude", bbox["lon_min"], bbox["lon_max"]), 6
        ),
    }


def draw_fill_rate(rng: RandomColumns) -> Column:
    """Sample a fill rate (fraction of demand served) from a clipped normal distribution."""
    return rng.normal("fill_rate", 0.94, 0.04, clip=(0.70, 1.0))


def draw_discount_value(rng: RandomColumns, discount_type: str) -> Column:
    """Sample one of the ``DISCOUNT_VALUES`` for the type in the column named by ``discount_type``."""
    return rng.conditional_choice(
        "discount_value", discount_type, DISCOUNT_VALUES, "double"
    )


def _generate_block_rows(
    spark: SparkSession, blocks: list[dict], fields: StructType
) -> DataFrame:
    """Generate ``size`` rows per block, with a 0-based per-block ``index`` and a global ``row_id``."""
    offsets = list(accumulate((block["size"] for block in blocks), initial=0))
    records = [{**block, "before": offset} for block, offset in zip(blocks, offsets)]
    schema = StructType([*fields, *struct_of(size=LONG, before=LONG)])
    num_partitions = get_generator_task_count(spark, offsets[-1])
    df = expand_by_count(
        local_table(spark, records, schema), "size", "index", num_partitions
    )
    return df.withColumn("row_id", col("before") + col("index") + 1)


def _grid_row_id(entity_index: Column, day: str, period: Period) -> Column:
    """Return the 1-based row number in a dense grid ordered by entity, then day."""
    return (
        entity_index * period.days + days_between(date_literal(period.start), day) + 1
    )


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Conform ``df`` to the table's declared schema, omitting ``loaded_at``, which generated rows lack."""
    return df.to(
        StructType([f for f in schemas.SCHEMAS[table] if f.name != "loaded_at"])
    )
