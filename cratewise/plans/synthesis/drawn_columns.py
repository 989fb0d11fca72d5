"""Jobs that add seeded random columns to the input tables for data masking or what-if analysis.

A row's random values depend only on the seed and its ``row_id``, so they are stable when the table
is reordered, repartitioned or appended to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cratewise.functions.draws import DEFAULT_SEED, RandomColumns
from cratewise.functions.lookups import map_lookup
from cratewise.operators.joins import lookup_join
from cratewise.operators.sampling import assign_random_parents
from cratewise.plans import star
from cratewise.plans.synthesis import tables
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import ALL, PURCHASE_PERIOD


def gen_keyed_columns(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one independent value from each type of distribution for every purchase."""
    rng = _row_draws(seed, "keyed_columns")
    price = rng.uniform("price", *tables.OUTLET_PRICE)
    return Dataset(spark, data_dir).purchases.select(
        "row_id",
        (col("units_purchased") * price).alias("ticket_draw"),
        rng.integer("sku_count", 1, 11).alias("sku_draw"),
        tables.draw_fill_rate(rng).alias("rate_draw"),
        rng.bernoulli("flag", 0.28).alias("flag_draw"),
        rng.weighted_choice("type", tables.DISCOUNT_TYPE_WEIGHTS).alias("type_draw"),
        rng.mixture("own_brand", 0.8, col("brand"), ALL).alias("brand_draw"),
        rng.date_after("date", "activity_date", 5, 39).alias("date_draw"),
    )


def redraw_positions(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample center coordinates uniformly in the region's bounding box; null for unconfigured regions."""
    dataset = Dataset(spark, data_dir)
    coordinates = tables.draw_position(
        _row_draws(seed, "positions"), dataset.config.box_of("region")
    )
    return dataset.centers.select("row_id", "dc_id", "region").withColumns(coordinates)


def redraw_quantities(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a uniform unit count (6 to 239) and SKU count (1 to 11) for every purchase."""
    rng = _row_draws(seed, "quantities")
    return Dataset(spark, data_dir).purchases.select(
        "row_id",
        "pos_id",
        rng.integer("units", 6, 239).alias("units_purchased"),
        rng.integer("sku_count", 1, 11).alias("sku_count"),
    )


def redraw_fill_rates(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a Gaussian fill rate for every sales report and apply 8% Gaussian noise to its revenue."""
    rng = _row_draws(seed, "fill_rates")
    return Dataset(spark, data_dir).sales.select(
        "row_id",
        "dc_id",
        tables.draw_fill_rate(rng).alias("fill_rate_pct"),
        (col("revenue_cop") * rng.normal("noise", 1, 0.08)).alias("revenue_cop"),
    )


def redraw_promo_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    probability: float = 0.28
) -> DataFrame:
    """Assign every purchase a random promotion flag, as a placebo control for the real flags."""
    flag = _row_draws(seed, "promo_flags").bernoulli("flag", probability)
    return Dataset(spark, data_dir).purchases.select(
        "row_id", "pos_id", flag.alias("promo_applied")
    )


def redraw_assortment(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a channel and a brand for every purchase using the configured weights."""
    dataset = Dataset(spark, data_dir)
    rng = _row_draws(seed, "assortment")
    return dataset.purchases.select(
        "row_id",
        "pos_id",
        rng.weighted_choice("channel", dataset.config.label_weights("channel")).alias(
            "channel"
        ),
        rng.weighted_choice("brand", dataset.config.brand_weights).alias("brand"),
    )


def draw_discount_offers(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a discount type for every purchase, then a value conditional on that type."""
    rng = _row_draws(seed, "discount_offers")
    discount_type = rng.weighted_choice("discount_type", tables.DISCOUNT_TYPE_WEIGHTS)
    offers = Dataset(spark, data_dir).purchases.select(
        "row_id", "pos_id", discount_type.alias("discount_type")
    )
    return offers.withColumn(
        "discount_value", tables.draw_discount_value(rng, "discount_type")
    )


def redraw_categories(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED, noise: float = 0.1
) -> DataFrame:
    """Assign every purchase its brand's category or, with probability ``noise``, a random category."""
    dataset = Dataset(spark, data_dir)
    rng = _row_draws(seed, "categories")
    random_category = rng.choice("any_category", dataset.config.labels("category"))
    brand_category = map_lookup("brand", dataset.config.brand_categories)
    category = rng.mixture("is_noise", noise, random_category, brand_category)
    return dataset.purchases.select("row_id", "brand", category.alias("category"))


def draw_closures(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a closure per center that starts on a uniformly sampled date and ends 5 to 39 days later."""
    rng = _row_draws(seed, "closures")
    start_date = rng.date_in("start_date", PURCHASE_PERIOD).alias("start_date")
    closures = Dataset(spark, data_dir).centers.select("row_id", "dc_id", start_date)
    return closures.withColumn(
        "end_date", rng.date_after("duration", "start_date", 5, 39)
    )


def redraw_suppliers(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign every purchase a supplier sampled uniformly from the center ids that have a region."""
    dataset = Dataset(spark, data_dir)
    suppliers = tables.select_selling_centers(dataset.centers, share=1.0).drop("region")
    purchases = dataset.purchases.select("row_id", "pos_id")
    return assign_random_parents(
        purchases, suppliers, "center_no", _row_draws(seed, "suppliers")
    )


def redraw_orders(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a seasonal order count for every dated sales report around its center's regional baseline."""
    dataset = Dataset(spark, data_dir)
    center_regions = star.get_latest_centers(dataset.centers, "region")
    base_orders = map_lookup(
        "region",
        dataset.config.by_region("base_orders"),
        "bigint",
        default=tables.FALLBACK_BASE_ORDERS,
    )
    reports = lookup_join(
        star.filter_dated_sales(dataset.sales), center_regions, ["dc_id"], "left"
    )
    reports_with_baseline = reports.select(
        "row_id", *star.REPORT_KEY, base_orders.alias("base_orders")
    )
    rng = _row_draws(seed, "orders")
    orders = rng.seasonal_count("orders", "base_orders", "sale_date", tables.DEMAND)
    return reports_with_baseline.withColumn("orders_delivered", orders)


def _row_draws(seed: int, scope: str) -> RandomColumns:
    return RandomColumns(seed, scope, ["row_id"])
