"""Brand market share, outlet reach and co-purchase affinity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from cratewise.functions.bitsets import collect_bitset, bitset_to_array, union_bitsets
from cratewise.functions.lookups import list_lookup, list_index
from cratewise.functions.numbers import sum_money
from cratewise.functions.text import match_ignore_case
from cratewise.operators.baskets import count_item_pairs
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import ALL, OTHER

_MARKET_KEYS = ("region", "channel")


def brand_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's value share and outlet reach per market.

    A market is a region and channel pair, either of which may be ``ALL``. Values are matched
    case-insensitively against the config, and unmatched values are grouped as ``OTHER``.
    """
    dataset = Dataset(spark, data_dir)
    dimension_labels = {
        "region": dataset.config.region_names,
        "channel": dataset.config.labels("channel"),
        "brand": dataset.config.brand_names,
    }
    # Encode each label as its list index; index len(labels) represents OTHER.
    encoded_df = dataset.purchases.withColumns(
        {
            name: coalesce(
                list_index(match_ignore_case(name, labels), labels), lit(len(labels))
            )
            for name, labels in dimension_labels.items()
        }
    )
    values_df = encoded_df.groupBy(*dimension_labels).agg(
        sum_money("ticket_value_cop").alias("value_cop")
    )
    market_values_df = values_df.cube(*dimension_labels).agg(
        sum_money("value_cop").alias("value_cop")
    )
    market_outlets_df = _count_outlets_per_market(
        encoded_df, brands=len(dimension_labels["brand"]) + 1
    )
    metrics_df = (
        market_values_df.unionByName(market_outlets_df, allowMissingColumns=True)
        .groupBy(*dimension_labels)
        .agg(F.max("value_cop").alias("value_cop"), F.sum("outlets").alias("outlets"))
    )

    market_totals = when(col("brand").isNull(), struct("value_cop", "outlets"))
    with_totals_df = metrics_df.withColumn(
        "market", F.max(market_totals).over(Window.partitionBy(*_MARKET_KEYS))
    )
    decoded_columns = (
        coalesce(list_lookup(name, [*labels, OTHER], "string"), lit(ALL)).alias(name)
        for name, labels in dimension_labels.items()
    )
    return with_totals_df.filter(col("brand").isNotNull()).select(
        *decoded_columns,
        "value_cop",
        try_divide("value_cop", "market.value_cop").alias("value_share"),
        "outlets",
        try_divide("outlets", "market.outlets").alias("outlet_reach"),
    )


def brand_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each pair of brands bought by the same outlet on the same day."""
    dataset = Dataset(spark, data_dir)
    dated_df = dataset.purchases.filter(col("activity_date").isNotNull())
    pairs_df = count_item_pairs(
        dated_df, ["pos_id", "activity_date"], "brand", dataset.config.brand_names
    )
    observed = col("baskets_both").cast("double") * col("baskets")
    expected = col("baskets_a").cast("double") * col("baskets_b")
    return pairs_df.withColumn("lift", observed / expected).drop("baskets")


def brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases and case variants of each lowercased brand name."""
    purchases_df = Dataset(spark, data_dir).purchases.filter(col("brand").isNotNull())
    variant_counts_df = purchases_df.groupBy("brand").count()
    return variant_counts_df.groupBy(lower("brand").alias("lower_brand")).agg(
        count("*").alias("spellings"), F.sum("count").alias("purchases")
    )


def _count_outlets_per_market(encoded_df: DataFrame, brands: int) -> DataFrame:
    """Return partial counts that sum to the distinct ``outlets`` per market and brand.

    Null keys mark subtotals. Each outlet's brands are shuffled as one bitset per market instead of
    one row per brand and subtotal.
    """
    outlet_brands_df = encoded_df.groupBy("pos_id", *_MARKET_KEYS).agg(
        collect_bitset("brand", brands).alias("bits")
    )
    grouping_sets = [
        ["pos_id", *columns] for columns in (_MARKET_KEYS, ["region"], ["channel"], [])
    ]
    market_bitsets_df = outlet_brands_df.groupingSets(
        grouping_sets, "pos_id", *_MARKET_KEYS
    ).agg(union_bitsets("bits", brands).alias("bits"))
    bitset_counts_df = market_bitsets_df.groupBy(*_MARKET_KEYS, "bits").agg(
        count("*").alias("outlets")
    )
    brands_with_subtotal = array_append(
        bitset_to_array("bits", brands), lit(None).cast("int")
    )
    return bitset_counts_df.select(
        *_MARKET_KEYS, explode(brands_with_subtotal).alias("brand"), "outlets"
    )
