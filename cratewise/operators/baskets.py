"""Basket co-occurrence counts for the items of a fixed catalog.

Individual baskets are never exploded into pairs. Each is encoded as a bitset of its items, and
identical bitsets are counted. Only the distinct item sets, whose number is bounded by the catalog,
are exploded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cratewise.functions.bitsets import collect_bitset, bitset_to_array
from cratewise.functions.lookups import list_lookup, list_index
from cratewise.sources.folders import materialize


def count_item_pairs(
    df: DataFrame, basket_keys: Sequence[str], item_col: str, catalog: Sequence[str]
) -> DataFrame:
    """Return one row per pair of co-occurring catalog items, with ``<item_col>_a < <item_col>_b``.

    ``baskets_both``, ``baskets_a`` and ``baskets_b`` count the baskets containing both items, the
    first item and the second item. ``baskets`` counts those containing any catalog item.
    """
    item_names = sorted(catalog)
    indexed = df.filter(col(item_col).isin(item_names)).withColumn(
        item_col, list_index(item_col, item_names)
    )
    bitsets = indexed.groupBy(*basket_keys).agg(
        collect_bitset(item_col, len(item_names)).alias("bits")
    )
    bitset_counts = bitsets.groupBy("bits").count()
    item_sets = materialize(
        bitset_counts.select(
            bitset_to_array("bits", len(item_names)).alias("items"), "count"
        )
    )

    exploded = item_sets.selectExpr("explode(items) AS a", "items", "count")
    item_counts = exploded.groupBy("a").agg(F.sum("count").alias("baskets_a"))
    pair_counts = (
        exploded.selectExpr("a", "explode(items) AS b", "count")
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("baskets_both"))
    )
    return (
        pair_counts.join(item_counts, "a")
        .join(item_counts.toDF("b", "baskets_b"), "b")
        .select(
            list_lookup("a", item_names, "string").alias(f"{item_col}_a"),
            list_lookup("b", item_names, "string").alias(f"{item_col}_b"),
            "baskets_both",
            "baskets_a",
            "baskets_b",
            item_sets.agg(F.sum("count")).scalar().alias("baskets"),
        )
    )
