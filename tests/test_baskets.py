"""Tests for item pair counts when the catalog bitmask spans multiple 64-bit words."""

from cratewise.operators.baskets import count_item_pairs
from tests.support import collect_sorted_tuples


def test_counts_pairs_across_bitmask_word_boundary(spark):
    catalog = [f"{i:03d}" for i in range(130)]
    purchases = [
        (1, "063"),
        (1, "064"),
        (1, "064"),
        (2, "063"),
        (2, "064"),
        (2, "129"),
        (3, "000"),
        (4, "?"),
    ]
    df = spark.createDataFrame(purchases, "basket int, item string")
    assert collect_sorted_tuples(count_item_pairs(df, ["basket"], "item", catalog)) == [
        ("063", "064", 2, 2, 2, 3),
        ("063", "129", 1, 2, 1, 3),
        ("064", "129", 1, 2, 1, 3),
    ]
