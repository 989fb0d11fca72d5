"""Tests for joins and per-key operators, with and without a hot key covering a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from cratewise.operators.dedup import keep_last, with_key_aggregates
from cratewise.operators.joins import (
    expand_by_count,
    fill_gaps,
    lookup_join,
    lookup_with_default,
)
from cratewise.operators.rows import update_where
from cratewise.operators.skew import find_hot_keys
from tests.support import (
    MANY_PARTITIONS,
    NO_BROADCASTS,
    assert_same_rows,
    executed_plan,
    settings,
    collect_sorted_tuples,
)

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame: a third of the rows have key 0, a sixth have a null key, and the rest share 1,000 keys."""
    with settings(spark, NO_BROADCASTS | MANY_PARTITIONS):
        key_expr = (
            "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 1000 END AS key"
        )
        yield spark.range(ROW_COUNT).selectExpr("id AS row_id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(-1, 900).selectExpr("nullif(id, -1) AS key", "id * 2 AS label")


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert find_hot_keys(skewed, ["row_id"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert_same_rows(
        lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_keys_and_supports_null_safe_matching(
    skewed, lookup
):
    joined_df = lookup_join(skewed, lookup, ["key"], "left", nulls_match=True)
    assert max_partition_size(joined_df) < ROW_COUNT / 4
    assert joined_df.filter("key IS NULL AND label = -2").count() == ROW_COUNT / 6


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_on_spread_by_column_scans_fact_table_once(
    spark, skewed, lookup, tmp_path, scans, how
):
    skewed.write.parquet(str(tmp_path / "facts"))
    facts_df = spark.read.parquet(str(tmp_path / "facts"))
    joined_df = lookup_join(facts_df, lookup, ["key"], how, spread_by=["key"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup, "key", how).select(joined_df.columns)
    )
    assert scans == ["facts"]


def test_lookup_is_broadcast_only_within_threshold(spark, lookup):
    facts_df = spark.range(10**6).selectExpr("id AS row_id", "id AS key")
    assert "BroadcastHashJoin" in executed_plan(lookup_join(facts_df, lookup, ["key"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in executed_plan(lookup_join(facts_df, lookup, ["key"]))


def test_lookup_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, lookup, ["key"], "full")


def test_key_aggregates_match_window_aggregates_without_skew(skewed):
    aggregates = {"copies": count("*"), "last": F.max("row_id")}
    window_columns = {
        name: agg.over(Window.partitionBy("key")) for name, agg in aggregates.items()
    }
    result_df = with_key_aggregates(skewed, ["key"], **aggregates)
    assert_same_rows(result_df, skewed.withColumns(window_columns))
    assert max_partition_size(result_df.filter("copies > 0")) < ROW_COUNT / 4


def test_lookup_default_applies_to_unmatched_keys_but_not_null_values(spark):
    center_rows = [
        (1, "A", "north"),
        (2, "B", "north"),
        (3, "B", "south"),
        (4, "C", "west"),
        (5, "C", None),
    ]
    centers_df = keep_last(
        spark.createDataFrame(center_rows, "row_id long, id string, region string"),
        ["id"],
    )
    facts_df = spark.createDataFrame([("B",), ("C",), ("Z",), (None,)], "id string")
    assert collect_sorted_tuples(
        lookup_with_default(facts_df, centers_df, "id", {"region": "home"})
    ) == [
        (None, False, "home"),
        ("B", True, "south"),
        ("C", True, None),
        ("Z", False, "home"),
    ]


def test_fill_gaps_applies_chained_fallbacks_only_to_missing_rows(spark):
    totals_df = spark.createDataFrame(
        [(0, None, 5)], "id long, orders long, units long"
    )
    filled_df = fill_gaps(
        spark.range(2), totals_df, ["id"], {"orders": 3, "units": col("orders") * 10}
    )
    assert collect_sorted_tuples(filled_df) == [(0, None, 5, False), (1, 3, 30, True)]


def test_expand_by_count_assigns_contiguous_indexes_across_blocks(spark):
    parents_df = spark.createDataFrame(
        [(0,), (-3,), (None,), (1,), (250_001,)], "size long"
    )
    children_by_size = expand_by_count(parents_df, "size", "index", tasks=4).groupBy(
        "size"
    )
    summary_df = children_by_size.agg(
        count("*"), count_distinct("index"), F.min("index"), F.max("index")
    )
    assert collect_sorted_tuples(summary_df) == [
        (1, 1, 1, 0, 0),
        (250_001, 250_001, 250_001, 0, 250_000),
    ]


def test_expand_by_count_balances_partitions_for_equal_counts(spark):
    parents_df = spark.range(0, 8, 1, 1)
    assert (
        max_partition_size(expand_by_count(parents_df, lit(100), "index", tasks=4))
        == 200
    )


def test_update_where_evaluates_assignments_against_original_values(spark):
    df = spark.createDataFrame([(2, 1), (1, 2), (None, 1)], "low int, high int")
    swap = {"low": col("high"), "high": col("low")}
    updated_df = update_where(df, col("low") > col("high"), swap)
    assert collect_sorted_tuples(updated_df) == [(None, 1), (1, 2), (1, 2)]
