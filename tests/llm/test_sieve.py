"""Tests for the Bloom filter that reduces shuffle volume in joins."""

import pytest

from cratewise.llm import sieve


@pytest.mark.parametrize(("max_words", "most_passing"), [(1 << 20, 700), (1, 5000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(sieve, "_MAX_WORDS", max_words)
    df = spark.range(5000).selectExpr(
        "int(id) AS id", "'clash' AS word", "'clash' AS bits"
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in sieve.split_by_bloom_filter(df, spark.range(0, 5000, 10), "id")
    )
    assert (
        set(range(0, 5000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_passing
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(5000))
