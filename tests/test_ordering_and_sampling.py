"""Tests for exact row numbering, fractional limits and sampling against a single-partition sort."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc_nulls_last, col, count_if, row_number

from cratewise.functions.draws import RandomColumns
from cratewise.operators import sampling
from cratewise.operators.ordering import (
    with_running_total,
    take_earliest_fraction,
    floor_fraction,
    number_within_groups,
)
from cratewise.operators.sampling import (
    ShortfallPolicy,
    InsufficientRowsError,
    sample_exactly,
)
from cratewise.plans.extracts.samples import sample_exact_k, sample_exact_k_where
from cratewise.sources.dataset import Dataset
from tests.distributions import assert_share
from tests.support import (
    MANY_PARTITIONS,
    NO_BROADCASTS,
    assert_same_rows,
    settings,
    collect_sorted_tuples,
)

DRAWS = RandomColumns(42, "test", ["id"])


def sorted_sample(df, size):
    rank = row_number().over(Window.orderBy(DRAWS.ticket("sample")))
    return df.withColumn("sample_rank", rank).where(col("sample_rank") <= size)


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "id", "IF(id % 3 = 0, 5, nullif(id % 50, 7)) AS key"
    )
    expected_df = df.withColumns(
        {
            "within": row_number().over(Window.partitionBy("key").orderBy("id")),
            "overall": row_number().over(Window.orderBy(asc_nulls_last("key"), "id")),
        }
    )
    with settings(spark, NO_BROADCASTS | MANY_PARTITIONS):
        assert_same_rows(
            number_within_groups(df, "key", ["id"], "within", "overall"), expected_df
        )


def test_running_totals_accumulate_across_partitions(spark):
    with settings(spark, MANY_PARTITIONS):
        totals_df = with_running_total(spark.range(1, 1001), ["id"], "id")
    assert collect_sorted_tuples(totals_df) == [
        (n, n, n * (n + 1) / 2, 500_500) for n in range(1, 1001)
    ]


def test_floor_fraction_is_exact_and_validates_range():
    assert [floor_fraction(count, 0.7) for count in (35, 90, 0)] == [24, 63, 0]
    with pytest.raises(ValueError, match="from 0 to 1"):
        floor_fraction(10, 70)


@pytest.mark.parametrize(
    "fraction, ids", [(0, []), (0.2, [4]), (0.8, [1, 3, 4, 5]), (1, [1, 2, 3, 4, 5])]
)
def test_take_earliest_fraction_handles_ties_and_null_dates(spark, fraction, ids):
    dates = [None, None, date(2026, 1, 2), date(2026, 1, 1), date(2026, 1, 1)]
    df = spark.createDataFrame(list(enumerate(dates, start=1)), "id long, day date")
    assert [
        row[0]
        for row in collect_sorted_tuples(
            take_earliest_fraction(df, fraction, "day", ["id"])
        )
    ] == ids


@pytest.mark.parametrize("size", [0, 1, 45_000, 59_999, 60_000])
def test_sample_matches_global_sort_regardless_of_partitioning(spark, size):
    df = spark.range(60_000)
    assert_same_rows(
        sample_exactly(df.repartition(3), size, DRAWS), sorted_sample(df, size)
    )


@pytest.mark.parametrize(
    "limit", [("_MAX_COLLECTED_TICKETS", 400), ("_BRACKET_DEVIATIONS", 1)]
)
def test_sample_cutoffs_are_exact_when_multiple_scans_are_needed(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(sampling, *limit)
    df = spark.range(20_000)
    requests = [
        sampling.SampleRequest(DRAWS.ticket(str(n)), 20_000, 400 * n)
        for n in range(1, 13)
    ]
    cutoffs = sampling.find_sample_cutoffs(df, requests)
    sample_sizes = df.agg(*(count_if(cutoff.picked) for cutoff in cutoffs)).first()
    assert list(sample_sizes) == [request.size for request in requests]


def test_shortfall_policy_applies_when_too_few_rows_are_eligible(spark):
    def draw_sample(policy):
        return sample_exactly(
            spark.range(9), 5, DRAWS, where=col("id") < 4, on_short=policy
        )

    assert (
        draw_sample(ShortfallPolicy.TAKE_ALL).count(),
        draw_sample(ShortfallPolicy.SKIP).count(),
    ) == (4, 0)
    with pytest.raises(InsufficientRowsError, match="only 4"):
        draw_sample(ShortfallPolicy.FAIL)


def test_sample_exactly_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique"):
        sample_exactly(spark.range(100).selectExpr("id % 2 AS id"), 10, DRAWS)


def test_purchase_sample_is_proportional_and_depends_on_seed(spark, sample_dir, sample):
    purchases = sample.purchases.toPandas().set_index("row_id")
    sampled = sample_exact_k(spark, sample_dir).toPandas().set_index("row_id")
    sample_size = len(purchases) // 10
    assert sampled.index.is_unique and sorted(sampled.sample_rank) == list(
        range(1, sample_size + 1)
    )
    passthrough_columns = ["activity_date", "pos_id", "dc_id"]
    assert sampled[passthrough_columns].equals(
        purchases.loc[sampled.index, passthrough_columns]
    )

    in_busiest_center = purchases.dc_id == purchases.dc_id.mode()[0]
    in_first_half = purchases.index.to_series() < purchases.index.to_series().median()
    for subset in (sampled, sampled[sampled.sample_rank <= sample_size // 2]):
        for mask in (in_busiest_center, in_first_half):
            assert_share(mask.loc[subset.index], mask.mean())
    reseeded_sample = sample_exact_k(spark, sample_dir, seed=1).toPandas()
    assert_share(reseeded_sample.row_id.isin(sampled.index), 0.1)


def test_audit_samples_five_rows_per_center_with_enough_eligible_rows(
    spark, sample_dir, sample
):
    purchases = sample.purchases.toPandas()
    eligible = purchases[
        purchases.promo_applied.eq(True) & (purchases.units_purchased >= 1)
    ]
    eligible_counts = eligible.groupby("dc_id").size()
    sampled = sample_exact_k_where(spark, sample_dir).toPandas()
    ranks = sampled.groupby("dc_id").sample_rank.apply(sorted)
    assert ranks.to_dict() == dict.fromkeys(
        eligible_counts[eligible_counts >= 5].index, [1, 2, 3, 4, 5]
    )
    assert (
        sampled.eligible_rows.equals(sampled.dc_id.map(eligible_counts))
        and sampled.row_id.is_unique
    )

    rank_in_center = eligible.groupby("dc_id").row_id.rank()
    matched = sampled.merge(
        eligible.assign(place=rank_in_center), on=["row_id", "dc_id", "pos_id"]
    )
    assert len(matched) == len(sampled)
    midpoint = matched.eligible_rows // 2
    assert_share(matched.place <= midpoint, (midpoint / matched.eligible_rows).mean())


def test_audit_supports_take_all_and_fail_shortfall_policies(spark, awkward_dir):
    eligibility_filter = "promo_applied AND units_purchased >= 1 AND dc_id IS NOT NULL"
    sampled_df = sample_exact_k_where(
        spark, awkward_dir, size=900, on_short=ShortfallPolicy.TAKE_ALL
    )
    assert (
        sampled_df.count()
        == Dataset(spark, awkward_dir).purchases.where(eligibility_filter).count()
    )
    with pytest.raises(InsufficientRowsError):
        sample_exact_k_where(
            spark, awkward_dir, size=900, on_short=ShortfallPolicy.FAIL
        )
