"""Tests for the lapse model on a holdout period and for the outlet segmentation invariants."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from cratewise.plans.outlets.lapse import outlet_lapse_risk
from cratewise.plans.outlets.segments import outlet_segments
from cratewise.sources.dataset import Dataset
from tests.awkward_tables import with_row_ids
from tests.distributions import days_after
from tests.support import collect_sorted_tuples

CUTOFF = date(2026, 3, 14)


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_lapse_risk_outperforms_recency_baseline_and_is_calibrated(
    spark, sample_dir, sample
):
    purchases = sample.purchases.toPandas().dropna(subset="activity_date")
    last_seen = (
        purchases[purchases.activity_date <= CUTOFF]
        .groupby("pos_id")
        .activity_date.max()
    )
    retained_ids = purchases.pos_id[
        days_after(purchases.activity_date, CUTOFF).between(1, 30)
    ]

    result = outlet_lapse_risk(spark, sample_dir).toPandas().set_index("pos_id")
    assert result.recency_days.to_dict() == (-days_after(last_seen, CUTOFF)).to_dict()
    assert (
        result.lapsed != result.index.isin(retained_ids)
    ).all() and result.risk.between(0, 1).all()
    assert area_under_curve(result.risk, result.lapsed) > area_under_curve(
        result.recency_days, result.lapsed
    )
    assert abs(result.risk.mean() - result.lapsed.mean()) <= 0.05


def test_purchases_after_cutoff_do_not_leak_into_lapse_risk(
    spark, sample_dir, sample, data_folder
):
    history = (
        sample.purchases.where(f"activity_date <= DATE '{CUTOFF}'")
        .toArrow()
        .to_pylist()
    )
    full_scores, truncated_scores = (
        dict(outlet_lapse_risk(spark, data_dir).select("pos_id", "risk").collect())
        for data_dir in (sample_dir, data_folder(fact_pos_activity=history[::-1]))
    )
    assert len(set(full_scores.values())) > 1 and full_scores == pytest.approx(
        truncated_scores, abs=1e-9
    )


def test_lapse_risk_defaults_to_one_half_without_history(spark, data_folder):
    data_dir = data_folder(
        fact_pos_activity=with_row_ids([{"pos_id": "new", "activity_date": CUTOFF}])
    )
    assert collect_sorted_tuples(outlet_lapse_risk(spark, data_dir)) == [
        ("new", 0, True, 0.5)
    ]


def test_lapse_risk_equals_base_rate_for_identical_training_histories(
    spark, data_folder
):
    def make_purchase(outlet, days_before_cutoff):
        return {
            "pos_id": outlet,
            "activity_date": CUTOFF - timedelta(days=days_before_cutoff),
        }

    purchases = [
        *(make_purchase(outlet, 30) for outlet in "abcd"),
        make_purchase("a", 1),
    ]
    predictions = outlet_lapse_risk(
        spark, data_folder(fact_pos_activity=with_row_ids(purchases))
    ).collect()
    assert [row.risk for row in predictions] == pytest.approx([0.75] * 4)


def validate_segments(spark, data_dir):
    """Assert the segmentation invariants and return the fraction of brand mix variance left unexplained."""
    dataset = Dataset(spark, data_dir)
    purchases = dataset.purchases.toPandas()
    valid_purchases = purchases[purchases.brand.isin(dataset.config.brand_names)]
    brand_counts = pd.crosstab(valid_purchases.pos_id, valid_purchases.brand)
    brand_mixes = brand_counts.div(brand_counts.sum(axis=1), axis=0)

    result = (
        outlet_segments(spark, data_dir).toPandas().set_index("pos_id").sort_index()
    )
    assert result.purchases.to_dict() == brand_counts.sum(axis=1).to_dict()
    centroids = brand_mixes.groupby(result.segment).mean()
    assert list(centroids.index) == list(
        range(min(5, len(brand_mixes.drop_duplicates())))
    )
    sq_distances = ((brand_mixes.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.segment]
    np.testing.assert_allclose(
        result.squared_distance, assigned_sq_distances, atol=1e-12
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.99
    assert result.segment.groupby(brand_mixes.apply(tuple, axis=1)).nunique().max() == 1
    return (
        assigned_sq_distances.sum()
        / ((brand_mixes - brand_mixes.mean()) ** 2).to_numpy().sum()
    )


def test_segments_explain_brand_mix_variance(spark, sample_dir, awkward_dir):
    assert validate_segments(spark, sample_dir) <= 0.7
    assert validate_segments(spark, awkward_dir) <= 0.7


@pytest.mark.parametrize("distinct_mixes", [2, 5])
def test_rare_brand_mixes_get_separate_segments_up_to_segment_limit(
    spark, data_folder, distinct_mixes
):
    outlet_brands = [(f"plain {i}", "Ámbar") for i in range(300)]
    for tea_count in range(1, distinct_mixes):
        outlet_brands += [
            (f"rare {tea_count}", "Ámbar"),
            *[(f"rare {tea_count}", "Té Ñu")] * tea_count,
        ]
    purchases = with_row_ids(
        {"pos_id": outlet, "brand": brand} for outlet, brand in outlet_brands
    )
    assert validate_segments(spark, data_folder(fact_pos_activity=purchases)) < 1e-12


@pytest.mark.parametrize("job", [outlet_lapse_risk, outlet_segments])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
