"""Tests that sketch estimates stay within their stated error bounds of the exact values."""

import pandas as pd
import pytest

from cratewise.plans.sketches import estimates
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import PURCHASES
from tests.support import sample_folder


@pytest.fixture(params=["large sample", "awkward", "empty"])
def folder(request, awkward_dir, empty_dir):
    return {"awkward": awkward_dir, "empty": empty_dir}.get(
        request.param
    ) or sample_folder("sf0.1")


@pytest.fixture
def purchases(folder):
    return pd.read_parquet(f"{folder}/{PURCHASES}.parquet")


def test_distinct_outlet_counts_are_estimated_from_stored_sketches(
    spark, folder, purchases
):
    regions = Dataset(spark, folder).config.region_names
    activity = purchases[purchases.region.isin(regions)].dropna(subset="activity_date")
    activity = activity[["region", "pos_id"]].assign(
        month=activity.activity_date.astype(str).str[:7]
    )
    activity = pd.concat([activity, activity.assign(region="ALL")])
    exact_counts = (
        pd.concat([activity, activity.assign(month="ALL")])
        .groupby(["region", "month"])
        .pos_id.nunique()
    )

    result_df = estimates.approx_active_outlets(spark, folder)
    estimated_counts = {
        (region, month): outlet_count
        for region, month, outlet_count in result_df.collect()
    }
    assert estimated_counts == pytest.approx(exact_counts.to_dict(), rel=0.03)
    assert not any(PURCHASES in path for path in result_df.inputFiles())


def test_quantiles_are_observed_values_within_rank_error(spark, folder, purchases):
    config = Dataset(spark, folder).config
    is_valid = purchases.channel.isin(config.labels("channel")) & purchases.brand.isin(
        config.brand_names
    )
    groups = (
        purchases[is_valid]
        .dropna(subset="ticket_value_cop")
        .groupby(["channel", "brand"])
    )
    result = estimates.approx_ticket_quantiles(spark, folder).collect()
    assert {
        (row.channel, row.brand): row.purchases for row in result
    } == groups.size().to_dict()
    for row in result:
        values = groups.get_group((row.channel, row.brand)).ticket_value_cop
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values == estimate).any()
            assert (
                (values < estimate).mean() - 0.002
                <= quantile
                <= (values <= estimate).mean() + 0.002
            )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(
    spark, folder, purchases
):
    result = estimates.approx_heavy_keys(spark, folder).toPandas()
    for column in ("dc_id", "pos_id"):
        exact_counts = purchases[column].value_counts()
        estimated_counts = (
            result[result.column_name == column].set_index("key_value").estimated_rows
        )
        required, allowed = (
            set(exact_counts.index[exact_counts >= share * len(purchases)])
            for share in (1e-3, 5e-4)
        )
        assert required <= set(estimated_counts.index) <= allowed
        assert (
            (estimated_counts - exact_counts[estimated_counts.index]).abs()
            <= 0.00025 * len(purchases)
        ).all()
