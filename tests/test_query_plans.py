"""Tests for the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from cratewise.jobs import discover_jobs
from cratewise.plans.star import get_latest_reports
from tests.support import executed_plan

JOBS = discover_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "dq_not_null",
        "dq_canonical_case",
        "dq_range",
        "gen_keyed_columns",
        "plant_null_dates",
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, sample_dir, name):
    assert "Exchange" not in executed_plan(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["center_revenue_ranking", "sample_exact_k_where"])
def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", executed_plan(JOBS[name](spark, sample_dir))
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    plan = executed_plan(JOBS["filter_not_null"](spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(sale_date\)", plan)


def test_report_deduplication_prunes_unused_columns(spark, sample_dir):
    plan = executed_plan(JOBS["dq_revenue_impact"](spark, sample_dir))
    [scanned_columns] = re.findall(r"FileScan parquet \[([^]]*)\]", plan)
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "row_id",
        "sale_date",
        "dc_id",
        "units_sold",
        "revenue_cop",
    ]


def test_get_latest_reports_does_not_sort(sample):
    assert "Sort" not in executed_plan(get_latest_reports(sample.sales))


def test_seasonal_fit_shuffles_once_by_day_and_once_by_center(spark, sample_dir):
    assert (
        executed_plan(JOBS["demand_seasonal_profile"](spark, sample_dir)).count(
            "Exchange"
        )
        == 2
    )


def test_documents_are_parsed_once(spark, sample_dir):
    assert (
        executed_plan(JOBS["track_lookup"](spark, sample_dir)).count("from_json") == 1
    )
