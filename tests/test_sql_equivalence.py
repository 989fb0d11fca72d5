"""Tests that every job with an equivalent SQL query returns the same result as that query."""

import inspect

import pytest
from pyspark.sql import DataFrameWriter

from cratewise.jobs import discover_jobs, load_equivalent_sql
from tests.support import (
    MANY_PARTITIONS,
    NO_BROADCASTS,
    assert_matches_sql,
    executed_plan,
    settings,
)

JOBS = {name: job for name, job in discover_jobs().items() if load_equivalent_sql(job)}


@pytest.fixture(scope="module", params=JOBS)
def job(request):
    return JOBS[request.param]


@pytest.fixture
def check(spark, job, namespace):
    """Return a function that runs the job on a data directory and compares the result with its equivalent SQL.

    Jobs that accept a namespace run in an isolated one.
    """

    def run_and_compare(data_dir):
        job_kwargs = (
            {"namespace": namespace}
            if "namespace" in inspect.signature(job).parameters
            else {}
        )
        result_df = job(spark, data_dir, **job_kwargs)
        assert_matches_sql(result_df, load_equivalent_sql(job), data_dir)
        return result_df

    return run_and_compare


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written, since a job that writes its output returns only a scan."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def test_matches_sql_on_sample_tables(sample_dir, check):
    check(sample_dir)


def test_matches_sql_on_edge_cases_with_scalable_plans(
    spark, awkward_dir, check, written_plans
):
    with settings(spark, NO_BROADCASTS | MANY_PARTITIONS):
        result_df = check(awkward_dir)
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert not any(
            unscalable_operator in plan
            for plan in [*written_plans, executed_plan(result_df)]
        )


def test_matches_sql_on_empty_tables(empty_dir, check):
    check(empty_dir)
