"""Tests for calendar edge cases in the daily time series operators."""

from datetime import date, timedelta

from cratewise.operators.timeseries import distinct_days, with_prior_year
from tests.support import collect_sorted_tuples


def test_distinct_days_deduplicates_across_bucket_and_epoch_boundaries(spark):
    days = [
        date(1969, 10, 1) + timedelta(days=offset)
        for offset in (*range(200), 263, 20_000)
    ]
    df = spark.createDataFrame(
        [("A", day) for day in (*days[::-1], *days, None)], "id string, day date"
    )
    expected = [
        ("A", day, days[0], next_day) for day, next_day in zip(days, [*days[1:], None])
    ]
    assert collect_sorted_tuples(distinct_days(df, ["id"], "day")) == expected


def test_prior_year_maps_leap_day_to_feb_28_and_never_looks_up_feb_29(spark):
    days = [
        date(2023, 2, 28),
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2025, 2, 28),
        date(2027, 2, 28),
    ]
    df = spark.createDataFrame(
        [("A", day, n) for n, day in enumerate(days)], "id string, day date, n int"
    )
    result_df = with_prior_year(df, ["id"], "day", "n", "prior")
    assert [row[-1] for row in collect_sorted_tuples(result_df)] == [
        None,
        0,
        0,
        1,
        None,
    ]
