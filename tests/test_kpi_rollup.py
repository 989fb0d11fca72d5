"""Tests for the regional KPI rollup against hand-computed results."""

from datetime import date

from cratewise.functions.dates import Period
from cratewise.plans.kpis.regional import kpi_daily_rollup
from tests.awkward_tables import with_row_ids
from tests.support import collect_sorted_tuples

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def test_rollup_handles_duplicate_ids_ties_and_missing_days(spark, data_folder):
    centers = [
        ("A", "North"),
        ("A", "North"),
        ("B", "North"),
        ("B", "Súr"),
        ("C", None),
    ]
    reports = [
        (FIRST, "A", 1, 10, 2.0),
        (FIRST, "B", 1, 20, 3.0),
        (SECOND, "A", 2, 30, -1000.0),
        (None, "A", 9, 90, 900.0),
        (FIRST, "C", 5, 50, 500.0),
        (FIRST, "Z", 7, 70, 700.0),
    ]
    columns = ("sale_date", "dc_id", "orders_delivered", "units_sold", "revenue_cop")
    data_dir = data_folder(
        dim_distribution_centers=with_row_ids(
            {"dc_id": dc_id, "region": region} for dc_id, region in centers
        ),
        fact_daily_sales=with_row_ids(dict(zip(columns, report)) for report in reports),
    )
    for _ in range(2):
        kpi_daily_rollup(
            spark, data_dir, period=Period(FIRST, SECOND), namespace="by_hand"
        )
    assert collect_sorted_tuples(spark.table("by_hand.kpi_daily_rollup")) == [
        ("North", FIRST, 3, 2, 30, 5.0, 2.0, False),
        ("North", SECOND, 3, 2, 30, -1000.0, -500.0, False),
        ("O'West", FIRST, 0, 0, 0, 0.0, 0.0, True),
        ("O'West", SECOND, 0, 0, 0, 0.0, 0.0, True),
        ("Súr", FIRST, 1, 1, 20, 3.0, 3.0, False),
        ("Súr", SECOND, 1, 0, 0, 0.0, 0.0, True),
    ]
