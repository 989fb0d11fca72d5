"""Tests for KPIs, promotions, forecasts and course reports against hand-computed results."""

import json
from datetime import date

import pytest

from cratewise.plans.centers.performance import center_revenue_ranking
from cratewise.plans.courses.catalog import track_lookup
from cratewise.plans.courses.progress import track_progress, track_step_funnel
from cratewise.plans.demand.seasonal import demand_forecast
from cratewise.plans.kpis.per_center import (
    kpi_new_outlets,
    kpi_weighted_rate,
    kpi_yoy_growth,
)
from cratewise.plans.kpis.regional import kpi_active_outlets, margin_report
from cratewise.plans.promotions import effects
from cratewise.sources.schemas import (
    CENTERS,
    DOCUMENTS,
    PROMOTIONS,
    PURCHASES,
    SALES,
    TOGGLES,
)
from tests.awkward_tables import NAN, make_records
from tests.support import day

PROMOTION_TABLES = {
    PROMOTIONS: make_records(
        "promo_id start_date end_date region target_channel target_brand budget_cop",
        ("any", day(1), day(2), "ALL", "ALL", "ALL", 600),
        ("north", day(2), day(5), "North", "Kiosk", "ALL", NAN),
        ("inverted", day(5), day(1), "ALL", "ALL", "ALL", 50),
        ("untargeted", day(1), day(5), None, "ALL", "ALL", 50),
    ),
    PURCHASES: make_records(
        "activity_date dc_id region channel units_purchased ticket_value_cop promo_applied",
        (day(-27), "A", "Súr", "Kiosk", 140, 1, True),
        (day(1), "A", None, None, 10, 100, True),
        (day(2), "B", "North", "Kiosk", 30, None, None),
        (day(3), "B", "North", "Kiosk", -4, 7, False),
        (day(3), "B", "north", "Kiosk", 9, 9, False),
    ),
}
TRACKS = [
    {"id": "a", "title": "replaced", "steps": []},
    {"id": "a", "estimatedMinutes": 5, "steps": [{"id": f"s{n}"} for n in range(8)]},
    {"id": "b", "steps": [{"title": "untouched"}]},
]
COURSE_TABLES = {
    DOCUMENTS: make_records(
        "doc_id body", (1, json.dumps({"tracks": TRACKS})), (2, '{"tracks": [')
    ),
    TOGGLES: make_records(
        "toggle_id user_id doc_id track_id step_id",
        (1, 7, 1, "a", "s0"),
        (1, 7, 1, "a", "s0"),
        (2, 8, 1, "a", "s0"),
        (3, 8, 1, "a", "s0"),
        (4, None, 1, "a", "s1"),
        (5, 7, 2, "a", "s0"),
    ),
}


def test_fill_rates_are_weighted_by_orders(run):
    sales = make_records(
        "dc_id sale_date orders_delivered fill_rate_pct",
        ("A", day(1), 3, 0.5),
        ("A", day(1), 1, 1.5),
        ("A", day(31), 9, NAN),
        ("A", day(32), -2, 1),
        ("A", None, 9, 1),
    )
    assert run(kpi_weighted_rate, {SALES: sales}) == [
        ("A", day(1), 4, 0.75),
        ("A", day(32), 0, None),
    ]


def test_active_outlets_use_28_day_rolling_window(run):
    visits = [("North", "P", day(1))] * 2 + [
        ("North", "Q", day(2)),
        ("north", "R", day(2)),
        ("North", "S", None),
    ]
    rows = run(
        kpi_active_outlets,
        {PURCHASES: make_records("region pos_id activity_date", *visits)},
    )
    assert len(rows) == 3 * 195
    assert [row for row in rows if row[3]] == [
        ("North", day(1), 1, 1),
        ("North", day(2), 1, 2),
        *(("North", day(n), 0, 2) for n in range(3, 29)),
        ("North", day(29), 0, 1),
    ]


def test_new_outlets_are_counted_once_per_center(run):
    visits = [
        ("A", "P", day(5)),
        ("A", "P", day(1)),
        ("A", "Q", day(5)),
        ("B", "P", day(5)),
        (None, "P", day(1)),
    ]
    assert run(
        kpi_new_outlets,
        {PURCHASES: make_records("dc_id pos_id activity_date", *visits)},
    ) == [
        ("A", day(1), 1, 1),
        ("A", day(5), 1, 2),
        ("B", day(5), 1, 1),
    ]


def test_yoy_growth_compares_same_date_in_prior_year(run):
    days = [
        date(2023, 2, 28),
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 2, 29),
        date(2025, 2, 28),
    ]
    sales = make_records(
        "dc_id sale_date revenue_cop",
        *(("A", *report) for report in zip(days, (100, None, 200, -50, 9))),
    )
    assert [row[2:] for row in run(kpi_yoy_growth, {SALES: sales})] == [
        (100, None, None),
        (0, 100, -1),
        (150, 100, 0.5),
        (9, 0, None),
    ]


def test_margin_report_rolls_up_months_to_grand_total(run):
    sales = make_records(
        "dc_id sale_date revenue_cop discount_cop cogs_cop orders_cancelled orders_delivered returns_units units_sold",
        ("A", day(1), 999, 0, 0, 0, 0, 0, 0),
        ("A", day(1), 100, 10, 40, 1, 3, 2, 10),
        ("A", day(32), 300, None, 250, 0, 4, 0, 10),
        ("B", day(1), 0, 0, 20, 0, 0, 0, 0),
    )
    centers = make_records("dc_id region", ("A", "Súr"), ("A", "North"))
    assert run(margin_report, {SALES: sales, CENTERS: centers}) == [
        ("ALL", "ALL", 400, 80, 0.2, 0.125, 0.1),
        ("North", "2026-01", 100, 50, 0.5, 0.25, 0.2),
        ("North", "2026-02", 300, 50, 1 / 6, 0, 0),
        ("North", "ALL", 400, 100, 0.25, 0.125, 0.1),
        ("UNKNOWN", "2026-01", 0, -20, None, None, None),
        ("UNKNOWN", "ALL", 0, -20, None, None, None),
    ]


def test_revenue_ranking_returns_top_three_centers_with_previous_rank(run):
    january = [
        (name, day(1), revenue) for name, revenue in zip("ABCD", (30, 30, 35, 5))
    ]
    sales = make_records(
        "dc_id sale_date revenue_cop",
        *january,
        ("D", day(32), 8),
        ("E", day(32), 2),
        ("X", day(32), 99),
    )
    centers = make_records("dc_id region", *((name, "North") for name in "ABCDE"))
    assert [
        row[1:] for row in run(center_revenue_ranking, {SALES: sales, CENTERS: centers})
    ] == [
        (day(1), 1, "C", 35, 0.35, None),
        (day(1), 2, "A", 30, 0.3, None),
        (day(1), 3, "B", 30, 0.3, None),
        (day(32), 1, "D", 8, 0.8, 4),
        (day(32), 2, "E", 2, 0.2, None),
    ]


def test_forecast_equals_trend_times_weekday_factor(run):
    # Saturday to Monday 16 March give a flat trend of 20, and factors of 0.5, 2 and 0.5.
    orders = [
        ("A", date(2026, 3, n), value)
        for n, value in ((14, 10), (15, 40), (16, 10), (17, 26))
    ]
    rows = run(
        demand_forecast,
        {
            SALES: make_records(
                "dc_id sale_date orders_delivered", *orders, ("B", day(1), 5)
            )
        },
    )
    assert [row[2] for row in rows] == pytest.approx([20, 20, 20, 20, 10, 40, 10] * 4)
    assert [row[3:] for row in rows] == [(26, pytest.approx(6))] + [(None, None)] * 27


def test_purchase_is_attributed_to_every_matching_promotion(run):
    assert run(effects.promo_attribution, PROMOTION_TABLES) == [
        ("any", 2, 40, 100),
        ("inverted", 0, 0, 0),
        ("north", 2, 26, 7),
        ("untargeted", 0, 0, 0),
    ]


def test_uplift_uses_prior_four_weeks_as_baseline(run):
    assert run(effects.promo_uplift, PROMOTION_TABLES) == [
        ("any", 5, 20, 3, 30, 20),
        ("north", 0, 7.5, None, 30, None),
        ("untargeted", 0, 0, None, 0, None),
    ]


def test_promo_flags_are_audited_against_active_promotions(run):
    assert run(effects.promo_flag_audit, PROMOTION_TABLES) == [
        ("A", 1, 1, 0, 0, 1),
        ("B", 0, 0, 2, 1, 0),
    ]


def test_budgets_are_allocated_in_proportion_to_units(run):
    assert run(effects.promo_budget_by_center, PROMOTION_TABLES) == [
        ("A", 1, 150),
        ("B", 1, 450),
    ]


def test_track_lookup_returns_last_track_for_duplicate_id(run):
    matched, unmatched = run(track_lookup, COURSE_TABLES)
    assert (
        matched[:11] == (1, "a", True, 2, None, None, None, None, None, 5, None)
        and len(matched[11]) == 8
    )
    assert unmatched == (2, "a", False, *[None] * 10)


def test_progress_counts_odd_toggles_and_rounds_half_up(run):
    assert run(track_progress, COURSE_TABLES) == [
        (7, 1, "a", 1, 8, 13),
        (7, 2, "a", 1, 0, 0),
        (8, 1, "a", 0, 8, 0),
    ]


def test_funnel_includes_steps_without_toggles(run):
    assert run(track_step_funnel, COURSE_TABLES) == [
        (1, "a", 1, "s0", None, 2, 1, 0.5),
        *((1, "a", n + 1, f"s{n}", None, 2, 0, 0) for n in range(1, 8)),
        (1, "b", 1, None, "untouched", 0, 0, None),
    ]
