"""Tests for brand, center, outlet and data quality reports against hand-computed results on small inputs."""

import math
from datetime import date

from pytest import approx

from cratewise.plans.brands.markets import brand_affinity, brand_channel_mix
from cratewise.plans.centers.network import (
    center_nearest_backup,
    center_shared_territories,
)
from cratewise.plans.centers.performance import center_capacity_use
from cratewise.plans.demand.seasonal import demand_forecast_backtest
from cratewise.plans.demand.series import join_fill_gaps
from cratewise.plans.extracts.purchases import (
    join_lookup_default,
    join_semi,
    sequence_global,
)
from cratewise.plans.extracts.samples import limit_fraction
from cratewise.plans.kpis.regional import kpi_daily_measured
from cratewise.plans.outlets.directory import (
    dedup_keep_last,
    distinct_first_seen,
    outlet_center_history,
)
from cratewise.plans.outlets.loyalty import (
    outlet_cohort_retention,
    outlet_value_classes,
)
from cratewise.plans.quality.diagnostics import (
    dq_calendar_gaps,
    dq_column_profile,
    dq_join_fanout,
)
from cratewise.sources.schemas import CENTERS, PURCHASES, SALES
from tests.awkward_tables import NAN, make_records
from tests.support import day


def test_brand_affinity_uses_distinct_brands_per_outlet_and_day(run):
    baskets = {
        ("P", day(1)): ["H2-Pop", "H2-Pop", "Ámbar"],
        ("P", day(2)): ["H2-Pop"],
        ("Q", day(1)): ["Té Ñu", "h2-pop"],
        ("Q", None): ["H2-Pop", "Ámbar"],
        ("R", day(1)): ["Ámbar", "Té Ñu", "H2-Pop"],
    }
    purchase_rows = [
        (*basket_key, brand)
        for basket_key, brands in baskets.items()
        for brand in brands
    ]
    assert run(
        brand_affinity,
        {PURCHASES: make_records("pos_id activity_date brand", *purchase_rows)},
    ) == [
        ("H2-Pop", "Té Ñu", 1, 3, 2, 4 / 6),
        ("H2-Pop", "Ámbar", 2, 3, 2, 8 / 6),
        ("Té Ñu", "Ámbar", 1, 2, 2, 1),
    ]


def test_multichannel_outlet_is_counted_once_in_subtotal(run):
    purchases = make_records(
        "pos_id region channel brand ticket_value_cop",
        ("P", "North", "Kiosk", "H2-Pop", 30),
        ("P", "north", "KIOSK", "h2-pop", None),
        ("P", "North", None, "H2-Pop", 0),
        ("Q", "North", "Kiosk", " H2-Pop", 10),
    )
    brand_rows = [("H2-Pop", 30, 0.75, 1, 0.5), ("OTHER", 10, 0.25, 1, 0.5)]
    channel_rows = [
        (channel, *row) for channel in ("ALL", "Kiosk") for row in brand_rows
    ]
    channel_rows.append(("OTHER", "H2-Pop", 0, None, 1, 1))
    expected = [(region, *row) for region in ("ALL", "North") for row in channel_rows]
    assert run(brand_channel_mix, {PURCHASES: purchases}) == expected


def test_nearest_backup_handles_antimeridian_crossing(run):
    center_rows = [
        (0, 179.5, False),
        (0, -179.5, True),
        (0, -179.5, True),
        (0, 0, True),
        (91, 0, True),
        (0, 177.5, True),
    ]
    km_per_degree = math.radians(6371)
    assert run(
        center_nearest_backup,
        {CENTERS: make_records("latitude longitude is_24h", *center_rows)},
    ) == [
        (1, 2, approx(km_per_degree)),
        (2, 3, 0),
        (3, 2, 0),
        (6, 2, approx(3 * km_per_degree)),
    ]


def test_territories_connect_only_through_known_centers_and_regions(run):
    purchase_rows = [
        (*pair, "North") for pair in ("PA", "PB", "QB", "QC", "RD", "RX", "PX")
    ] + [("Q", "D", "north")]
    tables = {
        CENTERS: make_records("dc_id", *"ABCDA"),
        PURCHASES: make_records("pos_id dc_id region", *purchase_rows),
    }
    assert run(center_shared_territories, tables) == [
        *((dc_id, "A", 3, 2) for dc_id in "ABC"),
        ("D", "D", 1, 1),
    ]


def test_peak_week_window_extends_into_previous_month(run):
    reports = [
        ("A", day(n), units)
        for n, units in ((25, 4), (26, 1), (31, 999), (31, 20), (32, 300))
    ]
    tables = {
        SALES: make_records(
            "dc_id sale_date units_sold", *reports, ("B", day(1), None)
        ),
        CENTERS: make_records("dc_id monthly_capacity_units", ("A", 1), ("A", 200)),
    }
    assert run(center_capacity_use, tables) == [
        ("A", day(1), 25, 200, 0.125, 25),
        ("A", day(32), 300, 200, 1.5, 321),
        ("B", day(1), 0, None, None, 0),
    ]


def test_backtest_compares_trend_forecast_with_recent_mean_baseline(run):
    # A's trend forecasts 14 and 18 after the cutoff, and its baseline mean is 11. B has only one recent observation.
    reports = [
        ("A", date(2026, 3, n), orders)
        for n, orders in ((15, 10), (16, 12), (17, 15), (19, 18))
    ]
    reports += [("B", day(n), 5) for n in (1, 75, 76)]
    assert run(
        demand_forecast_backtest,
        {SALES: make_records("dc_id sale_date orders_delivered", *reports)},
    ) == [("A", date(2026, 3, 16), 2, approx(0.5), approx(5.5))]


def test_missing_days_are_imputed_with_mean_of_reported_days(run):
    reports = [
        (day(1), 1, 10),
        (day(1), 2, None),
        (day(3), None, 0),
        (None, 9, 9),
        (day(200), 9, 9),
    ]
    sales = make_records(
        "dc_id sale_date orders_delivered revenue_cop",
        *(("A", *report) for report in reports)
    )
    rows = run(join_fill_gaps, {SALES: sales})
    assert [row[1:4] for row in rows if not row[4]] == [(day(1), 3, 10), (day(3), 0, 0)]
    assert [row[2:4] for row in rows if row[4]] == [(1.5, 5)] * 832


def test_joins_on_duplicate_center_ids_do_not_fan_out(run):
    center_rows = [
        ("A", "North", True),
        ("A", "Súr", True),
        ("B", "North", None),
        ("B", None, True),
    ]
    tables = {
        CENTERS: make_records("dc_id region is_24h", *center_rows),
        PURCHASES: make_records(
            "dc_id region", ("A", "Súr"), ("B", None), ("X", "North"), (None, "Súr")
        ),
    }
    assert run(join_semi, tables) == [(1, None, None, "A", None)]
    assert run(join_lookup_default, tables) == [
        (1, "A", True, "Súr", True),
        (2, "B", True, None, False),
        (3, "X", False, "North", True),
        (4, None, False, "North", False),
    ]


def test_purchases_are_numbered_in_code_point_order_with_nulls_last(run):
    assert run(
        sequence_global, {PURCHASES: make_records("dc_id", "b", [None], "B", "b")}
    ) == [
        (1, "b", 1, 2, "PUR-0002"),
        (2, None, 1, 4, "PUR-0004"),
        (3, "B", 1, 1, "PUR-0001"),
        (4, "b", 2, 3, "PUR-0003"),
    ]


def test_limit_fraction_can_split_rows_with_same_date(run):
    purchases = make_records(
        "activity_date", [None], [day(2)], [day(2)], [day(1)], [day(2)]
    )
    assert [row[0] for row in run(limit_fraction, {PURCHASES: purchases})] == [2, 3, 4]


def test_kpis_are_computed_from_both_fact_tables(run):
    tables = {
        CENTERS: make_records("dc_id region", *((dc_id, "North") for dc_id in "AAB")),
        SALES: make_records(
            "dc_id sale_date orders_delivered revenue_cop fill_rate_pct",
            ("A", date(2025, 1, 1), 1, 80, NAN),
            ("A", day(1), 9, 999, 1),
            ("A", day(1), 3, 100, 0.5),
            ("B", day(1), 1, 20, 1),
        ),
        PURCHASES: make_records(
            "region pos_id activity_date",
            ("North", "P", day(2)),
            ("North", "P", day(1)),
            ("North", "Q", day(2)),
        ),
    }
    rows = run(kpi_daily_measured, tables)
    assert len(rows) == 3 * 834
    assert [row for row in rows if any(row[2:])] == [
        ("North", date(2025, 1, 1), 1, 80, None, None, 0, 0),
        ("North", day(1), 4, 120, 0.625, 0.5, 1, 1),
        ("North", day(2), 0, 0, None, None, 2, 1),
    ]


def test_outlets_are_deduplicated_by_first_and_last_record(run):
    purchase_rows = [
        ("Q", day(9), "A"),
        ("P", day(1), "A"),
        ("Q", day(1), None),
        ("p", None, "B"),
    ]
    tables = {PURCHASES: make_records("pos_id activity_date dc_id", *purchase_rows)}
    assert run(distinct_first_seen, tables) == [("P", 2, 2), ("Q", 1, 1), ("p", 4, 3)]
    assert [row[:4] for row in run(dedup_keep_last, tables)] == [
        ("P", 2, day(1), "A"),
        ("Q", 3, day(1), None),
        ("p", 4, None, "B"),
    ]


def test_returning_to_previous_center_starts_new_validity_period(run):
    purchase_rows = [
        ("P", day(n), dc_id)
        for n, dc_id in zip((1, 3, 3, 5, 5, 9), ("A", "B", "A", "B", None, "A"))
    ]
    purchases = make_records(
        "pos_id activity_date dc_id", *purchase_rows, ("P", None, "C")
    )
    assert run(outlet_center_history, {PURCHASES: purchases}) == [
        ("P", day(1), "A", day(4), 2),
        ("P", day(5), "B", day(8), 1),
        ("P", day(9), "A", None, 1),
    ]


def test_cohort_retention_includes_weeks_without_purchases(run):
    monday = date(2026, 3, 30)
    visits = [
        ("P", date(2026, 4, 5)),
        ("P", date(2026, 4, 13)),
        ("Q", monday),
        ("Q", date(2026, 4, 14)),
        ("R", None),
    ]
    assert run(
        outlet_cohort_retention,
        {PURCHASES: make_records("pos_id activity_date", *visits)},
    ) == [
        (monday, 0, 2, 2, 1),
        (monday, 1, 2, 0, 0),
        (monday, 2, 2, 1, 0.5),
    ]


def test_value_class_cumulative_share_thresholds_are_inclusive(run):
    purchases = make_records(
        "pos_id ticket_value_cop", *zip("SPQRPPT", (5, 50, 10, 5, 30, -9, 0))
    )
    assert run(outlet_value_classes, {PURCHASES: purchases}) == [
        ("P", 80, 1, 0.8, "A"),
        ("Q", 10, 2, 0.9, "B"),
        ("R", 5, 3, 0.95, "B"),
        ("S", 5, 4, 1, "C"),
    ]


def test_calendar_gaps_are_detected_only_between_reported_days(run):
    sales = make_records(
        "dc_id sale_date",
        *(("A", day(n)) for n in (1, 1, 2, 4, 8)),
        ("A", None),
        ("B", day(3))
    )
    assert run(dq_calendar_gaps, {SALES: sales}) == [
        ("A", day(3), day(3), 1),
        ("A", day(5), day(7), 3),
    ]


def test_column_profile_counts_nan_as_missing_and_measures_strings_in_code_points(run):
    sales = make_records(
        "dc_id sale_date fill_rate_pct",
        ("😀", day(1), 0.5),
        ("abc", day(1), NAN),
        ("ABC", None, -1),
    )
    profile = {row[:2]: row[2:] for row in run(dq_column_profile, {SALES: sales})}
    assert len(profile) == 10 + 11
    assert profile[SALES, "dc_id"] == (3, 0, 3, 1, 1, 3)
    assert profile[SALES, "sale_date"] == (3, 1, 1, 2, None, None)
    assert profile[SALES, "fill_rate_pct"] == (3, 1, 2, 1, -1, 0.5)
    assert profile[SALES, "units_sold"] == (3, 3, 0, 0, None, None)
    assert profile[PURCHASES, "brand"] == (0, 0, 0, 0, None, None)


def test_join_fanout_overstates_facts_once_per_duplicate_dimension_row(run):
    tables = {
        CENTERS: make_records(
            "dc_id region",
            *zip("AAABBC", ("North", "north", None, "North", "North", "North"))
        ),
        SALES: make_records("dc_id revenue_cop", *zip("AAAC", (10, -3, None, 5))),
        PURCHASES: make_records("dc_id ticket_value_cop", ("A", 4)),
    }
    assert run(dq_join_fanout, tables) == [
        ("A", 3, 2, 3, 1, 14, 8),
        ("B", 2, 1, 0, 0, 0, 0),
    ]
