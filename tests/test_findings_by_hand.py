"""Tests for each data quality check against hand-computed findings.

The misspelt and invalid values are synthetic.
"""

import math
from datetime import date

import pytest

from cratewise.plans.quality import findings
from cratewise.plans.quality.drift import dq_distribution_drift
from cratewise.sources.schemas import CENTERS, PROMOTIONS, PURCHASES, SALES
from tests.awkward_tables import NAN, make_records
from tests.support import collect_sorted_tuples

DAY, NEXT = date(2026, 4, 13), date(2026, 4, 14)


@pytest.fixture
def found(spark, data_folder):
    return lambda job, tables: collect_sorted_tuples(job(spark, data_folder(**tables)))


def test_flags_missing_values(found):
    sales = make_records(
        "sale_date dc_id orders_delivered orders_cancelled units_sold revenue_cop discount_cop cogs_cop"
        " fill_rate_pct returns_units",
        (DAY, "", 0, 0, 0, 0, 0, 0, 0, 0),
        (None, "A", 1, 1, 1, None, 1, 1, NAN, 1),
    )
    promotions = make_records(
        "promo_id promo_name start_date end_date region brand discount_type discount_value target_channel"
        " target_brand units_moved budget_cop",
        ("P", None, DAY, DAY, " ", "b", "rebate", 1, "c", "b", 1, None),
    )
    assert found(findings.dq_not_null, {SALES: sales, PROMOTIONS: promotions}) == [
        (SALES, 2, "fill_rate_pct"),
        (SALES, 2, "revenue_cop"),
        (SALES, 2, "sale_date"),
        (PROMOTIONS, 1, "promo_name"),
    ]


def test_flags_future_dates(found):
    centers = make_records(
        "dc_id opened_date",
        ("A", DAY),
        ("A", NEXT),
        ("B", None),
        ("C", date(2027, 4, 13)),
    )
    assert found(findings.dq_future_date, {CENTERS: centers}) == [
        (2, "A", NEXT, 1),
        (4, "C", date(2027, 4, 13), 365),
    ]


def test_flags_coordinates_outside_bounding_box(found):
    centers = make_records(
        "region latitude longitude",
        ("North", 10, 22),
        ("North", 12.5, 21),
        (None, 0, 0),
        ("north", 50, 50),
        ("North", None, 99),
        ("North", 0, 0),
    )
    assert [
        (row[0], row[-1]) for row in found(findings.dq_geo_bounds, {CENTERS: centers})
    ] == [
        (2, "outside_box"),
        (3, "zero_coordinates"),
        (6, "zero_coordinates"),
    ]


def test_flags_duplicate_keys(found):
    tables = {
        CENTERS: make_records("dc_id", ("A",), ("a",), ("A",)),
        SALES: make_records(
            "dc_id sale_date",
            ("A", None),
            ("A", None),
            ("A", DAY),
            ("A", NEXT),
            ("A", DAY),
        ),
        PURCHASES: make_records(
            "pos_id brand channel", ("P", "x", None), ("P", None, "x"), ("P", "x", None)
        ),
    }
    assert found(findings.dq_unique_key, tables) == [
        (CENTERS, 1, 2, 1),
        (CENTERS, 3, 2, 1),
        (SALES, 3, 2, 3),
        (SALES, 5, 2, 3),
        (PURCHASES, 1, 2, 1),
        (PURCHASES, 3, 2, 1),
    ]


def test_flags_non_canonical_case(found):
    tables = {
        CENTERS: make_records(
            "dc_type", ("mega-hub",), ("Mega-Hub",), (" mega-hub",), ("kiosk",)
        ),
        PURCHASES: make_records(
            "brand channel", ("TÉ ÑU", "bar-café"), ("TE NU", None)
        ),
    }
    assert found(findings.dq_canonical_case, tables) == [
        (CENTERS, 1, "dc_type", "mega-hub", "Mega-Hub"),
        (PURCHASES, 1, "brand", "TÉ ÑU", "Té Ñu"),
        (PURCHASES, 1, "channel", "bar-café", "BAR-Café"),
    ]


def test_flags_out_of_range_values(found):
    tables = {
        CENTERS: make_records("dock_count", (0,), (1,), (48,), (49,), (None,)),
        SALES: make_records(
            "revenue_cop fill_rate_pct", (0, 1), (-1, 1.25), (None, NAN), (5, -0.5)
        ),
        PURCHASES: make_records("units_purchased", (1,), (0,)),
    }
    assert found(findings.dq_range, tables) == [
        (CENTERS, 1, "dock_count", 0, "below"),
        (CENTERS, 4, "dock_count", 49, "above"),
        (SALES, 2, "fill_rate_pct", 1.25, "above"),
        (SALES, 2, "revenue_cop", -1, "below"),
        (SALES, 4, "fill_rate_pct", -0.5, "below"),
        (PURCHASES, 2, "units_purchased", 0, "below"),
    ]


def test_flags_conditional_rule_violations(found):
    tables = {
        SALES: make_records(
            "units_sold revenue_cop", (1, 0), (0, 0), (1, None), (None, 0), (1, -5)
        ),
        PURCHASES: make_records(
            "ticket_value_cop units_purchased", (9, -1), (9, 0), (0, 0)
        ),
        PROMOTIONS: make_records(
            "discount_type discount_value",
            ("percentage", 100),
            ("rebate", 150),
            ("percentage", 101),
        ),
    }
    assert found(findings.dq_conditional_rule, tables) == [
        (SALES, 1, "zero_revenue"),
        (PURCHASES, 2, "zero_units"),
        (PROMOTIONS, 3, "impossible_discount"),
    ]


def test_flags_values_outside_accepted_set(found):
    tables = {
        CENTERS: make_records("region", ("ALL",), ("Súr",), (None,)),
        PURCHASES: make_records(
            "region pos_id",
            ("North", "POS-SUR-0000001"),
            ("north", "POS-NOR-0000001\n"),
            (None, "POS-XXX-0000001"),
        ),
        PROMOTIONS: make_records("region", ("ALL",), ("all",)),
    }
    assert found(findings.dq_accepted_values, tables) == [
        (CENTERS, 1, "region", "ALL"),
        (PURCHASES, 2, "pos_id", "POS-NOR-0000001\n"),
        (PURCHASES, 2, "region", "north"),
        (PURCHASES, 3, "pos_id", "POS-XXX-0000001"),
        (PROMOTIONS, 2, "region", "all"),
    ]


def test_flags_foreign_key_violations(found):
    tables = {
        CENTERS: make_records("dc_id", ("A",), ("A",)),
        SALES: make_records("dc_id", ("A",), ("a",)),
        PURCHASES: make_records("dc_id", (None,), ("B",), ("B",), ("A",)),
    }
    assert found(findings.dq_foreign_key, tables) == [
        (SALES, 2, "a"),
        (PURCHASES, 2, "B"),
        (PURCHASES, 3, "B"),
    ]


def test_flags_inverted_periods(found):
    promotions = make_records(
        "promo_id start_date end_date",
        ("A", DAY, DAY),
        ("B", NEXT, DAY),
        ("C", NEXT, None),
    )
    assert found(findings.dq_interval_order, {PROMOTIONS: promotions}) == [
        (2, "B", NEXT, DAY, 1)
    ]


def test_flags_brand_category_mismatches(found):
    purchases = make_records(
        "brand category",
        ("Ámbar", "Soda"),
        ("Ámbar", "soda"),
        ("Ámbar", None),
        ("ámbar", "Tea"),
    )
    assert found(findings.dq_mapping_consistency, {PURCHASES: purchases}) == [
        (2, "Ámbar", "soda", "Soda")
    ]


def test_measures_distribution_drift_against_baseline(found):
    baseline_day = date(2025, 11, 30)
    monday = date(2025, 12, 1)
    next_monday = date(2025, 12, 8)
    # The baseline bin edges are five 1s and four 9s, so 2 and 9 share a bin and 10 falls in a separate one.
    purchases = make_records(
        "region activity_date units_purchased",
        *(
            ("North", day, units)
            for day, units in [
                (baseline_day, 1),
                (baseline_day, 9),
                (monday, 0),
                (date(2025, 12, 7), 2),
            ]
        ),
        *(("North", next_monday, units) for units in (1, 1, 10, None)),
        ("Súr", monday, 1),
    )
    expected_psi = 0.4999 * math.log(5000) + 2 * 0.2499 * math.log(2500)
    rows = found(dq_distribution_drift, {PURCHASES: purchases})
    assert len(rows) == 14
    assert [row for row in rows if row[-1] != 0] == [
        ("North", next_monday, "units_purchased", 4, pytest.approx(expected_psi))
    ]
