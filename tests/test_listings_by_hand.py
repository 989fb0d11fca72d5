"""Tests for simple listing and aggregation jobs against hand-computed results on one small dataset."""

import json
from datetime import date

import pytest

from cratewise.jobs import discover_jobs
from cratewise.sources.schemas import (
    AS_OF,
    CENTERS,
    DOCUMENTS,
    PROMOTIONS,
    PURCHASES,
    SALES,
    TOGGLES,
)
from tests.awkward_tables import CONFIGURATION, NAN, make_records
from tests.support import day, collect_sorted_tuples, write_tables

JOBS = discover_jobs()
TRACKS = [
    {"id": "a", "faq": [{"question": "replaced"}]},
    {
        "id": "a",
        "steps": [{"id": "s"}, {"id": "t"}],
        "faq": [{"question": "q", "answer": "r"}],
        "participantCount": 9,
    },
]
TABLES = {
    CENTERS: make_records(
        "dc_id region opened_date dock_count",
        ("DC-NOR-0001", "North", date(2025, 4, 13), 2),
        ("DC-NOR-0001", "North", None, -1),
        ("DC-SUR-0003", "Súr", AS_OF, 1),
        ("X", "north", None, None),
        ("DC-NOR-0001", None, None, 9999),
    ),
    SALES: make_records(
        "dc_id sale_date orders_delivered units_sold revenue_cop discount_cop fill_rate_pct",
        ("A", day(1), 2, 4, 10, 1, 0.95),
        ("A", day(1), 4, 2, 7, None, 0.9),
        ("A", day(8), 2, -3, -6, 2, 1.5),
        ("B", None, 0, 5, 0, 3, NAN),
    ),
    PURCHASES: make_records(
        "pos_id activity_date dc_id region brand promo_applied units_purchased",
        ("P", None, "DC-NOR-0001", "North", "H2-Pop", True, 1),
        ("P", day(2), "DC-NOR-0001", "North", "h2-pop", True, 2),
        ("P", day(1), "unknown", "ALL", "Té Ñu", None, 4),
    ),
    DOCUMENTS: make_records("doc_id body", (1, json.dumps({"tracks": TRACKS}))),
    TOGGLES: make_records(
        "toggle_id user_id doc_id track_id step_id",
        (1, 7, 1, "a", "s"),
        (2, 8, 1, "a", "t"),
    ),
}
# Expected values for selected columns of each job. Rows are sorted by the first column of the full result.
EXPECTED = {
    "centers_per_region": {"region": ["North", "O'West", "Súr"], "centers": [2, 0, 1]},
    "center_plan_attainment": {"planned": [3, 0, 2], "attainment": [2 / 3, None, 0.5]},
    "unused_center_numbers": {"center_no": [2, 4, 5]},
    "center_ages": {
        "first_year_end": [date(2026, 4, 12), None, date(2027, 4, 12), None, None],
        "age_years": [1, None, 0, None, None],
    },
    "center_asset_tags": {
        "asset_tag": ["SITE-2025-001", None, "SITE-2026-003", None, None]
    },
    "center_docks": {"row_id": [1, 1, 3], "dock_no": [1, 2, 1]},
    "center_place_rotation": {"row_id": [1, 2, 3], "city": ["Alder", "Birch", "Ébano"]},
    "publish_center_directory": {"row_id": [3, 4, 5]},
    "report_service_levels": {"service_level": ["good", "fair", None, None]},
    "blank_unusable_money": {
        "revenue_cop": [10, 7, None, None],
        "discount_cop": [1, None, None, None],
    },
    "bound_report_values": {
        "fill_rate_pct": [0.95, 0.9, 1, None],
        "revenue_cop": [10, 7, 0, 0],
    },
    "report_unit_prices": {
        "unit_price_cop": [2, 4, 2, 0],
        "discount_pct": [0.1, None, -0.333, None],
    },
    "report_order_sizes": {"units_per_order": [2, 0, -1, None]},
    "report_arrivals": {"booked_month": [day(1)] * 4, "delay_days": [0, 0, -7, None]},
    "center_average_ticket": {"total_orders": [8, 0], "avg_ticket_cop": [1, 0]},
    "sales_grand_totals": {
        "reports": [4],
        "total_orders": [8],
        "total_units": [8],
        "total_revenue_cop": [11],
    },
    "publish_monthly_sales": {
        "month_start": [day(1)],
        "reported_days": [2],
        "units_sold": [-1],
        "revenue_cop": [1],
    },
    "orders_by_calendar_slot": {
        "sale_month": [1],
        "sale_weekday": [3],
        "center_days": [2],
        "mean_orders": [3],
    },
    "promoted_purchases": {"row_id": [1]},
    "purchase_codes": {
        "region_prefix": ["NOR", "NOR", "OTHER"],
        "brand_category": ["Soda", "OTHER", "Tea"],
    },
    "supplying_centers": {"row_id": [5], "region": [None]},
    "outlet_purchase_numbers": {"purchase_no": [3, 2, 1]},
    "brand_spellings": {
        "lower_brand": ["h2-pop", "té ñu"],
        "spellings": [2, 1],
        "purchases": [2, 1],
    },
    "promo_target_reach": {
        "target_region": ["ALL", "North", "O'West", "Súr"],
        "units": [7, 3, 0, 0],
    },
    "publish_purchases": {"units_purchased": [1, 2, 4]},
    "track_outlines": {
        "step_count": [0, 2],
        "faq_count": [1, 1],
        "participant_count": [0, 9],
    },
    "track_faq_entries": {"position": [1], "question": ["q"], "answer": ["r"]},
    "track_completion_levels": {"completion_pct": [50], "learners": [2]},
    "table_row_counts": {
        "table_name": [CENTERS, SALES, PURCHASES, PROMOTIONS, TOGGLES, DOCUMENTS],
        "row_count": [5, 4, 3, 0, 2, 1],
    },
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), CONFIGURATION | TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_values(spark, folder, name):
    result_df = JOBS[name](spark, folder)
    values_by_column = dict(
        zip(result_df.columns, map(list, zip(*collect_sorted_tuples(result_df))))
    )
    assert {column: values_by_column[column] for column in EXPECTED[name]} == EXPECTED[
        name
    ]


def test_operating_days_use_opened_date_of_latest_center_record(spark, folder):
    center_days = collect_sorted_tuples(JOBS["center_operating_days"](spark, folder))
    assert len(center_days) == 3 * 195
    assert [row for row in center_days if row[2]] == [("DC-SUR-0003", AS_OF, True)]
