"""Tests for defect injection: counts are exact, the ledger is accurate and other data is unchanged."""

from collections import Counter
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, expr, lit

from cratewise.operators.defects import (
    Defect,
    copy_from_donor,
    inject_defects,
    set_null,
)
from cratewise.operators.rows import update_where
from cratewise.operators.sampling import InsufficientRowsError
from cratewise.plans.defects import single_classes, whole_plans
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import CENTERS, KPIS, PROMOTIONS, PURCHASES, SALES
from cratewise.sources.warehouse import Warehouse
from tests.awkward_tables import make_edge_case_tables, with_row_ids
from tests.distributions import assert_share
from tests.support import assert_same_records, assert_same_rows, collect_sorted_tuples


def assert_defects_injected(
    spark, data_dir, table, result_df, expected_counts, updates
):
    """Validate the defect counts, corrupted values and ledger, and return the result rows.

    Expected rows are built by applying ``updates`` to the input for the defects listed on each row.
    """
    rows = result_df.toArrow().to_pylist()
    inputs = {
        row["row_id"]: row
        for row in Dataset(spark, data_dir).table(table).toArrow().to_pylist()
    }
    assert Counter(name for row in rows for name in row["defects"]) == expected_counts
    assert sorted(row["row_id"] for row in rows) == sorted(inputs)
    expected_rows = []
    for row in rows:
        expected = {
            **row,
            **inputs[row["row_id"]],
            "defects": [n for n in updates if n in row["defects"]],
        }
        for name in expected["defects"]:
            expected |= updates[name](expected, row, inputs)
        if table == PROMOTIONS and pd.isna(expected["budget_cop"]):
            expected["budget_cop"] = None
        expected_rows.append(expected)
    assert_same_records(rows, expected_rows)

    ledger_df = Warehouse(spark).read(f"corrupted_{table}_ledger")
    assert collect_sorted_tuples(ledger_df) == sorted(
        (row["row_id"], name) for row in rows for name in row["defects"]
    )
    return rows


def get_corrupted_values(rows, defect, column):
    return sorted(row[column] for row in rows if defect in row["defects"])


def test_injects_center_defects(spark, awkward_dir):
    updates = {
        "null_region": lambda *_: {"region": None},
        "future_date": lambda *_: {"opened_date": date(2027, 9, 30)},
        "zero_coordinates": lambda *_: {"latitude": 0.0, "longitude": 0.0},
        "duplicate_id": lambda old, new, inputs: {
            "dc_id": inputs[new["donor_row_id"]]["dc_id"]
        },
        "wrong_case": lambda old, *_: {
            "dc_type": old["dc_type"] and old["dc_type"].lower()
        },
        "dock_outlier": lambda old, new, _: {"dock_count": new["dock_count"]},
    }
    expected_counts = dict(zip(updates, (30, 16, 24, 10, 40, 16)))
    result_df = whole_plans.inject_plan_centers(spark, awkward_dir)
    rows = assert_defects_injected(
        spark, awkward_dir, CENTERS, result_df, expected_counts, updates
    )
    outliers = [0, 0, -3, 250, 320, 999, 1500, -7]
    assert get_corrupted_values(rows, "dock_outlier", "dock_count") == sorted(
        outliers * 2
    )
    donor_ids = [row["donor_row_id"] for row in rows if row["donor_row_id"] is not None]
    assert (
        len(donor_ids) == 10
        and len({*donor_ids, *get_corrupted_values(rows, "duplicate_id", "row_id")})
        == 20
    )


def test_injects_sales_defects(spark, awkward_dir):
    def inflate_fill_rate(old, *_):
        return (
            {}
            if old["fill_rate_pct"] is None
            else {"fill_rate_pct": old["fill_rate_pct"] + 0.25}
        )

    updates = {
        "zero_revenue": lambda *_: {"revenue_cop": 0.0},
        "negative_revenue": lambda *_: {"revenue_cop": -1000.0},
        "null_date": lambda *_: {"sale_date": None},
        "bad_fill_rate": inflate_fill_rate,
    }
    result_df = whole_plans.inject_plan_sales(spark, awkward_dir)
    assert_defects_injected(
        spark,
        awkward_dir,
        SALES,
        result_df,
        dict(zip(updates, (200, 50, 30, 40))),
        updates,
    )


def test_injects_purchase_defects(spark, awkward_dir):
    updates = {
        "wrong_case": lambda old, *_: {"brand": old["brand"] and old["brand"].lower()},
        "bad_units": lambda *_: {"units_purchased": -50},
        "orphan_region": lambda *_: {"region": "XX", "pos_id": "POS-XX-0000000"},
        "unknown_center": lambda old, new, _: {"dc_id": new["dc_id"]},
    }
    expected_counts = dict(zip(updates, (100, 40, 25, 80)))
    result_df = whole_plans.inject_plan_activity(spark, awkward_dir)
    rows = assert_defects_injected(
        spark, awkward_dir, PURCHASES, result_df, expected_counts, updates
    )
    assert get_corrupted_values(rows, "unknown_center", "dc_id") == [
        f"DC-ZZ-{9000 + n}" for n in range(80)
    ]


def test_injects_promotion_defects(spark, awkward_dir):
    def invert_period(old, *_):
        return {
            "end_date": old["start_date"] and old["start_date"] - timedelta(days=10)
        }

    def set_impossible_discount(old, *_):
        assert old["discount_type"] == "percentage"
        return {"discount_value": 150.0}

    updates = {
        "inverted_period": invert_period,
        "impossible_discount": set_impossible_discount,
        "null_name": lambda *_: {"promo_name": None},
    }
    result_df = whole_plans.inject_plan_promos(spark, awkward_dir)
    assert_defects_injected(
        spark,
        awkward_dir,
        PROMOTIONS,
        result_df,
        dict(zip(updates, (3, 5, 10))),
        updates,
    )


def test_small_table_corrupts_all_rows_but_skips_conditional_defect(spark, data_folder):
    promotions = with_row_ids(
        {"promo_id": name, "discount_type": "percentage"} for name in "ab"
    )
    result_df = whole_plans.inject_plan_promos(
        spark, data_folder(fact_trade_promos=promotions)
    )
    assert [row.defects for row in result_df.collect()] == [
        ["inverted_period", "null_name"]
    ] * 2


def test_corrupt_kpis_requires_enough_non_null_growth_values(spark):
    def make_kpis(num_growth_rows):
        return spark.range(40).selectExpr(
            "'North' AS region",
            "date_add(DATE '2025-01-01', int(id)) AS kpi_date",
            "id + 1 AS total_units",
            f"IF(id < {num_growth_rows}, 0.1D, NULL) AS yoy_revenue_growth",
        )

    warehouse = Warehouse(spark)
    defect_rules = (
        "total_units = 0",
        "region = 'UNKNOWN'",
        "yoy_revenue_growth = 999.99",
    )
    corrupted_df = whole_plans.corrupt_kpis(make_kpis(num_growth_rows=3), warehouse)
    assert corrupted_df.selectExpr(
        *(f"count_if({rule})" for rule in defect_rules)
    ).first() == (20, 5, 3)
    expected_ledger_df = corrupted_df.select(
        "source_region", "kpi_date", explode("defects").alias("defect")
    )
    assert_same_rows(warehouse.read(f"corrupted_{KPIS}_ledger"), expected_ledger_df)
    with pytest.raises(InsufficientRowsError, match="growth_sentinel"):
        whole_plans.corrupt_kpis(make_kpis(num_growth_rows=2), warehouse)


def test_copy_from_donor_is_capped_at_half_the_rows(spark):
    df = spark.range(7).selectExpr("id AS row_id", "id AS code")
    injection = inject_defects(
        df, [Defect("copy", 100, copy_from_donor(code="code"))], 1, "test"
    )
    assert sorted(
        row[1] for row in injection.table.groupBy("code").count().collect()
    ) == [1, 2, 2, 2]


def test_defect_sampling_is_uniform_and_independent(spark):
    df = spark.range(40_000).selectExpr("id AS row_id", "1 AS a", "1 AS b")
    defects = [Defect("a", 10_000, set_null("a")), Defect("b", 4_000, set_null("b"))]
    corrupted_pdf = (
        inject_defects(df, defects, 1, "test").table.where("a IS NULL").toPandas()
    )
    assert len(corrupted_pdf) == 10_000
    assert_share(corrupted_pdf.b.isna(), 0.1)
    assert_share(corrupted_pdf.row_id < 8_000, 0.2)
    assert_share(corrupted_pdf.row_id % 2 == 0, 0.5)


def test_single_defect_jobs_modify_only_previewed_rows(spark, awkward_dir, data_folder):
    reversed_dir = data_folder(
        **{name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    )
    preview = set(
        collect_sorted_tuples(whole_plans.preview_defect_ledger(spark, reversed_dir))
    )
    center_ids = {center["dc_id"] for center in make_edge_case_tables()[CENTERS]}
    orphan_updates = {"region": "'XX'", "pos_id": "'POS-XX-0000000'"}
    for job, table, defect, updates in (
        (single_classes.plant_null_dates, SALES, "null_date", {"sale_date": "NULL"}),
        (
            single_classes.plant_raised_fill_rates,
            SALES,
            "bad_fill_rate",
            {"fill_rate_pct": "fill_rate_pct + 0.25"},
        ),
        (
            single_classes.plant_duplicate_ids,
            CENTERS,
            "duplicate_id",
            {"dc_id": "planted_id"},
        ),
        (
            single_classes.plant_orphan_regions,
            PURCHASES,
            "orphan_region",
            orphan_updates,
        ),
        (
            single_classes.plant_lower_case_brands,
            PURCHASES,
            "wrong_case",
            {"brand": "lower(brand)"},
        ),
        (
            single_classes.plant_unknown_centers,
            PURCHASES,
            "unknown_center",
            {"dc_id": "planted_id"},
        ),
        (
            single_classes.plant_inverted_periods,
            PROMOTIONS,
            "inverted_period",
            {"end_date": "start_date - 10"},
        ),
    ):
        result_df, input_df = job(spark, awkward_dir), Dataset(
            spark, awkward_dir
        ).table(table)
        injected = collect_sorted_tuples(
            result_df.select(lit(table), "row_id", explode("defects"))
        )
        assert injected and set(injected) == {
            row for row in preview if (row[0], row[2]) == (table, defect)
        }
        is_corrupted = col("row_id").isin([row_id for _, row_id, _ in injected])
        if "dc_id" in updates:
            new_ids = {
                dc_id
                for [dc_id] in result_df.where(is_corrupted).select("dc_id").collect()
            }
            assert (
                new_ids <= center_ids
                if table == CENTERS
                else new_ids == {f"DC-ZZ-9{n:03d}" for n in range(80)}
            )
            input_df = input_df.join(
                result_df.selectExpr("row_id", "dc_id AS planted_id"), "row_id"
            )
            assert not input_df.where("dc_id != planted_id").isEmpty()
        expected_df = update_where(
            input_df,
            is_corrupted,
            {name: expr(value) for name, value in updates.items()},
        )
        assert_same_rows(result_df.drop("defects"), expected_df.drop("planted_id"))
