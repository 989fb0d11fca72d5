"""Tests for jobs that audit, compare and rebuild tables written by another application."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from cratewise.functions.dates import Period
from cratewise.operators.parity import compare_tables
from cratewise.plans.cleaning.rebuild import trusted_star_rebuild
from cratewise.plans.cleaning.tables import clean_daily_sales, clean_pos_activity
from cratewise.plans.quality.audits import dq_stored_kpis, migration_parity
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import (
    CENTERS,
    KPIS,
    PROMOTIONS,
    PURCHASES,
    RAW_STAR_TABLES,
    SALES,
)
from cratewise.sources.warehouse import RowCountMismatch, Warehouse
from tests.awkward_tables import NAN, make_records
from tests.support import list_parquet_files, count_parquet_rows, collect_sorted_tuples

DAYS = [date(2026, 1, day) for day in range(1, 6)]


def save(spark, table_name, rows, schema):
    spark.createDataFrame(rows, schema).write.saveAsTable(table_name)
    return table_name


def test_audits_stored_kpi_table_as_is(spark, data_folder, namespace):
    sales_rows = (("A", day, 1, 10, 100) for day in DAYS[:3])
    sales = make_records(
        "dc_id sale_date orders_delivered units_sold revenue_cop", *sales_rows
    )
    data_dir = data_folder(
        **{CENTERS: make_records("dc_id region", ("A", "North")), SALES: sales}
    )
    kpi_rows = [
        ("North", DAYS[0], 1, 10, 100.0, 1.0),
        ("North", DAYS[1], 1, 0, 100.0, 999.99),
        ("UNKNOWN", DAYS[2], 1, 10, 100.0, None),
        ("North", DAYS[3], 0, 0, 0.0, -1.0),
    ]
    schema = "region string, kpi_date date, total_orders long, total_units long, total_revenue_cop double"
    table_name = save(
        spark, f"{namespace}.kpis", kpi_rows, f"{schema}, yoy_revenue_growth double"
    )
    assert collect_sorted_tuples(dq_stored_kpis(spark, data_dir, table=table_name)) == [
        ("North", DAYS[0], [], 0, 0),
        ("North", DAYS[1], ["zero_units", "growth_outlier", "mismatch"], -10, 0),
        ("North", DAYS[2], ["missing"], -10, -100),
        ("North", DAYS[3], [], 0, 0),
        ("UNKNOWN", DAYS[2], ["unknown_region", "unbacked"], 10, 100),
    ]


def test_migration_parity_compares_tables_by_name(spark, namespace):
    schema = "id int, note string, units long, rate double"
    legacy_rows = [
        (1, "a", 1, NAN),
        (2, "a", 2**60, 0.5),
        (3, "a", 3, 1.0),
        (None, "a", 5, NAN),
    ]
    migrated_rows = [
        (1, "b", 1, None),
        (2, "b", 2**60 + 1, 0.5),
        (4, "b", 4, 1.0),
        (None, "b", None, 2.0),
    ]
    tables = save(spark, f"{namespace}.old", legacy_rows, schema), save(
        spark, f"{namespace}.new", migrated_rows, schema
    )
    assert collect_sorted_tuples(
        migration_parity(spark, *tables, ["id"], ignored=["note"])
    ) == [
        (None, "changed", ["units", "rate"], [5, None], [None, 2]),
        (2, "changed", ["units"], [2.0**60], [2.0**60]),
        (3, "legacy_only", [], [], []),
        (4, "migrated_only", [], [], []),
    ]
    assert collect_sorted_tuples(
        migration_parity(spark, *tables, ["id"]).filter("id = 1")
    ) == [(1, "changed", ["note"], ["a"], ["b"])]


def test_compare_tables_rejects_mismatched_columns_and_duplicate_keys(spark):
    df = spark.range(2).selectExpr("1 AS key", "id")
    with pytest.raises(ValueError, match="only one version"):
        compare_tables(df, df.drop("id"), ["key"])
    with pytest.raises(PySparkException, match="not unique"):
        compare_tables(df, df, ["key"]).collect()


def test_rebuilds_managed_tables_in_place(spark, data_folder, namespace, tmp_path):
    duplicates = [(DAYS[0], "P", "DC-NOR-0001", "North", "ÁMBAR", 1, 30)] * 2
    data_dir = data_folder(
        **{
            CENTERS: make_records(
                "dc_id dc_code dock_count",
                ("stolen", "NOR001", 5),
                ("DC-SUR-0002", "SUR002", 99),
            ),
            SALES: make_records(
                "dc_id sale_date orders_delivered units_sold revenue_cop",
                ("DC-NOR-0001", DAYS[0], 1, 1, 70),
                ("stolen", DAYS[0], 1, 1, 20),
            ),
            PURCHASES: make_records(
                "activity_date pos_id dc_id region brand units_purchased ticket_value_cop",
                *duplicates,
            ),
            PROMOTIONS: make_records(
                "start_date end_date discount_type discount_value budget_cop",
                (DAYS[1], DAYS[0], "rebate", 1, 8),
                (DAYS[0], None, "percentage", 150, 4),
                (DAYS[0], None, "rebate", 150, NAN),
            ),
        }
    )
    for name in RAW_STAR_TABLES:
        Dataset(spark, data_dir).table(name).write.saveAsTable(f"{namespace}.{name}")
    unrelated_table = save(spark, f"{namespace}.unrelated", [(1,)], "id int")

    def rebuild(source=data_dir):
        return collect_sorted_tuples(
            trusted_star_rebuild(
                spark, source, namespace=namespace, period=Period(DAYS[0], DAYS[1])
            )
        )

    first_report = rebuild()
    assert first_report == [
        (CENTERS, 2, 2, 0, 104, 5),
        (KPIS, 0, 6, 0, 0, 70),
        (SALES, 2, 1, 1, 90, 70),
        (PURCHASES, 2, 1, 1, 60, 30),
        (PROMOTIONS, 3, 1, 2, 12, 0),
    ]
    stored_row_count = count_parquet_rows(list_parquet_files(tmp_path))
    assert rebuild() == [
        (name, count, count, rejected, total, total)
        for name, _, count, rejected, _, total in first_report
    ]
    assert count_parquet_rows(
        list_parquet_files(tmp_path)
    ) == stored_row_count and collect_sorted_tuples(spark.table(unrelated_table)) == [
        (1,)
    ]
    quarantine_df = spark.table(f"{namespace}.quarantine_trade_promos").select(
        "row_id", "status"
    )
    assert collect_sorted_tuples(quarantine_df) == [
        (1, "inverted_period"),
        (2, "impossible_discount"),
    ]
    with pytest.raises(ValueError, match="from itself"):
        rebuild(f"namespace:{namespace}")


def test_rebuild_reads_back_each_output_table_once(
    spark, awkward_dir, namespace, scans
):
    trusted_star_rebuild(spark, awkward_dir, namespace=namespace)
    quarantine_tables = (
        "quarantine_daily_sales",
        "quarantine_pos_activity",
        "quarantine_trade_promos",
    )
    assert {
        scans.count(name) for name in (PURCHASES, PROMOTIONS, KPIS, *quarantine_tables)
    } == {1}
    # The sales table is scanned a second time to compute the KPIs.
    assert scans.count(SALES) == 2


def test_rebuild_handles_empty_tables(spark, empty_dir, namespace):
    report_df = trusted_star_rebuild(
        spark, empty_dir, namespace=namespace, period=Period(DAYS[0], DAYS[1])
    )
    assert collect_sorted_tuples(report_df) == sorted(
        [(KPIS, 0, 6, 0, 0, 0), *((name, 0, 0, 0, 0, 0) for name in RAW_STAR_TABLES)]
    )


@pytest.mark.parametrize(
    "job, emptied",
    [
        *(
            (trusted_star_rebuild, name)
            for name in (CENTERS, SALES, "quarantine_pos_activity", KPIS)
        ),
        (clean_daily_sales, "quarantine_daily_sales"),
        (clean_pos_activity, "clean_pos_activity"),
    ],
)
def test_row_loss_on_write_raises_row_count_mismatch(
    spark, awkward_dir, namespace, monkeypatch, job, emptied
):
    def overwrite_with_row_loss(warehouse, name, df):
        return original_overwrite(
            warehouse, name, df.limit(0) if name == emptied else df
        )

    original_overwrite = Warehouse._overwrite
    monkeypatch.setattr(Warehouse, "_overwrite", overwrite_with_row_loss)
    with pytest.raises(RowCountMismatch):
        job(spark, awkward_dir, namespace=namespace)
    assert Warehouse(spark, namespace).holds(KPIS) == (emptied == KPIS)
