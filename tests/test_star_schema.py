"""Tests for the generated star schema: row counts, defect ledger, restarts and defect recall."""

import pytest
from pyspark.errors import AnalysisException

from cratewise.plans.extracts.sales import report_arrivals
from cratewise.plans.loading.kpi_refresh import kpi_incremental_refresh
from cratewise.plans.loading.publish import publish_star_tables
from cratewise.plans.loading.sales_store import merge_sales_load
from cratewise.plans.quality.audits import dq_stored_kpis
from cratewise.plans.quality.diagnostics import reconcile_rollup
from cratewise.plans.quality.findings import dq_not_null
from cratewise.plans.quality.report import dq_planted_recall, dq_report
from cratewise.plans.synthesis import tables
from cratewise.plans.synthesis.star_schema import LEDGER_TABLE, synth_star_schema
from cratewise.sources.dataset import Dataset, SchemaMismatch
from cratewise.sources.schemas import (
    CENTERS,
    KPIS,
    PROMOTIONS,
    PURCHASES,
    SALES,
    SCHEMAS,
)
from cratewise.sources.warehouse import RowCountMismatch, Warehouse
from tests.support import collect_sorted_tuples

NAMESPACE = "generated_star"
TABLES = (CENTERS, SALES, PURCHASES, PROMOTIONS, KPIS)


@pytest.fixture(scope="module")
def summary(spark, sample_dir):
    return collect_sorted_tuples(
        synth_star_schema(spark, sample_dir, namespace=NAMESPACE)
    )


def stored(spark, name):
    return spark.table(f"{NAMESPACE}.{name}")


def checksums(spark):
    return [
        stored(spark, name).selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
        for name in (*TABLES, LEDGER_TABLE)
    ]


def test_row_counts_derive_from_corrupted_dimension(spark, sample, summary):
    centers_pdf = stored(spark, CENTERS).orderBy("row_id").toPandas()
    ids_with_region = centers_pdf.dropna(subset="region").dc_id.unique()
    active_ids = set(ids_with_region[: len(ids_with_region) * 7 // 10])
    assert summary == [
        (CENTERS, 50, 6, 68),
        (KPIS, 834 * len(sample.config.regions), 3, 28),
        (SALES, 834 * len(active_ids), 4, 320),
        (PURCHASES, 200_000, 4, 245),
        (PROMOTIONS, 150, 3, 18),
    ]
    unknown_ids = {f"DC-ZZ-9{i:03d}" for i in range(80)}
    for name, expected_ids in (
        (SALES, active_ids),
        (PURCHASES, active_ids | unknown_ids),
    ):
        assert {
            row.dc_id
            for row in stored(spark, name).select("dc_id").distinct().collect()
        } == expected_ids


@pytest.mark.parametrize("name", TABLES)
def test_tables_have_declared_schema_and_unique_row_ids(spark, summary, name):
    df = stored(spark, name)
    assert list(df.schema) == [
        field for field in SCHEMAS[name] if field.name != "loaded_at"
    ]
    assert df.selectExpr("count(DISTINCT row_id) = count(*)").first()[0]


def test_dq_report_reads_generated_schema(spark, summary):
    report_df = dq_report(spark, f"namespace:{NAMESPACE}").where(
        f"table_name = '{PURCHASES}'"
    )
    violations = dict(report_df.select("rule_name", "violations").collect())
    assert violations == {
        "wrong_case": 100,
        "bad_units": 40,
        "orphan_region": 25,
        "unknown_center": 80,
    }


def test_not_null_check_finds_only_injected_nulls(spark, summary):
    null_counts_df = (
        dq_not_null(spark, f"namespace:{NAMESPACE}").groupBy("column_name").count()
    )
    assert dict(null_counts_df.collect()) == {
        "region": 15,
        "sale_date": 30,
        "promo_name": 10,
    }


@pytest.mark.parametrize(
    "job",
    [kpi_incremental_refresh, merge_sales_load, publish_star_tables, report_arrivals],
)
def test_jobs_requiring_loaded_at_fail_on_generated_schema(spark, summary, job):
    with pytest.raises((AnalysisException, SchemaMismatch), match="loaded_at"):
        job(spark, f"namespace:{NAMESPACE}")


def test_audits_stored_kpis_without_regenerating(spark, summary):
    audit_df = dq_stored_kpis(
        spark, f"namespace:{NAMESPACE}", table=f"{NAMESPACE}.{KPIS}"
    )
    finding_counts = dict(
        audit_df.selectExpr("explode(findings)").groupBy("col").count().collect()
    )
    assert [
        finding_counts[name]
        for name in ("zero_units", "unknown_region", "growth_outlier")
    ] == [20, 5, 3]


def test_row_loss_on_write_raises_row_count_mismatch(
    spark, sample_dir, namespace, monkeypatch
):
    original_replace = Warehouse.replace
    monkeypatch.setattr(
        Warehouse,
        "replace",
        lambda self, name, df: original_replace(self, name, df.limit(1)),
    )
    with pytest.raises(RowCountMismatch, match="50 rows, but 1"):
        synth_star_schema(spark, sample_dir, namespace=namespace)


def test_reconciliation_flags_corrupted_and_imputed_kpis(spark, summary):
    dataset = Dataset(spark, f"namespace:{NAMESPACE}")
    kpis_df = stored(spark, KPIS)
    reconciled_df = reconcile_rollup(
        kpis_df, dataset.sales, dataset.centers, dataset.config.region_names
    )
    expected_df = kpis_df.selectExpr(
        "count_if(is_imputed OR region = 'UNKNOWN') AS unbacked",
        "count_if(NOT is_imputed AND region = 'UNKNOWN') AS missing",
        "count_if(NOT is_imputed AND region != 'UNKNOWN' AND total_units = 0) AS mismatch",
        "count_if(NOT is_imputed AND region != 'UNKNOWN' AND total_units > 0) AS match",
    )
    assert (
        dict(reconciled_df.groupBy("status").count().collect())
        == expected_df.first().asDict()
    )


def test_restart_reproduces_tables_and_rules_detect_injected_defects(
    spark, sample_dir, summary, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    checksums_before = checksums(spark)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "generate_sales", interrupt)
        synth_star_schema(spark, sample_dir, namespace=NAMESPACE, seed=1)
    recall_rows = dq_planted_recall(spark, sample_dir, namespace=NAMESPACE).collect()
    assert checksums(spark) == checksums_before

    ledger_df = (
        stored(spark, LEDGER_TABLE)
        .where(f"table_name = '{SALES}'")
        .join(stored(spark, SALES), "row_id")
    )
    masked_counts = {
        "zero_revenue": ledger_df.where(
            "defect = 'zero_revenue' AND revenue_cop < 0"
        ).count(),
        "bad_fill_rate": ledger_df.where(
            "defect = 'bad_fill_rate' AND fill_rate_pct <= 1"
        ).count(),
    }
    assert len(recall_rows) == 20 and sum(row.planted for row in recall_rows) == 679
    for row in recall_rows:
        assert row.planted - row.found == row.missed == masked_counts.get(row.defect, 0)
        assert row.extra == (row.planted if row.defect == "duplicate_id" else 0)
