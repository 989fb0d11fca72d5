"""Tests for catalog tables, incremental tables and the jobs that use them, including failures and reruns."""

import os
from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, col, lit

from cratewise.plans.cleaning.repairs import repair_centers
from cratewise.plans.cleaning.tables import (
    clean_centers,
    clean_daily_sales,
    clean_pos_activity,
)
from cratewise.plans.loading.kpi_refresh import kpi_incremental_refresh
from cratewise.plans.loading.publish import publish_star_tables
from cratewise.plans.loading.sales_store import SalesStore, merge_sales_load
from cratewise.sources import configuration
from cratewise.sources.dataset import Dataset, SchemaMismatch
from cratewise.sources.folders import (
    materialize,
    safeguarded,
    get_shared_folder,
    staged,
)
from cratewise.sources.incremental import AppendTable, MergeTable
from cratewise.sources.schemas import AS_OF, DATE, LONG, SALES, SCHEMAS, struct_of
from cratewise.sources.warehouse import Warehouse
from tests.awkward_tables import with_row_ids, make_records
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    list_parquet_files,
    drop_catalog_entry,
    count_parquet_rows,
    settings,
    collect_sorted_tuples,
)

COUNTS_SCHEMA = struct_of(day=DATE, id=LONG, total=LONG)
FIRST, SECOND, THIRD = (date(year, 1, 1) for year in (2024, 2025, 2026))


@pytest.fixture
def warehouse(spark, namespace):
    return Warehouse(spark, namespace)


def failing(rows):
    return rows.filter(assert_true(col("id") < 0).isNull())


def test_replace_can_read_from_target_and_leaves_one_copy(
    spark, warehouse, namespace, tmp_path
):
    warehouse.replace("numbers", spark.range(0, 3, 1, 1))
    warehouse.replace(
        "numbers", warehouse.read("numbers").selectExpr("id * 2 AS `twice over`")
    )
    assert collect_sorted_tuples(spark.table(f"{namespace}.numbers")) == [
        (0,),
        (2,),
        (4,),
    ]
    assert len(list_parquet_files(tmp_path)) == 1


def test_failed_write_preserves_existing_data(spark, warehouse, tmp_path):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", failing(spark.range(5)))
    assert collect_sorted_tuples(warehouse.read("numbers")) == [(0,)]
    drop_catalog_entry(warehouse, "numbers", tmp_path)
    assert collect_sorted_tuples(warehouse.read("numbers")) == [(0,)]


def test_staged_data_is_recoverable_after_failed_self_overwrite(spark, warehouse):
    doubled_df = warehouse.replace("numbers", spark.range(3)).selectExpr("id * 2 AS id")
    with pytest.raises(PySparkException) as exc_info:
        warehouse.replace_from(doubled_df, {"numbers": failing})
    recovered_df = spark.read.parquet(exc_info.value.__notes__[-1].partition(" in ")[2])
    assert collect_sorted_tuples(warehouse.replace("numbers", recovered_df)) == [
        (0,),
        (2,),
        (4,),
    ]


@pytest.mark.parametrize("earlier", ["managed", "external", "forgotten"])
def test_repeated_replace_of_preexisting_table_leaves_one_copy(
    spark, warehouse, namespace, tmp_path, earlier
):
    path_option = {"path": str(tmp_path / "elsewhere")} if earlier == "external" else {}
    spark.range(9).selectExpr("'old' AS note").write.saveAsTable(
        f"{namespace}.numbers", **path_option
    )
    if earlier == "forgotten":
        drop_catalog_entry(warehouse, "numbers", tmp_path)
    for row_count in (4, 3, 2):
        Warehouse(spark, f"spark_catalog.{namespace}").replace(
            "numbers", spark.range(row_count)
        )
    assert collect_sorted_tuples(spark.table(f"{namespace}.numbers")) == [(0,), (1,)]
    assert count_parquet_rows(list_parquet_files(tmp_path)) == 2 + 9 * len(path_option)


def test_replace_does_not_overwrite_non_table_directory(spark, warehouse, tmp_path):
    unrelated_file = tmp_path / "it's a warehouse" / "numbers" / "letter.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.touch()
    with pytest.raises(FileExistsError):
        warehouse.replace("numbers", spark.range(1))
    assert unrelated_file.exists()


def test_clean_tables_are_readable_after_catalog_loss(
    spark, awkward_dir, warehouse, namespace, tmp_path
):
    input_count = clean_daily_sales(spark, awkward_dir, namespace=namespace).count()
    table_names = ("clean_daily_sales", "quarantine_daily_sales")
    for name in table_names:
        drop_catalog_entry(warehouse, name, tmp_path)
    assert sum(warehouse.read(name).count() for name in table_names) == input_count


@pytest.mark.parametrize("job", [clean_daily_sales, clean_pos_activity])
def test_clean_and_quarantine_writes_scan_only_their_own_rows(
    spark, awkward_dir, namespace, monkeypatch, job
):
    def overwrite_spy(warehouse, name, rows):
        scan_node = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
        output_count = len(rows.collect())
        row_counts.append(
            (scan_node.metrics().apply("numOutputRows").value(), output_count)
        )
        return original_overwrite(warehouse, name, rows)

    original_overwrite = Warehouse._overwrite
    row_counts = []
    monkeypatch.setattr(Warehouse, "_overwrite", overwrite_spy)
    job(spark, awkward_dir, namespace=namespace)
    assert len(row_counts) == 2 and all(
        scanned == written > 0 for scanned, written in row_counts
    )


def test_staging_partitions_rows_without_sort_or_session_config_change(
    spark, monkeypatch
):
    def parquet_spy(writer, path):
        writer_limits.append(int(writer._df._jdf.sparkSession().conf().get(conf_key)))
        original_parquet(writer, path)

    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    df = spark.range(0, 9, 1, 1).selectExpr(
        "id DIV 2 AS id", "nullif(id % 3, 2) = 0 AS flag"
    )
    for input_df in (df, df.filter("flag"), df.limit(0)):
        with safeguarded(spark, input_df, "flag") as staged_df:
            assert_same_rows(staged_df, input_df)
    assert min(writer_limits) > 3 and spark.conf.get(conf_key, None) is None


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, warehouse, tmp_path
):
    def open_table():
        return MergeTable(warehouse, "counts", str(tmp_path), COUNTS_SCHEMA, "day")

    def make_deltas(*keys):
        return spark.createDataFrame([(*key, 1) for key in keys], COUNTS_SCHEMA)

    open_table().accumulate(
        make_deltas((FIRST, 1), (FIRST, 2), (SECOND, 1)), ["day", "id"], 0
    )
    unaffected_files = list_parquet_files(tmp_path / "counts" / f"year_start={SECOND}")
    with pytest.raises(PySparkException):
        open_table().merge(
            make_deltas((FIRST, 1)), lambda target_df, source_df: failing(source_df), 1
        )
    for _ in range(2):
        open_table().accumulate(make_deltas((FIRST, 1), (THIRD, 1)), ["day", "id"], 1)
    stored_df = warehouse.read("counts").drop("year_start")
    assert collect_sorted_tuples(stored_df) == [
        (FIRST, 1, 2),
        (FIRST, 2, 1),
        (SECOND, 1, 1),
        (THIRD, 1, 1),
    ]
    assert (
        set(unaffected_files) < set(list_parquet_files(tmp_path))
        and count_parquet_rows(list_parquet_files(tmp_path)) == 4
    )


def test_interrupted_overwrite_completes_when_table_is_reopened(
    spark, warehouse, tmp_path, monkeypatch
):
    def interrupt():
        raise InterruptedError

    table = MergeTable(warehouse, "counts", str(tmp_path), COUNTS_SCHEMA, "day")
    monkeypatch.setattr(table, "_finish_last_change", interrupt)
    with pytest.raises(InterruptedError):
        table.upsert(
            spark.createDataFrame([(FIRST, 1, 5)], COUNTS_SCHEMA), ["day", "id"]
        )
    assert collect_sorted_tuples(
        MergeTable(warehouse, "counts", str(tmp_path), COUNTS_SCHEMA, "day").read()
    ) == [(FIRST, 1, 5)]


def test_append_is_idempotent_on_batch_replay(spark, warehouse, tmp_path):
    table = AppendTable(warehouse, "log", str(tmp_path), struct_of(id=LONG))
    with pytest.raises(PySparkException):
        table.append(failing(spark.range(5)), 0)
    for batch_id, row_count in ((0, 2), (1, 0), (2, 1), (2, 1), (0, 2)):
        table.append(spark.range(row_count), batch_id)
    assert collect_sorted_tuples(warehouse.read("log")) == [(0,), (0,), (1,)]


def test_incremental_table_rejects_name_collision_with_managed_table(
    spark, warehouse, tmp_path
):
    warehouse.replace("log", spark.range(1))
    with pytest.raises(FileExistsError):
        AppendTable(warehouse, "log", str(tmp_path), struct_of(id=LONG))
    assert collect_sorted_tuples(warehouse.read("log")) == [(0,)]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    files_before = list_parquet_files(checkpoint_dir)
    with staged(spark, spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert list_parquet_files(checkpoint_dir) == files_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_oversized_vocabulary_is_rejected(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(configuration, "MAX_VOCABULARY_ROWS", 2)
    with pytest.raises(ValueError, match="region vocabulary"):
        Dataset(spark, awkward_dir).config.by_region("prefix")


def test_publish_writes_nothing_on_schema_mismatch(spark, data_folder):
    data_dir = data_folder()
    invalid_df = (
        Dataset(spark, data_dir)
        .sales.drop("cogs_cop")
        .withColumn("units_sold", lit("many"))
    )
    pq.write_table(invalid_df.toArrow(), Dataset(spark, data_dir).path(SALES))
    with pytest.raises(
        SchemaMismatch, match="units_sold is string.*cogs_cop is missing"
    ):
        publish_star_tables(spark, data_dir, namespace="refused")
    assert spark.catalog.listTables("refused") == []


def test_verified_table_preserves_undeclared_columns(spark, data_folder):
    dataset = Dataset(spark, data_folder())
    pq.write_table(
        dataset.sales.select(lit("x").alias("remark"), "*").toArrow(),
        dataset.path(SALES),
    )
    assert dataset.verified_table(SALES).columns == [*SCHEMAS[SALES].names, "remark"]


def test_merge_keeps_row_with_highest_row_id_and_recovers_from_interruption(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_load(*records):
        columns = ("row_id", "dc_id", "sale_date", "units_sold")
        return spark.createDataFrame(
            [dict(zip(columns, row)) for row in records], SCHEMAS[SALES]
        )

    def interrupt(*_):
        raise InterruptedError

    may, june = date(2025, 5, 1), date(2025, 6, 1)
    first_load_df = make_load((5, "A", may, 50), (6, "B", may, 60), (1, "A", None, 10))
    second_load_df = make_load(
        (7, "A", may, None), (2, "B", may, 20), (3, "C", june, 30), (4, "C", None, 40)
    )
    SalesStore(warehouse).merge(first_load_df, 1)
    interrupted_store = SalesStore(warehouse)
    monkeypatch.setattr(interrupted_store.versions, "append", interrupt)
    with pytest.raises(InterruptedError):
        interrupted_store.merge(second_load_df, 2)
    assert warehouse.read("current_daily_sales").count() == 2

    store = SalesStore(warehouse)
    store.merge(second_load_df, 2)
    files_before = set(list_parquet_files(tmp_path))
    store.merge(first_load_df, 1)
    assert count_parquet_rows(set(list_parquet_files(tmp_path)) ^ files_before) == 0
    assert collect_sorted_tuples(
        store.read().select("dc_id", "units_sold", "first_load", "last_load")
    ) == [
        ("A", None, 1, 2),
        ("B", 60, 1, 1),
        ("C", 30, 2, 2),
    ]
    assert collect_sorted_tuples(store.quarantine.read().select("row_id")) == [
        (1,),
        (4,),
    ]


def test_merge_scans_versions_table_once(spark, awkward_dir, warehouse, scans):
    store = SalesStore(warehouse)
    sales_df = Dataset(spark, awkward_dir).sales
    store.merge(sales_df, 1)
    scans.clear()
    store.merge(sales_df, 2)
    assert scans.count("daily_sales_versions") == 1


def test_incremental_load_is_persisted_only_during_merge(
    spark, awkward_dir, warehouse, scans
):
    def get_persisted_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    store = SalesStore(warehouse)
    sales_df = Dataset(spark, awkward_dir).sales
    rdd_ids_before = get_persisted_rdd_ids()
    store.merge(sales_df, 1)
    assert scans.count(f"{SALES}.parquet") == 2
    scans.clear()
    store.merge(sales_df, 2)
    # Every step reads the persisted load instead of rescanning the source.
    assert f"{SALES}.parquet" not in scans and get_persisted_rdd_ids() <= rdd_ids_before


@pytest.mark.parametrize("limits", [{}, NO_BROADCASTS])
def test_merge_handles_null_keys_duplicate_ids_and_empty_loads(
    spark, warehouse, limits
):
    duplicate_rows = [
        (1, "A", FIRST),
        (1, "B", FIRST),
        (2, None, FIRST),
        (3, "A", None),
    ] * 2
    loads = (
        [*duplicate_rows, (None, "C", FIRST)],
        [(5, "A", FIRST), (4, "C", FIRST)],
        [],
        [(7, "A", FIRST), (2, "B", FIRST)],
        [*duplicate_rows, (6, "A", FIRST)],
    )
    store = SalesStore(warehouse)
    columns = ("row_id", "dc_id", "sale_date")
    with settings(spark, limits):
        for load_no, rows in enumerate(loads, 1):
            store.merge(
                spark.createDataFrame(
                    [dict(zip(columns, row)) for row in rows], SCHEMAS[SALES]
                ),
                load_no,
            )
    assert collect_sorted_tuples(
        store.read().select("dc_id", "row_id", "first_load", "last_load")
    ) == [
        (None, 2, 1, 1),
        (None, 2, 5, 5),
        ("A", 7, 1, 4),
        ("B", 2, 1, 4),
        ("C", None, 1, 1),
        ("C", 4, 1, 2),
    ]
    assert collect_sorted_tuples(store.quarantine.read().select("row_id")) == [
        (3,),
        (3,),
    ]


def test_incremental_load_preserves_existing_data_and_writes_only_new_rows(
    spark, data_folder, namespace, tmp_path
):
    def merge(load_no, *records):
        sales = [
            {**row, "row_id": 1000 * load_no + row["row_id"]}
            for row in make_records("dc_id sale_date", *records)
        ]
        return merge_sales_load(
            spark,
            data_folder(fact_daily_sales=sales),
            load_no=load_no,
            namespace=namespace,
        )

    merge(
        1,
        *(
            (dc_id, FIRST + timedelta(days=offset))
            for dc_id in "ABCDE"
            for offset in range(30)
        ),
    )
    files_before = list_parquet_files(tmp_path)
    assert collect_sorted_tuples(
        merge(2, ("A", FIRST)).groupBy("last_load").count()
    ) == [(1, 149), (2, 1)]
    assert (
        count_parquet_rows(set(list_parquet_files(tmp_path)) - set(files_before)) == 1
    )


def test_refresh_recomputes_only_dates_with_newly_loaded_rows(
    spark, data_folder, tmp_path
):
    def refresh(*records):
        columns = ("sale_date", "revenue_cop", "loaded_at")
        sales = with_row_ids(
            {"dc_id": "A", **dict(zip(columns, record))} for record in records
        )
        centers = [{"row_id": 1, "dc_id": "A", "region": "North"}]
        data_dir = data_folder(fact_daily_sales=sales, dim_distribution_centers=centers)
        result_df = kpi_incremental_refresh(spark, data_dir, state_dir=str(tmp_path))
        return collect_sorted_tuples(
            result_df.select("kpi_date", "total_revenue_cop", "change")
        )

    unchanged_date, updated_date, inserted_date = (
        date(2026, 1, day) for day in (1, 2, 3)
    )
    early_ts = datetime(2026, 2, 1)
    late_ts = datetime(2026, 3, 1)
    other_records = [
        (updated_date, 20.0, early_ts),
        (updated_date, 25.0, late_ts),
        (inserted_date, 30.0, late_ts),
    ]
    assert refresh((unchanged_date, 10.0, early_ts), *other_records) == [
        (unchanged_date, 10.0, "kept"),
        (updated_date, 25.0, "updated"),
        (inserted_date, 30.0, "inserted"),
    ]
    assert [
        row[1] for row in refresh((unchanged_date, 999.0, early_ts), *other_records)
    ] == [10.0, 25.0, 30.0]


def test_clean_centers_preserves_passthrough_columns_and_is_idempotent(
    spark, awkward_dir
):
    clean_centers(spark, awkward_dir)
    dataset = Dataset(spark, awkward_dir)
    stored_df = Warehouse(spark).read("clean_distribution_centers")
    passthrough_columns = (
        "row_id",
        "dc_code",
        "dc_name",
        "city",
        "is_24h",
        "monthly_capacity_units",
    )
    assert_same_rows(
        stored_df.select(*passthrough_columns),
        dataset.centers.select(*passthrough_columns),
    )
    assert_same_rows(repair_centers(stored_df, dataset.config, AS_OF), stored_df)


def test_clean_sales_have_no_nan_and_quarantine_keeps_raw_rows(spark, awkward_dir):
    status_df = clean_daily_sales(spark, awkward_dir).select("row_id", "status")
    classified_df = Dataset(spark, awkward_dir).sales.join(status_df, "row_id")
    warehouse = Warehouse(spark)
    valid_df = (
        classified_df.filter("status = 'ok'").drop("status").replace(float("nan"), None)
    )
    assert_same_rows(warehouse.read("clean_daily_sales"), valid_df)
    assert_same_rows(
        warehouse.read("quarantine_daily_sales"), classified_df.filter("status != 'ok'")
    )


def test_clean_purchases_are_repaired_and_quarantine_keeps_raw_rows(spark, awkward_dir):
    result_df = clean_pos_activity(spark, awkward_dir)
    warehouse = Warehouse(spark)
    purchases_df = Dataset(spark, awkward_dir).purchases
    repaired_df = purchases_df.drop("brand", "channel", "category").join(
        result_df, "row_id"
    )
    rejected_df = purchases_df.join(
        result_df.select("row_id", "status"), "row_id"
    ).filter("status != 'ok'")
    assert_same_rows(
        warehouse.read("clean_pos_activity"),
        repaired_df.filter("status = 'ok'").drop("status"),
    )
    assert_same_rows(warehouse.read("quarantine_pos_activity"), rejected_df)


def test_relative_state_dir_resolves_to_same_path_for_files_and_catalog(
    spark, warehouse, tmp_path
):
    AppendTable(warehouse, "log", os.path.relpath(tmp_path), struct_of(id=LONG)).append(
        spark.range(2)
    )
    assert warehouse.read("log").count() == 2
