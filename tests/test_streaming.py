"""Tests that streaming jobs resume correctly after a restart, regardless of row arrival order."""

import random
import time
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from cratewise.jobs import load_equivalent_sql
from cratewise.sources.incremental import AppendTable, MergeTable
from cratewise.sources.schemas import CENTERS, PROMOTIONS, PURCHASES, SALES, TOGGLES
from cratewise.streaming import alerts, courses, purchases, sales
from cratewise.streaming.runner import StreamOptions
from tests.awkward_tables import (
    CONFIGURATION,
    make_edge_case_tables,
    with_row_ids,
    make_records,
)
from tests.support import (
    NO_BROADCASTS,
    assert_matches_sql,
    list_parquet_files,
    count_parquet_rows,
    settings,
    collect_sorted_tuples,
    write_table,
)

DAYS = [date(2026, 1, day) for day in range(1, 5)]
STATIC_TABLES = {
    CENTERS: make_records("dc_id region", ("A", "North"), ("B", "North")),
    PROMOTIONS: make_records(
        "promo_id start_date end_date region target_channel target_brand",
        ("P", *DAYS[:2], "ALL", "ALL", "ALL"),
    ),
}
# Four records per table. The last one arrives only after the stream has stopped.
INPUT_RECORDS = {
    SALES: make_records(
        "dc_id sale_date orders_delivered units_sold revenue_cop fill_rate_pct",
        ("A", DAYS[0], 1, 10, 100, 0.5),
        ("A", DAYS[2], 1, None, 7, 0.6),
        ("A", DAYS[1], 9, 90, 900, 0.99),
        ("A", DAYS[1], 2, 20, 5, 0.4),
    ),
    PURCHASES: make_records(
        "activity_date pos_id dc_id region units_purchased ticket_value_cop",
        (DAYS[1], "P", "A", "North", 1, 10),
        (DAYS[1], "Q", "X", "North", 2, 20),
        (DAYS[1], "P", "A", "North", 1, 10),
        (DAYS[0], "P", "B", "North", 4, 40),
    ),
    TOGGLES: make_records(
        "toggle_id user_id doc_id track_id step_id",
        *(
            (toggle_id, 7, 1, "t", step_id)
            for toggle_id, step_id in ((1, "a"), (2, "b"), (1, "a"), (3, "b"))
        ),
    ),
}


def make_stream_options(tmp_path, inbox="inbox", **overrides):
    input_dir = str(tmp_path / inbox) if inbox else None
    return StreamOptions(
        str(tmp_path / "state"), input_dir, **{"state_partitions": 1, **overrides}
    )


def stop_after_first_write_of_batch(monkeypatch, batch_id):
    """Interrupt the batch after its first table write, before the other writes and the checkpoint commit."""

    def with_interrupt(write_fn):
        def write_and_interrupt(*args):
            result = write_fn(*args)
            if args[-1] == batch_id:
                raise InterruptedError("stopped by the test")
            return result

        return write_and_interrupt

    monkeypatch.setattr(AppendTable, "append", with_interrupt(AppendTable.append))
    monkeypatch.setattr(MergeTable, "merge", with_interrupt(MergeTable.merge))


@pytest.mark.parametrize("files", [1, 2, 3])
@pytest.mark.parametrize(
    "job, source, expected",
    [
        (
            sales.stream_kpi_rollup,
            SALES,
            [
                ("North", DAYS[0], 1, 1, 10, 100, 100),
                ("North", DAYS[1], 1, 2, 20, 5, 2),
                ("North", DAYS[2], 1, 1, 0, 7, 7),
            ],
        ),
        (alerts.stream_fill_rate_alerts, SALES, [("A", DAYS[0], DAYS[2], 3, 0.4)]),
        (
            purchases.stream_activity_gate,
            PURCHASES,
            [("2026-01", "ok", 2, 50), ("2026-01", "unknown_center", 1, 20)],
        ),
        (
            purchases.stream_outlet_counts,
            PURCHASES,
            [("North", DAYS[0], 1, 1), ("North", DAYS[1], 2, 1)],
        ),
        (
            purchases.stream_promo_attribution,
            PURCHASES,
            [("P", DAYS[0], 1, 4, 40), ("P", DAYS[1], 3, 4, 40)],
        ),
        (courses.stream_track_progress, TOGGLES, [(7, 1, "t", ["a"], 3, None)]),
    ],
)
def test_restarted_stream_ingests_new_source_file(
    spark, tmp_path, job, source, expected, files
):
    for name, rows in (CONFIGURATION | STATIC_TABLES).items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    *initial_records, late_record = INPUT_RECORDS[source]
    for i in range(files):
        write_table(
            tmp_path / f"{source}.parquet" / f"{i}.parquet",
            source,
            initial_records[i::files],
        )
    options = make_stream_options(tmp_path, inbox=None)
    job(spark, str(tmp_path), options=options)
    write_table(tmp_path / f"{source}.parquet" / "late.parquet", source, [late_record])
    assert collect_sorted_tuples(job(spark, str(tmp_path), options=options)) == expected


@pytest.mark.parametrize("limits", [{}, NO_BROADCASTS])
def test_activity_gate_reads_input_and_centers_once_per_batch(
    spark, awkward_dir, tmp_path, monkeypatch, scans, limits
):
    def start_spy(writer):
        queries.append(original_start(writer))
        return queries[-1]

    job = purchases.stream_activity_gate
    rows = make_edge_case_tables()[PURCHASES]
    original_start = DataStreamWriter.start
    queries = []
    monkeypatch.setattr(DataStreamWriter, "start", start_spy)
    for i, batch_rows in enumerate((rows[::2], [], rows)):
        write_table(tmp_path / "inbox" / f"{i}.parquet", PURCHASES, batch_rows)
    with settings(spark, limits):
        result_df = job(
            spark, awkward_dir, options=make_stream_options(tmp_path, batch_bytes=1)
        )
    assert_matches_sql(result_df, load_equivalent_sql(job), awkward_dir)
    assert sum(progress.numInputRows for progress in queries[0].recentProgress) == len(
        rows[::2] + rows
    )
    if not limits:
        # Both writes read the status from the cached batch.
        assert f"{CENTERS}.parquet" not in scans


def test_activity_gate_deduplicates_against_batch_written_before_failure(
    spark, data_folder, tmp_path, monkeypatch
):
    def append_and_interrupt(table, df, batch_id):
        append_result = original_append(table, df, batch_id)
        if "quarantined" in table.name:
            raise InterruptedError("stopped by the test")
        return append_result

    job = purchases.stream_activity_gate
    data_dir = data_folder(**STATIC_TABLES)
    original_append = AppendTable.append
    write_table(
        tmp_path / "inbox" / "first.parquet", PURCHASES, INPUT_RECORDS[PURCHASES][:2]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(AppendTable, "append", append_and_interrupt)
        job(spark, data_dir, options=make_stream_options(tmp_path))
    write_table(
        tmp_path / "inbox" / "resent.parquet", PURCHASES, INPUT_RECORDS[PURCHASES]
    )
    result_df = job(spark, data_dir, options=make_stream_options(tmp_path))
    assert collect_sorted_tuples(result_df) == [
        ("2026-01", "ok", 2, 50),
        ("2026-01", "unknown_center", 1, 20),
    ]


def test_duplicate_purchase_across_batches_leaves_state_unchanged(
    spark, empty_dir, tmp_path
):
    def read_state(batch_id):
        reader = spark.read.format("statestore").option("batchId", batch_id)
        return [
            reader.load(
                str(tmp_path / "state" / "checkpoint"), operatorId=op_id
            ).collect()
            for op_id in (0, 1)
        ]

    for i in range(10):
        write_table(
            tmp_path / "inbox" / f"{i}.parquet", PURCHASES, INPUT_RECORDS[PURCHASES][:1]
        )
    result_df = purchases.stream_outlet_counts(
        spark, empty_dir, options=make_stream_options(tmp_path, batch_bytes=1)
    )
    assert collect_sorted_tuples(result_df) == [("North", DAYS[1], 1, 1)]
    assert read_state(9) == read_state(0)


@pytest.mark.parametrize(
    "job, source, columns, rows_of",
    [
        (
            courses.stream_track_progress,
            TOGGLES,
            "toggle_id user_id doc_id track_id step_id",
            lambda key: [(key, key, 1, "t", "s")],
        ),
        (
            alerts.stream_fill_rate_alerts,
            SALES,
            "dc_id sale_date fill_rate_pct",
            lambda key: [(str(key), day, 0.5) for day in DAYS],
        ),
    ],
)
def test_small_batch_does_not_rewrite_large_table(
    spark, empty_dir, tmp_path, job, source, columns, rows_of
):
    def ingest(file_name, keys):
        write_table(
            tmp_path / "inbox" / file_name,
            source,
            make_records(columns, *(row for key in keys for row in rows_of(key))),
        )
        return job(
            spark, empty_dir, options=make_stream_options(tmp_path)
        ).count(), set(list_parquet_files(tmp_path / "state"))

    (count_before, files_before), (count_after, files_after) = ingest(
        "many", range(2000)
    ), ingest("few", range(2000, 2003))
    assert (
        count_before,
        count_after,
        count_parquet_rows(files_after - files_before),
    ) == (2000, 2003, 3)


def test_late_record_merges_two_low_fill_rate_streaks(spark, empty_dir, tmp_path):
    def ingest(file_name, offsets, fill_rate):
        sale_dates = (base_date + timedelta(days=offset) for offset in offsets)
        records = with_row_ids(
            {"dc_id": "A", "sale_date": day, "fill_rate_pct": fill_rate}
            for day in sale_dates
        )
        write_table(tmp_path / "inbox" / file_name, SALES, records)
        result_df = alerts.stream_fill_rate_alerts(spark, empty_dir, options=options)
        return [
            ((start - base_date).days, days, rate)
            for _, start, _, days, rate in collect_sorted_tuples(result_df)
        ]

    base_date = date(1969, 12, 1)
    options = make_stream_options(tmp_path)
    short_streak_offsets = [offset for offset in range(200, 340) if offset % 5 < 2]
    assert ingest(
        "early", [*range(60), *range(61, 130), *short_streak_offsets], 0.8
    ) == [(0, 60, 0.8), (61, 69, 0.8)]
    assert ingest("late", [60, *range(202, 340, 5)], 0.5) == [
        (0, 130, 0.5),
        *((start, 3, 0.5) for start in range(200, 340, 5)),
    ]
