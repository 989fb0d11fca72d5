"""Streaming job that incrementally updates the regional KPIs.

The state holds the latest report for each center and day. When a newer report supersedes it, the
delta between the two is emitted and added to the stored totals.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    dayofyear,
    lit,
    make_date,
    year,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cratewise.functions.numbers import safe_ratio
from cratewise.plans import star
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import staged
from cratewise.sources.schemas import DATE, DOUBLE, LONG, SALES, TEXT, struct_of
from cratewise.streaming.runner import StreamJob, StreamOptions

_MEASURES = ("orders_delivered", "units_sold", "revenue_cop")
_TOTAL_COLUMNS = ("reporting_dcs", "total_orders", "total_units", "total_revenue_cop")
_KPI_SCHEMA = struct_of(
    region=TEXT,
    kpi_date=DATE,
    reporting_dcs=LONG,
    total_orders=LONG,
    total_units=LONG,
    total_revenue_cop=DOUBLE,
    avg_ticket_cop=DOUBLE,
)


def stream_kpi_rollup(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain daily totals per region from a stream of sales reports and corrections.

    For each center and day, the report with the highest ``row_id`` is counted once in every region
    the center maps to. The centers dimension must not change for the lifetime of the job's state.
    """
    job = StreamJob(Dataset(spark, data_dir), SALES, "stream_kpi_rollup", options)
    kpi_table = job.merge_table("live_kpi_rollup", _KPI_SCHEMA, "kpi_date")
    center_regions = star.get_center_regions(
        job.data.centers, job.data.config.region_names
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        reporting_dcs = F.sum("reports").alias("reporting_dcs")
        with staged(
            spark,
            star.aggregate_daily_totals(
                batch.join(center_regions, "dc_id"), reporting_dcs
            ),
        ) as deltas:
            kpi_table.merge(deltas, _apply_kpi_deltas, batch_id)

    job.run(
        _report_deltas(job.source("row_id", *star.REPORT_KEY, *_MEASURES)),
        process_batch,
    )
    return kpi_table.read()


def _report_deltas(sales: DataFrame) -> DataFrame:
    """Compute each batch's deltas to the measures and the ``reports`` count (0 or 1) per center and day.

    State is keyed by center and year. Each entry is a fixed-size int64 array with one row per day.
    """
    state_columns = ["row_id", "reports", *_MEASURES]

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_state = np.frombuffer(
            state.get[0] if state.exists else bytes(366 * len(state_columns) * 8), "<i8"
        ).reshape(366, -1)
        new_state = old_state.copy()
        for batch in batches:
            latest = batch.sort_values("row_id").drop_duplicates("day", keep="last")
            days = latest["day"].to_numpy()
            incoming = latest[state_columns].to_numpy()
            should_update = (new_state[days, 1] == 0) | (
                incoming[:, 0] > new_state[days, 0]
            )
            new_state[days[should_update]] = incoming[should_update]
        changed_days = np.flatnonzero((new_state != old_state).any(axis=1))
        if len(changed_days):
            state.update((new_state.tobytes(),))
            deltas = dict(
                zip(state_columns[1:], (new_state - old_state)[changed_days, 1:].T)
            )
            yield pd.DataFrame(
                {"dc_id": key[0], "year": key[1], "day": changed_days, **deltas}
            )

    reports = star.filter_dated_sales(sales).select(
        "dc_id",
        year("sale_date").alias("year"),
        (dayofyear("sale_date") - 1).alias("day"),
        "row_id",
        lit(1).alias("reports"),
        *(coalesce(col(name).cast("long"), lit(0)).alias(name) for name in _MEASURES),
    )
    output_schema = "dc_id string, year int, day int, " + ", ".join(
        f"{name} long" for name in state_columns[1:]
    )
    daily_deltas = reports.groupBy("dc_id", "year").applyInPandasWithState(
        update_state,
        output_schema,
        "standing binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return daily_deltas.withColumn(
        "sale_date", date_add(make_date("year", lit(1), lit(1)), "day")
    )


def _apply_kpi_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    combined = stored.drop("avg_ticket_cop").unionByName(deltas)
    totals = combined.groupBy(*star.KPI_KEY).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    return totals.withColumn(
        "avg_ticket_cop", safe_ratio("total_revenue_cop", "total_orders")
    )
