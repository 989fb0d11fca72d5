"""Streaming job that alerts on low fill rates at distribution centers.

The streaming state holds each center's minimum daily rate in four-week blocks. Blocks overlap by
``min_days - 1`` days, so every minimum-length streak fits within one block and a full streak is the
union of the qualifying runs in each block. A micro-batch therefore only appends the runs of the
blocks it updates, and a view merges them. Runs never shrink, so newer runs subsume stale ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    floor,
    posexplode,
    sequence,
    unix_date,
)

from cratewise.operators.timeseries import find_consecutive_runs
from cratewise.plans import star
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import DATE, DOUBLE, SALES, TEXT, struct_of
from cratewise.streaming.runner import StreamJob, StreamOptions

_RUNS_SCHEMA = struct_of(
    dc_id=TEXT, first_day=DATE, last_day=DATE, min_fill_rate=DOUBLE
)
_MERGED_RUNS_SQL = """
    WITH marked AS (
        SELECT *, datediff(first_day, max(last_day) OVER (
            PARTITION BY dc_id ORDER BY first_day, last_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS gap
        FROM {runs}),
    numbered AS (
        SELECT *, count_if(gap > 1) OVER (PARTITION BY dc_id ORDER BY first_day, last_day) AS spell FROM marked)
    SELECT dc_id, min(first_day) AS first_day, max(last_day) AS last_day,
           datediff(max(last_day), min(first_day)) + 1L AS low_days, min(min_fill_rate) AS min_fill_rate
    FROM numbered GROUP BY dc_id, spell
"""
_BLOCK_DAYS = 28


def stream_fill_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    low_below: float = 0.9,
    min_days: int = 3,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a view of each center's low fill rate streaks of at least ``min_days`` days.

    A day is low if any of its reports is below ``low_below``, so a late report can start, extend
    or merge streaks, but never end one.
    """
    job = StreamJob(Dataset(spark, data_dir), SALES, "stream_fill_rate_alerts", options)
    runs_table = job.append_table("live_low_fill_runs", _RUNS_SCHEMA)
    alerts_view = job.warehouse.view(
        "live_fill_rate_alerts", _MERGED_RUNS_SQL.format(runs=runs_table.name)
    )

    is_low = (col("fill_rate_pct") >= 0) & (col("fill_rate_pct") < low_below)
    low_reports_df = star.filter_dated_sales(
        job.source(*star.REPORT_KEY, "fill_rate_pct")
    ).filter(is_low)
    blocks_df = _min_rates_by_block(low_reports_df, overlap=min_days - 1)
    job.run_into(
        blocks_df,
        lambda batch_df: _find_runs_in_blocks(batch_df).filter(
            col("low_days") >= min_days
        ),
        runs_table,
    )
    return spark.table(alerts_view)


def _min_rates_by_block(reports_df: DataFrame, overlap: int) -> DataFrame:
    """Return minimum daily ``rates`` per center and ``block_start``, with null for days without reports."""
    epoch_day = unix_date("sale_date")
    block_ids = sequence(
        floor((epoch_day - overlap) / _BLOCK_DAYS), floor(epoch_day / _BLOCK_DAYS)
    )
    block_reports_df = (
        reports_df.withColumn("block", explode(block_ids))
        .withColumn(
            "block_start", date_from_unix_date((col("block") * _BLOCK_DAYS).cast("int"))
        )
        .withColumn("place", datediff("sale_date", "block_start"))
    )
    min_rate_exprs = (
        f"min(IF(place = {offset}, fill_rate_pct, NULL))"
        for offset in range(_BLOCK_DAYS + overlap)
    )
    return block_reports_df.groupBy("dc_id", "block_start").agg(
        expr(f"array({', '.join(min_rate_exprs)}) AS rates")
    )


def _find_runs_in_blocks(blocks_df: DataFrame) -> DataFrame:
    days_df = blocks_df.select(
        "dc_id", "block_start", posexplode("rates").alias("place", "rate")
    )
    low_days_df = days_df.filter(col("rate").isNotNull()).withColumn(
        "day", date_add("block_start", "place")
    )
    aggregations = (count("*").alias("low_days"), F.min("rate").alias("min_fill_rate"))
    return find_consecutive_runs(
        low_days_df, ["dc_id", "block_start"], "day", *aggregations
    ).drop("block_start")
