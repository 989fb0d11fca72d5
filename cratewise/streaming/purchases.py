"""Streaming jobs over outlet purchases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from cratewise.functions.dates import format_year_month, month_start
from cratewise.functions.numbers import sum_money
from cratewise.operators.dedup import DIGEST_COLUMNS, row_digest
from cratewise.operators.joins import can_broadcast_keys
from cratewise.plans import star
from cratewise.plans.cleaning.repairs import OK, screen_purchases
from cratewise.plans.promotions.matching import (
    CELL_KEY,
    cell_totals,
    match_promotions,
    aggregate_purchase_cells,
)
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import staged
from cratewise.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    PURCHASES,
    TEXT,
    UNKNOWN,
    business_columns,
    struct_of,
)
from cratewise.streaming.runner import StreamJob, StreamOptions, cached

_OUTLET_COUNTS_SCHEMA = struct_of(
    region=TEXT, kpi_date=DATE, active_pos=LONG, new_pos=LONG
)
_PROMOTION_DAYS_SCHEMA = struct_of(
    promo_id=TEXT, activity_date=DATE, purchases=LONG, units=LONG, value_cop=DOUBLE
)


def stream_activity_gate(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Deduplicate streaming purchases and route them to the accepted or quarantine table.

    The deduplication state stores a 16-byte digest per purchase. Returns the purchase count and
    value across both tables, grouped by month and status.
    """
    job = StreamJob(
        Dataset(spark, data_dir), PURCHASES, "stream_activity_gate", options
    )
    purchases = job.source()
    accepted_table = job.append_table("live_accepted_purchases", purchases.schema)
    quarantine_schema = StructType([*purchases.schema, *struct_of(status=TEXT)])
    quarantine_table = job.append_table("live_quarantined_purchases", quarantine_schema)
    validate = partial(
        screen_purchases, centers=job.data.centers, regions=job.data.config.region_names
    )
    # Multi-pass validation must run after caching, or each pass would recompute the deduplication.
    validate_before_cache = can_broadcast_keys(job.data.centers, "dc_id")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            validate(batch) if validate_before_cache else batch
        ) as cached_batch:
            validated = (
                cached_batch if validate_before_cache else validate(cached_batch)
            )
            is_new_batch = accepted_table.append(
                validated.filter(col("status") == OK), batch_id
            )
            quarantine_table.append(validated.filter(col("status") != OK), batch_id)
            if not is_new_batch:
                # A replayed batch may have nothing left to write, but must be evaluated to commit the state.
                cached_batch.count()

    with_digest = purchases.withColumns(row_digest(business_columns(PURCHASES)))
    job.run(
        with_digest.dropDuplicates(list(DIGEST_COLUMNS)).drop(*DIGEST_COLUMNS),
        process_batch,
    )

    all_purchases = (
        accepted_table.read()
        .withColumn("status", lit(OK))
        .unionByName(quarantine_table.read())
    )
    monthly_totals = all_purchases.groupBy(
        month_start("activity_date").alias("activity_month"), "status"
    ).agg(
        count("*").alias("purchases"), sum_money("ticket_value_cop").alias("value_cop")
    )
    month_label = coalesce(format_year_month("activity_month"), lit(UNKNOWN))
    return monthly_totals.withColumn("activity_month", month_label)


def stream_outlet_counts(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain daily active and new outlet counts per region, correcting for late-arriving purchases.

    The first stateful operator deduplicates purchases to one visit per outlet, region and day. The
    second collects each outlet's visit dates, tagged with the timestamp of the batch they arrived
    in. When an outlet has a new visit date, its count deltas are derived from that state alone.
    """
    job = StreamJob(
        Dataset(spark, data_dir), PURCHASES, "stream_outlet_counts", options
    )
    counts_table = job.merge_table(
        "live_outlet_counts", _OUTLET_COUNTS_SCHEMA, "kpi_date"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(spark, _outlet_count_deltas(batch)) as deltas:
            counts_table.accumulate(deltas, star.KPI_KEY, batch_id)

    purchases = job.source("region", "activity_date", "pos_id")
    visits = star.get_regional_visits(
        purchases, job.data.config.region_names
    ).dropDuplicates()
    timestamped_visits = visits.withColumn(
        "visit", struct("kpi_date", current_timestamp().alias("batch"))
    )
    outlets = timestamped_visits.groupBy("pos_id", "region").agg(
        collect_set("visit").alias("visits")
    )
    job.run(outlets.withColumn("this_batch", current_timestamp()), process_batch)
    return counts_table.read()


def stream_promo_attribution(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Incrementally update each promotion's daily purchases, units and value from the purchase stream."""
    job = StreamJob(
        Dataset(spark, data_dir), PURCHASES, "stream_promo_attribution", options
    )
    totals_table = job.merge_table(
        "live_promo_attribution", _PROMOTION_DAYS_SCHEMA, "activity_date"
    )
    merge_key = ("promo_id", "activity_date")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(spark, aggregate_purchase_cells(batch)) as cells:
            matches = match_promotions(cells, job.data.promotions)
            totals_table.accumulate(
                matches.groupBy(*merge_key).agg(*cell_totals()), merge_key, batch_id
            )

    job.run(job.source(*CELL_KEY, "units_purchased", "ticket_value_cop"), process_batch)
    return totals_table.read()


def _outlet_count_deltas(outlets: DataFrame) -> DataFrame:
    """Compute count deltas: active +1 per new visit date, new +1 on the earliest date and -1 on the prior earliest."""
    visit_dates = outlets.selectExpr(
        "region",
        "visits.kpi_date AS days",
        "filter(visits, visit -> visit.batch != this_batch).kpi_date AS known_days",
    )
    deltas = visit_dates.selectExpr(
        "region",
        """inline(concat(
            transform(
                array_except(days, known_days),
                day -> struct(day AS kpi_date, 1L AS active_pos, 0L AS new_pos)),
            array(
                struct(array_min(days) AS kpi_date, 0L AS active_pos, 1L AS new_pos),
                struct(array_min(known_days) AS kpi_date, 0L AS active_pos, -1L AS new_pos))))""",
    )
    return (
        deltas.filter(col("kpi_date").isNotNull())
        .groupBy(*star.KPI_KEY)
        .agg(F.sum("active_pos").alias("active_pos"), F.sum("new_pos").alias("new_pos"))
    )
