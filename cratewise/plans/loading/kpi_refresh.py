"""Incremental refresh of the regional KPI table for days with late-arriving or corrected sales."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cratewise.operators.checks import reconcile
from cratewise.operators.timeseries import filter_to_matching_days
from cratewise.plans import star
from cratewise.plans.loading.sales_store import filter_by_load_date
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import materialize, staged
from cratewise.sources.incremental import MergeTable
from cratewise.sources.schemas import DATE, DOUBLE, LONG, TEXT, struct_of
from cratewise.sources.warehouse import DEFAULT_NAMESPACE, Warehouse

_MEASURES = ("total_orders", "total_units", "total_revenue_cop")
_TOTALS_SCHEMA = struct_of(
    region=TEXT,
    kpi_date=DATE,
    total_orders=LONG,
    total_units=LONG,
    total_revenue_cop=DOUBLE,
)


def restate_days(
    table: MergeTable,
    new_sales: DataFrame,
    sales: DataFrame,
    centers: DataFrame,
    regions: Sequence[str],
) -> None:
    """Recompute totals from all ``sales`` for the dates in ``new_sales`` and upsert them.

    Totals are overwritten rather than incremented, so the operation is idempotent.
    """
    affected_sales = filter_to_matching_days(sales, new_sales, "sale_date")
    totals = star.aggregate_daily_totals(
        star.get_regional_reports(affected_sales, centers, regions)
    )
    with staged(sales.sparkSession, totals) as staged_totals:
        table.upsert(staged_totals, star.KPI_KEY)


def kpi_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded_since: date = date(2026, 3, 1),
    state_dir: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Incrementally refresh the stored regional totals with the sales loaded since a date.

    If ``state_dir`` has no totals yet, they are first backfilled from earlier loads. The result
    marks each region-day as ``inserted``, ``updated`` or ``kept``.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, namespace)
    regions = data.config.region_names
    new_sales = filter_by_load_date(data.sales, loaded_since, None)
    state_dir = (
        state_dir
        or f"{warehouse.location}/kpi_regional_totals_state/{uuid.uuid4().hex}"
    )
    table = MergeTable(
        warehouse, "kpi_regional_totals", state_dir, _TOTALS_SCHEMA, "kpi_date"
    )
    if table.is_new:
        historical_sales = filter_by_load_date(data.sales, None, loaded_since)
        reports = star.get_regional_reports(historical_sales, data.centers, regions)
        table.upsert(star.aggregate_daily_totals(reports), star.KPI_KEY)

    previous_totals = materialize(table.read())
    restate_days(table, new_sales, data.sales, data.centers, regions)

    status = col("status")
    change_type = when(status == "missing", "inserted").when(status == "match", "kept")
    return reconcile(previous_totals, table.read(), star.KPI_KEY, _MEASURES).select(
        *star.KPI_KEY,
        *(col(f"actual_{name}").alias(name) for name in _MEASURES),
        col("stored_total_revenue_cop").alias("previous_revenue_cop"),
        change_type.otherwise("updated").alias("change"),
    )
