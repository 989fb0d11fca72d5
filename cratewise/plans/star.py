"""Shared transformations for reading the raw star schema.

The center dimension contains duplicate ids, and centers resend or correct their daily reports, so
joining or summing without deduplication would overcount.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cratewise.functions.numbers import sum_money, sum_or_zero
from cratewise.operators.dedup import keep_last
from cratewise.operators.joins import lookup_join
from cratewise.sources.schemas import CENTERS, PROMOTIONS, PURCHASES, SALES

REPORT_KEY = ("dc_id", "sale_date")
KPI_KEY = ("region", "kpi_date")

# Nominal row count of each table at scale factor 1.
ROWS_AT_SCALE_1 = {CENTERS: 50, SALES: 20_000, PURCHASES: 200_000, PROMOTIONS: 150}


def infer_scale(df: DataFrame, table_name: str) -> int:
    """Return the smallest scale factor at which the table has at least as many rows as ``df``."""
    return scale_for_row_count(df.count(), table_name)


def scale_for_row_count(row_count: int, table_name: str) -> int:
    """Return the smallest scale factor at which the table has at least ``row_count`` rows."""
    return math.ceil(row_count / ROWS_AT_SCALE_1[table_name])


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Return the sales reports with a non-null ``sale_date``."""
    return sales.filter(col("sale_date").isNotNull())


def get_latest_reports(sales: DataFrame) -> DataFrame:
    """Deduplicate dated sales reports, keeping the latest per center and day."""
    return keep_last(filter_dated_sales(sales), REPORT_KEY)


def get_daily_orders(sales: DataFrame) -> DataFrame:
    """Return delivered orders from the latest report per center and day, dropping null counts."""
    orders = get_latest_reports(sales.select("row_id", *REPORT_KEY, "orders_delivered"))
    return orders.filter(col("orders_delivered").isNotNull()).drop("row_id")


def get_latest_centers(centers: DataFrame, *columns: str) -> DataFrame:
    """Return each center id with the given columns from its latest dimension row."""
    return keep_last(centers.select("row_id", "dc_id", *columns), ["dc_id"]).drop(
        "row_id"
    )


def get_center_regions(centers: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Return the distinct (``dc_id``, ``region``) pairs for the given regions."""
    return (
        centers.filter(col("region").isin(list(regions)))
        .select("dc_id", "region")
        .distinct()
    )


def get_regional_sales(
    sales: DataFrame, centers: DataFrame, regions: Sequence[str]
) -> DataFrame:
    """Join every dated sales row, including duplicates, to each region that lists its center."""
    return lookup_join(
        filter_dated_sales(sales), get_center_regions(centers, regions), ["dc_id"]
    )


def get_regional_reports(
    sales: DataFrame, centers: DataFrame, regions: Sequence[str]
) -> DataFrame:
    """Like ``get_regional_sales``, but for the latest reports only, which limits skew on ``dc_id``."""
    return get_latest_reports(sales).join(get_center_regions(centers, regions), "dc_id")


def aggregate_daily_totals(regional_sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate orders, units, revenue and any ``extra_aggs`` by region and ``kpi_date``."""
    return regional_sales.groupBy("region", col("sale_date").alias("kpi_date")).agg(
        sum_or_zero("orders_delivered").alias("total_orders"),
        sum_or_zero("units_sold").alias("total_units"),
        sum_money("revenue_cop").alias("total_revenue_cop"),
        *extra_aggs,
    )


def get_regional_visits(purchases: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Return ``region``, ``kpi_date`` and ``pos_id`` for each dated purchase in the given regions."""
    has_region_and_date = (
        col("region").isin(list(regions)) & col("activity_date").isNotNull()
    )
    return purchases.filter(has_region_and_date).select(
        "region", col("activity_date").alias("kpi_date"), "pos_id"
    )
