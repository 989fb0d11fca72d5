"""Daily KPIs per sales region."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from cratewise.functions.dates import Period, format_year_month, month_start
from cratewise.functions.numbers import (
    growth,
    safe_ratio,
    round_half_even,
    sum_money,
    sum_or_zero,
    weighted_mean,
)
from cratewise.operators.aggregates import count_per_group
from cratewise.operators.joins import fill_gaps, with_calendar
from cratewise.operators.timeseries import (
    count_active_and_new,
    rolling_distinct_count,
    with_prior_year,
)
from cratewise.plans import star
from cratewise.sources.dataset import Dataset
from cratewise.sources.generated import value_table
from cratewise.sources.schemas import ALL, PURCHASE_PERIOD, SALES_PERIOD, UNKNOWN
from cratewise.sources.warehouse import DEFAULT_NAMESPACE, Warehouse

_ZERO_TOTALS = {"total_orders": 0, "total_units": 0, "total_revenue_cop": 0.0}


def build_daily_rollup(
    sales: DataFrame,
    centers: DataFrame,
    regions: Sequence[str],
    period: Period,
    fallback: Mapping[str, object] = _ZERO_TOTALS,
) -> DataFrame:
    """Compute center count, orders, units, revenue and average ticket per region and day in the period.

    Sales rows are not deduplicated, and each counts once in every region that lists its center.
    ``total_dcs`` counts dimension rows. Region-days without sales get the ``fallback`` totals and
    are flagged with ``is_imputed``.
    """
    period_sales = sales.filter(period.contains("sale_date"))
    totals = star.aggregate_daily_totals(
        star.get_regional_sales(period_sales, centers, regions)
    )
    regions_df = value_table(sales.sparkSession, "region", regions)
    date_spine = with_calendar(
        count_per_group(centers, regions_df, "region", "total_dcs"), period, "kpi_date"
    )
    revenue = round_half_even("total_revenue_cop")
    return fill_gaps(date_spine, totals, star.KPI_KEY, fallback).select(
        *star.KPI_KEY,
        "total_dcs",
        "total_orders",
        "total_units",
        revenue.alias("total_revenue_cop"),
        safe_ratio(revenue, "total_orders").alias("avg_ticket_cop"),
        "is_imputed",
    )


def with_yearly_growth(kpis: DataFrame) -> DataFrame:
    """Add ``yoy_revenue_growth``, against the region's row for the same date a year earlier."""
    yoy_df = with_prior_year(
        kpis, ["region"], "kpi_date", "total_revenue_cop", "_prior"
    )
    yoy_growth = growth("total_revenue_cop", "_prior")
    return yoy_df.withColumn("yoy_revenue_growth", yoy_growth).drop("_prior")


def kpi_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = SALES_PERIOD,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write the dense region-by-day table of centers, orders, units, revenue and average ticket."""
    data = Dataset(spark, data_dir)
    rollup = build_daily_rollup(
        data.sales, data.centers, data.config.region_names, period
    )
    return Warehouse(spark, namespace).replace("kpi_daily_rollup", rollup)


def regional_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum orders, units and revenue by region and day, omitting region-days without sales."""
    data = Dataset(spark, data_dir)
    return star.aggregate_daily_totals(
        star.get_regional_sales(data.sales, data.centers, data.config.region_names)
    )


def kpi_daily_measured(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = SALES_PERIOD,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write each region's daily fill rate, outlet counts and YoY growth, computed from the fact tables.

    Only the latest report per center and day is used. The fill rate is weighted by delivered orders
    and excludes rates that are missing or outside [0, 1].
    """
    data = Dataset(spark, data_dir)
    regions = data.config.region_names
    period_sales = data.sales.filter(period.contains("sale_date"))
    has_weight = (col("orders_delivered") > 0) & col("fill_rate_pct").between(0, 1)
    fill_rate = weighted_mean(
        "fill_rate_pct", when(has_weight, col("orders_delivered"))
    )
    totals = star.aggregate_daily_totals(
        star.get_regional_reports(period_sales, data.centers, regions),
        fill_rate.alias("fill_rate_pct"),
    )
    visits = star.get_regional_visits(data.purchases, regions)
    outlet_counts = count_active_and_new(visits, ["region"], "kpi_date", "pos_id")

    date_spine = with_calendar(
        value_table(spark, "region", regions), period, "kpi_date"
    )
    filled_df = with_yearly_growth(
        fill_gaps(date_spine, totals, star.KPI_KEY, _ZERO_TOTALS)
    )
    kpis = filled_df.join(outlet_counts, list(star.KPI_KEY), "left").select(
        *star.KPI_KEY,
        "total_orders",
        "total_revenue_cop",
        "fill_rate_pct",
        "yoy_revenue_growth",
        coalesce("active", lit(0)).alias("active_pos"),
        coalesce("new", lit(0)).alias("new_pos"),
    )
    return Warehouse(spark, namespace).replace("kpi_daily_measured", kpis)


def kpi_active_outlets(
    spark: SparkSession, data_dir: str, *, period: Period = PURCHASE_PERIOD
) -> DataFrame:
    """Count distinct purchasing outlets per region, daily and over a rolling 28-day window."""
    data = Dataset(spark, data_dir)
    regions = data.config.region_names
    visits = star.get_regional_visits(data.purchases, regions)
    regions_df = value_table(spark, "region", regions)
    counts = rolling_distinct_count(
        visits, regions_df, "kpi_date", "pos_id", period, days=28
    )
    return counts.withColumnsRenamed(
        {"on_day": "active_pos", "in_window": "active_pos_28d"}
    )


def margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, margin, cancellations and returns by region and month, with subtotals.

    The latest report per center and day counts once, under the region of the center's latest
    dimension row or else ``UNKNOWN``, so months sum to region subtotals and regions to the total.
    """
    data = Dataset(spark, data_dir)
    money_cols = ("revenue_cop", "discount_cop", "cogs_cop")
    count_cols = ("orders_cancelled", "orders_delivered", "returns_units", "units_sold")
    agg_exprs = [sum_money(name).alias(name) for name in money_cols]
    agg_exprs += [sum_or_zero(name).alias(name) for name in count_cols]

    month = month_start("sale_date").alias("month_start")
    monthly_df = (
        star.get_latest_reports(data.sales).groupBy("dc_id", month).agg(*agg_exprs)
    )
    is_configured = col("region").isin(data.config.region_names)
    enriched_df = monthly_df.join(
        star.get_latest_centers(data.centers, "region"), "dc_id", "left"
    ).select(
        when(is_configured, col("region")).otherwise(UNKNOWN).alias("region"),
        format_year_month("month_start").alias("sale_month"),
        *money_cols,
        *count_cols,
    )
    totals = (
        enriched_df.rollup("region", "sale_month")
        .agg(*agg_exprs)
        .fillna(ALL, ["region", "sale_month"])
    )

    margin = col("revenue_cop") - col("discount_cop") - col("cogs_cop")
    orders = col("orders_cancelled") + col("orders_delivered")
    return totals.select(
        "region",
        "sale_month",
        "revenue_cop",
        margin.alias("margin_cop"),
        try_divide(margin, "revenue_cop").alias("margin_rate"),
        try_divide("orders_cancelled", orders).alias("cancel_rate"),
        try_divide("returns_units", "units_sold").alias("return_rate"),
    )


def sales_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all raw sales rows into control totals for reconciling other reports."""
    return Dataset(spark, data_dir).sales.agg(
        count("*").alias("reports"),
        sum_or_zero("orders_delivered").alias("total_orders"),
        sum_or_zero("units_sold").alias("total_units"),
        sum_money("revenue_cop").alias("total_revenue_cop"),
    )
