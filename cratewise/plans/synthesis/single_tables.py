"""Jobs that each generate and write one clean table, sized from the input tables by default."""

from pyspark.sql import DataFrame, SparkSession

from cratewise.functions.dates import Period
from cratewise.functions.draws import DEFAULT_SEED
from cratewise.plans.star import infer_scale
from cratewise.plans.synthesis import tables
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import CENTERS, SALES_PERIOD
from cratewise.sources.warehouse import DEFAULT_NAMESPACE, Warehouse


def synth_distribution_centers(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    scale: int | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Generate the center dimension from the region configuration."""
    dataset = Dataset(spark, data_dir)
    scale = infer_scale(dataset.centers, CENTERS) if scale is None else scale
    centers = tables.generate_centers(spark, dataset.config, scale, seed)
    return Warehouse(spark, namespace).replace("synth_distribution_centers", centers)


def synth_daily_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    period: Period = SALES_PERIOD,
    center_share: float = 1.0,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Generate seasonal daily sales for the first ``center_share`` of the centers with a region."""
    dataset = Dataset(spark, data_dir)
    selling_centers = tables.select_selling_centers(dataset.centers, center_share)
    sales = tables.generate_sales(selling_centers, dataset.config, period, seed).drop(
        "row_id"
    )
    return Warehouse(spark, namespace).replace("synth_daily_sales", sales)


def synth_pos_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    rows: int | None = None,
    center_share: float = 1.0,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Generate outlet purchases at the first ``center_share`` of the centers with a region."""
    dataset = Dataset(spark, data_dir)
    rows = dataset.purchases.count() if rows is None else rows
    selling_centers = tables.select_selling_centers(dataset.centers, center_share)
    purchases = tables.generate_purchases(selling_centers, dataset.config, rows, seed)
    return Warehouse(spark, namespace).replace("synth_pos_activity", purchases)


def synth_trade_promos(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    scale: int | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Generate a promotion calendar that scales with the number of centers."""
    dataset = Dataset(spark, data_dir)
    scale = infer_scale(dataset.centers, CENTERS) if scale is None else scale
    promotions = tables.generate_promotions(spark, dataset.config, scale, seed).drop(
        "row_id"
    )
    return Warehouse(spark, namespace).replace("synth_trade_promos", promotions)


def synth_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    period: Period = SALES_PERIOD,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Generate the regional KPI table, with actual totals where sales exist and random ones elsewhere."""
    dataset = Dataset(spark, data_dir)
    kpis = tables.generate_kpis(
        dataset.sales, dataset.centers, dataset.config, period, seed
    ).drop("row_id")
    return Warehouse(spark, namespace).replace("synth_daily_kpis", kpis)
