"""Jobs that inject all of a table's defect classes and write the corrupted copy with its ledger.

Defect counts scale with the table, so the fraction of corrupted rows stays roughly constant.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cratewise.functions.draws import DEFAULT_SEED
from cratewise.operators.defects import InjectionResult, inject_defects
from cratewise.operators.rows import stack_tables, replace_nan_with_null
from cratewise.plans.defects.classes import (
    center_defects,
    get_table_defects,
    get_kpi_defects,
)
from cratewise.plans.star import scale_for_row_count, infer_scale
from cratewise.session import run_concurrently
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import staged
from cratewise.sources.schemas import (
    CENTERS,
    KPIS,
    PROMOTIONS,
    PURCHASES,
    RAW_STAR_TABLES,
    SALES,
)
from cratewise.sources.warehouse import DEFAULT_NAMESPACE, Warehouse


def inject_plan_centers(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Inject six defect classes into the centers; ``donor_row_id`` is a duplicate ID's source row."""
    centers = Dataset(spark, data_dir).centers
    defects = center_defects(infer_scale(centers, CENTERS), donor_row_id="row_id")
    with_donor_id = centers.withColumn("donor_row_id", lit(None).cast("long"))
    result = inject_defects(with_donor_id, defects, seed, CENTERS)
    corrupted = result.table.select(*centers.columns, "defects", "donor_row_id")
    return _write_corrupted_table(
        Warehouse(spark, namespace), CENTERS, replace(result, table=corrupted)
    )


def inject_plan_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Inject zero and negative revenue, null dates and inflated fill rates into the daily sales."""
    result = _inject_all_defects(Dataset(spark, data_dir).sales, SALES, seed)
    return _write_corrupted_table(Warehouse(spark, namespace), SALES, result)


def inject_plan_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Inject lowercase brands, negative units, orphan regions and unknown centers into the purchases."""
    result = _inject_all_defects(Dataset(spark, data_dir).purchases, PURCHASES, seed)
    return _write_corrupted_table(Warehouse(spark, namespace), PURCHASES, result)


def inject_plan_promos(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Inject inverted periods, out-of-range percentages and null names into the promotions."""
    result = _inject_all_defects(
        replace_nan_with_null(Dataset(spark, data_dir).promotions), PROMOTIONS, seed
    )
    return _write_corrupted_table(Warehouse(spark, namespace), PROMOTIONS, result)


def corrupt_kpis(
    kpis: DataFrame, warehouse: Warehouse, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject zero units, unknown regions and sentinel growth into a regional KPI table, and write it.

    One defect overwrites ``region``, so rows are keyed by ``source_region`` and ``kpi_date``.
    """
    with staged(warehouse.spark, kpis) as clean:
        keys = [col("region").alias("source_region"), "kpi_date"]
        keyed = clean.select(*keys, *clean.drop("kpi_date").columns)
        result = inject_defects(
            keyed, get_kpi_defects(), seed, KPIS, ["source_region", "kpi_date"]
        )
        return _write_corrupted_table(warehouse, KPIS, result)


def preview_defect_ledger(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """List the rows each defect would affect in the four raw tables, without writing any tables."""
    data = Dataset(spark, data_dir)
    tasks = (
        partial(_inject_all_defects, data.table(name), name, seed)
        for name in RAW_STAR_TABLES
    )
    results = zip(RAW_STAR_TABLES, run_concurrently(spark, *tasks))
    return stack_tables({name: result.ledger for name, result in results})


def _inject_all_defects(rows: DataFrame, table: str, seed: int) -> InjectionResult:
    row_count = rows.count()
    return inject_defects(
        rows,
        get_table_defects(table, scale_for_row_count(row_count, table)),
        seed,
        table,
        row_count=row_count,
    )


def _write_corrupted_table(
    warehouse: Warehouse, table: str, result: InjectionResult
) -> DataFrame:
    corrupted = warehouse.replace(f"corrupted_{table}", result.table)
    warehouse.replace(f"corrupted_{table}_ledger", result.ledger_of(corrupted))
    return corrupted
