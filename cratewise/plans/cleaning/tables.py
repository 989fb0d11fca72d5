"""Jobs that write cleaned copies of the raw tables and quarantine the rejected rows."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cratewise.operators.aggregates import count_tables
from cratewise.operators.rows import union_all, update_where
from cratewise.plans.cleaning.repairs import (
    OK,
    validate_purchases,
    validate_sales,
    purchase_repairs,
    repair_centers,
    sales_repairs,
)
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import AS_OF
from cratewise.sources.warehouse import DEFAULT_NAMESPACE, RowCountMismatch, Warehouse


def clean_centers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write the repaired center dimension and return its key and repairable columns."""
    data = Dataset(spark, data_dir)
    repaired = repair_centers(data.centers, data.config, as_of)
    stored = Warehouse(spark, namespace).replace("clean_distribution_centers", repaired)
    id_columns = ("row_id", "dc_code", "dc_id", "region")
    return stored.select(
        *id_columns, "dc_type", "opened_date", "latitude", "longitude", "dock_count"
    )


def clean_daily_sales(
    spark: SparkSession, data_dir: str, *, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Split sales into a clean table with one row per center and day, and a quarantine table."""
    data = Dataset(spark, data_dir)
    validated = validate_sales(data.sales, data.centers)
    table_names = ("clean_daily_sales", "quarantine_daily_sales")
    tables = store_split(
        Warehouse(spark, namespace), *table_names, validated, sales_repairs()
    )
    _check_row_counts(data.sales, dict(zip(table_names, tables)))
    return union_all(tables).select("row_id", "dc_id", "sale_date", "status")


def clean_pos_activity(
    spark: SparkSession, data_dir: str, *, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Quarantine duplicate and invalid purchases; repair brand, channel and category in the rest."""
    data = Dataset(spark, data_dir)
    validated = validate_purchases(data.purchases, data.centers, data.config)
    repairs = purchase_repairs(data.config)
    warehouse = Warehouse(spark, namespace)
    table_names = ("clean_pos_activity", "quarantine_pos_activity")
    clean, quarantine = store_split(warehouse, *table_names, validated, repairs)
    _check_row_counts(data.purchases, dict(zip(table_names, (clean, quarantine))))
    return clean.unionByName(quarantine.withColumns(repairs)).select(
        "row_id", *repairs, "status"
    )


def store_split(
    warehouse: Warehouse,
    clean_name: str,
    quarantine_name: str,
    assessed: DataFrame,
    repairs: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Write repaired ``ok`` rows, quarantine the rest unchanged, and read both back with ``status``."""
    flagged = assessed.withColumn("is_ok", col("status") == OK)
    is_ok = col("is_ok")
    transforms = {
        clean_name: lambda df: df.filter(is_ok).drop("is_ok", "status"),
        quarantine_name: lambda df: df.filter(~is_ok).drop("is_ok"),
    }
    stored = warehouse.replace_from(
        update_where(flagged, is_ok, repairs), transforms, split_by="is_ok"
    )
    return stored[clean_name].withColumn("status", lit(OK)), stored[quarantine_name]


def _check_row_counts(source: DataFrame, outputs: Mapping[str, DataFrame]) -> None:
    """Raise ``RowCountMismatch`` unless the output row counts sum to the source row count."""
    counts = dict(count_tables({"received": source, **outputs}).collect())
    if sum(counts[name] for name in outputs) != counts["received"]:
        raise RowCountMismatch(f"the rows do not add up: {counts}")
