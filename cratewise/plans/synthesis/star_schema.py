"""Generate the full star schema, inject defects and write it to the warehouse."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from cratewise.functions.draws import DEFAULT_SEED
from cratewise.operators.aggregates import count_tables
from cratewise.operators.defects import inject_defects
from cratewise.operators.rows import stack_tables
from cratewise.plans.defects.classes import get_table_defects
from cratewise.plans.star import ROWS_AT_SCALE_1, infer_scale
from cratewise.plans.synthesis import tables
from cratewise.session import run_concurrently
from cratewise.sources.configuration import Configuration
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import materialize
from cratewise.sources.schemas import (
    CENTERS,
    CONFIGURATION_TABLES,
    KPIS,
    PROMOTIONS,
    PURCHASES,
    SALES,
    SALES_PERIOD,
)
from cratewise.sources.warehouse import RowCountMismatch, Warehouse

SYNTHETIC_NAMESPACE = "cratewise_synthetic"
LEDGER_TABLE = "defect_ledger"
SELLING_SHARE = 0.7


@dataclass(frozen=True)
class StarSchema:
    """The five stored ``tables`` by name, and a ``ledger`` of injected defects by table and row."""

    tables: dict[str, DataFrame]
    ledger: DataFrame


def build_star_schema(
    config: Configuration, warehouse: Warehouse, scale: int, seed: int = DEFAULT_SEED
) -> StarSchema:
    """Generate each table, inject its defects and write it, overwriting existing data.

    Downstream tables are derived from the stored, already corrupted upstream tables, so defects
    propagate as they would in production. The configuration is written to the same namespace so
    other jobs can use it as their input. Raises ``RowCountMismatch`` if a table's stored row count
    differs from the generated count.
    """
    spark = warehouse.spark
    stored_tables, ledgers = {}, {}

    def write_table(name: str, clean_df: DataFrame, expected_count: int) -> DataFrame:
        injection = inject_defects(
            clean_df,
            get_table_defects(name, scale),
            seed,
            name,
            row_count=expected_count,
        )
        stored_tables[name] = warehouse.replace(name, injection.table.drop("defects"))
        if (actual_count := stored_tables[name].count()) != expected_count:
            raise RowCountMismatch(
                f"{name} was generated with {expected_count} rows, but {actual_count} are stored"
            )
        ledgers[name] = injection.ledger_of(stored_tables[name])
        return stored_tables[name]

    num_centers = sum(config.by_region("planned_dcs").values()) * scale
    num_purchases, num_promotions = (
        ROWS_AT_SCALE_1[name] * scale for name in (PURCHASES, PROMOTIONS)
    )

    def write_centers_and_facts() -> None:
        centers = write_table(
            CENTERS, tables.generate_centers(spark, config, scale, seed), num_centers
        )
        selling_centers = tables.select_selling_centers(centers, SELLING_SHARE)
        run_concurrently(
            spark,
            partial(write_sales_and_kpis, centers, selling_centers),
            lambda: write_table(
                PURCHASES,
                tables.generate_purchases(selling_centers, config, num_purchases, seed),
                num_purchases,
            ),
        )

    def write_sales_and_kpis(centers: DataFrame, selling_centers: DataFrame) -> None:
        num_days = SALES_PERIOD.days
        sales = write_table(
            SALES,
            tables.generate_sales(selling_centers, config, SALES_PERIOD, seed),
            selling_centers.count() * num_days,
        )
        kpis = materialize(
            tables.generate_kpis(sales, centers, config, SALES_PERIOD, seed)
        )
        write_table(KPIS, kpis, len(config.region_names) * num_days)

    run_concurrently(
        spark,
        write_centers_and_facts,
        lambda: write_table(
            PROMOTIONS,
            tables.generate_promotions(spark, config, scale, seed),
            num_promotions,
        ),
        *(
            lambda name=name: warehouse.replace(name, config.table(name))
            for name in CONFIGURATION_TABLES
        ),
    )
    return StarSchema(
        stored_tables, warehouse.replace(LEDGER_TABLE, stack_tables(ledgers))
    )


def synth_star_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = SYNTHETIC_NAMESPACE,
    seed: int = DEFAULT_SEED,
    scale: int | None = None,
) -> DataFrame:
    """Generate and write the five tables with injected defects, and return row and defect counts.

    One unit of ``scale`` is 200,000 purchases; by default the scale is inferred from the input.
    """
    dataset = Dataset(spark, data_dir)
    scale = infer_scale(dataset.purchases, PURCHASES) if scale is None else scale
    schema = build_star_schema(dataset.config, Warehouse(spark, namespace), scale, seed)
    defect_counts = schema.ledger.groupBy("table_name").agg(
        count_distinct("defect").alias("defect_classes"),
        count("*").alias("planted_edits"),
    )
    # Materialize the summary so it stays readable after a later run overwrites the tables.
    return materialize(
        count_tables(schema.tables).join(defect_counts, "table_name", "left").fillna(0)
    )
