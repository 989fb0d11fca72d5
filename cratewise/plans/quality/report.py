"""Jobs that summarise data quality across a schema and evaluate the rules against injected defects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from cratewise.functions.draws import DEFAULT_SEED
from cratewise.operators.aggregates import count_tables
from cratewise.operators.rows import stack_tables
from cratewise.plans.quality.rules import build_star_rules
from cratewise.plans.star import infer_scale
from cratewise.plans.synthesis.star_schema import (
    SYNTHETIC_NAMESPACE,
    StarSchema,
    build_star_schema,
)
from cratewise.sources.configuration import Configuration
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import materialize
from cratewise.sources.schemas import (
    AS_OF,
    CENTERS,
    DOCUMENTS,
    PURCHASES,
    RAW_STAR_TABLES,
    TOGGLES,
)
from cratewise.sources.warehouse import Warehouse


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every input table other than the configuration."""
    data = Dataset(spark, data_dir)
    return count_tables(
        {name: data.table(name) for name in (*RAW_STAR_TABLES, DOCUMENTS, TOGGLES)}
    )


def dq_report(spark: SparkSession, data_dir: str, *, as_of: date = AS_OF) -> DataFrame:
    """Count the rows checked and the violations for every rule of the four raw tables."""
    data = Dataset(spark, data_dir)
    rules = build_star_rules(data.config, data.centers, as_of)
    return stack_tables(
        {name: rules[name].summary(data.table(name)) for name in RAW_STAR_TABLES}
    )


def measure_recall(schema: StarSchema, config: Configuration) -> DataFrame:
    """Compare rule violations with the injected defects, per table and defect class.

    Counts injected rows (``planted``), true positives (``found``), false negatives (``missed``) and
    false positives (``extra``). The rules only read the table data, never the ground-truth ledger.
    """
    rules = build_star_rules(config, schema.tables[CENTERS])
    violations = {
        name: rules[name].violations(df) for name, df in schema.tables.items()
    }
    flagged = stack_tables(violations).withColumnRenamed("rule_name", "defect")
    comparison = schema.ledger.withColumn("planted", lit(True)).join(
        flagged.withColumn("flagged", lit(True)),
        ["table_name", "defect", "row_id"],
        "full",
    )
    is_injected = col("planted").isNotNull()
    is_flagged = col("flagged").isNotNull()
    return comparison.groupBy("table_name", "defect").agg(
        count_if(is_injected).alias("planted"),
        count_if(is_injected & is_flagged).alias("found"),
        count_if(is_injected & ~is_flagged).alias("missed"),
        count_if(~is_injected).alias("extra"),
    )


def dq_planted_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = SYNTHETIC_NAMESPACE,
    seed: int = DEFAULT_SEED,
    scale: int | None = None,
) -> DataFrame:
    """Inject all twenty defect classes into a synthetic schema and measure the recall of the rules.

    Two kinds of false negative are expected: a zero revenue overwritten by a negative one, and an
    inflated fill rate that is still at most 1. The only false positives are the original rows whose
    ids were copied to create duplicates.
    """
    data = Dataset(spark, data_dir)
    scale = infer_scale(data.purchases, PURCHASES) if scale is None else scale
    schema = build_star_schema(data.config, Warehouse(spark, namespace), scale, seed)
    return materialize(measure_recall(schema, data.config))
