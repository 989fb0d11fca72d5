"""Rebuild all five trusted tables in a namespace from the raw tables."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cratewise.functions.dates import Period
from cratewise.functions.numbers import nan_to_null, sum_money
from cratewise.operators.aggregates import count_tables
from cratewise.operators.rows import stack_tables
from cratewise.plans.cleaning import repairs
from cratewise.plans.cleaning.tables import store_split
from cratewise.plans.kpis.regional import build_daily_rollup
from cratewise.session import run_concurrently
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import SharedPath
from cratewise.sources.generated import local_table
from cratewise.sources.schemas import (
    AS_OF,
    CENTERS,
    DOUBLE,
    KPIS,
    LONG,
    PROMOTIONS,
    PURCHASES,
    RAW_STAR_TABLES,
    SALES,
    SALES_PERIOD,
    TEXT,
    struct_of,
)
from cratewise.sources.warehouse import RowCountMismatch, Warehouse

TRUSTED_NAMESPACE = "cratewise_trusted"

_CONTROL_COLUMNS = {
    CENTERS: "dock_count",
    SALES: "revenue_cop",
    PURCHASES: "ticket_value_cop",
    PROMOTIONS: "budget_cop",
    KPIS: "total_revenue_cop",
}
_QUARANTINE_TABLES = {
    SALES: "quarantine_daily_sales",
    PURCHASES: "quarantine_pos_activity",
    PROMOTIONS: "quarantine_trade_promos",
}
_REPORT_SCHEMA = struct_of(
    table_name=TEXT,
    rows_before=LONG,
    rows_after=LONG,
    quarantined=LONG,
    total_before=DOUBLE,
    total_after=DOUBLE,
)


def trusted_star_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = TRUSTED_NAMESPACE,
    as_of: date = AS_OF,
    period: Period = SALES_PERIOD,
) -> DataFrame:
    """Overwrite a namespace's five tables with cleaned data and its quarantine tables with rejected rows.

    Facts are validated against the repaired dimension, and KPIs are recomputed from both. Other
    tables in the namespace are unchanged. Returns each table's row count and control total before
    and after. Raises ``RowCountMismatch`` if stored and quarantined rows do not sum to the source count.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, namespace)
    for name in RAW_STAR_TABLES:
        if (
            SharedPath(spark, dataset.path(name)).absolute()
            == SharedPath(spark, warehouse.folder_of(name)).absolute()
        ):
            raise ValueError(
                f"{name} cannot be rebuilt from itself: its rejected rows would be lost on a rerun"
            )
    stats_before = _compute_control_totals(
        {
            name: warehouse.read(name)
            for name in _CONTROL_COLUMNS
            if warehouse.holds(name)
        }
    )

    config = dataset.config
    centers_df = warehouse.replace(
        CENTERS, repairs.repair_centers(dataset.centers, config, as_of)
    )
    validated_facts = {
        SALES: (
            repairs.validate_sales(dataset.sales, centers_df),
            repairs.sales_repairs(),
        ),
        PURCHASES: (
            repairs.validate_purchases(dataset.purchases, centers_df, config),
            repairs.purchase_repairs(config),
        ),
        PROMOTIONS: (repairs.validate_promotions(dataset.promotions), {}),
    }
    run_concurrently(
        spark,
        *(
            partial(store_split, warehouse, name, _QUARANTINE_TABLES[name], *args)
            for name, args in validated_facts.items()
        ),
    )

    # Read each stored table once for both the row count check and the report.
    stats_after = _compute_control_totals(
        {name: warehouse.read(name) for name in RAW_STAR_TABLES}
    )
    source_tables = {
        CENTERS: dataset.centers,
        **{name: dataset.table(name) for name in validated_facts},
    }
    quarantine_tables = {
        name: warehouse.read(name) for name in _QUARANTINE_TABLES.values()
    }
    row_counts = dict(count_tables(source_tables | quarantine_tables).collect())
    quarantine_counts = {
        name: row_counts[quarantine_name]
        for name, quarantine_name in _QUARANTINE_TABLES.items()
    }
    for name in source_tables:
        _check_row_count(
            name,
            stats_after[name][0],
            row_counts[name] - quarantine_counts.get(name, 0),
        )

    warehouse.replace(
        KPIS,
        build_daily_rollup(
            warehouse.read(SALES), centers_df, config.region_names, period
        ),
    )
    stats_after |= _compute_control_totals({KPIS: warehouse.read(KPIS)})
    _check_row_count(KPIS, stats_after[KPIS][0], len(config.region_names) * period.days)

    records = []
    for name, (rows_after, total_after) in stats_after.items():
        rows_before, total_before = stats_before.get(name, (0, 0.0))
        values = (
            name,
            rows_before,
            rows_after,
            quarantine_counts.get(name, 0),
            total_before,
            total_after,
        )
        records.append(dict(zip(_REPORT_SCHEMA.names, values)))
    return local_table(spark, records, _REPORT_SCHEMA)


def _check_row_count(table_name: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise RowCountMismatch(
            f"{table_name} has {actual} rows, but should have {expected}"
        )


def _compute_control_totals(
    tables: Mapping[str, DataFrame],
) -> dict[str, tuple[int, float]]:
    """Return each table's row count and the sum of its control column."""
    totals = {
        name: df.select(nan_to_null(_CONTROL_COLUMNS[name]).alias("control")).agg(
            count("*"), sum_money("control")
        )
        for name, df in tables.items()
    }
    return (
        {
            name: (row_count, total)
            for name, row_count, total in stack_tables(totals).collect()
        }
        if totals
        else {}
    )
