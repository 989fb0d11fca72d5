"""Read-only audits of stored tables, referenced by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    lit,
    struct,
    when,
    zeroifnull,
)

from cratewise.functions.columns import any_of
from cratewise.functions.dates import Period
from cratewise.operators.checks import is_not_accepted
from cratewise.operators.parity import compare_tables
from cratewise.plans import star
from cratewise.plans.kpis.regional import build_daily_rollup
from cratewise.plans.quality.rules import is_implausible
from cratewise.plans.synthesis.star_schema import SYNTHETIC_NAMESPACE
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import KPIS, SALES_PERIOD
from cratewise.sources.warehouse import read_table

_TOTAL_COLUMNS = ("total_orders", "total_units", "total_revenue_cop")


def dq_stored_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = f"{SYNTHETIC_NAMESPACE}.{KPIS}",
    period: Period = SALES_PERIOD,
) -> DataFrame:
    """Validate a stored KPI table and reconcile it against the sales in ``period``.

    Returns one row per KPI key that is stored or has sales. ``findings`` lists the failed checks:
    ``zero_units`` (revenue without units), ``unknown_region``, ``growth_outlier``, ``missing``
    (not stored), ``unbacked`` (non-zero totals without sales) and ``mismatch`` (totals differ).
    The gap columns are stored minus actual. Duplicate keys are summed, as they would be in a report.
    """
    data = Dataset(spark, data_dir)
    stored = read_table(spark, table)
    regions = data.config.region_names
    has_growth = "yoy_revenue_growth" in stored.columns
    defects = {
        "zero_units": (col("total_units") == 0) & (col("total_revenue_cop") > 0),
        "unknown_region": is_not_accepted("region", regions) | col("region").isNull(),
        "growth_outlier": (
            is_implausible("yoy_revenue_growth") if has_growth else lit(False)
        ),
    }
    actual = build_daily_rollup(data.sales, data.centers, regions, period).filter(
        "NOT is_imputed"
    )
    combined = stored.select(
        *star.KPI_KEY,
        struct(*_TOTAL_COLUMNS).alias("stored"),
        *(c.alias(n) for n, c in defects.items()),
    )
    combined = combined.unionByName(
        actual.select(*star.KPI_KEY, struct(*_TOTAL_COLUMNS).alias("actual")), True
    )
    comparison = combined.groupBy(*star.KPI_KEY).agg(
        *(bool_or(name).alias(name) for name in defects),
        *((count(side) > 0).alias(f"is_{side}") for side in ("stored", "actual")),
        *(
            F.sum(f"{side}.{name}").alias(f"{side}_{name}")
            for side in ("stored", "actual")
            for name in _TOTAL_COLUMNS
        ),
    )

    is_stored = col("is_stored")
    is_actual = col("is_actual")
    totals_differ = any_of(
        ~col(f"stored_{name}").eqNullSafe(col(f"actual_{name}"))
        for name in _TOTAL_COLUMNS
    )
    findings = {
        **{name: col(name) for name in defects},
        "missing": ~is_stored,
        "unbacked": ~is_actual
        & any_of(col(f"stored_{name}") != 0 for name in _TOTAL_COLUMNS),
        "mismatch": is_stored & is_actual & totals_differ,
    }
    gaps = {"units_gap": "total_units", "revenue_gap_cop": "total_revenue_cop"}
    return comparison.select(
        *star.KPI_KEY,
        array_compact(
            array(*(when(condition, name) for name, condition in findings.items()))
        ).alias("findings"),
        *(
            (zeroifnull(f"stored_{name}") - zeroifnull(f"actual_{name}")).alias(gap)
            for gap, name in gaps.items()
        ),
    )


def migration_parity(
    spark: SparkSession,
    legacy: str,
    migrated: str,
    keys: Sequence[str],
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Compare a legacy table with its migrated replacement, both given by name. An empty result means they match."""
    return compare_tables(
        read_table(spark, legacy).drop(*ignored),
        read_table(spark, migrated).drop(*ignored),
        keys,
    )
