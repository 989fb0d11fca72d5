"""A like-for-like demand index that models orders as center level * weekday factor * month index.

The terms are fitted so that modelled and observed orders have the same total for every center,
weekday and month (iterative proportional fitting). Given the shared terms, each center's level
depends only on its own row, so each iteration is a single scan with no join and collects just one
row per weekday and month. Anderson acceleration of the shared terms keeps the iteration count low
even when the centers' date ranges barely overlap.
"""

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    inline,
    lit,
    log,
    struct,
    year,
)

from cratewise.functions.columns import literal
from cratewise.plans import star
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import materialize
from cratewise.sources.generated import empty_table, local_table
from cratewise.sources.schemas import DOUBLE, TEXT, struct_of

_TERMS_SCHEMA = struct_of(kind=TEXT, member=TEXT, estimate=DOUBLE)
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 1_000
_LOCAL_SWEEPS = 50
_ACCELERATION_HISTORY_SIZE = 50
_MAX_STEP_SIZE = 5.0


def demand_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit center levels, weekday factors and month indexes to days with positive orders.

    Weekday factors and month indexes are each normalized to a mean of 1. Fitting jointly prevents
    centers that start or stop reporting from biasing the index.
    """
    orders = star.get_daily_orders(Dataset(spark, data_dir).sales).filter(
        col("orders_delivered") > 0
    )
    fit = _FactorFit(materialize(_aggregate_center_orders(orders)))
    if not fit.months:
        return empty_table(spark, _TERMS_SCHEMA)
    log_terms = _find_fixed_point(
        fit.improve, np.zeros(len(fit.weekdays) + len(fit.months))
    )

    members = [("weekday", str(weekday)) for weekday in fit.weekdays]
    members += [
        ("month", f"{month // 12:04d}-{month % 12 + 1:02d}") for month in fit.months
    ]
    shared_terms = [
        {"kind": kind, "member": member, "estimate": estimate}
        for (kind, member), estimate in zip(members, np.exp(log_terms).tolist())
    ]
    levels = (
        fit.with_levels(log_terms)
        .select(lit("center"), "dc_id", "level")
        .toDF(*_TERMS_SCHEMA.names)
    )
    return levels.unionByName(local_table(spark, shared_terms, _TERMS_SCHEMA))


def _aggregate_center_orders(orders: DataFrame) -> DataFrame:
    """Return one row per center with ``total`` orders, and day and order counts by weekday and month."""
    month = year("sale_date") * 12 + F.month("sale_date") - 1
    cells = orders.groupBy(
        "dc_id", F.weekday("sale_date").alias("weekday"), month.alias("month")
    ).agg(
        count("*").alias("days"),
        F.sum("orders_delivered").cast("double").alias("orders"),
    )
    return cells.groupBy("dc_id").agg(
        F.sum("orders").alias("total"),
        collect_list(struct("weekday", "month", "days", "orders")).alias("cells"),
    )


class _FactorFit:
    """Update steps for the fit. Shared terms are passed as one log-scale vector: weekdays, then months."""

    def __init__(self, center_orders: DataFrame) -> None:
        self._calendars = center_orders
        cells = center_orders.select(inline("cells"))
        observed = (
            cells.groupBy("weekday", "month")
            .agg(F.sum("orders").alias("value"))
            .collect()
        )
        self.weekdays = sorted({row.weekday for row in observed})
        self.months = sorted({row.month for row in observed})
        self._observed = self._as_grid(observed)

    def with_levels(self, log_terms: np.ndarray) -> DataFrame:
        """Return each center's aggregates with the ``level`` that reproduces its observed total."""
        factors, indexes = self._split(np.exp(log_terms))
        first_month = self.months[0]
        by_weekday = np.zeros(7)
        by_weekday[self.weekdays] = factors
        by_month = np.zeros(self.months[-1] - first_month + 1)
        by_month[np.array(self.months) - first_month] = indexes
        factor_lookup, index_lookup = (
            literal(terms.tolist(), "array<double>") for terms in (by_weekday, by_month)
        )
        exposure = aggregate(
            "cells",
            lit(0.0),
            lambda acc, cell: acc
            + cell["days"]
            * factor_lookup[cell["weekday"]]
            * index_lookup[cell["month"] - first_month],
        )
        return self._calendars.withColumn("level", col("total") / exposure)

    def improve(self, log_terms: np.ndarray) -> tuple[np.ndarray, float]:
        """Run one iteration; return updated terms and the input's Poisson log-likelihood per order."""
        cells = self.with_levels(log_terms).select("level", inline("cells"))
        rows = (
            cells.groupBy("weekday", "month")
            .agg(
                F.sum(col("days") * col("level")).alias("value"),
                F.sum(col("orders") * log("level")).alias("likelihood"),
            )
            .collect()
        )
        exposure = self._as_grid(rows)
        weekday_totals = self._observed.sum(axis=1)
        month_totals = self._observed.sum(axis=0)
        factors, indexes = self._split(np.exp(log_terms))
        for _ in range(_LOCAL_SWEEPS):
            factors = weekday_totals / (exposure @ indexes)
            indexes = month_totals / (factors @ exposure)
        updated_log_terms = np.log(
            np.concatenate([factors / factors.mean(), indexes / indexes.mean()])
        )
        shared_log_likelihood = (
            np.concatenate([weekday_totals, month_totals]) @ log_terms
        )
        return (
            updated_log_terms,
            (shared_log_likelihood + sum(row.likelihood for row in rows))
            / month_totals.sum(),
        )

    def _split(self, terms: np.ndarray) -> list[np.ndarray]:
        return np.split(terms, [len(self.weekdays)])

    def _as_grid(self, rows: list[Row]) -> np.ndarray:
        grid = np.zeros((len(self.weekdays), len(self.months)))
        for row in rows:
            grid[
                bisect_left(self.weekdays, row.weekday),
                bisect_left(self.months, row.month),
            ] = row.value
        return grid


def _find_fixed_point(
    update_fn: Callable[[np.ndarray], tuple[np.ndarray, float]], point: np.ndarray
) -> np.ndarray:
    """Iterate ``update_fn`` to convergence with Anderson acceleration, restarting if the score drops."""
    outputs, residuals, best_score = [], [], -np.inf
    for _ in range(_MAX_ITERATIONS):
        output, score = update_fn(point)
        residual = output - point
        if np.abs(residual).max() < _TOLERANCE:
            return output
        if score < best_score - _TOLERANCE:
            point, best_score = outputs[-1], -np.inf
            outputs, residuals = outputs[-1:], residuals[-1:]
            continue
        best_score = score
        outputs = [*outputs, output][-_ACCELERATION_HISTORY_SIZE:]
        residuals = [*residuals, residual][-_ACCELERATION_HISTORY_SIZE:]
        weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residual, rcond=None)[0]
        point = output - np.clip(
            np.diff(outputs, axis=0).T @ weights, -_MAX_STEP_SIZE, _MAX_STEP_SIZE
        )
    raise RuntimeError(f"the demand factors did not settle in {_MAX_ITERATIONS} passes")
