"""A demand model trained across all centers, with prediction intervals.

A center's log orders are modelled as the sum of a level, a trend, a weekday effect and a month
effect. The effects are partially pooled: they are first estimated across all centers, then adjusted
per center with shrinkage, so a center with only a few weeks of data still gets yearly seasonality.
"""

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expm1,
    expr,
    get,
    greatest,
    least,
    lit,
    log1p,
    month,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_pop,
    weekday,
    when,
)

from cratewise.functions.dates import Period, date_literal
from cratewise.functions.lookups import list_lookup
from cratewise.operators.joins import with_calendar
from cratewise.plans import star
from cratewise.plans.demand.seasonal import (
    DEFAULT_CUTOFF,
    DEFAULT_HORIZON,
    with_actuals,
)
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import materialize
from cratewise.sources.warehouse import DEFAULT_NAMESPACE, Warehouse

MODEL_TABLE = "demand_model"

_MIN_TRAINING_DAYS = 56
_RECENT_DAYS = 28
_CLIPPING_DEVIATIONS = 3
# Shrinkage prior: a center-specific effect gets half weight with this many observed days.
_PRIOR_DAYS = 14
# The equivalent prior for the trend, as a sum of squared days; about four months of daily data.
_PRIOR_TREND_PENALTY = 150_000.0
_CYCLE_LENGTHS = {"weekday": 7, "month": 12}


def train_demand_model(orders: DataFrame, cutoff: date) -> DataFrame:
    """Fit one parameter row per center with 56+ observations by the cutoff, one in the last 28 days."""
    cells = materialize(_aggregate_history(orders, cutoff))
    pooled_effects = _compute_pooled_effects(cells)
    effects = {
        f"{cycle}_effect": list_lookup(cycle, pooled_effects[cycle], "double")
        for cycle in _CYCLE_LENGTHS
    }
    cells = cells.withColumns(effects).withColumn(
        "rest", col("log") - sum(map(col, effects))
    )
    cells = _add_trend(cells)
    for cycle in _CYCLE_LENGTHS:
        cells = _add_center_effect(cells, cycle)

    recent_days = when(col("is_recent"), col("days"))
    level_shift = F.sum(col("rest") * recent_days) / (
        F.sum(recent_days) + 2 * _PRIOR_DAYS
    )
    within_cell_sse = expr(
        "log_spread - 2 * slope * covariation + slope * slope * t_spread"
    )
    cell_rmse = sqrt(
        greatest(within_cell_sse, lit(0.0)) / col("days") + col("rest") ** 2
    )
    models = cells.groupBy("dc_id").agg(
        date_literal(cutoff).alias("trained_through"),
        F.sum("days").alias("training_days"),
        (F.max("intercept") + level_shift).alias("level"),
        F.max("slope").alias("slope"),
        *(_effect_array(cycle, pooled_effects[cycle]) for cycle in _CYCLE_LENGTHS),
        # Average the per-cell RMSE rather than the MSE so one outage does not widen every interval.
        (F.sum(cell_rmse * col("days")) / F.sum("days")).alias("deviation"),
    )
    return models.filter(
        (col("training_days") >= _MIN_TRAINING_DAYS) & col("level").isNotNull()
    )


def forecast_demand(
    model: DataFrame, period: Period, coverage: float = 0.8
) -> DataFrame:
    """Forecast daily orders per modelled center, with a prediction interval of the given coverage."""
    date_col = "forecast_date"
    log_forecast = (
        col("level")
        + col("slope") * datediff(date_col, "trained_through")
        + get("weekday_effects", weekday(date_col))
        + get("month_effects", month(date_col) - 1)
    )
    margin = col("deviation") * NormalDist().inv_cdf((1 + coverage) / 2)

    def inverse_transform(log_orders: Column) -> Column:
        return greatest(expm1(log_orders), lit(0.0))

    return with_calendar(model, period, date_col).select(
        "dc_id",
        date_col,
        inverse_transform(log_forecast).alias("forecast"),
        inverse_transform(log_forecast - margin).alias("forecast_low"),
        inverse_transform(log_forecast + margin).alias("forecast_high"),
    )


def demand_forecast_learned(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    horizon: int = DEFAULT_HORIZON,
    train: bool = True,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Train and save the demand model, and forecast the days after the cutoff with an 80% interval.

    With ``train=False``, reuse the model that an earlier run saved in the namespace.
    """
    orders = star.get_daily_orders(Dataset(spark, data_dir).sales)
    warehouse = Warehouse(spark, namespace)
    if train:
        warehouse.replace(MODEL_TABLE, train_demand_model(orders, cutoff))
    forecast_period = Period.after(cutoff, horizon)
    return with_actuals(
        forecast_demand(warehouse.read(MODEL_TABLE), forecast_period),
        orders,
        forecast_period,
    )


def _aggregate_history(orders: DataFrame, cutoff: date) -> DataFrame:
    """Compute sufficient statistics per cell: center, weekday, month of year and ``is_recent``.

    ``log`` is the mean of the log orders after clipping outliers, and ``t`` is the mean offset from
    the cutoff in days. ``t_spread``, ``log_spread`` and ``covariation`` are the centered sums of
    squares and cross-products.
    """
    history = orders.filter(col("sale_date") <= date_literal(cutoff))
    observations = history.select(
        "dc_id",
        datediff("sale_date", date_literal(cutoff)).alias("t"),
        weekday("sale_date").alias("weekday"),
        (month("sale_date") - 1).alias("month"),
        log1p(greatest("orders_delivered", lit(0))).alias("log"),
    )
    window = Window.partitionBy("dc_id", "weekday")
    mean_log = avg("log").over(window)
    margin = stddev_pop("log").over(window) * _CLIPPING_DEVIATIONS
    clipped = observations.withColumn(
        "log", least(greatest("log", mean_log - margin), mean_log + margin)
    )
    return clipped.groupBy(
        "dc_id", *_CYCLE_LENGTHS, (col("t") > -_RECENT_DAYS).alias("is_recent")
    ).agg(
        count("*").alias("days"),
        avg("t").alias("t"),
        avg("log").alias("log"),
        regr_sxx("log", "t").alias("t_spread"),
        regr_syy("log", "t").alias("log_spread"),
        regr_sxy("log", "t").alias("covariation"),
    )


def _compute_pooled_effects(cells: DataFrame) -> dict[str, list[float]]:
    """Estimate pooled weekday and month effects from each center's deviations from its own mean."""
    centered = cells.withColumn("excess", col("log") - _daily_mean("log", ["dc_id"]))
    effect = F.sum(col("excess") * col("days")) / (F.sum("days") + _PRIOR_DAYS)
    grouping_sets = [[cycle] for cycle in _CYCLE_LENGTHS]
    rows = (
        centered.groupingSets(grouping_sets, *_CYCLE_LENGTHS)
        .agg(effect.alias("effect"))
        .collect()
    )
    by_position = {
        cycle: {row[cycle]: row.effect for row in rows} for cycle in _CYCLE_LENGTHS
    }
    return {
        cycle: [
            by_position[cycle].get(position, 0.0) for position in range(cycle_length)
        ]
        for cycle, cycle_length in _CYCLE_LENGTHS.items()
    }


def _add_trend(cells: DataFrame) -> DataFrame:
    """Fit a ridge-penalized linear trend per center and subtract it from the residual (``rest``)."""
    with_means = cells.withColumns(
        {f"mean_{name}": _daily_mean(name, ["dc_id"]) for name in ("t", "rest")}
    )
    centered_t = col("t") - col("mean_t")
    window = Window.partitionBy("dc_id")
    sxy = F.sum(col("covariation") + col("days") * centered_t * col("rest")).over(
        window
    )
    sxx = F.sum(col("t_spread") + col("days") * centered_t * centered_t).over(window)
    return (
        with_means.withColumn("slope", sxy / (sxx + _PRIOR_TREND_PENALTY))
        .withColumn("intercept", col("mean_rest") - col("slope") * col("mean_t"))
        .withColumn("rest", col("rest") - col("intercept") - col("slope") * col("t"))
    )


def _add_center_effect(cells: DataFrame, cycle: str) -> DataFrame:
    """Move each center's shrunken mean residual per weekday or month from ``rest`` into that effect."""
    effect_col = f"{cycle}_effect"
    return cells.withColumn(
        "own", _daily_mean("rest", ["dc_id", cycle], _PRIOR_DAYS)
    ).withColumns(
        {effect_col: col(effect_col) + col("own"), "rest": col("rest") - col("own")}
    )


def _daily_mean(value_col: str, keys: Sequence[str], prior_days: int = 0) -> Column:
    """Return the day-weighted mean per key, shrunk toward 0 by ``prior_days`` pseudo-observations."""
    window = Window.partitionBy(*keys)
    return F.sum(col(value_col) * col("days")).over(window) / (
        F.sum("days").over(window) + prior_days
    )


def _effect_array(cycle: str, pooled_effects: list[float]) -> Column:
    """Aggregate a center's effects into an array, using the pooled effect where it has no data."""
    effect_exprs = (
        f"coalesce(max({cycle}_effect) FILTER (WHERE {cycle} = {position}), {fallback!r}D)"
        for position, fallback in enumerate(pooled_effects)
    )
    return expr(f"array({', '.join(effect_exprs)})").alias(f"{cycle}_effects")
