"""Classical decomposition of daily orders: a linear trend times weekday and month factors.

The series have one row per center and day, so window sizes are bounded by the number of days, and
all steps of a fit share a single shuffle by center.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    datediff,
    explode,
    expr,
    get,
    inline,
    lit,
    month,
    regr_intercept,
    regr_slope,
    struct,
    transform,
    try_divide,
    weekday,
    when,
)

from cratewise.functions.dates import Period, date_literal
from cratewise.operators.joins import with_calendar
from cratewise.plans import star
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import SALES_PERIOD

DEFAULT_CUTOFF = date(2026, 3, 16)
DEFAULT_HORIZON = 28
BACKTEST_CUTOFFS = (
    date(2025, 6, 16),
    date(2025, 9, 15),
    date(2025, 12, 15),
    DEFAULT_CUTOFF,
)

_TREND_ORIGIN = SALES_PERIOD.start
# The value-to-trend ratio is not meaningful when the trend is at or below this threshold.
_MIN_TREND = 1e-6


def fit_seasonal(
    daily_df: DataFrame,
    key_col: str,
    date_col: str,
    value_col: str,
    cutoffs: Sequence[date] = (date.max,),
) -> DataFrame:
    """Fit one model per series and ``cutoff``, using the days up to and including the cutoff.

    A fit requires at least two days. The trend is the least-squares line. Each weekday factor is
    the mean value-to-trend ratio, and each month factor is the mean weekday-adjusted ratio.
    Factors with no observations default to 1, and factors are not normalized.
    """
    x = _elapsed_days(date_col)
    y = col(value_col).cast("double")

    def fit_trend(cutoff: date) -> Column:
        y_train = when(col(date_col) <= date_literal(cutoff), y)
        return struct(
            date_literal(cutoff).alias("cutoff"),
            regr_intercept(y_train, x)
            .over(Window.partitionBy(key_col))
            .alias("trend_start"),
            regr_slope(y_train, x)
            .over(Window.partitionBy(key_col))
            .alias("trend_per_day"),
        )

    trends = daily_df.withColumn("trends", array(*map(fit_trend, sorted(set(cutoffs)))))
    fitted_df = trends.select(key_col, date_col, value_col, inline("trends")).filter(
        (col(date_col) <= col("cutoff")) & col("trend_per_day").isNotNull()
    )
    model_cols = [key_col, "cutoff", "trend_start", "trend_per_day"]
    calendar_cols = [
        weekday(date_col).alias("weekday"),
        (month(date_col) - 1).alias("month"),
    ]
    ratio = when(_trend(date_col) > _MIN_TREND, y / _trend(date_col))
    ratio_totals = fitted_df.groupBy(*model_cols, *calendar_cols).agg(
        count("*").alias("days"),
        F.sum(ratio).alias("ratios"),
        count(ratio).alias("counted"),
    )
    weekday_window = Window.partitionBy(key_col, "cutoff", "weekday")
    weekday_factor = try_divide(
        F.sum("ratios").over(weekday_window), F.sum("counted").over(weekday_window)
    )
    adjusted_df = ratio_totals.withColumn(
        "remainders", try_divide("ratios", weekday_factor)
    )
    return adjusted_df.groupBy(*model_cols).agg(
        F.sum("days").alias("fitted_days"),
        _mean_by_position("ratios", "weekday", 7).alias("weekday_factors"),
        _mean_by_position("remainders", "month", 12).alias("month_factors"),
    )


def seasonal_prediction(date_col: str) -> Column:
    """Return the prediction of each row's ``fit_seasonal`` model, without rounding or clipping."""
    weekday_factor = get("weekday_factors", weekday(date_col))
    return _trend(date_col) * weekday_factor * get("month_factors", month(date_col) - 1)


def with_actuals(forecasts: DataFrame, orders: DataFrame, period: Period) -> DataFrame:
    """Left join the period's ``actual`` orders to the forecasts by center and date."""
    actuals = orders.filter(period.contains("sale_date")).select(
        "dc_id",
        col("sale_date").alias("forecast_date"),
        col("orders_delivered").alias("actual"),
    )
    return forecasts.join(actuals, ["dc_id", "forecast_date"], "left")


def demand_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each center's trend, seven weekday factors (Monday first) and twelve month factors."""
    orders = star.get_daily_orders(Dataset(spark, data_dir).sales)
    models = fit_seasonal(orders, "dc_id", "sale_date", "orders_delivered")

    def build_factor_structs(kind: str, first_position: int) -> Column:
        return transform(
            f"{kind}_factors",
            lambda factor, index: struct(
                lit(kind).alias("kind"),
                (index + first_position).cast("long").alias("position"),
                factor.alias("factor"),
            ),
        )

    factors = inline(
        concat(build_factor_structs("weekday", 0), build_factor_structs("month", 1))
    )
    return models.select(
        "dc_id", factors, "trend_start", "trend_per_day", "fitted_days"
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Forecast each center's daily orders from its history through a cutoff, with the absolute error."""
    orders = star.get_daily_orders(Dataset(spark, data_dir).sales)
    history = orders.filter(col("sale_date") <= date_literal(cutoff))
    models = fit_seasonal(history, "dc_id", "sale_date", "orders_delivered")
    forecast_period = Period.after(cutoff, horizon)
    forecasts = with_calendar(models, forecast_period, "forecast_date").select(
        "dc_id", "forecast_date", seasonal_prediction("forecast_date").alias("forecast")
    )
    error = F.abs(col("forecast") - col("actual"))
    return with_actuals(forecasts, orders, forecast_period).withColumn(
        "abs_error", error
    )


def demand_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = BACKTEST_CUTOFFS,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Backtest the seasonal forecast at several cutoffs against a trailing-mean baseline.

    A center is included if it has at least two values in the ``horizon`` days up to the cutoff.
    """
    # Apply the join's implied not-null filter up front so both sides reuse one scan and shuffle.
    sales = Dataset(spark, data_dir).sales.filter(col("dc_id").isNotNull())
    orders = star.get_daily_orders(sales).repartition("dc_id")
    models = fit_seasonal(orders, "dc_id", "sale_date", "orders_delivered", cutoffs)

    model_keys = ["dc_id", "cutoff"]
    exploded_cutoffs = explode(array(*map(date_literal, sorted(set(cutoffs)))))
    lead_days = datediff("sale_date", "cutoff")
    actual = col("orders_delivered")
    recent_orders = when(lead_days <= 0, actual)
    model_window = Window.partitionBy(*model_keys)
    baseline_df = (
        orders.withColumn("cutoff", exploded_cutoffs)
        .filter(lead_days.between(1 - horizon, horizon))
        .withColumn("flat", avg(recent_orders).over(model_window))
        .withColumn("recent_days", count(recent_orders).over(model_window))
    )
    holdout_df = baseline_df.filter((lead_days > 0) & (col("recent_days") >= 2)).join(
        models, model_keys
    )
    return holdout_df.groupBy(*model_keys).agg(
        count("*").alias("scored_days"),
        avg(F.abs(seasonal_prediction("sale_date") - actual)).alias("mae"),
        avg(F.abs(col("flat") - actual)).alias("flat_mae"),
    )


def _trend(date_col: str) -> Column:
    return col("trend_start") + col("trend_per_day") * _elapsed_days(date_col)


def _elapsed_days(date_col: str) -> Column:
    return datediff(date_col, date_literal(_TREND_ORIGIN)).cast("double")


def _mean_by_position(sum_col: str, position_col: str, num_positions: int) -> Column:
    """Aggregate the partial sums in ``sum_col`` into an array of means by position, defaulting to 1."""
    means = (
        f"coalesce(sum({sum_col}) FILTER (WHERE {position_col} = {index})"
        f" / sum(counted) FILTER (WHERE {position_col} = {index} AND {sum_col} IS NOT NULL), 1D)"
        for index in range(num_positions)
    )
    return expr(f"array({', '.join(means)})")
