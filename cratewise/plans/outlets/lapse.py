"""Outlet lapse (churn) risk model.

Fits a logistic regression on outlet snapshots from a few earlier dates whose outcomes are already
known, each labeled by whether the outlet made no purchases in the following weeks.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    inline,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
)

from cratewise.functions.dates import date_literal, days_between
from cratewise.operators.timeseries import distinct_days
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import materialize, staged

# Lag of each training snapshot, in days before the latest date with a fully observed outcome.
_SNAPSHOT_LAGS = (0, 15, 30)
# Assumed number of days between purchases for an outlet with little history.
_PRIOR_INTERVAL_DAYS = 14
_HISTORY_COLUMNS = ("recency_days", "tenure_days", "visits", "recent_visits")


def outlet_lapse_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2026, 3, 14),
    horizon: int = 30
) -> DataFrame:
    """Predict each outlet's probability of making no purchases in the ``horizon`` days after a cutoff.

    Purchases after the cutoff are only used for ``lapsed``, the label for evaluating the prediction.
    """
    training_dates = [cutoff - timedelta(days=horizon + lag) for lag in _SNAPSHOT_LAGS]
    purchases = Dataset(spark, data_dir).purchases
    snapshots = materialize(
        _build_snapshots(purchases, [cutoff, *training_dates], horizon)
    )
    is_current = col("snapshot") == date_literal(cutoff)
    scored_df = _fit_and_score(
        snapshots.filter(~is_current), snapshots.filter(is_current), horizon
    )
    return scored_df.select("pos_id", "recency_days", "lapsed", "risk")


def _build_snapshots(
    purchases: DataFrame, snapshot_dates: Sequence[date], horizon: int
) -> DataFrame:
    """Summarize each outlet's purchase history as of each snapshot date, with its ``lapsed`` label."""
    visits = distinct_days(purchases, ["pos_id"], "activity_date")

    def summarize_history(snapshot_date: date) -> Column:
        age_days = days_between("activity_date", date_literal(snapshot_date))
        observed_age = when(age_days >= 0, age_days)
        return struct(
            date_literal(snapshot_date).alias("snapshot"),
            F.min(observed_age).alias("recency_days"),
            F.max(observed_age).alias("tenure_days"),
            count(observed_age).alias("visits"),
            count_if(observed_age < horizon).alias("recent_visits"),
            (count_if(age_days.between(-horizon, -1)) == 0).alias("lapsed"),
        )

    histories = array(*map(summarize_history, snapshot_dates)).alias("histories")
    outlets = visits.groupBy("pos_id").agg(histories)
    return outlets.select("pos_id", inline("histories")).filter(col("visits") > 0)


def _build_features(horizon: int) -> Column:
    """Build the array of recency and frequency features.

    Inactivity is a stronger signal for frequent buyers, so it is measured in missed visits.
    """
    active_days = col("tenure_days") - col("recency_days")
    visits_per_day = col("visits") / (active_days + _PRIOR_INTERVAL_DAYS)
    missed_visits = visits_per_day * col("recency_days")
    return array(
        log1p("recency_days"),
        sqrt("recency_days"),
        log(visits_per_day),
        log1p(missed_visits),
        least(missed_visits, lit(10.0)),
        exp(visits_per_day * -horizon),
        log1p("recent_visits"),
    )


def _fit_and_score(
    training_df: DataFrame, current_df: DataFrame, horizon: int
) -> DataFrame:
    """Fit the model and add ``risk`` to the current rows.

    Falls back to the smoothed lapse rate if the training data has only one class. Outlets with
    identical histories are aggregated into one weighted example, so the training set size is
    bounded by the date range regardless of the number of outlets.
    """
    num_examples, num_lapsed = training_df.agg(count("*"), count_if("lapsed")).first()
    if num_lapsed in (0, num_examples):
        return current_df.withColumn("risk", lit((num_lapsed + 1) / (num_examples + 2)))
    features = array_to_vector(_build_features(horizon))
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="outlets",
        predictionCol="risk",
        regParam=0.005,
        tol=1e-4,
    )
    agg_exprs = (
        avg(col("lapsed").cast("double")).alias("label"),
        count("*").alias("outlets"),
    )
    with staged(
        training_df.sparkSession, training_df.groupBy(*_HISTORY_COLUMNS).agg(*agg_exprs)
    ) as weighted_df:
        model = regression.fit(weighted_df.withColumn("features", features))
    return model.transform(current_df.withColumn("features", features))
