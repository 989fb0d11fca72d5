"""Outlier detection for each center's daily orders using iterative sigma clipping."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from cratewise.plans import star
from cratewise.sources.dataset import Dataset


def demand_outlier_clipping(
    spark: SparkSession, data_dir: str, *, deviations: int = 3
) -> DataFrame:
    """Return each center's outliers, found by sigma clipping at ``deviations`` standard deviations.

    A large spike inflates the standard deviation and masks smaller ones, so clipping repeats until
    no outliers remain. ``round_no`` is the iteration that removed a value, and ``side`` is whether
    it was above or below the mean. A center has one value per day, so its whole series fits in one
    row and all iterations run in a single Spark job.
    """
    if deviations < 1:
        raise ValueError("clipping at under one deviation would remove every value")
    orders = star.get_daily_orders(Dataset(spark, data_dir).sales)
    sorted_days = sort_array(collect_list(struct("orders_delivered", "sale_date")))
    series = orders.groupBy("dc_id").agg(sorted_days.alias("days"))
    sigma_clip_udf = pandas_udf(
        lambda batch: batch.map(lambda values: _sigma_clip(values, deviations)),
        "array<int>",
    )
    labels = sigma_clip_udf(col("days.orders_delivered"))
    labelled = series.select("dc_id", inline(arrays_zip("days", labels.alias("mark"))))
    return labelled.where(col("mark") != 0).select(
        "dc_id",
        "days.sale_date",
        "days.orders_delivered",
        F.abs("mark").cast("long").alias("round_no"),
        when(col("mark") > 0, "above").otherwise("below").alias("side"),
    )


def _sigma_clip(values: np.ndarray, deviations: int) -> np.ndarray:
    """Label each of the sorted values with the iteration that removes it, or 0 if it is retained.

    Labels are negative for values below the mean. Prefix sums reduce each iteration to two binary
    searches, and integer arithmetic ensures that a value exactly at the threshold is retained.
    """
    may_overflow = max(-int(values[0]), int(values[-1])) ** 2 * len(values) >= 2**63
    padded = np.append(0, values).astype(object if may_overflow else np.int64)
    prefix_sums = np.cumsum(padded)
    prefix_squares = np.cumsum(padded * padded)
    labels = np.zeros(len(values), np.int32)
    low, high, iteration = 0, len(values), 1
    while True:
        count = high - low
        total = int(prefix_sums[high] - prefix_sums[low])
        scaled_margin = math.isqrt(
            deviations**2
            * (count * int(prefix_squares[high] - prefix_squares[low]) - total**2)
        )
        start = max(
            low, int(values.searchsorted(-((scaled_margin - total) // count), "left"))
        )
        stop = min(
            high, int(values.searchsorted((total + scaled_margin) // count, "right"))
        )
        if stop - start == count:
            return labels
        labels[low:start], labels[stop:high] = -iteration, iteration
        low, high, iteration = start, stop, iteration + 1
