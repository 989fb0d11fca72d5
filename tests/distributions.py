"""Assertions that sampled values follow a distribution, within six standard errors."""

import math
from collections.abc import Mapping
from statistics import NormalDist

import numpy as np
import pandas as pd


def assert_mean(
    values: pd.Series, mean: float, stddev: float, slack: float = 0.0
) -> None:
    """Assert that the sample mean is close to ``mean``; ``slack`` adds tolerance for rounded values."""
    assert abs(values.mean() - mean) <= 6 * stddev / math.sqrt(len(values)) + slack


def assert_share(flags: pd.Series, probability: float) -> None:
    """Assert that the proportion of true flags matches the given probability."""
    assert_mean(
        flags.astype(float), probability, math.sqrt(probability * (1 - probability))
    )


def assert_shares(values: pd.Series, probabilities: Mapping[object, float]) -> None:
    """Assert that only the listed values occur, each with its expected probability."""
    assert set(values) <= set(probabilities)
    for value, probability in probabilities.items():
        assert_share(values == value, probability)


def assert_equally_likely(values: pd.Series, choices) -> None:
    """Assert that only the given choices occur, each with equal probability."""
    assert_shares(values, dict.fromkeys(choices, 1 / len(choices)))


def assert_uniform(
    values: pd.Series, low: float, high: float, slack: float = 0.0
) -> None:
    """Assert that the values are uniformly distributed between ``low`` and ``high``."""
    assert values.between(low - slack, high + slack).all()
    assert_mean(
        values, (low + high) / 2, (high - low + 2 * slack) / math.sqrt(12), slack
    )
    assert math.isclose(values.std(), (high - low) / math.sqrt(12), rel_tol=0.2)


def assert_uniform_integer(values: pd.Series, low: int, high: int) -> None:
    """Assert that the values are uniformly distributed integers and, for large samples, include both bounds."""
    assert (values % 1 == 0).all() and values.between(low, high).all()
    assert_mean(values, (low + high) / 2, math.sqrt(((high - low + 1) ** 2 - 1) / 12))
    if len(values) > 20 * (high - low + 1):
        assert (values.min(), values.max()) == (low, high)


def assert_normal(
    values: pd.Series, mean: float, stddev: float, clip=(None, None), slack=0.0
):
    """Assert that the mean and standard deviation match a normal distribution clipped to the given bounds."""
    expected = np.clip(NormalDist(mean, stddev).quantiles(20_000), *clip)
    assert_mean(values, expected.mean(), expected.std(), slack)
    assert (
        abs(values.std() - expected.std())
        <= 6 * expected.std() / math.sqrt(2 * len(values)) + slack
    )
    assert (values.clip(*clip) == values).all()


def assert_independent(samples: pd.DataFrame) -> None:
    """Assert that the columns are pairwise uncorrelated."""
    complete_rows = samples.dropna().astype(float)
    correlations = complete_rows.corr().to_numpy() - np.eye(complete_rows.shape[1])
    assert np.abs(correlations).max() <= 6 / math.sqrt(len(complete_rows))


def days_after(dates: pd.Series, start) -> pd.Series:
    """Return the number of days from ``start`` (a date or a series of dates) to each date."""
    return (pd.to_datetime(dates) - pd.to_datetime(start)).dt.days
