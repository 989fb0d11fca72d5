"""Deterministic random columns derived from a seed and the row key.

``rand(seed)`` depends on a row's position in its partition, so its values can change after a
repartition or a task retry. Here each value is a hash of the seed, a tag identifying the draw,
and the row key. Values are stable when the table is reordered, repartitioned or appended to,
and draws with different tags are independent.
"""

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    date_add,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    month,
    weekday,
    when,
)

from cratewise.functions.columns import ColumnOrName, as_column, quote_identifier
from cratewise.functions.dates import Period, date_literal, elapsed_years
from cratewise.functions.lookups import list_lookup, map_lookup
from cratewise.functions.numbers import truncate

DEFAULT_SEED = 42


@dataclass(frozen=True)
class Seasonality:
    """Weekday (Monday first) and monthly seasonality, with a linear trend from ``origin``."""

    weekday_factors: Sequence[float]
    month_factors: Sequence[float]
    yearly_growth: float
    origin: date
    noise: float

    def month_factor(self, day: ColumnOrName) -> Column:
        """Return the seasonal factor for the date's month."""
        return list_lookup(month(day) - 1, self.month_factors, "double")

    def factor(self, day: ColumnOrName) -> Column:
        """Return the product of the date's weekday, month and growth factors."""
        weekday_factor = list_lookup(weekday(day), self.weekday_factors, "double")
        growth_factor = (
            elapsed_years(date_literal(self.origin), day) * self.yearly_growth + 1
        )
        return weekday_factor * self.month_factor(day) * growth_factor


class RandomColumns:
    """Seeded random column generator for rows identified by non-null key columns.

    ``scope`` keeps draws independent across tables that share keys and tags.
    """

    def __init__(self, seed: int, scope: str, key_cols: Sequence[str]) -> None:
        self._prefix = f"{seed}|{scope}|"
        self._keys = ", ".join(quote_identifier(key) for key in key_cols)

    def ticket(self, tag: str) -> Column:
        """Sample a uniform long over the full 64-bit range, usable as a random sort key."""
        return expr(self._ticket_sql(tag))

    def unit(self, tag: str) -> Column:
        """Sample a uniform double from the open interval (0, 1)."""
        return expr(self._unit_sql(tag))

    def uniform(self, tag: str, low: float | Column, high: float | Column) -> Column:
        """Sample a uniform double between ``low`` and ``high``, which may vary by row."""
        return self.unit(tag) * (high - low) + low

    def integer(self, tag: str, low: int | Column, high: int | Column) -> Column:
        """Sample a uniform integer between ``low`` and ``high``, inclusive."""
        return floor(self.unit(tag) * (high - low + 1)) + low

    def normal(
        self,
        tag: str,
        mean: float,
        stddev: float,
        clip: tuple[float, float] | None = None,
    ) -> Column:
        """Sample a Gaussian using the Box-Muller transform, clamped to ``clip`` if given."""
        radius = f"sqrt(-2D * ln({self._unit_sql(tag + '/radius')}))"
        angle = f"{2 * math.pi!r}D * {self._unit_sql(tag + '/angle')}"
        value = expr(f"{radius} * cos({angle})") * stddev + mean
        if clip is None:
            return value
        return least(greatest(value, lit(clip[0])), lit(clip[1]))

    def bernoulli(self, tag: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.unit(tag) < probability

    def mixture(
        self, tag: str, probability: float, primary: object, fallback: object = None
    ) -> Column:
        """Return ``primary`` with the given probability, else ``fallback``. Accepts columns or literals."""
        return when(self.bernoulli(tag, probability), primary).otherwise(fallback)

    def choice(
        self, tag: str, values: Sequence[object], value_type: str = "string"
    ) -> Column:
        """Sample uniformly from ``values``."""
        if not values:
            raise ValueError(f"there are no values to draw {tag} from")
        return list_lookup(self.integer(tag, 0, len(values) - 1), values, value_type)

    def weighted_choice(
        self, tag: str, weights: Mapping[object, float], value_type: str = "string"
    ) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        total = math.fsum(weights.values())
        if total <= 0 or min(weights.values()) < 0:
            raise ValueError(f"the weights of {tag} must be at least 0, and not all 0")
        uniform_sql = self._unit_sql(tag)
        branches = " ".join(
            f"WHEN {uniform_sql} < {cumulative_weight / total!r}D THEN {index}"
            for index, cumulative_weight in enumerate(accumulate(weights.values()))
        )
        index = expr(f"CASE {branches} ELSE {len(weights) - 1} END")
        return list_lookup(index, list(weights), value_type)

    def conditional_choice(
        self,
        tag: str,
        key: ColumnOrName,
        choices_by_key: Mapping[str, Sequence[object]],
        value_type: str = "string",
    ) -> Column:
        """Sample uniformly from the choices for the row's ``key``. Returns null if there are none."""
        choices = map_lookup(key, choices_by_key, f"array<{value_type}>")
        return get(choices, (self.unit(tag) * array_size(choices)).cast("int"))

    def date_in(self, tag: str, period: Period) -> Column:
        """Sample a date uniformly from the period."""
        return self.date_after(tag, date_literal(period.start), 0, period.days - 1)

    def date_after(
        self, tag: str, start: ColumnOrName, min_days: int, max_days: int | Column
    ) -> Column:
        """Sample a date uniformly from ``min_days`` to ``max_days`` days after ``start``."""
        return date_add(start, self.integer(tag, min_days, max_days).cast("int"))

    def seasonal_count(
        self,
        tag: str,
        baseline: ColumnOrName,
        day: ColumnOrName,
        seasonality: Seasonality,
    ) -> Column:
        """Sample a daily count of at least 1 by applying seasonality and noise to the baseline."""
        expected = seasonality.factor(day) * as_column(baseline)
        return greatest(
            truncate(expected * self.normal(tag, 1.0, seasonality.noise)), lit(1)
        )

    def _ticket_sql(self, tag: str) -> str:
        digest = hashlib.blake2b((self._prefix + tag).encode(), digest_size=8).digest()
        return f"xxhash64({int.from_bytes(digest, 'big', signed=True)}L, {self._keys})"

    def _unit_sql(self, tag: str) -> str:
        return f"((shiftrightunsigned({self._ticket_sql(tag)}, 12) + 0.5D) * {2.0**-52!r}D)"
