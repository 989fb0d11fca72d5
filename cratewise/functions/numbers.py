"""Numeric expressions for rounding, clamping, ratios and aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    isnan,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

from cratewise.functions.columns import ColumnOrName, as_column, quote_identifier


def round_half_even(value: ColumnOrName, decimals: int = 0) -> Column:
    """Round a double half to even (banker's rounding), so 2.5 rounds to 2.

    Uses ``rint`` with scaling to avoid the per-row decimal allocation in ``bround``.
    """
    if decimals == 0:
        return rint(value)
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def truncate(value: ColumnOrName) -> Column:
    """Truncate toward zero and return a long."""
    return as_column(value).cast("long")


def clamp(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp a value to inclusive bounds. Null and NaN are treated as missing and left unchanged."""
    value = as_column(value)
    clamped = value if low is None else greatest(value, lit(low))
    clamped = clamped if high is None else least(clamped, lit(high))
    return when(value.isNull() | isnan(value), value).otherwise(clamped)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide by ``max(denominator, 1)`` and round to a whole number, e.g. for average ticket size."""
    return round_half_even(as_column(numerator) / greatest(denominator, lit(1)))


def growth(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return the relative change from ``prior``, or null if ``prior`` is null or 0."""
    return try_divide(current, prior) - 1


def integer_percent(part_col: str, total_col: str) -> Column:
    """Compute a percentage in integer arithmetic, rounding half up. Returns 0 unless the total is positive."""
    part_col = quote_identifier(part_col)
    total_col = quote_identifier(total_col)
    return expr(
        f"IF({total_col} > 0, (200 * {part_col} + {total_col}) DIV (2 * {total_col}), 0L)"
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: ColumnOrName, weight: Column) -> Column:
    """Return the weighted mean, or null if the total weight is 0 or null. Use a null weight to exclude a row."""
    return try_divide(F.sum(as_column(value) * weight), F.sum(weight))


def sum_money(amount_col: str) -> Column:
    """Sum whole-number amounts stored as doubles, independent of row order. Nulls count as 0.

    Above 2^53 a plain double sum depends on row order, so equal totals can compare as unequal,
    and a decimal sum is about nine times slower. Instead, divide by 4096 and sum the quotients
    and remainders separately; both sums are exact for trillions of rows.
    """
    quotient = f"floor({quote_identifier(amount_col)} / 4096D)"
    remainder = f"{quote_identifier(amount_col)} - {quotient} * 4096D"
    return expr(f"coalesce(sum({quotient}) * 4096D + sum({remainder}), 0D)")
