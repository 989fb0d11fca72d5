"""Calendar periods and date expressions."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_format, datediff, explode, expr, sequence, trunc

from cratewise.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"a period cannot end on {self.end}, before its start {self.start}"
            )

    @classmethod
    def after(cls, day: date, num_days: int) -> "Period":
        """Return the period of ``num_days`` days starting the day after ``day``."""
        return cls(day + timedelta(days=1), day + timedelta(days=num_days))

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    def contains(self, day: ColumnOrName) -> Column:
        """Check whether a date falls within the period. Returns null for a null date."""
        return as_column(day).between(date_literal(self.start), date_literal(self.end))

    def each_day(self) -> Column:
        """Explode each input row into one row per day of the period."""
        return explode(sequence(date_literal(self.start), date_literal(self.end)))


def date_literal(day: date) -> Column:
    """Build a date literal that is independent of time zone settings."""
    return expr(f"DATE '{day.isoformat()}'")


def start_of_day(day: date) -> Column:
    """Return the start of the day as a ``timestamp_ntz``."""
    return date_literal(day).cast("timestamp_ntz")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the days from ``start`` to ``end`` as a long, negative if ``end`` is earlier."""
    return datediff(end, start).cast("long")


def elapsed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional years from ``start`` to ``end``, assuming 365-day years."""
    return datediff(end, start) / 365.0


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def format_year_month(day: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(day, "yyyy-MM")
