"""Operators for daily time series.

Each operator expects, or first reduces its input to, at most one row per entity and day. Window
partitions are therefore bounded by the date range, regardless of an entity's raw row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    flatten,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    month,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from cratewise.functions.bitsets import collect_bitset, bitset_to_array
from cratewise.functions.columns import quote_identifier
from cratewise.functions.dates import Period, date_literal, days_between
from cratewise.functions.numbers import sum_or_zero
from cratewise.operators.joins import with_calendar
from cratewise.operators.rows import update_where

_DAYS_PER_BITSET = 63


def distinct_days(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return each entity's distinct dates, along with its ``first_day`` and ``next_day``.

    Dates are first aggregated into nine-week bitsets, which shuffles and sorts far fewer rows
    than ``distinct`` followed by a window.
    """
    epoch_day = unix_date(date_col)
    bucketed_df = df.filter(col(date_col).isNotNull()).select(
        *keys,
        date_sub(date_col, pmod(epoch_day, _DAYS_PER_BITSET)).alias("start"),
        pmod(epoch_day, _DAYS_PER_BITSET).alias("offset"),
    )
    bitsets_df = bucketed_df.groupBy(*keys, "start").agg(
        collect_bitset("offset", _DAYS_PER_BITSET).alias("bits")
    )
    decoded_dates = transform(
        bitset_to_array("bits", _DAYS_PER_BITSET),
        lambda offset: date_add("start", offset),
    )
    entity_dates_df = bitsets_df.groupBy(*keys).agg(
        sort_array(flatten(collect_list(decoded_dates))).alias("days")
    )
    return entity_dates_df.select(
        "*", posexplode_outer("days").alias("index", date_col)
    ).select(
        *keys,
        date_col,
        get("days", 0).alias("first_day"),
        get("days", col("index") + 1).alias("next_day"),
    )


def filter_to_matching_days(
    df: DataFrame, reference_df: DataFrame, date_col: str
) -> DataFrame:
    """Filter ``df`` to the dates present in ``reference_df``.

    The distinct dates are bounded by the date range, so they are collected into a literal ``IN``
    predicate that lets the scan skip files.
    """
    dated_df = reference_df.filter(col(date_col).isNotNull())
    date_rows = (
        dated_df.select(date_col)
        .distinct()
        .select(col(date_col).cast("string"))
        .collect()
    )
    dates_sql = ", ".join(f"DATE '{date_str}'" for [date_str] in date_rows)
    return df.filter(
        f"{quote_identifier(date_col)} IN ({dates_sql})" if date_rows else "false"
    )


def with_prior_year(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the value from the same date in the prior year; 29 February maps to 28 February.

    A window partitioned by month and day reads the input once, whereas a self-join would compute
    it twice. Because 28 and 29 February share a partition, the prior-year row is at a lag of one
    or two.
    """
    month_day = month(date_col) * 100 + dayofmonth(date_col)
    month_day_key = when(month_day == 229, 228).otherwise(month_day)
    year_window = Window.partitionBy("_anniversary", *keys).orderBy(date_col)
    prior_year_date = add_months(date_col, -12)
    candidates = (
        when(
            lag(date_col, offset).over(year_window) == prior_year_date,
            lag(value_col, offset).over(year_window),
        )
        for offset in (1, 2)
    )
    keyed_df = daily_df.withColumn("_anniversary", month_day_key)
    return keyed_df.withColumn(output_col, coalesce(*candidates)).drop("_anniversary")


def find_calendar_gaps(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return the ranges of missing dates between each entity's observed dates."""
    dates_df = distinct_days(df, keys, date_col)
    return dates_df.filter(datediff("next_day", date_col) > 1).select(
        *keys,
        date_add(date_col, 1).alias("gap_start"),
        date_sub("next_day", 1).alias("gap_end"),
        (days_between(date_col, "next_day") - 1).alias("missing_days"),
    )


def fill_missing_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    period: Period,
    fill_aggregates: Mapping[str, Column],
) -> DataFrame:
    """Fill in each entity's missing dates in ``period``. All input rows must fall within it.

    Added rows are flagged ``is_imputed`` and filled with ``fill_aggregates``, computed per entity.
    Each row is exploded into the missing dates that follow it, which avoids a date spine join.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    entity_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = lag(date_col).over(date_window).isNull()
    fill_end = coalesce(
        date_sub(lead(date_col).over(date_window), 1), date_literal(period.end)
    )
    intervals_df = daily_df.select(
        "*",
        when(is_first, datediff(date_literal(period.start), date_col))
        .otherwise(0)
        .alias("_from"),
        datediff(fill_end, date_col).alias("_until"),
        struct(
            *(
                aggregate.over(entity_window).alias(name)
                for name, aggregate in fill_aggregates.items()
            )
        ).alias("_fill"),
    )
    exploded_df = intervals_df.withColumn(
        "_offset", explode(sequence("_from", "_until"))
    )
    imputed_values = {
        date_col: date_add(date_col, "_offset"),
        **{name: col("_fill")[name] for name in fill_aggregates},
    }
    is_imputed = col("_offset") != 0
    filled_df = update_where(exploded_df, is_imputed, imputed_values)
    return filled_df.select(*daily_df.columns, is_imputed.alias("is_imputed"))


def find_consecutive_runs(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, *aggregates: Column
) -> DataFrame:
    """Return each maximal run of consecutive dates with its ``first_day``, ``last_day`` and aggregates."""
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    run_id = date_sub(
        date_col, row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    )
    run_bounds = (F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day"))
    return (
        daily_df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(*run_bounds, *aggregates)
        .drop("_run")
    )


def build_validity_periods(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Build an SCD Type 2 history of ``value_col`` with ``valid_from``, ``valid_to`` and ``days_seen``.

    Each period ends the day before the next one starts. An entity's latest period is open-ended.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    has_changed = ~col(value_col).eqNullSafe(lag(value_col).over(date_window))
    flagged_df = daily_df.withColumn("_changed", has_changed.cast("int"))
    numbered_df = flagged_df.withColumn("_period", F.sum("_changed").over(date_window))
    periods_df = numbered_df.groupBy(*keys, "_period", value_col).agg(
        F.min(date_col).alias("valid_from"), count("*").alias("days_seen")
    )
    next_start = lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    valid_to = date_sub(next_start, 1).alias("valid_to")
    return periods_df.select(*keys, "valid_from", value_col, valid_to, "days_seen")


def count_active_and_new(
    df: DataFrame, keys: Sequence[str], date_col: str, entity_col: str
) -> DataFrame:
    """Count distinct ``active`` entities per group and day, and those that are ``new`` to the group."""
    activity_df = distinct_days(df, [*keys, entity_col], date_col)
    return activity_df.groupBy(*keys, date_col).agg(
        count("*").alias("active"),
        count_if(col(date_col) == col("first_day")).alias("new"),
    )


def rolling_distinct_count(
    df: DataFrame,
    groups_df: DataFrame,
    date_col: str,
    entity_col: str,
    period: Period,
    days: int,
) -> DataFrame:
    """Compute exact distinct entity counts, ``on_day`` and ``in_window``, per group and day of ``period``.

    The trailing window covers ``days`` days, including the current day. Instead of duplicating rows
    into every window they fall in, each active date opens an interval that closes when it leaves the
    window or the entity is next active. The count is the running sum of opened minus closed intervals.
    """
    keys = groups_df.columns
    lookback_start = date_sub(date_literal(period.start), days - 1)
    in_range_df = df.filter(
        col(date_col).between(lookback_start, date_literal(period.end))
    )
    activity_df = distinct_days(in_range_df, [*keys, entity_col], date_col)
    intervals_df = activity_df.withColumn(
        "_closed", least("next_day", date_add(date_col, days))
    )

    def build_event(event_date_col: str, daily_count: int, delta: int) -> Column:
        counts = (lit(daily_count).alias("on_day"), lit(delta).alias("change"))
        return struct(col(event_date_col).alias(date_col), *counts)

    events_df = intervals_df.select(
        *keys, inline(array(build_event(date_col, 1, 1), build_event("_closed", 0, -1)))
    )
    date_spine_df = with_calendar(groups_df, period, date_col)
    daily_df = (
        events_df.unionByName(date_spine_df, allowMissingColumns=True)
        .groupBy(*keys, date_col)
        .agg(
            sum_or_zero("on_day").alias("on_day"), sum_or_zero("change").alias("change")
        )
    )
    open_interval_count = F.sum("change").over(
        Window.partitionBy(*keys).orderBy(date_col)
    )
    counts_df = daily_df.select(
        *keys, date_col, "on_day", open_interval_count.alias("in_window")
    )
    return counts_df.filter(period.contains(date_col))
