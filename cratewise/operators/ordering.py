"""Global row numbers, running totals and ordered prefixes without a single-partition window.

The table is range-partitioned, sorted and materialized. Each partition is numbered independently,
then offset by the row count of the preceding partitions. Only per-partition totals are collected.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    monotonically_increasing_id,
    shiftright,
    unix_date,
)

from cratewise.functions.columns import ColumnOrName
from cratewise.functions.lookups import list_lookup
from cratewise.operators.joins import lookup_join
from cratewise.sources.folders import materialize

# monotonically_increasing_id() is the partition ID followed by 33 bits of row position.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must have no ties."""
    indexed = _range_partition_and_index(df, order_by)
    [row_offsets] = _partition_prefix_sums(indexed, F.count("*"))
    return indexed.select(*df.columns, _row_number(row_offsets).alias(output_col))


def number_within_groups(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[ColumnOrName],
    group_rank_col: str,
    global_rank_col: str,
) -> DataFrame:
    """Add 1-based row numbers per group (``group_rank_col``) and overall (``global_rank_col``).

    Groups are sorted in ascending order with nulls last. A large group can span multiple partitions.
    """
    numbered = number_rows(df, [asc_nulls_last(group_col), *order_by], global_rank_col)
    group_offsets = numbered.groupBy(group_col).agg(
        (F.min(global_rank_col) - 1).alias("_before")
    )
    joined = lookup_join(
        numbered,
        group_offsets,
        [group_col],
        nulls_match=True,
        spread_by=[global_rank_col],
    )
    return joined.select(
        *df.columns,
        (col(global_rank_col) - col("_before")).alias(group_rank_col),
        global_rank_col,
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Add a 1-based ``position`` and the ``running_total`` and ``grand_total`` of ``value_col``."""
    indexed = _range_partition_and_index(df, order_by)
    amount = coalesce(col(value_col).cast("double"), lit(0.0))
    row_offsets, amount_offsets = _partition_prefix_sums(
        indexed, F.count("*"), F.sum(amount)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return indexed.select(
        *df.columns,
        _row_number(row_offsets).alias("position"),
        (
            list_lookup("_range", amount_offsets, "double")
            + F.sum(amount).over(running_window)
        ).alias("running_total"),
        lit(float(amount_offsets[-1])).alias("grand_total"),
    )


def floor_fraction(count: int, fraction: float) -> int:
    """Return ``floor(count * fraction)`` without floating-point error: 0.7 of 90 is 63, not 62."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must be from 0 to 1, not {fraction}")
    return math.floor(count * Fraction(str(fraction)))


def take_earliest_fraction(
    df: DataFrame, fraction: float, date_col: str, tiebreakers: Sequence[ColumnOrName]
) -> DataFrame:
    """Return exactly the first ``fraction`` of rows by date (nulls last), then ``tiebreakers``.

    Daily row counts determine the cutoff date. Earlier dates only need a filter, so only the rows
    on the cutoff date are sorted.
    """
    epoch_day = unix_date(date_col)
    daily_counts = df.groupBy(epoch_day).count().collect()
    remaining = floor_fraction(sum(count for _, count in daily_counts), fraction)
    for cutoff_day, count in sorted(
        daily_counts, key=lambda row: (row[0] is None, row[0])
    ):
        if remaining < count:
            break
        remaining -= count
    else:
        return df

    cutoff_date = date_from_unix_date(lit(cutoff_day))
    before_cutoff = df.filter(
        col(date_col).isNotNull() if cutoff_day is None else col(date_col) < cutoff_date
    )
    on_cutoff = number_rows(
        df.filter(col(date_col).eqNullSafe(cutoff_date)), tiebreakers, "_place"
    )
    return before_cutoff.unionByName(
        on_cutoff.filter(col("_place") <= remaining).drop("_place")
    )


def _range_partition_and_index(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort the rows and add their partition ID (``_range``) and position within it (``_index``).

    Spark resamples range boundaries each time a plan runs, so the result must be materialized.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    return materialize(sorted_df).select(
        *df.columns,
        shiftright("_place", _POSITION_BITS).alias("_range"),
        col("_place").bitwiseAND(2**_POSITION_BITS - 1).alias("_index"),
    )


def _partition_prefix_sums(
    indexed: DataFrame, *aggregates: Column
) -> list[list[float]]:
    """Return each aggregate's exclusive prefix sums across partitions, followed by its grand total."""
    by_partition = {
        partition_id: values
        for partition_id, *values in indexed.groupBy("_range")
        .agg(*aggregates)
        .collect()
    }
    ordered_totals = (
        by_partition.get(partition_id, [0] * len(aggregates))
        for partition_id in range(max(by_partition, default=0) + 1)
    )
    return [list(accumulate(values, initial=0)) for values in zip(*ordered_totals)]


def _row_number(row_offsets: Sequence[int]) -> Column:
    return list_lookup("_range", row_offsets, "bigint") + col("_index") + 1
