"""Deduplication and per-key aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct, xxhash64
from pyspark.sql.types import BooleanType, DatetimeType, NumericType, StringType

from cratewise.operators.joins import lookup_join
from cratewise.operators.skew import hash_keys, find_hot_keys

DIGEST_COLUMNS = ("_digest_high", "_digest_low")

_FIXED_WIDTH_TYPES = (BooleanType, DatetimeType, NumericType)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_col: str = "row_id"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_col``, including its nulls.

    ``order_col`` must be non-null and unique within a key. Partial aggregation reduces a hot key
    to one row per task before the shuffle.
    """
    value_schema = df.drop(*keys).schema
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_schema):
        # Aggregating fixed-width columns separately allows hash aggregation and column pruning.
        latest = (max_by(name, order_col).alias(name) for name in value_schema.names)
        return df.groupBy(*keys).agg(*latest).select(*df.columns)

    # Other types force a sort by key. A leading hash speeds it up for IDs with a common prefix.
    hash_prefix = (
        ["_key_hash"] if isinstance(df.schema[keys[0]].dataType, StringType) else []
    )
    packed = df.withColumns(
        {"_key_hash": hash_keys(keys), "_values": struct(*value_schema.names)}
    )
    latest = packed.groupBy(*hash_prefix, *keys).agg(
        max_by("_values", order_col).alias("_values")
    )
    return latest.select(*keys, "_values.*").select(*df.columns)


def get_first_occurrences(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Return each distinct key with its minimum ``order_col`` value as ``output_col``."""
    return df.groupBy(*keys).agg(F.min(order_col).alias(output_col))


def row_digest(columns: Sequence[str]) -> dict[str, Column]:
    """Return a null-safe 128-bit hash of the columns, split across the two ``DIGEST_COLUMNS``.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = [*columns, *(isnull(name) for name in columns)]
    return {name: xxhash64(lit(name), *hash_inputs) for name in DIGEST_COLUMNS}


def with_key_aggregates(
    df: DataFrame, keys: Sequence[str], row_key: str = "row_id", **aggregates: Column
) -> DataFrame:
    """Add the named per-key aggregates to every row, treating null keys as equal.

    Regular keys use a window with a single shuffle. Hot keys would overload one task, so they use
    a two-phase aggregation instead and the results are joined back.
    """
    # A leading hash lets the sort compare one number instead of strings with a common prefix.
    hashed = df.withColumn("_key_hash", hash_keys(keys))
    hash_prefix = (
        [] if isinstance(df.schema[keys[0]].dataType, NumericType) else ["_key_hash"]
    )
    key_window = Window.partitionBy(*hash_prefix, *keys)
    window_exprs = {
        name: aggregate.over(key_window) for name, aggregate in aggregates.items()
    }
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return hashed.withColumns(window_exprs).drop("_key_hash")

    is_hot = col("_key_hash").isin(list(hot_keys))
    hot_rows = hashed.filter(is_hot)
    hot_aggregates = hot_rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    hot_joined = lookup_join(
        hot_rows, hot_aggregates, keys, nulls_match=True, spread_by=[row_key]
    )
    return (
        hashed.filter(~is_hot)
        .withColumns(window_exprs)
        .unionByName(hot_joined)
        .drop("_key_hash")
    )
