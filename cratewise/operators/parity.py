"""Compare two versions of a table by key and column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    greatest,
    lit,
    raise_error,
    size,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from cratewise.functions.columns import quote_identifier
from cratewise.operators.rows import replace_nan_with_null


def compare_tables(
    legacy_df: DataFrame, migrated_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys that differ, with a ``status`` of ``legacy_only``, ``migrated_only`` or ``changed``.

    Changed keys include ``changed_columns``, ``legacy_values`` and ``migrated_values``. Values are
    compared in their original types and reported as doubles if all non-key columns are numeric,
    otherwise as strings. Null and NaN are treated as equal, including in keys. Uses a single
    shuffle. Mismatched columns or duplicate keys raise an error.
    """
    if sorted(legacy_df.columns) != sorted(migrated_df.columns):
        raise ValueError(
            f"only one version has the columns {sorted(set(legacy_df.columns) ^ set(migrated_df.columns))}"
        )
    value_columns = legacy_df.drop(*keys).columns
    key_columns = [col(quote_identifier(key)) for key in keys]
    combined_df = replace_nan_with_null(legacy_df).withColumn("_is_legacy", lit(True))
    combined_df = combined_df.unionByName(
        replace_nan_with_null(migrated_df).withColumn("_is_legacy", lit(False))
    )
    output_type = (
        "double"
        if all(
            isinstance(combined_df.schema[name].dataType, NumericType)
            for name in value_columns
        )
        else "string"
    )
    is_legacy = col("_is_legacy")
    diff_type = f"struct<name: string, old: {output_type}, new: {output_type}>"

    def diff_column(name: str) -> Column:
        old, new = (
            F.max(when(side, col(quote_identifier(name))))
            for side in (is_legacy, ~is_legacy)
        )
        return when(
            ~old.eqNullSafe(new),
            struct(lit(name), old.cast(output_type), new.cast(output_type)).cast(
                diff_type
            ),
        )

    legacy_count = count_if(is_legacy)
    migrated_count = count_if(~is_legacy)
    status = (
        when(
            greatest(legacy_count, migrated_count) > 1,
            raise_error(f"the key {list(keys)} is not unique"),
        )
        .when(migrated_count == 0, "legacy_only")
        .when(legacy_count == 0, "migrated_only")
        .otherwise("changed")
    )
    changes = when(
        legacy_count == migrated_count, array(*map(diff_column, value_columns))
    ).otherwise(array())
    compared_df = combined_df.groupBy(*key_columns).agg(
        status.alias("status"), changes.alias("_changes")
    )
    diff_df = compared_df.withColumn(
        "_changes", array_compact(col("_changes").cast(f"array<{diff_type}>"))
    )
    return diff_df.filter((col("status") != "changed") | (size("_changes") > 0)).select(
        *key_columns,
        "status",
        col("_changes.name").alias("changed_columns"),
        col("_changes.old").alias("legacy_values"),
        col("_changes.new").alias("migrated_values"),
    )
