"""Row counts per table and per group."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from cratewise.operators.rows import stack_tables


def count_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table in a single query."""
    return stack_tables(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()}
    )


def count_per_group(
    df: DataFrame, groups: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add each key's row count in ``df`` to ``groups``, using 0 for groups with no rows."""
    counts = df.groupBy(key).agg(count("*").alias(output_col))
    return groups.join(counts, key, "left").fillna({output_col: 0})
