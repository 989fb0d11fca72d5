"""Row-level transformations and unions. None of these requires a shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnotnull, lit, when

from cratewise.functions.columns import all_of
from cratewise.functions.numbers import nan_to_null


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, object]
) -> DataFrame:
    """Overwrite columns where the condition is true, like SQL ``UPDATE``.

    The condition and all new values are evaluated against the original row.
    """
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    column_types = dict(df.dtypes)
    conditions = (
        (
            col(name).isNotNull() & ~isnan(name)
            if is_floating(column_types[name])
            else isnotnull(name)
        )
        for name in columns
    )
    return df.filter(all_of(conditions))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: nan_to_null(name).cast(data_type)
            for name, data_type in df.dtypes
            if is_floating(data_type)
        }
    )


def is_floating(data_type: str) -> bool:
    """Return whether the type is floating-point and can therefore hold NaN."""
    return data_type in ("float", "double")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def stack_tables(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the tables, prepending a column with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
