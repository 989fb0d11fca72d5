"""Compute exact column statistics in a single table scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, length, lit, when
from pyspark.sql.types import DataType, NumericType, StringType

from cratewise.functions.columns import quote_identifier
from cratewise.operators.rows import replace_nan_with_null
from cratewise.sources.generated import local_table
from cratewise.sources.schemas import LONG, TEXT, struct_of

_COUNTS = ("row_count", "missing_count", "distinct_count", "top_count")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row, missing and distinct counts, top frequency, min and max of each column.

    Null and NaN count as missing. Min and max use values for numeric columns and lengths for
    string columns, and are null for other types.
    """
    column_types = [df.schema[name].dataType for name in columns]
    fields_by_type = {
        data_type: f"value_{index}"
        for index, data_type in enumerate(dict.fromkeys(column_types))
    }
    unpivoted_df = replace_nan_with_null(df).selectExpr(
        _unpivot_sql(columns, column_types, fields_by_type)
    )
    frequencies_df = unpivoted_df.groupBy("position", *fields_by_type.values()).count()

    has_value = expr(
        " OR ".join(f"{field} IS NOT NULL" for field in fields_by_type.values())
    )
    value_or_length = coalesce(
        *(
            length(field)
            for data_type, field in fields_by_type.items()
            if isinstance(data_type, StringType)
        ),
        *(
            col(field)
            for data_type, field in fields_by_type.items()
            if isinstance(data_type, NumericType)
        ),
        lit(None).cast("double"),
    )
    stats_df = frequencies_df.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(~has_value, col("count"))).alias("missing_count"),
        count_if(has_value).alias("distinct_count"),
        F.max(when(has_value, col("count"))).alias("top_count"),
        F.min(value_or_length).alias("min_value"),
        F.max(value_or_length).alias("max_value"),
    )
    records = [
        {"position": index, "column_name": name} for index, name in enumerate(columns)
    ]
    column_names_df = local_table(
        df.sparkSession, records, struct_of(position=LONG, column_name=TEXT)
    )
    return (
        column_names_df.join(stats_df, "position", "left")
        .fillna(0, _COUNTS)
        .drop("position")
    )


def _unpivot_sql(
    columns: Sequence[str],
    column_types: Sequence[DataType],
    fields_by_type: dict[DataType, str],
) -> str:
    """Build SQL that unpivots columns into rows, with one field per type to avoid string casts."""
    structs = []
    for position, (name, column_type) in enumerate(zip(columns, column_types)):
        field_exprs = (
            f"{quote_identifier(name) if data_type == column_type else f'CAST(NULL AS {data_type.simpleString()})'}"
            f" AS {field}"
            for data_type, field in fields_by_type.items()
        )
        structs.append(f"struct({position}L AS position, {', '.join(field_exprs)})")
    return f"inline(array({', '.join(structs)}))"
