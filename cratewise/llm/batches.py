"""Helpers for running vectorized functions on Arrow batches sized by bytes rather than row count."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratewise.functions.columns import quote_identifier

MEGABYTE = 1 << 20
_BYTES_PER_ROW = 128


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def passthrough_columns(
    keep: Iterable[str], output_cols: Iterable[str]
) -> list[Column]:
    """Return the ``keep`` columns, excluding any replaced by an output column of the same name."""
    output_names = {name.lower() for name in output_cols}
    return [
        col(quote_identifier(name)) for name in keep if name.lower() not in output_names
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_size: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``slice_size`` bytes or list items in the last column."""
    for batch in batches:
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // slice_size)) + 1
        for start, stop in pairwise([0, *split_indices, batch.num_rows]):
            if stop > start:
                yield batch.slice(start, stop - start)


def annotate(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str],
    slice_size: int = MEGABYTE,
) -> DataFrame:
    """Apply ``batch_fn`` with ``mapInArrow``, returning the ``keep`` columns plus those in ``result_ddl``.

    ``batch_fn`` takes a slice of ``input_col`` and returns one array per result column.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types
    input_df = df.select(*passthrough_columns(keep, result_schema.names), input_col)
    schema = StructType([*input_df.schema.fields[:-1], *result_schema.fields])
    names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_size):
            *passthrough, values = batch.columns
            results = [
                pa.array(result, dtype)
                for result, dtype in zip(batch_fn(values), arrow_types, strict=True)
            ]
            yield pa.record_batch([*passthrough, *results], names)

    return input_df.toDF(
        *(f"_{index}" for index in range(len(input_df.columns)))
    ).mapInArrow(map_batches, schema)
