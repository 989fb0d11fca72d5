"""Bitsets of small integers, such as vocabulary indices, stored as arrays of 64-bit words.

Unlike ``collect_set``, these aggregates have fixed-size buffers, so Spark can use hash aggregation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cratewise.functions.columns import quote_identifier


def collect_bitset(index_col: str, size: int) -> Column:
    """Aggregate a column of integers in ``[0, size)`` into a bitset."""
    index_col = quote_identifier(index_col)
    words = (
        f"bit_or(IF({index_col} DIV 64 = {word}, shiftleft(1L, {index_col} % 64), 0L))"
        for word in _words(size)
    )
    return expr(f"array({', '.join(words)})")


def union_bitsets(bitset_col: str, size: int) -> Column:
    """Aggregate a column of bitsets into their union."""
    words = (f"bit_or({quote_identifier(bitset_col)}[{word}])" for word in _words(size))
    return expr(f"array({', '.join(words)})")


def bitset_to_array(bitset_col: str, size: int) -> Column:
    """Return the indices of the set bits in ascending order."""
    return expr(
        f"filter(sequence(0, {size - 1}), n -> getbit({quote_identifier(bitset_col)}[n DIV 64], n % 64) = 1)"
    )


def _words(size: int) -> range:
    return range(size // 64 + 1)
