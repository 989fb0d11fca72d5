"""Lookups in small constant maps and lists, without a join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    get,
    lit,
    map_keys,
    pmod,
    raise_error,
    size,
    try_element_at,
)

from cratewise.functions.columns import ColumnOrName, as_column, literal


def map_lookup(
    key: ColumnOrName,
    mapping: Mapping[str, object],
    value_type: str = "string",
    *,
    default: object = None,
    strict: bool = False,
) -> Column:
    """Look up a string key. A missing or null key returns ``default``, or raises if ``strict``."""
    key = as_column(key)
    value = try_element_at(literal(dict(mapping), f"map<string,{value_type}>"), key)
    if strict:
        return coalesce(value, raise_error(format_string("no entry for key %s", key)))
    return value if default is None else coalesce(value, lit(default))


def list_lookup(
    index: ColumnOrName, values: Sequence[object], value_type: str
) -> Column:
    """Return the element at a zero-based index, or null if the index is out of bounds."""
    return get(
        literal(list(values), f"array<{value_type}>"), as_column(index).cast("int")
    )


def list_index(text: ColumnOrName, values: Sequence[str]) -> Column:
    """Return the zero-based index of a string in ``values``, or null if it is not found."""
    return map_lookup(text, {value: index for index, value in enumerate(values)}, "int")


def cyclic_array_lookup(values: ColumnOrName, index: ColumnOrName) -> Column:
    """Return the element at a zero-based index, wrapping around at the end of the array."""
    return get(values, pmod(index, size(values)).cast("int"))


def map_keys_with_extras(mapping: ColumnOrName, *extras: str) -> Column:
    """Return a map's keys with ``extras`` appended, e.g. all regions plus a wildcard."""
    return concat(map_keys(mapping), literal(extras, "array<string>"))
