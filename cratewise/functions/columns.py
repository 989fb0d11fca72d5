"""Helpers for column references, literals and boolean conditions."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote and escape an identifier for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object, data_type: str) -> Column:
    """Build an array, map or struct literal of the given DDL type.

    The value is sent to the JVM as a single JSON string, which the optimizer constant-folds.
    """
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions, lit(True))
