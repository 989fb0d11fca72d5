"""Generic data quality checks.

Each condition is true for a violation. A null input makes the condition null, which passes. Nulls
are reported only by ``is_missing``, so the same defect is not counted twice.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)

from cratewise.functions.columns import all_of, any_of, quote_identifier
from cratewise.functions.dates import date_literal
from cratewise.functions.lookups import map_lookup
from cratewise.functions.text import match_ignore_case
from cratewise.operators.dedup import DIGEST_COLUMNS, row_digest, with_key_aggregates
from cratewise.operators.joins import flag_matches
from cratewise.operators.rows import is_floating, union_all


def is_missing(column: str, data_type: str) -> Column:
    """Flag null and NaN values."""
    quoted = quote_identifier(column)
    return expr(
        f"{quoted} IS NULL" + (f" OR isnan({quoted})" if is_floating(data_type) else "")
    )


def is_after(column: str, as_of: date) -> Column:
    """Flag dates after ``as_of``. Using the current date would make results change over time."""
    return col(column) > date_literal(as_of)


def is_out_of_range(
    column: str, min_value: float | None = None, max_value: float | None = None
) -> Column:
    """Flag numbers outside the inclusive bounds. NaN is treated as missing and passes."""
    value = col(column)
    below_min = lit(False) if min_value is None else value < min_value
    above_max = lit(False) if max_value is None else (value > max_value) & ~isnan(value)
    return below_min | above_max


def has_case_mismatch(column: str, canonical_values: Iterable[str]) -> Column:
    """Flag strings that differ from a canonical value only in case."""
    return match_ignore_case(column, canonical_values) != col(column)


def is_not_accepted(column: str, accepted_values: Iterable[str]) -> Column:
    """Flag non-null strings that are not in ``accepted_values``."""
    return ~col(column).isin(list(accepted_values)) & col(column).isNotNull()


def violates_pattern(column: str, pattern: str) -> Column:
    """Flag strings that do not fully match a Java regex, including any trailing newline."""
    return ~col(column).rlike(rf"\A(?:{pattern})\z")


def violates_rule(condition: Column, expectation: Column) -> Column:
    """Flag rows where ``condition`` is true and ``expectation`` is false."""
    return condition & ~expectation


def is_inverted_period(start_col: str, end_col: str) -> Column:
    """Flag periods that end before they start."""
    return col(end_col) < col(start_col)


def violates_mapping(
    key_col: str, value_col: str, mapping: Mapping[str, str]
) -> Column:
    """Flag rows whose value differs from the one mapped to their key. Unmapped keys pass."""
    return map_lookup(key_col, mapping) != col(value_col)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``row_id``, ``copies`` and ``first_row_id`` for every row with a duplicate key.

    Only IDs and digests are shuffled, regardless of the key's width.
    """
    digests = df.withColumns(row_digest(keys)).select("row_id", *DIGEST_COLUMNS)
    with_counts = with_key_aggregates(
        digests, DIGEST_COLUMNS, copies=count("*"), first_row_id=F.min("row_id")
    ).drop(*DIGEST_COLUMNS)
    return with_counts.filter(col("copies") > 1)


def find_orphans(facts: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the fact rows whose non-null foreign key has no match in ``parents``."""
    non_null_facts = facts.filter(col(key).isNotNull())
    return (
        flag_matches(non_null_facts, parents, key, "_known")
        .filter("NOT _known")
        .drop("_known")
    )


def list_violations(
    df: DataFrame,
    conditions: Mapping[str, Column],
    label_col: str = "column_name",
    details: Callable[[str], Sequence[Column]] = lambda name: (),
    key: str = "row_id",
) -> DataFrame:
    """Return one row per input row and violated condition, in a single scan.

    Each row has the ``key``, the condition name in ``label_col``, and the ``details`` for that name.
    """
    violation_structs = [
        when(condition, struct(lit(name).alias(label_col), *details(name)))
        for name, condition in conditions.items()
    ]
    invalid_rows = df.filter(any_of(conditions.values()))
    return invalid_rows.select(key, inline(array(*violation_structs))).filter(
        col(label_col).isNotNull()
    )


@dataclass(frozen=True)
class RuleSet:
    """Named data quality rules for one table.

    ``conditions`` are row-level checks. ``finders`` are cross-row or cross-table checks that take
    a DataFrame and return its violating rows.
    """

    conditions: Mapping[str, Column]
    finders: Mapping[str, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the ``row_id`` and ``rule_name`` of every violation."""
        finder_violations = [
            finder(df).select("row_id", lit(name).alias("rule_name"))
            for name, finder in self.finders.items()
        ]
        return union_all(
            [list_violations(df, self.conditions, "rule_name"), *finder_violations]
        )

    def summary(self, df: DataFrame) -> DataFrame:
        """Return rows checked, violation count and violation rate per rule, including passing rules."""
        count_exprs = (
            count_if(condition).alias(name)
            for name, condition in self.conditions.items()
        )
        counts = df.agg(count("*").alias("rows_checked"), *count_exprs)
        for name, finder in self.finders.items():
            finder_count = finder(df).agg(count("*").alias(name))
            counts = counts.unionByName(finder_count, allowMissingColumns=True)
        if self.finders:
            counts = counts.agg(*(F.max(name).alias(name) for name in counts.columns))
        per_rule = counts.unpivot("rows_checked", None, "rule_name", "violations")
        rate = try_divide("violations", "rows_checked").alias("violation_rate")
        return per_rule.select("rule_name", "rows_checked", "violations", rate)


def reconcile(
    stored: DataFrame, actual: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compare a stored aggregate with one recomputed from the fact table, key by key.

    ``status`` is ``missing`` for a key only in ``actual``, ``unbacked`` for one only in ``stored``,
    and otherwise ``match`` or ``mismatch``. Measures are prefixed with ``stored_`` and ``actual_``.
    """

    def prefix_measures(df: DataFrame, prefix: str) -> DataFrame:
        measure_cols = (col(name).alias(f"{prefix}_{name}") for name in measures)
        return df.select(*keys, lit(True).alias(f"_{prefix}"), *measure_cols)

    measures_match = all_of(
        col(f"stored_{m}").eqNullSafe(col(f"actual_{m}")) for m in measures
    )
    status = (
        when(col("_stored").isNull(), "missing")
        .when(col("_actual").isNull(), "unbacked")
        .when(measures_match, "match")
        .otherwise("mismatch")
    )
    joined = prefix_measures(stored, "stored").join(
        prefix_measures(actual, "actual"), list(keys), "full"
    )
    measure_cols = (
        f"{prefix}_{name}" for prefix in ("stored", "actual") for name in measures
    )
    return joined.select(*keys, status.alias("status"), *measure_cols)
