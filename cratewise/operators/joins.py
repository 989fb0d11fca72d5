"""Skew-aware lookup joins and row expansion."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cratewise.functions.columns import ColumnOrName, all_of, as_column
from cratewise.functions.dates import Period
from cratewise.operators.skew import (
    broadcast_limit,
    hash_keys,
    find_hot_keys,
    is_broadcastable,
)
from cratewise.sources.folders import materialize
from cratewise.sources.generated import local_table
from cratewise.sources.schemas import LONG, struct_of

_CHILDREN_PER_BLOCK = 100_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    spread_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with few rows per key.

    A lookup within the session's broadcast threshold is broadcast to avoid shuffling the facts.
    The optimizer overestimates the size of aggregates and joins, so a lookup that appears too large
    is materialized and measured first. If it is still too large, a shuffle join is used, with hot
    keys salted by a hash of the ``spread_by`` columns.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    if broadcast_limit(lookup) > 0 and not is_broadcastable(lookup):
        lookup = materialize(lookup)
    if is_broadcastable(lookup):
        return _join_on(facts, broadcast(lookup), keys, how, nulls_match)
    # A salt derived only from the join key cannot split that key's rows, so skip the hot key scan.
    hot_keys = {} if set(spread_by) <= set(keys) else find_hot_keys(facts, keys)
    if not hot_keys:
        return _join_on(facts, lookup, keys, how, nulls_match)

    salt = pmod(xxhash64(*spread_by), col("_pieces"))
    all_salts = explode(sequence(lit(0).cast("long"), col("_pieces") - 1))
    salted_facts = (
        _with_salt_counts(facts, keys, hot_keys)
        .withColumn("_salt", salt)
        .drop("_pieces")
    )
    replicated_lookup = (
        _with_salt_counts(lookup, keys, hot_keys)
        .withColumn("_salt", all_salts)
        .drop("_pieces")
    )
    return _join_on(
        salted_facts, replicated_lookup, [*keys, "_salt"], how, nulls_match
    ).drop("_salt")


def semi_join(
    facts: DataFrame,
    parents: DataFrame,
    key: str,
    spread_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Return the fact rows whose key is in ``parents``. Duplicate parent keys cause no fan-out."""
    parent_keys = parents.select(key).distinct()
    return lookup_join(facts, parent_keys, [key], "left_semi", spread_by=spread_by)


def flag_matches(
    facts: DataFrame, parents: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether each fact's key is in ``parents``.

    If the parent keys are too large to broadcast, the facts are joined to their own orphan keys
    instead. There are usually few of those, so the facts still avoid a shuffle.
    """
    parent_keys = parents.select(key).distinct()
    if can_broadcast_keys(parents, key):
        lookup_keys = parent_keys
        is_matched = col(flag_col).isNotNull()
    else:
        lookup_keys = facts.select(key).distinct().join(parent_keys, key, "left_anti")
        is_matched = col(flag_col).isNull() & col(key).isNotNull()
    joined = lookup_join(
        facts, lookup_keys.withColumn(flag_col, lit(True)), [key], "left"
    )
    return joined.withColumn(flag_col, is_matched)


def can_broadcast_keys(parents: DataFrame, key: str) -> bool:
    """Return whether ``flag_matches`` can broadcast the parent keys and so scan the facts only once."""
    return is_broadcastable(parents.select(key).distinct())


def lookup_with_default(
    facts: DataFrame, lookup: DataFrame, key: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Add ``matched`` and the columns named in ``defaults`` from a lookup with one row per key.

    Defaults apply only to unmatched keys. Null values in the lookup are preserved.
    """
    flagged_lookup = lookup.select(key, lit(True).alias("matched"), *defaults)
    is_matched = col("matched").isNotNull()
    values = {
        name: when(is_matched, col(name)).otherwise(default)
        for name, default in defaults.items()
    }
    return lookup_join(facts, flagged_lookup, [key], "left").withColumns(
        {"matched": is_matched, **values}
    )


def with_calendar(entities: DataFrame, period: Period, date_col: str) -> DataFrame:
    """Explode each entity into one row per day of the period, without a shuffle or join."""
    return entities.withColumn(date_col, period.each_day())


def fill_gaps(
    grid: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Left-join totals to the grid, filling unmatched rows with defaults and setting ``is_imputed``.

    Defaults are constants or expressions. They apply in order, so each may reference earlier ones.
    """
    joined = grid.join(totals.withColumn("is_imputed", lit(False)), list(keys), "left")
    filled = joined.withColumn("is_imputed", col("is_imputed").isNull())
    for name, value in defaults.items():
        filled = filled.withColumn(
            name, when(col("is_imputed"), value).otherwise(col(name))
        )
    return filled


def expand_by_count(
    parents: DataFrame, count: ColumnOrName, index_col: str, tasks: int | None = None
) -> DataFrame:
    """Explode each parent into ``count`` rows indexed from 0. A count below 1 produces no rows.

    Rows are generated in bounded blocks, so one parent can produce billions. Pass ``tasks`` to
    repartition the blocks of a few large parents across that many tasks.
    """
    non_empty_parents = parents.withColumn(
        "_last", as_column(count).cast("long") - 1
    ).filter("_last >= 0")
    blocks = non_empty_parents.withColumn(
        "_first", expr(f"explode(sequence(0L, _last, {_CHILDREN_PER_BLOCK}L))")
    )
    if tasks and tasks > 1:
        blocks = blocks.repartition(tasks)
    child_index = expr(
        f"explode(sequence(_first, least(_first + {_CHILDREN_PER_BLOCK - 1}, _last)))"
    )
    return blocks.withColumn(index_col, child_index).drop("_first", "_last")


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: Mapping[int, int]
) -> DataFrame:
    """Add the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    records = [
        {"_fingerprint": key_hash, "_pieces": num_salts}
        for key_hash, num_salts in hot_keys.items()
    ]
    salt_counts = local_table(
        df.sparkSession, records, struct_of(_fingerprint=LONG, _pieces=LONG)
    )
    hashed = df.withColumn("_fingerprint", hash_keys(keys))
    # Safe to broadcast: the number of hot keys is less than twice the shuffle partition count.
    joined = hashed.join(broadcast(salt_counts), "_fingerprint", "left")
    return joined.drop("_fingerprint").fillna({"_pieces": 1})


def _join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Equi-join on ``keys``, preserving the left column order and dropping the right join keys."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) if nulls_match else col(key) == col(alias)
        for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
