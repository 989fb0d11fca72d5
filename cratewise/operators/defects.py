"""Inject exact numbers of known defects into any table and record the affected rows.

Rows are sampled by comparing a random sampling key with a cutoff, so injection is a projection and
the table is not shuffled. Only the sampled rows of defects that need a rank or a donor row go
through a join.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_if,
    date_sub,
    explode,
    lit,
    lower,
    struct,
    when,
)

from cratewise.functions.columns import any_of, literal
from cratewise.functions.draws import RandomColumns
from cratewise.functions.lookups import cyclic_array_lookup
from cratewise.operators.rows import update_where
from cratewise.operators.sampling import (
    ShortfallPolicy,
    Sample,
    SampleRequest,
    find_sample_cutoffs,
    resolve_sample_size,
)
from cratewise.operators.skew import broadcast_limit

# Temporary struct column holding a sampled row's rank and donor values while a defect is applied.
_PICK = "_pick"
# Conservative size estimate for a sampled row's key, rank and donor values.
_BYTES_PER_RANK = 256


@dataclass(frozen=True)
class Edit:
    """Column updates that a defect applies to a sampled row. Create one with the functions below."""

    values: Mapping[str, object]
    uses_rank: bool = False
    donor_columns: Sequence[str] = ()


def set_null(column: str) -> Edit:
    """Set a column to null."""
    return Edit({column: None})


def set_constants(**values: object) -> Edit:
    """Set columns to fixed values."""
    return Edit(values)


def lower_case(column: str) -> Edit:
    """Convert a string column to lowercase."""
    return Edit({column: lower(column)})


def shift_by(column: str, delta: float) -> Edit:
    """Add a constant to a numeric column."""
    return Edit({column: col(column) + delta})


def end_before_start(start_col: str, end_col: str, days: int) -> Edit:
    """Move the end of a period to ``days`` before its start."""
    return Edit({end_col: date_sub(start_col, days)})


def set_from_row_number(column: str, value_fn: Callable[[Column], Column]) -> Edit:
    """Set a column to a function of the row's zero-based position in the sample."""
    return Edit({column: value_fn(col(_PICK)["rank"] - 1)}, uses_rank=True)


def set_round_robin(column: str, values: Sequence[object], value_type: str) -> Edit:
    """Assign ``values`` to the sampled rows in round-robin order."""
    choices = literal(list(values), f"array<{value_type}>")
    return set_from_row_number(
        column, lambda index: cyclic_array_lookup(choices, index)
    )


def copy_from_donor(**source_cols: str) -> Edit:
    """Overwrite each column with a donor row's original value of the given source column.

    Each sampled row has a distinct donor outside the sample, so copying a unique key creates
    exactly one duplicate per sampled row. At most half the rows can be sampled.
    """
    values = {
        column: col(_PICK)["donor"][source] for column, source in source_cols.items()
    }
    return Edit(
        values, uses_rank=True, donor_columns=tuple(dict.fromkeys(source_cols.values()))
    )


@dataclass(frozen=True)
class Defect:
    """An edit to apply to exactly ``count`` rows, sampled from those matching ``where``."""

    name: str
    count: int
    edit: Edit
    where: Column | None = None
    on_short: ShortfallPolicy = ShortfallPolicy.TAKE_ALL


@dataclass(frozen=True)
class InjectionResult:
    """The corrupted ``table``, with a ``defects`` array, and a ``ledger`` of (key, defect) rows.

    ``ledger_of`` rebuilds the ledger from a stored copy of the table, which is cheaper if the
    input is generated. It is valid unless a defect changes a key or makes a sampled row ineligible.
    """

    table: DataFrame
    ledger: DataFrame
    ledger_of: Callable[[DataFrame], DataFrame]


def inject_defects(
    df: DataFrame,
    defects: Sequence[Defect],
    seed: int,
    scope: str,
    keys: Sequence[str] = ("row_id",),
    row_count: int | None = None,
) -> InjectionResult:
    """Apply defects in order to a table whose ``keys`` are unique and non-null.

    Each defect samples the input independently, so samples may overlap and later edits overwrite
    earlier ones. The same seed and scope select the same rows regardless of order or partitioning.
    Pass the exact ``row_count``, if known, to save a table scan.
    """
    samples, donor_pools = _sample_defect_rows(
        df, defects, RandomColumns(seed, f"{scope}/defects", keys), row_count
    )
    ranks = {
        defect.name: _rank_sampled_rows(
            df, defect, samples[defect.name], donor_pools.get(defect.name), keys
        )
        for defect in defects
        if defect.edit.uses_rank
    }

    defect_flags = {
        _hit_column_name(name): sample.picked for name, sample in samples.items()
    }
    applied_defects = concat(
        *(
            when(col(_hit_column_name(name)), array(lit(name))).otherwise(array())
            for name in samples
        )
    )

    def build_ledger(source: DataFrame) -> DataFrame:
        sampled = source.withColumns(defect_flags).filter(
            any_of(map(col, defect_flags))
        )
        return sampled.select(*keys, explode(applied_defects).alias("defect"))

    result = _join_ranks(
        df.withColumns(defect_flags),
        ranks,
        {name: sample.size for name, sample in samples.items()},
        keys,
    )
    for defect in defects:
        if defect.name in ranks:
            result = result.withColumn(_PICK, col(_pick(defect.name)))
        result = update_where(
            result, col(_hit_column_name(defect.name)), defect.edit.values
        )
    return InjectionResult(
        result.select(*df.columns, applied_defects.alias("defects")),
        build_ledger(df),
        build_ledger,
    )


def _sample_defect_rows(
    df: DataFrame, defects: Sequence[Defect], rng: RandomColumns, row_count: int | None
) -> tuple[dict[str, Sample], dict[str, Sample]]:
    """Return each defect's sample and, if it needs donors, a pool of the sample plus as many donors."""
    sampling_keys = {defect.name: _ticket(defect, rng) for defect in defects}
    if len(sampling_keys) < len(defects) or not defects:
        raise ValueError("give at least one defect, and each a name of its own")
    populations = [row_count if defect.where is None else None for defect in defects]
    if None in populations:
        populations = df.agg(
            *(F.count("*") if d.where is None else count_if(d.where) for d in defects)
        ).first()
    sample_requests, pool_requests = {}, {}
    for defect, population in zip(defects, populations):
        available = population // 2 if defect.edit.donor_columns else population
        size = resolve_sample_size(
            defect.count, available, defect.on_short, f"defect {defect.name}"
        )
        sample_requests[defect.name] = SampleRequest(
            sampling_keys[defect.name], population, size
        )
        if defect.edit.donor_columns:
            pool_requests[defect.name] = SampleRequest(
                sampling_keys[defect.name], population, 2 * size
            )
    samples = find_sample_cutoffs(
        df, [*sample_requests.values(), *pool_requests.values()]
    )
    return dict(zip(sample_requests, samples)), dict(
        zip(pool_requests, samples[len(sample_requests) :])
    )


def _ticket(defect: Defect, rng: RandomColumns) -> Column:
    sampling_key = rng.ticket(defect.name)
    return sampling_key if defect.where is None else when(defect.where, sampling_key)


def _rank_sampled_rows(
    df: DataFrame,
    defect: Defect,
    sample: Sample,
    donor_pool: Sample | None,
    keys: Sequence[str],
) -> DataFrame:
    """Return the sampled keys with a struct of their rank and, given a pool, their donor values."""
    if donor_pool is None:
        ranked = sample.ranked(df, "_rank")
        struct_fields = [col("_rank").alias("rank")]
    else:
        ranked_pool = donor_pool.ranked(df, "_rank")
        donors = ranked_pool.filter(col("_rank") > sample.size).select(
            (col("_rank") - sample.size).alias("_rank"),
            struct(*defect.edit.donor_columns).alias("_donor"),
        )
        ranked = ranked_pool.filter(col("_rank") <= sample.size).join(donors, "_rank")
        struct_fields = [col("_rank").alias("rank"), col("_donor").alias("donor")]
    return ranked.select(*keys, struct(*struct_fields).alias(_pick(defect.name)))


def _join_ranks(
    df: DataFrame,
    ranks: Mapping[str, DataFrame],
    sample_sizes: Mapping[str, int],
    keys: Sequence[str],
) -> DataFrame:
    """Broadcast-join the ranks if they are small enough; otherwise shuffle only the ranked rows."""
    if sum(sample_sizes[name] for name in ranks) * _BYTES_PER_RANK <= max(
        broadcast_limit(df), 0
    ):
        for rank_df in ranks.values():
            df = df.join(broadcast(rank_df), list(keys), "left")
        return df
    has_rank = any_of(col(_hit_column_name(name)) for name in ranks)
    ranked = df.filter(has_rank)
    for rank_df in ranks.values():
        ranked = ranked.join(rank_df, list(keys), "left")
    return df.filter(~has_rank).unionByName(ranked, allowMissingColumns=True)


def _hit_column_name(defect_name: str) -> str:
    return f"_hit_{defect_name}"


def _pick(defect_name: str) -> str:
    return f"{_PICK}_{defect_name}"
