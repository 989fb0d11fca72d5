"""Deterministic, exact-size sampling.

Each row is assigned a uniform 64-bit hash of its key (``ticket``), and a sample of size k consists
of the rows with the k smallest hashes (bottom-k sampling). Because the hashes are uniform, the k-th
smallest falls in a narrow, predictable interval and can be found in one or two scans without
sorting. Sampling is then a simple filter on that cutoff, regardless of k.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    floor,
    least,
    lit,
    row_number,
    struct,
    when,
)

from cratewise.functions.columns import any_of
from cratewise.functions.draws import RandomColumns
from cratewise.functions.lookups import list_lookup
from cratewise.operators.joins import lookup_join
from cratewise.session import get_shuffle_partitions

_LOWEST_TICKET = -(2**63)
_HIGHEST_TICKET = 2**63 - 1
_BRACKET_DEVIATIONS = 6
_MAX_COLLECTED_TICKETS = 50_000
_MIN_ROWS_PER_RANK_BUCKET = 10_000


class ShortfallPolicy(StrEnum):
    """How to handle a sample size that exceeds the number of eligible rows."""

    TAKE_ALL = "take_all"
    SKIP = "skip"
    FAIL = "fail"


class InsufficientRowsError(ValueError):
    """Raised when the requested sample size exceeds the number of eligible rows."""


@dataclass(frozen=True)
class SampleRequest:
    """A request for ``size`` of ``population`` eligible rows. ``ticket`` is null for ineligible rows."""

    ticket: Column
    population: int
    size: int


@dataclass(frozen=True)
class Sample:
    """A sample of the ``size`` rows whose hash (``ticket``) is at most ``cutoff``."""

    ticket: Column
    size: int
    cutoff: int

    @property
    def picked(self) -> Column:
        """Whether a row is in the sample; never null."""
        return (
            coalesce(self.ticket <= self.cutoff, lit(False))
            if self.size
            else lit(False)
        )

    def ranked(self, df: DataFrame, name: str) -> DataFrame:
        """Return the sampled rows, ranked from 1 to ``size`` in hash order.

        Equal-width hash buckets have similar row counts, so they are used as window partitions.
        Cumulative bucket counts provide the rank offset for each bucket.
        """
        sampled_df = df.filter(self.picked)
        max_buckets = 4 * get_shuffle_partitions(df.sparkSession)
        num_buckets = max(1, min(self.size // _MIN_ROWS_PER_RANK_BUCKET, max_buckets))
        bucket_width = (self.cutoff - _LOWEST_TICKET + 1) / num_buckets
        hash_offset = self.ticket.cast("double") - float(_LOWEST_TICKET)
        bucket_id = least(floor(hash_offset / bucket_width), lit(num_buckets - 1))
        bucket_sizes = (
            dict(sampled_df.groupBy(bucket_id).count().collect())
            if num_buckets > 1
            else {}
        )
        rank_offsets = list(
            accumulate(
                (bucket_sizes.get(bucket, 0) for bucket in range(num_buckets)),
                initial=0,
            )
        )
        rank_in_bucket = row_number().over(
            Window.partitionBy(bucket_id).orderBy(self.ticket)
        )
        return sampled_df.withColumn(
            name, list_lookup(bucket_id, rank_offsets, "bigint") + rank_in_bucket
        )


def resolve_sample_size(
    requested: int, available: int, on_short: ShortfallPolicy, description: str
) -> int:
    """Return the sample size, applying ``on_short`` if too few rows are eligible."""
    if requested < 0:
        raise ValueError(f"{description} cannot have {requested} rows")
    if requested <= available:
        return requested
    if ShortfallPolicy(on_short) is ShortfallPolicy.FAIL:
        raise InsufficientRowsError(
            f"{description} needs {requested} rows, but only {available} are eligible"
        )
    return available if ShortfallPolicy(on_short) is ShortfallPolicy.TAKE_ALL else 0


def find_sample_cutoffs(
    df: DataFrame, requests: Sequence[SampleRequest]
) -> list[Sample]:
    """Find the hash cutoffs for multiple samples of one table using shared scans."""
    searches = [_CutoffSearch(request) for request in requests]
    while pending := [search for search in searches if search.cutoff is None]:
        candidates_df = df.filter(any_of(search.is_relevant() for search in pending))
        probe_results = candidates_df.agg(
            *(search.probe() for search in pending)
        ).first()
        for search, probe_result in zip(pending, probe_results):
            search.narrow(probe_result)
    return [
        Sample(request.ticket, request.size, search.cutoff)
        for request, search in zip(requests, searches)
    ]


def sample_exactly(
    df: DataFrame,
    size: int,
    rng: RandomColumns,
    *,
    where: Column | None = None,
    on_short: ShortfallPolicy = ShortfallPolicy.FAIL,
) -> DataFrame:
    """Sample exactly ``size`` rows matching ``where`` and add a 1-based ``sample_rank``."""
    eligible_df = df if where is None else df.filter(where)
    population = eligible_df.count()
    size = resolve_sample_size(size, population, on_short, "the sample")
    [sample] = find_sample_cutoffs(
        eligible_df, [SampleRequest(rng.ticket("sample"), population, size)]
    )
    return sample.ranked(eligible_df, "sample_rank")


def sample_per_group(
    df: DataFrame,
    group_col: str,
    size: int,
    rng: RandomColumns,
    on_short: ShortfallPolicy = ShortfallPolicy.SKIP,
) -> DataFrame:
    """Sample exactly ``size`` rows per non-null group, adding ``sample_rank`` and ``eligible_rows``.

    For sizes up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task keeps
    only its top rows per group before the shuffle, so skewed groups add no extra cost.
    """
    eligible_df = df.filter(col(group_col).isNotNull())
    group_sizes_df = eligible_df.groupBy(group_col).agg(
        count("*").alias("eligible_rows")
    )
    is_undersized = col("eligible_rows") < size
    if ShortfallPolicy(on_short) is ShortfallPolicy.FAIL and (
        undersized_group := group_sizes_df.filter(is_undersized).first()
    ):
        raise InsufficientRowsError(
            f"{group_col} {undersized_group[0]} needs {size} rows, but only {undersized_group[1]} are eligible"
        )
    if ShortfallPolicy(on_short) is ShortfallPolicy.SKIP:
        group_sizes_df = group_sizes_df.filter(~is_undersized)
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(rng.ticket("sample"))
    )
    sampled_df = eligible_df.withColumn("sample_rank", rank).filter(
        col("sample_rank") <= size
    )
    return sampled_df.withColumn("sample_rank", col("sample_rank").cast("long")).join(
        group_sizes_df, group_col
    )


def assign_random_parents(
    df: DataFrame,
    parents: DataFrame,
    index_col: str,
    rng: RandomColumns,
    key: str = "row_id",
) -> DataFrame:
    """Join each row to one parent row, sampled uniformly with replacement.

    ``parents`` must be numbered consecutively from 1 in ``index_col``.
    """
    parent_count = parents.count()
    if parent_count == 0 and not df.isEmpty():
        raise InsufficientRowsError("there are no parent rows to draw from")
    assigned_df = df.withColumn(index_col, rng.integer(index_col, 1, parent_count))
    return lookup_join(assigned_df, parents, [index_col], spread_by=[key]).drop(
        index_col
    )


class _CutoffSearch:
    """Search for the ``_wanted``-th smallest of the ``_inside`` hashes between ``_low`` and ``_high``.

    Each scan counts the hashes below and within an interval around the expected cutoff, reducing n
    candidates to about 12 * sqrt(n). Once few enough remain, they are collected to the driver.
    """

    def __init__(self, request: SampleRequest) -> None:
        self._ticket = request.ticket
        self._low = _LOWEST_TICKET
        self._high = _HIGHEST_TICKET
        self._inside = request.population
        self._wanted = request.size
        self.cutoff = (
            _HIGHEST_TICKET if request.size in (0, request.population) else None
        )

    def is_relevant(self) -> Column:
        return self._ticket.between(self._low, self._bracket()[1])

    def probe(self) -> Column:
        start, end = self._bracket()
        is_below = (self._ticket >= self._low) & (self._ticket < start)
        is_within = self._ticket.between(start, end)
        collected_hashes = (
            collect_set(when(is_within, self._ticket)) if self._fetches() else array()
        )
        return struct(count_if(is_below), count_if(is_within), collected_hashes)

    def narrow(self, probe_result: Row) -> None:
        count_below, count_within, collected_hashes = probe_result
        start, end = self._bracket()
        if self._wanted <= count_below:
            self._high, self._inside = start - 1, count_below
        elif self._wanted > count_below + count_within:
            self._low = end + 1
            self._inside -= count_below + count_within
            self._wanted -= count_below + count_within
        elif not self._fetches():
            self._low, self._high, self._inside = start, end, count_within
            self._wanted -= count_below
        elif len(collected_hashes) == count_within:
            self.cutoff = sorted(collected_hashes)[self._wanted - count_below - 1]
            return
        else:
            raise ValueError("the keys of a sampled table must be unique")
        if self._inside > self._high - self._low + 1:
            raise ValueError(
                "a sampled table must have unique keys and must not change"
            )

    def _margin(self) -> int:
        return _BRACKET_DEVIATIONS * (math.isqrt(self._wanted) + 2)

    def _fetches(self) -> bool:
        return 2 * self._margin() <= _MAX_COLLECTED_TICKETS

    def _bracket(self) -> tuple[int, int]:
        span = self._high - self._low
        start = self._low + span * (self._wanted - self._margin()) // self._inside
        end = self._low + span * (self._wanted + self._margin()) // self._inside
        return max(start, self._low), min(end, self._high)
