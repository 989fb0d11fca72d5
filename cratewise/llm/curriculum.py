"""Source mixing with weights that vary during training, using only DataFrame operations.

Each source has a piecewise linear schedule, given as weights at evenly spaced times from 0 (start
of training) to 1 (end). The schedule's integral sets the source's share of the word budget, and
its cumulative integral sets how many of those words are consumed by each time. Documents are
sampled in the same seeded order every epoch. The inverse CDF at a document's midpoint gives its
position in training, and a single range sort on position interleaves all sources.

``plan_curriculum`` runs the whole process and returns each document's steps in the interleaved order.
To sort the documents themselves, pass the output of ``schedule_documents`` to ``training_order``.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    get,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cratewise.llm.batches import passthrough_columns
from cratewise.llm.words import word_count
from cratewise.operators.joins import lookup_join
from cratewise.operators.ordering import with_running_total, number_rows
from cratewise.session import get_shuffle_partitions
from cratewise.sources.folders import materialize

# Maps a source and its rank (zero-based, in code point order, nulls last) to its array of weights.
ScheduleAssigner = Callable[[Column, Column], Column]

_RESULT_COLUMNS = ("size", "source_size", "target", "taken", "positions")
_SHARDS_PER_PARTITION = 16


def assign_schedules_by_name(
    by_source: Mapping[str | None, Sequence[float]], default: Sequence[float] = (0,)
) -> ScheduleAssigner:
    """Assign schedules by source name, falling back to ``default`` for unlisted sources."""
    weights = {name: _knots(schedule) for name, schedule in by_source.items()}
    return lambda source, _: coalesce(
        *(when(source.eqNullSafe(name), lit(knots)) for name, knots in weights.items()),
        lit(_knots(default)),
    )


def assign_schedules_round_robin(
    schedules: Sequence[Sequence[float]],
) -> ScheduleAssigner:
    """Assign schedules to sources round-robin, in rank order."""
    weights = [_knots(schedule) for schedule in schedules]
    return lambda _, rank: get(
        array(*map(lit, weights)), (rank % len(weights)).cast("int")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: ScheduleAssigner,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Interleave the sampled documents and return each document with its training ``steps``.

    Steps are consecutive from 0 and follow ``training_order``; unsampled documents get an empty
    array. See ``schedule_documents`` for the arguments, output rows and other columns.
    """
    scheduled_df = schedule_documents(
        docs.select(
            "doc_id",
            "source",
            "text",
            struct(*passthrough_columns(keep, [*_RESULT_COLUMNS, "steps"])).alias(
                "row"
            ),
        ),
        schedules,
        budget_share=budget_share,
        max_epochs=max_epochs,
        seed=seed,
        keep=["doc_id", "source", "row"],
    )
    # Ids may be duplicated or null, so materialize a surrogate key to join samples back to their rows.
    plan_df = materialize(
        scheduled_df.withColumn("number", monotonically_increasing_id())
    )
    ordered_df = training_order(
        plan_df.select("number", "doc_id", "source", "size", "positions")
    )
    samples_df = with_training_step(materialize(ordered_df))
    steps_df = samples_df.groupBy("number").agg(
        F.sum("size").alias("taken"), collect_list("step").alias("steps")
    )
    joined_df = plan_df.drop("taken").join(steps_df, "number", "left")
    column_updates = {
        "taken": zeroifnull("taken"),
        "steps": sort_array(coalesce("steps", array())),
    }
    return joined_df.withColumns(column_updates).select(
        "row.*", *_RESULT_COLUMNS, "steps"
    )


def schedule_documents(
    docs: DataFrame,
    schedules: ScheduleAssigner,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute how often and when each document is sampled. Also requires a ``source`` column.

    The budget is ``budget_share`` times the total word count. Each source is capped at ``max_epochs``
    times its own word count, and the excess is redistributed by weight. Every row is returned with
    its ``size`` in words, its source's ``source_size`` and ``target``, its sample ``positions`` from
    0 to 1, and the words ``taken`` by those samples. Documents are never split, so a source misses
    its target by at most half a document. The result depends on the seed, not on the partitioning.

    Null is treated as a separate source. Null text or text with no words has size 0 and is never
    sampled. Duplicate rows and null ids count as separate documents. Empty input gives empty output.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget cannot be negative, and the limit on epochs must be positive"
        )
    # Shard by ranges of the seeded sort key so that a large source is spread across many tasks.
    shard_bits = (
        get_shuffle_partitions(docs.sparkSession) * _SHARDS_PER_PARTITION
    ).bit_length()
    sort_key = xxhash64(lit(seed), "doc_id", "text")
    sized_df = docs.select(
        struct(*passthrough_columns(keep, _RESULT_COLUMNS)).alias("row"),
        struct("source", shiftright(sort_key, 64 - shard_bits).alias("number")).alias(
            "shard"
        ),
        sort_key.alias("draw"),
        word_count(col("text")).alias("size"),
    )
    shards_df = materialize(
        sized_df.groupBy("shard").agg(F.sum("size").alias("words"))
    ).select("*", "shard.*")
    sources_df = _compute_source_targets(shards_df, schedules, budget_share, max_epochs)
    shards_df = shards_df.withColumn(
        "shard_start", _exclusive_cumsum("words", "source", "number")
    )
    shards_df = materialize(
        lookup_join(
            shards_df, sources_df, ["source"], nulls_match=True, spread_by=["number"]
        )
    )

    offsets_df = sized_df.withColumn(
        "start", _exclusive_cumsum("size", "shard", "draw")
    ).join(shards_df, "shard")
    first_midpoint = col("shard_start") + col("start") + col("size") / 2
    midpoints = array(
        *(
            first_midpoint + epoch * col("source_size")
            for epoch in range(math.ceil(max_epochs))
        )
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    plan_df = offsets_df.withColumn(
        "positions",
        transform(
            sampled_midpoints,
            lambda midpoint: _inverse_schedule_cdf(midpoint / col("target")),
        ),
    )
    return plan_df.withColumn("taken", size("positions") * col("size")).select(
        "row.*", *_RESULT_COLUMNS
    )


def training_order(plan_df: DataFrame) -> DataFrame:
    """Explode the plan to one row per sample with a zero-based ``epoch``, range-sorted by ``position``.

    Ties are broken by ``doc_id``, then by ``source`` if present. When the result is written, the
    file order matches the training order.
    """
    columns = passthrough_columns(plan_df.columns, ["positions", "epoch", "position"])
    tiebreakers = ["doc_id", "source"] if "source" in plan_df.columns else ["doc_id"]
    samples_df = plan_df.select(
        *columns, posexplode("positions").alias("epoch", "position")
    )
    # The alias hides a stored plan's file metadata, which ``with_training_step`` would mistake for training order.
    return samples_df.alias("uses").orderBy("position", *tiebreakers)


def with_training_step(df: DataFrame) -> DataFrame:
    """Add a ``step`` number to rows written in training order, by file and then by row index.

    Scans read files in arbitrary order, so later stages need ``step`` to preserve the curriculum.
    Input not read directly from Parquet is first materialized in its current order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return with_training_step(materialize(df))
    row = struct(*passthrough_columns(df.columns, ["step"])).alias("row")
    indexed_df = df.select(
        row, metadata["file_path"].alias("file"), metadata["row_index"].alias("index")
    )
    row_counts_df = indexed_df.groupBy("file").agg((F.max("index") + 1).alias("rows"))
    offsets_df = with_running_total(
        row_counts_df, [length("file"), "file"], "rows"
    ).select(
        xxhash64("file").alias("file"),
        (col("running_total").cast("long") - col("rows")).alias("start"),
    )
    joined_df = lookup_join(
        indexed_df.withColumn("file", xxhash64("file")),
        offsets_df,
        ["file"],
        spread_by=["index"],
    )
    return joined_df.select((col("start") + col("index")).alias("step"), "row.*")


def _compute_source_targets(
    shards_df: DataFrame,
    schedules: ScheduleAssigner,
    budget_share: float,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's ``schedule``, its cumulative integral ``areas`` and its ``target`` word count."""
    sizes_df = shards_df.groupBy("source").agg(F.sum("words").alias("source_size"))
    ranked_df = number_rows(sizes_df, [asc_nulls_last("source")], "rank")
    sources_df = ranked_df.withColumn(
        "schedule", schedules(col("source"), col("rank") - 1)
    ).drop("rank")
    sources_df = sources_df.withColumn("areas", _cumulative_integral(col("schedule")))

    weight = element_at("areas", -1)
    max_words = col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= max_words
        num_capped, remaining_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget_share)
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)")),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, max_words)
            )
        words_per_weight = max(
            words_per_weight, remaining_words / float(uncapped_weight)
        )
        prev_num_capped = num_capped


def _cumulative_integral(schedule: Column) -> Column:
    """Integrate a schedule from time 0 to each knot using the trapezoidal rule."""
    num_segments = size(schedule) - 1
    unscaled_areas = aggregate(
        sequence(lit(1), num_segments),
        array(lit(0.0)),
        lambda acc, knot: array_append(
            acc, element_at(acc, -1) + schedule[knot - 1] + schedule[knot]
        ),
    )
    return transform(unscaled_areas, lambda area: area / (2 * num_segments))


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Return the time at which a source reaches ``fraction`` of its target, by solving that segment's quadratic."""
    schedule = col("schedule")
    areas = col("areas")
    num_segments = size(schedule) - 1
    target_area = fraction * element_at(areas, -1)
    segment = size(F.filter(areas, lambda area: area < target_area)) - 1
    start_weight = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    remaining_area = (target_area - areas[segment]) * num_segments
    weight_at_target = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
    )
    return (
        segment + 2 * remaining_area / (start_weight + weight_at_target)
    ) / num_segments


def _exclusive_cumsum(value_col: str, partition_col: str, order_col: str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _knots(schedule: Sequence[float]) -> list[float]:
    if not schedule or not all(0 <= weight < math.inf for weight in schedule):
        raise ValueError(
            f"a schedule needs one or more finite weights, none negative, not {schedule}"
        )
    return [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)
