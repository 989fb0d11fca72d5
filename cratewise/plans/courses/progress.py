"""Jobs that compute learner progress from the log of step toggle events.

Each toggle flips a step between not done and done, so a step is done after an odd number of
toggles, regardless of their timestamps or order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
)
from pyspark.sql.types import ArrayType

from cratewise.functions.numbers import integer_percent
from cratewise.operators.joins import lookup_join
from cratewise.plans.courses.catalog import TRACK_KEY, get_latest_tracks
from cratewise.sources.dataset import Dataset
from cratewise.sources.documents import explode_with_position
from cratewise.sources.schemas import TEXT, struct_of

LEARNER_KEY = ("user_id", *TRACK_KEY)

_TRACK_STEPS_SCHEMA = struct_of(
    id=TEXT, steps=ArrayType(struct_of(id=TEXT, title=TEXT))
)


def filter_valid_toggles(toggles: DataFrame) -> DataFrame:
    """Return the toggles with a non-null ``user_id`` and ``step_id``."""
    return toggles.filter(col("user_id").isNotNull() & col("step_id").isNotNull())


def compute_step_states(toggles: DataFrame) -> DataFrame:
    """Compute ``is_done`` for each step a learner toggled. Duplicate toggles count once."""
    is_done = count_distinct("toggle_id") % 2 == 1
    return (
        filter_valid_toggles(toggles)
        .groupBy(*LEARNER_KEY, "step_id")
        .agg(is_done.alias("is_done"))
    )


def track_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each learner's completed steps per track as an integer percentage of its step count.

    Completed steps not listed in the track also count. An unknown or empty track yields 0.
    """
    data = Dataset(spark, data_dir)
    step_states = compute_step_states(data.toggles)
    done_counts = step_states.groupBy(*LEARNER_KEY).agg(
        count_if("is_done").alias("done_steps")
    )
    step_counts = get_latest_tracks(data.documents, _TRACK_STEPS_SCHEMA).select(
        *TRACK_KEY, array_size("track.steps").cast("long").alias("step_count")
    )
    joined = lookup_join(
        done_counts, step_counts, TRACK_KEY, "left", spread_by=["user_id"]
    ).fillna(0, "step_count")
    return joined.withColumn(
        "completion_pct", integer_percent("done_steps", "step_count")
    )


def track_completion_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count learners by track and completion percentage, across documents."""
    progress = track_progress(spark, data_dir)
    return progress.groupBy("track_id", "completion_pct").agg(
        count("*").alias("learners")
    )


def track_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's completion rate among the learners who started its track."""
    data = Dataset(spark, data_dir)
    tracks = get_latest_tracks(data.documents, _TRACK_STEPS_SCHEMA).select(
        *TRACK_KEY, "track.steps"
    )
    steps = explode_with_position(tracks, "steps", "step").select(
        *TRACK_KEY, "position", col("step.id").alias("step_id"), "step.title"
    )
    users_started = count_distinct("user_id").alias("users_started")
    started_counts = (
        filter_valid_toggles(data.toggles).groupBy(*TRACK_KEY).agg(users_started)
    )
    users_done = count_if("is_done").alias("users_done")
    done_counts = (
        compute_step_states(data.toggles).groupBy(*TRACK_KEY, "step_id").agg(users_done)
    )
    return (
        steps.join(started_counts, list(TRACK_KEY), "left")
        .join(done_counts, [*TRACK_KEY, "step_id"], "left")
        .fillna(0, ["users_started", "users_done"])
        .select(*steps.columns, "users_started", "users_done")
        .withColumn("done_share", try_divide("users_done", "users_started"))
    )
