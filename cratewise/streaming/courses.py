"""Streaming job that tracks learner progress from step toggle events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cratewise.plans.courses.progress import LEARNER_KEY, filter_valid_toggles
from cratewise.sources.dataset import Dataset
from cratewise.sources.schemas import LONG, TEXT, TIMESTAMP, TOGGLES, struct_of
from cratewise.streaming.runner import StreamJob, StreamOptions

_TOGGLE_COUNTS_SCHEMA = struct_of(
    user_id=LONG,
    doc_id=LONG,
    track_id=TEXT,
    step_id=TEXT,
    toggles=LONG,
    last_toggled_at=TIMESTAMP,
)
_PROGRESS_SQL = """
    SELECT user_id, doc_id, track_id,
           sort_array(collect_list(IF(toggles % 2 = 1, step_id, NULL))) AS done_steps,
           sum(toggles) AS toggles, max(last_toggled_at) AS last_toggled_at
    FROM (SELECT user_id, doc_id, track_id, step_id, sum(toggles) AS toggles, max(last_toggled_at) AS last_toggled_at
          FROM {flips} GROUP BY user_id, doc_id, track_id, step_id)
    GROUP BY user_id, doc_id, track_id
"""


def stream_track_progress(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain each learner's completed steps, handling duplicate and late toggle events.

    Events are deduplicated using streaming state. Each micro-batch appends one row per learner and
    toggled step without rewriting any data; the ``live_track_progress`` view aggregates those rows.
    """
    job = StreamJob(Dataset(spark, data_dir), TOGGLES, "stream_track_progress", options)
    counts_table = job.append_table("live_step_flips", _TOGGLE_COUNTS_SCHEMA)
    progress_view = job.warehouse.view(
        "live_track_progress", _PROGRESS_SQL.format(flips=counts_table.name)
    )
    toggles = filter_valid_toggles(
        job.source("toggle_id", *LEARNER_KEY, "step_id", "toggled_at")
    )
    job.run_into(toggles.dropDuplicates(["toggle_id"]), _count_toggles, counts_table)
    return spark.table(progress_view)


def _count_toggles(toggles: DataFrame) -> DataFrame:
    return toggles.groupBy(*LEARNER_KEY, "step_id").agg(
        count("*").alias("toggles"), F.max("toggled_at").alias("last_toggled_at")
    )
