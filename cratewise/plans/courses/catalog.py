"""Jobs that list and look up tracks in the course documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    lit,
    map_keys,
    posexplode_outer,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from cratewise.operators.dedup import keep_last
from cratewise.sources.dataset import Dataset
from cratewise.sources.documents import (
    TRACK_SCHEMA,
    explode_with_position,
    explode_tracks,
    parse_document,
    read_json_folder,
)
from cratewise.sources.folders import materialize
from cratewise.sources.schemas import TEXT, struct_of
from cratewise.sources.warehouse import DEFAULT_NAMESPACE, Warehouse

TRACK_KEY = ("doc_id", "track_id")

_TEXT_KEYS = ("title", "subtitle", "description", "icon", "color")
_REQUIRED_KEYS = ("id", *_TEXT_KEYS, "estimatedMinutes", "steps")


def get_latest_tracks(
    documents: DataFrame, track_schema: StructType = TRACK_SCHEMA
) -> DataFrame:
    """Return the last ``track`` per document and ``track_id``, with its ``position``."""
    tracks = explode_tracks(documents, track_schema).withColumn(
        "track_id", col("track.id")
    )
    return keep_last(tracks.filter(col("track_id").isNotNull()), TRACK_KEY, "position")


def validate_tracks(documents: DataFrame) -> DataFrame:
    """Return each track's summary with a rejection ``reason``, which is null for valid tracks.

    An invalid document produces one row with a null ``position``. A struct cannot distinguish a
    missing key from a null value, so the tracks are also parsed as maps to get their keys.
    """
    as_structs = parse_document("body", struct_of(tracks=ArrayType(TRACK_SCHEMA)))
    as_maps = parse_document("body", struct_of(tracks=ArrayType(MapType(TEXT, TEXT))))
    parsed = documents.select(
        "doc_id",
        col("body").isNull().alias("is_null"),
        as_structs.alias("document"),
        transform(as_maps["tracks"], map_keys).alias("keys"),
    )
    document_error = (
        when(col("is_null"), "null_body")
        .when(col("document").isNull(), "malformed_body")
        .when(col("document.tracks").isNull(), "no_tracks_array")
    )
    entries = arrays_zip(col("document.tracks").alias("track"), "keys")
    tracks = parsed.select(
        "doc_id",
        document_error.alias("fault"),
        posexplode_outer(entries).alias("index", "entry"),
    ).filter(col("fault").isNotNull() | col("index").isNotNull())

    track = col("entry.track")
    keys = col("entry.keys")
    missing_keys = array_except(lit(list(_REQUIRED_KEYS)), keys)
    track_error = when(
        array_size(missing_keys) > 0,
        concat(lit("missing_keys: "), array_join(missing_keys, ", ")),
    ).when(track["steps"].isNull(), "null_steps")
    participant_count = when(
        array_contains(keys, "participantCount"), track["participantCount"]
    )
    return tracks.select(
        "doc_id",
        (col("index").cast("long") + 1).alias("position"),
        track["id"].alias("track_id"),
        *_summary_columns(track),
        array_size(track["steps"]).cast("long").alias("step_count"),
        participant_count.otherwise(0).alias("participant_count"),
        coalesce("fault", track_error).alias("reason"),
    )


def track_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    json_folder: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Summarize each valid track, and quarantine invalid documents and tracks with a reason.

    Documents come from the documents table, or from the files in ``json_folder`` if it is given.
    """
    if json_folder:
        documents = read_json_folder(spark, json_folder)
    else:
        documents = Dataset(spark, data_dir).documents
    validated = materialize(validate_tracks(documents))
    rejected = validated.filter(col("reason").isNotNull())
    Warehouse(spark, namespace).replace(
        "quarantine_tracks", rejected.select("doc_id", "position", "track_id", "reason")
    )
    return validated.filter(col("reason").isNull()).drop("reason")


def track_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the full record of every track in the toggle log; ``found`` is false if unmatched."""
    data = Dataset(spark, data_dir)
    lookup_keys = data.toggles.select(*TRACK_KEY).distinct()
    # Parsed tracks are far larger than their file sizes suggest, so they must not be broadcast.
    tracks = get_latest_tracks(data.documents).hint("merge")
    track = col("track")
    return lookup_keys.join(tracks, list(TRACK_KEY), "left").select(
        *TRACK_KEY,
        col("position").isNotNull().alias("found"),
        "position",
        *_summary_columns(track),
        track["participantCount"].alias("participant_count"),
        "track.steps",
        "track.faq",
    )


def track_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return step, FAQ and participant counts (0 if missing) for every track, even incomplete ones."""
    tracks = explode_tracks(Dataset(spark, data_dir).documents)
    return tracks.select(
        "doc_id",
        "position",
        col("track.id").alias("track_id"),
        "track.title",
        array_size("track.steps").cast("long").alias("step_count"),
        array_size("track.faq").cast("long").alias("faq_count"),
        col("track.participantCount").alias("participant_count"),
    ).fillna(0)


def track_faq_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the FAQ of each track's latest version into one row per entry."""
    faq_schema = StructType([TRACK_SCHEMA["id"], TRACK_SCHEMA["faq"]])
    tracks = get_latest_tracks(Dataset(spark, data_dir).documents, faq_schema)
    entries = explode_with_position(
        tracks.select(*TRACK_KEY, "track.faq"), "faq", "entry"
    )
    return entries.select(*TRACK_KEY, "position", "entry.*")


def _summary_columns(track: Column) -> list[Column]:
    text_columns = [track[key].alias(key) for key in _TEXT_KEYS]
    return [*text_columns, track["estimatedMinutes"].alias("estimated_minutes")]
