"""Read and parse the nested JSON documents that describe the training courses."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from cratewise.functions.columns import ColumnOrName
from cratewise.sources.schemas import FLAG, LONG, TEXT, struct_of

STEP_SCHEMA = struct_of(
    id=TEXT,
    stepNumber=LONG,
    title=TEXT,
    description=TEXT,
    prompt=TEXT,
    expectedOutput=TEXT,
    warningNote=TEXT,
    tips=ArrayType(TEXT),
)
TRACK_SCHEMA = struct_of(
    id=TEXT,
    title=TEXT,
    subtitle=TEXT,
    description=TEXT,
    icon=TEXT,
    color=TEXT,
    estimatedMinutes=LONG,
    participantCount=LONG,
    steps=ArrayType(STEP_SCHEMA),
    faq=ArrayType(struct_of(question=TEXT, answer=TEXT)),
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def read_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each UTF-8 ``.json`` file in a directory as a row with ``doc_id`` and ``body``.

    The ID is the number in a numeric file name such as ``17.json``, otherwise a hash of the name.
    """
    # DataFrame readers skip empty files, which must be read so that they can be rejected too.
    files_df = spark.sparkContext.wholeTextFiles(f"{folder}/*.json").toDF(
        "path string, body string"
    )
    file_name = substring_index("path", "/", -1)
    numeric_id = regexp_extract(file_name, r"\A(0|[1-9][0-9]*)\.json\z", 1).try_cast(
        "long"
    )
    body_without_bom = regexp_replace("body", r"\A\x{FEFF}", "")
    return files_df.select(
        coalesce(numeric_id, xxhash64(file_name)).alias("doc_id"),
        body_without_bom.alias("body"),
    )


def parse_document(body: ColumnOrName, schema: StructType) -> Column:
    """Parse ``body`` with ``schema``, returning null unless it is a single well-formed JSON object.

    ``from_json`` returns partial results for truncated input and ignores trailing garbage. To detect
    both, the body is wrapped in an envelope whose trailing sentinels are reached only if parsing
    succeeds. The sentinel key is random so that the input cannot close the envelope itself.
    """
    sentinel = f"m{uuid.uuid4().hex}"
    envelope = concat(
        lit(f'{{"{sentinel}":['),
        body,
        lit(f',{{"{sentinel}":true}}],"complete":true}}'),
    )
    payload_type = ArrayType(StructType([*schema, *struct_of(**{sentinel: FLAG})]))
    parsed = from_json(
        envelope,
        struct_of(**{sentinel: payload_type}, complete=FLAG),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed_envelope: Column) -> Column:
        is_complete = (
            parsed_envelope["complete"] & get(parsed_envelope[sentinel], 1)[sentinel]
        )
        return when(is_complete, get(parsed_envelope[sentinel], 0).dropFields(sentinel))

    # Bind the result to a lambda argument so the JSON is parsed once, however often it is referenced.
    return get(transform(array(parsed), unwrap), 0)


def explode_tracks(
    documents_df: DataFrame, track_schema: StructType = TRACK_SCHEMA
) -> DataFrame:
    """Explode valid documents into one row per ``track``, with ``doc_id`` and a 1-based ``position``.

    Pass a narrower ``track_schema`` to skip parsing unused fields.
    """
    tracks = parse_document("body", struct_of(tracks=ArrayType(track_schema)))["tracks"]
    return explode_with_position(
        documents_df.select("doc_id", tracks.alias("tracks")), "tracks", "track"
    )


def explode_with_position(
    df: DataFrame, array_column: str, element_column: str
) -> DataFrame:
    """Replace an array column with one row per element, adding a 1-based ``position``."""
    # With a non-outer explode, the optimizer infers a filter that evaluates the array two more times.
    exploded_df = df.select(
        "*", posexplode_outer(array_column).alias("position", element_column)
    ).drop(array_column)
    position = col("position")
    return exploded_df.filter(position.isNotNull()).withColumn(
        "position", position.cast("long") + 1
    )
