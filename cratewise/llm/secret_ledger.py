"""Incremental secret scanning backed by a ledger of previous scans.

Each version of a text is a blob, content-addressed by its SHA-256. The ledger records the rule
versions each blob has been scanned with, and their findings. A run scans only the (blob, rule
version) pairs missing from the ledger, and joins findings back to all the paths and versions
that contain the blob. Editing one rule therefore triggers a rescan with only that rule.

The ledger stores digests and offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    element_at,
    flatten,
    greatest,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cratewise.llm.batches import (
    MEGABYTE,
    passthrough_columns,
    slice_batches,
    sanitized_text,
)
from cratewise.llm.sieve import split_by_bloom_filter
from cratewise.llm.workspace import workspace
from cratewise.operators.joins import lookup_join
from cratewise.sources.folders import SharedPath, materialize

_FINDINGS_TYPE = "array<struct<rule_version: string, start: long, end: long>>"
LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, findings {_FINDINGS_TYPE}"


class SecretRule(NamedTuple):
    """A regex rule in syntax common to Python and RE2, with ASCII-only classes and case folding.

    Matches are leftmost and non-overlapping. The secret is the capture ``group``, and matches
    whose secret is shorter than ``min_length`` are dropped. A finding spans only the secret, which
    suits masking; with ``whole_match`` it also covers the matched context, such as ``password =``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A digest that changes whenever any field of the rule changes."""
        # Omit ``whole_match`` when unset, for compatibility with ledgers written without that field.
        fields = tuple(self) if self.whole_match else self[:-1]
        return hashlib.sha256(repr(fields).encode()).hexdigest()[:16]

    def spans_in(self, text: str) -> list[tuple[int, int]]:
        """Return each finding's (start, end) as zero-based code point offsets, end exclusive."""
        return [
            match.span(0 if self.whole_match else self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,900}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("bearer", r"(?i)authorization: *bearer +([A-Za-z0-9._~+/=-]+)", 1, 16),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@\[]+)@", 1, 3),
)
DEFAULT_RULES = (*GENERIC_RULES, *FORMAT_RULES)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    ledger_dir: str | None = None,
    path: Sequence[str] = ("doc_id",),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return each row's ``secrets`` (``kind``, ``start``, ``end``), sorted by start and then by rule.

    ``path`` lists the columns that locate a ``text``, such as a file and a commit; they are
    returned unless ``keep`` overrides them. ``ledger_dir`` is a shared directory that the run reads and
    appends to. If it is omitted, the run starts from an empty ledger and its entries are temporary.

    Null text is treated as the empty blob and has no findings. Texts are scanned in full. Rows with
    null or duplicate paths are returned like any other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rules = list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("give at least one rule")
    content_hash = unhex(sha2(sanitized_text(), 256)).alias("blob")
    blobs = docs.select(
        content_hash,
        xxhash64(*passthrough_columns(path, ())).alias("place"),
        sanitized_text(),
    )
    with workspace(spark) as store:
        pending_scans = store(
            _find_pending_scans(blobs, read_ledger(spark, ledger_dir), rules)
        )
        entries = _scan(_get_pending_texts(blobs, pending_scans), rules)
        if ledger_dir:
            entries.write.mode("append").parquet(ledger_dir)
        ledger = read_ledger(spark, ledger_dir) if ledger_dir else materialize(entries)

    rows = docs.select(
        content_hash,
        struct(*passthrough_columns(keep or path, ["secrets"])).alias("row"),
    )
    rows = rows.withColumn("spread", col("row").cast("string"))
    joined = lookup_join(
        rows, _secrets_by_blob(ledger, rules), ["blob"], "left", spread_by=["spread"]
    )
    return joined.select("row.*", coalesce("secrets", array()).alias("secrets"))


def mask_secrets(text: Column, secrets: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each secret, or run of overlapping secrets, with one mask. Null text stays null."""

    def merge_span(acc: Column, secret: Column) -> Column:
        offset = greatest(acc["end"], lit(0))
        extended_parts = array_append(
            acc["parts"], substring(text, offset + 1, secret["start"] - offset)
        )
        parts = when(secret["start"] > acc["end"], extended_parts).otherwise(
            acc["parts"]
        )
        return struct(
            parts.alias("parts"), greatest(acc["end"], secret["end"]).alias("end")
        )

    def finish(acc: Column) -> Column:
        return array_join(
            array_append(acc["parts"], substr(text, acc["end"] + 1)), mask
        )

    initial = struct(
        array().cast("array<string>").alias("parts"), lit(-1).cast("long").alias("end")
    )
    return when(
        size(secrets) > 0, aggregate(secrets, initial, merge_span, finish)
    ).otherwise(text)


def read_ledger(spark: SparkSession, ledger_dir: str | None) -> DataFrame:
    """Read the ledger entries: a ``blob``, the ``rule_versions`` it was scanned with, and their ``findings``.

    Each entry is self-contained, so interrupted or repeated runs are safe.
    """
    if ledger_dir and SharedPath(spark, ledger_dir).exists():
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"array<struct<{LEDGER_SCHEMA}>>")))
        .limit(0)
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules])


def _find_pending_scans(
    blobs: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each blob's pending ``rule_versions``, number of ``copies``, and one copy's path hash (``place``)."""
    scanned = ledger.groupBy("blob").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    unique_blobs = blobs.groupBy("blob").agg(
        F.min("place").alias("place"), count("*").alias("copies")
    )
    missing = array_except(_rule_versions(rules), coalesce("seen", array()))
    return unique_blobs.join(scanned, "blob", "left").select(
        "blob", "place", "copies", missing.alias("rule_versions")
    )


def _get_pending_texts(blobs: DataFrame, pending_scans: DataFrame) -> DataFrame:
    """Return one ``text`` per blob that needs scanning, with its pending ``rule_versions``.

    Most blobs occur once and need the same rules: all on a first run, one that was edited, or none.
    These are scanned in their current partition, so only the texts of the exceptions are shuffled.
    """
    most_common = (
        pending_scans.groupBy("rule_versions").count().orderBy(desc("count")).first()
    )
    common_versions = lit(most_common.rule_versions if most_common else []).cast(
        "array<string>"
    )
    exceptions = pending_scans.where(
        (col("rule_versions") != common_versions) | (col("copies") > 1)
    )
    needs_scan = size("rule_versions") > 0
    candidate_blobs, common_blobs = split_by_bloom_filter(blobs, exceptions, "blob")
    candidate_scans, _ = split_by_bloom_filter(
        pending_scans.where(needs_scan).drop("copies"), exceptions, "blob"
    )
    candidate_copies, _ = split_by_bloom_filter(
        candidate_blobs, candidate_scans, "place"
    )
    deduplicated = candidate_copies.join(
        candidate_scans, ["blob", "place"]
    ).dropDuplicates(["blob", "place"])
    return deduplicated.unionByName(
        common_blobs.withColumn("rule_versions", common_versions).where(needs_scan)
    )


def _scan(pending: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return new ledger entries. A linear-time RE2 pass prefilters the texts before matches are located."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 8 * MEGABYTE):
            findings = [[] for _ in range(len(batch))]
            versions = batch["rule_versions"].flatten()
            parent_indices = pc.list_parent_indices(batch["rule_versions"])
            for rule in rules:
                rows = parent_indices.filter(pc.equal(versions, rule.version))
                matching_rows = rows.filter(
                    pc.match_substring_regex(batch["text"].take(rows), rule.pattern)
                )
                for row in matching_rows.to_pylist():
                    findings[row] += [
                        (rule.version, *span)
                        for span in rule.spans_in(batch["text"][row].as_py())
                    ]
            yield pa.record_batch(
                [
                    batch["blob"],
                    batch["rule_versions"],
                    pa.array(findings, findings_type),
                ],
                names,
            )

    schema = StructType.fromDDL(LEDGER_SCHEMA)
    names = schema.names
    findings_type = to_arrow_type(schema["findings"].dataType)
    return pending.select("blob", "rule_versions", "text").mapInArrow(
        scan_batches, schema
    )


def _secrets_by_blob(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the ``secrets`` found per blob by the given rule versions, omitting blobs with none."""
    findings = ledger.select("blob", inline("findings"))
    rule_no = array_position(_rule_versions(rules), col("rule_version")).cast("int")
    current_findings = findings.withColumn("rule_no", rule_no).where("rule_no > 0")
    kinds = lit([rule.kind for rule in rules])

    def to_secret(span: Column) -> Column:
        kind = element_at(kinds, span["rule_no"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    sorted_spans = sort_array(collect_set(struct("start", "rule_no", "end")))
    return current_findings.groupBy("blob").agg(
        transform(sorted_spans, to_secret).alias("secrets")
    )
