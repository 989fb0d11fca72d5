"""Tests for secret scanning and the scan ledger. All credentials are synthetic test data."""

import hashlib

from pyspark.sql.functions import col, explode

from cratewise.llm.queries import secret_findings
from cratewise.llm.secret_ledger import (
    SecretRule,
    read_ledger,
    mask_secrets,
    scan_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, settings

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 16
LONG_TEXT = generate_text(0, 300_000)
EXPECTED = {
    f'😀é token = "{HEX}"': "assign:3:44,hex:12:44",
    "PassWd:abc.de apikey='abcde' API_KEY\" = 'a+b/c=d'": "assign:0:13,assign:29:48",
    "token=token: abcdefg": "",
    "ſecret=abcdefg": "",
    f"{ACCESS} {ACCESS[:-1]} {HEX[:24]} {HEX[:23]}": "access:0:20,hex:41:65",
    "ghp_" + "z" * 36 + " xoxb-" + "z" * 10: "github:0:40,slack:41:56",
    "db://me:made-up@host Authorization: Bearer "
    + "z" * 16: "url_password:8:15,bearer:43:59",
    "-----BEGIN PRIVATE KEY-----\nzzzz\n-----END PRIVATE KEY-----": "private_key:0:58",
    "eyJzzzzzzzz.eyJzzzzzzzz.zzzzzzzz": "jwt:0:32",
    f"{LONG_TEXT} {ACCESS}": f"access:{len(LONG_TEXT) + 1}:{len(LONG_TEXT) + 21}",
    **dict.fromkeys(EDGE_CASE_TEXTS, ""),
}


def test_reports_spans_counts_and_digest(spark, tmp_path):
    documents(spark, EXPECTED).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_by_id(secret_findings(spark, str(tmp_path)))
    assert [row.spans for row in rows] == list(EXPECTED.values())
    for row in rows:
        base_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        )
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            base_spans.count(kind) for kind in ("assign", "access", "hex")
        ]


def test_assignment_span_includes_keyword_but_only_value_is_masked(spark, tmp_path):
    docs = documents(spark, ["my password = abcdef, password = abcde"])
    ledger_dir = str(tmp_path / "ledger")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    [row] = secret_findings(spark, str(tmp_path), ledger_dir=ledger_dir).collect()
    assert (row.n_assign, row.spans, row.base_sha256) == (
        1,
        "assign:3:20",
        hashlib.sha256(b"assign:3:20").hexdigest(),
    )
    scanned_df = scan_secrets(docs, ledger_dir=ledger_dir, keep=["text"])
    [[masked_text]] = scanned_df.select(
        mask_secrets(col("text"), col("secrets"))
    ).collect()
    assert masked_text == "my password = [REDACTED], password = abcde"


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger_dir = str(tmp_path / "ledger")
    pin_rule_v1 = SecretRule("pin", "[0-9]{4}")
    pin_rule_v2 = SecretRule("pin", "[0-9]{5}")
    code_rule = SecretRule("code", "[A-Z]{3}")

    def scan(history, rules):
        revisions_df = spark.createDataFrame(
            history, "file string, revision int, text string"
        )
        rows = scan_secrets(
            revisions_df, rules, ledger_dir=ledger_dir, path=["file", "revision"]
        ).collect()
        num_scanned_pairs = (
            read_ledger(spark, ledger_dir).select(explode("rule_versions")).count()
        )
        return {
            row[:2]: list(map(tuple, row.secrets)) for row in rows if row.secrets
        }, num_scanned_pairs

    history = [("a", 1, "1234"), ("a", 2, "removed"), ("copy", 1, "1234")]
    initial_findings = {("a", 1): [("pin", 0, 4)], ("copy", 1): [("pin", 0, 4)]}
    assert (
        scan(history, [pin_rule_v1, code_rule])
        == scan(history, [pin_rule_v1, code_rule])
        == (initial_findings, 4)
    )
    history += [("a", 3, "ABC 98765"), ("moved", 1, "1234")]
    updated_findings = initial_findings | {
        ("moved", 1): [("pin", 0, 4)],
        ("a", 3): [("code", 0, 3), ("pin", 4, 8)],
    }
    assert scan(history, [pin_rule_v1, code_rule]) == (updated_findings, 6)
    assert scan(history, [pin_rule_v2, code_rule]) == (
        {("a", 3): [("code", 0, 3), ("pin", 4, 9)]},
        9,
    )


def test_scans_each_pair_once_as_blobs_and_rules_are_added(spark, tmp_path):
    ledger_dir, scanned_pairs = str(tmp_path), set()
    seven_rule = SecretRule("seven", "7+")
    nine_rule = SecretRule("nine", "9+")
    for num_distinct, rules in [
        (300, [seven_rule]),
        (340, [seven_rule]),
        (400, [seven_rule, nine_rule]),
    ]:
        texts = [
            str(number) for number in [*range(num_distinct), *range(0, num_distinct, 3)]
        ]
        with settings(spark, NO_BROADCASTS):
            rows = collect_sorted_by_id(
                scan_secrets(documents(spark, texts), rules, ledger_dir=ledger_dir)
            )
        expected = [
            {(rule.kind, *span) for rule in rules for span in rule.spans_in(text)}
            for text in texts
        ]
        assert [set(map(tuple, row.secrets)) for row in rows] == expected
        scanned_pairs |= {
            (hashlib.sha256(text.encode()).digest(), rule.version)
            for text in texts
            for rule in rules
        }
        entries = (
            read_ledger(spark, ledger_dir)
            .select("blob", explode("rule_versions"))
            .collect()
        )
        assert sorted(map(tuple, entries)) == sorted(scanned_pairs)


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    texts = [f'😀 token = "{HEX}" and {ACCESS}', f"{HEX}{ACCESS} end", "clean", None]
    scanned_df = scan_secrets(documents(spark, texts), keep=["doc_id", "text"])
    masked_df = scanned_df.select(
        "doc_id", mask_secrets(col("text"), col("secrets")).alias("text")
    )
    rescanned_rows = collect_sorted_by_id(
        scan_secrets(masked_df, keep=["doc_id", "text"])
    )
    assert [row.text for row in rescanned_rows] == [
        '😀 token = "[REDACTED]" and [REDACTED]',
        "[REDACTED] end",
        "clean",
        None,
    ]
    assert not any(row.secrets for row in rescanned_rows)


def test_handles_duplicate_rows_null_paths_conflicting_columns_and_empty_table(
    spark, tmp_path
):
    docs = spark.createDataFrame(
        [(1, HEX), (1, HEX), (None, HEX)], "doc_id long, text string"
    )
    with settings(spark, NO_BROADCASTS):
        conflicting_df = with_conflicting_columns(docs, "blob", "secrets", "place")
        rows = collect_sorted_by_id(
            scan_secrets(
                conflicting_df,
                keep=["doc_id", "blob", "secrets"],
                ledger_dir=str(tmp_path),
            )
        )
    assert [(row.doc_id, row.blob, len(row.secrets)) for row in rows] == [
        (1, "clash", 1)
    ] * 2 + [(None, "clash", 1)]
    assert read_ledger(spark, str(tmp_path)).count() == 1
    assert scan_secrets(documents(spark, [])).isEmpty()
