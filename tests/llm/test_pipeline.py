"""Tests for the corpus pipeline stages, from raw documents to token ids."""

from collections import Counter

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from cratewise.llm.piece_coding import decode_documents
from cratewise.llm.queries import load_production_tokenizer
from tests.llm.corpora import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# The credential and the low-quality all-caps texts are synthetic test data.
SECRET = "0123456789abcdef" * 2
TEXTS = {
    n: (
        generate_text(n, 100)
        if n % 5
        else generate_text(n, 100).upper().replace(" ", "!! ")
    )
    for n in range(60)
}
INJECTED_TEXTS = {
    61: TEXTS[1],
    62: f"{TEXTS[2]} more",
    63: f"{generate_text(63, 300)} token={SECRET} end.",
}


def table(spark, texts):
    return spark.createDataFrame(
        [
            (doc_id, text, "xx", "ab"[doc_id % 2], len(text))
            for doc_id, text in texts.items()
        ],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    table(spark, TEXTS | INJECTED_TEXTS).coalesce(2).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = spark.createDataFrame(
        [(n, int(n % 5 > 0)) for n in range(40)], "doc_id long, quality int"
    )
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    rows = sorted(
        decode_documents(
            run(spark, folder), load_production_tokenizer(), keep=["step", "doc_id"]
        ).collect()
    )
    assert [row.step for row in rows] == list(range(len(rows)))
    expected = {doc_id: text for doc_id, text in TEXTS.items() if doc_id % 5} | {
        63: INJECTED_TEXTS[63].replace(SECRET, "[REDACTED]")
    }
    assert {row.doc_id: row.text for row in rows} == expected
    # Source "a" has weight 5 and is capped at two epochs of 2,400 words; "b" fills the rest of the budget (150% of 5,102).
    words_by_source = Counter()
    for row in rows:
        words_by_source[row.doc_id % 2] += len(row.text.split())
    assert (words_by_source[0], words_by_source[1]) == (
        4800,
        pytest.approx(2853, abs=151),
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_and_empty_table(spark, folder, name, stage):
    duplicate_row = (102, generate_text(1, 50), "xx", None, None)
    rows = [
        (None,) * 5,
        (100, None, None, None, None),
        (101, "", "xx", None, 0),
        duplicate_row,
        duplicate_row,
    ]
    rows.append((103, generate_text(2, 200_000), None, None, 1))
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2),
        "score",
        "size",
        "secrets",
        "ids",
        "count",
    )
    result = stage(spark, docs, folder)
    counts_by_id = Counter(row.doc_id for row in result.select("doc_id").collect())
    if name == "source_mix":
        assert counts_by_id.keys() == {102, 103} and 2 <= counts_by_id[102] <= 4
    else:
        assert counts_by_id == {
            None: 1,
            100: 1,
            101: 1,
            102: 1 if name == "near_duplicates" else 2,
            103: 1,
        }
    assert name == "sentencepiece" or result.columns == DOCUMENT_COLUMNS
    assert stage(spark, docs.limit(0), folder).isEmpty()
