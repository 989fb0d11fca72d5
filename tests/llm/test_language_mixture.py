"""Tests for language identification on synthetic languages and held-out documents."""

import numpy as np
import pytest

from cratewise.llm.language_mixture import fit_mixture_weights, train_language_profiles
from cratewise.llm.queries import read_corpus_table, document_languages
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": ("ta", "ri", "mo", "nel"),
    "bb": ("schu", "pf", "ök", "ri"),
    "cc": ("да", "ро", "ши", "ну"),
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, generate_text(n, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    return train_language_profiles(
        spark.createDataFrame(
            [*rows, (None, "unlabelled"), ("aa", None)], LABELLED_SCHEMA
        )
    )


def make_multilingual_text(**word_counts):
    return " ".join(
        generate_text(99, count, SYLLABLES[lang]) for lang, count in word_counts.items()
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    rows = (
        document_languages(spark, sample_dir)
        .join(read_corpus_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_recovers_mixture_weights_and_ignores_single_foreign_word(spark, profiles):
    texts = [
        make_multilingual_text(aa=300, cc=100),
        make_multilingual_text(aa=100, bb=250, cc=150),
        make_multilingual_text(bb=200, cc=1),
        make_multilingual_text(aa=100_000, cc=300_000),
    ]
    rows = collect_sorted_by_id(profiles.identify(documents(spark, texts)))
    expected = [
        {"aa": 0.75, "cc": 0.25},
        {"bb": 0.5, "cc": 0.3, "aa": 0.2},
        {"bb": 1},
        {"cc": 0.75, "aa": 0.25},
    ]
    for row, weights in zip(rows, expected, strict=True):
        assert dict(row.mixture) == pytest.approx(weights, abs=0.02) and list(
            dict(row.mixture)
        ) == list(weights)
        assert (row.lang_pred, row.score) == (
            row.mixture[0].lang,
            pytest.approx(row.mixture[0].share),
        )
    [row] = profiles.identify(documents(spark, texts[:1]), penalty=1000).collect()
    assert dict(row.mixture) == {"aa": 1}


def test_expectation_maximisation_finds_maximum_likelihood_weights():
    likelihoods = np.random.default_rng(0).random((2, 500), np.float32) ** 6
    grid = np.linspace(0, 1, 1001)[:, None]
    grid_log_likelihoods = np.log(
        grid * likelihoods[0] + (1 - grid) * likelihoods[1]
    ).sum(axis=1)
    weights, [log_likelihood] = fit_mixture_weights(
        likelihoods, np.array([500]), np.array([[0.9], [0.1]])
    )
    assert (weights[0, 0], log_likelihood) == pytest.approx(
        (grid[grid_log_likelihoods.argmax(), 0], grid_log_likelihoods.max()), abs=0.01
    )


def test_handles_edge_cases_duplicate_rows_and_conflicting_columns(spark, profiles):
    docs = with_conflicting_columns(
        documents(spark, [None, "", " \n", "12 ²!? 😀", "ДА", "1,ta"]),
        "score",
        "lang",
        "mixture",
    )
    rows = collect_sorted_by_id(
        profiles.identify(docs.union(docs), keep=["doc_id", "score", "lang"])
    )
    assert rows[::2] == rows[1::2]
    assert [(row.lang_pred, row.score > 0) for row in rows[::2]] == [
        ("und", False)
    ] * 4 + [("cc", True), ("aa", True)]


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    tied_df = spark.createDataFrame(
        [("b", "same words"), ("a", "same words")], LABELLED_SCHEMA
    )
    [row] = (
        train_language_profiles(tied_df).identify(documents(spark, ["same"])).collect()
    )
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))
    with pytest.raises(ValueError):
        train_language_profiles(tied_df, max_languages=1)


def test_empty_tables(spark, profiles):
    assert profiles.identify(documents(spark, [])).isEmpty()
    [row] = (
        train_language_profiles(spark.createDataFrame([], LABELLED_SCHEMA))
        .identify(documents(spark, ["words"]))
        .collect()
    )
    assert (row.lang_pred, row.score, row.mixture) == ("und", 0, [])
