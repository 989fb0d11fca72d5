"""Tests for the Bradley-Terry quality classifier."""

import numpy as np
import pytest

from cratewise.llm.quality_ranker import (
    NUM_FEATURES,
    fit_threshold,
    fit_weights,
    extract_text_features,
    train_quality_model,
)
from cratewise.llm.queries import read_corpus_table, document_quality
from cratewise.sources.folders import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_features_df(spark, features):
    rows = [
        (doc_id, [*map(float, row), *[0.0] * (NUM_FEATURES - len(row))])
        for doc_id, row in enumerate(features)
    ]
    return spark.createDataFrame(rows, "doc_id long, features array<float>")


def test_predicts_held_out_labels(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    rows = document_quality(spark, sample_dir).join(labels, "doc_id", "left").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            >= 0.9
        )


def test_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.random((300, 3))
    true_weights = np.array([3.0, -2.0, 0.0])
    pairs = rng.integers(300, size=(20_000, 2))
    swap_mask = rng.random(len(pairs)) > 1 / (
        1 + np.exp((features[pairs[:, 1]] - features[pairs[:, 0]]) @ true_weights)
    )
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    weights = fit_weights(
        make_features_df(spark, features),
        spark.createDataFrame(pairs.tolist(), "winner long, loser long"),
    )
    assert weights == pytest.approx(
        [*true_weights, *[0] * (NUM_FEATURES - 3)], abs=0.15
    )


@pytest.mark.parametrize(
    ("share", "rejected"), [(0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (0.99, 9)]
)
def test_quantile_threshold_does_not_split_ties(spark, share, rejected):
    features_df = make_features_df(
        spark, [[value] for value in (1, 2, 3, 3, 3, 4, 5, 6, 7, 8)]
    )
    model = fit_threshold(features_df, [1.0] + [0.0] * (NUM_FEATURES - 1), share)
    assert [
        row.predicted for row in collect_sorted_by_id(model.judge(features_df))
    ] == [0] * rejected + [1] * (10 - rejected)
    assert model.reject_share == rejected / 10


def test_handles_edge_case_rows_invalid_labels_and_conflicting_columns(spark):
    # The all-caps texts are deliberately corrupted synthetic test data.
    texts = [
        (
            generate_text(n, 40 + n)
            if n % 4
            else generate_text(n, 40 + n).upper().replace(" ", "!! ")
        )
        for n in range(60)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS, generate_text(0, 300_000)]),
        "score",
        "features",
        "predicted",
    )
    features_df = materialize(
        extract_text_features(docs.union(docs), keep=["doc_id", "score", "features"])
    )
    labels = [(n, int(n % 4 > 0)) for n in range(40)] * 2 + [
        (41, 0),
        (41, 1),
        (42, None),
        (None, 0),
        (999, 0),
    ]
    model = train_quality_model(
        features_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_per_label=20
    )
    predictions = collect_sorted_by_id(model.judge(features_df))
    assert predictions[::2] == predictions[1::2] and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [row.predicted for row in predictions[:120:2]] == [
        int(n % 4 > 0) for n in range(60)
    ]


@pytest.mark.parametrize(
    ("texts", "labels"), [([], []), (["a b", None], []), (["a b", None], [(0, 0)])]
)
def test_keeps_all_documents_when_a_label_class_is_missing(spark, texts, labels):
    features_df = materialize(extract_text_features(documents(spark, texts)))
    predictions_df = train_quality_model(
        features_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).judge(features_df)
    assert [(row.score, row.predicted) for row in predictions_df.collect()] == [
        (0.5, 1)
    ] * len(texts)
