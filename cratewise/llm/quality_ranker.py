"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A document's raw score is linear in its text features, and the probability that it is preferred
to another is the logistic function of the difference of their raw scores. Preferences define only
a ranking, so the decision threshold is fitted separately, at a quantile of the corpus.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
    zip_with,
)

from cratewise.llm.batches import annotate, sanitized_text
from cratewise.llm.measures import Measures
from cratewise.llm.ragged import to_list_array

_RATIO_FEATURES = (
    ("n_distinct_words", "n_words"),
    ("n_echoed_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_garbled", "word_chars"),
)
_PUNCTUATION_GROUPS = (
    b".",
    b",",
    b"!",
    b"?",
    b"|",
    b"\n",
    b":;",
    b"-_",
    b"'\"",
    b"()[]{}",
    b"/\\=+@~^`",
)
NUM_FEATURES = 2 * len(_RATIO_FEATURES) + len(_PUNCTUATION_GROUPS) + 1

# Raw scores are binned to thousandths and clamped, which keeps their exact histogram small.
_BINS_PER_UNIT = 1000
_MAX_BIN = 50 * _BINS_PER_UNIT
_PAIRS_PER_DOC = 2


class QualityModel(NamedTuple):
    """Feature weights and the raw score threshold below which ``reject_share`` of the corpus falls."""

    weights: Sequence[float]
    threshold: float
    reject_share: float

    def judge(self, features_df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score`` and ``predicted`` (1 if the score is at least 0.5).

        The score is the probability of being preferred to a document exactly at the threshold.
        """
        score = 1 / (
            1 + exp(self.threshold - _score_bin(self.weights) / _BINS_PER_UNIT)
        )
        scored = features_df.withColumn("score", score).drop("features")
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def extract_text_features(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``features``, each from 0 to about 1, from every row's full text. Null text counts as empty."""

    def compute_features(texts: pa.Array) -> list[pa.Array]:
        measures = Measures(texts)
        ratios = [
            measures.share(numerator, denominator)
            for numerator, denominator in _RATIO_FEATURES
        ]
        punct = [
            np.minimum(measures.bytes_among(mark) / (measures["n_words"] + 1), 1)
            for mark in _PUNCTUATION_GROUPS
        ]
        log_length = np.log1p(measures["n_words"]) / 10
        matrix = np.column_stack(
            [*ratios, *np.sqrt(ratios), *np.sqrt(punct), log_length]
        ).astype(np.float32)
        return [to_list_array(matrix.ravel(), np.full(len(texts), NUM_FEATURES))]

    return annotate(
        docs, sanitized_text(), compute_features, "features array<float>", keep
    )


def train_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    *,
    max_per_label: int = 20_000,
    reject_share: float | None = None,
) -> QualityModel:
    """Train a quality model on ``features_df`` and ``labels`` (``doc_id``, ``quality`` 1 or 0).

    ``features_df`` is read several times, so materialize it first. The weights are fitted on at most
    ``max_per_label`` documents per label. The threshold is a quantile of all documents:
    ``reject_share`` if given, otherwise the one that minimises errors over all the labels.

    Labels that are null, conflicting or match no document are ignored, and duplicates count once.
    Documents with equal raw scores get the same prediction. If either class is missing, as in an
    empty table, nothing is learned: every document scores 0.5 and is kept.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
    )
    corpus = features_df.select("doc_id", "features")
    preferences = build_preference_pairs(
        valid_labels.join(corpus, "doc_id", "left_semi"), max_per_label
    )
    weights = fit_weights(corpus, preferences, max_pairs=_PAIRS_PER_DOC * max_per_label)
    return fit_threshold(
        corpus.join(valid_labels, "doc_id", "left"), weights, reject_share
    )


def build_preference_pairs(labels: DataFrame, max_per_label: int) -> DataFrame:
    """Build pairs of a positive ``winner`` and a negative ``loser``: a few per document, not a cross join.

    Samples the ``max_per_label`` documents with the lowest hashes from each label.
    """

    def sample_doc_ids(quality: int) -> np.ndarray:
        ids = labels.filter(col("quality") == quality).select(
            col("doc_id").cast("long")
        )
        return (
            ids.orderBy(xxhash64("doc_id"))
            .limit(max_per_label)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    positives = sample_doc_ids(1)
    negatives = sample_doc_ids(0)
    count = (
        max(len(positives), len(negatives)) if len(positives) and len(negatives) else 0
    )
    winners = np.concatenate([np.resize(positives, count)] * _PAIRS_PER_DOC)
    losers = np.concatenate(
        [np.resize(np.roll(negatives, shift), count) for shift in range(_PAIRS_PER_DOC)]
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_weights(
    features_df: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 40_000,
    ridge: float = 1e-4,
) -> list[float]:
    """Minimise the mean logistic loss of ``winner`` over ``loser`` using Newton's method.

    The fit uses the ``max_pairs`` pairs with the lowest hashes; without pairs all weights are 0.
    """
    winners = features_df.select(
        col("doc_id").alias("winner"), col("features").alias("better")
    )
    losers = features_df.select(
        col("doc_id").alias("loser"), col("features").alias("worse")
    )
    pairs = (
        preferences.select("winner", "loser")
        .join(winners, "winner")
        .join(losers, "loser")
    )
    sample = pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs)
    column = (
        sample.select(zip_with("better", "worse", lambda a, b: a - b))
        .toArrow()
        .column(0)
    )
    differences = (
        column.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, NUM_FEATURES)
    )
    weights = np.zeros(NUM_FEATURES)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ candidate).mean()
            + ridge * candidate @ candidate / 2
        )

    while len(differences):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - error_prob @ differences / len(differences)
        hessian = (
            (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(NUM_FEATURES), gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights.tolist()


def fit_threshold(
    corpus: DataFrame, weights: Sequence[float], reject_share: float | None
) -> QualityModel:
    """Choose the decision threshold from the exact histogram of all documents' raw scores.

    With ``reject_share``, at most that fraction falls below it. Otherwise the corpus needs a ``quality``
    column, and the threshold minimises misclassifications, breaking ties by the widest score gap.
    """
    if reject_share is not None and not 0 <= reject_share < 1:
        raise ValueError(
            f"the share to reject must be at least 0 and below 1, not {reject_share}"
        )
    label_balance = F.sum(2 * col("quality") - 1) if reject_share is None else lit(0)
    histogram = (
        corpus.groupBy(_score_bin(weights))
        .agg(F.count("*"), coalesce(label_balance, lit(0)))
        .collect()
    )
    if not histogram:
        return QualityModel(weights, 0.0, 0.0)
    bins, doc_counts, balances = np.array(sorted(histogram), float).T
    docs_below = np.cumsum(doc_counts) - doc_counts
    gaps = np.diff(bins, prepend=bins[0])
    if reject_share is None:
        split_index = np.lexsort([-gaps, np.cumsum(balances) - balances])[0]
    else:
        split_index = (
            np.searchsorted(
                docs_below, math.floor(reject_share * doc_counts.sum()), "right"
            )
            - 1
        )
    threshold = (bins[split_index] - gaps[split_index] / 2) / _BINS_PER_UNIT
    return QualityModel(
        weights, float(threshold), float(docs_below[split_index] / doc_counts.sum())
    )


def _score_bin(weights: Sequence[float]) -> Column:
    raw_score = expr(
        " + ".join(
            f"features[{i}] * {float(weight)!r}D" for i, weight in enumerate(weights)
        )
    )
    return greatest(
        least(floor(raw_score * _BINS_PER_UNIT), lit(_MAX_BIN)), lit(-_MAX_BIN)
    )
