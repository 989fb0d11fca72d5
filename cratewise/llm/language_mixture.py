"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over the character n-grams of its words. Each document
is a word-level mixture of languages, with weights estimated by expectation-maximisation (EM).
Adding languages always improves the fit, so their number is selected by penalised likelihood.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cratewise.llm.batches import MEGABYTE, annotate, slice_batches, sanitized_text
from cratewise.llm.ragged import (
    to_code_points,
    to_list_array,
    lengths_to_offsets,
    spans,
    segment_sum,
)
from cratewise.llm.words import Words

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 17
# Windows that are not a valid n-gram of a word map to an extra bucket with zero weight.
_NO_NGRAM_BUCKET = 1 << _BUCKET_BITS
_SMOOTHING = 0.05
# Floor on a word's likelihood relative to its most likely language, since any text may contain a foreign name.
_OUTLIER_WORD_PROB = 1e-3
_TOLERANCE = 1e-3
_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


class LanguageProfiles(NamedTuple):
    """The trained ``languages`` and the log probability of each n-gram bucket per language."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def identify(
        self,
        docs: DataFrame,
        *,
        penalty: float = 2.0,
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Predict the language ``mixture`` of each row's full text, sorted by descending share.

        Each selected language is penalised by ``penalty`` times the log of the word count.
        ``lang_pred`` is the language with the largest share, with ties broken by code point order.
        ``score`` is its share times the posterior that the best single language is among those selected.

        Texts that are null or contain no letters get ``und``, score 0 and an empty mixture, as do
        all texts if no languages were trained. Duplicate rows get the same result, and empty input
        returns an empty result.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> list:
            shares = np.zeros((len(texts), len(labels)))
            scores = np.zeros(len(texts))
            log_likelihoods, lengths = self._word_log_likelihoods(texts)
            non_empty = np.flatnonzero(lengths)
            if self.languages and len(non_empty):
                mixtures = infer_mixtures(
                    np.exp(log_likelihoods), lengths[non_empty], penalty
                )
                doc_log_likelihoods = segment_sum(log_likelihoods, lengths[non_empty])
                posterior = np.exp(
                    doc_log_likelihoods - np.logaddexp.reduce(doc_log_likelihoods)
                )
                shares[non_empty, :-1] = mixtures.T
                scores[non_empty] = mixtures.max(axis=0) * posterior.sum(
                    axis=0, where=mixtures > 0
                )
            ranked = np.argsort(-shares, kind="stable")
            shares = np.take_along_axis(shares, ranked, 1)
            entries = pa.StructArray.from_arrays(
                [labels.take(ranked[shares > 0]), shares[shares > 0]], ["lang", "share"]
            )
            predictions = labels.take(
                np.where(shares[:, 0] > 0, ranked[:, 0], len(labels) - 1)
            )
            return [
                predictions,
                scores.clip(0, 1),
                to_list_array(entries, (shares > 0).sum(axis=1)),
            ]

        return annotate(
            docs,
            sanitized_text(),
            predict_batch,
            _RESULT_SCHEMA,
            keep,
            16 * MEGABYTE // max(len(labels), 8),
        )

    def _word_log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language log-likelihoods of words containing a letter, and the count of such words per text."""
        words = Words(texts)
        buckets, widths = _hash_ngrams(words.vocabulary)
        ngram_log_probs = sum(
            self.log_probabilities.take(bucket_ids, axis=0) for bucket_ids in buckets
        )
        # All n-gram orders cover the same letters, so average their log probabilities instead of summing them.
        word_log_probs = segment_sum(ngram_log_probs.T, widths) / _MAX_NGRAM_ORDER
        log_ratios = np.maximum(
            word_log_probs - word_log_probs.max(axis=0, initial=-np.inf),
            np.log(_OUTLIER_WORD_PROB),
        )
        has_letter = (segment_sum(buckets[0] != _NO_NGRAM_BUCKET, widths) > 0)[
            words.codes
        ]
        return log_ratios.astype(np.float32).take(
            words.codes[has_letter], axis=1
        ), segment_sum(has_letter, words.counts)


def train_language_profiles(
    docs: DataFrame, *, max_languages: int = 256
) -> LanguageProfiles:
    """Train n-gram profiles on all texts with a non-null ``lang``, without deduplicating rows.

    Each profile uses half a megabyte. Raises ValueError if there are more than ``max_languages`` languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitized_text()
    )
    languages = sorted(
        lang for [lang] in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(_NO_NGRAM_BUCKET + 1))
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for chunk in slice_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))], 4 * MEGABYTE
                ):
                    words = Words(chunk["text"])
                    buckets, widths = _hash_ngrams(words.vocabulary)
                    frequencies = np.repeat(np.bincount(words.codes), widths).astype(
                        float
                    )
                    counts[lang] += sum(
                        np.bincount(bucket_ids, frequencies, _NO_NGRAM_BUCKET + 1)
                        for bucket_ids in buckets
                    )
        for lang, bucket_counts in counts.items():
            seen = np.flatnonzero(bucket_counts[:_NO_NGRAM_BUCKET])
            yield pa.record_batch(
                {
                    "cell": seen * len(languages) + languages.index(lang),
                    "count": bucket_counts[seen],
                }
            )

    totals = (
        labelled.mapInArrow(count_ngrams, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((_NO_NGRAM_BUCKET, len(languages)))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    probabilities = (1 - _SMOOTHING) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + _SMOOTHING / _NO_NGRAM_BUCKET
    return LanguageProfiles(
        languages, np.pad(np.log(probabilities), [(0, 1), (0, 0)]).astype(np.float32)
    )


def infer_mixtures(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate each document's mixture weights from its per-language word likelihoods.

    Languages are ranked by fitting the full model. The top k are then refitted for increasing k,
    until the full model's likelihood shows that no further gain can outweigh the penalty.
    """
    n_languages = len(likelihoods)
    full_weights, upper_bound = fit_mixture_weights(
        likelihoods, lengths, np.full((n_languages, len(lengths)), 1 / n_languages)
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    doc_penalties = penalty * np.log1p(lengths)
    starts = lengths_to_offsets(lengths)
    best_weights = full_weights
    best_scores = np.full(len(lengths), -np.inf)
    for k in range(1, n_languages + 1):
        active = np.flatnonzero(upper_bound - k * doc_penalties > best_scores)
        if not len(active):
            break
        active_likelihoods = likelihoods.take(
            spans(starts[active], lengths[active]), axis=1
        )
        weights, log_likelihoods = fit_mixture_weights(
            active_likelihoods, lengths[active], (ranks[:, active] < k) / k
        )
        scores = log_likelihoods - k * doc_penalties[active]
        improved = scores > best_scores[active]
        best_weights[:, active[improved]], best_scores[active[improved]] = (
            weights[:, improved],
            scores[improved],
        )
    return best_weights


def fit_mixture_weights(
    likelihoods: np.ndarray, lengths: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation on each document until its mixture weights converge.

    Returns the weights and log-likelihoods. Weights initialised to 0 remain 0.
    """
    weights = initial_weights.copy()
    log_likelihoods = np.zeros(len(lengths))
    active = np.arange(len(lengths))
    while len(active):
        responsibilities = (
            np.repeat(weights[:, active].astype(np.float32), lengths, axis=1)
            * likelihoods
        )
        marginals = responsibilities.sum(axis=0)
        responsibilities /= marginals
        new_weights = segment_sum(responsibilities, lengths)
        new_weights /= new_weights.sum(axis=0)
        unconverged = np.abs(new_weights - weights[:, active]).max(axis=0) > _TOLERANCE
        weights[:, active] = new_weights
        if not unconverged.all():
            log_likelihoods[active] = segment_sum(np.log(marginals), lengths)
            likelihoods = likelihoods.compress(np.repeat(unconverged, lengths), axis=1)
            active = active[unconverged]
            lengths = lengths[unconverged]
    return weights, log_likelihoods


def _hash_ngrams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at every character position for each n-gram order, and the padded word widths.

    Words are lowercased and padded with a boundary marker on each side. Non-letters also count as boundaries.
    """
    code_points, lengths = to_code_points(pc.utf8_lower(words))
    widths = lengths + 2
    padded = np.zeros(widths.sum() + _MAX_NGRAM_ORDER, np.uint32)
    padded[spans(lengths_to_offsets(widths)[:-1] + 1, lengths)] = (
        code_points * np.strings.isalpha(code_points.view("<U1"))
    )
    shifted = [
        padded[offset : offset + widths.sum()] for offset in range(_MAX_NGRAM_ORDER)
    ]
    hashes = np.ones(widths.sum(), np.uint32)
    buckets = []
    for order, letters in enumerate(shifted, start=1):
        hashes = (hashes ^ (hashes >> 15) ^ letters) * np.uint32(0x9E3779B1)
        is_ngram = (
            np.any(shifted[:order], axis=0)
            if order <= 2
            else np.all(shifted[1 : order - 1], axis=0)
        )
        buckets.append(
            np.where(is_ngram, hashes >> (32 - _BUCKET_BITS), _NO_NGRAM_BUCKET).astype(
                np.intp
            )
        )
    return buckets, widths
