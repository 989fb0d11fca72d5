"""A hidden Markov language model over the full vocabulary of a corpus.

Tokens are ASCII-lowercased words, plus one end token per text. A hidden state emits a symbol,
which in turn emits a token. The most frequent tokens each have a dedicated symbol. Every other word
is hashed by suffix into a class, within which its probability is (count + 1) / (class mass). Each
class reserves a mass of 1 for out-of-vocabulary words.

The Baum-Welch counts aggregated across partitions therefore have a fixed size, while per-word
counts stay in a table that grows with the corpus and is joined rather than collected.
"""

import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    right,
    struct,
    when,
    xxhash64,
)

from cratewise.llm.batches import (
    MEGABYTE,
    annotate,
    passthrough_columns,
    slice_batches,
    sanitized_text,
)
from cratewise.llm.hidden_markov import ExpectedCounts, HiddenMarkov, init_random_model
from cratewise.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    segment_sum,
)
from cratewise.llm.words import Words, hash_strings
from cratewise.llm.workspace import workspace
from cratewise.sources.folders import materialize

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""

_NUM_TOKEN_SYMBOLS = 1024
_NUM_TOKEN_CLASSES = 1024
_SUFFIX_LENGTH = 3
_PRIOR_TOKENS = 500
_SEED_TEXTS = 1000
_SEED_TEXT_TOKENS = 256
_SEED_ITERATIONS = 30
_RESULT_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


class Lexicon(NamedTuple):
    """The most frequent ``tokens`` and their ``counts``, by descending count. Sent to every task."""

    tokens: pa.Array
    counts: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens not in the lexicon."""
        ranks = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        suffixes = pc.utf8_slice_codeunits(tokens, -_SUFFIX_LENGTH).dictionary_encode()
        classes = (hash_strings(suffixes.dictionary, zlib.crc32) % _NUM_TOKEN_CLASSES)[
            suffixes.indices.to_numpy()
        ]
        symbols = np.where(
            (ranks >= 0) & (ranks < _NUM_TOKEN_SYMBOLS),
            ranks + _NUM_TOKEN_CLASSES,
            classes.astype(np.int64),
        )
        return symbols.astype("<u2"), np.append(self.counts, 0)[ranks]


class LanguageModel(NamedTuple):
    """A trained model. ``vocabulary`` holds every training ``token`` with its ``count``.

    ``fits`` holds the mean log10 probability per training symbol at each iteration.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    masses: np.ndarray
    chain: HiddenMarkov
    fits: Sequence[float]

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Compute ``score``, the log10 probability of each row's full text.

        Also returns ``n_tokens``, ``n_known`` (the number seen in training), and ``base_score``,
        the log10 probability under an add-one smoothed unigram model, as a baseline for the HMM.
        Frequent tokens are looked up map-side, so the join on the remaining tokens has no hot key.

        Null text is treated as empty and has only its end token. Duplicate rows and null ids are
        scored like any other row. Empty input returns an empty result.
        """
        lexicon = self.lexicon
        hmm = self.chain
        log_masses = np.log10(self.masses)

        def score_batch(texts: pa.Array) -> list:
            dictionary, codes, lengths = _tokenise_in_chunks(texts)
            symbols, counts = lexicon.look_up(dictionary)
            is_rare = (counts == 0)[codes]
            return [
                lengths,
                hmm.log10_likelihoods(symbols[codes], lengths)
                - segment_sum(log_masses[symbols][codes], lengths),
                segment_sum(np.log10(counts + 1.0)[codes], lengths),
                to_list_array(
                    dictionary.take(codes[is_rare]), segment_sum(is_rare, lengths)
                ),
            ]

        partial_schema = (
            "n_tokens long, symbol_score double, log_counts double, rare array<string>"
        )
        input_df = docs.select(
            struct(*passthrough_columns(keep, _RESULT_COLUMNS)).alias("row"),
            sanitized_text(),
        )
        # Use large slices: each one hashes the full lexicon and runs as many steps as its longest text.
        partial_df = annotate(
            input_df, col("text"), score_batch, partial_schema, ["row"], 8 * MEGABYTE
        )
        partial_df = materialize(
            partial_df.withColumns(
                {"key": monotonically_increasing_id(), "n_rare": F.size("rare")}
            )
        )
        rare_counts_df = (
            partial_df.select("key", explode("rare").alias("token"))
            .join(self.vocabulary, "token")
            .groupBy("key")
            .agg(
                count("*").alias("n_found"),
                F.sum(log10(col("count") + 1)).alias("found_log_counts"),
            )
        )
        log_counts = col("log_counts") + coalesce("found_log_counts", lit(0))
        log_total = float(np.log10(self.train_tokens + self.distinct_tokens + 1))
        return partial_df.join(rare_counts_df, "key", "left").select(
            "row.*",
            "n_tokens",
            (col("n_tokens") - col("n_rare") + coalesce("n_found", lit(0))).alias(
                "n_known"
            ),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("symbol_score")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    *,
    states: int = 12,
    tolerance: float = 0.005,
    lexicon_size: int = 1 << 17,
    seed: int = 0,
) -> LanguageModel:
    """Count tokens and run Baum-Welch over the full corpus until convergence.

    Training stops when an iteration improves the log10 probability per token by less than
    ``tolerance``; the default is about 1% of perplexity. The states are initialised by fitting 1,000
    short texts, only to break symmetry. ``lexicon_size`` limits how many tokens are collected and
    sent to tasks; it does not affect scores.

    Null text is treated as empty, and duplicate rows are each counted. Empty input returns a model
    with an empty vocabulary.
    """
    if not tolerance > 0:
        raise ValueError(f"the tolerance must be positive, not {tolerance}")
    texts_df = docs.select(sanitized_text())
    with workspace(docs.sparkSession) as store:
        partial_counts_df = texts_df.mapInArrow(
            _count_tokens, "token string, count long"
        )
        vocabulary_df = materialize(
            partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
        )
        top_tokens = _most_frequent_tokens(
            vocabulary_df, max(lexicon_size, _NUM_TOKEN_SYMBOLS)
        )
        lexicon = Lexicon(
            top_tokens["token"].combine_chunks(), top_tokens["count"].to_numpy()
        )
        train_tokens, distinct_tokens, masses = _smoothed_symbol_counts(
            vocabulary_df, lexicon
        )
        # Only these tokens affect symbol assignment, and a smaller lexicon is much faster to hash.
        symbol_lexicon = Lexicon(
            lexicon.tokens[:_NUM_TOKEN_SYMBOLS], lexicon.counts[:_NUM_TOKEN_SYMBOLS]
        )

        def encode_symbols(texts: pa.Array) -> list:
            dictionary, codes, lengths = _tokenise(texts)
            return [
                to_binary_array(symbol_lexicon.look_up(dictionary)[0][codes], lengths)
            ]

        encoded_df = annotate(
            texts_df, col("text"), encode_symbols, "symbols binary", (), 2 * MEGABYTE
        )
        # Batch sequences of similar length together to minimise the number of steps.
        sequences_df = store(encoded_df.sortWithinPartitions(length("symbols")))
        prior = _PRIOR_TOKENS * masses / masses.sum()
        hmm, fit_history = (
            _seed_model(init_random_model(states, prior, seed), sequences_df, prior),
            [],
        )
        while len(fit_history) < 2 or fit_history[-1] - fit_history[-2] >= tolerance:
            counts, log10_likelihood = _run_e_step(sequences_df, hmm)
            hmm = hmm.reestimated(counts, prior)
            fit_history.append(log10_likelihood / max(train_tokens, 1))
    return LanguageModel(
        vocabulary_df, train_tokens, distinct_tokens, lexicon, masses, hmm, fit_history
    )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a dictionary of distinct tokens, each token's index into it, and the token count per text."""
    words = Words(pc.ascii_lower(texts))
    dictionary = pa.concat_arrays(
        [words.vocabulary, pa.array([END], words.vocabulary.type)]
    )
    return (
        dictionary,
        np.insert(
            words.codes, lengths_to_offsets(words.counts)[1:], len(dictionary) - 1
        ),
        words.counts + 1,
    )


def _tokenise_in_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Run ``_tokenise`` in chunks to save memory. The dictionary is not deduplicated across chunks."""
    chunks = slice_batches([pa.record_batch({"text": texts})])
    dictionaries, codes, lengths = zip(*(_tokenise(chunk["text"]) for chunk in chunks))
    for chunk_codes, offset in zip(
        codes, lengths_to_offsets(list(map(len, dictionaries)))
    ):
        chunk_codes += offset
    return (
        pa.concat_arrays(dictionaries),
        np.concatenate(codes),
        np.concatenate(lengths),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = []
        for chunk in slice_batches([batch], 4 * MEGABYTE):
            dictionary, codes, _ = _tokenise(chunk["text"])
            partial_counts.append(
                pa.table({"token": dictionary, "count": np.bincount(codes)})
            )
        if partial_counts:
            merged = (
                pa.concat_tables(partial_counts)
                .group_by("token", use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from merged.rename_columns(["token", "count"]).to_batches()
    # The worker is reused for the NumPy passes, which cannot use memory retained by Arrow's pool.
    pa.default_memory_pool().release_unused()


def _most_frequent_tokens(vocabulary_df: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent tokens, prefiltering with a count histogram so that few rows are sorted."""
    histogram = (
        vocabulary_df.groupBy(floor(log2("count")))
        .agg(F.min("count"), count("*"))
        .collect()
    )
    min_count, num_candidates = 0, 0
    for _, min_count, bucket_size in sorted(histogram, reverse=True):
        num_candidates += bucket_size
        if num_candidates >= limit:
            break
    return (
        vocabulary_df.filter(col("count") >= min_count)
        .orderBy(desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


def _smoothed_symbol_counts(
    vocabulary_df: DataFrame, lexicon: Lexicon
) -> tuple[int, int, np.ndarray]:
    """Return the total and distinct token counts, and each symbol's add-one smoothed count."""
    word_class = crc32(right("token", lit(_SUFFIX_LENGTH))) % _NUM_TOKEN_CLASSES
    symbol_tokens = lexicon.tokens[:_NUM_TOKEN_SYMBOLS].to_pylist()
    class_mass = F.sum(
        when(col("token").isin(symbol_tokens), 0).otherwise(col("count") + 1)
    )
    class_stats = (
        vocabulary_df.groupBy(word_class)
        .agg(F.sum("count"), count("*"), class_mass)
        .collect()
    )
    class_ids, counts, distinct_counts, class_masses = (
        np.array(class_stats, np.int64).reshape(-1, 4).T
    )
    masses = (
        np.append(
            np.bincount(class_ids, class_masses, _NUM_TOKEN_CLASSES),
            lexicon.counts[:_NUM_TOKEN_SYMBOLS],
        )
        + 1.0
    )
    return int(counts.sum()), int(distinct_counts.sum()), masses


def _seed_model(
    hmm: HiddenMarkov, sequences_df: DataFrame, prior: np.ndarray
) -> HiddenMarkov:
    short_df = sequences_df.filter(length("symbols") <= 2 * _SEED_TEXT_TOKENS)
    sample = (
        short_df.orderBy(xxhash64("symbols"))
        .limit(_SEED_TEXTS)
        .toArrow()["symbols"]
        .combine_chunks()
    )
    for _ in range(_SEED_ITERATIONS if len(sample) else 0):
        hmm = hmm.reestimated(
            hmm.expectation(*_unpack_sequences(sample.unique())).counts, prior
        )
    return hmm


def _run_e_step(sequences_df: DataFrame, hmm: HiddenMarkov) -> ExpectedCounts:
    """Run one E-step: sum expected counts and log-likelihood per partition, then aggregate in a shuffle."""
    size = sum(table.size for table in hmm) + 1
    hmm_float32 = HiddenMarkov(*(table.astype("f4") for table in hmm))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for chunk in slice_batches(batches, MEGABYTE // 2):
            sums += np.append(
                *hmm_float32.expectation(*_unpack_sequences(chunk["symbols"]))
            )
        nonzero_cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero_cells, "value": sums[nonzero_cells]})

    totals = (
        sequences_df.mapInArrow(aggregate_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    sums = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size)
    return ExpectedCounts(sums[:-1], float(sums[-1]))


def _unpack_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, lengths = flatten_bytes(sequences)
    return data.view("<u2"), lengths // 2
