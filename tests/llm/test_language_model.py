"""Tests for the hidden Markov language model against brute-force path enumeration and unigram counts."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from cratewise.llm.hidden_markov import init_random_model
from cratewise.llm.language_model import END, _tokenise_in_chunks, train_language_model
from cratewise.llm.queries import read_corpus_table, document_likelihoods
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lowered_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, settings

SEQUENCES = [[0, 2], [1, 3, 3, 0, 2], [3], [2, 2, 1]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES)))


def enumerate_state_paths(hmm, sequence):
    for path in product(range(len(hmm.initial)), repeat=len(sequence)):
        transition_probability = math.prod(
            hmm.transitions[transition] for transition in pairwise(path)
        )
        yield path, hmm.initial[path[0]] * transition_probability * hmm.emissions[
            sequence, path
        ].prod()


def tokens_of(text):
    return [*lowered_words(text), END]


def unigram_results(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    total = counts.total() + len(counts) + 1
    results = []
    for tokens in map(tokens_of, texts):
        score = math.fsum(math.log10((counts[token] + 1) / total) for token in tokens)
        results.append(
            (
                len(tokens),
                sum(token in counts for token in tokens),
                pytest.approx(score),
            )
        )
    return results


def test_forward_backward_matches_brute_force():
    hmm = init_random_model(3, np.ones(4), seed=0)
    initial_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((4, 3))
    likelihoods = []
    for sequence in SEQUENCES:
        likelihoods.append(
            sum(probability for _, probability in enumerate_state_paths(hmm, sequence))
        )
        for path, probability in enumerate_state_paths(hmm, sequence):
            initial_counts[path[0]] += probability / likelihoods[-1]
            np.add.at(
                transition_counts,
                (list(path[:-1]), list(path[1:])),
                probability / likelihoods[-1],
            )
            np.add.at(emission_counts, (sequence, path), probability / likelihoods[-1])
    assert hmm.log10_likelihoods(*FLAT_SEQUENCES) == pytest.approx(
        np.log10(likelihoods)
    )
    counts, log10_likelihood = hmm.expectation(*FLAT_SEQUENCES)
    assert counts == pytest.approx(
        np.concatenate(
            [initial_counts, transition_counts.ravel(), emission_counts.ravel()]
        )
    )
    assert log10_likelihood == pytest.approx(np.log10(likelihoods).sum())


def test_batched_likelihoods_match_unbatched():
    hmm = init_random_model(6, np.ones(50), seed=1)
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 4000, 1, 3, 700, 0])
    sequences = [rng.integers(50, size=length) for length in lengths]
    unbatched = [
        hmm.log10_likelihoods(sequence, np.array([len(sequence)]))[0]
        for sequence in sequences
    ]
    assert hmm.log10_likelihoods(np.concatenate(sequences), lengths) == pytest.approx(
        unbatched, rel=1e-12
    )
    assert unbatched[1] == 0 and -math.inf < unbatched[2] < -4000


def test_chunked_tokenisation_preserves_all_tokens():
    texts = ["", *(f"Word{i} shared {'x' * 9000}{i} " * 10 for i in range(40)), ""]
    dictionary, codes, lengths = _tokenise_in_chunks(pa.array(texts))
    assert dictionary.to_pylist().count("shared") > 2
    assert dictionary.take(codes).to_pylist() == [
        token for text in texts for token in tokens_of(text)
    ]
    assert lengths.tolist() == [len(tokens_of(text)) for text in texts]


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    rows = document_likelihoods(spark, sample_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    train_texts = [row.text for row in rows if not row.held_out]
    held_out = [row for row in rows if row.held_out]
    assert [(r.n_tokens, r.n_known, r.base_score) for r in rows] == unigram_results(
        train_texts, [r.text for r in rows]
    )
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens_of(text)) for text in train_texts)
    }
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )


def test_scores_match_reference_and_depend_on_word_order(spark):
    rng = random.Random(0)
    train_texts = [
        " ".join(f"the noun{rng.randrange(3000)} runs" for _ in range(20))
        for _ in range(150)
    ] + EDGE_CASE_TEXTS
    texts = [
        "the noun7 runs " * 5,
        "runs noun7 the " * 5,
        "The unseen runs",
        generate_text(0, 30_000),
    ]
    texts += [*EDGE_CASE_TEXTS, *train_texts[:5]]
    docs = with_conflicting_columns(documents(spark, texts), "score", "key", "token")
    with settings(spark, NO_BROADCASTS):
        model = train_language_model(
            documents(spark, train_texts), states=4, lexicon_size=0
        )
        rows = collect_sorted_by_id(
            model.score(docs.union(docs), keep=["doc_id", "score", "key"])
        )
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    hmm = model.chain
    for text, row, duplicate_row in zip(texts, rows[::2], rows[1::2], strict=True):
        state_probs, expected = hmm.initial, 0.0
        for token, symbol in zip(
            tokens_of(text), model.lexicon.look_up(pa.array(tokens_of(text)))[0]
        ):
            state_probs = (
                state_probs
                * hmm.emissions[symbol]
                * (counts[token] + 1)
                / model.masses[symbol]
            )
            (
                state_probs,
                expected,
            ) = state_probs / state_probs.sum() @ hmm.transitions, expected + math.log10(
                state_probs.sum()
            )
        assert (row.score, duplicate_row.score, row.key) == (
            pytest.approx(expected),
            pytest.approx(expected),
            "clash",
        )
    assert [
        (r.n_tokens, r.n_known, r.base_score) for r in rows[::2]
    ] == unigram_results(train_texts, texts)
    assert rows[0].score > rows[2].score + 5

    symbols, _ = model.lexicon.look_up(pa.array(list(counts)))
    unseen_mass = model.masses - np.bincount(
        symbols, np.array(list(counts.values())) + 1
    )
    assert set(unseen_mass) == {0, 1}


def test_training_stops_when_improvement_falls_below_tolerance(spark):
    # These texts are too long for the initial fit, so all learning happens in the training iterations.
    docs = documents(spark, ["one two three " * (300 + i) for i in range(60)]).coalesce(
        1
    )
    log_likelihoods = train_language_model(docs, states=3, tolerance=0.001).fits
    *earlier_gains, last_gain = np.diff(log_likelihoods)
    assert len(earlier_gains) > 2 and min(earlier_gains) >= 0.001 > last_gain
    assert log_likelihoods[0] < -0.3 and log_likelihoods[-1] > -0.05
    with pytest.raises(ValueError, match="tolerance"):
        train_language_model(docs, tolerance=0)


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    [row] = model.score(documents(spark, ["two words"])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
