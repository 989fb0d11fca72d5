"""Tests for the parity-sketch Jaccard join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from cratewise.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_components,
    find_similar_pairs,
)
from cratewise.llm.parity_sketches import (
    BAND_MASK,
    MIN_SHARED_KEYS_SHIFT,
    SimilarityConfig,
    bit_sketch,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lowered_words,
    reference_component_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, settings, collect_sorted_tuples


def brute_force_jaccard(texts, similarity):
    shingle_size = similarity.words
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(lowered_words, texts)
    ]
    return shingle_sets, {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    }


def make_near_duplicate_texts(seed):
    """Generate texts of varying length, with variants above and below the threshold and shared boilerplate."""
    rng, texts = random.Random(seed), []
    for size, num_variants in {
        1: 3,
        4: 3,
        7: 6,
        8: 6,
        12: 8,
        20: 10,
        36: 12,
        68: 60,
        130: 20,
        520: 12,
    }.items():
        for _ in range(num_variants):
            words = generate_text(size, size).split()[
                : size - rng.randint(0, size // 4)
            ]
            for _ in range(rng.randint(0, 1 + size // 30)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts.append(
                rng.choice([" ", "\n "]).join(words).swapcase()
                if rng.random() < 0.3
                else " ".join(words)
            )
    texts += (
        [f"{generate_text(-1, 60)} {generate_text(1000 + n, 5 + n)}" for n in range(40)]
        + [generate_text(77, 30)] * 80
        + EDGE_CASE_TEXTS * 2
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_similar_sets_share_enough_join_keys_and_satisfy_hamming_bound(percent):
    rng = np.random.default_rng(percent)
    similarity = SimilarityConfig(percent=percent)
    for union_size in [*range(1, 300), 1023, 1024, 1025, 1366]:
        shingles = rng.integers(0, 2**64, union_size, np.uint64)
        max_distance = union_size * (100 - percent) // 100
        for num_right_only in {0, max_distance // 2}:
            left = shingles[num_right_only:]
            right = shingles[: union_size - (max_distance - num_right_only)]
            band = (max(len(left), len(right)) - 1).bit_length()
            shared_keys = np.intersect1d(
                similarity.join_keys(left), similarity.join_keys(right)
            )
            assert (shared_keys & BAND_MASK == band).sum() >= max(
                1, 2**band >> MIN_SHARED_KEYS_SHIFT
            )
            assert (
                np.bitwise_count(bit_sketch(left, 256) ^ bit_sketch(right, 256)).sum()
                <= max_distance
            )


@pytest.mark.parametrize(
    ("similarity", "block_rows", "session"),
    [
        (SimilarityConfig(), 512, {}),
        (SimilarityConfig(), 2, NO_BROADCASTS),
        (SimilarityConfig(2, 85), 5, {}),
    ],
    ids=["whole", "tiled", "bigrams"],
)
def test_components_match_brute_force(spark, similarity, block_rows, session):
    texts = make_near_duplicate_texts(block_rows)
    with settings(spark, session):
        actual = collect_sorted_tuples(
            find_near_duplicate_components(
                documents(spark, texts), similarity, block_rows=block_rows
            )
        )
    shingle_sets, expected_pairs = brute_force_jaccard(texts, similarity)
    assert actual == list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            reference_component_ids(len(texts), expected_pairs),
        )
    )


def test_pairs_and_membership_match_brute_force(spark):
    texts = make_near_duplicate_texts(0)
    shingle_sets, expected_pairs = brute_force_jaccard(texts, SimilarityConfig())
    canonical_ids = {
        doc_id: shingle_sets.index(shingles)
        for doc_id, shingles in enumerate(shingle_sets)
        if shingles
    }
    actual = find_similar_pairs(documents(spark, texts), block_rows=8)
    assert dict(actual.membership.collect()) == canonical_ids
    assert collect_sorted_tuples(actual.pairs) == [
        (*pair, jaccard)
        for pair, jaccard in expected_pairs.items()
        if all(canonical_ids[n] == n for n in pair)
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    prefix = generate_text(1, 100_000)
    texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f",
        prefix,
        f"{prefix} end",
        f"{prefix} {generate_text(2, 60_000)}",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "tag", "band", "class", "component_id"
    )
    assert [
        row.component_id
        for row in collect_sorted_by_id(find_near_duplicate_components(docs))
    ] == [0, 0, 2, 3, 3, 5]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    expected = [
        (None, "same text", "z"),
        (3, "Same  TEXT", "y"),
        (8, None, None),
        (9, None, None),
    ]
    rows = [(5, "same text", "x"), expected[1], *expected]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == expected


def test_empty_table_has_no_components(spark):
    assert find_near_duplicate_components(documents(spark, [])).isEmpty()
