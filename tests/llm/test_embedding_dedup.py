"""Tests for near-duplicate embedding detection against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from cratewise.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpora import reference_component_ids, with_conflicting_columns
from tests.support import NO_BROADCASTS, settings, collect_sorted_tuples


def table(spark, rows, element_type="float"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def make_borderline_embeddings(dimensions):
    """Generate pairs just above or below cosine 0.9 (half prone to rounding error), a dense cluster and duplicates."""
    rng = np.random.default_rng(dimensions)
    vectors = []
    for i in range(80):
        random_matrix = rng.normal(size=(dimensions, 2))
        random_matrix[i % dimensions, 0] *= 40 if i % 2 else 1
        base, orthogonal = np.linalg.qr(random_matrix)[0].T
        cosine = 0.9 + rng.choice([-1e-3, -1e-6, 1e-6, 1e-3])
        vectors += [
            base * 1e-20,
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal) * 1e20,
        ]
    centroid = rng.normal(size=dimensions)
    vectors += [centroid + rng.normal(size=dimensions) / 3 for _ in range(60)] + [
        centroid
    ] * 100
    return rng.permutation(vectors).astype(np.float32).astype(float)


@pytest.mark.parametrize(
    ("dimensions", "block_rows", "session"), [(64, 25, NO_BROADCASTS), (1100, 8192, {})]
)
def test_matches_brute_force_pairwise_similarity(
    spark, dimensions, block_rows, session
):
    vectors = make_borderline_embeddings(dimensions)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = reference_component_ids(len(vectors), np.argwhere(adjacency))
    with settings(spark, session):
        actual = collect_sorted_tuples(
            find_near_duplicate_vectors(
                table(spark, enumerate(vectors.tolist())), block_rows=block_rows
            )
        )
    assert actual == [
        (i, adjacency[i].sum() - 1, min_id, min_id == i)
        for i, min_id in enumerate(component_ids)
    ]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [0.0, 1.0]),
        (23, [0.0, 1.0]),
    ]
    embeddings = table(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])], "double"
    )
    actual = collect_sorted_tuples(
        find_near_duplicate_vectors(
            with_conflicting_columns(embeddings, "key", "digest", "kept", "codes")
        )
    )
    expected_valid = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (23, 1, 23, True),
    ]
    assert actual == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        *expected_valid,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).isEmpty()
