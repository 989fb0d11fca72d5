"""Exact near-duplicate detection for embeddings using tiled int8 matrix multiplication.

Identical vectors are deduplicated first. The rest are L2-normalised, quantised to int8 and
hash-partitioned into blocks, and each pair of blocks forms a tile. Only the int8 codes are shuffled
to the tiles. If two unit vectors have quantisation errors e and f, their dot product changes by at
most e + f + ef, so each tile can identify the candidates that may reach the threshold. Full vectors
are fetched only for candidates, and only candidate pairs are verified in double precision.

A tile returns a link count and one edge per vector rather than every matching pair. The number of
dot products is quadratic in the number of distinct vectors, which is the cost of exact recall.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cratewise.llm.batches import annotate
from cratewise.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    segment_sum,
)
from cratewise.llm.workspace import workspace
from cratewise.operators.components import connected_components, union_find_roots
from cratewise.operators.joins import lookup_join
from cratewise.sources.folders import materialize

_TILE = ["dimensions", "low_block", "high_block"]
_QUANTISED_COLUMNS = ["block", "codes", "scale", "error"]
_VERIFIED_SCHEMA = "key long, original long, links long, root long"
_VALUES_PER_BLOCK = 1 << 21
_VALUES_PER_BATCH = 1 << 20
# Allows for floating-point error in the bound itself, which is below 1e-6.
_TOLERANCE = 1e-5


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, *, block_rows: int = 8192
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold`` in double precision.

    Returns every row with its ``vec_id``, ``n_links`` (number of matching rows), ``component_id``
    (lowest id in its connected component) and ``kept`` (whether the row has that id).
    ``block_rows`` limits memory per task and does not affect the result.

    Null, empty and zero vectors never match, nor do vectors with a null, infinite or NaN element.
    Vectors of different dimensions never match each other. Rows with a null id are kept but never
    match. Duplicate rows match each other, and rows with the same id belong to the same component.
    Empty input returns an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must be between 0 and 1, not {threshold}")
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    digest = struct(
        xxhash64(vector).alias("first"), xxhash64(lit(1), vector).alias("second")
    )
    hashed = embeddings.select(
        col("vec_id").cast("long"), vector, when(is_valid, digest).alias("digest")
    )

    with workspace(embeddings.sparkSession) as store:
        deduplicated = (
            hashed.filter("digest IS NOT NULL")
            .groupBy("digest", "embedding")
            .agg(F.min("vec_id").alias("original"), count("*").alias("copies"))
        )
        distinct = store(deduplicated.withColumn("key", monotonically_increasing_id()))
        quantised = annotate(
            distinct,
            vector,
            _quantise,
            "codes binary, scale double, error double",
            ["key"],
        )
        tiled = _replicate_to_tiles(store(quantised), block_rows)
        candidates = tiled.groupBy(_TILE).applyInArrow(
            lambda tile: _filter_candidates(tile, threshold), tiled.schema
        )
        with_vectors = candidates.join(distinct.drop("digest"), "key")
        verified = store(
            with_vectors.groupBy(_TILE).applyInArrow(
                lambda tile: _verify_candidates(tile, threshold), _VERIFIED_SCHEMA
            )
        )

        degrees = distinct.join(
            verified.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        degrees = degrees.select("digest", "original", n_links.alias("n_links"))
        members = materialize(
            lookup_join(
                hashed.drop("embedding"),
                degrees,
                ["digest"],
                "left",
                spread_by=["vec_id"],
            )
        )
        edges = members.select("vec_id", "original").union(
            verified.select("original", "root")
        )
        components = connected_components(
            edges, "vec_id", "original"
        ).withColumnRenamed("node", "vec_id")

    component_id = coalesce("component", "vec_id")
    return members.join(components, "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _quantise(vectors: pa.Array) -> list:
    """Normalise each vector and return its int8 codes, scale factor and L2 quantisation error."""
    values, lengths = _rescale_vectors(vectors)
    normalised = values / np.repeat(
        np.sqrt(segment_sum(values * values, lengths)), lengths
    )
    scales = (
        np.maximum.reduceat(np.abs(normalised), lengths_to_offsets(lengths)[:-1]) / 127
    )
    steps = np.repeat(scales, lengths)
    codes = np.rint(normalised / steps).astype(np.int8)
    return [
        to_binary_array(codes, lengths),
        scales,
        np.sqrt(segment_sum((normalised - codes * steps) ** 2, lengths)),
    ]


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert vectors to doubles, scaled by exact powers of two so that squaring cannot overflow."""
    values = vectors.flatten().to_numpy().astype(float)
    lengths = vectors.value_lengths().to_numpy()
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), lengths_to_offsets(lengths)[:-1])
    )
    return np.ldexp(values, -np.repeat(exponents, lengths)), lengths


def _replicate_to_tiles(quantised: DataFrame, block_rows: int) -> DataFrame:
    """Assign each vector to a block and replicate it to every tile that includes that block."""
    with_dimensions = quantised.withColumn("dimensions", length("codes"))
    capacity = least(lit(block_rows), ceil(_VALUES_PER_BLOCK / col("dimensions")))
    block_counts = with_dimensions.groupBy("dimensions").agg(
        ceil(count("*") / capacity).alias("blocks")
    )
    replicated = (
        lookup_join(with_dimensions, block_counts, ["dimensions"], spread_by=["key"])
        .withColumn("block", pmod(xxhash64("key"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
    )
    tile_columns = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return replicated.withColumns(tile_columns).select(
        *_TILE, "key", *_QUANTISED_COLUMNS
    )


def _iter_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row pairs whose quantised dot product plus error bound reaches the threshold."""
    dimensions, low_block, high_block = (tile[name][0].as_py() for name in _TILE)
    blocks, scales, errors = (
        tile[name].to_numpy() for name in ("block", "scale", "error")
    )
    # Float multiplication is fastest, and float32 is exact while the integer sums stay below 2^24.
    dtype = np.float32 if dimensions * 127**2 < 1 << 24 else np.float64
    codes = (
        flatten_bytes(tile["codes"].combine_chunks())[0]
        .view(np.int8)
        .reshape(-1, dimensions)
        .astype(dtype)
    )
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    right_codes = codes[right].T
    right_scales = scales[right].astype(dtype)
    cutoffs = (
        (threshold - _TOLERANCE - errors - (1 + errors) * errors.max()) / scales
    ).astype(dtype)
    batch_size = max(1, _VALUES_PER_BATCH // max(len(right), 1))
    for start in range(0, len(left) if len(right) else 0, batch_size):
        rows = left[start : start + batch_size]
        products = codes[rows] @ right_codes
        products *= right_scales
        hits = np.flatnonzero(products >= cutoffs[rows, None])
        src = rows[hits // len(right)]
        dst = right[hits % len(right)]
        upper_bound = (
            products.ravel()[hits] * scales[src]
            + errors[src]
            + errors[dst]
            + errors[src] * errors[dst]
        )
        is_candidate = (upper_bound >= threshold - _TOLERANCE) & (
            (src < dst) | (low_block != high_block)
        )
        yield src[is_candidate], dst[is_candidate]


def _filter_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the tile's rows that appear in at least one candidate pair."""
    is_candidate = np.zeros(len(tile), bool)
    for src, dst in _iter_candidate_pairs(tile, threshold):
        is_candidate[src] = is_candidate[dst] = True
    return tile.filter(is_candidate)


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs and return each matched vector's ``links`` count and union-find ``root``."""
    vectors = _rescale_vectors(tile["embedding"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    norms = np.linalg.norm(vectors, axis=1)
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for pairs in _iter_candidate_pairs(tile, threshold):
        n_batches = 1 + pairs[0].size * vectors.shape[1] // _VALUES_PER_BATCH
        for src, dst in np.array_split(np.array(pairs), n_batches, axis=1):
            is_match = (
                np.einsum("ij,ij->i", vectors[src], vectors[dst])
                / (norms[src] * norms[dst])
                >= threshold
            )
            src, dst = src[is_match], dst[is_match]
            np.add.at(degrees, src, copies[dst])
            np.add.at(degrees, dst, copies[src])
            roots = union_find_roots(roots, src, dst)
    canonical_ids = tile["original"].to_numpy()
    verified = pa.table(
        {
            "key": tile["key"],
            "original": canonical_ids,
            "links": degrees,
            "root": canonical_ids[roots],
        }
    )
    return verified.filter(degrees > 0)
