"""Near-duplicate document clustering using an exact Jaccard similarity join on parity sketches.

1. Documents with identical shingle sets are deduplicated to one canonical document.
2. Sets are joined on their sketch cells within each size band. A set with fewer shared keys than
   its band's minimum cannot have a match, which prunes most sets.
3. The remaining sets are grouped into buckets, where Hamming distance filters out most pairs and
   the rest are verified. Large buckets are split into tiles of bounded size.
4. Connected components are computed from the verified edges.

When computing components, a pair is only verified if it would merge two classes, so the cost of a
large near-duplicate cluster is linear in its size. See ``parity_sketches`` for why no match is missed.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cratewise.llm.batches import MEGABYTE, annotate, slice_batches, sanitized_text
from cratewise.llm.parity_sketches import (
    BAND_MASK,
    MIN_SHARED_KEYS_SHIFT,
    Edge,
    SimilarityConfig,
    fingerprint_sets,
)
from cratewise.llm.sieve import split_by_bloom_filter
from cratewise.llm.workspace import Store, workspace
from cratewise.operators.components import connected_components
from cratewise.operators.joins import lookup_join
from cratewise.sources.folders import materialize

_BUCKET_KEYS = ["band", "hub"]
_SHINGLES_PER_BLOCK = 1 << 19


class SimilarPairs(NamedTuple):
    """Similarity join result.

    ``pairs`` holds matching canonical ids (``one`` < ``other``) and their ``jaccard`` similarity.
    ``membership`` maps each ``doc_id`` to its canonical id (``original``).
    """

    pairs: DataFrame
    membership: DataFrame


class _Candidates(NamedTuple):
    members: DataFrame
    membership: DataFrame
    seats: DataFrame
    texts: DataFrame


def find_near_duplicate_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    block_rows: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest id in its component).

    Texts of any length are compared in full, with A-Z lowercased. The similarity threshold is
    inclusive. ``block_rows`` limits memory per task and does not affect the result.

    Texts that are null or contain no words have no shingles and never match. Rows with a null id
    never match and get a null component. Rows with the same id are treated as one document with
    several texts, and all are returned. Empty input returns an empty result.
    """
    with workspace(docs.sparkSession) as store:
        candidates = _find_candidates(docs, config, store)
        edges = _find_spanning_edges(
            candidates.seats,
            candidates.texts,
            config,
            _block_capacity(block_rows),
            store,
        )
        components = connected_components(
            edges.union(candidates.membership), "one", "other"
        )
    labelled = candidates.members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    block_rows: int = 512,
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, identifying each set by its lowest document id.

    Edge cases are handled as in ``find_near_duplicate_components``; rows that can never match are
    omitted from both tables. The number of pairs is quadratic in the size of a cluster, so prefer
    components when only the clusters are needed.
    """
    with workspace(docs.sparkSession) as store:
        candidates = _find_candidates(docs, config, store)
        tiled = _build_cross_class_tiles(
            candidates.seats.withColumn("class", col("doc_id")),
            _block_capacity(block_rows),
        )
        pairs = _find_edges_within_tiles(
            tiled, candidates.texts, config, config.links
        ).distinct()
        return SimilarPairs(materialize(pairs), materialize(candidates.membership))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the lowest id in each component, preserving all columns.

    Ties on id are broken by taking the smallest row in column order. Rows with a null id are all kept.
    """
    components = find_near_duplicate_components(docs, config).where(
        "doc_id IS NOT NULL"
    )
    row_counts = components.groupBy("doc_id", "component_id").count()
    duplicates = materialize(
        row_counts.where("doc_id != component_id OR count > 1").toDF(
            "doc_id", "first", "rows"
        )
    )
    candidates, non_candidates = split_by_bloom_filter(docs, duplicates, "doc_id")
    unique_docs = non_candidates.unionByName(
        candidates.join(duplicates.select("doc_id"), "doc_id", "left_anti")
    )
    repeated_ids = duplicates.where("doc_id = first").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_groups = candidates.join(repeated_ids, "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    return unique_docs.unionByName(
        repeated_groups.agg(F.min(struct("*")).alias("row")).select("row.*")
    )


def _find_candidates(
    docs: DataFrame, config: SimilarityConfig, store: Store
) -> _Candidates:
    """Return each row's set size and canonical id, plus the bucket assignments and texts of the candidates."""
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    members = materialize(_fingerprint_shingle_sets(texts, config))
    valid_members = members.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    canonical_ids = store(
        valid_members.groupBy("tag", "tag_rest").agg(F.min("doc_id").alias("original"))
    )
    membership = lookup_join(
        valid_members, canonical_ids, ["tag", "tag_rest"], spread_by=["doc_id"]
    )

    assignments = _assign_buckets(store(_find_shared_keys(texts, config))).join(
        canonical_ids, "tag"
    )
    assignments = store(
        assignments.select(*_BUCKET_KEYS, col("original").alias("doc_id"))
    )
    prefiltered_texts, _ = split_by_bloom_filter(texts, assignments, "doc_id")
    candidate_texts = store(
        prefiltered_texts.join(assignments, "doc_id", "left_semi").distinct()
    )
    return _Candidates(
        members, membership.select("doc_id", "original"), assignments, candidate_texts
    )


def _fingerprint_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count and fingerprint, whose first half (``tag``) is the set's join key."""

    def fingerprint_batch(values: pa.Array) -> list:
        sets = config.shingle_sets(values)
        return [[len(shingles) for shingles in sets], *fingerprint_sets(sets).T]

    return annotate(
        texts,
        col("text"),
        fingerprint_batch,
        "n_shingles long, tag long, tag_rest long",
        ["doc_id"],
    )


def _find_shared_keys(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Collect the ``keys`` shared with another set per ``tag`` and ``band``, if they meet the band's minimum.

    Two occurrences are enough to prove that a key is shared. Later occurrences in the same batch are
    already known to be shared, so they are salted to keep a hot key from skewing one task.
    """

    def emit_salted_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2 * MEGABYTE):
            sets = [
                shingles
                for shingles in config.shingle_sets(batch["text"])
                if len(shingles)
            ]
            sets_by_tag = dict(zip(fingerprint_sets(sets)[:, 0], sets))
            if not sets_by_tag:
                continue
            keys_per_set = [
                config.join_keys(shingles) for shingles in sets_by_tag.values()
            ]
            keys = np.concatenate(keys_per_set)
            tags = np.repeat(list(sets_by_tag), list(map(len, keys_per_set)))
            duplicate_indices = np.flatnonzero(pd.Index(keys).duplicated())
            salted_indices = duplicate_indices[
                pd.Index(keys[duplicate_indices]).duplicated()
            ]
            salts = np.zeros_like(tags)
            salts[salted_indices] = tags[salted_indices]
            yield pa.record_batch({"key": keys, "tag": tags, "salt": salts})

    key_window = Window.partitionBy("key", "salt")
    is_shared = (col("salt") != 0) | (
        F.min("tag").over(key_window) != F.max("tag").over(key_window)
    )
    return (
        texts.select("text")
        .mapInArrow(emit_salted_keys, "key long, tag long, salt long")
        .withColumn("is_shared", is_shared)
        .where("is_shared")
        .groupBy("tag", col("key").bitwiseAND(BAND_MASK).cast("int").alias("band"))
        .agg(collect_set("key").alias("keys"))
        .where(size("keys") >= _min_shared_keys())
    )


def _assign_buckets(shared_keys: DataFrame) -> DataFrame:
    """Assign each ``tag`` to (``band``, ``hub``) buckets so that any two similar sets share a bucket.

    Uses prefix filtering: similar sets share at least k keys, so the rarest of those remains after
    each set drops its k - 1 most frequent keys. A key's ``hub`` is the lowest tag with that key. The
    many keys of a near-duplicate cluster map to few hubs, so each text is shuffled to few buckets.
    """
    postings = shared_keys.select("tag", "band", explode("keys").alias("key"))
    key_stats = postings.groupBy("key").agg(
        count("*").alias("holders"), F.min("tag").alias("hub")
    )
    ranked = (
        lookup_join(
            postings, key_stats.where("holders > 1"), ["key"], spread_by=["tag"]
        )
        .groupBy("tag", "band")
        .agg(
            sort_array(collect_list(struct("holders", "key", "hub")))["hub"].alias(
                "hubs"
            )
        )
    )
    prefix = F.slice("hubs", 1, greatest(size("hubs") - _min_shared_keys() + 1, lit(0)))
    return ranked.select("tag", "band", explode(array_distinct(prefix)).alias("hub"))


def _find_spanning_edges(
    assignments: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    capacity: Column,
    store: Store,
) -> DataFrame:
    """Return (``one``, ``other``) edges that connect all similar documents within each bucket.

    The first pass hashes each document to up to two tiles of its bucket. This fully resolves
    single-tile buckets and connects near-duplicate clusters in larger ones. The second pass compares
    across tiles, but only for pairs that are still in different components.
    """
    bucket_sizes = assignments.groupBy(*_BUCKET_KEYS).count().where("count > 1")
    bucket_sizes = bucket_sizes.select(
        *_BUCKET_KEYS, ceil(col("count") / capacity).alias("tiles")
    )
    bucketed = store(
        lookup_join(assignments, bucket_sizes, _BUCKET_KEYS, spread_by=["doc_id"])
    )
    tile_ids = [
        pmod(xxhash64("doc_id", "hub", lit(seed)), col("tiles")) for seed in range(2)
    ]
    tiled = bucketed.withColumn("tile", explode(array_distinct(array(*tile_ids))))
    tiled = tiled.withColumn("class", col("doc_id"))
    edges = _find_edges_within_tiles(tiled, texts, config, config.spanning_links).drop(
        "jaccard"
    )

    large_buckets = bucketed.where("tiles > 1")
    if large_buckets.isEmpty():
        return edges
    components = store(
        connected_components(edges, "one", "other").toDF("doc_id", "class")
    )
    labelled = large_buckets.join(components, "doc_id", "left").withColumn(
        "class", coalesce("class", "doc_id")
    )
    prefiltered_texts, _ = split_by_bloom_filter(texts, large_buckets, "doc_id")
    tiled = _build_cross_class_tiles(store(labelled), capacity)
    return (
        _find_edges_within_tiles(
            tiled, prefiltered_texts, config, config.spanning_links
        )
        .drop("jaccard")
        .union(components)
    )


def _build_cross_class_tiles(labelled: DataFrame, capacity: Column) -> DataFrame:
    """Build two-block tiles covering every pair in a bucket, except pairs within its largest class (``core``)."""
    block_counts = (
        labelled.groupBy(*_BUCKET_KEYS, "class")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.max(struct("count", "class"))["class"].alias("core"),
            ceil(F.max("count") / capacity).alias("core_blocks"),
            ceil((F.sum("count") - F.max("count")) / capacity).alias("loose_blocks"),
        )
        .where("loose_blocks > 0")
    )
    core_blocks = col("core_blocks")
    other_blocks = col("loose_blocks")
    id_hash = xxhash64("doc_id")
    in_core = col("class") == col("core")
    total_blocks = other_blocks + core_blocks
    block = when(in_core, other_blocks + pmod(id_hash, core_blocks)).otherwise(
        pmod(id_hash, other_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(in_core, other_blocks).otherwise(total_blocks) - 1
    )
    return (
        lookup_join(labelled, block_counts, _BUCKET_KEYS, spread_by=["doc_id"])
        .withColumn("partner", explode(partner_blocks))
        .withColumn(
            "tile", least(block, "partner") * total_blocks + greatest(block, "partner")
        )
    )


def _find_edges_within_tiles(
    tiled: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    find_edges: Callable[..., Iterator[Edge]],
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        batches = slice_batches(tile.select(["text"]).to_batches())
        sets = [
            shingles
            for batch in batches
            for shingles in config.shingle_sets(batch["text"])
        ]
        edges = np.array(list(find_edges(sets, tile["class"].to_numpy()))).reshape(
            -1, 3
        )
        endpoints = tile["doc_id"].to_numpy()[edges[:, :2].astype(np.intp)]
        return pa.table(
            {
                "one": endpoints.min(axis=1),
                "other": endpoints.max(axis=1),
                "jaccard": edges[:, 2],
            }
        )

    with_texts = tiled.select(*_BUCKET_KEYS, "tile", "doc_id", "class").join(
        texts, "doc_id"
    )
    return with_texts.groupBy(*_BUCKET_KEYS, "tile").applyInArrow(
        find_tile_edges, "one long, other long, jaccard double"
    )


def _block_capacity(block_rows: int) -> Column:
    return expr(
        f"greatest(1, least({block_rows}, shiftright({_SHINGLES_PER_BLOCK}L, band)))"
    )


def _min_shared_keys() -> Column:
    return expr(f"shiftleft(1, greatest(band - {MIN_SHARED_KEYS_SHIFT}, 0))")
