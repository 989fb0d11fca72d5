"""Connected components of a graph given as an edge list.

Edges are rewritten until each component is a star centred on its minimum node, using the
alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The iteration count grows logarithmically with path length, the edge count never
grows, and high-degree nodes are only ever aggregated or joined. Between iterations, each partition
also runs a local union-find on its edges, which eliminates most iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from cratewise.operators.joins import lookup_join
from cratewise.sources.folders import materialize, staged

_COLLAPSE_BATCH_SIZE = 1_000_000


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, batch_size: int = _COLLAPSE_BATCH_SIZE
) -> DataFrame:
    """Label each ``node`` connected to another with its component's minimum node, as ``component``."""
    forest = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    while True:
        with staged(edges.sparkSession, forest.distinct()) as distinct_edges:
            # Larger partitions collapse more edges locally, so aim for a full batch per partition.
            num_partitions = max(1, math.ceil(distinct_edges.count() / batch_size))
            forest = materialize(
                _collapse_within_partitions(
                    distinct_edges.coalesce(num_partitions), batch_size
                )
            )
        with_self_loops = forest.unionByName(forest.withColumn("node", col("parent")))
        labels = with_self_loops.groupBy("node").agg(
            F.min("parent").alias("component"), F.max("parent").alias("_rival")
        )
        if labels.filter(col("component") != col("_rival")).isEmpty():
            return labels.drop("_rival")
        forest = _small_star(materialize(_large_star(forest)))


def union_find_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the given pairs in memory and return the minimum node of each node's component."""
    while (roots[src] != roots[dst]).any():
        low, high = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _large_star(forest: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum neighbour, if that is smaller than the parent."""
    min_neighbours = forest.groupBy(col("node").alias("_lower_end")).agg(
        F.min("parent").alias("_lowest")
    )
    edges = forest.withColumnRenamed("parent", "_lower_end")
    joined = lookup_join(
        edges, min_neighbours, ["_lower_end"], "left", spread_by=["node"]
    )
    return joined.select(
        "node", coalesce("_lowest", "_lower_end").alias("parent")
    ).distinct()


def _small_star(forest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = forest.groupBy("node").agg(F.min("parent").alias("_lowest"))
    joined = lookup_join(forest, min_neighbours, ["node"], spread_by=["parent"])
    child = when(col("parent") == col("_lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("_lowest").alias("parent"))


def _collapse_within_partitions(forest: DataFrame, batch_size: int) -> DataFrame:
    """Collapse each partition's edges into stars in bounded batches, preserving connectivity."""

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[side] for side in (0, 1) for batch in batches]
        )
        nodes = endpoints.unique().sort()
        src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        roots = union_find_roots(np.arange(len(nodes)), src, dst)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.record_batch(
            [nodes.take(non_roots), nodes.take(roots[non_roots])], ["node", "parent"]
        )

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                buffer.append(batch.slice(start, batch_size))
                buffered_rows += buffer[-1].num_rows
                if buffered_rows >= batch_size:
                    yield build_stars(buffer)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield build_stars(buffer)

    return forest.mapInArrow(collapse_partition, forest.schema)
