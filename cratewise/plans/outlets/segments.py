"""Outlet segmentation by brand mix.

K-means with a small k often converges to a poor local optimum. To mitigate this, the outlets are
first over-clustered, and the centroids are then merged down to the requested number and refined.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    struct,
    transform,
    zip_with,
)

from cratewise.functions.columns import literal
from cratewise.functions.draws import DEFAULT_SEED
from cratewise.functions.lookups import list_lookup, list_index
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import materialize

_CLUSTERS_PER_SEGMENT = 4
# Convergence threshold: the maximum fraction of outlets that may be closer to another segment's mean.
_MAX_MISASSIGNED_FRACTION = 0.005
_DISTANCE_TOLERANCE = 1e-20

Point = Sequence[float]


def outlet_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster outlets with k-means on each configured brand's share of their purchases.

    Returns fewer segments than requested only if there are too few distinct mixes.
    ``squared_distance`` is measured to the mean mix of the outlet's segment.
    """
    data = Dataset(spark, data_dir)
    mixes = materialize(compute_brand_mixes(data.purchases, data.config.brand_names))
    centroids, means = [], []
    if not mixes.isEmpty():
        centroids, means = _refine_centroids(
            mixes, _init_centroids(mixes, segments, seed), segments
        )
    distance = _squared_distance(list_lookup("segment", means, "array<double>"))
    return _with_nearest(mixes, centroids, "segment").select(
        "pos_id", "purchases", "segment", distance.alias("squared_distance")
    )


def compute_brand_mixes(purchases: DataFrame, brands: Sequence[str]) -> DataFrame:
    """Count each outlet's ``purchases`` of the given brands and compute ``mix``, the array of brand shares."""
    shares_sql = ", ".join(
        f"count_if(brand = {index}) / count(*)" for index in range(len(brands))
    )
    return (
        purchases.filter(col("brand").isin(list(brands)))
        .withColumn("brand", list_index("brand", brands))
        .groupBy("pos_id")
        .agg(count("*").alias("purchases"), expr(f"array({shares_sql})").alias("mix"))
    )


def _init_centroids(mixes: DataFrame, segments: int, seed: int) -> list[Point]:
    """Over-cluster with k-means, then merge down to at most ``segments`` centroids using Ward linkage."""
    vectors = mixes.select(array_to_vector(col("mix")).alias("features"))
    model = KMeans(k=_CLUSTERS_PER_SEGMENT * segments, seed=seed, maxIter=3).fit(
        vectors
    )
    clusters = list(zip(model.clusterCenters(), model.summary.clusterSizes))
    centroids = np.array([centroid for centroid, size in clusters if size])
    sizes = np.array([size for _, size in clusters if size], dtype=float)
    while len(centroids) > segments:
        merge_costs = ((centroids[:, None] - centroids) ** 2).sum(
            axis=2
        ) / np.add.outer(1 / sizes, 1 / sizes)
        np.fill_diagonal(merge_costs, np.inf)
        pair = list(np.unravel_index(merge_costs.argmin(), merge_costs.shape))
        merged = np.average(centroids[pair], axis=0, weights=sizes[pair])
        centroids = np.vstack([np.delete(centroids, pair, axis=0), merged])
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
    return centroids.tolist()


def _refine_centroids(
    mixes: DataFrame, centroids: list[Point], segments: int
) -> tuple[list[Point], list[Point]]:
    """Iterate until all segments are non-empty and stable, then return the centroids and segment means.

    A missing segment is seeded with the outlet that is farthest from its nearest mean.
    """
    while True:
        assigned = _with_nearest(mixes, centroids, "segment")
        mean_mix = array(
            *(expr(f"avg(mix[{index}])") for index in range(len(centroids[0])))
        )
        means = [
            mean
            for _, mean in sorted(assigned.groupBy("segment").agg(mean_mix).collect())
        ]
        misassigned_agg = avg((col("nearest_mean") != col("segment")).cast("double"))
        farthest_agg = F.max(struct(array_min("distances"), "mix"))
        misassigned_fraction, (max_distance, farthest_mix) = (
            _with_nearest(assigned, means, "nearest_mean")
            .agg(misassigned_agg, farthest_agg)
            .first()
        )
        if len(means) < segments and max_distance > _DISTANCE_TOLERANCE:
            centroids = [*means, farthest_mix]
        elif (
            len(means) < len(centroids)
            or misassigned_fraction > _MAX_MISASSIGNED_FRACTION
        ):
            centroids = means
        else:
            return centroids, means


def _with_nearest(
    mixes: DataFrame, centroids: Sequence[Point], output_col: str
) -> DataFrame:
    """Add the squared ``distances`` to the centroids and the nearest one's zero-based index as ``output_col``."""
    distances = transform(literal(centroids, "array<array<double>>"), _squared_distance)
    nearest_index = array_position("distances", array_min("distances")) - 1
    return mixes.withColumn("distances", distances).withColumn(
        output_col, nearest_index
    )


def _squared_distance(point: Column) -> Column:
    squared_diffs = zip_with("mix", point, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
