"""Exact nearest neighbour search on a sphere, at any distance, using equi-joins on grid cells.

1. Deduplicate coordinates into sites, so that co-located rows become a single point.
2. Order the sites along a Z-order curve. The preceding and following candidates give each site a
   search radius (``reach``), an upper bound on the distance to its nearest neighbour.
3. Find the cubes of a hierarchical grid that cover each search radius. Repeatedly split dense cubes,
   pruning child cubes outside the radius and tightening the radius at each level. This avoids
   comparing a remote site with every point in a dense cluster.
4. Compare each site with the candidates in its remaining sparse cubes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    last,
    least,
    rint,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from cratewise.functions.geo import great_circle_km, unit_vector
from cratewise.operators.joins import lookup_join
from cratewise.operators.rows import union_all
from cratewise.sources.folders import materialize

# Distances in this module are chord lengths on the unit sphere. A level-n cube has edge length
# 8 / 4^n, so level 0 contains the whole Earth and the deepest level is under a millimetre.
_MAX_LEVEL = 18
_SPLIT_THRESHOLD = 64
_MAX_CHORD_LENGTH = 2.0
_TOLERANCE = 1e-12
# Distances in kilometres are rounded to this many decimal places to detect ties.
_TIE_DECIMALS = 9

_SITE_COLUMNS = ["lat", "lon"]
_QUERY_COLUMNS = [*_SITE_COLUMNS, "x", "y", "z", "reach"]


def find_nearest_neighbour(
    df: DataFrame, key: str, lat_col: str, lon_col: str, is_candidate: Column
) -> DataFrame:
    """Return each row's ``key``, the key of the ``nearest`` other candidate, and ``distance_km``.

    Coordinates must be valid degrees. Ties are broken by the lowest key. Both results are null
    for a row that has no other candidate.
    """
    lat, lon = col(lat_col), col(lon_col)
    normalized_lon = when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    points = df.select(
        col(key).alias("key"),
        lat.alias("lat"),
        normalized_lon.alias("lon"),
        when(is_candidate, col(key)).alias("candidate"),
    )
    sites = materialize(_with_search_radius(_distinct_sites(points)))
    site_neighbours = sites.select(*_SITE_COLUMNS, "first", "second").join(
        _find_nearest_other_site(sites), _SITE_COLUMNS, "left"
    )
    joined = lookup_join(points, site_neighbours, _SITE_COLUMNS, spread_by=["key"])
    colocated_key = when(col("key") == col("first"), col("second")).otherwise(
        col("first")
    )
    return joined.select(
        col("key").alias(key),
        coalesce(colocated_key, "nearest").alias("nearest"),
        when(colocated_key.isNotNull(), 0.0)
        .otherwise(col("distance_km"))
        .alias("distance_km"),
    )


def _distinct_sites(points: DataFrame) -> DataFrame:
    """Return the distinct sites with their two lowest candidate keys as ``first`` and ``second``."""
    # Spark applies the row number limit in each task before the shuffle, so skewed sites are cheap.
    site_window = Window.partitionBy(*_SITE_COLUMNS).orderBy(
        asc_nulls_last("candidate")
    )
    top_two = points.withColumn("place", row_number().over(site_window)).filter(
        "place <= 2"
    )
    sites = top_two.groupBy(*_SITE_COLUMNS).agg(
        F.min("candidate").alias("first"),
        F.max(when(col("place") == 2, col("candidate"))).alias("second"),
    )
    return sites.withColumns(unit_vector(col("lat"), col("lon")))


def _with_search_radius(sites: DataFrame) -> DataFrame:
    """Add ``reach``, a usually tight upper bound on the distance to another site with a candidate."""
    z_ordered = sites.withColumn("curve", _z_order()).repartitionByRange(
        "curve", *_SITE_COLUMNS
    )
    partition_window = Window.partitionBy("stretch")
    candidate = expr("IF(first IS NOT NULL, struct(x, y, z), NULL)")

    def get_previous_candidate(order_by: Column) -> Column:
        preceding_rows = partition_window.orderBy(order_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return last(candidate, ignorenulls=True).over(preceding_rows)

    with_neighbours = z_ordered.withColumn("stretch", spark_partition_id()).withColumns(
        {
            "before": get_previous_candidate(asc("curve")),
            "after": get_previous_candidate(desc("curve")),
        }
    )
    radius_sql = f"least({_chord_distance_sql('before')}, {_chord_distance_sql('after')}, {_MAX_CHORD_LENGTH}D) + {_TOLERANCE}D"
    return with_neighbours.select(*sites.columns, expr(radius_sql).alias("reach"))


def _find_nearest_other_site(sites: DataFrame) -> DataFrame:
    """Find each site's nearest candidate at a different site."""
    points = sites.filter("first IS NOT NULL").selectExpr(
        "struct(first AS key, lat, lon, x, y, z) AS point",
        f"explode(sequence(0, {_MAX_LEVEL})) AS level",
    )
    cube_points = materialize(
        points.select("point", expr(_cube_sql("point", "level")).alias("cube"))
    )
    child_cubes = materialize(_build_child_cubes(cube_points))

    leaf_cubes = []
    frontier = _covering_cubes(sites)
    while True:
        expanded = materialize(_split_dense_cubes(frontier, child_cubes))
        leaf_cubes.append(expanded.filter("NOT opened"))
        frontier = expanded.filter("opened").drop("opened")
        if frontier.isEmpty():
            break

    pairs = lookup_join(
        union_all(leaf_cubes), cube_points, ["cube"], spread_by=_SITE_COLUMNS
    )
    candidates = pairs.filter(
        f"{_is_other_site_sql('point')} AND {_chord_distance_sql('point')} <= reach"
    )
    distance = great_circle_km(
        col("lat"), col("lon"), col("point.lat"), col("point.lon")
    )
    sort_key = struct(
        rint(distance * 10.0**_TIE_DECIMALS),
        col("point.key").alias("nearest"),
        distance.alias("distance_km"),
    )
    nearest = candidates.groupBy(*_SITE_COLUMNS).agg(F.min(sort_key).alias("best"))
    return nearest.select(*_SITE_COLUMNS, "best.nearest", "best.distance_km")


def _build_child_cubes(cube_points: DataFrame) -> DataFrame:
    """Return each dense cube's non-empty children (``part``) with a bounding box and example point."""
    bbox_sql = ", ".join(
        f"min(point.{a}) AS low_{a}, max(point.{a}) AS high_{a}" for a in "xyz"
    )
    example_sql = ", ".join(
        f"min_by(point.{f}, point.key) AS {f}" for f in (*_SITE_COLUMNS, *"xyz")
    )
    child_cubes = (
        cube_points.filter("cube.level > 0")
        .selectExpr(
            f"{_cube_sql('point', 'cube.level - 1')} AS cube", "cube AS part", "point"
        )
        .groupBy("cube", "part")
        .agg(
            count("*").alias("points"),
            expr(f"struct({bbox_sql}) AS box"),
            expr(f"struct({example_sql}) AS example"),
        )
    )
    parent_point_count = F.sum("points").over(Window.partitionBy("cube"))
    return (
        child_cubes.withColumn("points", parent_point_count)
        .filter(col("points") > _SPLIT_THRESHOLD)
        .drop("points")
    )


def _covering_cubes(sites: DataFrame) -> DataFrame:
    """Cover each site's search radius with at most eight cubes, at the deepest level that allows it."""
    level_sql = (
        f"greatest(0, least({_MAX_LEVEL}, CAST(floor(log(4, 4 / reach)) AS INT)))"
    )
    cubes = sites.selectExpr(*_QUERY_COLUMNS, f"{level_sql} AS level")
    for axis in "xyz":
        low, high = (_grid_index_sql(f"{axis} {sign} reach", "level") for sign in "-+")
        cubes = cubes.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS slab_{axis}"
        )
    return cubes.selectExpr(
        *_QUERY_COLUMNS, "struct(level, slab_x, slab_y, slab_z) AS cube"
    )


def _split_dense_cubes(frontier: DataFrame, child_cubes: DataFrame) -> DataFrame:
    """Replace each dense cube with its children within the search radius, flagged as ``opened``."""
    joined = lookup_join(
        frontier, child_cubes, ["cube"], "left", spread_by=_SITE_COLUMNS
    )
    squared_distances = (
        f"pow(greatest(box.low_{a} - {a}, {a} - box.high_{a}, 0D), 2)" for a in "xyz"
    )
    upper_bound_sql = f"IF({_is_other_site_sql('example')}, {_chord_distance_sql('example')} + {_TOLERANCE}D, NULL)"
    with_bounds = joined.selectExpr(
        *_QUERY_COLUMNS,
        "coalesce(part, cube) AS cube",
        "part IS NOT NULL AS opened",
        f"sqrt({' + '.join(squared_distances)}) AS gap",
        f"{upper_bound_sql} AS offered",
    ).filter("gap <= reach")
    tightened_radius = least(
        "reach", F.min("offered").over(Window.partitionBy(*_SITE_COLUMNS))
    )
    return (
        with_bounds.withColumn("reach", tightened_radius)
        .filter("gap <= reach")
        .drop("gap", "offered")
    )


def _z_order() -> Column:
    """Compute the Z-order (Morton) code by interleaving the bits of latitude and longitude."""
    scale = 2**31 - 1
    lat_index = f"floor((lat + 90) / 360 * {scale})"
    lon_index = f"floor((lon + 180) / 360 * {scale})"
    # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
    spread_bits = "CAST(conv(bin({}), 4, 10) AS BIGINT)".format
    return expr(f"2 * {spread_bits(lat_index)} + {spread_bits(lon_index)}")


def _grid_index_sql(coordinate: str, level: str) -> str:
    return f"floor(({coordinate} + 3.5D) * shiftleft(1L, 2 * ({level})) / 8)"


def _cube_sql(point: str, level: str) -> str:
    grid_indices = ", ".join(
        f"{_grid_index_sql(f'{point}.{axis}', level)} AS slab_{axis}" for axis in "xyz"
    )
    return f"struct({level} AS level, {grid_indices})"


def _chord_distance_sql(point: str) -> str:
    return (
        "sqrt(" + " + ".join(f"pow({axis} - {point}.{axis}, 2)" for axis in "xyz") + ")"
    )


def _is_other_site_sql(point: str) -> str:
    return f"({point}.lat != lat OR {point}.lon != lon)"
