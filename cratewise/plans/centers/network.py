"""Relationships between centers, based on distance and shared outlets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from cratewise.functions.geo import is_null_island, is_valid_coordinate
from cratewise.operators.components import connected_components
from cratewise.operators.dedup import with_key_aggregates
from cratewise.operators.joins import semi_join
from cratewise.operators.nearest import find_nearest_neighbour
from cratewise.sources.dataset import Dataset
from cratewise.sources.folders import materialize


def center_nearest_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other 24-hour center for each center with valid coordinates."""
    latitude = col("latitude")
    longitude = col("longitude")
    has_valid_location = is_valid_coordinate(latitude, longitude) & ~is_null_island(
        latitude, longitude
    )
    centers_df = Dataset(spark, data_dir).centers.filter(has_valid_location)
    backups_df = find_nearest_neighbour(
        centers_df, "row_id", "latitude", "longitude", col("is_24h")
    )
    return backups_df.withColumnRenamed("nearest", "backup_row_id")


def center_shared_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group centers that share outlets, directly or transitively, into territories.

    Linking each of an outlet's centers to its minimum ``dc_id`` (``anchor``) yields the same connected
    components as linking every pair. Outlets are counted only at their anchor to avoid double counting.
    """
    dataset = Dataset(spark, data_dir)
    purchases_df = dataset.purchases.filter(
        col("region").isin(dataset.config.region_names)
    )
    outlet_centers_df = materialize(purchases_df.select("pos_id", "dc_id").distinct())
    matched_df = semi_join(
        outlet_centers_df, dataset.centers, "dc_id", spread_by=["pos_id"]
    )
    with_anchor_df = with_key_aggregates(
        matched_df, ["pos_id"], "dc_id", anchor=F.min("dc_id")
    )
    edges_df = materialize(with_anchor_df.groupBy("dc_id", "anchor").count())

    components_df = connected_components(edges_df, "dc_id", "anchor").withColumnRenamed(
        "node", "dc_id"
    )
    anchor_outlet_count = when(col("dc_id") == col("anchor"), col("count")).otherwise(0)
    members_df = (
        edges_df.groupBy("dc_id")
        .agg(F.sum(anchor_outlet_count).alias("own_outlets"))
        .join(components_df, "dc_id", "left")
        .select(
            "dc_id", coalesce("component", "dc_id").alias("territory_id"), "own_outlets"
        )
    )
    aggregates = {"centers": count("*"), "outlets": F.sum("own_outlets")}
    with_totals_df = with_key_aggregates(
        materialize(members_df), ["territory_id"], "dc_id", **aggregates
    )
    return with_totals_df.drop("own_outlets")
