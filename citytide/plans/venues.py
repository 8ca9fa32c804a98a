"""Geospatial reports on event venues. A venue is a distinct pair of coordinate strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytide.functions.text import parse_decimal
from citytide.operators.joins import lookup
from citytide.operators.spatial import find_nearest_neighbours, with_distance_cluster
from citytide.sources.tables import read_table
from citytide.storage import materialize


def nearby_venues(
    spark: SparkSession, data_dir: str, neighbours: int = 3, radius_m: float = 1000.0
) -> DataFrame:
    """Return each venue's nearest neighbours within ``radius_m`` metres, regardless of district."""
    return find_nearest_neighbours(
        _read_venues(spark, data_dir), neighbours, radius_m
    ).select(
        "id.latitude",
        "id.longitude",
        "neighbour_no",
        F.col("neighbour.latitude").alias("near_latitude"),
        F.col("neighbour.longitude").alias("near_longitude"),
        "distance_m",
        F.col("neighbour.listings").alias("near_listings"),
    )


def venue_clusters(
    spark: SparkSession, data_dir: str, step_m: float = 250.0
) -> DataFrame:
    """Cluster venues into connected components, linking any two that are at most ``step_m`` metres apart."""
    venues = with_distance_cluster(_read_venues(spark, data_dir), step_m).select(
        "id", "component"
    )
    members = materialize(venues, "members")
    clusters = members.groupBy("component").agg(
        F.min("id").alias("least"), F.count("*").alias("cluster_venues")
    )
    return lookup(members, clusters, ["component"], "inner").select(
        "id.latitude",
        "id.longitude",
        F.col("least.latitude").alias("cluster_latitude"),
        F.col("least.longitude").alias("cluster_longitude"),
        "cluster_venues",
    )


def _read_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read venues as numeric ``lat`` and ``lon`` plus an ``id`` struct of the coordinate strings and listing count.

    The feed's ``lot`` field holds the latitude. If it is out of range, the two coordinates are treated as swapped.
    Zero is a sentinel for an unknown coordinate, so those venues are dropped.
    """
    is_swapped = F.abs(parse_decimal("lot")) > 90
    by_coordinates = read_table(spark, data_dir, "cultural_event").groupBy(
        F.when(is_swapped, F.col("lat")).otherwise(F.col("lot")).alias("latitude"),
        F.when(is_swapped, F.col("lot")).otherwise(F.col("lat")).alias("longitude"),
    )
    venues = by_coordinates.agg(F.count("*").alias("listings")).select(
        F.struct("*").alias("id"),
        parse_decimal("latitude").alias("lat"),
        parse_decimal("longitude").alias("lon"),
    )
    return venues.filter("lat != 0 AND lon != 0 AND abs(lat) <= 90 AND abs(lon) <= 180")
