"""Geospatial analysis of incident locations."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.geo import CITY_BOUNDS
from beatbook.operators import areas, hotspots, summaries, zones
from beatbook.sources import tables

_AREA_STATUS_EXPR = """
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
         WHEN located_area IS NULL THEN 'outside'
         WHEN community_area IS NULL THEN 'filled'
         WHEN community_area = located_area THEN 'agrees'
         ELSE 'differs' END
"""


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents into 0.005-degree grid cells, with the arrest rate and most frequent offence type."""
    return summaries.map_grid(tables.read_incidents(spark, data_dir))


def area_polygon_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign community areas with a point-in-polygon join, to fill missing areas and flag mismatches."""
    points_df = tables.read_incidents(spark, data_dir).select(
        "id", "community_area", "latitude", "longitude"
    )
    boundaries_df = tables.read_table(spark, data_dir, "area_boundaries")
    return areas.assign_area(
        points_df, boundaries_df, "community_area", "located_area"
    ).selectExpr(
        "id",
        "community_area AS recorded_area",
        "located_area",
        f"{_AREA_STATUS_EXPR} AS area_status",
    )


def hotspot_clusters(
    spark: SparkSession, data_dir: str, radius: float = 150.0
) -> DataFrame:
    """Find hotspots by density-based clustering with a ``radius``-metre neighbourhood, ignoring district boundaries."""
    return hotspots.find_density_clusters(
        tables.read_incidents(spark, data_dir), radius
    )


def patrol_zones(spark: SparkSession, data_dir: str, zone_count: int = 24) -> DataFrame:
    """Cluster the incidents within the city bounds into ``zone_count`` compact zones, each around a cluster centre."""
    in_city_df = tables.read_incidents(spark, data_dir).filter(
        f"x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND {CITY_BOUNDS.contains()}"
    )
    return zones.cluster_zones(in_city_df, "x_coordinate", "y_coordinate", zone_count)
