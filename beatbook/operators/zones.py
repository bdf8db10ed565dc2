"""K-means clustering of projected coordinates into compact zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.workspace import create_local_df, materialize

ZONE_SCHEMA = "zone_no INT, centre_x DOUBLE, centre_y DOUBLE, incident_count BIGINT, squared_distance DOUBLE"

Centre = tuple[float, float]


def _compute_zone_totals(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Assign each point to its nearest centre and aggregate per zone. Ties go to the first centre."""
    distance_exprs = ", ".join(
        f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)" for x, y in centres
    )
    return (
        points.selectExpr("*", f"array({distance_exprs}) AS distances")
        .selectExpr("*", "array_min(distances) AS distance")
        .groupBy(expr("CAST(array_position(distances, distance) AS INT) AS zone_no"))
        .agg(
            expr("sum(weight) AS incident_count"),
            expr("sum(weight * distance) AS squared_distance"),
            expr("sum(weight * x) / sum(weight) AS mean_x"),
            expr("sum(weight * y) / sum(weight) AS mean_y"),
            expr("max(struct(distance, x, y)) AS farthest"),
        )
    )


def _settle(
    points: DataFrame, centres: list[Centre], num_zones: int, tolerance: float
) -> list[Centre]:
    """Iterate until there are ``num_zones`` non-empty zones, each with its mean within ``tolerance`` of its centre.

    KMeans guarantees neither on termination. Missing zones are reseeded from each zone's farthest point,
    largest distance first.
    """
    while True:
        centres = sorted(centres)
        zone_stats = _compute_zone_totals(points, centres).collect()
        shifts = [
            abs(complex(*centres[zone.zone_no - 1]) - complex(zone.mean_x, zone.mean_y))
            for zone in zone_stats
        ]
        if len(zone_stats) == num_zones and max(shifts) <= tolerance:
            return centres
        farthest_points = sorted(
            (zone.farthest for zone in zone_stats if zone.farthest.distance > 0),
            reverse=True,
        )
        centres = [(zone.mean_x, zone.mean_y) for zone in zone_stats] + [
            (p.x, p.y) for p in farthest_points[: num_zones - len(zone_stats)]
        ]


def cluster_zones(
    positions: DataFrame,
    x_column: str,
    y_column: str,
    num_zones: int,
    tolerance: float = 150.0,
    seed: int = 42,
) -> DataFrame:
    """Cluster positions into at most ``num_zones`` zones, numbered from west to east.

    Points are deduplicated and weighted by their count.
    """
    coordinates = positions.selectExpr(
        f"CAST({x_column} AS DOUBLE) AS x", f"CAST({y_column} AS DOUBLE) AS y"
    )
    points = materialize(coordinates.groupBy("x", "y").agg(expr("count(*) AS weight")))
    num_points, mean_x, mean_y = points.selectExpr(
        "count(*)", "avg(x)", "avg(y)"
    ).first()
    num_zones = min(num_zones, num_points)
    if num_zones == 0:
        return create_local_df(positions.sparkSession, [], ZONE_SCHEMA)

    centres = [(mean_x, mean_y)]
    if num_zones > 1:
        # Centre the points on the origin so k-means can use its fast distance formula without losing precision.
        centred = expr(f"array(x - {mean_x!r}D, y - {mean_y!r}D)")
        vectors = points.select(array_to_vector(centred).alias("features"), "weight")
        model = KMeans(
            k=num_zones, weightCol="weight", maxIter=200, tol=tolerance / 2, seed=seed
        ).fit(vectors)
        centres = [
            (float(dx) + mean_x, float(dy) + mean_y)
            for dx, dy in model.clusterCenters()
        ]
    centres = _settle(points, centres, num_zones, tolerance)

    def centre_expr(axis: int) -> str:
        return f"element_at(array({', '.join(f'{centre[axis]!r}D' for centre in centres)}), zone_no)"

    return _compute_zone_totals(points, centres).selectExpr(
        "zone_no",
        f"{centre_expr(0)} AS centre_x",
        f"{centre_expr(1)} AS centre_y",
        "incident_count",
        "squared_distance",
    )
