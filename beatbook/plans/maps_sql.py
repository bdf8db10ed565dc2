"""Brute-force DuckDB reference queries for the geospatial jobs with exact results."""

from beatbook.plans.features_sql import EARTH_CENTRED
from beatbook.plans.shared_sql import RATE_AGGREGATES

GRID_CELLS = f"""
    WITH placed AS (
        SELECT floor(200 * latitude)::INT AS lat_cell, floor(200 * longitude)::INT AS lon_cell, primary_type, arrest
        FROM incidents WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    ),
    leaders AS (
        SELECT lat_cell, lon_cell, primary_type AS top_type, count(*) AS top_type_count FROM placed GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY lat_cell, lon_cell ORDER BY count(*) DESC, primary_type) = 1
    )
    SELECT * FROM (SELECT lat_cell, lon_cell, {RATE_AGGREGATES} FROM placed GROUP BY 1, 2) JOIN leaders USING (lat_cell, lon_cell)
"""

LOCATED_AREAS = """
    WITH edges AS (
        SELECT community_area AS area, ring[n].longitude AS x1, ring[n].latitude AS y1,
            ring[n + 1].longitude AS x2, ring[n + 1].latitude AS y2
        FROM (SELECT *, unnest(range(1, len(ring))) AS n FROM area_boundaries)
    ),
    containing AS (
        SELECT id, area
        FROM incidents JOIN edges ON latitude >= least(y1, y2) AND latitude <= greatest(y1, y2)
        WHERE longitude IS NOT NULL
        GROUP BY id, area
        HAVING bool_or(
                (x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
                AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
            )
            OR count(*) FILTER (
                WHERE (y1 > latitude) != (y2 > latitude) AND longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
            ) % 2 = 1
    )
    SELECT id, community_area AS recorded_area, located_area,
        CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position' WHEN located_area IS NULL THEN 'outside'
            WHEN community_area IS NULL THEN 'filled' WHEN community_area = located_area THEN 'agrees' ELSE 'differs'
        END AS area_status
    FROM incidents LEFT JOIN (SELECT id, min(area) AS located_area FROM containing GROUP BY id) USING (id)
"""

DENSITY_CLUSTERS = f"""
    WITH RECURSIVE placed AS MATERIALIZED (
        SELECT id, {EARTH_CENTRED} FROM incidents WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    ),
    points AS MATERIALIZED (
        SELECT ecef_x AS x, ecef_y AS y, ecef_z AS z, min(id) AS point, count(*) AS weight FROM placed GROUP BY 1, 2, 3
    ),
    near AS MATERIALIZED (
        SELECT a.point, b.point AS other, b.weight
        FROM points a JOIN points b ON b.x >= a.x - 151 AND b.x <= a.x + 151
        WHERE sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) <= 150
    ),
    cores AS MATERIALIZED (
        SELECT point FROM near GROUP BY point
        HAVING sum(weight) >= 5 AND 10000 * sum(weight) >= 3 * (SELECT count(*) FROM placed)
    ),
    links AS MATERIALIZED (SELECT point, other FROM near WHERE point IN (FROM cores) AND other IN (FROM cores)),
    reach(point, origin) AS (
        SELECT point, point FROM links GROUP BY point HAVING min(other) = point
        UNION SELECT links.other, reach.origin FROM reach JOIN links USING (point) WHERE reach.origin < links.other
    ),
    clusters AS (SELECT point AS other, min(origin) AS cluster_id FROM reach GROUP BY point),
    members AS (SELECT point, min(cluster_id) AS cluster_id FROM near JOIN clusters USING (other) GROUP BY point)
    SELECT id, CASE WHEN point IN (FROM cores) THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END
        AS point_kind,
        cluster_id
    FROM placed JOIN points ON (x, y, z) = (ecef_x, ecef_y, ecef_z) LEFT JOIN members USING (point)
"""
