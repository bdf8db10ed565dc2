"""Tests comparing spatial jobs with brute-force reference implementations."""

import random
from fractions import Fraction

import numpy as np
import pytest

from beatbook.operators import components, hotspots
from beatbook.plans import insights, maps, maps_sql
from beatbook.sources import tables
from beatbook.workspace import create_local_df
from tests.builders import make_incident, epoch_millis, make_area_boundary
from tests.comparing import assert_matches_sql, connect

DEGREES_PER_METRE = 1 / 111_000


@pytest.mark.parametrize("direction", [1, -1])
def test_polygon_join_handles_edges_vertices_and_concave_polygons(
    spark, data, direction
):
    concave_polygon = [(0, 0), (4, 0), (2, 2), (4, 4), (0, 4)][::direction]
    expected = {
        (1, 2): 5,
        (3, 2): None,
        (2, 2): 5,
        (3, 1): 5,
        (4, 0): 5,
        (0, 3): 5,
        (2, 4): 4,
        (2, 5): 4,
        (2, -1): None,
        (4, 2): None,
    }
    data_dir = data(
        incidents=[
            make_incident(id, latitude=float(y), longitude=float(x))
            for id, (y, x) in enumerate(expected)
        ],
        area_boundaries=[
            make_area_boundary(5, *concave_polygon),
            make_area_boundary(4, (0, 4), (4, 4), (4, 6), (0, 6)),
        ],
    )
    rows = maps.area_polygon_join(spark, data_dir).orderBy("id").collect()
    assert [row.located_area for row in rows] == list(expected.values())


def generate_gaussian_points(rng, latitude, longitude, std_metres, count):
    return [
        (
            latitude + rng.gauss(0, std_metres) * DEGREES_PER_METRE,
            longitude + rng.gauss(0, std_metres) * DEGREES_PER_METRE,
        )
        for _ in range(count)
    ]


@pytest.fixture
def clumps(data):
    """Create Gaussian blobs, a long chain, a heavily duplicated point, and clusters at a pole and the antimeridian."""
    rng = random.Random(5)
    points = [
        *generate_gaussian_points(rng, 41.8, -87.7, 60, 250),
        *generate_gaussian_points(rng, 41.8, -87.693, 40, 120),
        *generate_gaussian_points(rng, 41.8, -87.7, 900, 300),
        *((41.9 + step * 35 * DEGREES_PER_METRE, -87.7) for step in range(150)),
        *[(41.7, -87.7)] * 400,
        *((90 - 20 * DEGREES_PER_METRE, longitude) for longitude in range(0, 360, 60)),
        *(
            (0.0, sign * (180 - step * 20 * DEGREES_PER_METRE))
            for sign in (1, -1)
            for step in (1, 2, 3)
        ),
        (None, -87.7),
    ]
    rng.shuffle(points)
    return data(
        incidents=[
            make_incident(id, latitude=y, longitude=x)
            for id, (y, x) in enumerate(points)
        ]
    )


@pytest.mark.parametrize("points_per_leaf", [hotspots.POINTS_PER_LEAF, 2])
def test_clusters_match_brute_force_regardless_of_leaf_size(
    spark, clumps, points_per_leaf
):
    clusters_df = hotspots.find_density_clusters(
        tables.read_incidents(spark, clumps), points_per_leaf=points_per_leaf
    )
    assert_matches_sql(clusters_df, clumps, maps_sql.DENSITY_CLUSTERS)
    assert clusters_df.select("point_kind").distinct().count() == 3


def test_density_threshold_scales_with_row_count(spark, clumps):
    clusters_df = hotspots.find_density_clusters(
        tables.read_incidents(spark, clumps),
        min_share=Fraction(1000, 10_000),
        points_per_leaf=4,
    )
    assert_matches_sql(
        clusters_df,
        clumps,
        maps_sql.DENSITY_CLUSTERS.replace(">= 3 * (", ">= 1000 * ("),
    )
    # The two dense blobs and the duplicated point remain; the chain and small clusters fall below the threshold.
    assert (
        clusters_df.filter("point_kind = 'core'")
        .select("cluster_id")
        .distinct()
        .count()
        == 3
    )


def test_connected_components_of_path_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((250, leaf) for leaf in range(200, 250)),
        *((n, n + 1) for n in range(300, 340)),
        (999, 999),
    ]
    nodes = create_local_df(
        spark,
        [(node,) for node in {node for edge in edges for node in edge}],
        "node BIGINT",
    )
    components_df = components.with_component(
        nodes, "node", create_local_df(spark, edges, "a BIGINT, b BIGINT")
    )
    assert all(
        row.component == (999 if row.node == 999 else row.node // 100 * 100)
        for row in components_df.collect()
    )


@pytest.mark.parametrize("edge_count", [0, 45])
def test_connected_components_of_random_graph_match_brute_force(spark, edge_count):
    nodes, rng = range(-30, 30), random.Random(7)
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(edge_count)] * 2
    expected = {node: node for node in nodes}
    for a, b in edges * len(nodes):
        expected[a] = expected[b] = min(expected[a], expected[b])
    components_df = components.with_component(
        create_local_df(spark, zip(nodes), "node BIGINT"),
        "node",
        create_local_df(spark, edges, "a BIGINT, b BIGINT"),
    )
    assert sorted(components_df.select("node", "component").collect()) == sorted(
        expected.items()
    )


def get_validated_zones(spark, data_dir):
    """Validate the patrol zones against a nearest-centroid assignment and return them with their incidents."""
    zones = maps.patrol_zones(spark, data_dir).orderBy("zone_no").collect()
    with connect(data_dir) as connection:
        incidents = connection.sql(
            "SELECT x_coordinate::DOUBLE AS x, y_coordinate::DOUBLE AS y, district FROM incidents WHERE x IS NOT NULL"
            " AND y IS NOT NULL AND latitude BETWEEN 41.6 AND 42.1 AND longitude BETWEEN -87.9 AND -87.5"
        ).df()
    points = incidents[["x", "y"]].to_numpy()
    centroids = [(zone.centre_x, zone.centre_y) for zone in zones]
    assert centroids == sorted(centroids)
    assert [zone.zone_no for zone in zones] == list(
        range(1, min(24, len(np.unique(points, axis=0))) + 1)
    )
    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for index, zone in enumerate(zones):
        in_zone = squared_distances.argmin(axis=1) == index
        assert zone.incident_count == in_zone.sum() > 0
        assert zone.squared_distance == pytest.approx(
            squared_distances[in_zone, index].sum()
        )
        assert np.linalg.norm(points[in_zone].mean(axis=0) - centroids[index]) <= 200
    return zones, incidents


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_zones_are_more_compact_than_districts(spark, request, folder):
    zones, incidents = get_validated_zones(spark, request.getfixturevalue(folder))
    district_offsets = incidents[["x", "y"]] - incidents.groupby(
        "district", dropna=False
    )[["x", "y"]].transform("mean")
    assert (
        sum(zone.squared_distance for zone in zones)
        <= (district_offsets**2).to_numpy().sum()
    )


def test_zones_handle_small_and_empty_inputs(spark, odd_dir, empty_dir, data):
    get_validated_zones(spark, odd_dir)
    get_validated_zones(spark, data(incidents=[make_incident(1), make_incident(2)]))
    assert maps.patrol_zones(spark, empty_dir).isEmpty()


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    rows = insights.volume_forecast(spark, medium_dir).collect()
    assert len(rows) == 12 * len({row.district for row in rows}) and all(
        row.forecast_count >= 0 for row in rows
    )
    errors = [
        sum((row[column] - row.actual_count) ** 2 for row in rows)
        for column in ("forecast_count", "last_year_count")
    ]
    assert errors[0] < errors[1]


def test_forecast_captures_trend_and_seasonality_and_ignores_future_data(
    spark, data, empty_dir
):
    volumes = {
        (2021, 1): 8,
        (2022, 1): 16,
        (2023, 1): 32,
        (2024, 1): 64,
        (2021, 7): 4,
        (2022, 7): 8,
        (2023, 7): 16,
        (2024, 7): 32,
    }
    dates = [
        epoch_millis(*month, 15)
        for month, count in (volumes | {(2025, 1): 3, (2026, 1): 9}).items()
        for _ in range(count)
    ]
    rows = [make_incident(id, date=date) for id, date in enumerate([*dates, None])]
    rows += [
        make_incident(-1, district=2, date=epoch_millis(2025, 1, 1)),
        make_incident(-2, district=None),
    ]
    forecasts = (
        insights.volume_forecast(spark, data(incidents=rows))
        .orderBy("month_num")
        .collect()
    )
    assert [row.forecast_count for row in forecasts] == pytest.approx(
        [128, 0, 0, 0, 0, 0, 64, 0, 0, 0, 0, 0]
    )
    assert (forecasts[0].actual_count, forecasts[0].last_year_count) == (3, 64)
    assert insights.volume_forecast(spark, empty_dir).isEmpty()
