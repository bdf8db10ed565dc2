"""Exact density-based clustering (DBSCAN) of incident locations, without enumerating neighbour pairs.

In a dense city a point has millions of neighbours, so they are counted by bounding box. Incidents are
deduplicated into weighted points, which are assigned to grid cells small enough that all points in a cell
are neighbours. A box entirely within a point's radius is counted in full, and one entirely outside it is
pruned. Partially overlapping boxes are split into octants only while the point's result depends on them.
Boxes with few points are replaced by the individual points.
"""

import itertools
import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.functions.geo import SEMI_MAJOR_AXIS, to_ecef
from beatbook.operators.components import with_component
from beatbook.operators.joins import skew_aware_join, salt_hot_keys
from beatbook.workspace import ScratchTable, materialize, store

AXES = ("x", "y", "z")
POINTS_PER_LEAF = 32
_BOX_COLUMNS = [f"box_{axis}" for axis in AXES]
# Join key between query points and boxes: the tile at level 0, and the parent box at deeper levels.
_KEY_COLUMNS = [f"key_{axis}" for axis in AXES]
_CELL_BITS = 21
# Beyond this depth a box is narrower than the precision of its coordinates.
_MAX_DEPTH = 40

_MIN_SQUARED_DISTANCE = " + ".join(
    f"{gap} * {gap}"
    for gap in (f"greatest(low_{a} - {a}, {a} - high_{a}, 0D)" for a in AXES)
)
_MAX_SQUARED_DISTANCE = " + ".join(
    f"{gap} * {gap}"
    for gap in (f"greatest({a} - low_{a}, high_{a} - {a})" for a in AXES)
)


class _RadiusSearch:
    """Neighbour search within ``radius`` metres, over rows with ``point``, ``weight`` and coordinate columns."""

    def __init__(self, radius: float, points_per_leaf: int):
        self.radius = float(radius)
        self.points_per_leaf = points_per_leaf
        self._level_tables: list[ScratchTable] = []
        self.cell_side = 0.999 * radius / math.sqrt(3)
        if SEMI_MAJOR_AXIS / self.cell_side >= 2 ** (_CELL_BITS - 1) - 1:
            raise ValueError(
                f"A radius of {radius} m is too small to number the cells of the Earth"
            )

    def _for_level(self, table: ScratchTable) -> DataFrame:
        """Register a scratch table to be freed after the current level, and return its rows."""
        self._level_tables.append(table)
        return table.rows

    def _free_level(self) -> None:
        while self._level_tables:
            self._level_tables.pop().free()

    def _index(self, axis: str, level: int) -> str:
        return f"floor({axis} / {self.cell_side!r}D * {2.0**level!r}D)"

    def _boxes(self, aliases: list[str], level: int) -> list[str]:
        return [
            f"{self._index(axis, level)} AS {alias}"
            for axis, alias in zip(AXES, aliases)
        ]

    def cell(self) -> str:
        """Return the SQL expression for a point's grid cell id."""
        return " + ".join(
            f"shiftleft({self._index(axis, 0)}, {i * _CELL_BITS})"
            for i, axis in enumerate(AXES)
        )

    def _parts(self, targets: DataFrame, level: int) -> DataFrame:
        """Return a level's dense boxes with tight bounds, plus the remaining points as zero-size boxes."""
        binned = targets.selectExpr(
            "tag", "weight", *AXES, *self._boxes(_BOX_COLUMNS, level)
        )
        box_table = store(
            binned.groupBy("tag", *_BOX_COLUMNS)
            .agg(
                expr("count(*) AS points"),
                expr("sum(weight) AS weight"),
                *(expr(f"min({axis}) AS low_{axis}") for axis in AXES),
                *(expr(f"max({axis}) AS high_{axis}") for axis in AXES),
            )
            .filter(f"points > {self.points_per_leaf} AND {level} < {_MAX_DEPTH}")
        )
        dense_boxes = self._for_level(box_table)
        bounds = (
            f"{axis} AS {bound}_{axis}" for bound in ("low", "high") for axis in AXES
        )
        leaf_points = binned.join(dense_boxes, _BOX_COLUMNS, "anti").selectExpr(
            "tag", *_BOX_COLUMNS, "1L AS points", "weight", *bounds
        )
        return dense_boxes.unionByName(leaf_points)

    def _by_tile(
        self, points: DataFrame, targets: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Key points by their tile, and boxes by every tile within the radius. A tile spans a fixed number of cells."""
        tile_side = f"{2 * self.radius!r}D"
        margin = f"{1.001 * self.radius!r}D"
        boxes = self._parts(targets, 0)
        for axis, key in zip(AXES, _KEY_COLUMNS):
            tiles = f"sequence(floor((low_{axis} - {margin}) / {tile_side}), floor((high_{axis} + {margin}) / {tile_side}))"
            boxes = boxes.selectExpr("*", f"explode({tiles}) AS {key}")
        tile_keys = (
            f"floor({axis} / {tile_side}) AS {key}"
            for axis, key in zip(AXES, _KEY_COLUMNS)
        )
        return points.selectExpr("point", *AXES, "0L AS found", *tile_keys), boxes

    def _by_parent(
        self, partial_overlaps: DataFrame, targets: DataFrame, level: int
    ) -> DataFrame:
        """Split the boxes that partially overlap a point's radius, and return their children keyed by parent box."""
        parent_boxes = self._for_level(
            store(partial_overlaps.select(*_KEY_COLUMNS).distinct())
        )
        members = targets.selectExpr("*", *self._boxes(_KEY_COLUMNS, level - 1)).join(
            parent_boxes, _KEY_COLUMNS, "semi"
        )
        parent_keys = (
            f"shiftright({box}, 1) AS {key}"
            for box, key in zip(_BOX_COLUMNS, _KEY_COLUMNS)
        )
        return self._parts(members, level).selectExpr("*", *parent_keys)

    def _in_reach(self, queries: DataFrame, boxes: DataFrame) -> DataFrame:
        squared_radius = f"{self.radius**2!r}D"
        pairs = queries.join(boxes, [*_KEY_COLUMNS, "salt"]).filter(
            f"{_MIN_SQUARED_DISTANCE} <= {squared_radius}"
        )
        return pairs.selectExpr(
            "point",
            *AXES,
            "tag",
            "found",
            "weight",
            *_BOX_COLUMNS,
            f"{_MAX_SQUARED_DISTANCE} <= {squared_radius} AS inside",
        )

    def reaching(
        self, points: DataFrame, targets: DataFrame, min_weight: int
    ) -> DataFrame:
        """Return the (``point``, ``tag``) pairs where that tag's targets within the radius total at least ``min_weight``.

        All targets in one grid cell must have the same tag.
        """
        matches = []
        queries, boxes = self._by_tile(points, targets)
        for next_level in itertools.count(1):
            queries, boxes = salt_hot_keys(
                queries, boxes, _KEY_COLUMNS, spread_by="point"
            )
            weight_sums = (
                self._in_reach(queries, boxes)
                .groupBy("point", "tag")
                .agg(
                    expr("max(found) + sum(IF(inside, weight, 0)) AS found"),
                    expr("sum(IF(inside, 0, weight)) AS uncertain"),
                )
            )
            candidates = weight_sums.filter(f"found + uncertain >= {min_weight}").drop(
                "uncertain"
            )
            candidate_table = store(
                candidates, undecided=f"count_if(found < {min_weight})"
            )
            matches.append(
                candidate_table.rows.filter(f"found >= {min_weight}").select(
                    "point", "tag"
                )
            )
            if not candidate_table.measures["undecided"]:
                break
            undecided = candidate_table.rows.filter(f"found < {min_weight}")
            partial_overlaps = store(
                self._in_reach(
                    queries.join(undecided, "point", "semi"), boxes.filter("points > 1")
                )
                .filter("NOT inside")
                .selectExpr(
                    "point",
                    *AXES,
                    "tag",
                    *(
                        f"{box} AS {key}"
                        for box, key in zip(_BOX_COLUMNS, _KEY_COLUMNS)
                    ),
                )
                .join(undecided, ["point", "tag"])
                .drop("tag")
            )
            self._free_level()
            queries = self._for_level(partial_overlaps)
            boxes = self._by_parent(queries, targets, next_level)
        self._free_level()
        return reduce(DataFrame.union, matches)


def find_density_clusters(
    incidents: DataFrame,
    radius: float = 150.0,
    min_neighbours: int = 5,
    min_share: Fraction = Fraction(3, 10_000),
    points_per_leaf: int = POINTS_PER_LEAF,
) -> DataFrame:
    """Return the ``point_kind`` and ``cluster_id`` of each incident that has coordinates.

    An incident is 'core' if at least ``min_neighbours``, and ``min_share`` of all incidents, lie within
    ``radius`` metres, itself included. Connected core incidents form a cluster, identified by its lowest core
    id. A non-core incident within the radius of a core one is 'border' and joins the neighbouring cluster with
    the lowest id. All others are 'noise'.
    """
    search = _RadiusSearch(radius, points_per_leaf)
    geolocated = incidents.filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    ).select("id", "latitude", "longitude")
    distinct_points = store(
        geolocated.groupBy("latitude", "longitude")
        .agg(expr("min(id) AS point"), expr("count(*) AS weight"))
        .selectExpr(
            "*",
            *(
                f"{value} AS {axis}"
                for axis, value in zip(AXES, to_ecef("latitude", "longitude"))
            ),
        ),
        incidents="coalesce(sum(weight), 0)",
    )
    points = distinct_points.rows
    min_weight = max(
        min_neighbours, math.ceil(min_share * distinct_points.measures["incidents"])
    )

    core_ids = search.reaching(points, points.selectExpr("*", "0L AS tag"), min_weight)
    core_points = materialize(
        points.join(core_ids, "point", "semi").selectExpr(
            "point", "weight", *AXES, f"{search.cell()} AS tag"
        )
    )

    # Core points in the same cell are always connected, so build the graph over cells, which keeps it much smaller.
    reachable_cells = search.reaching(points, core_points, 1)
    edges = reachable_cells.join(
        core_points.selectExpr("point", "tag AS a"), "point"
    ).selectExpr("a", "tag AS b")
    cells = materialize(
        with_component(
            core_points.groupBy("tag").agg(expr("min(point) AS first_id")), "tag", edges
        )
    )
    cluster_ids = cells.groupBy("component").agg(
        expr("min(first_id) AS cluster_id"), expr("count(*) AS weight")
    )
    clusters = materialize(
        skew_aware_join(cells, cluster_ids, ["component"], "inner", spread_by="tag")
    )

    members = (
        reachable_cells.join(clusters, "tag")
        .selectExpr("point", "cluster_id", "false AS is_core")
        .union(core_points.selectExpr("point", "NULL", "true"))
        .groupBy("point")
        .agg(
            expr("min(cluster_id) AS cluster_id"),
            expr("IF(max(is_core), 'core', 'border') AS point_kind"),
        )
    )
    labelled = points.join(members, "point").select(
        "latitude", "longitude", "weight", "point_kind", "cluster_id"
    )
    return skew_aware_join(
        geolocated, labelled, ["latitude", "longitude"], "left", spread_by="id"
    ).selectExpr("id", "coalesce(point_kind, 'noise') AS point_kind", "cluster_id")
