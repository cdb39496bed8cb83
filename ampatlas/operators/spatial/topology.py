"""Rebuild self-intersecting and overlapping rings as valid polygons.

A feature's interior is defined by the even-odd rule, as in every point-in-polygon test here. The repair preserves
that interior to within a micrometre: edges are split at their intersections (noding), duplicate edges cancel in
pairs, and the remaining edges are oriented with the interior on their left and linked into simple rings.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ampatlas.functions.geometry import (
    CROSSES_RAY,
    SEGMENT_LENGTH,
    SEGMENT_COLUMNS,
    SEGMENT_LENGTH_SQUARED,
    dot_product,
    bind_segment_struct,
    segment_distance,
    cross_product,
)
from ampatlas.operators.spatial import shapes
from ampatlas.schemas import POLYGONS
from ampatlas.storage.scratch import stage

# Nodes snap to this grid, about a micrometre, so that all edges through one point share it despite rounding.
_SNAP_GRID_SIZE = 2.0**-20
_EDGE_TOLERANCE_M = 1e-8

EDGE_STRUCT = f"struct({', '.join(SEGMENT_COLUMNS)})"
_ARROW_MULTIPOLYGON_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
)

Point = tuple[float, float]


def filter_odd_count_edges(edges: DataFrame, *key_cols: str) -> DataFrame:
    """Return the edges that occur an odd number of times in a feature. Only these separate interior from exterior."""
    edge_counts = (
        edges.filter(f"{SEGMENT_LENGTH_SQUARED} > 0")
        .groupBy(*key_cols, "cell", *SEGMENT_COLUMNS)
        .count()
    )
    return edge_counts.filter("count % 2 = 1").drop("count")


def _crossing_point_sql() -> str:
    """Return SQL for the point where edges ``p`` and ``q`` cross, or null. An endpoint on the other's line is excluded."""

    def orientations(edge: str, other: str) -> list[str]:
        return [
            bind_segment_struct(edge, cross_product("{0}", "{1}")).format(
                f"{other}.x{end}", f"{other}.y{end}"
            )
            for end in (1, 2)
        ]

    def separates(edge: str, other: str) -> str:
        cross_products = ", ".join(orientations(edge, other))
        margin = f"{_EDGE_TOLERANCE_M} * {bind_segment_struct(edge, SEGMENT_LENGTH)}"
        return f"least({cross_products}) < -{margin} AND greatest({cross_products}) > {margin}"

    start_cross, end_cross = orientations("q", "p")
    x, y = (
        f"p.{axis}1 + (p.{axis}2 - p.{axis}1) * try_divide({start_cross}, {start_cross} - {end_cross})"
        for axis in "xy"
    )
    return f"if({separates('p', 'q')} AND {separates('q', 'p')}, ({x} AS x, {y} AS y), NULL)"


def _find_nodes(edges: DataFrame, key: str, *member_cols: str) -> DataFrame:
    """Pair each edge with its nodes ``x``, ``y``: its endpoints and its intersections with edges of the same feature."""
    gridded = shapes.explode_segment_cells(
        edges.withColumn("cell", expr("cell / 8")), _EDGE_TOLERANCE_M
    )
    other_edges = gridded.selectExpr(key, "cell_x", "cell_y", f"{EDGE_STRUCT} AS other")
    endpoints = [(f"other.x{end}", f"other.y{end}") for end in (1, 2)]
    touch_points = ", ".join(
        f"if({segment_distance(x, y)} <= {_EDGE_TOLERANCE_M}, ({x} AS x, {y} AS y), NULL)"
        for x, y in endpoints
    )
    return (
        gridded.join(other_edges.hint("merge"), [key, "cell_x", "cell_y"])
        .filter("other.x1 <= x2 + 1 AND x1 <= other.x2 + 1")
        # Order the pair canonically so that both edges compute exactly the same intersection point.
        .selectExpr(
            "*",
            f"least({EDGE_STRUCT}, other) AS p",
            f"greatest({EDGE_STRUCT}, other) AS q",
        )
        .selectExpr(
            key,
            *member_cols,
            "cell * 8 AS cell",
            *SEGMENT_COLUMNS,
            f"inline(array({touch_points}, {_crossing_point_sql()}))",
        )
        .filter("x IS NOT NULL")
        .withColumns(
            {
                axis: expr(f"rint({axis} / {_SNAP_GRID_SIZE}) * {_SNAP_GRID_SIZE}")
                for axis in "xy"
            }
        )
    )


def split_at_nodes(edges: DataFrame, key: str, *member_cols: str) -> DataFrame:
    """Split each feature's edges at their intersections. Edges that differ in ``member_cols`` remain separate rows."""
    edge_window = f"PARTITION BY {', '.join([key, *member_cols, *SEGMENT_COLUMNS])} ORDER BY {dot_product('x', 'y')}, x, y"
    keep_cols = key, *member_cols, "cell"
    return (
        _find_nodes(edges, key, *member_cols)
        .selectExpr(
            *keep_cols, "(x, y) AS p", f"lead((x, y)) OVER ({edge_window}) AS q"
        )
        .filter("q IS NOT NULL")
        .selectExpr(*keep_cols, "least(p, q) AS a", "greatest(p, q) AS b")
        .selectExpr(*keep_cols, "a.x AS x1", "a.y AS y1", "b.x AS x2", "b.y AS y2")
    )


def _orient_edges(pieces: DataFrame, key: str) -> DataFrame:
    """Orient each noded edge by casting a ray from its midpoint.

    An odd number of crossings means the interior is east of the edge, or north of it if the edge is horizontal.
    """
    midpoints = pieces.selectExpr(
        key, "cell", f"{EDGE_STRUCT} AS own", "(x1 + x2) / 2 AS x", "(y1 + y2) / 2 AS y"
    )
    return (
        midpoints.selectExpr(key, "own", "x", "y", "floor(y / cell) AS cell_y")
        .join(shapes.explode_segment_bands(pieces).hint("merge"), [key, "cell_y"])
        .groupBy(key, "own")
        .agg(expr(f"count_if({CROSSES_RAY} AND own != {EDGE_STRUCT}) % 2 = 1 AS odd"))
        .selectExpr(key, "own.*", "odd = (own.y2 <= own.y1) AS forward")
    )


def _trace_simple_rings(edges: list[tuple[Point, Point]]) -> list[list[Point]]:
    """Traverse the directed edges, always taking the sharpest left turn, and close a ring at each revisited node."""
    adjacency = defaultdict(list)
    for tail, head in sorted(edges):
        adjacency[tail].append(head)

    def bearing(origin: Point, target: Point) -> float:
        return math.atan2(target[1] - origin[1], target[0] - origin[0])

    def find_sharpest_left(tail: Point, head: Point) -> Point | None:
        back_bearing = bearing(head, tail)
        return min(
            adjacency[head],
            key=lambda node: (back_bearing - bearing(head, node)) % math.tau,
            default=None,
        )

    rings, unvisited = [], set(edges)
    for tail, head in sorted(edges):
        path, path_index = [tail], {tail: 0}
        while (tail, head) in unvisited:
            unvisited.remove((tail, head))
            if head in path_index:
                rings.append([*path[path_index[head] :], head])
                while path[-1] != head:
                    del path_index[path.pop()]
            else:
                path_index[head] = len(path)
                path.append(head)
            tail, head = head, find_sharpest_left(tail, head)
    return rings


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _ring_contains(ring: np.ndarray, point: np.ndarray) -> bool:
    (x1, y1), (x2, y2) = (ring[:-1] - point).T, (ring[1:] - point).T
    return bool(
        np.count_nonzero(((y1 > 0) != (y2 > 0)) & ((x1 * y2 > x2 * y1) == (y2 > y1)))
        % 2
    )


def _assemble_polygons(pieces: pa.Table) -> pa.Table:
    """Build polygons from one feature's directed edges, assigning each hole to the smallest shell that contains it."""
    x1, y1, x2, y2, forward = (
        pieces[name].to_pylist() for name in (*SEGMENT_COLUMNS, "forward")
    )
    edges = [
        (a, b) if is_forward else (b, a)
        for a, b, is_forward in zip(zip(x1, y1), zip(x2, y2), forward)
    ]
    rings = [np.array(ring) for ring in _trace_simple_rings(edges)]
    rings.sort(key=_signed_area)
    polygons = [[ring] for ring in rings if _signed_area(ring) > 0]
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        test_point = (hole[0] + hole[1]) / 2
        next(
            (polygon for polygon in polygons if _ring_contains(polygon[0], test_point)),
            [],
        ).append(hole)
    geom = [
        [[{"x": x, "y": y} for x, y in ring.tolist()] for ring in polygon]
        for polygon in reversed(polygons)
    ]
    feature = (
        pieces.select([0])
        .slice(0, 1)
        .append_column("area_m2", [[float(sum(map(_signed_area, rings)))]])
    )
    return feature.append_column("geom", pa.array([geom], _ARROW_MULTIPOLYGON_TYPE))


def make_valid(polygons: DataFrame, key: str) -> DataFrame:
    """Return ``area_m2`` and a valid ``geom`` for each feature with a non-zero area.

    Rings are simple and closed and touch only at nodes; outer rings run anticlockwise and holes clockwise.
    Only the final ring assembly holds a whole feature in memory, as the input row already did.
    """
    edges = stage(
        filter_odd_count_edges(shapes.extract_edges_with_cell_size(polygons, key), key)
    )
    oriented_edges = _orient_edges(
        stage(filter_odd_count_edges(split_at_nodes(edges, key), key)), key
    )
    key_type = polygons.schema[key].dataType.simpleString()
    features = oriented_edges.repartition(
        polygons.sparkSession.sparkContext.defaultParallelism, key
    ).groupBy(key)
    return features.applyInArrow(
        _assemble_polygons, f"{key} {key_type}, area_m2 double, geom {POLYGONS}"
    )
