"""Geometry functions for ad-hoc queries, defined as SQL UDFs. Spark inlines them, so no Python runs at query time.

Each predicate or measurement takes one pair of geometries. To join two tables without a cross join, explode one into
grid cells with ``st_line_cells`` or ``st_polygon_cells`` and join on ``st_cell`` of the other's points::

    SELECT m.municipality, count(*)
    FROM municipalities m JOIN LATERAL st_polygon_cells(m.geom, 0, 5000) c
    JOIN stations s ON st_cell(s.geom, 5000) = c.cell AND st_covers(m.geom, s.geom)
    GROUP BY m.municipality

Incomplete vertices are skipped, rings are treated as closed, and the interior follows the even-odd rule. For a
geometry with no segments, distances are null, predicates are false and the length is 0.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from ampatlas.functions.geometry import (
    CROSSES_RAY,
    SEGMENT_LENGTH,
    finite_vertices,
    distance,
    flatten_parts,
    bind_segment_struct,
    segment_distance,
    cross_product,
)
from ampatlas.functions.projection import unproject_path, project_path
from ampatlas.operators.spatial.clipping import (
    EDGE_TOLERANCE_M,
    intersection_fractions_sql,
)
from ampatlas.schemas import LINES, POINT, POLYGONS


class SqlFunction(NamedTuple):
    """The definition of a SQL UDF, used to build its ``CREATE FUNCTION`` statement."""

    parameters: str
    returns: str
    body: str
    purpose: str


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _segments_sql(paths: str, closed: bool) -> str:
    """Return SQL for all segments of ``paths``. Endpoints are sorted so that results do not depend on path direction."""
    next_vertices = "slice(path, 2, size(path))" + (
        " || slice(path, 1, 1)" if closed else ""
    )
    endpoints = f"transform({next_vertices}, (b, i) -> sort_array(array(path[i], b)))"
    segments = f"transform({endpoints}, e -> (e[0].x AS x1, e[0].y AS y1, e[1].x AS x2, e[1].y AS y2))"
    finite_paths = f"transform(array_compact({paths}), raw -> {finite_vertices('raw')})"
    return f"flatten(transform({finite_paths}, path -> {segments}))"


_LINE_SEGMENTS = _segments_sql("lines", False)
_RING_EDGES = _segments_sql(flatten_parts("polygons"), True)


def _distance_sql(point: str, segments: str) -> str:
    return f"array_min(transform({segments}, g -> {bind_segment_struct('g', segment_distance(f'{point}.x', f'{point}.y'))}))"


def _point_in_polygon_sql(point: str, edges: str) -> str:
    crosses_ray = re.sub(
        r"\b[xy]\b", rf"{point}.\g<0>", bind_segment_struct("g", CROSSES_RAY)
    )
    return f"array_size(filter({edges}, g -> {crosses_ray})) % 2 = 1"


def _array_sum_sql(values: str) -> str:
    return f"coalesce(aggregate({values}, 0D, (total, part) -> total + part), 0D)"


def _length_inside_sql() -> str:
    """Return SQL that splits each segment at the edges in its y-range and sums the pieces whose midpoint is covered."""
    band_edges = f"""filter(edges, e -> greatest(e.y1, e.y2) >= least(s.y1, s.y2) - {EDGE_TOLERANCE_M}
        AND least(e.y1, e.y2) <= greatest(s.y1, s.y2) + {EDGE_TOLERANCE_M})"""
    fractions = re.sub(
        r"\bb([xy][12])\b",
        r"e.\1",
        bind_segment_struct("s", intersection_fractions_sql()),
    )
    splits = f"array(0D) || sort_array(filter(flatten(transform(band, e -> {fractions})), c -> c > 0 AND c < 1))"
    midpoint = ", ".join(
        f"s.{axis}1 + (s.{axis}2 - s.{axis}1) * (start + stop) / 2 AS {axis}"
        for axis in "xy"
    )
    is_covered = _let(
        "m",
        f"({midpoint})",
        f"({_point_in_polygon_sql('m', 'band')} OR {_distance_sql('m', 'band')} <= {EDGE_TOLERANCE_M})",
    )
    pieces = f"zip_with(cuts, slice(cuts, 2, size(cuts)) || array(1D), (start, stop) -> if({is_covered}, stop - start, 0))"
    covered_fraction = _let(
        "band", band_edges, _let("cuts", splits, _array_sum_sql(pieces))
    )
    length = bind_segment_struct("s", SEGMENT_LENGTH)
    lengths = f"transform({_LINE_SEGMENTS}, s -> if({length} > 0, {length} * {covered_fraction}, 0))"
    return _let("edges", _RING_EDGES, _array_sum_sql(lengths))


def _intersects_sql() -> str:
    """Return SQL that tests whether the lines intersect the polygons.

    A segment ``s`` that intersects no edge ``e`` is entirely inside or outside, so testing one endpoint is enough.
    """

    def straddles(segment: str, line: str) -> str:
        orientation = (
            f"signum({bind_segment_struct(line, cross_product('{0}', '{1}'))})".format
        )
        return f"{orientation(f'{segment}.x1', f'{segment}.y1')} * {orientation(f'{segment}.x2', f'{segment}.y2')} <= 0"

    intersects_edge = " AND ".join(
        f"{a}.x1 <= {b}.x2 AND least({a}.y1, {a}.y2) <= greatest({b}.y1, {b}.y2) AND {straddles(a, b)}"
        for a, b in ("se", "es")
    )
    starts_inside = _let(
        "m", "(s.x1 AS x, s.y1 AS y)", _point_in_polygon_sql("m", "edges")
    )
    intersects = f"exists({_LINE_SEGMENTS}, s -> exists(edges, e -> {intersects_edge}) OR {starts_inside})"
    return f"{_let('edges', _RING_EDGES, intersects)} IS TRUE"


def _bbox_cells_sql(xs: str, ys: str) -> str:
    """Return SQL for the grid cells within ``reach`` of the bounding box of the given coordinates."""
    x_indexes, y_indexes = (
        f"sequence(floor((array_min({coords}) - reach) / side), floor((array_max({coords}) + reach) / side))"
        for coords in (xs, ys)
    )
    return f"flatten(transform({x_indexes}, cell_x -> transform({y_indexes}, cell_y -> xxhash64(cell_x, cell_y))))"


def _line_cells_sql() -> str:
    """Return SQL that pairs each segment with its nearby grid cells.

    Segments are traversed in steps of one cell, so a long diagonal does not fill its whole bounding box.
    """
    xs, ys = (
        f"transform(array(k - 1, k), t -> s.{axis}1 + (s.{axis}2 - s.{axis}1) * t / steps)"
        for axis in "xy"
    )
    steps = f"greatest(ceil({bind_segment_struct('s', SEGMENT_LENGTH)} / side), 1)"
    cells = _let(
        "steps",
        steps,
        f"array_distinct(flatten(transform(sequence(1, steps), k -> {_bbox_cells_sql(xs, ys)})))",
    )
    segment = "array(array((s.x1 AS x, s.y1 AS y), (s.x2 AS x, s.y2 AS y)))"
    return f"flatten(transform({_LINE_SEGMENTS}, s -> transform({cells}, c -> (c AS cell, {segment} AS segment))))"


_POLYGON_DISTANCE_SQL = _let(
    "edges",
    _RING_EDGES,
    f"if({_point_in_polygon_sql('point', 'edges')}, 0D, {_distance_sql('point', 'edges')})",
)
_WITHIN_SQL = _let(
    "edges",
    _RING_EDGES,
    f"{_point_in_polygon_sql('point', 'edges')} AND {_distance_sql('point', 'edges')} > 0",
)
_POLYGON_CELLS_SQL = _let(
    "e", _RING_EDGES, _bbox_cells_sql("e.x1 || e.x2", "e.y1 || e.y2")
)
_POINT = f"point {POINT}"
_LINES = f"lines {LINES}"
_POLYGONS = f"polygons {POLYGONS}"

FUNCTIONS = {
    "st_point": SqlFunction(
        "x double, y double",
        POINT,
        "named_struct('x', x, 'y', y)",
        "A point in metres.",
    ),
    "st_from_degrees": SqlFunction(
        "longitude double, latitude double",
        POINT,
        f"{project_path('array((longitude AS x, latitude AS y))')}[0]",
        "A position in degrees as a point in metres. Its coordinates are null if it cannot be projected.",
    ),
    "st_to_degrees": SqlFunction(
        _POINT,
        "struct<longitude: double, latitude: double>",
        f"{unproject_path('array(point)')}[0]",
        "The longitude and latitude of a point.",
    ),
    "st_distance": SqlFunction(
        f"{_POINT}, other {POINT}",
        "double",
        distance("point.x", "point.y", "other.x", "other.y"),
        "Metres apart.",
    ),
    "st_distance_to_line": SqlFunction(
        f"{_POINT}, {_LINES}",
        "double",
        _distance_sql("point", _LINE_SEGMENTS),
        "Metres to the nearest segment.",
    ),
    "st_distance_to_polygon": SqlFunction(
        f"{_POINT}, {_POLYGONS}",
        "double",
        _POLYGON_DISTANCE_SQL,
        "Metres to the nearest edge, or 0 inside.",
    ),
    "st_near_line": SqlFunction(
        f"{_POINT}, {_LINES}, metres double",
        "boolean",
        f"({_distance_sql('point', _LINE_SEGMENTS)} <= metres) IS TRUE",
        "Whether the point is at most so many metres from the lines.",
    ),
    "st_near_polygon": SqlFunction(
        f"{_POINT}, {_POLYGONS}, metres double",
        "boolean",
        f"({_POLYGON_DISTANCE_SQL} <= metres) IS TRUE",
        "Whether the point is inside, or at most so many metres from an edge.",
    ),
    "st_covers": SqlFunction(
        f"{_POLYGONS}, {_POINT}",
        "boolean",
        f"{_POLYGON_DISTANCE_SQL} <=> 0D",
        "Whether the point is inside or on an edge.",
    ),
    "st_within": SqlFunction(
        f"{_POINT}, {_POLYGONS}",
        "boolean",
        f"{_WITHIN_SQL} IS TRUE",
        "Whether the point is inside and on no edge.",
    ),
    "st_intersects": SqlFunction(
        f"{_LINES}, {_POLYGONS}",
        "boolean",
        _intersects_sql(),
        "Whether the lines enter or touch the polygons.",
    ),
    "st_length": SqlFunction(
        _LINES,
        "double",
        _array_sum_sql(
            f"transform({_LINE_SEGMENTS}, s -> {bind_segment_struct('s', SEGMENT_LENGTH)})"
        ),
        "Metres of line.",
    ),
    "st_length_inside": SqlFunction(
        f"{_LINES}, {_POLYGONS}",
        "double",
        _length_inside_sql(),
        "Metres of line inside the polygons or along their edges.",
    ),
    "st_cell": SqlFunction(
        f"{_POINT}, side double",
        "bigint",
        "if(point.x + point.y IS NULL, NULL, xxhash64(floor(point.x / side), floor(point.y / side)))",
        "The cell that holds the point, in a grid of squares with this side.",
    ),
    "st_line_cells": SqlFunction(
        f"{_LINES}, reach double, side double",
        f"TABLE (cell bigint, segment {LINES})",
        f"SELECT inline({_line_cells_sql()})",
        "Every segment, as a line of its own, with each cell that may hold a point within reach of it.",
    ),
    "st_polygon_cells": SqlFunction(
        f"{_POLYGONS}, reach double, side double",
        "TABLE (cell bigint)",
        f"SELECT explode({_POLYGON_CELLS_SQL})",
        "Each cell that may hold a point inside the polygons or within reach of them.",
    ),
}


def register_functions(spark: SparkSession, names: Iterable[str] = FUNCTIONS) -> None:
    """Register the named UDFs as temporary functions in the session, replacing any with the same name."""
    for name in names:
        parameters, return_type, body, description = FUNCTIONS[name]
        signature = (
            f"{name}({parameters}) RETURNS {return_type} COMMENT '{description}'"
        )
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
