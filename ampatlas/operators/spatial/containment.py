"""Point-in-polygon and proximity joins.

Containment uses ray casting: a point is inside a polygon if it is not on an edge and its ray crosses the rings an
odd number of times. Only edges in the point's horizontal band matter, so the band is the join key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from ampatlas.functions.geometry import (
    CROSSES_RAY,
    SEGMENT_COLUMNS,
    DISTANCE_TOLERANCE_M,
    flatten_parts,
    bind_segment_struct,
    segment_distance,
)
from ampatlas.functions.numbers import double
from ampatlas.operators.joins import (
    join_on_grid_cell,
    fits_broadcast,
    lookup_join,
    estimate_row_bytes,
    text_bytes_sql,
    total_bytes_sql,
)
from ampatlas.operators.ranking import closest_per_group
from ampatlas.operators.spatial import shapes
from ampatlas.storage.scratch import stage_observed

# Rays are cast eastward, so wide cells reduce edge replication.
_CELL_ASPECT_RATIO = 8

# Broadcast index sizing: band height as a multiple of the average edge height, and bytes per edge in a band.
_EDGES_PER_BAND = 4
_EDGE_BYTES = 80


def find_nearby_polygons(
    points: DataFrame, polygons: DataFrame, key: str, radius: float
) -> DataFrame:
    """Return the ``key`` and ``geom`` of polygons whose bounding box, padded by ``radius``, covers any point.

    Only bounding boxes and hashes are shuffled. Identical geometries are deduplicated to the lowest key, since
    a search that breaks ties by key would never select the others.
    """
    pad = double(radius + DISTANCE_TOLERANCE_M)
    bbox_exprs = [
        f"{bound}_{axis} {sign} {pad} AS {bound}_{axis}"
        for bound, sign in (("min", "-"), ("max", "+"))
        for axis in "xy"
    ]
    geom_hash = f"xxhash64(geom, transform({flatten_parts('geom')}, ring -> size(ring))) AS shape"
    bboxes = shapes.with_bounds(polygons, key).selectExpr(key, geom_hash, *bbox_exprs)
    bboxes = bboxes.groupBy(*bboxes.columns[1:]).agg(F.min(key).alias(key))
    cell_size = shapes.grid_level_sql("greatest(max_x - min_x, max_y - min_y, 1) / 2")
    bboxes, metrics = stage_observed(
        bboxes.selectExpr("*", f"{cell_size} AS cell"), cells="collect_set(cell)"
    )

    probes = shapes.with_grid_cell(
        shapes.explode_grid_levels(points.select("x", "y"), metrics["cells"])
    )
    bbox_cells = shapes.explode_bbox_cells(bboxes.drop("shape"))
    pairs = join_on_grid_cell(
        probes,
        bbox_cells,
        shapes.CELL_KEY,
        right_bytes=9 * metrics["rows"] * estimate_row_bytes(bbox_cells),
    )
    matched_keys = (
        pairs.filter("x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y")
        .select(key)
        .distinct()
    )
    matched_keys, metrics = stage_observed(
        matched_keys, size=total_bytes_sql(matched_keys)
    )
    return lookup_join(
        polygons.select(key, "geom"),
        matched_keys,
        [key],
        [key],
        "left_semi",
        metrics["size"],
        keys_like=matched_keys,
    )


def locate_points(
    points: DataFrame, polygons: DataFrame, key: str, radius: float
) -> DataFrame:
    """Return one row per point and polygon that contains it or has an edge within ``radius`` metres of it.

    The rows of ``points`` must be distinct. Adds the polygon's ``key``, an ``inside`` flag, and the ``distance``
    to its nearest edge, which is only meaningful up to ``radius``. Both tables may be of any size.
    """
    edges = shapes.explode_ray_cast_cells(
        shapes.extract_edges_with_cell_size(polygons, key, max(2 * radius, 1.0)),
        radius,
        _CELL_ASPECT_RATIO,
    )
    edge_bytes, cell_sizes = edges.selectExpr(
        total_bytes_sql(edges), "collect_set(cell)"
    ).first()
    probe_bytes = math.inf
    if not fits_broadcast(points.sparkSession, edge_bytes):
        points, metrics = stage_observed(points, size=total_bytes_sql(points))
        probe_bytes = (
            metrics["size"] + metrics["rows"] * 8 * len(shapes.CELL_KEY)
        ) * len(cell_sizes)
    probes = shapes.with_grid_cell(
        shapes.explode_grid_levels(points, cell_sizes), _CELL_ASPECT_RATIO
    )
    pad = double(radius)
    return (
        join_on_grid_cell(probes, edges, shapes.CELL_KEY, probe_bytes, edge_bytes)
        .filter(f"y BETWEEN least(y1, y2) - {pad} AND greatest(y1, y2) + {pad}")
        .filter(f"x BETWEEN min_x - {pad} AND x2 + {pad}")
        .groupBy(*points.columns, key)
        .agg(
            expr(f"count_if({CROSSES_RAY}) AS crossings"),
            expr(f"min({segment_distance()}) AS distance"),
        )
        .selectExpr(
            *points.columns,
            key,
            "crossings % 2 = 1 AND distance > 0 AS inside",
            "distance",
        )
        .filter(f"inside OR distance <= {pad}")
    )


def find_best_polygon(
    points: DataFrame, polygons: DataFrame, key: str, radius: float, edges_cover: bool
) -> DataFrame:
    """Match each point to the polygon that covers it, falling back to the nearest one within ``radius``.

    Ties are broken by lowest ``key``, and unmatched points are dropped. ``edges_cover`` controls whether a
    point on an edge counts as ``covered``. ``distance`` is 0 for a covered point.
    """
    is_covered = "inside OR distance = 0" if edges_cover else "inside"
    candidates = locate_points(points, polygons, key, radius).selectExpr(
        *points.columns,
        key,
        f"{is_covered} AS covered",
        "if(inside, 0D, distance) AS distance",
    )
    return closest_per_group(candidates, points.columns, key, exact="covered")


def _match_by_broadcast(
    points: DataFrame, edges: DataFrame, key: str, radius: float, band_height: float
) -> DataFrame:
    """Broadcast edges grouped by band and polygon, testing each point only against nearby polygons' edges to its east."""
    pad = double(radius)
    edge_struct = f"({', '.join(SEGMENT_COLUMNS)}, least(y1, y2) - {pad} AS south, greatest(y1, y2) + {pad} AS north)"
    strip_struct = f"({key} AS id, min(x1) - {pad} AS west, max(x2) + {pad} AS east, collect_list({edge_struct}) AS edges)"
    bands = (
        shapes.explode_segment_bands(
            edges.selectExpr("*", f"{double(band_height)} AS cell"), radius
        )
        .repartition("cell_y")
        .groupBy("cell_y", key)
        .agg(expr(f"{strip_struct} AS strip"))
        .groupBy("cell_y")
        .agg(expr("collect_list(strip) AS strips"))
    )
    candidate_edges = (
        f"filter(s.edges, e -> e.south <= y AND e.north >= y AND e.x2 + {pad} >= x)"
    )
    candidate_strips = f"transform(filter(strips, s -> s.west <= x AND s.east >= x), s -> (s.id AS id, {candidate_edges} AS edges))"
    has_odd_crossings = (
        f"size(filter(s.edges, e -> {bind_segment_struct('e', CROSSES_RAY)})) % 2 = 1"
    )
    edge_distance = f"if(e.x1 - {pad} <= x, {bind_segment_struct('e', segment_distance())}, double('inf'))"
    min_distance = f"array_min(transform(s.edges, e -> {edge_distance}))"
    containing_id = "array_min(filter(found, p -> p.odd AND p.gap > 0).id)"
    nearest_id = f"array_min(filter(found, p -> p.gap <= least({pad}, array_min(found.gap) + {DISTANCE_TOLERANCE_M})).id)"
    return (
        points.selectExpr("*", f"floor(y / {double(band_height)}) AS cell_y")
        .join(broadcast(bands), "cell_y", "left")
        .selectExpr(
            *points.columns,
            f"transform({candidate_strips}, s -> (s.id AS id, {has_odd_crossings} AS odd, {min_distance} AS gap)) AS found",
        )
        # Unpacking with a generator prevents predicate pushdown into the geometry expressions above.
        .selectExpr(
            *points.columns,
            f"inline(array(({containing_id} AS holding, {nearest_id} AS nearest)))",
        )
        .selectExpr(
            *points.columns,
            f"coalesce(holding, nearest) AS {key}",
            "holding IS NOT NULL AS covered",
        )
    )


def with_best_polygon(
    points: DataFrame, polygons: DataFrame, key: str, radius: float, lot: Sequence[str]
) -> DataFrame:
    """Add the columns of each point's ``find_best_polygon`` match, if any, and flag strict containment as ``covered``.

    If small enough, the polygons are indexed by band and broadcast, so the points are never shuffled. Otherwise the
    distinct points are joined by grid cell, with the ``lot`` columns salting the join key to mitigate skew.
    """
    attributes = polygons.drop("geom")
    with_row_bytes = polygons.selectExpr(
        key,
        "geom",
        f"{estimate_row_bytes(attributes)} + {text_bytes_sql(attributes)} AS width",
    )
    edges = shapes.extract_ring_edges(with_row_bytes, key, "width")
    edge_count, avg_edge_height, max_row_bytes = (
        edges.selectExpr("count(*)", "avg(abs(y2 - y1))", "max(width)")
        .fillna(0)
        .first()
    )
    band_height = max(_EDGES_PER_BAND * avg_edge_height, 2 * radius, 1.0)
    join_keys = ["x", "y", *lot]
    if fits_broadcast(
        points.sparkSession,
        edge_count
        * (
            (2 + (avg_edge_height + 2 * radius) / band_height) * _EDGE_BYTES
            + max_row_bytes
        ),
    ):
        return _match_by_broadcast(points, edges, key, radius, band_height).join(
            broadcast(attributes), key, "left"
        )
    matches = find_best_polygon(
        points.select(*join_keys).distinct(), polygons, key, radius, edges_cover=False
    ).drop("distance")
    return points.join(
        lookup_join(matches, attributes, [key], join_keys), join_keys, "left"
    ).fillna(False, ["covered"])
