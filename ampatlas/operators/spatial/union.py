"""Union each group of polygons into one valid multipolygon, distributing the work for a group across tasks.

1. Split all edges of a group at their intersections. Ray casting finds the members that cover each side of an edge,
   and edges covered on only one side form the outline. This dissolves overlaps and borders without shared vertices.
2. At every node, match each incoming edge to its successor. This gives circular linked lists, one per ring.
3. Rank the edges of each ring by pointer jumping, and assign each hole to the smallest outer ring that contains it.
"""

from pyspark.sql import DataFrame

from ampatlas.functions.geometry import (
    CROSSES_RAY,
    SEGMENT_COLUMNS,
    path_length,
    signed_area,
)
from ampatlas.operators.cycles import rank_cycles
from ampatlas.operators.graphs import connected_components
from ampatlas.operators.joins import lookup_join, repartition_if_needed
from ampatlas.operators.ranking import rank_rows
from ampatlas.operators.spatial import shapes
from ampatlas.operators.spatial.containment import locate_points
from ampatlas.operators.spatial.topology import (
    EDGE_STRUCT,
    filter_odd_count_edges,
    split_at_nodes,
)
from ampatlas.operators.summaries import aggregate
from ampatlas.storage.scratch import stage, stage_observed

_EXTENT = "greatest(max(x2) - min(x1), max(greatest(y1, y2)) - min(least(y1, y2)))"


def _build_outline(polygons: DataFrame, key: str, by: str) -> DataFrame:
    """Return the boundary edges of each group's union, oriented with the interior on their left."""
    edges = shapes.extract_ring_edges(repartition_if_needed(polygons, key), by, key)
    cell_sizes = stage(
        aggregate(
            edges,
            [by],
            cell=shapes.grid_level_sql(f"greatest({_EXTENT} / sqrt(count(*)), 1)"),
        )
    )
    edges = stage(
        filter_odd_count_edges(
            lookup_join(edges, cell_sizes, [by], SEGMENT_COLUMNS), by, key
        )
    )
    noded_edges = stage(filter_odd_count_edges(split_at_nodes(edges, by, key), by, key))

    midpoint_exprs = (
        "(x1 + x2) / 2 AS x",
        "(y1 + y2) / 2 AS y",
        "floor((y1 + y2) / 2 / cell) AS cell_y",
    )
    rays = noded_edges.selectExpr(
        by, f"{EDGE_STRUCT} AS own", *midpoint_exprs
    ).distinct()
    crossings = rays.join(
        shapes.explode_segment_bands(noded_edges).hint("merge"), [by, "cell_y"]
    ).filter(f"{CROSSES_RAY} OR own = {EDGE_STRUCT}")
    # "ahead" is east of an edge, or north of a horizontal one. A ray from "behind" also crosses the edge itself.
    member_coverage = aggregate(
        crossings,
        [by, "own", key],
        ahead=f"count_if(own != {EDGE_STRUCT}) % 2 = 1",
        behind="count(*) % 2 = 1",
    )
    boundary_edges = aggregate(
        member_coverage, [by, "own"], ahead="any(ahead)", behind="any(behind)"
    ).filter("ahead != behind")
    reversed_edge = "(own.x2 AS x1, own.y2 AS y1, own.x1 AS x2, own.y1 AS y2)"
    return boundary_edges.selectExpr(
        by, f"if(ahead = (own.y2 <= own.y1), own, {reversed_edge}) AS own"
    ).select(by, "own.*")


def _find_successors(edges: DataFrame, by: str, turn: str) -> DataFrame:
    """Find each edge's ``next`` edge within its ``by`` group by taking the sharpest ``turn``, left or right."""
    outgoing = "(x1 AS x, y1 AS y, atan2(y2 - y1, x2 - x1) AS angle, link AS way_out)"
    incoming = (
        "(x2 AS x, y2 AS y, atan2(y1 - y2, x1 - x2) AS angle, bigint(NULL) AS way_out)"
    )
    node_window = f"PARTITION BY {by}, x, y"
    angle_window = f"{node_window} ORDER BY angle {'DESC' if turn == 'left' else 'ASC'}"
    first_outgoing = f"first(way_out) IGNORE NULLS OVER ({angle_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    next_outgoing = f"coalesce(lead(way_out) IGNORE NULLS OVER ({angle_window}), {first_outgoing}) AS next"
    endpoints = edges.selectExpr(by, "link", f"inline(array({outgoing}, {incoming}))")
    successors = endpoints.selectExpr(
        "link",
        "way_out",
        next_outgoing,
        f"count(way_out) OVER ({node_window}) > 1 AS fork",
    )
    return successors.filter("way_out IS NULL").drop("way_out")


def _build_rings(outline: DataFrame, by: str) -> DataFrame:
    """Return the simple, closed ``path`` of each ``ring`` with its signed ``area``, which is negative for a hole."""
    edges, edge_metrics = stage_observed(
        rank_rows(stage(outline), [by, *SEGMENT_COLUMNS]).selectExpr(
            by, *SEGMENT_COLUMNS, "rank AS link"
        )
    )
    successors, fork_metrics = stage_observed(
        _find_successors(edges, by, "left"), found="count_if(fork)"
    )
    if fork_metrics["found"]:
        # Left turns trace the boundary of one face, including any hole that touches it. Right turns within
        # each such walk then split it into simple rings.
        graph_edges = successors.selectExpr(
            "0 AS graph", "link AS tail", "next AS head"
        )
        walks = connected_components(graph_edges, edge_metrics["rows"]).selectExpr(
            "node AS link", "component AS walk"
        )
        successors = stage(_find_successors(edges.join(walks, "link"), "walk", "right"))
    max_cycle_length = (
        edges.groupBy(by).count().selectExpr("coalesce(max(count), 0)").first()[0]
    )
    ranked = edges.join(
        rank_cycles(successors, edge_metrics["rows"], max_cycle_length), "link"
    ).withColumnRenamed("cycle", "ring")
    vertices_expr = (
        "sort_array(collect_list((steps, (x2 AS x, y2 AS y) AS corner)), false).corner"
    )
    rings = aggregate(ranked, [by, "ring"], corners=vertices_expr)
    closed_rings = rings.selectExpr(
        by, "ring", "slice(corners, -1, 1) || corners AS path"
    )
    return stage(
        closed_rings.selectExpr(
            "*", f"{signed_area('path')} AS area", f"{path_length('path')} AS length"
        )
    )


def _with_shells(rings: DataFrame, by: str) -> DataFrame:
    """Add the outer ring that each ring belongs to, as ``shell``."""
    shells = rings.filter("area > 0").selectExpr(
        "ring AS shell", f"{by} AS owner", "area", "array(array(path)) AS geom"
    )
    midpoint_exprs = (
        f"(path[0].{axis} + path[1].{axis}) / 2 AS {axis}" for axis in "xy"
    )
    enclosing_shells = locate_points(
        rings.filter("area < 0").selectExpr(by, "ring", *midpoint_exprs),
        shells,
        "shell",
        0.0,
    )
    enclosing_shells = lookup_join(
        enclosing_shells, shells.drop("geom"), ["shell"], ["ring"]
    ).filter(f"owner = {by}")
    holes = rings.join(
        aggregate(enclosing_shells, ["ring"], shell="min_by(shell, area)"), "ring"
    )
    return holes.unionByName(rings.filter("area > 0").selectExpr("*", "ring AS shell"))


def union_polygons(polygons: DataFrame, key: str, by: str) -> DataFrame:
    """Return ``geom``, ``area_m2`` and ``perimeter_m`` for the union of the features in each non-null group.

    ``key`` identifies a feature, whose interior follows the even-odd rule. The result is accurate to a micrometre
    and valid as defined by ``topology.make_valid``; parts that touch only at a point are separate polygons. Groups
    with no area are omitted. Only the final aggregation collects a whole group, to build its single output row.
    """
    rings = _with_shells(_build_rings(_build_outline(polygons, key, by), by), by)
    collect_sorted = "sort_array(collect_list((area, length, {})), false)".format
    sum_field = "aggregate({0}.{1}, 0D, (total, part) -> total + part)".format
    parts = aggregate(rings, [by, "shell"], rings=collect_sorted("path"))
    parts = parts.selectExpr(
        by,
        *(f"{sum_field('rings', name)} AS {name}" for name in ("area", "length")),
        "rings.path AS polygon",
    )
    measure_exprs = (
        f"{sum_field('parts', 'area')} AS area_m2",
        f"{sum_field('parts', 'length')} AS perimeter_m",
    )
    return aggregate(parts, [by], parts=collect_sorted("polygon")).selectExpr(
        by, *measure_exprs, "parts.polygon AS geom"
    )
