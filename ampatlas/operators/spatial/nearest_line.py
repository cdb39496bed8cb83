"""Exact nearest-line search for points, with no distance limit.

Segments are sorted along a Z-order curve and bulk-loaded into a packed R-tree (Kamel and Faloutsos 1993), whose
levels are stored as tables. All points traverse the tree together, with one join per level. Each level prunes the
bounding boxes whose minimum distance exceeds the point's best upper bound (Roussopoulos, Kelley and Vincent 1995).
A point therefore visits only a few boxes per level, even when it is far from a dense network.

The search radius ``reach`` starts as the distance to the point's neighbouring segments on the curve. Candidates
outside it are filtered within the joins, so only a small fraction of them is ever sorted or shuffled.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from ampatlas.functions.geometry import (
    SEGMENT_LENGTH,
    SEGMENT_COLUMNS,
    DISTANCE_TOLERANCE_M,
    segment_distance,
    z_order,
)
from ampatlas.functions.numbers import double
from ampatlas.operators.joins import (
    fits_broadcast,
    lookup_join,
    estimate_row_bytes,
    repartition_if_needed,
)
from ampatlas.operators.ranking import closest_per_group, rank_rows
from ampatlas.operators.spatial import shapes
from ampatlas.operators.summaries import aggregate
from ampatlas.storage.scratch import stage, stage_observed

_FAN_OUT = 16

_BBOX_AGGS = {
    "west": "min(west)",
    "east": "max(east)",
    "south": "min(south)",
    "north": "max(north)",
}
_DISTANCE_LOWER_BOUND = "sqrt(pow(greatest(west - x, x - east, 0), 2) + pow(greatest(south - y, y - north, 0), 2))"

# Every side of a box touches a segment, so the far end of a near side bounds the nearest distance (MINMAXDIST).
_NEAR_X, _FAR_X = (
    f"pow({end}(abs(x - west), abs(x - east)), 2)" for end in ("least", "greatest")
)
_NEAR_Y, _FAR_Y = (
    f"pow({end}(abs(y - south), abs(y - north)), 2)" for end in ("least", "greatest")
)
_DISTANCE_UPPER_BOUND = f"sqrt(least({_NEAR_X} + {_FAR_Y}, {_FAR_X} + {_NEAR_Y}))"


class LineTree(NamedTuple):
    """An R-tree with ``levels`` levels of ``boxes`` over at most ``size`` segment ``leaves``, labelled by line ``key``."""

    key: str
    leaves: DataFrame
    boxes: DataFrame
    levels: int
    size: float


def _pieces(segments: DataFrame, max_length: float) -> DataFrame:
    """Explode each segment into one row per piece of at most ``max_length``, each with its own small bounding box."""

    def endpoints_sql(axis: str) -> str:
        return ", ".join(
            f"{axis}1 + ({axis}2 - {axis}1) * (piece + {offset}) / pieces"
            for offset in (0, 1)
        )

    bounds = (
        f"{func}({endpoints_sql(axis)})"
        for axis in "xy"
        for func in ("least", "greatest")
    )
    return (
        segments.selectExpr(
            "*", f"greatest(ceil({SEGMENT_LENGTH} / {double(max_length)}), 1) AS pieces"
        )
        .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
        .selectExpr(
            *segments.columns,
            *(
                f"{bound} AS {name}"
                for bound, name in zip(bounds, _BBOX_AGGS, strict=True)
            ),
        )
    )


def _prune_candidates(candidates: DataFrame, by: list[str]) -> DataFrame:
    """Keep the boxes that may contain a point's nearest segment, including ties, as the next ``parent``."""
    bounded = candidates.selectExpr(
        *by,
        "reach",
        "node",
        f"{_DISTANCE_LOWER_BOUND} AS gap",
        f"{_DISTANCE_UPPER_BOUND} AS sure",
    )
    radius_expr = f"least(reach, min(sure) OVER (PARTITION BY {', '.join(by)}) + {2 * DISTANCE_TOLERANCE_M}) AS reach"
    bounded = bounded.filter("gap <= reach").selectExpr(
        *by, radius_expr, "node AS parent", "gap"
    )
    return bounded.filter("gap <= reach").drop("gap")


def _meet(
    visits: DataFrame, children: DataFrame, count: float, by: list[str]
) -> DataFrame:
    """Join points to the children of the nodes they visit. ``count`` is an upper bound on the rows in ``children``."""
    children_bytes = count * estimate_row_bytes(children)
    # Without a broadcast, the join's skew detection scans the visits more than once, so stage them first.
    visits = (
        visits if fits_broadcast(visits.sparkSession, children_bytes) else stage(visits)
    )
    return lookup_join(visits, children, ["parent"], by, lookup_bytes=children_bytes)


def _with_search_radius(points: DataFrame, tree: LineTree) -> DataFrame:
    """Add ``reach``: the distance to the nearest segment in the point's level-0 box by Z-order, padded for ties."""
    by = points.columns
    box_starts = tree.boxes.filter("level = 0").selectExpr("z_coarse", "1 AS starts")
    z_indexed = points.selectExpr("*", z_order()[0], "0 AS starts").unionByName(
        box_starts, allowMissingColumns=True
    )
    ranked = rank_rows(z_indexed, ["z_coarse", "starts", *by], running="starts").filter(
        "starts = 0"
    )
    visits = ranked.selectExpr(*by, "greatest(running_total - 1, 0) AS parent")
    return aggregate(
        _meet(visits, tree.leaves, tree.size, by),
        by,
        reach=f"min({segment_distance()}) + {2 * DISTANCE_TOLERANCE_M}",
    )


def line_tree(lines: DataFrame, key: str) -> LineTree:
    """Build a reusable packed R-tree over the segments of the lines in ``geom``."""
    # Deduplicate segments, keeping the lowest key, since ties are broken by key.
    segments = aggregate(
        shapes.extract_line_segments(repartition_if_needed(lines, key), key),
        SEGMENT_COLUMNS,
        **{key: f"min({key})"},
    )
    segments, metrics = stage_observed(
        segments, mean_length=f"greatest(avg({SEGMENT_LENGTH}), {DISTANCE_TOLERANCE_M})"
    )
    pieces = _pieces(segments, 4 * metrics["mean_length"])
    max_pieces = 1.25 * metrics["rows"] + 1

    z_indexed = pieces.selectExpr(
        "*", "(west + east) / 2 AS x", "(south + north) / 2 AS y"
    ).selectExpr("*", *z_order())
    ranked = rank_rows(z_indexed, ["z_coarse", "z_fine", *SEGMENT_COLUMNS])
    leaves = stage(
        ranked.selectExpr(
            f"(rank - 1) div {_FAN_OUT} AS parent", "z_coarse", *pieces.columns
        )
    )
    levels = max(math.ceil(math.log(max_pieces, _FAN_OUT)) - 1, 1)
    ancestors = ", ".join(f"parent div {_FAN_OUT**level}" for level in range(levels))
    box_aggs = {**_BBOX_AGGS, "z_coarse": "min(z_coarse)"}
    leaf_boxes = aggregate(leaves, ["parent"], **box_aggs)
    leaf_boxes = leaf_boxes.selectExpr(
        f"posexplode(array({ancestors})) AS (level, node)", *box_aggs
    )
    boxes = stage(
        aggregate(leaf_boxes, ["level", "node"], **box_aggs).selectExpr(
            "*", f"node div {_FAN_OUT} AS parent"
        )
    )
    return LineTree(
        key, leaves.select("parent", key, *SEGMENT_COLUMNS), boxes, levels, max_pieces
    )


def find_nearest_line(points: DataFrame, tree: LineTree) -> DataFrame:
    """Add the nearest line's key and ``distance`` to each row of ``points``, which must be distinct.

    Distances within a micrometre tie, and the lowest key wins. The result is empty if the tree has no segments.
    """
    # The generator stops Spark from constant-folding the root, which would make the first join a nested loop join.
    by = points.columns
    visits = _with_search_radius(points, tree).selectExpr(
        "*", "explode(array(0L)) AS parent"
    )
    for level in reversed(range(tree.levels)):
        max_boxes = tree.size / _FAN_OUT ** (level + 1) + 1
        visits = _prune_candidates(
            _meet(visits, tree.boxes.filter(f"level = {level}"), max_boxes, by), by
        )
    pairs = _meet(visits, tree.leaves, tree.size, by).selectExpr(
        "*", f"{segment_distance()} AS distance"
    )
    return closest_per_group(
        pairs.filter("distance <= reach").select(*by, tree.key, "distance"),
        by,
        tree.key,
    )
