"""Exact k-nearest-neighbour search without a distance limit.

The search has two steps. First, sorting along a Z-order curve yields initial candidates for each point; their
distances give a search radius (``reach``) that must contain the true neighbours. Each point then probes the
surrounding cells at the grid level matching its radius. Dense areas use small cells and sparse areas large
ones, which keeps the number of candidates per point low.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ampatlas.functions.geometry import DISTANCE_TOLERANCE_M, distance, z_order
from ampatlas.operators.joins import join_on_grid_cell, estimate_row_bytes
from ampatlas.operators.ranking import top_n_per_group, rank_rows
from ampatlas.operators.spatial import shapes
from ampatlas.storage.scratch import stage_observed

_Z_ORDER_COLUMNS = ("z_coarse", "z_fine")

# Minimum number of points per Z-order range in the initial candidate search.
_POINTS_PER_RANGE = 4096

# Fallback radius for tables with at most k points; exceeds any distance on the map.
_UNBOUNDED_DISTANCE = "1e12"


def nearest_neighbours(
    points: DataFrame, key: str, k: int, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each point's 0-based Z-order ``position`` and its ``k`` nearest neighbours, excluding itself.

    ``neighbours`` is an array ordered by distance, then ``key``. Each element contains ``distance``, ``key``,
    ``position`` and ``extra_cols``, so that statistics over neighbours need no further join.
    """
    ranked = rank_rows(
        points.selectExpr("*", *z_order()),
        [*_Z_ORDER_COLUMNS, "x", "y", key],
        running="1",
    )
    range_size = max(_POINTS_PER_RANGE, k + 1)
    range_id = f"least((rank - 1) div {range_size}, grand_total div {range_size} - 1)"
    window = f"PARTITION BY {range_id} ORDER BY rank ROWS BETWEEN {k} PRECEDING AND {k} FOLLOWING"
    nearby_coords = (
        f"collect_list({axis}) OVER ({window}) AS near_{axis}" for axis in "xy"
    )
    ranked = ranked.selectExpr(*points.columns, "rank - 1 AS position", *nearby_coords)
    kth_distance = (
        f"get(sort_array(zip_with(near_x, near_y, (a, b) -> hypot(a - x, b - y))), {k})"
    )
    # Pad the search radius to include ties.
    radius_expr = f"coalesce({kth_distance}, {_UNBOUNDED_DISTANCE}) + {2 * DISTANCE_TOLERANCE_M} AS reach"
    with_radius, metrics = stage_observed(
        ranked.selectExpr(
            *points.columns,
            "position",
            radius_expr,
            f"{shapes.grid_level_sql('reach')} AS cell",
        ),
        cells="collect_set(cell)",
        stacked=f"any(reach <= {2 * DISTANCE_TOLERANCE_M})",
    )

    # Among coincident points, only the first k + 1 by key can be selected as neighbours.
    candidates = (
        top_n_per_group(with_radius, ["x", "y"], [key], k + 1)
        if metrics["stacked"]
        else with_radius
    )
    fields = [key, "position", *extra_cols]
    targets = shapes.with_grid_cell(
        shapes.explode_grid_levels(candidates.drop("cell"), metrics["cells"])
    )
    targets = targets.selectExpr(
        *shapes.CELL_KEY, *(f"{name} AS other_{name}" for name in ["x", "y", *fields])
    )
    probes = shapes.explode_cells_in_radius(
        with_radius.selectExpr("position", "x", "y", "reach", "cell")
    )
    pairs = join_on_grid_cell(
        probes,
        targets,
        shapes.CELL_KEY,
        9 * metrics["rows"] * estimate_row_bytes(probes),
    )
    pairs = pairs.selectExpr(
        "*", f"{distance('x', 'y', 'other_x', 'other_y')} AS distance"
    ).filter("distance <= reach")

    nearest_pairs = top_n_per_group(
        pairs.filter("position != other_position"),
        ["position"],
        ["distance", f"other_{key}"],
        k,
    )
    neighbour_struct = (
        f"struct(distance, {', '.join(f'other_{name} AS {name}' for name in fields)})"
    )
    adjacency_lists = nearest_pairs.groupBy("position").agg(
        expr(f"sort_array(collect_list({neighbour_struct})) AS neighbours")
    )
    return with_radius.join(adjacency_lists, "position", "left").selectExpr(
        *points.columns, "position", "coalesce(neighbours, array()) AS neighbours"
    )


def truncate_neighbours(graph: DataFrame, k: int) -> DataFrame:
    """Truncate each neighbour list to the nearest ``k`` without repeating the search."""
    return graph.withColumn("neighbours", F.slice("neighbours", 1, k))


def build_spatial_weights(graph: DataFrame, key: str) -> DataFrame:
    """Convert the graph to an edge list with row-standardized weights that sum to 1 for each point."""
    edges = graph.selectExpr(
        key, "size(neighbours) AS degree", "posexplode(neighbours) AS (place, other)"
    )
    return edges.selectExpr(
        key,
        f"other.{key} AS neighbour_id",
        "place + 1 AS neighbour_rank",
        "other.distance AS distance_m",
        "1 / degree AS weight",
    )
