"""Exact coverage gaps: the parts of lines with no point within a given radius, computed without buffer polygons.

The disc around a point intersects a segment in a *chord*, stored as an interval in metres along the line. The gaps
are the complement of a line's chords. Two optimizations limit the work where points are dense. A first pass uses one
point per small grid square, and segments fully covered by one of those discs skip the join with all points. Chords
that contain the same rounded position are also merged before the shuffle.
"""

from pyspark.sql import DataFrame

from ampatlas.functions.geometry import (
    SEGMENT_LENGTH,
    DISTANCE_TOLERANCE_M,
    dot_product,
    cross_product,
)
from ampatlas.functions.numbers import double
from ampatlas.operators.joins import join_on_grid_cell, estimate_row_bytes
from ampatlas.operators.spatial.shapes import (
    CELL_KEY,
    explode_cells_in_radius,
    explode_segment_cells,
    extract_line_segments,
)
from ampatlas.operators.summaries import aggregate
from ampatlas.storage.scratch import stage, stage_observed

# Minimum grid cell size in metres, which limits the cells per segment when the radius is small.
_MIN_CELL_M = 250.0
_CELLS_PER_POINT = 9


def _preceding_window_sql(key: str, order_by: str) -> str:
    return f"OVER (PARTITION BY {key}, line_no ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def measure_segments(lines: DataFrame, key: str) -> DataFrame:
    """Return the segments of ``geom`` with a positive ``length``, and their offset along the line as ``starts``."""
    segments = (
        extract_line_segments(lines, key)
        .selectExpr("*", f"{SEGMENT_LENGTH} AS length")
        .filter("length > 0")
    )
    return stage(
        segments.selectExpr(
            "*",
            f"coalesce(sum(length) {_preceding_window_sql(key, 'segment_no')}, 0) AS starts",
        )
    )


def _find_chords(segments: DataFrame, points: DataFrame, radius_m: float) -> DataFrame:
    """Return the part of each segment that a point covers, ``enters`` to ``leaves`` in metres. Pairs may be duplicated."""
    points, metrics = stage_observed(points)
    cell_expr = f"{double(max(radius_m, _MIN_CELL_M))} AS cell"
    discs = explode_cells_in_radius(
        points.selectExpr("*", cell_expr, f"{double(radius_m)} AS reach")
    )
    discs_bytes = _CELLS_PER_POINT * metrics["rows"] * estimate_row_bytes(discs)
    pairs = join_on_grid_cell(
        explode_segment_cells(
            segments.selectExpr("*", cell_expr), DISTANCE_TOLERANCE_M
        ),
        discs,
        CELL_KEY,
        right_bytes=discs_bytes,
    )
    projection = f"{dot_product('x', 'y')} / length"
    half_chord = (
        f"sqrt(greatest(reach * reach - pow({cross_product('x', 'y')} / length, 2), 0))"
    )
    bounds = (
        f"greatest({projection} - {half_chord}, 0) AS enters",
        f"least({projection} + {half_chord}, length) AS leaves",
    )
    return pairs.selectExpr(*segments.columns, *bounds).filter("enters < leaves")


def _find_covered_intervals(
    segments: DataFrame, key: str, points: DataFrame, radius_m: float
) -> DataFrame:
    """Return each line's intervals ``from_m`` to ``to_m`` within ``radius_m`` of a point. Intervals may overlap."""
    locations = (
        points.filter("abs(x) + abs(y) < double('inf')").select("x", "y").distinct()
    )
    gridded = locations.selectExpr(
        "*",
        *(f"floor(2 * {axis} / {double(radius_m)}) AS square_{axis}" for axis in "xy"),
    )
    representatives = aggregate(
        gridded, ["square_x", "square_y"], spot="min((x, y))"
    ).select("spot.*")

    segment_key = [key, "line_no", "segment_no"]
    fully_covered = stage(
        _find_chords(segments, representatives, radius_m)
        .filter("enters = 0 AND leaves = length")
        .distinct()
    )
    remaining_chords = _find_chords(
        stage(segments.join(fully_covered, segment_key, "left_anti")),
        locations,
        radius_m,
    )
    bounds = "starts + enters AS from_m", "starts + leaves AS to_m"
    chords = (
        fully_covered.unionByName(remaining_chords)
        .selectExpr(key, "line_no", *bounds)
        .filter("from_m < to_m")
    )
    # An interval contains a multiple of any step shorter than itself, so intervals with the same mark overlap.
    step = "pow(2, floor(log2(to_m - from_m)) - 1)"
    marked = chords.selectExpr(
        "*", f"rint((from_m + to_m) / 2 / {step}) * {step} AS mark"
    )
    return aggregate(
        marked, [key, "line_no", "mark"], from_m="min(from_m)", to_m="max(to_m)"
    ).drop("mark")


def find_coverage_gaps(
    segments: DataFrame, key: str, points: DataFrame, radius_m: float
) -> DataFrame:
    """Return each maximal interval ``from_m`` to ``to_m`` of a line with no point ``x``, ``y`` within ``radius_m``.

    ``segments`` is the output of ``measure_segments``. Points without coordinates are ignored, and with no points
    every line is a single gap. Gaps stop at the end of their line, and those of at most a micrometre are dropped.
    """
    if radius_m <= 0:
        raise ValueError("the reach must be positive")
    line_ends = aggregate(
        segments,
        [key, "line_no"],
        from_m="max(starts + length)",
        to_m="max(starts + length)",
    )
    covered = _find_covered_intervals(segments, key, points, radius_m).union(line_ends)
    candidate_gaps = covered.selectExpr(
        "*", f"coalesce(max(to_m) {_preceding_window_sql(key, 'from_m')}, 0) AS opens"
    )
    return candidate_gaps.filter(f"from_m - opens > {DISTANCE_TOLERANCE_M}").selectExpr(
        key, "line_no", "opens AS from_m", "from_m AS to_m"
    )
