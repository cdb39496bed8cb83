"""Split lines at polygon boundaries and assign the resulting subsegments to polygons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ampatlas.functions.geometry import (
    SEGMENT_LENGTH,
    SEGMENT_COLUMNS,
    SEGMENT_LENGTH_SQUARED,
    DISTANCE_TOLERANCE_M,
    dot_product,
    cross_product,
)
from ampatlas.functions.numbers import double
from ampatlas.operators.joins import (
    join_on_grid_cell,
    estimate_row_bytes,
    repartition_if_needed,
)
from ampatlas.operators.spatial import shapes
from ampatlas.operators.spatial.containment import locate_points
from ampatlas.storage.scratch import stage

# Subsegments within this distance of an edge count as lying on it. Those shorter than twice this are rounding noise.
EDGE_TOLERANCE_M = 1e-7
_MIN_CELL_M = 100.0


def intersection_fractions_sql() -> str:
    """Build SQL for the intersections of edge (bx1, by1)-(bx2, by2) with the segment's line, as segment fractions.

    An edge endpoint on the line counts as an intersection, which also delimits collinear overlaps with the boundary.
    """
    orientations = [cross_product(f"bx{end}", f"by{end}") for end in (1, 2)]
    projections = [
        f"{dot_product(f'bx{end}', f'by{end}')} / {SEGMENT_LENGTH_SQUARED}"
        for end in (1, 2)
    ]
    on_line = [
        f"abs({value}) <= {EDGE_TOLERANCE_M} * {SEGMENT_LENGTH}"
        for value in orientations
    ]
    intersection = f"{projections[0]} + ({projections[1]} - {projections[0]}) * try_divide({orientations[0]}, {orientations[0]} - {orientations[1]})"
    crosses = f"NOT ({on_line[0]} OR {on_line[1]}) AND ({orientations[0]} > 0) != ({orientations[1]} > 0)"
    cases = zip([*on_line, crosses], [*projections, intersection])
    return f"array({', '.join(f'if({condition}, {value}, NULL)' for condition, value in cases)})"


def _interpolate_point(fraction: str) -> tuple[str, str]:
    return tuple(
        f"if({fraction} = 1, {axis}2, {axis}1 + ({fraction}) * ({axis}2 - {axis}1))"
        for axis in "xy"
    )


def split_lines(lines: DataFrame, line_key: str, polygons: DataFrame) -> DataFrame:
    """Split the segments near the polygons at every boundary intersection.

    Each subsegment has its parent segment's columns plus the fractions ``start`` and ``stop``. No subsegment
    crosses a boundary, so each is entirely inside, outside or on the edge of every polygon.
    """
    edges = shapes.extract_ring_edges(polygons)
    edge_count, total_length, min_x, max_x, min_y, max_y = (
        edges.selectExpr(
            "count(*)",
            f"sum({SEGMENT_LENGTH})",
            "min(x1)",
            "max(x2)",
            "min(least(y1, y2))",
            "max(greatest(y1, y2))",
        )
        .fillna(0.0)
        .first()
    )
    cell_size = max(total_length / max(edge_count, 1), _MIN_CELL_M)
    segments = shapes.extract_line_segments(
        repartition_if_needed(lines, line_key), line_key
    ).filter(
        f"""{SEGMENT_LENGTH_SQUARED} > 0
        AND greatest(x1, x2) >= {double(min_x - 1)} AND least(x1, x2) <= {double(max_x + 1)}
        AND greatest(y1, y2) >= {double(min_y - 1)} AND least(y1, y2) <= {double(max_y + 1)}"""
    )

    def explode_to_cells(df: DataFrame) -> DataFrame:
        return shapes.explode_segment_cells(
            df.selectExpr("*", f"{double(cell_size)} AS cell"), DISTANCE_TOLERANCE_M
        ).drop("cell")

    boundaries = explode_to_cells(edges).withColumnsRenamed(
        {name: f"b{name}" for name in SEGMENT_COLUMNS}
    )
    segment_key = [line_key, "line_no", "segment_no"]
    intersections = (
        join_on_grid_cell(
            boundaries,
            explode_to_cells(segments),
            ["cell_x", "cell_y"],
            boundaries.count() * estimate_row_bytes(boundaries),
        )
        .selectExpr(*segment_key, f"explode({intersection_fractions_sql()}) AS cut")
        .filter("cut > 0 AND cut < 1")
        .groupBy(*segment_key)
        .agg(expr("sort_array(collect_set(cut)) AS cuts"))
    )
    return (
        segments.join(stage(intersections), segment_key, "left")
        .withColumn("cuts", expr("coalesce(cuts, array())"))
        .selectExpr(
            "*",
            "inline(arrays_zip(array(0D) || cuts, cuts || array(1D))) AS (start, stop)",
        )
        .selectExpr(
            *segment_key,
            *SEGMENT_COLUMNS,
            "start",
            "stop",
            f"(stop - start) * {SEGMENT_LENGTH} AS length_m",
        )
        .filter(f"length_m > {2 * EDGE_TOLERANCE_M}")
    )


def _assign_pieces_to_polygons(
    lines: DataFrame,
    line_key: str,
    polygons: DataFrame,
    polygon_key: str,
    *extra_exprs: str,
) -> DataFrame:
    """Return one row per subsegment and polygon that covers its midpoint, boundary included."""
    x, y = _interpolate_point("(start + stop) / 2")
    midpoints = split_lines(lines, line_key, polygons).selectExpr(
        line_key,
        "line_no",
        "segment_no",
        "start",
        "length_m",
        f"{x} AS x",
        f"{y} AS y",
        *extra_exprs,
    )
    return locate_points(midpoints, polygons, polygon_key, EDGE_TOLERANCE_M).drop(
        "x", "y", "inside", "distance"
    )


def length_by_polygon(
    lines: DataFrame, line_key: str, polygons: DataFrame, polygon_key: str
) -> DataFrame:
    """Compute ``length_m`` of each line within each polygon. Sections on a shared boundary count for both polygons."""
    subsegments = _assign_pieces_to_polygons(lines, line_key, polygons, polygon_key)
    return subsegments.groupBy(line_key, polygon_key).agg(
        F.sum("length_m").alias("length_m")
    )


def clip_lines(
    lines: DataFrame, line_key: str, polygons: DataFrame, polygon_key: str
) -> DataFrame:
    """Clip each line to the union of the polygons and return the resulting ``length_m`` and ``geom``.

    Sections on a shared boundary count once, and contiguous subsegments are merged into one line.
    """
    endpoint_cols = ("from_x", "from_y", "to_x", "to_y")
    endpoint_exprs = (
        f"{value} AS {name}"
        for name, value in zip(
            endpoint_cols, (*_interpolate_point("start"), *_interpolate_point("stop"))
        )
    )
    subsegments = _assign_pieces_to_polygons(
        lines, line_key, polygons, polygon_key, *endpoint_exprs
    ).drop(polygon_key)
    window = f"PARTITION BY {line_key} ORDER BY line_no, segment_no, start"
    subsegment_struct = "(line_no, segment_no, start, (from_x AS x, from_y AS y) AS head, (to_x AS x, to_y AS y) AS tail)"
    return (
        subsegments.repartition(line_key)
        .distinct()
        .selectExpr(
            "*",
            f"NOT lag(array(to_x, to_y)) OVER ({window}) <=> array(from_x, from_y) AS starts_part",
        )
        .selectExpr("*", f"count_if(starts_part) OVER ({window}) AS part_no")
        .groupBy(line_key, "part_no")
        .agg(
            expr("sum(length_m) AS length_m"),
            expr(f"sort_array(collect_list({subsegment_struct})) AS pieces"),
        )
        .selectExpr("*", "array(pieces[0].head) || pieces.tail AS path")
        .groupBy(line_key)
        .agg(
            expr("sum(length_m) AS length_m"),
            expr("sort_array(collect_list((part_no, path))).path AS geom"),
        )
    )
