"""Explode lines and polygons into one row per segment, and assign segments to grid cells.

Spatial joins here are equi-joins on grid cells followed by an exact predicate (Patel and DeWitt 1996). Working
on individual segments avoids replicating whole geometries, however many vertices or join matches they have.
"""

from pyspark.sql import DataFrame

from ampatlas.functions.geometry import bounding_box, finite_vertices, flatten_parts
from ampatlas.functions.numbers import double

# Join key for a grid cell: its size in metres, column index and row index.
CELL_KEY = ("cell", "cell_x", "cell_y")

_ENDPOINT_COLUMNS = ("a.x AS x1", "a.y AS y1", "b.x AS x2", "b.y AS y2")


def grid_level_sql(size: str) -> str:
    """Return SQL that rounds ``size`` up to a power of four, so that a few cell sizes cover a wide range of scales."""
    return f"pow(4, ceil(log(4, {size})))"


def explode_grid_levels(df: DataFrame, cell_sizes: list[float]) -> DataFrame:
    """Replicate each row once per grid level, adding that level's ``cell`` size."""
    return df.selectExpr(
        "*",
        f"explode(CAST(array({', '.join(map(double, cell_sizes))}) AS array<double>)) AS cell",
    )


def _cell_indexes_sql(low: str, high: str, cell_size: str = "cell") -> str:
    return f"explode(sequence(floor(({low}) / ({cell_size})), floor(({high}) / ({cell_size}))))"


def explode_bbox_cells(boxes: DataFrame) -> DataFrame:
    """Explode each bounding box into one row per grid cell that it overlaps."""
    x_indexes, y_indexes = (
        _cell_indexes_sql(f"min_{axis}", f"max_{axis}") for axis in "xy"
    )
    return boxes.selectExpr("*", f"{x_indexes} AS cell_x").selectExpr(
        "*", f"{y_indexes} AS cell_y"
    )


def with_bounds(polygons: DataFrame, key: str) -> DataFrame:
    """Return each feature's ``key`` and ``geom`` with its finite ``vertices`` and their bounding box."""
    return (
        polygons.selectExpr(
            key, "geom", f"{flatten_parts(flatten_parts('geom'))} AS vertices"
        )
        .selectExpr(key, "geom", f"{finite_vertices('vertices')} AS vertices")
        .selectExpr("*", *bounding_box("vertices"))
    )


def extract_line_segments(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the segments of the lines in ``geom``, numbered by ``line_no`` and ``segment_no``."""
    vertex_pairs = (
        "arrays_zip(slice(path, 1, size(path) - 1), slice(path, 2, size(path)))"
    )
    return (
        lines.selectExpr(*keep_cols, "posexplode(geom) AS (line_no, path)")
        .selectExpr(*keep_cols, "line_no", f"{finite_vertices('path')} AS path")
        .selectExpr(
            *keep_cols,
            "line_no",
            f"posexplode(if(size(path) > 1, {vertex_pairs}, NULL)) AS (segment_no, ends)",
        )
        .selectExpr(
            *keep_cols, "line_no", "segment_no", "ends.`0` AS a", "ends.`1` AS b"
        )
        .selectExpr(*keep_cols, "line_no", "segment_no", *_ENDPOINT_COLUMNS)
    )


def extract_ring_edges(polygons: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the edges of the rings in ``geom``, treating each ring as closed.

    Endpoints are sorted so that adjacent polygons get identical results for a shared edge.
    """
    return (
        polygons.selectExpr(*keep_cols, f"explode({flatten_parts('geom')}) AS ring")
        .selectExpr(*keep_cols, f"{finite_vertices('ring')} AS ring")
        .selectExpr(
            *keep_cols,
            "inline(arrays_zip(ring, slice(ring, 2, size(ring)) || slice(ring, 1, 1))) AS (p, q)",
        )
        .selectExpr(*keep_cols, "least(p, q) AS a", "greatest(p, q) AS b")
        .selectExpr(*keep_cols, *_ENDPOINT_COLUMNS)
    )


def extract_edges_with_cell_size(
    polygons: DataFrame, key: str, min_cell_size: float = 1.0
) -> DataFrame:
    """Return ring edges with their feature's ``min_x`` and a ``cell`` size scaled to that feature.

    A feature with n vertices is about sqrt(n) cells high, regardless of its extent.
    """
    cell_height = (
        "greatest(max_x - min_x, max_y - min_y) / sqrt(greatest(size(vertices), 1))"
    )
    cell_size = grid_level_sql(f"greatest({cell_height}, {min_cell_size})")
    with_grid = with_bounds(polygons, key).selectExpr(
        key, "geom", f"struct(min_x, {cell_size} AS cell) AS grid"
    )
    # Unpacking with a generator prevents predicate pushdown into the arithmetic above.
    return extract_ring_edges(
        with_grid.selectExpr(key, "geom", "inline(array(grid))"), key, "min_x", "cell"
    )


def explode_segment_bands(segments: DataFrame, margin: float = 0.0) -> DataFrame:
    """Explode each segment into one row per horizontal grid band ``cell_y`` within ``margin`` of it."""
    y_indexes = _cell_indexes_sql(
        f"least(y1, y2) - {double(margin)}", f"greatest(y1, y2) + {double(margin)}"
    )
    return segments.selectExpr("*", f"{y_indexes} AS cell_y")


def explode_segment_cells(segments: DataFrame, margin: float) -> DataFrame:
    """Explode each segment into one row per grid cell within ``margin`` of it.

    Segments are rasterized one grid column at a time, so a long diagonal does not fill its whole bounding box.
    """
    margin_sql = double(margin)
    x_indexes = _cell_indexes_sql(
        f"least(x1, x2) - {margin_sql}", f"greatest(x1, x2) + {margin_sql}"
    )

    def interpolate_y(x: str, fraction_if_vertical: int) -> str:
        return f"y1 + (y2 - y1) * least(1, greatest(0, coalesce(try_divide({x} - x1, x2 - x1), {fraction_if_vertical})))"

    y_bounds = f"{interpolate_y(f'cell_x * cell - {margin_sql}', 0)}, {interpolate_y(f'(cell_x + 1) * cell + {margin_sql}', 1)}"
    y_indexes = _cell_indexes_sql(
        f"least({y_bounds}) - {margin_sql}", f"greatest({y_bounds}) + {margin_sql}"
    )
    return segments.selectExpr("*", f"{x_indexes} AS cell_x").selectExpr(
        "*", f"{y_indexes} AS cell_y"
    )


def explode_ray_cast_cells(
    edges: DataFrame, margin: float, aspect_ratio: int
) -> DataFrame:
    """Explode each edge into one row per cell from which an eastward ray may hit it or pass within ``margin``.

    Cells are ``cell`` high and ``aspect_ratio`` times as wide, and extend west only to the feature's ``min_x``.
    """
    x_indexes = _cell_indexes_sql(
        f"min_x - {double(margin)}", f"x2 + {double(margin)}", f"{aspect_ratio} * cell"
    )
    return explode_segment_bands(edges, margin).selectExpr(
        "*", f"{x_indexes} AS cell_x"
    )


def with_grid_cell(points: DataFrame, aspect_ratio: int = 1) -> DataFrame:
    """Add the column and row index of the grid cell that contains each point."""
    return points.selectExpr(
        "*",
        f"floor(x / ({aspect_ratio} * cell)) AS cell_x",
        "floor(y / cell) AS cell_y",
    )


def explode_cells_in_radius(points: DataFrame) -> DataFrame:
    """Explode each point into one row per cell within the radius ``reach``: at most nine, given ``cell >= reach``."""
    x_indexes, y_indexes = (
        _cell_indexes_sql(f"{axis} - reach", f"{axis} + reach") for axis in "xy"
    )
    return points.selectExpr("*", f"{x_indexes} AS cell_x").selectExpr(
        "*", f"{y_indexes} AS cell_y"
    )
