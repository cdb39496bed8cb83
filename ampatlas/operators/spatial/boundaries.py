"""DataFrame-level polygon operations: cleaning rings, dissolving boundaries and finding interior points."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from ampatlas.functions.geometry import (
    SEGMENT_COLUMNS,
    DISTANCE_TOLERANCE_M,
    finite_vertices,
)
from ampatlas.operators.ranking import top_n_per_group
from ampatlas.operators.spatial import shapes

# Place scanlines at the golden section between vertex y-coordinates to avoid self-intersections of symmetric rings.
_SCANLINE_FRACTION = 0.3819660112501051


def clean_rings(polygons: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``geom`` into valid, closed rings without non-finite or consecutive duplicate vertices.

    A ring needs three distinct vertices, and a polygon is dropped if its exterior ring is invalid.
    ``polygon_no`` and ``ring_no`` are 1-based positions in the input.
    """
    is_valid_ring = "size(array_distinct({})) >= 3".format
    return (
        polygons.selectExpr(*keep_cols, "posexplode(geom) AS (polygon_no, rings)")
        .selectExpr(
            *keep_cols,
            "polygon_no",
            f"transform(rings, ring -> {finite_vertices('ring')}) AS rings",
        )
        .filter(is_valid_ring("get(rings, 0)"))
        .selectExpr(*keep_cols, "polygon_no", "posexplode(rings) AS (ring_no, ring)")
        .filter(is_valid_ring("ring"))
        .selectExpr("*", "filter(ring, (v, i) -> NOT v <=> get(ring, i - 1)) AS path")
        .withColumn(
            "ring",
            expr(
                "if(path[0] = element_at(path, -1), path, array_append(path, path[0]))"
            ),
        )
        .selectExpr(
            *keep_cols,
            "polygon_no + 1 AS polygon_no",
            "ring_no + 1 AS ring_no",
            "size(ring) AS vertices",
            "ring",
        )
    )


def clean_polygons(features: DataFrame) -> DataFrame:
    """Apply the ``clean_rings`` rules to ``geom`` without exploding it. Set it to null if no polygon remains."""
    # Check for a third distinct vertex in linear time; ``array_distinct`` compares all pairs of structs.
    is_valid_ring = "size(array_remove(array_remove({0}, get({0}, 0)), get(array_remove({0}, get({0}, 0)), 0))) > 0".format
    finite_geom = (
        f"transform(geom, rings -> transform(rings, ring -> {finite_vertices('ring')}))"
    )
    deduped_rings = f"transform(filter(rings, r -> {is_valid_ring('r')}), ring -> filter(ring, (v, i) -> NOT v <=> get(ring, i - 1)))"
    closed_rings = f"transform({deduped_rings}, path -> if(path[0] = element_at(path, -1), path, array_append(path, path[0])))"
    polygons = f"transform(filter({finite_geom}, rings -> {is_valid_ring('get(rings, 0)')}), rings -> {closed_rings})"
    return _with_geom(features, polygons)


def clean_lines(features: DataFrame) -> DataFrame:
    """Drop non-finite vertices, then lines with fewer than two vertices. Set ``geom`` to null if no line remains."""
    return _with_geom(
        features,
        f"filter(transform(geom, raw -> {finite_vertices('raw')}), line -> size(line) > 1)",
    )


def _with_geom(features: DataFrame, geom_sql: str) -> DataFrame:
    return features.withColumn("geom", expr(geom_sql)).withColumn(
        "geom", expr("if(size(geom) > 0, geom, NULL)")
    )


def dissolve(polygons: DataFrame, by: str) -> DataFrame:
    """Return the boundary of each group of polygons as undirected edges.

    Adjacent polygons share boundary vertices, so interior edges occur twice and cancel out.
    """
    rings = clean_rings(polygons, by).selectExpr(
        by, "array(array(slice(ring, 2, vertices))) AS geom"
    )
    return (
        shapes.extract_ring_edges(rings, by)
        .groupBy(by, *SEGMENT_COLUMNS)
        .count()
        .filter("count % 2 = 1")
        .drop("count")
    )


def find_interior_points(polygons: DataFrame, key: str) -> DataFrame:
    """Return a point ``x``, ``y`` strictly inside each feature with non-zero area.

    A horizontal scanline runs between consecutive vertex y-coordinates, covering every part of the feature while
    avoiding vertices. Edge intersections are paired into interior spans, and the midpoint of the widest is returned.
    """
    edges = shapes.extract_edges_with_cell_size(polygons, key)
    scanlines = (
        edges.selectExpr(key, "cell", "explode(array(y1, y2)) AS low")
        .selectExpr("*", f"lead(low) OVER (PARTITION BY {key} ORDER BY low) AS high")
        .selectExpr("*", f"low + (high - low) * {_SCANLINE_FRACTION}D AS y")
        .filter("y > low AND y < high")
        .selectExpr(key, "floor(y / cell) AS cell_y", "y")
    )
    window = f"PARTITION BY {key}, y ORDER BY x"
    spans = (
        scanlines.join(
            shapes.explode_segment_bands(edges).hint("merge"), [key, "cell_y"]
        )
        .filter("(y1 > y) != (y2 > y)")
        .selectExpr(key, "y", "x1 + (x2 - x1) * (y - y1) / (y2 - y1) AS x")
        .selectExpr(
            "*",
            f"row_number() OVER ({window}) AS place",
            f"lead(x) OVER ({window}) - x AS width",
        )
        .filter(f"place % 2 = 1 AND width > {DISTANCE_TOLERANCE_M}")
    )
    widest_spans = top_n_per_group(spans, [key], [desc("width"), "y", "x"])
    return widest_spans.selectExpr(key, "x + width / 2 AS x", "y")
