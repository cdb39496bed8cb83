"""Planar geometry as SQL expressions.

By convention a point is stored in columns ``x`` and ``y``, and a segment in ``x1``, ``y1``, ``x2`` and
``y2``. Point-segment predicates use plain arithmetic and stay inside whole-stage code generation.
"""

import re

SEGMENT_COLUMNS = ("x1", "y1", "x2", "y2")

# Distances within this tolerance, in metres, are treated as equal.
DISTANCE_TOLERANCE_M = 1e-6


def distance(ax: str, ay: str, bx: str, by: str) -> str:
    """Return the Euclidean distance between two points."""
    return f"sqrt(({ax} - {bx}) * ({ax} - {bx}) + ({ay} - {by}) * ({ay} - {by}))"


SEGMENT_LENGTH = distance(*SEGMENT_COLUMNS)
SEGMENT_LENGTH_SQUARED = "((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))"


def cross_product(x: str, y: str) -> str:
    """Return the point's signed distance from the segment's line (left is positive), times the segment length."""
    return f"((x2 - x1) * ({y} - y1) - (y2 - y1) * ({x} - x1))"


def dot_product(x: str, y: str) -> str:
    """Return the point's scalar projection onto the segment's line, times the segment length."""
    return f"(({x} - x1) * (x2 - x1) + ({y} - y1) * (y2 - y1))"


def segment_distance(x: str = "x", y: str = "y") -> str:
    """Return the point-to-segment distance, endpoints included; exactly 0 for a point on the segment."""
    return f"""CASE
        WHEN {dot_product(x, y)} <= 0 THEN {distance(x, y, "x1", "y1")}
        WHEN {dot_product(x, y)} >= {SEGMENT_LENGTH_SQUARED} THEN {distance(x, y, "x2", "y2")}
        ELSE abs({cross_product(x, y)}) / {SEGMENT_LENGTH} END"""


# Ray casting: true if an eastward ray from the point crosses the segment. The upper endpoint is excluded, so a
# ray through a vertex is not counted twice.
CROSSES_RAY = f"((y1 > y) != (y2 > y) AND ({cross_product('x', 'y')} > 0) = (y2 > y1))"


def bind_segment_struct(struct_name: str, expr: str) -> str:
    """Rewrite ``expr`` to read the segment from the struct ``struct_name`` instead of four columns."""
    return re.sub(r"\b[xy][12]\b", rf"{struct_name}.\g<0>", expr)


def finite_vertices(path: str) -> str:
    """Filter a line or ring to the vertices whose coordinates are both finite."""
    # Fast path: nearly all inputs are valid, and array functions check that much faster than a per-vertex filter.
    coords = f"({path}.x || {path}.y)"
    all_finite = f"NOT array_contains({coords}, double('-inf')) AND array_max({coords}) < double('inf')"
    return f"if({all_finite}, {path}, filter({path}, v -> abs(v.x) + abs(v.y) < double('inf')))"


def flatten_parts(parts: str) -> str:
    """Flatten one level, skipping null parts: polygons to rings, or rings and lines to vertices."""
    return f"flatten(array_compact({parts}))"


def path_length(path: str) -> str:
    """Return the length of a polyline."""
    lengths = f"zip_with({path}, slice({path}, 2, size({path})), (a, b) -> {distance('a.x', 'a.y', 'b.x', 'b.y')})"
    return f"aggregate({lengths}, 0D, (total, step) -> total + coalesce(step, 0D))"


def signed_area(ring: str) -> str:
    """Return a closed ring's area, negative if clockwise. For precision, y is relative to the first vertex."""
    terms = f"zip_with({ring}, slice({ring}, 2, size({ring})), (a, b) -> (a.x - b.x) * (a.y + b.y - 2 * {ring}[0].y))"
    return f"aggregate({terms}, 0D, (total, strip) -> total + coalesce(strip, 0D)) / 2"


def bounding_box(vertices: str) -> list[str]:
    """Return the ``min_x``, ``min_y``, ``max_x`` and ``max_y`` expressions for an array of points."""
    return [
        f"array_{bound}({vertices}.{axis}) AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in "xy"
    ]


def z_order() -> list[str]:
    """Return the point's Z-order index: ``z_coarse`` at 1/32 metre resolution and ``z_fine`` within that cell."""

    def interleave(quantize) -> str:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits.
        x, y = (f"bigint(conv(bin(bigint({quantize(axis)})), 4, 10))" for axis in "xy")
        return f"{x} + 2 * {y}"

    coarse = interleave(lambda axis: f"pmod(floor({axis} * 32) + {2**30}L, {2**31}L)")
    fine = interleave(lambda axis: f"({axis} * 32 - floor({axis} * 32)) * {2**20}")
    return [f"{coarse} AS z_coarse", f"{fine} AS z_fine"]


def hilbert_index(bits: int = 25) -> str:
    """Return the point's Hilbert index at 1 metre resolution. Any index range has a compact bounding box."""
    initial = ", ".join(
        f"pmod(floor({axis} + {2 ** (bits - 1)}), {2**bits}) AS {axis}" for axis in "xy"
    )
    x_bit = "bit_get(p.x, level)"
    y_bit = "bit_get(p.y, level)"
    rotated = (
        f"if({y_bit} = 1, p.{a}, if({x_bit} = 1, ~p.{b}, p.{b})) AS {a}"
        for a, b in ("xy", "yx")
    )
    step = f"({', '.join(rotated)}, 4 * p.place + ((3 * {x_bit}) ^ {y_bit}) AS place)"
    return f"aggregate(sequence({bits - 1}, 0), ({initial}, 0L AS place), (p, level) -> {step}).place"
