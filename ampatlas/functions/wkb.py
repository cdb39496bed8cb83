"""Encoding and decoding of 2D well-known binary (WKB), the geometry format used in geospatial files."""

import io
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ampatlas.errors import RefusedFile

# Geometry types ordered by WKB type code, starting at 1.
TYPES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)

# Maps array nesting depth to the geometry type at each level, innermost first. Rings have no WKB type.
LEVELS = {
    0: ("Point",),
    2: ("LineString", "MultiLineString"),
    3: (None, "Polygon", "MultiPolygon"),
}


def _binary_array(data, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _with_wkb_header(geom_type: str | None, *parts: pa.Array) -> pa.Array:
    header = struct.pack("<BI", 1, TYPES.index(geom_type) + 1) if geom_type else b""
    return pc.binary_join_element_wise(
        pa.scalar(header, pa.large_binary()), *parts, pa.scalar(b"", pa.large_binary())
    )


def _encode(values: pa.Array, levels: tuple[str | None, ...]) -> pa.Array:
    if pa.types.is_struct(values.type):
        coordinates = np.column_stack(
            [axis.to_numpy(False) for axis in values.flatten()]
        ).astype("<f8")
        points = _binary_array(coordinates.tobytes(), 16 * np.arange(len(values) + 1))
        return _with_wkb_header(*levels, points) if levels else points
    # Each array's members are already contiguous, so concatenating them only requires new offsets.
    members = _encode(values.flatten(), levels[:-1])
    counts = values.value_lengths().fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(members).to_numpy())])
    joined = _binary_array(
        members.buffers()[2] or b"", offsets[np.concatenate([[0], np.cumsum(counts)])]
    )
    return _with_wkb_header(
        levels[-1],
        _binary_array(counts.astype("<u4").tobytes(), 4 * np.arange(len(counts) + 1)),
        joined,
    )


def encode(geometries: pa.Array, depth: int) -> pa.Array:
    """Encode a column of points, lines or polygons as little-endian WKB. Only top-level values may be null."""
    return pc.if_else(
        geometries.is_valid(), _encode(geometries, LEVELS[depth]), None
    ).cast(pa.binary())


def read(stream: io.BytesIO) -> tuple[str, list[list[np.ndarray]]]:
    """Read one WKB geometry and return its type and coordinates.

    Coordinates are flat x, y, x, y, ... arrays, grouped into one list of rings per polygon or a single list of
    lines or points. Each member of a collection declares its own byte order.
    """
    byte_order = "<" if stream.read(1) == b"\x01" else ">"

    def read_uint32() -> int:
        return struct.unpack(f"{byte_order}I", stream.read(4))[0]

    def read_coords(num_vertices: int) -> np.ndarray:
        return np.frombuffer(
            stream.read(16 * num_vertices), f"{byte_order}f8", 2 * num_vertices
        ).astype(float)

    if not 1 <= (type_code := read_uint32()) <= len(TYPES):
        raise RefusedFile(
            f"geometry type {type_code} is no two-dimensional point, line or polygon"
        )
    match geom_type := TYPES[type_code - 1]:
        case "Point":
            return geom_type, [[read_coords(1)]]
        case "LineString":
            return geom_type, [[read_coords(read_uint32())]]
        case "Polygon":
            return geom_type, [
                [read_coords(read_uint32()) for _ in range(read_uint32())]
            ]
    members = [read(stream) for _ in range(read_uint32())]
    if any(f"Multi{member_type}" != geom_type for member_type, _ in members):
        raise RefusedFile(f"a {geom_type} has a member of another type")
    parts = [part for _, (part,) in members]
    return geom_type, (
        parts if geom_type == "MultiPolygon" else [[line for (line,) in parts]]
    )
