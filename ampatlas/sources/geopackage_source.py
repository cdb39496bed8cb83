"""A Spark data source that reads a folder of GeoPackage files in place, splitting large layers across tasks.

A GeoPackage is an SQLite database that stores each layer's rows in id order. Each task opens the file read-only and
queries one id range, so it only reads the pages of that range and file size is not a limit. SQLite requires a local
file system path: the folder must be mounted on all executors, as for any ``file:`` path in Spark.
"""

import heapq
import io
import sqlite3
from collections.abc import Iterator
from contextlib import closing, suppress
from functools import partial
from pathlib import Path

from ampatlas.errors import RefusedFile
from ampatlas.functions import wkb
from ampatlas.functions.projection import DEGREE_SRIDS, SRID
from ampatlas.sources.deliveries import CORRUPT_FILE_ERRORS, Record
from ampatlas.sources.mounted import MountedFile, MountedSource, ReadTask

FULL_ID_RANGE = (-(2**63), 2**63 - 1)

_MAGIC = b"SQLite format 3"
# Geometry envelope size in bytes, indexed by the envelope indicator code.
_ENVELOPE_BYTES = (0, 32, 48, 48, 64)

_LAYERS_SQL = """
    SELECT table_name, column_name,
           CASE WHEN s.srs_id IS NULL THEN g.srs_id
                WHEN upper(organization) = 'EPSG' THEN organization_coordsys_id END
    FROM gpkg_geometry_columns g LEFT JOIN gpkg_spatial_ref_sys s ON s.srs_id = g.srs_id
    WHERE table_name = coalesce(?, table_name)"""


def open_geopackage(source: Path | memoryview) -> sqlite3.Connection:
    """Open a GeoPackage from a path or from bytes, without taking locks or creating sidecar files."""
    with (
        source.open("rb")
        if isinstance(source, Path)
        else io.BytesIO(source[: len(_MAGIC)])
    ) as stream:
        if stream.read(len(_MAGIC)) != _MAGIC:
            raise RefusedFile("not a GeoPackage")
    if isinstance(source, Path):
        return sqlite3.connect(f"{source.as_uri()}?mode=ro&immutable=1", uri=True)
    # Header bytes 18 and 19 may enable write-ahead logging (WAL), which in-memory databases do not support.
    conn = sqlite3.connect(":memory:")
    no_wal_flags = b"\x01\x01"
    conn.deserialize(
        source
        if source[18:20] == no_wal_flags
        else b"".join([source[:18], no_wal_flags, source[20:]])
    )
    return conn


def _parse_polygons(blob: bytes | None) -> list | None:
    if blob is None:
        return None
    if blob[:2] != b"GP":
        raise RefusedFile("a geometry lacks the GeoPackage header")
    geometry_type, shape = wkb.read(
        io.BytesIO(blob[8 + _ENVELOPE_BYTES[blob[3] >> 1 & 7] :])
    )
    if not geometry_type.endswith("Polygon"):
        raise RefusedFile(f"a {geometry_type} is no polygon")
    return shape


class Layer:
    """A polygon layer of an open GeoPackage. The name may be ``None`` if there is only one layer."""

    def __init__(self, conn: sqlite3.Connection, name: str | None):
        layers = conn.execute(_LAYERS_SQL, [name]).fetchall()
        if len(layers) != 1:
            raise RefusedFile(
                f"no layer {name}"
                if name and not layers
                else f"{len(layers)} layers instead of one"
            )
        table, geometry_column, srid = layers[0]
        if not (isinstance(table, str) and isinstance(geometry_column, str)):
            raise RefusedFile("the layer names no table or no geometry column")
        if srid not in (SRID, *DEGREE_SRIDS):
            raise RefusedFile(f"unsupported coordinate system {srid}")
        self._package = conn
        self._geometry = geometry_column.lower()
        self._srid = int(srid)
        self._rows = 'FROM "{}" WHERE _rowid_ BETWEEN ? AND ?'.format(
            table.replace('"', '""')
        )

    def _occupied(self, first_id: int, last_id: int) -> list[int]:
        """Return the min and max existing id in a range, using one lookup each, or ``[]`` if the range is empty."""
        queries = (
            f"SELECT _rowid_ {self._rows} ORDER BY _rowid_ {order} LIMIT 1"
            for order in ("ASC", "DESC")
        )
        return [
            fid
            for query in queries
            for (fid,) in self._package.execute(query, [first_id, last_id])
        ]

    def id_ranges(self, count: int) -> list[tuple[int, int]]:
        """Split the full id space into at most ``count`` ranges.

        Repeatedly bisects the widest range and trims both halves to existing ids, so no task is wasted on id gaps.
        """
        bounds = self._occupied(*FULL_ID_RANGE)
        heap = [(bounds[0] - bounds[1], *bounds)] if bounds else []
        while 0 < len(heap) < count and heap[0][0] < 0:
            _, first_id, last_id = heapq.heappop(heap)
            mid_id = (first_id + last_id) // 2
            for low, high in (
                self._occupied(first_id, mid_id),
                self._occupied(mid_id + 1, last_id),
            ):
                heapq.heappush(heap, (low - high, low, high))
        split_ids = sorted(first_id for _, first_id, _ in heap)[1:]
        return list(
            zip(
                [FULL_ID_RANGE[0], *split_ids],
                [*(fid - 1 for fid in split_ids), FULL_ID_RANGE[1]],
                strict=True,
            )
        )

    def features(self, ids: tuple[int, int]) -> Iterator[Record]:
        """Yield the features in an inclusive id range."""
        cursor = self._package.execute(f"SELECT _rowid_, * {self._rows}", ids)
        column_names = [column[0].lower() for column in cursor.description[1:]]
        if self._geometry not in column_names:
            raise RefusedFile(f"the layer lacks its geometry column {self._geometry}")
        for fid, *values in cursor:
            fields = dict(zip(column_names, values, strict=True))
            shape = _parse_polygons(fields.pop(self._geometry))
            attributes = {
                name: str(value) for name, value in fields.items() if value is not None
            }
            yield Record(fid, attributes, self._srid, shape)


def read_layer(
    layer: str | None, source: Path | memoryview, ids: tuple[int, int] = FULL_ID_RANGE
) -> Iterator[Record]:
    """Yield the features of the named layer, or of the file's only layer if ``layer`` is ``None``."""
    with closing(open_geopackage(source)) as conn:
        yield from Layer(conn, layer).features(ids)


def _plan_range_reads(layer: str | None, path: Path, count: int) -> list[ReadTask]:
    """Plan one read per id range. A file that cannot be split gets a single read, which reports any error."""
    ranges = [FULL_ID_RANGE]
    if count > 1:
        with suppress(*CORRUPT_FILE_ERRORS), closing(open_geopackage(path)) as conn:
            ranges = Layer(conn, layer).id_ranges(count)
    return [partial(read_layer, layer, path, ids) for ids in ranges]


class GeoPackageSource(MountedSource):
    """The ``geopackage`` format: reads every ``*.gpkg`` in a folder. The ``layer`` option selects the layer."""

    @classmethod
    def name(cls) -> str:
        return "geopackage"

    def files(self, folder: Path) -> list[MountedFile]:
        paths = filter(Path.is_file, folder.glob("*.gpkg", case_sensitive=False))
        layer = self.options.get("layer")
        return [
            MountedFile(
                path.name, path.stat().st_size, partial(_plan_range_reads, layer, path)
            )
            for path in sorted(paths)
        ]
