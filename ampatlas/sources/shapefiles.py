"""Read the road network from zipped or unzipped Shapefiles.

Geometries and attributes are stored in two component files (parts), in the same record order. Each part is first
split into record ranges, which only requires the record lengths. Matching ranges are then paired and decoded in
parallel, so no task holds a whole Shapefile in memory.
"""

import io
import re
import struct
from collections.abc import Iterator
from itertools import count, islice
from typing import IO, NamedTuple
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ampatlas.errors import RefusedFile
from ampatlas.functions.projection import DEGREE_SRIDS, SRID
from ampatlas.operators.joins import lookup_join
from ampatlas.operators.summaries import aggregate
from ampatlas.sources.deliveries import (
    Delivery,
    Record,
    drop_failed_files,
    shape_in_metres,
    unpack,
)
from ampatlas.storage.scratch import stage

REQUIRED_PARTS = ("shp", "dbf", "prj")
PARTS = (*REQUIRED_PARTS, "cpg")
RANGE_RECORDS = 500

# Roads table column -> Shapefile field.
_FIELDS = {
    "road_number": "roadnumber",
    "categoria": "categoria",
    "distrito": "distrito",
    **{f"road_{number}": f"road{number}" for number in (1, 2, 3, 4)},
    "estado": "estado",
    "gestao": "gestao",
    "n_vias": "n_vias",
}

# Supported CRS names, used when a projection file has no EPSG code.
_SRID_BY_CRS_NAME = {
    "ETRS_1989_Portugal_TM06": SRID,
    "GCS_WGS_1984": 4326,
    "GCS_ETRS_1989": 4258,
}

# Shape type codes for PolyLine, PolyLineZ and PolyLineM. All three start with the same XY layout.
_LINE_TYPES = (3, 13, 23)


class RecordPosition(NamedTuple):
    """A record's number and its byte offset in the ``.shp`` file."""

    record_no: int
    offset: int


FIRST_RECORD_POSITION = RecordPosition(1, 100)


class RawRange(NamedTuple):
    """Raw ``.shp`` or ``.dbf`` records starting at ``first_no``, or the full content of a ``.prj`` or ``.cpg`` file."""

    part: str
    first_no: int | None
    content: bytes


RAW_RANGE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["file_name", "reason", "part"], pa.string()),
        "first_no": pa.int64(),
        "content": pa.binary(),
    }
)


def _parse_srid(wkt: str) -> int:
    epsg_match = re.search(r'"EPSG"\s*,\s*"?(\d+)"?\s*\]\s*\]\s*$', wkt)
    srid = (
        int(epsg_match[1]) if epsg_match else _SRID_BY_CRS_NAME.get(wkt.split('"')[1])
    )
    if srid not in (SRID, *DEGREE_SRIDS):
        raise RefusedFile(f"unsupported coordinate system {srid}")
    return srid


def _resolve_encoding(code_page: str) -> str:
    name = code_page.strip().removeprefix("ANSI ") or "latin-1"
    if name.startswith("8859"):
        return f"iso8859-{name[4:].lstrip('-')}"
    return f"cp{name}" if name.isdigit() else name


def _read_exactly(stream: IO[bytes], size: int, part: str) -> bytes:
    if len(data := stream.read(size)) < size:
        raise RefusedFile(f"the .{part} part does not have its stated length")
    return data


def _iter_shape_records(
    shp: IO[bytes], start: RecordPosition, end: RecordPosition | None
) -> Iterator[bytes]:
    declared_size = (
        2
        * struct.unpack_from(
            ">I", _read_exactly(shp, FIRST_RECORD_POSITION.offset, "shp"), 24
        )[0]
    )
    if start != FIRST_RECORD_POSITION:
        shp.seek(start.offset)
    remaining_bytes = (end.offset if end else declared_size) - start.offset
    while remaining_bytes > 0:
        record = _read_exactly(shp, 8, "shp")
        record += _read_exactly(
            shp, min(2 * struct.unpack(">II", record)[1], remaining_bytes), "shp"
        )
        remaining_bytes -= len(record)
        if remaining_bytes >= 0:
            yield record
    if remaining_bytes or (not end and shp.read(1)):
        raise RefusedFile("the .shp part does not have its stated length")


def split_part(
    stream: IO[bytes],
    part: str,
    start: RecordPosition = FIRST_RECORD_POSITION,
    end: RecordPosition | None = None,
) -> Iterator[RawRange]:
    """Split one part into raw ranges, optionally limited to the records in [``start``, ``end``).

    Each ``.dbf`` range is prefixed with the header that describes its fields.
    """
    if part not in ("shp", "dbf"):
        content = stream.read()
        if part == "prj":
            _parse_srid(content.decode("latin-1"))
        yield RawRange(part, None, content)
        return
    header = b""
    records = _iter_shape_records(stream, start, end)
    if part == "dbf":
        num_records, header_size, record_size = struct.unpack_from(
            "<IHH", header := _read_exactly(stream, 32, part), 4
        )
        header += _read_exactly(stream, max(header_size - 32, 0), part)
        if start != FIRST_RECORD_POSITION:
            stream.seek(len(header) + (start.record_no - 1) * record_size)
        record_numbers = range(
            start.record_no, end.record_no if end else num_records + 1
        )
        records = (
            _read_exactly(stream, max(record_size, 1), part) for _ in record_numbers
        )
    for first_no in count(start.record_no, RANGE_RECORDS):
        batch = list(islice(records, RANGE_RECORDS))
        yield RawRange(part, first_no, header + b"".join(batch))
        if len(batch) < RANGE_RECORDS:
            return


def cut_archive(data: memoryview) -> Iterator[RawRange]:
    """Split the single Shapefile in a ZIP archive into raw ranges, decompressing incrementally."""
    with ZipFile(io.BytesIO(data)) as archive:
        extension_by_name = {
            name: name.rpartition(".")[2].lower()
            for name in archive.namelist()
            if "/._" not in name
        }
        if list(extension_by_name.values()).count("shp") > 1:
            raise RefusedFile("more than one Shapefile in the archive")
        for part, name in {
            part: name for name, part in extension_by_name.items() if part in PARTS
        }.items():
            with archive.open(name) as stream:
                yield from split_part(stream, part)
                # The member's checksum is only verified once it is read to EOF.
                stream.read()


def _parse_polylines(shp: memoryview) -> Iterator[list[np.ndarray]]:
    """Yield the lines of each record, or an empty list if its shape is not a polyline."""
    offset = 0
    while offset < len(shp):
        (num_words,) = struct.unpack_from(">I", shp, offset + 4)
        shape = shp[offset + 8 : offset + 8 + 2 * num_words]
        offset = offset + 8 + 2 * num_words
        if struct.unpack_from("<I", shape)[0] not in _LINE_TYPES:
            yield []
            continue
        num_lines, num_vertices = struct.unpack_from("<II", shape, 36)
        line_starts = struct.unpack_from(f"<{num_lines}I", shape, 44)
        coords = np.frombuffer(
            shape, "<f8", 2 * num_vertices, 44 + 4 * num_lines
        ).astype(float)
        yield [
            coords[2 * start : 2 * end]
            for start, end in zip(line_starts, (*line_starts[1:], num_vertices))
        ]


def _parse_attributes(
    dbf: bytes, encoding: str
) -> Iterator[dict[str, str | None] | None]:
    """Yield each record's fields as strings, or ``None`` if the record is marked as deleted."""
    header_size, record_size = struct.unpack_from("<HH", dbf, 8)
    field_names, record_format = [], "c"
    for offset in range(32, header_size - 1, 32):
        if dbf[offset] == 0x0D:
            break
        field_names.append(
            dbf[offset : offset + 11].split(b"\0")[0].decode(encoding).lower()
        )
        record_format += f"{dbf[offset + 16]}s"
    for offset in range(header_size, len(dbf), record_size):
        deletion_flag, *values = struct.unpack_from(record_format, dbf, offset)
        fields = {
            name: value.rstrip(b" \0").decode(encoding) or None
            for name, value in zip(field_names, values)
        }
        yield None if deletion_flag == b"*" else fields


def read_range(
    shp: memoryview, dbf: memoryview, first_no: int, projection: str, code_page: str
) -> Iterator[Record]:
    """Decode the records of one range. Deleted and non-polyline records get a null shape."""
    srid = _parse_srid(projection)
    records = zip(
        _parse_polylines(shp),
        _parse_attributes(bytes(dbf), _resolve_encoding(code_page)),
        strict=True,
    )
    for record_no, (lines, fields) in enumerate(records, first_no):
        yield Record(
            record_no,
            fields or {},
            srid,
            [lines] if lines and fields is not None else None,
        )


def split_archives(archives: DataFrame) -> DataFrame:
    """Split the Shapefiles in a DataFrame of ZIP archives into raw ranges."""
    return unpack(archives, cut_archive, schema=RAW_RANGE_SCHEMA)


def decode_ranges(ranges: DataFrame) -> DataFrame:
    """Decode the raw ranges of all files into records, in the output format of ``unpack``."""

    def content_expr(part: str) -> str:
        return f"coalesce(max(content) FILTER (WHERE part = '{part}'), binary(''))"

    ranges = stage(ranges)
    missing_part_checks = " ".join(
        f"WHEN count_if(part = '{part}') = 0 THEN 'RefusedFile: no .{part} part'"
        for part in REQUIRED_PARTS
    )
    files = aggregate(
        ranges.filter("first_no IS NULL OR first_no = 1"),
        ["file_name"],
        reason=f"coalesce(max(reason), CASE {missing_part_checks} END)",
        projection=f"decode({content_expr('prj')}, 'ISO-8859-1')",
        code_page=f"decode({content_expr('cpg')}, 'ISO-8859-1')",
    )
    files = stage(files)
    pairs = aggregate(
        ranges.filter("first_no > 0"),
        ["file_name", "first_no"],
        shp=content_expr("shp"),
        dbf=content_expr("dbf"),
    )
    pairs = lookup_join(
        pairs,
        files.filter("reason IS NULL"),
        ["file_name"],
        ["first_no"],
        keys_like=ranges,
    )
    records = unpack(
        pairs, read_range, ["shp", "dbf", "first_no", "projection", "code_page"]
    )
    return records.unionByName(
        files.select("file_name", "reason"), allowMissingColumns=True
    )


def to_road_delivery(unpacked: DataFrame) -> Delivery:
    """Drop failed files and convert the remaining decoded records to the output format of ``read_roads``."""
    records, file_audit = drop_failed_files(unpacked, wanted="shape IS NOT NULL")
    columns = (f"fields['{field}'] AS {name}" for name, field in _FIELDS.items())
    geom_expr = f"{shape_in_metres()}[0] AS geom"
    return Delivery(
        records.selectExpr(
            "file_name", "int(record_no) AS record_no", *columns, geom_expr
        ),
        file_audit,
    )


def read_roads(archives: DataFrame, loose_parts: DataFrame | None = None) -> Delivery:
    """Read the roads table columns except ``road_id``, plus ``file_name`` and ``record_no``.

    Non-polyline records are counted as ``skipped``. Unzipped parts are grouped by file name stem.
    """
    ranges = split_archives(archives)
    if loose_parts is not None:
        keyed_parts = loose_parts.selectExpr(
            r"regexp_replace(file_name, r'\.\w+\z', '.shp') AS file_name",
            "lower(substring_index(file_name, '.', -1)) AS part",
            "file_bytes",
        )
        ranges = ranges.union(
            unpack(
                keyed_parts,
                lambda data, part: split_part(pa.BufferReader(data), part),
                ["file_bytes", "part"],
                RAW_RANGE_SCHEMA,
            )
        )
    return to_road_delivery(decode_ranges(ranges))
