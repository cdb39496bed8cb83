"""Builders for small source files used in tests. All content is synthetic."""

import io
import sqlite3
import struct
from contextlib import closing
from zipfile import ZipFile

from ampatlas.functions.parsing import BYTE_ORDER_MARK
from ampatlas.schemas import SESSION_AMOUNTS, SESSION_TIMES
from ampatlas.sources.session_files import COLUMN_HEADERS

VALID_SESSION_FIELDS = {
    header: (
        "1.5"
        if name in SESSION_AMOUNTS
        else "2024-01-08 10:00:00" if name in SESSION_TIMES else "text"
    )
    for name, header in COLUMN_HEADERS.items()
} | {"end_date_time": "2024-01-08 11:00:00"}


def build_session_csv(
    *records: dict, headings=tuple(VALID_SESSION_FIELDS), line_end: str = "\n"
) -> bytes:
    """Build a session CSV in which each record overrides valid defaults. Values are written without escaping."""
    names = [header.strip(f' "{BYTE_ORDER_MARK}') for header in headings]
    lines = [
        headings,
        *(
            [(VALID_SESSION_FIELDS | record).get(name, "") for name in names]
            for record in records
        ),
    ]
    return "".join(",".join(line) + line_end for line in lines).encode()


def build_archive(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def build_workbook(rows: dict[int, list]) -> bytes:
    """Build an XLSX workbook from rows keyed by row number.

    The rows go in the first sheet, stored as ``sheet2.xml``. Odd rows use shared strings, even rows inline strings.
    """
    shared_strings = []

    def render_cell(address: str, value, use_shared: bool) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}" t="{"b" if isinstance(value, bool) else "n"}"><v>{+value}</v></c>'
        if not use_shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{value}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{value[:2]}</t></r><r><t>{value[2:]}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = (
            (f"{chr(65 + col_index)}{row_number}", value)
            for col_index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(render_cell(*item, row_number % 2 == 1) for item in cells)}</row>'

    sheet_data = "".join(render_row(*item) for item in rows.items())
    return build_archive(
        {
            "xl/workbook.xml": '<workbook xmlns:r="r"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": """<Relationships>
                <Relationship Id="a" Type="/worksheet" Target="worksheets/sheet1.xml"/>
                <Relationship Id="b" Type="/worksheet" Target="/xl/worksheets/sheet2.xml"/>
                <Relationship Id="c" Type="/sharedStrings" Target="sharedStrings.xml"/></Relationships>""",
            "xl/worksheets/sheet1.xml": "<worksheet/>",
            "xl/worksheets/sheet2.xml": f'<worksheet xmlns="main"><sheetData>{sheet_data}</sheetData></worksheet>',
            "xl/sharedStrings.xml": f'<sst xmlns="main">{"".join(shared_strings)}</sst>',
        }
    )


def build_polygon_blob(
    polygons: list[list[list[float]]], byte_order: str = "<"
) -> bytes:
    """Encode one polygon as a GeoPackage Polygon, or several as a MultiPolygon. Rings are flat x, y, x, y lists."""

    def pack_wkb_header(geometry_type: int, count: int) -> bytes:
        return struct.pack(f"{byte_order}BII", byte_order == "<", geometry_type, count)

    wkb_polygons = [
        pack_wkb_header(3, len(rings))
        + b"".join(
            struct.pack(f"{byte_order}I{len(ring)}d", len(ring) // 2, *ring)
            for ring in rings
        )
        for rings in polygons
    ]
    header = b"GP\x00\x03" + bytes(4 + 32)
    return header + (
        wkb_polygons[0]
        if len(wkb_polygons) == 1
        else pack_wkb_header(6, len(wkb_polygons)) + b"".join(wkb_polygons)
    )


def build_geopackage(srid: int, **layers: list[dict]) -> bytes:
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute(
            "CREATE TABLE gpkg_spatial_ref_sys (srs_id, organization, organization_coordsys_id)"
        )
        connection.execute(
            "CREATE TABLE gpkg_geometry_columns (table_name, column_name, srs_id)"
        )
        connection.execute(
            "INSERT INTO gpkg_spatial_ref_sys VALUES (100000, 'epsg', ?)", [srid]
        )
        for name, features in layers.items():
            connection.execute(
                "INSERT INTO gpkg_geometry_columns VALUES (?, 'geom', 100000)", [name]
            )
            connection.execute(
                f"CREATE TABLE {name} (fid INTEGER PRIMARY KEY, {', '.join(features[0])})"
            )
            placeholders = ", ".join(f":{field}" for field in features[0])
            connection.executemany(
                f"INSERT INTO {name} VALUES (NULL, {placeholders})", features
            )
        connection.commit()
        return connection.serialize()


def build_shapefile(
    crs_wkt: str, roads: list[tuple[str, list[list[float]]]]
) -> dict[str, bytes]:
    """Build a Latin-1 road Shapefile from (category, lines) pairs and return its files keyed by extension."""
    records = b""
    for record_number, (_, lines) in enumerate(roads, 1):
        coords = sum(lines, [])
        part_offsets = [sum(map(len, lines[:n])) // 2 for n in range(len(lines))]
        shape = struct.pack(
            f"<I32xII{len(lines)}I{len(coords)}d",
            3,
            len(lines),
            len(coords) // 2,
            *part_offsets,
            *coords,
        )
        shape = shape if lines else bytes(4)
        records += struct.pack(">II", record_number, len(shape) // 2) + shape
    dbf_header = struct.pack(
        "<4xIHH20x11sc4xB15xB", len(roads), 65, 31, b"categoria", b"C", 30, 0x0D
    )
    return {
        "shp": struct.pack(">I20xI72x", 9994, 50 + len(records) // 2) + records,
        "dbf": dbf_header
        + "".join(f" {category:30}" for category, _ in roads).encode("latin-1"),
        "prj": crs_wkt.encode(),
        "cpg": b"88591",
    }


def add_shx_index(components: dict[str, bytes]) -> dict[str, bytes]:
    """Return the Shapefile components with an ``shx`` record index added."""
    shp, entries, offset = components["shp"], [], 100
    while offset < len(shp):
        (length,) = struct.unpack_from(">I", shp, offset + 4)
        entries.append(struct.pack(">II", offset // 2, length))
        offset += 8 + 2 * length
    return components | {
        "shx": struct.pack(">I20xI72x", 9994, 50 + 4 * len(entries)) + b"".join(entries)
    }
