"""Read asset registry rows from XLSX workbooks."""

import io
import posixpath
from collections.abc import Iterator
from functools import reduce
from xml.etree import ElementTree
from zipfile import ZipFile

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ampatlas.errors import RefusedFile
from ampatlas.functions.parsing import BYTE_ORDER_MARK, to_number
from ampatlas.functions.projection import project_points
from ampatlas.schemas import SCHEMAS
from ampatlas.sources.deliveries import Delivery, Record, drop_failed_files, unpack

# Registry columns whose workbook header differs from the column name.
_COLUMN_HEADERS = {
    "id_charging_station": "location_uid",
    "station_name": "name",
    "state_name": "state",
    "evse_status": "status",
    "connector_standard": "standard",
    "connector_format": "format",
}


def _elements(workbook: ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """Stream the XML elements with the given tag, to avoid loading a large sheet's full tree into memory."""
    with workbook.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(element: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )


def _read_first_sheet_and_shared_strings(workbook: ZipFile) -> tuple[str, list[str]]:
    relationships = [
        dict(rel.attrib)
        for rel in _elements(workbook, "xl/_rels/workbook.xml.rels", "Relationship")
    ]
    part_by_id = {
        rel["Id"]: posixpath.normpath(posixpath.join("/xl", rel["Target"]))[1:]
        for rel in relationships
    }
    sheets = [
        dict(sheet.attrib) for sheet in _elements(workbook, "xl/workbook.xml", "sheet")
    ]
    (sheet_rel_id,) = (
        value for name, value in sheets[0].items() if name.endswith("}id")
    )
    string_parts = (
        part_by_id[rel["Id"]]
        for rel in relationships
        if rel["Type"].endswith("/sharedStrings")
    )
    return part_by_id[sheet_rel_id], [
        _extract_text(item)
        for part in string_parts
        for item in _elements(workbook, part, "si")
    ]


def _cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    value = cell.findtext("{*}v")
    inline_string = cell.find("{*}is")
    if inline_string is not None:
        return _extract_text(inline_string)
    if not value or cell_type == "e":
        return None
    return shared_strings[int(value)] if cell_type == "s" else value


def _iter_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> Iterator[tuple[int, str]]:
    """Yield (column number, value) for each non-empty cell. A cell without a reference takes the next column."""
    column = 0
    for cell in row.findall("{*}c"):
        column_letters = cell.get("r", "").rstrip("0123456789")
        column = (
            reduce(lambda acc, letter: 26 * acc + ord(letter) - 64, column_letters, 0)
            or column + 1
        )
        if (value := _cell_value(cell, shared_strings)) is not None:
            yield column, value


def read_sheet(data: memoryview) -> Iterator[Record]:
    """Yield the non-empty rows of the first sheet, with string values keyed by the headers in row 1."""
    with ZipFile(io.BytesIO(data)) as workbook:
        sheet_path, shared_strings = _read_first_sheet_and_shared_strings(workbook)
        row_no, headers = 0, {}
        for row in _elements(workbook, sheet_path, "row"):
            row_no, cells = int(row.get("r", row_no + 1)), dict(
                _iter_cells(row, shared_strings)
            )
            if row_no == 1:
                headers = {
                    column: name.replace(BYTE_ORDER_MARK, "").strip()
                    for column, name in cells.items()
                }
            elif cells:
                yield Record(
                    row_no,
                    {name: cells.get(column) for column, name in headers.items()},
                )
        if not headers:
            raise RefusedFile("the first sheet has no headings in row 1")


def _cast_expr(name: str, data_type: str) -> str:
    field_expr = f"fields['{_COLUMN_HEADERS.get(name, name)}']"
    if name == "parking_type":
        return f"nullif({field_expr}, 'NaN')"
    # Values in integer columns may have a fractional part, which is truncated.
    return f"try_cast({to_number(field_expr) if data_type in ('int', 'double') else field_expr} AS {data_type})"


def read_registry(files: DataFrame) -> Delivery:
    """Read all registry columns except ``asset_id``, plus ``file_name``, ``sheet_row`` and projected ``x``, ``y``."""
    records, file_audit = drop_failed_files(unpack(files, read_sheet))
    columns = (
        f"{_cast_expr(field.name, field.dataType.simpleString())} AS {field.name}"
        for field in StructType.fromDDL(SCHEMAS["asset_registry"])
        if field.name != "asset_id"
    )
    rows = records.selectExpr("file_name", "int(record_no) AS sheet_row", *columns)
    return Delivery(project_points(rows), file_audit)
