"""Shared loader utilities. Each file is either fully loaded or fully rejected, and its status is always reported."""

import sqlite3
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ampatlas.functions.projection import reproject
from ampatlas.operators.joins import lookup_join, repartition_if_needed
from ampatlas.operators.summaries import aggregate
from ampatlas.sources.tables import UNREAD_REASON
from ampatlas.storage.scratch import stage_observed


class Delivery(NamedTuple):
    """The ``rows`` of the accepted files, and all ``files`` with their ``records`` count or rejection ``reason``."""

    rows: DataFrame
    files: DataFrame


class Record(NamedTuple):
    """A record parsed from a binary file. ``shape`` holds polygon rings, or one list of lines, as x, y, x, y, ..."""

    record_no: int
    fields: dict[str, str | None]
    srid: int | None = None
    shape: list | None = None


UNPACKED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "reason": pa.string(),
        "record_no": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "srid": pa.int32(),
        "shape": pa.list_(pa.list_(pa.list_(pa.float64()))),
    }
)
_BATCH_ROWS = 500

# Exceptions that the standard library's readers raise on truncated or corrupt input.
CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    MemoryError,
    BadZipFile,
    ParseError,
    sqlite3.Error,
    struct.error,
    zlib.error,
)


def iter_unpacked_batches(
    sources: Iterable[tuple[str, str | None, Iterable[NamedTuple]]],
    schema: pa.Schema = UNPACKED_SCHEMA,
) -> Iterator[pa.RecordBatch]:
    """Yield Arrow batches from (file name, known error, lazy records) tuples.

    Each file's records are followed by a status row with the failure reason, if any.
    """

    def iter_rows() -> Iterator[dict]:
        for name, reason, records in sources:
            try:
                for record in () if reason else records:
                    yield {"file_name": name, **record._asdict()}
            except CORRUPT_FILE_ERRORS as error:
                reason = f"{type(error).__name__}: {error}"
            yield {"file_name": name, "reason": reason}

    rows = iter_rows()
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def unpack(
    files: DataFrame,
    reader: Callable[..., Iterator[NamedTuple]],
    input_cols: Sequence[str] = ("file_bytes",),
    schema: pa.Schema = UNPACKED_SCHEMA,
) -> DataFrame:
    """Stream the records ``reader`` parses from each row's ``input_cols``, then a status row with any failure reason.

    Binary values are passed as zero-copy views of the Arrow batch.
    """

    def iter_records(values: list[pa.Scalar]) -> Iterator[NamedTuple]:
        yield from reader(*map(_scalar_to_python, values))

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        return iter_unpacked_batches(
            (
                (name.as_py(), reason.as_py(), iter_records(values))
                for name, reason, *values in rows
            ),
            schema,
        )

    reason_expr = f"if({input_cols[0]} IS NULL, {UNREAD_REASON}, NULL) AS reason"
    files = repartition_if_needed(
        files.selectExpr("file_name", reason_expr, *input_cols),
        f"(file_name, length({input_cols[0]}))",
    )
    return files.mapInArrow(unpack_partition, from_arrow_schema(schema))


def _scalar_to_python(value: pa.Scalar):
    is_bytes = (
        isinstance(value, pa.BinaryScalar)
        and not isinstance(value, pa.StringScalar)
        and value.is_valid
    )
    return memoryview(value.as_buffer()).cast("B") if is_bytes else value.as_py()


def drop_failed_files(unpacked: DataFrame, wanted: str = "true") -> Delivery:
    """Drop all records from files that failed partway through, and filter the rest by the ``wanted`` predicate.

    Only the unpacking runs per file. The records are materialised, so casting and reprojection are distributed
    evenly across the cluster even if one file holds most of them.
    """
    unpacked, metrics = stage_observed(
        unpacked, refused="sum(if(reason IS NULL, 0, 16 + octet_length(file_name)))"
    )
    rejected_files = unpacked.where("reason IS NOT NULL").select("file_name")
    records = unpacked.where(f"record_no IS NOT NULL AND {wanted}")
    rows = lookup_join(
        records,
        rejected_files,
        ["file_name"],
        ["record_no"],
        "left_anti",
        metrics["refused"] or 0,
    )
    count_exprs = {
        name: f"if(max(reason) IS NULL, count(record_no) FILTER (WHERE {condition}), 0)"
        for name, condition in (("records", wanted), ("skipped", f"NOT ({wanted})"))
    }
    range_exprs = {"first_no": "min(record_no)", "last_no": "max(record_no)"}
    return Delivery(
        rows,
        aggregate(
            unpacked, ["file_name"], **count_exprs, reason="max(reason)", **range_exprs
        ),
    )


def shape_in_metres() -> str:
    """Return a SQL expression that converts ``shape`` to polygons of points in the common coordinate system."""
    xs = "filter(flat, (value, i) -> i % 2 = 0)"
    points = f"transform({xs}, (x, i) -> named_struct('x', x, 'y', flat[2 * i + 1]))"
    return f"transform(shape, part -> transform(part, flat -> {reproject(points, 'srid')}))"
