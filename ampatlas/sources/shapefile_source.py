"""Spark data sources that read unzipped Shapefiles in place from a mounted folder, splitting large ones across tasks.

The ``.shx`` index holds each record's offset in the ``.shp``, and ``.dbf`` records have a fixed length, so a task can
seek to its records in both files and decode them without a shuffle. The index is only a hint: split points are
validated against the ``.shp`` and skipped on a mismatch, so a stale or corrupt index does not affect the output.

A Shapefile without an index must be scanned sequentially. One task per part streams out ranges of raw records,
which are then decoded in parallel, as for ZIP archives.
"""

import struct
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import IO

from pyspark.sql import SparkSession

from ampatlas.errors import RefusedFile
from ampatlas.sources import shapefiles
from ampatlas.sources.deliveries import CORRUPT_FILE_ERRORS, Delivery, Record
from ampatlas.sources.mounted import MountedFile, MountedSource, ReadTask, mounted_path
from ampatlas.sources.shapefiles import (
    FIRST_RECORD_POSITION,
    PARTS,
    REQUIRED_PARTS,
    RecordPosition,
    RawRange,
    split_part,
    read_range,
)
from ampatlas.sources.tables import extension_glob, list_files, read_files

INDEX_EXTENSION = "shx"

# Struct format shared by .shx entries (offset, length) and .shp record headers (record number, length).
# Offsets and lengths are in 16-bit words.
_PAIR, _PAIR_BYTES = ">II", 8

# The component files of one Shapefile, keyed by lowercase extension.
Parts = dict[str, Path]


def _group_shapefile_parts(folder: Path) -> dict[str, Parts]:
    """Group component files by stem, keyed by the ``.shp`` file name even if that file is missing."""
    parts_by_name = defaultdict(dict)
    for path in sorted(filter(Path.is_file, folder.glob("*.*"))):
        stem, _, extension = path.name.rpartition(".")
        if extension.lower() in (*PARTS, INDEX_EXTENSION):
            parts_by_name[f"{stem}.shp"][extension.lower()] = path
    return parts_by_name


def _read_pair_at(stream: IO[bytes], offset: int) -> tuple[int, int]:
    stream.seek(offset)
    return struct.unpack(_PAIR, stream.read(_PAIR_BYTES))


def compute_split_points(parts: Parts, count: int) -> list[RecordPosition]:
    """Return the record positions that split a Shapefile into at most ``count`` ranges of similar byte size."""
    shp_bytes, dbf_bytes, index_bytes = (
        parts[part].stat().st_size for part in ("shp", "dbf", INDEX_EXTENSION)
    )
    num_records = (index_bytes - FIRST_RECORD_POSITION.offset) // _PAIR_BYTES
    splits = [FIRST_RECORD_POSITION]
    with parts[INDEX_EXTENSION].open("rb") as shx, parts["shp"].open("rb") as shp:

        def read_index_entry(record_index: int) -> tuple[int, int]:
            return _read_pair_at(
                shx, FIRST_RECORD_POSITION.offset + record_index * _PAIR_BYTES
            )

        def byte_fraction_before(record_index: int) -> float:
            return (
                2 * read_index_entry(record_index)[0]
                + dbf_bytes * record_index / num_records
            ) / (shp_bytes + dbf_bytes + 1)

        for split_no in range(1, min(count, num_records)):
            record_index = bisect_left(
                range(num_records - 1),
                split_no / min(count, num_records),
                key=byte_fraction_before,
            )
            offset, length = read_index_entry(record_index)
            split = RecordPosition(record_index + 1, 2 * offset)
            in_bounds = (
                splits[-1].record_no < split.record_no
                and splits[-1].offset < split.offset <= shp_bytes - _PAIR_BYTES
            )
            if in_bounds and _read_pair_at(shp, split.offset) == (
                split.record_no,
                length,
            ):
                splits.append(split)
    return splits[1:]


def read_records(
    parts: Parts,
    start: RecordPosition = FIRST_RECORD_POSITION,
    end: RecordPosition | None = None,
) -> Iterator[Record]:
    """Yield the records from ``start`` (inclusive) to ``end`` (exclusive)."""
    if missing := [part for part in REQUIRED_PARTS if part not in parts]:
        raise RefusedFile(f"no .{missing[0]} part")
    metadata = [
        parts[part].read_text("latin-1") if part in parts else ""
        for part in ("prj", "cpg")
    ]
    with parts["shp"].open("rb") as shp, parts["dbf"].open("rb") as dbf:
        for shp_range, dbf_range in zip(
            split_part(shp, "shp", start, end),
            split_part(dbf, "dbf", start, end),
            strict=True,
        ):
            yield from read_range(
                memoryview(shp_range.content),
                memoryview(dbf_range.content),
                shp_range.first_no,
                *metadata,
            )


def _plan_range_reads(parts: Parts, count: int) -> list[ReadTask]:
    """Plan one read per record range. A Shapefile that cannot be split gets a single read, which reports any error."""
    splits = []
    if count > 1:
        with suppress(*CORRUPT_FILE_ERRORS):
            splits = compute_split_points(parts, count)
    return [
        partial(read_records, parts, start, end)
        for start, end in pairwise([FIRST_RECORD_POSITION, *splits, None])
    ]


def _read_raw_ranges(path: Path, part: str) -> Iterator[RawRange]:
    with path.open("rb") as stream:
        yield from split_part(stream, part)


class IndexedShapefileSource(MountedSource):
    """The ``shapefile`` format: reads the records of every indexed Shapefile in a folder."""

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def files(self, folder: Path) -> list[MountedFile]:
        return [
            MountedFile(
                name,
                sum(path.stat().st_size for path in parts.values()),
                partial(_plan_range_reads, parts),
            )
            for name, parts in _group_shapefile_parts(folder).items()
            if INDEX_EXTENSION in parts
        ]


class ShapefilePartSource(MountedSource):
    """The ``shapefile_parts`` format: reads the raw ranges of every unindexed Shapefile in a folder."""

    rows = shapefiles.RAW_RANGE_SCHEMA

    @classmethod
    def name(cls) -> str:
        return "shapefile_parts"

    def files(self, folder: Path) -> list[MountedFile]:
        def to_unsplittable_file(name: str, part: str, path: Path) -> MountedFile:
            return MountedFile(
                name,
                path.stat().st_size,
                lambda _: [partial(_read_raw_ranges, path, part)],
            )

        unindexed = {
            name: parts
            for name, parts in _group_shapefile_parts(folder).items()
            if INDEX_EXTENSION not in parts
        }
        return [
            to_unsplittable_file(name, *entry)
            for name, parts in unindexed.items()
            for entry in parts.items()
        ]


def read_road_folder(spark: SparkSession, folder: str) -> Delivery:
    """Like ``read_roads``, for a folder of zipped and unzipped Shapefiles. Fetches whole files if it is not mounted."""
    path = mounted_path(spark, folder)
    archives = read_files(spark, folder, extension_glob("zip"))
    if path is None:
        # Index contents are not needed here, but an orphaned index must still appear in the file audit.
        indexes = list_files(spark, folder, extension_glob(INDEX_EXTENSION)).selectExpr(
            "file_name", "binary('')"
        )
        return shapefiles.read_roads(
            archives, read_files(spark, folder, extension_glob(*PARTS)).union(indexes)
        )
    scanned_records = shapefiles.decode_ranges(
        shapefiles.split_archives(archives).union(ShapefilePartSource.load(spark, path))
    )
    return shapefiles.to_road_delivery(
        scanned_records.unionByName(IndexedShapefileSource.load(spark, path))
    )
