"""Tests for files that are split across tasks, very wide or unusually named. All input files are synthetic."""

import csv
import io
import random
import sqlite3
from contextlib import closing
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from ampatlas.plans import ingest
from ampatlas.sources import geopackages, shapefile_source
from ampatlas.sources.csv_blocks import read_records
from ampatlas.sources.geopackage_source import Layer, open_geopackage
from ampatlas.sources.shapefiles import FIRST_RECORD_POSITION, RecordPosition
from ampatlas.sources.tables import MAX_FILE_LENGTH_KEY
from tests.helpers import assert_same_rows, by_key, column, make_df, rows_of
from tests.made_up_files import (
    VALID_SESSION_FIELDS,
    build_archive,
    build_geopackage,
    build_polygon_blob,
    build_session_csv,
    build_shapefile,
    add_shx_index,
)


def session_with_block_size(spark, block_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    return session


def make_polygon_features(count: int) -> list[dict]:
    return [
        {"geom": build_polygon_blob([[[n, 0.0, n + 1, 0.0, n, 1.0, n, 0.0]]]), "ID": n}
        for n in range(count)
    ]


def execute_geopackage_sql(gpkg_bytes: bytes, statement: str) -> bytes:
    with closing(sqlite3.connect(":memory:", autocommit=True)) as conn:
        conn.deserialize(gpkg_bytes)
        conn.execute(statement)
        return conn.serialize()


def test_id_ranges_are_balanced_despite_id_gaps():
    sparse_gpkg = execute_geopackage_sql(
        build_geopackage(3763, cover=make_polygon_features(2000)),
        "UPDATE cover SET fid = fid + 1e15 WHERE fid > 1000",
    )
    with closing(open_geopackage(memoryview(sparse_gpkg))) as conn:
        layer = Layer(conn, None)
        assert [
            len(list(layer.features(id_range))) for id_range in layer.id_ranges(8)
        ] == [250] * 8
        assert len(layer.id_ranges(10**6)) == 2000


def test_geopackage_split_read_matches_full_read_and_rejects_entire_corrupt_files(
    spark, deliver
):
    large = build_geopackage(3763, cover=make_polygon_features(3000))
    small = build_geopackage(3763, cover=make_polygon_features(2))
    valid_files = {
        "large?#%20.GPKG": large,
        "small.gpkg": small,
        "none.gpkg": execute_geopackage_sql(large, "DELETE FROM cover"),
    }
    invalid_files = {
        "late_fault.gpkg": execute_geopackage_sql(
            large, "UPDATE cover SET geom = substr(geom, 1, 60) WHERE fid = 2900"
        ),
        "garbled.gpkg": large[:200_000] + bytes(20_000) + large[220_000:],
        "cut.gpkg": large[:300_000],
        "no_column_name.gpkg": execute_geopackage_sql(
            large, "UPDATE gpkg_geometry_columns SET column_name = NULL"
        ),
        "wrong_column.gpkg": execute_geopackage_sql(
            small, "UPDATE gpkg_geometry_columns SET column_name = 'shape'"
        ),
        "number.gpkg": execute_geopackage_sql(small, "UPDATE cover SET geom = 7"),
        "void.gpkg": b"",
    }
    session = session_with_block_size(spark, 150_000)
    folder = deliver(valid_files | invalid_files)
    session.conf.set(MAX_FILE_LENGTH_KEY, len(small))
    split_read = geopackages.read_land_cover_folder(session, folder, "cover")
    full_read = geopackages.read_land_cover(
        make_df(spark, "census_files", list((valid_files | invalid_files).items())),
        "cover",
    )
    assert_same_rows(split_read.rows, full_read.rows)
    file_report = by_key(split_read.files, "file_name")
    assert [file_report[name]["records"] for name in valid_files] == [3000, 2, 0]
    assert {name for name, row in file_report.items() if row["reason"]} == set(
        invalid_files
    )

    source_df = session.read.load(
        folder, "geopackage", layer="cover", max_range_bytes=150_000
    )
    assert (
        source_df.filter("file_name LIKE 'large%'")
        .select(spark_partition_id())
        .distinct()
        .count()
        >= 3
    )


def build_road_shapefile(count: int, long_from: int = 1000) -> dict[str, bytes]:
    """Build a shapefile of numbered roads. Every tenth has no geometry; those after `long_from` have more vertices."""
    lines = (
        [[0.0, float(n)] * (40 if n > long_from else 2)] if n % 10 else []
        for n in range(1, count + 1)
    )
    roads = [(str(n), line) for n, line in enumerate(lines, 1)]
    return add_shx_index(build_shapefile('PROJCS["ETRS_1989_Portugal_TM06"]', roads))


def flatten_shapefile_parts(**parts_by_stem: dict[str, bytes]) -> dict[str, bytes]:
    return {
        f"{stem}.{ext}": data
        for stem, parts in parts_by_stem.items()
        for ext, data in parts.items()
    }


def test_shapefile_splits_are_balanced_by_size_and_preserve_records(deliver):
    shapefile = build_road_shapefile(1200)
    part_paths = {
        path.suffix[1:]: path
        for path in Path(deliver(flatten_shapefile_parts(roads=shapefile))).iterdir()
    }
    boundaries = [
        FIRST_RECORD_POSITION,
        *shapefile_source.compute_split_points(part_paths, 4),
        RecordPosition(1201, len(shapefile["shp"])),
    ]
    sizes = [
        end.offset - start.offset + 31 * (end.record_no - start.record_no)
        for start, end in pairwise(boundaries)
    ]
    assert sizes == pytest.approx([sum(sizes) / 4] * 4, rel=0.02)
    for num_splits in (1, 2, 7, 10**6):
        ranges = pairwise(
            [
                FIRST_RECORD_POSITION,
                *shapefile_source.compute_split_points(part_paths, num_splits),
                None,
            ]
        )
        records = [
            record
            for boundaries in ranges
            for record in shapefile_source.read_records(part_paths, *boundaries)
        ]
        assert [
            (r.record_no, r.fields["categoria"], r.shape and r.shape[0][0][1])
            for r in records
        ] == [(n, str(n), n if n % 10 else None) for n in range(1, 1201)]


def test_shapefile_in_place_read_matches_full_read_regardless_of_index(
    spark, deliver, monkeypatch
):
    large = build_road_shapefile(1200)
    other = build_road_shapefile(1100, long_from=3)
    valid_files = {
        "large": large,
        "capitals": {ext.upper(): data for ext, data in large.items()},
        "stale_index": large | {"shx": other["shx"]},
        "noisy_index": large | {"shx": random.Random(1).randbytes(5000)},
        "void_index": large | {"shx": b""},
        "no_index": {ext: data for ext, data in large.items() if ext != "shx"},
    }
    invalid_files = {
        "cut": large | {"shp": large["shp"][:-40]},
        "overlong": large | {"shp": large["shp"] + b"x"},
        "garbled": large
        | {"shp": large["shp"][:100_000] + b"\xff" * 2000 + large["shp"][102_000:]},
        "few_fields": large | {"dbf": other["dbf"]},
        "many_fields": other | {"dbf": large["dbf"]},
        "foreign": large | {"prj": b'GEOGCS["Any",AUTHORITY["EPSG","2154"]]'},
        "only_index": {"shx": large["shx"]},
    }
    folder = deliver(
        flatten_shapefile_parts(
            **valid_files, **invalid_files, none=build_road_shapefile(0)
        )
        | {
            "small.zip": build_archive(
                flatten_shapefile_parts(a=build_road_shapefile(3))
            )
        }
    )
    session = session_with_block_size(spark, 70_000)
    session.conf.set(MAX_FILE_LENGTH_KEY, 5000)
    in_place_read = ingest.read_folder(session, "roads", folder)
    monkeypatch.setattr(shapefile_source, "mounted_path", lambda *_: None)
    full_read = ingest.read_folder(spark, "roads", folder)
    assert_same_rows(in_place_read.rows, full_read.rows)
    for file_report in (in_place_read.files, full_read.files):
        assert {
            row.file_name: bool(row.reason) or (row.records, row.skipped)
            for row in file_report.collect()
        } == (
            {f"{stem}.shp": (1080, 120) for stem in valid_files}
            | {f"{stem}.shp": True for stem in invalid_files}
            | {"none.shp": (0, 0), "small.zip": (3, 0)}
        )

    source_df = session.read.load(folder, "shapefile", max_range_bytes=70_000)
    assert (
        source_df.filter("file_name = 'large.shp'")
        .select(spark_partition_id())
        .distinct()
        .count()
        >= 3
    )


def test_records_with_mixed_line_endings_match_csv_module(spark, deliver):
    rng = random.Random(1)
    tokens = ["a", "b", ",", ",", '"', '""', ',"', '",', "\n", "\n", "\r\n", "\r"]
    texts = {
        f"{number}.csv": "h\n" + "".join(rng.choices(tokens, k=400))
        for number in range(6)
    }
    texts["long.csv"] = 'h\r\n1,"' + "line\r\n\r\n" * 60 + '"\r\n2\r\n'
    texts["plain.csv"] = "h\n" + 'a,"b"\r\n\n' * 40
    texts = {name: f"{text}end" for name, text in texts.items()}
    folder = deliver({name: text.encode() for name, text in texts.items()})
    files_df, records_df = read_records(
        session_with_block_size(spark, 100), folder, "*"
    )
    assert {tuple(row) for row in files_df.collect()} == {
        (name, "h", None) for name in texts
    }
    actual = {
        key: next(csv.reader([row["record"]]))
        for key, row in by_key(records_df, "file_name", "record_no").items()
    }
    assert actual == {
        (name, record_no): fields
        for name, text in texts.items()
        for record_no, fields in enumerate(
            list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]
        )
    }


def test_only_multiline_blocks_are_regrouped_and_oversized_record_rejects_only_its_file(
    spark, deliver, staged
):
    lines = b"".join(b"%d,plain\n" % number for number in range(1000))
    session = session_with_block_size(spark, 2500)
    session.conf.set(MAX_FILE_LENGTH_KEY, 500)
    folder = deliver(
        {
            "one.csv": lines + b'"two\nlines"\n' + lines,
            "endless.csv": b'h\n"' + lines[:600],
        }
    )
    files_df, records_df = read_records(session, folder, "*")
    assert column(files_df, "file_name", "fault") == {
        "one.csv": None,
        "endless.csv": "a record is too large to read",
    }
    assert (
        column(records_df, "record_no", "record")[999] == '"two\nlines"'
        and records_df.count() == 2000
    )
    assert max(table.rows for table in staged if "starts" in table.columns) < 400


def test_load_reports_every_file_including_wide_and_unusually_named(
    spark, deliver, tmp_path
):
    headers = [f"extra {number}" for number in range(1500)]
    headers[100:1150:50] = reversed(VALID_SESSION_FIELDS)
    wide_csv = build_session_csv(
        {"cdr_id": '"a,""b""\nc"', "extra 3": '"x,y"', "evse_id": ""}, headings=headers
    )
    files = {
        "A-2024-01.CSV": wide_csv,
        "cut-2024-01.csv": wide_csv[:-1500],
        "c-2024-03.txt": build_session_csv({}),
    }
    folder = deliver(files)
    ingest.load_folders(spark, {"sessions": folder}, tmp_path)
    for late_file in ("2024-04.csv", "_notes"):
        open(f"{folder}/{late_file}", "x").close()
    file_report = by_key(
        ingest.load_folders(spark, {"sessions": folder}, tmp_path), "file_name"
    )
    assert {
        name: row["reason"] or row["stored_rows"] for name, row in file_report.items()
    } == {
        "A-2024-01.CSV": 1,
        "cut-2024-01.csv": "bad amount in total_energy",
        "c-2024-03.txt": "the name does not end in .csv",
        "2024-04.csv": "no header",
        "_notes": "the name does not end in .csv",
    }
    (row,) = rows_of(ingest.raw_sessions_table(spark, tmp_path).read())
    assert (row["cdr_id"], row["evse_id"], row["party_id"], row["total_energy"]) == (
        'a,"b"\nc',
        "",
        "text",
        1.5,
    )
