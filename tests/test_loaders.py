"""Tests for the source file loaders. The corrupt input files are synthetic."""

import csv
import io
import re
import sqlite3
import struct
from collections import Counter
from contextlib import closing, suppress
from datetime import date, datetime
from decimal import Decimal
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq
import pytest

from ampatlas.functions.parsing import BYTE_ORDER_MARK, csv_fields
from ampatlas.plans import ingest
from ampatlas.schemas import SESSION_AMOUNTS, SESSION_TIMES
from ampatlas.sources import geopackages, session_files, shapefiles
from ampatlas.sources.tables import MAX_FILE_LENGTH_KEY, read_files, read_table
from ampatlas.storage.store import StoredTable
from tests import brute_force
from tests.helpers import assert_same_rows, by_key, column, make_df, path, rows_of
from tests.made_up_files import (
    VALID_SESSION_FIELDS,
    build_archive,
    build_geopackage,
    build_polygon_blob,
    build_session_csv,
    build_shapefile,
    build_workbook,
)

TRIANGLE = [0.0, 0.0, 9.0, 0.0, 0.0, 9.0, 0.0, 0.0]
TRIANGLE_IN_DEGREES = [-8.0, 40.0, -8.1, 40.0, -8.0, 40.1, -8.0, 40.0]


def read_rejection_reasons(spark, target_dir, table_name: str) -> dict:
    return column(
        StoredTable(spark, f"{target_dir}/{table_name}_deliveries").read(),
        "file_name",
        "reason",
    )


def test_session_files_are_cast_to_schema_or_rejected_entirely(
    spark, deliver, tmp_path
):
    reordered_headers = [
        f'{BYTE_ORDER_MARK}"extra"',
        *(f" {header} " for header in reversed(VALID_SESSION_FIELDS)),
    ]
    quoted_row = {
        "cdr_id": '"a,""b""\r\nc"',
        "cdr_token_uid": "",
        "total_time": " 15e-1 ",
        "dt_crtd": "2024-02-30 10:00:00",
    }
    unescaped_quote_row = {
        "cdr_id": 'say "hi',
        "start_date_time": "2024-03-31T01:30:00.25+01:00",
        "dt_crtd": "2024",
    }
    invalid_files = {
        "2024-01 comma.csv": build_session_csv({}, {"total_energy": '"1,5"'}),
        "2024-01 large.csv": build_session_csv({"energia_ponta": "1000000"}),
        "2024-01 cut.csv": build_session_csv({}, {})[:-30],
        "2024-01 column.csv": build_session_csv(
            {}, headings=list(VALID_SESSION_FIELDS)[1:]
        ),
        "2024-01 bytes.csv": build_session_csv({}) + b"\xff",
        "2024-01 blank.csv": b"\r\n",
        "2024-01 void.csv": b"",
        "undated.csv": build_session_csv({}),
        "2024-01 wide.csv": b"," * 5000,
        "_2024-01.csv": build_session_csv({}),
    }
    valid_files = {
        "2024-01.csv": build_session_csv(
            quoted_row,
            unescaped_quote_row,
            headings=reordered_headers,
            line_end="\r\n\r\n",
        ),
        "2024-02.csv": build_session_csv(),
    }
    first, second = (
        ingest.load_sessions(spark, deliver(valid_files | invalid_files), tmp_path)
        .orderBy("record_id")
        .collect()
    )
    assert (first.cdr_id, first.token_uid) == ('a,"b"\r\nc', "")
    assert (first.total_duration, first.dt_crtd) == (Decimal("1.5"), None)
    assert (second.cdr_id, second.source_month, second.dt_crtd) == (
        'say "hi',
        date(2024, 1, 1),
        None,
    )
    assert (second.start_date_time, second.start_clock) == (
        datetime(2024, 3, 31, 1, 30, 0, 250_000),
        "01:30:00",
    )
    reasons = [
        f"bad amount in {name}"
        for name in ("total_energy", "energia_ponta", "total_energia_total_periodo")
    ]
    reasons += [
        "no column cdr_id",
        "not UTF-8",
        "no header",
        "no header",
        "no month in the file name",
        "no column cdr_id",
    ]
    reasons += ["Spark reads no file whose name starts with _ or ."]
    assert read_rejection_reasons(spark, tmp_path, "charge_sessions") == dict.fromkeys(
        valid_files
    ) | dict(zip(invalid_files, reasons))


def test_reload_overwrites_only_the_delivered_month(spark, deliver, tmp_path):
    ingest.load_sessions(
        spark,
        deliver(
            {
                "2024-01.csv": build_session_csv({}, {}),
                "2024-02.csv": build_session_csv({}),
            }
        ),
        tmp_path,
    )
    ingest.load_sessions(
        spark,
        deliver({"fixed.csv": build_session_csv({"cdr_id": "new"})}),
        tmp_path,
        date(2024, 1, 1),
    )
    sessions_df = read_table(spark, tmp_path, "charge_sessions")
    assert column(sessions_df, "source_month", "cdr_id") == {
        date(2024, 1, 1): "new",
        date(2024, 2, 1): "text",
    }


def test_block_read_matches_full_read_on_rows_ids_and_file_report(spark, deliver):
    records = [{"cdr_id": f'"{number}, quoted"'} for number in range(300)]
    files = {
        "2024-01 a+b.csv": BYTE_ORDER_MARK.encode()
        + build_session_csv(*records, line_end="\r\n \r\n"),
        "2024-01 blank.csv": b"\n" * 50_000,
        "2024-01 late header.csv": f"{BYTE_ORDER_MARK}\n".encode()
        + build_session_csv({}),
        "2024-01 lines.csv": build_session_csv(*records, {"cdr_id": '"two\nlines"'}),
        "2024-01 spoilt.csv": build_session_csv(*records, {"total_time": "n/d"}),
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    split_files = session_files.split_folder(session, deliver(files))
    partition_ids_df = split_files.records.filter(
        "file_name = '2024-01 a+b.csv'"
    ).selectExpr("spark_partition_id()")
    assert partition_ids_df.distinct().count() > 1

    files_df = make_df(
        spark,
        "session_files",
        [(name, date(2024, 1, 1), data) for name, data in files.items()],
    )
    block_read, full_read = map(
        session_files.read_sessions,
        (split_files, session_files.split_records(files_df)),
    )
    assert_same_rows(block_read.files, full_read.files)
    assert_same_rows(block_read.rows, full_read.rows)
    ids = [f"{number}, quoted" for number in range(300)]
    assert [row.cdr_id for row in full_read.rows.orderBy("record_id").collect()] == [
        *ids,
        "text",
        *ids,
        "two\nlines",
    ]


def test_field_splitting_matches_csv_module(spark):
    records = [
        "a",
        ",",
        "a,,c",
        '"",x',
        ' a ,"b ""c"" ,\n", d\\',
        '"""a"""',
        "#a,b",
        "a,b,c,d,e,f",
        "a,b,c,d",
        'a"b,c',
    ]
    records += ['a,"cut', 'a,"', "\0a,\0,b", '"a\r\n",\t']
    df = make_df(spark, "record string", [(record,) for record in records])
    actual = column(
        df.selectExpr("record", f"{csv_fields('record', 4)} AS fields"),
        "record",
        "fields",
    )
    assert actual == {record: next(csv.reader([record]))[:4] for record in records}


def test_rejects_oversized_file_and_loads_the_rest(spark, deliver, tmp_path):
    features = [{"geom": build_polygon_blob([[TRIANGLE]])}]
    files = {
        "small.gpkg": build_geopackage(3763, cover=features),
        "large.gpkg": build_geopackage(3763, cover=features * 1000),
    }
    session = spark.newSession()
    session.conf.set(MAX_FILE_LENGTH_KEY, len(files["small.gpkg"]))
    land_cover_df, file_report = geopackages.read_land_cover(
        read_files(session, deliver(files), "*.gpkg"), "cover"
    )
    assert land_cover_df.count() == 1
    assert column(file_report, "file_name", "reason") == {
        "small.gpkg": None,
        "large.gpkg": "too large to read",
    }


def test_session_table_matches_csv_module(results, rough_dir):
    def parse_field(name: str, text: str):
        if name in SESSION_TIMES:
            with suppress(ValueError):
                return datetime.fromisoformat(text).replace(tzinfo=None)
            return None
        return (
            Decimal(text).quantize(Decimal("1e-15"))
            if name in SESSION_AMOUNTS
            else text
        )

    expected = []
    headers = session_files.COLUMN_HEADERS
    for file in rows_of(pq.read_table(f"{rough_dir}/session_files.parquet")):
        reader = csv.DictReader(
            io.StringIO(file["file_bytes"].decode("utf-8-sig"), newline="")
        )
        reader.fieldnames = [name.strip() for name in reader.fieldnames]
        try:
            expected += [
                {
                    name: parse_field(name, row[header])
                    for name, header in headers.items()
                }
                for row in reader
            ]
        except (ArithmeticError, KeyError, TypeError):
            continue
    loaded = results["load_session_files"].rename_columns(
        {"station_id": "id_charging_station"}
    )
    assert_same_rows(loaded.select(list(headers)), expected)


def test_census_table_matches_reference_parser(results, rough_dir):
    expected = []
    for file in rows_of(pq.read_table(f"{rough_dir}/census_files.parquet")):
        for line in file["file_bytes"].splitlines()[12:]:
            _, place, *fields = (line.decode("latin-1") + ";" * 14).split(";")
            raw_counts = ["".join(field.split()) for field in fields[:12]]
            if ":" in place:
                code_and_name = map(str.strip, place.split(":", 1))
                counts = (
                    int(count) if re.fullmatch(r"-?\d+", count) else None
                    for count in raw_counts
                )
                expected.append((file["file_name"], *code_and_name, *counts))
    loaded = results["load_census_files"]
    assert_same_rows(loaded, [dict(zip(loaded.column_names, row)) for row in expected])


def test_census_skips_preamble_and_footer_and_nulls_invalid_counts(
    spark, deliver, tmp_path
):
    preamble = [";Note: no place"] * 12
    lines = [
        *preamble,
        "2021;0603 : Évora: sul;1\xa0234;2 147 483 648;1.0;-7",
        "Source: none;",
        ";7:Short",
    ]
    loaded = ingest.load_census(
        spark, deliver({"a.csv": "\r\n".join(lines).encode("latin-1")}), tmp_path
    )
    assert [tuple(row)[3:10] for row in loaded.orderBy("census_id").collect()] == [
        ("0603", "Évora: sul", 1234, None, None, -7, None),
        ("7", "Short", None, None, None, None, None),
    ]


def test_workbooks_are_loaded_then_upserted_by_station(spark, deliver, tmp_path):
    shared_columns = ["parking_type", "publish", "max_electric_power", "latitude"]
    headers = [f"{BYTE_ORDER_MARK}location_uid", " name ", *shared_columns, "longitude"]
    complete_row = ["A", " Largo ", "NaN", True, 7400.9, " 40.0 ", -8.0]
    sparse_row = ["B", None, None, False, None, "nan", -8]
    workbook = build_workbook({1: headers, 2: complete_row, 3: [], 5: sparse_row})
    loaded = ingest.load_registry(
        spark, deliver({"1.xlsx": workbook, "2.xlsx": workbook[:-40]}), tmp_path
    )
    selected_columns = [
        "sheet_row",
        "id_charging_station",
        "station_name",
        *shared_columns,
        "x",
        "y",
    ]
    assert list(
        map(tuple, loaded.orderBy("asset_id").select(selected_columns).collect())
    ) == [
        pytest.approx(
            (
                2,
                "A",
                " Largo ",
                None,
                True,
                7400,
                40.0,
                *brute_force.project(-8.0, 40.0),
            )
        ),
        (5, "B", None, None, False, None, None, None, None),
    ]
    rejection_reason = "BadZipFile: File is not a zip file"
    assert read_rejection_reasons(spark, tmp_path, "asset_registry") == {
        "1.xlsx": None,
        "2.xlsx": rejection_reason,
    }

    older_sheet = {1: headers, 2: ["B", "old"], 3: ["C", "old"]}
    newer_sheet = {1: headers, 2: ["B", "new"], 3: [None, "new"]}
    updates_dir = deliver(
        {"3.xlsx": build_workbook(older_sheet), "4.xlsx": build_workbook(newer_sheet)}
    )
    upserted_rows = rows_of(ingest.update_registry(spark, updates_dir, tmp_path))
    assert column(upserted_rows, "id_charging_station", "station_name") == {
        "A": " Largo ",
        "B": "new",
        "C": "old",
    }
    assert by_key(
        ingest.update_registry(spark, updates_dir, tmp_path), "asset_id"
    ) == by_key(upserted_rows, "asset_id")


def test_loads_boundaries_in_both_byte_orders_and_coordinate_systems(
    spark, deliver, tmp_path
):
    projected_features = [
        {
            "geom": build_polygon_blob([[TRIANGLE, TRIANGLE], [TRIANGLE]], ">"),
            "dtmn": "0101",
            "area_ha": 0.25,
        },
        {"geom": None, "dtmn": "0102", "area_ha": None},
    ]
    geographic_features = [
        {"geom": build_polygon_blob([[TRIANGLE_IN_DEGREES]]), "dtmn": "0201"}
    ]
    files = {
        "a.gpkg": build_geopackage(3763, any_name=projected_features),
        "b.gpkg": build_geopackage(4258, limits=geographic_features),
        "foreign.gpkg": build_geopackage(25829, limits=geographic_features),
        "cut.gpkg": build_geopackage(3763, limits=projected_features)[:5000],
        "late_fault.gpkg": build_geopackage(
            3763,
            limits=[
                *projected_features,
                projected_features[0] | {"geom": build_polygon_blob([[TRIANGLE]])[:-8]},
            ],
        ),
    }
    ingest.load_boundaries(spark, deliver(files), tmp_path)
    loaded = by_key(read_table(spark, tmp_path, "municipalities"), "dtmn")
    assert (loaded["0101"]["geom"], loaded["0101"]["area_ha"]) == (
        [[path(*TRIANGLE)] * 2, [path(*TRIANGLE)]],
        0.25,
    )
    assert loaded["0102"]["geom"] is None
    assert tuple(loaded["0201"]["geom"][0][0][2].values()) == pytest.approx(
        brute_force.project(-8.0, 40.1)
    )
    rejected_files = {
        name
        for name, reason in read_rejection_reasons(
            spark, tmp_path, "municipalities"
        ).items()
        if reason
    }
    assert rejected_files == {"foreign.gpkg", "cut.gpkg", "late_fault.gpkg"}


def test_loads_land_cover_from_named_layer(spark, deliver, tmp_path):
    features = [
        {"geom": build_polygon_blob([[TRIANGLE]]), "ID": 7, "COS18n1_L": "Matos"}
    ]
    files = {
        "a.gpkg": build_geopackage(3763, sheets=features * 2, cover=features),
        "b.gpkg": build_geopackage(3763, draft=features),
    }
    (row,) = ingest.load_land_cover(
        spark, deliver(files), tmp_path, layer="cover"
    ).collect()
    assert (row.cover_id, row.fid, row.cos_fid, row.cos18n1_l, row.cos18n2_l) == (
        1,
        1,
        7,
        "Matos",
        None,
    )
    assert read_rejection_reasons(spark, tmp_path, "land_cover") == {
        "a.gpkg": None,
        "b.gpkg": "RefusedFile: no layer cover",
    }


def test_loads_roads_from_zipped_and_unzipped_shapefiles(spark, deliver, tmp_path):
    lines = [[0.0, 0.0, 3.0, 4.0], [5.0, 5.0, 6.0, 6.0, 7.0, 7.0]]
    projected_parts = build_shapefile(
        'PROJCS["ETRS_1989_Portugal_TM06"]',
        [("skipped", []), ("Itinerário Principal", lines)],
    )
    geographic_parts = build_shapefile(
        'GEOGCS["Any",AUTHORITY["EPSG","4326"]]', [("", [TRIANGLE_IN_DEGREES])]
    )

    def to_files(parts: dict) -> dict:
        return {f"roads.{extension}": data for extension, data in parts.items()}

    truncated_dbf_zip = build_archive(
        to_files(projected_parts | {"dbf": projected_parts["dbf"][:-9]})
    )
    folder = deliver(
        {
            **to_files(projected_parts),
            "zipped.zip": build_archive(to_files(geographic_parts)),
            "cut.zip": truncated_dbf_zip,
        }
    )
    unzipped_row, zipped_row = sorted(
        rows_of(ingest.load_roads(spark, folder, tmp_path)),
        key=lambda row: row["road_id"],
    )
    assert (unzipped_row["record_no"], unzipped_row["categoria"]) == (
        2,
        "Itinerário Principal",
    )
    assert unzipped_row["geom"] == [path(*line) for line in lines]
    assert zipped_row["categoria"] is None
    assert tuple(zipped_row["geom"][0][0].values()) == pytest.approx(
        brute_force.project(-8.0, 40.0)
    )
    file_report = by_key(
        StoredTable(spark, f"{tmp_path}/roads_deliveries").read(), "file_name"
    )
    assert {
        name: (row["records"], row["skipped"], bool(row["reason"]))
        for name, row in file_report.items()
    } == {
        "roads.shp": (1, 1, False),
        "zipped.zip": (1, 0, False),
        "cut.zip": (0, 0, True),
    }


def test_large_shapefile_is_decoded_in_ranges_and_rejected_entirely_if_invalid(
    spark, deliver, tmp_path, staged
):
    count = 3 * shapefiles.RANGE_RECORDS
    crs_wkt = 'PROJCS["ETRS_1989_Portugal_TM06"]'
    roads = [
        (str(number), [[0.0, 0.0, float(number), 1.0]])
        for number in range(1, count + 1)
    ]
    parts = build_shapefile(crs_wkt, roads)
    mismatched_parts = parts | {"dbf": build_shapefile(crs_wkt, roads[:-1])["dbf"]}
    parts_by_stem = {
        "long": parts,
        "uneven": mismatched_parts,
        "partial": {"shp": parts["shp"]},
    }
    folder = deliver(
        {
            f"{stem}.{ext}": data
            for stem, members in parts_by_stem.items()
            for ext, data in members.items()
        }
    )
    loaded = rows_of(ingest.load_roads(spark, folder, tmp_path))
    assert sorted(
        (row["record_no"], int(row["categoria"]), row["geom"][0][1]["x"])
        for row in loaded
    ) == [(number, number, number) for number in range(1, count + 1)]
    reasons = read_rejection_reasons(spark, tmp_path, "roads")
    assert (
        reasons["long.shp"] is None
        and reasons["uneven.shp"]
        and reasons["partial.shp"] == "RefusedFile: no .dbf part"
    )
    assert next(table.rows for table in staged if "content" in table.columns) > 5 * 3


def count_features(layer_kind: str, data: bytes) -> int:
    """Count a map file's polygons or lines from its indexes. Return 0 if it is truncated or its CRS is unsupported."""
    with suppress(BadZipFile, sqlite3.Error, TypeError), closing(
        sqlite3.connect(":memory:")
    ) as conn:
        if layer_kind == "roads":
            archive = ZipFile(io.BytesIO(data))
            parts = {name[-3:]: archive.read(name) for name in archive.namelist()}
            srid = int(re.findall(rb"\d+", parts["prj"])[-1])
            count = sum(
                parts["shp"][2 * offset + 8] == 3
                for offset, _ in struct.iter_unpack(">II", parts["shx"][100:])
            )
        else:
            conn.deserialize(data)
            layer_pattern = "COS2018v2" if layer_kind == "land_cover" else "%"
            layer_query = "SELECT table_name, srs_id FROM gpkg_geometry_columns WHERE table_name LIKE ?"
            table, srid = conn.execute(layer_query, [layer_pattern]).fetchone()
            count = len(conn.execute(f'SELECT * FROM "{table}"').fetchall())
        return count if srid in (3763, 4326, 4258) else 0
    return 0


@pytest.mark.parametrize(
    "job, kind",
    [
        ("load_boundary_files", "boundaries"),
        ("load_land_cover_files", "land_cover"),
        ("load_road_files", "roads"),
    ],
)
def test_loads_all_features_from_valid_map_files(results, rough_dir, job, kind):
    files = [
        file
        for file in rows_of(pq.read_table(f"{rough_dir}/map_files.parquet"))
        if file["layer_kind"] == kind
    ]
    expected = Counter(
        {file["file_name"]: count_features(kind, file["file_bytes"]) for file in files}
    )
    assert (
        Counter(results[job]["file_name"].to_pylist()) == expected and expected.total()
    )


@pytest.mark.parametrize(
    "job, place",
    [
        ("load_boundary_files", "fid"),
        ("load_land_cover_files", "fid"),
        ("load_road_files", "record_no"),
    ],
)
def test_loaded_geometries_are_projected_to_metres(results, job, place):
    features = [
        row
        for row in by_key(results[job], "file_name", place).values()
        if row["vertices"]
    ]
    assert features
    assert all(
        5 < max(row["max_x"] - row["min_x"], row["max_y"] - row["min_y"]) < 1e6
        for row in features
    )
