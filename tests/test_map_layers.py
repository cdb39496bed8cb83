"""Test GeoParquet interoperability, polygon unions and spatial SQL functions against brute-force references."""

import itertools
import json
import math
import re
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest

from ampatlas.operators.cycles import rank_cycles
from ampatlas.operators.spatial import boundaries, clipping
from ampatlas.operators.spatial.sql_functions import register_functions
from ampatlas.operators.spatial.union import union_polygons
from ampatlas.plans.views import CORRIDOR_SUPPLY_SQL, run_sql
from ampatlas.schemas import LINES, POINT, POLYGONS
from ampatlas.storage.geoparquet import Box, GeoLayer
from tests import brute_force
from tests.helpers import box, by_key, column, data_files, make_df, path, rows_of
from tests.test_spatial import (
    INVALID_GEOMETRIES,
    POLYGON_WITH_HOLE,
    make_random_polygons,
)


def reference_wkb(geom, wkb_type: int) -> bytes:
    if wkb_type == 1:
        return struct.pack("<BIdd", 1, 1, geom["x"], geom["y"])
    if wkb_type in (0, 2):
        parts = [struct.pack("<dd", vertex["x"], vertex["y"]) for vertex in geom]
    else:
        parts = [reference_wkb(part, wkb_type - 3) for part in geom]
    return (
        (struct.pack("<BI", 1, wkb_type) if wkb_type else b"")
        + struct.pack("<I", len(geom))
        + b"".join(parts)
    )


def reference_lines(lines: list) -> list:
    return [
        path(*itertools.chain(*line))
        for line in map(brute_force.vertices, lines)
        if len(line) > 1
    ]


def reference_polygons(polygons: list) -> list:
    def clean_ring(ring: list) -> list | None:
        vertices = [
            vertex for vertex, _ in itertools.groupby(brute_force.vertices(ring))
        ]
        if len(set(vertices)) >= 3:
            return path(
                *itertools.chain(*vertices, *vertices[: vertices[0] != vertices[-1]])
            )

    cleaned = (list(map(clean_ring, rings)) for rings in polygons if rings)
    return [list(filter(None, rings)) for rings in cleaned if rings[0]]


def read_geoparquet_metadata(layer_dir) -> list[dict]:
    return [
        json.loads(pq.read_schema(layer_dir / name).metadata[b"geo"])
        for name in data_files(layer_dir)
    ]


@pytest.mark.parametrize(
    "data_type, kind, name, geoms",
    [
        (POINT, 1, "Point", [{"x": -0.1, "y": 2e5}, None]),
        (
            LINES,
            5,
            "MultiLineString",
            [[path(0, 0, 1, 1)], None, [path(5, 5, 6, 7, 5, 5), path(1, 2, 3, 4)]],
        ),
        (
            POLYGONS,
            6,
            "MultiPolygon",
            [None, [[box(0, 0, 9, 9), box(1, 1, 2, 2)], [box(20, 20, 21, 21)]]],
        ),
    ],
)
def test_geometries_round_trip_with_geo_metadata_in_every_file(
    spark, tmp_path, data_type, kind, name, geoms
):
    layer_dir = tmp_path / "a b%20é"
    layer = GeoLayer(spark, layer_dir)
    layer.replace(make_df(spark, f"id int, geom {data_type}", list(enumerate(geoms))))
    actual = by_key(layer.features(), "id")
    assert [(actual[n]["geom"], actual[n]["srid"]) for n in range(len(geoms))] == [
        (geom, 3763) for geom in geoms
    ]
    assert column(pq.read_table(layer_dir), "id", "geometry") == {
        n: g and reference_wkb(g, kind) for n, g in enumerate(geoms)
    }
    for metadata in read_geoparquet_metadata(layer_dir):
        column_meta = metadata["columns"][metadata["primary_column"]]
        assert (
            metadata["version"],
            column_meta["encoding"],
            column_meta["geometry_types"],
        ) == ("1.1.0", "WKB", [name])
        assert (
            column_meta["covering"]["bbox"]["ymax"] == ["bbox", "ymax"]
            and column_meta["crs"]["type"] == "ProjectedCRS"
        )


def test_bbox_filter_prunes_files_and_rerun_overwrites_layer(
    shuffling, tmp_path, capsys
):
    grid = [
        (x * 40 + y, [path(x, y, x + 0.5, y + 0.5)])
        for x in range(40)
        for y in range(40)
    ]
    layer = GeoLayer(shuffling, tmp_path)
    roads_df = make_df(shuffling, f"id int, geom {LINES}", grid)
    layer.replace(roads_df)
    filtered_df = layer.features(Box(2.5, 3.6, 4, 4.2))
    assert set(by_key(filtered_df, "id")) == {84, 124, 164}
    assert len(filtered_df.inputFiles()) == 1 < len(data_files(tmp_path))
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(bbox.xmax,2.5)" in capsys.readouterr().out
    assert layer.features(Box(-9, -9, -8, -8)).isEmpty()

    layer.replace(roads_df.limit(0))
    assert layer.features().isEmpty() and len(read_geoparquet_metadata(tmp_path)) == 1


def test_in_place_geometry_cleaning_matches_per_ring_cleaning(spark):
    null_vertices = [{"x": None, "y": 1.0}, None]
    malformed = [
        [
            [path(0, 0, 0, 0, 4, 0) + null_vertices + path(4, 4)],
            [path(0, 0, 1, 1, 0, 0), box(0, 0, 1, 1)],
            None,
            [None],
        ]
    ]
    areas_df = make_df(
        spark,
        f"id int, geom {POLYGONS}",
        list(enumerate(malformed + INVALID_GEOMETRIES + make_random_polygons(3, 20))),
    )
    rings = rows_of(
        boundaries.clean_rings(areas_df, "id").orderBy("id", "polygon_no", "ring_no")
    )
    expected = dict.fromkeys(range(areas_df.count()))
    for (area_id, _), group in itertools.groupby(
        rings, lambda row: (row["id"], row["polygon_no"])
    ):
        expected[area_id] = [*(expected[area_id] or []), [row["ring"] for row in group]]
    assert column(boundaries.clean_polygons(areas_df), "id", "geom") == expected
    lines_df = make_df(
        spark,
        f"id int, geom {LINES}",
        [
            (0, [path(0, 0) + null_vertices, None]),
            (1, [null_vertices + path(1, 1, 1, 1)]),
        ],
    )
    assert column(boundaries.clean_lines(lines_df), "id", "geom") == {
        0: None,
        1: [path(1, 1, 1, 1)],
    }


def test_pointer_jumping_ranks_every_cycle(shuffling):
    order = np.random.default_rng(1).permutation(80).tolist()
    successors = {}
    cycles = [order[:1], order[1:3], order[3:20], order[20:]]
    for cycle in cycles:
        successors |= dict(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    ranked_df = rank_cycles(
        make_df(shuffling, "link long, next long", list(successors.items())), 80, 60
    )
    expected = {
        (n, min(c), (c.index(min(c)) - c.index(n)) % len(c)) for c in cycles for n in c
    }
    assert set(map(tuple, ranked_df.collect())) == expected


def assert_valid_union(row: dict, input_geoms: list, num_samples: int = 40) -> None:
    for ring in map(brute_force.vertices, itertools.chain(*row["geom"])):
        assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1
    input_edges = [edges for edges in map(brute_force.edges, input_geoms) if len(edges)]
    vertices = np.vstack(input_edges)[:, :2]
    union_edges = [
        [brute_force.edges([[ring]]) for ring in polygon] for polygon in row["geom"]
    ]
    for x, y in np.random.default_rng(2).uniform(
        vertices.min(axis=0), vertices.max(axis=0), (num_samples, 2)
    ):
        inside_rings = [
            [brute_force.is_inside_polygon(x, y, ring) for ring in polygon]
            for polygon in union_edges
        ]
        coverage_count = sum(
            in_shell and not any(in_holes) for in_shell, *in_holes in inside_rings
        )
        assert coverage_count == any(
            brute_force.is_inside_polygon(x, y, geom_edges)
            for geom_edges in input_edges
        )


def test_unions_are_valid_and_cover_inputs_without_overlap(spark):
    square_with_hole = [[box(0, 0, 6, 6), box(2, 2, 4, 4)]]
    groups = [
        [[[box(0, 0, 4, 4)]], [[box(4, 1, 8, 3)]]],
        [[[box(0, 0, 4, 4)]], [[box(2, 2, 6, 6)]], [[box(0, 0, 4, 4)]]],
        [square_with_hole, [[box(2, 2, 4, 4)]]],
        [[[box(0, 0, 10, 10), box(1, 1, 9, 9)]], [[box(2, 2, 8, 8), box(4, 4, 5, 5)]]],
        [[[box(0, 0, 1, 1)]], [[box(1, 1, 2, 2)]]],
        [
            [[box(0, 0, 3, 1)]],
            [[box(0, 1, 1, 3)]],
            [[box(2, 1, 3, 2)]],
            [[box(1, 2, 2, 3)]],
        ],
        [square_with_hole],
        *(make_random_polygons(seed, 3) for seed in range(20)),
    ]
    members = [
        (group_id, geom)
        for group_id, group in enumerate([*groups, INVALID_GEOMETRIES])
        for geom in group
    ]
    areas_df = make_df(
        spark,
        f"id int, grp int, geom {POLYGONS}",
        [(n, *member) for n, member in enumerate(members)],
    )
    actual = by_key(union_polygons(areas_df, "id", "grp"), "grp")
    assert set(actual) == set(range(len(groups)))
    assert [
        (
            actual[n]["area_m2"],
            actual[n]["perimeter_m"],
            list(map(len, actual[n]["geom"])),
        )
        for n in range(7)
    ] == [
        (24, 24, [1]),
        (28, 24, [1]),
        (36, 24, [1]),
        (71, 100, [2, 2]),
        (2, 8, [1, 1]),
        (7, 16, [2]),
        (32, 32, [2]),
    ]
    for group_id, row in actual.items():
        assert not brute_force.has_crossing_segments(brute_force.edges(row["geom"]))
        assert_valid_union(row, groups[group_id])


@pytest.fixture(scope="module")
def with_functions(spark):
    session = spark.newSession()
    register_functions(session)
    register_functions(session, ["st_covers"])
    return session


def test_sql_distances_and_predicates_match_brute_force(with_functions):
    geoms = [POLYGON_WITH_HOLE, *INVALID_GEOMETRIES, *make_random_polygons(5, 12)]
    points = [(x / 2, y / 2) for x in range(-1, 12, 2) for y in range(0, 12, 3)] + [
        (50.0, 50.0),
        (0.0, 0.0),
    ]
    pairs = list(itertools.product(points, geoms))
    rows = [(pair_id, *point, geom) for pair_id, (point, geom) in enumerate(pairs)]
    input_df = make_df(
        with_functions, f"n int, x double, y double, geom {POLYGONS}", rows
    )
    result_df = input_df.selectExpr(
        "*", "st_point(x, y) AS p", "flatten(array_compact(geom)) AS lines"
    ).selectExpr(
        "n",
        "st_distance_to_line(p, lines)",
        "st_distance_to_polygon(p, geom)",
        "st_near_line(p, lines, 0.31)",
        "st_near_polygon(p, geom, 0.31)",
        "st_covers(geom, p)",
        "st_length(lines)",
    )
    for pair_id, *values in result_df.collect():
        (x, y), geom = pairs[pair_id]
        edges = brute_force.edges(geom)
        segments = brute_force.segments(sum(filter(None, geom or []), []))
        line_dist = brute_force.distance(x, y, segments)
        polygon_dist = (
            0
            if brute_force.is_inside_polygon(x, y, edges)
            else brute_force.distance(x, y, edges)
        )
        length = np.hypot(*(segments[:, 2:] - segments[:, :2]).T).sum()
        distances = [
            None if math.isinf(dist) else dist for dist in (line_dist, polygon_dist)
        ]
        assert values == pytest.approx(
            [
                *distances,
                line_dist <= 0.31,
                polygon_dist <= 0.31,
                polygon_dist == 0,
                length,
            ]
        )


def test_sql_length_inside_matches_clipping_join(with_functions):
    rng = np.random.default_rng(3)
    lines = [
        [path(-5, 0, 50, 0, 50, 0, 50, 120)],
        None,
        *([path(*rng.integers(-1, 7, 8))] for _ in range(10)),
    ]
    roads_df = make_df(
        with_functions, f"road int, geom {LINES}", list(enumerate(lines))
    )
    areas_df = make_df(
        with_functions,
        f"area int, geom {POLYGONS}",
        list(enumerate([POLYGON_WITH_HOLE, None, *make_random_polygons(4, 8)])),
    )
    expected = by_key(
        clipping.length_by_polygon(roads_df, "road", areas_df, "area"), "road", "area"
    )
    pairs = [
        (*road.values(), *area.values())
        for road in rows_of(roads_df)
        for area in rows_of(areas_df)
    ]
    pairs = make_df(
        with_functions, f"road int, lines {LINES}, area int, polygons {POLYGONS}", pairs
    )
    for road, area, length_m in pairs.selectExpr(
        "road", "area", "st_length_inside(lines, polygons)"
    ).collect():
        assert length_m == pytest.approx(
            expected.get((road, area), {"length_m": 0})["length_m"], abs=1e-6
        )


def test_sql_grid_joins_find_all_matches_without_python_udfs_or_cross_joins(
    with_functions,
):
    points = np.random.default_rng(4).uniform(-20, 120, (600, 2)).tolist()
    diagonal = [path(-10, 5, 110, 95, 110, 0)]
    tables = {
        "spots": make_df(
            with_functions,
            "n int, x double, y double",
            [(n, *p) for n, p in enumerate(points)],
        ),
        "shapes": make_df(
            with_functions,
            f"lines {LINES}, geom {POLYGONS}",
            [(diagonal, POLYGON_WITH_HOLE), (None, None)],
        ),
    }
    joins = {
        "st_line_cells(lines, 6, 7) c": (
            "st_near_line(st_point(x, y), c.segment, 6)",
            brute_force.segments(diagonal),
        ),
        "st_polygon_cells(geom, 6, 7) c": (
            "st_near_polygon(st_point(x, y), geom, 6)",
            brute_force.edges(POLYGON_WITH_HOLE),
        ),
    }
    for cells_sql, (predicate, segments) in joins.items():
        join_condition = f"st_cell(st_point(x, y), 7) = c.cell AND {predicate}"
        query = f"SELECT DISTINCT n FROM {{shapes}} JOIN LATERAL {cells_sql} JOIN {{spots}} ON {join_condition}"
        result_df = with_functions.sql(query, **tables)
        inside = [
            len(segments) > 2 and brute_force.is_inside_polygon(*point, segments)
            for point in points
        ]
        expected = [
            n
            for n, point in enumerate(points)
            if inside[n] or brute_force.distance(*point, segments) <= 6
        ]
        assert sorted(row.n for row in result_df.collect()) == expected
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
        )


def test_sql_coordinate_projection_round_trips(with_functions):
    coords = [(-9.14, 38.72), (-6.2, 41.9), (-8.13, 37.0)]
    input_df = make_df(
        with_functions, "lon double, lat double", [*coords, (None, 40.0), (120.0, 40.0)]
    )
    points_df = input_df.selectExpr("*", "st_from_degrees(lon, lat) AS p")
    points_df = points_df.selectExpr(
        "*", "st_to_degrees(p) AS back", "st_distance(p, st_point(3, 4)) AS metres"
    )
    actual = {
        row[:2]: row[2:]
        for row in points_df.select("lon", "lat", "p.*", "metres", "back.*").collect()
    }
    for lon_lat in coords:
        (x, y), values = brute_force.project(*lon_lat), actual.pop(lon_lat)
        assert values[:3] == pytest.approx((x, y, math.dist((x, y), (3, 4))), abs=1e-3)
        assert values[3:] == pytest.approx(lon_lat, abs=1e-9)
    assert list(actual.values()) == [(None,) * 5] * 2


def test_sql_intersects_includes_boundary_and_within_excludes_it(with_functions):
    rng = np.random.default_rng(5)
    geoms = [[[box(0, 0, 6, 6), box(1, 1, 5, 5)]], None, *make_random_polygons(4, 4)]
    cases = [(path(*rng.integers(-1, 8, 4)), geom) for geom in geoms for _ in range(60)]
    rows = [(n, line[0], [line], geom) for n, (line, geom) in enumerate(cases)]
    input_df = make_df(
        with_functions, f"n int, p {POINT}, lines {LINES}, geom {POLYGONS}", rows
    )
    actual = input_df.selectExpr(
        "n", "st_within(p, geom)", "st_intersects(lines, geom)"
    ).collect()
    for n, within, intersects in actual:
        segment, edges = brute_force.segments([cases[n][0]]), brute_force.edges(
            cases[n][1]
        )
        endpoints = segment.reshape(2, 2)
        assert within == (
            brute_force.is_inside_polygon(*endpoints[0], edges)
            and brute_force.distance(*endpoints[0], edges) > 1e-9
        )
        assert intersects == (
            any(
                brute_force.is_inside_polygon(*point, edges)
                or brute_force.distance(*point, edges) < 1e-9
                for point in endpoints
            )
            or any(
                brute_force.distance(*vertex, segment) < 1e-9
                for vertex in edges.reshape(-1, 2)
            )
            or any(
                brute_force.has_crossing_segments(np.vstack([segment, edge]))
                for edge in edges
            )
        )
    assert {row[1:] for row in actual} == {(False, False), (False, True), (True, True)}


@pytest.mark.parametrize("cell_stations", [10**6, 15])
def test_salting_skewed_cells_preserves_corridor_results(with_functions, cell_stations):
    rng = np.random.default_rng(6)
    points = rng.uniform(0, 1000, (200, 2)).tolist() + [[500.0, 510.0]] * 100
    lines = [
        [path(0, 500, 1000, 500)],
        None,
        *([path(*rng.uniform(0, 1000, 6))] for _ in range(6)),
    ]
    stations = [
        (str(n), n % 2, float(n), path(*point)[0]) for n, point in enumerate(points)
    ] + [("lost", 1, 1.0, None)]
    roads = [{"road_id": n, "geom": geom} for n, geom in enumerate(lines)]
    for view_name, schema, rows in (
        (
            "stations",
            f"station_id string, has_fast int, total_kw double, geom {POINT}",
            stations,
        ),
        (
            "roads",
            f"road_id bigint, road_number string, category string, geom {LINES}",
            roads,
        ),
    ):
        make_df(with_functions, schema, rows).createOrReplaceTempView(view_name)
    report_df = with_functions.sql(
        CORRIDOR_SUPPLY_SQL, args={"metres": 30.0, "cell_stations": cell_stations}
    )
    actual = by_key(report_df, "road_id")
    for road_id, geom in enumerate(lines):
        distances = np.array(
            [
                brute_force.distance(*point, brute_force.segments(geom or []))
                for point in points
            ]
        )
        nearby = np.flatnonzero(distances <= 30)
        expected = (
            [len(nearby), sum(nearby % 2), sum(nearby), distances[nearby].mean()]
            if len(nearby)
            else [0, 0, None, None]
        )
        assert list(actual[road_id].values())[4:] == pytest.approx(expected)
    assert re.search(
        r"SortMergeJoin \[cell#\w+, part#",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_district_polygons_are_unions_of_their_municipalities(results, rough_dir):
    areas = column(results["repair_polygon_topology"], "municipality_code", "area_m2")
    geoms_by_district = {}
    for row in rows_of(pq.read_table(f"{rough_dir}/municipalities.parquet")):
        if (
            None not in (row["distrito"], row["geom"])
            and (row["nuts_1"] or "").strip(" ") == "Continente"
        ):
            geoms_by_district.setdefault(row["distrito"], {})[row["dtmn"]] = row["geom"]
    districts = by_key(results["district_polygons"], "district")
    assert {name: row["municipalities"] for name, row in districts.items()} == {
        n: len(m) for n, m in geoms_by_district.items()
    }
    for name, row in districts.items():
        assert row["area_m2"] == pytest.approx(
            sum(areas.get(code, 0) for code in geoms_by_district[name]), rel=1e-9
        )
        assert (row["polygons"], row["holes"]) == (
            len(row["geom"]),
            sum(len(rings) - 1 for rings in row["geom"]),
        )
        assert_valid_union(row, list(geoms_by_district[name].values()))
