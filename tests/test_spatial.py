"""Tests for projection, spatial joins and geometry operations, using known results and brute-force references.

Random geometries have their vertices on a coarse grid, so that edge cases are common: points on edges, shared
vertices, overlapping edges and exact ties.
"""

import itertools

import numpy as np
import pytest

from ampatlas.functions.projection import (
    ORIGIN_LATITUDE,
    ORIGIN_LONGITUDE,
    project_points,
    unproject_points,
)
from ampatlas.operators.spatial import (
    boundaries,
    clipping,
    containment,
    nearest,
    nearest_line,
    topology,
)
from ampatlas.schemas import LINES, POLYGONS
from tests import brute_force
from tests.helpers import box, by_key, make_df, path, rows_of

POINT_SCHEMA = "point_id long, x double, y double"
AREA_SCHEMA = f"area_id long, geom {POLYGONS}"
ROAD_SCHEMA = f"road_id long, geom {LINES}"

POLYGON_WITH_HOLE = [[box(0, 0, 100, 100), box(40, 40, 60, 60)]]
INVALID_GEOMETRIES = [
    None,
    [],
    [[]],
    [None],
    [[None]],
    [[[None, {"x": 1.0, "y": None}]]],
]


def make_random_polygons(seed: int, count: int) -> list:
    rng = np.random.default_rng(seed)

    def make_ring(origin, step):
        return path(
            *(origin + step * rng.integers(0, 7, (rng.integers(3, 9), 2))).ravel()
        )

    grids = (
        (rng.integers(-20, 20, 2) * 10, rng.choice([10, 10, 40])) for _ in range(count)
    )
    return [[[make_ring(*grid)] for _ in range(rng.integers(1, 3))] for grid in grids]


def test_projection_matches_reference_and_round_trips(spark):
    valid_coords = [
        (ORIGIN_LONGITUDE, ORIGIN_LATITUDE),
        (-9.14, 38.72),
        (-25.7, 37.7),
        (0.0, 0.0),
        (41.9, -9.2),
        (50.0, 3.0),
    ]
    invalid_coords = [
        (None, 40.0),
        (-8.0, None),
        (50.1, 40.0),
        (-8.0, 90.1),
        (float("nan"), 40.0),
    ]
    projected_df = project_points(
        make_df(spark, "lon double, lat double", valid_coords + invalid_coords),
        "lon",
        "lat",
    )
    rows = rows_of(unproject_points(projected_df))
    for lon_lat, row in zip(valid_coords, rows):
        assert (row["x"], row["y"]) == pytest.approx(
            brute_force.project(*lon_lat), abs=1e-7, rel=1e-11
        )
        assert (row["longitude"], row["latitude"]) == pytest.approx(lon_lat, abs=1e-10)
    assert {(row["x"], row["y"]) for row in rows[len(valid_coords) :]} == {(None, None)}


@pytest.mark.parametrize("edges_cover", [False, True])
def test_point_in_polygon_join_matches_brute_force(any_session, edges_cover):
    areas = [
        *INVALID_GEOMETRIES,
        POLYGON_WITH_HOLE,
        *make_random_polygons(3, 25),
        [[box(-4000, 150, 4000, 9000)]],
    ]
    fixed_coords = [(30, 30), (100, 30), (105, 30), (106, 30), (50, 50)]
    coords = sorted(
        {
            *fixed_coords,
            *map(
                tuple,
                (np.random.default_rng(4).integers(-50, 80, (900, 2)) * 5).tolist(),
            ),
        }
    )
    points_df = make_df(
        any_session,
        POINT_SCHEMA,
        [(point_id, *point) for point_id, point in enumerate(coords)]
        + [(-1, None, None)],
    )
    areas_df = make_df(any_session, AREA_SCHEMA, list(enumerate(areas)))
    if edges_cover:
        matched_df = containment.find_best_polygon(
            points_df, areas_df, "area_id", 5.0, edges_cover
        )
    else:
        matched_df = containment.with_best_polygon(
            points_df, areas_df, "area_id", 5.0, lot=[]
        )
    actual = {
        row["point_id"]: (row["area_id"], row["covered"]) for row in rows_of(matched_df)
    }

    area_edges = [brute_force.edges(area) for area in areas]
    expected = {}
    for point_id, point in enumerate(coords):
        distances = [brute_force.distance(*point, edges) for edges in area_edges]
        is_inside = [
            brute_force.is_inside_polygon(*point, edges) for edges in area_edges
        ]
        covering_ids = [
            i
            for i, distance in enumerate(distances)
            if is_inside[i] or (edges_cover and distance == 0)
        ]
        nearest_ids = [
            i
            for i, distance in enumerate(distances)
            if distance <= min(5 + 1e-12, min(distances) + 1e-6)
        ]
        if covering_ids or nearest_ids:
            expected[point_id] = ((covering_ids or nearest_ids)[0], bool(covering_ids))
    unmatched = (
        {} if edges_cover else dict.fromkeys(range(-1, len(coords)), (None, False))
    )
    assert actual == unmatched | expected


def nearest_roads(points_df, roads_df):
    return nearest_line.find_nearest_line(
        points_df, nearest_line.line_tree(roads_df, "road_id")
    )


def test_nearest_line_is_exact_at_any_distance(any_session):
    rng = np.random.default_rng(5)
    lines = [geom[0] for geom in make_random_polygons(6, 40)]
    lines += [
        lines[3],
        [path(-30_000, 700, 30_000, 900)],
        [path(500, 500, 500, 500)],
        [path(0, 5)],
        None,
        [],
        [None],
    ]
    # This cluster is far from every road and has too many points to fit in one partition.
    remote_cluster = rng.normal(80_000, 50, (900, 2))
    coords = np.vstack(
        [rng.integers(-60, 110, (300, 2)) * 5, remote_cluster, [(-3e6, 2e6)]]
    ).tolist()
    points_df = make_df(
        any_session,
        POINT_SCHEMA,
        [(point_id, *point) for point_id, point in enumerate(coords)],
    )
    roads_df = make_df(any_session, ROAD_SCHEMA, list(enumerate(lines)))
    actual = by_key(nearest_roads(points_df, roads_df), "point_id")
    assert len(actual) == len(coords)
    segments = [brute_force.segments(line) for line in lines]
    for point_id, point in enumerate(coords):
        distances = np.array([brute_force.distance(*point, line) for line in segments])
        assert (
            actual[point_id]["road_id"]
            == np.flatnonzero(distances <= distances.min() + 1e-6)[0]
        )
        assert actual[point_id]["distance"] == pytest.approx(distances.min(), abs=1e-6)


def test_join_size_is_bounded_for_points_far_from_dense_network(spark, monkeypatch):
    joined_dfs, original_join = [], nearest_line._meet
    monkeypatch.setattr(
        nearest_line,
        "_meet",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )

    def count_joined_rows(size: int) -> int:
        rng = np.random.default_rng(size)
        coords = rng.normal((30_000, 0), 300, (size, 2))
        starts = rng.uniform(-1000, 1000, (size, 2))
        endpoints = np.hstack([starts, starts + rng.normal(0, 30, (size, 2))])
        roads_df = make_df(
            spark,
            ROAD_SCHEMA,
            [(road_id, [path(*row)]) for road_id, row in enumerate(endpoints)],
        )
        joined_dfs.clear()
        nearest_roads(
            make_df(
                spark, POINT_SCHEMA, [(i, *point) for i, point in enumerate(coords)]
            ),
            roads_df,
        )
        return sum(df.count() for df in joined_dfs)

    small_count = count_joined_rows(1000)
    large_count = count_joined_rows(8000)
    assert small_count < 100 * 1000 and large_count < 2 * 8 * small_count


def test_few_candidates_are_ranked_per_point_in_dense_network(spark, monkeypatch):
    candidate_dfs = []
    original_closest = nearest_line.closest_per_group
    monkeypatch.setattr(
        nearest_line,
        "closest_per_group",
        lambda df, *args: candidate_dfs.append(df) or original_closest(df, *args),
    )
    rng = np.random.default_rng(8)
    coords = rng.uniform(-900, 900, (300, 2))
    starts = rng.uniform(-1000, 1000, (4000, 2))
    endpoints = np.hstack([starts, starts + rng.normal(0, 100, starts.shape)])
    roads_df = make_df(
        spark,
        ROAD_SCHEMA,
        [(road_id, [path(*row)]) for road_id, row in enumerate(endpoints)],
    )
    actual = by_key(
        nearest_roads(
            make_df(
                spark, POINT_SCHEMA, [(i, *point) for i, point in enumerate(coords)]
            ),
            roads_df,
        ),
        "point_id",
    )
    segments = brute_force.segments([path(*row) for row in endpoints])
    for point_id, point in enumerate(coords):
        assert actual[point_id]["distance"] == pytest.approx(
            brute_force.distance(*point, segments), abs=1e-6
        )
    assert candidate_dfs[0].count() < 10 * len(coords)


def test_nearest_line_is_empty_without_segments(spark):
    roads_df = make_df(spark, ROAD_SCHEMA, [(1, None), (2, [path(0, 5)])])
    assert nearest_roads(
        make_df(spark, POINT_SCHEMA, [(1, 0.0, 0.0)]), roads_df
    ).isEmpty()


def test_nearby_polygons_exclude_distant_and_duplicate_geometries(any_session):
    nearby_areas = [
        POLYGON_WITH_HOLE,
        POLYGON_WITH_HOLE,
        [[box(120, 0, 130, 100)]],
        [[box(-9e4, -9e4, 9e4, 9e4)]],
    ]
    distant_areas = [[[box(x, 0, x + 10, 100)]] for x in range(121, 5000, 50)]
    areas_df = make_df(
        any_session,
        AREA_SCHEMA,
        list(enumerate(nearby_areas + distant_areas + INVALID_GEOMETRIES)),
    )
    nearby_df = containment.find_nearby_polygons(
        make_df(any_session, POINT_SCHEMA, [(1, 100.0, 50.0)]),
        areas_df,
        "area_id",
        20.0,
    )
    assert set(by_key(nearby_df, "area_id")) == {0, 2, 3}


def test_nearest_neighbours_are_exact_at_any_density(any_session):
    rng = np.random.default_rng(7)
    coords = np.vstack(
        [
            np.full((400, 2), 12.5),
            rng.normal(-2000, 0.001, (200, 2)),
            rng.integers(-8, 8, (300, 2)) * 100,
            rng.uniform(-2e5, 2e5, (299, 2)),
            [(6e6, -6e6)],
        ]
    )[rng.permutation(1200)]
    points_df = make_df(
        any_session,
        POINT_SCHEMA,
        [(point_id, *point) for point_id, point in enumerate(coords.tolist())],
    )
    graph = by_key(nearest.nearest_neighbours(points_df, "point_id", 5), "point_id")
    assert sorted(row["position"] for row in graph.values()) == list(range(1200))
    actual = [
        [neighbour["point_id"] for neighbour in graph[point_id]["neighbours"]]
        for point_id in range(1200)
    ]
    assert actual == brute_force.neighbours(coords, 5).tolist()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_knn_graph_is_complete_with_fewer_than_k_points(spark, count):
    points_df = make_df(
        spark,
        POINT_SCHEMA,
        [(point_id, 10.0**point_id, 0.0) for point_id in range(count)],
    )
    weights_df = nearest.build_spatial_weights(
        nearest.nearest_neighbours(points_df, "point_id", 13), "point_id"
    )
    weights = {
        pair: row["weight"]
        for pair, row in by_key(weights_df, "point_id", "neighbour_id").items()
    }
    assert weights == dict.fromkeys(itertools.permutations(range(count), 2), 0.5)


def test_line_on_shared_boundary_counts_in_both_polygons_but_once_in_union(any_session):
    areas_df = make_df(
        any_session,
        AREA_SCHEMA,
        [(1, POLYGON_WITH_HOLE), (2, [[box(100, 0, 200, 100)]]), (3, None)],
    )
    roads = [
        (1, [path(-10, 50, 110, 50)]),
        (2, [path(100, -20, 100, 30, 100, 30, 100, 150)]),
        (3, [path(-10, 10, 10, -10)]),
        (4, [path(10, 10, 13, 14), path(45, 45, 55, 55)]),
        (5, None),
    ]
    roads = make_df(any_session, ROAD_SCHEMA, roads)
    lengths = by_key(
        clipping.length_by_polygon(roads, "road_id", areas_df, "area_id"),
        "road_id",
        "area_id",
    )
    assert {key: row["length_m"] for key, row in lengths.items()} == pytest.approx(
        {(1, 1): 80, (1, 2): 10, (2, 1): 100, (2, 2): 100, (4, 1): 5}
    )
    clipped = by_key(
        clipping.clip_lines(roads, "road_id", areas_df, "area_id"), "road_id"
    )
    assert {key: row["length_m"] for key, row in clipped.items()} == pytest.approx(
        {1: 90, 2: 100, 4: 5}
    )
    assert [len(line) for line in clipped[1]["geom"]] == [2, 3]


def test_per_tile_lengths_sum_to_total_line_length(spark):
    rng = np.random.default_rng(8)
    corners = itertools.product(range(-3000, 3000, 500), repeat=2)
    tiles = [
        [[path(x, y, x + 500, y + 500, *apex)]]
        for x, y in corners
        for apex in ((x + 500, y), (x, y + 500))
    ]
    lines = [[path(*rng.uniform(-3000, 3000, 8))] for _ in range(30)]
    roads_df = make_df(spark, ROAD_SCHEMA, list(enumerate(lines)))
    areas_df = make_df(spark, AREA_SCHEMA, list(enumerate(tiles)))
    totals = (
        clipping.length_by_polygon(roads_df, "road_id", areas_df, "area_id")
        .toPandas()
        .groupby("road_id")
        .length_m.sum()
    )
    expected = [
        np.hypot(*(endpoints[:, 2:] - endpoints[:, :2]).T).sum()
        for endpoints in map(brute_force.segments, lines)
    ]
    assert list(totals) == pytest.approx(expected)


def test_clean_rings_closes_open_rings_and_drops_degenerate_ones(spark):
    open_ring = [*path(0, 0, 0, 0, 9, 0), None, *path(9, 0, 9, 9)]
    degenerate_ring = path(1, 1, 2, 2, 1, 1)
    geom = [
        [degenerate_ring, box(1, 1, 2, 2)],
        None,
        [open_ring, degenerate_ring, box(5, 1, 6, 2)],
    ]
    rings_df = boundaries.clean_rings(
        make_df(spark, AREA_SCHEMA, [(0, geom), *enumerate(INVALID_GEOMETRIES, 1)]),
        "area_id",
    )
    assert {
        key: row["ring"]
        for key, row in by_key(rings_df, "polygon_no", "ring_no").items()
    } == {
        (3, 1): path(0, 0, 9, 0, 9, 9, 0, 0),
        (3, 3): box(5, 1, 6, 2),
    }


def test_dissolve_removes_shared_edges_only_within_group(spark):
    squares = [
        (1, [[box(0, 0, 1, 1)]]),
        (1, [[box(1, 0, 2, 1)[::-1]]]),
        (2, [[box(2, 0, 3, 1)[:-1]]]),
    ]
    edges = set(
        map(
            tuple,
            boundaries.dissolve(
                make_df(spark, AREA_SCHEMA, squares), "area_id"
            ).collect(),
        )
    )
    assert len(edges) == 6 + 4
    assert {(1, 2, 0, 2, 1), (2, 2, 0, 2, 1)} <= edges and (1, 1, 0, 1, 1) not in edges


def make_rotated_polygons(collinear: bool) -> list:
    """Return polygons rotated and translated far from the origin, so edges coincide only up to rounding error.

    If ``collinear`` is true, return only geometries whose vertices all lie on one line; otherwise return the rest.
    """

    def transform_ring(ring: list[dict]) -> list[dict]:
        points = (
            complex(v["x"], v["y"]) * (1.096 + 0.822j) + (-91234.567 + 271828.183j)
            for v in ring
        )
        return [{"x": point.real, "y": point.imag} for point in points]

    def is_collinear(geom: list) -> bool:
        vertices = brute_force.edges(geom)[:, :2]
        return np.linalg.matrix_rank(vertices - vertices[0]) < 2

    return [
        [list(map(transform_ring, polygon)) for polygon in geom]
        for geom in make_random_polygons(77, 80)
        if is_collinear(geom) == collinear
    ]


@pytest.fixture(scope="module")
def awkward_areas():
    bow_tie = [[path(0, 0, 10, 10, 0, 10, 10, 0)]]
    disjoint = [[box(0, 0, 1, 1)], [box(0, 90, 1, 91)]]
    adjacent = [[box(0, 0, 4, 4)], [box(4, 1, 8, 3)]]
    touching_hole = [[box(0, 0, 8, 8), path(0, 4, 3, 3, 3, 5)]]
    nested = [[box(-size, -size, size, size)] for size in (1, 2, 3, 4)]
    return [
        POLYGON_WITH_HOLE,
        bow_tie,
        disjoint,
        adjacent,
        touching_hole,
        nested,
        *make_random_polygons(9, 60),
        *make_rotated_polygons(False),
    ]


ZERO_AREA_GEOMETRIES = [
    [[path(0, 0, 5, 5, 10, 10)]],
    [[box(0, 0, 3, 3)], [box(0, 0, 3, 3)]],
    *INVALID_GEOMETRIES,
    *make_rotated_polygons(True),
]


def test_interior_point_exists_iff_area_is_nonzero(spark, awkward_areas):
    areas_df = make_df(
        spark, AREA_SCHEMA, list(enumerate(awkward_areas + ZERO_AREA_GEOMETRIES))
    )
    points = by_key(boundaries.find_interior_points(areas_df, "area_id"), "area_id")
    assert set(points) == set(range(len(awkward_areas)))
    assert all(
        brute_force.is_inside_polygon(
            row["x"], row["y"], brute_force.edges(awkward_areas[i])
        )
        for i, row in points.items()
    )


def test_repaired_polygons_are_valid_and_cover_same_region(spark, awkward_areas):
    areas_df = make_df(
        spark, AREA_SCHEMA, list(enumerate(awkward_areas + ZERO_AREA_GEOMETRIES))
    )
    repaired = by_key(topology.make_valid(areas_df, "area_id"), "area_id")
    assert set(repaired) == set(range(len(awkward_areas)))
    assert [
        (repaired[i]["area_m2"], list(map(len, repaired[i]["geom"]))) for i in range(6)
    ] == [
        (9600, [2]),
        (50, [1, 1]),
        (2, [1, 1]),
        (24, [1]),
        (61, [2]),
        (40, [2, 2]),
    ]
    rng = np.random.default_rng(10)
    for area_id, row in repaired.items():
        for ring in map(brute_force.vertices, itertools.chain(*row["geom"])):
            assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1
        assert not brute_force.has_crossing_segments(brute_force.edges(row["geom"]))
        original_edges = brute_force.edges(awkward_areas[area_id])
        ring_edges = [
            [brute_force.edges([[ring]]) for ring in polygon] for polygon in row["geom"]
        ]
        for x, y in rng.uniform(
            original_edges[:, :2].min(axis=0),
            original_edges[:, :2].max(axis=0),
            (40, 2),
        ):
            is_inside = [
                [brute_force.is_inside_polygon(x, y, ring) for ring in polygon]
                for polygon in ring_edges
            ]
            assert sum(
                in_shell and not any(in_holes) for in_shell, *in_holes in is_inside
            ) == brute_force.is_inside_polygon(x, y, original_edges)
