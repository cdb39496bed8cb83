"""Invariant checks for jobs that sample, cluster, estimate or otherwise have more than one valid result."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from ampatlas.operators.typology import FEATURES
from tests import brute_force
from tests.helpers import by_key, column, rows_of


@pytest.fixture(scope="module")
def scenarios(expected):
    stations = expected["analysed_stations"].to_pandas().sort_values("station_id")
    is_non_metro = stations.district.notna() & ~stations.district.isin(
        ["Lisboa", "Porto"]
    )
    return {"national": stations, "without_metros": stations[is_non_metro]}


def find_nearest_neighbours(stations, k):
    return brute_force.neighbours(stations[["x", "y"]].to_numpy(), k)


def to_pandas_sorted_by_station(table, stations):
    assert sorted(table["station_id"].to_pylist()) == list(stations.station_id)
    return table.to_pandas().sort_values("station_id")


def test_evaluate_cluster_counts(results):
    typologies = results["station_typologies"].to_pandas()
    points = typologies[list(FEATURES)].to_numpy()
    fits = by_key(results["typology_count_scan"], "k")
    assert sorted(fits) == list(range(2, 9))
    assert fits[4]["within_ss"] == pytest.approx(
        brute_force.within_ss(points, typologies.cluster.to_numpy())
    )
    assert fits[4]["smallest_cluster"] == typologies.cluster.value_counts().min()
    for k, fit in fits.items():
        assert (fit["stations"], fit["total_ss"]) == (
            len(points),
            pytest.approx((points**2).sum()),
        )
        assert fit["within_ss"] <= 1.02 * brute_force.best_kmeans_cost(points, k)
        assert fit["explained_share"] == pytest.approx(
            1 - fit["within_ss"] / fit["total_ss"]
        )


@pytest.fixture(scope="module")
def municipalities(rough_dir):
    return by_key(pq.read_table(f"{rough_dir}/municipalities.parquet"), "dtmn")


def test_label_points_are_strictly_inside_polygons(results, municipalities):
    points = by_key(results["municipality_label_points"], "municipality_code")
    assert set(points) == set(municipalities)
    for code, point in points.items():
        geom = municipalities[code]["geom"]
        assert (point["x"] is None) == (geom is None)
        assert geom is None or brute_force.is_inside_polygon(
            point["x"], point["y"], brute_force.edges(geom)
        )


def test_topology_repair_preserves_polygon_coverage(results, municipalities):
    repaired = column(results["repair_polygon_topology"], "municipality_code", "geom")
    assert set(repaired) == {
        code for code, row in municipalities.items() if row["geom"]
    }
    rng = np.random.default_rng(0)
    for code, geom in repaired.items():
        original_edges = brute_force.edges(municipalities[code]["geom"])
        repaired_edges = brute_force.edges(geom)
        for x, y in rng.choice(original_edges[:, :2], 12) + rng.normal(0, 300, (12, 2)):
            assert brute_force.is_inside_polygon(
                x, y, original_edges
            ) == brute_force.is_inside_polygon(x, y, repaired_edges)


def test_clipped_segments_lie_on_road_and_within_district(
    results, rough_dir, municipalities
):
    roads = column(pq.read_table(f"{rough_dir}/roads.parquet"), "road_id", "geom")
    boundaries = [
        brute_force.edges(row["geom"])
        for row in municipalities.values()
        if row["distrito"] == "Coimbra"
    ]
    for row in rows_of(results["clip_roads_to_district"]):
        clipped_segments = brute_force.segments(row["geom"])
        road_segments = brute_force.segments(roads[row["road_id"]])
        assert np.hypot(
            *(clipped_segments[:, 2:] - clipped_segments[:, :2]).T
        ).sum() == pytest.approx(row["length_m"])
        for x, y in (clipped_segments[:, :2] + clipped_segments[:, 2:]) / 2:
            assert brute_force.distance(x, y, road_segments) < 1e-6
            assert any(
                brute_force.is_inside_polygon(x, y, edges)
                or brute_force.distance(x, y, edges) < 1e-6
                for edges in boundaries
            )
