"""Tests for connected components, Moran's I and k-means on small inputs with known results."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ampatlas.operators import graphs
from ampatlas.operators.spatial import components
from ampatlas.operators.stats import kmeans
from ampatlas.operators.stats.global_moran import (
    SeededPermutations,
    global_moran,
    with_interpretation,
)
from ampatlas.operators.stats.local_moran import with_lisa_class, local_moran
from tests import brute_force
from tests.helpers import by_key, column, make_df, rows_of

GRAPH_SCHEMA = "id string, v double, position long, neighbours array<struct<position: long, v: double>>"


def make_graph_df(spark, coords, values, k):
    neighbours = brute_force.neighbours(
        np.array(coords, dtype=float).reshape(len(values), -1), k
    ).tolist()
    rows = [
        (
            f"S{len(values) - n:04d}",
            value,
            n,
            [{"position": other, "v": values[other]} for other in neighbours[n]],
        )
        for n, value in enumerate(values)
    ]
    return make_df(spark, GRAPH_SCHEMA, rows)


def component_labels(spark, edges_by_graph: dict, edges_per_task: int) -> dict:
    edges = [
        (graph, *edge)
        for graph, graph_edges in edges_by_graph.items()
        for edge in graph_edges
    ]
    edges_df = make_df(spark, "graph int, tail long, head long", edges)
    rows_by_node = by_key(
        graphs.connected_components(edges_df, len(edges), edges_per_task),
        "graph",
        "node",
    )
    return {key: row["component"] for key, row in rows_by_node.items()}


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record the task count and leading endpoint column of each graph contraction pass."""
    calls, original_contract = [], graphs._contract

    def spy_contract(links, tasks, ends):
        calls.append((tasks, ends[0]))
        return original_contract(links, tasks, ends)

    monkeypatch.setattr(graphs, "_contract", spy_contract)
    return calls


def test_components_of_long_paths_and_hubs_across_many_tasks(spark):
    node_ids = np.random.default_rng(11).permutation(900).tolist()
    edges_by_graph = {
        1: [
            *zip(node_ids[:499], node_ids[1:500]),
            *zip(node_ids[500:], node_ids[501:]),
        ],
        2: [(node, 450) for node in range(0, 900, 3)]
        + [(node, node + 3) for node in range(1, 890, 3)],
    }
    assert component_labels(spark, edges_by_graph, 300) == {
        (graph, node): min_node
        for graph, edges in edges_by_graph.items()
        for node, min_node in brute_force.connected_components(
            set(itertools.chain(*edges)), edges
        ).items()
    }


def test_first_pass_on_small_graph_uses_default_parallelism(spark, passes):
    assert component_labels(spark, {0: [(3, 2), (2, 1)]}, 1000) == {
        (0, 1): 1,
        (0, 2): 1,
        (0, 3): 1,
    }
    assert passes == [(spark.sparkContext.defaultParallelism, "tail")]


def test_stalled_contraction_switches_partition_endpoint(spark, passes):
    # Each hub's edges are spaced so that no range partition on tail contains two of them.
    hub_edges = [(node, 1000 + node % 40) for node in range(400)]
    labels = component_labels(spark, {0: hub_edges}, 30)
    assert labels == {(0, node): node % 40 for node in range(400)} | {
        (0, 1000 + hub): hub for hub in range(40)
    }
    assert [endpoint for _, endpoint in passes[:2]] == ["tail", "head"]


def test_components_are_labelled_by_min_id(shuffling):
    graph_df = make_graph_df(shuffling, [0, 1, 10, 11], [0.0] * 4, 2)
    components_df = components.label_components(graph_df, "id", [1, 2])
    assert sorted(map(tuple, components_df.collect())) == [
        *(
            (1, f"S000{n}", "S0001" if n < 3 else "S0003", 2, 2, False)
            for n in (1, 2, 3, 4)
        ),
        *((2, f"S000{n}", "S0001", 4, 1, False) for n in (1, 2, 3, 4)),
    ]


@pytest.mark.parametrize(
    "spots, answer",
    [
        ([5], (1, None)),
        ([0, 1, 10, 11], (2, 2)),
        ([*range(5), *range(90, 95)], (5, 2)),
        ([0] * 8 + [9] * 8, (None, 2)),
    ],
)
def test_minimum_connected_k(spark, spots, answer):
    assert (
        components.find_min_connected_k(
            make_graph_df(spark, spots, [0.0] * len(spots), 6), 6
        )
        == answer
    )


def test_moran_statistics_of_two_pairs(spark):
    graph_df = make_graph_df(spark, [0, 1, 10, 11], [1.0, 2.0, 8.0, 9.0], 1)
    (global_stats,) = rows_of(global_moran(graph_df, ["v"]))
    assert (global_stats["moran_i"], global_stats["expected_i"]) == pytest.approx(
        (0.96, -1 / 3)
    )
    assert global_stats["p_value"] == pytest.approx(
        1 / 3, abs=brute_force.sampling_error(1 / 3)
    )
    local_stats = local_moran(graph_df, "v").toPandas().sort_values("v")
    assert (list(local_stats.quadrant), list(local_stats.local_i)) == (
        [3, 3, 1, 1],
        pytest.approx([0.72] * 4),
    )
    assert list(local_stats.p_value) == pytest.approx(
        [1 / 3] * 4, abs=brute_force.sampling_error(1 / 3)
    )


def test_moran_statistics_are_null_for_constant_column(spark):
    graph_df = make_graph_df(spark, [0, 1, 5], [0.1] * 3, 2)
    (global_stats,) = with_interpretation(global_moran(graph_df, ["v"])).collect()
    assert tuple(global_stats) == (
        "v",
        3,
        None,
        None,
        None,
        None,
        "Not statistically significant",
    )
    local_stats = (
        with_lisa_class(local_moran(graph_df, "v")).drop("id", "v").distinct().collect()
    )
    assert list(map(tuple, local_stats)) == [
        (None, None, None, None, None, False, "Not significant")
    ]


def test_moran_results_are_independent_of_partitioning(spark, shuffling):
    rng = np.random.default_rng(12)
    coords = rng.uniform(0, 100, (150, 2))
    values = np.round(coords[:, 0] / 30 + rng.exponential(1, 150)).tolist()
    graph_df = make_graph_df(spark, coords, values, 4)
    repartitioned_df = make_graph_df(shuffling, coords, values, 4).repartition(7)
    (global_stats,) = rows_of(with_interpretation(global_moran(graph_df, ["v"], 199)))
    assert global_stats["interpretation"] == "Positive spatial autocorrelation"
    assert rows_of(
        with_interpretation(
            global_moran(repartitioned_df, ["v"], 199, block_stations=7)
        )
    ) == [pytest.approx(global_stats)]
    local_stats = by_key(local_moran(graph_df, "v"), "id")
    assert by_key(local_moran(repartitioned_df, "v"), "id") == local_stats
    assert by_key(local_moran(graph_df, "v", seed=7), "id") != local_stats
    expected_p = brute_force.local_p_values(
        np.array(values), brute_force.neighbours(coords, 4)
    )
    actual_p = np.array(
        [
            local_stats[station_id]["p_value"]
            for station_id in sorted(local_stats, reverse=True)
        ]
    )
    assert (abs(actual_p - expected_p) <= brute_force.sampling_error(expected_p)).all()


@pytest.mark.parametrize("stations", [2, 63, 64, 65, 1000, 70_001])
def test_permutation_is_bijective_and_consistent_on_subsets(stations):
    permutations = SeededPermutations(stations, 1, seed=42)
    positions = np.arange(stations)
    permuted = permutations.apply(0, positions)
    assert np.array_equal(np.sort(permuted), positions)
    assert np.array_equal(permutations.apply(0, positions[1::3]), permuted[1::3])


def test_permutations_are_uniform():
    permutations = SeededPermutations(4, 4800, seed=42)
    counts = Counter(
        tuple(permutations.apply(index, np.arange(4)))
        for index in range(permutations.count)
    )
    chi_squared = sum((count - 200) ** 2 / 200 for count in counts.values())
    assert len(counts) == 24 and chi_squared < 50


def test_kmeans_recovers_known_clusters_in_any_row_order(spark):
    rng = np.random.default_rng(13)
    true_labels = rng.choice(3, 9000, p=[0.8, 0.19, 0.01])
    points = np.array([(-9, 0, 0), (0, 9, 0), (30, 0, 9)])[true_labels] + rng.normal(
        0, 1, (9000, 3)
    )
    rows = [(row_id, *point) for row_id, point in enumerate(points.tolist())]
    schema = "id int, a double, b double, c double"
    features = ["a", "b", "c"]
    df = make_df(spark, schema, rows)
    fit = kmeans.kmeans(df, features, [3])[3]
    labels = column(
        df.selectExpr("id", f"{kmeans.nearest_centre_sql(features, fit.centres)} AS n"),
        "id",
        "n",
    )
    assert labels == dict(enumerate(true_labels))
    assert fit.within_ss == pytest.approx(brute_force.within_ss(points, true_labels))
    reordered_fit = kmeans.kmeans(
        make_df(spark, schema, rows[::-1]).repartition(5), features, [2, 3]
    )[3]
    assert np.array_equal(reordered_fit.centres, fit.centres)


@pytest.mark.parametrize(
    "values, sizes", [([], None), ([2.0] * 5, [5]), ([0.0, 0.0, 1e-4, 3.0], [2, 1, 1])]
)
def test_kmeans_caps_cluster_count_at_distinct_row_count(spark, values, sizes):
    fits = kmeans.kmeans(
        make_df(spark, "a double", [(value,) for value in values]), ["a"], [4]
    )
    assert {k: fit.sizes.tolist() for k, fit in fits.items()} == (
        {len(sizes): sizes} if sizes else {}
    )


def test_kmeans_fits_centroids_on_all_rows_and_reports_non_convergence(spark, caplog):
    points = np.random.default_rng(14).uniform(-3, 3, (40_000, 4)) * [2, 1.5, 1, 1]
    features = list("abcd")
    df = spark.createDataFrame(pd.DataFrame(points, columns=features))
    fit = kmeans.kmeans(df, features, [4], restarts=4)[4]
    labels = ((points[:, None] - fit.centres) ** 2).sum(axis=2).argmin(axis=1)
    assert (
        fit.converged
        and not caplog.text
        and fit.sizes.tolist() == np.bincount(labels).tolist()
    )
    assert fit.within_ss == pytest.approx(
        brute_force.within_ss(points, labels), rel=1e-9
    )
    assert (brute_force.nearest_centroid(points, labels) == labels).mean() > 0.99

    assert not kmeans.kmeans(df, features, [4], restarts=4, max_iterations=2)[
        4
    ].converged
    assert "not converged after 2 iterations" in caplog.text
