"""Test joins, ranking, quantiles and summaries with skewed keys and degenerate input."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from ampatlas.errors import DataQualityError
from ampatlas.operators import demand, joins, ranking, summaries, supply
from ampatlas.operators.stats.quantiles import quantiles_from_counts, exact_quantiles
from tests.helpers import by_key, column, make_df, rows_of


def max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_fits_broadcast_respects_threshold(spark, shuffling):
    assert joins.fits_broadcast(spark, joins.DEFAULT_MAX_BROADCAST_BYTES)
    assert not joins.fits_broadcast(spark, joins.DEFAULT_MAX_BROADCAST_BYTES + 1)
    assert not joins.fits_broadcast(shuffling, 0)


def test_repartitions_only_tables_too_small_to_use_all_cores(spark, tmp_path):
    spark.range(0, 50_000, 1, 1).write.parquet(str(tmp_path / "table"))
    session = spark.newSession()
    df = session.read.parquet(str(tmp_path / "table"))
    assert max_partition_rows(joins.repartition_if_needed(df, "id")) < 50_000
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    assert joins.repartition_if_needed(df, "id") is df


def test_lookup_join_distributes_skewed_keys_without_losing_rows(shuffling):
    facts = shuffling.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup = shuffling.range(20_000).selectExpr("id AS key", "2 * id AS twice")
    joined = joins.lookup_join(facts, lookup, ["key"], ["id"], "left")
    totals = joined.selectExpr(
        "count(*)",
        "count(DISTINCT id)",
        "count_if(twice <=> if(key < 20000, 2 * key, NULL))",
    )
    assert tuple(totals.first()) == (30_000,) * 3
    assert max_partition_rows(joined) < 10_000


def test_grid_cell_join_returns_each_pair_once_when_both_sides_are_skewed(shuffling):
    left = shuffling.range(900).selectExpr("id AS a", "if(id < 600, 0, id) AS cell")
    right = shuffling.range(900).selectExpr("id AS b", "if(id < 500, 0, id) AS cell")
    pairs = joins.join_on_grid_cell(
        left, right, ["cell"], left_bytes=900 * joins.estimate_row_bytes(left)
    )
    assert (
        tuple(pairs.selectExpr("count(*)", "count(DISTINCT a, b)").first())
        == (600 * 500 + 300,) * 2
    )
    assert max_partition_rows(pairs) < 600 * 500 / 2


def test_merge_rejects_duplicate_keys_and_preserves_existing_columns(spark):
    base = make_df(spark, "id int, name string", [(1, "one"), (2, "two")])
    other = make_df(spark, "id int, name string, size int", [(1, "uno", 5)])
    assert by_key(joins.merge_one_to_one("id", base, other), "id") == {
        1: {"id": 1, "name": "one", "size": 5},
        2: {"id": 2, "name": "two", "size": None},
    }
    with pytest.raises(DataQualityError, match="id = 1 occurs 2 times"):
        joins.merge_one_to_one("id", base, other.union(other))


def test_ranks_and_running_totals_continue_across_partitions(shuffling):
    counts = np.random.default_rng(1).integers(1, 9, 1500).tolist()
    stations = make_df(
        shuffling, "station_id int, sessions long", list(enumerate(counts))
    )
    curve = ranking.pareto_curve(stations).toPandas().sort_values("station_rank")
    assert list(curve.station_rank) == list(range(1, 1501))
    assert (
        list(curve.cumulative_sessions)
        == np.cumsum(sorted(counts, reverse=True)).tolist()
    )
    assert list(curve.station_label.iloc[[0, 999]]) == ["CS001", "CS1000"]


@pytest.mark.parametrize(
    "counts, within",
    [([40, 30, 20, 10], [1, 2]), ([5, 3, 2], [1, 2]), ([9], [0, 0]), ([], [0, 0])],
)
def test_concentration_excludes_station_that_crosses_threshold(spark, counts, within):
    stations = make_df(
        spark, "station_id string, sessions long", [(f"S{n}", n) for n in counts]
    )
    assert column(
        ranking.compute_concentration(stations), "level_pct", "stations"
    ) == dict(zip((50, 80), within))


def test_distances_within_one_micrometre_are_ties(spark):
    candidates = [
        ("a", 3, 5.0000009),
        ("a", 2, 5.0000018),
        ("a", 1, 5.00000195),
        ("b", 2, 1.0),
        ("b", 1, 1.1),
    ]
    closest = ranking.closest_per_group(
        make_df(spark, "key string, id int, distance double", candidates), ["key"], "id"
    )
    assert column(closest, "key", "id") == {"a": 2, "b": 2}


@pytest.mark.parametrize("keys", [["name"], []])
def test_quantiles_stay_exact_when_groups_exceed_max_values(shuffling, keys):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.lognormal(0, 3, 30_000).tolist(),
        "two values": [1.0] * 2000 + [9.0] * 2000,
        "constant": [4.0] * 900 + [None] * 50,
        None: rng.integers(-5, 400, 3001).astype(float).tolist(),
        "small": [1.0, 2.0, 3.0, 10.0],
        "empty": [None] * 500,
    }
    df = make_df(
        shuffling,
        "name string, v double",
        [(name, v) for name, values in groups.items() for v in values],
    )
    quantile_specs = {
        f"q{percent}": ("v", percent / 100) for percent in (0, 25, 50, 90, 100)
    }
    actual = rows_of(
        exact_quantiles(
            df.repartition(7),
            keys,
            quantile_specs,
            also=["count(v) AS n"],
            max_values=200,
        )
    )
    assert len(actual) == (len(groups) if keys else 1)
    for row in actual:
        values = [
            v
            for v in (groups[row["name"]] if keys else sum(groups.values(), []))
            if v is not None
        ]
        assert row["n"] == len(values)
        for name, (_, fraction) in quantile_specs.items():
            assert row[name] == (
                pytest.approx(np.quantile(values, fraction), rel=1e-12)
                if values
                else None
            )


def test_quantiles_from_counts_are_exact(shuffling):
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.normal(0, 50, 5000).tolist(),
        "two values": [1.0] * 200 + [9.0] * 200,
        "close": (1 + rng.integers(0, 40, 300) / 1e6).tolist(),
        "single": [-2.0],
    }
    rows = [(name, v) for name, values in groups.items() for v in [*values, None]] + [
        ("empty", None)
    ]
    quantile_specs = {
        f"q{percent}": ("v", percent / 100) for percent in (0, 25, 50, 90, 100)
    }
    actual = by_key(
        quantiles_from_counts(
            make_df(shuffling, "name string, v double", rows), ["name"], quantile_specs
        ),
        "name",
    )
    assert {name: [row[q] for q in quantile_specs] for name, row in actual.items()} == {
        name: pytest.approx(np.quantile(values, [0, 0.25, 0.5, 0.9, 1]), rel=1e-12)
        for name, values in groups.items()
    }


def test_histogram_bin_edges(spark):
    values = [("range", v) for v in (0.0, 0.1, 0.3, 0.7 - 0.4, 1.0, None)] + [
        ("single", 7.0),
        ("none", None),
    ]
    bins = by_key(
        summaries.histogram(
            make_df(spark, "m string, v double", values), "m", "v", bins=10
        ),
        "m",
        "bin",
    )
    assert {key: row["stations"] for key, row in bins.items() if row["stations"]} == {
        ("range", 1): 1,
        ("range", 2): 1,
        ("range", 4): 2,
        ("range", 10): 1,
        ("single", 6): 1,
    }
    assert (
        len(bins),
        bins["single", 1]["lower_edge"],
        bins["single", 10]["upper_edge"],
    ) == (20, 6.5, 7.5)


def test_values_are_scaled_within_their_group_or_overall(spark):
    df = make_df(
        spark,
        "id int, g string, v int",
        [(1, "a", 0), (2, None, 2), (3, None, 4), (4, "b", 8)],
    )
    by_group, overall = (
        summaries.scale_to_maximum(df, {"scaled": "v"}, group_col)
        for group_col in ("g", None)
    )
    assert column(by_group, "id", "scaled") == {1: None, 2: 50, 3: 100, 4: 100}
    assert column(overall, "id", "scaled") == {1: 0, 2: 25, 3: 50, 4: 100}


def test_correlation_is_null_for_zero_variance(spark):
    rows = [
        ("line", 1, 0.1),
        ("line", 2, 0.2),
        ("line", 3, 0.3),
        ("flat", 1, 0.1),
        ("flat", 2, 0.1),
        ("one", 1, 1.0),
    ]
    actual = summaries.correlation(
        make_df(spark, "g string, a int, b double", rows), "a", "b", ["g"]
    )
    assert column(actual, "g", "correlation") == {
        "line": pytest.approx(1),
        "flat": None,
        "one": None,
    }


def test_published_energy_rounds_half_to_even(spark):
    schema = "station_id string, district string, municipality string, sessions long, users long, energy_kwh double"
    rows = [
        ("b", "D", "M", 1234, 0, 250.0),
        ("a", "D", "M", 1234, 1000, 1234550.0),
        ("c", "D", "M", 5, 1, None),
    ]
    top_stations = demand.publish_top_stations(make_df(spark, schema, rows)).drop(
        "district", "municipality"
    )
    assert sorted(map(tuple, top_stations.collect())) == [
        ("CS001", "1,234", "1,000", "1,234.6"),
        ("CS002", "1,234", "0", "0.2"),
        ("CS003", "5", "1", None),
    ]


def test_station_spanning_municipalities_yields_one_row_at_most_central_point(
    any_session,
):
    schema = """asset_id long, station_id string, x double, y double, municipality_code string, municipality string,
        district string, nuts_1 string, evse_uid string, connector_uid string, power_type string,
        max_electric_power int"""
    rows = [
        (1, "S", 0.0, 0.0, "0102", "Aa", None, "Continente ", "e1", "c1", "dc", 50_000),
        (2, "S", 1.0, 0.0, "0101", "Zz", "Z", "Continente", "e1", "c1", None, None),
        (3, "S", 10.0, 0.0, "0101", "Zz", "Z", "Continente", None, "c2", "AC", 49_999),
        (4, "S", 900.0, 0.0, "4801", "Isle", "I", "Ilhas", "e2", "c3", "DC", 99_000),
        (5, None, 0.0, 0.0, "0101", "Zz", "Z", "Continente", "e3", "c4", "DC", 99_000),
    ]
    (station,) = supply.station_supply(make_df(any_session, schema, rows)).collect()
    assert tuple(station) == (
        "S",
        "0102",
        "Aa",
        None,
        1,
        2,
        50.0,
        99.999,
        49.9995,
        1,
        1,
        1,
        1,
        1.0,
        0.0,
        50_000,
    )
