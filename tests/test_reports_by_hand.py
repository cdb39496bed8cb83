"""Test reports against hand-calculated values for a synthetic country with three municipalities."""

import math
from datetime import datetime

import pytest

from ampatlas.functions.projection import ORIGIN_LATITUDE, ORIGIN_LONGITUDE
from ampatlas.operators import sessions, typology
from ampatlas.plans import context, coverage, demand, expansion
from ampatlas.plans.study import Study
from tests.helpers import box, by_key, column, make_df, path, record, rows_of

# Municipality code -> (district, population, kW per station). Listed west to east; each is 10 km wide.
MUNICIPALITIES = {
    "0001": ("Coimbra", 10_000, [22, 50]),
    "0002": ("COIMBRA", 30_000, []),
    "0003": ("Porto", 50_000, [150]),
}
STATISTIC_COLUMNS = (
    "mean_value",
    "deviation",
    "min_value",
    "q1",
    "median_value",
    "q3",
    "max_value",
)


@pytest.fixture(scope="module")
def country(spark, tmp_path_factory) -> str:
    tables = {"municipalities": [], "census": [], "asset_registry": []}
    for index, (code, (district, population, powers_kw)) in enumerate(
        MUNICIPALITIES.items()
    ):
        area = {
            "area_ha": 10_000,
            "geom": [[box(10_000 * index - 5000, -5000, 10_000 * index + 5000, 5000)]],
        }
        tables["municipalities"].append(
            {"dtmn": code, "distrito": district, "nuts_1": "Continente", **area}
        )
        tables["census"].append(
            {
                "census_id": index,
                "codigo_local_residencia": code,
                "hab_total_hm": population,
            }
        )
        location = {
            "latitude": ORIGIN_LATITUDE,
            "longitude": ORIGIN_LONGITUDE + 0.117 * index,
        }
        tables["asset_registry"] += [
            {
                "asset_id": kw,
                "id_charging_station": f"S{kw}",
                "evse_uid": "E",
                "connector_uid": "C",
            }
            | {"max_electric_power": 1000 * kw, **location}
            for kw in powers_kw
        ]
    tables["roads"] = [
        {"road_id": 1, "categoria": "Rua", "geom": [path(1000, 0, 20_000, 0)]}
    ]
    tables["charge_sessions"] = [
        record(1, id_charging_station="S22", total_energy=10),
        record(
            2,
            datetime(2021, 5, 1, 23),
            id_charging_station="S22",
            connector_id="A-01-02",
            total_energy=30,
        ),
        record(3, id_charging_station="S150"),
    ]
    data_dir = tmp_path_factory.mktemp("country")
    for name, rows in tables.items():
        make_df(spark, name, rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def statistics_by_indicator(df, count_col: str) -> dict[str, list]:
    return {
        name: [row[count_col], *map(row.get, STATISTIC_COLUMNS)]
        for name, row in by_key(df, "indicator").items()
    }


def test_demand_headline_excludes_metros(spark, country):
    assert rows_of(demand.demand_headline_without_metros(spark, country)) == [
        {
            "sessions": 2,
            "energy_kwh": 40,
            "mean_kwh": 20,
            "active_stations": 1,
            "active_connectors": 2,
        }
        | {
            "active_evses": 1,
            "daytime_share": 0.5,
            "working_hours_share": 0.5,
            "installed_stations": 2,
        }
        | {
            "installed_kw": 72,
            "idle_stations": 1,
            "installed_evses": 2,
            "installed_connectors": 2,
        }
    ]
    all_excluded_df = demand.demand_headline_without_metros(
        spark, country, excluded_districts=["porto", "coimbra"]
    )
    assert tuple(all_excluded_df.first()) == (
        0,
        None,
        None,
        0,
        0,
        0,
        None,
        None,
        0,
        None,
        0,
        None,
        None,
    )


def test_coverage_report(spark, country):
    stats = statistics_by_indicator(
        coverage.municipal_coverage_report(spark, country), "municipalities"
    )
    assert len(stats) == 9
    assert stats["stations"] == [3, 1, 1, 0, 0.5, 1, 1.5, 2]
    assert stats["road_km"] == pytest.approx(
        [3, 19 / 3, math.sqrt(31 / 3), 4, 4.5, 5, 7.5, 10]
    )
    assert stats["kw_per_10k"] == pytest.approx(
        [3, 34, math.sqrt(1308), 0, 15, 30, 51, 72]
    )


def test_district_context(spark, country):
    stats = statistics_by_indicator(
        coverage.describe_district_context(spark, country), "municipalities"
    )
    assert stats["people_per_km2"] == pytest.approx(
        [2, 200, 100 * math.sqrt(2), 100, 150, 200, 250, 300]
    )
    assert stats["stations_per_10k"] == pytest.approx(
        [2, 1, math.sqrt(2), 0, 0.5, 1, 1.5, 2]
    )
    unknown_district_stats = statistics_by_indicator(
        coverage.describe_district_context(spark, country, district="Faro"),
        "municipalities",
    )
    assert unknown_district_stats == dict.fromkeys(stats, [0, *[None] * 7])


def test_priority_statistics_include_only_priority_stations(
    spark, country, monkeypatch
):
    stations_df = Study(spark, country).pressure.selectExpr(
        "*", "station_id = 'S150' AS is_priority"
    )
    monkeypatch.setattr(Study, "priorities", stations_df)
    stats = statistics_by_indicator(
        expansion.describe_priority_stations(spark, country), "stations"
    )
    assert len(stats) == 10
    assert (stats["total_kw"], stats["has_fast"]) == (
        [1, 150, None, *[150] * 5],
        [1, 1, None, *[1] * 5],
    )


def test_road_labels_are_configurable(spark, country):
    result_df = context.road_category_distribution(
        spark, country, labels={"Rua": "Street"}
    )
    assert column(result_df, "english_label", "stations") == {"Street": 2}


def test_outlier_screen_detects_single_outlier_among_valid_records(spark):
    # Inject one outlier at every fifth station by multiplying a record's energy by 1000.
    outlier_keys = {(station, 0) for station in range(0, 60, 5)}
    records = [
        record(
            1000 * station + n,
            id_charging_station=str(station),
            total_energy=(5 + (station + n) % 15) * factor,
        )
        for station in range(60)
        for n in range(2 + 5 * station)
        for factor in [1000 if (station, n) in outlier_keys else 1]
    ]
    supply_df = spark.range(60).selectExpr(
        "string(id) AS station_id", "'1' AS municipality_code", "'D' AS district"
    )
    unified_df = sessions.unify_sessions(
        sessions.clean_months(make_df(spark, "charge_sessions", records))
    )
    screened_df = typology.screen_outliers(
        sessions.valid_sessions(
            unified_df, supply_df.selectExpr("*", "22000 AS max_watts")
        )
    )
    assert set(by_key(screened_df.filter("is_suspect"), "station_id")) == {
        str(station) for station, _ in outlier_keys
    }
