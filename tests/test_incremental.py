"""Test that stored summaries match a full rebuild after any loads or failures and only changed data is reaggregated."""

from datetime import date, datetime, timedelta

import pytest

from ampatlas.operators import demand, month_summaries, sessions
from ampatlas.operators.distinct_sets import IdDictionary
from ampatlas.plans import ingest
from ampatlas.plans.incremental import StationPartials
from ampatlas.settings import DEFAULTS
from ampatlas.storage.scratch import stage
from ampatlas.streaming.upserts import StationMonths
from tests.helpers import assert_same_rows, column, make_df, record, rows_of
from tests.made_up_files import build_session_csv

SUPPLY_SCHEMA = "station_id string, municipality_code string, district string, max_watts int, evses long"
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_supply_df(spark, **max_watts: int):
    return make_df(
        spark,
        SUPPLY_SCHEMA,
        [(station, "0101", "D", watts, 1) for station, watts in max_watts.items()],
    )


def crash(*_):
    raise OSError("made-up crash")


def test_distinct_counts_stay_exact_across_buckets_as_dictionary_grows(spark, tmp_path):
    def build_summary(month: date, first_user: int, last_user: int):
        sessions_df = spark.range(first_user, last_user + 1).selectExpr(
            *(f"DATE'{month}' AS {name}" for name in ("source_month", "start_month")),
            *(
                f"CAST({value} AS decimal(21, 15)) AS {name}"
                for name, value in (("energy_kwh", 2), ("cost", "NULL"))
            ),
            "'1' AS station_id",
            "string(id % 3) AS connector_id",
            "CASE id WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(id) END AS user_id",
        )
        return month_summaries.summarise_months(
            month_summaries.extract_monthly_ids(sessions_df),
            IdDictionary(spark, tmp_path),
        )

    summaries_df = stage(build_summary(JANUARY, 0, 50_000)).union(
        stage(build_summary(MARCH, 40_001, 90_000))
    )
    assert sorted(
        map(tuple, month_summaries.demand_by_range(summaries_df).collect())
    ) == [
        (JANUARY, JANUARY, 50_001, 100_002, None, 1, 3, 50_000),
        (JANUARY, MARCH, 100_001, 200_002, None, 1, 3, 90_000),
        (MARCH, MARCH, 50_000, 100_000, None, 1, 3, 50_000),
    ]
    assert month_summaries.demand_between(summaries_df, JANUARY, MARCH).first() == (
        100_001,
        200_002,
        None,
        1,
        3,
        90_000,
    )
    assert month_summaries.demand_between(summaries_df, FEBRUARY, FEBRUARY).first() == (
        0,
        None,
        None,
        0,
        0,
        0,
    )


def test_refresh_reaggregates_only_new_months_and_stations_with_changed_power(
    spark, tmp_path, monkeypatch
):
    aggregated_ids = []
    original_station_partials = demand.station_partials

    def spy_station_partials(flagged_df, counted):
        aggregated_ids.extend(
            row.record_id for row in flagged_df.select("record_id").collect()
        )
        return original_station_partials(flagged_df, counted)

    def write_month(month: date, *stations: str) -> None:
        ids = range(10 * month.month, 10 * month.month + len(stations))
        rows = [
            record(n, source_month=month, id_charging_station=name)
            for n, name in zip(ids, stations, strict=True)
        ]
        cleaned_table.replace_months(
            sessions.clean_months(make_df(spark, "charge_sessions", rows)), [month]
        )

    def refresh(**max_watts: int) -> tuple[dict, list[int]]:
        aggregated_ids.clear()
        partials = StationPartials(
            cleaned_table, tmp_path / "partials", DEFAULTS
        ).refresh(make_supply_df(spark, **max_watts))
        return column(
            demand.merge_partial_totals(partials), "station_id", "sessions"
        ), sorted(aggregated_ids)

    monkeypatch.setattr(demand, "station_partials", spy_station_partials)
    cleaned_table = ingest.cleaned_sessions_table(spark, tmp_path)
    write_month(JANUARY, "A", "B", "C")
    write_month(FEBRUARY, "A", "B")
    assert refresh(A=22_000, B=100) == ({"A": 2, "C": 1}, [10, 11, 12, 20, 21])
    write_month(FEBRUARY)
    write_month(MARCH, "A", "A")
    assert refresh(A=22_000, B=22_000, C=100) == ({"A": 3, "B": 1}, [11, 12, 30, 31])
    assert refresh(A=22_000, B=22_000, C=100) == ({"A": 3, "B": 1}, [])


def test_late_record_is_upserted_exactly_once_without_recomputing_month(
    spark, tmp_path, staged
):
    supply_df = make_supply_df(spark, A=None, B=None)
    january_rows = [
        record(n, datetime(2024, 1, 1) + timedelta(hours=n)) for n in range(300)
    ]
    initial_df = make_df(
        spark, "charge_sessions", [*january_rows, record(300, id_charging_station="B")]
    )
    StationMonths(supply_df, tmp_path).apply_batch(initial_df)

    correction = record(
        301,
        id_session=300,
        lasts=timedelta(hours=2),
        id_charging_station="B",
        total_energy=None,
    )
    late_df = make_df(spark, "charge_sessions", [correction])
    failing_table = StationMonths(supply_df, tmp_path)
    failing_table.months.merge = crash
    staged.clear()
    with pytest.raises(OSError, match="made-up crash"):
        failing_table.apply_batch(late_df)
    table = StationMonths(supply_df, tmp_path)
    table.apply_batch(late_df)
    actual = {
        row["station_id"]: (row["sessions"], row["energy_kwh"])
        for row in rows_of(table.read())
    }
    assert actual == {"A": (300, 6000.0), "B": (1, None)}
    assert max(step.rows for step in staged) == 2


def test_large_historical_months_are_copied_and_cleaned_without_repartitioning(
    spark, deliver, tmp_path, saved, monkeypatch
):
    monkeypatch.setattr("ampatlas.storage.store.MIN_MONTH_ROWS", 20)
    january_rows = [
        *map(record, range(30)),
        record(30, id_session=7, lasts=timedelta(hours=2)),
    ]
    zero_duration_rows = [
        record(n, source_month=FEBRUARY, lasts=timedelta(0)) for n in range(40, 70)
    ]
    records_df = make_df(
        spark,
        "charge_sessions",
        [*january_rows, *zero_duration_rows, record(70, source_month=MARCH)],
    )
    history_df = stage(records_df.coalesce(1))
    delivery = ingest.read_folder(
        spark, "sessions", deliver({"2024-04.csv": build_session_csv({})})
    )
    (april,) = ingest.reload_months(history_df, delivery, tmp_path)

    raw_table = ingest.raw_sessions_table(spark, tmp_path)
    cleaned_table = ingest.cleaned_sessions_table(spark, tmp_path)
    history_filter = f"source_month < DATE'{april}'"
    expected_df = sessions.clean_months(history_df)
    assert_same_rows(
        raw_table.read().filter(history_filter).select(history_df.columns), history_df
    )
    assert_same_rows(
        cleaned_table.read().filter(history_filter).select(expected_df.columns),
        expected_df,
    )
    assert (
        cleaned_table.months()
        == raw_table.months() - {FEBRUARY}
        == {JANUARY, MARCH, april}
    )
    copy_plan, clean_plan = (
        plan for folder, plan in saved.items() if folder.endswith(str(JANUARY))
    )
    assert (
        "Exchange" not in copy_plan
        and "Sort" not in copy_plan
        and "REBALANCE" not in clean_plan
    )
