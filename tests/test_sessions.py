"""Test edge cases of the session cleaning rules and calendar tags."""

from datetime import date, datetime, timedelta

import pytest

from ampatlas.operators import sessions
from ampatlas.settings import Settings
from tests.helpers import by_key, column, make_df, record

SUPPLY_SCHEMA = (
    "station_id string, municipality_code string, district string, max_watts int"
)


@pytest.fixture
def supply(spark):
    return make_df(
        spark,
        SUPPLY_SCHEMA,
        [("A", "0603", "Coimbra", 22_000), ("UNRATED", "0101", None, None)],
    )


def run_session_cleaning(spark, supply_df, records):
    unified_df = sessions.unify_sessions(
        sessions.clean_months(make_df(spark, "charge_sessions", records))
    )
    return sessions.clean_sessions(sessions.valid_sessions(unified_df, supply_df))


def test_records_are_tagged_with_first_failing_rule(spark, supply):
    cases = [
        ("missing_time", {"end_date_time": None}),
        ("too_short", {"lasts": timedelta(seconds=119), "energia_total_periodo": 0}),
        ("too_short", {"lasts": timedelta(hours=-1)}),
        ("kept", {"lasts": timedelta(seconds=120)}),
        ("kept", {"lasts": timedelta(hours=48)}),
        ("too_long", {"lasts": timedelta(hours=48, microseconds=1)}),
        ("no_energy", {"energia_total_periodo": 0}),
        ("no_energy", {"energia_total_periodo": None}),
        ("zero_value", {"total_duration": 0, "id_charging_station": None}),
        ("no_mainland_station", {"id_charging_station": "a"}),
        ("kept", {"total_energy": "110"}),
        ("implausible_energy", {"total_energy": "110.000000000000001"}),
        ("implausible_energy", {"total_energy": None}),
        ("kept", {"total_energy": None, "id_charging_station": "UNRATED"}),
        ("kept", {"total_energy": -5}),
    ]
    records = [
        record(record_id, **overrides) for record_id, (_, overrides) in enumerate(cases)
    ]
    outcomes = sessions.tag_record_outcomes(
        make_df(spark, "charge_sessions", records), supply
    )
    outcomes = column(outcomes, "record_id", "outcome")
    assert outcomes == {
        record_id: outcome for record_id, (outcome, _) in enumerate(cases)
    }
    assert set(by_key(run_session_cleaning(spark, supply, records), "record_id")) == {
        n for n in outcomes if outcomes[n] == "kept"
    }


def test_deduplication_keeps_latest_session_record_per_source_month(spark):
    records = [
        record(1, id_session=7, lasts=timedelta(minutes=30)),
        record(2, id_session=7, lasts=timedelta(minutes=45), connector_id="other"),
        record(3, id_session=7, lasts=timedelta(minutes=45)),
        record(4, id_session=7, lasts=timedelta(days=3)),
        record(5, id_session=7, source_month=date(2024, 2, 1)),
        record(6, id_session=None),
        record(7, id_session=None),
        record(8, id_session=None, connector_id="other"),
    ]
    cleaned_df = sessions.clean_months(make_df(spark, "charge_sessions", records))
    assert (
        set(by_key(cleaned_df, "record_id"))
        == set(by_key(sessions.clean_months(cleaned_df), "record_id"))
        == {2, 5, 6, 8}
    )


def test_source_month_determines_whether_energy_and_duration_are_swapped(spark):
    august_df = make_df(
        spark,
        "charge_sessions",
        [record(1, source_month=date(2023, 8, 1), total_duration=None)],
    )
    september_df = make_df(
        spark,
        "charge_sessions",
        [record(2, datetime(2023, 8, 31), source_month=date(2023, 9, 1))],
    )
    history_df = sessions.clean_months(
        sessions.union_months([august_df.drop("token_uid"), september_df])
    )
    result_df = sessions.unify_sessions(history_df).select(
        "record_id", "energy_kwh", "duration", "valid_session"
    )
    assert sorted(map(tuple, result_df.collect())) == [(1, None, 20, 1), (2, 20, 1, 1)]


def test_evse_and_user_ids_are_normalized(spark, supply):
    raw_ids = [
        ("ABC-00001-01-02", "NULL"),
        ("plain", ""),
        ("open-", None),
        ("-1", "null"),
    ]
    records = [
        record(record_id, connector_id=connector, token_uid=token)
        for record_id, (connector, token) in enumerate(raw_ids)
    ]
    actual = by_key(run_session_cleaning(spark, supply, records), "record_id")
    assert [
        (actual[n]["evse_estimated"], actual[n]["user_id"], actual[n]["has_user"])
        for n in range(4)
    ] == [
        ("ABC-00001-01", None, 0),
        ("plain", "", 1),
        ("open-", None, 0),
        ("", "null", 1),
    ]


def test_wall_clock_times_ignore_daylight_saving_time(spark, supply):
    dst_gap_record = record(
        1, datetime(2024, 3, 31, 1, 30), lasts=timedelta(minutes=90, seconds=30)
    )
    (row,) = by_key(
        sessions.calendar_features(
            run_session_cleaning(spark, supply, [dst_gap_record])
        ),
        "record_id",
    ).values()
    assert (row["start_hour"], row["elapsed_minutes"], row["duration_gap"]) == (
        1,
        90.5,
        89.5,
    )


def test_calendar_and_holiday_tags(spark, supply):
    sunday = datetime(2024, 1, 7, 10)
    saturday = datetime(2024, 6, 1, 22)
    monday = datetime(2024, 9, 2, 17, 59)
    other_municipality_record = record(4, monday, id_charging_station="UNRATED")
    records = [
        record(1, sunday),
        record(2, saturday),
        record(3, monday),
        other_municipality_record,
    ]
    holidays = [
        (1, saturday.date(), "nacional", None, None),
        (2, saturday.date(), "nacional", None, "Second"),
        (3, saturday.date(), "municipal", "0603", "Fair"),
        (4, monday.date(), "municipal", "0603", None),
        (4, monday.date(), "municipal", "0603", "Feast"),
        (4, monday.date(), "municipal", "0603", "Feast"),
        (5, sunday.date(), "Nacional", None, "Other scope"),
    ]
    features_df = sessions.calendar_features(
        run_session_cleaning(spark, supply, records)
    )
    tagged_df = sessions.tag_holidays(features_df, make_df(spark, "holidays", holidays))
    tags = (
        tagged_df.orderBy("record_id").select(*sessions.CALENDAR_COLUMNS[4:]).collect()
    )
    assert list(map(tuple, tags)) == [
        (0, 1, 1, 0, "laboral", "inverno", 0, 0, 0, None, "fim_semana"),
        (6, 1, 0, 0, "noite_tardia", "verao", 1, 1, 1, "Fair", "feriado_nacional"),
        (1, 0, 1, 1, "laboral", "outono", 0, 1, 1, "Feast", "feriado_municipal"),
        (1, 0, 1, 1, "laboral", "outono", 0, 0, 0, None, "dia_util"),
    ]


def test_operator_duration_unit_is_inferred_as_minutes_by_strict_majority(
    spark, supply
):
    # Every session lasts an hour, so a reported duration of 30.5 is equidistant from 60 (minutes) and 1 (hours).
    reported = [
        ("M", 60, "110"),
        ("M", 60, "110.000000000000001"),
        ("M", 1, 20),
        ("H", 60, 20),
        ("H", "30.5", 20),
    ]
    reported += [(None, "30.500000000000001", 20)]
    records = [
        record(n, party_id=party, total_duration=duration, total_energy=kwh)
        for n, (party, duration, kwh) in enumerate(reported)
    ]
    records += [record(6, total_duration=None, id_charging_station="UNRATED")]

    def collect_durations(unit_overrides: dict) -> list[tuple]:
        df = sessions.normalize_durations(
            run_session_cleaning(spark, supply, records), unit_overrides
        ).orderBy("record_id")
        return list(
            map(
                tuple,
                df.selectExpr(
                    "duration_unit", "round(duration_hours, 3)", "plausible"
                ).collect(),
            )
        )

    assert collect_durations({}) == [
        ("minutes", 1, True),
        ("minutes", 1, False),
        ("minutes", 0.017, False),
        ("hours", 60, True),
        ("hours", 30.5, True),
        ("minutes", 0.508, True),
        ("minutes", None, True),
    ]
    assert [
        unit for unit, *_ in collect_durations({"H": "minutes", None: "hours"})
    ] == ["minutes"] * 5 + ["hours"] * 2


def test_energy_limit_treats_duration_as_minutes_for_configured_operators(
    spark, supply
):
    parties = ["O'Volt\\", "other", None]
    records = [
        record(n, party_id=party, total_duration=60, total_energy=111)
        for n, party in enumerate(parties)
    ]
    outcomes_df = sessions.tag_record_outcomes(
        make_df(spark, "charge_sessions", records),
        supply,
        Settings(minute_operators=(parties[0],)),
    )
    assert column(outcomes_df, "record_id", "outcome") == {
        0: "implausible_energy",
        1: "kept",
        2: "kept",
    }
