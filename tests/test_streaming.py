"""Tests that streaming jobs produce the same tables as batch jobs, regardless of arrival order or failures."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ampatlas.__main__ import main
from ampatlas.operators.joins import MAX_BROADCAST_BYTES_KEY
from ampatlas.sources.tables import read_table
from ampatlas.storage.store import MAX_SMALL_FILES, StoredTable
from ampatlas.streaming.arrivals import watch_session_files, watch_table
from ampatlas.streaming.file_loader import SessionFileLoader
from ampatlas.streaming.upserts import SessionUpserts, StationMonths
from tests.helpers import (
    assert_same_rows,
    by_key,
    column,
    data_files,
    make_df,
    record,
    rows_of,
)
from tests.made_up_files import build_session_csv


def write_micro_batch(records, input_dir, offset: int) -> None:
    """Write every other record starting at ``offset``, so corrections often arrive before the original record."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        records.take(list(range(offset, len(records), 2))),
        input_dir / f"{offset}.parquet",
    )


def crash(*_):
    raise OSError("made-up crash")


def test_files_are_loaded_exactly_once_after_crash_between_writes(
    spark, rough_dir, results, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "tables"
    input_dir.mkdir()
    files = rows_of(pq.read_table(f"{rough_dir}/session_files.parquet"))
    for file in files:
        (input_dir / file["file_name"]).write_bytes(file["file_bytes"])
    stream = watch_session_files(spark, input_dir, files_per_batch=len(files) // 2 + 1)

    failing_loader = SessionFileLoader(spark, output_dir)
    failing_loader.files.merge = crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_loader.start(stream).awaitTermination()
    loader = SessionFileLoader(spark, output_dir)
    assert loader.records.exists()
    loader.start(stream).awaitTermination()

    batch_pdf = results["load_session_files"].to_pandas()
    load_report = by_key(loader.account(), "file_name")
    assert set(load_report) == {file["file_name"] for file in files}
    for name, row in load_report.items():
        file_pdf = batch_pdf[batch_pdf.file_name == name]
        assert (row["records"], row["null_starts"]) == (
            len(file_pdf),
            file_pdf.start_date_time.isna().sum(),
        )
        assert row["metered_kwh"] == (
            float(file_pdf.energia_total_periodo.sum()) if len(file_pdf) else None
        )
    assert len(by_key(loader.records.read(), "record_id")) == len(batch_pdf)
    rejected_files = {
        name for name, row in load_report.items() if row["outcome"] == "refused"
    }
    assert (
        rejected_files
        and set(by_key(loader.quarantine.read(), "file_name")) == rejected_files
    )


def test_stream_resumes_after_batch_loads(spark, tmp_path):
    output_dir = str(tmp_path / "tables")
    files_by_dir = {
        "first": ["2024-01 a"],
        "second": ["2024-02 a"],
        "inbox": ["2024-01 a", "2024-01 b"],
    }
    for dir_name, names in files_by_dir.items():
        (tmp_path / dir_name).mkdir()
        for name in names:
            (tmp_path / dir_name / f"{name}.csv").write_bytes(
                build_session_csv({"cdr_id": name})
            )
        command = (
            ["stream", "raw-sessions"] if dir_name == "inbox" else ["load", "sessions"]
        )
        main([*command, str(tmp_path / dir_name), output_dir])
    cdr_ids = column(
        read_table(spark, output_dir, "charge_sessions"), "record_id", "cdr_id"
    )
    assert [cdr_ids[record_id] for record_id in sorted(cdr_ids)] == [
        "2024-01 a",
        "2024-01 b",
        "2024-02 a",
    ]


def test_rejected_file_can_be_resubmitted_and_checkpoint_reset_loses_no_files(
    spark, tmp_path
):
    def apply_first_batch(**files: bytes) -> SessionFileLoader:
        loader = SessionFileLoader(spark, tmp_path)
        rows = [(f"{name}.csv", date(2024, 1, 1), data) for name, data in files.items()]
        loader.apply_batch(make_df(spark, "session_files", rows), 0)
        return loader

    apply_first_batch(
        a=build_session_csv({"total_time": "n/d"}), b=build_session_csv({"cdr_id": "b"})
    )
    loader = apply_first_batch(
        a=build_session_csv({"cdr_id": "a"}),
        b=build_session_csv({}),
        c=build_session_csv({"cdr_id": "c"}),
    )
    assert column(loader.account(), "file_name", "outcome") == dict.fromkeys(
        ["a.csv", "b.csv", "c.csv"], "loaded"
    )
    assert sorted(column(loader.records.read(), "record_id", "cdr_id").values()) == [
        "a",
        "b",
        "c",
    ]
    assert loader.quarantine.read().isEmpty()


def test_late_record_does_not_rewrite_partition_and_batches_leave_no_orphan_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ampatlas.streaming.upserts.ROWS_PER_FILE", 100)
    table = SessionUpserts(spark, tmp_path)
    table_dir = tmp_path / "clean_session_months"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_files = set(checkpoint_dir.rglob("part-*"))

    def upsert(*records: dict) -> set[str]:
        table.apply_batch(make_df(spark, "charge_sessions", list(records)))
        return data_files(table_dir)

    initial_files = upsert(*map(record, range(500)))
    files_after_late = upsert(record(500))
    corrected_files = upsert(record(501, id_session=250, lasts=timedelta(hours=2)))
    assert (
        len(initial_files) == 5
        and initial_files < files_after_late
        and len(files_after_late - corrected_files) == 1
    )
    assert upsert(record(250), record(502, id_session=7)) == corrected_files
    assert set(by_key(table.read(), "record_id")) == set(range(502)) - {250}
    assert (
        len(list(table_dir.rglob("part-*"))) == len(corrected_files)
        and set(checkpoint_dir.rglob("part-*")) == staged_files
    )


def test_streaming_upserts_match_cleaned_batch_table(
    spark, rough_dir, expected, tmp_path
):
    records = pq.read_table(f"{rough_dir}/charge_sessions.parquet")
    input_dir = tmp_path / "inbox"
    table = SessionUpserts(spark, tmp_path)
    for offset in (1, 0):
        write_micro_batch(records, input_dir, offset)
        table.start(watch_table(spark, input_dir, "charge_sessions")).awaitTermination()
    table.apply_batch(spark.read.parquet(str(input_dir / "1.parquet")))
    expected_sessions = expected["current_sessions"]
    assert_same_rows(
        table.read().select(expected_sessions.column_names), expected_sessions
    )


def test_correction_retracts_superseded_record(spark, tmp_path):
    schema = "station_id string, municipality_code string, district string, max_watts int, evses long"
    table = StationMonths(
        make_df(spark, schema, [("A", "0101", "D", 22_000, 2)]), tmp_path
    )
    table.apply_batch(
        make_df(spark, "charge_sessions", [record(1), record(2, datetime(2023, 11, 5))])
    )
    correction = record(3, id_session=1, lasts=timedelta(hours=2), total_energy=20_000)
    table.apply_batch(make_df(spark, "charge_sessions", [correction]))
    assert list(map(tuple, table.read().collect())) == [
        ("A", date(2023, 11, 1), 1, 20.0, 0.5, "Baixa")
    ]


def test_upsert_stages_only_records_sharing_a_session(spark, tmp_path, staged):
    table = SessionUpserts(spark, tmp_path)
    table.apply_batch(make_df(spark, "charge_sessions", [*map(record, range(200))]))
    correction = record(400, id_session=7, lasts=timedelta(hours=2))
    table.apply_batch(
        make_df(spark, "charge_sessions", [*map(record, range(200, 400)), correction])
    )
    assert set(by_key(table.read(), "record_id")) == set(range(401)) - {7}
    assert max(write.rows for write in staged) == 2


def test_upsert_is_unaffected_by_duplicates_and_filter_false_positives(
    any_session, tmp_path, monkeypatch
):
    monkeypatch.setattr("ampatlas.operators.joins._FILTER_WORDS", 1)
    table = SessionUpserts(any_session, tmp_path)
    null_session_records = [
        record(i, id_session=None, connector_id=f"A-01-0{i % 2}")
        for i in (300, 301, 302)
    ]
    first_batch = [
        *map(record, range(10, 100)),
        *map(record, range(10, 30)),
        null_session_records[2],
    ]
    second_batch = [
        *map(record, range(80, 200)),
        record(1, id_session=50),
        record(200, id_session=51),
        *null_session_records[:2],
    ]
    for batch in (first_batch, second_batch):
        table.apply_batch(make_df(any_session, "charge_sessions", batch))
    assert set(by_key(table.read(), "record_id")) == {1, *range(10, 200), 300, 301} - {
        50
    }


def test_station_months_do_not_stage_full_batch_outside_journal(
    spark, tmp_path, staged
):
    schema = "station_id string, municipality_code string, district string, max_watts int, evses long"
    table = StationMonths(
        make_df(spark, schema, [("A", "0101", "D", 22_000, 2)]), tmp_path
    )
    table.apply_batch(make_df(spark, "charge_sessions", [*map(record, range(200))]))
    correction = record(400, id_session=7, lasts=timedelta(hours=2), total_energy=10)
    table.apply_batch(
        make_df(spark, "charge_sessions", [*map(record, range(200, 400)), correction])
    )
    assert list(map(tuple, table.read().collect())) == [
        ("A", date(2024, 1, 1), 400, 7990.0, 200.0, "Alta")
    ]
    assert max(write.rows for write in staged) == 2


def make_two_station_supply(spark):
    schema = "station_id string, municipality_code string, district string, max_watts int, evses long"
    return make_df(
        spark, schema, [("A", "0101", "D", 22_000, 2), ("B", "0101", "D", 22_000, 1)]
    )


def test_station_months_write_each_record_once_without_shuffle(spark, tmp_path, saved):
    table = StationMonths(make_two_station_supply(spark), tmp_path)
    table.apply_batch(make_df(spark, "charge_sessions", [*map(record, range(200))]))
    correction = record(400, id_session=7, lasts=timedelta(hours=2))
    table.apply_batch(
        make_df(spark, "charge_sessions", [*map(record, range(200, 400)), correction])
    )
    plans = [plan for path, plan in saved.items() if "/station_months/" not in path]
    assert len(plans) == 2 and not any(
        "Exchange hashpartitioning" in plan or "Sort " in plan for plan in plans
    )
    assert list(map(tuple, table.read().collect())) == [
        ("A", date(2024, 1, 1), 400, 8000.0, 200.0, "Alta")
    ]


def test_large_batch_avoids_shuffle_join_with_stored_totals(spark, tmp_path, saved):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "200")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = StationMonths(make_two_station_supply(session), tmp_path)
    other_records = [
        record(100, id_charging_station="B"),
        record(101, datetime(2023, 11, 5)),
    ]
    table.apply_batch(
        make_df(session, "charge_sessions", [*map(record, range(20)), *other_records])
    )
    table.apply_batch(
        make_df(session, "charge_sessions", [*map(record, range(20, 40))])
    )
    plans = [plan for path, plan in saved.items() if "/station_months/" in path]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2, 2]
    assert sorted(tuple(row)[:3] for row in table.read().collect()) == [
        ("A", date(2023, 11, 1), 1),
        ("A", date(2024, 1, 1), 40),
        ("B", date(2024, 1, 1), 1),
    ]


def test_repeatedly_corrected_session_is_counted_once(any_session, tmp_path):
    def make_version(hours: int, **overrides) -> dict:
        return record(
            hours,
            id_session=1,
            lasts=timedelta(hours=hours),
            total_energy=hours,
            **overrides,
        )

    def apply_and_read(*records: dict) -> list[tuple]:
        table = StationMonths(make_two_station_supply(any_session), tmp_path)
        table.apply_batch(make_df(any_session, "charge_sessions", list(records)))
        return [
            (row.station_id, row.sessions, row.energy_kwh)
            for row in table.read().collect()
        ]

    assert apply_and_read(make_version(1)) == [("A", 1, 1.0)]
    assert apply_and_read(make_version(3, id_charging_station="B")) == [("B", 1, 3.0)]
    assert apply_and_read(make_version(1), make_version(2)) == [("B", 1, 3.0)]
    assert apply_and_read(make_version(4), make_version(5)) == [("A", 1, 5.0)]
    assert apply_and_read(make_version(6, id_charging_station="unknown")) == []


def test_station_months_reject_batch_when_journal_is_missing(spark, tmp_path):
    table = StationMonths(make_two_station_supply(spark), tmp_path)
    table.months.replace(
        make_df(
            spark, "station_id string, start_month date", [("A", date(2024, 1, 1))]
        ),
        tag="other",
    )
    with pytest.raises(ValueError, match="no journal"):
        table.apply_batch(make_df(spark, "charge_sessions", [record(1)]))


def test_journal_compacts_only_small_files(spark, tmp_path):
    journal = StoredTable(spark, tmp_path, rows_per_file=10 * MAX_SMALL_FILES)
    large_files = set(journal.extend(spark.range(0, 100, 1, 1)).inputFiles())
    journal.extend(spark.range(100, 100 + MAX_SMALL_FILES, 1, MAX_SMALL_FILES))
    journal_df = journal.extend(spark.range(100 + MAX_SMALL_FILES, 200, 1, 2))
    assert sorted(row.id for row in journal_df.collect()) == list(range(200))
    assert len(journal_df.inputFiles()) == 4 and large_files < set(
        journal_df.inputFiles()
    )
