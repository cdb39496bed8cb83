"""Tests for stored tables, CSV exports and the scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from ampatlas.errors import DataQualityError
from ampatlas.storage.folders import Folder
from ampatlas.storage.scratch import discard_scratch, get_checkpoint_dir, stage
from ampatlas.storage.store import MonthlyTransform, StoredTable, export_csv, read_csv
from tests.helpers import assert_same_rows, column, data_files, make_df

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_failed_or_rejected_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    (tmp_path / "notes.txt").write_text("somebody else's")
    assert not table.exists()
    table.replace(spark.range(3), key=["id"])
    with pytest.raises(Exception, match="stopped halfway"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('stopped halfway'), id) AS id"
            )
        )
    with pytest.raises(DataQualityError):
        table.replace(spark.range(4).selectExpr("id % 2 AS id"), key=["id"])
    assert table.read().count() == 3
    assert (
        table.replace(table.read().filter("id > 0")).count()
        == table.read().count()
        == 2
    )
    assert (tmp_path / "notes.txt").exists()


def test_replace_months_overwrites_only_given_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, month="month")
    schema = "month date, note string"
    table.replace(
        make_df(spark, schema, [(JANUARY, "old"), (FEBRUARY, "old"), (MARCH, "old")])
    )
    january_file = min(data_files(tmp_path))
    table.replace_months(make_df(spark, schema, [(FEBRUARY, "new")]), [FEBRUARY, MARCH])
    assert column(table.read(), "month", "note") == {JANUARY: "old", FEBRUARY: "new"}
    assert january_file in data_files(tmp_path)
    assert (
        table.replace_months(make_df(spark, schema, []), [JANUARY, FEBRUARY]).dtypes
        == make_df(spark, schema, []).dtypes
    )
    assert table.read().isEmpty()


def test_parquet_reader_sees_only_current_rows_and_previous_run_files_are_retained(
    spark, tmp_path
):
    StoredTable(spark, tmp_path).replace(spark.range(18))
    previous_files = data_files(tmp_path)
    table = StoredTable(spark, tmp_path)
    for row_count in (7, 8, 9):
        table.replace(spark.range(row_count))
    assert_same_rows(spark.read.parquet(str(tmp_path)), spark.range(9))
    assert {file.name for file in tmp_path.rglob("part-*")} == data_files(
        tmp_path
    ) | previous_files


def test_each_month_is_written_by_one_task(spark, tmp_path):
    df = spark.range(0, 600, 1, 20).selectExpr(
        "id", "make_date(2024, id % 3 + 1, 1) AS month"
    )
    StoredTable(spark, tmp_path, month="month").replace(df)
    assert len(data_files(tmp_path)) == 3


@pytest.mark.parametrize("joined", [False, True])
def test_large_months_spread_across_source_partitions_are_repartitioned(
    spark, tmp_path, monkeypatch, joined
):
    monkeypatch.setattr("ampatlas.storage.store.MIN_MONTH_ROWS", 10)
    df = stage(
        spark.range(0, 600, 1, 4).selectExpr(
            "id", "make_date(2024, id % 6 + 1, 1) AS month"
        )
    )
    source_df = df.join(stage(spark.range(600)), "id") if joined else df
    assert_same_rows(
        StoredTable(spark, tmp_path, month="month").replace(
            MonthlyTransform(source_df)
        ),
        df,
    )
    assert len(data_files(tmp_path)) == 6


@pytest.mark.parametrize("moves", range(7))
def test_interrupted_commit_never_mixes_versions_and_recovers_on_next_read(
    spark, tmp_path, moves
):
    StoredTable(spark, tmp_path).replace(spark.range(0, 4, 1, 2))
    failing_table = StoredTable(spark, tmp_path)
    allowed_moves = iter(range(moves))
    original_move = failing_table._folder.move
    failing_table._folder.move = lambda *args: (
        next(allowed_moves),
        original_move(*args),
    )
    with pytest.raises(StopIteration):
        failing_table.replace(spark.range(10, 16, 1, 2))
    visible_ids = {
        value
        for name in data_files(tmp_path)
        for value in pq.read_table(tmp_path / name)["id"].to_pylist()
    }
    assert visible_ids <= set(range(4)) or visible_ids <= set(range(10, 16))
    assert_same_rows(
        StoredTable(spark, tmp_path).read(),
        spark.range(10, 16) if moves else spark.range(4),
    )


def test_merge_rewrites_only_affected_files_and_compacts_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ampatlas.storage.store.MAX_SMALL_FILES", 3)
    table = StoredTable(spark, tmp_path, month="month")

    def upsert(key: int, note: str) -> set[str]:
        updates_df = make_df(
            spark, "month date, key int, note string", [(JANUARY, key, note)]
        )
        table.merge(updates_df, updates_df.drop("note"))
        return data_files(tmp_path)

    first_files = upsert(1, "old")
    second_files = upsert(2, "old")
    corrected_files = upsert(2, "new")
    assert first_files == second_files & corrected_files and len(corrected_files) == 2
    assert (len(upsert(3, "old")), len(upsert(4, "old"))) == (3, 1)
    assert column(table.read(), "key", "note") == {
        1: "old",
        2: "new",
        3: "old",
        4: "old",
    }


def test_merge_does_not_shuffle_large_file_rows_with_updates(spark, tmp_path):
    table = StoredTable(spark, tmp_path, month="month", rows_per_file=100)
    schema = "month date, key int, note string"
    table.replace(make_df(spark, schema, [(JANUARY, key, "old") for key in range(50)]))
    updates_df = make_df(spark, schema, [(JANUARY, 7, "new")])
    table.merge(updates_df, updates_df.drop("note"))
    notes_per_file = sorted(
        pq.read_table(tmp_path / name)["note"].to_pylist()
        for name in data_files(tmp_path)
    )
    assert notes_per_file == [["new"], ["old"] * 49]


def test_folder_refuses_to_remove_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    for name in ("theirs", ""):
        with pytest.raises(PermissionError):
            Folder(spark, tmp_path).remove(name)


def test_csv_export_round_trips(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "quote", a \\ and a comma',
        "two\nlines",
        "#note",
        "Média",
    ]
    df = make_df(spark, "text string, share double", [(text, 1 / 3) for text in texts])
    export_csv(df, tmp_path)
    assert_same_rows(read_csv(spark, tmp_path, df.schema), df, tolerance=0)
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, tmp_path, "other string, share double").collect()


def test_stage_writes_to_checkpoint_dir_and_cleanup_removes_only_staged_data(
    spark, monkeypatch
):
    monkeypatch.setattr("ampatlas.storage.scratch._application_folders", {})
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert all(
        uri.startswith(checkpoint_dir.as_uri())
        for uri in stage(spark.range(3)).inputFiles()
    )
    assert set(checkpoint_dir.iterdir()) > existing_paths
    discard_scratch(spark)
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
