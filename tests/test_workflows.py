"""Tests for job outputs and exports, restart behaviour and the command-line interface."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ampatlas.__main__ import main
from ampatlas.errors import DataQualityError
from ampatlas.plans import expansion, full_run, ingest, loading, preparation
from ampatlas.plans.study import Study
from ampatlas.plans.workspace import Layer, Workspace, layer
from ampatlas.schemas import SCHEMAS
from ampatlas.settings import DEFAULTS, Settings
from ampatlas.sources.tables import read_table
from ampatlas.storage.store import StoredTable
from tests.helpers import assert_same_rows, by_key, data_files, make_df, rows_of


def get_table_versions(output_dir) -> dict[str, int]:
    """Return the latest version (number of writes) of each table in ``output_dir``."""
    return {
        writes_dir.parent.name: max(int(p.name) for p in writes_dir.iterdir())
        for writes_dir in Path(output_dir).glob("*/_writes")
    }


def get_partition_months(files: set[str]) -> set[str]:
    return {name.split("/")[0].removeprefix("source_month=") for name in files}


def write_source_files(data_dir: str, table_name: str, target_dir: Path) -> str:
    """Write each row of a raw file table as a file in ``target_dir`` and return the directory path."""
    target_dir.mkdir(parents=True)
    for file in rows_of(pq.read_table(f"{data_dir}/{table_name}.parquet")):
        (target_dir / file["file_name"]).write_bytes(file["file_bytes"])
    return str(target_dir)


@pytest.fixture
def exported(study_dir, results):
    def read_export(name: str) -> pd.DataFrame:
        return pd.concat(
            pd.read_csv(part)
            for part in sorted(Path(study_dir, "exports", name).glob("*.csv"))
        )

    return read_export


def test_downstream_jobs_reuse_stored_layers(study_dir, results):
    assert set(get_table_versions(study_dir).values()) == {1}


def test_restart_reruns_only_incomplete_stages(
    spark, rough_dir, study_dir, results, tmp_path
):
    # The copy simulates a run that was interrupted while writing the last two stages.
    incomplete_stages = ("expansion_study", "station_context")

    def ignore_incomplete_output(directory: str, names: list[str]) -> list[str]:
        matched_stages = set(Path(directory).parts) & set(incomplete_stages)
        return [
            name
            for name in names
            if matched_stages and name.startswith(("part-", "done.json"))
        ]

    interrupted_dir = shutil.copytree(
        study_dir, tmp_path / "stopped", ignore=ignore_incomplete_output
    )
    assert_same_rows(
        full_run.full_study_run(spark, rough_dir, interrupted_dir),
        results["full_study_run"],
    )
    assert {
        name
        for name, version in get_table_versions(interrupted_dir).items()
        if version > 1
    } == set(incomplete_stages)
    assert_same_rows(
        StoredTable(spark, interrupted_dir / "station_context").read(),
        results["station_context"],
    )


def test_threshold_change_recomputes_only_station_priorities(
    spark, rough_dir, study_dir, results, tmp_path
):
    output_dir = shutil.copytree(study_dir, tmp_path / "study")
    priorities_df = expansion.station_priorities(
        spark, rough_dir, output_dir=output_dir, priority_percentile=85
    )
    assert {
        name for name, version in get_table_versions(output_dir).items() if version > 1
    } == {"station_priorities"}
    sweep_row = by_key(results["threshold_sweep"], "percentile_level")[85]
    assert priorities_df.where("is_priority").count() == sweep_row["priority_stations"]


def test_settings_affecting_layers_are_declared_as_dependencies():
    dependencies = {
        name
        for value in vars(Study).values()
        if isinstance(value, Layer)
        for name in value.depends_on
    }
    assert set(vars(DEFAULTS)) - dependencies == {
        "window",
        "district",
        "corridor_m",
        "fast_reach_m",
    }


class Places(Workspace):
    @layer("places", "census_id", ("census", "seed"))
    def places(self):
        return self.table("census").select("census_id")


def test_stored_layer_is_rebuilt_when_stale_or_on_refresh(spark, small_dir, tmp_path):
    census = pq.read_table(f"{small_dir}/census.parquet")
    output_dir = tmp_path / "output"
    pq.write_table(census, tmp_path / "census.parquet")

    def build_layer(refresh=False, **settings) -> tuple[int, int]:
        stored_df = Places(spark, tmp_path, output_dir, **settings).store(
            Places.places, refresh
        )
        return stored_df.count(), get_table_versions(output_dir)["places"]

    assert build_layer() == build_layer(district="Porto") == (len(census), 1)
    assert (build_layer(refresh=True), build_layer(seed=1)) == (
        (len(census), 2),
        (len(census), 3),
    )
    pq.write_table(census[:5], tmp_path / "census.parquet")
    assert build_layer(seed=1) == (5, 4)


def test_reprocessing_one_month_leaves_other_partitions_unchanged(
    spark, small_dir, tmp_path
):
    initial_rows = rows_of(
        preparation.clean_session_months(spark, small_dir, output_dir=tmp_path)
    )
    initial_files = data_files(tmp_path / "clean_session_months")
    assert_same_rows(
        preparation.clean_session_months(
            spark, small_dir, [date(2024, 3, 1)], output_dir=tmp_path
        ),
        initial_rows,
    )
    assert get_partition_months(
        initial_files ^ data_files(tmp_path / "clean_session_months")
    ) == {"2024-03-01"}


def test_repeated_reload_rewrites_only_delivered_months(spark, small_dir, tmp_path):
    initial_rows = rows_of(
        loading.reload_session_months(spark, small_dir, output_dir=tmp_path)
    )
    initial_files = {
        name: data_files(tmp_path / name)
        for name in ("charge_sessions", "clean_session_months")
    }
    assert_same_rows(
        loading.reload_session_months(spark, small_dir, output_dir=tmp_path),
        initial_rows,
    )
    unchanged_months = {
        str(row["source_month"]) for row in initial_rows if row["outcome"] == "kept"
    }
    assert 0 < len(unchanged_months) < len(initial_rows)
    assert all(
        get_partition_months(files & data_files(tmp_path / name)) == unchanged_months
        for name, files in initial_files.items()
    )


def test_load_all_deliveries_matches_individual_loaders(results, rough_dir):
    loaders = "session_files registry_workbooks census_files boundary_files land_cover_files road_files".split()
    load_report = by_key(results["load_all_deliveries"], "source_table", "file_name")
    tables = {
        name: pq.read_table(f"{rough_dir}/{name}.parquet")
        for name in SCHEMAS
        if name.endswith("_files")
    }
    files = {
        (name, file)
        for name, table in tables.items()
        for file in table["file_name"].to_pylist()
    }
    assert set(load_report) == files and {
        row["outcome"] for row in load_report.values()
    } == {"loaded", "refused"}
    for kind, loader in zip(ingest.TABLES, loaders, strict=True):
        row_counts = Counter(
            {
                row["file_name"]: row["stored_rows"]
                for row in load_report.values()
                if row["kind"] == kind
            }
        )
        assert row_counts == Counter(results[f"load_{loader}"]["file_name"].to_pylist())


def test_map_file_of_unknown_kind_is_rejected(spark, small_dir, tmp_path):
    for name in ("session_files", "registry_files", "census_files"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    invalid_kinds = ["Roads", "census", None]
    make_df(
        spark, "map_files", [(str(kind), kind, b"") for kind in invalid_kinds]
    ).write.parquet(f"{tmp_path}/map_files.parquet")
    actual = set(map(tuple, loading.load_all_deliveries(spark, tmp_path).collect()))
    assert actual == {
        ("map_files", str(kind), kind, "refused", 0) for kind in invalid_kinds
    }


def test_reloading_subfolders_rewrites_only_changed_tables(spark, small_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "tables"
    for kind in ("census", "registry"):
        write_source_files(small_dir, f"{kind}_files", input_dir / kind)
    initial_rows = rows_of(ingest.load_subfolders(spark, input_dir, output_dir))
    (input_dir / "census" / "late.csv").write_bytes(b"nothing")
    main(["load", "all", str(input_dir), str(output_dir)])
    late_file_row = {
        "file_name": "late.csv",
        "kind": "census",
        "outcome": "loaded",
        "stored_rows": 0,
        "reason": None,
    }
    assert_same_rows(
        spark.read.parquet(str(output_dir / "deliveries")),
        [*initial_rows, late_file_row],
    )
    assert (
        get_table_versions(output_dir)["census"],
        get_table_versions(output_dir)["asset_registry"],
    ) == (2, 1)


def test_reported_counts_are_exported(exported, results):
    method_counts = Counter(results["assign_territory"]["method"].to_pylist())
    analysed_flags = results["station_pressure"]["analysed"].to_pylist()
    component_count = next(
        row["components"]
        for row in rows_of(results["knn_components"])
        if row["k"] == 13
    )
    district_rows = [
        row
        for row in rows_of(results["municipal_context"])
        if row["district"] == "Coimbra"
    ]
    expected_reports = {
        "territory_counts": {
            "within": method_counts["within"],
            "snapped": method_counts["snapped"],
            "unmatched": method_counts[None],
        },
        "pressure_counts": {
            "stations": len(analysed_flags),
            "incomplete": analysed_flags.count(False),
        },
        "graph_connectivity": {
            "k": 13,
            "components": component_count,
            "islands": 0,
            "connected": component_count == 1,
        },
        "municipal_coverage_count": {"municipalities": len(results["road_coverage"])},
        "district_context_count": {"municipalities": len(district_rows)},
    }
    assert {
        name: exported(name).to_dict("records")[0] for name in expected_reports
    } == expected_reports
    assert len(exported("municipal_coverage")) == len(results["road_coverage"])
    assert exported("district_context").people_per_km2.dropna().is_monotonic_decreasing


def test_strict_checks_report_every_rule_before_raising(
    spark, rough_dir, study_dir, exported
):
    with pytest.raises(DataQualityError, match="asset_required.*session_required"):
        preparation.quality_checks(spark, rough_dir, strict=True, output_dir=study_dir)
    assert len(exported("quality_checks")) == 9


def test_schema_mismatch_fails_run_before_any_write(spark, small_dir, tmp_path):
    for table_path in Path(small_dir).glob("*.parquet"):
        shutil.copyfile(table_path, tmp_path / table_path.name)
    pq.write_table(
        pq.read_table(tmp_path / "roads.parquet").drop_columns("categoria"),
        tmp_path / "roads.parquet",
    )
    with pytest.raises(
        DataQualityError, match="roads: categoria should be string but is missing"
    ):
        full_run.full_study_run(spark, tmp_path, tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_empty_tables_produce_empty_results_and_complete_reports(
    spark, small_dir, tmp_path
):
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    stages_df = full_run.full_study_run(spark, tmp_path, tmp_path / "output")
    assert [row.row_count for row in stages_df.collect()] == [0] * len(full_run.STAGES)
    sweep_df = expansion.threshold_sweep(
        spark, tmp_path, output_dir=tmp_path / "output"
    )
    assert [
        (row.evse_threshold, row.priority_stations) for row in sweep_df.collect()
    ] == [(None, 0)] * 3


@pytest.mark.parametrize(
    "setting",
    [{"excluded_districts": "Porto"}, {"priority_percentile": 0.9}, {"neighbours": 0}],
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Settings(**setting)


def test_command_line(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "station_priorities" in capsys.readouterr().out
    main(
        [
            "run",
            "unified_sessions",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            "--max-session-hours",
            "1",
        ]
    )
    stored_df = StoredTable(spark, tmp_path / "results/unified_sessions").read()
    assert stored_df.selectExpr(
        "max(end_time - start_time) <= INTERVAL 1 HOUR"
    ).first()[0]
    main(
        [
            "sql",
            "SELECT max(:word) FROM municipal_demographics",
            "--data",
            small_dir,
            "--param",
            "word=a=b",
        ]
    )
    assert "a=b|" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "monthly_demand", "--data", small_dir, "--strict"])
