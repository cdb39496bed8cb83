import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from ampatlas.operators.joins import MAX_BROADCAST_BYTES_KEY
from ampatlas.plans import sql
from ampatlas.plans.catalog import JOBS
from ampatlas.plans.study import Study
from ampatlas.schemas import SCHEMAS
from ampatlas.session import start_session
from tests.helpers import SqlTables, StagedTable

# Non-nullable columns.
REQUIRED_COLUMNS = {
    "record_id",
    "source_month",
    "connector_id",
    "asset_id",
    "dtmn",
    "cover_id",
    "road_id",
    "census_id",
    "codigo_local_residencia",
    "local_de_residencia",
    "holiday_id",
    "file_name",
    "file_bytes",
    "layer_kind",
}

# Jobs that write the same exports must not run concurrently.
SHARED_EXPORTS = (
    (
        "full_study_run",
        "expansion_study",
        "station_context",
        "station_typologies",
        "global_moran",
        "context_crosstabs",
        "knn_components",
    ),
    ("demand_report", "publish_top_stations"),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving time, which must not affect any wall-clock timestamp.
            "spark.sql.session.timeZone": "Europe/Lisbon",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling(spark):
    """A session that simulates large inputs by disabling broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(params=["spark", "shuffling"])
def any_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def staged(spark, monkeypatch) -> list[StagedTable]:
    """Capture every table staged during the test."""
    tables = []
    writer_cls = type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def parquet_spy(self, path):
        original_parquet(self, path)
        plan = self._df._jdf.queryExecution().executedPlan().toString()
        tables.append(
            StagedTable(
                plan,
                self._df.columns,
                spark.read.schema(self._df.schema).parquet(path).count(),
            )
        )

    monkeypatch.setattr(writer_cls, "parquet", parquet_spy)
    return tables


@pytest.fixture
def saved(spark, monkeypatch) -> dict[str, str]:
    """Capture the physical plan of every stored table write during the test, keyed by output path."""
    plans, writer_cls = {}, type(spark.range(0).write)
    original_save = writer_cls.save

    def save_spy(self, path, *args, **kwargs):
        plans[path] = self._df._jdf.queryExecution().executedPlan().toString()
        original_save(self, path, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "save", save_spy)
    return plans


@pytest.fixture
def deliver(tmp_path_factory):
    """Return a function that writes a mapping of file names to contents into a new temporary directory."""

    def write_files(files: dict[str, bytes]) -> str:
        directory = tmp_path_factory.mktemp("delivery")
        for name, data in files.items():
            (directory / name).write_bytes(data)
        return str(directory)

    return write_files


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    """Input tables with injected nulls in every nullable column and key skew (a third of sessions at one station)."""
    directory = tmp_path_factory.mktemp("rough")
    connection = duckdb.connect()
    for name in SCHEMAS:
        table = connection.read_parquet(str(data_root / "sf0.01" / f"{name}.parquet"))
        key, exprs = table.columns[0], {column: column for column in table.columns}
        if name == "charge_sessions":
            hot_key = table.aggregate("mode(id_charging_station)").fetchall()[0][0]
            exprs["id_charging_station"] = (
                f"if(record_id % 4 = 0, '{hot_key}', id_charging_station)"
            )
        columns = [
            (
                column
                if column in REQUIRED_COLUMNS
                else f"if(md5({key} || '{column}') < '04', NULL, {expr}) AS {column}"
            )
            for column, expr in exprs.items()
        ]
        table.project(", ".join(columns)).write_parquet(
            str(directory / f"{name}.parquet")
        )
    return str(directory)


@pytest.fixture(scope="session")
def study_dir(spark, rough_dir, tmp_path_factory) -> str:
    """An output directory with every layer materialized from the tables in ``rough_dir``."""
    directory = str(tmp_path_factory.mktemp("study"))
    Study(spark, rough_dir, directory).side_by_side(
        Study.context,
        Study.reduced_priorities,
        Study.road_lengths,
        Study.population_coverage,
        Study.session_calendar,
        Study.station_sessions,
    )
    return directory


class JobResults:
    """Job results by name. A job's exception is re-raised on access, so only tests that depend on it fail."""

    def __init__(self):
        self.outcomes: dict[str, pa.Table | Exception] = {}

    def __getitem__(self, name: str) -> pa.Table:
        if isinstance(self.outcomes[name], Exception):
            raise self.outcomes[name]
        return self.outcomes[name]


@pytest.fixture(scope="session")
def results(spark, rough_dir, study_dir) -> JobResults:
    """Run every job once on ``rough_dir``. Jobs that load or rewrite tables get their own output directory."""
    job_results = JobResults()

    def run_jobs(names):
        for name in names:
            rewrites_tables = (
                JOBS[name].__module__.endswith(("loading", "updating"))
                or name == "clean_session_months"
            )
            try:
                result = JOBS[name](
                    spark, rough_dir, output_dir=None if rewrites_tables else study_dir
                )
                job_results.outcomes[name] = result.toArrow()
            except Exception as error:
                job_results.outcomes[name] = error

    independent_jobs = [
        [name] for name in JOBS if not any(name in names for names in SHARED_EXPORTS)
    ]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_jobs, [*SHARED_EXPORTS, *independent_jobs]))
    return job_results


@pytest.fixture(scope="session")
def expected(rough_dir, results) -> SqlTables:
    tables = SqlTables(rough_dir)
    for name in sql.PRECOMPUTED_TABLES:
        tables.provide(name, results[name])
    return tables
