"""Streaming jobs that write to tables under ``target`` and return the resulting table contents.

Each job runs until all available data is processed or, if ``trigger_interval`` is set, until it is stopped.
"""

from pyspark.sql import DataFrame

from ampatlas.streaming.file_loader import SessionFileLoader
from ampatlas.streaming.upserts import SessionUpserts, StationMonths


def stream_session_files(
    files: DataFrame, target: str, trigger_interval: str | None = None
) -> DataFrame:
    """Load each incoming session file once and return the load status of every file."""
    loader = SessionFileLoader(files.sparkSession, target)
    loader.start(files, trigger_interval).awaitTermination()
    return loader.account()


def stream_session_upserts(
    records: DataFrame, target: str, trigger_interval: str | None = None
) -> DataFrame:
    """Upsert the final record of each session, regardless of how late corrections arrive."""
    table = SessionUpserts(records.sparkSession, target)
    table.start(records, trigger_interval).awaitTermination()
    return table.read().select(
        "record_id",
        "source_month",
        "id_session",
        "station_id",
        "connector_id",
        "start_time",
        "end_time",
        "energy_kwh",
        "duration",
        "valid_session",
    )


def stream_station_months(
    records: DataFrame,
    supply: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally update each station's monthly demand and pressure class against a static ``supply`` table."""
    table = StationMonths(supply, target)
    table.start(records, trigger_interval).awaitTermination()
    return table.read()
