"""Ingest session files as they arrive, with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ampatlas.schemas import SCHEMAS
from ampatlas.session import create_small_dataframe
from ampatlas.sources.session_files import read_sessions, split_records
from ampatlas.storage.scratch import passing_scratch
from ampatlas.storage.store import StoredTable
from ampatlas.streaming import arrivals


class SessionFileLoader:
    """Maintains three tables under ``target``: raw sessions, quarantined files and an audit log of all files.

    Files that the audit log lists as loaded are skipped. Any other file replaces the data stored under its name, and
    the audit log is written last. A rejected file can therefore be redelivered, and neither a replayed batch nor a
    lost checkpoint can duplicate or lose a file.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._checkpoint = f"{target}/_checkpoints/session_files"
        self.records = StoredTable(
            spark, f"{target}/charge_sessions", month="source_month"
        )
        self.quarantine = StoredTable(spark, f"{target}/charge_sessions_refused")
        self.files = StoredTable(spark, f"{target}/charge_sessions_deliveries")

    def start(self, files_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume a stream of ``file_name``, ``source_month`` and ``file_bytes``."""
        return arrivals.start(files_df, self.apply_batch, self._checkpoint, interval)

    def apply_batch(self, files_df: DataFrame, batch_id: int | None = None) -> None:
        previous_audit_df = self.files.read() if self.files.exists() else None
        if previous_audit_df is not None:
            files_df = files_df.join(
                previous_audit_df.filter("outcome = 'loaded'"), "file_name", "left_anti"
            )
        with passing_scratch(files_df.sparkSession):
            sessions_df, audit_df = read_sessions(
                split_records(files_df), previous_audit_df
            )
            file_names_df = audit_df.select("file_name")
            rejected_df = audit_df.filter("outcome = 'refused'")
            self.records.merge(
                sessions_df, audit_df.select("source_month", "file_name")
            )
            self.quarantine.merge(
                files_df.join(rejected_df.select("file_name", "reason"), "file_name"),
                file_names_df,
            )
            self.files.merge(audit_df, file_names_df)

    def account(self) -> DataFrame:
        """Return the audit log: one row per received file, with its outcome (loaded or refused) and load metrics."""
        if not self.files.exists():
            self.apply_batch(
                create_small_dataframe(self.files.spark, SCHEMAS["session_files"])
            )
        columns = (
            "file_name",
            "source_month",
            "outcome",
            "records",
            "null_starts",
            "metered_kwh",
        )
        return self.files.read().select(*columns)
