"""Incrementally update cleaned sessions and monthly station demand from a stream of charge records.

A correction may arrive months late and must still be applied, so there is no watermark and state is kept in a stored
table. Each batch appends its latest records as new files and rewrites only files that contain superseded records.
Selecting the final record of a session is idempotent and independent of arrival order, so restarts
and replays cannot change the result.
"""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.streaming import StreamingQuery

from ampatlas.functions.calendar import month_start
from ampatlas.operators import sessions
from ampatlas.operators.demand import station_months
from ampatlas.operators.joins import fits_broadcast, total_bytes_sql
from ampatlas.operators.running_totals import RunningTotals
from ampatlas.schemas import SCHEMAS
from ampatlas.session import create_small_dataframe
from ampatlas.settings import DEFAULTS, Settings
from ampatlas.storage.scratch import passing_scratch, stage
from ampatlas.storage.store import StoredTable, vicinity
from ampatlas.streaming import arrivals

# Caps the number of rows that a batch rewrites for a single correction.
ROWS_PER_FILE = 250_000

# The columns needed to select a session's final record and aggregate it by station and month.
_COUNTED_COLUMNS = (
    "record_id",
    "source_month",
    "id_session",
    "station_id",
    "start_time",
    "end_time",
    "party_id",
    "total_energy",
    "total_duration",
    "if(id_session IS NULL, connector_id, NULL) AS connector_id",
)
_MONTH_TOTALS = RunningTotals(
    ("station_id", "start_month"), "sessions", ("energy_kwh",)
)


def _compute_changes(table: StoredTable, records: DataFrame) -> DataFrame:
    """Return the change set for in-bounds records: ``sign`` 1 for inserts, -1 for the stored rows they supersede."""
    if not table.exists():
        return sessions.compute_session_changes(records, records.limit(0))
    month_filter, period_filter = table.vicinity(records)
    return sessions.compute_session_changes(
        records, table.read().filter(month_filter & period_filter)
    )


def _apply_changes(table: StoredTable, changes: DataFrame) -> None:
    superseded_exprs = (
        f"if(sign < 0, {name}, NULL) AS {name}" for name in ("start_time", "record_id")
    )
    delete_keys = stage(changes.selectExpr(table.month, *superseded_exprs).distinct())
    table.merge(changes.filter("sign > 0").drop("sign"), delete_keys)


class SessionUpserts:
    """Upsert records into the cleaned session table under ``target``. Later records supersede earlier ones."""

    def __init__(self, spark: SparkSession, target: str, settings: Settings = DEFAULTS):
        self._checkpoint = f"{target}/_checkpoints/session_upserts"
        self._settings = settings
        # Cluster by start time, since corrections to sessions with similar start times tend to arrive together.
        self.records = StoredTable(
            spark,
            f"{target}/clean_session_months",
            "source_month",
            rows_per_file=ROWS_PER_FILE,
            sort_by=["start_time"],
        )

    def start(
        self, records: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return arrivals.start(
            records, self.apply_batch, self._checkpoint, trigger_interval
        )

    def apply_batch(self, records: DataFrame, batch_id: int | None = None) -> None:
        with passing_scratch(records.sparkSession):
            _apply_changes(
                self.records,
                _compute_changes(
                    self.records,
                    sessions.filter_session_bounds(records, self._settings),
                ),
            )

    def read(self) -> DataFrame:
        """Return the current sessions, with energy and duration repaired."""
        if not self.records.exists():
            self.apply_batch(
                create_small_dataframe(self.records.spark, SCHEMAS["charge_sessions"])
            )
        return sessions.unify_sessions(self.records.read(), self._settings)


class StationMonths:
    """Maintain each station's monthly demand and pressure class under ``target``, given a fixed ``supply``.

    Each batch adds its latest records to the stored totals and subtracts those they supersede, so a month's records
    are never re-aggregated. To be applied exactly once, each change set is first appended to a write-ahead journal
    under a new tag, which is then committed together with the updated totals.

    Later batches look up previous versions in the same journal. It is append-only, with files in arrival order and
    superseded records retained, so writes need no shuffle or sort and corrections rewrite no journal files.
    """

    def __init__(self, supply: DataFrame, target: str, settings: Settings = DEFAULTS):
        spark = supply.sparkSession
        self._checkpoint = f"{target}/_checkpoints/station_months"
        self._supply = supply
        self._settings = settings
        self._journal = StoredTable(
            spark, f"{target}/station_month_journal", rows_per_file=ROWS_PER_FILE
        )
        self.months = StoredTable(
            spark,
            f"{target}/station_months",
            "start_month",
            rows_per_file=ROWS_PER_FILE,
            sort_by=["station_id"],
        )

    def start(
        self, records: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return arrivals.start(
            records, self.apply_batch, self._checkpoint, trigger_interval
        )

    def _rated(self, *totals: DataFrame) -> DataFrame:
        return station_months(
            _MONTH_TOTALS.add_up(*totals), self._supply, self._settings.pressure_cuts
        )

    def _add_to_stations(self, valid_changes: DataFrame, tag: str) -> None:
        """Upsert the totals of only the affected station-month keys."""
        partial_totals = [stage(_MONTH_TOTALS.of_changes(valid_changes))]
        affected_keys = partial_totals[0].select(*_MONTH_TOTALS.keys)
        if self.months.exists():
            month_filter, station_filter = self.months.vicinity(affected_keys)
            candidates = self.months.read().filter(month_filter & station_filter)
            partial_totals.append(
                candidates.join(
                    broadcast(affected_keys), affected_keys.columns, "left_semi"
                )
            )
        self.months.merge(self._rated(*partial_totals), affected_keys, tag)

    def _add_to_months(
        self, valid_changes: DataFrame, months: list[date], tag: str
    ) -> None:
        """Overwrite whole month partitions. With many affected keys, this needs fewer shuffles than an upsert."""
        existing = (
            [self.months.read().filter(col("start_month").isin(months))]
            if self.months.exists()
            else []
        )
        self.months.replace_months(
            self._rated(_MONTH_TOTALS.of_each(valid_changes), *existing), months, tag
        )

    def _follow_journal(self) -> None:
        tag = self._journal.tag()
        if self.months.tag() == tag:
            return
        if tag is None:
            raise ValueError(
                "the stored station months have no journal; stream the records into a new folder"
            )
        changes = self._journal.read().filter(col("tag") == tag)
        unified = sessions.unify_sessions(changes.drop("start_month"), self._settings)
        valid_changes = sessions.valid_sessions(unified, self._supply).filter(
            sessions.plausible_energy_sql(self._settings)
        )
        keys = changes.select(*_MONTH_TOTALS.keys)
        key_bytes, months = keys.selectExpr(
            total_bytes_sql(keys), "collect_set(start_month)"
        ).first()
        if fits_broadcast(self.months.spark, key_bytes):
            self._add_to_stations(valid_changes, tag)
        else:
            self._add_to_months(valid_changes, months, tag)

    def _earlier(self, records: DataFrame) -> DataFrame:
        """Return previously accepted journal records that may belong to the same sessions as ``records``."""
        if not self._journal.exists():
            return records.limit(0)
        month_filter, period_filter = vicinity(records, "start_month", "start_time")
        return (
            self._journal.read().filter(month_filter & period_filter).filter("sign > 0")
        )

    def apply_batch(self, records: DataFrame, batch_id: int | None = None) -> None:
        in_bounds = sessions.filter_session_bounds(records, self._settings)
        incoming = in_bounds.selectExpr(
            *_COUNTED_COLUMNS, f"{month_start('start_time')} AS start_month"
        )
        with passing_scratch(records.sparkSession):
            self._follow_journal()
            changes = sessions.compute_session_changes(
                incoming, self._earlier(incoming)
            )
            tag = uuid4().hex
            self._journal.extend(changes.withColumn("tag", lit(tag)), tag)
            self._follow_journal()

    def read(self) -> DataFrame:
        if not self.months.exists():
            self.apply_batch(
                create_small_dataframe(self.months.spark, SCHEMAS["charge_sessions"])
            )
        metric_columns = (
            "sessions",
            "energy_kwh",
            "sessions_per_evse",
            "pressure_class",
        )
        return self.months.read().select(*_MONTH_TOTALS.keys, *metric_columns)
