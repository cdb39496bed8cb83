"""Materialised session aggregates, refreshed incrementally from deliveries without reprocessing the full history."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ampatlas.operators import demand, month_summaries, sessions
from ampatlas.operators.distinct_sets import IdDictionary
from ampatlas.operators.joins import lookup_join, total_bytes_sql
from ampatlas.plans import ingest
from ampatlas.plans.study import Study
from ampatlas.settings import Settings
from ampatlas.sources.deliveries import Delivery
from ampatlas.storage import derived
from ampatlas.storage.scratch import stage, stage_observed
from ampatlas.storage.store import StoredTable

log = logging.getLogger(__name__)


def _read_months(table: StoredTable, months: list[date]) -> DataFrame:
    return table.read().filter(col("source_month").isin(months))


class DemandSummaries:
    """Monthly summaries of a study's session history and subsequent deliveries, stored under ``demand_summaries``.

    The delivered records and their file audit log are stored in the same folder. A change to the history, the
    registry or a cleaning rule triggers a full refresh, after which all deliveries are reapplied.
    """

    def __init__(self, study: Study):
        self._study = study
        self._folder = study.path("demand_summaries")
        self._delivered = ingest.raw_sessions_table(study.spark, self._folder)
        self._dictionary = IdDictionary(study.spark, f"{self._folder}/ids")
        self.months = StoredTable(
            study.spark, f"{self._folder}/months", month="source_month"
        )

    def _summarise_history(self) -> None:
        source_version = self._study.origin(Study.clean_sessions)
        if derived.get_source_versions(self.months).get("history") != source_version:
            derived.full_refresh(
                self.months,
                self._summarise(self._study.table("charge_sessions")),
                history=source_version,
            )

    def _summarise(self, records: DataFrame) -> DataFrame:
        settings = self._study.settings
        supply = self._study.computed(Study.supply)
        unified = sessions.unify_sessions(
            sessions.clean_months(records, settings), settings
        )
        cleaned = sessions.clean_sessions(
            sessions.valid_sessions(unified, supply, records), settings
        )
        return month_summaries.summarise_months(
            stage(month_summaries.extract_monthly_ids(cleaned)), self._dictionary
        )

    def _summarise_delivered(self, months: list[date]) -> DataFrame:
        return self._summarise(_read_months(self._delivered, months))

    def refresh(self, delivery: Delivery | None = None) -> DataFrame:
        """Ingest ``delivery`` if given, refresh missing or stale summaries, and return all summaries."""
        ingest_tasks = (
            [partial(ingest.store_session_months, delivery, self._folder)]
            if delivery
            else []
        )
        self._study.side_by_side(self._summarise_history, *ingest_tasks)
        versions = {
            month: self._delivered.version(month) for month in self._delivered.months()
        }
        refreshed_months = derived.refresh_stale_months(
            self.months, versions, self._summarise_delivered
        )
        log.info("summarised %d delivered months", len(refreshed_months))
        return self.months.read()


class StationPartials:
    """Partial demand aggregates by station, delivery, month and connector, which roll up to station pressure metrics.

    Each row records the ``max_watts`` used to validate its sessions' energy. Stations missing from the supply table
    are included with no limit applied. The table alone therefore shows which stations a registry update makes stale.
    """

    def __init__(self, cleaned_table: StoredTable, path: str, settings: Settings):
        self._cleaned = cleaned_table
        self._settings = settings
        self.table = StoredTable(
            cleaned_table.spark, path, month="source_month", sort_by=["station_id"]
        )

    def _partials(self, records: DataFrame, supply: DataFrame) -> DataFrame:
        validated = sessions.valid_sessions(
            sessions.unify_sessions(records, self._settings), supply, how="left"
        )
        # Only delivered records have start_date, so drop it and derive it again for all rows.
        normalized = sessions.normalize_ids(
            validated.filter("station_id IS NOT NULL")
        ).drop("start_date")
        return demand.station_partials(
            sessions.calendar_features(normalized),
            sessions.plausible_energy_sql(self._settings),
        )

    def refresh(self, supply: DataFrame) -> DataFrame:
        """Recompute aggregates for re-cleaned months and stations whose ``max_watts`` changed, and return all rows."""
        cleaned_table = self._cleaned
        table = self.table
        settings = self._settings
        rules = [
            *map(str, settings.swapped_months),
            settings.energy_factor,
            *settings.minute_operators,
        ]
        versions = {
            month: f"{cleaned_table.version(month)} {rules}"
            for month in cleaned_table.months() | table.months()
        }
        refreshed_months = derived.refresh_stale_months(
            table,
            versions,
            lambda months: self._partials(_read_months(cleaned_table, months), supply),
        )

        key_columns = ["source_month", "station_id"]
        stored_limits = table.read().select(*key_columns, "max_watts").distinct()
        stale_keys = stored_limits.join(
            supply.selectExpr("station_id", "max_watts AS current"),
            "station_id",
            "left",
        )
        stale_keys = stale_keys.filter("NOT max_watts <=> current").select(*key_columns)
        stale_keys, metrics = stage_observed(
            stale_keys,
            size=total_bytes_sql(stale_keys),
            months="collect_set(string(source_month))",
        )
        if metrics["rows"]:
            records = _read_months(
                cleaned_table, list(map(date.fromisoformat, metrics["months"]))
            )
            records = lookup_join(
                records,
                stale_keys,
                key_columns,
                ["record_id"],
                "left_semi",
                metrics["size"],
            )
            table.merge(self._partials(records, supply), stale_keys, table.tag())
        log.info(
            "added up %d months, and %d months of single stations",
            len(refreshed_months),
            metrics["rows"],
        )
        return table.read()
