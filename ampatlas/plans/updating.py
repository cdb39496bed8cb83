"""Monthly incremental updates that apply delivered files to the stored pressure table and demand summaries."""

from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators import demand, month_summaries
from ampatlas.plans import ingest
from ampatlas.plans.incremental import DemandSummaries, StationPartials
from ampatlas.plans.loading import read_waiting
from ampatlas.plans.study import Study
from ampatlas.sources.deliveries import Delivery
from ampatlas.sources.tables import read_table
from ampatlas.storage.store import StoredTable

_COMPARED_COLUMNS = (
    "sessions",
    "energy_kwh",
    "total_kw",
    "sessions_per_evse",
    "pressure_class",
)


class _UpdatedStudy(Study):
    """A study that reads the updated session and registry tables from ``target`` and writes its output there."""

    def __init__(self, spark: SparkSession, data_dir: str, target: str, **settings):
        super().__init__(spark, data_dir, **settings)
        self.output_dir = target

    def table(self, name: str) -> DataFrame:
        is_copied = name in ("charge_sessions", "asset_registry")
        return (
            read_table(self.spark, self.output_dir, name)
            if is_copied
            else super().table(name)
        )

    @property
    def features(self) -> DataFrame:
        cleaned = ingest.cleaned_sessions_table(self.spark, self.output_dir)
        supply = self.computed(Study.supply)
        partials = StationPartials(
            cleaned, self.path("station_partials"), self.settings
        ).refresh(supply)
        return demand.station_features(
            demand.merge_partial_totals(partials), supply, self.settings.pressure_cuts
        )


def pressure_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two pressure tables, returning each station's before and after metrics and ``outcome``."""
    outcome = """CASE WHEN before.pressure_class IS NULL THEN 'added' WHEN after.pressure_class IS NULL THEN 'dropped'
        WHEN before.pressure_class != after.pressure_class THEN 'reclassified' ELSE 'same_class' END AS outcome"""
    return (
        before.alias("before")
        .join(after.alias("after"), "station_id", "full")
        .selectExpr(
            "station_id",
            "coalesce(after.municipality_code, before.municipality_code) AS municipality_code",
            outcome,
            *(
                f"{side}.{name} AS {name}_{side}"
                for name in _COMPARED_COLUMNS
                for side in ("before", "after")
            ),
        )
    )


def update_study_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    sessions_folder: str | None = None,
    registry_folder: str | None = None,
    output_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Ingest new session files and registry workbooks, update the pressure table and return the changes per station.

    Deliveries are read from the two folders, or from the file tables if the folders are omitted. The tables in
    ``data_dir`` are not modified; the delivered months and stations are applied to their copies in ``output_dir``.
    All months are then evaluated against the new registry, so the result matches a full rebuild and the update is
    idempotent. After the first run, only the delivered months and the stations whose power changed are re-aggregated.
    """
    original = Study(spark, data_dir, **settings)
    target = str(output_dir or original.output_dir)
    updated = _UpdatedStudy(spark, data_dir, target, **settings)

    def read_delivery(kind: str, folder: str | None) -> Delivery:
        return (
            read_waiting(original, kind)
            if folder is None
            else ingest.read_folder(spark, kind, folder)
        )

    def update_sessions() -> None:
        history = original.table("charge_sessions")
        ingest.reload_months(
            history,
            read_delivery("sessions", sessions_folder),
            target,
            original.settings,
        )

    def update_registry() -> None:
        ingest.refresh_stations(
            original.table("asset_registry"),
            read_delivery("registry", registry_folder),
            target,
        )
        updated.store(Study.located_assets)

    def snapshot_original_pressure() -> DataFrame:
        table = StoredTable(spark, f"{target}/station_pressure_before")
        fingerprint = original.origin(Study.pressure)
        return (
            table.read()
            if table.tag() == fingerprint
            else table.replace(original.pressure, tag=fingerprint)
        )

    before, *_ = original.side_by_side(
        snapshot_original_pressure, update_sessions, update_registry
    )
    return pressure_changes(before, updated.store(Study.pressure))


def refresh_demand_summaries(
    spark: SparkSession, data_dir: str, sessions_folder: str | None = None, **options
) -> DataFrame:
    """Apply a delivery to the stored monthly summaries and roll them up into exact demand for every month range.

    Files are read from ``sessions_folder``, or from the file table if it is omitted. Only the delivered months are
    re-aggregated. The tables in ``data_dir`` are not modified.
    """
    study = Study(spark, data_dir, **options)
    if sessions_folder is None:
        delivery = read_waiting(study, "sessions")
    else:
        delivery = ingest.read_folder(spark, "sessions", sessions_folder)
    return month_summaries.demand_by_range(DemandSummaries(study).refresh(delivery))


def monthly_newcomers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure network growth by counting the total and first-seen stations, connectors and users per month."""
    return month_summaries.count_new_ids_by_month(
        DemandSummaries(Study(spark, data_dir, **options)).refresh()
    )
