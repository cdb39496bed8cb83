"""Jobs that assign territories to registry assets, clean sessions and report on rejected records."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ampatlas.errors import DataQualityError
from ampatlas.operators import demand, profiles, quality, sessions, territory
from ampatlas.operators.scope import filter_district
from ampatlas.operators.summaries import aggregate, combine_totals, with_shares
from ampatlas.operators.supply import idle_stations
from ampatlas.plans import ingest
from ampatlas.plans.study import Study
from ampatlas.sources.tables import check_schema
from ampatlas.storage.scratch import stage
from ampatlas.storage.store import StoredTable, write_points


def assign_territory(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Store a copy of the registry enriched with each row's coordinates, municipality, district and regions."""
    study = Study(spark, data_dir, **options)
    located_assets = study.store(Study.located_assets)
    match_counts = (
        f"count_if(method = '{method}') AS `{method}`"
        for method in ("within", "snapped")
    )
    study.report(
        "territory_counts",
        located_assets.selectExpr(
            *match_counts, "count_if(method IS NULL) AS unmatched"
        ),
    )
    return located_assets.selectExpr(
        "asset_id", "station_id", "x", "y", "method", *territory.TERRITORY_COLUMNS
    )


def unmatched_assets(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return registry rows that matched no district, with their coordinates in degrees."""
    return territory.find_unmatched_assets(
        Study(spark, data_dir, **options).located_assets
    )


def clean_session_months(
    spark: SparkSession, data_dir: str, months: Sequence[date] | None = None, **options
) -> DataFrame:
    """Store the final record of each plausible session by source month, optionally only for the given ``months``."""
    study = Study(spark, data_dir, **options)
    cleaned = ingest.clean_stored_months(
        study.table("charge_sessions"), study.output_dir, months, study.settings
    )
    return cleaned.selectExpr(
        "record_id",
        "source_month",
        "id_session",
        "station_id",
        "connector_id",
        "start_time",
        "end_time",
        "total_energy",
        "total_duration",
        "total_cost_excl_vat",
        "energia_total_periodo",
    )


def unified_sessions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Combine the cleaned months into one history, correcting swapped amounts and flagging invalid sessions."""
    return Study(spark, data_dir, **options).unified_sessions.selectExpr(
        "record_id",
        "source_month",
        "start_month",
        "station_id",
        "connector_id",
        "start_time",
        "end_time",
        "energy_kwh",
        "duration",
        "valid_session",
    )


def clean_sessions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Store valid mainland sessions whose energy is plausible for the station's capacity, for downstream jobs."""
    cleaned = Study(spark, data_dir, **options).store(
        Study.clean_sessions, check_key=False
    )
    return cleaned.selectExpr(*sessions.SESSION_COLUMNS)


def session_calendar(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Tag every clean session with calendar fields, time bands, season, holidays and day type."""
    return Study(spark, data_dir, **options).session_calendar


def session_rejections(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Quarantine rejected charge records with their rejection reason and count outcomes per source month."""
    study = Study(spark, data_dir, **options)
    records = study.table("charge_sessions")
    rejected = sessions.tag_record_outcomes(
        records, study.supply, study.settings
    ).filter("outcome != 'kept'")
    quarantine = StoredTable(spark, study.path("rejected_sessions")).replace(rejected)
    # Every record adds 1 to 'kept'. Each quarantined record offsets that with -1 and adds 1 to its own outcome.
    deltas = quarantine.selectExpr(
        "source_month", "stack(2, outcome, 1, 'kept', -1) AS (outcome, n)"
    )
    deltas = deltas.union(records.selectExpr("source_month", "'kept'", "1"))
    counts = aggregate(deltas, ["source_month", "outcome"], records="sum(n)").filter(
        "records > 0"
    )
    return with_shares(counts, {"record_share": "records"}, by=["source_month"])


def identifier_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report the completeness of user and charge point identifiers in clean sessions by year."""
    return profiles.summarise_sessions(
        Study(spark, data_dir, **options).sessions(), ["start_year"]
    ).selectExpr(
        "start_year",
        "sessions",
        "sessions_with_user",
        "stations",
        "connectors",
        "users",
        "raw_evses",
        "estimated_evses",
    )


def duration_units(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare reported and elapsed durations to identify operators that report minutes instead of hours."""
    return quality.count_duration_unit_matches(
        Study(spark, data_dir, **options).valid_sessions
    )


def correct_duration_units(
    spark: SparkSession,
    data_dir: str,
    units: Mapping[str | None, str] | None = None,
    **options,
) -> DataFrame:
    """Convert all durations to hours and quarantine sessions that were plausible only when interpreted as minutes.

    ``units`` maps an operator to ``hours`` or ``minutes``. Units for other operators are inferred from their sessions.
    """
    study = Study(spark, data_dir, **options)
    converted = sessions.normalize_durations(
        study.computed(Study.clean_sessions), units or {}, study.settings
    )
    plausible, rejected = study.side_by_side(
        partial(
            StoredTable(spark, study.path("sessions_in_hours")).replace,
            converted.filter("plausible"),
        ),
        partial(
            StoredTable(spark, study.path("implausible_in_hours")).replace,
            converted.filter("NOT plausible"),
        ),
    )
    return plausible.union(rejected).select(
        "record_id",
        "station_id",
        "party_id",
        "duration_unit",
        "duration_hours",
        "energy_kwh",
        "plausible",
    )


def cleaning_funnel(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the records and stations remaining after each step from the raw table to the clean sessions."""
    study = Study(spark, data_dir, **options)
    outcomes = sessions.tag_record_outcomes(
        study.table("charge_sessions"), study.supply, study.settings
    )
    return quality.build_cleaning_funnel(outcomes)


def geometry_census(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count features and vertices in the spatial tables by geometry type, including missing geometries."""
    read_table = Study(spark, data_dir, **options).table
    return quality.profile_geometries(
        points={"asset_registry": read_table("asset_registry")},
        lines={"roads": read_table("roads")},
        polygons={name: read_table(name) for name in ("municipalities", "land_cover")},
    )


def quality_checks(
    spark: SparkSession, data_dir: str, strict: bool = False, **options
) -> DataFrame:
    """Count input table violations per rule. With ``strict``, export the full report, then raise if any rule failed."""
    study = Study(spark, data_dir, **options)
    table_names = (
        "charge_sessions",
        "asset_registry",
        "municipalities",
        "census",
        "holidays",
    )
    study.side_by_side(
        *(partial(check_schema, spark, data_dir, name) for name in table_names)
    )
    records, registry, _, census, holidays = map(study.table, table_names)
    report = quality.count_input_violations(
        records, registry, study.located_assets, study.boundaries, census, holidays
    )
    if strict:
        report = study.publish("quality_checks", report)
        if failed_rules := report.filter("NOT passed").orderBy("rule").collect():
            raise DataQualityError(
                ", ".join(f"{row.rule}: {row.violations}" for row in failed_rules)
            )
    return report


def preparation_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarise the counts, date range and identifiers of the prepared data and export station demand for maps."""
    study = Study(spark, data_dir, **options)
    cleaned = study.sessions("evse_id", "evse_estimated", *demand.SESSION_MEASURES)
    supply, station_demand, session_summary = study.side_by_side(
        lambda: study.computed(Study.supply),
        lambda: stage(demand.station_demand(cleaned)),
        lambda: stage(profiles.summarise_sessions(cleaned)),
    )
    counts = combine_totals(
        session_summary,
        station_demand.selectExpr("count(*) AS demand_stations"),
        supply.selectExpr("count(*) AS installed_stations"),
        demand.station_features(station_demand, supply).selectExpr(
            "count(*) AS feature_stations"
        ),
        idle_stations(supply, station_demand).selectExpr("count(*) AS idle_stations"),
    ).selectExpr(
        "sessions",
        "demand_stations",
        "installed_stations",
        "feature_stations",
        "idle_stations",
        "first_start",
        "last_start",
        "active_months",
        "raw_evses",
        "estimated_evses",
        "connectors",
        "users",
    )
    national_points = station_demand.join(
        supply.selectExpr("station_id", *territory.PLACE_COLUMNS, "x", "y"),
        "station_id",
    )
    district_points = filter_district(national_points, study.settings.district)
    report, *_ = study.side_by_side(
        partial(study.publish, "preparation_counts", counts),
        partial(write_points, national_points, study.path("station_demand_points")),
        partial(write_points, district_points, study.path("district_demand_points")),
    )
    return report
