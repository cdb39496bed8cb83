"""Jobs that report on installed infrastructure and its utilization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ampatlas.functions.labels import PRESSURE_CLASSES, pressure_class
from ampatlas.operators import demand, summaries, supply
from ampatlas.operators.ranking import pseudonymize
from ampatlas.operators.territory import PLACE_COLUMNS
from ampatlas.plans.study import Study
from ampatlas.storage.scratch import stage

_DISTRICT_COLUMNS = (
    "district",
    "stations",
    "used_stations",
    "idle_stations",
    "used_share",
    "idle_pct",
    "evses",
    "connectors",
    "total_kw",
    "mean_total_kw AS mean_station_kw",
    "fast_stations",
)
_METRICS = (
    "stations",
    "dc_stations",
    "fast_stations",
    "used_stations",
    "idle_stations",
    "used_share",
    "idle_share",
    "evses",
    "connectors",
    "total_kw",
    "mean_evses",
    "mean_connectors",
    "mean_total_kw",
    "mean_max_kw",
    "mean_connector_kw",
)


def station_supply(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the charge points, connectors, power, technology and location of each mainland station."""
    return Study(spark, data_dir, **options).supply.drop("max_watts")


def unique_stations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Deduplicate the registry to one row per station, including non-mainland ones, with territory and coordinates."""
    return supply.dedup_stations(Study(spark, data_dir, **options).located_assets)


def municipal_supply(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate installed stations, charge points, connectors and power by municipality."""
    return Study(spark, data_dir, **options).municipal_supply


def district_supply(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarise installed capacity, technology and typical station size by district."""
    return supply.summarise_supply(
        Study(spark, data_dir, **options).supply, ["district"]
    )


def station_amenities(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the parking type and nearby facilities of each station."""
    return supply.station_amenities(
        Study(spark, data_dir, **options).table("asset_registry")
    )


def connector_mix(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count distinct mainland connectors by power type, plug standard and format."""
    return supply.count_connectors_by_attribute(
        Study(spark, data_dir, **options).located_assets
    )


def idle_stations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return installed mainland stations with no clean sessions."""
    study = Study(spark, data_dir, **options)
    return supply.idle_stations(study.supply, study.station_totals).selectExpr(
        "station_id",
        *PLACE_COLUMNS,
        "evses",
        "connectors",
        "max_kw",
        "total_kw",
        "has_dc",
        "has_fast",
    )


def district_utilization(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarise installed capacity and used and idle station counts by district."""
    study = Study(spark, data_dir, **options)
    flagged_stations = supply.mark_used(study.supply, study.station_totals)
    return supply.summarise_utilization(flagged_stations, ["district"]).selectExpr(
        *_DISTRICT_COLUMNS
    )


def used_versus_idle(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the size, power and technology of used and idle stations."""
    study = Study(spark, data_dir, **options)
    return supply.compare_used_and_idle(
        supply.mark_used(study.supply, study.station_totals)
    )


def station_pressure(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Store each station's demand relative to its capacity as input for clustering and spatial statistics."""
    study = Study(spark, data_dir, **options)
    pressure = study.store(Study.pressure)
    study.report(
        "pressure_counts",
        pressure.selectExpr(
            "count(*) AS stations", "count_if(NOT analysed) AS incomplete"
        ),
    )
    return pressure.selectExpr(*demand.PRESSURE_COLUMNS)


def station_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the full feature table for modelling: demand, usage shares, supply and their ratios per used station."""
    study = Study(spark, data_dir, **options)
    tagged_sessions = study.tagged_sessions(
        "evse_estimated", *demand.SESSION_MEASURES, *demand.TARIFF_ENERGY.values()
    )
    station_demand = demand.station_demand(tagged_sessions).join(
        demand.station_usage_shares(tagged_sessions), "station_id"
    )
    return demand.station_features(
        station_demand, study.supply.drop("max_watts"), study.settings.pressure_cuts
    )


def pressure_distribution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count used stations by pressure class."""
    pressure = stage(
        Study(spark, data_dir, **options).pressure.select("pressure_class")
    )
    return summaries.build_frequency_table(
        pressure, "pressure_class", categories=list(PRESSURE_CLASSES)
    )


def describe_station_indicators(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles of each indicator for the analysed stations."""
    study = Study(spark, data_dir, **options)
    share_exprs = {
        name: demand.USAGE_SHARES[name]
        for name in ("weekend_share", "rest_share", "holiday_share")
    }
    totals = demand.station_totals(study.tagged_sessions(), **share_exprs)
    indicators = (
        "sessions_per_month",
        "kwh_per_month",
        "sessions_per_evse",
        "sessions_per_connector",
        "kwh_per_kw",
        "evses",
        "connectors",
        "total_kw",
        "max_kw",
        "working_hours_share",
        *share_exprs,
    )
    stations = (
        demand.station_features(totals, study.supply)
        .filter("analysed")
        .selectExpr(*indicators)
    )
    return summaries.describe(stage(stations), indicators)


def station_histograms(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build 50-bin histograms of session count, ``log1p`` of session count and maximum power per station."""
    stations = Study(spark, data_dir, **options).supply_with_demand
    stations = stage(
        stations.selectExpr("sessions", "log1p(sessions) AS log_sessions", "max_kw")
    )
    unpivoted = summaries.stack_numbers(stations, stations.columns, "measure", "value")
    return summaries.histogram(unpivoted, "measure", "value")


def supply_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Export the national supply report tables and return capacity, technology, utilization and pressure metrics."""
    study = Study(spark, data_dir, **options)
    stations = stage(
        study.supply_with_demand.selectExpr(
            *study.supply.columns,
            "sessions_per_month",
            "sessions IS NOT NULL AS used",
            f"{pressure_class('sessions_per_month', study.settings.pressure_cuts)} AS pressure_class",
        )
    )
    class_count_exprs = {
        f"pressure_{label}": f"count_if(used AND pressure_class = '{name}')"
        for name, label in PRESSURE_CLASSES.items()
    }
    totals = supply.summarise_utilization(
        stations, **class_count_exprs, idle_share="avg(int(NOT used))"
    )
    metrics = summaries.stack_numbers(
        totals, [*_METRICS, *class_count_exprs], "metric", "metric_value"
    )
    used_stations = stations.filter("used").selectExpr(
        "station_id",
        "district",
        "municipality",
        "sessions_per_month",
        "evses",
        "total_kw",
        "pressure_class",
    )
    study.export(
        supply_metrics=metrics,
        district_utilization=supply.summarise_utilization(
            stations, ["district"]
        ).selectExpr(*_DISTRICT_COLUMNS),
        used_versus_idle=supply.compare_used_and_idle(stations),
        top_pressure_stations=pseudonymize(
            used_stations, [desc("sessions_per_month")], count=20
        ),
    )
    return metrics
