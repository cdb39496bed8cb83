"""Jobs that select priority stations for capacity expansion and run sensitivity analyses on the selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators import priority, summaries
from ampatlas.operators.joins import merge_one_to_one
from ampatlas.operators.spatial.components import count_components
from ampatlas.operators.stats.global_moran import moran_index
from ampatlas.operators.territory import PLACE_COLUMNS
from ampatlas.plans.hotspots import run_moran_tests, report_connectivity
from ampatlas.plans.study import MORAN_INDICATORS, Study, build_expansion_table
from ampatlas.session import create_small_dataframe

# Schemas of the CSV exports read by downstream jobs.
CLUSTERS_CSV = "station_id string, cluster int"
STATIONS_CSV = """
    station_id string, municipality_code string, municipality string, district string, cluster int, quadrant int,
    p_value double, significant boolean, lisa_class string, sessions_per_month double, sessions_per_evse double,
    kwh_per_kw double, total_kw double, is_priority boolean"""


def station_priorities(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flag priority stations for capacity expansion and show which criteria the other stations fail."""
    return Study(spark, data_dir, **options).priorities.selectExpr(
        "station_id",
        *PLACE_COLUMNS,
        "lisa_class",
        "sessions_per_evse",
        "kwh_per_kw",
        "evse_threshold",
        "kwh_threshold",
        "passes_evse",
        "passes_kwh",
        "is_priority",
    )


def describe_priority_stations(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles of the priority stations' demand, size and technology."""
    indicators = (
        "sessions_per_month",
        "kwh_per_month",
        "sessions_per_evse",
        "kwh_per_kw",
        "evses",
        "connectors",
        "total_kw",
        "max_kw",
        "has_dc",
        "has_fast",
    )
    return summaries.describe(
        Study(spark, data_dir, **options).priorities.filter("is_priority"), indicators
    )


def hotspot_distribution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarise hot spots and priority stations by district and by municipality."""
    return priority.hotspot_distribution(Study(spark, data_dir, **options).priorities)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (85, 90, 95),
    **options,
) -> DataFrame:
    """Rerun the selection at each percentile threshold, export station ids per scenario, and measure the overlap."""
    study = Study(spark, data_dir, **options)
    baseline = study.settings.priority_percentile
    stations, scenarios = study.side_by_side(
        Study.priorities,
        lambda: priority.build_priority_criteria(
            study.analysed, sorted({*percentiles, baseline})
        ),
    )
    study.export(
        priority_scenarios=priority.select_scenario_stations(stations, scenarios)
    )
    return priority.threshold_sweep(stations, scenarios, baseline)


def export_stations(study: Study, stations: DataFrame) -> None:
    """Export all studied stations and the priority subset separately, both with the ``STATIONS_CSV`` schema."""
    study.export(
        studied_stations=stations, priority_stations=stations.filter("is_priority")
    )


def expansion_study(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the full expansion study (station typologies, spatial statistics and priorities) and export the results."""
    study = Study(spark, data_dir, **options)

    def export_clusters() -> DataFrame:
        study.export(station_clusters=study.typologies.select("station_id", "cluster"))
        return study.exported("station_clusters", CLUSTERS_CSV)

    def export_expansion_table() -> DataFrame:
        stations = build_expansion_table(
            *study.side_by_side(Study.priorities, export_clusters)
        )
        export_stations(study, stations)
        return stations

    def export_connectivity() -> None:
        k, graph = study.settings.neighbours, study.graph
        report_connectivity(
            study,
            k,
            count_components(graph, [k])[k],
            graph.filter("size(neighbours) = 0").count(),
        )

    def export_autocorrelation() -> None:
        study.export(global_moran=run_moran_tests(study, study.graph))

    return study.side_by_side(
        export_expansion_table, export_connectivity, export_autocorrelation
    )[0]


def territory_sensitivity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Recompute neighbours, hot spots and priorities without ``excluded_districts``, reusing national typologies."""
    study = Study(spark, data_dir, **options)

    def export_reduced_stations() -> None:
        stations = merge_one_to_one(
            "station_id",
            *study.side_by_side(Study.reduced_priorities, Study.typologies),
        )
        output_columns = (
            "station_id",
            *PLACE_COLUMNS,
            "cluster",
            "lisa_class",
            "is_priority",
        )
        study.export(without_metros_stations=stations.select(*output_columns))

    def export_autocorrelation() -> None:
        study.export(without_metros_moran=run_moran_tests(study, study.reduced_graph))

    study.side_by_side(export_reduced_stations, export_autocorrelation)
    return study.reduced_priorities.selectExpr(
        "station_id",
        "district",
        "k",
        "connected",
        "local_i",
        "quadrant",
        "p_value",
        "lisa_class",
        "evse_threshold",
        "kwh_threshold",
        "is_priority",
    )


def sensitivity_comparison(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the national results with the results without the ``excluded_districts``."""
    study = Study(spark, data_dir, **options)

    def summarise_scenario(stations: DataFrame, graph: DataFrame) -> tuple:
        moran_by_indicator = {
            row.indicator: row.moran_i
            for row in moran_index(graph, MORAN_INDICATORS).collect()
        }
        counts = summaries.aggregate(stations, [], **priority.SELECTION_COUNTS).first()
        return *counts, *(moran_by_indicator[name] for name in MORAN_INDICATORS)

    rows = study.side_by_side(
        lambda: (
            "national",
            study.settings.neighbours,
            *summarise_scenario(study.priorities, study.graph),
        ),
        lambda: (
            "without_metros",
            study.reduced_k[0],
            *summarise_scenario(study.reduced_priorities, study.reduced_graph),
        ),
    )
    national, reduced = (
        df.filter("is_priority") for df in (study.priorities, study.reduced_priorities)
    )
    overlap_count = national.join(reduced, "station_id", "left_semi").count()
    schema = """scenario string, k int, stations bigint, hotspots bigint, priority_stations bigint,
        moran_demand double, moran_pressure double, moran_energy double"""
    return create_small_dataframe(spark, schema, rows).selectExpr(
        "scenario",
        "stations",
        "k",
        "hotspots",
        "priority_stations",
        f"{overlap_count}L AS shared_priority",
        "moran_demand",
        "moran_pressure",
        "moran_energy",
    )


def sensitivity_typology_mix(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compare the typology distribution of priority stations with and without the ``excluded_districts``."""
    study = Study(spark, data_dir, **options)
    national, reduced, typologies = study.side_by_side(
        Study.priorities, Study.reduced_priorities, Study.typologies
    )
    selections = {
        "national": national.filter("is_priority"),
        "without_metros": reduced.filter("is_priority"),
    }
    return priority.compare_typology_distributions(selections, typologies)


def district_activity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each district's share of stations, sessions, energy and priorities, omitting ``excluded_districts``."""
    return priority.district_activity(
        Study(spark, data_dir, **options).reduced_priorities
    )


def top_districts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top five districts for each activity metric, omitting ``excluded_districts``."""
    return priority.top_districts(district_activity(spark, data_dir, **options))
