"""Jobs that analyse the spatial context of stations and compare priority stations with the network."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from ampatlas.assertions import require_equal, require_complete
from ampatlas.functions.labels import (
    ARTIFICIAL_COVER,
    LAND_COVER,
    LISA_CLASSES,
    recode,
    spelled_out,
)
from ampatlas.operators import coverage, summaries, supply
from ampatlas.operators.joins import flag_members
from ampatlas.operators.priority import IS_HOT_SPOT
from ampatlas.operators.ranking import pseudonymize
from ampatlas.operators.scope import filter_district
from ampatlas.plans.expansion import STATIONS_CSV, export_stations
from ampatlas.plans.study import Study, build_context_table, select_context_columns
from ampatlas.storage.scratch import stage, stage_observed

# Output column name for each LISA class, in the order used by the case study.
_CLASS_COLUMNS = {
    "high_high": "High-High",
    "high_low": "High-Low",
    "low_high": "Low-High",
    "low_low": "Low-Low",
    "not_significant": "Not significant",
}
_CONTEXT_DIMENSIONS = ("land_cover", "road_category")


def _get_priority_station_context(study: Study) -> DataFrame:
    stations, cover, roads = study.side_by_side(
        Study.priorities, Study.land_cover, Study.nearest_roads
    )
    for context in select_context_columns(cover, roads):
        stations = stations.join(context, "station_id")
    return stations


def _labelled_frequency(stations: DataFrame, column: str, label: Column) -> DataFrame:
    return summaries.build_frequency_table(stations, column).select(
        column, label.alias("english_label"), "stations", "station_pct"
    )


def _land_cover_frequency(stations: DataFrame) -> DataFrame:
    return _labelled_frequency(
        stations, "land_cover", recode("land_cover", LAND_COVER, keep_unmapped=True)
    )


def _class_crosstabs(
    stations: DataFrame, dimensions: Sequence[str] = _CONTEXT_DIMENSIONS
) -> DataFrame:
    string_casts = {name: f"string({name})" for name in dimensions}
    categories = summaries.stack(
        stations, string_casts, "dimension", "category", keep=["lisa_class"]
    )
    return summaries.crosstab(
        categories, "category", "lisa_class", LISA_CLASSES, by=["dimension"]
    )


def _wide_crosstabs(cells: DataFrame) -> dict[str, DataFrame]:
    wide = summaries.pivot_crosstab(
        cells, ["dimension", "category", "category_total"], "lisa_class", LISA_CLASSES
    )
    return {
        f"{name}_by_class": wide.filter(f"dimension = '{name}'").drop("dimension")
        for name in _CONTEXT_DIMENSIONS
    }


def _distance_box_stats(distances: DataFrame, by: str) -> DataFrame:
    stat_columns = (
        "mean_value",
        "min_value",
        "q1",
        "median_value",
        "q3",
        "max_value",
        "low_whisker",
        "high_whisker",
    )
    alias_exprs = (
        f"{name} AS {name.removesuffix('_value')}_m" for name in stat_columns
    )
    return summaries.boxplot_stats(distances, by, "distance_m").selectExpr(
        by, "stations", *alias_exprs, "outliers"
    )


def station_land_cover(
    spark: SparkSession, data_dir: str, refresh: bool = False, **options
) -> DataFrame:
    """Store the land-cover class at or near each mainland station.

    The stored table is rebuilt when its inputs have changed, or on demand with ``refresh``.
    """
    return Study(spark, data_dir, **options).store(Study.land_cover, refresh)


def nearest_road(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the nearest road to each mainland station, with no distance limit."""
    return Study(spark, data_dir, **options).nearest_roads


def land_cover_distribution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the distribution of analysed stations by land-cover class."""
    cover, analysed = Study(spark, data_dir, **options).side_by_side(
        Study.land_cover, Study.analysed
    )
    stations = supply.active_stations(cover, analysed).selectExpr(
        "label_1 AS land_cover"
    )
    return _land_cover_frequency(stations)


def road_category_distribution(
    spark: SparkSession,
    data_dir: str,
    labels: Mapping[str, str] | None = None,
    **options,
) -> DataFrame:
    """Return the distribution of analysed stations by nearest road category, translating those in ``labels``."""
    roads, analysed = Study(spark, data_dir, **options).side_by_side(
        Study.nearest_roads, Study.analysed
    )
    stations = supply.active_stations(roads, analysed).selectExpr(
        "category AS road_category"
    )
    return _labelled_frequency(
        stations,
        "road_category",
        recode("road_category", labels or {}, keep_unmapped=True),
    )


def parking_distribution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the distribution of analysed stations by parking type."""
    study = Study(spark, data_dir, **options)
    stations = supply.active_stations(study.amenities, study.analysed)
    return _labelled_frequency(stations, "parking_type", spelled_out("parking_type"))


def road_distance_by_group(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute box-plot statistics of road distance for the network, priority stations and each LISA class."""
    stations, roads = Study(spark, data_dir, **options).side_by_side(
        Study.priorities, Study.nearest_roads
    )
    cohorts = "explode(array('network', if(is_priority, 'priority', NULL), lisa_class)) AS cohort"
    return _distance_box_stats(
        stations.join(roads, "station_id").selectExpr(cohorts, "distance_m"), "cohort"
    )


def road_distance_by_typology(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute box-plot statistics of road distance for each station typology."""
    stations, roads = Study(spark, data_dir, **options).side_by_side(
        Study.typologies, Study.nearest_roads
    )
    return _distance_box_stats(stations.join(roads, "station_id"), "cluster")


def priority_medians(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the median demand, pressure and size of priority stations with the network medians."""
    indicators = (
        "sessions_per_month",
        "kwh_per_month",
        "sessions_per_evse",
        "kwh_per_kw",
        "total_kw",
        "evses",
    )
    medians = summaries.compare_medians(
        Study(spark, data_dir, **options).priorities, "is_priority", indicators
    )
    return medians.withColumnRenamed("subset_median", "priority_median")


def priority_feature_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the prevalence of facilities and technologies between priority stations and the network."""
    study = Study(spark, data_dir, **options)
    stations = study.priorities.join(study.amenities, "station_id")
    gaps = summaries.compare_prevalence(
        stations, "is_priority", [*supply.FACILITY_FLAGS, "has_dc", "has_fast"]
    )
    return gaps.withColumnRenamed("subset_pct", "priority_pct")


def category_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare priority stations (parking, roads, pressure) and hot spots (land cover) with network distributions."""
    study = Study(spark, data_dir, **options)
    stations = _get_priority_station_context(study).join(study.amenities, "station_id")
    dimensions = ("parking_type", "pressure_class", *_CONTEXT_DIMENSIONS)
    categories = summaries.stack(
        stations,
        dimensions,
        "dimension",
        "category",
        keep=["lisa_class", "is_priority"],
    )
    subset_predicate = f"if(dimension = 'land_cover', {IS_HOT_SPOT}, is_priority)"
    return summaries.compare_distributions(
        categories, subset_predicate, "category", by=["dimension"]
    )


def context_crosstabs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cross-tabulate LISA classes with land cover and with nearest road category, and export both tables."""
    study = Study(spark, data_dir, **options)
    cells = stage(_class_crosstabs(_get_priority_station_context(study)))
    study.export(**_wide_crosstabs(cells))
    return cells


def station_context(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the final table of analysed stations from the expansion study's exports and export context summaries."""
    study = Study(spark, data_dir, **options)
    # Materialise the supply first, or every branch below would repeat the spatial join on the whole registry.
    study.store(Study.supply, check_key=False)
    _, cover, roads = study.side_by_side(
        lambda: export_stations(study, study.expansion),
        Study.land_cover,
        Study.nearest_roads,
    )
    stations, priority = (
        study.exported(name, STATIONS_CSV)
        for name in ("studied_stations", "priority_stations")
    )
    stations = flag_members(
        stations.drop("is_priority"), priority, "station_id", "is_priority"
    )
    context = stage(build_context_table(stations, cover, roads))
    with_coordinates = context.join(
        study.analysed.select("station_id", "x", "y"), "station_id", "left"
    )
    require_complete(
        with_coordinates,
        ["x", "y", "cluster", "lisa_class"],
        rows=study.analysed.count(),
    )

    def export_distances(by: str) -> None:
        study.export(
            **{
                f"road_distance_by_{by}": summaries.group_stats(
                    context, [by], "road_distance_m"
                )
            }
        )

    def export_context_summaries() -> None:
        clusters = range(study.settings.clusters)
        by_cluster = summaries.crosstab(context, "land_cover", "cluster", clusters)
        study.export(
            land_cover_distribution=_land_cover_frequency(context),
            priority_land_cover=summaries.compare_distributions(
                context, "is_priority", "land_cover"
            ),
            land_cover_by_cluster=summaries.pivot_crosstab(
                by_cluster, ["land_cover"], "cluster", clusters
            ),
            **_wide_crosstabs(_class_crosstabs(context)),
        )

    study.side_by_side(
        export_context_summaries,
        *(partial(export_distances, by) for by in ("lisa_class", "cluster")),
    )
    return context


def _build_priority_listing(stations: DataFrame) -> DataFrame:
    priority = stations.filter("is_priority").select(
        "station_id",
        "municipality",
        "sessions_per_evse",
        "kwh_per_kw",
        "land_cover",
        "road_number",
        "road_category",
        "road_distance_m",
    )
    return pseudonymize(priority, [desc("sessions_per_evse")])


def publish_priority_stations(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """List all priority stations, pseudonymised by descending pressure, with their land cover and nearest road."""
    return _build_priority_listing(
        _get_priority_station_context(Study(spark, data_dir, **options))
    )


def district_crosstabs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cross-tabulate national LISA classes with typology, land cover and road category for one ``district``."""
    study = Study(spark, data_dir, **options)
    return _class_crosstabs(
        filter_district(study.context, study.settings.district),
        ["cluster", *_CONTEXT_DIMENSIONS],
    )


def district_case_study(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarise coverage, LISA classes and priorities by municipality in one ``district``, using national criteria."""
    study = Study(spark, data_dir, **options)
    district = study.settings.district
    stations = filter_district(_get_priority_station_context(study), district)
    stations, metrics = stage_observed(
        stations, classified=f"count_if(lisa_class IN {LISA_CLASSES})"
    )
    require_equal("classified stations", metrics["classified"], metrics["rows"])
    study.export(
        district_priority_stations=_build_priority_listing(stations),
        district_hotspot_land_cover=summaries.compare_distributions(
            stations, IS_HOT_SPOT, "land_cover"
        ),
    )
    counts = {
        "analysed_stations": "count(*)",
        **{
            name: f"count_if(lisa_class = '{value}')"
            for name, value in _CLASS_COLUMNS.items()
        },
        "priority_stations": "count_if(is_priority)",
    }
    by_municipality = summaries.aggregate(
        stations,
        ["municipality_code"],
        **counts,
        artificial_stations=f"count_if(land_cover = '{ARTIFICIAL_COVER}')",
        mean_road_m="avg(road_distance_m)",
    )
    summary = filter_district(
        coverage.municipal_context(study.demographics, study.computed(Study.supply)),
        district,
    )
    summary = summary.join(by_municipality, "municipality_code", "left").fillna(
        0, [*counts, "artificial_stations"]
    )
    return summaries.with_shares(
        summary, {"priority_pct": "priority_stations"}, scale=100
    ).selectExpr(
        "municipality_code",
        "municipality",
        "population",
        "stations",
        "stations_per_10k",
        *counts,
        "priority_pct",
        "artificial_stations",
        "mean_road_m",
    )
