"""Jobs that build the k-nearest-neighbour (KNN) graph and detect spatial clusters of demand pressure."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ampatlas.assertions import require_equal
from ampatlas.functions.labels import LISA_CLASSES
from ampatlas.operators import summaries
from ampatlas.operators.scope import filter_categories
from ampatlas.operators.spatial import components, nearest
from ampatlas.operators.stats import global_moran as moran
from ampatlas.plans.study import MORAN_INDICATORS, Study
from ampatlas.session import create_small_dataframe
from ampatlas.storage.scratch import stage

log = logging.getLogger(__name__)


def _build_knn_graph(stations: DataFrame, k: int) -> DataFrame:
    return nearest.nearest_neighbours(
        stations.select("station_id", "x", "y"), "station_id", k
    )


def report_connectivity(study: Study, k: int, parts: int, islands: int) -> None:
    """Export connectivity metrics and warn if the graph is disconnected, as the statistics assume it is connected."""
    row = (k, parts, islands, parts == 1 and not islands)
    metrics = create_small_dataframe(
        study.spark,
        "k int, components bigint, islands bigint, connected boolean",
        [row],
    )
    if not study.report("graph_connectivity", metrics).connected:
        log.warning(
            "the graph of %d neighbours has %d component(s) and %d island(s)",
            k,
            parts,
            islands,
        )


def run_moran_tests(study: Study, graph: DataFrame) -> DataFrame:
    """Run the global Moran's I test for each indicator on a graph and add a text interpretation."""
    settings = study.settings
    results = moran.global_moran(
        graph, MORAN_INDICATORS, settings.permutations, settings.seed
    )
    return moran.with_interpretation(results, settings.alpha)


def knn_weights(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build row-standardised spatial weights from each analysed station's nearest ``neighbours``."""
    study = Study(spark, data_dir, **options)
    return nearest.build_spatial_weights(
        _build_knn_graph(study.analysed, study.settings.neighbours), "station_id"
    )


def knn_components(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = (3, 8, 12, 13), **options
) -> DataFrame:
    """Label each analysed station with its connected component in the KNN graph, for each k in ``ks``."""
    study = Study(spark, data_dir, **options)
    graph = stage(_build_knn_graph(study.analysed, max(ks)))
    labelled = components.label_components(graph, "station_id", ks)
    max_k_counts = labelled.filter(f"k = {max(ks)}").selectExpr(
        "coalesce(max(components), 0)", "count_if(is_island)"
    )
    report_connectivity(study, max(ks), *max_k_counts.first())
    return labelled


def minimum_connected_k(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the smallest k that gives a connected KNN graph, nationally and without the ``excluded_districts``."""
    study = Study(spark, data_dir, **options)
    max_k = study.settings.max_neighbours

    def find_min_k(scenario: str, stations: DataFrame) -> tuple:
        graph = stage(_build_knn_graph(stations, max_k))
        return scenario, graph.count(), *components.find_min_connected_k(graph, max_k)

    rows = study.side_by_side(
        lambda: find_min_k("national", study.analysed),
        lambda: find_min_k("without_metros", study.reduced_stations),
    )
    return create_small_dataframe(
        spark, "scenario string, stations bigint, k int, components_before bigint", rows
    )


def global_moran(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Test demand and pressure for spatial autocorrelation with Moran's I, and export the results."""
    study = Study(spark, data_dir, **options)
    return study.publish("global_moran", run_moran_tests(study, study.graph))


def local_moran(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Identify hot spots, cold spots and spatial outliers in sessions per charge point.

    ``seed`` makes the random permutations reproducible.
    """
    study = Study(spark, data_dir, **options)
    classified = filter_categories(study.priorities, "lisa_class", LISA_CLASSES)
    require_equal(
        "classified stations",
        *study.side_by_side(classified.count, study.analysed.count),
    )
    return study.priorities.selectExpr(
        "station_id",
        "z",
        "spatial_lag",
        "local_i",
        "quadrant",
        "p_value",
        "significant",
        "lisa_class",
    )


def lisa_distribution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the analysed stations by LISA class: hot spot, cold spot, outlier or not significant."""
    return summaries.build_frequency_table(
        Study(spark, data_dir, **options).priorities,
        "lisa_class",
        categories=LISA_CLASSES,
    )
