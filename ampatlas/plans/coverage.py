"""Jobs that measure each municipality's charging coverage relative to its population and road network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from ampatlas.operators import coverage, summaries
from ampatlas.operators.joins import merge_one_to_one
from ampatlas.operators.scope import filter_district
from ampatlas.plans.study import Study
from ampatlas.storage.scratch import stage

_COVERAGE_INDICATORS = (
    "people_per_km2",
    "stations_per_10k",
    "evses_per_10k",
    "kw_per_10k",
)


def _describe_municipalities(
    study: Study, name: str, table: DataFrame, indicators: Sequence[str]
) -> DataFrame:
    study.report(f"{name}_count", table.selectExpr("count(*) AS municipalities"))
    return summaries.describe(table, indicators).withColumnRenamed(
        "stations", "municipalities"
    )


def municipal_demographics(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the population, density and age structure of each mainland municipality."""
    return Study(spark, data_dir, **options).demographics


def population_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return charging supply per 1,000 and per 10,000 residents in each mainland municipality."""
    return Study(spark, data_dir, **options).population_coverage


def municipal_context(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate station-level supply by municipality and join it with population, density and age data."""
    study = Study(spark, data_dir, **options)
    return coverage.municipal_context(study.demographics, study.supply)


def road_length_by_municipality(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return road length in kilometres (total and by class) and road density for each mainland municipality."""
    return Study(spark, data_dir, **options).road_lengths


def road_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return charging supply per kilometre of road in each mainland municipality."""
    return Study(spark, data_dir, **options).road_coverage


def road_charging_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure how much of each road is more than ``fast_reach_m`` from any fast-charging station."""
    study = Study(spark, data_dir, **options)
    return coverage.find_road_charging_gaps(
        study.roads, study.computed(Study.supply), study.settings.fast_reach_m
    )


def coverage_extremes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top 20 and bottom 20 municipalities by stations per resident."""
    study = Study(spark, data_dir, **options)
    by_road = study.road_coverage
    return coverage.find_coverage_extremes(study.population_coverage, by_road)


def municipal_coverage_report(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Export a table of population, supply and roads per mainland municipality, and return summary statistics."""
    study = Study(spark, data_dir, **options)
    by_road, by_population = study.side_by_side(
        lambda: stage(study.road_coverage),
        lambda: study.computed(Study.population_coverage),
    )
    by_population = by_population.select(
        "municipality_code", "population", "stations_per_1k", *_COVERAGE_INDICATORS
    )
    table = study.publish(
        "municipal_coverage",
        merge_one_to_one("municipality_code", by_road, by_population),
    )
    indicators = (
        "stations",
        "evses",
        "total_kw",
        "road_km",
        "stations_per_km",
        *_COVERAGE_INDICATORS,
    )
    return _describe_municipalities(study, "municipal_coverage", table, indicators)


def describe_district_context(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Export the municipalities of one ``district`` sorted by density, and return density and supply statistics."""
    study = Study(spark, data_dir, **options)
    context = coverage.municipal_context(study.demographics, study.supply)
    output_columns = ("municipality_code", "municipality", *_COVERAGE_INDICATORS)
    table = stage(
        filter_district(context, study.settings.district).select(*output_columns)
    )
    study.export(
        district_context=table.orderBy(
            desc_nulls_last("people_per_km2"), "municipality_code"
        )
    )
    return _describe_municipalities(
        study, "district_context", table, _COVERAGE_INDICATORS
    )
