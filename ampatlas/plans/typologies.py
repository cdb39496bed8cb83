"""Jobs that cluster stations into operational typologies."""

from pyspark.sql import DataFrame, SparkSession

from ampatlas.assertions import require_equal
from ampatlas.operators import summaries, typology
from ampatlas.plans.study import Study
from ampatlas.storage.scratch import stage_observed


def station_typologies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster the analysed stations by demand, session length, working-hours use and technology; export the labels."""
    study = Study(spark, data_dir, **options)
    study.export(station_clusters=study.typologies.select("station_id", "cluster"))
    return study.typologies


def typology_descriptions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Generate a text description of each cluster from the distinguishing features of its centroid."""
    return typology.describe_typologies(Study(spark, data_dir, **options).typologies)


def typology_profiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Profile each cluster, including how hot spots and priority stations are distributed across clusters."""
    study = Study(spark, data_dir, **options)
    return typology.typology_profiles(
        study.typed_priorities, study.settings.excluded_districts
    )


def typology_crosstabs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cross-tabulate the national station clusters against hot-spot class, land cover and municipality."""
    study = Study(spark, data_dir, **options)
    stations, land_cover = study.side_by_side(
        lambda: study.typed_priorities, Study.land_cover
    )
    stations = stations.join(land_cover, "station_id")
    dimensions = {
        "lisa_class": "lisa_class",
        "land_cover": "label_1",
        "municipality": "municipality_code",
    }
    categories = summaries.stack(
        stations, dimensions, "dimension", "category", keep=["cluster"]
    )
    clusters, expected_count = categories.selectExpr(
        "sort_array(collect_set(cluster))", "count(category)"
    ).first()
    cells = summaries.crosstab(
        categories, "category", "cluster", clusters or [0], by=["dimension"]
    )
    cells, metrics = stage_observed(cells, stations="coalesce(sum(stations), 0)")
    require_equal("stations in the cells", metrics["stations"], expected_count)
    return cells.selectExpr(
        "dimension",
        "category",
        "cluster",
        "stations",
        "category_total",
        "column_pct AS cluster_pct",
        "row_pct AS category_pct",
    )


def typology_count_scan(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fit and compare models with two to eight clusters, to help choose the number of clusters."""
    study = Study(spark, data_dir, **options)
    return typology.typology_count_scan(study.analysed, seed=study.settings.seed)


def typology_outlier_screen(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster the stations before the energy filter, so that recording errors show up as tiny clusters."""
    study = Study(spark, data_dir, **options)
    return typology.screen_outliers(study.valid_sessions, study.settings)
