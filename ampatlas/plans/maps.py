"""Jobs that prepare map layers."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators import coverage, demand
from ampatlas.operators.joins import repartition_if_needed
from ampatlas.operators.scope import filter_mainland, filter_district
from ampatlas.operators.spatial import boundaries, topology
from ampatlas.operators.supply import CONNECTOR_ATTRIBUTES, dedup_assets
from ampatlas.plans.study import Study
from ampatlas.storage.geoparquet import GeoLayer
from ampatlas.storage.scratch import stage

# Each published layer maps to its key column and the SQL expressions for a feature's parts and vertices.
_POINTS = ("array(geom)", "array(geom)")
_POLYGONS = ("geom", "flatten(flatten(geom))")
_PUBLISHED_COLUMNS = {
    "stations": ("station_id", *_POINTS),
    "district_stations": ("station_id", *_POINTS),
    "municipalities": ("dtmn", *_POLYGONS),
    "land_cover": ("cover_id", *_POLYGONS),
    "roads": ("road_id", "geom", "flatten(geom)"),
}


def clean_boundaries(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Close municipal boundary rings, remove repeated vertices and drop degenerate rings."""
    return boundaries.clean_rings(
        Study(spark, data_dir, **options).boundaries, "municipality_code"
    )


def repair_polygon_topology(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rebuild each municipality with non-zero area as valid polygons covering the same region as its rings."""
    repaired = topology.make_valid(
        Study(spark, data_dir, **options).boundaries, "municipality_code"
    )
    holes_expr = "size(flatten(geom)) - size(geom) AS holes"
    return repaired.selectExpr(
        "municipality_code", "size(geom) AS polygons", holes_expr, "area_m2", "geom"
    )


def district_outlines(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the boundary edges of each mainland district."""
    mainland = filter_mainland(Study(spark, data_dir, **options).boundaries)
    return boundaries.dissolve(mainland.filter("district IS NOT NULL"), "district")


def district_polygons(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one valid multipolygon per mainland district, with its holes, area and perimeter."""
    return Study(spark, data_dir, **options).districts


def municipality_label_points(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return a guaranteed interior point for each municipality, for labels and joins."""
    municipalities = Study(spark, data_dir, **options).boundaries
    points = boundaries.find_interior_points(municipalities, "municipality_code")
    return municipalities.select("municipality_code", "municipality").join(
        points, "municipality_code", "left"
    )


def clip_roads_to_district(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Clip the road network to the configured ``district`` and flag main roads."""
    study = Study(spark, data_dir, **options)
    return coverage.clip_roads(
        study.roads, filter_district(study.boundaries, study.settings.district)
    )


def demand_map_layer(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build a point layer of mainland stations with demand and power scaled for district and national maps."""
    stations = Study(spark, data_dir, **options).supply_with_demand
    stations = stage(
        stations.select("station_id", "district", "x", "y", "total_kw", "sessions")
    )
    return demand.build_demand_map_layer(stations)


def connector_map_layer(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build a point layer of deduplicated mainland connectors, for maps by power type, plug standard or format."""
    connectors = dedup_assets(
        Study(spark, data_dir, **options).located_assets, "connector_uid"
    )
    return connectors.select(
        "connector_uid", "station_id", "district", *CONNECTOR_ATTRIBUTES, "x", "y"
    )


def _publish_layer(study: Study, name: str, features: DataFrame) -> DataFrame:
    """Write a layer, read it back and return a summary of each feature."""
    layer, (key, parts_expr, vertices_expr) = (
        GeoLayer(study.spark, study.path(f"map_layers/{name}")),
        _PUBLISHED_COLUMNS[name],
    )
    layer.replace(features)
    return layer.features().selectExpr(
        f"'{name}' AS layer",
        f"string({key}) AS feature_id",
        "sessions" if "sessions" in features.columns else "bigint(NULL) AS sessions",
        "srid",
        "hex(geometry) AS wkb_hex",
        "geometry_type",
        f"if(geom IS NULL, NULL, size({parts_expr})) AS parts",
        f"if(geom IS NULL, NULL, size({vertices_expr})) AS vertices",
        *(
            f"bbox.{axis}{bound} AS {bound}_{axis}"
            for bound in ("min", "max")
            for axis in "xy"
        ),
    )


def _publish_station_layers(study: Study) -> DataFrame:
    station_demand = demand.station_demand(
        study.sessions("evse_estimated", *demand.SESSION_MEASURES)
    )
    locations = study.supply.selectExpr(
        "station_id", "district", "municipality", "(x, y) AS geom"
    )
    stations = stage(station_demand.join(locations, "station_id"))
    layers = {
        "stations": stations,
        "district_stations": filter_district(stations, study.settings.district),
    }
    return reduce(
        DataFrame.union,
        study.side_by_side(
            *(partial(_publish_layer, study, *item) for item in layers.items())
        ),
    )


def export_map_layers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish demand, boundaries, land cover and roads as GeoParquet under ``map_layers``, and read them back."""
    study = Study(spark, data_dir, **options)
    cleaned_layers = {
        "municipalities": boundaries.clean_polygons(
            repartition_if_needed(study.table("municipalities"), "dtmn")
        ),
        "land_cover": boundaries.clean_polygons(
            repartition_if_needed(study.table("land_cover"), "cover_id")
        ),
        "roads": boundaries.clean_lines(study.table("roads")),
    }
    publish_tasks = (
        partial(_publish_layer, study, *item) for item in cleaned_layers.items()
    )
    return reduce(
        DataFrame.union,
        study.side_by_side(partial(_publish_station_layers, study), *publish_tasks),
    )
