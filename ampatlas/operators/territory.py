"""Spatial joins of registry rows and stations to municipalities, land cover and roads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr

from ampatlas.functions.geometry import distance
from ampatlas.functions.projection import project_points, unproject_points
from ampatlas.operators.joins import lookup_join, repartition_if_needed, total_bytes_sql
from ampatlas.operators.ranking import closest_per_group
from ampatlas.operators.scope import filter_mainland
from ampatlas.operators.spatial.containment import (
    with_best_polygon,
    find_best_polygon,
    find_nearby_polygons,
)
from ampatlas.operators.spatial.nearest_line import (
    LineTree,
    line_tree,
    find_nearest_line,
)
from ampatlas.operators.spatial.union import union_polygons
from ampatlas.operators.summaries import aggregate
from ampatlas.schemas import COVER_CLASSES
from ampatlas.settings import DEFAULTS
from ampatlas.storage.scratch import stage, stage_observed

TERRITORY_COLUMNS = (
    "municipality_code",
    "municipality",
    "district",
    "nuts_3",
    "nuts_2",
    "nuts_1",
)
PLACE_COLUMNS = TERRITORY_COLUMNS[:3]

# Maximum number of consecutive ids that share a join key when joining rows on their coordinates.
_IDS_PER_BATCH = 2**16


def boundaries(municipalities: DataFrame) -> DataFrame:
    """Rename the municipalities table's columns to the project's standard names."""
    return municipalities.withColumnsRenamed(
        dict(zip(("dtmn", "municipio", "distrito"), PLACE_COLUMNS))
    )


def districts(municipalities: DataFrame) -> DataFrame:
    """Dissolve mainland municipalities into districts. A district with no area has an empty ``geom``."""
    mainland = filter_mainland(municipalities).dropna(subset=["district", "geom"])
    dissolved = union_polygons(mainland, "municipality_code", "district").hint("merge")
    summary = aggregate(mainland, ["district"], municipalities="count(*)").join(
        dissolved, "district", "left"
    )
    return (
        summary.withColumn("geom", coalesce("geom", array()))
        .fillna(0.0)
        .selectExpr(
            "district",
            "municipalities",
            "size(geom) AS polygons",
            "size(flatten(geom)) - size(geom) AS holes",
            "area_m2",
            "perimeter_m",
            "geom",
        )
    )


def rename_road_columns(roads: DataFrame) -> DataFrame:
    """Rename the roads table's columns to the project's standard names."""
    renames = {
        "categoria": "category",
        "estado": "road_state",
        "gestao": "road_operator",
        "n_vias": "lanes",
    }
    return roads.withColumnsRenamed(renames).selectExpr(
        "road_id", "road_number", *renames.values(), "geom"
    )


def assign_territory(
    registry: DataFrame,
    municipalities: DataFrame,
    tolerance: float = DEFAULTS.snap_tolerance_m,
) -> DataFrame:
    """Add projected coordinates ``x``, ``y`` and the matching municipality's territory columns to each registry row.

    ``method`` is ``within`` for a point strictly inside a municipality. A point on a border or just offshore is
    ``snapped`` to the nearest municipality within ``tolerance`` metres. Unmatched rows are kept with null territory.
    """
    # A station's rows are usually consecutive, so partitioning by id range keeps them co-located.
    registry = repartition_if_needed(registry, "asset_id div 256")
    assets = project_points(
        registry.withColumnRenamed("id_charging_station", "station_id")
    )
    batched = assets.selectExpr("*", f"asset_id div {_IDS_PER_BATCH} AS lot")
    polygons = municipalities.selectExpr(*TERRITORY_COLUMNS, "geom")
    matched = with_best_polygon(
        batched, polygons, "municipality_code", tolerance, ["lot"]
    )
    method = "CASE WHEN covered THEN 'within' WHEN municipality_code IS NOT NULL THEN 'snapped' END AS method"
    return matched.selectExpr(*assets.columns, method, *TERRITORY_COLUMNS)


def find_unmatched_assets(assets: DataFrame) -> DataFrame:
    """Return registry rows with no district, including latitude and longitude for checking on a map."""
    unmatched = assets.filter("district IS NULL").selectExpr(
        "asset_id", "station_id", "city", "x", "y"
    )
    # The inner round removes projection round-trip error, which could change how an exact half is rounded.
    lat_lon = (
        f"round(round({name}, 11), 6) AS {name}" for name in ("latitude", "longitude")
    )
    reason = "if(x IS NULL, 'no_point', 'no_district') AS reason"
    return unproject_points(unmatched).selectExpr(
        "asset_id", "station_id", "city", reason, *lat_lon
    )


def find_representative_points(
    df: DataFrame, key: str, tie_break: str, size_bytes: int | None = None
) -> DataFrame:
    """Return the point ``x``, ``y`` in each group that is closest to the group's centroid.

    ``size_bytes`` is a known upper bound on the size of a table with one row per group.
    """
    points = df.filter("x IS NOT NULL").selectExpr(key, tie_break, "x", "y")
    centroids = points.groupBy(key).agg(
        expr("avg(x) AS mean_x"), expr("avg(y) AS mean_y")
    )
    distinct_points = points.groupBy(key, "x", "y").agg(
        F.min(tie_break).alias(tie_break)
    )
    candidates = lookup_join(
        distinct_points,
        centroids,
        [key],
        [tie_break],
        lookup_bytes=size_bytes,
        keys_like=points,
    )
    candidates = candidates.selectExpr(
        "*", f"{distance('x', 'y', 'mean_x', 'mean_y')} AS distance"
    )
    return closest_per_group(candidates, [key], tie_break).selectExpr(key, "x", "y")


def _join_match_attributes(
    stations: DataFrame, matches: DataFrame, features: DataFrame, key: str
) -> DataFrame:
    """Join spatial matches back to stations on their coordinates and add the matched feature's attributes."""
    matches, metrics = stage_observed(
        matches.withColumnRenamed("distance", "distance_m"),
        size=total_bytes_sql(matches),
    )
    station_points = stations.selectExpr("station_id", "x", "y")
    matched = lookup_join(
        station_points, matches, ["x", "y"], ["station_id"], "left", metrics["size"]
    )
    return lookup_join(matched, features.drop("geom"), [key], ["station_id"], "left")


def assign_land_cover(
    stations: DataFrame, land_cover: DataFrame, radius: float = DEFAULTS.cover_radius_m
) -> DataFrame:
    """Match stations to their covering polygon (``cobertura``) or the nearest within ``radius`` (``proximidade``)."""
    points = stations.selectExpr("x", "y").distinct()
    polygons = stage(
        repartition_if_needed(
            find_nearby_polygons(points, land_cover, "cover_id", radius), "cover_id"
        )
    )
    matches = find_best_polygon(points, polygons, "cover_id", radius, edges_cover=True)
    classes = land_cover.selectExpr(
        "cover_id", *(f"{old} AS {new}" for old, new in COVER_CLASSES.items())
    )
    method = "CASE covered WHEN true THEN 'cobertura' WHEN false THEN 'proximidade' END AS method"
    enriched = _join_match_attributes(stations, matches, classes, "cover_id")
    return enriched.selectExpr(
        "station_id", "cover_id", method, "distance_m", *COVER_CLASSES.values()
    )


def find_nearest_road(
    stations: DataFrame, roads: DataFrame, tree: LineTree | None = None
) -> DataFrame:
    """Find each station's nearest road, with no distance limit. Pass ``tree`` to reuse the roads' ``line_tree``."""
    matches = find_nearest_line(
        stations.selectExpr("x", "y").distinct(), tree or line_tree(roads, "road_id")
    )
    attributes = [name for name in roads.columns if name not in ("road_id", "geom")]
    enriched = _join_match_attributes(stations, matches, roads, "road_id")
    return enriched.selectExpr("station_id", "road_id", "distance_m", *attributes)
