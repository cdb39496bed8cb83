"""Expose the study's layers as temporary views, along with geometry functions, for ad-hoc SQL."""

import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators import coverage, demand, profiles, supply
from ampatlas.operators.joins import repartition_if_needed
from ampatlas.operators.scope import exclude_districts, filter_mainland
from ampatlas.operators.spatial import topology
from ampatlas.operators.spatial.sql_functions import FUNCTIONS, register_functions
from ampatlas.plans.study import Study

View = Callable[[Study], DataFrame]


def _profile_views(
    suffix: str, scope: Callable[[Study, DataFrame], DataFrame]
) -> dict[str, View]:
    def build_monthly_demand(study: Study) -> DataFrame:
        return profiles.monthly_demand(
            scope(study, study.sessions()), study.settings.window, stored=False
        )

    def build_profile(profile_fn: Callable, study: Study) -> DataFrame:
        return profile_fn(
            profiles.hourly_totals(scope(study, study.sessions())),
            study.settings.window,
        )

    return {
        f"monthly_demand{suffix}": build_monthly_demand,
        f"hourly_profile{suffix}": partial(build_profile, profiles.hourly_profile),
        f"weekday_profile{suffix}": partial(build_profile, profiles.weekday_profile),
        f"weekend_comparison{suffix}": partial(
            build_profile, profiles.weekend_comparison
        ),
        f"hourly_weekend_profile{suffix}": partial(
            build_profile, profiles.hourly_weekend_profile
        ),
    }


def _without_metros(study: Study, sessions: DataFrame) -> DataFrame:
    return exclude_districts(sessions, study.settings.excluded_districts)


def _valid_boundaries(study: Study) -> DataFrame:
    repaired = topology.make_valid(study.boundaries, "municipality_code")
    return study.boundaries.drop("geom").join(repaired, "municipality_code")


def _run_corridor_query(study: Study, statement: str) -> DataFrame:
    study.side_by_side(
        partial(register_views, study, MAP_VIEWS),
        partial(register_functions, study.spark),
    )
    return study.spark.sql(
        statement,
        args={
            "metres": float(study.settings.corridor_m),
            "cell_stations": MAX_STATIONS_PER_CELL,
        },
    )


CORE_VIEWS: dict[str, View] = {
    "clean_sessions": lambda study: study.sessions(),
    "station_supply": lambda study: study.supply,
    "station_demand": lambda study: demand.station_demand(
        study.sessions(), stored=False
    ),
    "station_pressure": lambda study: study.pressure,
}
MAP_VIEWS: dict[str, View] = {
    "stations": lambda study: study.computed(Study.supply).selectExpr(
        "*", "(x, y) AS geom"
    ),
    "roads": lambda study: repartition_if_needed(study.roads, "road_id"),
    "municipalities": lambda study: study.boundaries,
}
VIEWS: dict[str, View] = {
    **CORE_VIEWS,
    **MAP_VIEWS,
    "boundaries": lambda study: study.boundaries,
    "valid_boundaries": _valid_boundaries,
    "districts": lambda study: study.districts,
    "located_assets": lambda study: study.located_assets,
    "mainland_assets": lambda study: filter_mainland(study.located_assets),
    "unique_stations": lambda study: supply.dedup_stations(study.located_assets),
    "mainland_stations": lambda study: supply.dedup_stations(
        study.located_assets
    ).filter("mainland"),
    "station_amenities": lambda study: study.amenities,
    "municipal_supply": lambda study: study.municipal_supply,
    "unified_sessions": lambda study: study.unified_sessions,
    "valid_sessions": lambda study: study.valid_sessions,
    "station_sessions": lambda study: study.station_sessions,
    "tagged_sessions": lambda study: study.tagged_sessions(),
    "station_usage_shares": lambda study: demand.station_usage_shares(
        study.tagged_sessions()
    ),
    "station_tariff_energy": lambda study: demand.station_tariff_energy(
        study.clean_sessions
    ),
    "station_features": lambda study: study.features,
    "idle_stations": lambda study: supply.idle_stations(
        study.supply, study.station_totals
    ),
    **_profile_views("", lambda study, sessions: sessions),
    **_profile_views("_without_metros", _without_metros),
    "municipal_demographics": lambda study: study.demographics,
    "population_coverage": lambda study: study.population_coverage,
    "municipal_context": lambda study: coverage.municipal_context(
        study.demographics, study.supply
    ),
    "road_length_by_municipality": lambda study: study.road_lengths,
    "road_coverage": lambda study: study.road_coverage,
    "station_land_cover": lambda study: study.land_cover,
    "nearest_road": lambda study: study.nearest_roads,
    "stations_beside_roads": lambda study: _run_corridor_query(
        study, CORRIDOR_STATIONS_SQL
    ),
    "station_typologies": lambda study: study.typologies,
    "station_priorities": lambda study: study.priorities,
    "station_context": lambda study: study.context,
}

DISTRICT_UTILIZATION_SQL = """
    SELECT s.municipality_code, s.municipality,
           count(*) AS stations,
           count(d.station_id) AS used_stations,
           count_if(d.station_id IS NULL) AS idle_stations,
           sum(s.evses) AS evses, sum(s.connectors) AS connectors, sum(s.total_kw) AS total_kw
    FROM station_supply s LEFT JOIN station_demand d ON d.station_id = s.station_id
    WHERE upper(s.district) = upper(:district)
    GROUP BY s.municipality_code, s.municipality"""

# Skewed cells are salted: their stations are hashed into buckets, and only those cells' segments are replicated to
# each bucket. The target bucket size is the larger of MAX_STATIONS_PER_CELL and 1 / _MAX_SKEWED_CELLS of all
# stations, so fewer than _MAX_SKEWED_CELLS cells are ever broadcast.
MAX_STATIONS_PER_CELL = 1000
_MAX_SKEWED_CELLS = 100_000

# Spark's size estimates ignore that roads are exploded into cells, so a MERGE hint keeps it from broadcasting them.
_CORRIDOR_CTES = f"""placed AS (
        SELECT station_id, has_fast, total_kw, geom, st_cell(geom, 4 * :metres + 100) AS cell FROM stations
    ), crowded AS (
        SELECT cell,
               ceil(count(*) / (SELECT greatest(count(*) / {_MAX_SKEWED_CELLS}, :cell_stations) FROM stations)) AS parts
        FROM placed GROUP BY cell HAVING parts > 1
    ), dealt AS (
        SELECT /*+ BROADCAST(k) */ s.*, pmod(xxhash64(station_id), coalesce(parts, 1)) AS part
        FROM placed s LEFT JOIN crowded k ON k.cell = s.cell
    ), segments AS (
        SELECT /*+ BROADCAST(k) */ r.road_id, c.cell, c.segment, explode(sequence(0, coalesce(parts, 1) - 1)) AS part
        FROM roads r JOIN LATERAL st_line_cells(r.geom, :metres + 1, 4 * :metres + 100) c
        LEFT JOIN crowded k ON k.cell = c.cell
    ), beside AS (
        SELECT /*+ MERGE(s) */ c.road_id, s.station_id, s.has_fast, s.total_kw,
               min(st_distance_to_line(s.geom, c.segment)) AS distance_m
        FROM segments c JOIN dealt s ON s.cell = c.cell AND s.part = c.part AND st_near_line(s.geom, c.segment, :metres)
        GROUP BY c.road_id, s.station_id, s.has_fast, s.total_kw
    )"""

# One row per road-station pair at most ``:metres`` apart.
CORRIDOR_STATIONS_SQL = (
    f"WITH {_CORRIDOR_CTES} SELECT road_id, station_id, distance_m FROM beside"
)

CORRIDOR_SUPPLY_SQL = f"""
    WITH {_CORRIDOR_CTES}, corridors AS (
        SELECT road_id, count(*) AS stations, sum(has_fast) AS fast_stations, sum(total_kw) AS total_kw,
               avg(distance_m) AS mean_distance_m
        FROM beside GROUP BY road_id
    ), measured AS (
        SELECT road_id, road_number, category, st_length(geom) AS length_m FROM roads
    )
    SELECT m.road_id, road_number, category, length_m, coalesce(stations, 0) AS stations,
           coalesce(fast_stations, 0) AS fast_stations, total_kw, mean_distance_m
    FROM measured m LEFT JOIN corridors c ON c.road_id = m.road_id"""


def register_views(study: Study, names: Iterable[str] = VIEWS) -> None:
    """Register layers as temporary views, replacing any of the same name.

    Spatial layers are computed eagerly. Sessions are read lazily, unless the study has an ``output_dir``, in which
    case its layers are persisted there.
    """
    for name in names:
        VIEWS[name](study).createOrReplaceTempView(name)


def run_sql(study: Study, statement: str, **parameters) -> DataFrame:
    """Run SQL with ``:named`` parameters, registering only the views and geometry functions it references."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    register_views(study, [name for name in VIEWS if name in tokens])
    register_functions(study.spark, tokens.intersection(FUNCTIONS))
    return study.spark.sql(statement, args=parameters)


def district_sql_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Register the session, supply, demand and pressure views, and query station utilization in one ``district``."""
    study = Study(spark, data_dir, **options)
    register_views(study, CORE_VIEWS)
    return spark.sql(
        DISTRICT_UTILIZATION_SQL, args={"district": study.settings.district}
    )


def road_corridor_sql_report(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Register the map views and geometry functions, and query the supply within ``corridor_m`` of each road."""
    return _run_corridor_query(Study(spark, data_dir, **options), CORRIDOR_SUPPLY_SQL)
