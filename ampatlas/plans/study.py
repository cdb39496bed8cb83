"""Layer definitions for the study, from the input tables to priority stations and their spatial context."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from ampatlas.assertions import require_complete
from ampatlas.operators import (
    coverage,
    demand,
    priority,
    sessions,
    station_layout,
    supply,
    territory,
    typology,
)
from ampatlas.operators.joins import merge_one_to_one
from ampatlas.operators.scope import exclude_districts
from ampatlas.operators.spatial import nearest
from ampatlas.operators.spatial.components import find_min_connected_k
from ampatlas.operators.spatial.nearest_line import line_tree
from ampatlas.operators.stats.local_moran import with_lisa_class, local_moran
from ampatlas.operators.stats.moments import compute_moments
from ampatlas.plans.workspace import Workspace, layer
from ampatlas.storage.scratch import stage
from ampatlas.storage.store import MonthlyTransform

MORAN_INDICATORS = ("sessions_per_month", "sessions_per_evse", "kwh_per_kw")
EXPANSION_COLUMNS = (
    "station_id",
    *territory.PLACE_COLUMNS,
    "cluster",
    "quadrant",
    "p_value",
    "significant",
    "lisa_class",
    *MORAN_INDICATORS,
    "total_kw",
    "is_priority",
)

_HOT_SPOT_MEASURE = "sessions_per_evse"

# The input tables and settings that the layers depend on.
_ASSET_DEPS = ("asset_registry", "municipalities", "snap_tolerance_m")
_LAND_COVER_DEPS = ("land_cover", "cover_radius_m")
_RECORD_DEPS = ("charge_sessions", "min_session_minutes", "max_session_hours")
_SESSION_DEPS = (
    *_RECORD_DEPS,
    *_ASSET_DEPS,
    "swapped_months",
    "energy_factor",
    "minute_operators",
)
_PRESSURE_DEPS = (*_SESSION_DEPS, "pressure_cuts")
_GRAPH_DEPS = (*_PRESSURE_DEPS, "neighbours")
_REDUCED_GRAPH_DEPS = (*_PRESSURE_DEPS, "excluded_districts", "max_neighbours")
_SELECTION_DEPS = ("permutations", "seed", "alpha", "priority_percentile")
_EXPANSION_DEPS = (*_GRAPH_DEPS, *_SELECTION_DEPS, "clusters")


class Study(Workspace):
    """Workspace that builds each study layer lazily and at most once."""

    @property
    def boundaries(self) -> DataFrame:
        return territory.boundaries(self.table("municipalities"))

    @layer("district_polygons", "district", ("municipalities",))
    def districts(self) -> DataFrame:
        return territory.districts(self.boundaries)

    @property
    def roads(self) -> DataFrame:
        return territory.rename_road_columns(self.table("roads"))

    @layer("assign_territory", "asset_id", _ASSET_DEPS)
    def located_assets(self) -> DataFrame:
        registry = self.table("asset_registry")
        return territory.assign_territory(
            registry, self.boundaries, self.settings.snap_tolerance_m
        )

    @layer("station_supply", "station_id", _ASSET_DEPS)
    def supply(self) -> DataFrame:
        return supply.station_supply(self.located_assets)

    @property
    def amenities(self) -> DataFrame:
        return supply.station_amenities(self.table("asset_registry"))

    @layer(
        "station_land_cover",
        "station_id",
        (*_ASSET_DEPS, *_LAND_COVER_DEPS),
        reused=True,
    )
    def land_cover(self) -> DataFrame:
        stations = self.computed(Study.supply)
        return territory.assign_land_cover(
            stations, self.table("land_cover"), self.settings.cover_radius_m
        )

    @layer("nearest_road", "station_id", (*_ASSET_DEPS, "roads"), reused=True)
    def nearest_roads(self) -> DataFrame:
        roads = self.roads
        stations, road_index = self.side_by_side(
            partial(self.computed, Study.supply), partial(line_tree, roads, "road_id")
        )
        return territory.find_nearest_road(stations, roads, road_index)

    @property
    def demographics(self) -> DataFrame:
        return coverage.municipal_demographics(self.boundaries, self.table("census"))

    @layer("municipal_supply", "municipality_code", _ASSET_DEPS, reused=True)
    def municipal_supply(self) -> DataFrame:
        return supply.municipal_supply(self.located_assets)

    @layer("population_coverage", "municipality_code", (*_ASSET_DEPS, "census"))
    def population_coverage(self) -> DataFrame:
        return coverage.population_coverage(self.demographics, self.municipal_supply)

    @layer(
        "road_length_by_municipality", "municipality_code", ("municipalities", "roads")
    )
    def road_lengths(self) -> DataFrame:
        return coverage.road_length_by_municipality(self.boundaries, self.roads)

    @property
    def road_coverage(self) -> DataFrame:
        return coverage.road_coverage(
            *self.side_by_side(Study.road_lengths, Study.municipal_supply)
        )

    def _cleaned_by_month(self) -> MonthlyTransform:
        return MonthlyTransform(
            self.table("charge_sessions"),
            partial(sessions.clean_in_place, settings=self.settings),
        )

    @layer(
        "clean_session_months",
        "record_id",
        _RECORD_DEPS,
        month="source_month",
        monthly=_cleaned_by_month,
    )
    def cleaned_records(self) -> DataFrame:
        return sessions.clean_months(self.table("charge_sessions"), self.settings)

    @property
    def unified_sessions(self) -> DataFrame:
        return sessions.unify_sessions(self.cleaned_records, self.settings)

    @property
    def valid_sessions(self) -> DataFrame:
        records = self.table("charge_sessions")
        return self._once(
            "valid",
            lambda: sessions.valid_sessions(
                self.unified_sessions, self.supply, records
            ),
        )

    @layer("clean_sessions", "record_id", _SESSION_DEPS)
    def clean_sessions(self) -> DataFrame:
        return sessions.clean_sessions(self.valid_sessions, self.settings)

    @layer(
        "station_sessions",
        "record_id",
        _SESSION_DEPS,
        bucket_by=station_layout.BUCKET_KEY,
    )
    def station_sessions(self) -> DataFrame:
        """Clean sessions, bucketed by station and ``salt`` when stored."""
        return station_layout.salt_stations(
            self.clean_sessions, self.table("charge_sessions")
        )

    def sessions(self, *staged_columns: str) -> DataFrame:
        """Return the clean sessions with calendar features.

        Jobs that scan the sessions repeatedly pass the columns they need besides ``start_time`` and
        ``start_month``. These columns are staged once, unless the full layer is already stored.
        """
        cleaned = self.clean_sessions
        if staged_columns and Study.clean_sessions not in self._stored:
            projected = cleaned.selectExpr("start_time", "start_month", *staged_columns)
            cleaned = self._once(staged_columns, partial(stage, projected))
        return sessions.calendar_features(cleaned)

    def tagged_sessions(self, *staged_columns: str) -> DataFrame:
        """Return ``sessions`` tagged with holidays and day type."""
        columns = ("municipality_code", *staged_columns) if staged_columns else ()
        return sessions.tag_holidays(self.sessions(*columns), self.table("holidays"))

    @layer("session_calendar", "record_id", (*_SESSION_DEPS, "holidays"))
    def session_calendar(self) -> DataFrame:
        return self.tagged_sessions().selectExpr(*sessions.CALENDAR_COLUMNS)

    @property
    def station_totals(self) -> DataFrame:
        return demand.station_totals(self.sessions())

    @property
    def supply_with_demand(self) -> DataFrame:
        """All installed stations with their demand measures, which are null for idle stations."""
        return self.supply.join(self.station_totals, "station_id", "left")

    @property
    def features(self) -> DataFrame:
        return demand.station_features(
            self.station_totals, self.supply, self.settings.pressure_cuts
        )

    @layer("station_pressure", "station_id", _PRESSURE_DEPS)
    def pressure(self) -> DataFrame:
        return self.features.selectExpr(
            *demand.PRESSURE_COLUMNS, "mean_minutes", "working_hours_share"
        )

    @layer("analysed_stations", "station_id", _PRESSURE_DEPS, reused=True)
    def analysed(self) -> DataFrame:
        return self.pressure.filter("analysed").drop(
            "analysed", "active_connector_rate", "active_evse_rate"
        )

    @layer(
        "station_typologies",
        "station_id",
        (*_PRESSURE_DEPS, "clusters", "seed"),
        reused=True,
    )
    def typologies(self) -> DataFrame:
        return typology.station_typologies(
            self.analysed, self.settings.clusters, self.settings.seed
        )

    @layer("neighbour_graph", "station_id", _GRAPH_DEPS, reused=True)
    def graph(self) -> DataFrame:
        return nearest.nearest_neighbours(
            self.analysed, "station_id", self.settings.neighbours, MORAN_INDICATORS
        )

    def _select_priorities(
        self, stations: DataFrame, get_graph: Callable[[], DataFrame]
    ) -> DataFrame:
        settings = self.settings
        percentile = self.settings.priority_percentile
        neighbour_graph, moments, criteria = self.side_by_side(
            get_graph,
            lambda: compute_moments(stations, [_HOT_SPOT_MEASURE])[_HOT_SPOT_MEASURE],
            lambda: priority.build_priority_criteria(stations, [percentile])[
                percentile
            ],
        )
        moran_stats = local_moran(
            neighbour_graph,
            _HOT_SPOT_MEASURE,
            settings.permutations,
            settings.seed,
            moments,
        )
        return priority.explain_priority(
            with_lisa_class(moran_stats, settings.alpha), criteria
        )

    @layer(
        "station_priorities",
        "station_id",
        (*_GRAPH_DEPS, *_SELECTION_DEPS),
        reused=True,
    )
    def priorities(self) -> DataFrame:
        """Analysed stations with their local Moran statistics, LISA class and priority."""
        return self._select_priorities(self.analysed, lambda: self.graph)

    @property
    def reduced_stations(self) -> DataFrame:
        return exclude_districts(self.analysed, self.settings.excluded_districts)

    @layer("reduced_neighbour_graph", "station_id", _REDUCED_GRAPH_DEPS, reused=True)
    def reduced_wide_graph(self) -> DataFrame:
        """The k-nearest-neighbour graph of stations outside the excluded districts, with k = ``max_neighbours``."""
        max_k = self.settings.max_neighbours
        return nearest.nearest_neighbours(
            self.reduced_stations, "station_id", max_k, MORAN_INDICATORS
        )

    @property
    def reduced_k(self) -> tuple[int, bool]:
        """``(k, True)`` for the smallest k that connects the reduced graph, otherwise ``(max_neighbours, False)``."""
        max_k = self.settings.max_neighbours
        k, _ = self._once(
            "reduced_k", lambda: find_min_connected_k(self.reduced_wide_graph, max_k)
        )
        return k or max_k, k is not None

    @property
    def reduced_graph(self) -> DataFrame:
        k, is_connected = self.reduced_k
        graph = nearest.truncate_neighbours(self.reduced_wide_graph, k)
        return graph.selectExpr("*", f"{k} AS k", f"{is_connected} AS connected")

    @layer(
        "reduced_priorities",
        "station_id",
        (*_REDUCED_GRAPH_DEPS, *_SELECTION_DEPS),
        reused=True,
    )
    def reduced_priorities(self) -> DataFrame:
        return self._select_priorities(
            self.reduced_stations, lambda: self.reduced_graph
        )

    @property
    def typed_priorities(self) -> DataFrame:
        """``priorities`` joined with each station's ``cluster``."""
        priorities, typologies = self.side_by_side(Study.priorities, Study.typologies)
        return priorities.join(
            typologies.selectExpr("station_id", "cluster"), "station_id"
        )

    @layer("expansion_study", "station_id", _EXPANSION_DEPS)
    def expansion(self) -> DataFrame:
        return build_expansion_table(
            *self.side_by_side(Study.priorities, Study.typologies)
        )

    @layer(
        "station_context", "station_id", (*_EXPANSION_DEPS, *_LAND_COVER_DEPS, "roads")
    )
    def context(self) -> DataFrame:
        return build_context_table(
            *self.side_by_side(Study.expansion, Study.land_cover, Study.nearest_roads)
        )


def build_expansion_table(priorities: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join priorities and clusters into the expansion table. Every station must have one point and one cluster."""
    stations = merge_one_to_one("station_id", priorities, clusters)
    require_complete(stations, ["x", "y", "cluster", "lisa_class"])
    return stations.selectExpr(*EXPANSION_COLUMNS)


def select_context_columns(
    land_cover: DataFrame, roads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Select the main land cover and nearest road columns, aliased to avoid ambiguity."""
    return (
        land_cover.selectExpr(
            "station_id", "label_1 AS land_cover", "method AS cover_method"
        ),
        roads.selectExpr(
            "station_id",
            "road_number",
            "category AS road_category",
            "distance_m AS road_distance_m",
        ),
    )


def build_context_table(
    stations: DataFrame, land_cover: DataFrame, roads: DataFrame
) -> DataFrame:
    """Enrich the analysed stations with their land cover and nearest road."""
    columns = (
        "station_id",
        "municipality",
        "district",
        "cluster",
        "lisa_class",
        "sessions_per_evse",
        "is_priority",
    )
    return merge_one_to_one(
        "station_id",
        stations.selectExpr(*columns),
        *select_context_columns(land_cover, roads),
    )
