"""Charging supply metrics at station, municipality and network level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ampatlas.functions.labels import FACILITIES
from ampatlas.functions.numbers import flag, ratio
from ampatlas.operators.joins import flag_members, total_bytes_sql
from ampatlas.operators.ranking import top_n_per_group
from ampatlas.operators.scope import ON_MAINLAND, filter_mainland
from ampatlas.operators.summaries import aggregate, stack, with_shares
from ampatlas.operators.territory import (
    PLACE_COLUMNS,
    TERRITORY_COLUMNS,
    find_representative_points,
)
from ampatlas.storage.scratch import stage_observed

FAST_CHARGING_WATTS = 50_000
FACILITY_FLAGS = tuple(f"has_{facility.lower()}" for facility in FACILITIES)
CONNECTOR_ATTRIBUTES = ("power_type", "connector_standard", "connector_format")

# The registry repeats a connector for each nearby facility. These aggregations do not deduplicate those rows.
_POWER_AGGS = {
    "total_kw": "sum(max_electric_power) / 1000",
    "max_kw": "max(max_electric_power) / 1000",
    "dc_rows": "count_if(power_type ILIKE '%DC%')",
    "fast_rows": f"count_if(max_electric_power >= {FAST_CHARGING_WATTS})",
}


def _aggregate_by_station(
    assets: DataFrame, columns: Sequence[str], **aggs: str
) -> DataFrame:
    """Aggregate located registry rows by station and add the station's representative point."""
    rows = assets.filter("station_id IS NOT NULL").selectExpr(
        "asset_id", "station_id", "x", "y", *columns
    )
    rows, metrics = stage_observed(
        rows, size=total_bytes_sql(rows.selectExpr("station_id", "x", "y"))
    )
    points = find_representative_points(rows, "station_id", "asset_id", metrics["size"])
    return aggregate(rows, ["station_id"], **aggs).join(
        points.hint("merge"), "station_id", "left"
    )


def dedup_stations(assets: DataFrame) -> DataFrame:
    """Return one row per station, mainland or not, taking the maximum of each territory column independently."""
    stations = _aggregate_by_station(
        assets,
        TERRITORY_COLUMNS,
        **{name: f"max({name})" for name in TERRITORY_COLUMNS},
    )
    return stations.selectExpr("*", f"coalesce({ON_MAINLAND}, false) AS mainland")


def station_supply(assets: DataFrame) -> DataFrame:
    """Compute the size, power, technology and position of each mainland station.

    A station whose rows span several municipalities is assigned to the one with the highest code, so that it
    appears only once and its sessions are not double-counted.
    """
    stations = _aggregate_by_station(
        filter_mainland(assets),
        [
            *PLACE_COLUMNS,
            "evse_uid",
            "connector_uid",
            "power_type",
            "max_electric_power",
        ],
        place=f"max(({', '.join(PLACE_COLUMNS)}))",
        evses="count(DISTINCT evse_uid)",
        connectors="count(DISTINCT connector_uid)",
        mean_kw="avg(max_electric_power) / 1000",
        max_watts="max(max_electric_power)",
        **_POWER_AGGS,
    )
    return stations.selectExpr(
        "station_id",
        "place.*",
        "evses",
        "connectors",
        "max_kw",
        "total_kw",
        "mean_kw",
        "dc_rows",
        "fast_rows",
        f"{flag('dc_rows > 0')} AS has_dc",
        f"{flag('fast_rows > 0')} AS has_fast",
        "x",
        "y",
        "max_watts",
    )


def municipal_supply(assets: DataFrame) -> DataFrame:
    """Aggregate supply by the municipality of each registry row. Unmatched rows form a single group."""
    return aggregate(
        assets,
        PLACE_COLUMNS,
        stations="count(DISTINCT station_id)",
        evses="count(DISTINCT evse_id)",
        connectors="count(DISTINCT connector_uid)",
        **_POWER_AGGS,
    )


def network_totals(assets: DataFrame) -> DataFrame:
    """Return one row of mainland totals: station power and distinct stations, charge points and connectors."""
    return aggregate(
        filter_mainland(assets),
        [],
        installed_stations="count(DISTINCT station_id)",
        installed_kw="sum(if(station_id IS NULL, NULL, max_electric_power)) / 1000",
        installed_evses="count(DISTINCT evse_uid)",
        installed_connectors="count(DISTINCT connector_uid)",
    )


def station_amenities(registry: DataFrame) -> DataFrame:
    """Return each station's parking type and a flag for each type of nearby facility."""
    rows = registry.withColumnRenamed("id_charging_station", "station_id").filter(
        "station_id IS NOT NULL"
    )
    flags = {
        name: f"max({flag(f'facility = {kind!r}')})"
        for name, kind in zip(FACILITY_FLAGS, FACILITIES)
    }
    return aggregate(
        rows, ["station_id"], parking_type="max(nullif(parking_type, 'NaN'))", **flags
    )


def dedup_assets(assets: DataFrame, key: str) -> DataFrame:
    """Deduplicate mainland rows by a station, charge point or connector ``key``, keeping the first row loaded."""
    return top_n_per_group(
        filter_mainland(assets).filter(f"{key} IS NOT NULL"), [key], ["asset_id"]
    ).drop("rank")


def count_connectors_by_attribute(assets: DataFrame) -> DataFrame:
    """Count distinct mainland connectors by power type, plug standard and format."""
    unpivoted = stack(
        dedup_assets(assets, "connector_uid"),
        CONNECTOR_ATTRIBUTES,
        "attribute",
        "category",
    )
    counts = aggregate(unpivoted, ["attribute", "category"], connectors="count(*)")
    return with_shares(
        counts, {"connector_pct": "connectors"}, by=["attribute"], scale=100
    )


def idle_stations(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """Return installed stations with no sessions. ``demand`` has one row per station."""
    return supply.join(demand, "station_id", "left_anti")


def active_stations(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """Return installed stations with at least one session."""
    return supply.join(demand, "station_id", "left_semi")


def mark_used(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """Add a ``used`` flag indicating whether each installed station has any demand."""
    return flag_members(supply, demand, "station_id", "used")


def summarise_supply(
    supply: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute totals, technology counts and unweighted means over stations, network-wide or per ``by`` group."""
    return aggregate(
        supply,
        by,
        stations="count(*)",
        dc_stations="count_if(has_dc = 1)",
        fast_stations="count_if(has_fast = 1)",
        **{name: f"sum({name})" for name in ("evses", "connectors", "total_kw")},
        **{
            f"mean_{name}": f"avg({name})"
            for name in ("evses", "connectors", "total_kw", "max_kw")
        },
        mean_connector_kw="avg(mean_kw)",
        **extra_aggs,
    )


def summarise_utilization(
    supply: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Extend ``summarise_supply`` with counts and shares of used and idle stations. Expects ``mark_used`` output."""
    summary = summarise_supply(
        supply,
        by,
        used_stations="count_if(used)",
        idle_stations="count_if(NOT used)",
        **extra_aggs,
    )
    # Use integer arithmetic to round half up; floating-point error could round an exact half down.
    idle_pct = "((20000 * idle_stations + stations) div nullif(2 * stations, 0)) / 100 AS idle_pct"
    return summary.selectExpr(
        "*", f"{ratio('used_stations', 'stations')} AS used_share", idle_pct
    )


def compare_used_and_idle(supply: DataFrame) -> DataFrame:
    """Compare the size, power and technology of stations with demand (``Com procura``) and without."""
    cohorts = supply.withColumn(
        "cohort", expr("if(used, 'Com procura', 'Sem procura')")
    )
    return summarise_supply(cohorts, ["cohort"]).selectExpr(
        "cohort",
        "stations",
        "mean_evses",
        "mean_connectors",
        "mean_total_kw",
        "mean_max_kw",
        "dc_stations / stations AS dc_share",
        "fast_stations / stations AS fast_share",
    )
