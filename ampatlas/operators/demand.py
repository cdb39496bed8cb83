"""Observed demand per station, and its pressure on the installed capacity.

Sums use exact decimals and are divided only once. Distinct counts shuffle by the counted value, which spreads
a busy station's sessions across all tasks and avoids skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ampatlas.functions.calendar import (
    DAY_PERIODS,
    MICROSECONDS_PER_MINUTE,
    REST_PERIODS,
    SEASONS,
    total_minutes,
)
from ampatlas.functions.labels import pressure_class
from ampatlas.functions.numbers import flag, mean, ratio
from ampatlas.operators.joins import broadcast_if_small
from ampatlas.operators.ranking import pseudonymize
from ampatlas.operators.scope import complete_case_sql
from ampatlas.operators.stats.quantiles import (
    QuantileSpecs,
    quantiles_from_counts,
    exact_quantiles,
)
from ampatlas.operators.summaries import aggregate, scale_to_maximum
from ampatlas.operators.territory import PLACE_COLUMNS
from ampatlas.settings import DEFAULTS

ENERGY_AGGS = {"energy_kwh": "double(sum(energy_kwh))", "mean_kwh": mean("energy_kwh")}
MINUTES = {"mean_minutes": f"{total_minutes('elapsed_micros')} / count(*)"}
COST_AGGS = {"total_cost": "double(sum(cost))", "mean_cost": mean("cost")}
MEDIANS = {
    "median_kwh": ("energy_kwh", 0.5),
    "median_minutes": (f"elapsed_micros / {MICROSECONDS_PER_MINUTE}", 0.5),
}

USER_YEARS = (2023, 2024)
_STATION_COUNTS = {
    "active_connectors": "count(DISTINCT connector_id)",
    "active_evses": "count(DISTINCT evse_estimated)",
    "users": "count(DISTINCT user_id)",
    **{
        f"users_{year}": f"count(DISTINCT user_id) FILTER (WHERE start_year = {year})"
        for year in USER_YEARS
    },
    "active_months": "count(DISTINCT start_month)",
}
_STATION_AGGS = {
    **ENERGY_AGGS,
    **MINUTES,
    **COST_AGGS,
    "first_start": "min(start_time)",
    "last_start": "max(start_time)",
}

# Session columns required by the aggregations, excluding the start time.
SESSION_MEASURES = (
    "station_id",
    "connector_id",
    "user_id",
    "energy_kwh",
    "cost",
    "elapsed_micros",
)
DEMAND_COLUMNS = (
    "station_id",
    "sessions",
    "active_connectors",
    "active_evses",
    "users",
    "users_2023",
    "users_2024",
    "energy_kwh",
    "mean_kwh",
    "median_kwh",
    "mean_minutes",
    "median_minutes",
    "total_cost",
    "mean_cost",
    "active_months",
    "first_start",
    "last_start",
    "sessions_per_month",
    "kwh_per_month",
    "kwh_per_session",
    "sessions_per_user",
    "kwh_per_user",
)
PRESSURE_COLUMNS = (
    "station_id",
    *PLACE_COLUMNS,
    "x",
    "y",
    "sessions",
    "evses",
    "connectors",
    "energy_kwh",
    "sessions_per_month",
    "kwh_per_month",
    "total_kw",
    "max_kw",
    "has_dc",
    "has_fast",
    "sessions_per_evse",
    "sessions_per_connector",
    "kwh_per_kw",
    "active_connector_rate",
    "active_evse_rate",
    "pressure_class",
    "analysed",
)

TARIFF_ENERGY = {
    "peak": "energia_ponta",
    "shoulder": "energia_cheias",
    "off_peak": "energia_vazio",
}
_FLAGS = (
    "weekend",
    "daytime",
    "working_hours",
    "holiday",
    "national_holiday",
    "municipal_holiday",
)
_TIME_BANDS = {
    **{period: f"day_period = '{period}'" for period in DAY_PERIODS},
    **{season: f"season = '{season}'" for season in SEASONS},
    "rest": f"day_period IN {REST_PERIODS}",
    "june_september": "month(start_date) BETWEEN 6 AND 9",
}
USAGE_SHARES = {
    **{f"{name}_share": f"avg({name})" for name in _FLAGS},
    **{
        f"{name}_share": f"avg({flag(condition)})"
        for name, condition in _TIME_BANDS.items()
    },
    **{
        f"{name}_share": ratio(f"sum({column})", "sum(energy_kwh)")
        for name, column in TARIFF_ENERGY.items()
    },
}


def _with_ratios(df: DataFrame, **ratios: tuple[str, str]) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{ratio(*operands)} AS {name}" for name, operands in ratios.items())
    )


def with_rates(totals: DataFrame) -> DataFrame:
    """Add sessions and energy per active month and per user, and energy per session."""
    return _with_ratios(
        totals,
        sessions_per_month=("sessions", "active_months"),
        kwh_per_month=("energy_kwh", "active_months"),
        kwh_per_session=("energy_kwh", "sessions"),
        sessions_per_user=("sessions", "users"),
        kwh_per_user=("energy_kwh", "users"),
    )


def summarise(
    sessions: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, str],
    medians: QuantileSpecs,
    sums: Mapping[str, str],
    stored: bool = True,
) -> DataFrame:
    """Aggregate ``sessions`` per group into a row count, distinct ``counts``, exact ``medians`` and plain ``sums``.

    If the input is materialized (``stored``), the sums are computed with the medians, so the large distinct-count
    shuffle carries only keys. Otherwise evaluation stays lazy, and Spark prunes the medians if they are not selected.
    """
    sums = {"sessions": "count(*)", **sums}
    if not stored:
        totals = aggregate(sessions, keys, **counts, **sums)
        return totals.join(
            quantiles_from_counts(sessions, keys, medians), list(keys), "left"
        )
    sum_exprs = [f"{sql} AS {name}" for name, sql in sums.items()]
    distinct_counts = aggregate(sessions, keys, **counts).hint("merge")
    return exact_quantiles(sessions, keys, medians, sum_exprs).join(
        distinct_counts, list(keys), "left"
    )


def station_totals(sessions: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute all per-station measures except the medians, in one pass over sessions with calendar features.

    Spark prunes any measures that the caller does not use. ``extra_aggs`` adds SQL aggregates to the same pass.
    """
    aggs = {"sessions": "count(*)", **_STATION_COUNTS, **_STATION_AGGS, **extra_aggs}
    working_hours_expr = USAGE_SHARES["working_hours_share"]
    return with_rates(
        aggregate(
            sessions, ["station_id"], **aggs, working_hours_share=working_hours_expr
        )
    )


def station_demand(sessions: DataFrame, stored: bool = True) -> DataFrame:
    """Aggregate sessions, users, energy, duration, cost and monthly rates per station."""
    totals = summarise(
        sessions, ["station_id"], _STATION_COUNTS, MEDIANS, _STATION_AGGS, stored
    )
    return with_rates(totals).selectExpr(*DEMAND_COLUMNS)


def station_partials(sessions: DataFrame, counted: str) -> DataFrame:
    """Compute exact partial sums of sessions matching the ``counted`` predicate, at a grain that preserves distinct counts."""
    keys = [
        "source_month",
        "station_id",
        "max_watts",
        "start_month",
        "connector_id",
        "evse_estimated",
    ]
    sums = {
        name: f"sum({name}) FILTER (WHERE counted)"
        for name in ("energy_kwh", "elapsed_micros", "working_hours")
    }
    return aggregate(
        sessions.selectExpr("*", f"{counted} AS counted"),
        keys,
        sessions="count_if(counted)",
        **sums,
    )


def merge_partial_totals(partials: DataFrame) -> DataFrame:
    """Merge ``station_partials`` output into the ``station_totals`` measures required by the pressure table."""
    totals = aggregate(
        partials.filter("sessions > 0"),
        ["station_id"],
        **{
            name: sql
            for name, sql in _STATION_COUNTS.items()
            if name.startswith("active_")
        },
        energy_kwh=ENERGY_AGGS["energy_kwh"],
        mean_minutes=f"{total_minutes('elapsed_micros')} / sum(sessions)",
        working_hours_share="sum(working_hours) / sum(sessions)",
        sessions="sum(sessions)",
    )
    monthly_rates = {"sessions_per_month": "sessions", "kwh_per_month": "energy_kwh"}
    return _with_ratios(
        totals,
        **{rate: (total, "active_months") for rate, total in monthly_rates.items()},
    )


def station_usage_shares(tagged_sessions: DataFrame) -> DataFrame:
    """Compute each station's session shares by time band, season and holiday, and its energy shares by tariff."""
    return aggregate(tagged_sessions, ["station_id"], **USAGE_SHARES)


def station_tariff_energy(sessions: DataFrame) -> DataFrame:
    """Sum each station's energy in total and for the peak, shoulder and off-peak tariff periods."""
    tariff_aggs = {
        f"{name}_kwh": f"double(sum({column}))"
        for name, column in TARIFF_ENERGY.items()
    }
    return aggregate(
        sessions, ["station_id"], energy_kwh=ENERGY_AGGS["energy_kwh"], **tariff_aggs
    )


def station_features(
    demand: DataFrame,
    supply: DataFrame,
    thresholds: Sequence[float] = DEFAULTS.pressure_cuts,
) -> DataFrame:
    """Join demand and supply measures for active stations, and add their ratios and the pressure class.

    A station is flagged as ``analysed`` if all three ratios required by the spatial statistics are present.
    """
    features = _with_ratios(
        demand.join(supply, "station_id"),
        sessions_per_evse=("sessions", "evses"),
        sessions_per_connector=("sessions", "connectors"),
        kwh_per_kw=("energy_kwh", "total_kw"),
        active_connector_rate=("active_connectors", "connectors"),
        active_evse_rate=("active_evses", "evses"),
    )
    return features.selectExpr(
        "*",
        f"{pressure_class('sessions_per_month', thresholds)} AS pressure_class",
        f"{complete_case_sql('sessions_per_evse', 'sessions_per_connector', 'kwh_per_kw')} AS analysed",
    )


def station_months(
    totals: DataFrame,
    supply: DataFrame,
    thresholds: Sequence[float] = DEFAULTS.pressure_cuts,
) -> DataFrame:
    """Add sessions per EVSE and the pressure class to each station's monthly ``sessions`` count."""
    return totals.join(
        broadcast_if_small(supply.selectExpr("station_id", "evses")), "station_id"
    ).selectExpr(
        *totals.columns,
        f"{ratio('sessions', 'evses')} AS sessions_per_evse",
        f"{pressure_class('sessions', thresholds)} AS pressure_class",
    )


def municipal_demand(features: DataFrame) -> DataFrame:
    """Aggregate active stations, sessions, energy and the mean monthly session rate per municipality."""
    return aggregate(
        features,
        PLACE_COLUMNS,
        stations="count(*)",
        sessions="sum(sessions)",
        energy_kwh="sum(energy_kwh)",
        mean_sessions_per_month="avg(sessions_per_month)",
    )


def publish_top_stations(features: DataFrame, count: int = 10) -> DataFrame:
    """Return the top stations by session count, pseudonymized and formatted for publication."""
    return pseudonymize(features, [desc("sessions")], count=count).selectExpr(
        "station_label",
        "district",
        "municipality",
        "format_number(sessions, 0) AS sessions",
        "format_number(users, 0) AS unique_users",
        "format_number(bround(CAST(energy_kwh AS decimal(30,12)) * 0.001, 1), 1) AS energy_mwh",
    )


def build_demand_map_layer(stations: DataFrame) -> DataFrame:
    """Compute map symbol sizes: each station's demand and power as a percentage of the district maximum."""
    layer = stations.selectExpr(
        "station_id",
        "district",
        "x",
        "y",
        "total_kw",
        "sessions",
        "log1p(sessions) AS log_sessions",
    )
    return scale_to_maximum(
        layer, {"sessions_scaled": "sessions", "kw_scaled": "total_kw"}, by="district"
    )
