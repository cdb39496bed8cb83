"""Sessions bucketed by station, and per-station metrics that use the bucketing to avoid shuffling sessions.

A busy station would skew its bucket, so its sessions are spread over several ``salt`` values. The salt is derived
from the user, so a user's sessions at a station are co-located and distinct user counts are additive across salts.
"""

from pyspark.sql import DataFrame

from ampatlas.functions.calendar import MICROSECONDS_PER_MINUTE
from ampatlas.functions.numbers import ratio
from ampatlas.operators.demand import DEMAND_COLUMNS, MEDIANS, USER_YEARS, with_rates
from ampatlas.operators.joins import lookup_join, total_bytes_sql, with_salt
from ampatlas.operators.sessions import rename_raw_columns
from ampatlas.operators.stats.quantiles import QuantileSpecs, exact_quantiles
from ampatlas.operators.summaries import aggregate
from ampatlas.storage.scratch import stage_observed

BUCKET_KEY = ("station_id", "salt")


def salt_stations(sessions: DataFrame, raw_records: DataFrame) -> DataFrame:
    """Add the ``salt`` column. Skewed stations are detected from ``raw_records``, which is cheaper."""
    return with_salt(
        sessions,
        ["station_id"],
        ["coalesce(user_id, string(record_id))"],
        rename_raw_columns(raw_records),
    )


def station_totals(bucketed_sessions: DataFrame) -> DataFrame:
    """Compute ``demand.station_demand`` without the medians, shuffling only one row per connector, month and salt."""
    year_filters = {
        f"users_{year}": f"year(start_time) = {year}" for year in USER_YEARS
    }
    year_aggs = {name: f"any({condition})" for name, condition in year_filters.items()}
    station_users = aggregate(
        bucketed_sessions.filter("user_id IS NOT NULL"),
        [*BUCKET_KEY, "user_id"],
        **year_aggs,
    )
    user_counts = aggregate(
        station_users,
        ["station_id"],
        users="count(*)",
        **{name: f"count_if({name})" for name in year_filters},
    )
    partial_totals = aggregate(
        bucketed_sessions,
        [*BUCKET_KEY, "connector_id", "evse_estimated", "start_month"],
        sessions="count(*)",
        micros="sum(CAST(elapsed_micros AS decimal(19, 0)))",
        first_start="min(start_time)",
        last_start="max(start_time)",
        **{
            f"{name}_{func}": f"{func}({name})"
            for name in ("energy_kwh", "cost")
            for func in ("sum", "count")
        },
    )
    totals = aggregate(
        partial_totals,
        ["station_id"],
        sessions="sum(sessions)",
        active_connectors="count(DISTINCT connector_id)",
        active_evses="count(DISTINCT evse_estimated)",
        active_months="count(DISTINCT start_month)",
        energy_kwh="double(sum(energy_kwh_sum))",
        mean_kwh=ratio("sum(energy_kwh_sum)", "sum(energy_kwh_count)"),
        mean_minutes=f"{ratio('sum(micros)', 'sum(sessions)')} / {MICROSECONDS_PER_MINUTE}",
        total_cost="double(sum(cost_sum))",
        mean_cost=ratio("sum(cost_sum)", "sum(cost_count)"),
        first_start="min(first_start)",
        last_start="max(last_start)",
    )
    demand = with_rates(
        totals.join(user_counts, "station_id", "left").fillna(
            0, ["users", *year_filters]
        )
    )
    return demand.select(*(name for name in DEMAND_COLUMNS if name not in MEDIANS))


def compute_station_quantiles(
    bucketed_sessions: DataFrame, specs: QuantileSpecs
) -> DataFrame:
    """Compute exact quantiles per station. Values are shuffled only for the few stations with multiple salts."""
    skewed_stations = (
        bucketed_sessions.filter("salt > 0").select("station_id").distinct()
    )
    skewed_stations, metrics = stage_observed(
        skewed_stations, size=total_bytes_sql(skewed_stations)
    )
    if not metrics["rows"]:
        return exact_quantiles(bucketed_sessions, BUCKET_KEY, specs).drop("salt")
    unsalted, salted = (
        lookup_join(
            bucketed_sessions,
            skewed_stations,
            ["station_id"],
            ["salt"],
            how,
            metrics["size"],
        )
        for how in ("left_anti", "left_semi")
    )
    unsalted_quantiles = exact_quantiles(unsalted, BUCKET_KEY, specs).drop("salt")
    return unsalted_quantiles.union(exact_quantiles(salted, ["station_id"], specs))


def station_demand(bucketed_sessions: DataFrame) -> DataFrame:
    """Compute the same result as ``demand.station_demand`` from bucketed sessions."""
    medians = compute_station_quantiles(bucketed_sessions, MEDIANS)
    return (
        station_totals(bucketed_sessions)
        .join(medians, "station_id", "left")
        .select(*DEMAND_COLUMNS)
    )


def compute_user_loyalty(bucketed_sessions: DataFrame) -> DataFrame:
    """Compute returning user counts, session shares and time between visits for each station with identified users."""
    previous_start = f"lag(start_time) OVER (PARTITION BY {', '.join(BUCKET_KEY)}, user_id ORDER BY start_time)"
    visits = bucketed_sessions.filter("user_id != ''").selectExpr(
        "*", f"datediff(date(start_time), date({previous_start})) AS days"
    )
    user_stats = aggregate(
        visits,
        [*BUCKET_KEY, "user_id"],
        visits="count(*)",
        days="sum(days)",
        soon="count_if(days <= 7)",
    )
    return aggregate(
        user_stats,
        ["station_id"],
        users="count(*)",
        returning_users="count_if(visits > 1)",
        returning_session_share=ratio("sum(if(visits > 1, visits, 0))", "sum(visits)"),
        top_user_share=ratio("max(visits)", "sum(visits)"),
        mean_days_to_return=ratio("sum(days)", "sum(visits - 1)"),
        within_week_share=ratio("sum(soon)", "sum(visits - 1)"),
    )
