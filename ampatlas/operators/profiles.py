"""Temporal demand profiles built from clean sessions with calendar features.

Each session is attributed entirely to its start time. Daily rates divide by the number of days on which the group
had a session.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ampatlas.functions.calendar import month_start, time_features
from ampatlas.functions.labels import DAY_TYPES, recode
from ampatlas.functions.numbers import ratio
from ampatlas.operators.demand import (
    COST_AGGS,
    ENERGY_AGGS,
    MEDIANS,
    MINUTES,
    summarise,
)
from ampatlas.operators.ranking import mark_peak
from ampatlas.operators.scope import in_window_sql, filter_study_window
from ampatlas.operators.stats.quantiles import quantiles_from_counts
from ampatlas.operators.summaries import aggregate, stack, with_shares
from ampatlas.settings import DEFAULTS

DateRange = tuple[date, date]

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Source column for each exact distinct count.
_ID_COLUMNS = {
    "stations": "station_id",
    "raw_evses": "evse_id",
    "estimated_evses": "evse_estimated",
    "connectors": "connector_id",
    "users": "user_id",
    "active_months": "start_month",
}
_DAILY_COLUMNS = (
    "sessions",
    "observed_days",
    "energy_kwh",
    "mean_kwh",
    "sessions_per_day",
    "kwh_per_day",
)
_ALL_DATES_COLUMNS = ("all_sessions", "all_kwh", "all_mean_kwh")
_MEDIAN_ENERGY = {"median_kwh": MEDIANS["median_kwh"]}
_DAILY_RATES = (
    f"{ratio('sessions', 'observed_days')} AS sessions_per_day",
    f"{ratio('energy_kwh', 'observed_days')} AS kwh_per_day",
)

_HOUR = "lpad(string(start_hour), 2, '0')"
PROFILES = {
    "total": "'all'",
    "month": "left(string(start_month), 7)",
    "hour": _HOUR,
    "day_of_week": "string(day_of_week)",
    "week_part": "week_part",
    "hour_week_part": f"{_HOUR} || ' ' || week_part",
}


def _count_distinct_aggs(*names: str) -> dict[str, str]:
    return {name: f"count(DISTINCT {_ID_COLUMNS[name]})" for name in names}


def hourly_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions and energy by date and hour (8,760 rows a year) as the input to all daily profiles."""
    totals = aggregate(
        sessions,
        ["start_date", "start_hour"],
        n="count(*)",
        kwh="sum(energy_kwh)",
        metered="count(energy_kwh)",
    )
    features = time_features("start_date", "start_hour")
    return totals.selectExpr(
        "*", *(f"{features[name]} AS {name}" for name in ("day_of_week", "week_part"))
    )


def _build_daily_profile(
    hourly: DataFrame, keys: Sequence[str], window: DateRange
) -> DataFrame:
    """Aggregate measures over all dates (``all_`` prefix) and over the window, with daily rates for the window."""
    window_filter = f"FILTER (WHERE {in_window_sql('start_date', window)})"
    return aggregate(
        hourly,
        keys,
        all_sessions="sum(n)",
        all_kwh="double(sum(kwh))",
        all_mean_kwh=ratio("sum(kwh)", "sum(metered)"),
        sessions=f"coalesce(sum(n) {window_filter}, 0)",
        observed_days=f"bigint(size(collect_set(start_date) {window_filter}))",
        energy_kwh=f"double(sum(kwh) {window_filter})",
        mean_kwh=ratio(f"sum(kwh) {window_filter}", f"sum(metered) {window_filter}"),
    ).selectExpr("*", *_DAILY_RATES)


def hourly_profile(hourly: DataFrame, window: DateRange = DEFAULTS.window) -> DataFrame:
    """Aggregate ``hourly_totals`` by hour of day. Ties for the peak resolve to the earliest hour."""
    profile = _build_daily_profile(hourly, ["start_hour"], window).selectExpr(
        "start_hour", *_ALL_DATES_COLUMNS, *_DAILY_COLUMNS
    )
    return mark_peak(profile, "sessions_per_day", "start_hour")


def weekday_profile(
    hourly: DataFrame, window: DateRange = DEFAULTS.window
) -> DataFrame:
    """Aggregate ``hourly_totals`` by day of week."""
    day_name = f"elt(day_of_week + 1, {', '.join(map(repr, DAY_NAMES))}) AS day_name"
    return _build_daily_profile(hourly, ["day_of_week"], window).selectExpr(
        "day_of_week", day_name, *_ALL_DATES_COLUMNS, *_DAILY_COLUMNS
    )


def weekend_comparison(
    hourly: DataFrame, window: DateRange = DEFAULTS.window
) -> DataFrame:
    """Aggregate ``hourly_totals`` into weekday and weekend demand in the window. Holidays count as ordinary days."""
    return (
        _build_daily_profile(hourly, ["week_part"], window)
        .filter("sessions > 0")
        .selectExpr("week_part", *_DAILY_COLUMNS)
    )


def hourly_weekend_profile(
    hourly: DataFrame, window: DateRange = DEFAULTS.window
) -> DataFrame:
    """Aggregate ``hourly_totals`` by hour for weekdays and weekends, with session shares and a peak hour for each."""
    keys = ["start_hour", "week_part"]
    profile = (
        _build_daily_profile(hourly, keys, window)
        .filter("sessions > 0")
        .selectExpr(*keys, *_DAILY_COLUMNS)
        .drop("mean_kwh")
    )
    profile = with_shares(profile, {"session_share": "sessions"}, by=["week_part"])
    return mark_peak(profile, "sessions_per_day", "start_hour", by=["week_part"])


def monthly_demand(
    sessions: DataFrame, window: DateRange = DEFAULTS.window, stored: bool = True
) -> DataFrame:
    """Aggregate demand, active infrastructure, users, energy, duration and cost by month."""
    count_aggs = _count_distinct_aggs("stations", "raw_evses", "connectors", "users")
    measure_aggs = ENERGY_AGGS | MINUTES | COST_AGGS
    monthly = summarise(
        filter_study_window(sessions, window),
        ["start_month"],
        count_aggs,
        MEDIANS,
        measure_aggs,
        stored,
    )
    return monthly.selectExpr(
        "start_month",
        "sessions",
        *count_aggs,
        *ENERGY_AGGS,
        "median_kwh",
        *MINUTES,
        "median_minutes",
        *COST_AGGS,
    )


def demand_by_category(
    sessions: DataFrame, dimensions: Sequence[str], window: DateRange = DEFAULTS.window
) -> DataFrame:
    """Compute demand and share per ``bucket`` of each ``dimension``, a categorical column of the stored sessions."""
    in_window = filter_study_window(sessions, window)
    buckets = stack(
        in_window, dimensions, "dimension", "bucket", keep=["station_id", "energy_kwh"]
    )
    totals = summarise(
        buckets,
        ["dimension", "bucket"],
        _count_distinct_aggs("stations"),
        _MEDIAN_ENERGY,
        ENERGY_AGGS,
    )
    totals = totals.selectExpr(
        "dimension", "bucket", "sessions", "stations", *ENERGY_AGGS, "median_kwh"
    )
    return with_shares(totals, {"session_share": "sessions"}, by=["dimension"])


def demand_by_day_type(
    sessions: DataFrame, window: DateRange = DEFAULTS.window
) -> DataFrame:
    """Aggregate demand by day type. The precedence is national holiday, municipal holiday, then weekend."""
    demand = demand_by_category(sessions, ["day_type"], window)
    return demand.select(
        col("bucket").alias("day_type"),
        recode("bucket", DAY_TYPES).alias("label"),
        *demand.columns[2:],
    )


def demand_by_period_and_season(
    sessions: DataFrame, window: DateRange = DEFAULTS.window
) -> DataFrame:
    """Aggregate demand by period of day and by season, pooling each season across years."""
    return demand_by_category(sessions, ["day_period", "season"], window).drop(
        "stations"
    )


def holiday_demand(
    sessions: DataFrame, window: DateRange = DEFAULTS.window
) -> DataFrame:
    """Aggregate demand on national and municipal holidays, with shares relative to all holiday sessions."""
    demand = demand_by_category(
        sessions.filter("holiday = 1"), ["holiday_scope"], window
    )
    return demand.drop("dimension").withColumnRenamed("bucket", "holiday_scope")


def _count_distinct_per_bucket(sessions: DataFrame, name: str) -> DataFrame:
    """Count distinct ids per profile bucket.

    Calendar buckets have low cardinality, so they are collected per id first. Each id is then shuffled only once
    for all profiles.
    """
    bucket_aggs = {
        f"in_{profile}": f"collect_set({bucket})"
        for profile, bucket in PROFILES.items()
    }
    buckets_by_id = aggregate(
        sessions.dropna(subset=_ID_COLUMNS[name]), [_ID_COLUMNS[name]], **bucket_aggs
    )
    buckets = stack(
        buckets_by_id, dict(zip(PROFILES, bucket_aggs)), "profile", "buckets"
    )
    buckets = buckets.selectExpr("profile", "explode(buckets) AS bucket")
    return aggregate(buckets, ["profile", "bucket"], **{name: "count(*)"})


def build_time_profiles(
    sessions: DataFrame, window: DateRange = DEFAULTS.window
) -> DataFrame:
    """Build all ``PROFILES`` from stored sessions as one long-format table."""
    sessions = filter_study_window(sessions, window)
    keys = ["profile", "bucket"]
    count_cols = ["stations", "users"]
    hourly = hourly_totals(sessions).selectExpr(
        "*", f"{month_start('start_date')} AS start_month"
    )
    totals = _build_daily_profile(
        stack(hourly, PROFILES, *keys, keep=["start_date", "n", "kwh", "metered"]),
        keys,
        window,
    )
    energies = stack(sessions, PROFILES, *keys, keep=["energy_kwh"])
    totals = totals.join(
        quantiles_from_counts(energies, keys, _MEDIAN_ENERGY), keys, "left"
    )
    for name in count_cols:
        totals = totals.join(
            _count_distinct_per_bucket(sessions, name).hint("merge"), keys, "left"
        )
    totals = totals.fillna(0, count_cols)
    return totals.selectExpr(
        *keys,
        "sessions",
        *count_cols,
        "observed_days",
        *ENERGY_AGGS,
        "median_kwh",
        *_DAILY_RATES,
    )


def summarise_sessions(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise time range, volume and distinct ids, overall or per group. Callers should select only what they need."""
    return aggregate(
        sessions,
        by,
        sessions="count(*)",
        sessions_with_user="count(user_id)",
        **_count_distinct_aggs(
            "stations",
            "connectors",
            "users",
            "raw_evses",
            "estimated_evses",
            "active_months",
        ),
        first_start="min(start_time)",
        last_start="max(start_time)",
        **ENERGY_AGGS,
        daytime_share="avg(daytime)",
        working_hours_share="avg(working_hours)",
    )
