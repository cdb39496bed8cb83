"""Jobs that analyse observed demand by station, over time, and by concentration."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ampatlas.functions.calendar import DAY_PERIOD_HOURS
from ampatlas.functions.labels import DAY_TYPES, SEASON_NAMES, recode
from ampatlas.operators import (
    demand,
    profiles,
    ranking,
    sketches,
    station_layout,
    summaries,
    supply,
)
from ampatlas.operators.scope import exclude_districts, filter_study_window
from ampatlas.operators.sessions import calendar_features
from ampatlas.plans.study import Study
from ampatlas.storage.scratch import stage
from ampatlas.storage.store import StoredTable

_TOP_STATION_HEADINGS = (
    "Station",
    "District",
    "Municipality",
    "Sessions",
    "Unique Users",
    "Energy (MWh)",
)
_CATEGORIES = {
    "day_type": DAY_TYPES,
    "day_period": DAY_PERIOD_HOURS,
    "season": SEASON_NAMES,
}


def station_demand(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate sessions, users, energy, duration, cost and monthly rates for each active station."""
    study = Study(spark, data_dir, **options)
    return demand.station_demand(
        study.sessions("evse_estimated", *demand.SESSION_MEASURES)
    )


def stored_station_totals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write clean sessions bucketed by station and compute station demand, including medians, from that table."""
    bucketed_sessions = Study(spark, data_dir, **options).store(
        Study.station_sessions, check_key=False
    )
    return station_layout.station_demand(bucketed_sessions)


def station_user_loyalty(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute loyalty metrics per station: returning users, time between visits and their share of usage."""
    bucketed_sessions = Study(spark, data_dir, **options).store(
        Study.station_sessions, check_key=False
    )
    return station_layout.compute_user_loyalty(bucketed_sessions)


def station_usage_shares(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each station's usage shares by time band, season, holiday and tariff."""
    return demand.station_usage_shares(
        Study(spark, data_dir, **options).tagged_sessions()
    )


def station_tariff_energy(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the energy each station delivers in peak, shoulder and off-peak hours."""
    return demand.station_tariff_energy(
        Study(spark, data_dir, **options).clean_sessions
    )


def municipal_demand(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate active stations, sessions and energy by municipality."""
    return demand.municipal_demand(Study(spark, data_dir, **options).pressure)


def monthly_demand(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate demand, active infrastructure, users, energy, duration and cost by month."""
    study = Study(spark, data_dir, **options)
    return profiles.monthly_demand(
        study.sessions("evse_id", *demand.SESSION_MEASURES), study.settings.window
    )


def hourly_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate demand by hour of day, in total and per observed day, and flag the peak hour."""
    study = Study(spark, data_dir, **options)
    return profiles.hourly_profile(
        profiles.hourly_totals(study.sessions()), study.settings.window
    )


def weekday_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate demand by day of week, in total and per observed day."""
    study = Study(spark, data_dir, **options)
    return profiles.weekday_profile(
        profiles.hourly_totals(study.sessions()), study.settings.window
    )


def weekend_comparison(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare average daily demand on weekdays and weekends."""
    study = Study(spark, data_dir, **options)
    return profiles.weekend_comparison(
        profiles.hourly_totals(study.sessions()), study.settings.window
    )


def hourly_weekend_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute hourly demand profiles for weekdays and weekends, each with its peak hour."""
    study = Study(spark, data_dir, **options)
    return profiles.hourly_weekend_profile(
        profiles.hourly_totals(study.sessions()), study.settings.window
    )


def demand_by_day_type(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate demand for working days, weekends, national holidays and municipal holidays."""
    study = Study(spark, data_dir, **options)
    return profiles.demand_by_day_type(
        study.tagged_sessions("station_id", "energy_kwh"), study.settings.window
    )


def holiday_demand(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare demand on national and municipal holidays."""
    study = Study(spark, data_dir, **options)
    holiday_sessions = filter_study_window(
        study.tagged_sessions(), study.settings.window
    ).filter("holiday = 1")
    holiday_sessions = stage(
        holiday_sessions.select(
            "start_time", "holiday", "holiday_scope", "station_id", "energy_kwh"
        )
    )
    return profiles.holiday_demand(holiday_sessions, study.settings.window)


def demand_by_period_and_season(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Aggregate demand for the five periods of the day and the four seasons."""
    study = Study(spark, data_dir, **options)
    return profiles.demand_by_period_and_season(
        study.sessions("station_id", "energy_kwh"), study.settings.window
    )


def demand_pareto_curve(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank all stations by session count, with pseudonymised IDs and cumulative share of demand."""
    curve = ranking.pareto_curve(Study(spark, data_dir, **options).station_totals)
    return curve.withColumnRenamed("share", "session_share")


def demand_concentration(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the minimum number of stations that account for 50% and 80% of all sessions."""
    return ranking.compute_concentration(
        Study(spark, data_dir, **options).station_totals
    )


def _publish_top_stations(study: Study, station_totals: DataFrame) -> DataFrame:
    top_stations = stage(
        demand.publish_top_stations(station_totals.join(study.supply, "station_id"))
    )
    study.export(top_stations=top_stations.toDF(*_TOP_STATION_HEADINGS))
    return top_stations


def publish_top_stations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Export the ten busiest stations, formatted for publication and without their real IDs."""
    study = Study(spark, data_dir, **options)
    return _publish_top_stations(study, study.station_totals)


def energy_session_correlation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute the correlation between station session count and energy in each district."""
    stations = Study(spark, data_dir, **options).pressure
    return summaries.correlation(stations, "sessions", "energy_kwh", by=["district"])


def approx_distinct_users(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write mergeable user sketches per district and month, and estimate distinct user counts from them."""
    study = Study(spark, data_dir, **options)
    user_sketches = StoredTable(spark, study.path("user_sketches")).replace(
        sketches.build_user_sketches(study.clean_sessions)
    )
    return sketches.estimate_users(user_sketches)


def approx_session_quantiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate medians and upper percentiles of session energy and duration per district in a single pass."""
    return sketches.estimate_session_quantiles(
        Study(spark, data_dir, **options).clean_sessions
    )


def _category_table(rows: DataFrame, dimension: str) -> DataFrame:
    labels = _CATEGORIES[dimension]
    table = rows.filter(f"dimension = '{dimension}'").select(
        recode("bucket", labels).alias("label"), *rows.columns[1:]
    )
    return ranking.sort_by_category(table, "bucket", labels)


def _build_headline_metrics(sessions: DataFrame, supply_totals: DataFrame) -> DataFrame:
    return summaries.combine_totals(
        profiles.summarise_sessions(sessions), supply_totals
    ).selectExpr(
        "sessions",
        "energy_kwh",
        "mean_kwh",
        "stations AS active_stations",
        "connectors AS active_connectors",
        "estimated_evses AS active_evses",
        "daytime_share",
        "working_hours_share",
        "installed_stations",
        "installed_kw",
        "installed_stations - stations AS idle_stations",
        "installed_evses",
        "installed_connectors",
    )


def demand_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Export all national time profiles and demand concentration, and return the headline metrics row."""
    study = Study(spark, data_dir, **options)
    tagged_sessions = study.tagged_sessions(
        "evse_id", "evse_estimated", *demand.SESSION_MEASURES
    )
    window = study.settings.window

    def export_monthly_profile() -> None:
        study.export(monthly_demand=profiles.monthly_demand(tagged_sessions, window))

    def export_daily_profiles() -> None:
        hourly_totals = stage(profiles.hourly_totals(tagged_sessions))
        study.export(
            hourly_profile=profiles.hourly_profile(hourly_totals, window),
            weekday_profile=profiles.weekday_profile(hourly_totals, window),
            weekend_comparison=profiles.weekend_comparison(hourly_totals, window),
            hourly_weekend_profile=profiles.hourly_weekend_profile(
                hourly_totals, window
            ),
        )

    def export_category_profiles() -> None:
        category_demand = stage(
            profiles.demand_by_category(tagged_sessions, list(_CATEGORIES), window)
        )
        study.export(
            **{
                f"demand_by_{name}": _category_table(category_demand, name)
                for name in _CATEGORIES
            }
        )

    def export_station_tables() -> None:
        station_totals = stage(
            demand.station_totals(tagged_sessions).selectExpr(
                "station_id", "sessions", "users", "energy_kwh"
            )
        )
        study.export(demand_concentration=ranking.compute_concentration(station_totals))
        _publish_top_stations(study, station_totals)

    def publish_summary() -> DataFrame:
        return study.publish(
            "demand_summary",
            _build_headline_metrics(
                tagged_sessions, supply.network_totals(study.located_assets)
            ),
        )

    return study.side_by_side(
        publish_summary,
        export_monthly_profile,
        export_daily_profiles,
        export_category_profiles,
        export_station_tables,
    )[0]


def demand_headline_without_metros(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Export headline demand and supply metrics across all dates, omitting ``excluded_districts``.

    Charge point and connector counts are summed across stations, so an ID shared by two stations is counted twice.
    """
    study = Study(spark, data_dir, **options)
    exclude_metros = partial(
        exclude_districts, districts=study.settings.excluded_districts
    )
    supply_totals = supply.summarise_supply(exclude_metros(study.supply)).selectExpr(
        "total_kw AS installed_kw",
        *(
            f"{name} AS installed_{name}"
            for name in ("stations", "evses", "connectors")
        ),
    )
    return study.publish(
        "without_metros_summary",
        _build_headline_metrics(exclude_metros(study.sessions()), supply_totals),
    )


def demand_report_without_metros(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Recompute the time profiles without ``excluded_districts`` to assess their effect on the national pattern."""
    study = Study(spark, data_dir, **options)
    exclude_metros = partial(
        exclude_districts, districts=study.settings.excluded_districts
    )
    required_columns = (
        "start_time",
        "start_month",
        "station_id",
        "user_id",
        "energy_kwh",
    )
    sessions = calendar_features(
        stage(exclude_metros(study.clean_sessions).select(*required_columns))
    )

    def export_time_profiles() -> DataFrame:
        time_profiles = stage(
            profiles.build_time_profiles(sessions, study.settings.window)
        )
        study.export(
            **{
                f"without_metros_{name}": time_profiles.filter(f"profile = '{name}'")
                for name in profiles.PROFILES
            }
        )
        return time_profiles

    def export_station_tables() -> None:
        session_counts = stage(
            summaries.aggregate(sessions, ["station_id"], sessions="count(*)")
        )
        study.export(
            without_metros_supply=supply.summarise_utilization(
                supply.mark_used(exclude_metros(study.supply), session_counts)
            ),
            without_metros_concentration=ranking.compute_concentration(session_counts),
        )

    return study.side_by_side(export_time_profiles, export_station_tables)[0]
