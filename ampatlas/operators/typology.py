"""Station typologies from k-means clustering on demand, usage and technology."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ampatlas.functions.calendar import total_minutes
from ampatlas.functions.numbers import mean, percent, ratio
from ampatlas.operators.priority import SELECTION_COUNTS
from ampatlas.operators.scope import is_outside_districts
from ampatlas.operators.sessions import plausible_energy_sql
from ampatlas.operators.stats.kmeans import kmeans, nearest_centre_sql
from ampatlas.operators.stats.moments import standardise
from ampatlas.operators.summaries import aggregate, with_shares
from ampatlas.session import create_small_dataframe
from ampatlas.settings import DEFAULTS, Settings
from ampatlas.storage.scratch import stage, stage_observed

# Log transforms prevent a few very busy stations from forming their own cluster. Demand is the first feature,
# so it determines the cluster numbering.
FEATURES = {
    "z_demand": "log1p(sessions_per_month)",
    "z_minutes": "log1p(mean_minutes)",
    "z_working": "working_hours_share",
    "z_dc": "has_dc",
}

# Labels for low and high values of each feature.
_TRAITS = {
    "z_demand": ("low demand", "high demand"),
    "z_minutes": ("short sessions", "long sessions"),
    "z_working": ("used outside working hours", "used in working hours"),
    "z_dc": ("AC", "DC"),
}

# Outlier screening uses peak session load, which normal sessions cannot dilute, and untransformed mean energy,
# which separates the most extreme cases. Neither scales with station size, so busy hubs do not become outliers.
_SCREEN_FEATURES = {
    "z_peak": "ln(greatest(peak_load, 1))",
    "z_energy": "coalesce(mean_kwh, 0)",
}


def _assign_clusters(
    stations: DataFrame, features: Mapping[str, str], k: int, seed: int
) -> DataFrame:
    """Run k-means and add the standardised features, ``cluster`` and ``cluster_size``."""
    scaled = standardise(stations, features)
    fit = next(
        iter(
            kmeans(
                scaled.select("station_id", *features), list(features), [k], seed
            ).values()
        ),
        None,
    )
    if fit is None:
        return scaled.selectExpr("*", "0 AS cluster", "0L AS cluster_size")
    labelled = scaled.selectExpr(
        "*", f"{nearest_centre_sql(list(features), fit.centres)} AS cluster"
    )
    return labelled.selectExpr(
        "*", f"array({', '.join(f'{n}L' for n in fit.sizes)})[cluster] AS cluster_size"
    )


def station_typologies(
    stations: DataFrame, k: int = DEFAULTS.clusters, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Return each stored station's standardised features and ``cluster``, numbered from 0 by ascending demand."""
    return _assign_clusters(stations, FEATURES, k, seed).selectExpr(
        "station_id", "cluster", *FEATURES
    )


def typology_count_scan(
    stations: DataFrame, ks: Sequence[int] = range(2, 9), seed: int = DEFAULTS.seed
) -> DataFrame:
    """Compute k-means fit metrics for each value in ``ks`` to help choose the number of clusters."""
    fits = kmeans(
        standardise(stations, FEATURES).select("station_id", *FEATURES),
        list(FEATURES),
        ks,
        seed,
    )
    rows = [
        (
            k,
            int(fit.sizes.sum()),
            fit.total_ss,
            fit.within_ss,
            int(fit.sizes.min()),
            int(fit.sizes.max()),
        )
        for k, fit in fits.items()
        if k in ks
    ]
    schema = "k int, stations long, total_ss double, within_ss double, smallest_cluster long, largest_cluster long"
    return create_small_dataframe(stations.sparkSession, schema, rows).selectExpr(
        "k",
        "stations",
        "total_ss",
        "within_ss",
        f"1 - {ratio('within_ss', 'total_ss')} AS explained_share",
        "smallest_cluster",
        "largest_cluster",
    )


def describe_typologies(typologies: DataFrame, z_threshold: float = 0.5) -> DataFrame:
    """Return each cluster's centroid and a ``description`` listing its distinguishing features.

    A feature is listed if the centroid is more than ``z_threshold`` standard deviations from the overall mean.
    """
    centroids = aggregate(
        typologies,
        ["cluster"],
        stations="count(*)",
        **{name: f"avg({name})" for name in FEATURES},
    )
    labels_sql = ", ".join(
        f"CASE WHEN {name} < -{z_threshold} THEN '{low}' WHEN {name} > {z_threshold} THEN '{high}' END"
        for name, (low, high) in _TRAITS.items()
    )
    return centroids.selectExpr(
        "*",
        f"coalesce(nullif(concat_ws(', ', {labels_sql}), ''), 'average') AS description",
    )


def typology_profiles(
    stations: DataFrame, excluded_districts: Sequence[str] = DEFAULTS.excluded_districts
) -> DataFrame:
    """Summarise each cluster, including its share of stations, hot spots and priority stations."""
    clusters = aggregate(
        stations.withColumn("non_metro", is_outside_districts(excluded_districts)),
        ["cluster"],
        **SELECTION_COUNTS,
        non_metro="count_if(non_metro)",
        mean_sessions_per_month="avg(sessions_per_month)",
        mean_minutes="avg(mean_minutes)",
        dc_share="avg(has_dc)",
    )
    shares = dict(zip(("station_pct", "hotspot_pct", "priority_pct"), SELECTION_COUNTS))
    return with_shares(
        stage(clusters), shares | {"non_metro_pct": "non_metro"}, scale=100
    ).selectExpr(
        "cluster",
        *SELECTION_COUNTS,
        *shares,
        f"{percent('priority_stations', 'stations')} AS priority_rate_pct",
        "non_metro_pct",
        "mean_sessions_per_month",
        "mean_minutes",
        "dc_share",
    )


def screen_outliers(
    sessions: DataFrame,
    settings: Settings = DEFAULTS,
    small_cluster_share: float = 0.02,
) -> DataFrame:
    """Detect outlier stations by clustering on session metrics before implausible energy values are filtered out.

    ``load_factor`` is energy divided by the maximum the station's most powerful connector could have delivered
    during its sessions. ``peak_load`` is the highest such ratio for a single session. ``is_suspect`` flags clusters
    with at most ``small_cluster_share`` of all stations, or with a typical ``peak_load`` above ``energy_factor``.
    ``implausible_sessions`` counts the sessions the energy filter will remove at each station.
    """
    stations = aggregate(
        sessions,
        ["station_id"],
        sessions="count(*)",
        implausible_sessions=f"count_if({plausible_energy_sql(settings)} IS NOT TRUE)",
        mean_kwh=mean("energy_kwh"),
        max_kwh="double(max(energy_kwh))",
        load_factor=ratio(
            "sum(energy_kwh)",
            f"{total_minutes('elapsed_micros')} / 60 * max(max_watts) / 1000",
        ),
        peak_load=f"max({ratio('energy_kwh', 'elapsed_minutes / 60 * max_watts / 1000')})",
    )
    stations, metrics = stage_observed(stations)
    is_small = f"cluster_size <= {max(1, int(small_cluster_share * metrics['rows']))} AND cluster_size < {metrics['rows']}"
    clustered = _assign_clusters(
        stations, _SCREEN_FEATURES, settings.clusters, settings.seed
    )
    mean_loads = aggregate(
        clustered, ["cluster"], load=f"exp(avg({_SCREEN_FEATURES['z_peak']}))"
    ).collect()
    is_overloaded = col("cluster").isin(
        [cluster for cluster, load in mean_loads if load > settings.energy_factor]
    )
    is_suspect = expr(is_small) | is_overloaded
    return clustered.select(
        *stations.columns, "cluster", "cluster_size", is_suspect.alias("is_suspect")
    )
