"""Select the stations most in need of additional capacity and summarise the selection.

A priority station is a significant hot spot that is also in the top percentiles both of sessions per charge
point and of energy per installed kilowatt.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ampatlas.functions.labels import HOT_SPOT
from ampatlas.functions.numbers import double, percent, stable_sum
from ampatlas.operators.joins import flag_members
from ampatlas.operators.ranking import top_n_per_group
from ampatlas.operators.stats.quantiles import exact_quantiles
from ampatlas.operators.summaries import aggregate, stack, stack_numbers, with_shares
from ampatlas.settings import DEFAULTS
from ampatlas.storage.scratch import stage

IS_HOT_SPOT = f"lisa_class = '{HOT_SPOT}'"
SELECTION_COUNTS = {
    "stations": "count(*)",
    "hotspots": f"count_if({IS_HOT_SPOT})",
    "priority_stations": "count_if(is_priority)",
}

_MEASURES = {"evse": "sessions_per_evse", "kwh": "kwh_per_kw"}

# Floating-point rounding in an interpolated threshold can exclude a value that should equal it.
_RELATIVE_TOLERANCE = 1e-9

Criteria = dict[str, str]


def build_priority_criteria(
    stations: DataFrame, percentiles: Sequence[int]
) -> dict[int, Criteria]:
    """Build SQL for both thresholds, their predicates and ``is_priority``, keyed by percentile and column name."""
    quantile_specs = {
        f"{name}_{p}": (measure, p / 100)
        for name, measure in _MEASURES.items()
        for p in percentiles
    }
    quantiles = exact_quantiles(stations, [], quantile_specs).first()

    def build_criteria(percentile: int) -> Criteria:
        cutoffs = {name: quantiles[f"{name}_{percentile}"] for name in _MEASURES}
        cutoffs = {
            name: "double(NULL)" if cutoff is None else double(cutoff)
            for name, cutoff in cutoffs.items()
        }
        predicates = {
            f"passes_{name}": f"{_MEASURES[name]} >= {cutoff} - {_RELATIVE_TOLERANCE} * abs({cutoff})"
            for name, cutoff in cutoffs.items()
        }
        thresholds = {f"{name}_threshold": cutoff for name, cutoff in cutoffs.items()}
        return {
            **thresholds,
            **predicates,
            "is_priority": " AND ".join([*predicates.values(), IS_HOT_SPOT]),
        }

    return {percentile: build_criteria(percentile) for percentile in percentiles}


def explain_priority(classified: DataFrame, criteria: Criteria) -> DataFrame:
    """Add the thresholds, a pass flag for each, and ``is_priority`` to every station."""
    return classified.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in criteria.items())
    )


def select_scenario_stations(
    classified: DataFrame, scenarios: dict[int, Criteria]
) -> DataFrame:
    """Return the ids of the stations selected at each ``percentile_level``."""
    levels_sql = ", ".join(
        f"if({criteria['is_priority']}, {level}, NULL)"
        for level, criteria in scenarios.items()
    )
    return classified.selectExpr(
        f"explode(array_compact(array({levels_sql}))) AS percentile_level", "station_id"
    )


def threshold_sweep(
    classified: DataFrame,
    scenarios: dict[int, Criteria],
    baseline: int = DEFAULTS.priority_percentile,
) -> DataFrame:
    """Count the stations selected at each percentile and their overlap with the ``baseline`` selection."""
    scenario_structs = (
        f"""({level} AS percentile_level,
            {criteria["evse_threshold"]} AS evse_threshold, {criteria["kwh_threshold"]} AS kwh_threshold,
            count_if({criteria["is_priority"]}) AS priority_stations,
            count_if({criteria["is_priority"]} AND in_baseline) AS overlap)"""
        for level, criteria in scenarios.items()
    )
    return (
        classified.selectExpr(
            "*", f"{scenarios[baseline]['is_priority']} AS in_baseline"
        )
        .selectExpr(
            f"array({', '.join(scenario_structs)}) AS levels",
            "count(*) AS stations",
            "count_if(in_baseline) AS baseline",
        )
        .selectExpr("inline(levels)", "stations", "baseline")
        .selectExpr(
            "percentile_level",
            "evse_threshold",
            "kwh_threshold",
            "priority_stations",
            f"{percent('priority_stations', 'stations')} AS priority_pct",
            "overlap",
            f"{percent('overlap', 'priority_stations')} AS in_baseline_pct",
            f"{percent('overlap', 'baseline')} AS baseline_kept_pct",
        )
    )


def hotspot_distribution(priorities: DataFrame) -> DataFrame:
    """Count hot spots and priority stations per district and municipality, with their share of the national total."""
    levels = {"district": "district", "municipality": "municipality_code"}
    areas = stack(
        priorities, levels, "area_level", "area", keep=["lisa_class", "is_priority"]
    )
    counts = aggregate(areas, ["area_level", "area"], **SELECTION_COUNTS)
    shares = {"hotspot_pct": "hotspots", "priority_pct": "priority_stations"}
    return with_shares(counts, shares, by=["area_level"], scale=100).filter(
        "area IS NOT NULL"
    )


def district_activity(priorities: DataFrame) -> DataFrame:
    """Compute each district's share of stations, sessions, energy and priority stations."""
    districts = aggregate(
        priorities,
        ["district"],
        stations="count(*)",
        sessions="sum(sessions)",
        energy_kwh=f"double({stable_sum('energy_kwh')})",
        priority_stations="count_if(is_priority)",
    )
    shares = dict(
        zip(
            ("station_pct", "session_pct", "energy_pct", "priority_pct"),
            districts.columns[1:],
        )
    )
    return with_shares(districts, shares, scale=100).selectExpr(
        "*",
        "priority_pct - station_pct AS priority_gap",
        "sessions / stations AS sessions_per_station",
        "energy_kwh / stations AS kwh_per_station",
    )


def top_districts(activity: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` districts for each ``district_activity`` measure."""
    metrics = ("stations", "sessions", "energy_kwh", "priority_stations")
    values = stack_numbers(
        activity, metrics, "metric", "metric_value", keep=["district"]
    )
    values = with_shares(
        values, {"metric_pct": "metric_value"}, by=["metric"], scale=100
    )
    ranked = top_n_per_group(
        values, ["metric"], [desc("metric_value"), "district"], count
    )
    return ranked.selectExpr(
        "metric", "rank AS district_rank", "district", "metric_value", "metric_pct"
    )


def compare_typology_distributions(
    selections: Mapping[str, DataFrame], typologies: DataFrame
) -> DataFrame:
    """Compare two named selections per ``cluster``: station counts, percentages and the percentage-point gap."""
    stations = typologies.select("station_id", "cluster")
    for name, selected in selections.items():
        stations = flag_members(stations, selected, "station_id", name)
    counts = aggregate(
        stations,
        ["cluster"],
        **{f"{name}_stations": f"count_if({name})" for name in selections},
    )
    first_pct, second_pct = shares = {
        f"{name}_pct": f"{name}_stations" for name in selections
    }
    return with_shares(stage(counts), shares, scale=100).selectExpr(
        "*", f"{second_pct} - {first_pct} AS gap_points"
    )
