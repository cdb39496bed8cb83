"""Data quality reports for the input tables and downstream pipeline stages."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ampatlas.functions.geometry import flatten_parts
from ampatlas.functions.projection import SRID, is_projectable
from ampatlas.operators.coverage import with_municipality_code
from ampatlas.operators.scope import complete_case_sql
from ampatlas.operators.summaries import aggregate, stack

# Cleaning steps in order, each mapped to the outcome of records for which it is the last step passed.
_FUNNEL_STEPS = {
    "raw": None,
    "within_limits": "duplicate",
    "deduplicated": "zero_value",
    "valid": "no_mainland_station",
    "on_mainland": "implausible_energy",
    "clean": "kept",
}


def _count_violations(df: DataFrame, **rules: str) -> DataFrame:
    return stack(aggregate(df, [], **rules), list(rules), "rule", "violations")


def _count_incomplete_sql(*columns: str) -> str:
    return f"count_if(NOT {complete_case_sql(*columns)})"


def _count_duplicate_keys(rule: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _count_violations(df.groupBy(*keys).count(), **{rule: "count_if(count > 1)"})


def count_input_violations(
    records: DataFrame,
    registry: DataFrame,
    located: DataFrame,
    boundaries: DataFrame,
    census: DataFrame,
    holidays: DataFrame,
) -> DataFrame:
    """Count the ``violations`` of each uniqueness, not-null and referential integrity ``rule``."""
    station_col = "id_charging_station"
    station_counts = (
        records.filter(f"{station_col} IS NOT NULL").groupBy(station_col).count()
    )
    unmatched_stations = station_counts.join(
        registry.select(station_col).distinct(), station_col, "left_anti"
    )
    station_municipalities = (
        located.select("station_id", "municipality_code").dropna().distinct()
    )
    census_counts = with_municipality_code(census).groupBy("municipality_code").count()
    census_coverage = boundaries.join(census_counts, "municipality_code", "left")
    rules = [
        _count_violations(
            records,
            session_required=_count_incomplete_sql(
                station_col, "start_date_time", "end_date_time"
            ),
        ),
        _count_violations(
            unmatched_stations, session_station_known="coalesce(sum(count), 0)"
        ),
        _count_duplicate_keys(
            "session_cdr_unique", records.filter("cdr_id IS NOT NULL"), ["cdr_id"]
        ),
        _count_violations(
            registry,
            asset_required=_count_incomplete_sql(
                station_col, "connector_uid", "latitude", "longitude"
            ),
        ),
        _count_duplicate_keys(
            "connector_unique",
            registry.filter("connector_uid IS NOT NULL"),
            ["connector_uid"],
        ),
        _count_duplicate_keys(
            "station_one_municipality", station_municipalities, ["station_id"]
        ),
        _count_violations(
            census_coverage,
            census_unique="count_if(count > 1)",
            census_present="count_if(count IS NULL)",
        ),
        _count_duplicate_keys(
            "holiday_unique", holidays, ["holiday_date", "ambito", "dtmn"]
        ),
    ]
    return reduce(DataFrame.union, rules).selectExpr("*", "violations = 0 AS passed")


def count_stage_rows(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return each named table's ``row_count`` and, if it has station ids, its number of distinct ``stations``."""

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        station_count = (
            "count(DISTINCT station_id)"
            if "station_id" in df.columns
            else "bigint(NULL)"
        )
        return df.selectExpr(
            f"'{name}' AS stage",
            "count(*) AS row_count",
            f"{station_count} AS stations",
        )

    return reduce(
        DataFrame.union, (count_rows(name, df) for name, df in stages.items())
    )


def build_cleaning_funnel(outcomes: DataFrame) -> DataFrame:
    """Count the ``records`` and distinct ``stations`` remaining after each ``step``, based on record ``outcome``."""
    when_clauses = " ".join(
        f"WHEN '{outcome}' THEN {step}"
        for step, outcome in enumerate(_FUNNEL_STEPS.values())
        if outcome
    )
    last_steps = outcomes.selectExpr(
        "station_id", f"CASE outcome {when_clauses} ELSE 0 END AS reached"
    )
    remaining_aggs = {
        f"left_{step}": f"count_if(reached >= {step})"
        for step in range(len(_FUNNEL_STEPS))
    }
    step_structs = (
        f"""({step} AS step_no, '{name}' AS step, coalesce(sum(left_{step}), 0) AS records,
            count(station_id) FILTER (WHERE left_{step} > 0) AS stations)"""
        for step, name in enumerate(_FUNNEL_STEPS)
    )
    by_station = aggregate(last_steps, ["station_id"], **remaining_aggs)
    return aggregate(
        by_station, [], steps=f"array({', '.join(step_structs)})"
    ).selectExpr("inline(steps)")


def profile_geometries(
    points: Mapping[str, DataFrame],
    lines: Mapping[str, DataFrame],
    polygons: Mapping[str, DataFrame],
) -> DataFrame:
    """Count features and stored vertices by ``layer`` and ``geometry_type``, including missing geometries."""

    def geometry_type_sql(base_type: str) -> str:
        type_expr = f"CASE size(geom) WHEN 0 THEN 'empty' WHEN 1 THEN '{base_type}' ELSE 'multi{base_type}' END"
        return f"if(geom IS NULL, 'null', {type_expr})"

    has_point = is_projectable("longitude", "latitude")
    layer_specs = (
        (points, f"if({has_point}, 'point', 'null')", f"if({has_point}, 1, 0)"),
        (lines, geometry_type_sql("line"), f"array_size({flatten_parts('geom')})"),
        (
            polygons,
            geometry_type_sql("polygon"),
            f"array_size({flatten_parts(flatten_parts('geom'))})",
        ),
    )
    features = (
        df.selectExpr(
            f"'{name}' AS layer",
            f"{geometry_type} AS geometry_type",
            f"coalesce({vertex_count}, 0) AS n",
        )
        for layers, geometry_type, vertex_count in layer_specs
        for name, df in layers.items()
    )
    all_features = reduce(DataFrame.union, features)
    counts = aggregate(
        all_features, ["layer", "geometry_type"], features="count(*)", vertices="sum(n)"
    )
    srid = f"if(geometry_type = 'null', NULL, {SRID}) AS srid"
    return counts.selectExpr("layer", "geometry_type", srid, "features", "vertices")


def count_duration_unit_matches(
    sessions: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Count, per operator, the reported durations that match the elapsed time when read as hours or as minutes."""

    def count_matches_sql(minutes_per_unit: int) -> str:
        return f"count_if(abs(duration * {minutes_per_unit} - elapsed_minutes) <= {tolerance} * elapsed_minutes)"

    counts = aggregate(
        sessions,
        ["party_id"],
        sessions="count(*)",
        in_hours=count_matches_sql(60),
        in_minutes=count_matches_sql(1),
    )
    unit = "CASE WHEN 2 * in_hours > sessions THEN 'hours' WHEN 2 * in_minutes > sessions THEN 'minutes' END"
    return counts.selectExpr(
        "*", "sessions - in_hours - in_minutes AS unexplained", f"{unit} AS usual_unit"
    )
