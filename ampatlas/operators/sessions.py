"""Transform raw charge records into analysis-ready sessions.

Deduplication requires a single shuffle. All subsequent steps are projections or lookups.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, when

from ampatlas.functions.calendar import (
    MICROSECONDS_PER_MINUTE,
    microseconds_between,
    month_start,
    time_features,
)
from ampatlas.functions.numbers import flag
from ampatlas.functions.parsing import string_literal
from ampatlas.operators.joins import (
    broadcast_if_small,
    lookup_join,
    split_duplicate_candidates,
    measure_table_bytes,
    total_bytes_sql,
)
from ampatlas.operators.summaries import aggregate
from ampatlas.schemas import TARIFFS
from ampatlas.settings import DEFAULTS, Settings
from ampatlas.storage.scratch import stage, stage_observed

_RECORD_RENAMES = {
    "id_charging_station": "station_id",
    "start_date_time": "start_time",
    "end_date_time": "end_time",
}
_AMOUNT_RENAMES = {
    "total_energy": "energy_kwh",
    "total_duration": "duration",
    "total_cost_excl_vat": "cost",
}

# Deduplication key. Records without a session ID fall back to the connector ID so that unrelated sessions are
# not merged.
SESSION_KEY = (
    "start_time",
    "id_session",
    "source_month",
    "if(id_session IS NULL, connector_id, NULL)",
)

SESSION_COLUMNS = (
    "record_id",
    "station_id",
    "municipality_code",
    "district",
    "evse_id",
    "evse_estimated",
    "connector_id",
    "user_id",
    "has_user",
    "start_time",
    "end_time",
    "energy_kwh",
    "duration",
    "cost",
    "elapsed_minutes",
    "duration_gap",
)
CALENDAR_COLUMNS = (
    "record_id",
    "start_month",
    "start_year",
    "start_hour",
    "day_of_week",
    "weekend",
    "daytime",
    "working_hours",
    "day_period",
    "season",
    "national_holiday",
    "municipal_holiday",
    "holiday",
    "holiday_name",
    "day_type",
)


def rename_raw_columns(records: DataFrame) -> DataFrame:
    """Rename the raw station, start time and end time columns to the names used downstream."""
    return records.withColumnsRenamed(_RECORD_RENAMES)


def _build_validation_rules(settings: Settings) -> dict[str, str]:
    """Return the SQL predicates that a raw record must satisfy, keyed by rejection reason."""
    elapsed = "end_time - start_time"
    return {
        "missing_time": "start_time IS NOT NULL AND end_time IS NOT NULL",
        "too_short": f"{elapsed} >= INTERVAL {settings.min_session_minutes} MINUTES",
        "too_long": f"{elapsed} <= INTERVAL {settings.max_session_hours} HOURS",
        "no_energy": "energia_total_periodo > 0",
    }


def filter_session_bounds(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop records that are implausibly short or long, or that have no metered energy."""
    return rename_raw_columns(records).filter(
        " AND ".join(_build_validation_rules(settings).values())
    )


def _session_window_sql(*extra_keys: str, ties: str = "record_id") -> str:
    """Build a per-session window spec ordered by latest end time, then by ``ties`` (load order by default)."""
    return f"PARTITION BY {', '.join([*SESSION_KEY, *extra_keys])} ORDER BY end_time DESC, {ties}"


def _session_rank_sql(*extra_keys: str) -> str:
    """Build a row number expression that assigns 1 to the latest record of each session."""
    return f"row_number() OVER ({_session_window_sql(*extra_keys)})"


def dedup_sessions(records: DataFrame) -> DataFrame:
    """Keep the latest record of each session in each monthly batch."""
    return (
        records.selectExpr("*", f"{_session_rank_sql()} AS place")
        .filter("place = 1")
        .drop("place")
    )


def compute_session_changes(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the new ``records`` to insert (``sign`` 1) and the ``existing`` ones they supersede (``sign`` -1).

    Only the latest existing record of a session can be retracted, so ``existing`` need not be deduplicated.
    Only potential duplicates are shuffled. Reloading an identical record produces no change.
    """
    combined = records.selectExpr("*", "1 AS sign").union(
        existing.selectExpr(*records.columns, "-1 AS sign")
    )
    unique, candidates = split_duplicate_candidates(combined, SESSION_KEY)
    window = (
        f"OVER ({_session_window_sql(ties='record_id, sign')} ROWS UNBOUNDED PRECEDING)"
    )
    ranked = candidates.selectExpr(
        "*",
        f"row_number() {window} AS place",
        f"count_if(sign < 0) {window} AS earlier_place",
    )
    changes = ranked.filter(
        "if(sign > 0, place = 1, place > 1 AND earlier_place = 1)"
    ).drop("place", "earlier_place")
    return unique.filter("sign > 0").union(stage(changes))


def clean_months(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter and deduplicate any number of monthly batches without modifying their values."""
    return dedup_sessions(filter_session_bounds(records, settings))


def clean_in_place(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean like ``clean_months``, but shuffle only potential duplicates. Use when keeping all columns."""
    unique, candidates = split_duplicate_candidates(
        filter_session_bounds(records, settings), SESSION_KEY
    )
    return unique.union(dedup_sessions(candidates))


def union_months(batches: Iterable[DataFrame]) -> DataFrame:
    """Union monthly batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def repair_swapped_columns(
    records: DataFrame, col_a: str, col_b: str, month_range: tuple[date, date]
) -> DataFrame:
    """Swap the values of two columns where ``source_month`` is in ``month_range`` (inclusive)."""
    is_swapped = (
        f"source_month BETWEEN DATE'{month_range[0]}' AND DATE'{month_range[1]}'"
    )
    return records.withColumns(
        {
            a: expr(f"if({is_swapped}, {b}, {a})")
            for a, b in ((col_a, col_b), (col_b, col_a))
        }
    )


def unify_sessions(cleaned: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Repair swapped energy and duration values and standardize the columns; ``valid_session`` is 0 if either is 0."""
    repaired = repair_swapped_columns(
        cleaned, "total_energy", "total_duration", settings.swapped_months
    )
    return repaired.withColumnsRenamed(_AMOUNT_RENAMES).selectExpr(
        "*",
        f"{month_start('start_time')} AS start_month",
        "if(energy_kwh = 0 OR duration = 0, 0, 1) AS valid_session",
    )


def _with_station(
    sessions: DataFrame, supply: DataFrame, how: str, records: DataFrame | None
) -> DataFrame:
    stations = supply.selectExpr(
        "station_id", "municipality_code", "district", "max_watts"
    )
    stations, metrics = stage_observed(stations, size=total_bytes_sql(stations))
    key_source = None if records is None else rename_raw_columns(records)
    return lookup_join(
        sessions,
        stations,
        ["station_id"],
        ["record_id"],
        how,
        metrics["size"],
        key_source,
    )


def normalize_ids(sessions: DataFrame) -> DataFrame:
    """Normalize the user token and derive the EVSE ID from the connector ID, as the raw EVSE ID format varies."""
    return sessions.selectExpr(
        "*",
        r"regexp_replace(connector_id, r'-[^-]++\z', '') AS evse_estimated",
        "nullif(token_uid, 'NULL') AS user_id",
        "if(token_uid != 'NULL', 1, 0) AS has_user",
    )


def with_duration_check(sessions: DataFrame) -> DataFrame:
    """Add the elapsed time and its absolute difference from the reported duration."""
    with_elapsed = sessions.selectExpr(
        "*", f"{microseconds_between('start_time', 'end_time')} AS elapsed_micros"
    )
    minutes = f"elapsed_micros / {MICROSECONDS_PER_MINUTE}"
    return with_elapsed.selectExpr(
        "*",
        f"{minutes} AS elapsed_minutes",
        f"abs(duration - {minutes}) AS duration_gap",
    )


def valid_sessions(
    unified: DataFrame,
    supply: DataFrame,
    records: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Return valid sessions at mainland stations, enriched with municipality, district and ``max_watts``.

    Pass the raw ``records``, if available, to detect skewed station keys more cheaply. Use ``how="left"`` to
    keep sessions at other stations too.
    """
    return with_duration_check(
        _with_station(unified.filter("valid_session = 1"), supply, how, records)
    )


def plausible_energy_sql(
    settings: Settings = DEFAULTS, is_minutes: str | None = None
) -> str:
    """Build a predicate checking, with a wide margin, that the station could deliver the energy in the reported time.

    Durations are in hours unless the SQL condition ``is_minutes`` holds. It defaults to matching ``minute_operators``.
    """
    is_minute_operator = " OR ".join(
        [
            "false",
            *(
                f"party_id <=> {string_literal(name)}"
                for name in settings.minute_operators
            ),
        ]
    )
    power_limit = (
        f"CAST(bigint(max_watts) * {settings.energy_factor} AS decimal(15, 2))"
    )
    return f"(max_watts IS NULL OR energy_kwh * if({is_minutes or is_minute_operator}, 60000, 1000) <= duration * {power_limit})"


def clean_sessions(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop sessions with implausible energy, normalize IDs and select the analysis columns."""
    extra_cols = (
        "source_month",
        "start_month",
        "party_id",
        "max_watts",
        "elapsed_micros",
        "energia_total_periodo",
    )
    return normalize_ids(sessions.filter(plausible_energy_sql(settings))).selectExpr(
        *SESSION_COLUMNS, *extra_cols, *TARIFFS
    )


def normalize_durations(
    sessions: DataFrame, units: Mapping[str | None, str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the operator's ``duration_unit``, ``duration_hours`` and a ``plausible`` energy flag to cleaned sessions.

    For operators not in ``units``, the unit is inferred as minutes if over half of their positive durations are closer
    to the elapsed minutes than to the elapsed hours. ``sessions`` is scanned twice and should be materialized.
    """
    if invalid_units := set(units.values()) - {"hours", "minutes"}:
        raise ValueError(
            f"a duration is in hours or minutes, not in {invalid_units.pop()}"
        )
    # The midpoint between the elapsed hours and the elapsed minutes is 61/120 of the elapsed minutes.
    closer_to_minutes = f"elapsed_micros > 0 AND duration * {120 * MICROSECONDS_PER_MINUTE} > 61 * elapsed_micros"
    inferred_unit = f"if(2 * count_if({closer_to_minutes}) > count_if(duration > 0), 'minutes', 'hours')"
    keyed = sessions.withColumn("operator", array("party_id"))
    overrides = (
        when(col("operator")[0].eqNullSafe(name), unit) for name, unit in units.items()
    )
    operators = aggregate(keyed, ["operator"], duration_unit=inferred_unit)
    operators = stage(
        operators.withColumn("duration_unit", coalesce(*overrides, "duration_unit"))
    )
    is_minutes = "duration_unit = 'minutes'"
    return lookup_join(keyed, operators, ["operator"], ["record_id"]).selectExpr(
        *sessions.columns,
        "duration_unit",
        f"double(duration) / if({is_minutes}, 60, 1) AS duration_hours",
        f"{plausible_energy_sql(settings, is_minutes)} IS TRUE AS plausible",
    )


def calendar_features(sessions: DataFrame) -> DataFrame:
    """Add calendar and time-of-day features derived from ``start_time``."""
    with_date_parts = sessions.selectExpr(
        "*",
        "date(start_time) AS start_date",
        "year(start_time) AS start_year",
        "hour(start_time) AS start_hour",
    )
    return with_date_parts.selectExpr(
        "*",
        *(
            f"{sql} AS {name}"
            for name, sql in time_features("start_date", "start_hour").items()
        ),
    )


def _dedup_holidays_for_scope(
    holidays: DataFrame, scope: str, *join_keys: str
) -> DataFrame:
    """Deduplicate the holidays in ``scope`` by join key to prevent join fan-out."""
    first_holiday = (
        f"min((holiday_id, designacao IS NULL, designacao AS name)) AS {scope}"
    )
    renamed = holidays.withColumnsRenamed(
        {"holiday_date": "start_date", "dtmn": "municipality_code"}
    )
    return (
        renamed.filter(f"ambito = '{scope}'")
        .groupBy(*join_keys)
        .agg(expr(first_holiday))
    )


def tag_holidays(sessions: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the holiday flags, scope and name and the ``day_type`` to sessions that have calendar features."""
    # Packing the holiday ID and name into a struct at most doubles the row size.
    lookup_bytes = 2 * measure_table_bytes(holidays)
    for scope, *join_keys in (
        ("nacional", "start_date"),
        ("municipal", "start_date", "municipality_code"),
    ):
        sessions = sessions.join(
            broadcast_if_small(
                _dedup_holidays_for_scope(holidays, scope, *join_keys), lookup_bytes
            ),
            join_keys,
            "left",
        )
    scope = "CASE WHEN nacional IS NOT NULL THEN 'nacional' WHEN municipal IS NOT NULL THEN 'municipal' END"
    return sessions.selectExpr(
        "*",
        f"{flag('nacional IS NOT NULL')} AS national_holiday",
        f"{flag('municipal IS NOT NULL')} AS municipal_holiday",
        f"{flag('nacional IS NOT NULL OR municipal IS NOT NULL')} AS holiday",
        f"{scope} AS holiday_scope",
        "coalesce(nacional.name, municipal.name) AS holiday_name",
        f"coalesce('feriado_' || {scope}, if(weekend = 1, 'fim_semana', 'dia_util')) AS day_type",
    ).drop("nacional", "municipal")


def tag_record_outcomes(
    records: DataFrame, supply: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tag each raw record with its ``outcome``: ``kept``, or the first cleaning rule that rejects it."""
    records = rename_raw_columns(records)
    rejection_cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in _build_validation_rules(settings).items()
    )
    # Each invalid record gets its own window partition, which also avoids skew from the many null timestamps.
    rank = _session_rank_sql("if(fault IS NULL, NULL, record_id)")
    ranked = records.selectExpr("*", f"CASE {rejection_cases} END AS fault")
    ranked = ranked.selectExpr(
        "*", f"{rank} > 1 AS superseded", "struct(*) AS delivered"
    )
    outcome = f"""CASE WHEN fault IS NOT NULL THEN fault WHEN superseded THEN 'duplicate'
        WHEN valid_session = 0 THEN 'zero_value' WHEN municipality_code IS NULL THEN 'no_mainland_station'
        WHEN {plausible_energy_sql(settings)} THEN 'kept' ELSE 'implausible_energy' END AS outcome"""
    enriched = _with_station(unify_sessions(ranked, settings), supply, "left", records)
    return enriched.selectExpr(
        *(f"delivered.{name}" for name in records.columns), outcome
    )
