"""Monthly pre-aggregates of the clean sessions that roll up exactly to any range of months.

Each summary row belongs to one delivery (``source_month``) and one ``start_month``. A corrected delivery therefore
overwrites its own rows, including what its late-arriving records contributed to earlier months.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from ampatlas.operators import distinct_sets
from ampatlas.operators.distinct_sets import IdDictionary
from ampatlas.operators.summaries import aggregate, stack

# Source column for each kind of counted id. Every session has one station, so the sums are stored on the station rows.
ID_COLUMNS_BY_KIND = {
    "stations": "station_id",
    "connectors": "connector_id",
    "users": "user_id",
}
_ADDITIVE_MEASURES = {
    "sessions": "1L",
    "energy_kwh": "energy_kwh",
    "total_cost": "cost",
}

_MONTH_KEYS = ["source_month", "start_month"]
_SUM_AGGS = {name: f"sum({name})" for name in _ADDITIVE_MEASURES}
_OUTPUT_COLUMNS = (
    "sessions",
    "double(energy_kwh) AS energy_kwh",
    "double(total_cost) AS total_cost",
    *ID_COLUMNS_BY_KIND,
)


def _count_aggs_by_kind(count_expr: str, prefix: str = "") -> dict[str, str]:
    return {
        prefix + kind: f"coalesce(sum({count_expr}) FILTER (WHERE kind = '{kind}'), 0)"
        for kind in ID_COLUMNS_BY_KIND
    }


def extract_monthly_ids(sessions: DataFrame) -> DataFrame:
    """Extract the distinct ids per source month and start month, with per-station sums, in a single scan."""
    ids = stack(
        sessions, ID_COLUMNS_BY_KIND, "kind", "id", [*_MONTH_KEYS, "energy_kwh", "cost"]
    ).filter("id IS NOT NULL")
    sums = {
        name: f"sum({expr}) FILTER (WHERE kind = 'stations')"
        for name, expr in _ADDITIVE_MEASURES.items()
    }
    return aggregate(ids, [*_MONTH_KEYS, "kind", "id"], **sums)


def summarise_months(ids: DataFrame, dictionary: IdDictionary) -> DataFrame:
    """Build exact sums and id bitmaps from the stored output of ``extract_monthly_ids``."""
    return distinct_sets.build_bitmaps(dictionary.encode(ids), _MONTH_KEYS, **_SUM_AGGS)


def demand_between(
    summaries: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return one row of totals for sessions starting from ``first_month`` to ``last_month``, inclusive."""
    in_range = summaries.filter(
        col("start_month").between(first_month.replace(day=1), last_month)
    )
    totals = aggregate(
        distinct_sets.rollup_distinct_counts(in_range, [], **_SUM_AGGS),
        [],
        **_SUM_AGGS,
        **_count_aggs_by_kind("ids"),
    )
    return totals.fillna(0, ["sessions"]).selectExpr(*_OUTPUT_COLUMNS)


def _merge_by_start_month(summaries: DataFrame) -> DataFrame:
    return aggregate(
        summaries,
        ["start_month", "kind", "bucket"],
        bitmap="bitmap_or_agg(bitmap)",
        **_SUM_AGGS,
    )


def demand_by_range(summaries: DataFrame) -> DataFrame:
    """Compute ``demand_between`` for every pair of months that have sessions.

    Totals are accumulated from each first month, so a bitmap is merged once per first month rather than once per
    range containing it. The distinct months are few enough to collect to the driver.
    """
    months = lit(
        summaries.selectExpr("collect_set(string(start_month))").first()[0]
    ).cast("array<date>")
    month_pairs = (
        _merge_by_start_month(summaries)
        .withColumn("first_month", explode(months))
        .filter("first_month <= start_month")
    )
    new_id_counts = distinct_sets.with_new_id_counts(
        month_pairs, ["first_month"], "start_month"
    )
    increments = aggregate(
        new_id_counts,
        ["first_month", "start_month"],
        **_SUM_AGGS,
        **_count_aggs_by_kind("new_ids"),
    )
    over_clause = "OVER (PARTITION BY first_month ORDER BY start_month)"
    running_totals = (
        f"sum({name}) {over_clause} AS {name}"
        for name in (*_SUM_AGGS, *ID_COLUMNS_BY_KIND)
    )
    ranges = increments.selectExpr(
        "first_month", "start_month AS last_month", *running_totals
    )
    return ranges.selectExpr("first_month", "last_month", *_OUTPUT_COLUMNS)


def count_new_ids_by_month(summaries: DataFrame) -> DataFrame:
    """Count the active and first-seen stations, connectors and users in each month."""
    new_id_counts = distinct_sets.with_new_id_counts(
        _merge_by_start_month(summaries), [], "start_month"
    )
    return aggregate(
        new_id_counts,
        ["start_month"],
        **_count_aggs_by_kind("bitmap_count(bitmap)"),
        **_count_aggs_by_kind("new_ids", "new_"),
    )
