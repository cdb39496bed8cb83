"""Sorting, ranking and running totals that avoid moving a whole table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    desc_nulls_last,
    expr,
    format_string,
    lit,
    nullifzero,
    spark_partition_id,
)

from ampatlas.functions.geometry import DISTANCE_TOLERANCE_M
from ampatlas.functions.numbers import array_literal, percent, ratio
from ampatlas.storage.scratch import stage

SortOrder = Sequence[Column | str]


def _partition_offset(totals: dict[int, int]) -> Column:
    """Return the sum of ``totals`` over all partitions preceding the row's partition."""
    offsets = accumulate(
        (totals.get(pid, 0) for pid in range(max(totals, default=0))), initial=0
    )
    return expr(f"{array_literal(list(offsets), 'array<bigint>')}[run]")


def rank_rows(df: DataFrame, order: SortOrder, running: str | None = None) -> DataFrame:
    """Add a global 1-based ``rank`` following ``order``, which must be a total ordering.

    Rows are range-partitioned, with the partition id kept in the ``run`` column. Each partition is numbered
    independently and offset by the row counts of the preceding partitions. If ``running`` names an integer column,
    its inclusive ``running_total`` and its ``grand_total`` are also added.
    """
    partitioned = stage(
        df.repartitionByRange(*order).withColumn("run", spark_partition_id())
    )
    amount = expr(f"coalesce({running or 0}, 0)")
    stats = partitioned.groupBy("run").agg(F.count("*"), F.sum(amount)).collect()
    window = Window.partitionBy("run").orderBy(*order)
    columns = {
        "rank": F.row_number().over(window)
        + _partition_offset({pid: row_count for pid, row_count, _ in stats})
    }
    if running:
        totals = {pid: total for pid, _, total in stats}
        cumulative_sum = F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        columns["running_total"] = cumulative_sum + _partition_offset(totals)
        columns["grand_total"] = lit(sum(totals.values())).cast("bigint")
    return partitioned.repartitionById(
        max((pid for pid, *_ in stats), default=0) + 1, "run"
    ).withColumns(columns)


def top_n_per_group(
    df: DataFrame, keys: SortOrder, order: SortOrder, count: int = 1
) -> DataFrame:
    """Return the top ``count`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``count`` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", row_number).filter(f"rank <= {count}")


def top_n_rows(df: DataFrame, order: SortOrder, count: int) -> DataFrame:
    """Return the top ``count`` rows of a table with their ``rank``. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order).limit(count)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def closest_per_group(
    candidates: DataFrame, keys: Sequence[str], tie_break: str, exact: str = "false"
) -> DataFrame:
    """Return each group's minimum-``distance`` candidate; ties within a micrometre go to the lowest ``tie_break``.

    Candidates matching the SQL predicate ``exact`` take precedence. Only the two lowest one-micrometre distance
    buckets can contain the result, so the others are dropped before the shuffle.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    bucket_order = f"NOT ({exact}), if({exact}, {tie_break}, NULL), floor(distance / {DISTANCE_TOLERANCE_M})"
    value_cols = ", ".join(name for name in candidates.columns if name not in keys)
    return (
        candidates.selectExpr(
            "*", f"dense_rank() OVER ({partition_by} ORDER BY {bucket_order}) AS _step"
        )
        .filter("_step <= 2")
        .selectExpr(
            "*",
            f"distance > min(distance) OVER ({partition_by}) + {DISTANCE_TOLERANCE_M} AS _farther",
        )
        .groupBy(*keys)
        .agg(
            expr(
                f"min_by(struct({value_cols}), (NOT ({exact}), _farther, {tie_break})) AS _best"
            )
        )
        .selectExpr(*keys, "_best.*")
    )


def format_pseudonym(rank_col: str = "rank", prefix: str = "CS") -> Column:
    """Format a rank as a pseudonym such as ``CS007`` to replace a station's real id."""
    return format_string("%s%03d", lit(prefix), rank_col)


def pseudonymize(
    df: DataFrame, order: SortOrder, key: str = "station_id", count: int | None = None
) -> DataFrame:
    """Replace ``key`` with a rank-based ``station_label``, optionally keeping only the top ``count`` rows."""
    total_order = [*order, key]
    ranked = (
        rank_rows(df, total_order)
        if count is None
        else top_n_rows(df, total_order, count)
    )
    return ranked.select(
        format_pseudonym().alias("station_label"),
        *(name for name in df.columns if name != key),
    )


def pareto_curve(
    demand: DataFrame, measure: str = "sessions", key: str = "station_id"
) -> DataFrame:
    """Rank stations by a count measure in descending order, with pseudonyms and cumulative shares."""
    ranked = rank_rows(
        demand.select(key, measure), [desc(measure), key], running=measure
    )
    return ranked.withColumn("station_label", format_pseudonym()).selectExpr(
        "rank AS station_rank",
        "station_label",
        measure,
        f"{ratio(measure, 'grand_total')} AS share",
        f"running_total AS cumulative_{measure}",
        f"{ratio('running_total', 'grand_total')} AS cumulative_share",
    )


def compute_concentration(
    demand: DataFrame,
    levels: Sequence[int] = (50, 80),
    measure: str = "sessions",
    key: str = "station_id",
) -> DataFrame:
    """Count the top stations whose cumulative share is within each percentage, excluding the one that crosses it."""
    ranked = rank_rows(
        demand.select(key, measure), [desc(measure), key], running=measure
    )
    map_entries = ", ".join(
        f"{level}, count_if(100 * running_total <= {level} * grand_total)"
        for level in levels
    )
    return (
        ranked.selectExpr(
            f"map({map_entries}) AS by_level", "count(*) AS total_stations"
        )
        .selectExpr("explode(by_level) AS (level_pct, stations)", "total_stations")
        .selectExpr("*", f"{percent('stations', 'total_stations')} AS station_pct")
    )


def mark_peak(
    profile: DataFrame, measure: str, tie_break: str, by: Sequence[str] = ()
) -> DataFrame:
    """Set ``is_peak`` on the single row with the highest non-null measure in each group of a small summary table."""
    row_number = F.row_number().over(
        Window.partitionBy(*by).orderBy(desc_nulls_last(measure), tie_break)
    )
    return profile.withColumn("is_peak", (row_number == 1) & col(measure).isNotNull())


def sort_by_category(
    df: DataFrame, column: str, categories: Sequence[str]
) -> DataFrame:
    """Sort by ``column`` in the order given by ``categories``, with unlisted values last."""
    position = nullifzero(array_position(lit(list(categories)), col(column)))
    return df.orderBy(position.asc_nulls_last(), column)
