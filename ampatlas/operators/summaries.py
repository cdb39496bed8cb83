"""General-purpose descriptive statistics and reshaping for DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from ampatlas.functions.numbers import percent, ratio
from ampatlas.operators.joins import broadcast_if_small
from ampatlas.operators.stats.quantiles import exact_quantiles
from ampatlas.session import create_small_dataframe
from ampatlas.storage.scratch import stage


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def stack(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    name_column: str,
    value_column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``name_column`` and ``value_column``, with one row per input row and column.

    ``columns`` may also map names to SQL expressions.
    """
    expressions = (
        columns
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    pairs = ", ".join(
        f"('{label}' AS {name_column}, {sql} AS {value_column})"
        for label, sql in expressions.items()
    )
    return df.selectExpr(*keep, f"inline(array({pairs}))")


def stack_numbers(
    df: DataFrame,
    columns: Sequence[str],
    name_column: str,
    value_column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast numeric columns to double and unpivot them, turning a wide summary into rows of metrics."""
    return stack(
        df,
        {column: f"double({column})" for column in columns},
        name_column,
        value_column,
        keep,
    )


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    rows = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), totals
    )
    return aggregate(rows, [], **{name: f"max({name})" for name in rows.columns})


def with_shares(
    summary: DataFrame,
    shares: Mapping[str, str],
    by: Sequence[str] = (),
    scale: int = 1,
) -> DataFrame:
    """Add each row's share of its group total, or of the grand total if ``by`` is empty.

    ``shares`` maps new columns to source columns. Intended for pre-aggregated input. A total of 0 gives null.
    """
    if by:
        window_sql = f"OVER (PARTITION BY {', '.join(by)})"
        share_columns = (
            f"{ratio(column, f'sum({column}) {window_sql}', scale)} AS {name}"
            for name, column in shares.items()
        )
        return summary.selectExpr("*", *share_columns)
    totals = {
        column: summary.selectExpr(f"double(sum({column}))").scalar()
        for column in shares.values()
    }
    share_columns = {
        name: try_divide(expr(f"{scale} * double({column})"), totals[column])
        for name, column in shares.items()
    }
    return summary.withColumns(share_columns)


def scale_to_maximum(
    df: DataFrame, columns: Mapping[str, str], by: str | None = None
) -> DataFrame:
    """Add columns, given as ``{new column: source column}``, scaled to a percentage of the group or overall maximum."""
    maxima = {f"_max_{name}": f"max({column})" for name, column in columns.items()}
    if by:
        group_maxima = aggregate(df, [by], **maxima).withColumnRenamed(by, "_group")
        joined = df.join(broadcast_if_small(group_maxima), expr(f"{by} <=> _group"))
    else:
        joined = df.withColumns(
            {name: df.selectExpr(maximum).scalar() for name, maximum in maxima.items()}
        )
    scaled_columns = (
        f"100 * {ratio(column, f'_max_{name}')} AS {name}"
        for name, column in columns.items()
    )
    return joined.selectExpr(*df.columns, *scaled_columns)


def build_frequency_table(
    df: DataFrame,
    column: str,
    keep_null: bool = True,
    categories: Sequence[str] = (),
    unit: str = "station",
) -> DataFrame:
    """Count the rows per value, with percentages. Listed ``categories`` appear even if their count is 0."""
    rows = (df if keep_null else df.filter(f"{column} IS NOT NULL")).selectExpr(
        column, "1L AS weight"
    )
    if categories:
        rows = rows.union(
            create_small_dataframe(
                df.sparkSession, rows.schema, [(value, 0) for value in categories]
            )
        )
    counts = aggregate(rows, [column], **{f"{unit}s": "sum(weight)"})
    return with_shares(counts, {f"{unit}_pct": f"{unit}s"}, scale=100)


def crosstab(
    df: DataFrame, row: str, column: str, values: Sequence, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``stations`` for each combination of an observed non-null ``row`` value and the column's ``values``.

    ``category_total`` is the row total. ``row_pct`` and ``column_pct`` are the cell's percentage of its row and
    column totals; ``column_pct`` is 0 for an empty column. Each ``by`` group is tabulated separately.
    """
    cells_sql = ", ".join(
        f"({value!r} AS {column}, count_if({column} = {value!r}) AS stations)"
        for value in values
    )
    rows = aggregate(
        df.filter(f"{row} IS NOT NULL"), [*by, row], cells=f"array({cells_sql})"
    )
    total_sql = (
        "aggregate(cells.stations, 0L, (total, n) -> total + n) AS category_total"
    )
    table = rows.selectExpr(*by, row, "inline(cells)", total_sql)
    table = table.selectExpr("*", f"{percent('stations', 'category_total')} AS row_pct")
    return with_shares(
        table, {"column_pct": "stations"}, [*by, column], scale=100
    ).fillna(0.0, ["column_pct"])


def pivot_crosstab(
    table: DataFrame,
    row_keys: Sequence[str],
    column: str,
    values: Sequence,
    value_column: str = "stations",
) -> DataFrame:
    """Pivot a ``crosstab`` to wide format, with one column per value."""
    return table.groupBy(*row_keys).pivot(column, list(values)).sum(value_column)


def group_stats(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per group, ignoring nulls."""
    return exact_quantiles(
        df,
        by,
        {"q1": (column, 0.25), "median_value": (column, 0.5), "q3": (column, 0.75)},
        also=[
            f"count({column}) AS stations",
            f"avg({column}) AS mean_value",
            f"stddev_samp({column}) AS deviation",
            f"min({column}) AS min_value",
            f"max({column}) AS max_value",
        ],
    ).selectExpr(
        *by,
        "stations",
        "mean_value",
        "deviation",
        "min_value",
        "q1",
        "median_value",
        "q3",
        "max_value",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``group_stats`` with one row per ``indicator``, even for empty input."""
    values = stack_numbers(df, columns, "indicator", "value")
    placeholders = stack(
        df.sparkSession.range(1),
        dict.fromkeys(columns, "double(NULL)"),
        "indicator",
        "value",
    )
    return group_stats(values.union(placeholders), ["indicator"], "value")


def boxplot_stats(df: DataFrame, by: str, column: str) -> DataFrame:
    """Return ``group_stats`` with whiskers (the extremes within 1.5 IQR of the quartiles) and an ``outliers`` count."""
    values = df.filter(f"{by} IS NOT NULL AND {column} IS NOT NULL").selectExpr(
        by, column
    )
    summary = stage(group_stats(values, [by], column))
    is_inlier = f"{column} BETWEEN q1 - 1.5D * (q3 - q1) AND q3 + 1.5D * (q3 - q1)"
    whiskers = aggregate(
        values.join(broadcast_if_small(summary), by),
        [by],
        low_whisker=f"min({column}) FILTER (WHERE {is_inlier})",
        high_whisker=f"max({column}) FILTER (WHERE {is_inlier})",
        outliers=f"count_if(NOT {is_inlier})",
    )
    return summary.join(whiskers, by)


def correlation(
    df: DataFrame, x_column: str, y_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation over rows where both columns are non-null; null if either is constant."""
    has_variance = (
        f"min({x_column}) < max({x_column}) AND min({y_column}) < max({y_column})"
    )
    pearson = ratio(
        f"covar_pop({x_column}, {y_column})",
        f"stddev_pop({x_column}) * stddev_pop({y_column})",
    )
    coefficient = f"if({has_variance}, greatest(-1D, least(1D, {pearson})), NULL)"
    return aggregate(
        df.dropna(subset=[x_column, y_column]),
        by,
        stations="count(*)",
        correlation=coefficient,
    )


def histogram(df: DataFrame, by: str, column: str, bins: int = 50) -> DataFrame:
    """Count each group's values in equal-width bins from its min to its max; the last bin includes its upper edge."""
    values = df.filter(f"{column} IS NOT NULL")
    padding_sql = f"if(min({column}) = max({column}), 0.5D, 0D)"
    ranges = aggregate(
        values,
        [by],
        low=f"min({column}) - {padding_sql}",
        high=f"max({column}) + {padding_sql}",
    )
    ranges = stage(ranges.selectExpr("*", f"(high - low) / {bins} AS width"))
    # Treat values within floating-point error of a bin edge as lying on that edge.
    bin_sql = f"int(least(floor(({column} - low) / width + 1e-9) + 1, {bins})) AS bin"
    binned = values.join(broadcast_if_small(ranges), by).selectExpr(by, bin_sql)
    counts = aggregate(binned, [by, "bin"], stations="count(*)")
    return (
        ranges.selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
        .join(counts, [by, "bin"], "left")
        .selectExpr(
            by,
            "bin",
            "low + (bin - 1) * width AS lower_edge",
            f"if(bin = {bins}, high, low + bin * width) AS upper_edge",
            "coalesce(stations, 0) AS stations",
        )
    )


def compare_medians(
    df: DataFrame, subset_filter: str, columns: Sequence[str]
) -> DataFrame:
    """Compare each ``indicator``'s median over all rows and over rows matching the SQL predicate ``subset_filter``."""
    specs = {f"all_{name}": (name, 0.5) for name in columns}
    specs |= {
        f"subset_{name}": (f"if({subset_filter}, {name}, NULL)", 0.5)
        for name in columns
    }
    pairs = {
        name: f"(all_{name} AS network_median, subset_{name} AS subset_median)"
        for name in columns
    }
    medians = stack(
        exact_quantiles(df, [], specs), pairs, "indicator", "pair"
    ).selectExpr("indicator", "pair.*")
    return medians.selectExpr(
        "*", f"{ratio('subset_median', 'network_median')} AS ratio"
    )


def compare_prevalence(
    df: DataFrame, subset_filter: str, flags: Sequence[str]
) -> DataFrame:
    """Return each ``feature``'s prevalence overall and in the subset, with the difference in percentage points."""
    pairs = {
        name: f"(100 * avg({name}) AS network_pct, 100 * avg({name}) FILTER (WHERE {subset_filter}) AS subset_pct)"
        for name in flags
    }
    shares = stack(aggregate(df, [], **pairs), flags, "feature", "pair").selectExpr(
        "feature", "pair.*"
    )
    return shares.selectExpr("*", "subset_pct - network_pct AS gap_points")


def compare_distributions(
    df: DataFrame, subset_filter: str, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null category's count and percentage, overall and in the subset.

    ``gap_points`` is the difference in percentage points.
    """
    non_null = df.filter(f"{column} IS NOT NULL")
    counts = aggregate(
        non_null,
        [*by, column],
        network_stations="count(*)",
        subset_stations=f"count_if({subset_filter})",
    )
    shares = with_shares(
        counts,
        {"network_pct": "network_stations", "subset_pct": "subset_stations"},
        by,
        scale=100,
    )
    return shares.fillna(0.0, ["subset_pct"]).selectExpr(
        "*", "subset_pct - network_pct AS gap_points"
    )
