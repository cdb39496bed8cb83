"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's values in one task. Here, a group with more than ``MAX_VALUES`` rows
is narrowed first: a quantile sketch with bounded rank error gives a bracket guaranteed to contain the
quantile. Values outside the bracket are only counted, and the few inside it are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from ampatlas.functions.numbers import array_literal, double
from ampatlas.operators.joins import broadcast_if_small
from ampatlas.storage.scratch import stage, stage_observed

MAX_VALUES = 1_000_000

# Each pass splits the bracket into equal-frequency slices and retains at most _RETAINED_SLICES of them.
_NUM_SLICES = 500
_RETAINED_SLICES = 5

QuantileSpecs = Mapping[str, tuple[str, float]]


def _with_brackets(
    df: DataFrame, brackets: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    if not keys:
        bounds = brackets.first().asDict()
        return df.withColumns(
            {name: lit(value).cast("double") for name, value in bounds.items()}
        )
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(
        broadcast_if_small(brackets.withColumnsRenamed(key_aliases)),
        join_condition,
        how,
    ).drop(*key_aliases.values())


def _bracket_value_and_position(name: str, fraction: float) -> tuple[str, str]:
    """Return SQL for a row's value (null unless strictly inside the bracket) and the quantile's position among such values."""
    value = f"{name}_value"
    at_or_below = f"{value} <= {name}_low"
    at_or_above = f"{value} >= {name}_high"
    position = f"{double(fraction)} * (count({value}) - 1) - count_if({at_or_below})"
    return f"if({at_or_below} OR {at_or_above}, NULL, {value})", position


def _narrow_brackets(
    df: DataFrame, brackets: DataFrame, keys: Sequence[str], specs: QuantileSpecs
) -> DataFrame:
    """Shrink every bracket to the slices around its quantile, with one slice of margin on either side."""
    fractions = array_literal(
        [index / _NUM_SLICES for index in range(_NUM_SLICES + 1)], "array<double>"
    )
    aggregates, bounds = [], []
    for name, (_, fraction) in specs.items():
        bracketed_value, position = _bracket_value_and_position(name, fraction)
        aggregates += [
            f"percentile_approx({bracketed_value}, {fractions}, {4 * _NUM_SLICES}) AS {name}_cuts",
            f"count({bracketed_value}) AS {name}_inside",
            f"{position} AS {name}_at",
            f"first({name}_low) AS {name}_low",
            f"first({name}_high) AS {name}_high",
        ]
        lower_index = (
            f"floor(try_divide(floor({name}_at) * {_NUM_SLICES}, {name}_inside)) - 1"
        )
        upper_index = f"ceil(try_divide((ceil({name}_at) + 1) * {_NUM_SLICES}, {name}_inside)) + 1"
        bounds += [
            f"coalesce(get({name}_cuts, try_cast(least({lower_index}, {_NUM_SLICES}) AS int)), {name}_low) AS {name}_low",
            f"coalesce(get({name}_cuts, try_cast(greatest({upper_index}, 0) AS int)), {name}_high) AS {name}_high",
        ]
    sketches = (
        _with_brackets(df, brackets, keys, "inner")
        .groupBy(*keys)
        .agg(*map(expr, aggregates))
    )
    return stage(sketches.selectExpr(*keys, *bounds))


def _bracket_quantiles(
    df: DataFrame, keys: Sequence[str], specs: QuantileSpecs, max_values: int
) -> DataFrame:
    """Add bracket bounds that enclose at most ``max_values`` values per group; null means unbounded."""
    unbounded = [
        f"double(NULL) AS {name}_{side}" for name in specs for side in ("low", "high")
    ]
    if df.count() <= max_values:
        return df.selectExpr("*", *unbounded)
    large_groups = (
        df.groupBy(*keys).agg(count("*").alias("_rows")).filter(f"_rows > {max_values}")
    )
    large_groups, metrics = stage_observed(large_groups, largest="max(_rows)")
    if not metrics["rows"]:
        return df.selectExpr("*", *unbounded)
    brackets = large_groups.selectExpr(*keys, *unbounded)
    max_bracket_size = metrics["largest"]
    while max_bracket_size > max_values:
        brackets = _narrow_brackets(df, brackets, keys, specs)
        max_bracket_size = max_bracket_size * _RETAINED_SLICES / _NUM_SLICES
    return _with_brackets(df, brackets, keys, "left")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    specs: QuantileSpecs,
    also: Sequence[str] = (),
    max_values: int = MAX_VALUES,
) -> DataFrame:
    """Return one row per group with the quantiles in ``specs``, given as ``{name: (column, fraction)}``.

    A quantile is interpolated at position ``fraction * (n - 1)`` of the group's n sorted non-null values. ``also``
    lists extra SQL aggregates for the same pass. ``df`` is scanned more than once and should be materialised.
    """
    aggregates, results = list(also), {}
    for name, (_, fraction) in specs.items():
        bracketed_value, position = _bracket_value_and_position(name, fraction)
        aggregates.append(
            f"""named_struct('sorted', sort_array(collect_list({bracketed_value})), 'at', {position},
                'low', first({name}_low), 'high', first({name}_high)) AS {name}"""
        )
        lower, upper = (
            f"if({index} < 0, {name}.low, coalesce(get({name}.sorted, try_cast({index} AS int)), {name}.high))"
            for index in (f"floor({name}.at)", f"ceil({name}.at)")
        )
        results[name] = expr(
            f"{lower} + ({name}.at - floor({name}.at)) * ({upper} - {lower})"
        )
    values = df.selectExpr(
        "*",
        *(f"double({column}) AS {name}_value" for name, (column, _) in specs.items()),
    )
    grouped = _bracket_quantiles(values, keys, specs, max_values).groupBy(*keys)
    return grouped.agg(*map(expr, aggregates)).withColumns(results)


def quantiles_from_counts(
    df: DataFrame, keys: Sequence[str], specs: QuantileSpecs
) -> DataFrame:
    """Compute the same quantiles as ``exact_quantiles`` in one lazy plan, omitting groups with no values or a null key.

    No action is triggered, so this is suitable for views. Duplicate values are counted before the shuffle.
    Cumulative counts are computed within narrow value buckets and over the bucket totals, never over a whole group.
    """
    group_keys = [*keys, "_name", "_fraction"]
    measures = (
        f"('{name}', {double(fraction)}, double({column}))"
        for name, (column, fraction) in specs.items()
    )
    values = df.selectExpr(
        *keys, f"inline(array({', '.join(measures)})) AS (_name, _fraction, _value)"
    )
    counts = (
        values.filter("_value IS NOT NULL")
        .groupBy(*group_keys, "_value")
        .agg(count("*").alias("_rows"))
    )
    counts = counts.selectExpr(
        "*", f"sign(_value) * floor({_NUM_SLICES} * log1p(abs(_value))) AS _range"
    )
    counts = counts.dropna(subset=[*keys, "_range"]).repartition(*group_keys, "_range")

    partition_sql = f"PARTITION BY {', '.join(group_keys)}"
    buckets = (
        counts.groupBy(*group_keys, "_range")
        .agg(F.sum("_rows").alias("_size"))
        .selectExpr(
            "*",
            f"_fraction * (sum(_size) OVER ({partition_sql}) - 1) - (sum(_size) OVER ({partition_sql} ORDER BY _range) - _size) AS _at",
        )
    )
    candidates = counts.join(
        buckets.filter("_at > -1 AND _at < _size").hint("merge"),
        [*group_keys, "_range"],
    )
    candidates = candidates.selectExpr(
        "*", f"sum(_rows) OVER ({partition_sql}, _range ORDER BY _value) AS _through"
    )

    def quantile_sql(name: str) -> str:
        lower, upper = (
            f"max(_value) FILTER (WHERE _name = '{name}' AND {round_fn}(_at) BETWEEN _through - _rows AND _through - 1)"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + max(_at - floor(_at)) FILTER (WHERE _name = '{name}') * ({upper} - {lower}) AS {name}"

    return candidates.groupBy(*keys).agg(*(expr(quantile_sql(name)) for name in specs))
