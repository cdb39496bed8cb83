"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Each document gets a sampling rate, the number of times it should appear in the mix. The rates minimise relative
entropy to a uniform rate of 1, subject to every source reaching its target word count. They have the
form ``min(max_copies, exp(tilt * size))`` with one multiplier per source, found by Newton's method on the
convex dual. Long documents therefore deviate most from a rate of 1. The rates are then rounded to integer copy counts.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ampatlas.llm.corpus import ROW_KEY, WORD_PATTERN, row_key, pack_row
from ampatlas.operators.joins import lookup_join, total_bytes_sql
from ampatlas.operators.ranking import top_n_per_group, rank_rows
from ampatlas.storage.scratch import stage, stage_observed

# Takes one row per source, with ``source`` and ``source_size``, and adds a non-negative ``weight``.
Weighting = Callable[[DataFrame], DataFrame]

TOLERANCE = 1e-6
MAX_ITERATIONS = 100

# Approximate number of documents per rounding batch, regardless of source size.
_ROUNDING_BATCH_SIZE = 256


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        ranked = rank_rows(sources, [asc_nulls_last("source")])
        return ranked.select(
            *sources.columns,
            lit(list(map(float, weights)))[weight_index].alias("weight"),
        )

    return assign_weights


def allocate_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate ``budget`` times the total word count across sources in proportion to ``weight``, as ``target``.

    Targets are capped at ``max_copies`` times the source size. The excess is redistributed until none exceeds its cap.
    """
    max_target = col("source_size").cast("double") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_target
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_target).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (budget * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(max_target, col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _sampling_rate(max_copies: int) -> Column:
    return expr(f"""CASE WHEN size = 0 OR target = 0 THEN 0
                 WHEN target >= {max_copies} * source_size THEN {max_copies}
                 ELSE least(exp(tilt * size), {max_copies}) END""")


def solve_tilts(
    size_histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's ``tilt`` to ``targets``, given its number of ``documents`` of each ``size``.

    The dual's gradient is the surplus of words over the target, and its curvature comes from the documents below
    the rate cap. Both are sums, so each iteration is a single aggregation over all sources. The solution is bracketed
    by ``low`` and ``high``, and a Newton step that would leave the bracket falls back to bisection.
    """
    rate = _sampling_rate(max_copies)
    words = col("documents") * col("size").cast("double")
    surplus = coalesce(F.sum(words * rate), lit(0.0)) - first("target")
    curvature = F.sum(when(rate < max_copies, words * col("size") * rate))
    bounds = [
        "least(ln(try_divide(target, source_size)), 0D) AS low",
        f"{math.log(max_copies)}D AS high",
    ]
    state, metrics = stage_observed(
        targets.selectExpr("*", "0D AS tilt", *bounds), size=total_bytes_sql(targets)
    )
    state_bytes = 2 * metrics["size"]
    for _ in range(MAX_ITERATIONS):
        derivatives = (
            lookup_join(
                size_histogram,
                state,
                ["source_key"],
                ["size"],
                lookup_bytes=state_bytes,
            )
            .groupBy(*targets.columns, "tilt", "low", "high")
            .agg(surplus.alias("surplus"), curvature.alias("curvature"))
        )
        next_state = derivatives.selectExpr(
            *targets.columns,
            "tilt",
            "tilt - try_divide(surplus, curvature) AS newton",
            f"abs(surplus) <= {TOLERANCE} * target OR float(newton) <=> tilt AS solved",
            "if(surplus < 0, tilt, low) AS low",
            "if(surplus > 0, tilt, high) AS high",
        )
        # Round to single precision so that summation order does not change the tilts between runs.
        next_tilt_sql = "if(solved, tilt, double(float(if(newton > low AND newton < high, newton, (low + high) / 2))))"
        state, metrics = stage_observed(
            next_state.withColumn("tilt", expr(next_tilt_sql)),
            unsolved="count_if(NOT solved)",
        )
        if not metrics["unsolved"]:
            return state.select(*targets.columns, "tilt")
    raise ArithmeticError(
        f"{metrics['unsolved']} source(s) miss their target after {MAX_ITERATIONS} Newton steps"
    )


def _round_batch(lot: Column) -> Column:
    """Return the copy count of each entry in a batch, carrying the rounding error, in words, to the next entry."""

    def round_entry(acc: Column, entry: Column) -> Column:
        target_words = entry.rows * entry.rate * entry.size + acc.owed
        nearest = coalesce(F.round(try_divide(target_words, entry.size)), lit(0))
        copies = least(
            greatest(nearest, entry.rows * floor(entry.rate)),
            entry.rows * ceil(entry.rate),
        )
        copy_counts = array_append(acc.copies, copies.cast("bigint"))
        return struct(
            (target_words - copies * entry.size).alias("owed"),
            copy_counts.alias("copies"),
        )

    initial = struct(
        lit(0.0).alias("owed"), array().cast("array<bigint>").alias("copies")
    )
    return aggregate(lot, initial, round_entry).copies


def _round_rates(rates: DataFrame, seed: int) -> DataFrame:
    """Round each rate up or down to ``copies``, longest document first, so shorter ones absorb the rounding error."""
    source_cols = ["source", "source_size", "target"]
    batch_id = pmod(
        xxhash64(lit(seed), *ROW_KEY), ceil(col("entries") / _ROUNDING_BATCH_SIZE)
    )
    entries = sort_array(
        collect_list(struct("size", *ROW_KEY, "doc_id", "rows", "rate")), asc=False
    )
    batches = (
        rates.groupBy(*source_cols, batch_id)
        .agg(entries.alias("entry"))
        .withColumn("shared", _round_batch(col("entry")))
    )
    return (
        batches.select(*source_cols, inline(arrays_zip("entry", "shared")))
        .selectExpr(
            *source_cols,
            "entry.*",
            "shared",
            "explode(sequence(0, entry.rows - 1)) AS repeat",
        )
        .withColumn("copies", expr("(shared + repeat) div rows"))
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``budget`` times the corpus word count.

    Returns one row per row of ``docs``: ``doc_id``, its ``size`` in words, its source's ``source_size`` and
    ``target``, the words ``taken`` from it, ``source``, ``rate``, ``copies``, and the join key for ``apply_mix``.
    The plan is deterministic given the rows and the ``seed``; ties in document size are broken by a hash.

    A text that is null or has no words gets size 0 and no copies. A null ``source`` is treated as a separate source.
    Duplicate rows are each counted, other columns are ignored, and empty input gives an empty plan.
    """
    if max_copies < 1 or budget < 0:
        raise ValueError(
            "max_copies must be at least 1, and the budget must not be negative"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    source_key = coalesce(concat(lit("="), "source"), lit("")).alias("source_key")
    doc_sizes = docs.select(
        *row_key("source"), "doc_id", "source", word_count.alias("size")
    )
    entries = stage(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    ).select("*", source_key)

    size_histogram = stage(
        entries.groupBy("source_key", "size").agg(F.sum("rows").alias("documents"))
    )
    sources = entries.groupBy("source_key", "source").agg(
        expr("sum(rows * size) AS source_size"), count("*").alias("entries")
    )
    tilts = solve_tilts(
        size_histogram,
        allocate_source_targets(stage(weighting(stage(sources))), budget, max_copies),
        max_copies,
    )

    rates = lookup_join(
        entries.drop("source"), tilts, ["source_key"], ROW_KEY
    ).withColumn("rate", _sampling_rate(max_copies))
    return _round_rates(rates, seed).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "rate",
        "copies",
        *ROW_KEY,
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, by its copy count in ``plan``."""
    copies = (
        plan.filter("copies > 0").groupBy(*ROW_KEY).agg(F.sum("copies").alias("copies"))
    )
    deduplicated = top_n_per_group(
        docs.select(*row_key("source"), pack_row()).repartition(*ROW_KEY),
        ROW_KEY,
        ROW_KEY,
    )
    return (
        deduplicated.join(copies, ROW_KEY)
        .selectExpr("row", "explode(sequence(1, copies))")
        .select("row.*")
    )
