"""Local Moran statistics with a conditional permutation test (Anselin 1995).

The test repeatedly replaces a station's k neighbours with k other stations sampled at random. All stations
share the same draws: each samples k stations plus a spare, which a sampled station uses in place of itself. A
draw therefore gives the same sum for almost every station. Each station is ranked against the sorted sums by
binary search, and only the few sampled stations need a correction, so the cost per station grows very slowly
with the number of draws.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ampatlas.functions.labels import NOT_SIGNIFICANT, QUADRANTS
from ampatlas.functions.numbers import array_literal, double
from ampatlas.operators.joins import broadcast_if_small, estimate_row_bytes
from ampatlas.operators.stats.moments import Moments, compute_moments
from ampatlas.settings import DEFAULTS
from ampatlas.storage.scratch import stage_observed

# Bound on the floating-point error caused by summation order, in standard deviations.
_ROUNDING_TOLERANCE = 1e-10


def pseudo_p_value_sql(upper_tail_count: str, permutations: int) -> str:
    """Return SQL for the smaller tail's p-value, given the count of permutations at or above the observed statistic."""
    return f"(least({upper_tail_count}, {permutations} - {upper_tail_count}) + 1) / {double(permutations + 1)}"


def _sample_stations(
    graph: DataFrame, num_stations: int, sample_size: int, permutations: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` distinct stations per draw, with their ``z`` values, ``total`` and ``spare`` value.

    Uses Floyd's sampling algorithm, with hashes in place of random numbers so that task retries are deterministic.
    """
    candidate_sql = f"pmod(xxhash64({seed}L, id, top), top + 1)"
    sample_sql = f"""aggregate(sequence({num_stations - sample_size}L, {num_stations - 1}L), CAST(array() AS array<bigint>),
        (picked, top) -> array_append(picked, if(array_contains(picked, {candidate_sql}), top, {candidate_sql})))"""
    draw_ids = graph.sparkSession.range(permutations, numPartitions=2)
    samples = draw_ids.selectExpr("id AS draw", f"explode({sample_sql}) AS position")
    return (
        graph.join(
            broadcast_if_small(
                samples, permutations * sample_size * estimate_row_bytes(samples)
            ),
            "position",
        )
        .groupBy("draw")
        .agg(expr("sort_array(collect_list((position, z))) AS picked"))
        .selectExpr(
            "picked",
            "aggregate(picked.z, 0D, (total, z) -> total + z) AS total",
            f"picked[int(pmod(xxhash64({seed}L, draw), {sample_size}))].z AS spare",
        )
    )


def _count_below_sql(sums: list[float], threshold: str) -> str:
    """Return SQL that counts the ``sums`` below ``threshold`` using binary search."""
    sorted_sums = array_literal(sorted(sums), "array<double>")
    steps = ", ".join(str(2**bit) for bit in reversed(range(len(sums).bit_length())))
    return f"aggregate(array({steps}), 0, (n, step) -> if(get({sorted_sums}, n + step - 1) < {threshold}, n + step, n))"


def _run_permutation_test(
    scored: DataFrame, num_stations: int, tolerance: float, permutations: int, seed: int
) -> DataFrame:
    """Add ``at_least``, the number of draws whose statistic is at or above the station's observed value."""
    degree = scored.selectExpr("size(neighbours.position)").first()[0]
    draws = _sample_stations(scored, num_stations, degree + 1, permutations, seed)
    draws, metrics = stage_observed(draws, sums="collect_list(total - spare)")
    swaps = (
        draws.selectExpr("total - spare AS common", "total", "inline(picked)")
        .groupBy("position")
        .agg(expr("collect_list((common, total - z AS own)) AS swaps"))
    )
    correction_sql = "aggregate(swaps, 0, (n, swap) -> n + int(swap.own < bar) - int(swap.common < bar))"
    return (
        scored.join(
            broadcast_if_small(
                swaps, 3 * permutations * (degree + 1) * estimate_row_bytes(swaps)
            ),
            "position",
            "left",
        )
        .selectExpr(
            "*", f"spatial_lag * {degree} - sign(z) * {double(tolerance)} AS bar"
        )
        .selectExpr(
            "*",
            f"{_count_below_sql(metrics['sums'], 'bar')} + coalesce({correction_sql}, 0) AS below",
        )
        .selectExpr(
            "*", f"if(z < 0, below, {permutations} - if(z > 0, below, 0)) AS at_least"
        )
    )


def local_moran(
    graph: DataFrame,
    column: str,
    permutations: int = DEFAULTS.permutations,
    seed: int = DEFAULTS.seed,
    moments: Moments | None = None,
) -> DataFrame:
    """Replace the graph columns with ``z``, ``spatial_lag``, ``local_i``, ``quadrant`` and ``p_value``.

    ``graph`` must be a materialised result of ``nearest_neighbours`` that includes ``column``. Pass ``moments``
    if they are already computed. The statistics are null with fewer than two distinct values. Broadcast tables
    have at most ``permutations * (k + 1)`` rows.
    """
    num_stations, mean, sum_squares = (
        moments or compute_moments(graph, [column])[column]
    )
    passthrough_columns = [
        name for name in graph.columns if name not in ("position", "neighbours")
    ]
    if not sum_squares:
        null_columns = (
            f"double(NULL) AS {name}" for name in ("z", "spatial_lag", "local_i")
        )
        return graph.selectExpr(
            *passthrough_columns,
            *null_columns,
            "int(NULL) AS quadrant",
            "double(NULL) AS p_value",
        )
    scored = graph.selectExpr(
        "*",
        f"{column} - {double(mean)} AS z",
        f"{spatial_lag_sql(column, mean)} AS spatial_lag",
    )
    tolerance = _ROUNDING_TOLERANCE * (sum_squares / num_stations) ** 0.5
    return _run_permutation_test(
        scored, num_stations, tolerance, permutations, seed
    ).selectExpr(
        *passthrough_columns,
        "z",
        "spatial_lag",
        f"{num_stations - 1} * z * spatial_lag / {double(sum_squares)} AS local_i",
        "if(spatial_lag > 0, if(z > 0, 1, 2), if(z > 0, 4, 3)) AS quadrant",
        f"{pseudo_p_value_sql('at_least', permutations)} AS p_value",
    )


def spatial_lag_sql(column: str, mean: float) -> str:
    """Return SQL for the average of the neighbours' values, centred on the overall ``mean``."""
    total_sql = f"aggregate(neighbours.{column}, 0D, (total, value) -> total + (value - {double(mean)}))"
    return f"try_divide({total_sql}, size(neighbours.{column}))"


def with_lisa_class(statistics: DataFrame, alpha: float = DEFAULTS.alpha) -> DataFrame:
    """Add ``significant`` and ``lisa_class``: the quadrant label where the uncorrected p-value is below alpha."""
    label_sql = f"elt(quadrant, {', '.join(map(repr, QUADRANTS))})"
    flagged = statistics.selectExpr(
        "*", f"coalesce(p_value < {double(alpha)}, false) AS significant"
    )
    return flagged.selectExpr(
        "*", f"if(significant, {label_sql}, '{NOT_SIGNIFICANT}') AS lisa_class"
    )
