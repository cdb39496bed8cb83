"""Moran's I with a permutation test (Moran 1950).

A permutation is a keyed bijection of the station positions that can be evaluated for any single position. A
task therefore tests one block of nearby stations under a batch of permutations without loading the rest of
the graph. It looks up the values it needs from range-based shards, with requests and responses shuffled as
packed binary arrays.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from ampatlas.functions.numbers import double, stable_sum
from ampatlas.operators.stats.local_moran import pseudo_p_value_sql, spatial_lag_sql
from ampatlas.operators.stats.moments import Moments, compute_moments
from ampatlas.settings import DEFAULTS

BLOCK_STATIONS = 4096
_BLOCKS_PER_GROUP = 8
_PERMUTATIONS_PER_BATCH = 125
_MIXING_ROUNDS = 6

# A simulated I within this tolerance of the observed I counts as a tie, to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SeededPermutations:
    """``count`` seeded permutations of the positions 0 to ``stations`` - 1."""

    stations: int
    count: int
    seed: int

    @property
    def batches(self) -> int:
        return math.ceil(self.count / _PERMUTATIONS_PER_BATCH)

    def batch(self, batch_index: int) -> range:
        return range(self.count)[batch_index * _PERMUTATIONS_PER_BATCH :][
            :_PERMUTATIONS_PER_BATCH
        ]

    def apply(self, permutation: int, positions: np.ndarray) -> np.ndarray:
        """Permute ``positions`` using a Feistel network with random tables, cycle-walking out-of-range results."""
        bits = max(3, ((self.stations - 1).bit_length() + 1) // 2)
        sizes = (max(8, math.ceil(self.stations / 2**bits)), 2**bits)
        rng = np.random.default_rng([self.seed % 2**64, permutation])
        row_shifts = rng.integers(sizes[0], size=(_MIXING_ROUNDS // 2, sizes[1]))
        column_masks = rng.integers(sizes[1], size=(_MIXING_ROUNDS // 2, sizes[0]))
        modulo_table = np.tile(np.arange(sizes[0]), 2)
        result = positions.copy()
        pending = np.arange(len(positions))
        while len(pending):
            row = result[pending] >> bits
            column = result[pending] & (sizes[1] - 1)
            for row_shift, column_mask in zip(row_shifts, column_masks):
                row = modulo_table[row + row_shift[column]]
                column ^= column_mask[row]
            result[pending] = row << bits | column
            pending = pending[result[pending] >= self.stations]
        return result


class _StationBlock:
    """A block of stations and their neighbour links, reindexed from global positions to block-local indices."""

    def __init__(self, rows: pa.Table, permutations: SeededPermutations):
        links = rows.sort_by("position")["links"].combine_chunks().flatten().to_numpy()
        positions, links = np.unique(links, return_inverse=True)
        self.links = links.reshape(rows.num_rows, -1).T
        self.permutations = permutations.batch(rows["batch"][0].as_py())
        self.sources = np.stack(
            [permutations.apply(index, positions) for index in self.permutations],
            axis=1,
        )

    def cross_products(self, values: np.ndarray) -> pa.Table:
        """Compute the block's contribution to Moran's I for each permutation and indicator.

        The axes of ``values`` are block-local index, permutation and indicator.
        """
        focal, *neighbours = self.links
        lag = np.zeros_like(values[focal])
        for neighbour in neighbours:
            lag += values[neighbour]
        partial_sums = np.einsum("spi,spi->pi", values[focal], lag) / len(neighbours)
        return pa.table(
            {
                "permutation": np.array(self.permutations, np.int32),
                "parts": list(partial_sums),
            }
        )


def _pack_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive chunks of ``sizes`` rows and pack each into one binary value."""
    offsets = np.concatenate([[0], np.cumsum(sizes) * values[:1].nbytes]).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _parts(
    blocks: DataFrame,
    values: DataFrame,
    permutations: SeededPermutations,
    shard_size: int,
    num_partitions: int,
) -> DataFrame:
    """Compute each work unit's contribution to Moran's I.

    Each value shard (the ``shelf`` column) is replicated per batch of permutations, so a replica serves about
    one work unit per block.
    """

    def assign_shards(rows: pa.Table) -> tuple[_StationBlock, np.ndarray, np.ndarray]:
        block = _StationBlock(rows, permutations)
        shard_ids = (
            block.sources.ravel() // shard_size * permutations.batches
            + rows["batch"][0].as_py()
        )
        return block, shard_ids, np.argsort(shard_ids, stable=True)

    def build_requests(rows: pa.Table) -> pa.Table:
        block, shard_ids, order = assign_shards(rows)
        requested_shards, sizes = np.unique(shard_ids[order], return_counts=True)
        packed_offsets = _pack_binary(
            (block.sources.ravel()[order] % shard_size).astype(np.int32), sizes
        )
        unit_ids = pa.repeat(rows["unit"][0], len(requested_shards))
        return pa.table(
            {
                "shelf": requested_shards.astype(np.int32),
                "unit": unit_ids,
                "packed": packed_offsets,
            }
        )

    def lookup_values(requests: pa.Table, shard: pa.Table) -> pa.Table:
        shard_values = (
            shard.sort_by("position")["z"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shard), -1)
        )
        selected = shard_values[_unpack_binary(requests["packed"], np.int32)]
        return requests.set_column(
            2,
            "packed",
            _pack_binary(
                selected, pc.binary_length(requests["packed"]).to_numpy() // 4
            ),
        )

    def evaluate_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block, _, order = assign_shards(rows)
        values_by_shard = _unpack_binary(
            responses.sort_by("shelf")["packed"], np.float64
        ).reshape(len(order), -1)
        permuted_values = np.empty_like(values_by_shard)
        permuted_values[order] = values_by_shard
        return block.cross_products(permuted_values.reshape(*block.sources.shape, -1))

    def group_by_key(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(num_partitions, key).groupBy(key)

    exchange_schema = "shelf int, unit int, packed binary"
    shards = values.selectExpr(
        "*", f"int(position div {shard_size} * {permutations.batches} + batch) AS shelf"
    )
    requests = group_by_key(blocks, "unit").applyInArrow(
        build_requests, exchange_schema
    )
    responses = (
        group_by_key(requests, "shelf")
        .cogroup(group_by_key(shards, "shelf"))
        .applyInArrow(lookup_values, exchange_schema)
    )
    cogrouped = group_by_key(blocks, "unit").cogroup(group_by_key(responses, "unit"))
    return cogrouped.applyInArrow(
        evaluate_block, "permutation int, parts array<double>"
    )


def _simulate_moran(
    graph: DataFrame,
    moments: dict[str, Moments],
    permutations: SeededPermutations,
    block_stations: int,
) -> DataFrame:
    """Return the ``simulated`` Moran's I, with one row per permutation and ``indicator``."""
    spark = graph.sparkSession
    scaled = (
        f"({name} - {double(mean)}) / {double(math.sqrt(sum_squares))}"
        for name, (_, mean, sum_squares) in moments.items()
    )
    batched = graph.selectExpr(
        "*", f"explode(sequence(0, {permutations.batches - 1})) AS batch"
    )
    values = batched.selectExpr("position", "batch", f"array({', '.join(scaled)}) AS z")
    # A unit of work is one block of stations under one batch of permutations.
    unit_sql = (
        f"int(position div {block_stations} * {permutations.batches} + batch) AS unit"
    )
    blocks = batched.selectExpr(
        "position",
        "array_prepend(neighbours.position, position) AS links",
        "batch",
        unit_sql,
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, permutations.stations // block_stations
    )
    partial_sums = _parts(
        blocks, values, permutations, _BLOCKS_PER_GROUP * block_stations, num_partitions
    )
    indicators_sql = f"array({', '.join(map(repr, moments))})"
    return (
        partial_sums.selectExpr(
            "permutation",
            f"inline(arrays_zip({indicators_sql}, parts)) AS (indicator, part)",
        )
        .groupBy("indicator", "permutation")
        .agg(expr(f"double({stable_sum('part')}) AS simulated"))
    )


def _compute_observed_moran(graph: DataFrame, moments: dict[str, Moments]) -> DataFrame:
    def moran_i_sql(name: str, mean: float, sum_squares: float) -> str:
        term = f"try_divide(({name} - {double(mean)}) * {spatial_lag_sql(name, mean)}, {double(sum_squares)})"
        return f"('{name}' AS indicator, count(*) AS stations, double({stable_sum(term)}) AS moran_i)"

    results_sql = ", ".join(
        moran_i_sql(name, mean, sum_squares)
        for name, (_, mean, sum_squares) in moments.items()
    )
    return graph.selectExpr(f"array({results_sql}) AS results").selectExpr(
        "inline(results)"
    )


def moran_index(graph: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``stations`` and ``moran_i`` per ``indicator``, without a significance test.

    ``graph`` must be a materialised result of ``nearest_neighbours`` that includes ``columns``. ``moran_i`` is
    null for a column with fewer than two distinct values.
    """
    return _compute_observed_moran(graph, compute_moments(graph, columns))


def global_moran(
    graph: DataFrame,
    columns: Sequence[str],
    permutations: int = DEFAULTS.permutations,
    seed: int = DEFAULTS.seed,
    block_stations: int = BLOCK_STATIONS,
) -> DataFrame:
    """Compute ``moran_index`` with ``expected_i`` and the permutation test's ``z_score`` and ``p_value``."""
    moments = compute_moments(graph, columns)
    non_constant = {name: moment for name, moment in moments.items() if moment.squares}
    results = _compute_observed_moran(graph, moments)
    if non_constant:
        seeded_permutations = SeededPermutations(
            moments[columns[0]].count, permutations, seed
        )
        simulated = _simulate_moran(
            graph, non_constant, seeded_permutations, block_stations
        ).groupBy("indicator")
        simulated = simulated.agg(
            expr("sort_array(collect_list(simulated)) AS simulated")
        )
        results = results.join(simulated, "indicator", "left")
    else:
        results = results.selectExpr("*", "CAST(NULL AS array<double>) AS simulated")

    def mean_sql(term: str) -> str:
        return (
            f"aggregate(simulated, 0D, (total, i) -> total + {term}) / {permutations}"
        )

    return (
        results.selectExpr("*", f"{mean_sql('i')} AS centre")
        .selectExpr(
            "*",
            f"sqrt({mean_sql('pow(i - centre, 2)')}) AS deviation",
            f"array_size(filter(simulated, i -> i >= moran_i - {_ROUNDING_TOLERANCE})) AS at_least",
        )
        .selectExpr(
            "indicator",
            "stations",
            "moran_i",
            "if(moran_i IS NULL, NULL, try_divide(-1, stations - 1)) AS expected_i",
            f"if(deviation > {_ROUNDING_TOLERANCE}, try_divide(moran_i - centre, deviation), NULL) AS z_score",
            f"{pseudo_p_value_sql('at_least', permutations)} AS p_value",
        )
    )


def with_interpretation(results: DataFrame, alpha: float = DEFAULTS.alpha) -> DataFrame:
    """Add a human-readable ``interpretation`` of each test result."""
    direction_sql = "CASE sign(moran_i) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' ELSE 'No' END"
    label_sql = f"{direction_sql} || ' spatial autocorrelation'"
    return results.selectExpr(
        "*",
        f"if(p_value < {double(alpha)}, {label_sql}, 'Not statistically significant') AS interpretation",
    )
