"""Deterministic k-means, independent of row order and partitioning.

MLlib initialises its centres per partition, so its result depends on the partitioning, and every restart and
every k needs its own series of scans. Here, randomness comes from row hashes and sums use fixed-point
arithmetic. All restarts for all k share the same full scans, and only centres are collected to the driver.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ampatlas.functions.numbers import array_literal, stable_sum
from ampatlas.settings import DEFAULTS
from ampatlas.storage.scratch import stage_observed

log = logging.getLogger(__name__)

RESTARTS = 24
MAX_ITERATIONS = 100

# A run has converged once an iteration reassigns at most this fraction of the rows.
_CONVERGENCE_TOLERANCE = 0.005
# Fixed-point scale factor for feature sums, and the maximum number of rows summed per block.
_SCALE, _BLOCK_ROWS = 2.0**32, 8192

# A run is identified by (number of clusters, restart index).
Run = tuple[int, int]


@dataclass(frozen=True)
class Clustering:
    """A k-means result. Rows belong to the nearest of the ``centres``, which are sorted by ascending cluster mean."""

    centres: np.ndarray
    sizes: np.ndarray
    within_ss: float
    total_ss: float
    converged: bool


def nearest_centre_sql(features: Sequence[str], centres: np.ndarray) -> str:
    """Return an SQL expression for the index of the centre nearest to a row."""
    distance_sql = " + ".join(
        f"pow({name} - _centre[{axis}], 2)" for axis, name in enumerate(features)
    )
    centres_sql = array_literal(centres.tolist(), "array<array<double>>")
    return f"array_min(transform({centres_sql}, (_centre, _no) -> named_struct('gap', {distance_sql}, 'no', _no))).no"


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row hashes and a (features, rows) matrix for each block of up to ``_BLOCK_ROWS`` rows."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            hashes, *features = (
                column.to_numpy() for column in batch.slice(start, _BLOCK_ROWS).columns
            )
            yield hashes.view(np.uint64), np.stack(features)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each centre to each point."""
    return sum(
        (coordinates - centres[:, [axis]]) ** 2
        for axis, coordinates in enumerate(points)
    )


def _sample_next_seeds(
    points: DataFrame, seeds: list[np.ndarray], rng: np.random.Generator
) -> dict[int, list[float]]:
    """Sample the next k-means++ seed (Arthur and Vassilvitskii 2007) for every restart.

    A row's sampling key is an exponential variate derived from its hash, divided by its squared distance to the
    nearest seed. The row with the smallest key is selected. The result is empty if every row is already a seed.
    """
    multipliers = rng.integers(2**63, size=len(seeds), dtype=np.uint64) << 1 | 1

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes, block in _blocks(batches):
            sampling_keys = -np.log(
                ((np.outer(multipliers, hashes) >> 12) + 0.5) / 2**52
            )
            if seeds[0].size:
                weights = np.stack(
                    [
                        _squared_distances(block, centres).min(axis=0)
                        for centres in seeds
                    ]
                )
                sampling_keys = np.divide(
                    sampling_keys,
                    weights,
                    out=np.full_like(sampling_keys, np.inf),
                    where=weights > 0,
                )
            candidates = np.vstack(
                [sampling_keys.min(axis=1), block[:, sampling_keys.argmin(axis=1)]]
            )
            yield pa.record_batch(
                {"restart": np.arange(len(seeds)), "winner": list(candidates.T)}
            )

    selected = (
        points.mapInArrow(sample_candidates, "restart bigint, winner array<double>")
        .groupBy("restart")
        .agg(F.min("winner"))
    )
    return {
        restart: point
        for restart, (sampling_key, *point) in selected.collect()
        if sampling_key < np.inf
    }


def _scan(
    points: DataFrame,
    centres: dict[Run, np.ndarray],
    previous_centres: dict[Run, np.ndarray],
) -> dict[Run, np.ndarray]:
    """Compute the row count, reassigned row count and feature sums for each run and cluster."""
    columns = ["size", "moved", *points.columns[1:]]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(batches):
            fixed_point = np.rint(block * _SCALE).astype(np.int64)
            totals = []
            for run, run_centres in centres.items():
                labels = _squared_distances(block, run_centres).argmin(axis=0)
                reassigned = labels != (
                    _squared_distances(block, previous_centres[run]).argmin(axis=0)
                    if run in previous_centres
                    else -1
                )
                totals.append(np.zeros((len(columns), len(run_centres)), np.int64))
                for total, values in zip(
                    totals[-1],
                    [1, reassigned.astype(np.int64), *fixed_point],
                    strict=True,
                ):
                    np.add.at(total, labels, values)
            totals = np.hstack(totals)
            yield pa.record_batch(
                [np.arange(totals.shape[1]), *totals], ["cluster", *columns]
            )

    partial_sums = points.mapInArrow(
        compute_partial_sums,
        ", ".join(f"{name} bigint" for name in ["cluster", *columns]),
    )
    sums = partial_sums.groupBy("cluster").agg(
        *(expr(f"double(sum(CAST({name} AS decimal(20))))") for name in columns)
    )
    totals = np.array(sorted(sums.collect()))[:, 1:]
    totals[:, 2:] /= _SCALE
    return dict(
        zip(
            centres,
            np.split(totals, np.cumsum([k for k, _ in centres])[:-1]),
            strict=True,
        )
    )


def _build_clustering(
    centres: np.ndarray, totals: np.ndarray, sum_squares: float
) -> Clustering:
    sizes = totals[:, 0]
    reassigned = totals[:, 1]
    sums = totals[:, 2:]
    means = sums / sizes[:, None]
    order = np.lexsort(means.T[::-1])
    return Clustering(
        centres[order],
        sizes[order].astype(np.int64),
        within_ss=float(
            max(sum_squares - sizes[order] @ (means[order] ** 2).sum(axis=1), 0.0)
        ),
        total_ss=float(sum_squares - (sums.sum(axis=0) ** 2).sum() / sizes.sum()),
        converged=bool(reassigned.sum() <= _CONVERGENCE_TOLERANCE * sizes.sum()),
    )


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    seed: int = DEFAULTS.seed,
    restarts: int = RESTARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Fit k non-empty clusters to the standardised, non-null ``features``, for each k in ``k_values``.

    Lloyd's algorithm stops for a given k once its best restart has converged. If it does not converge within
    ``max_iterations``, the result has ``converged=False`` and a warning is logged. Each k is capped at the
    number of distinct feature vectors. Empty input returns an empty dict.
    """
    points, metrics = stage_observed(
        df.selectExpr(
            "xxhash64(*) AS row_hash",
            *(f"double({name}) AS {name}" for name in features),
        ),
        squares=f"double({stable_sum(' + '.join(f'{name} * {name}' for name in features))})",
    )
    # The first k seeds of a restart initialise k clusters, so one sequence of seeds is shared by every k.
    seeds, rng = [np.empty((0, len(features)))] * restarts, np.random.default_rng(
        seed % 2**64
    )
    while len(seeds[0]) < max(k_values) and (
        next_seeds := _sample_next_seeds(points, seeds, rng)
    ):
        seeds = [
            np.vstack([existing, next_seeds[restart]])
            for restart, existing in enumerate(seeds)
        ]

    cluster_counts = sorted({min(k, len(seeds[0])) for k in k_values} - {0})
    centres, previous_centres = {
        (k, restart): seeds[restart][:k]
        for k in cluster_counts
        for restart in range(restarts)
    }, {}
    best_fits: dict[int, Clustering] = {}
    for _ in range(max_iterations):
        if not centres:
            break
        totals = _scan(points, centres, previous_centres)
        valid_runs = (run for run in centres if totals[run][:, 0].all())
        fits = [
            _build_clustering(centres[run], totals[run], metrics["squares"])
            for run in valid_runs
        ]
        best_fits |= {
            len(fit.sizes): fit
            for fit in sorted(fits, key=lambda fit: (-fit.within_ss, fit.converged))
        }
        # An empty cluster keeps its previous centre.
        previous_centres, centres = centres, {
            run: np.divide(
                run_totals[:, 2:],
                run_totals[:, :1],
                out=centres[run].copy(),
                where=run_totals[:, :1] > 0,
            )
            for run, run_totals in totals.items()
            if not best_fits[run[0]].converged
        }
    if unconverged := sorted({k for k, _ in centres}):
        log.warning(
            "k-means has not converged after %d iterations for k = %s",
            max_iterations,
            unconverged,
        )
    return dict(sorted(best_fits.items()))
