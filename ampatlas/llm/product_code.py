"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A *filter* is a direction. A unit vector passes it if their inner product reaches a threshold, the *height*, meaning
that the vector lies in the cap around that direction. After a random rotation the coordinates are split into blocks,
each with a small random codebook. The directions are the Cartesian product of these codebooks. There may be billions,
but the filters that a vector passes can be enumerated without scanning the rest.
"""

import math
from dataclasses import dataclass

import numpy as np

from ampatlas.llm import blocks

# A vector that passes no filter would have no candidate matches, so its height is lowered until it passes this many.
MIN_FILTERS = 3

# Lower-dimensional vectors are embedded in this many dimensions so that each block has enough directions.
_MIN_DIMENSIONS = 64
_MIN_BLOCKS = 3
_MAX_BLOCK_WORDS = 512
_TRIAL_PAIRS = 2000


def cap_height(area_fraction: float, dimensions: int) -> float:
    """Return the height of the cap that covers ``area_fraction`` of the unit sphere."""
    angles = np.linspace(0, math.pi, 2**12)
    cumulative_area = np.cumsum(np.sin(angles) ** (dimensions - 2))
    return math.cos(
        angles[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors along the last axis to unit length."""
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _random_rotate(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply a matrix-free random rotation: three rounds of random sign flips and a Hartley transform."""
    for _ in range(3):
        spectrum = np.fft.fft(
            vectors * rng.choice([-1, 1], vectors.shape[-1]), norm="ortho"
        )
        vectors = spectrum.real - spectrum.imag
    return vectors


@dataclass(frozen=True)
class ProductCode:
    """``words[block, word]`` is a codeword in input coordinates. A direction is the sum of one codeword per block."""

    words: np.ndarray
    height: float

    @classmethod
    def draw(cls, dimensions: int, num_directions: float, seed: int) -> "ProductCode":
        """Sample a code with about ``num_directions`` directions, whose cap areas sum to the area of the sphere."""
        num_blocks = max(
            _MIN_BLOCKS, math.ceil(math.log(num_directions, _MAX_BLOCK_WORDS))
        )
        codebook_size = max(
            math.ceil(num_directions ** (1 / num_blocks)), 2 * MIN_FILTERS
        )
        block_width = math.ceil(max(dimensions, _MIN_DIMENSIONS) / num_blocks)
        rng = np.random.default_rng([seed, dimensions])
        block_mask = np.eye(num_blocks).repeat(block_width, axis=1)[:, None]
        codewords = l2_normalize(
            rng.standard_normal((num_blocks, codebook_size, num_blocks * block_width))
            * block_mask
        ) / math.sqrt(num_blocks)
        rotated = _random_rotate(codewords, rng)[..., :dimensions]
        return cls(
            rotated.astype(np.float32),
            cap_height(codebook_size**-num_blocks, num_blocks * block_width),
        )

    def _heights(self, scores: np.ndarray) -> np.ndarray:
        """Return each vector's threshold: the code's height, lowered if needed to pass ``MIN_FILTERS`` filters."""
        top_k = MIN_FILTERS + 1
        top_sums, *other_blocks = np.partition(scores, -top_k, axis=2)[
            :, :, -top_k:
        ].astype(float)
        for top_scores in other_blocks:
            top_sums = np.sort(
                (top_sums[:, :, None] + top_scores[:, None, :]).reshape(
                    len(top_sums), -1
                )
            )[:, -top_k:]
        return np.minimum(self.height, top_sums[:, :2].mean(axis=1))

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every filter that each unit vector passes, as parallel arrays of vector indices and filter IDs.

        A vector's best direction uses the top-scoring codeword of each block; any other codeword incurs a score loss.
        Partial directions are extended block by block with only the codewords whose loss fits the remaining slack.
        """
        scores = unit_vectors.astype(np.float32) @ self.words.transpose(0, 2, 1)
        max_scores = scores.max(axis=2).astype(float)
        vector_indices = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        total_slack = remaining_slack = max_scores.sum(axis=0) - self._heights(scores)
        for block_scores, block_max in zip(scores, max_scores, strict=True):
            rows, codeword_ids = np.nonzero(
                block_scores >= (block_max - total_slack).astype(np.float32)[:, None]
            )
            losses = block_max[rows] - block_scores[rows, codeword_ids]
            # A loss is at most 2, so this composite key sorts by vector and then by loss.
            order = np.argsort(sort_keys := 4 * rows + losses)
            starts = np.searchsorted(rows, vector_indices)
            counts = (
                np.searchsorted(
                    sort_keys[order], 4 * vector_indices + remaining_slack, "right"
                )
                - starts
            )
            selected = order[
                np.repeat(starts, counts) + blocks.positions_in_runs(counts)
            ]
            vector_indices = rows[selected]
            remaining_slack = np.repeat(remaining_slack, counts) - losses[selected]
            filter_ids = (
                np.repeat(filter_ids, counts) * block_scores.shape[1]
                + codeword_ids[selected]
            )
        return vector_indices, filter_ids


def estimate_num_codes(num_directions: float, cosine: float, miss_rate: float) -> int:
    """Estimate how many independent codes are needed to miss at most ``miss_rate`` of the pairs with this ``cosine``.

    A pair is missed if it shares no filter. One code is evaluated on random pairs. Codes are randomly rotated, so
    all pairs with the same cosine have the same collision probability, which is slightly higher in more dimensions.
    """
    base, orthogonal = l2_normalize(
        np.random.default_rng(0).standard_normal((2, _TRIAL_PAIRS, _MIN_DIMENSIONS))
    )
    orthogonal = l2_normalize(orthogonal - np.vecdot(orthogonal, base)[:, None] * base)
    code = ProductCode.draw(_MIN_DIMENSIONS, num_directions, 0)
    decoded = map(
        code.decode, [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    )
    collisions = np.intersect1d(
        *(
            filter_ids * _TRIAL_PAIRS + vector_indices
            for vector_indices, filter_ids in decoded
        )
    )
    collision_rate = (len(np.unique(collisions % _TRIAL_PAIRS)) + 1) / (
        _TRIAL_PAIRS + 2
    )
    return math.ceil(math.log(miss_rate) / math.log(1 - collision_rate))
