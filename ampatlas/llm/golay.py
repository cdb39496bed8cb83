"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. A word's *neighbour indices* are
those that it and its one-bit neighbours decode to: one, or up to six on the boundary of its codeword's Hamming
sphere. Two words within Hamming distance 2 have a common neighbour, and therefore share a neighbour index.
"""

from itertools import accumulate, combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
INDEX_BITS = LENGTH - CHECK_BITS
MAX_DISTANCE = 2
SEGMENT_BITS = (22, 21, 21)

# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after polynomial division by the generator."""
    for bit in reversed(range(CHECK_BITS, LENGTH)):
        words = words ^ (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_syndrome_table() -> np.ndarray:
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(4)
            for bits in combinations(range(LENGTH), n)
        ]
    )
    return errors[np.argsort(_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _SYNDROME_TABLE[_syndromes(words)]) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of keys, about 28 per fingerprint, and the key count for each fingerprint.

    Fingerprints within Hamming distance 2 share a key, because two differing bits leave one of the three segments
    unchanged. Each key combines one exact segment, the decoded index of a second, and a neighbour index of the
    third. This covers two errors in one segment as well as one error in each of two. With 45-bit keys, unrelated
    fingerprints rarely collide, even among many billions.
    """
    shifts = accumulate(SEGMENT_BITS, initial=0)
    segments = [
        fingerprints[:, None] >> shift & 2**bits - 1
        for bits, shift in zip(SEGMENT_BITS, shifts)
    ]
    neighbour_indices = [
        decode(segment ^ (1 << np.arange(bits + 1) >> 1))
        for segment, bits in zip(segments, SEGMENT_BITS)
    ]
    keys = []
    for exact_position, segment in enumerate(segments):
        first, second = (
            indices
            for position, indices in enumerate(neighbour_indices)
            if position != exact_position
        )
        prefix = (exact_position << LENGTH | segment) << 2 * INDEX_BITS
        keys += [
            prefix | first << INDEX_BITS | second[:, :1],
            prefix | first[:, :1] << INDEX_BITS | second,
        ]
    keys = np.sort(np.hstack(keys), axis=1)
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return keys[is_distinct], is_distinct.sum(axis=1)
