"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of one bucket of a distributed suffix array.

Multikey quicksort orders the suffixes by their first few bytes, which resolves most of them. The remaining ties
share a long prefix and are sorted with blind tries, which inspect only the bits where suffixes branch. Both
phases process all unresolved groups together, so every step is vectorized.

The sort order is stored as *ranks*: a suffix's rank is the first position of its tie group in the suffix array.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SHALLOW_BYTES = 32

_COMPARE_CHUNK_SIZE = 1024


def multikey_quicksort(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Refine ``ranks`` by breaking ties on the rows of ``keys``.

    Each group is partitioned three ways around a pivot, and only the equal partition advances to its next key.
    """
    (num_rows, width), flat_keys, ranks = keys.shape, keys.ravel(), ranks.copy()
    # Each group's last row is its pivot, so shuffle once to randomize pivots. The result is independent of the shuffle.
    shuffled_rows = np.random.default_rng(0).permutation(num_rows)
    cursor = shuffled_rows * width
    rank = ranks[shuffled_rows]
    pivots = np.empty(num_rows, keys.dtype)
    while len(cursor):
        key = flat_keys[cursor]
        pivots[rank] = key
        pivot = pivots[rank]
        is_greater, is_equal = key > pivot, key == pivot
        first_partition = 3 * rank
        partition = first_partition + 2 * is_greater + is_equal
        sizes = np.bincount(partition, minlength=3 * num_rows)
        rank = (
            rank
            + (is_greater | is_equal) * sizes[first_partition]
            + is_greater * sizes[first_partition + 1]
        )
        ranks[cursor // width] = rank
        cursor = cursor + is_equal
        unresolved = np.flatnonzero(
            (sizes[partition] > 1) & ~(is_equal & (cursor % width == 0))
        )
        cursor = cursor[unresolved]
        rank = rank[unresolved]
    return ranks


class _BlindTries:
    """One binary Patricia trie per group of tied suffixes.

    A node stores only the bit position it tests, and its id is the index of the suffix whose insertion created it.
    An edge is an index into ``_targets``, which holds a node id or, for a leaf, the bitwise complement of its suffix
    index. Node ``n`` has edges ``2n`` and ``2n + 1``, and the root edges are stored after all node edges.
    """

    def __init__(self, strings: np.ndarray, starts: np.ndarray, groups: np.ndarray):
        self._strings, self._starts = strings, starts
        self._end = 8 * strings.shape[1]
        self._roots = 2 * len(starts) + groups
        self._tested = np.zeros(len(starts), np.int64)
        self._targets = np.zeros(self._roots.max() + 1, np.int64)
        suffixes = np.random.default_rng(0).permutation(len(starts))
        self._targets[self._roots[suffixes]] = ~suffixes
        self._insert(suffixes[self._targets[self._roots[suffixes]] != ~suffixes])

    def _bit(self, suffixes: np.ndarray, position: np.ndarray) -> np.ndarray:
        return (
            self._strings[self._starts[suffixes], position >> 3] >> (7 - (position & 7))
            & 1
        )

    def _descend(
        self, suffixes: np.ndarray, edges: np.ndarray, bit_limits: np.ndarray
    ) -> np.ndarray:
        """Follow each suffix through the nodes that test a bit before its limit, and return the edges reached."""
        edges, active = edges.copy(), np.arange(len(edges))
        while len(active):
            nodes = self._targets[edges[active]]
            can_descend = (nodes >= 0) & (self._tested[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            edges[active] = 2 * nodes + self._bit(suffixes[active], self._tested[nodes])
        return edges

    def _first_difference(self, suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the first differing bit position for each pair of suffixes, or the end position if they are equal."""
        left = self._starts[suffixes]
        right = self._starts[others]
        byte_index = np.empty(len(suffixes), np.int64)
        for start in range(0, len(suffixes), _COMPARE_CHUNK_SIZE):
            chunk = slice(start, start + _COMPARE_CHUNK_SIZE)
            byte_index[chunk] = (
                self._strings[left[chunk]] != self._strings[right[chunk]]
            ).argmax(axis=1)
        _, bit_length = np.frexp(
            (self._strings[left, byte_index] ^ self._strings[right, byte_index]).astype(
                np.float32
            )
        )
        return np.where(bit_length > 0, 8 * byte_index + 8 - bit_length, self._end)

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert each suffix by descending to a leaf, comparing with only that leaf, and branching where they differ.

        A suffix equal to its leaf needs no node. When several suffixes contend for an edge, one is inserted and
        the rest retry from that edge.
        """
        edges, edge_owners = self._roots[suffixes], np.empty_like(self._targets)
        while len(suffixes):
            leaves = ~self._targets[
                self._descend(suffixes, edges, np.full(len(edges), self._end))
            ]
            branch_bits = self._first_difference(suffixes, leaves)
            suffixes, edges, branch_bits = (
                values[branch_bits < self._end]
                for values in (suffixes, edges, branch_bits)
            )
            edges = self._descend(suffixes, edges, branch_bits)
            edge_owners[edges] = suffixes
            owns_edge = edge_owners[edges] == suffixes
            nodes = suffixes[owns_edge]
            side = self._bit(suffixes[owns_edge], branch_bits[owns_edge])
            self._tested[nodes] = branch_bits[owns_edge]
            self._targets[2 * nodes + side] = ~nodes
            self._targets[2 * nodes + 1 - side] = self._targets[edges[owns_edge]]
            self._targets[edges[owns_edge]] = nodes
            suffixes, edges = suffixes[~owns_edge], edges[~owns_edge]

    def smaller_in_group(self) -> np.ndarray:
        """For each suffix, count the suffixes in its group that sort before it."""
        num_smaller = np.zeros(len(self._starts), np.int64)
        suffixes = np.arange(len(num_smaller))
        nodes = self._targets[self._roots]
        while len(suffixes):
            suffixes = suffixes[nodes >= 0]
            nodes = nodes[nodes >= 0]
            side = self._bit(suffixes, self._tested[nodes])
            num_smaller[suffixes] += (
                side * np.bincount(nodes[side == 0], minlength=len(num_smaller))[nodes]
            )
            nodes = self._targets[2 * nodes + side]
        return num_smaller


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, ranks: np.ndarray | None = None
) -> np.ndarray:
    """Rank the suffixes of ``data`` that begin at ``starts`` by their first ``depth`` bytes (``depth >= 8``).

    Suffixes with equal prefixes of that length share a rank, and ``starts[ranks.argsort()]`` is the suffix array.
    If ``ranks`` is provided, it is refined: suffixes that already have different ranks are never compared.
    """
    shallow_depth = min(SHALLOW_BYTES, depth - depth % 8)
    keys = (
        sliding_window_view(data, shallow_depth)[starts].view(">u8").astype(np.uint64)
    )
    ranks = multikey_quicksort(
        keys, np.zeros(len(starts), np.int64) if ranks is None else ranks
    )
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied) and depth > shallow_depth:
        deep_windows = sliding_window_view(data[shallow_depth:], depth - shallow_depth)
        ranks[tied] += _BlindTries(
            deep_windows, starts[tied], ranks[tied]
        ).smaller_in_group()
    return ranks
