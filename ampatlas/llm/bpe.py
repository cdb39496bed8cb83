"""Byte-level byte-pair encoding (BPE) and decoding, without a shuffle.

Texts are split into pre-tokens, and each distinct pre-token in a block is encoded in one of two ways. A minimal
perfect hash finds those already in the vocabulary. The rest are merged pair by pair, lowest rank first,
using a heap over a linked list of their bytes, which stays O(n log n) even for very long pre-tokens.
"""

from array import array
from base64 import b64decode
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ampatlas.llm.blocks import (
    TextBlock,
    map_blocks_to_columns,
    to_list_array,
    sizes_to_offsets,
)
from ampatlas.llm.corpus import sanitize_text
from ampatlas.llm.perfect_hash import MinimalPerfectHash
from ampatlas.llm.pre_tokens import Splitter, split_standard

# A task clears its merge cache once it exceeds this size.
_CACHE_BYTES = 2**27
# Python overhead per cache entry, excluding the key and value bytes.
_ENTRY_BYTES = 120


class Vocabulary:
    """Tokens ordered by rank, which is also the token id. Every single byte must be a token."""

    def __init__(self, tokens: Sequence[bytes], split: Splitter = split_standard):
        if sum(len(token) == 1 for token in set(tokens)) < 256:
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        self.split = split
        self.tokens = pa.array(tokens, pa.large_binary())
        self._index = MinimalPerfectHash(tokens)
        self._rank_in_slot = np.argsort(self._index.slots(tokens)).astype(np.int32)

    @classmethod
    def load(cls, path: str | Path, split: Splitter = split_standard) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one Base64 token and its rank per line. Only the driver needs the file."""
        by_rank = {
            int(rank): b64decode(token)
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        }
        if sorted(by_rank) != list(range(len(by_rank))):
            raise ValueError(f"the ranks in {path} do not count up from 0")
        return cls([by_rank[rank] for rank in range(len(by_rank))], split)

    def ranks_of(self, pieces: Sequence[bytes]) -> np.ndarray:
        """Return the rank of each piece, or -1 if it is not in the vocabulary."""
        ranks = self._rank_in_slot[self._index.slots(pieces)]
        found = pc.equal(self.tokens.take(ranks), pa.array(pieces, self.tokens.type))
        return np.where(found, ranks, -1)


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one pre-token and return its token ids. Rank ties are broken by the leftmost pair."""
    size, get_rank = len(piece), ranks.get
    # Parts are indexed by start offset. ``next_pos`` holds a part's end, or ``size`` once merged into its predecessor.
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if middle == size or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))

    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return token_ids


class _MergeCache(dict):
    """Maps pre-tokens to packed 32-bit token ids, computing and storing them on a cache miss."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._ranks = {
            token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())
        }
        self._size = 0

    def __missing__(self, piece: bytes) -> bytes:
        if self._size > _CACHE_BYTES:
            self.clear()
            self._size = 0
        self[piece] = ids = array("i", merge_pairs(piece, self._ranks)).tobytes()
        self._size += _ENTRY_BYTES + len(piece) + len(ids)
        return ids


def _encode_block(
    texts: pa.Array, vocabulary: Vocabulary, cache: _MergeCache
) -> pa.Array:
    pre_tokens = vocabulary.split(texts)
    dict_encoded = pre_tokens.flatten().dictionary_encode()
    unique_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    ranks = vocabulary.ranks_of(unique_pieces)
    direct_ids = TextBlock(
        ranks.view(np.uint8), ranks.itemsize * np.arange(len(ranks) + 1)
    ).to_arrow()
    merged_ids = pa.array(
        [cache[piece] for piece in unique_pieces[ranks < 0]], direct_ids.type
    )
    ids = TextBlock.of(
        pc.replace_with_mask(direct_ids, ranks < 0, merged_ids).take(
            dict_encoded.indices
        )
    )
    return to_list_array(
        ids.data.view(np.int32),
        np.diff(ids.offsets[pre_tokens.offsets.to_numpy()]) // ranks.itemsize,
    )


def _decode_block(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    token_bytes = TextBlock.of(tokens.take(ids.flatten()).fill_null(b""))
    row_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return TextBlock(token_bytes.data, token_bytes.offsets[row_offsets]).to_arrow()


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each row's full ``text`` into ``token_ids``, replacing any existing column of that name.

    Null or empty text yields no tokens. There are no special tokens; such strings are encoded as ordinary text.
    Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    """
    cache = _MergeCache(vocabulary)
    ids = map_blocks_to_columns(
        lambda texts: [_encode_block(texts, vocabulary, cache)],
        "token_ids array<int>",
        sanitize_text(),
    )
    return docs.withColumns(ids)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    Null lists and null ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    tokens = vocabulary.tokens
    return encoded.withColumns(
        map_blocks_to_columns(
            lambda ids: [_decode_block(ids, tokens)], "decoded binary", col("token_ids")
        )
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two."""
    cache = _MergeCache(vocabulary)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = _encode_block(texts, vocabulary, cache)
        return [ids, _decode_block(ids, vocabulary.tokens)]

    return docs.withColumns(
        map_blocks_to_columns(
            round_trip, "token_ids array<int>, decoded binary", sanitize_text()
        )
    )
