"""Working on many texts at once inside a task.

Texts reach a task as Arrow batches. These are cut into blocks of about a megabyte, whose bytes lie in one
NumPy array, so a task's memory follows the longest single text and not the batch or the partition.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2**20
SPACE = ord(" ")

# This many 64-bit values, and the few temporary arrays made from them, stay in the processor's cache.
_CHUNK_SIZE = 2**15

_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)
# The first two UTF-8 bytes of the general and the CJK punctuation, and the first byte of the Latin-1 signs.
_PUNCTUATION_PREFIXES = (0xE280, 0xE281, 0xE380)
_LATIN_SIGN_PREFIX = 0xC2


@dataclass(frozen=True)
class TextBlock:
    """Texts end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, before: bytes = b"", after: bytes = b""
    ) -> "TextBlock":
        """The bytes of non-null strings or binaries, each between the given margins."""
        texts = texts.cast(pa.large_binary())
        if before or after:
            left, right, nothing = (
                pa.scalar(margin, texts.type) for margin in (before, after, b"")
            )
            texts = pc.binary_join_element_wise(left, texts, right, nothing)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def window_counts(self, width: int) -> np.ndarray:
        """How many windows of ``width`` bytes each text has."""
        return np.maximum(np.diff(self.offsets) - width + 1, 0)

    def whole_windows(self, width: int) -> np.ndarray:
        """For every window of ``width`` bytes in ``data``, whether it lies within one text."""
        inside = self.window_counts(width)
        runs = np.column_stack([inside, np.diff(self.offsets) - inside]).ravel()
        return np.repeat(np.tile([True, False], len(self)), runs)[
            : max(len(self.data) - width + 1, 0)
        ]


def normalize_texts(texts: pa.Array) -> TextBlock:
    """The texts in lower case between two spaces, with digits, signs and punctuation turned into spaces."""
    block = TextBlock.of(pc.utf8_lower(texts), b" ", b" ")
    data = _LETTERS_ONLY.take(block.data)
    leads = np.flatnonzero(data >= _LATIN_SIGN_PREFIX)
    signs = leads[data[leads] == _LATIN_SIGN_PREFIX]
    punctuation = leads[
        np.isin(
            data[leads].astype(np.uint16) << 8 | data[leads + 1], _PUNCTUATION_PREFIXES
        )
    ]
    data[
        np.concatenate(
            [signs, signs + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = SPACE
    return TextBlock(data, block.offsets)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on within each of the runs."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def sum_runs(
    values: np.ndarray, sizes: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each run of values; 0 for an empty run."""
    sums = np.zeros(len(sizes), dtype)
    filled = sizes > 0
    sums[filled] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][filled], dtype=dtype
    )
    return sums


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One list per run of values."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as a little-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers: the finaliser of SplitMix64."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def sliding_extreme(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = extreme(values[:-step], values[step:])
        covered = covered + step
    return values


def map_windows(
    measure: Callable[[np.ndarray], np.ndarray], data: np.ndarray, width: int
) -> np.ndarray:
    """Apply a function that gives one value per window of ``width`` bytes, to a cache-sized chunk at a time."""
    if len(data) < width:
        return measure(np.zeros(width, np.uint8))[:0]
    starts = range(0, len(data) - width + 1, _CHUNK_SIZE)
    return np.concatenate(
        [measure(data[start : start + _CHUNK_SIZE + width - 1]) for start in starts]
    )


def split_batch(
    batch: pa.RecordBatch, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows, by the length of the texts or lists in its first column."""
    first = batch.column(0)
    lengths = (
        pc.list_value_length(first)
        if pa.types.is_list(first.type)
        else pc.binary_length(first)
    )
    block = sizes_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // block_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def map_blocks_to_columns(
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    block_bytes: int = BLOCK_BYTES,
) -> dict[str, Column]:
    """The columns of ``schema``, by name, as ``compute`` makes them from blocks of the ``inputs``.

    ``compute`` takes one Arrow array per input and returns one array per column, all of the same length.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    def over_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in split_batch(
                pa.RecordBatch.from_struct_array(batch), block_bytes
            ):
                results = zip(compute(*block.columns), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(made, field.type) for made, field in results],
                    fields=fields,
                )

    arguments = F.struct(
        *(column.alias(f"input_{place}") for place, column in enumerate(inputs))
    )
    result = arrow_udf(over_blocks, struct)(arguments)
    return {name: result[name] for name in struct.names}


def count_keys(
    keys: Iterator[np.ndarray], max_keys: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Count 64-bit keys within a task, as ``key`` and ``count``. A key may come in more than one row."""

    def merged(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(parts)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return sums.rename_columns(["key", "count"]).to_batches()

    waiting = []
    for block in keys:
        waiting.append(
            pa.RecordBatch.from_struct_array(pc.value_counts(block.view(np.int64)))
        )
        if sum(map(len, waiting)) > max_keys:
            yield from merged(waiting)
            waiting = []
    if waiting:
        yield from merged(waiting)
