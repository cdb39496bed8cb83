"""Similarity digests built from statistically improbable features (Roussev, 2010).

Every 32-byte window is ranked by how rare its entropy is in the corpus. A window that is the rarest in many of
its neighbourhoods is selected as a feature. Selection depends only on nearby bytes, so shared passages produce
the same features regardless of position. Features are inserted in text order into a sequence of small Bloom
filters, and the similarity of two digests measures how far their filters' bit overlap exceeds chance.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    length,
    lit,
    md5,
    octet_length,
    rpad,
    when,
)

from ampatlas.functions.numbers import stable_sum
from ampatlas.llm import blocks
from ampatlas.llm.blocks import TextBlock
from ampatlas.llm.corpus import utf8_bytes, pack_row
from ampatlas.operators.summaries import aggregate

WINDOW_BYTES = 32
MAX_ENTROPY = 1000

# Each run of NEIGHBOURHOOD windows votes for its rarest window. A window with at least MIN_VOTES becomes a feature.
NEIGHBOURHOOD = 32
MIN_VOTES = 8

FILTER_BITS = 2048
FILTER_FEATURES = 160
NUM_HASHES = 5

# Windows at or below this entropy, such as separator lines and padding, are uninformative however rare they are.
_LOW_ENTROPY_THRESHOLD = 100
# Filters are assumed to share features when their overlap is at least this many standard deviations above chance.
_SIGNIFICANCE = 4

# Decrease in a window's entropy for each additional occurrence of a byte, in 1/1024ths of an entropy level.
_COUNTS = np.arange(WINDOW_BYTES + 1)
_SCALE = 1024 * MAX_ENTROPY / (WINDOW_BYTES * np.log2(WINDOW_BYTES))
_ENTROPY_DELTAS = np.diff(
    np.floor(_SCALE * _COUNTS * np.log2(np.maximum(_COUNTS, 1)))
).astype(np.int32)


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Compute each window's entropy, from 0 to ``MAX_ENTROPY``. Integer arithmetic keeps the running sum exact."""
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        equal = (data[lag:] == data[:-lag]).view(np.uint8)
        equal_before[lag:] += equal
        equal_after[:-lag] += equal
    deltas = _ENTROPY_DELTAS.take(equal_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_DELTAS.take(equal_after[:-WINDOW_BYTES])
    return (
        MAX_ENTROPY - (np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] >> 10)
    ).astype(np.int16)


def _pad_to_window(column: str) -> Column:
    """Right-pad the text's bytes to at least one window, using a byte that never occurs in UTF-8."""
    text = utf8_bytes(column)
    return when(octet_length(column) >= WINDOW_BYTES, text).otherwise(
        rpad(text, WINDOW_BYTES, lit(b"\xff"))
    )


def fit_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank the entropy levels by frequency over all windows of every ``text``, starting at 0 for the rarest.

    Digests are comparable only if they were built with the same ranks, so store the ranks with the digests.
    """

    def count_entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(MAX_ENTROPY + 1, np.int64)
        for block in (
            TextBlock.of(rows.column(0))
            for batch in batches
            for rows in blocks.split_batch(batch)
        ):
            entropies = blocks.map_windows(window_entropies, block.data, WINDOW_BYTES)
            histogram += np.bincount(
                entropies[block.whole_windows(WINDOW_BYTES)], minlength=len(histogram)
            )
        yield pa.record_batch(
            {"entropy": np.flatnonzero(histogram), "windows": histogram[histogram > 0]}
        )

    partial_counts = docs.select(_pad_to_window("text")).mapInArrow(
        count_entropies, "entropy bigint, windows bigint"
    )
    counts = dict(partial_counts.groupBy("entropy").sum("windows").collect())
    by_rarity = sorted(
        range(MAX_ENTROPY + 1),
        key=lambda level: (
            level <= _LOW_ENTROPY_THRESHOLD,
            counts.get(level, 0),
            level,
        ),
    )
    return np.argsort(by_rarity).astype(np.int16)


def select_features(block: TextBlock, ranks: np.ndarray) -> np.ndarray:
    """Return the feature start offsets. Ties go to the leftmost window, and every text has at least one feature."""
    # Windows that span two texts get no votes, and there are enough of them to keep each text's votes independent.
    sentinel_rank = MAX_ENTROPY + 1
    window_ranks = ranks.take(
        blocks.map_windows(window_entropies, block.data, WINDOW_BYTES)
    )
    window_ranks[~block.whole_windows(WINDOW_BYTES)] = sentinel_rank
    window_ranks = np.pad(
        window_ranks, NEIGHBOURHOOD - 1, constant_values=sentinel_rank
    )

    def has_min_votes(chunk: np.ndarray) -> np.ndarray:
        sort_keys = chunk.astype(np.int32) << 20 | np.arange(len(chunk), dtype=np.int32)
        votes = np.bincount(
            blocks.sliding_extreme(np.minimum, sort_keys, NEIGHBOURHOOD) & 2**20 - 1,
            minlength=len(chunk),
        )
        return votes[NEIGHBOURHOOD - 1 : 1 - NEIGHBOURHOOD] >= MIN_VOTES

    return np.flatnonzero(
        blocks.map_windows(has_min_votes, window_ranks, 2 * NEIGHBOURHOOD - 1)
    )


def _compute_digests(block: TextBlock, ranks: np.ndarray) -> pa.Array:
    starts = select_features(block, ranks)
    words = blocks.uint64_windows(block.data)
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(0, WINDOW_BYTES, 8):
        hashes = blocks.splitmix64(hashes ^ words[starts + offset])

    feature_counts = np.bincount(block.text_of(starts), minlength=len(block))
    filter_offsets = blocks.sizes_to_offsets(-(-feature_counts // FILTER_FEATURES))
    filter_ids = (
        np.repeat(filter_offsets[:-1], feature_counts)
        + blocks.positions_in_runs(feature_counts) // FILTER_FEATURES
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for probe in range(NUM_HASHES):
        bits[filter_ids, hashes // FILTER_BITS**probe % FILTER_BITS] = True
    return TextBlock(np.packbits(bits), filter_offsets * (FILTER_BITS // 8)).to_arrow()


def similarity_digest(column: str, ranks: np.ndarray) -> Column:
    """Compute the binary digest of the full text in ``column``, using 256 bytes per roughly 5 KB of text.

    Equal texts have equal digests, and null is treated as empty. A text shorter than one window forms a single
    feature, so it matches only identical texts.
    """
    outputs = blocks.map_blocks_to_columns(
        lambda texts: [_compute_digests(TextBlock.of(texts), ranks)],
        "digest binary",
        _pad_to_window(column),
    )
    return outputs["digest"]


def _unpack_filters(digests: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Bloom filters as rows of 64-bit words, their set-bit counts, and the number of filters per digest."""
    block = TextBlock.of(digests.fill_null(b""))
    filters = block.data.view(np.uint64).reshape(-1, FILTER_BITS // 64)
    return (
        filters,
        np.bitwise_count(filters).sum(axis=1, dtype=np.int64),
        np.diff(block.offsets) // (FILTER_BITS // 8),
    )


def _estimate_shared_bits(
    overlap: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Estimate how many ``overlap`` bits come from shared features, given set-bit counts ``left`` and ``right``."""
    expected = left * right / FILTER_BITS
    max_overlap = np.minimum(left, right)
    stddev = np.sqrt(expected * (1 - left / FILTER_BITS) * (1 - right / FILTER_BITS))
    is_significant = (overlap >= expected + _SIGNIFICANCE * stddev) & (
        overlap >= np.minimum(max_overlap, NUM_HASHES)
    )
    return np.where(
        is_significant,
        max_overlap * ((overlap - expected) / (max_overlap - expected)),
        0,
    )


def _best_matches(
    left_digests: pa.Array, right_digests: pa.Array
) -> list[tuple[np.ndarray, ...]]:
    """For each side, return the bits each filter shares with its best match, set-bit counts, and filters per digest."""
    (left, left_bits, left_lengths), (right, right_bits, right_lengths) = (
        _unpack_filters(left_digests),
        _unpack_filters(right_digests),
    )
    first_candidate = np.repeat(
        blocks.sizes_to_offsets(right_lengths)[:-1], left_lengths
    )
    num_candidates = np.repeat(right_lengths, left_lengths)
    left_best = np.zeros(len(left))
    right_best = np.zeros(len(right))
    for offset in range(num_candidates.max(initial=0)):
        left_indices = np.flatnonzero(num_candidates > offset)
        right_indices = first_candidate[left_indices] + offset
        overlap = np.bitwise_count(left[left_indices] & right[right_indices]).sum(
            axis=1, dtype=np.int64
        )
        shared_bits = _estimate_shared_bits(
            overlap, left_bits[left_indices], right_bits[right_indices]
        )
        np.maximum.at(left_best, left_indices, shared_bits)
        np.maximum.at(right_best, right_indices, shared_bits)
    return [
        (left_best, left_bits, left_lengths),
        (right_best, right_bits, right_lengths),
    ]


def _compute_similarities(left: pa.Array, right: pa.Array) -> list[pa.Array]:
    (left_best, left_bits, left_lengths), (right_best, right_bits, right_lengths) = (
        _best_matches(left, right)
    )
    shared_bits = blocks.sum_runs(left_best, left_lengths) + blocks.sum_runs(
        right_best, right_lengths
    )
    total_bits = blocks.sum_runs(left_bits, left_lengths) + blocks.sum_runs(
        right_bits, right_lengths
    )
    return [
        pa.array(
            shared_bits / np.maximum(total_bits, 1),
            mask=(left_lengths == 0) | (right_lengths == 0),
        )
    ]


def digest_similarity(left: str, right: str) -> Column:
    """Compute the similarity of two digest columns: 1 if equal, 0 if unrelated, null if either is null.

    Each filter is paired with its best match in the other digest. The score is symmetric, and is the fraction of
    all set bits explained by these matches. Runtime grows with the product of the two digest lengths, so use
    ``with_similarities`` for texts of many megabytes.
    """
    return blocks.map_blocks_to_columns(
        _compute_similarities, "likeness double", col(left), col(right)
    )["likeness"]


def _blockwise_similarities(pairs: DataFrame, block_filters: int) -> DataFrame:
    """Compute digest similarity as ``likeness`` per ``key`` and ``name``, distributing block pairs across tasks."""

    def match_blocks(left: pa.Array, right: pa.Array) -> list[pa.Array]:
        matches = _best_matches(left, right)
        return [
            blocks.to_list_array(
                pa.StructArray.from_arrays(fields, ["best", "bits"]), lengths
            )
            for *fields, lengths in matches
        ]

    block_bytes = block_filters * FILTER_BITS // 8
    sides = ("ours", "theirs")
    for side in sides:
        exploded = pairs.selectExpr(
            "*", f"explode(sequence(1, length({side}), {block_bytes})) AS {side}_at"
        )
        pairs = exploded.withColumn(
            side, expr(f"substring({side}, {side}_at, {block_bytes})")
        )
        pairs = pairs.repartition(
            pairs.sparkSession.sparkContext.defaultParallelism,
            "key",
            *pairs.columns[4:],
        )
    schema = ", ".join(
        f"{side} array<struct<best double, bits bigint>>" for side in sides
    )
    matched = pairs.withColumns(
        blocks.map_blocks_to_columns(match_blocks, schema, *map(col, sides))
    )
    unpivot_expr = "inline(array((ours_at AS block, ours AS found), (-theirs_at AS block, theirs AS found)))"
    filters = matched.selectExpr("key", "name", unpivot_expr).selectExpr(
        "*", "posexplode(found) AS (place, filter)"
    )
    best_matches = aggregate(
        filters,
        ["key", "name", "block", "place"],
        best="max(filter.best)",
        bits="max(filter.bits)",
    )
    return aggregate(
        best_matches,
        ["key", "name"],
        likeness=f"double({stable_sum('best')}) / sum(bits)",
    )


def with_similarities(
    df: DataFrame,
    left: str,
    right_columns: Mapping[str, str],
    block_filters: int = 1024,
) -> DataFrame:
    """Add the similarity of the ``left`` digest to each of ``right_columns``, given as ``{new column: digest column}``.

    Digests may be any length. Rows whose left digest has more than ``block_filters`` filters are compared block by
    block, distributed across the cluster.
    """
    is_long = coalesce(length(left) > block_filters * FILTER_BITS // 8, lit(False))
    short_rows = df.filter(~is_long).withColumns(
        {name: digest_similarity(left, right) for name, right in right_columns.items()}
    )
    join_key = array(*(md5(name) for name in (left, *right_columns.values()))).alias(
        "key"
    )
    right_digests = create_map(
        *(
            part
            for name, right in right_columns.items()
            for part in (lit(name), col(right))
        )
    )
    pairs = df.filter(is_long).select(
        join_key,
        col(left).alias("ours"),
        explode(right_digests).alias("name", "theirs"),
    )
    similarities = _blockwise_similarities(pairs, block_filters)
    similarities = aggregate(
        similarities, ["key"], found="map_from_entries(collect_list((name, likeness)))"
    )
    row = col("row")
    for name in right_columns:
        row = row.withField(name, col("found")[name])
    long_rows = (
        df.filter(is_long)
        .select(join_key, pack_row())
        .join(similarities.hint("merge"), "key", "left")
    )
    return short_rows.unionByName(long_rows.select(row.alias("row")).select("row.*"))


def fingerprint_documents(
    docs: DataFrame, ranks: np.ndarray | None = None
) -> DataFrame:
    """Add the similarity digest of each row's ``text`` as ``fingerprint``, fitting ``ranks`` on ``docs`` if omitted.

    Duplicate rows are preserved, and empty input gives empty output. An existing ``fingerprint`` column is replaced.
    """
    return docs.withColumn(
        "fingerprint",
        similarity_digest("text", fit_entropy_ranks(docs) if ranks is None else ranks),
    )
