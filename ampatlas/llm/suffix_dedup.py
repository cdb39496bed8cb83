"""Exact substring deduplication of long passages, using a distributed suffix array (Lee et al., 2022).

Only the first ``length`` bytes of a suffix, its *window*, are compared. A window's *anchor* is its minimizer: the
minimum hash of its fixed-width substrings. Equal windows have the same anchor, so the suffix array can be
partitioned into buckets by anchor. Consecutive windows usually share an anchor and are shuffled as one *piece* of text.

1. Split every text into pieces, staging only their hashes and positions.
2. Drop pieces whose anchor occurs nowhere else, as they cannot contain a repeat. Deduplicate and count the rest.
3. Shuffle the bytes of the remaining pieces to their buckets, where deep-shallow sorting groups equal windows.
4. Join each piece's repeated range back to every occurrence of that piece.

Steps 3 and 4 run as one plan and share one shuffle of the texts. Nothing that grows with the corpus is broadcast.
One search can handle several lengths: anchors come from the shortest, and ties are refined at each longer length.

A common line that appears in many different contexts causes skew: one anchor gets more distinct pieces than a task
can sort. These pieces are searched recursively, with anchors from longer substrings that include the context. If
needed, a third level hashes the whole window, so all windows of an anchor are equal and few distinct pieces remain.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline_outer,
    lag,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from ampatlas.llm import blocks
from ampatlas.llm.blocks import TextBlock
from ampatlas.llm.corpus import ROW_KEY, row_key, utf8_bytes
from ampatlas.llm.deep_shallow import rank_suffixes
from ampatlas.operators.joins import fits_broadcast, lookup_join, estimate_row_bytes
from ampatlas.operators.ranking import top_n_per_group
from ampatlas.storage.scratch import stage, stage_observed

MIN_MATCH_BYTES = 400

# A passage with this many words counts as long regardless of its size in bytes. It is detected if its words average
# at least four bytes, including the space.
PASSAGE_WORDS = 51
PASSAGE_MATCH_BYTES = 200

# Target number of suffixes per sort bucket, and the per-anchor limit above which an anchor is treated as skewed.
BUCKET_SUFFIXES = 50_000
MAX_ANCHOR_SUFFIXES = 500_000

_MAX_LEVEL = 2
_PIECE_KEY = ["anchor", "digest"]
_PIECES_SCHEMA = "pieces array<struct<anchor bigint, digest bigint, start int, windows int, size int, periodic boolean>>"
_RANGES_SCHEMA = (
    "anchor bigint, digest bigint, length bigint, first bigint, last bigint"
)
_SPANS_SCHEMA = "array<struct<start bigint, end bigint>>"


def _anchor_width(length: int, level: int) -> int:
    """Return the anchor substring width in bytes: by level, up to 1/3, 7/8 or all of the window, but at least 8."""
    base_width = 2 ** ((length // 3).bit_length() - 1)
    return max((base_width, length - length // 8, length)[level], 8)


def _anchors(data: np.ndarray, length: int, width: int) -> np.ndarray:
    """Compute each window's anchor. The lowest bit is set if the window starts with the minimum-hash substring."""
    hashes = blocks.splitmix64(blocks.uint64_windows(data)[:-7].copy())
    n_hashed = 8
    while step := min(n_hashed, width - n_hashed):
        hashes = (
            hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * n_hashed)
            + hashes[step:]
        )
        n_hashed = n_hashed + step
    min_hashes = blocks.sliding_extreme(np.minimum, hashes, length - width + 1)
    return (min_hashes << 1 | (hashes[: len(min_hashes)] == min_hashes)).view(np.int64)


def _split_into_pieces(
    texts: pa.Array, length: int, depth: int, width: int
) -> list[pa.Array]:
    """Split each text into runs of at most ``length`` same-anchor windows, each window extended to ``depth`` bytes."""
    block = TextBlock.of(texts)
    compute_anchors = partial(_anchors, length=length, width=width)
    flagged_anchors = blocks.map_windows(compute_anchors, block.data, length)[
        block.whole_windows(length)
    ]
    anchors = flagged_anchors >> 1
    text_starts = blocks.sizes_to_offsets(block.window_counts(length))
    run_bounds = np.union1d(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, text_starts
    )
    pieces_per_run = -(-np.diff(run_bounds) // length)
    first_idx = np.repeat(
        run_bounds[:-1], pieces_per_run
    ) + length * blocks.positions_in_runs(pieces_per_run)
    n_windows = np.diff(first_idx, append=len(anchors))
    # Two windows of one piece can be equal only if the anchor persists after its original substring leaves the window.
    recurrences = blocks.sum_runs(flagged_anchors & 1, n_windows, np.int64) - (
        flagged_anchors[first_idx + n_windows - 1] & 1
    )

    text_idx = np.searchsorted(text_starts, first_idx, "right") - 1
    starts = first_idx - text_starts[text_idx]
    data = memoryview(block.data)
    sizes = np.minimum(n_windows + depth - 1, np.diff(block.offsets)[text_idx] - starts)
    spans = zip(
        (block.offsets[text_idx] + starts).tolist(),
        sizes.tolist(),
        n_windows.tolist(),
        strict=True,
    )
    digests = np.fromiter(
        (xxh3_64_intdigest(data[pos : pos + size], seed) for pos, size, seed in spans),
        np.uint64,
    )
    pieces = pa.StructArray.from_arrays(
        [
            anchors[first_idx],
            digests.view(np.int64),
            starts,
            n_windows,
            sizes,
            recurrences > 0,
        ],
        [*_PIECE_KEY, "start", "windows", "size", "periodic"],
    )
    return [blocks.to_list_array(pieces, np.bincount(text_idx, minlength=len(block)))]


def _pieces(lengths: Sequence[int], level: int) -> Column:
    """Build a column that splits ``text`` into pieces. At level 0, a single split covers all lengths.

    At deeper levels the text is a skewed piece, whose ``windows`` are split once per length. The new anchors hash in
    the parent anchor and the length, so a window never matches itself across splits and all splits can share a search.
    """

    def split_text(text: Column, length: int, depth: int) -> Column:
        splitter = partial(
            _split_into_pieces,
            length=length,
            depth=depth,
            width=_anchor_width(length, level),
        )
        return blocks.map_blocks_to_columns(splitter, _PIECES_SCHEMA, text)["pieces"]

    def split_skewed_piece(length: int) -> Column:
        pieces = split_text(
            substring(utf8_bytes(), 1, col("windows") + length - 1), length, length
        )
        return transform(
            pieces,
            lambda p: p.withField(
                "anchor", xxhash64(ROW_KEY[0], lit(length), p.anchor)
            ),
        )

    return (
        concat(*map(split_skewed_piece, lengths))
        if level
        else split_text(utf8_bytes(), lengths[0], lengths[-1])
    )


def _candidates(rows: DataFrame, lengths: Sequence[int], level: int) -> DataFrame:
    """Return every occurrence of a piece that shares its anchor with another piece or may have an internal repeat."""
    keyed = rows.select(*ROW_KEY, _pieces(lengths, level).alias("pieces"))
    pieces = stage(
        keyed.select(*ROW_KEY, inline_outer("pieces")).filter("anchor IS NOT NULL")
    )
    anchor_counts = pieces.groupBy("anchor").agg(
        expr("sum(if(periodic, 2, 1)) AS uses")
    )
    shared_anchors = anchor_counts.filter("uses > 1").select("anchor")
    return stage(
        lookup_join(
            pieces,
            shared_anchors,
            ["anchor"],
            ROW_KEY,
            "left_semi",
            lookup_bytes=math.inf,
        )
    )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    return top_n_per_group(rows.repartition(*ROW_KEY), ROW_KEY, ROW_KEY).drop("rank")


def _with_bytes(texts: DataFrame, distinct_pieces: DataFrame) -> DataFrame:
    """Extract the ``bytes`` of each distinct piece from its representative text."""

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in blocks.split_batch(batch)):
            block = TextBlock.of(rows["text"])
            pieces = pa.RecordBatch.from_struct_array(rows["wanted"].flatten())
            starts = (
                np.repeat(block.offsets[:-1], rows["wanted"].value_lengths())
                + pieces["start"].to_numpy()
            )
            ends, data = starts + pieces["size"].to_numpy(), block.data.tobytes()
            piece_bytes = [
                data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
            ]
            yield pieces.drop_columns(["start", "size"]).append_column(
                "bytes", pa.array(piece_bytes, pa.binary())
            )

    piece = struct(*_PIECE_KEY, "copies", "windows", "start", "size")
    pieces_by_text = distinct_pieces.groupBy(*ROW_KEY).agg(
        collect_list(piece).alias("wanted")
    )
    joined = texts.join(pieces_by_text.hint("merge"), ROW_KEY).select(
        utf8_bytes().alias("text"), "wanted"
    )
    return joined.mapInArrow(
        extract_bytes,
        "anchor bigint, digest bigint, copies bigint, windows int, bytes binary",
    )


def _find_bucket_repeats(pieces: pa.Table, lengths: Sequence[int]) -> pa.Table:
    """Find each piece's ``first`` and ``last`` repeated window per length, if any.

    The two windows are close enough to overlap, so they cover a contiguous range.
    """
    pieces = pieces.sort_by("anchor")
    block = TextBlock.of(pieces["bytes"].combine_chunks())
    anchors = pieces["anchor"].to_numpy()
    n_windows = pieces["windows"].to_numpy()
    copies = pieces["copies"].to_numpy()
    piece_idx = np.repeat(np.arange(len(block)), n_windows)
    positions = blocks.positions_in_runs(n_windows)
    ranks = np.searchsorted(anchors, anchors)[piece_idx]
    sorted_bytes = 0
    ranges = []
    for length in lengths:
        in_bounds = positions + length <= np.diff(block.offsets)[piece_idx]
        piece_idx = piece_idx[in_bounds]
        positions = positions[in_bounds]
        ranks = ranks[in_bounds]
        if len(piece_idx):
            ties = blocks.sizes_to_offsets(np.bincount(ranks))[ranks]
            prefix_len = min(sorted_bytes, length - 8)
            ranks = rank_suffixes(
                block.data,
                block.offsets[piece_idx] + positions + prefix_len,
                length - prefix_len,
                ties,
            )
        repeated = np.bincount(ranks, copies[piece_idx])[ranks] > 1
        piece_idx = piece_idx[repeated]
        positions = positions[repeated]
        ranks = ranks[repeated]
        sorted_bytes = length
        matched_idx, first_idx, counts = np.unique(
            piece_idx, return_index=True, return_counts=True
        )
        bounds = {
            "length": np.full(len(matched_idx), length),
            "first": positions[first_idx],
            "last": positions[first_idx + counts - 1],
        }
        ranges.append(
            pa.table(
                {name: pieces[name].take(matched_idx) for name in _PIECE_KEY} | bounds
            )
        )
    return pa.concat_tables(ranges)


def _sorted_stretches(
    pieces: DataFrame, suffixes: int, lengths: Sequence[int]
) -> DataFrame:
    n_buckets = max(math.ceil(suffixes / BUCKET_SUFFIXES), 1)
    bucketed = pieces.withColumn(
        "bucket", pmod(xxhash64("anchor"), lit(n_buckets))
    ).groupBy("bucket")
    return bucketed.applyInArrow(
        lambda bucket: _find_bucket_repeats(bucket, lengths), _RANGES_SCHEMA
    )


def _skewed_anchor_ranges(
    rows: DataFrame,
    crowded: DataFrame,
    lengths: Sequence[int],
    max_anchor_suffixes: int,
    level: int,
) -> DataFrame:
    """Find the repeated ranges of pieces with skewed anchors by searching them at the next ``level``.

    Equal windows have the same anchor, so every match for a window in a skewed piece is also in a skewed piece.
    """
    row_keys, stats = stage_observed(crowded.select(*ROW_KEY).distinct())
    if fits_broadcast(rows.sparkSession, stats["rows"] * estimate_row_bytes(row_keys)):
        rows = rows.join(broadcast(row_keys), ROW_KEY, "left_semi")
    pieces = stage(_with_bytes(_deduplicate_texts(rows), crowded))
    # Cap at two rows per piece, which is enough to detect it as a repeat.
    pieces = pieces.selectExpr("*", "explode(sequence(1L, least(copies, 2)))")
    texts = pieces.selectExpr(*_PIECE_KEY, "windows", "string(bytes)").toDF(
        *ROW_KEY, "windows", "text"
    )
    spans = _repeated_spans(texts, lengths, max_anchor_suffixes, level).groupBy(
        *ROW_KEY, "length"
    )
    return spans.agg(F.min("start"), F.max("end") - col("length")).toDF(
        *_PIECE_KEY, "length", "first", "last"
    )


def _repeated_ranges(
    rows: DataFrame,
    candidates: DataFrame,
    lengths: Sequence[int],
    max_anchor_suffixes: int,
    level: int,
) -> DataFrame:
    representative = F.min(struct(*ROW_KEY, "start", "windows", "size")).alias("chosen")
    pieces = candidates.groupBy(*_PIECE_KEY).agg(
        count("*").alias("copies"), representative
    )
    pieces, stats = stage_observed(
        pieces.select(*_PIECE_KEY, "copies", "chosen.*"), suffixes="sum(windows)"
    )
    loads = pieces.groupBy("anchor").agg(F.sum("windows").alias("load"))
    loads, skew_stats = stage_observed(
        loads.filter(col("load") > max_anchor_suffixes), suffixes="sum(load)"
    )
    if not skew_stats["rows"] or level == _MAX_LEVEL:
        return _sorted_stretches(
            _with_bytes(_deduplicate_texts(rows), pieces),
            stats["suffixes"] or 0,
            lengths,
        )

    with_load = lookup_join(
        pieces,
        loads,
        ["anchor"],
        ["digest"],
        "left",
        skew_stats["rows"] * estimate_row_bytes(loads),
    )
    non_skewed = _with_bytes(_deduplicate_texts(rows), with_load.filter("load IS NULL"))
    skewed_ranges = _skewed_anchor_ranges(
        rows,
        with_load.filter("load IS NOT NULL"),
        lengths,
        max_anchor_suffixes,
        level + 1,
    )
    return _sorted_stretches(
        non_skewed, stats["suffixes"] - skew_stats["suffixes"], lengths
    ).union(skewed_ranges)


def _repeated_spans(
    rows: DataFrame, lengths: Sequence[int], max_anchor_suffixes: int, level: int = 0
) -> DataFrame:
    """Return the repeated byte span (``start`` to ``end``) of each piece of a keyed ``text``, per ``length``."""
    candidates = _candidates(rows, lengths, level)
    ranges = _repeated_ranges(rows, candidates, lengths, max_anchor_suffixes, level)
    spans = lookup_join(candidates, ranges, _PIECE_KEY, ROW_KEY, lookup_bytes=math.inf)
    return spans.selectExpr(
        *ROW_KEY, "length", "start + first AS start", "start + last + length AS end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document and match length into a sorted ``repeats`` array."""
    window = Window.partitionBy(*ROW_KEY).orderBy("length", "start")
    # Spans come from successive pieces, so a later start implies a later end.
    is_run_start = coalesce(col("start") > lag("end").over(window), lit(True))
    with_run_id = spans.withColumn("opens", is_run_start.cast("int")).withColumn(
        "run", F.sum("opens").over(window)
    )
    runs = with_run_id.groupBy(*ROW_KEY, "length", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(struct("length", "start", "end"))).alias("repeats")
    )


def _remaining_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, removed_spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        bounds = [
            0,
            *(
                offset
                for span in removed_spans
                for offset in (span["start"], span["end"])
            ),
            len(text),
        ]
        yield [
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]


def _remaining_bytes(texts: pa.Array, spans: pa.Array) -> list[list[bytes]]:
    return [[b"".join(parts) for parts in _remaining_parts(texts, spans)]]


def _remaining_text(texts: pa.Array, spans: pa.Array) -> list[list[str]]:
    return [
        [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _remaining_parts(texts, spans)
        ]
    ]


def _filter_long_spans(
    texts: pa.Array, spans: pa.Array, min_words: int, min_bytes: int
) -> pa.Array:
    def is_long(passage: bytes) -> bool:
        return len(passage) >= min_bytes or len(passage.split()) >= min_words

    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            [s for s in runs if is_long(text[s["start"] : s["end"]])]
            for text, runs in pairs
        ],
        spans.type,
    )


def _find_repeats(
    docs: DataFrame,
    lengths: Sequence[int],
    max_anchor_suffixes: int = MAX_ANCHOR_SUFFIXES,
) -> DataFrame:
    """Return each input ``row`` with its ``repeats``: the maximal byte spans of repeated windows, per length."""
    lengths = sorted(set(lengths))
    if lengths[0] < 8:
        raise ValueError("a repeat has at least 8 bytes")
    keyed = docs.select(*row_key(), "text")
    texts = _deduplicate_texts(keyed)
    spans = _repeated_spans(keyed, lengths, max_anchor_suffixes)
    metadata = docs.select(
        *row_key(), struct("*").withField("text", lit("")).alias("row")
    )
    rows = texts.join(_merge_spans(spans).hint("merge"), ROW_KEY, "left").join(
        metadata.hint("merge"), ROW_KEY
    )
    return rows.select(
        col("row").withField("text", col("text")).alias("row"), "repeats"
    )


def _repeat_spans_column(length: int) -> Column:
    return expr(
        f"coalesce(transform(filter(repeats, r -> r.length = {length}), r -> (r.start, r.end)), array())"
    )


def _restore_rows(found: DataFrame, columns: dict[str, Column]) -> DataFrame:
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return found.select(row.alias("row")).select("row.*")


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_MATCH_BYTES,
    max_anchor_suffixes: int = MAX_ANCHOR_SUFFIXES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Adds ``removed_spans``, the maximal removed ranges as byte offsets ``start`` to ``end`` (exclusive),
    ``kept_bytes``, and ``kept_text``, which also drops characters split by a span boundary. Existing columns with
    the same names are replaced.

    All occurrences are removed, including overlapping ones within a text, and matches never cross text boundaries.
    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Duplicate rows count as repeats,
    with or without an id. Empty input gives empty output. ``max_anchor_suffixes`` affects only the execution plan.
    """
    inputs = utf8_bytes("row.text"), _repeat_spans_column(length)
    return _restore_rows(
        _find_repeats(docs, [length], max_anchor_suffixes),
        {"removed_spans": _repeat_spans_column(length)}
        | blocks.map_blocks_to_columns(_remaining_bytes, "kept_bytes binary", *inputs)
        | blocks.map_blocks_to_columns(_remaining_text, "kept_text string", *inputs),
    )


def remove_long_passages(
    docs: DataFrame,
    min_words: int = PASSAGE_WORDS,
    min_bytes: int = MIN_MATCH_BYTES,
    length: int = PASSAGE_MATCH_BYTES,
) -> DataFrame:
    """Remove repeated passages of at least ``min_words`` words or ``min_bytes`` bytes.

    Fifty English words are only about 300 bytes, so a byte threshold alone either misses them or also removes
    short notices and quotations. This finds repeats of ``length`` bytes and removes only the long merged spans.
    Adds ``removed_spans`` and ``kept_text``. See ``remove_repeats`` for these columns and for edge cases.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> list:
        long_spans = _filter_long_spans(texts, spans, min_words, min_bytes)
        return [long_spans, *_remaining_text(texts, long_spans)]

    inputs = utf8_bytes("row.text"), _repeat_spans_column(length)
    columns = blocks.map_blocks_to_columns(
        remove_spans, f"removed_spans {_SPANS_SCHEMA}, kept_text string", *inputs
    )
    return _restore_rows(_find_repeats(docs, [length]), columns)


def remove_repeats_and_mark_passages(
    docs: DataFrame,
    length: int = MIN_MATCH_BYTES,
    min_words: int = PASSAGE_WORDS,
    passage_match_bytes: int = PASSAGE_MATCH_BYTES,
    max_anchor_suffixes: int = MAX_ANCHOR_SUFFIXES,
) -> DataFrame:
    """Run repeat removal and long-passage removal on one suffix array, to show what a byte threshold alone misses.

    ``removed_spans``, ``kept_bytes`` and edge-case handling match ``remove_repeats``. ``passage_spans`` holds the
    spans that ``remove_long_passages`` would remove, and ``text_without_passages`` holds the remaining text.
    """

    def remove_spans(
        texts: pa.Array, repeat_spans: pa.Array, candidate_spans: pa.Array
    ) -> list:
        passage_spans = _filter_long_spans(texts, candidate_spans, min_words, length)
        return [
            *_remaining_bytes(texts, repeat_spans),
            passage_spans,
            *_remaining_text(texts, passage_spans),
        ]

    inputs = (
        utf8_bytes("row.text"),
        _repeat_spans_column(length),
        _repeat_spans_column(passage_match_bytes),
    )
    schema = f"kept_bytes binary, passage_spans {_SPANS_SCHEMA}, text_without_passages string"
    columns = blocks.map_blocks_to_columns(remove_spans, schema, *inputs)
    with_repeats = _find_repeats(
        docs, [length, passage_match_bytes], max_anchor_suffixes
    )
    return _restore_rows(
        with_repeats, {"removed_spans": _repeat_spans_column(length)} | columns
    )
