"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its characteristic byte n-grams. All filters share the same hash functions and
each slot stores one bit per language, so the AND of an n-gram's slots is a bitmask of the languages that contain
it. The predicted language is the one with the most hits over a text, after correcting for false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from ampatlas.llm import blocks
from ampatlas.llm.corpus import sanitize_text
from ampatlas.storage.scratch import stage

UNDETERMINED = "und"
MAX_LANGUAGES = 512

NGRAM_BYTES = 4
SLOT_BITS = 19
NUM_HASHES = 3


@dataclass(frozen=True)
class LanguageFilters:
    """``slices[i // 8, slot]`` holds the bit for language ``i``. Languages are sorted by descending training size."""

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray


def _extract_ngrams(data: np.ndarray) -> np.ndarray:
    return (
        blocks.uint64_windows(data)[: len(data) - NGRAM_BYTES + 1]
        & 256**NGRAM_BYTES - 1
    )


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    hashes = blocks.splitmix64(ngrams).view(np.int64)
    return [
        hashes >> probe * slot_bits & 2**slot_bits - 1 for probe in range(NUM_HASHES)
    ]


def _informative_mask(block: blocks.TextBlock) -> np.ndarray:
    """Return a mask of the n-grams that lie within a single text and are not all spaces."""
    return block.whole_windows(NGRAM_BYTES) & blocks.sliding_extreme(
        np.maximum, block.data != blocks.SPACE, NGRAM_BYTES
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def get_informative_ngrams(rows: pa.RecordBatch) -> np.ndarray:
        block = blocks.normalize_texts(rows["text"])
        return blocks.map_windows(_extract_ngrams, block.data, NGRAM_BYTES)[
            _informative_mask(block)
        ]

    for batch in batches:
        for lang in batch["lang"].unique():
            for counts in blocks.count_keys(
                map(
                    get_informative_ngrams,
                    blocks.split_batch(batch.filter(pc.equal(batch["lang"], lang))),
                )
            ):
                yield counts.append_column("lang", pa.repeat(lang, len(counts)))


def fit_filters(
    examples: DataFrame,
    min_rate: float = 1e-5,
    min_ratio: float = 0.25,
    slot_bits: int = SLOT_BITS,
) -> LanguageFilters:
    """Build the Bloom filters from the full ``text`` of every row with a non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_rate``, which bounds
    the number of entries, and at least ``min_ratio`` times its frequency in any other language. Without the second
    condition, quotations and mislabelled rows in a large corpus would add every n-gram to every filter.

    The filters are sent to every task, so their size is capped: more than ``MAX_LANGUAGES`` languages raise an error.
    """
    if not 3 <= slot_bits <= 64 // NUM_HASHES:
        raise ValueError(f"slot_bits must be between 3 and {64 // NUM_HASHES}")
    texts = examples.filter("lang IS NOT NULL").select(
        sanitize_text().alias("text"), "lang"
    )
    counts = texts.mapInArrow(_count_ngrams, "key bigint, count bigint, lang string")
    counts = stage(
        counts.groupBy("lang", col("key").alias("gram")).agg(
            F.sum("count").alias("count")
        )
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    languages = [
        row.lang
        for row in totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the filters hold at most {MAX_LANGUAGES} languages")

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(2**slot_bits, bool)
        bits[
            np.concatenate(
                _hash_to_slots(ngrams["gram"].to_numpy().view(np.uint64), slot_bits)
            )
        ] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    packed_filters = (
        counts.join(broadcast(totals), "lang")
        .selectExpr("lang", "gram", "count / total AS rate")
        .filter(col("rate") >= min_rate)
        .selectExpr("*", "rate / max(rate) OVER (PARTITION BY gram) AS ratio")
        .filter(col("ratio") >= min_ratio)
        .groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
    )
    slices = np.zeros((-(-len(languages) // 8), 2**slot_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang, packed in packed_filters.collect():
        lang_index, bits = languages.index(lang), np.unpackbits(
            np.frombuffer(packed, np.uint8)
        )
        slices[lang_index // 8] |= bits << lang_index % 8
        fill_ratios[lang_index] = bits.mean()
    return LanguageFilters(languages, slices, fill_ratios**NUM_HASHES)


def corrected_hits(texts: pa.Array, filters: LanguageFilters) -> np.ndarray:
    """Return an unbiased estimate of the number of matching n-grams for each text and language."""
    block = blocks.normalize_texts(texts)
    slot_bits = filters.slices.shape[1].bit_length() - 1

    def probe_filters(data: np.ndarray) -> np.ndarray:
        slot_masks = [
            filters.slices.take(slots, axis=1)
            for slots in _hash_to_slots(_extract_ngrams(data), slot_bits)
        ]
        return np.bitwise_and.reduce(slot_masks).T

    informative = _informative_mask(block)
    ngram_counts = blocks.sum_runs(
        informative[block.whole_windows(NGRAM_BYTES)],
        block.window_counts(NGRAM_BYTES),
        np.int64,
    )
    masks = [
        byte_slice[informative]
        for byte_slice in blocks.map_windows(probe_filters, block.data, NGRAM_BYTES).T
    ]
    hits = np.zeros((len(block), len(filters.languages)))
    for lang_index in range(len(filters.languages)):
        hits[:, lang_index] = blocks.sum_runs(
            masks[lang_index // 8] >> lang_index % 8 & 1, ngram_counts, np.int64
        )
    fp_rates = filters.false_positive_rates
    return (hits - np.outer(ngram_counts, fp_rates)) / np.maximum(1 - fp_rates, 1e-9)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, that language's fraction of all hits, using only each row's full ``text``.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if no language was
    learned. Ties, including at zero hits, go to the language with the most training text. Duplicate rows are
    preserved, and empty input gives empty output. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """

    def predict(texts: pa.Array) -> list:
        if not filters.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        hits = np.maximum(corrected_hits(texts, filters), 0).round(6)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(filters.languages).take(hits.argmax(axis=1))
        scores = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, scores, 0.0),
        ]

    return docs.withColumns(
        blocks.map_blocks_to_columns(
            predict, "lang_pred string, score double", sanitize_text()
        )
    )
