"""CRC-32 feature hashing of unigrams and bigrams, using a head-tail vocabulary.

A few frequent n-grams, the *head*, make up most of any text, so their CRC states and buckets are precomputed and
broadcast. The remaining n-grams, the *tail*, are hashed on the fly; a bigram resumes from the CRC state of its first
word. Both paths assign the same bucket, so the head affects only performance.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ampatlas.llm import blocks
from ampatlas.llm.blocks import TextBlock
from ampatlas.llm.corpus import utf8_bytes
from ampatlas.operators.summaries import aggregate
from ampatlas.storage.scratch import stage_observed

NUM_BUCKETS = 10_000

# A head n-gram needs a relative frequency of at least 1 / HEAD_SIZE, which caps unigrams and bigrams at HEAD_SIZE each.
HEAD_SIZE = 2**17
_MAX_HEAD_WORD_BYTES = 64

# Byte lookup table: lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps everything else to zero.
_WORD_BYTES = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 0 for b in range(256)).lower(), np.uint8
)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts and return their dictionary-encoded words in order, plus the word count per text."""
    block = TextBlock.of(texts, b" ", b" ")
    data = _WORD_BYTES.take(block.data)
    in_word = data != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    words = TextBlock(
        data[in_word], blocks.sizes_to_offsets(boundaries[1::2] - boundaries[::2])
    ).to_arrow()
    return words.dictionary_encode(), np.diff(
        np.searchsorted(boundaries[::2], block.offsets)
    )


def _bigram_keys(word_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pack each pair of consecutive word IDs in a text into one key, which is negative if either ID is."""
    second_indices = np.flatnonzero(blocks.positions_in_runs(counts))
    return word_ids[second_indices - 1] << 32 | word_ids[second_indices]


def iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Split a task's batches into blocks and yield the texts in the first column of each."""
    return (block.column(0) for batch in batches for block in blocks.split_batch(batch))


@dataclass(frozen=True)
class HeadVocabulary:
    """Frequent ``words`` with their CRC ``states``, and frequent bigrams (sorted keys in ``pairs``) with buckets."""

    buckets: int
    max_words: int
    words: pa.Array
    states: np.ndarray
    pairs: np.ndarray
    pair_buckets: np.ndarray

    def broadcast(self, spark: SparkSession) -> Callable[[], "HeadVocabulary"]:
        """Broadcast the vocabulary and return a function that retrieves it inside a task."""
        broadcast_fields = spark.sparkContext.broadcast(vars(self))
        return lambda: HeadVocabulary(**broadcast_fields.value)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the head vocabulary, or -1 if it is absent."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)

    def direct_pair_buckets(
        self, keys: np.ndarray, words: pa.Array, states: np.ndarray
    ) -> np.ndarray:
        """Hash bigrams into buckets by resuming from the CRC state of the first word."""
        pairs = zip(
            states[keys >> 32].tolist(),
            words.take(keys & 0xFFFFFFFF).to_numpy(False),
            strict=True,
        )
        return (
            np.fromiter(
                (zlib.crc32(b" " + word, state) for state, word in pairs), np.int64
            )
            % self.buckets
        )

    def _pair_buckets(
        self,
        keys: np.ndarray,
        words: pa.Array,
        head_ids: np.ndarray,
        states: np.ndarray,
    ) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        head_keys = (
            head_ids[unique_keys >> 32] << 32 | head_ids[unique_keys & 0xFFFFFFFF]
        )
        in_head = np.isin(head_keys, self.pairs)
        bucket_ids = np.empty(len(unique_keys), np.int64)
        bucket_ids[in_head] = self.pair_buckets[
            np.searchsorted(self.pairs, head_keys[in_head])
        ]
        bucket_ids[~in_head] = self.direct_pair_buckets(
            unique_keys[~in_head], words, states
        )
        return bucket_ids[inverse]

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ordered bucket IDs and the feature count per text, for unigrams and then for bigrams if enabled."""
        encoded, counts = split_words(texts)
        words = encoded.dictionary
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        head_ids = self.places(words)
        states = np.empty(len(words), np.int64)
        states[head_ids >= 0] = self.states[head_ids[head_ids >= 0]]
        states[head_ids < 0] = np.fromiter(
            map(zlib.crc32, words.filter(head_ids < 0).to_numpy(False)), np.int64
        )
        yield (states % self.buckets)[word_ids], counts
        if self.max_words == 2:
            yield self._pair_buckets(
                _bigram_keys(word_ids, counts), words, head_ids, states
            ), np.maximum(counts - 1, 0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_blocks(batches):
        encoded, _ = split_words(texts)
        words = encoded.dictionary.cast(pa.binary())
        word_counts = pa.record_batch(
            {"key": words, "count": np.bincount(encoded.indices.to_numpy())}
        )
        yield word_counts.filter(
            pc.less_equal(pc.binary_length(words), _MAX_HEAD_WORD_BYTES)
        )


def _frequent_keys(counts: DataFrame, head_size: int) -> DataFrame:
    """Drop keys that occur only once and return those with at least ``1 / head_size`` of the remaining count."""
    totals, metrics = stage_observed(
        aggregate(counts, ["key"], uses="sum(count)").filter("uses > 1"),
        uses="sum(uses)",
    )
    return totals.filter(
        f"double(uses) * {head_size} >= {metrics['uses'] or 0}"
    ).select("key")


def fit_head_vocabulary(
    docs: DataFrame,
    max_words: int = 2,
    buckets: int = NUM_BUCKETS,
    head_size: int = HEAD_SIZE,
) -> HeadVocabulary:
    """Build the head vocabulary. Only bigrams of frequent words are counted, since no others can be frequent."""
    if max_words not in (1, 2):
        raise ValueError("a feature has one or two words")
    texts = docs.select(utf8_bytes())
    empty = np.empty(0, np.int64)
    frequent = _frequent_keys(
        texts.mapInArrow(_count_words, "key binary, count bigint"), head_size
    )
    words, states = frequent.selectExpr("key", "crc32(key)").toArrow().columns
    words = words.combine_chunks().cast(pa.large_binary())
    states = states.to_numpy()
    head = HeadVocabulary(buckets, max_words, words, states, empty, empty)
    if max_words == 1:
        return head
    get_head = head.broadcast(docs.sparkSession)

    def extract_head_bigrams(block: pa.Array) -> np.ndarray:
        encoded, counts = split_words(block)
        keys = _bigram_keys(
            get_head().places(encoded.dictionary)[encoded.indices.to_numpy()], counts
        )
        return keys[keys >= 0]

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return blocks.count_keys(map(extract_head_bigrams, iter_text_blocks(batches)))

    frequent = _frequent_keys(
        texts.mapInArrow(count_bigrams, "key bigint, count bigint"), head_size
    )
    bigrams = np.sort(frequent.toArrow()["key"].to_numpy())
    return replace(
        head,
        pairs=bigrams,
        pair_buckets=head.direct_pair_buckets(bigrams, words, states),
    )


def count_bucket_features(docs: DataFrame, head: HeadVocabulary) -> np.ndarray:
    """Count the features per bucket across all texts. Each task pre-aggregates to at most one row per bucket."""
    get_head = head.broadcast(docs.sparkSession)
    buckets = head.buckets

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for texts in iter_text_blocks(batches):
            for bucket_ids, _ in get_head().features(texts):
                counts += np.bincount(bucket_ids, minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(utf8_bytes()).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    nonzero = aggregate(partial_counts, ["bucket"], total="sum(count)").toArrow()
    totals = np.zeros(buckets, np.int64)
    totals[nonzero["bucket"].to_numpy()] = nonzero["total"].to_numpy()
    return totals
