"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its words and stems, and a noisy-OR combines the sentence scores, so
a single insult is not diluted by a long, harmless text. Labels are document-level only. Fitting the noisy-OR
attributes them to individual sentences, and the same scores identify the offending sentences at inference time.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    shiftright,
    sqrt,
    xxhash64,
)

from ampatlas.llm import blocks
from ampatlas.llm.blocks import TextBlock
from ampatlas.llm.corpus import sanitize_text, pack_row
from ampatlas.operators.joins import lookup_join, estimate_row_bytes
from ampatlas.storage.scratch import stage, stage_observed

MAX_EXAMPLES = 50_000
MAX_FEATURES = 2**20
MAX_OCCURRENCES = 3_000_000
THRESHOLD = 0.5

_STEM_BYTES = (4, 6)
# Tokens over this byte length, or with a UTF-8 lead byte this high or higher, may span several words in an unspaced script.
_WORD_BYTES = 16
_UNSPACED_LEAD_BYTE = 0xE0
_FINGERPRINT_BITS = 22
# The ideographic full stop, and the full-width exclamation and question marks.
_FULLWIDTH_TERMINATORS = [int.from_bytes(char.encode(), "little") for char in "。！？"]

# MinHash signature length and shingle size for near-duplicate detection.
_NUM_MINHASHES = 8
_SHINGLE_WORDS = 5

# Feature selection thresholds: the z-score of a feature's association with toxic documents, and the ratio of its
# frequency in toxic documents to that in non-toxic ones.
_MIN_ASSOCIATION = 3
_MIN_LIFT = 5

_BIAS = -2.0
_REGULARIZATION = 2.0
# A false negative costs twice as much as a false positive.
_FALSE_NEGATIVE_COST = 2.0
# Cap the leak so that unexplained labels never cause a document to be flagged without sentence-level evidence.
_MAX_LEAK = 0.25
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class FeatureTable:
    """A bounded-size hashed representation of any number of selected features.

    A feature's slot is its hash modulo ``size``, and features in the same slot share a weight. The hash's top bits must
    also match a fingerprint in ``guards``, which filters out harmless words that collide with a toxic slot.
    """

    size: int
    slots: np.ndarray
    guards: np.ndarray

    def __len__(self) -> int:
        return len(self.slots)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that match selected features, and each match's index in ``slots``."""
        slot_idx = (
            pc.index_in(hashes % self.size, pa.array(self.slots, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        match_idx = np.flatnonzero(slot_idx >= 0)
        match_idx = match_idx[
            np.isin(hashes[match_idx] >> 64 - _FINGERPRINT_BITS, self.guards)
        ]
        return match_idx, slot_idx[match_idx]


@dataclass(frozen=True)
class ToxicityModel:
    """Selected ``features``, their weights, and the noisy-OR ``leak``: the baseline hazard not due to any sentence."""

    features: FeatureTable
    weights: np.ndarray
    leak: float


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning a flat array of sentences and the sentence count per text.

    A sentence ends at a newline, or at a full stop, exclamation mark or question mark followed by whitespace.
    """
    block = TextBlock.of(texts)
    data = block.data
    punctuation_ends = (
        np.flatnonzero((data == ord(".")) | (data == ord("!")) | (data == ord("?"))) + 1
    )
    wide_starts = np.flatnonzero(data >= 0xE3)
    boundaries = [
        block.offsets,
        np.flatnonzero(data == ord("\n")) + 1,
        punctuation_ends[data.take(punctuation_ends, mode="clip") <= blocks.SPACE],
        wide_starts[
            np.isin(
                blocks.uint64_windows(data)[wide_starts] & 0xFFFFFF,
                _FULLWIDTH_TERMINATORS,
            )
        ]
        + 3,
    ]
    offsets = np.unique(np.concatenate(boundaries))
    sentences = TextBlock(data, offsets).to_arrow().view(pa.large_string())
    return sentences, np.diff(np.searchsorted(offsets, block.offsets))


class _Words:
    """Texts tokenized into runs of letters. ``owners`` holds the index of each token's source text."""

    def __init__(self, texts: pa.Array):
        block = blocks.normalize_texts(texts)
        self._data = block.data
        self._eights = blocks.uint64_windows(block.data)
        self._starts, ends = (
            (np.flatnonzero(np.diff(block.data == blocks.SPACE)) + 1).reshape(-1, 2).T
        )
        self._sizes = ends - self._starts
        self.owners = np.repeat(
            np.arange(len(block)), np.diff(np.searchsorted(self._starts, block.offsets))
        )

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word. The first and last eight bytes fully cover most words."""
        starts = self._starts
        sizes = self._sizes.astype(np.uint64)
        unused_bits = 8 * (8 - np.minimum(sizes, 8))
        prefixes = self._eights[starts]
        suffixes = self._eights[starts + np.maximum(self._sizes - 8, 0)]
        hashes = (
            blocks.splitmix64(blocks.splitmix64(prefixes << unused_bits) + sizes)
            ^ suffixes << unused_bits
        )
        long_idx = np.flatnonzero(sizes > 16)
        offsets = blocks.positions_in_runs(window_counts := self._sizes[long_idx] - 8)
        window_hashes = blocks.splitmix64(
            self._eights[np.repeat(starts[long_idx], window_counts) + offsets]
        ) + offsets.astype(np.uint64)
        hashes[long_idx] += blocks.sum_runs(
            blocks.splitmix64(window_hashes), window_counts, np.uint64
        )
        return hashes

    def stems(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield fixed-length word prefixes and their text indices. In unspaced tokens, every letter starts a prefix."""
        is_unspaced = self._sizes > _WORD_BYTES
        is_unspaced[
            np.searchsorted(
                self._starts, np.flatnonzero(self._data >= _UNSPACED_LEAD_BYTE), "right"
            )
            - 1
        ] = True
        word_idx = np.repeat(np.flatnonzero(is_unspaced), self._sizes[is_unspaced] - 1)
        inner_offsets = (
            self._starts[word_idx]
            + blocks.positions_in_runs(self._sizes[is_unspaced] - 1)
            + 1
        )
        is_char_start = self._data[inner_offsets] & 0xC0 != 0x80
        word_idx = word_idx[is_char_start]
        inner_offsets = inner_offsets[is_char_start]
        prefixes = self._eights[np.append(self._starts, inner_offsets)]
        text_idx = np.append(self.owners, self.owners[word_idx])
        remaining_bytes = np.append(
            self._sizes, self._starts[word_idx] + self._sizes[word_idx] - inner_offsets
        )
        return (
            (
                prefixes[remaining_bytes >= size] & 256**size - 1,
                text_idx[remaining_bytes >= size],
            )
            for size in _STEM_BYTES
        )


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems, and the source text index of each."""
    words = _Words(texts)
    hashes, text_idx = map(
        np.concatenate, zip((words.hashes(), words.owners), *words.stems(), strict=True)
    )
    return blocks.splitmix64(hashes).view(np.int64), text_idx


def _find_occurrences(
    sentences: pa.Array, features: FeatureTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and feature index of each feature occurrence, sorted by sentence."""
    hashes, sentence_idx = _hash_features(sentences)
    (match_idx, feature_idx), stride = features.find(hashes), max(len(features), 1)
    return np.divmod(np.sort(sentence_idx[match_idx] * stride + feature_idx), stride)


def _compute_hazards(evidence: np.ndarray) -> np.ndarray:
    """Return -log P(sentence is non-toxic). It is 0 without evidence, so length alone never flags a document."""
    return np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)


def _compute_minhashes(texts: pa.Array) -> list[pa.Array]:
    """Compute each text's MinHash signature from word shingles, which are truncated at the end of the text."""
    words = _Words(texts)
    word_hashes = words.hashes()
    text_idx = words.owners
    shingles = word_hashes.copy()
    for offset in range(1, _SHINGLE_WORDS):
        shingles = blocks.splitmix64(shingles)
        shingles[:-offset] += word_hashes[offset:] * (
            text_idx[offset:] == text_idx[:-offset]
        )
    signatures = np.full((_NUM_MINHASHES, len(texts)), np.iinfo(np.int64).max)
    for seed, row in enumerate(signatures):
        np.minimum.at(row, text_idx, blocks.splitmix64(shingles + seed).view(np.int64))
    return [
        blocks.to_list_array(signatures.T.ravel(), np.full(len(texts), _NUM_MINHASHES))
    ]


def _dedup_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label and return the ``draw`` and label of the remaining examples.

    An example is kept if most of its MinHash values appear in no earlier example with the same label. Without
    deduplication, every rare word in a heavily duplicated document would outrank the real insults.
    """
    signatures = examples.withColumns(
        blocks.map_blocks_to_columns(
            _compute_minhashes, "sketch array<bigint>", col("text")
        )
    )
    minhashes = signatures.select(
        "toxic", "draw", posexplode_outer("sketch").alias("seed", "least")
    )
    first_occurrences = minhashes.groupBy("toxic", "seed", "least").agg(
        F.min("draw").alias("draw")
    )
    return (
        first_occurrences.groupBy("draw", "toxic")
        .count()
        .filter(2 * col("count") > _NUM_MINHASHES)
        .drop("count")
    )


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def extract_distinct_features(chunk: pa.RecordBatch) -> np.ndarray:
        pairs = pa.table(list(_hash_features(chunk["text"])), ["feature", "document"])
        return (
            pairs.group_by(pairs.column_names, use_threads=False)
            .aggregate([])["feature"]
            .to_numpy()
        )

    for batch in batches:
        for label in batch["toxic"].unique():
            label_batch = batch.filter(pc.equal(batch["toxic"], label))
            for counts in blocks.count_keys(
                map(extract_distinct_features, blocks.split_batch(label_batch))
            ):
                yield counts.append_column("toxic", pa.repeat(label, len(counts)))


def _select_features(
    examples: DataFrame, toxic_rate: float, max_features: int
) -> FeatureTable:
    """Select features whose documents are toxic significantly more often than the baseline ``toxic_rate``."""
    counts = examples.mapInArrow(
        _count_documents, "key bigint, count bigint, toxic boolean"
    )
    counts = counts.groupBy("key").agg(
        expr("sum(if(toxic, count, 0)) AS hits"), expr("sum(count) AS seen")
    )
    toxic_count = col("hits")
    doc_count = col("seen")
    z_score = (toxic_count - toxic_rate * doc_count) / sqrt(
        doc_count * toxic_rate * (1 - toxic_rate)
    )
    meets_min_lift = toxic_count / toxic_rate >= _MIN_LIFT * (
        doc_count - toxic_count
    ) / (1 - toxic_rate)
    selected = counts.filter(
        (toxic_count > 1) & (z_score >= _MIN_ASSOCIATION) & meets_min_lift
    )
    slot_and_fingerprint = array(
        pmod("key", lit(max_features)), shiftright("key", 64 - _FINGERPRINT_BITS)
    )
    positions, values = map(
        np.asarray,
        selected.select(posexplode(slot_and_fingerprint)).distinct().toArrow().columns,
    )
    return FeatureTable(
        max_features, np.sort(values[positions == 0]), values[positions == 1]
    )


def _collect_feature_bags(
    examples: DataFrame, features: FeatureTable, max_occurrences: int
) -> pa.Table:
    """Collect each example's label, ``sentences`` count, and the ``sentence`` and ``feature`` index of each occurrence."""

    def featurize(texts: pa.Array) -> list:
        sentences, sentence_counts = split_sentences(texts)
        sentence_idx, feature_idx = _find_occurrences(sentences, features)
        doc_offsets = blocks.sizes_to_offsets(sentence_counts)
        match_counts = np.diff(np.searchsorted(sentence_idx, doc_offsets))
        local_sentence_idx = sentence_idx - np.repeat(doc_offsets[:-1], match_counts)
        return [
            sentence_counts,
            blocks.to_list_array(local_sentence_idx, match_counts),
            blocks.to_list_array(feature_idx, match_counts),
        ]

    columns = blocks.map_blocks_to_columns(
        featurize, "sentences int, sentence array<int>, feature array<int>", col("text")
    )
    bags, metrics = stage_observed(
        examples.withColumns(columns).drop("text"), size="sum(size(feature))"
    )
    in_sample = pmod("draw", lit(2**20)) < 2**20 * max_occurrences / max(
        metrics["size"], 1
    )
    return bags.filter(in_sample).toArrow().sort_by("draw")


def _fit_noisy_or(bags: pa.Table, feature_count: int) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights and the leak to the labels, with L1 regularization.

    A document is non-toxic with probability exp(-hazard), where the hazard is the leak plus its sentence hazards.
    The optimizer is Adam (Kingma and Ba, 2015).
    """
    is_toxic = bags["toxic"].to_numpy()
    sentence_counts = bags["sentences"].to_numpy()
    doc_idx = pc.list_parent_indices(bags["feature"]).to_numpy()
    feature_idx = pc.list_flatten(bags["feature"]).to_numpy()
    global_sentence_idx = (
        blocks.sizes_to_offsets(sentence_counts)[doc_idx]
        + pc.list_flatten(bags["sentence"]).to_numpy()
    )
    _, first_idx, sentence_idx = np.unique(
        global_sentence_idx, return_index=True, return_inverse=True
    )
    sentence_to_doc = doc_idx[first_idx]

    # Initialize each weight from the feature's smoothed precision. The last parameter is -log(leak).
    precision = np.bincount(feature_idx, is_toxic[doc_idx], feature_count) / (
        np.bincount(feature_idx, None, feature_count) + 2
    )
    parameters = np.append(-_BIAS * precision**2, 4.0)
    lower_bounds = np.append(np.zeros(feature_count), -np.log(_MAX_LEAK))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _TRAINING_STEPS + 1):
        evidence = np.bincount(sentence_idx, parameters[feature_idx])
        leak = np.exp(-parameters[-1])
        doc_hazards = leak + np.bincount(
            sentence_to_doc, _compute_hazards(evidence), len(is_toxic)
        )
        doc_grad = np.where(
            is_toxic,
            _FALSE_NEGATIVE_COST * np.exp(-doc_hazards) / np.expm1(-doc_hazards),
            1,
        )
        sentence_grad = doc_grad[sentence_to_doc] / (1 + np.exp(-_BIAS - evidence))
        gradient = (
            np.append(
                np.bincount(feature_idx, sentence_grad[sentence_idx], feature_count),
                -leak * doc_grad.sum(),
            )
            + _REGULARIZATION
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        direction = first_moment / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-9)
        parameters = np.maximum(
            parameters - 0.5 * (1 - step / _TRAINING_STEPS) * direction, lower_bounds
        )
    return parameters[:-1], float(np.exp(-parameters[-1]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    max_occurrences: int = MAX_OCCURRENCES,
) -> ToxicityModel:
    """Train on the documents that have a non-null ``toxic`` value in ``labels``. Conflicting labels resolve to 1.

    Training samples at most ``max_examples`` documents by a hash of ``doc_id``, then removes exact and
    near-duplicates. Feature selection runs in Spark on the full texts and hashes the features into at most
    ``max_features`` weights. Only feature occurrences are collected, with documents downsampled to yield about
    ``max_occurrences``. If either class is missing, the result is an empty model that flags nothing as toxic.
    """
    doc_labels = labels.filter("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(expr("max(int(toxic)) = 1 AS toxic"))
    sample = (
        doc_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sample, metrics = stage_observed(sample)
    sample_bytes = metrics["rows"] * estimate_row_bytes(sample)
    texts = docs.select(sanitize_text().alias("text"), "doc_id")
    examples = stage(
        lookup_join(texts, sample, ["doc_id"], ["text"], lookup_bytes=sample_bytes)
    )

    deduplicated, metrics = stage_observed(
        _dedup_examples(examples), toxic="count_if(toxic)"
    )
    if not 0 < metrics["toxic"] < metrics["rows"]:
        return ToxicityModel(
            FeatureTable(max_features, *np.empty((2, 0), np.int64)), np.empty(0), 0.0
        )

    examples = lookup_join(
        examples,
        deduplicated.select("draw"),
        ["draw"],
        ["text"],
        "left_semi",
        sample_bytes,
    )
    features = _select_features(
        examples.select("text", "toxic"),
        metrics["toxic"] / metrics["rows"],
        max_features,
    )
    weights, leak = _fit_noisy_or(
        _collect_feature_bags(examples, features, max_occurrences), len(features)
    )
    return ToxicityModel(
        replace(features, slots=features.slots[weights > 0]), weights[weights > 0], leak
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score the full ``text``, adding ``score``, ``predicted`` (1 if score >= threshold) and ``offending_sentences``.

    A toxic document's offending sentences are those that individually reach the threshold or, if none does, the
    highest-scoring ones. Null or empty text has no sentences and is scored from the leak alone. Duplicate rows are
    preserved, and empty input gives empty output. Existing columns with any of the three names are overwritten.
    """

    def score_batch(texts: pa.Array) -> list:
        sentences, sentence_counts = split_sentences(texts)
        sentence_idx, feature_idx = _find_occurrences(sentences, model.features)
        evidence = np.bincount(sentence_idx, model.weights[feature_idx], len(sentences))
        hazards = _compute_hazards(evidence)
        doc_scores = -np.expm1(-model.leak - blocks.sum_runs(hazards, sentence_counts))
        sentence_scores = -np.expm1(-hazards)

        sentence_to_doc = np.repeat(np.arange(len(texts)), sentence_counts)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentence_to_doc, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        flagged_idx = np.flatnonzero(
            (sentence_scores >= cutoffs[sentence_to_doc]) & (evidence > 0)
        )
        flagged_texts = pc.utf8_trim_whitespace(sentences.take(flagged_idx))
        flagged_structs = pa.StructArray.from_arrays(
            [flagged_texts, sentence_scores[flagged_idx]], ["text", "score"]
        )
        offending_sentences = blocks.to_list_array(
            flagged_structs,
            np.bincount(sentence_to_doc[flagged_idx], minlength=len(texts)),
        )
        return [
            doc_scores,
            (doc_scores >= threshold).astype(np.int32),
            offending_sentences,
        ]

    schema = "score double, predicted int, offending_sentences array<struct<text string, score double>>"
    return docs.withColumns(
        blocks.map_blocks_to_columns(score_batch, schema, sanitize_text())
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving the input columns."""
    packed = docs.select("text", pack_row())
    return (
        score_toxicity(packed, model, threshold).filter("predicted = 0").select("row.*")
    )
