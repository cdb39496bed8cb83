"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1999) stored as DataFrames.

The model predicts each byte of a text, and its end marker, from the preceding bytes, so it needs no tokeniser and
supports any script. An n-gram is encoded as one integer: a leading 1 followed by its bytes. The model is never
collected or broadcast. For scoring, documents are partitioned into shards, and each shard's distinct n-grams
are looked up once by joining against the count tables.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from zstandard import ZstdCompressor, ZstdDecompressor

from ampatlas.llm.blocks import (
    BLOCK_BYTES,
    TextBlock,
    map_blocks_to_columns,
    uint64_windows,
    split_batch,
    sum_runs,
    count_keys,
)
from ampatlas.llm.corpus import utf8_bytes
from ampatlas.storage.scratch import stage, stage_observed

ORDER = 5
SHARD_BYTES = 48 * 2**20

# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = b"\xfe", b"\xff"
ALPHABET_SIZE = 256

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """P(gram) = the gram's ``share`` + its context's ``backoff`` * P(gram without its first byte)."""

    order: int
    shares: DataFrame
    backoffs: DataFrame


def _extract_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    """Return the encoded n-gram ending at each byte of each text, including its end marker."""
    block = TextBlock.of(texts, START * (order - 1), END)
    within_text = block.whole_windows(order)
    ngrams = uint64_windows(block.data)[: len(within_text)][within_text].byteswap(
        inplace=True
    )
    ngrams >>= 64 - 8 * order
    ngrams |= 256**order
    return ngrams.view(np.int64)


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_keys(
            _extract_ngrams(block.column(0), order)
            for batch in batches
            for block in split_batch(batch)
        )

    partial_counts = docs.select(utf8_bytes()).mapInArrow(
        count_partition, "gram bigint, count bigint"
    )
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def _ngram_suffix(length: int | str) -> Column:
    """Return the n-gram formed by the last ``length`` bytes of ``gram``."""
    return expr(f"gram % shiftleft(1L, 8 * ({length})) + shiftleft(1L, 8 * ({length}))")


def _distinct_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Return the ``length`` and ``gram`` of each distinct suffix, including the full n-grams."""
    suffixes = (
        struct(lit(n).alias("length"), _ngram_suffix(n).alias("gram"))
        for n in range(1, order + 1)
    )
    return ngrams.select(inline(array(*suffixes))).distinct()


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def train(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train the model on the full ``text`` of every row. With no training text, all bytes are equally likely."""
    if not 1 <= order <= 7:
        raise ValueError("an n-gram has from 1 to 7 bytes")
    highest_order_counts = stage(_count_ngrams(docs.where("text != ''"), order))
    # Lower-order n-grams use continuation counts (distinct preceding bytes) instead of raw frequencies.
    continuation_counts = (
        _distinct_suffixes(highest_order_counts, order)
        .where("length > 1")
        .groupBy(
            (col("length") - 1).alias("length"),
            _ngram_suffix("length - 1").alias("gram"),
        )
        .count()
    )
    counts = stage(
        continuation_counts.unionByName(
            highest_order_counts.withColumn("length", lit(order))
        )
    )

    counts_of_counts = (
        counts.where("count <= 4")
        .groupBy("length", "count")
        .agg(F.count("*"))
        .collect()
    )
    discounts_by_length = [
        estimate_discounts(
            {count: n for size, count, n in counts_of_counts if size == length}
        )
        for length in range(order + 1)
    ]
    discount_table = array(*(lit(list(discounts)) for discounts in discounts_by_length))
    counts = counts.withColumns(
        {
            "context": shiftright("gram", 8),
            "discount": discount_table[col("length")][expr("int(least(count, 3)) - 1")],
        }
    )
    # Window partitions stay small: a context has at most one row per byte value.
    counts = stage(
        counts.selectExpr("*", "sum(count) OVER (PARTITION BY context) AS total")
    )
    return LanguageModel(
        order,
        shares=counts.selectExpr("gram", "(count - discount) / total AS share"),
        backoffs=counts.groupBy("context").agg(
            expr("sum(discount / total) AS backoff")
        ),
    )


def compute_probabilities(ngrams: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the ``probability`` of the last byte of each distinct ``gram``. No join key has over 256 rows."""
    terms = stage(
        _distinct_suffixes(ngrams, model.order)
        .withColumn("context", shiftright("gram", 8))
        .join(model.shares, "gram", "left")
        .join(model.backoffs, "context", "left")
        .fillna({"share": 0.0, "backoff": 1.0})
    )
    probabilities = terms.where("length = 1").selectExpr(
        "gram", f"share + backoff / {ALPHABET_SIZE} AS probability"
    )
    for length in range(2, model.order + 1):
        current_terms = terms.where(f"length = {length}").withColumn(
            "ending", _ngram_suffix(length - 1)
        )
        current_terms = current_terms.join(
            probabilities.withColumnRenamed("gram", "ending"), "ending"
        )
        probabilities = current_terms.selectExpr(
            "gram", "share + backoff * probability AS probability"
        )
    return probabilities


def _compress_texts(texts: pa.Array) -> list[list[bytes]]:
    return [list(map(ZstdCompressor(level=1).compress, texts.to_pylist()))]


def _decompress_blocks(shard: pa.Table) -> Iterator[pa.Array]:
    decompress = ZstdDecompressor().decompress
    texts = []
    buffered_bytes = 0
    for compressed in shard["packed"]:
        texts.append(decompress(compressed.as_buffer()))
        buffered_bytes += len(texts[-1])
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.array(texts, pa.large_binary())
            texts, buffered_bytes = [], 0
    if texts:
        yield pa.array(texts, pa.large_binary())


def compute_perplexities(
    docs: DataFrame,
    model: LanguageModel,
    passthrough_cols: Sequence[str] = ("doc_id",),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``passthrough_cols`` and the per-byte ``perplexity`` of each row's full ``text``.

    Null or empty texts have a null perplexity. Duplicate rows are each scored. Texts are compressed and shuffled once
    into shards of about ``shard_bytes``, one per task; even a frequent n-gram is looked up only once per shard.
    """
    order = model.order
    ngrams, metrics = stage_observed(
        _count_ngrams(docs, order), size="coalesce(sum(count), 1)"
    )
    surprisal_lookup = stage(
        compute_probabilities(ngrams, model).selectExpr(
            "gram", "float(-ln(probability)) AS surprisal"
        )
    )

    def get_distinct_ngrams(shard: pa.Table) -> pa.Table:
        count_batches = count_keys(
            _extract_ngrams(texts, order) for texts in _decompress_blocks(shard)
        )
        distinct_ngrams = pa.chunked_array(
            [batch["key"] for batch in count_batches]
        ).unique()
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(distinct_ngrams)),
                "gram": distinct_ngrams,
            }
        )

    def score_shard(shard: pa.Table, lookup: pa.Table) -> pa.Table:
        index = pd.Index(lookup["gram"].to_numpy())
        surprisals = lookup["surprisal"].to_numpy()
        chunks = []
        for texts in _decompress_blocks(shard):
            ngram_counts = np.diff(TextBlock.of(texts).offsets) + 1
            totals = sum_runs(
                surprisals[index.get_indexer(_extract_ngrams(texts, order))],
                ngram_counts,
            )
            chunks.append(
                pa.array(np.exp(totals / ngram_counts), mask=ngram_counts == 1)
            )
        return pa.table({"row": shard["row"], "perplexity": pa.concat_arrays(chunks)})

    # Partition directly by shard ID: rehashing would give some tasks several shards and others none.
    num_shards = math.ceil(metrics["size"] / shard_bytes)
    shards = docs.select(
        pmod(xxhash64("text", *passthrough_cols), lit(num_shards))
        .cast("int")
        .alias("shard"),
        struct(*passthrough_cols).alias("row"),
        map_blocks_to_columns(_compress_texts, "packed binary", utf8_bytes())[
            "packed"
        ].alias("packed"),
    ).repartitionById(num_shards, "shard")
    shard_ngrams = shards.groupBy("shard").applyInArrow(
        get_distinct_ngrams, "shard int, gram bigint"
    )
    shard_surprisals = shard_ngrams.join(surprisal_lookup, "gram").repartitionById(
        num_shards, "shard"
    )
    schema = shards.select("row", lit(None).cast("double").alias("perplexity")).schema
    scored = (
        shards.groupBy("shard")
        .cogroup(shard_surprisals.groupBy("shard"))
        .applyInArrow(score_shard, schema)
    )
    return scored.select("row.*", "perplexity")
