"""Select documents that resemble a target dataset using importance resampling (Xie et al., 2023).

The corpus and the target are each modeled as a distribution over hashed features. A document's weight is the
target-to-corpus log-likelihood ratio of its features. Adding Gumbel noise and taking the top scores samples documents
without replacement, in proportion to the likelihood ratio. Logs are stored as integer thousandths, so results do not
depend on summation order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit, struct, when

from ampatlas.llm import blocks
from ampatlas.llm.corpus import utf8_bytes
from ampatlas.llm.hashed_ngrams import (
    NUM_BUCKETS,
    HEAD_SIZE,
    HeadVocabulary,
    count_bucket_features,
    fit_head_vocabulary,
)
from ampatlas.operators.ranking import rank_rows
from ampatlas.session import side_by_side
from ampatlas.storage.scratch import stage_observed

SAMPLE_PERCENT = 10
MIN_WORDS = 20
SEED = 2024

_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class ImportanceModel:
    """The feature hashing vocabulary and per-bucket ``gains``: the log ratio of target to corpus probability."""

    head: HeadVocabulary
    gains: np.ndarray


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    max_words: int = 2,
    buckets: int = NUM_BUCKETS,
    head_size: int = HEAD_SIZE,
) -> ImportanceModel:
    """Fit a model on the unigrams, and the bigrams if ``max_words`` is 2, in the ``text`` column of both tables.

    Bucket counts use add-one smoothing, so an empty table gives a uniform distribution. Null text is treated as empty,
    duplicate rows are each counted, and other columns are ignored. ``head_size`` limits the broadcast size and never
    affects the gains.
    """
    head = fit_head_vocabulary(docs, max_words, buckets, head_size)
    totals = side_by_side(
        docs.sparkSession,
        lambda: count_bucket_features(docs, head),
        lambda: count_bucket_features(target, head),
    )
    corpus_freq, target_freq = (counts + 1.0 for counts in totals)
    log_ratios = np.floor(
        _UNITS_PER_NAT
        * np.log(target_freq * corpus_freq.sum() / (corpus_freq * target_freq.sum()))
    )
    return ImportanceModel(head, log_ratios.astype(np.int64))


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add or replace the columns ``n_words``, ``n_features`` and ``weight``, the sum of the features' log ratios.

    All three are 0 for null or empty text. Long texts are never truncated.
    """
    get_head = model.head.broadcast(docs.sparkSession)
    log_ratios = model.gains

    def compute_weights(texts: pa.Array) -> list[np.ndarray]:
        features = list(get_head().features(texts))
        weights = sum(
            blocks.sum_runs(log_ratios[bucket_ids], counts, np.int64)
            for bucket_ids, counts in features
        )
        return [features[0][1], sum(counts for _, counts in features), weights]

    schema = "n_words bigint, n_features bigint, weight bigint"
    return docs.withColumns(
        blocks.map_blocks_to_columns(compute_weights, schema, utf8_bytes())
    )


def sample_by_weight(
    weighted_docs: DataFrame,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Add or replace the columns ``score`` (weight plus Gumbel noise) and ``rank`` (1-based, null if not sampled).

    Samples ``percent`` percent of the rows with at least ``min_words`` words, rounded down. The noise is determined by
    ``seed`` and ``doc_id``, with a null ID treated as an empty string. Ties are broken by ascending ID, nulls last;
    duplicate rows get consecutive ranks. All columns pass through a sort, so drop the text first unless it is needed.
    """
    hash_prefix = f"left(sha2('{int(seed)}:' || coalesce(string(doc_id), ''), 256), 8)"
    noise = f"floor(-{_UNITS_PER_NAT} * ln(-ln((double(conv({hash_prefix}, 16, 10)) + 0.5D) / {2**32}D)))"
    row = (
        struct("*")
        .withField("score", expr(f"weight + {noise}"))
        .withField("rank", lit(None).cast("bigint"))
    )
    rows = weighted_docs.select(
        row.alias("row"), (col("n_words") >= min_words).alias("eligible")
    )
    rows, metrics = stage_observed(rows, eligible="count_if(eligible)")

    # Add a unique tiebreaker so that duplicate rows can be split across range partitions.
    numbered = rows.filter("eligible").withColumn(
        "serial", expr("(_metadata.file_name, _metadata.row_index)")
    )
    ranked = rank_rows(
        numbered, [desc("row.score"), asc_nulls_last("row.doc_id"), "serial"]
    )
    sample_rank = when(col("rank") <= percent * metrics["eligible"] // 100, col("rank"))
    ranked = ranked.select(col("row").withField("rank", sample_rank).alias("row"))
    return ranked.union(rows.filter("NOT eligible").select("row")).select("row.*")
