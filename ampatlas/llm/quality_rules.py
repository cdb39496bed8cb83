"""Quality filtering with native DataFrame operations: hard limits, then a likelihood ratio (Xie et al., 2023).

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is estimated
from trusted documents and one from the whole corpus. A document's score is the mean log ratio of the two over its
n-grams: about zero or above for text resembling the trusted set, and lower for low-quality text. The gap depends on
how much of the corpus is low quality, so the threshold is calibrated on held-out trusted documents.
"""

import json
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline_outer,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ampatlas.llm.corpus import WORD_PATTERN, held_out, mark_trusted, pack_row
from ampatlas.operators.stats.quantiles import exact_quantiles
from ampatlas.storage.scratch import stage

BUCKETS = 2**14
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Fallback threshold, used when fewer than MIN_HELD_OUT held-out texts are available for calibration.
MIN_SCORE = -0.25
MIN_HELD_OUT = 20

# Pseudocounts per bucket that smooth the trusted multinomial toward the corpus, so sparse data causes no rejections.
_PRIOR_PER_BUCKET = 1
_REPEAT_WINDOW = 3
_SYMBOL = "[#*$%&|<>]"
# Punctuation is tokenised separately, so its counts do not depend on the adjacent word.
_TOKEN = r"[^\p{Punct}\s]+|\p{Punct}+"

# DuckDB equivalent of ``text_statistics`` over the ``documents`` table.
TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS phrase
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
       (SELECT count(DISTINCT place) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words
FROM texts
"""


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row for ``func``. Inlined in an array lambda, it would be evaluated per element."""
    return transform(array(value), func)[0]


def _array_sum(values: Column, zero: float) -> Column:
    return aggregate(values, lit(zero), lambda acc, value: acc + value)


def _token_buckets(text: Column, buckets: int) -> Column:
    tokens = regexp_extract_all(lower(text), lit(_TOKEN), 0)
    return transform(tokens, lambda token: F.hash(token).bitwiseAND(buckets - 1))


def _bigram_bucket(before: Column, bucket: Column, buckets: int) -> Column:
    """Return a bigram's bucket. ``before`` is the previous token's bucket, or null at the start of a text."""
    return F.hash(before, bucket).bitwiseAND(buckets - 1)


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS
) -> list[float]:
    """Estimate log(P(trusted) / P(corpus)) for each bucket in a single pass over all documents.

    ``trusted`` lists the ``doc_id`` of the target documents. If there are none, every log ratio is 0.
    """
    if buckets < 1 or buckets & buckets - 1:
        raise ValueError("the number of buckets must be a power of two")
    labelled_docs = mark_trusted(docs.select("doc_id", "text"), trusted)
    # Explode early: generated code over rows is several times faster than higher-order array functions.
    tokens = labelled_docs.select(
        "trusted", _token_buckets(col("text"), buckets).alias("tokens")
    )
    tokens = tokens.select("*", posexplode_outer("tokens").alias("place", "own"))
    ngram_buckets = array(
        "own", _bigram_bucket(expr("get(tokens, place - 1)"), col("own"), buckets)
    )
    ngrams = tokens.filter("own IS NOT NULL").select(
        "trusted", explode(ngram_buckets).alias("bucket")
    )
    counts = (
        ngrams.groupBy("bucket")
        .agg(F.count("*").alias("raw"), count_if("trusted").alias("target"))
        .collect()
    )

    raw_total = sum(row.raw for row in counts)
    target_total = sum(row.target for row in counts)
    prior = _PRIOR_PER_BUCKET * buckets
    ratios = [0.0] * buckets
    for bucket, raw_count, target_count in counts:
        ratios[bucket] = round(
            math.log(
                (target_count * raw_total / raw_count + prior) / (target_total + prior)
            ),
            4,
        )
    return ratios


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    lookup = from_json(lit(json.dumps(list(log_ratios))), "array<double>")

    def compute_mean(tokens: Column) -> Column:
        def score_token(bucket: Column, pos: Column) -> Column:
            return get(lookup, bucket) + get(
                lookup, _bigram_bucket(get(tokens, pos - 1), bucket, len(log_ratios))
            )

        return try_divide(
            _array_sum(transform(tokens, score_token), 0.0), 2 * size(tokens)
        )

    return _let(_token_buckets(text, len(log_ratios)), compute_mean)


class QualityModel(NamedTuple):
    """Per-bucket log ratios and the minimum score required to keep a document."""

    log_ratios: list[float]
    min_score: float


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
) -> QualityModel:
    """Fit log ratios on 80% of the ``trusted`` documents and calibrate the threshold on the held-out 20%.

    The threshold is twice as far below the median of the held-out scores as their exact first percentile.
    Calibration excludes texts under ``min_words`` and counts duplicates once. If fewer than ``MIN_HELD_OUT`` texts
    remain, the model is fitted on all trusted documents and the threshold falls back to ``MIN_SCORE``.
    """
    log_ratios = fit_log_ratios(docs, trusted.filter(~held_out()), buckets)
    held_out_docs = mark_trusted(
        docs.select("doc_id", "text").filter(held_out()), trusted.filter(held_out())
    ).filter("trusted")
    score = when(
        regexp_count("text", lit(WORD_PATTERN)) >= min_words,
        _mean_log_ratio(col("text"), log_ratios),
    )
    scores = stage(
        held_out_docs.select(
            xxhash64("text").alias("content"), score.alias("score")
        ).distinct()
    )
    quantiles = exact_quantiles(
        scores,
        [],
        {"low": ("score", 0.01), "median": ("score", 0.5)},
        ["count(score) AS n"],
    )
    first_percentile, median, count = quantiles.select("low", "median", "n").first()
    if count < MIN_HELD_OUT:
        return QualityModel(fit_log_ratios(docs, trusted, buckets), MIN_SCORE)
    return QualityModel(log_ratios, 2 * first_percentile - median)


def _sorted_window_hashes(words: Column, pos_mask: Column) -> Column:
    """Return sorted window hashes, each with the complement of its position packed into the low ``pos_mask`` bits."""

    def encode_window(word: Column, pos: Column) -> Column:
        next_words = (get(words, pos + offset) for offset in range(1, _REPEAT_WINDOW))
        return xxhash64(word, *next_words).bitwiseOR(pos_mask).bitwiseXOR(pos)

    return sort_array(transform(words, encode_window))


def _adjacent_hash_matches(windows: Column, pos_mask: Column) -> Column:
    """Return the word positions of each pair of adjacent sorted windows with the same hash."""

    def index_if_match(window: Column, index: Column) -> Column:
        return when(
            window <= get(windows, index - 1).bitwiseOR(pos_mask), index
        ).otherwise(0)

    def decode_position(window: Column) -> Column:
        return bitwise_not(window).bitwiseAND(pos_mask).cast("int")

    indexes = array_remove(transform(windows, index_if_match), 0)
    return transform(
        indexes, lambda index: transform(F.slice(windows, index, 2), decode_position)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text.

    Sorting integer hashes makes equal windows adjacent, so only hash matches need a word-by-word comparison.
    """

    def find_candidates(pos_mask: Column) -> Column:
        return _let(
            _sorted_window_hashes(words, pos_mask),
            lambda windows: _adjacent_hash_matches(windows, pos_mask),
        )

    def is_exact_match(pair: Column) -> Column:
        return F.slice(words, pair[0] + 1, _REPEAT_WINDOW) == F.slice(
            words, pair[1] + 1, _REPEAT_WINDOW
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return _array_sum(increments, 0)

    pairs = _let(
        F.pow(lit(2), length(F.bin(size(words)))).cast("bigint") - 1, find_candidates
    )
    return _let(
        sort_array(flatten(F.filter(pairs, is_exact_match))), count_covered_words
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    Fields: ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``; ``n_dup_lines``, the non-blank
    lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by repeated trigrams.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": _let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    return _let(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_counts)


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add the ``text_statistics`` fields, ``base_failed``, ``score`` and ``kept`` to every row, without a shuffle.

    ``base_failed`` flags texts that are too short or too repetitive. Others are kept at ``min_score`` or above.
    Null text is treated as empty: its counts are 0, its score is null, and it is not kept. Duplicate rows are
    preserved, and empty input gives empty output. Existing columns with the same names are replaced.
    """
    text = coalesce("text", lit(""))
    metrics = struct(
        text_statistics(text).alias("counts"),
        _mean_log_ratio(text, log_ratios).alias("score"),
    )
    # Unlike a projection, a generator is not inlined into every column and filter that uses its result.
    with_metrics = docs.select(pack_row(), inline_outer(array(metrics)))

    counts = col("counts")
    failed = (counts.n_words < min_words) | (
        100 * counts.n_repeat_words > max_repeat_percent * counts.n_words
    )
    new_columns = {
        name: counts[name] for name in with_metrics.schema["counts"].dataType.names
    }
    new_columns |= {
        "base_failed": failed,
        "kept": ~failed & (col("score") >= min_score).eqNullSafe(True),
    }
    row = col("row")
    for name, value in (new_columns | {"score": col("score")}).items():
        row = row.withField(name, value)
    return with_metrics.select(row.alias("row")).select("row.*")
