"""Jobs that take ``(spark, data_dir)``, apply one operator to a whole corpus table and return per-row results."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, lpad

from ampatlas.llm import (
    bpe,
    html_extraction,
    importance,
    language_id,
    mixing,
    quality_rules,
    simhash,
    suffix_dedup,
    toxicity,
)
from ampatlas.llm.corpus import held_out, read_corpus_table
from ampatlas.llm.embedding_dedup import find_near_duplicate_vectors
from ampatlas.llm.perplexity_filter import classify_by_perplexity

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Source weights cycle through 5, 2, 1. The budget is 1.5x the corpus word count, with at most 2 copies per document.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_COPIES = 2


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def mix_plan(docs: DataFrame) -> DataFrame:
    """Compute the number of copies of each document in the standard mix."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_COPIES
    )


def tokenize_round_trip(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    return bpe.encode_and_decode(docs, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _read_trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter("quality = 1")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and round-trip digests, to validate a tokenised copy against the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return tokenize_round_trip(docs, load_multilingual_vocabulary(tokenizer_dir)).drop(
        "token_ids"
    )


def perplexity_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, and whether it is low for its language."""
    return classify_by_perplexity(
        read_corpus_table(spark, data_dir, "documents"),
        _read_trusted_labels(spark, data_dir),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, along with its source's target."""
    plan = mix_plan(read_corpus_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, language_id.fit_filters(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeats of at least 400 bytes, and a digest of the remainder.

    The last three columns also include shorter repeated passages of more than 50 words. They hold the passage
    count, the total size in bytes, and the ``text`` with those passages removed.
    """
    span_bytes_sql = (
        "aggregate({}, 0L, (total, span) -> total + span.end - span.start)".format
    )
    return suffix_dedup.remove_repeats_and_mark_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        f"{span_bytes_sql('removed_spans')} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "bigint(size(passage_spans)) AS n_repeated_passages",
        f"{span_bytes_sql('passage_spans')} AS repeated_passage_bytes",
        "text_without_passages AS text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. Held-out labels are excluded from training."""
    scored = toxicity.score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        "offending_sentences",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return texts.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_boilerplate",
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    ratios, threshold = quality_rules.fit_quality_model(
        docs, _read_trusted_labels(spark, data_dir)
    )
    return quality_rules.apply_quality_rules(
        docs.select("doc_id", "text"), ratios, min_score=threshold
    ).drop("text")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram importance weight against the benchmark, and its rank in a weighted 10% sample."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = importance.fit_importance(
        docs, read_corpus_table(spark, data_dir, "benchmark"), max_words=1
    )
    weighted_docs = importance.add_importance_weights(
        docs.select("doc_id", "text"), model
    ).drop("text")
    return importance.sample_by_weight(weighted_docs).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, the minimum id in its group, and whether to keep it."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))
