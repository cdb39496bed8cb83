"""Turn raw documents into training tokens: filter, deduplicate documents and passages, mix and tokenize.

Each stage is a function ``(spark, docs, data_dir)``. All but the last preserve the input columns and pass extra
columns through unchanged, regardless of name. Every stage reads full texts and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from ampatlas.llm import mixing, queries, simhash, suffix_dedup, toxicity
from ampatlas.llm.corpus import read_corpus_table
from ampatlas.storage.scratch import stage


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``data_dir``.

    Null and empty texts are kept. One toxic sentence drops a text of any length. Duplicate rows get the same result.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Null, empty and blank texts are duplicates of each other, as are identical rows. Rows with a null id are all kept.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate passages of over 50 words or of 400 bytes, and recompute ``n_chars`` for modified texts.

    No rows are dropped and null texts stay null. Long texts in duplicate rows are emptied. ``n_chars`` is optional.
    """
    packed_row = struct("*").withField("text", lit("")).alias("row")
    deduped = suffix_dedup.remove_long_passages(
        docs.select("doc_id", "text", packed_row)
    )
    row = col("row").withField("text", col("text"))
    kept_text = col("kept_text")
    updated_row = row.withField("text", kept_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(kept_text).cast(docs.schema["n_chars"].dataType)
        )
    return deduped.select(
        when(size("removed_spans") > 0, updated_row).otherwise(row).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled rows keep their ``doc_id``.

    Texts without words are dropped, null is treated as a separate source, and duplicate rows are counted individually.
    """
    return mixing.apply_mix(docs, queries.mix_plan(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids and a digest of the decoded text.

    Null and empty texts have no tokens. Duplicate rows are preserved. Only ``doc_id`` is carried over from the input.
    """
    return queries.tokenize_round_trip(docs, queries.load_multilingual_vocabulary())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage to read."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, data_dir))
    return docs
