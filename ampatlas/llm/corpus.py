"""Corpus table schemas and the row conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from ampatlas.operators.joins import lookup_join, repartition_if_needed

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a row even if its id is null or shared with a different text.
ROW_KEY = ["id_hash", "content_hash"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name.parquet`` with its declared schema, repartitioning across all cores if it has only a few files.

    The ``labels`` and ``benchmark`` tables are never repartitioned.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        df
        if name in ("labels", "benchmark")
        else repartition_if_needed(df, df.columns[0])
    )


def held_out(num_folds: int = 5) -> Column:
    """Return whether a document is in the fold held out from all training. False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def sanitize_text(column: str = "text") -> Column:
    """Coalesce null text to an empty string and replace invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(column, lit("")))


def utf8_bytes(column: str = "text") -> Column:
    """Cast the text to binary, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def row_key(*content_columns: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns from the id, the text and any additional ``content_columns``."""
    return [
        xxhash64("doc_id").alias(ROW_KEY[0]),
        xxhash64("text", *content_columns).alias(ROW_KEY[1]),
    ]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def mark_trusted(docs: DataFrame, trusted_docs: DataFrame) -> DataFrame:
    """Add a ``trusted`` flag indicating whether the row's ``doc_id`` appears in ``trusted_docs``."""
    trusted_ids = (
        trusted_docs.select("doc_id").distinct().withColumn("listed", lit(True))
    )
    packed = docs.select("doc_id", pack_row())
    joined = lookup_join(
        packed, trusted_ids, ["doc_id"], ["row.text"], "left", keys_like=docs
    )
    return joined.select(
        col("row").withField("trusted", isnotnull("listed")).alias("row")
    ).select("row.*")
