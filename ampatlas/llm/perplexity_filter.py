"""A quality classifier that keeps documents with low perplexity under a language model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, xxhash64

from ampatlas.llm import kneser_ney
from ampatlas.llm.corpus import held_out, mark_trusted
from ampatlas.operators.joins import lookup_join
from ampatlas.operators.stats.quantiles import exact_quantiles
from ampatlas.storage.scratch import stage

# A new good text exceeds the maximum perplexity of n others with probability 1 / (n + 1), under 5% for n >= 20.
MIN_TRUSTED = 20


def classify_by_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = kneser_ney.ORDER,
    trusted_quantile: float = 0.99,
    corpus_quantile: float = 0.85,
    min_trusted: int = MIN_TRUSTED,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` for each row of ``docs``.

    The model is trained on 80% of the documents whose ``doc_id`` is in ``trusted``. Perplexities differ
    by language, so each ``lang`` has its own threshold: the exact ``trusted_quantile`` of its unseen trusted texts,
    regardless of the resulting rejection rate. With fewer than ``min_trusted`` such texts the estimate is unreliable,
    and only then is the threshold floored at the ``corpus_quantile`` of all texts in the language.
    Texts are deduplicated for both quantiles and for the ``min_trusted`` check.

    The threshold is inclusive, so with no trusted text all scored documents are kept. Null or empty texts have a null
    perplexity and are not kept. A null ``lang`` is treated as a separate language. Duplicate rows are each classified,
    other columns are ignored, and empty input gives empty output.
    """
    flagged_docs = mark_trusted(docs.select("doc_id", "text"), trusted)
    model = kneser_ney.train(flagged_docs.filter(col("trusted") & ~held_out()), order)

    hashed_docs = docs.select(
        "doc_id", "lang", "text", xxhash64("text").alias("content")
    )
    scores = kneser_ney.compute_perplexities(
        hashed_docs, model, ["doc_id", "lang", "content"]
    )
    scores = stage(scores.withColumn("language", array("lang")))

    # ``unseen`` is null for untrusted rows. A held-out duplicate of a training text does not count as unseen.
    holdout_flags = trusted.select("doc_id").distinct().withColumn("unseen", held_out())
    by_content = scores.join(holdout_flags, "doc_id", "left").groupBy(
        "language", "content"
    )
    distinct_texts = by_content.agg(
        F.min("perplexity").alias("perplexity"), bool_and("unseen").alias("unseen")
    )
    distinct_texts = stage(
        distinct_texts.selectExpr(
            "language",
            "perplexity",
            "if(unseen, perplexity, NULL) AS trusted_perplexity",
        )
    )

    quantile_specs = {
        "of_trusted": ("trusted_perplexity", trusted_quantile),
        "of_all": ("perplexity", corpus_quantile),
    }
    quantiles = exact_quantiles(
        distinct_texts,
        ["language"],
        quantile_specs,
        ["count(trusted_perplexity) AS n_trusted"],
    )
    threshold_sql = f"if(n_trusted >= {min_trusted}, of_trusted, greatest(of_trusted, of_all)) AS threshold"
    thresholds = stage(quantiles.selectExpr("language", threshold_sql))
    return lookup_join(
        scores, thresholds, ["language"], ["doc_id", "perplexity"]
    ).selectExpr(
        "doc_id",
        "lang",
        "perplexity",
        "threshold",
        "coalesce(perplexity <= threshold, false) AS kept",
    )
