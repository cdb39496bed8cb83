"""Test the Kneser-Ney model against the textbook recursion, and the perplexity filter on synthetic gibberish."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest

from ampatlas.llm import kneser_ney, queries
from ampatlas.llm.corpus import held_out
from ampatlas.llm.perplexity_filter import classify_by_perplexity
from tests.helpers import by_key, column, make_df
from tests.llm.made_up import make_documents, generate_text

TRAINING_TEXTS = [
    generate_text(seed, 150, lang) for seed in range(6) for lang in ("north", "south")
]


def extract_ngrams(text: str, order: int) -> list[bytes]:
    padded = kneser_ney.START * (order - 1) + text.encode() + kneser_ney.END
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_model(texts: list[str], order: int):
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for length in reversed(range(1, order)):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {
        length: (0, *kneser_ney.estimate_discounts(Counter(ngram_counts.values())))
        for length, ngram_counts in counts.items()
    }

    @cache
    def probability(ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        ngram_counts = counts[len(ngram)]
        discount = discounts[len(ngram)]
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discount[min(count, 3)] for count in context_counts)
        return (
            ngram_counts[ngram]
            - discount[min(ngram_counts[ngram], 3)]
            + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


@pytest.fixture(scope="module")
def model(spark):
    return kneser_ney.train(make_documents(spark, TRAINING_TEXTS))


def test_discounts():
    assert kneser_ney.estimate_discounts(
        {1: 100, 2: 50, 3: 20, 4: 10}
    ) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        kneser_ney.estimate_discounts({1: 100, 2: 50})
        == kneser_ney.estimate_discounts({1: 9, 2: 1, 3: 50, 4: 1})
        == (0.5, 1.0, 1.5)
    )


def test_sharded_perplexities_match_reference_model(spark, model):
    texts = [
        TRAINING_TEXTS[0],
        "x",
        *(
            generate_text(50 + n, 40, lang)
            for n in range(4)
            for lang in ("north", "south", "east")
        ),
    ]
    probability = reference_model(TRAINING_TEXTS, model.order)
    expected = {
        doc_id: math.exp(
            -np.mean(
                [
                    math.log(probability(ngram))
                    for ngram in extract_ngrams(text, model.order)
                ]
            )
        )
        for doc_id, text in enumerate(texts)
    }
    results = kneser_ney.compute_perplexities(
        make_documents(spark, texts), model, shard_bytes=800
    )
    assert column(results, "doc_id", "perplexity") == pytest.approx(expected, rel=1e-5)


def test_conditional_probabilities_sum_to_one(spark, model):
    contexts = [b" ska", b"zzka", b"????", kneser_ney.START * 4]
    ngrams = [
        (int.from_bytes(b"\x01" + context + bytes([byte])),)
        for context in contexts
        for byte in range(256)
    ]
    results = kneser_ney.compute_probabilities(
        make_df(spark, "gram bigint", ngrams), model
    )
    totals = (
        results.selectExpr("gram div 256 AS context", "probability")
        .groupBy("context")
        .sum("probability")
    )
    assert [total for _, total in totals.collect()] == pytest.approx(
        [1] * len(contexts)
    )


def test_rejects_gibberish_using_per_language_quantiles(spark):
    def get_lang(doc_id: int) -> str:
        return ("north", "south")[doc_id % 2]

    # Generate synthetic gibberish by shuffling the characters of clean text.
    clean = [generate_text(doc_id, 120, get_lang(doc_id)) for doc_id in range(400)]
    gibberish = [
        "".join(random.Random(0).sample(text, len(text))) for text in clean[:80]
    ]
    docs = make_documents(spark, clean + gibberish, lang=get_lang)
    results = by_key(
        classify_by_perplexity(docs, docs.filter("doc_id < 300")).withColumn(
            "unseen", held_out()
        ),
        "doc_id",
    )

    assert sum(results[doc_id]["kept"] for doc_id in range(300, 400)) >= 95
    assert sum(results[doc_id]["kept"] for doc_id in range(400, 480)) <= 10
    for lang in ("north", "south"):
        rows = [row for row in results.values() if row["lang"] == lang]
        expected_threshold = np.quantile(
            [
                row["perplexity"]
                for row in rows
                if row["doc_id"] < 300 and row["unseen"]
            ],
            0.99,
        )
        assert [row["threshold"] for row in rows] == pytest.approx(
            [expected_threshold] * len(rows)
        )


def make_shuffled_text(seed: int) -> str:
    """Generate synthetic gibberish by shuffling the characters of clean text."""
    text = generate_text(seed, 120)
    return "".join(random.Random(seed).sample(text, len(text)))


@pytest.mark.parametrize(
    "seeds",
    [range(200), [*range(20), *[20] * 160]],
    ids=["two fifths", "a third are copies"],
)
def test_rejects_gibberish_regardless_of_prevalence(spark, seeds):
    docs = make_documents(
        spark,
        [generate_text(doc_id, 120) for doc_id in range(300)]
        + [make_shuffled_text(seed) for seed in seeds],
    )
    is_kept = column(
        classify_by_perplexity(docs, docs.filter("doc_id < 250")), "doc_id", "kept"
    )
    assert sum(is_kept[300 + i] for i in range(len(seeds))) == 0
    assert sum(is_kept[doc_id] for doc_id in range(300)) >= 285


def test_threshold_falls_back_to_distinct_texts_with_few_held_out_trusted_texts(spark):
    ids = spark.range(1000).toDF("doc_id")
    held_out_ids, train_ids = (
        [row.doc_id for row in ids.filter(fold).collect()]
        for fold in (held_out(), ~held_out())
    )
    clean = [generate_text(seed, 120) for seed in range(90)]
    gibberish = [make_shuffled_text(seed) for seed in range(10)]
    # Of the 60 held-out rows, half duplicate training texts and half are copies of a single text.
    trusted = [
        *zip(train_ids, clean[:30]),
        *zip(held_out_ids, clean[:30] + clean[30:31] * 30),
    ]
    texts = dict(
        [*trusted, *enumerate(clean[31:] + gibberish + gibberish[:1] * 80, 1000)]
    )
    docs = make_df(
        spark,
        "doc_id bigint, text string, lang string",
        [(*row, "north") for row in texts.items()],
    )
    results = by_key(
        classify_by_perplexity(docs, docs.filter("doc_id < 1000")), "doc_id"
    )

    perplexity_by_text = {
        texts[doc_id]: row["perplexity"] for doc_id, row in results.items()
    }
    expected = max(
        np.quantile(list(perplexity_by_text.values()), 0.85),
        perplexity_by_text[clean[30]],
    )
    assert [row["threshold"] for row in results.values()] == pytest.approx(
        [expected] * len(texts)
    )
    assert not any(
        row["kept"] for doc_id, row in results.items() if texts[doc_id] in gibberish
    )


def test_perplexity_filter_results(spark, tmp_path):
    texts = [
        generate_text(doc_id, 8, "east" if doc_id >= 150 else "north")
        for doc_id in range(160)
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(150).selectExpr("id AS doc_id", "1L AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    held_out_ids = [
        doc_id for doc_id in range(150) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    probability = reference_model(
        [texts[doc_id] for doc_id in range(150) if doc_id not in held_out_ids],
        kneser_ney.ORDER,
    )
    log_probs = [
        [
            math.log(probability(ngram))
            for ngram in extract_ngrams(text, kneser_ney.ORDER)
        ]
        for text in texts
    ]
    expected = np.exp([-np.mean(doc_log_probs) for doc_log_probs in log_probs])
    rows = (
        queries.perplexity_filter_results(spark, str(tmp_path))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.perplexity for row in rows] == pytest.approx(expected, rel=1e-5)
    assert [row.kept for row in rows] == (
        expected <= np.quantile(expected[held_out_ids], 0.99)
    ).tolist()
