"""Test importance resampling against a reference that hashes each feature individually."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from ampatlas.llm import hashed_ngrams, importance, queries
from ampatlas.llm.corpus import read_corpus_table
from tests.helpers import assert_same_rows, make_df, rows_of
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    make_documents,
    generate_text,
)

OUTPUT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_buckets(
    text: str | None, max_words: int, num_buckets: int = 10_000
) -> list[int]:
    words = reference_words(text)
    ngrams = (
        words[i : i + size]
        for size in range(1, max_words + 1)
        for i in range(len(words) - size + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]


def reference_sample(
    docs: list[dict], target: list[str], max_words: int, percent: int = 10
) -> list[dict]:
    raw_counts = Counter(
        bucket for doc in docs for bucket in reference_buckets(doc["text"], max_words)
    )
    target_counts = Counter(
        bucket for text in target for bucket in reference_buckets(text, max_words)
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    rows, eligible = [], []
    for doc in docs:
        doc_id = doc["doc_id"]
        features = reference_buckets(doc["text"], max_words)
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(map(log_ratios.get, features))
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append(
            dict(
                zip(
                    OUTPUT_COLUMNS,
                    (doc_id, len(features), weight, score, None),
                    strict=True,
                )
            )
        )
        if len(reference_words(doc["text"])) >= 20:
            eligible.append(rows[-1])
    eligible.sort(key=lambda row: (-row["score"], row["doc_id"] is None, row["doc_id"]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row["rank"] = rank
    return rows


def sample(docs, target, percent: int = 10, **options):
    model = importance.fit_importance(docs, target, **options)
    return importance.sample_by_weight(
        importance.add_importance_weights(docs, model), percent
    )


@pytest.mark.parametrize("max_words, head_size", [(1, 50), (2, 300), (2, 1)])
def test_edge_case_scores_match_reference_regardless_of_head_size(
    shuffling, max_words, head_size
):
    edge_case_texts = [
        "Ünï-CÖDE_x9 `a{b}c\x7fÄ",
        "w" * 300 + " " + "w" * 300,
        "a " * 19,
        "a " * 20,
    ]
    rows = edge_case_rows() + [
        {"doc_id": 10 + n, "text": text} for n, text in enumerate(edge_case_texts)
    ]
    target = [generate_text(1, 200, "east"), None, "", generate_text(5, 40)]
    conflicting_cols = dict.fromkeys(
        ["row", "rank", "run", "score", "weight", "eligible", "serial"], lit("mine")
    )
    docs = make_df(shuffling, DOCUMENT_SCHEMA, rows).withColumns(conflicting_cols)
    sampled = sample(
        docs,
        make_documents(shuffling, target),
        90,
        max_words=max_words,
        head_size=head_size,
    ).toArrow()
    assert_same_rows(
        sampled.select(OUTPUT_COLUMNS), reference_sample(rows, target, max_words, 90)
    )
    assert {
        row[name]
        for row in rows_of(sampled)
        for name in ("row", "run", "eligible", "serial")
    } == {"mine"}


def test_head_vocabulary_is_bounded_and_stores_exact_hashes_of_top_words(spark):
    texts = [generate_text(seed, 400) for seed in range(8)]
    head = hashed_ngrams.fit_head_vocabulary(
        make_documents(spark, texts), buckets=97, head_size=100
    )
    words = head.words.to_pylist()
    counts = Counter(word for text in texts for word in reference_words(text))
    assert 0 < len(words) <= 100 and 0 < len(head.pairs) <= 100
    assert min(counts[word] for word in words) > max(
        n for word, n in counts.items() if word not in words
    )
    assert head.states.tolist() == list(map(zlib.crc32, words))
    bigrams = [
        words[key >> 32] + b" " + words[key % 2**32] for key in head.pairs.tolist()
    ]
    assert head.pair_buckets.tolist() == [zlib.crc32(bigram) % 97 for bigram in bigrams]


def test_sampling_favours_documents_similar_to_target(spark):
    texts = [
        generate_text(seed, 60, "south" if seed % 5 == 0 else "north")
        for seed in range(100)
    ]
    sampled = sample(
        make_documents(spark, texts),
        make_documents(spark, [generate_text(999, 3000, "south")]),
    ).filter("rank IS NOT NULL")
    assert [row.doc_id % 5 for row in sampled.collect()] == [0] * 10


def test_empty_tables(spark):
    empty_df = make_df(spark, DOCUMENT_SCHEMA, [])
    rows = [{"doc_id": 1, "text": generate_text(1, 30)}]
    assert rows_of(sample(empty_df, make_df(spark, DOCUMENT_SCHEMA, rows))) == []
    assert_same_rows(
        sample(make_df(spark, DOCUMENT_SCHEMA, rows), empty_df).select(*OUTPUT_COLUMNS),
        reference_sample(rows, [], 2),
    )


def test_importance_sample(spark, small_dir):
    docs, target = (
        rows_of(read_corpus_table(spark, small_dir, name))
        for name in ("documents", "benchmark")
    )
    expected = reference_sample(docs, [row["text"] for row in target], 1)
    assert_same_rows(queries.importance_sample(spark, small_dir), expected)
