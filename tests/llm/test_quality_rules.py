"""Test text statistics against SQL and hand-computed values, and the likelihood ratio on synthetic low-quality text."""

import math
import random

import duckdb
import pytest
from pyspark.sql.functions import array, col, inline

from ampatlas.llm import quality_rules, queries
from ampatlas.llm.corpus import read_corpus_table
from tests.helpers import assert_same_rows, by_key, column, rows_of
from tests.llm.made_up import make_documents, generate_text


def duckdb_statistics(docs):
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    return connection.sql(quality_rules.TEXT_STATISTICS_SQL).to_arrow_table()


def spark_statistics(docs):
    return docs.select(
        "doc_id", inline(array(quality_rules.text_statistics(col("text"))))
    )


def test_statistics_match_hand_computed_values(spark):
    docs = make_documents(spark, ["a b c d\n\n \n \na b c\na b c d\n#😀 <x>\u00a0y"])
    expected = {
        "doc_id": 0,
        "n_words": 13,
        "word_chars": 18,
        "n_symbols": 3,
        "n_dup_lines": 1,
        "n_repeat_words": 11,
    }
    assert rows_of(spark_statistics(docs)) == [expected]


def test_statistics_match_sql_on_random_texts(spark):
    rng = random.Random(5)
    fragments = ["a", "B", "é|", " ", " ", "\n", "\r\n", "\x0b", "\u2028"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(300)]
    docs = make_documents(spark, [*texts, "x " * 50_000])
    assert_same_rows(spark_statistics(docs), duckdb_statistics(docs))


def test_score_is_mean_log_ratio_of_target_and_corpus_multinomials(spark):
    docs = make_documents(spark, ["good", "Good", "bad"])
    num_buckets = 2**10
    log_ratios = quality_rules.fit_log_ratios(
        docs, docs.filter("doc_id = 0"), num_buckets
    )
    # Each text has two n-grams. Each n-gram of "good" has a corpus frequency of 1/3 and occurs once in the target.
    good_score, bad_score = (
        math.log(
            (target_count + num_buckets * corpus_freq) / (2 + num_buckets) / corpus_freq
        )
        for target_count, corpus_freq in ((1, 1 / 3), (0, 1 / 6))
    )
    scores = column(
        quality_rules.apply_quality_rules(docs, log_ratios), "doc_id", "score"
    )
    assert scores == pytest.approx(
        {0: good_score, 1: good_score, 2: bad_score}, abs=1e-4
    )


def test_enforces_rule_thresholds_and_rejects_low_quality_text(any_session):
    # Simulate low-quality text by appending symbols to the words of normal prose.
    clean_texts = [generate_text(seed, 400) for seed in range(200)]
    low_quality_texts = [
        generate_text(seed, 400).replace(" ", "%% ") for seed in range(200, 240)
    ]
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words[:30] + ["x"] * 30,
        unique_words[:30] + ["x"] * 31,
    ]
    docs = make_documents(
        any_session,
        clean_texts + low_quality_texts + [" ".join(words) for words in boundary_cases],
    )
    log_ratios = quality_rules.fit_log_ratios(docs, docs.filter("doc_id < 100"))
    actual = by_key(quality_rules.apply_quality_rules(docs, log_ratios), "doc_id")
    assert [actual[doc_id]["kept"] for doc_id in range(240)] == [True] * 200 + [
        False
    ] * 40
    assert [doc_id for doc_id, row in sorted(actual.items()) if row["base_failed"]] == [
        240,
        243,
    ]


@pytest.mark.parametrize("junk", [2, 100, 400])
def test_rejects_low_quality_text_regardless_of_prevalence(spark, junk):
    # Simulate low-quality text by appending symbols to the words of normal prose.
    texts = [
        generate_text(seed, 150).replace(" ", "%% " if seed < junk else " ")
        for seed in range(1000)
    ]
    docs = make_documents(spark, texts)
    log_ratios, threshold = quality_rules.fit_quality_model(
        docs, docs.filter("doc_id >= 500")
    )
    results = quality_rules.apply_quality_rules(docs, log_ratios, min_score=threshold)
    assert threshold != quality_rules.MIN_SCORE
    assert sorted(row.doc_id for row in results.filter("NOT kept").collect()) == list(
        range(junk)
    )


def test_quality_rule_results_match_sql_and_labels(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents")
    results = queries.quality_rule_results(spark, small_dir)
    expected = duckdb_statistics(docs)
    assert_same_rows(results.select(*expected.column_names), expected)
    labelled = rows_of(
        results.filter("NOT base_failed").join(
            read_corpus_table(spark, small_dir, "labels"), "doc_id"
        )
    )
    assert [row["kept"] for row in labelled] == [
        row["quality"] == 1 for row in labelled
    ]
