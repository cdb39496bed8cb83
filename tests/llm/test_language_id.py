"""Test language identification accuracy on held-out text, and false positive correction."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ampatlas.llm import language_id, queries
from ampatlas.llm.corpus import read_corpus_table
from tests.helpers import by_key, column, rows_of
from tests.llm.made_up import SYLLABLES, make_documents, generate_text

LANGUAGES = list(SYLLABLES)


def make_labelled_examples(spark, mislabel_every: int = 10):
    """Build 60 documents in three languages, some deliberately mislabelled."""
    texts = [generate_text(doc_id, 200, LANGUAGES[doc_id % 3]) for doc_id in range(60)]
    return make_documents(
        spark,
        texts,
        lang=lambda doc_id: LANGUAGES[(doc_id + (doc_id % mislabel_every == 0)) % 3],
    )


def test_classifies_short_unseen_texts_despite_label_noise(spark):
    texts = [
        generate_text(100 + doc_id, 6, LANGUAGES[doc_id % 3]).upper()
        for doc_id in range(90)
    ]
    edge_case_texts = ["12 34 … «—» ?", "😀", "中文"]
    filters = language_id.fit_filters(make_labelled_examples(spark))
    predictions = by_key(
        language_id.identify_languages(
            make_documents(spark, texts + edge_case_texts), filters
        ),
        "doc_id",
    )
    assert [predictions[doc_id]["lang_pred"] for doc_id in range(90)] == LANGUAGES * 30
    assert all(0.5 < predictions[doc_id]["score"] <= 1 for doc_id in range(90))
    assert [predictions[doc_id]["lang_pred"] for doc_id in (90, 91, 92)] == [
        "und",
        "und",
        filters.languages[0],
    ]


def test_sparse_filter_hits_match_exact_sets(spark):
    def extract_ngrams(text: str) -> list[bytes]:
        data = re.sub(r"\W", " ", f" {text.lower()} ").encode()
        return [
            data[i : i + 4] for i in range(len(data) - 3) if data[i : i + 4].strip()
        ]

    counts = {lang: Counter() for lang in LANGUAGES}
    for row in rows_of(make_labelled_examples(spark)):
        counts[row["lang"]].update(extract_ngrams(row["text"]))
    filters = language_id.fit_filters(make_labelled_examples(spark))
    texts = [generate_text(70, 50, lang) for lang in LANGUAGES]
    for text, hits in zip(
        texts, language_id.corrected_hits(pa.array(texts), filters), strict=True
    ):
        rates = np.array(
            [
                [counts[lang][g] / counts[lang].total() for lang in filters.languages]
                for g in extract_ngrams(text)
            ]
        )
        in_profile = (rates >= 1e-5) & (rates >= rates.max(axis=1, keepdims=True) / 4)
        assert hits == pytest.approx(in_profile.sum(axis=0), abs=0.01)


def test_corrects_for_false_positives_in_overloaded_filters(spark):
    filters = language_id.fit_filters(make_labelled_examples(spark), slot_bits=10)
    assert filters.false_positive_rates.max() > 0.3
    unknown_lang_text = "".join(
        map(chr, random.Random(0).choices(range(0x4E00, 0x9FFF), k=20_000))
    )
    hits = language_id.corrected_hits(pa.array([unknown_lang_text]), filters)
    assert np.abs(hits).max() < 0.03 * len(unknown_lang_text.encode())


def test_supports_more_than_eight_languages(spark):
    def make_text(seed: int) -> str:
        alphabet = [chr(0x4E00 + 64 * (seed % 19) + letter) for letter in range(5)]
        return "".join(random.Random(seed).choices(alphabet, k=99))

    filters = language_id.fit_filters(
        make_documents(
            spark, map(make_text, range(38)), lang=lambda doc_id: f"L{doc_id % 19}"
        )
    )
    predictions = language_id.identify_languages(
        make_documents(spark, map(make_text, range(38, 57))), filters
    )
    assert column(predictions, "doc_id", "lang_pred") == {
        doc_id: f"L{doc_id}" for doc_id in range(19)
    }


def test_predicts_undetermined_without_labelled_examples(spark):
    docs = make_documents(spark, [generate_text(1, 20)])
    predictions = language_id.identify_languages(docs, language_id.fit_filters(docs))
    assert column(predictions, "doc_id", "lang_pred") == {0: "und"}


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = column(read_corpus_table(spark, data_dir, "documents"), "doc_id", "lang")
    rows = [
        row
        for row in rows_of(queries.predicted_languages(spark, data_dir))
        if row["held_out"]
    ]
    assert len(rows) > len(labels) / 10
    assert np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in rows]) > 0.98
