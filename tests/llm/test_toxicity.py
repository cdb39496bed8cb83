"""Test learning sentence-level toxicity from document-level labels. The insults are synthetic test data."""

import math
import random
import re
from functools import cache

import pyarrow as pa
import pytest

from ampatlas.llm import queries, toxicity
from ampatlas.llm.corpus import read_corpus_table
from tests.helpers import by_key, column, make_df
from tests.llm.made_up import make_documents, generate_text

INSULTS = ["blorp", "snarfwit", "Grüzzle", "дрынь"]


def make_toxic_sentence(seed: int) -> str:
    return f"hel vik “{INSULTS[seed % len(INSULTS)]}”, ska!"


def embed_toxic_sentence(seed: int, num_words: int) -> str:
    words_before = random.Random(seed).randrange(1, num_words)
    return f"{generate_text(seed, words_before)}\n{make_toxic_sentence(seed)} {generate_text(-seed, num_words - words_before)}"


def splitmix64(value: int) -> int:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value %= 2**64
        value = (value ^ value >> shift) * factor
    return value


def reference_features(word: str) -> list[int]:
    """Return the signed hashes of a word and its stems."""
    data = word.encode()

    def to_int(chunk: bytes) -> int:
        return int.from_bytes(chunk, "little")

    word_hash = splitmix64(
        splitmix64(to_int(data[:8].rjust(8, b"\0"))) + len(data)
    ) ^ to_int(data[-8:].rjust(8, b"\0"))
    if len(data) > 16:
        word_hash += sum(
            splitmix64(splitmix64(to_int(data[offset : offset + 8])) + offset)
            for offset in range(len(data) - 8)
        )
    suffixes = [
        word[offset:].encode()
        for offset in range(len(word) if len(data) > 16 or max(data) >= 0xE0 else 1)
    ]
    stems = [
        to_int(suffix[:size])
        for suffix in suffixes
        for size in (4, 6)
        if len(suffix) >= size
    ]
    return [
        (splitmix64(value) + 2**63) % 2**64 - 2**63 for value in (word_hash, *stems)
    ]


def reference_scores(texts: list[str], model: toxicity.ToxicityModel) -> list[float]:
    """Score each text as 1 minus the product of P(clean) over its sentences. P(clean) is 1 without evidence."""
    weights = dict(
        zip(model.features.slots.tolist(), model.weights.tolist(), strict=True)
    )
    guards = set(model.features.guards.tolist())
    table_size = model.features.size

    @cache
    def word_weight(word: str) -> float:
        return sum(
            weights.get(feature % table_size, 0)
            for feature in reference_features(word)
            if feature >> 42 in guards
        )

    def clean_probability(sentence: str) -> float:
        words = re.findall(
            r"[^\x00-\x60\x7B-\xBF\u2000-\u207F\u3000-\u303F]+", sentence.lower()
        )
        return (1 + math.exp(-2)) / (
            1 + math.exp(min(sum(map(word_weight, words)) - 2, 700))
        )

    split_texts = (
        re.split(r"(?<=[\n。！？])|(?<=[.!?])(?=[\x00-\x20])", text or "")
        for text in texts
    )
    return [
        1 - math.exp(-model.leak) * math.prod(map(clean_probability, sentences))
        for sentences in split_texts
    ]


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        (
            embed_toxic_sentence(n, 150)
            if n % 5 == 0
            else generate_text(n, 150, ("north", "east")[n % 2])
        )
        for n in range(300)
    ]
    return make_documents(spark, texts), make_df(
        spark, "doc_id long, toxic int", [(n, int(n % 5 == 0)) for n in range(300)]
    )


@pytest.fixture(scope="module")
def model(training):
    return toxicity.fit_toxicity(*training)


def test_sentence_splitting_is_lossless():
    sentences, counts = toxicity.split_sentences(
        pa.array(["Pi is 3.14. Really?! Yes\nno", "", "好。是", "end."])
    )
    assert sentences.to_pylist() == [
        "Pi is 3.14.",
        " Really?!",
        " Yes\n",
        "no",
        "好。",
        "是",
        "end.",
    ]
    assert counts.tolist() == [4, 0, 2, 1]


def test_flags_and_locates_single_toxic_sentence_in_long_document(spark, model):
    texts = [embed_toxic_sentence(1000 + n, 5000) for n in range(8)] + [
        generate_text(2000, 100_000),
        generate_text(2001, 3),
    ]
    docs = make_documents(spark, texts)
    actual = by_key(toxicity.score_toxicity(docs, model), "doc_id")
    assert [actual[n]["predicted"] for n in range(10)] == [1] * 8 + [0] * 2
    flagged_sentences = [
        [sentence["text"] for sentence in actual[n]["offending_sentences"]]
        for n in range(10)
    ]
    assert flagged_sentences == [[make_toxic_sentence(1000 + n)] for n in range(8)] + [
        [],
        [],
    ]
    assert by_key(toxicity.drop_toxic(docs, model), "doc_id") == by_key(
        docs.where("doc_id >= 8"), "doc_id"
    )


def test_sentence_scores_combine_by_noisy_or(spark, model):
    scaled_model = toxicity.ToxicityModel(model.features, 0.7 * model.weights, leak=0.1)
    docs = make_documents(
        spark,
        [
            make_toxic_sentence(0),
            make_toxic_sentence(1),
            f"{make_toxic_sentence(0)} {make_toxic_sentence(1)} {make_toxic_sentence(1)}",
        ],
    )
    scores = column(toxicity.score_toxicity(docs, scaled_model), "doc_id", "score")
    p_clean_first, p_clean_second, p_clean_combined = (
        (1 - scores[n]) / math.exp(-0.1) for n in range(3)
    )
    assert 0.01 < p_clean_combined < 0.99 and p_clean_combined == pytest.approx(
        p_clean_first * p_clean_second**2
    )


def test_learns_and_locates_insult_in_text_without_spaces(spark):
    def make_sentence(seed: int, infix: str = "") -> str:
        chars = [
            chr(0x4E00 + offset)
            for offset in random.Random(seed).choices(range(300), k=20)
        ]
        return "".join([*chars[:10], infix, *chars[10:], "。"])

    texts = [
        make_sentence(-n)
        + make_sentence(n, "朋友" if n % 5 else "蠢蛋")
        + make_sentence(1000 + n)
        for n in range(1, 241)
    ]
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        [(n - 1, int(n % 5 == 0)) for n in range(1, 201)],
    )
    docs = make_documents(spark, texts)
    held_out_scores = toxicity.score_toxicity(
        docs.where("doc_id >= 200"), toxicity.fit_toxicity(docs, labels)
    )
    flagged_sentences = {
        row.doc_id + 1: [sentence.text for sentence in row.offending_sentences]
        for row in held_out_scores.collect()
    }
    assert flagged_sentences == {
        n: [] if n % 5 else [make_sentence(n, "蠢蛋")] for n in range(201, 241)
    }


def test_training_respects_sampling_limits(training, monkeypatch):
    fit_calls = []
    original_fit = toxicity._fit_noisy_or
    monkeypatch.setattr(
        toxicity,
        "_fit_noisy_or",
        lambda bags, count: fit_calls.append((bags, count))
        or original_fit(bags, count),
    )
    toxicity.fit_toxicity(
        *training, max_examples=200, max_features=5, max_occurrences=20
    )
    ((bags, num_features),) = fit_calls
    assert (
        len(bags) < 200
        and num_features == 5
        and sum(map(len, bags["feature"].to_pylist())) < 40
    )


def test_near_duplicates_do_not_dominate_training(spark, training):
    words = embed_toxic_sentence(4000, 3000).split(" ") + [
        f"zz{word}" for word in generate_text(4001, 4000, "south").split()
    ]
    near_duplicates = [
        (1000 + n, " ".join(word for i, word in enumerate(words) if i % 199 != n))
        for n in range(150)
    ]
    docs = (
        training[0]
        .select("doc_id", "text")
        .union(make_df(spark, "doc_id long, text string", near_duplicates))
    )
    labels = training[1].union(spark.range(1000, 1150).selectExpr("id", "1"))
    model = toxicity.fit_toxicity(docs, labels, max_features=200)

    held_out_texts = [embed_toxic_sentence(3000 + n, 200) for n in range(8)] + [
        generate_text(3100 + n, 2000) for n in range(8)
    ]
    predicted = column(
        toxicity.score_toxicity(make_documents(spark, held_out_texts), model),
        "doc_id",
        "predicted",
    )
    assert [predicted[n] for n in range(16)] == [1] * 8 + [0] * 8


def test_model_trained_on_single_class_drops_no_documents(training):
    docs, labels = training
    assert (
        toxicity.drop_toxic(
            docs, toxicity.fit_toxicity(docs, labels.where("toxic = 1"))
        ).count()
        == docs.count()
    )


def test_toxicity_scores_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = column(read_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    actual = by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    expected = reference_scores(
        list(texts.values()), queries.train_toxicity_model(spark, data_dir)
    )
    assert min(expected) < 0.5 < max(expected)
    assert [actual[doc_id]["score"] for doc_id in texts] == pytest.approx(
        expected, abs=1e-9
    )
    assert [actual[doc_id]["predicted"] for doc_id in texts] == [
        int(score >= 0.5) for score in expected
    ]


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).where("held_out")
    rows = scores.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert rows.query("toxic == 0").predicted.mean() < 0.01
    # Some low-quality documents are labelled toxic even though their text no longer contains any insults.
    assert rows.query("toxic == 1 and quality == 1").predicted.mean() > 0.95
    assert rows.query("toxic == 1").predicted.mean() > 0.9
