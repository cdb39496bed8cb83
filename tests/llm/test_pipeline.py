"""Test each pipeline stage on a synthetic corpus, edge-case rows and empty input. The toxic term is fictional."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ampatlas.storage.scratch import stage
from tests.helpers import by_key, make_df, rows_of
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    make_documents,
    generate_text,
)

PASSAGE = generate_text(9000, 100)
TOXIC = range(0, 200, 8)
COPIES = range(200, 204)
QUOTING = (1, 2, 3)


def make_texts_with_duplicates() -> list[str]:
    texts = [generate_text(doc_id, 100 + doc_id) for doc_id in range(200)]
    for doc_id in TOXIC:
        texts[doc_id] += " You blorp."
    for doc_id in QUOTING:
        texts[doc_id] += f"{doc_id}{PASSAGE}"
    return texts + [
        texts[5],
        texts[5].upper().replace("Ø", "ø"),
        texts[6].replace(" ", "  "),
        texts[6],
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = make_texts_with_duplicates()
    docs = make_documents(
        spark,
        texts,
        source=lambda doc_id: "abc"[doc_id % 3],
        n_chars=lambda doc_id: len(texts[doc_id]),
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(150)]
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def collect_stage_outputs(docs, data_dir: str) -> list[list[dict]]:
    outputs, schema = [], docs.dtypes
    for stage_name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == schema, stage_name
        docs = stage(transform(docs.sparkSession, docs, data_dir))
        outputs.append(rows_of(docs))
    return outputs


def test_each_stage_applies_its_changes_and_preserves_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    non_toxic, deduplicated, trimmed, mixed, tokenized = collect_stage_outputs(
        docs, data_dir
    )

    expected = {
        doc_id: row
        for doc_id, row in by_key(docs, "doc_id").items()
        if doc_id not in TOXIC
    }
    assert by_key(non_toxic, "doc_id") == expected
    expected = {doc_id: row for doc_id, row in expected.items() if doc_id not in COPIES}
    assert by_key(deduplicated, "doc_id") == expected
    for doc_id in QUOTING:
        text = expected[doc_id]["text"].removesuffix(PASSAGE)
        expected[doc_id] |= {"text": text, "n_chars": len(text)}
    assert by_key(trimmed, "doc_id") == expected

    def count_words(rows: list[dict], sources: str) -> int:
        return sum(len(row["text"].split()) for row in rows if row["source"] in sources)

    assert all(row == expected[row["doc_id"]] for row in mixed)
    assert count_words(mixed, "a") == 2 * count_words(trimmed, "a")
    assert count_words(mixed, "b") == pytest.approx(
        2 * count_words(mixed, "c"), rel=0.02
    )
    assert count_words(mixed, "abc") == pytest.approx(
        1.5 * count_words(trimmed, "abc"), rel=0.01
    )

    digests = Counter(
        (row["doc_id"], hashlib.sha256(row["text"].encode()).hexdigest())
        for row in mixed
    )
    for result in (tokenized, rows_of(corpus_pipeline.run(spark, data_dir))):
        assert (
            Counter((row["doc_id"], row["decoded_sha256"]) for row in result) == digests
        )


def test_removes_passage_over_fifty_words_below_byte_threshold(spark, data_dir):
    passage = " ".join(f"ek{i:02}" for i in range(51))
    trimmed = corpus_pipeline.cut_repeated_passages(
        spark, make_documents(spark, [f"({passage})", f"[{passage}]"]), data_dir
    )
    assert sorted((row["text"], row["n_chars"]) for row in rows_of(trimmed)) == [
        ("()", 2),
        ("[]", 2),
    ]


def test_removes_passages_without_n_chars_column(spark, data_dir):
    docs = make_documents(spark, [f"({PASSAGE})", f"[{PASSAGE}]"]).select(
        "doc_id", "text"
    )
    assert sorted(
        corpus_pipeline.cut_repeated_passages(spark, docs, data_dir).collect()
    ) == [(0, "()"), (1, "[]")]


def test_handles_edge_case_rows_and_column_name_collisions(spark, data_dir):
    colliding_columns = {
        name: lit("mine")
        for name in ("row", "score", "predicted", "rank", "copies", "kept_text", "size")
    }
    outputs = collect_stage_outputs(
        make_df(spark, DOCUMENT_SCHEMA, edge_case_rows()).withColumns(
            colliding_columns
        ),
        data_dir,
    )
    ids_by_stage = [{row["doc_id"] for row in rows} for rows in outputs]
    assert ids_by_stage == [
        {None, 1, 2, 3, 4, 5, 6},
        *[{None, 1, 4, 5, 6}] * 2,
        *[{None, 4, 5, 6}] * 2,
    ]
    assert len(outputs[1]) == 6 and all(
        row[name] == "mine" for row in outputs[3] for name in colliding_columns
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    assert collect_stage_outputs(make_df(spark, DOCUMENT_SCHEMA, []), data_dir) == [
        []
    ] * len(corpus_pipeline.STAGES)
