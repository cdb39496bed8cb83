"""Test every operator on edge-case rows, empty input, and columns that collide with its internal column names."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from ampatlas.llm import (
    bpe,
    fingerprints,
    html_extraction,
    language_id,
    mixing,
    perplexity_filter,
    quality_rules,
    queries,
    simhash,
    suffix_dedup,
    toxicity,
)
from ampatlas.llm.corpus import ROW_KEY
from tests.helpers import make_df, rows_of
from tests.llm.made_up import DOCUMENT_SCHEMA, edge_case_rows

CONFLICTING_COLUMNS = """anchor component component_id copies count counts decoded fingerprint host id_hash kept kept_text key
    n_words perplexity predicted rank removed_spans row score shard size target token_ids toxic trusted""".split()
VOCABULARY = bpe.Vocabulary([bytes([byte]) for byte in range(256)] + [b"sk", b"ska"])


def make_labels(docs):
    return docs.select("doc_id", expr("int(doc_id = 6) AS toxic"))


OPERATORS = {
    "bpe": lambda docs: bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY),
    "perplexity": lambda docs: perplexity_filter.classify_by_perplexity(
        docs, docs, order=2
    ),
    "mixing": queries.mix_plan,
    "fingerprints": fingerprints.fingerprint_documents,
    "language": lambda docs: language_id.identify_languages(
        docs, language_id.fit_filters(docs)
    ),
    "simhash": simhash.near_duplicate_groups,
    "suffixes": suffix_dedup.remove_repeats,
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, make_labels(docs))
    ),
    "html": lambda docs: html_extraction.extract_main_text(
        docs.withColumns(
            {"page_id": col("doc_id"), "url": col("source"), "html": col("text")}
        )
    ).withColumnRenamed("page_id", "doc_id"),
    "rules": lambda docs: quality_rules.apply_quality_rules(
        docs, quality_rules.fit_log_ratios(docs, docs)
    ),
}

# Expected output for null and empty texts.
EXPECTED_WITHOUT_TEXT = {
    "bpe": {"token_ids": [], "decoded": b""},
    "perplexity": {"perplexity": None, "kept": False},
    "mixing": {"size": 0, "copies": 0, "taken": 0},
    "fingerprints": {},
    "language": {"lang_pred": "und", "score": 0.0},
    "simhash": {"fingerprint": 0, "component_id": 1},
    "suffixes": {"removed_spans": [], "kept_bytes": b"", "kept_text": ""},
    "toxicity": {"predicted": 0, "offending_sentences": []},
    "html": {"text": "", "n_blocks": 0},
    "rules": {
        "n_words": 0,
        "n_repeat_words": 0,
        "base_failed": True,
        "score": None,
        "kept": False,
    },
}


@pytest.mark.parametrize("name", OPERATORS)
def test_each_edge_case_row_produces_one_output_row(shuffling, name):
    docs = make_df(shuffling, DOCUMENT_SCHEMA, edge_case_rows()).withColumns(
        {column: lit("mine") for column in CONFLICTING_COLUMNS}
    )
    result = OPERATORS[name](docs)
    assert len(set(result.columns)) == len(result.columns)
    rows = rows_of(result)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row["doc_id"] for row in edge_case_rows()
    )
    assert all(
        row.get("row", "mine") == row.get("key", "mine") == "mine" for row in rows
    )

    null_row, empty_row = (row for row in rows if row["doc_id"] in (1, 2))
    masked_fields = dict.fromkeys(["doc_id", *ROW_KEY]) | {"text": ""}
    assert null_row | masked_fields == empty_row | masked_fields
    assert {
        key: null_row[key] for key in EXPECTED_WITHOUT_TEXT[name]
    } == EXPECTED_WITHOUT_TEXT[name]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert rows_of(OPERATORS[name](make_df(spark, DOCUMENT_SCHEMA, []))) == []


@pytest.mark.parametrize("module", [mixing, quality_rules])
def test_native_operators_run_no_python_on_executors(spark, monkeypatch, module):
    plans = []
    original_parquet = type(spark.range(0).write).parquet

    def parquet_spy(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(type(spark.range(0).write), "parquet", parquet_spy)
    result = OPERATORS["mixing" if module is mixing else "rules"](
        make_df(spark, DOCUMENT_SCHEMA, edge_case_rows()[4:])
    )
    plans.append(result._jdf.queryExecution().executedPlan().toString())
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
