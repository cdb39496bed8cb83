"""Test mix targets against hand-computed values, rates against optimality conditions, and copy counts by total."""

import math
import random
from collections import Counter

import pytest

from ampatlas.llm import mixing, queries
from ampatlas.llm.corpus import read_corpus_table
from tests.helpers import by_key, column, make_df, rows_of
from tests.llm.made_up import DOCUMENT_SCHEMA, make_documents

SOURCES = ["hot", "hot", "hot", "B", "a", "é", None, ""]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    texts = ["word\t" * math.ceil(rng.lognormvariate(4, 1)) for _ in range(2400)]
    return make_documents(
        spark, texts, source=lambda doc_id: SOURCES[doc_id % len(SOURCES)]
    )


@pytest.fixture(scope="module")
def plan(corpus):
    return mixing.plan_mix(corpus, mixing.cyclic_weights([5, 2, 1]), budget=1.2)


@pytest.fixture(scope="module")
def by_source(plan) -> dict:
    rows = rows_of(plan)
    return {
        source: [row for row in rows if row["source"] == source] for source in SOURCES
    }


def test_weights_cycle_in_code_point_order(spark):
    sources = make_df(
        spark, "source string", [(name,) for name in {*SOURCES, "\U0001f600", "\uffff"}]
    )
    weights = column(mixing.cyclic_weights([5, 2, 1])(sources), "source", "weight")
    assert weights == {
        "": 5,
        "B": 2,
        "a": 1,
        "hot": 5,
        "é": 2,
        "\uffff": 1,
        "\U0001f600": 5,
        None: 2,
    }


@pytest.mark.parametrize(
    "budget, expected",
    [
        (0.1, [62.5, 25, 12.5, 0, 0]),
        (1.5, [200, 600, 700, 0, 0]),
        (5, [200, 600, 1000, 0, 0]),
        (0, [0] * 5),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, expected):
    sizes = [("a", 100), ("b", 300), (None, 500), ("empty", 0), ("unnamed", 100)]
    assign_weights = mixing.named_weights({"a": 5, "b": 2, None: 1, "empty": 9})
    targets = mixing.allocate_source_targets(
        assign_weights(make_df(spark, "source string, source_size long", sizes)),
        budget,
        2,
    )
    assert column(targets, "source", "target") == pytest.approx(
        dict(zip(dict(sizes), expected, strict=True))
    )


def test_rates_follow_one_exponential_tilt_per_source_and_meet_target(by_source):
    tilts = []
    for rows in by_source.values():
        assert rows[0]["source_size"] == sum(row["size"] for row in rows)
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            rows[0]["target"], rel=1e-5
        )
        uncapped_tilts = [
            math.log(row["rate"]) / row["size"] for row in rows if row["rate"] < 2
        ]
        assert uncapped_tilts == pytest.approx(uncapped_tilts[:1] * len(uncapped_tilts))
        assert all(
            math.exp(uncapped_tilts[0] * row["size"]) >= 2
            for row in rows
            if uncapped_tilts and row["rate"] == 2
        )
        tilts += uncapped_tilts[:1]
    assert min(tilts) < 0 < max(tilts)


def test_copy_counts_are_rounded_rates_and_approximate_target(by_source):
    for rows in by_source.values():
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 2
            for row in rows
        )
        assert sum(row["taken"] for row in rows) == pytest.approx(
            rows[0]["target"], rel=0.005
        )


def test_plan_does_not_depend_on_partitioning_or_broadcasts(shuffling, corpus, plan):
    repartitioned_df = make_df(
        shuffling, DOCUMENT_SCHEMA, rows_of(corpus)[::-1]
    ).repartition(3)
    assert by_key(
        mixing.plan_mix(repartitioned_df, mixing.cyclic_weights([5, 2, 1]), 1.2),
        "doc_id",
    ) == by_key(plan, "doc_id")


def test_apply_mix_replicates_rows_as_planned(corpus, plan):
    mixed = mixing.apply_mix(corpus, plan)
    assert mixed.columns == corpus.columns
    assert Counter(row["doc_id"] for row in rows_of(mixed)) == +Counter(
        column(plan, "doc_id", "copies")
    )


def test_meets_target_far_below_source_size(spark):
    docs = make_documents(spark, ["word " * size for size in (1, 7, 5000)])
    rows = rows_of(mixing.plan_mix(docs, mixing.named_weights({None: 1}), budget=1e-5))
    assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
        5008e-5, rel=1e-5
    )


def test_distributes_copies_across_duplicate_rows(spark):
    docs = make_df(spark, DOCUMENT_SCHEMA, [{"doc_id": None, "text": "two words"}] * 10)
    plan = mixing.plan_mix(docs, mixing.named_weights({None: 1}), budget=1.3)
    assert sorted(row["copies"] for row in rows_of(plan)) == [1] * 7 + [2] * 3
    assert mixing.apply_mix(docs, plan).count() == 13


def test_source_mix(spark, small_dir):
    docs = by_key(read_corpus_table(spark, small_dir, "documents"), "doc_id")
    sizes = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(doc["text"].encode().split())
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))
    }, {}
    for _ in sizes:
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        capped |= {
            source: 2 * size
            for source, size in sizes.items()
            if words_per_weight * weights[source] > 2 * size
        }
    targets = {
        source: words_per_weight * weight for source, weight in weights.items()
    } | capped
    sampled_sizes = Counter()
    rows = rows_of(queries.source_mix(spark, small_dir))
    for row in rows:
        doc = docs.pop(row["doc_id"])
        assert (row["size"], row["source_size"]) == (
            len(doc["text"].encode().split()),
            sizes[doc["source"]],
        )
        assert (
            row["target"] == pytest.approx(targets[doc["source"]])
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        sampled_sizes[doc["source"]] += row["taken"]
    assert not docs
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            row["size"] for row in rows if row["source"] == source
        )
