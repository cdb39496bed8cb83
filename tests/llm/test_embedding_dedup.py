"""Test list decoding against exhaustive search, and duplicate groups against a brute-force all-pairs comparison."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ampatlas.llm import queries
from ampatlas.llm.embedding_dedup import find_near_duplicate_vectors
from ampatlas.llm.product_code import (
    MIN_FILTERS,
    ProductCode,
    estimate_num_codes,
    l2_normalize,
)
from tests.helpers import assert_same_rows, make_df, rows_of

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    vectors, noise = l2_normalize(vectors), np.random.default_rng(seed).standard_normal(
        vectors.shape
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - np.vecdot(noise, vectors)[:, None] * vectors
    )


def reference_components(vectors: np.ndarray) -> list[dict]:
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency, labels = unit_vectors @ unit_vectors.T >= 0.95, np.arange(len(vectors))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = next_labels
    return [
        {
            "vec_id": vec_id,
            "n_links": degree - 1,
            "component_id": label,
            "kept": label == vec_id,
        }
        for vec_id, (degree, label) in enumerate(
            zip(adjacency.sum(axis=1).tolist(), labels.tolist(), strict=True)
        )
    ]


def make_vector_df(spark, vectors: np.ndarray):
    return make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))


@pytest.mark.parametrize("dimensions", [3, 64, 100])
def test_list_decoding_returns_exactly_the_directions_above_threshold(dimensions):
    code = ProductCode.draw(dimensions, 8000, seed=1)
    directions = reduce(
        lambda acc, codewords: (acc[:, None] + codewords).reshape(-1, dimensions),
        code.words,
    )
    unit_vectors = l2_normalize(
        np.vstack(
            [
                np.random.default_rng(2).standard_normal((200, dimensions)),
                directions[:3],
            ]
        )
    )
    vector_indices, filters = code.decode(unit_vectors)
    for index, scores in enumerate(unit_vectors @ directions.T):
        above_threshold = scores >= min(code.height, np.sort(scores)[-MIN_FILTERS])
        assert (
            sorted(filters[vector_indices == index])
            == np.flatnonzero(above_threshold).tolist()
        )


def test_larger_tables_and_lower_thresholds_need_more_codes():
    cases = (1e7, 1.0), (1e7, 0.95), (1e11, 0.95), (1e7, 0.9)
    exact, baseline, larger_table, lower_threshold = (
        estimate_num_codes(*case, miss_rate=0.002) for case in cases
    )
    assert exact == 1 < baseline < min(larger_table, lower_threshold)


def test_matches_pairs_just_above_threshold_and_none_below(spark):
    base = np.random.default_rng(3).standard_normal((1500, 64))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:1000], 0.950001, 4),
            make_vectors_at_cosine(base[1000:], 0.949999, 5),
        ]
    )
    n_links = [
        row.n_links
        for row in find_near_duplicate_vectors(make_vector_df(spark, vectors))
        .orderBy("vec_id")
        .collect()
    ]
    assert sum(n_links[:1000]) >= 990 and n_links[:1000] == n_links[1500:2500]
    assert not any(n_links[1000:1500] + n_links[2500:])


@pytest.mark.parametrize("tile_vectors", [16, 1024])
def test_clusters_chains_and_duplicates_match_brute_force_components(
    shuffling, tile_vectors
):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((300, 32))
    clusters = [
        make_vectors_at_cosine(np.tile(base[0], (size, 1)), cosine, size)
        for size, cosine in ((120, 0.995), (50, 0.976))
    ]
    chain = [base[1:2]]
    for step in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.97, step))
    vectors = rng.permutation(
        np.vstack(
            [base, *clusters, *chain, clusters[0][:5], 3 * base[2:4], *[base[4]] * 40]
        )
    )
    actual = find_near_duplicate_vectors(
        make_vector_df(shuffling, vectors), miss_rate=1e-6, tile_vectors=tile_vectors
    )
    assert_same_rows(actual, reference_components(vectors))


def test_dense_cluster_links_are_counted_without_tile_comparisons(spark, staged):
    vectors = make_vectors_at_cosine(np.ones((600, 64)), 0.9999, 7)
    actual = find_near_duplicate_vectors(
        make_vector_df(spark, vectors), tile_vectors=10
    )
    assert {(row.n_links, row.component_id) for row in actual.collect()} == {(599, 0)}
    assert [table.rows for table in staged if table.columns == ["host", "guest"]] == [0]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    rows += [
        (22, [1.0, 2.0, 0.0]),
        (None, [-5.0]),
        (23, [1.0] * 3000),
        (24, [1.0] * 2999 + [0.0]),
    ]
    conflicting_columns = dict.fromkeys(
        ["node", "vector", "digest", "filters", "kept"], lit("mine")
    )
    actual = find_near_duplicate_vectors(
        make_df(spark, VECTOR_SCHEMA, rows).withColumns(conflicting_columns)
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, None]
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, None)]
    expected += [(23, 1, 23, True), (24, 1, 23, False)]
    assert_same_rows(
        actual, [dict(zip(actual.columns, row, strict=True)) for row in expected]
    )
    assert rows_of(find_near_duplicate_vectors(make_df(spark, VECTOR_SCHEMA, []))) == []


def test_embedding_duplicates(spark, small_dir, tmp_path):
    base = np.stack(
        pq.read_table(f"{small_dir}/embeddings.parquet")["embedding"].to_numpy()
    )
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:60], 0.99, 8),
            make_vectors_at_cosine(base[30:90], 0.985, 9),
        ]
    ).astype(np.float32)
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_same_rows(
        queries.embedding_duplicates(spark, str(tmp_path)),
        reference_components(vectors),
    )
