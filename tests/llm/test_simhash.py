"""Test SimHash fingerprints, fuzzy keys, near-duplicate pairs and groups against brute-force references."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from ampatlas.llm import golay, queries, simhash
from ampatlas.llm.corpus import WORD_PATTERN, read_corpus_table
from tests import brute_force
from tests.helpers import by_key, column, make_df, rows_of
from tests.llm.made_up import make_documents, generate_text


def plain_simhash(text: str) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_pairs(fingerprints: dict[int, int], max_distance: int) -> set[tuple]:
    pairs = itertools.combinations(sorted(fingerprints), 2)
    return {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


def signed(value: int) -> int:
    return value - 2**64 * (value >> 63)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "É two",
        "a\u00a0b\x1cc d\x0be F",
        "x y z " * 9,
        generate_text(1, 400),
    ],
)
def test_fingerprint_matches_reference(text):
    assert simhash.simhash(text.encode()) == signed(plain_simhash(text))


def test_golay_code_is_perfect():
    assert set(
        np.bincount(golay.decode(np.arange(2**golay.LENGTH, dtype=np.int32)))
    ) == {2**golay.CHECK_BITS}


def test_fingerprints_within_hamming_distance_two_share_a_key():
    flip_masks = [
        1 << a | 1 << b
        for a, b in itertools.combinations_with_replacement(range(64), 2)
    ]
    for value in [
        0,
        2**64 - 1,
        *(random.Random(seed).getrandbits(64) for seed in range(30)),
    ]:
        keys, counts = golay.fuzzy_keys(
            np.array([signed(value ^ mask) for mask in [0, *flip_masks]])
        )
        original_keys, *variant_key_sets = map(
            set, np.split(keys, np.cumsum(counts)[:-1])
        )
        assert (
            all(original_keys & variant_keys for variant_keys in variant_key_sets)
            and counts.max() <= 33
        )


@pytest.mark.parametrize("distance, max_bucket", [(2, 64), (2, 3), (1, 3)])
def test_finds_all_pairs_in_dense_near_duplicate_clusters(
    shuffling, distance, max_bucket
):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    variable_bits = rng.sample(range(63), 15) + [63]
    variants = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 4)))
        for centre in centres * 200
    }
    fingerprints = dict(enumerate(variants))
    fingerprints_df = make_df(
        shuffling,
        "node long, fingerprint long",
        list(enumerate(map(signed, fingerprints.values()))),
    )
    actual = simhash.find_near_duplicate_pairs(fingerprints_df, distance, max_bucket)
    assert set(map(tuple, actual.collect())) == reference_pairs(fingerprints, distance)


def test_groups_transitively_and_keeps_one_document_per_group(spark):
    words = generate_text(3, 1500).split()
    texts = [generate_text(4, 200)] * 30 + [
        generate_text(seed, 100) for seed in range(10, 30)
    ]
    for step in range(60):
        words[25 * step] = "changed"
        texts.append(" ".join(words))
    random.Random(0).shuffle(texts)
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    expected = brute_force.connected_components(
        fingerprints, reference_pairs(fingerprints, 2)
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in expected.items()
    )

    docs = make_documents(spark, texts)
    assert (
        column(simhash.near_duplicate_groups(docs), "doc_id", "component_id")
        == expected
    )
    deduplicated = simhash.drop_near_duplicates(docs.union(docs))
    assert column(deduplicated, "doc_id", "text") == {
        component_id: texts[component_id] for component_id in expected.values()
    }


def test_near_duplicates_query_matches_reference(spark, small_dir):
    docs = rows_of(read_corpus_table(spark, small_dir, "documents"))
    fingerprints = {row["doc_id"]: plain_simhash(row["text"]) for row in docs}
    components = brute_force.connected_components(
        fingerprints, reference_pairs(fingerprints, 2)
    )
    assert by_key(queries.near_duplicates(spark, small_dir), "doc_id") == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": components[doc_id],
        }
        for doc_id, value in fingerprints.items()
    }
