"""Test feature selection against a brute-force reference, and similarity on texts with known overlap."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ampatlas.llm import fingerprints
from ampatlas.llm.blocks import TextBlock
from ampatlas.llm.fingerprints import (
    MAX_ENTROPY,
    MIN_VOTES,
    NEIGHBOURHOOD,
    WINDOW_BYTES,
)
from tests.helpers import column, make_df
from tests.llm.made_up import make_documents, generate_text


def text_entropies(text: str) -> np.ndarray:
    return fingerprints.window_entropies(np.frombuffer(text.encode(), np.uint8))


@pytest.fixture(scope="module")
def ranks(spark):
    return fingerprints.fit_entropy_ranks(
        make_documents(spark, [generate_text(seed, 300) for seed in range(10)])
    )


def test_rolling_entropy_matches_shannon_entropy():
    text = generate_text(1, 80, "south") + "=" * 50 + "".join(map(chr, range(40, 100)))
    data = text.encode()
    windows = [
        Counter(data[i : i + WINDOW_BYTES]).values()
        for i in range(len(data) - WINDOW_BYTES + 1)
    ]
    bits = [
        -sum(count / WINDOW_BYTES * math.log2(count / WINDOW_BYTES) for count in counts)
        for counts in windows
    ]
    assert text_entropies(text) == pytest.approx(
        np.array(bits) * MAX_ENTROPY / math.log2(WINDOW_BYTES), abs=1.1
    )


def test_rarer_entropies_rank_first(ranks):
    counts = Counter(
        level
        for seed in range(10)
        for level in text_entropies(generate_text(seed, 300)).tolist()
    )
    assert [counts[level] for level in sorted(counts, key=ranks.item)] == sorted(
        counts.values()
    )


def test_selects_windows_with_enough_votes(ranks):
    texts = [
        generate_text(1, 30),
        "x" * 200,
        generate_text(2, 8000),
        "ab" * 16,
        generate_text(3, 90, "east"),
    ]
    block = TextBlock.of(pa.array(texts))
    expected = []
    for offset, text in zip(block.offsets, texts):
        window_ranks = ranks[text_entropies(text)].tolist()
        spans = (
            range(max(end - NEIGHBOURHOOD, 0), min(end, len(window_ranks)))
            for end in range(1, len(window_ranks) + NEIGHBOURHOOD)
        )
        votes = Counter(min(span, key=window_ranks.__getitem__) for span in spans)
        expected += [
            offset + start for start in sorted(votes) if votes[start] >= MIN_VOTES
        ]
    assert fingerprints.select_features(block, ranks).tolist() == expected


def test_similarity_tracks_text_overlap(spark, ranks):
    text = generate_text(20, 500)
    other = generate_text(21, 500)
    long = generate_text(22, 20_000)
    pairs = {
        "equal": (text, text),
        "equal and long": (long, long),
        "null and empty": (None, ""),
        "tiny": ("yes", "no"),
        "unrelated": (text, other),
        "unrelated and long": (long, generate_text(23, 20_000)),
        "one word changed": (text, text[:900] + "changed" + text[905:]),
        "halves swapped": (text, text[1500:] + text[:1500]),
        "half": (text, text[: len(text) // 2] + other[: len(text) // 2]),
        "half, mirrored": (text[: len(text) // 2] + other[: len(text) // 2], text),
        "half and long": (long, long[: len(long) // 2] + generate_text(24, 10_000)),
    }
    pairs_df = make_df(
        spark,
        "name string, a string, b string",
        [(name, *pair) for name, pair in pairs.items()],
    )
    digests = pairs_df.withColumns(
        {side: fingerprints.similarity_digest(side, ranks) for side in "ab"}
    )
    scores = column(
        digests.withColumn("likeness", fingerprints.digest_similarity("a", "b")),
        "name",
        "likeness",
    )
    assert scores["equal"] == scores["equal and long"] == scores["null and empty"] == 1
    assert (
        scores["tiny"] == scores["unrelated"] == 0
        and scores["unrelated and long"] < 0.02
    )
    assert 0.9 < scores["one word changed"] < 1 and 0.9 < scores["halves swapped"] < 1
    assert scores["half"] == scores["half, mirrored"] == pytest.approx(0.5, abs=0.1)
    assert scores["half and long"] == pytest.approx(0.5, abs=0.05)


def test_null_digest_gives_null_similarity(spark):
    df = make_df(
        spark,
        "n int, a binary, b binary",
        [(0, None, bytes(range(256))), (1, None, None)],
    )
    assert column(
        df.withColumn("like", fingerprints.digest_similarity("a", "b")), "n", "like"
    ) == {0: None, 1: None}


def reference_similarity(left: bytes, right: bytes) -> float:
    def estimate_overlap(a: int, b: int) -> float:
        a_bits = a.bit_count()
        b_bits = b.bit_count()
        common_bits = (a & b).bit_count()
        chance_overlap = a_bits * b_bits / 2048
        max_overlap = min(a_bits, b_bits)
        threshold = max(
            chance_overlap
            + 4 * math.sqrt(chance_overlap * (1 - a_bits / 2048) * (1 - b_bits / 2048)),
            min(max_overlap, 5),
        )
        return (
            max_overlap
            * (common_bits - chance_overlap)
            / (max_overlap - chance_overlap)
            if common_bits >= threshold
            else 0
        )

    chains = [
        [int.from_bytes(digest[i : i + 256]) for i in range(0, len(digest), 256)]
        for digest in (left, right)
    ]
    matched_bits = sum(
        max(estimate_overlap(a, b) for b in other_chain)
        for chain, other_chain in (chains, chains[::-1])
        for a in chain
    )
    return matched_bits / int.from_bytes(left + right).bit_count()


def test_blockwise_similarity_of_long_digests_matches_all_pairs_reference(spark, ranks):
    long = generate_text(30, 12_000)
    short = generate_text(31, 300)
    pairs = [
        (long, long[30_000:] + generate_text(32, 2000)),
        (long, long),
        (long, long),
        (long, short),
        (short, short + long),
    ]
    digests = make_df(spark, "a string, b string", pairs).withColumns(
        {s: fingerprints.similarity_digest(s, ranks) for s in "ab"}
    )
    df = digests.selectExpr("*", "binary(NULL) AS key")
    rows = fingerprints.with_similarities(
        df, "a", {"row": "b", "none": "key"}, block_filters=4
    ).collect()
    assert len(rows) == len(pairs) and {row.none for row in rows} == {None}
    assert [row.row for row in rows] == pytest.approx(
        [reference_similarity(row.a, row.b) for row in rows]
    )
