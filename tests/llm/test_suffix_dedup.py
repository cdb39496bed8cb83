"""Test suffix sorting against Python's sort, and substring deduplication against a brute-force sliding-window count."""

import hashlib
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ampatlas.llm import queries, suffix_dedup
from ampatlas.llm.corpus import read_corpus_table
from ampatlas.llm.deep_shallow import rank_suffixes
from tests.helpers import by_key, column, make_df, rows_of
from tests.llm.made_up import DOCUMENT_SCHEMA, make_documents, generate_text


def reference_removal(texts: list[str], length: int) -> list[tuple[list[dict], bytes]]:
    encoded = [text.encode() for text in texts]
    window_counts = Counter(
        data[offset : offset + length]
        for data in encoded
        for offset in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if window_counts[data[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"\1" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
                    if not is_duplicate
                ),
            )
        )
    return results


def reference_passages(
    texts: list[str], length: int, min_words: int, min_bytes: int
) -> list[list[dict]]:
    def is_long(passage: bytes) -> bool:
        return len(passage) >= min_bytes or len(passage.split()) >= min_words

    removals = zip(texts, reference_removal(texts, length), strict=True)
    return [
        [span for span in spans if is_long(text.encode()[span["start"] : span["end"]])]
        for text, (spans, _) in removals
    ]


def generate_overlapping_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    source = generate_text(2, 150, "south")

    def sample_fragment() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 110)] + "".join(
            rng.choices("xy", k=rng.randint(0, 30))
        )

    return [
        "".join(sample_fragment() for _ in range(rng.randint(0, 4))) for _ in range(60)
    ]


def assert_removal_matches_reference(spark, texts: list[str], length: int, **options):
    actual = by_key(
        suffix_dedup.remove_repeats(make_documents(spark, texts), length, **options),
        "doc_id",
    )
    for doc_id, expected in enumerate(reference_removal(texts, length)):
        assert (
            actual[doc_id]["removed_spans"],
            actual[doc_id]["kept_bytes"],
        ) == expected


@settings(database=None, deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from(
            [b"a" * 40, b"ab" * 25, b"\xff", b"\x00", b"b", bytes(range(100, 150))]
        ),
        max_size=30,
    ),
    st.sampled_from([8, 13, 32, 33, 100]),
)
def test_deep_shallow_sorting_orders_suffixes_with_long_common_prefixes(parts, depth):
    data = b"".join(parts) + b"a" * depth
    prefixes = [
        data[offset : offset + depth] for offset in range(len(data) - depth + 1)
    ]
    ranks = rank_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(prefixes)), depth
    )
    sorted_prefixes = sorted(prefixes)
    assert ranks.tolist() == [
        bisect_left(sorted_prefixes, prefix) for prefix in prefixes
    ]


def test_removal_matches_reference_at_length_threshold(any_session):
    shared = generate_text(1, 400)
    unique = [generate_text(seed, 150) for seed in range(10, 22)]
    texts = [
        unique[0] + "<" + shared[:400] + ">" + unique[1],
        unique[2] + "[" + shared[:400] + "]",
        "<" + shared[500:899] + ">" + unique[3],
        unique[4] + "[" + shared[500:899] + "]",
        unique[5] + shared[1000:1500] + unique[6] + shared[1000:1500],
        unique[7] + shared[1600:1800],
        shared[1800:2000] + unique[8],
        shared[1600:2000],
        "z" * 400,
        "y" * 401,
        unique[9][:150] * 4,
        "abc" * 20_000,
        *[unique[10]] * 25,
    ]
    assert_removal_matches_reference(any_session, texts, 400)


@pytest.mark.parametrize(
    "length, max_anchor_suffixes", [(9, 10**6), (50, 10**6), (50, 60)]
)
def test_removal_matches_reference_on_random_overlapping_texts(
    shuffling, length, max_anchor_suffixes
):
    assert_removal_matches_reference(
        shuffling,
        generate_overlapping_texts(length),
        length,
        max_anchor_suffixes=max_anchor_suffixes,
    )


@pytest.mark.parametrize("max_anchor_suffixes", [10**6, 40])
def test_single_search_handles_two_length_thresholds(shuffling, max_anchor_suffixes):
    texts = [*generate_overlapping_texts(1), "ab" * 20, "cd" * 100]
    marked = suffix_dedup.remove_repeats_and_mark_passages(
        make_documents(shuffling, texts), 60, 7, 24, max_anchor_suffixes
    )
    rows = rows_of(marked.orderBy("doc_id"))
    assert [
        (row["removed_spans"], row["kept_bytes"]) for row in rows
    ] == reference_removal(texts, 60)
    assert [row["passage_spans"] for row in rows] == reference_passages(
        texts, 24, 7, 60
    )


def test_skewed_anchors_are_searched_once_per_level_for_similar_lengths(
    spark, monkeypatch
):
    levels = []
    original_search = suffix_dedup._candidates

    def search_spy(rows, lengths, level):
        levels.append(level)
        return original_search(rows, lengths, level)

    monkeypatch.setattr(suffix_dedup, "_candidates", search_spy)
    texts = [*generate_overlapping_texts(4), "ab" * 26, "cd" * 100]
    marked = suffix_dedup.remove_repeats_and_mark_passages(
        make_documents(spark, texts), 48, 7, 47, 10
    )
    rows = rows_of(marked.orderBy("doc_id"))
    assert [
        (row["removed_spans"], row["kept_bytes"]) for row in rows
    ] == reference_removal(texts, 48)
    assert [row["passage_spans"] for row in rows] == reference_passages(
        texts, 47, 7, 48
    )
    assert levels == [0, 1, 2]


def test_sort_buckets_stay_bounded_for_frequent_line_in_varying_contexts(
    spark, monkeypatch
):
    rng = random.Random(3)
    line = generate_text(9, 40)[:75]
    max_bucket_sizes = []
    original_sort = suffix_dedup._sorted_stretches

    def sort_spy(segments, *args):
        max_bucket_sizes.append(
            segments.groupBy("anchor")
            .sum("windows")
            .selectExpr("coalesce(max(`sum(windows)`), 0)")
            .first()[0]
        )
        return original_sort(segments, *args)

    monkeypatch.setattr(suffix_dedup, "_sorted_stretches", sort_spy)
    texts = [
        line.join("".join(rng.choices("abcé", k=60)) for _ in range(2))
        for _ in range(300)
    ]
    assert_removal_matches_reference(
        spark, texts + texts[:5] * 3, 80, max_anchor_suffixes=200
    )
    assert len(max_bucket_sizes) == 3 and 0 < max(max_bucket_sizes) <= 200


def test_drops_partial_utf8_characters_and_treats_identical_null_id_rows_as_duplicates(
    spark,
):
    shared = generate_text(3, 100)
    null_id_text = generate_text(4, 100)
    rows = [
        {"doc_id": 1, "text": f"a{shared}é!"},
        {"doc_id": 1, "text": f"b{shared}è?"},
        *[{"text": null_id_text}] * 2,
    ]
    actual = rows_of(suffix_dedup.remove_repeats(make_df(spark, DOCUMENT_SCHEMA, rows)))
    assert sorted((row["kept_text"], row["kept_bytes"]) for row in actual) == [
        ("", b""),
        ("", b""),
        ("a!", b"a\xa9!"),
        ("b?", b"b\xa8?"),
    ]


def test_texts_are_shuffled_once(spark):
    result = suffix_dedup.remove_repeats(
        make_documents(spark, [generate_text(1, 100)] * 2)
    ).select("doc_id", "kept_text")
    assert [row.kept_text for row in result.collect()] == ["", ""]
    assert re.search(
        r"ReusedExchange \[id_hash#\w+, content_hash#\w+, text#",
        result._jdf.queryExecution().toString(),
    )


def test_repeated_passages_query_matches_reference(spark, small_dir):
    texts = column(read_corpus_table(spark, small_dir, "documents"), "doc_id", "text")
    actual = by_key(queries.repeated_passages(spark, small_dir), "doc_id")
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(), reference_removal(list(texts.values()), 400), strict=True
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert list(actual[doc_id].values())[:5] == [
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        ]
    for doc_id, spans in zip(
        texts, reference_passages(list(texts.values()), 200, 51, 400), strict=True
    ):
        data = texts[doc_id].encode()
        remaining_bytes = bytes(
            byte
            for offset, byte in enumerate(data)
            if not any(span["start"] <= offset < span["end"] for span in spans)
        )
        assert list(actual[doc_id].values())[5:] == [
            len(spans),
            len(data) - len(remaining_bytes),
            remaining_bytes.decode(errors="ignore"),
        ]


def test_removes_passages_meeting_word_or_byte_threshold(spark):
    def make_numbered_words(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i:02}" for i in range(num_words))

    long_by_words = make_numbered_words("ab", 51)
    below_thresholds = make_numbered_words("cdef", 50)
    long_by_bytes = "".join(map(chr, range(0x4E00, 0x4E90)))
    texts = [
        f"{delimiter}{passage}{delimiter}"
        for passage in (long_by_words, below_thresholds, long_by_bytes)
        for delimiter in "<>"
    ]
    rows = (
        suffix_dedup.remove_long_passages(make_documents(spark, [*texts, None, ""]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in rows] == [
        "<<",
        ">>",
        *texts[2:4],
        "<<",
        ">>",
        "",
        "",
    ]
    assert [len(row.removed_spans) for row in rows] == [1, 1, 0, 0, 1, 1, 0, 0]
