"""Test BPE encoding against tiktoken, and decoding with round trips."""

import hashlib
import random
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ampatlas.llm import bpe, pre_tokens, queries
from ampatlas.llm.corpus import read_corpus_table
from ampatlas.llm.perfect_hash import MinimalPerfectHash
from tests.helpers import by_key, column, make_df, rows_of
from tests.llm.made_up import make_documents, generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def ranks(vocabulary):
    return {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own",
        pat_str=pre_tokens.STANDARD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@settings(database=None, deadline=None)
@given(st.lists(st.binary(max_size=6), min_size=1, max_size=300, unique=True))
def test_hash_is_minimal_and_perfect(keys):
    assert sorted(MinimalPerfectHash(keys).slots(keys)) == list(range(len(keys)))


def test_rank_lookup_finds_all_tokens_without_false_positives(vocabulary, ranks):
    assert vocabulary.ranks_of(list(ranks)).tolist() == list(ranks.values())
    assert set(vocabulary.ranks_of([token + b"\xff\xfe" for token in ranks])) == {-1}


@settings(database=None, deadline=None, max_examples=1000)
@given(st.lists(st.text("''  \n\u3000\x1cstrevmldé1½.😀", max_size=12), max_size=5))
def test_standard_splitter_matches_regex_splitter(texts):
    texts = pa.array(["cut off", *texts])[1:]
    assert pre_tokens.split_standard(texts) == pre_tokens.regex_splitter(
        pre_tokens.STANDARD_PATTERN
    )(texts)


def test_character_classes_match_tiktoken_for_all_code_points():
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    for pattern, prefix in ((r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")):
        reference = tiktoken.Encoding(
            "kind", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}
        )
        counts = (
            pre_tokens.split_standard(pa.array([prefix + char for char in chars]))
            .value_lengths()
            .to_pylist()
        )
        matched_chars = "".join(
            char for char, count in zip(chars, counts) if count == 1
        )
        assert matched_chars == reference.decode(
            reference.encode_ordinary("".join(chars))
        )


def test_vocabulary_supports_custom_split_pattern(spark, ranks):
    pattern = r"\p{N}{1,3}|[^\p{N}]+"
    text = "In 1234567 ways, it's so"
    reference = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = bpe.encode(
        make_documents(spark, [text]),
        bpe.Vocabulary(list(ranks), pre_tokens.regex_splitter(pattern)),
    )
    assert encoded.first().token_ids == reference.encode_ordinary(text)


def test_equal_ranks_merge_left_to_right():
    assert bpe.merge_pairs(b"aaaaaaa", {b"a": 0, b"aa": 1, b"aaaa": 2}) == [2, 1, 0]


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="each of the 256 bytes"):
        bpe.Vocabulary([b"a"])
    with pytest.raises(ValueError, match="twice"):
        bpe.Vocabulary([bytes([byte % 256]) for byte in range(257)])


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rng = random.Random(1)
    alphabet = "aeé ß'stm\n\t\r\x1c\x85\u00a0\u2028\u3000 12½٣,.-中文😀\u0301\x00"
    texts = [
        "It's  what they'll say:\n\n\n   <|endoftext|>  ",
        "a" * 20_000 + " " * 5_000 + "7" * 3_000,
        generate_text(1, 200_000, "east"),
        *("".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(400)),
    ]
    actual = by_key(
        bpe.decode(bpe.encode(make_documents(spark, texts), vocabulary), vocabulary),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["token_ids"] == library.encode_ordinary(text)
        assert actual[doc_id]["decoded"] == text.encode()


def test_decode_skips_null_token_ids(spark, vocabulary, ranks):
    encoded = make_df(
        spark,
        "n int, token_ids array<int>",
        [(0, None), (1, [ranks[b"a"], None, ranks[b"b"]])],
    )
    assert column(bpe.decode(encoded, vocabulary), "n", "decoded") == {0: b"", 1: b"ab"}


def test_token_digests(spark, small_dir, library):
    texts = column(read_corpus_table(spark, small_dir, "documents"), "doc_id", "text")
    rows = rows_of(queries.token_digests(spark, small_dir))
    assert len(rows) == len(texts)
    for row in rows:
        token_ids = library.encode_ordinary(texts[row["doc_id"]])
        assert row["n_tokens"] == len(token_ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, token_ids)).encode()).hexdigest()
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
        )
