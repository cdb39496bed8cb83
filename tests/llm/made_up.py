"""Synthetic text in artificial languages, and edge-case rows that every operator must handle."""

import random

from tests.helpers import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "ska fjor hel vik sund bre tho ran gaar lund ek jø".split(),
    "south": "la mi co ra zón be lli ta que no sé du".split(),
    "east": "ка ро ви ще бу зна мо ли пре сто ю ж".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate sentences of random words, sampling the language's syllables from a Zipf distribution."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    words = [
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def make_documents(spark, texts, **column_fns):
    """Build a documents DataFrame with ids starting at 0. Other columns are given as functions of ``doc_id``."""
    rows = [
        {"doc_id": doc_id, "text": text}
        | {name: fn(doc_id) for name, fn in column_fns.items()}
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def edge_case_rows() -> list[dict]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    defaults = {"lang": "north", "source": "web", "n_chars": 0}
    duplicate_row = {"doc_id": 5, "text": generate_text(5, 120), **defaults}
    return [
        {"doc_id": 1, "text": None, **defaults},
        {"doc_id": 2, "text": "", **defaults},
        {"doc_id": 3, "text": " \t\n\x0b\x0c\r", **defaults},
        {"doc_id": 4, "text": generate_text(4, 170_000), **defaults},
        duplicate_row,
        duplicate_row,
        {
            "doc_id": 6,
            "text": generate_text(6, 90, "east") + " 😀 \x00",
            "lang": None,
            "source": None,
            "n_chars": None,
        },
        {"doc_id": 6, "text": generate_text(7, 90), **defaults},
        {"doc_id": None, "text": generate_text(8, 90), **defaults},
        dict.fromkeys(duplicate_row),
    ]
