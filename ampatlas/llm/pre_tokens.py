"""Pre-tokenisation for byte-pair encoding. Merges never cross pre-token boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ampatlas.llm.blocks import SPACE, TextBlock, uint64_windows, to_list_array

# Splits each non-null text into a list of byte strings.
Splitter = Callable[[pa.Array], pa.Array]

# GPT-2 pre-tokens: contractions; runs of letters, digits or other symbols with an optional leading space; whitespace.
STANDARD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_SIGN, _LETTER, _NUMBER, _WHITE = range(4)
# ASCII separator characters, which Arrow treats as whitespace but Unicode does not.
_SEPARATORS = ["\x1c", "\x1d", "\x1e", "\x1f"]


def _classify_chars(chars: pa.Array) -> np.ndarray:
    """Classify each character as a letter, number, whitespace or other symbol."""
    is_whitespace = pc.and_not(
        pc.utf8_is_space(chars), pc.is_in(chars, pa.array(_SEPARATORS, chars.type))
    )
    conditions = list(
        map(
            np.asarray,
            [pc.utf8_is_alpha(chars), pc.utf8_is_numeric(chars), is_whitespace],
        )
    )
    return np.select(conditions, [_LETTER, _NUMBER, _WHITE], _SIGN).astype(np.uint8)


def _run_starts(block: TextBlock) -> np.ndarray:
    """Return a byte mask marking the start of each character-class run, including any leading space, and the end."""
    is_char_start = block.data >> 6 != 2
    non_ascii_bytes = block.data[block.data > 127]
    multibyte_chars = TextBlock(
        non_ascii_bytes,
        np.append(np.flatnonzero(non_ascii_bytes >> 6 == 3), len(non_ascii_bytes)),
    ).to_arrow()
    first_bytes = block.data[is_char_start]
    char_classes = _classify_chars(pa.array(map(chr, range(128)))).take(
        first_bytes, mode="clip"
    )
    char_classes[first_bytes > 127] = _classify_chars(
        multibyte_chars.view(pa.large_string())
    )

    starts = np.zeros(len(block.data) + 1, bool)
    starts[block.offsets] = True
    is_run_start = starts[:-1][is_char_start]
    class_changes = (char_classes[1:] != char_classes[:-1]) & ~is_run_start[1:]
    # Split off the last whitespace character before non-whitespace. If it is a space, it joins the next run.
    is_run_start[:-1] |= class_changes & (char_classes[:-1] == _WHITE)
    is_run_start[1:] |= class_changes & (first_bytes[:-1] != SPACE)
    starts[:-1][is_char_start] = is_run_start
    return starts


def _split_contractions(block: TextBlock, starts: np.ndarray) -> None:
    """For runs that start with a contraction, move the boundary after the apostrophe to the contraction's end."""
    apostrophes = np.flatnonzero((block.data == ord("'")) & starts[:-1])
    lookahead = uint64_windows(block.data)[apostrophes]
    remaining_bytes = block.offsets[block.text_of(apostrophes) + 1] - apostrophes
    for contraction in _CONTRACTIONS:
        size = len(contraction)
        matches = apostrophes[
            (lookahead % 256**size == int.from_bytes(contraction, "little"))
            & (remaining_bytes >= size)
        ]
        starts[matches + 1], starts[matches + size] = False, True


def split_standard(texts: pa.Array) -> pa.Array:
    """Return the matches of ``STANDARD_PATTERN`` in each text, vectorised over all texts and without copying them."""
    block = TextBlock.of(texts)
    starts = _run_starts(block)
    _split_contractions(block, starts)
    offsets = np.flatnonzero(starts)
    return to_list_array(
        TextBlock(block.data, offsets).to_arrow(),
        np.diff(np.searchsorted(offsets, block.offsets)),
    )


def regex_splitter(pattern: str) -> Splitter:
    """Return a slower, regex-based splitter for vocabularies trained with a different pattern."""
    compiled = regex.compile(pattern)
    return lambda texts: pa.array(
        list(map(compiled.findall, texts.to_pylist())), pa.list_(pa.large_binary())
    )
