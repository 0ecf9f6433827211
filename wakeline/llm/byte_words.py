"""Vectorized pre-tokenization that splits texts into the words within which byte-level BPE applies merges.

A word is an English contraction suffix, a run of letters, numbers or other symbols with at most one leading space,
or a run of whitespace. Word boundaries depend only on adjacent characters, so array comparisons can
find them all without allocating a Python object per word.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import tokenizers

OTHER, LETTER, NUMBER, SPACE = range(4)
# Suffixes that can follow the apostrophe in a contraction.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of the ``tokenizers`` library rather than Python's."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in {
        LETTER: r"\p{L}",
        NUMBER: r"\p{N}",
        SPACE: r"\s",
    }.items():
        members = tokenizers.normalizers.Replace(
            tokenizers.Regex(f"[^{pattern}]+"), ""
        ).normalize_str(all_chars)
        classes[_code_points(members)] = char_class
    return classes


def _find_word_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return each word's start offset and the final end offset in concatenated texts delimited by ``text_offsets``."""
    within_text = np.ones(len(code_points) + 1, bool)
    within_text[text_offsets] = False
    is_boundary = ~within_text
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word. If it is a plain space, it becomes part of that word.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & within_text[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces + 1] = code_points[last_spaces] != ord(" ")
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[within_text[ends]]
            ends = ends[code_points[ends] == ord(letter)] + 1
        is_boundary[ends - len(suffix)], is_boundary[ends] = False, True
    return np.flatnonzero(is_boundary)


def split_words(texts: Sequence[str], classes: np.ndarray) -> pa.ListArray:
    """Split each text into UTF-8 encoded words. An empty text produces an empty list."""
    joined = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    code_points = _code_points(joined)
    data = joined.encode()
    boundaries = _find_word_boundaries(
        code_points, classes.take(code_points), text_offsets
    )
    is_char_start = np.append(np.frombuffer(data, np.uint8) >> 6 != 2, True)
    byte_offsets = np.flatnonzero(is_char_start)[boundaries].astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, text_offsets), words)
