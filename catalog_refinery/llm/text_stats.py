"""Counts that describe the form of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from catalog_refinery.llm.words import BYTE_VALUES, find_words, groups_in_texts, per_text, span_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
#: What ``text_stats`` counts, per text.
STATS = (
    "n_words",  # words between blanks
    "word_chars",  # code points in words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in three-word windows that the text has twice or more
    "n_lines",  # lines with a word
    "n_upper",  # A-Z
    "n_lower",  # a-z and characters beyond ASCII
    "n_digits",
    "n_marks",  # sentence punctuation
    "n_types",  # distinct words
)


def _class(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_LEADING = ~_class(bytes(range(0x80, 0xC0)))
_CLASSES = [_class(SYMBOLS), _class(bytes(range(65, 91))), _class(bytes([*range(97, 123), *range(0xC0, 256)])), _class(b"0123456789"), _class(b".,;:!?")]


def text_stats(texts: pa.Array) -> np.ndarray:
    """One row per text, one column per entry of ``STATS``."""
    words = find_words(texts)
    data, offsets = words.data, words.offsets
    n_words = np.diff(words.first)
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.starts] += 1
    in_word[words.ends] -= 1
    chars = per_text((np.cumsum(in_word[:-1], dtype=np.int8) > 0) & _LEADING[data], offsets)
    symbols, upper, lower, digits, marks = (per_text(table[data], offsets) for table in _CLASSES)

    hashes, text = word_hashes(words), np.repeat(np.arange(len(n_words)), n_words)
    at = np.flatnonzero(text[:-2] == text[2:]) if len(text) > 2 else np.zeros(0, np.int64)
    _, found = groups_in_texts(span_hashes(hashes, at, at + 3), text[at])
    repeated = np.zeros(len(text), bool)
    for i in range(3):
        repeated[at[found > 1] + i] = True
    number, _ = groups_in_texts(hashes, text)
    types = np.bincount(text[np.unique(number, return_index=True)[1]], minlength=len(n_words))

    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate((offsets[:-1], breaks + 1)))  # an empty text shares its start with the next one
    end = np.append(begin[1:], len(data))
    end = end - np.isin(end - 1, breaks) * (end > begin)
    line_words = np.searchsorted(words.starts, end) - np.searchsorted(words.starts, begin)
    begin, end = begin[line_words > 0], end[line_words > 0]
    line_text = np.searchsorted(offsets, begin, side="right") - 1
    number, _ = groups_in_texts(span_hashes(BYTE_VALUES[data], begin, end), line_text)
    lines = np.bincount(line_text, minlength=len(n_words))
    distinct = np.bincount(line_text[np.unique(number, return_index=True)[1]], minlength=len(n_words))
    return np.column_stack((
        n_words, chars, symbols, lines - distinct, per_text(repeated, words.first), lines, upper, lower, digits, marks, types
    ))
