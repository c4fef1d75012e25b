"""Words of many texts at once: NumPy arrays over the bytes of an Arrow string column.

A word is a maximal run of bytes other than the space and the control characters
tab to carriage return.  Working on the joined bytes of a batch of texts keeps the
cost per word near that of a few array passes, with no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 256 << 10
#: Bytes between words.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: The same for words of letters; every byte beyond ASCII counts as part of a letter.
NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers_cache: list[np.ndarray] = []


class Words(NamedTuple):
    """Word positions in ``data``; text i owns the words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``max_bytes`` of text (one text at least), to bound memory."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def find_words(texts: pa.Array, between: np.ndarray = BLANK) -> Words:
    """Positions of the words of every text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    blank = between[data]
    edge = np.ones(len(data) + 1, bool)  # between byte i - 1 and byte i: blank on one side, or another text
    edge[1:-1] = blank[1:] | blank[:-1]
    edge[offsets] = True
    word = ~blank
    starts = np.flatnonzero(word & edge[:-1])
    ends = np.flatnonzero(word & edge[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and those of its inverse."""
    if not _powers_cache or len(_powers_cache[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers_cache[:] = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers_cache.append(np.multiply.accumulate(steps))
    return _powers_cache[0][:n], _powers_cache[1][:n]


def span_hashes(values: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each sequence ``values[lo:hi]``, by differences of a running polynomial."""
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[hi] - total[lo]) * down[lo])


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return span_hashes(BYTE_VALUES[words.data], words.starts, words.ends)


def text_hashes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each text's word sequence."""
    return span_hashes(hashes, words.first[:-1], words.first[1:])


def per_text(marks: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` in each stretch ``borders[i]:borders[i + 1]``."""
    total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
    return total[borders[1:]] - total[borders[:-1]]


def groups_in_texts(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct (text, hash) pairs: each item's number, and how many items share it."""
    _, number, size = np.unique(mix(hashes + text.astype(np.uint64) * np.uint64(_BASE)), return_inverse=True, return_counts=True)
    return number, size[number]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the stretches that begin at ``starts``, one stretch after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def byte_column(data: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column of strings or binaries that stand in ``data`` one after the other."""
    offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    if offsets[-1] >= 2**31:
        raise ValueError("these texts are too long for one Arrow column")
    return pa.Array.from_buffers(kind, len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
