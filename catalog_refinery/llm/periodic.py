"""Periodic runs of words in texts, found on a grammar made by recompression.

The words of all texts are rewritten in turns: stretches of one symbol become one symbol
(block compression), then neighbours from two halves of the alphabet become one (pair
compression).  Equal stretches of words thus turn into equal symbols but for a few at their
ends, and how far two places agree is found by climbing from symbol to symbol and down
again, without a suffix array.

A run with three periods or more covers two points of the grid 0, p, 2p, ... whose words
equal those one period on.  Only such points are extended, in both directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_refinery.llm.words import byte_column, find_words, mix, spans, text_slices, word_hashes

#: Grid points looked at together, to bound memory.
GRID_POINTS = 1_000_000


class Level(NamedTuple):
    """One stage of the grammar: symbol i stands for ``first[i]:first[i + 1]`` of the stage below, in ``blocks`` one symbol repeated."""

    symbols: np.ndarray
    first: np.ndarray
    blocks: bool


def _compressed(symbols: np.ndarray, joined: np.ndarray, names: np.ndarray, fresh: int, blocks: bool) -> tuple[Level, int]:
    """Merge each symbol marked in ``joined`` into the one before it, and name what was merged by ``names``."""
    first = np.flatnonzero(~joined)
    size = np.diff(np.append(first, len(symbols)))
    out, merged = symbols[first], size > 1
    _, number = np.unique(names[first[merged]], return_inverse=True)
    out[merged] = fresh + number
    return Level(out, np.append(first, len(symbols)), blocks), fresh + (int(number.max()) + 1 if len(number) else 0)


def grammar(symbols: np.ndarray) -> list[Level]:
    """Recompress a sequence of numbers until no symbol occurs twice."""
    levels, fresh = [Level(symbols, np.arange(len(symbols) + 1), True)], int(symbols.max(initial=0)) + 1
    turn = 0
    while len(np.unique(symbols)) < len(symbols):
        same = np.append(False, symbols[1:] == symbols[:-1])
        if same.any():
            start = np.flatnonzero(~same)
            size = np.diff(np.append(start, len(symbols)))
            level, fresh = _compressed(symbols, same, symbols * (len(symbols) + 1) + np.repeat(size, size), fresh, True)
            levels.append(level)
            symbols = level.symbols
        turn += 1  # another split of the alphabet each time
        left = (mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(bool)
        pairs = left[:-1] & ~left[1:]
        other = ~left[:-1] & left[1:]
        if other.sum() > pairs.sum():
            pairs = other
        if pairs.any():
            names = np.append(symbols[:-1] * fresh + symbols[1:], 0)
            level, fresh = _compressed(symbols, np.append(False, pairs), names, fresh, False)
            levels.append(level)
            symbols = level.symbols
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from right to left."""
    return [Level(level.symbols[::-1], level.first[-1] - level.first[::-1], level.blocks) for level in levels]


def common_lengths(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols from places ``i`` on equal those from the different places ``j`` on.

    The last symbol of the sequence must be unique, so that no match runs over its end.
    """
    above = [np.searchsorted(up.first, np.arange(len(level.symbols)), side="right") - 1 for level, up in zip(levels, levels[1:])]
    x, y = i.copy(), j.copy()
    depth = np.zeros(len(i), np.int64)
    at = np.arange(len(i))
    for h, level in enumerate(levels):  # climb while the symbols agree
        at = at[level.symbols[x[at]] == level.symbols[y[at]]]
        if h + 1 == len(levels) or not len(at):
            break
        up, parent_x, parent_y = levels[h + 1].first, above[h][x[at]], above[h][y[at]]
        inside = (up[parent_x] != x[at]) | (up[parent_y] != y[at])
        rest_x, rest_y = up[parent_x + 1] - x[at], up[parent_y + 1] - y[at]
        step = np.where(inside, np.minimum(rest_x, rest_y), 0)
        x[at] += step
        y[at] += step
        at = at[~inside | (rest_x == rest_y)]
        x[at], y[at] = above[h][x[at]], above[h][y[at]]
        depth[at] = h + 1
    for h in range(len(levels) - 2, -1, -1):  # come down where they differ
        at, up, symbols = np.flatnonzero(depth > h), levels[h + 1], levels[h].symbols
        begin_x, begin_y = up.first[x[at]], up.first[y[at]]
        size = np.minimum(up.first[x[at] + 1] - begin_x, up.first[y[at] + 1] - begin_y) if up.blocks else 1
        step = np.where(symbols[begin_x] == symbols[begin_y], size, 0)
        x[at], y[at] = begin_x + step, begin_y + step
    return x - i


def _grid(first: np.ndarray, ids: np.ndarray, min_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points and periods at which two neighbouring points agree with those one period on, a bounded number at a time."""
    sizes = np.diff(first)
    periods = sizes // min_periods
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = np.maximum((sizes[text] - 1) // period - 1, 0)  # the point and the next two lie in the text
    ends = np.cumsum(points)
    cut = 0
    while cut < len(points):
        done = ends[cut - 1] if cut else 0
        to = max(cut + 1, int(np.searchsorted(ends, done + GRID_POINTS, side="right")))
        own = np.repeat(np.arange(cut, to), points[cut:to])
        step = period[own]
        at = first[text[own]] + step * (np.arange(len(own)) - (ends - points)[own] + done)
        agree = (ids[at] == ids[at + step]) & (ids[at + step] == ids[at + 2 * step])
        yield at[agree], step[agree]
        cut = to


def find_runs(first: np.ndarray, ids: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """Start, end and smallest period of every maximal run in the texts ``ids[first[t]:first[t + 1]]``, as columns."""
    points = [np.stack(p) for p in _grid(first, ids, min_periods)]
    at, period = np.concatenate([np.zeros((2, 0), np.int64), *points], axis=1)
    text = np.searchsorted(first, at, side="right") - 1
    texts, text = np.unique(text, return_inverse=True)  # only these need a grammar
    if not len(texts):
        return np.zeros((3, 0), np.int64)
    sizes = first[texts + 1] - first[texts]
    border = np.cumsum(np.append(0, sizes + 1))  # a symbol of its own around each text
    moved = border[text] + 1 - first[texts][text]  # from a word's place to its place among the symbols
    symbols = np.zeros(border[-1] + 1, np.int64)
    symbols[border] = int(ids.max()) + 1 + np.arange(len(border))
    symbols[spans(border[:-1] + 1, sizes)] = ids[spans(first[texts], sizes)]

    ahead, last = grammar(symbols), len(symbols) - 1
    back = mirrored(ahead)
    found = [np.zeros((3, 0), np.int64)]
    for cut in range(0, len(at), GRID_POINTS):
        own = slice(cut, cut + GRID_POINTS)
        i, p = at[own] + moved[own], period[own]
        start = at[own] - common_lengths(back, last - i + 1, last - i - p + 1)
        end = at[own] + p + common_lengths(ahead, i, i + p)
        long = end - start >= np.maximum(min_words, min_periods * p)
        runs = np.concatenate((found[0], np.stack((start, end, p))[:, long]), axis=1)
        runs = runs[:, np.lexsort(runs[::-1])]
        new = np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(axis=0))[: runs.shape[1]]
        found = [runs[:, new]]  # of equal stretches, the one with the smallest period
    return found[0]


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_periods: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find periodic runs of words in every text and keep one period of each.

    A run is a stretch of words in which each word equals the one a period before it, that
    no neighbouring word extends, with at least ``min_words`` words and ``min_periods`` times its
    smallest period (3 or more).

    Returns ``doc_id``, ``runs`` (start and length in words, and period; by start, then
    period) and ``text``: the words that are in no run behind its first period, joined by
    one space.  A text without words, or a null one, has no runs and an empty text.
    Repeated rows are returned as often as they come, also without an id; other columns are ignored.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be at least 3")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = find_words(part.column("text"))
                _, ids = np.unique(word_hashes(words), return_inverse=True)
                start, end, period = find_runs(words.first, ids.astype(np.int64), min_words, min_periods)
                change = np.zeros(len(ids) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)

                borders = np.searchsorted(kept, words.first)
                sizes = words.ends[kept] - words.starts[kept] + 1  # with the blank behind it
                letters = np.append(words.data, np.uint8(32))[spans(words.starts[kept], sizes)]
                ends = np.cumsum(sizes)
                letters[ends - 1] = 32
                per_text = np.diff(np.concatenate(([0], ends))[borders])
                last = borders[1:][per_text > 0] - 1  # no blank behind a text's last word
                text = byte_column(np.delete(letters, ends[last] - 1), per_text - (per_text > 0), pa.string())

                of = np.searchsorted(start, words.first)
                rows = pa.StructArray.from_arrays(
                    [pa.array(start - words.first[np.searchsorted(words.first, start, side="right") - 1]), pa.array(end - start), pa.array(period)],
                    ["start", "length", "period"],
                )
                runs = pa.ListArray.from_arrays(pa.array(of, pa.int32()), rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, text], ["doc_id", "runs", "text"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, runs array<struct<start long, length long, period long>>, text string")
