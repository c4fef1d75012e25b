"""Removal of passages that occur earlier in the corpus, by anchored blocks and exact windows.

All texts are cut into blocks whose borders depend on the words alone: each window of
``min_words`` words belongs to the word sequence in it with the smallest hash, and the
windows of one such anchor form a block.  Equal passages are thus cut into equal blocks
wherever they stand, and a block that occurs earlier is a copy as a whole.  At the borders
of a passage a block is only copied in part; these blocks are compared window by window,
so that the result is exact to the word.

Only one row per block is shuffled, not one per word, and each task keeps just the first
copy of what it sees often, so that a passage shared by a third of all texts reaches the
next task once per earlier task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_refinery.llm.runs import whole_runs
from catalog_refinery.plans.storage import shared_root
from catalog_refinery.llm.words import Words, find_words, mix, span_hashes, text_hashes, text_slices, word_hashes

ANCHOR_WORDS = 8
_LOW = np.uint64(0xFFFFFFFF)
#: A place in a text: a tag of the text's words above these bits, the word's number below.
_PLACE_BITS = 40
#: What is known of a block's windows: to be compared, an earlier copy exists, or compare them one by one.
_OPEN, _COPIED, _BORDER = 0, 1, 2
_ROW = "anchor long, content long, doc long, place long, windows int, state int"
_NAMES = [c.split()[0] for c in _ROW.split(", ")]


def _windows(words: Words, min_words: int) -> tuple[np.ndarray, ...]:
    """Word hashes, sequence hashes, the valid window starts and each one's anchor position."""
    hashes = word_hashes(words)
    n, span = len(hashes), min_words - ANCHOR_WORDS + 1
    if n < min_words:
        return hashes, hashes[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n - ANCHOR_WORDS + 1)
    grams = span_hashes(hashes, at, at + ANCHOR_WORDS)
    lowest, width = (grams & ~_LOW) | at.astype(np.uint64), 1
    while width < span:  # the smallest of ever wider stretches; the first one of equals
        step = min(width, span - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    start = np.flatnonzero(text[: n - min_words + 1] == text[min_words - 1 :])
    return hashes, grams, start, (lowest[start] & _LOW).astype(np.int64)


def _tags(words: Words, hashes: np.ndarray) -> np.ndarray:
    return (text_hashes(words, hashes) >> np.uint64(48)).astype(np.int64) << _PLACE_BITS


def _blocks(part: pa.RecordBatch, min_words: int) -> list[np.ndarray]:
    """The blocks of a few texts, as columns of ``_ROW``."""
    words = find_words(part.column("text"))
    hashes, grams, start, anchor = _windows(words, min_words)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    lo, hi = start[new], start[np.append(new[1:], len(start)) - 1] if len(start) else start
    text = np.searchsorted(words.first, lo, side="right") - 1
    doc = part.column("doc_id").to_numpy(zero_copy_only=False)[text]
    return [
        grams[anchor[new]].view(np.int64),
        span_hashes(hashes, lo, hi + min_words).view(np.int64),
        doc,
        _tags(words, hashes)[text] + lo - words.first[text],
        (hi - lo + 1).astype(np.int32),
        np.zeros(len(lo), np.int32),
    ]


def _first_copies(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows' order by anchor, content and place; in that order, the rows that begin a content; and whether each row is a first copy."""
    anchor, content, doc, place = columns[:4]
    order = np.lexsort((place, doc, content, anchor))
    anchor, content, doc, place = (c[order] for c in (anchor, content, doc, place))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, new, (doc == doc[head]) & (place == place[head])


def _combined(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    """Settle within a task that later copies are copies; they then need no company and spread over all tasks."""
    columns = [np.concatenate(c) for c in zip(*parts)]
    order, _, first = _first_copies(columns)
    columns = [c[order] for c in columns]
    later = ~first
    columns[5][later] = _COPIED
    columns[0][later] = mix((columns[2][later] * 31 + columns[3][later]).view(np.uint64)).view(np.int64)
    columns[1][later] = 0
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _NAMES)


def _per_batch(cut: Callable[[pa.RecordBatch], list[np.ndarray]]) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                parts.append(cut(part))
                rows += len(parts[-1][0])
                if rows >= 1_000_000:
                    yield _combined(parts)
                    parts, rows = [], 0
        if parts:
            yield _combined(parts)

    return run


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of blocks sorted by anchor: the copied ones, and the first copies whose anchor also has other surroundings."""
    for table in whole_runs(batches, "anchor"):
        columns = [table.column(c).to_numpy().copy() for c in _NAMES]
        known = columns[5] == _COPIED
        settled, columns = [c[known] for c in columns], [c[~known] for c in columns]
        order, new, first = _first_copies(columns)
        columns = [c[order] for c in columns]
        _, run, contents = np.unique(columns[0], return_inverse=True, return_counts=True)
        contents = np.bincount(run[new], minlength=len(contents))
        columns[5] = np.where(first, _BORDER, _COPIED).astype(np.int32)
        useful = ~first | (contents[run] > 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((a, b[useful]))) for a, b in zip(settled, columns)], _NAMES)


def _window_starts(blocks: pa.StructArray, tag: int) -> np.ndarray:
    """The first words of all windows in a text's blocks."""
    place, size = (blocks.field(c).to_numpy(zero_copy_only=False) for c in ("place", "windows"))
    own = (place >> _PLACE_BITS << _PLACE_BITS) == tag
    place, size = place[own] - tag, size[own]
    return np.repeat(place - np.cumsum(size) + size, size) + np.arange(size.sum())


def _border_windows(part: pa.RecordBatch, min_words: int) -> list[np.ndarray]:
    """Every window of the texts' border blocks, as columns of ``_ROW``."""
    words = find_words(part.column("text"))
    hashes, grams, start, anchor = _windows(words, min_words)
    tags = _tags(words, hashes)
    lists = [_window_starts(b.values, t) for b, t in zip(part.column("blocks"), tags)]
    text = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    at = np.concatenate([np.zeros(0, np.int64), *lists]) + words.first[text]
    return [
        grams[anchor[np.searchsorted(start, at)]].view(np.int64) if len(at) else at,
        span_hashes(hashes, at, at + min_words).view(np.int64),
        part.column("doc_id").to_numpy(zero_copy_only=False)[text],
        tags[text] + at - words.first[text],
        np.ones(len(at), np.int32),
        np.zeros(len(at), np.int32),
    ]


def _cut_texts(batches: Iterable[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Each text without its copied words; a text without any stays as it is."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = find_words(part.column("text"))
            n_words, n_removed = np.diff(words.first), np.zeros(part.num_rows, np.int64)
            touched = np.flatnonzero(part.column("blocks").is_valid().to_numpy(zero_copy_only=False))
            tags = _tags(words, word_hashes(words)) if len(touched) else None
            texts = part.column("text").to_pylist() if len(touched) else []
            for i in touched.tolist():
                begin = _window_starts(part.column("blocks")[i].values, int(tags[i]))
                change = np.zeros(n_words[i] + 1, np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + min_words, -1)
                gone = np.cumsum(change[:-1]) > 0
                n_removed[i] = gone.sum()
                if n_removed[i]:  # a removed word takes the blanks behind it along
                    own = np.append(words.starts[words.first[i] : words.first[i + 1]], words.offsets[i + 1])
                    edges = np.flatnonzero(np.diff(np.concatenate(([1], gone, [1]))))
                    kept = [words.data[own[a] : own[b]].tobytes() for a, b in zip(edges[::2], edges[1::2])]
                    texts[i] = b"".join(kept).decode()
            text = pa.array(texts, pa.string()) if len(touched) else part.column("text").cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), text, pa.array(n_words), pa.array(n_removed)], ["row", "text", "n_words", "n_removed"]
            )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word in a window of ``min_words`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further ahead in the same one; what
    counts is the input, not what is left.  Returns all columns of ``docs``, the text
    without the removed words, and ``n_words`` and ``n_removed`` (these two replace columns
    of the same name).  Null texts stay null and have no words.  Rows that repeat an id and
    its text count as one document and keep the same words; rows without an id are neither
    compared nor cut.
    """
    if min_words < ANCHOR_WORDS:
        raise ValueError(f"min_words must be at least {ANCHOR_WORDS}")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.struct(*[c for c in docs.columns if c != text_col]).alias("row"))

    def compared(blocks: DataFrame) -> DataFrame:
        return blocks.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, _ROW)

    def per_text(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("doc").alias("doc_id")).agg(
            F.collect_list(F.struct("place", "windows")).alias("blocks")
        )

    blocks = compared(
        texts.where("doc_id is not null").select("doc_id", "text").mapInArrow(_per_batch(lambda part: _blocks(part, min_words)), _ROW)
    ).select("doc", "place", "windows", "state")
    shared_root(docs.sparkSession)
    blocks = blocks.checkpoint()
    windows = compared(
        texts.select("doc_id", "text").join(per_text(blocks.where(F.col("state") == _BORDER)), "doc_id")
        .mapInArrow(_per_batch(lambda part: _border_windows(part, min_words)), _ROW)
    ).select("doc", "place", "windows", "state")
    copied = per_text(blocks.unionByName(windows).where(F.col("state") == _COPIED))
    schema = T.StructType([texts.schema["row"], texts.schema["text"]]).add("n_words", "long").add("n_removed", "long")
    out = (
        texts.join(copied, "doc_id", "left").select("text", "row", "blocks")
        .mapInArrow(lambda batches: _cut_texts(batches, min_words), schema)
    )
    added = ("n_words", "n_removed")
    return out.select(
        *[F.col("text").alias(text_col) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added
    )
