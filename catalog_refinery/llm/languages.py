"""Language identification by cross-parsing: which language's sample text rebuilds a text from the fewest pieces.

The substrings of each language's sample are held in a suffix automaton.  A text is
parsed from its first letter to its last into the longest pieces that the sample contains,
across word borders; the count of pieces, times the bits that it takes to point into the
sample, measures how foreign the text is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_refinery.llm.words import NO_LETTER, find_words, per_text, text_slices

#: Bounds of the sample per language: texts, stretches of each, and characters of a stretch.
SAMPLE_TEXTS, STRETCHES, STRETCH_CHARS = 64, 4, 200
#: A text is parsed in stretches side by side: bytes of one at least, and stretches of a text at most.
PART_BYTES, PARTS = 256, 128
_EDGE = 32  # the byte that stands before and after each word


def _stretches(text: Column, of: Column) -> Column:
    """One stretch at a hashed place in each part of a text, so that no part speaks for all; a short text is taken whole."""
    part = F.floor(F.length(text) / STRETCHES).cast("int")
    places = [part * i + F.pmod(F.xxhash64(F.lit(i), of), F.greatest(part - STRETCH_CHARS + 1, F.lit(1))).cast("int") + 1 for i in range(STRETCHES)]
    taken = F.concat_ws("\n", *[text.substr(place, F.lit(STRETCH_CHARS)) for place in places])
    return F.when(part >= STRETCH_CHARS, taken).otherwise(text)


def sample_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, str]:
    """For each language, stretches from all over up to ``SAMPLE_TEXTS`` documents picked by a hash of their ids."""
    order = F.xxhash64(F.lit(5), id_col)
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    picked = (
        known.groupBy(F.col(lang_col).alias("_lang"), F.pmod(F.xxhash64(F.lit(6), id_col), F.lit(SAMPLE_TEXTS)).alias("_part"))
        .agg(F.min_by(id_col, order).alias("_id"))
    )
    rows = known.join(
        F.broadcast(picked), (F.col(id_col) == F.col("_id")) & (F.col(lang_col) == F.col("_lang"))
    ).select("_lang", "_id", _stretches(F.col(text_col).cast("string"), F.col(id_col)).alias("t")).distinct().orderBy("_lang", "_id", "t").collect()
    return without_strays([(r[0], r[2]) for r in rows])


def without_strays(texts: list[tuple[str, str]]) -> dict[str, str]:
    """Join each language's texts, but for those that the other half of the sample takes for another language."""
    half = [texts[::2], texts[1::2]]
    joined = [{n: "\n".join(t for lang, t in part if lang == n) for n in sorted({lang for lang, _ in part})} for part in half]
    out: dict[str, list[str]] = {lang: [] for lang, _ in texts}
    for part, other in zip(half, reversed(joined)):
        names = list(other)
        best = parse_costs(pa.array([t for _, t in part]), automata(list(other.values()))).argmin(axis=1) if other and part else []
        for (lang, text), i in zip(part, best):
            if names[i] == lang or lang not in other:
                out[lang].append(text)
    return {lang: "\n".join(kept or [t for own, t in texts if own == lang]) for lang, kept in out.items()}


def suffix_automaton(text: bytes, symbols: np.ndarray, n_symbols: int) -> np.ndarray:
    """Transitions of the automaton that accepts every substring of ``text``.

    Row 1 is the start; 0 means that no substring continues so.  ``symbols`` maps bytes to columns.
    """
    next_, link, length, last = [{}, {}], [0, 0], [0, 0], 1
    for symbol in symbols[np.frombuffer(text, np.uint8)].tolist():
        new = len(next_)
        next_.append({})
        link.append(1)
        length.append(length[last] + 1)
        at, last = last, new
        while at and symbol not in next_[at]:
            next_[at][symbol] = new
            at = link[at]
        if at:
            to = next_[at][symbol]
            if length[to] > length[at] + 1:
                copy = len(next_)
                next_.append(dict(next_[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to], to = copy, copy
                old = next_[at][symbol]
                while at and next_[at].get(symbol) == old:
                    next_[at][symbol] = copy
                    at = link[at]
            link[new] = to
    table = np.zeros((len(next_), n_symbols), np.int32)
    for state, row in enumerate(next_):
        table[state, list(row)] = list(row.values())
    return table


class Automata(NamedTuple):
    """The automata of all samples in one array, and the bits that it takes to point into each sample.

    A state is the place of its row in ``after``, which holds the next state for each column.
    It is negative where the piece ends and the next one begins.
    """

    symbols: np.ndarray
    after: np.ndarray
    starts: np.ndarray
    bits: np.ndarray


def automata(samples: list[str]) -> Automata:
    """The automata of at least one sample."""
    plain = [re.sub(rb"[^a-z\x80-\xff]+", b" ", (" " + s.lower() + " ").encode()) for s in samples]
    used = np.unique(np.frombuffer(b"".join(plain), np.uint8))
    symbols = np.zeros(256, np.int64)  # column 0: bytes that no sample has
    symbols[used] = np.arange(1, len(used) + 1)
    tables, starts, rows, width = [], [], 0, len(used) + 1
    for text in plain:
        table = suffix_automaton(text, symbols, width)
        anew = np.maximum(table[1], 1)
        starts.append((rows + anew[symbols[_EDGE]]) * width)
        tables.append(np.where(table > 0, (table + rows) * width, -(anew + rows) * width).ravel())
        rows += len(table)
    return Automata(symbols, np.concatenate(tables), np.array(starts), np.log2([len(p) + 1 for p in plain]))


def _breaks(references: Automata, text: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How often a greedy parse into longest matches starts anew, per sample (rows) and text (columns).

    All stretches of a text are parsed at once, as if each began a text.  A stretch whose
    predecessor turns out to end in another state is parsed again from there, until all fit.
    """
    sizes = np.diff(borders)
    width = np.maximum(PART_BYTES, -(-sizes // PARTS))
    first = np.concatenate(([0], np.cumsum(-(-sizes // width))))
    of = np.repeat(np.arange(len(sizes)), np.diff(first))
    starts = borders[of] + width[of] * (np.arange(len(of)) - first[of])
    length = np.minimum(width[of], borders[of + 1] - starts)
    follows = np.append(of[1:] == of[:-1], False)
    begin = np.repeat(references.starts[:, None], len(of), axis=1)
    end, count, open_ = begin.copy(), np.zeros(begin.shape, np.int64), np.arange(len(of))
    while len(open_):
        open_ = open_[np.argsort(-length[open_], kind="stable")]
        place, state, broken = starts[open_], begin[:, open_], np.zeros((len(begin), len(open_)), np.int64)
        live = np.searchsorted(-length[open_], -np.arange(length[open_[0]]))  # stretches that are longer than so many bytes
        for at, n in enumerate(live.tolist()):
            after = references.after.take(state[:, :n] + text[place[:n] + at])
            broken[:, :n] += after < 0
            state[:, :n] = np.abs(after)
        end[:, open_], count[:, open_] = state, broken
        after = open_[follows[open_]] + 1
        open_ = after[(end[:, after - 1] != begin[:, after]).any(axis=0)]
        begin[:, open_] = end[:, open_ - 1]
    return np.stack([per_text(c, first) for c in count])


def parse_costs(texts: pa.Array, references: Automata) -> np.ndarray:
    """Bits per text (rows) and sample (columns)."""
    words = find_words(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), NO_LETTER)
    sizes = words.ends - words.starts
    borders = np.concatenate(([0], np.cumsum(sizes + 1)))  # one edge follows each word
    running = np.full(borders[-1], references.symbols[_EDGE])
    letters = words.data[~NO_LETTER[words.data]]
    running[np.arange(len(letters)) + np.repeat(np.arange(len(sizes)), sizes)] = references.symbols[letters]
    pieces = _breaks(references, running, borders[words.first]) + (np.diff(words.first) > 0)
    return pieces.T * references.bits


def identify_languages(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, judged by its whole text.

    ``und`` with score 0 where the text is null or has no letter, or where no samples are
    given.  The first language by name wins a tie.  Other columns are ignored.
    """
    names = sorted(samples)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        references = automata([samples[n] for n in names]) if names else None
        for batch in batches:
            for part in text_slices(batch, "text"):
                text, best, score = part.column("text"), pa.nulls(part.num_rows, pa.string()), np.zeros(part.num_rows)
                if references:
                    costs = parse_costs(text, references)
                    best = pa.array(names).take(pa.array(costs.argmin(axis=1)))
                    score = 1 / np.exp2(np.maximum(costs.min(axis=1, keepdims=True) - costs, -500) / 4).sum(axis=1)
                letters = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False)
                known = pc.and_(letters, best.is_valid())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.if_else(known, best, "und"), pc.if_else(known, pa.array(score), 0.0)],
                    ["doc_id", "lang_pred", "score"],
                )

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, lang_pred string, score double")
