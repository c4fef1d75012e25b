"""How the word use of each source departs from that of the others in its language.

Terms are counted by sorting packed bytes: a term of up to eight bytes is one 64-bit
number, one of up to sixteen is two, and both are sorted digit by digit and counted as runs
in NumPy.  Longer terms are kept apart and sorted as bytes.  Tasks hand on one row per
source and term, so that a frequent term or a large source costs each task a single row.

All figures are whole numbers: a share is written in billionths, by a long division that
stays exact for any count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_refinery.llm.words import NO_LETTER, byte_column, find_words, text_slices
from catalog_refinery.plans.storage import shared_root

SLICE_BYTES = 1 << 20
#: Terms held by a task before it counts them.
HELD_TERMS = 2_000_000
#: Tasks that share the terms of one language.
LANG_PARTS = 64
_LOWER_CASE = np.arange(256, dtype=np.uint8)
_LOWER_CASE[ord("A") : ord("Z") + 1] += 32
#: For a number of bytes, the mask that keeps so many from the front of a 64-bit word.
_FRONT = np.array([0] + [(1 << 64) - (1 << (64 - 8 * n)) for n in range(1, 9)], np.uint64)


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order that sorts by the first key, then the next ones; equal rows stay in place."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        digits = np.ascontiguousarray(key.astype("<u8")).view("<u2").reshape(-1, 4)
        for k in range(4):
            digit = digits[:, k]
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _packed(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Up to eight bytes of each stretch as one number, the first byte on top; ``data`` needs eight more at its end."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)[starts]
    return eight.view(">u8").ravel().astype(np.uint64) & _FRONT[np.clip(sizes, 0, 8)]


def _strings(keys: list[np.ndarray]) -> pa.Array:
    """Packed terms as text; no term holds a zero byte."""
    letters = np.concatenate([k.astype(">u8").view(np.uint8).reshape(-1, 8) for k in keys], axis=1)
    return byte_column(letters[letters > 0], (letters > 0).sum(axis=1), pa.string())


class _TermBuckets:
    """Terms by length class, each with the number of its group and of its document."""

    def __init__(self) -> None:
        self.short: list[tuple] = []
        self.middle: list[tuple] = []
        self.long: list[tuple[bytes, int, int]] = []
        self.size = 0

    def add(self, texts: pa.Array, group: np.ndarray, doc: np.ndarray) -> None:
        words = find_words(texts, NO_LETTER)
        data, sizes = np.append(_LOWER_CASE[words.data], np.zeros(16, np.uint8)), words.ends - words.starts
        text = np.repeat(np.arange(len(doc)), np.diff(words.first))
        own = np.flatnonzero(sizes <= 8)
        self.short.append((group[text[own]], _packed(data, words.starts[own], sizes[own]), doc[text[own]]))
        own = np.flatnonzero((sizes > 8) & (sizes <= 16))
        halves = (_packed(data, words.starts[own] + 8 * k, sizes[own] - 8 * k) for k in (0, 1))
        self.middle.append((group[text[own]], *halves, doc[text[own]]))
        for i in np.flatnonzero(sizes > 16).tolist():
            term = data[words.starts[i] : words.ends[i]].tobytes()
            self.long.append((term, int(group[text[i]]), int(doc[text[i]])))
        self.size += len(sizes)

    def counted(self) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
        """Group, term, occurrences and documents of every distinct pair of group and term."""
        for bucket in (self.short, self.middle):
            *keys, doc = (np.concatenate(c) for c in zip(*bucket))
            order = radix_order(keys)
            keys, doc = [k[order] for k in keys], doc[order]
            new = np.ones(len(doc), bool)
            new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
            first = np.flatnonzero(new)
            new[1:] |= doc[1:] != doc[:-1]  # a document's terms stay together
            n = np.diff(np.append(first, len(doc)))
            docs = np.add.reduceat(new, first, dtype=np.int64) if len(first) else n
            yield keys[0][first], _strings([k[first] for k in keys[1:]]), n, docs
        self.long.sort()
        rows = []
        for (term, group), run in groupby(self.long, key=lambda row: row[:2]):
            of = [doc for _, _, doc in run]
            rows.append((group, term.decode(), len(of), len(set(of))))
        group, terms, n, docs = zip(*rows) if rows else ((),) * 4
        yield np.array(group, np.int64), pa.array(terms, pa.string()), np.array(n, np.int64), np.array(docs, np.int64)


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term in each ``lang`` and ``source``, to be added up over several rows.

    A term is a run of letters, every character beyond ASCII counts as one, and only A-Z are
    lower-cased.  The empty term stands for the group itself and has all its documents; it
    also tells of groups without a term.  Null counts as empty in all three columns.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        buckets, seen, n_docs = _TermBuckets(), [], 0

        def rows(group: np.ndarray, term: pa.Array, n: np.ndarray, of: np.ndarray) -> pa.RecordBatch:
            names = [pa.array(c, pa.string()).take(pa.array(group)) for c in zip(*groups)]
            return pa.RecordBatch.from_arrays([*names, term, pa.array(n), pa.array(of)], ["lang", "source", "term", "n", "docs"])

        def emptied() -> Iterator[pa.RecordBatch]:
            every = np.bincount(np.concatenate(seen), minlength=len(groups))
            some = np.flatnonzero(every)
            yield rows(some, pa.array([""] * len(some), pa.string()), np.zeros(len(some), np.int64), every[some])
            for part in buckets.counted():
                if len(part[0]):
                    yield rows(*part)

        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                of = zip(part.column("lang").to_pylist(), part.column("source").to_pylist())
                group = np.array([groups.setdefault(g, len(groups)) for g in of])
                buckets.add(part.column("text"), group, n_docs + np.arange(len(group)))
                seen.append(group)
                n_docs += len(group)
                if buckets.size >= HELD_TERMS:
                    yield from emptied()
                    buckets, seen = _TermBuckets(), []
        if seen:
            yield from emptied()

    text = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    narrow = docs.select(text(text_col, "text"), text(lang_col, "lang"), text(source_col, "source"))
    return narrow.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / total), three digits at a time."""
    rest, share = counts + 2, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return share + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compared(terms: pa.Table, top_terms: int) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
    """Of some terms of one language: source, part, item and value of the pair sums and of each source's leading terms."""
    sources, totals = terms.column("sources")[0].values, terms.column("totals")[0].values.to_numpy()
    names, n_terms = sources.to_numpy(zero_copy_only=False), terms.column("n_terms")[0].as_py()
    terms = terms.filter(pc.not_equal(terms.column("term"), ""))
    terms = terms.take(pc.sort_indices(terms.column("term").cast(pa.binary()))).combine_chunks()
    item, total = terms.column("term").to_numpy(), np.zeros((len(names), len(names)), np.int64)
    for cut in range(0, len(item), max(1, 500_000 // len(names))):
        part = terms.slice(cut, max(1, 500_000 // len(names)))
        held, counts = part.column("held").combine_chunks(), np.zeros((part.num_rows, len(names)), np.int64)
        row, found = np.repeat(np.arange(part.num_rows), held.value_lengths().to_numpy()), held.flatten()
        counts[row, pc.index_in(found.field("source"), sources).to_numpy()] = found.field("n").to_numpy()
        p, q = _shares(counts, totals + 2 * n_terms), _shares(counts.sum(axis=1), int(totals.sum()) + 2 * n_terms)
        for a, name in enumerate(names):
            total[a] += _divergence(p[:, a : a + 1], p).sum(axis=0)
            more = np.flatnonzero((counts[:, a] > 0) & (p[:, a] > q))
            value = _divergence(p[more, a], q[more])
            first = np.argsort(-value, kind="stable")[:top_terms]  # ties stay in the order of the terms
            yield np.full(len(first), name), "term", item[cut + more[first]], value[first]
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    yield names[a], "pair", names[b], total[a, b]


def audit_sources(
    docs: DataFrame, min_docs: int = 10, top_terms: int = 10, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """How far each source of a language is from every other one, and which terms mark it out.

    A language keeps the terms of at least ``min_docs`` of its documents.  Each source gives
    each kept term a share in billionths, with two added to every count.  Two shares p and q
    diverge by floor((p - q)**2 / (p + q)).

    Returns lang, source, part, item, value and rank.  Rows of the part ``pair`` name every
    other source of the language, with the divergence summed over all kept terms (zero
    where none is kept).  Those of the part ``term`` name up to ``top_terms`` terms that the
    source has and uses more than its language does.  Ranks go by falling value, then item.

    Null texts, languages and sources count as empty.  Every row counts as a document,
    repeated ones too; other columns are ignored, and an empty table gives no rows.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                own = pa.Table.from_batches([batch.filter(pc.equal(batch.column("lang"), lang))])
                for source, part, item, value in _compared(own, top_terms):
                    columns = [[lang.as_py()] * len(value), source, [part] * len(value), item]
                    yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns), pa.array(value)], ["lang", "source", "part", "item", "value"])

    shared_root(docs.sparkSession)
    terms = (
        term_counts(docs, text_col, lang_col, source_col).repartition("lang", "term")  # both groupings below need no other shuffle
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("held"), F.sum("docs").alias("docs"))
        .where((F.col("docs") >= min_docs) | (F.col("term") == "")).drop("docs").checkpoint()
    )
    sources = terms.select("lang", F.inline("held")).groupBy("lang", "source").agg(F.struct("source", F.sum("n").alias("total")).alias("s"))
    langs = sources.groupBy("lang").agg(F.sort_array(F.collect_list("s")).alias("s")).join(
        terms.groupBy("lang").agg((F.count("*") - 1).alias("n_terms")), "lang"
    ).withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(LANG_PARTS - 1))))
    deal = F.pmod(F.xxhash64("term"), F.lit(LANG_PARTS)).cast("int")
    found = terms.withColumn("deal", deal).join(langs, ["lang", "deal"]).select("lang", "term", "held", F.col("s.source").alias("sources"), F.col("s.total").alias("totals"), "n_terms")
    values = found.mapInArrow(run, "lang string, source string, part string, item string, value long")
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(by_value))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
