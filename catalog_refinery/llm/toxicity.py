"""Toxicity scores from a weighted finite-state grammar over clauses.

Four small transducers read the words of a clause together.  One recognises insults and
threats from a weighted lexicon, one the target that they are aimed at, one negation and
one reported speech.  Their joint state turns each insult or threat into a pattern such as
"insult at a target" or "denied insult", and what counts is the weight of the matched
patterns, not that of single words.

Lexicon and pattern weights are learned from labelled texts.  Lexicon terms are beginnings
of words, so inflected and compounded forms are found as well; a term must occur in toxic
texts more often than chance allows, given how many terms were tried.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from catalog_refinery.llm.logistic import decide, fit_logistic, sigmoid
from catalog_refinery.llm.runs import joined_labels
from catalog_refinery.llm.words import (
    BYTE_VALUES, NO_LETTER, Words, find_words, groups_in_texts, mix, span_hashes, text_hashes, text_slices, word_hashes,
)
from catalog_refinery.plans.storage import shared_root

#: Bounds of the labelled sample: toxic and other texts.
TOXIC_ROWS, OTHER_ROWS = 4_000, 8_000
#: Lengths in bytes of the word beginnings that can be terms.
STEM_BYTES = (4, 5, 6, 7, 8, 9, 10)
#: Words of English, German, French and Spanish that change what an insult or threat means.
CUES = {
    "target": "you your yours he she they him her them du dich dir ihr euch sie er tu te toi vous il elle tú usted ustedes él ella ellos",
    "negation": "not no never isn aren wasn nicht kein keine nie ne pas jamais nunca jamás",
    "report": "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
    "threat": "kill hurt destroy beat töten schlagen vernichten tuer frapper détruire matar golpear destruir",
}
#: Negation reaches over so many words; reported speech to the end of its clause.
NEGATION_REACH = 3
#: A pattern's number: one bit each for a target in the clause, negation, and reported speech, and one for threats.
PATTERNS = 16
#: A term's log-odds at least: it tells toxic texts apart, rather than being somewhat more common in them.
LEAST_ODDS = 1.5
#: Sets of smallest hashes by which near copies are found, and hashes in each.
HASH_SETS, SET_HASHES = 6, 6
_SALTS = np.random.default_rng(11).integers(0, 2**63, (HASH_SETS, SET_HASHES), dtype=np.uint64)
_CLAUSE_END = np.zeros(256, bool)
_CLAUSE_END[list(b".;:!?\n")] = True


class Grammar(NamedTuple):
    """Term hashes in ascending order with their weights, and the weights of patterns and intercept."""

    terms: np.ndarray
    term_weights: np.ndarray
    pattern_weights: np.ndarray


def _letter_words(texts: pa.Array) -> Words:
    return find_words(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), NO_LETTER)


def _stem_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length: the words that are that long, and the hashes of their beginnings."""
    values = BYTE_VALUES[words.data]
    for n in STEM_BYTES:
        long = np.flatnonzero(words.ends - words.starts >= n)
        yield long, span_hashes(values, words.starts[long], words.starts[long] + n)


def _sketches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each text's words, and one for each set of smallest hashes of five words in a row.

    A text of fewer than five words has the hash of its words in place of every set.
    """
    words = find_words(texts)
    hashes = word_hashes(words)
    whole = text_hashes(words, hashes)
    sets = np.repeat(whole[:, None], HASH_SETS, axis=1)
    spans = np.maximum(np.diff(words.first) - 4, 0)
    long, first = np.flatnonzero(spans), np.cumsum(spans) - spans
    if len(long):
        at = np.arange(spans.sum()) + np.repeat(words.first[:-1] - first, spans)
        found, each = span_hashes(hashes, at, at + 5), np.arange(len(long)) * SET_HASHES
        for i, salts in enumerate(_SALTS):
            least = np.stack([np.minimum.reduceat(mix(found ^ salt), first[long]) for salt in salts], axis=1)
            sets[long, i] = span_hashes(least.ravel(), each, each + SET_HASHES)
    return whole.view(np.int64), sets.view(np.int64)


def without_copies(texts: DataFrame) -> DataFrame:
    """One of each group of near copies with the same label, from a bounded sample with ``text`` and ``toxic``.

    Near copies agree in all smallest hashes of some set: nine in ten do where they share 85 % of
    their stretches of five words, and one in ten where they share half.
    """

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                whole, sets = _sketches(part.column("text"))
                yield part.append_column("words", pa.array(whole)).append_column("sets", pa.array(list(sets), pa.list_(pa.int64())))

    shared_root(texts.sparkSession)
    marked = texts.mapInArrow(sketch, "text string, toxic int, words long, sets array<long>").groupBy("toxic", "words").agg(
        F.min(F.struct("text", "sets")).alias("one")
    ).select("toxic", "words", "one.*").checkpoint()
    rows = sorted(marked.select("toxic", "words", "sets").collect())
    at, links = np.arange(len(rows)), [np.zeros((2, 0), np.int64)]
    for i in range(HASH_SETS if rows else 0):
        _, first, of = np.unique([(r["toxic"], r["sets"][i]) for r in rows], axis=0, return_index=True, return_inverse=True)
        links.append(np.stack((at, first[of.ravel()])))
    copies = np.flatnonzero(joined_labels(len(rows), *np.concatenate(links, axis=1)) != at)
    dropped = texts.sparkSession.createDataFrame([rows[i][:2] for i in copies], "toxic int, words long")
    return marked.join(F.broadcast(dropped), ["toxic", "words"], "left_anti").select("text", "toxic")


def _cue_hashes() -> dict[str, np.ndarray]:
    words = {name: _letter_words(pa.array([listed])) for name, listed in CUES.items()}
    return {name: np.sort(span_hashes(BYTE_VALUES[w.data], w.starts, w.ends)) for name, w in words.items()}


def _found(hashes: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted list, and where."""
    at = np.minimum(np.searchsorted(listed, hashes), max(len(listed) - 1, 0))
    return (listed[at] == hashes) if len(listed) else np.zeros(len(hashes), bool), at


def clause_patterns(clause: list[tuple[int, str, float]]) -> Iterator[tuple[int, float]]:
    """Run the transducers over one clause's marked words (position, class, weight); emit patterns and weights."""
    aimed = any(kind == "target" for _, kind, _ in clause)
    denied_until, reported = -1, False
    for at, kind, weight in clause:
        if kind == "negation":
            denied_until = at + NEGATION_REACH
        elif kind == "report":
            reported = True
        elif kind in ("insult", "threat"):
            yield aimed + 2 * (at <= denied_until) + 4 * reported + 8 * (kind == "threat"), weight


def match_patterns(texts: pa.Array, grammar: Grammar, cues: dict[str, np.ndarray]) -> np.ndarray:
    """Summed weights of each text's matched patterns."""
    out, words = np.zeros((len(texts), PATTERNS)), _letter_words(texts)
    insult = np.zeros(len(words.starts))
    for long, hashes in _stem_hashes(words):
        hit, at = _found(hashes, grammar.terms)
        insult[long[hit]] = np.maximum(insult[long[hit]], grammar.term_weights[at[hit]])
    whole = span_hashes(BYTE_VALUES[words.data], words.starts, words.ends)
    threat = _found(whole, cues["threat"])[0]
    core = np.flatnonzero((insult > 0) | threat)
    if not len(core):
        return out
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    clause = np.cumsum(_CLAUSE_END[words.data])[words.starts] + text  # grows from clause to clause and text to text
    marked: dict[int, dict[int, tuple[int, str, float]]] = {c: {} for c in np.unique(clause[core]).tolist()}
    near = np.flatnonzero(np.isin(clause, clause[core]))
    for kind in ("target", "negation", "report"):
        for i in near[_found(whole[near], cues[kind])[0]].tolist():
            marked[int(clause[i])][i] = (i, kind, 0.0)
    for i in core.tolist():
        marked[int(clause[i])][i] = (i, "insult", float(insult[i])) if insult[i] else (i, "threat", 1.0)
    for found in marked.values():
        of = text[next(iter(found))]
        for pattern, weight in clause_patterns([found[i] for i in sorted(found)]):
            out[of, pattern] += weight
    return out


def _chance_too_small(toxic: int, total: int, share: float, tried: int) -> bool:
    """Whether ``toxic`` of ``total`` texts is more than chance gives in any of ``tried`` terms (Chernoff bound)."""
    p = toxic / total
    if p <= share:
        return False
    divergence = p * math.log(p / share) + ((1 - p) * math.log((1 - p) / (1 - share)) if p < 1 else 0)
    return total * divergence > math.log(20 * tried)


def learn_grammar(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Grammar:
    """Learn from labelled texts (``doc_id`` and ``toxic``, 1 or 0), a bounded sample of each class.

    Without texts of both classes, the grammar knows no insults and finds nothing toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.lit(13), "doc_id")
    sample = known.where("toxic = 1").orderBy(order, "doc_id").limit(TOXIC_ROWS).union(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(OTHER_ROWS)
    ).withColumnRenamed("doc_id", "of")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(
        F.broadcast(sample), F.col("id") == F.col("of")
    ).select("text", F.col("toxic").cast("int").alias("toxic"))
    # copies of a text would pass off its words as common in toxic texts
    texts = without_copies(texts)

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, label = _letter_words(part.column("text")), part.column("toxic").to_numpy()
                text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
                for long, hashes in _stem_hashes(words):
                    number, _ = groups_in_texts(hashes, text[long])
                    one = np.unique(number, return_index=True)[1]
                    for y in (0, 1):
                        terms, n = np.unique(hashes[one][label[text[long][one]] == y], return_counts=True)
                        seen[y].update(dict(zip(terms.view(np.int64).tolist(), n.tolist())))
                for y in (0, 1):
                    seen[y][0] += int((label == y).sum())  # term 0 counts texts
        terms = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.int64()), *(pa.array([seen[y][t] for t in terms], pa.int64()) for y in (0, 1))], ["term", "clean", "toxic"]
        )

    counts = texts.mapInArrow(count_terms, "term long, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    ).where("toxic > 2").collect()
    size = next((r for r in counts if r["term"] == 0), None)
    if not size or not size["clean"]:
        return Grammar(np.zeros(0, np.uint64), np.zeros(0), np.zeros(PATTERNS + 1) - 1)
    share = size["toxic"] / (size["clean"] + size["toxic"])

    def odds(r: Row) -> float:
        return math.log((r["toxic"] + 0.5) / (size["toxic"] + 1)) - math.log((r["clean"] + 0.5) / (size["clean"] + 1))

    terms = {
        r["term"]: odds(r) for r in counts
        if r["term"] and odds(r) > LEAST_ODDS and _chance_too_small(r["toxic"], r["toxic"] + r["clean"], share, len(counts))
    }
    hashes = np.array(list(terms), np.int64).view(np.uint64)
    rank = np.argsort(hashes)
    grammar = Grammar(hashes[rank], np.array(list(terms.values()))[rank], np.zeros(0))

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = _cue_hashes()
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = match_patterns(part.column("text"), grammar, cues)
                yield pa.RecordBatch.from_arrays([part.column("toxic").cast(pa.int64()), pa.array(list(found))], ["toxic", "found"])

    matched = texts.mapInArrow(match, "toxic long, found array<double>").collect()
    x, y = np.array([r["found"] for r in matched]), np.array([r["toxic"] for r in matched], float)
    return grammar._replace(pattern_weights=fit_logistic(np.log1p(x), y, start=np.ones(PATTERNS)))


def score_toxicity(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text.

    Null and empty texts match no pattern and get the score of a text without insults.
    Repeated rows are scored one by one; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = _cue_hashes()
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = np.log1p(match_patterns(part.column("text"), grammar, cues))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sigmoid(decide(found, grammar.pattern_weights)))], ["doc_id", "score"]
                )

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, score double")
