"""The audit of sources against exact arithmetic over plain counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from catalog_refinery.llm import divergence
from catalog_refinery.llm.divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_audit(rows: list[tuple], min_docs: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()

    def shares(count: Counter, kept: list[str]) -> dict[str, int]:
        total = sum(count[t] for t in kept) + 2 * len(kept)
        return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

    def ranked(key: tuple, values: list[tuple[int, str]], most: int | None) -> None:
        ordered = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
        out.update((*key, item, value, rank) for rank, (value, item) in enumerate(ordered, 1))

    f = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        own = {s: c for (of, s), c in counts.items() if of == lang}
        share, whole = {s: shares(c, kept) for s, c in own.items()}, shares(sum(own.values(), Counter()), kept)
        for s, p in share.items():
            ranked((lang, s, "pair"), [(sum(f(p[t], q[t]) for t in kept), o) for o, q in share.items() if o != s], None)
            ranked((lang, s, "term"), [(f(p[t], whole[t]), t) for t in kept if own[s][t] and p[t] > whole[t]], 10)
    return out


def made_up_rows() -> list[tuple]:
    rng = random.Random(2)
    stems = ["Ab", "é", "zug", "ÄRZTE", "o", "straßenbahn", "中文", "I"]
    terms = ["".join(rng.choices(stems, k=rng.choice([1, 1, 2, 3, 5]))) for _ in range(60)]
    rows = [
        (" ".join(rng.choices(terms[rng.randrange(30) :], k=rng.randrange(60))) + "3x\x00", rng.choice(["de", "en", None]), rng.choice(["a", "b", "B", "", None]))
        for _ in range(200)
    ]
    return [*rows, rows[0], (None, "xx", "a"), ("", "xx", None), ("one two", "yy", "only"), (None, None, None), ("long " * 50_000, "en", "c")]


def test_audit_equals_plain_counts(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "other") for r in rows], "text string, lang string, source string, item string").repartition(3)
    for held in (2_000_000, 500):
        monkeypatch.setattr(divergence, "HELD_TERMS", held)
        got = audit_sources(docs, min_docs=4).collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == plain_audit(rows, 4)
    assert ("xx", "a", "pair", "", 0, 1) in {tuple(r) for r in got}


def test_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
