"""Grammar matches and periodic runs against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from catalog_refinery.llm.periodic import collapse_runs, common_lengths, grammar, mirrored

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list, min_words: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying all periods at all places."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_periods + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(min_words, min_periods * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rng: random.Random) -> list[str]:
    words = []
    for _ in range(rng.randrange(5)):
        unit = [f"w{rng.randrange(rng.choice([1, 2, 4, 40]))}" for _ in range(rng.randrange(1, 20))]
        words += (unit * rng.choice([1, 3, 8, 30]))[: rng.randrange(1, 200)]
    return words


def test_grammar_matches_equal_a_walk():
    rng = random.Random(3)
    for _ in range(60):
        symbols = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(2, 120))]
        symbols = [98, *(symbols * rng.choice([1, 1, 4])), 99]  # unique at both ends
        levels = grammar(np.array(symbols))
        assert len(set(levels[-1].symbols.tolist())) == len(levels[-1].symbols)
        places = [(i, j) for i in range(len(symbols)) for j in rng.sample(range(len(symbols)), 2) if i != j]
        i, j = (np.array(c) for c in zip(*places))
        for text, own in ((symbols, levels), (symbols[::-1], mirrored(levels))):
            walk = [next(n for n in range(len(text)) if text[a + n] != text[b + n]) for a, b in places]
            assert common_lengths(own, i, j).tolist() == walk


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(5)
    texts = ["".join(w + rng.choice([" ", "\n", " \t "]) for w in made_up_words(rng)) for _ in range(150)]
    texts += [None, "", " \n ", "é " * 24, "é " * 23, "a b " * 40_000, " ".join(map(str, range(50_000)))]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(None, "x " * 30, None), (0, texts[0], "again")]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(got) == len(rows)
    expected = []
    for doc, text, _ in rows:
        words = WORD.findall(text or "")
        runs = [(0, 80_000, 2)] if doc == 155 else [] if doc == 156 else plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in got), key=key) == sorted(expected, key=key)
    assert sum(bool(r.runs) for r in got) > 40


def test_no_rows_and_short_runs(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    docs = spark.createDataFrame([(1, "a b a b a b c")], "doc_id long, text string")
    assert [tuple(r) for r in collapse_runs(docs, min_words=4).first().runs] == [(0, 6, 2)]
    with pytest.raises(ValueError):
        collapse_runs(docs, min_periods=2)
