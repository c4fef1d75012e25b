"""SimHash groups and passage removal against plain Python versions."""

from __future__ import annotations

import random
import re

import xxhash

from catalog_refinery.llm.simhash import near_duplicate_groups
from catalog_refinery.llm.substrings import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented_texts(seed: int, n: int) -> list[tuple]:
    """Made-up texts: shared passages, near copies, repeated stretches, odd blanks, nulls."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ß9", "A.", "b\x00c"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.choice([19, 20, 21, 45]))] for _ in range(6)]
    rows: list[tuple] = []
    for i in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([0, 1, 3, 25, 80, 200]))]
        for _ in range(rng.choice([0, 0, 1, 3])):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        if rows and rng.random() < 0.3 and rows[-1][1]:
            words = WORD.findall(rows[-1][1])
            if rng.random() < 0.7:
                words[rng.randrange(len(words))] = "changed"
        rows.append((i * 3, "".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in words)))
    return [*rows, (1, None), (2, ""), (4, " \n ")]


def fingerprint(text: str | None, k: int) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(rows: list[tuple], k: int, bits: int) -> set:
    prints = {d: fingerprint(t, k) for d, t in rows}
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {(d, f"{prints[d]:016x}", group[d]) for d in prints}


def expected_cut(rows: list[tuple], size: int) -> dict:
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[doc] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    return out


def test_simhash_groups_equal_all_pairs(spark):
    rows = invented_texts(1, 150)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for bits in (1, 4):
        got = {tuple(r) for r in near_duplicate_groups(docs, shingle_words=4, max_bits=bits).collect()}
        assert got == expected_groups(rows, 4, bits)


def test_simhash_odd_rows(spark):
    """Repeated rows, a missing id and columns named like internal ones."""
    rows = [(5, "a b c d e f", 1), (5, "a b c d e f", 1), (None, "A b  c d e f", 2), (3, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id or -1, r.component_id) for r in near_duplicate_groups(docs, 4, 4).collect())
    assert got == [(-1, 5), (3, 3), (5, 5), (5, 5)]
    assert near_duplicate_groups(docs.limit(0), 4, 4).count() == 0


def test_passage_removal_equals_window_by_window(spark):
    for seed, size in ((2, 20), (3, 20), (4, 9)):
        rows = invented_texts(seed, 200)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in remove_repeated_passages(docs, size).collect()}
        assert got == expected_cut(rows, size)


def test_passage_removal_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(1, passage, 7, "x"), (1, passage, 7, "x"), (2, "new\n" + passage + " end", 8, None), (None, passage, 9, "y"), (3, None, 1, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, `row a` string")
    out = remove_repeated_passages(docs)
    assert out.columns == ["doc_id", "text", "row a", "n_words", "n_removed"]
    got = sorted(((r.doc_id or 0, r.text, r.n_words, r.n_removed) for r in out.collect()), key=str)
    assert got == sorted([(0, passage, 25, 0), (1, passage, 25, 0), (1, passage, 25, 0), (2, "new\nend", 27, 25), (3, None, 0, 0)], key=str)
    assert remove_repeated_passages(docs.limit(0)).count() == 0
