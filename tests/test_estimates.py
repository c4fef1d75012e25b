"""Approximate, sampled and similarity reports checked against brute-force computations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from catalog_refinery.functions.parsing import words
from catalog_refinery.jobs import catalogue as jobs
from catalog_refinery.operators import catalogue, layers, sketches, text
from conftest import data_dir


@pytest.fixture(scope="module")
def current(spark):
    return jobs._current(spark, data_dir("sf0.01")).checkpoint(eager=True)


def test_stratified_sample_is_reproducible_and_within_bounds(current):
    groups = Counter(r["type_group"] for r in current.select(catalogue.type_group("type").alias("type_group")).collect())
    first = catalogue.stratified_sample(current, 0.1, seed=7)
    rows = first.collect()
    again = {r["show_id"] for r in catalogue.stratified_sample(current.repartition(3), 0.1, seed=7).collect()}
    assert {r["show_id"] for r in rows} == again
    assert len(rows) == len(again)
    per = Counter(r["type_group"] for r in rows)
    for g, n in groups.items():
        assert abs(per.get(g, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1, (g, per.get(g, 0), n)


def test_heavy_hitters_are_exact(spark, current):
    names = current.select(F.explode("cast").alias("cast_name"))
    all_names = Counter(r[0] for r in names.collect())
    n = sum(all_names.values())
    got = {r["cast_name"]: r["est_credits"] for r in sketches.heavy_hitters(names, "cast_name", 0.01).collect()}
    assert got == {k: float(v) for k, v in all_names.items() if v >= 0.01 * n}


def test_duration_quantiles_within_rank_bounds(current):
    rows = current.where(F.col("rating").isNotNull() & F.col("duration").isNotNull()).select("rating", "duration").collect()
    by = defaultdict(list)
    for r in rows:
        by[r["rating"]].append(r["duration"])
    out = {r["rating"]: r for r in sketches.approx_duration_quantiles(current).collect()}
    assert set(out) == set(by)
    for rating, values in by.items():
        n = len(values)
        assert out[rating]["titles"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = out[rating][col]
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def _brute_force_pairs(current, threshold):
    docs = current.select("show_id", words("description").alias("w")).collect()
    sets = {}
    for r in docs:
        w = r["w"] or []
        sh = {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}
        if sh:
            sets[r["show_id"]] = sh
    index = defaultdict(set)
    for sid, sh in sets.items():
        for s in sh:
            index[s].add(sid)
    inter = Counter()
    for ids in index.values():
        if len(ids) > 1:
            for a, b in combinations(sorted(ids), 2):
                inter[(a, b)] += 1
    out = {}
    for (a, b), k in inter.items():
        j = k / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_near_duplicates_recall_and_exact_scores(current):
    truth = _brute_force_pairs(current, 0.6)
    got = {(r["show_id_a"], r["show_id_b"]): r["jaccard"] for r in text.near_duplicate_descriptions(current).collect()}
    for pair, j in got.items():
        assert pair in truth
        assert abs(truth[pair] - j) < 1e-9
    high = [p for p, j in truth.items() if j >= 0.9]
    found = sum(1 for p in high if p in got)
    assert found >= 0.95 * len(high)


def _key(s, form):
    import re
    import unicodedata

    return re.sub(r"\s+", " ", unicodedata.normalize(form, s).lower()).strip()


def test_cast_name_variants_brute_force(spark):
    root = data_dir("odd")
    cast = layers.silver_cast(jobs._base(spark, root)).select("cast_name")
    names = Counter(r[0] for r in cast.collect())
    groups = defaultdict(set)
    credits = Counter()
    for n, c in names.items():
        groups[_key(n, "NFC")].add(n)
        credits[_key(n, "NFC")] += c
    expected = {k: (sorted(v, key=lambda s: s.encode("utf-8")), credits[k]) for k, v in groups.items() if len(v) >= 2}
    got = {r["name_key"]: (r["variants"], r["credits"]) for r in jobs.cast_name_variants(spark, root).collect()}
    assert got == expected
    assert expected


def test_duplicate_title_candidates_brute_force(spark):
    root = data_dir("odd")
    cur = jobs._current(spark, root)
    groups = defaultdict(list)
    for r in cur.where(F.col("title").isNotNull() & F.col("release_year").isNotNull()).select("show_id", "title", "release_year").collect():
        groups[(_key(r["title"], "NFKC"), r["release_year"])].append(r["show_id"])
    expected = {k: (sorted(v, key=lambda s: s.encode("utf-8")), len(v)) for k, v in groups.items() if len(v) >= 2}
    got = {(r["norm_title"], r["release_year"]): (r["show_ids"], r["titles"]) for r in text.duplicate_title_candidates(cur).collect()}
    assert got == expected
