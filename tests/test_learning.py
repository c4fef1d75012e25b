"""Learned fill-ins meet their held-out accuracy targets and cover the right titles."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalog_refinery.jobs import catalogue as jobs
from catalog_refinery.operators import learning
from catalog_refinery.sources.tables import rating_codes
from conftest import data_dir


@pytest.fixture(scope="module")
def current(spark):
    return jobs._current(spark, data_dir("sf0.01")).checkpoint(eager=True)



def test_type_classifier(spark, current):
    out = {r["show_id"]: r for r in learning.title_type_classifier(current).collect()}
    rows = current.select("show_id", "type", learning.is_test_title("show_id").alias("test")).collect()
    expected_ids = {r["show_id"] for r in rows if r["type"] not in ("Movie", "TV Show") or r["test"]}
    assert set(out) == expected_ids
    tests = [r for r in rows if r["test"] and r["type"] in ("Movie", "TV Show")]
    assert tests
    right = sum(out[r["show_id"]]["predicted_type"] == r["type"] for r in tests)
    assert right >= 0.95 * len(tests)
    assert {o["predicted_type"] for o in out.values()} <= {"Movie", "TV Show"}
    assert all(o["labelled"] == (o["show_id"] in {r["show_id"] for r in tests}) for o in out.values())


def test_audience_classifier_beats_majority(spark, current):
    codes = {r["rating"]: r["audience"] for r in rating_codes(spark, data_dir("sf0.01")).collect()}
    rows = current.select("show_id", "rating", learning.is_test_title("show_id").alias("test")).collect()
    label = {r["show_id"]: codes.get(r["rating"]) for r in rows}
    out = {r["show_id"]: r for r in learning.rating_audience_classifier(current, rating_codes(spark, data_dir("sf0.01"))).collect()}
    assert set(out) == {r["show_id"] for r in rows if label[r["show_id"]] is None or r["test"]}
    train = Counter(label[r["show_id"]] for r in rows if label[r["show_id"]] and not r["test"])
    majority = train.most_common(1)[0][0]
    tests = [r["show_id"] for r in rows if label[r["show_id"]] and r["test"]]
    acc = sum(out[s]["predicted_audience"] == label[s] for s in tests) / len(tests)
    base = sum(label[s] == majority for s in tests) / len(tests)
    assert acc >= base + 0.05, (acc, base)


def test_genre_tagger_covers_untagged_titles(current):
    untagged = {r[0] for r in current.where(F.coalesce(F.size("listed_in"), F.lit(0)) == 0).select("show_id").collect()}
    known = {r[0] for r in current.select(F.explode("listed_in")).distinct().collect()}
    out = learning.genre_tagger(current).collect()
    assert {r["show_id"] for r in out} == untagged
    assert all(r["category"] in known and 1 <= r["rank"] <= 3 for r in out)


def test_genre_tagger_finds_hidden_categories(current):
    """With their categories taken away, titles get one of them back more often than from the most common ones."""
    hidden = F.xxhash64("show_id") % 5 == 0
    held = {r[0]: set(r[1]) for r in current.where(hidden & (F.size("listed_in") > 0)).select("show_id", "listed_in").collect()}
    out = learning.genre_tagger(current.withColumn("listed_in", F.when(~hidden, F.col("listed_in")))).collect()
    hits = {r["show_id"] for r in out if r["category"] in held.get(r["show_id"], ())}
    common = Counter(r[0] for r in current.where(~hidden).select(F.explode("listed_in")).collect()).most_common(3)
    base = sum(bool(own & {c for c, _ in common}) for own in held.values())
    assert len(hits) > base, (len(hits), base, len(held))


def test_clusters_assign_every_title_once(current):
    out = learning.title_clusters(current, k=8).collect()
    ids = [r["show_id"] for r in out]
    assert len(ids) == len(set(ids)) == current.count()
    assert {r["cluster"] for r in out} == set(range(8))
    # Titles of one cluster share more categories than titles at large.
    listed = {r[0]: frozenset(r[1] or []) for r in current.select("show_id", "listed_in").collect()}
    def alike(groups):
        pairs = [(a, b) for g in groups for a, b in zip(g, g[1:])]
        return sum(bool(listed[a] & listed[b]) for a, b in pairs) / len(pairs)
    clusters = [[r["show_id"] for r in out if r["cluster"] == c] for c in range(8)]
    assert alike(clusters) > 1.2 * alike([ids])
