"""Pairs of cast names are dealt over tasks by their own number."""

from __future__ import annotations

from catalog_refinery.operators.people import co_star_pairs


def test_tasks_grow_with_pairs(spark):
    names = [f"name {i:02}" for i in range(12)]
    titles = spark.createDataFrame([("s1", names), ("s2", names[::-1]), ("s3", None)], "show_id string, `cast` array<string>")
    pairs = co_star_pairs(titles, pairs_per_task=10)
    assert pairs.rdd.getNumPartitions() == 14
    assert sorted(map(tuple, pairs.collect())) == [(a, b, 2) for i, a in enumerate(names) for b in names[i + 1 :]]
