"""Reports over descriptions: long texts and repeated words."""

from __future__ import annotations

import time

from catalog_refinery.operators import text


def test_long_near_duplicates_take_seconds(spark):
    """Two made-up descriptions of 40,000 words that differ in the last one, and one too short to compare."""
    long = "concat_ws(' ', transform(sequence(1, 40000), i -> concat('w', i)))"
    titles = spark.sql(f"SELECT 'a' AS show_id, {long} AS description UNION ALL SELECT 'b', {long} || 'x' UNION ALL SELECT 'c', 'two words'")
    begun = time.monotonic()
    rows = [tuple(r) for r in text.near_duplicate_descriptions(titles.repartition(1)).collect()]
    assert rows == [("a", "b", 39997 / 39999)]
    assert time.monotonic() - begun < 60


def test_word_counts_shuffle_words_only(spark):
    titles = spark.createDataFrame([("a", "Boo, boo who"), ("b", "who"), ("c", None), ("d", "")], "show_id string, description string")
    counts = text.description_word_counts(titles.repartition(1).checkpoint())
    assert sorted(map(tuple, counts.collect())) == [("boo", 2, 1), ("who", 2, 2)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "show_id" in line]
