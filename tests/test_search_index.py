"""The word index counts words within their title and is sorted in tasks of bounded size."""

from __future__ import annotations

from catalog_refinery.plans.search import store_search_index


def test_counts_in_several_tasks(spark):
    titles = spark.createDataFrame([("s1", "b a b", "A c"), ("s2", None, None), ("s3", "c", "d e")], "show_id string, title string, description string")
    synopses = spark.createDataFrame([("s1", "b"), ("s9", "z")], "show_id string, synopsis string")
    store_search_index(spark, titles, synopses, "search_index_tests", words_per_task=3)
    table = spark.table("search_index_tests.search_words")
    assert len(table.inputFiles()) > 1
    rows = {("a", "s1", 6, 2), ("b", "s1", 6, 3), ("c", "s1", 6, 1), ("c", "s3", 3, 1), ("d", "s3", 3, 1), ("e", "s3", 3, 1)}
    assert {tuple(r) for r in table.collect()} == rows and table.count() == len(rows)
