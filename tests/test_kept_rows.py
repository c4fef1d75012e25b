"""Rows kept between the steps of a job are stored compressed."""

from __future__ import annotations

from catalog_refinery.plans.storage import keep


def test_kept_rows_are_compressed(spark):
    rows = spark.range(100).selectExpr("id", "repeat('text ', 1000) as text")
    kept = keep(rows)
    assert all(".zstd." in f for f in kept.inputFiles()) and sorted(kept.collect()) == sorted(rows.collect())
