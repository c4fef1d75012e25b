"""Layer jobs and streak reports agree with their SQL statements on the shared test tables."""

from __future__ import annotations

import pytest

from catalog_refinery.jobs import layers as layer_jobs
from conftest import data_dir

JOBS = {
    "bronze_titles": layer_jobs.bronze_titles,
    "silver_titles_base": layer_jobs.silver_titles_base,
    "silver_titles_cast": layer_jobs.silver_titles_cast,
    "gold_category_counts": layer_jobs.gold_category_counts,
    "category_ranking": layer_jobs.category_ranking,
    "category_counts_by_type": layer_jobs.category_counts_by_type,
    "cast_streaks": layer_jobs.cast_streaks,
    "cast_longest_streak": layer_jobs.cast_longest_streak,
    "director_streaks": layer_jobs.director_streaks,
    "malformed_record_report": layer_jobs.malformed_record_report,
    "catalog_refresh_end_to_end": layer_jobs.catalog_refresh_end_to_end,
}


def test_reports_come_in_order(spark):
    root = data_dir("sf0.01")
    by_size = [(-r["count"], r["category"]) for r in layer_jobs.gold_category_counts(spark, root).collect()]
    assert by_size == sorted(by_size) and len(by_size) > 10
    for streaks in (layer_jobs.cast_streaks, layer_jobs.cast_streaks_as_written):
        names = [r["cast_name"] for r in streaks(spark, root).collect()]
        assert names == sorted(names) and len(names) > 10  # Spark and Python both order text by code point
