"""Stored tables take in new drop files only, and end up as if built from the whole feed."""

from __future__ import annotations

import datetime as dt

from catalog_refinery.operators import versions
from catalog_refinery.plans.merge import merge_current_titles, merge_title_history
from catalog_refinery.plans.refresh import table_location
from catalog_refinery.sources.tables import drop_files, title_records, title_removals
from conftest import assert_same_rows, data_dir, rows_of_spark
from test_versions import MANIFEST_SCHEMA, RECORD_SCHEMA, _record

UTC = dt.timezone.utc


def _day(d):
    return dt.datetime(2022, 1, d, tzinfo=UTC)


def test_late_file_takedown_and_relisting(spark):
    # Records, files and notices made up for the test; "late" arrives last though exported first.
    manifest = spark.createDataFrame([(f, "delta", _day(d), None, 1) for f, d in (("late", 1), ("mid", 10), ("new", 20))], MANIFEST_SCHEMA)
    mid = [_record("s1", "mid", 1), _record("s2", "mid", 2)]
    late = [_record("s1", "late", 1, "1999"), _record("s3", "late", 2)]
    new = [_record("s2", "new", 1, "2003")]

    def notices(*rows):
        return spark.createDataFrame(list(rows), "show_id string, removed_at timestamp, reason string")

    def run(rows, removals):
        records = spark.createDataFrame(rows, RECORD_SCHEMA)
        out = merge_current_titles(spark, records, manifest, removals, "made up", "merge_test", "titles")
        history = merge_title_history(spark, records, manifest, "made up", "merge_test", "history")
        where = [table_location(spark, f"merge_test.{t}") for t in ("titles", "titles_latest", "history")]
        return (
            {r["show_id"]: (r["release_year"], r["versions"]) for r in out.collect()},
            {(r["show_id"], r["file_name"]): r["is_current"] for r in history.collect()},
            where,
        )

    first = run(mid, notices())
    assert first[:2] == ({"s1": (2001, 1), "s2": (2001, 1)}, {("s1", "mid"): True, ("s2", "mid"): True})
    assert run(mid, notices()) == first  # nothing new: the same stored versions

    gone = notices(("s2", _day(15), None))
    titles, _, where = run(mid, gone)
    assert titles == {"s1": (2001, 1)} and where[1:] == first[2][1:]  # only the catalogue is written

    titles, history, _ = run(mid + late, gone)
    assert titles == {"s1": (2001, 2), "s3": (2001, 1)}
    assert history == {("s1", "late"): False, ("s1", "mid"): True, ("s2", "mid"): True, ("s3", "late"): True}

    titles, history, _ = run(mid + late + new, gone)
    assert titles == {"s1": (2001, 2), "s2": (2003, 2), "s3": (2001, 1)}
    assert history[("s2", "mid")] is False and history[("s2", "new")] is True

    assert run(mid, notices())[:2] == first[:2]  # withdrawn files: built anew


def test_files_in_three_runs_equal_one_build(spark):
    root = data_dir("odd")
    records, files, removals = title_records(spark, root), drop_files(spark, root), title_removals(spark, root)
    names = sorted(r[0] for r in records.select("file_name").distinct().collect())
    for first in (2 * len(names) // 3, len(names) // 3, 0):
        some = records.where(records.file_name.isin(names[first:]))
        titles = merge_current_titles(spark, some, files, removals, root, "merge_test", "odd_titles")
        history = merge_title_history(spark, some, files, root, "merge_test", "odd_history")
    assert_same_rows(rows_of_spark(titles), rows_of_spark(versions.current_titles(records, files, removals)))
    assert_same_rows(rows_of_spark(history), rows_of_spark(versions.title_history(records, files)))
