"""Nightly runs over a growing feed end up as if everything were built at once."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalog_refinery.operators import layers, versions
from catalog_refinery.plans.nightly import current_catalogue, refresh_layers, store_quarters
from catalog_refinery.plans.parts import PartStore
from catalog_refinery.sources.tables import drop_files, title_records, title_removals
from conftest import assert_same_rows, data_dir, rows_of_spark
from test_versions import MANIFEST_SCHEMA, RECORD_SCHEMA, _record

UTC = dt.timezone.utc


def check_against_rebuild(store, records, files, removals):
    titles = versions.current_titles(records, files, removals)
    assert_same_rows(rows_of_spark(current_catalogue(store)), rows_of_spark(titles), "catalogue")
    assert_same_rows(rows_of_spark(store.read("credits")), rows_of_spark(layers.silver_cast(titles)), "credits")
    categories = titles.select("show_id", F.explode(F.array_distinct("listed_in")).alias("category"))
    assert_same_rows(rows_of_spark(store.read("categories")), rows_of_spark(categories.groupBy("category").count()), "categories")


@pytest.mark.parametrize("cuts", [[], [0.5], [0.1, 0.4, 0.9]])
def test_any_split_into_runs_equals_one_build(spark, tmp_path, cuts):
    root = data_dir("odd")
    records, files, removals = title_records(spark, root), drop_files(spark, root), title_removals(spark, root)
    received = sorted(r[0] for r in records.groupBy("file_name").agg(F.min("received_at")).select("min(received_at)").collect())
    for cut in [*(received[int(c * len(received))] for c in cuts), received[-1]]:
        store = refresh_layers(spark, records.where(F.col("received_at") <= cut), files, removals, str(tmp_path), n_parts=5)
    check_against_rebuild(store, records, files, removals)
    assert_same_rows(rows_of_spark(store.read("quarantine").select(*records.columns)), rows_of_spark(
        layers.malformed_records(records).join(files.select("file_name"), "file_name", "left_semi").select(*records.columns)))
    assert refresh_layers(spark, records, files, removals, str(tmp_path)).version == store.version  # nothing new


def made_up_feed(spark):
    """Three made-up files of 40 titles; the last holds one title alone."""
    manifest = spark.createDataFrame([(f"f{d}", "delta", dt.datetime(2022, 1, d, tzinfo=UTC), None, 1) for d in (1, 2, 3)], MANIFEST_SCHEMA)
    rows = [_record(f"s{i}", "f1", i) for i in range(40)] + [_record(f"s{i}", "f2", i, "2003") for i in range(20, 40)] + [_record("s7", "f3", 1, "2004")]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    return records.withColumns({"cast": F.lit("Ann, Bob"), "listed_in": F.concat(F.lit("All, All, "), "release_year")}), manifest


def test_only_parts_with_changes_are_written(spark, tmp_path):
    records, manifest = made_up_feed(spark)
    notices = spark.createDataFrame([], "show_id string, removed_at timestamp, reason string")
    first = refresh_layers(spark, records.where("file_name != 'f3'"), manifest, notices, str(tmp_path), n_parts=6)
    second = refresh_layers(spark, records, manifest, notices, str(tmp_path))
    for table in ("titles", "credits"):
        changed = [i for i, (a, b) in enumerate(zip(first.folders[table], second.folders[table])) if a != b]
        assert len(changed) == 1
    assert second.read("titles", parts=changed).where("show_id = 's7'").first().release_year == 2004

    gone = spark.createDataFrame([("s7", dt.datetime(2022, 2, 1, tzinfo=UTC), None), ("none", dt.datetime(2022, 2, 1, tzinfo=UTC), None)], notices.schema)
    third = refresh_layers(spark, records, manifest, gone, str(tmp_path))  # a notice without any new file
    assert current_catalogue(third).count() == 39
    check_against_rebuild(third, records, manifest, gone)
    figures = {r.version: {k: v for k, v in r.figures.items() if k != "parts"} for r in third.log().collect()}
    none = {"added": 0, "changed": 0, "removed": 0}
    assert figures == {1: none | {"added": 40}, 2: none | {"changed": 1}, 3: none | {"removed": 1}}
    assert third.unused_folders(keep_days=1).count() == 0
    unused = {r.folder for r in third.unused_folders(keep_days=0).collect()}
    in_use = {f for folders in third.folders.values() for f in folders}
    assert unused and not unused & in_use

    withdrawn = refresh_layers(spark, records.where("file_name != 'f2'"), manifest, gone, str(tmp_path))
    check_against_rebuild(withdrawn, records.where("file_name != 'f2'"), manifest, gone)


def test_a_stopped_run_is_repeated_whole(spark, tmp_path, monkeypatch):
    records, manifest = made_up_feed(spark)
    notices = spark.createDataFrame([("s3", dt.datetime(2022, 2, 1, tzinfo=UTC), None)], "show_id string, removed_at timestamp, reason string")
    refresh_layers(spark, records.where("file_name = 'f1'"), manifest, notices, str(tmp_path), n_parts=4)
    for step in ("write", "commit"):
        with monkeypatch.context() as stop:
            stop.setattr(PartStore, step, lambda *a, **k: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                refresh_layers(spark, records, manifest, notices, str(tmp_path))
        assert Counter(r.last_exported_at.day for r in current_catalogue(PartStore(spark, str(tmp_path))).collect()) == {1: 39}
    check_against_rebuild(refresh_layers(spark, records, manifest, notices, str(tmp_path)), records, manifest, notices)


def test_quarters_equal_the_catalogue_known_then(spark, tmp_path):
    root = data_dir("odd")
    files, removals = drop_files(spark, root), title_removals(spark, root)
    records = title_records(spark, root)
    early = store_quarters(spark, records.where("received_at < '2021-04-01'"), files, removals, str(tmp_path), n_parts=3).collect()
    rows = sorted(store_quarters(spark, records, files, removals, str(tmp_path)).collect())
    assert rows[: len(early)] == sorted(early) and len(rows) > len(early)
    seen: dict = {}
    for quarter, titles, added, changed, removed in rows:
        end = F.add_months(F.lit(quarter), 3).cast("timestamp")
        known = versions.current_titles(records.where(F.col("received_at") < end), files, removals.where(F.col("removed_at") < end))
        stored = PartStore(spark, str(tmp_path), label=str(quarter))
        assert_same_rows(rows_of_spark(current_catalogue(stored)), rows_of_spark(known), str(quarter))
        now = {r.show_id: (r._file, r._rec) for r in stored.read("titles").where("listed").collect()}
        assert (titles, added, removed) == (len(now), len(now.keys() - seen), len(seen.keys() - now))
        assert changed == sum(seen[k] != now[k] for k in now.keys() & seen)
        seen = now
    with pytest.raises(ValueError):
        PartStore(spark, str(tmp_path), label="1999-01-01")
