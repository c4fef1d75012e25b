"""Version helpers on small generated rows, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from catalog_refinery.operators import versions
from catalog_refinery.operators.sequences import neighbour_in_sequence
from catalog_refinery.operators.versions import late_files
from catalog_refinery.sources.tables import RAW_FIELDS

UTC = dt.timezone.utc


def test_late_files_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2021, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(300):
        exported = base + dt.timedelta(hours=rng.randint(0, 2000))
        # A manifest made up for the test: some files are never delivered, a few are stamped as delivered before export.
        delivered = exported + dt.timedelta(hours=rng.randint(-100, 900)) if i % 7 else None
        rows.append((f"f{i}", "delta", exported, delivered, 1))
    rows.append(("twin", "delta", rows[0][2], rows[0][3], 1))
    df = spark.createDataFrame(
        rows, "file_name string, kind string, exported_at timestamp, delivered_at timestamp, declared_records bigint"
    )
    got = {r["file_name"]: r["overtaken_by"] for r in late_files(df).collect()}
    expected = {}
    for f in rows:
        if f[3] is None:
            continue
        n = sum(1 for g in rows if g[3] is not None and g[2] > f[2] and g[3] < f[3])
        if n:
            expected[f[0]] = n
    assert got == expected


def test_neighbour_in_sequence_matches_a_plain_window(spark):
    rng = random.Random(5)
    rows = []
    for key in ["hot"] * 400 + [f"k{i}" for i in range(60)]:
        rows.append((key, rng.randint(0, 50), rng.randint(0, 10**6)))
    df = spark.createDataFrame(rows, "k string, day int, seq int").dropDuplicates(["k", "day", "seq"])
    out = neighbour_in_sequence(df, "k", ["day", "seq"], F.col("day"), F.col("seq"), "prev", "previous")
    out = neighbour_in_sequence(out, "k", ["day", "seq"], F.col("day"), F.col("seq"), "next", "next")
    got = {(r["k"], r["day"], r["seq"]): (r["prev"], r["next"]) for r in out.collect()}
    by_key = {}
    for k, day, seq in {(r[0], r[1], r[2]) for r in rows}:
        by_key.setdefault(k, []).append((day, seq))
    expected = {}
    for k, items in by_key.items():
        items.sort()
        for i, (day, seq) in enumerate(items):
            prev = items[i - 1][1] if i else None
            nxt = items[i + 1][1] if i + 1 < len(items) else None
            expected[(k, day, seq)] = (prev, nxt)
    assert got == expected


def test_catalog_as_of_far_future_equals_current(spark):
    from collections import Counter

    from catalog_refinery.operators.versions import CURRENT_COLUMNS, catalog_as_of, current_titles
    from catalog_refinery.sources.tables import drop_files, title_records, title_removals
    from conftest import data_dir

    root = data_dir("odd")
    args = (title_records(spark, root), drop_files(spark, root), title_removals(spark, root))

    def bag(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*CURRENT_COLUMNS).collect())

    assert bag(catalog_as_of(*args, "2999-01-01T00:00:00Z")) == bag(current_titles(*args))
    assert bag(catalog_as_of(*args, dt.datetime(1900, 1, 1))) == Counter()


RECORD_SCHEMA = (
    "show_id string, type string, title string, director string, cast string, country string, date_added string, "
    "release_year string, rating string, duration string, listed_in string, description string, "
    "file_name string, record_no bigint, received_at timestamp"
)
MANIFEST_SCHEMA = "file_name string, kind string, exported_at timestamp, delivered_at timestamp, declared_records bigint"


def _record(show_id, file_name, record_no, year="2001"):
    return (show_id, "Movie", "T", None, None, None, None, year, None, None, None, None, file_name, record_no,
            dt.datetime(2022, 6, 1, tzinfo=UTC))


def test_manifest_statuses(spark):
    from catalog_refinery.operators.versions import drop_manifest_check

    # Files and records made up for the test, one per manifest status; "b" holds a record stored twice.
    records = spark.createDataFrame(
        [_record("s1", "a", 1), _record("s2", "a", 2), _record("s3", "b", 1), _record("s3", "b", 1),
         _record("s4", "c", 1), _record("s5", "x", 1)],
        RECORD_SCHEMA,
    )
    t = dt.datetime(2022, 1, 1, tzinfo=UTC)
    manifest = spark.createDataFrame(
        [("a", "full", t, t, 2), ("b", "delta", t, t, 2), ("c", "delta", t, t, None), ("m", "delta", t, None, 5)],
        MANIFEST_SCHEMA,
    )
    got = {r["file_name"]: (r["received_records"], r["declared_records"], r["status"]) for r in drop_manifest_check(records, manifest).collect()}
    assert got == {
        "a": (2, 2, "ok"),
        "b": (1, 2, "count_mismatch"),
        "c": (1, None, "undeclared"),
        "m": (0, 5, "missing"),
        "x": (1, None, "unlisted"),
    }


def test_removal_statuses(spark):
    from catalog_refinery.operators.versions import removal_reconciliation

    def t(d):
        return dt.datetime(2022, 1, d, tzinfo=UTC)

    # Records and notices made up for the test.
    records = spark.createDataFrame(
        [_record("s1", "early", 1), _record("s2", "early", 2), _record("s2", "late", 1), _record("s3", "late", 2, "n/a")],
        RECORD_SCHEMA,
    )
    manifest = spark.createDataFrame([("early", "full", t(1), t(1), 2), ("late", "delta", t(20), t(20), 2)], MANIFEST_SCHEMA)
    notices = spark.createDataFrame(
        [("s1", t(10), "license_expired"), ("s1", t(10), "license_expired"), ("s2", t(10), None), ("s3", t(10), "quality_issue"),
         ("s9", t(10), "rights_dispute")],
        "show_id string, removed_at timestamp, reason string",
    )
    got = {r["show_id"]: (r["copies"], r["status"], r["reason"]) for r in removal_reconciliation(records, manifest, notices).collect()}
    assert got == {
        "s1": (2, "removed", "license_expired"),
        "s2": (1, "relisted", None),
        "s3": (1, "removed", "quality_issue"),
        "s9": (1, "unknown_title", "rights_dispute"),
    }


def _made_up_feed(spark):
    """Files 1 to 4, exported on those days of March, two titles and their notices; all made up for the test."""

    def day(n, hour=0):
        return dt.datetime(2022, 3, n, hour, tzinfo=dt.timezone.utc)

    files = spark.createDataFrame([(f"f{n}", day(n)) for n in (1, 2, 3, 4)], "file_name string, exported_at timestamp")
    sent = [("a", "f1", 1), ("a", "f1", 1), ("a", "f1", 2), ("a", "f2", 1), ("a", "f4", 1), ("b", "f3", 1), (None, "f3", 2), ("c", "f9", 1)]
    rows = [{"show_id": s, "file_name": f, "record_no": n, "release_year": "2001"} for s, f, n in sent]
    rows.append({"show_id": "a", "file_name": "f4", "record_no": 2, "release_year": "n/a"})
    names = [*RAW_FIELDS, "file_name", "record_no"]
    ddl = ", ".join(f"`{c}` {'bigint' if c == 'record_no' else 'string'}" for c in names)
    records = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], ddl)
    notices = [
        ("a", day(1) - dt.timedelta(days=9), "before any export"), ("a", day(2), "as it is sent"), ("a", day(2, 5), "first"),
        ("a", day(2, 6), "second"), ("a", day(2, 5), "first"), ("b", day(5), None), ("x", day(5), "unknown"),
    ]
    return day, (records, files, spark.createDataFrame(notices, "show_id string, removed_at timestamp, reason string"))


def test_listing_periods_begin_and_end_with_exports_and_notices(spark):
    day, feed = _made_up_feed(spark)
    got = versions.listing_periods(*feed).selectExpr("show_id", "unix_seconds(listed_from)", "unix_seconds(listed_until)", "reason", "versions")
    at = lambda *a: int(day(*a).timestamp())
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("a", at(1), at(2, 5), "first", 3), ("a", at(4), None, None, 1), ("b", at(3), at(5), None, 1),
    ]


def test_every_record_has_one_outcome(spark):
    _, feed = _made_up_feed(spark)
    got = {(r.file_name, r.record_no): (r.outcome, r.next_file, r.next_record) for r in versions.record_outcomes(*feed).collect()}
    assert got == {
        ("f1", 1): ("superseded", "f1", 2), ("f1", 2): ("superseded", "f2", 1), ("f2", 1): ("superseded", "f4", 1),
        ("f4", 1): ("current", None, None), ("f3", 1): ("taken_down", None, None), ("f3", 2): ("no_show_id", None, None),
        ("f9", 1): ("unlisted_file", None, None), ("f4", 2): ("malformed", None, None),
    }
