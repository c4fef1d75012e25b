"""Catalogue exports, linked tables and reconciliation on made-up and odd rows."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from catalog_refinery.jobs import catalogue as jobs
from catalog_refinery.operators import versions
from catalog_refinery.plans.publish import link_tables, publish_csv
from catalog_refinery.sources.tables import RAW_FIELDS, drop_files, title_records, title_removals
from conftest import data_dir

TEXTS = ", ".join(f"`{c}` string" for c in RAW_FIELDS)
# Made-up values that CSV readers and writers like to change.
ODD_TEXTS = [
    " padded ", "\ttab\t", "a,b", 'say "hi"', '"', '""', "\\", '\\"', "ends in \\", "line\nfeed", "carriage\rreturn", "both\r\nof them", "\n", "\r",
    "  \u0085  ", "﻿mark", "#no comment", "null", "NULL", "é é 漢字 😀", "'", "a\x00b", " ", "x" * 20_000, '",\n"', None, "",
]


def odd_titles(spark):
    rows = [(f"s{i}", *[t] * 6, " +07"[i % 2 :].strip() or "7", *[t] * 4) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, TEXTS), {tuple(v or None for v in row) for row in rows}


def test_exports_lose_nothing(spark, tmp_path):
    titles, expected = odd_titles(spark)
    for n in (1, 3):
        back = publish_csv(spark, titles.repartition(n), str(tmp_path), "publish_test", "export")
        rows = [tuple(r) for r in back.collect()]
        assert len(rows) == len(expected) and set(rows) == expected
    published = spark.table("publish_test.export")
    assert published.count() == len(expected)  # the first export is replaced, not added to
    assert published.where("_corrupt_row is not null").count() == 0


def test_linked_tables_keep_ids_and_targets(spark, tmp_path):
    root = data_dir("odd")
    records, files, removals = title_records(spark, root), drop_files(spark, root), title_removals(spark, root)
    early = link_tables(spark, versions.catalogue_view(records.where("received_at < '2022-01-01'"), files, removals), str(tmp_path))
    known = {table: dict(early.read(f"{table}_ids").collect()) for table in ("person", "categories", "countries")}
    titles = versions.catalogue_view(records, files, removals)
    store = link_tables(spark, titles, str(tmp_path))
    for table, ids in known.items():
        now = store.read(f"{table}_ids").collect()
        assert ids.items() <= dict(now).items() and len({r.id for r in now}) == len(now) == len({r.key for r in now})
    assert len(dict(store.read("person_ids").collect())) > len(known["person"]) > 100

    credits, spelled = {}, defaultdict(Counter)
    key = lambda name: re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).lower()).strip()
    for row in titles.collect():
        for role in ("cast", "director"):
            for at, name in enumerate(row[role] or [], 1):
                credits[row.show_id, role, at] = key(name)
                spelled[key(name)][name] += 1
    people = dict(store.read("people").collect())
    person = {r.key: r.id for r in store.read("person_ids").collect()}
    assert {(r.show_id, r.role, r.position): r.person_id for r in store.read("credits").collect()} == {c: person[k] for c, k in credits.items()}
    assert people == {person[k]: min(names, key=lambda n: (-names[n], n)) for k, names in spelled.items()}

    shows = {r.show_id for r in store.read("titles").collect()}
    for table, array in (("categories", "listed_in"), ("countries", "country")):
        names, links = dict(store.read(table).collect()), store.read(f"title_{table}").collect()
        assert len(names) == store.read(table).count() and {r.id for r in links} == set(names) and {r.show_id for r in links} <= shows
        assert {(r.show_id, names[r.id]) for r in links} == {(r.show_id, x) for r in titles.collect() for x in r[array] or []}


def test_credits_come_with_names(spark):
    rows = jobs.linked_catalog_tables(spark, data_dir("odd")).collect()
    assert len({(r.show_id, r.role, r.position) for r in rows}) == len(rows) > 0
    assert len({(r.person_id, r.name) for r in rows}) == len({r.person_id for r in rows})
