"""Parsing rules on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from catalog_refinery.functions import parsing as P

LISTS = [
    ("A, B", ["A", "B"]),
    (", A,,B ,", ["A", "B"]),
    ("A, A", ["A", "A"]),
    ("A,\tB", ["A", "\tB"]),
    (" , ", []),
    ("   ", []),
    ("Sape Selolfen, Jr.", ["Sape Selolfen", "Jr."]),
    ("  Ann  Lee  ,Bob", ["Ann  Lee", "Bob"]),
    ("ö,ö", ["ö", "ö"]),
    (None, None),
]

DATES = [
    ("March 5, 2020", dt.date(2020, 3, 5)),
    ("march 05, 2020", dt.date(2020, 3, 5)),
    ("MARCH 5, 2020", dt.date(2020, 3, 5)),
    (" March 5, 2020", None),
    ("Mar 5, 2020", None),
    ("February 30, 2020", None),
    ("February 29, 2020", dt.date(2020, 2, 29)),
    ("2020-03-05", None),
    ("March 5, 20201", None),
    ("March 5,2020", None),
    ("unknown", None),
    (None, None),
]

DURATIONS = [
    ("90 min", 90, None),
    ("1 Season", None, 1),
    ("3 seasons", None, 3),
    ("2 Seasonsss", None, 2),
    ("2 SEASONS", None, None),
    ("90 mins", None, None),
    ("90 min ", None, None),
    ("about 90 min", None, None),
    ("-5 min", -5, None),
    ("87.5 min", 87, None),
    (" 90 min", 90, None),
    ("1h 32m", None, None),
    ("99999999999 min", None, None),
    ("unknown", None, None),
    (None, None, None),
]

YEARS = [("2019", 2019), ("+2019", 2019), ("-5", -5), ("2019.0", None), ("n/a", None), (" 2019", None), ("TBA", None),
         ("99999999999", None), (None, None)]


def test_parse_list(spark):
    df = spark.createDataFrame(LISTS, "text string, expected array<string>")
    for r in df.select("expected", P.parse_list("text").alias("got")).collect():
        assert r["got"] == r["expected"]


def test_long_date(spark):
    df = spark.createDataFrame(DATES, "text string, expected date")
    for r in df.select("text", "expected", P.long_date("text").alias("got")).collect():
        assert r["got"] == r["expected"], r["text"]


def test_long_date_trimmed(spark):
    df = spark.createDataFrame([(" May 1, 2019",), ("\tMay 1, 2019 ",)], "text string")
    assert [r[0] for r in df.select(P.long_date("text", trim=True)).collect()] == [dt.date(2019, 5, 1)] * 2


def test_durations(spark):
    df = spark.createDataFrame(DURATIONS, "text string, minutes int, seasons int")
    out = df.select(
        "text", "minutes", "seasons", P.minutes_from_duration("text").alias("m"), P.seasons_from_duration("text").alias("s")
    )
    assert dict(out.dtypes)["m"] == "smallint"
    for r in out.collect():
        assert (r["m"], r["s"]) == (r["minutes"], r["seasons"]), r["text"]


def test_duration_beyond_smallint_fails(spark):
    df = spark.createDataFrame([("40000 min",)], "text string")
    with pytest.raises(Exception, match="SMALLINT"):
        df.select(P.minutes_from_duration("text")).collect()


def test_strict_int(spark):
    df = spark.createDataFrame(YEARS, "text string, expected int")
    for r in df.select("text", "expected", P.strict_int("text").alias("got")).collect():
        assert r["got"] == r["expected"], r["text"]


def test_type_group_and_words(spark):
    df = spark.createDataFrame([("Movie",), (" movie ",), ("TV Show",), ("tv show\t",), ("Series",), (None,)], "t string")
    assert [r[0] for r in df.select(P.type_group("t")).collect()] == ["Movie", "Movie", "TV Show", "TV Show", "other", "other"]
    w = spark.createDataFrame([("The CURSE, cursed! 42 times; naïve",)], "d string").select(P.words("d")).first()[0]
    assert w == ["the", "curse", "cursed", "42", "times", "naïve"]


def test_utc_date_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ts = spark.createDataFrame([(dt.datetime(2021, 1, 1, 5, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert ts.select(P.utc_date("ts")).first()[0] == dt.date(2021, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_words_are_found_before_lower_casing(spark):
    row = spark.createDataFrame([("İstanbul, 24H",)], "t string").select(P.words("t").alias("w")).first()
    assert len(row.w) == 2 and row.w[0].endswith("stanbul") and row.w[1] == "24h"


def test_count_beyond_int_fails(spark):
    counts = spark.createDataFrame([(2**31 - 1,), (2**31,)], "n long")
    assert counts.where("n < 2147483648").select(P.count_to_int(F.col("n"))).first()[0] == 2**31 - 1
    with pytest.raises(Exception, match="out of INT range"):
        counts.select(P.count_to_int(F.col("n"))).collect()
