"""The layer tables hold the versions of a title side by side."""

from __future__ import annotations

import datetime as dt

from catalog_refinery.operators import layers
from catalog_refinery.plans import pipeline
from catalog_refinery.sources.tables import RAW_FIELDS


def test_versions_of_a_title_are_neighbours(spark):
    rows = [(f"s{i % 10}", *["2020" if f == "release_year" else "text" for f in RAW_FIELDS[1:]], f"file{i // 10}", i) for i in range(40)]
    raw = spark.createDataFrame(rows, [*RAW_FIELDS, "file_name", "record_no"]).repartition(4)
    pipeline.run_pipeline(spark, raw, "stored_order_tests")
    files = spark.table("stored_order_tests.bronze_titles").inputFiles()
    ids = [r.show_id for f in sorted(files) for r in spark.read.parquet(f).select("show_id").collect()]
    assert ids == sorted(ids) and len(ids) == 40


def test_credits_keep_their_texts_while_sorted(spark):
    # Titles made up for the test, with quotes, line breaks, empty and missing values.
    schema = "show_id string, type string, title string, director array<string>, `cast` array<string>, country array<string>, "
    schema += "date_added date, release_year int, rating string, duration smallint, num_seasons smallint, "
    schema += "listed_in array<string>, description string"
    base = spark.createDataFrame(
        [
            ("s1", "Movie", 'A "b", \\c\\', ["Dee, E", None], ["Ann", "Bob", "Ann"], [], None, 2000, "null", 90, None, None, "two\r\nlines\t\u0000 "),
            ("s2", None, "", None, ["Ünal 😀", ""], ["Chile"], dt.date(2020, 3, 5), None, "", None, 2, [""], None),
            (None, "[]", None, [], ["Ann", None], None, None, 1999, None, None, None, ["Drama", "Drama"], " padded "),
            ("s3", "Movie", "Nobody", None, None, None, None, 2001, None, None, None, None, "x"),
        ],
        schema,
    )
    in_order = layers.sorted_silver_cast(base)
    assert in_order.schema.simpleString() == layers.silver_cast(base).schema.simpleString()
    assert sorted(map(repr, in_order.collect())) == sorted(map(repr, layers.silver_cast(base).collect()))


def test_texts_are_shuffled_as_one_column(spark):
    rows = [("s1", *["text"] * 6, "2020", *["text"] * 4, "file", 1)]
    raw = spark.createDataFrame(rows, [*RAW_FIELDS, "file_name", "record_no"])
    in_order = layers.sorted_silver_cast(layers.silver_base(layers.bronze(raw)))
    plan = in_order._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Sort":
        plan = plan.children().apply(0)
    shuffled = plan.output().mkString(" ")
    assert "packed_texts" in shuffled and "description" not in shuffled and "director" not in shuffled
