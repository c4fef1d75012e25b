"""Stored summaries and indexes answer as the whole tables would."""

from __future__ import annotations

import datetime as dt

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from catalog_refinery.jobs import catalogue as jobs
from catalog_refinery.jobs import sql_statement
from catalog_refinery.plans.lookups import distinct_by_period, other_credits, store_credit_index, store_day_sketches
from catalog_refinery.plans.refresh import table_location
from catalog_refinery.sources.tables import drop_files, title_records
from conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_estimates_within_two_percent(spark, folder):
    root = data_dir(folder)
    exact = {tuple(r[:2]): r[2:] for r in duck(root).execute(sql_statement("distinct_by_period")).fetchall()}
    got = {tuple(r[:2]): r[2:] for r in jobs.approx_distinct_by_period(spark, root).collect()}
    assert got.keys() == exact.keys() and len(got) >= 10
    assert all(abs(a - b) <= 0.02 * b for k in got for a, b in zip(got[k], exact[k]))


def test_day_summaries_grow_with_the_feed(spark, tmp_path):
    root = data_dir("odd")
    records, files = title_records(spark, root), drop_files(spark, root)
    store_day_sketches(spark, records.where("received_at < '2022-06-01'"), files, str(tmp_path / "a"))
    grown = store_day_sketches(spark, records, files, str(tmp_path / "a"))
    assert grown.version == 2 == store_day_sketches(spark, records, files, str(tmp_path / "a")).version
    once = store_day_sketches(spark, records, files, str(tmp_path / "b"))
    assert once.read("days").count() == once.read("days").select("day").distinct().count() == grown.read("days").count()
    day = dt.date(2022, 1, 20)
    periods = [(day, day + dt.timedelta(n)) for n in (0, 10, 45, 400)] + [(dt.date(1950, 1, 1), dt.date(1950, 3, 5))]
    wanted = spark.createDataFrame(periods, "first_day date, last_day date")
    one, other = (sorted(distinct_by_period(s.read("days"), wanted).collect()) for s in (grown, once))
    assert one[0][2:] == (0, 0) and len(one) == 5  # nothing was delivered in 1950
    assert all(abs(a - b) <= 0.02 * b for x, y in zip(one, other) for a, b in zip(x[2:], y[2:]))


def test_lookup_by_name_skips_row_groups(spark):
    # Made-up credits: one member in every title, all others in two.
    titles = spark.range(60_000).select(
        F.format_string("s%06d", "id").alias("show_id"), F.array(F.lit("everywhere"), F.format_string("name %05d", F.floor(F.col("id") / 2))).alias("cast"),
        F.lit("T").alias("title"), F.lit(2001).alias("release_year"),
    )
    spark.conf.set("parquet.block.size", str(64 << 10))
    try:
        credits = store_credit_index(spark, titles, "lookup_test", "credits")
    finally:
        spark.conf.unset("parquet.block.size")
    rare = titles.withColumn("cast", F.array_remove("cast", "everywhere"))
    found = other_credits(credits, rare, "s000500")
    assert [tuple(r) for r in found.collect()] == [("name 00250", "s000501", "T", 2001)]
    assert "cast_name,name 00250" in found._jdf.queryExecution().toString().split("PushedFilters: ")[1].split("ReadSchema")[0]
    groups = [g for f in ds.dataset(table_location(spark, "lookup_test.credits").removeprefix("file:"), format="parquet").get_fragments() for g in f.row_groups]
    may_hold = [g for g in groups if g.statistics["cast_name"]["min"] <= "name 00250" <= g.statistics["cast_name"]["max"]]
    assert len(groups) >= 8 and len(may_hold) <= 2
    assert other_credits(credits, titles, "s000500").count() == 60_000 and other_credits(credits, titles, "none").count() == 0
