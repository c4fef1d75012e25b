"""Small stored tables that answer frequent questions without reading the feed or all credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_refinery.functions.parsing import parse_list, utc_date
from catalog_refinery.operators.versions import clean_versions
from catalog_refinery.plans.nightly import unseen
from catalog_refinery.plans.parts import PartStore
from catalog_refinery.plans.refresh import refresh_table

#: Sketches have 2**15 registers: estimates are off by some 0.6 %, and a day takes at most 64 KB.
SKETCH_BITS = 15


def store_day_sketches(spark: SparkSession, records: DataFrame, drop_files: DataFrame, folder: str) -> PartStore:
    """Keep one row per export day with sketches of the titles and the cast names delivered in its files.

    Only new files are read, and their sketches merged into those of their days.
    """
    store = PartStore(spark, folder, n_parts=16)
    new, fresh = unseen(store, records, drop_files)
    if new.isEmpty():
        return store
    rows = clean_versions(fresh, drop_files).select(utc_date("exported_at").alias("day"), "show_id", F.explode_outer(parse_list("cast")).alias("name"))
    found = rows.groupBy("day").agg(
        F.hll_sketch_agg("show_id", SKETCH_BITS).alias("titles"), F.hll_sketch_agg("name", SKETCH_BITS).alias("names")
    ).checkpoint()
    parts = sorted(r.part for r in found.select(store.part_of("day").alias("part")).distinct().collect())
    merged = store.read("days", found, parts).union(found).groupBy("day").agg(*[F.hll_union_agg(c).alias(c) for c in ("titles", "names")])
    store.write_parts("days", store.deal(merged, "day"), "day", parts)
    store.write("files", new.coalesce(1), add=True)
    store.commit()
    return store


def month_periods(days: DataFrame) -> DataFrame:
    """From the first day of each month that has rows to the last day of it and of every later one."""
    months = days.select(F.trunc("day", "month").alias("m")).distinct().agg(F.array_sort(F.collect_set("m")).alias("all"))
    first = months.select("all", F.explode("all").alias("first_day"))
    return first.select("first_day", F.explode(F.filter("all", lambda m: m >= F.col("first_day"))).alias("m")).select("first_day", F.last_day("m").alias("last_day"))


def distinct_by_period(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct titles and cast names of each period, whose first and last days are included.

    A period is put together from whole months and single days, so that a long one needs few sketches.
    """
    day, month = F.col("day"), F.trunc("day", "month")
    whole = (month >= F.col("first_day")) & (F.last_day("day") <= F.col("last_day"))
    units = periods.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day"))).select(
        "first_day", "last_day", F.when(whole, month).otherwise(day).alias("unit"), whole.alias("month")
    ).distinct()
    months = days.groupBy(month.alias("unit")).agg(*[F.hll_union_agg(c).alias(c) for c in ("titles", "names")])
    sketches = months.withColumn("month", F.lit(True)).unionByName(days.withColumnRenamed("day", "unit").withColumn("month", F.lit(False)))
    estimates = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("long").alias(name) for c, name in (("titles", "approx_titles"), ("names", "approx_cast"))
    ]
    return units.join(sketches, ["unit", "month"], "left").groupBy("first_day", "last_day").agg(*estimates)


def store_credit_index(spark: SparkSession, titles: DataFrame, namespace: str, table: str) -> DataFrame:
    """Store who appears in which title, sorted by name, so that a lookup reads only the row groups that can hold a name."""
    credits = titles.select(F.explode(F.array_distinct("cast")).alias("cast_name"), "show_id", "title", "release_year")
    return refresh_table(spark, credits, namespace, table, sort_by=["cast_name", "show_id"])


def other_credits(credits: DataFrame, titles: DataFrame, show_id: str) -> DataFrame:
    """The other titles of each cast member of a title; no rows if it has no cast or is not in the catalogue.

    The names of one title are few; they go into the query as values, which Parquet checks
    against the range of names in each row group.
    """
    cast = titles.where(F.col("show_id") == show_id).select(F.explode("cast").alias("name")).distinct().collect()
    return credits.where(F.col("cast_name").isin([r.name for r in cast]) & (F.col("show_id") != show_id))
