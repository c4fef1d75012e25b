"""Reports over the current catalogue (one row per title).

Inputs are ``versions.current_titles`` rows, so every title counts once.  All
reports are grouped aggregations with partial aggregation before the shuffle;
list fields are exploded after ``array_distinct`` so a value listed twice on a
title counts once where the report counts titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalog_refinery.functions.parsing import type_group


def _members(cur: DataFrame, array_col: str, name: str, *keep: str) -> DataFrame:
    """(name, kept columns...) once per distinct element of a title's array."""
    return cur.select(F.explode(F.array_distinct(array_col)).alias(name), *keep)


def titles_per_country(cur: DataFrame) -> DataFrame:
    """Titles per production country, with films and series counted apart."""
    rows = _members(cur, "country", "country", "type")
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(F.col("type") == "Movie", 1)).alias("movies"),
        F.count(F.when(F.col("type") == "TV Show", 1)).alias("shows"),
    )


def titles_per_director(cur: DataFrame) -> DataFrame:
    """Each director's titles and first/last release years."""
    rows = _members(cur, "director", "director", "release_year")
    return rows.groupBy("director").agg(
        F.count(F.lit(1)).alias("titles"),
        F.min("release_year").cast("int").alias("first_year"),
        F.max("release_year").cast("int").alias("last_year"),
    )


def titles_per_rating(cur: DataFrame, rating_codes: DataFrame) -> DataFrame:
    """Titles per rating value (NULL is one group), joined to the rating reference list."""
    counts = cur.groupBy("rating").agg(F.count(F.lit(1)).alias("titles"))
    codes = rating_codes.select(F.col("rating").alias("_code"), "audience", F.col("min_age").cast("int").alias("min_age"))
    joined = counts.join(codes, counts.rating == codes._code, "left")
    return joined.select(
        "rating", "titles", F.col("_code").isNotNull().alias("known"), "audience", "min_age"
    )


def titles_per_year_and_type(cur: DataFrame) -> DataFrame:
    """Titles per (release_year, type), NULLs and odd type spellings as their own groups."""
    return cur.groupBy("release_year", "type").agg(F.count(F.lit(1)).alias("titles"))


def titles_added_per_month(cur: DataFrame) -> DataFrame:
    """Titles joining the catalogue per calendar month and type group."""
    rows = cur.where(F.col("date_added").isNotNull()).select(
        F.trunc("date_added", "month").alias("added_month"), type_group("type").alias("type_group")
    )
    return rows.groupBy("added_month", "type_group").agg(F.count(F.lit(1)).alias("titles"))


def release_to_added_lag(cur: DataFrame) -> DataFrame:
    """Years between release and joining the catalogue, per type group."""
    rows = cur.where(F.col("date_added").isNotNull() & F.col("release_year").isNotNull()).select(
        type_group("type").alias("type_group"), (F.year("date_added") - F.col("release_year")).alias("lag")
    )
    return rows.groupBy("type_group").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("lag").alias("mean_lag"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("pre_release"),
    )


def country_category_counts(cur: DataFrame) -> DataFrame:
    """Distinct titles per (country, category) combination."""
    rows = cur.select(
        F.explode(F.array_distinct("country")).alias("country"), F.array_distinct("listed_in").alias("_cats")
    ).select("country", F.explode("_cats").alias("category"))
    return rows.groupBy("country", "category").agg(F.count(F.lit(1)).alias("titles"))


def top_categories_per_country(cur: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` largest categories per country (ties by category name).

    The window runs over already aggregated (country, category) rows, so a
    country's partition holds at most one row per category.
    """
    counts = country_category_counts(cur)
    w = Window.partitionBy("country").orderBy(F.desc("titles"), F.asc("category"))
    ranked = counts.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= top)


def category_pairs(cur: DataFrame) -> DataFrame:
    """How many titles list each unordered pair of different categories.

    Pairs are formed inside each title's own category list, which is short.
    """
    cats = cur.select("show_id", F.array_sort(F.array_distinct("listed_in")).alias("c"))
    pairs = cats.select(
        F.explode(
            F.flatten(
                F.transform(
                    "c",
                    lambda a, i: F.transform(F.slice("c", i + 2, F.size("c")), lambda b: F.struct(a.alias("a"), b.alias("b"))),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.count(F.lit(1)).alias("titles")
    )


def rolling_category_counts(cur: DataFrame) -> DataFrame:
    """Titles per (category, release_year) and the trailing three-year total.

    A title has one release year, so the distinct titles of three years are the
    sum of the yearly counts; the range window per category holds one row per
    year.
    """
    yearly = (
        _members(cur.where(F.col("release_year").isNotNull()), "listed_in", "category", "release_year")
        .groupBy("category", "release_year")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    w = Window.partitionBy("category").orderBy("release_year").rangeBetween(-2, 0)
    return yearly.withColumn("titles_3y", F.sum("titles").over(w).cast("bigint"))


def category_share_by_year(cur: DataFrame) -> DataFrame:
    """Each category's share of the titles released in a year."""
    listed = cur.where(F.col("release_year").isNotNull() & (F.size("listed_in") > 0))
    totals = listed.groupBy("release_year").agg(F.count(F.lit(1)).alias("_year_titles"))
    per = (
        _members(listed, "listed_in", "category", "release_year")
        .groupBy("release_year", "category")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    return per.join(totals, "release_year").select(
        "release_year", "category", "titles", (F.col("titles") / F.col("_year_titles")).alias("share")
    )


def movie_duration_histogram(cur: DataFrame, width: int = 15) -> DataFrame:
    """Film running times in ``width``-minute buckets."""
    rows = cur.where(F.col("duration").isNotNull()).select(
        (F.floor(F.col("duration") / F.lit(width)) * F.lit(width)).cast("int").alias("bucket_start")
    )
    return rows.groupBy("bucket_start").agg(F.count(F.lit(1)).alias("titles"))


def season_count_distribution(cur: DataFrame) -> DataFrame:
    """Series per number of seasons."""
    return cur.where(F.col("num_seasons").isNotNull()).groupBy("num_seasons").agg(F.count(F.lit(1)).alias("titles"))


def duration_stats_by_category(cur: DataFrame) -> DataFrame:
    """Mean and exact median running time per category (films with a duration).

    ``percentile`` keeps a value -> frequency map per group, which stays small
    because running times take few distinct values.
    """
    rows = _members(cur.where(F.col("duration").isNotNull()), "listed_in", "category", "duration")
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("duration").alias("mean_minutes"),
        F.percentile(F.col("duration").cast("double"), 0.5).alias("median_minutes"),
    )


def catalog_distinct_counts(cur: DataFrame) -> DataFrame:
    """Headline numbers: titles and distinct cast names, directors, countries, categories.

    One exploded stream of (kind, value) pairs feeds a single grouped distinct
    count; the five results are then folded into one row.
    """
    def tagged(col: str, kind: str):
        return F.transform(F.coalesce(F.col(col), F.array()), lambda x: F.struct(F.lit(kind).alias("k"), x.alias("v")))

    items = cur.select(
        F.explode(
            F.concat(
                F.array(F.struct(F.lit("titles").alias("k"), F.col("show_id").alias("v"))),
                tagged("cast", "cast_names"),
                tagged("director", "directors"),
                tagged("country", "countries"),
                tagged("listed_in", "categories"),
            )
        ).alias("i")
    ).select(F.col("i.k").alias("k"), F.col("i.v").alias("v"))
    per_kind = items.groupBy("k").agg(F.count_distinct("v").alias("n"))
    kinds = ["titles", "cast_names", "directors", "countries", "categories"]
    return per_kind.agg(
        *[F.coalesce(F.max(F.when(F.col("k") == k, F.col("n"))), F.lit(0)).cast("bigint").alias(k) for k in kinds]
    )


def stratified_sample(cur: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Each title kept independently with probability ``fraction``, per type group.

    The draw is a hash of (seed, show_id) mapped to [0, 1), so it does not
    depend on partitioning or row order: the same seed gives the same sample
    on any cluster, and every stratum is sampled at the same rate.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("show_id")), F.lit(2**53)) / F.lit(float(2**53))
    return cur.select("show_id", type_group("type").alias("type_group")).where(u < F.lit(fraction))
