"""People reports: cast and director credits over the current catalogue.

Inputs are ``versions.current_titles`` rows (one row per title) unless stated.
Pair reports build pairs only inside one title's own people list and keep
only people who appear on at least two titles before pairing, since a pair
shared by two titles needs both people on two titles.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def credits(cur: DataFrame) -> DataFrame:
    """(cast_name, show_id, release_year) once per array element (a name listed twice gives two rows)."""
    return cur.select(F.explode("cast").alias("cast_name"), "show_id", "release_year")


def cast_credit_counts(cur: DataFrame) -> DataFrame:
    """Credits, distinct titles and first/last release years per cast name."""
    return credits(cur).groupBy("cast_name").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_distinct("show_id").alias("titles"),
        F.min("release_year").cast("int").alias("first_year"),
        F.max("release_year").cast("int").alias("last_year"),
    )


def _distinct_people(cur: DataFrame, array_col: str, name: str) -> DataFrame:
    return cur.select("show_id", F.explode(F.array_distinct(array_col)).alias(name))


def _on_two_titles(people: DataFrame, name: str) -> DataFrame:
    """Keep (show_id, person) rows of people listed on at least two titles."""
    frequent = people.groupBy(name).agg(F.count(F.lit(1)).alias("_t")).where(F.col("_t") >= 2).select(name)
    return people.join(frequent, name, "left_semi")


def top_cast_per_category(cur: DataFrame, top: int = 10) -> DataFrame:
    """Per category, the cast names on the most of its titles (competition rank <= ``top``)."""
    rows = cur.select(
        "show_id", F.explode(F.array_distinct("listed_in")).alias("category"), F.array_distinct("cast").alias("_c")
    ).select("category", F.explode("_c").alias("cast_name"))
    counts = rows.groupBy("category", "cast_name").agg(F.count(F.lit(1)).alias("titles"))
    # Spark keeps only the leading names of each task before it brings a category together.
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("category").orderBy(F.desc("titles"))))
    return ranked.where(F.col("rank") <= top)


def co_star_pairs(cur: DataFrame, min_shared: int = 2, pairs_per_task: int = 500_000) -> DataFrame:
    """Unordered pairs of different cast names sharing at least ``min_shared`` titles.

    A title has many more pairs than names, so the pairs are dealt over tasks by their own number.
    """
    people = _on_two_titles(_distinct_people(cur, "cast", "n"), "n")
    casts = people.groupBy("show_id").agg(F.sort_array(F.collect_list("n")).alias("names")).select("names").checkpoint()
    size = F.size("names").cast("long")
    total = casts.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    first = casts.select("names", F.posexplode("names").alias("at", "name_a"))
    pairs = first.select("name_a", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("name_b"))
    dealt = pairs.repartition(int(total // pairs_per_task) + 1, "name_a", "name_b")
    counted = dealt.groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("shared_titles"))
    return counted.where(F.col("shared_titles") >= min_shared)


def director_cast_pairs(cur: DataFrame, min_shared: int = 2) -> DataFrame:
    """(director, cast_name) pairs working together on at least ``min_shared`` titles."""
    directors = _on_two_titles(_distinct_people(cur, "director", "director"), "director")
    cast = _on_two_titles(_distinct_people(cur, "cast", "cast_name"), "cast_name")
    pairs = directors.join(cast, "show_id")
    counted = pairs.groupBy("director", "cast_name").agg(F.count(F.lit(1)).alias("shared_titles"))
    return counted.where(F.col("shared_titles") >= min_shared)


def _first_years(cur: DataFrame) -> DataFrame:
    return (
        credits(cur)
        .where(F.col("release_year").isNotNull())
        .groupBy("cast_name")
        .agg(F.min("release_year").alias("release_year"))
    )


def cast_debuts_per_year(cur: DataFrame) -> DataFrame:
    """Cast names by the release year of their first catalogue title."""
    return _first_years(cur).groupBy("release_year").agg(F.count(F.lit(1)).alias("debuts"))


def cast_filmography(cur: DataFrame) -> DataFrame:
    """Each cast name's titles in release order (NULL years first, then show_id)."""
    rows = cur.select(
        F.explode(F.array_distinct("cast")).alias("cast_name"),
        F.struct(
            F.col("release_year").isNotNull().alias("has_year"),
            F.col("release_year").alias("year"),
            F.col("show_id").alias("id"),
        ).alias("_k"),
    )
    lists = rows.groupBy("cast_name").agg(F.sort_array(F.collect_list("_k")).alias("_ks"))
    return lists.select(
        "cast_name", F.transform("_ks", lambda k: k["id"]).alias("show_ids"), F.size("_ks").cast("bigint").alias("titles")
    )


def cast_career_span(cur: DataFrame) -> DataFrame:
    """First and last year, active years and the longest gap between active years per cast name.

    The gap window runs over distinct (name, year) rows, one per active year.
    """
    years = (
        credits(cur).where(F.col("release_year").isNotNull()).select("cast_name", "release_year").distinct()
    )
    w = Window.partitionBy("cast_name").orderBy("release_year")
    gaps = years.withColumn("_gap", F.col("release_year") - F.lag("release_year").over(w))
    return gaps.groupBy("cast_name").agg(
        F.min("release_year").cast("int").alias("first_year"),
        F.max("release_year").cast("int").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("active_years"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_gap"),
    )


def name_key(c: Column | str) -> Column:
    """Spelling-insensitive person key: NFC form, lower case, white space runs collapsed and trimmed.

    Unicode normalisation has no built-in Spark function, so this is an
    Arrow-batched pandas UDF applied once per distinct name.  The function is
    defined here, not at module level, so it travels to the Python workers by
    value and does not need this package installed on them.
    """
    spaces = re.compile(r"\s+")

    def keys(names: pd.Series) -> pd.Series:
        return names.map(lambda s: None if s is None else spaces.sub(" ", unicodedata.normalize("NFC", s).lower()).strip())

    return F.pandas_udf(keys, "string")(c)


def cast_name_variants(cast_rows: DataFrame) -> DataFrame:
    """Groups of raw cast-name spellings that share a name key (at least two spellings).

    ``cast_rows`` are silver cast rows (one per credit).  The key is computed
    once per distinct raw name, not per credit.
    """
    per_name = cast_rows.groupBy("cast_name").agg(F.count(F.lit(1)).alias("_credits"))
    keyed = per_name.withColumn("name_key", name_key("cast_name"))
    groups = keyed.groupBy("name_key").agg(
        F.sort_array(F.collect_list("cast_name")).alias("variants"), F.sum("_credits").cast("bigint").alias("credits")
    )
    return groups.where(F.size("variants") >= 2)
