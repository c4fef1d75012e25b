"""A stored word index over the catalogue's texts, and ranked searches in it.

Two tables: ``search_words`` has one row per title and distinct word, sorted by word, so that
a search reads only the row groups that can hold its words; ``search_titles`` has one row per
title with its name and number of words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_refinery.functions.parsing import words
from catalog_refinery.plans.refresh import refresh_table
from catalog_refinery.plans.storage import keep

#: BM25: how soon repeats of a word stop counting, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _word_counts(words: str) -> Column:
    """Each distinct word of a sorted array column with how often it is there (``word``, ``times``)."""
    placed = F.transform(words, lambda w, i: F.struct(w.alias("word"), (i + 2 - F.array_position(words, w)).alias("times"), F.get(words, i + 1).alias("next")))
    return F.transform(F.filter(placed, lambda x: ~x["word"].eqNullSafe(x["next"])), lambda x: F.struct(x["word"].alias("word"), x["times"].alias("times")))


def store_search_index(spark: SparkSession, titles: DataFrame, synopses: DataFrame, namespace: str, words_per_task: int = 1_000_000) -> None:
    """Index the words of each title's name, description and synopsis; missing texts add no words.

    Words are counted within their title, and sorted in tasks of about ``words_per_task`` words.
    """
    texts = titles.select("show_id", "title", "description").join(synopses.select("show_id", "synopsis"), "show_id", "left")
    found = F.coalesce(words(F.concat_ws("\n", "title", "description", "synopsis")), F.array())
    docs = keep(texts.select("show_id", "title", F.sort_array(found).alias("words")).withColumn("length", F.size("words")))
    refresh_table(spark, docs.select("show_id", "title", "length"), namespace, "search_titles")
    counts = docs.select("show_id", "length", F.inline(_word_counts("words"))).select("word", "show_id", "length", "times")
    tasks = (docs.agg(F.sum("length")).first()[0] or 0) // words_per_task + 1
    order = ["word", "show_id"]
    refresh_table(spark, counts.repartitionByRange(tasks, *order).sortWithinPartitions(*order), namespace, "search_words")


def search_titles(spark: SparkSession, namespace: str, searches: Sequence[str], top: int = 10) -> DataFrame:
    """The ``top`` best titles for each search text by BM25, best first; equal scores by show_id.

    A title needs at least one of the words.  Searches without words, or whose words no title has, give no rows.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words("search"))).alias("word"))
    wanted = [r.word for r in asked.select("word").distinct().collect()]  # the searches' own words
    docs = spark.table(f"{namespace}.search_titles")
    total, mean = docs.agg(F.count(F.lit(1)), F.avg("length")).first()

    hits = spark.table(f"{namespace}.search_words").where(F.col("word").isin(wanted))
    spread = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weights = asked.join(spread, "word").select("search", "word", rarity.alias("weight"))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / (mean or math.inf))
    gain = F.col("weight") * (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
    scores = hits.join(F.broadcast(weights), "word").groupBy("search", "show_id").agg(F.round(F.sum(gain), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "show_id")
    ranked = scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    return ranked.join(docs.select("show_id", "title"), "show_id").select("search", "position", "show_id", "title", "score")
