"""Text reports over titles and descriptions of the current catalogue."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_refinery.functions.parsing import words
from catalog_refinery.plans.storage import shared_root

def title_key(c: Column | str) -> Column:
    """Duplicate-detection key of a title: NFKC form, lower case, white space runs collapsed and trimmed.

    Unicode normalisation has no built-in Spark function, so this is an
    Arrow-batched pandas UDF (a small per-value helper), defined inside this
    function so it travels to the Python workers by value.
    """
    spaces = re.compile(r"\s+")

    def keys(titles: pd.Series) -> pd.Series:
        return titles.map(lambda s: None if s is None else spaces.sub(" ", unicodedata.normalize("NFKC", s).lower()).strip())

    return F.pandas_udf(keys, "string")(c)


def description_keyword_search(cur: DataFrame, word: str) -> DataFrame:
    """Titles whose description contains ``word`` as a whole word (case-insensitive), with hit counts."""
    target = word.lower()
    hits = F.size(F.filter(words("description"), lambda w: w == F.lit(target)))
    found = cur.where(F.col("description").isNotNull()).select("show_id", "title", hits.cast("int").alias("hits"))
    return found.where(F.col("hits") > 0)


def description_word_counts(cur: DataFrame) -> DataFrame:
    """Word frequencies across descriptions: occurrences and number of titles using each word.

    A title's repeats of a word are counted within its row, so only one row per word and task is shuffled.
    """
    found = cur.select(F.col("show_id").isNotNull().cast("long").alias("title"), words("description").alias("_w"))
    entries = F.concat(
        F.transform("_w", lambda w: F.struct(w.alias("word"), F.lit(1).cast("long").alias("occurrences"), F.lit(0).cast("long").alias("titles"))),
        F.transform(F.array_distinct("_w"), lambda w: F.struct(w.alias("word"), F.lit(0).cast("long").alias("occurrences"), F.col("title").alias("titles"))),
    )
    return found.select(F.inline(entries)).groupBy("word").agg(F.sum("occurrences").alias("occurrences"), F.sum("titles").alias("titles"))


def duplicate_title_candidates(cur: DataFrame) -> DataFrame:
    """Different titles sharing a normalised title and release year."""
    rows = cur.where(F.col("title").isNotNull() & F.col("release_year").isNotNull()).select(
        title_key("title").alias("norm_title"), "release_year", "show_id"
    )
    groups = rows.groupBy("norm_title", "release_year").agg(
        F.sort_array(F.collect_list("show_id")).alias("show_ids"), F.count(F.lit(1)).alias("titles")
    )
    return groups.where(F.col("titles") >= 2)


def shingles(words_col: str, size: int = 3):
    """Distinct consecutive ``size``-word sequences of an array of words.

    Takes a column that already holds the words, so the text is tokenised once
    per row and not once per shingle.
    """
    w = F.col(words_col)
    n = F.size(w) - F.lit(size - 1)
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.array_join(F.slice(w, i, size), " "),
    )
    return F.array_distinct(F.when(n >= 1, grams).otherwise(F.array().cast("array<string>")))


def near_duplicate_descriptions(
    cur: DataFrame, min_jaccard: float = 0.6, bands: int = 20, rows_per_band: int = 5, seed: int = 11
) -> DataFrame:
    """Pairs of titles whose description shingle sets are nearly identical (MinHash LSH).

    Each description's 3-word shingle set gets ``bands * rows_per_band``
    min-hash values; two titles become candidates when all values of some band
    agree.  With 20 bands of 5 rows a pair with Jaccard 0.9 is found with
    probability 1 - (1 - 0.9^5)^20 (> 0.9999).  Candidates are verified with
    the exact Jaccard of their shingle sets and kept from ``min_jaccard`` up.
    A band bucket holding many identical descriptions yields exactly the
    pairs that must be reported (all of them have Jaccard 1).
    """
    shared_root(cur.sparkSession)
    # Short texts are dropped by their number of words: a condition on the shingles would be
    # checked before the words are stored, and split the text again for every shingle.
    tokens = cur.select("show_id", words("description").alias("_w")).where(F.size("_w") >= 3)
    docs = tokens.select("show_id", shingles("_w").alias("sh")).repartition("show_id").checkpoint(eager=True)
    hashed = docs.select("show_id", F.explode("sh").alias("_s")).select(
        "show_id", F.xxhash64(F.lit(seed), F.col("_s")).alias("_h")
    )

    # Each shingle sets one of 128 bits.  A bit that only one of two titles has stands for a shingle that
    # the other lacks, which bounds what they share and drops most unlike pairs before their texts are joined.
    bit = F.expr("shiftleft(1L, int(_h & 63))")
    sketch = [F.count(F.lit(1)).alias("n")] + [
        F.coalesce(F.bit_or(F.when(F.col("_h").bitwiseAND(64) == half * 64, bit)), F.lit(0)).alias(f"bits_{half}") for half in (0, 1)
    ]

    def buckets(some: range) -> DataFrame:
        """The buckets of some bands: salted re-hashes of the shingles, minimised per title."""
        salts = {b: [seed * 1000 + b * rows_per_band + r for r in range(rows_per_band)] for b in some}
        mins = hashed.groupBy("show_id").agg(
            *sketch, *[F.min(F.xxhash64(F.lit(j), F.col("_h"))).alias(f"_m{j}") for js in salts.values() for j in js]
        )
        named = [F.struct(F.lit(b).alias("band"), F.xxhash64(*[f"_m{j}" for j in js]).alias("bucket")) for b, js in salts.items()]
        return mins.select("show_id", "n", "bits_0", "bits_1", F.inline(F.array(*named)))

    # Spark compiles aggregations of few columns only, so the bands are taken a few at a time.
    banded = reduce(DataFrame.union, [buckets(range(b, min(b + 4, bands))) for b in range(0, bands, 4)]).checkpoint(eager=True)
    missing = "bit_count({0}.bits_0 & ~{1}.bits_0) + bit_count({0}.bits_1 & ~{1}.bits_1)"
    shared = F.expr(f"least(a.n - ({missing.format('a', 'b')}), b.n - ({missing.format('b', 'a')}))")
    alike = shared / (F.col("a.n") + F.col("b.n") - shared) >= min_jaccard
    met = banded.alias("a").join(banded.alias("b"), ["band", "bucket"]).where((F.col("a.show_id") < F.col("b.show_id")) & alike)
    candidates = met.select(F.col("a.show_id").alias("show_id_a"), F.col("b.show_id").alias("show_id_b")).distinct()
    sets = docs.select(F.col("show_id").alias("_id"), "sh")
    a = sets.select(F.col("_id").alias("show_id_a"), F.col("sh").alias("sa"))
    b = sets.select(F.col("_id").alias("show_id_b"), F.col("sh").alias("sb"))
    scored = candidates.join(a, "show_id_a").join(b, "show_id_b").select(
        "show_id_a", "show_id_b", F.size(F.array_intersect("sa", "sb")).alias("both"), (F.size("sa") + F.size("sb")).alias("all")
    )
    return scored.select("show_id_a", "show_id_b", F.expr("both / (all - both)").alias("jaccard")).where(F.col("jaccard") >= min_jaccard)
