"""Mixing sources to target weights by systematic sampling, in DataFrame operations only.

Every document of a source expects the same number of copies.  Laid end to end, these
expected copies form a line with whole numbers as marks; a document is taken once for
each mark that its stretch crosses, after one random shift per source.  A source's mix
so deviates from its target by less than one copy of its longest documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one task numbers at a time; larger sources are numbered in several parts.
PART_ROWS = 20_000


def count_words(text: Column) -> Column:
    """Number of words; null counts as none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Targets per source, from columns ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share ``share``
    times all sizes; no target exceeds ``most`` times its source's size, and what that
    leaves over is shared again by weight.  Sources reach their limit in the order of
    limit by weight, so one pass in that order finds where sharing stops.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = F.lit(most) * F.col("source_size")
    by_limit = Window.orderBy("level", "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (
        sizes.withColumn("weight", weight.cast("double")).withColumn("limit", limit)
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * F.lit(share))
        .withColumn("rate", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("open_rate", F.min(F.when(F.col("rate") < F.col("level"), F.struct("level", "rate"))).over(Window.partitionBy())["rate"])
    )
    target = F.least("limit", F.coalesce(F.col("weight") * F.col("open_rate"), "limit"))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """How often each document enters the mix.

    Returns all columns of ``docs`` and ``size`` (words), ``source_size``, ``target`` (words
    asked of its source) and ``copies``; these replace columns of the same name.  Null is a
    source of its own.  Null and empty texts have size 0.  Repeated rows count one by one.
    The draw depends on ids, sizes and ``seed`` only, so reruns agree.
    """
    source = F.col(source_col).cast("string")
    large = docs.groupBy(source.alias("large")).agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")).where("parts > 1")
    added = ("size", "source_size", "target", "copies")
    given = {c: f"given_{i}" for i, c in enumerate(docs.columns) if c not in added}  # no clash, and unused ones are pruned
    rows = docs.select(
        *[F.col(c).alias(name) for c, name in given.items()], source.alias("source"), F.col(id_col).alias("id"), count_words(F.col(text_col)).alias("size"),
    )
    # one row per PART_ROWS documents at most, so small enough for every task
    rows = rows.join(F.broadcast(large), F.col("source").eqNullSafe(F.col("large")), "left").withColumn(
        "part", F.pmod(F.xxhash64(F.lit(seed), "id"), F.coalesce("parts", F.lit(1)))
    ).drop("large", "parts")
    known = rows.groupBy("source", "part").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(known.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = known.select("source", "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    plan = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("of"), F.col("part").alias("of_part"), "ahead", "source_size", "target"
    )
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shift = F.pmod(F.xxhash64(F.lit(seed), F.lit("shift"), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    number = F.col("ahead") + F.row_number().over(Window.partitionBy("source", "part").orderBy(F.desc("size"), "id"))
    crossed = F.floor(F.col("number") * F.col("each") + F.col("shift")) - F.floor((F.col("number") - 1) * F.col("each") + F.col("shift"))
    mixed = (
        rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
        .withColumn("number", number).withColumn("each", expected).withColumn("shift", shift)
        # the limit only guards against rounding: a stretch of length x crosses at most ceil(x) marks
        .withColumn("copies", F.least(crossed, F.ceil("each")).cast("long"))
    )
    return mixed.select(*[F.col(name).alias(c) for c, name in given.items()], *added)
