"""Runs of consecutive periods per key ("gaps and islands").

Two meanings of "a streak of at least three years" are offered:

* ``distinct_periods=True`` (default): the key's set of distinct non-null
  periods contains ``min_length`` consecutive integers.
* ``distinct_periods=False``: the row-numbering rule applied to every input
  row: number a key's rows 1, 2, ... by ascending period (NULLs first, ties in
  any order), group on ``period - row_number`` and keep keys with a group of at
  least ``min_length`` rows.  Repeated periods can break or fake a run and
  NULL periods form one group.

Both are computed from per-(key, period) aggregates, never by ordering all
rows of one key in a single task: a very frequent key (a name on a third of
all credits) has at most one row per distinct period in every window below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _islands(pairs: DataFrame, key: str, period: str) -> DataFrame:
    """Distinct (key, period) pairs -> one row per island: key, start, length."""
    w = Window.partitionBy(key).orderBy(period)
    tagged = pairs.withColumn("_island", F.col(period) - F.row_number().over(w))
    return tagged.groupBy(key, "_island").agg(
        F.min(period).alias("start"), F.count(F.lit(1)).cast("int").alias("length")
    )


def distinct_periods(df: DataFrame, key: str, period: str) -> DataFrame:
    """Distinct non-null (key, period) pairs; partial aggregation collapses repeats map-side."""
    return df.select(key, period).where(F.col(key).isNotNull() & F.col(period).isNotNull()).distinct()


def long_runs(df: DataFrame, key: str, period: str, min_length: int = 3) -> DataFrame:
    """Every run of at least ``min_length`` consecutive distinct periods of each key: first and last period."""
    runs = _islands(distinct_periods(df, key, period), key, period).where(F.col("length") >= min_length)
    return runs.select(key, F.col("start").alias("first_year"), (F.col("start") + F.col("length") - 1).alias("last_year"))


def longest_runs(df: DataFrame, key: str, period: str) -> DataFrame:
    """Per key: the longest run of consecutive distinct periods and where it starts.

    ``start_year`` is the first period of the earliest run of maximal length.
    Keys without any non-null period are omitted.
    """
    islands = _islands(distinct_periods(df, key, period), key, period)
    best = islands.groupBy(key).agg(F.min(F.struct((-F.col("length")).alias("neg_len"), F.col("start"))).alias("b"))
    return best.select(
        F.col(key),
        (-F.col("b.neg_len")).cast("int").alias("longest"),
        F.col("b.start").cast("int").alias("start_year"),
        (F.col("b.start") - F.col("b.neg_len") - 1).cast("int").alias("end_year"),
    )


def streak_keys(
    df: DataFrame, key: str, period: str, min_length: int = 3, distinct_periods_only: bool = True
) -> DataFrame:
    """Keys having a run of at least ``min_length`` consecutive periods (one row per key)."""
    if distinct_periods_only:
        islands = _islands(distinct_periods(df, key, period), key, period)
        return islands.where(F.col("length") >= min_length).select(key).distinct()
    return _row_number_streak_keys(df, key, period, min_length)


def _row_number_streak_keys(df: DataFrame, key: str, period: str, min_length: int) -> DataFrame:
    """Row-numbering streak rule over all rows, computed from per-period counts.

    A key's rows with period ``y`` (``c`` of them, ``b`` rows of the key before
    them in NULLs-first order) receive row numbers ``b+1 .. b+c`` and therefore
    the run values ``y-b-c .. y-b-1``, one row each, whatever the tie order.
    A run value's group size is the number of such intervals covering it, so a
    key qualifies when some point is covered by ``min_length`` intervals (a
    sweep over interval ends), or when it has ``min_length`` NULL periods.
    """
    rows = df.select(key, period).where(F.col(key).isNotNull())
    per = rows.groupBy(key, period).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(F.col(period).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_b", F.coalesce(F.sum("_c").over(w), F.lit(0)))

    null_keys = per.where(F.col(period).isNull() & (F.col("_c") >= min_length)).select(key)

    spans = per.where(F.col(period).isNotNull()).select(
        key,
        (F.col(period) - F.col("_b") - F.col("_c")).alias("_lo"),
        (F.col(period) - F.col("_b")).alias("_hi_excl"),
    )
    events = spans.select(
        key,
        F.explode(
            F.array(
                F.struct(F.col("_lo").alias("pos"), F.lit(1).alias("delta")),
                F.struct(F.col("_hi_excl").alias("pos"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).select(key, F.col("e.pos").alias("pos"), F.col("e.delta").alias("delta"))
    # At equal positions closing events (-1) come first: [lo, hi) intervals.
    ws = Window.partitionBy(key).orderBy("pos", "delta").rowsBetween(Window.unboundedPreceding, 0)
    covered = events.withColumn("_cover", F.sum("delta").over(ws))
    run_keys = covered.where(F.col("_cover") >= min_length).select(key)
    return run_keys.unionByName(null_keys).distinct()
