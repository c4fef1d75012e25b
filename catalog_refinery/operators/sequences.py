"""Neighbour lookups along an ordered sequence per key, without one task per key.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key to a
single task; a title re-sent in every daily file (or a key holding a third of
all rows) would then be handled by one task.  Here the sequence is cut into
buckets that are monotone in the order (for example the UTC day of the export
time):

1. inside each (key, bucket) an ordinary window gives the neighbour;
2. the first (or last) row of a bucket takes its neighbour from the adjacent
   non-empty bucket, found from one summary row per (key, bucket) - built by a
   partially aggregated max/min - and a window over those summaries.

The largest window task therefore holds one bucket of one key, or one summary
row per bucket of one key, instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def neighbour_in_sequence(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    value: Column,
    name: str,
    direction: str = "previous",
) -> DataFrame:
    """Add column ``name``: ``value`` of the previous (or next) row of the same key.

    Rows are ordered by ``order`` within ``key``; ``bucket`` must never decrease
    along that order.  The first (or last) row of a key gets NULL.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prev = direction == "previous"
    tagged = df.withColumn("_bucket", bucket).withColumn("_value", value)
    order_cols = [F.col(c) for c in order]
    w = Window.partitionBy(key, "_bucket").orderBy(*order_cols)
    step = F.lag("_value") if prev else F.lead("_value")
    tagged = tagged.withColumn(name, step.over(w))

    edge = F.struct(F.struct(*order_cols).alias("o"), F.col("_value").alias("v"))
    summary = tagged.groupBy(key, "_bucket").agg((F.max(edge) if prev else F.min(edge)).alias("_edge"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    carry_step = F.lag("_edge.v") if prev else F.lead("_edge.v")
    carry = summary.select(key, "_bucket", carry_step.over(wb).alias("_carry"))

    joined = tagged.join(carry, [key, "_bucket"], "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.col("_carry"))).drop("_bucket", "_value", "_carry")
