"""Connected components of a large graph in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_refinery.plans.storage import shared_root


def _signature(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Smallest node that each node reaches: columns ``node`` and ``component``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the smallest neighbour it knows.
    The number of rounds grows with the logarithm of the graph, also on long chains.
    Direction, repeated links and self links do not matter; links with a null end
    are ignored.  Nodes that only link to themselves are not returned.
    """
    shared_root(edges.sparkSession)
    now = (
        edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
        .checkpoint()
    )
    before = _signature(now)
    while True:
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            lowest.where("m < a").select("a", F.col("m").alias("b"))
        ).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = small.union(lowest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        after = _signature(now)
        if after == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
