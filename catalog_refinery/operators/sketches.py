"""Sketch-based reports: cheap approximate counts and quantiles with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from catalog_refinery.plans.storage import shared_root

# Relative standard deviation of the HyperLogLog++ distinct counts: 1% keeps
# every estimate far inside a 5% error bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_cast_per_category(cur: DataFrame) -> DataFrame:
    """Approximate distinct cast names per category; categories without cast report 0."""
    rows = cur.select(F.explode(F.array_distinct("listed_in")).alias("category"), "cast").select(
        "category", F.explode_outer("cast").alias("cast_name")
    )
    return rows.groupBy("category").agg(
        F.approx_count_distinct("cast_name", DISTINCT_RSD).cast("double").alias("approx_cast_names")
    )


def approx_titles_per_country(base: DataFrame) -> DataFrame:
    """Approximate distinct titles per country over all silver base rows (re-sends included)."""
    rows = base.select(F.explode("country").alias("country"), "show_id")
    return rows.groupBy("country").agg(
        F.approx_count_distinct("show_id", DISTINCT_RSD).cast("double").alias("approx_titles")
    )


def approx_duration_quantiles(cur: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile film running time per rating."""
    rows = cur.where(F.col("rating").isNotNull() & F.col("duration").isNotNull())
    q = F.percentile_approx(F.col("duration").cast("int"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("rating").agg(F.count(F.lit(1)).alias("titles"), q.alias("_q"))
    return agg.select(
        "rating",
        "titles",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_hitters(items: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Values holding at least ``support`` of all rows, with their counts.

    One pass over the rows: a ``rollup`` computes every value's count and the
    grand total in the same partially aggregated job (a value on a third of
    all rows reaches the shuffle as one partial row per map task).  The small
    per-value result is checkpointed, the total read back as a scalar, and the
    threshold applied to the checkpointed counts.  The counts are exact, so
    they sit inside any error bound.
    """
    shared_root(items.sparkSession)
    counts = (
        items.rollup(column)
        .agg(F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_g"))
        .checkpoint(eager=True)
    )
    total_row = counts.where(F.col("_g") == 1).select("_n").first()
    total = total_row[0] if total_row else 0
    return counts.where((F.col("_g") == 0) & (F.col("_n") >= F.lit(support * total))).select(
        column, F.col("_n").cast("double").alias("est_credits")
    )
