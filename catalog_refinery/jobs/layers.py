"""Jobs over the layer tables: bronze, silver, gold, streaks and the full refresh.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the catalogue's
Parquet tables, and returns a DataFrame.  Jobs whose purpose is to maintain a
table store it with a safe full refresh and return the stored rows.  With
``partitions``, the records of a small feed that lies in few files are first dealt over so
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_refinery.operators import layers, streaks
from catalog_refinery.plans import pipeline
from catalog_refinery.plans.refresh import refresh_table, table_detail as stored_table_detail
from catalog_refinery.sources.tables import title_records

NAMESPACE = pipeline.DEFAULT_NAMESPACE


def _bronze(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    return layers.bronze(title_records(spark, data_dir, partitions))


def _base(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    return layers.silver_base(_bronze(spark, data_dir, partitions))


def _credits(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """(cast_name, release_year) per credit: silver cast projected to what streaks need."""
    base = _base(spark, data_dir, partitions).select("cast", "release_year")
    return base.select(F.explode("cast").alias("cast_name"), "release_year")


def bronze_titles(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Bronze layer from the loaded raw records, stored as ``bronze_titles`` (full refresh)."""
    return pipeline.store_bronze(spark, _bronze(spark, data_dir, partitions), NAMESPACE)


def silver_titles_base(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Silver base layer (minutes and seasons split out), stored as ``silver_titles_base``."""
    return pipeline.store_silver_base(spark, _bronze(spark, data_dir, partitions), NAMESPACE)


def silver_titles_cast(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Silver cast layer (one row per credit), stored sorted by name as ``silver_titles_cast``."""
    return pipeline.store_silver_cast(spark, _base(spark, data_dir, partitions), NAMESPACE)


def gold_category_counts(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Distinct titles per category, stored as ``gold_aggr_category`` and reported largest first."""
    return pipeline.present_gold(pipeline.store_gold(spark, _base(spark, data_dir, partitions), NAMESPACE))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold counts with competition rank (ties share a rank), ordered for reading."""
    gold = layers.gold_category_counts(_base(spark, data_dir))
    ranked = layers.rank_by_count(gold, "count")
    return ranked.select("category", "count", "rank").orderBy(F.desc("count"), F.asc("category"))


def category_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold counts split by coarse type group (Movie, TV Show, other)."""
    return layers.category_counts_by_type(_base(spark, data_dir))


def cast_streaks_as_written(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Cast names with a run of three credits by the row-numbering rule over all credit rows."""
    keys = streaks.streak_keys(_credits(spark, data_dir, partitions), "cast_name", "release_year", 3, distinct_periods_only=False)
    return keys.orderBy("cast_name")


def cast_streaks(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Cast names with titles released in at least three consecutive years."""
    keys = streaks.streak_keys(_credits(spark, data_dir, partitions), "cast_name", "release_year", 3)
    return keys.orderBy("cast_name")


def cast_longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cast name's longest run of consecutive release years."""
    return streaks.longest_runs(_credits(spark, data_dir), "cast_name", "release_year")


def director_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors with titles released in at least three consecutive years."""
    base = _base(spark, data_dir).select("director", "release_year")
    directors = base.select(F.explode("director").alias("director"), "release_year")
    return streaks.streak_keys(directors, "director", "release_year", 3).orderBy("director")


def malformed_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded records that bronze rejects, with the file and position they came from."""
    bad = layers.malformed_records(title_records(spark, data_dir))
    return bad.select("file_name", "record_no", "show_id", F.col("release_year").alias("release_year_text"))


def catalog_refresh_end_to_end(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Rebuild bronze, silver base, silver cast and gold tables; returns the stored gold rows."""
    return pipeline.run_pipeline(spark, title_records(spark, data_dir, partitions), NAMESPACE)


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four layer tables, then report format, rows, files and bytes of each."""
    pipeline.run_pipeline(spark, title_records(spark, data_dir), NAMESPACE)
    return stored_table_detail(spark, NAMESPACE, pipeline.LAYER_TABLES)


def store(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Store a report as a table of the catalogue namespace (full refresh)."""
    return refresh_table(spark, df, NAMESPACE, table)


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: does it start with the expected header, how many lines, longest line."""
    from catalog_refinery.sources.csv_exports import EXPORT_HEADER, header_check
    from catalog_refinery.sources.tables import export_lines

    return header_check(export_lines(spark, data_dir), EXPORT_HEADER)
