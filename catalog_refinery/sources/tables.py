"""Readers for the catalogue's stored input tables (Parquet).

All readers take the folder that holds the tables as an argument and return
lazy DataFrames, so projections and filters of later steps reach the Parquet
scan (column pruning, predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The twelve text fields of one catalogue record, in export order.
RAW_FIELDS = [
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
]

# Raw fields whose change makes a new version of a title (everything but the id).
CONTENT_FIELDS = [f for f in RAW_FIELDS if f != "show_id"]

# Comma-separated list fields.
LIST_FIELDS = ["director", "cast", "country", "listed_in"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def title_records(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Loaded raw records: one row per delivered CSV record, all text, plus load metadata.

    A small table in one file is read by few tasks; ``partitions`` deals its rows over so
    many after pruning and filtering, at the price of a shuffle.
    """
    records = read_table(spark, data_dir, "title_records")
    return records.repartition(partitions) if partitions else records


def drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of announced drop files with export and delivery times."""
    return read_table(spark, data_dir, "drop_files")


def title_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takedown notices (show_id, removed_at, reason)."""
    return read_table(spark, data_dir, "title_removals")


def title_synopses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longer texts about titles (show_id, synopsis), kept apart from the feed."""
    return read_table(spark, data_dir, "title_synopses")


def rating_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference list of maturity rating codes."""
    return read_table(spark, data_dir, "rating_codes")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of raw CSV export files (file_name, line_no, line)."""
    return read_table(spark, data_dir, "export_lines")
