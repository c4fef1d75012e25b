"""First stage from files: CSV exports -> quarantine + bronze, each stored by safe full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_refinery.operators import layers
from catalog_refinery.plans.pipeline import BRONZE_TABLE, DEFAULT_NAMESPACE
from catalog_refinery.plans.refresh import refresh_table
from catalog_refinery.plans.storage import new_token
from catalog_refinery.sources import csv_exports
from catalog_refinery.sources.large_csv import read_large_exports

EXTERNAL_TABLE = "raw_titles_ext"
QUARANTINE_TABLE = "raw_titles_quarantine"
RECORDS_TABLE = "raw_titles_records"


def ingest_csv_to_bronze(
    spark: SparkSession, path: str, namespace: str = DEFAULT_NAMESPACE, run_id: str | None = None
) -> DataFrame:
    """Register the external table, parse the files once, store quarantine and bronze.

    Both stored tables are replaced whole (a failed run keeps the previous
    rows readable); a rerun over the same files gives the same rows.  Returns
    the stored bronze table.
    """
    run_id = run_id or new_token()
    csv_exports.register_external_table(spark, path, namespace, EXTERNAL_TABLE)
    parsed = csv_exports.parse_exports(spark, path)
    refresh_table(spark, csv_exports.quarantine(parsed), namespace, QUARANTINE_TABLE, run_id=run_id)
    return refresh_table(spark, layers.bronze_from_parsed(parsed), namespace, BRONZE_TABLE, run_id=run_id)


def ingest_large_csv(spark: SparkSession, path: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Store every record of the export files, malformed ones too, with its place in its file; many tasks share a file."""
    return refresh_table(spark, read_large_exports(spark, path), namespace, RECORDS_TABLE)
