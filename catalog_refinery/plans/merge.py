"""Stored tables that take in only the drop files they do not hold yet.

Every version of such a table has a list of the files merged into it, written before the
table is pointed at the version; a job stopped in between leaves the previous version and
its list in force.  A merged file that was since replaced, withdrawn or given another export
time makes the table start again from the whole feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_refinery.operators import versions
from catalog_refinery.plans.refresh import already_refreshed, refresh_table, table_location
from catalog_refinery.plans.storage import job_folder, new_token


def received_files(records: DataFrame, drop_files: DataFrame, feed: str) -> DataFrame:
    """Received files of the manifest, with the figures by which a replaced file is noticed."""
    figures = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.max("record_no").alias("last_record"), F.min("received_at").alias("received_at")
    )
    return figures.join(drop_files.select("file_name", "exported_at"), "file_name").withColumn("feed", F.lit(feed))


def version_id(spark: SparkSession, qualified: str) -> str:
    """The run that wrote the version a stored table points at."""
    return table_location(spark, qualified).rsplit("/", 1)[-1].split(".")[0]


def merge_new_files(
    spark: SparkSession,
    records: DataFrame,
    drop_files: DataFrame,
    feed: str,
    namespace: str,
    table: str,
    build: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Bring ``namespace.table`` up to date with the feed; without new files nothing is written.

    ``build`` makes the table from all records, ``merge`` from the stored table and the
    records of new files.  ``feed`` names the feed: a table of another one is built anew.
    """
    qualified, lists = f"{namespace}.{table}", job_folder(spark, "merged_files", namespace, table)
    files, result = received_files(records, drop_files, feed), None
    if spark.catalog.tableExists(qualified):
        stored, held = spark.table(qualified), spark.read.parquet(f"{lists}/{version_id(spark, qualified)}")
        if held.exceptAll(files.select(held.columns)).isEmpty():
            new = files.join(held, "file_name", "left_anti").select("file_name")
            if new.isEmpty():
                return stored
            result = merge(stored, records.join(new, "file_name", "left_semi"))
    run_id = new_token()
    files.write.parquet(f"{lists}/{run_id}")
    return refresh_table(spark, build(records) if result is None else result, namespace, table, run_id=run_id)


def merge_current_titles(
    spark: SparkSession, records: DataFrame, drop_files: DataFrame, removals: DataFrame, feed: str, namespace: str, table: str
) -> DataFrame:
    """Upsert new drop files into the stored current catalogue and delete titles taken down.

    ``<table>_latest`` keeps the latest version of every title, also of those taken down, so
    that late files and later notices are judged rightly.  The catalogue is written again
    only when that table changed or other titles are taken down now.
    """

    def latest(some: DataFrame) -> DataFrame:
        return versions.latest_versions(versions.silver_versions(some, drop_files), keep_position=True)

    held = merge_new_files(
        spark, records, drop_files, feed, namespace, f"{table}_latest", latest,
        lambda stored, new: versions.merge_latest(stored, latest(new)),
    )
    current, run_id = versions.apply_takedowns(held, removals), version_id(spark, f"{namespace}.{table}_latest")
    if already_refreshed(spark, namespace, table, run_id):
        stored = spark.table(f"{namespace}.{table}")
        ids, stored_ids = current.select("show_id"), stored.select("show_id")
        if ids.exceptAll(stored_ids).isEmpty() and stored_ids.exceptAll(ids).isEmpty():
            return stored
    return refresh_table(spark, current, namespace, table, run_id=f"{run_id}.{new_token()}")


def merge_title_history(
    spark: SparkSession, records: DataFrame, drop_files: DataFrame, feed: str, namespace: str, table: str
) -> DataFrame:
    """Bring the stored change history up to date with new drop files.

    Titles in new files get their history anew, as a late version can turn a skipped one
    into a change; the rows of all other titles are carried over.
    """

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        touched = versions.raw_versions(new, drop_files).select("show_id").distinct()
        again = versions.title_history(records.join(touched, "show_id", "left_semi"), drop_files)
        return stored.join(touched, "show_id", "left_anti").unionByName(again)

    return merge_new_files(
        spark, records, drop_files, feed, namespace, table, lambda every: versions.title_history(every, drop_files), merge
    )
