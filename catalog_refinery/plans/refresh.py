"""Full-refresh of catalog tables without ever exposing a partial or empty table.

Plain Parquet tables have no transaction log, so "truncate then insert" would
leave an empty table behind a failed insert.  Instead every refresh writes a
complete new version into its own folder and only then re-points the catalog
table at it (``ALTER TABLE ... SET LOCATION``), a single metadata change:

* readers see either the previous complete version or the new one;
* a failed write leaves the table untouched (its folder is simply never used);
* a refresh tagged with a ``run_id`` that already completed is skipped, so a
  stopped multi-table job can be restarted and finishes the remaining tables.

Old version folders are kept; removing them is a retention decision left to
the operator (queries that started before a swap may still be reading them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_refinery.plans.storage import job_folder, new_token


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> str:
    """Create the namespace if absent; returns the folder its tables' versions live under."""
    folder = location or job_folder(spark, "warehouse", namespace)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{folder}'")
    return folder


def table_location(spark: SparkSession, qualified: str) -> str | None:
    """Current storage folder of a table, or None when the table does not exist."""
    if not spark.catalog.tableExists(qualified):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def table_format(spark: SparkSession, qualified: str) -> str | None:
    """Storage format (provider) of a table in lower case."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where(F.col("col_name") == "Provider").collect()
    return rows[0]["data_type"].lower() if rows else None


def schema_ddl(df: DataFrame) -> str:
    """Column list of ``df`` as DDL text, each name quoted, e.g. ``show_id string, cast array<string>``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def point_table(spark: SparkSession, qualified: str, path: str, schema_ddl: str, fmt: str = "parquet") -> None:
    """Create the table over ``path`` if absent, else swap its location to ``path``.

    When the declared columns changed, the definition is re-created instead
    (the tables are external, so dropping the definition leaves every version
    folder in place).
    """
    exists = spark.catalog.tableExists(qualified)
    if exists:
        current = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(qualified).schema.fields)
        if current != schema_ddl:
            spark.sql(f"DROP TABLE {qualified}")
            exists = False
    if exists:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({schema_ddl}) USING {fmt} LOCATION '{path}'")
    spark.catalog.refreshTable(qualified)


def already_refreshed(spark: SparkSession, namespace: str, table: str, run_id: str) -> bool:
    """True when ``namespace.table`` already points at a version written under ``run_id``."""
    current = table_location(spark, f"{namespace}.{table}")
    return current is not None and f"/{table}/{run_id}." in current


def refresh_table(
    spark: SparkSession,
    df: DataFrame,
    namespace: str,
    table: str,
    *,
    sort_by: Sequence[Column | str] | None = None,
    run_id: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Replace ``namespace.table`` with the rows of ``df``; returns the stored table.

    ``sort_by`` orders rows on their way into the files (a range-partitioned
    sort).  ``run_id`` names the refresh: if the table already points at a
    version written under this id, nothing is rewritten.
    """
    folder = ensure_namespace(spark, namespace)
    qualified = f"{namespace}.{table}"
    run_id = run_id or new_token()
    if not already_refreshed(spark, namespace, table, run_id):
        path = f"{folder}/{table}/{run_id}.{new_token()}"
        writer = (df.sort(*sort_by) if sort_by else df).write.format(fmt)
        if fmt == "parquet":
            writer = writer.option("compression", "zstd")
        writer.mode("errorifexists").save(path)
        point_table(spark, qualified, path, schema_ddl(df), fmt)
    return spark.table(qualified)


def table_detail(spark: SparkSession, namespace: str, tables: Sequence[str]) -> DataFrame:
    """One row per stored table: format, rows, data files holding rows, and their bytes.

    Rows and files come from one aggregation over the table's file metadata
    (``_metadata``), grouping by file before summing so each file counts once.
    """
    parts = []
    for table in tables:
        qualified = f"{namespace}.{table}"
        per_file = (
            spark.table(qualified)
            .select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
            .groupBy("p")
            .agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("s"))
        )
        parts.append(
            per_file.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_rows"),
                F.count(F.lit(1)).cast("bigint").alias("num_files"),
                F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("size_bytes"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(table_format(spark, qualified)).alias("format"),
                "num_rows",
                "num_files",
                "size_bytes",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
