"""Tables stored in parts by a hash of their key, changed together and kept in versions.

A run writes only the parts that hold changed keys, each into a new folder.  A version is
one row in the store's log that names the folders of all tables; it is written last, as one
small file, so a run stopped at any point leaves the version before it in force, and its
folders are never read.  Folders are not overwritten, so every version stays readable.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_refinery.plans.storage import new_token

_LOG = (
    "version long, label string, written_at timestamp, folders map<string, array<string>>, "
    "schemas map<string, string>, figures map<string, long>"
)


class PartStore:
    """The tables below ``folder``: the newest version, or the one with ``label``.

    Changes are seen by this object at once and by others after ``commit``.  Only one run
    may write to a store at a time.  ``n_parts`` counts for a new store; size it so that a part
    fits one task.
    """

    def __init__(self, spark: SparkSession, folder: str, n_parts: int = 32, label: str | None = None):
        self.spark, self.folder, self.n_parts = spark, folder.rstrip("/"), n_parts
        spark.createDataFrame([], _LOG).write.mode("ignore").parquet(f"{self.folder}/log")
        log = self.log() if label is None else self.log().where(F.col("label") == label)
        newest = log.agg(F.max_by(F.struct("*"), "version").alias("v")).first().v
        if newest is None and label is not None:
            raise ValueError(f"{folder} has no version {label!r}")
        self.version = newest.version if newest else 0
        self.folders, self.schemas = (dict(newest.folders), dict(newest.schemas)) if newest else ({}, {})
        if "parts" in (newest.figures if newest else {}):
            self.n_parts = newest.figures["parts"]

    def log(self) -> DataFrame:
        """One row per version: number, label, time, and the figures noted for it."""
        return self.spark.read.schema(_LOG).parquet(f"{self.folder}/log")

    def part_of(self, key: str) -> Column:
        """The part that holds the rows of a key."""
        return F.pmod(F.xxhash64(key), F.lit(self.n_parts)).cast("int")

    def read(self, table: str, like: DataFrame | None = None, parts: Iterable[int] | None = None) -> DataFrame:
        """A stored table, or some parts of it; one not stored yet has no rows and the columns of ``like``."""
        folders = self.folders.get(table, [])
        kept = [f for f in (folders if parts is None else [folders[i] for i in parts if folders]) if f]
        schema = T.StructType.fromJson(json.loads(self.schemas[table])) if table in self.schemas else like.schema
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{f}" for f in kept]) if kept else self.spark.createDataFrame([], schema)

    def deal(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with their ``part``, each part in one task."""
        return rows.withColumn("part", self.part_of(key)).repartition("part")

    def write_parts(self, table: str, dealt: DataFrame, key: str, parts: Iterable[int], sort_by: str | None = None) -> None:
        """Replace the given parts of a table by rows that ``deal`` has dealt; they must hold keys of these parts only."""
        path, rows = f"{table}/{new_token()}", dealt.drop("part")
        dealt = dealt.sortWithinPartitions("part", sort_by or key)
        dealt.write.option("compression", "zstd").partitionBy("part").parquet(f"{self.folder}/{path}")
        files = self.spark.read.schema(dealt.schema).parquet(f"{self.folder}/{path}").inputFiles()
        filled = {int(re.search(r"/part=(\d+)/", f)[1]) for f in files}
        folders = list(self.folders.get(table) or [None] * self.n_parts)
        for i in parts:
            folders[i] = f"{path}/part={i}" if i in filled else None
        self.folders[table], self.schemas[table] = folders, rows.schema.json()

    def write(self, table: str, rows: DataFrame, add: bool = False) -> None:
        """Replace a small table as a whole, or add rows to it."""
        path = f"{table}/{new_token()}"
        rows.write.parquet(f"{self.folder}/{path}")
        self.folders[table] = [*(self.folders.get(table, []) if add else []), path]
        self.schemas[table] = rows.schema.json()

    def clear(self) -> None:
        """Start again with empty tables; earlier versions stay as they are."""
        self.folders, self.schemas = {}, {}

    def commit(self, label: str | None = None, figures: dict[str, int] | None = None) -> None:
        """Make the tables as they are now the newest version."""
        row = Row(
            version=self.version + 1, label=label, folders=self.folders, schemas=self.schemas,
            figures=(figures or {}) | {"parts": self.n_parts},
        )
        kinds = ", ".join(c for c in re.split(r", (?=\w+ )", _LOG) if not c.startswith("written_at"))
        entry = self.spark.createDataFrame([row], kinds).withColumn("written_at", F.current_timestamp())
        entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        self.version += 1

    def unused_folders(self, keep_days: int) -> DataFrame:
        """Folders that only versions older than ``keep_days`` days use, for a clean-up job; the newest version is always kept."""
        old = (F.col("written_at") < F.current_timestamp() - F.make_dt_interval(F.lit(keep_days))) & (F.col("version") < self.version)
        named = self.log().select(old.alias("old"), F.explode(F.flatten(F.map_values("folders"))).alias("folder")).where("folder is not null")
        return named.groupBy("folder").agg(F.min("old").alias("old")).where("old").select("folder")
