"""Where jobs keep what they write: the cluster's shared folder.

Stored tables, streaming checkpoints and lineage cuts all live under the
shared folder the cluster names in ``spark.checkpoint.dir``; a job never falls
back to a machine-local temporary folder on a cluster.  Only a local-mode
session without that setting (a laptop or a unit test) gets a fresh private
folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session runs in local mode, a fresh folder is made
    and registered as the checkpoint folder; on a cluster the setting is
    required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local_dir = tempfile.mkdtemp(prefix="catalog-refinery-")
        spark.sparkContext.setCheckpointDir(local_dir)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on the cluster's object store)")


def new_token() -> str:
    """A unique, time-ordered token for one write (version folders, staging names)."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def keep(df: DataFrame) -> DataFrame:
    """``df`` written once to a new shared folder and read from there: a lineage cut that, unlike a checkpoint, is compressed."""
    path = job_folder(df.sparkSession, "kept", new_token())
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared root, e.g. ``job_folder(spark, "warehouse", ns)``."""
    return "/".join([shared_root(spark), "catalog_refinery", *parts])
