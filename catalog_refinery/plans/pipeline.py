"""The end-to-end batch job: raw records -> bronze -> silver base -> silver cast -> gold.

Each layer is stored with a safe full refresh (see ``plans.refresh``) and the
next layer reads the stored table back, which cuts lineage at every layer and
lets later layers use the vectorized Parquet reader with column pruning.
Running the job twice gives identical tables; a job stopped midway and
restarted with the same ``run_id`` skips the layers it already finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_refinery.operators import layers
from catalog_refinery.plans.refresh import refresh_table
from catalog_refinery.plans.storage import new_token
from catalog_refinery.sources.tables import RAW_FIELDS

DEFAULT_NAMESPACE = "title_catalog"

BRONZE_TABLE = "bronze_titles"
SILVER_BASE_TABLE = "silver_titles_base"
SILVER_CAST_TABLE = "silver_titles_cast"
GOLD_TABLE = "gold_aggr_category"
LAYER_TABLES = [BRONZE_TABLE, SILVER_BASE_TABLE, SILVER_CAST_TABLE, GOLD_TABLE]


def store_bronze(spark: SparkSession, bronze_df: DataFrame, namespace: str, run_id: str | None = None) -> DataFrame:
    """Fully refresh the bronze table from bronze rows."""
    return refresh_table(spark, bronze_df, namespace, BRONZE_TABLE, run_id=run_id)


def store_silver_base(spark: SparkSession, bronze_df: DataFrame, namespace: str, run_id: str | None = None) -> DataFrame:
    """Fully refresh silver base from bronze rows."""
    return refresh_table(spark, layers.silver_base(bronze_df), namespace, SILVER_BASE_TABLE, run_id=run_id)


def store_silver_cast(spark: SparkSession, base_df: DataFrame, namespace: str, run_id: str | None = None) -> DataFrame:
    """Fully refresh silver cast from silver base rows, sorted by cast name on the way in."""
    return refresh_table(spark, layers.sorted_silver_cast(base_df), namespace, SILVER_CAST_TABLE, run_id=run_id)


def store_gold(spark: SparkSession, base_df: DataFrame, namespace: str, run_id: str | None = None) -> DataFrame:
    """Fully refresh the gold category counts from silver base rows."""
    return refresh_table(spark, layers.gold_category_counts(base_df), namespace, GOLD_TABLE, run_id=run_id)


def run_pipeline(
    spark: SparkSession, raw: DataFrame, namespace: str = DEFAULT_NAMESPACE, run_id: str | None = None
) -> DataFrame:
    """Rebuild all four layer tables from loaded raw records, in dependency order.

    Returns the stored gold table ordered by count (largest first).  The versions of a title are
    stored side by side: their texts are nearly equal, so they take little room in
    the tables and on the way to the sorted cast table.
    """
    run_id = run_id or new_token()
    by_title = ["show_id", "file_name", "record_no"]
    texts = [c for c in RAW_FIELDS if c not in ("show_id", "release_year")]
    packed = layers.pack_texts(layers.clean_records(raw).select(*RAW_FIELDS, "file_name", "record_no"), texts)
    raw = layers.unpack_texts(packed.repartitionByRange(*by_title).sortWithinPartitions(*by_title), texts)
    bronze_t = store_bronze(spark, layers.bronze(raw), namespace, run_id)
    base_t = store_silver_base(spark, bronze_t, namespace, run_id)
    store_silver_cast(spark, base_t, namespace, run_id)
    gold_t = store_gold(spark, base_t, namespace, run_id)
    return present_gold(gold_t)


def present_gold(gold: DataFrame) -> DataFrame:
    """The gold report: largest categories first, ties by name."""
    return gold.orderBy(F.desc("count"), F.asc("category"))
