"""How stored tables are written."""

from __future__ import annotations

import pyarrow.parquet as pq

from catalog_refinery.plans.refresh import refresh_table


def test_tables_are_stored_with_zstd(spark):
    stored = refresh_table(spark, spark.range(10).coalesce(1), "compression_check", "numbers")
    (file,) = stored.inputFiles()
    assert pq.ParquetFile(file.removeprefix("file:").replace("///", "/")).metadata.row_group(0).column(0).compression == "ZSTD"
