"""Safe refresh, restart, table detail, the CSV reader on a small hand-made file, and plan properties."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalog_refinery.operators import layers
from catalog_refinery.plans import pipeline
from catalog_refinery.plans.ingest import ingest_csv_to_bronze
from catalog_refinery.plans.refresh import refresh_table, table_detail
from catalog_refinery.sources.tables import read_table, title_records
from conftest import data_dir

# A small export made up for the test: a quoted comma, a doubled quote, a record spanning two lines,
# padded and unknown dates, an empty cast, a bad year, too few fields and too many fields.
GOLDEN_CSV = (
    "show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description\n"
    's1,Movie,First,Dee,"Ann, Bob",France,"March 5, 2020",2000,PG,90 min,"Drama, Comedy",plain\n'
    's2,TV Show,"Second, Again",,"Ann,  Bob ,",", Chile","July 14, 2021",2001,R,2 Seasons,"Drama, Drama","says ""hi""\n'
    'on two lines"\n'
    's3,TV Show,Third,"Dee, Eli",Bob,," May 1, 2019",2001,R,1 Season,Comedy,padded date\n'
    "s4,Movie,Fourth,Eli,\"Ann, Bob\",Chile,unknown,2002,G,,Drama,no duration\n"
    's5,Movie,Fifth,," , ",France,,,G,about 90 min,,empty cast\n'
    's6,Movie,Sixth,Dee,Cy,France,"March 5, 2020",n/a,G,80 min,Drama,bad year\n'
    "s7,Movie,too few\n"
    's8,Movie,Eighth,Dee,Cy,France,"March 5, 2020",2003,G,80 min,Drama,too,many\n'
)


def _bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.fixture()
def export_folder():
    folder = tempfile.mkdtemp(prefix="exports-")
    os.makedirs(os.path.join(folder, "file_name=golden.csv"))
    with open(os.path.join(folder, "file_name=golden.csv", "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(GOLDEN_CSV)
    return folder


def test_csv_ingest_rerun_gives_same_bronze(spark, export_folder):
    first = _bag(ingest_csv_to_bronze(spark, export_folder, namespace="csv_tests"))
    assert sum(first.values()) == 5
    assert _bag(ingest_csv_to_bronze(spark, export_folder, namespace="csv_tests")) == first


def test_failed_refresh_keeps_previous_rows(spark):
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    refresh_table(spark, good, "refresh_tests", "t")
    failing = spark.createDataFrame([(3, "c")], "id int, v string").select(
        "id", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).cast("string").alias("v")
    )
    with pytest.raises(Exception):
        refresh_table(spark, failing, "refresh_tests", "t")
    assert _bag(spark.table("refresh_tests.t")) == _bag(good)


def test_pipeline_rerun_and_restart(spark):
    raw = title_records(spark, data_dir("sf0.001"))
    gold1 = _bag(pipeline.run_pipeline(spark, raw, "pipeline_tests", run_id="run-a"))
    tables1 = {t: _bag(spark.table(f"pipeline_tests.{t}")) for t in pipeline.LAYER_TABLES}
    location = spark.sql("DESCRIBE TABLE EXTENDED pipeline_tests.bronze_titles").where("col_name = 'Location'").first()[1]
    # Same run id: every layer already finished, nothing is rewritten.
    pipeline.run_pipeline(spark, raw, "pipeline_tests", run_id="run-a")
    again = spark.sql("DESCRIBE TABLE EXTENDED pipeline_tests.bronze_titles").where("col_name = 'Location'").first()[1]
    assert again == location
    # A new run rebuilds everything and gives identical tables.
    gold2 = _bag(pipeline.run_pipeline(spark, raw, "pipeline_tests", run_id="run-b"))
    assert gold2 == gold1
    assert {t: _bag(spark.table(f"pipeline_tests.{t}")) for t in pipeline.LAYER_TABLES} == tables1
    detail = {r["table_name"]: r for r in table_detail(spark, "pipeline_tests", pipeline.LAYER_TABLES).collect()}
    for t in pipeline.LAYER_TABLES:
        assert detail[t]["num_rows"] == sum(tables1[t].values())
        assert detail[t]["format"] == "parquet"
        assert detail[t]["num_files"] >= 1 and detail[t]["size_bytes"] > 0


def test_silver_cast_is_stored_sorted(spark):
    raw = title_records(spark, data_dir("sf0.001"))
    pipeline.run_pipeline(spark, raw, "pipeline_tests", run_id="run-sorted")
    names = [r[0] for r in spark.table("pipeline_tests.silver_titles_cast").select("cast_name").collect()]
    assert names == sorted(names, key=lambda s: s.encode("utf-8"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_layers_do_not_shuffle(spark):
    raw = read_table(spark, data_dir("sf0.01"), "title_records")
    bronze = layers.bronze(raw)
    base = layers.silver_base(bronze)
    for df in (bronze, base):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    gold_plan = _plan(layers.gold_category_counts(base))
    assert "FileScan parquet [show_id" in gold_plan and "description" not in gold_plan.split("FileScan")[1].split("]")[0]


def test_small_scans_are_spread_after_pruning(spark):
    raw = title_records(spark, data_dir("sf0.01"))
    plan = _plan(layers.gold_category_counts(layers.silver_base(layers.bronze(raw))))
    scan = plan.split("FileScan parquet [")[1].split("]")[0]
    assert "description" not in scan and "listed_in" in scan
    assert "PushedFilters" in plan


def test_refresh_with_new_columns_redefines_the_table(spark):
    refresh_table(spark, spark.createDataFrame([(1,)], "id int"), "refresh_tests", "shape")
    wider = spark.createDataFrame([(2, "x")], "id int, v string")
    stored = refresh_table(spark, wider, "refresh_tests", "shape")
    assert stored.columns == ["id", "v"]
    assert _bag(stored) == _bag(wider)


def test_records_are_spread_on_request(spark):
    assert title_records(spark, data_dir("sf0.01"), partitions=5).rdd.getNumPartitions() == 5


def test_reports_read_only_the_fields_they_use(spark):
    from catalog_refinery.jobs import catalogue

    for job in (catalogue.movie_duration_histogram, catalogue.titles_per_country):
        scans = [part.split("]")[0] for part in _plan(job(spark, data_dir("sf0.01"))).split("FileScan parquet [")[1:]]
        records = [scan for scan in scans if "record_no" in scan]
        assert len(records) == 1 and "description" not in records[0]
