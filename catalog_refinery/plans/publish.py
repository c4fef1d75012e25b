"""The catalogue made ready for others: CSV files for partners, linked tables for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_refinery.operators.people import name_key
from catalog_refinery.operators.reconciliation import compare_records
from catalog_refinery.plans.parts import PartStore
from catalog_refinery.plans.storage import new_token
from catalog_refinery.sources import csv_exports
from catalog_refinery.sources.tables import RAW_FIELDS

TITLE_FIELDS = ["show_id", "type", "title", "date_added", "release_year", "rating", "duration", "num_seasons", "description"]


def publish_csv(spark: SparkSession, titles: DataFrame, folder: str, namespace: str, table: str) -> DataFrame:
    """Write raw title texts as CSV export files and make them the published export; returns the rows read back.

    Each export gets a folder of its own below ``folder``.  It is read back and compared with
    ``titles``, and only if every record returned unchanged does the external table
    ``namespace.table`` point to it; otherwise this raises and the earlier export stays in force.
    """
    path = f"{folder.rstrip('/')}/{new_token()}"
    csv_exports.write_export(titles, path)
    malformed = csv_exports.quarantine(csv_exports.parse_exports(spark, path)).count()
    back = csv_exports.read_export_text(spark, path)
    compared = compare_records(titles, back, "show_id", RAW_FIELDS)
    lost = compared.where("one_records != common_records or other_records != common_records").count()
    if malformed or lost or back.count() != titles.count():
        raise ValueError(f"{lost} titles and {malformed} malformed records of the export in {path} differ from the catalogue")
    csv_exports.register_external_table(spark, path, namespace, table)
    return back


def lasting_ids(store: PartStore, table: str, keys: DataFrame) -> DataFrame:
    """An ``id`` for every ``key``, kept from run to run; ``keys`` holds each key once.

    New keys are numbered on from the highest id: each task numbers its own rows, after
    those of the tasks before it.
    """
    held = store.read(table, keys.withColumn("id", F.lit(0).cast("long")))
    new = keys.join(held, "key", "left_anti").checkpoint()  # the rows must not move between tasks while they are counted
    place = new.withColumn("_row", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_row", 33))
    last, before = held.agg(F.max("id")).first()[0] or 0, {}
    for task, n in sorted(place.groupBy("_task").count().collect()):
        before[task], last = last, last + n
    if before:
        first = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in before.items() for x in pair]), F.col("_task"))
        numbered = place.select("key", (first + 1 + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))).alias("id"))
        store.write(table, numbered, add=True)
    return store.read(table, held)


def link_tables(spark: SparkSession, titles: DataFrame, folder: str) -> PartStore:
    """Turn the catalogue into linked tables below ``folder``, all replaced in one step.

    * ``titles`` - one row per title; ``people`` - person_id and name; ``credits`` - show_id, role, position, person_id
    * ``categories``, ``countries`` - id and name; ``title_categories``, ``title_countries`` - show_id and id

    Cast members and directors whose names differ only in case, spacing or Unicode form are
    one person, under the spelling of most credits.  A person, category or country keeps its
    id when the job runs again on more titles, also after leaving the catalogue for a while.
    """
    store = PartStore(spark, folder)
    store.write("titles", titles.select(*TITLE_FIELDS))

    roles = [titles.select("show_id", F.lit(role).alias("role"), F.posexplode(role).alias("at", "spelled")) for role in ("cast", "director")]
    credits = roles[0].unionAll(roles[1])
    spellings = credits.groupBy("spelled").agg(F.count("*").alias("n")).withColumn("key", name_key("spelled")).checkpoint()
    people = spellings.groupBy("key").agg(F.min_by("spelled", F.struct(-F.col("n"), "spelled")).alias("name"))
    people = people.join(lasting_ids(store, "person_ids", people.select("key")), "key").withColumnRenamed("id", "person_id")
    store.write("people", people.select("person_id", "name"))
    ids = spellings.join(people, "key").select("spelled", "person_id")
    store.write("credits", credits.join(ids, "spelled").select("show_id", "role", (F.col("at") + 1).alias("position"), "person_id"))

    for table, array in (("categories", "listed_in"), ("countries", "country")):
        links = titles.select("show_id", F.explode(F.array_distinct(array)).alias("key"))
        found = links.select("key").distinct().join(lasting_ids(store, f"{table}_ids", links.select("key").distinct()), "key")
        store.write(table, found.select("id", F.col("key").alias("name")))
        store.write(f"title_{table}", links.join(found, "key").select("show_id", "id"))
    store.commit()
    return store
