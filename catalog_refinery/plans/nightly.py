"""The nightly run: new drop files and takedowns carried through catalogue, credits and category counts.

All tables lie in one store (see ``plans.parts``) and change in one step:

* ``titles``     - the latest version of every title, also of those taken down (``listed`` is false)
* ``credits``    - one row per cast element of each listed title, by name within a part
* ``categories`` - listed titles per category
* ``files`` and ``quarantine`` - the drop files taken in, and their malformed records

Only parts with a changed title are read and written.  The category counts get the
difference between the old and the new rows of these parts, so they also fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_refinery.functions.parsing import utc_date
from catalog_refinery.operators import layers, versions
from catalog_refinery.plans.merge import received_files
from catalog_refinery.plans.parts import PartStore


def take_in(
    store: PartStore, records: DataFrame, drop_files: DataFrame, removals: DataFrame
) -> tuple[list[int], DataFrame, DataFrame] | None:
    """Merge records not seen before, and all takedown notices, into the store's titles, without committing.

    Returns the parts written and their rows before and after; None if no title is touched,
    and then nothing is written.
    """
    new = versions.latest_versions(versions.silver_versions(records, drop_files), keep_position=True)
    notices = removals.groupBy("show_id").agg(F.max("removed_at").alias("_removed_at"))
    listed = F.col("_removed_at").isNull() | (F.col("_removed_at") <= F.col("last_exported_at"))
    empty = new.withColumn("listed", F.lit(True))

    held = store.read("titles", empty).select("show_id", "last_exported_at", "listed").join(notices, "show_id", "left")
    ids = versions.raw_versions(records, drop_files).select("show_id").union(held.where(listed != F.col("listed")).select("show_id"))
    parts = sorted(r.part for r in ids.select(store.part_of("show_id").alias("part")).distinct().collect())
    if not parts:
        return None
    before = store.read("titles", empty, parts)
    # Stored titles, new ones and notices meet in one shuffle, by the part in which they are stored.
    position = ["last_exported_at", "_file", "_rec"]
    payload = [c for c in before.columns if c not in ("show_id", "versions", "listed", *position)]
    found = before.drop("listed").unionByName(new).select("show_id", F.struct(*position, *payload).alias("best"), "versions")
    dealt = store.deal(found.unionByName(notices, allowMissingColumns=True), "show_id").groupBy("part", "show_id").agg(
        F.max("best").alias("best"), F.sum("versions").alias("versions"), F.max("_removed_at").alias("_removed_at")
    )
    merged = dealt.where("best is not null").select("part", "show_id", "best.*", "versions", "_removed_at").withColumn("listed", listed)
    store.write_parts("titles", merged.select("part", *before.columns), "show_id", parts)
    return parts, before, store.read("titles", parts=parts)


def title_moves(before: DataFrame, after: DataFrame) -> dict[str, int]:
    """How many listed titles were added, got another version, or were removed."""
    old, now = (t.where("listed").select("show_id", F.struct("_file", "_rec").alias(name)) for t, name in ((before, "old"), (after, "now")))
    moved = old.join(now, "show_id", "full_outer").agg(
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("old") != F.col("now")).alias("changed"),
        F.count_if(F.col("now").isNull()).alias("removed"),
    )
    return moved.first().asDict()


def _category_changes(titles: DataFrame, sign: int) -> DataFrame:
    """One signed row per listed title and category."""
    own = titles.where("listed").select(F.explode(F.array_distinct("listed_in")).alias("category"))
    return own.select("category", F.lit(sign).cast("long").alias("titles"))


def unseen(store: PartStore, records: DataFrame, drop_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The received files that are not in the store's table ``files``, and their records.

    If a file in that table has since been replaced, withdrawn or given another export time,
    the store is emptied and all files are new.
    """
    files = received_files(records, drop_files, store.folder).drop("feed")
    held = store.read("files", files)
    if not held.exceptAll(files).isEmpty():
        store.clear()
        held = store.read("files", files)
    new = files.join(held, "file_name", "left_anti")
    return new, records.join(new.select("file_name"), "file_name", "left_semi")


def refresh_layers(
    spark: SparkSession, records: DataFrame, drop_files: DataFrame, removals: DataFrame, folder: str, n_parts: int = 32
) -> PartStore:
    """One nightly run over the feed as it is now; returns the store.

    Files taken in by an earlier run are not read again.  If one of them has since been replaced,
    withdrawn or given another export time, all tables are built anew.  A run that finds
    neither new files nor new takedowns writes nothing.
    """
    store = PartStore(spark, folder, n_parts)
    new, fresh = unseen(store, records, drop_files)
    taken, figures = take_in(store, fresh, drop_files, removals), {}
    if taken:
        parts, before, after = taken
        dealt = store.deal(after.where("listed"), "show_id")
        credits = layers.explode_members(dealt.select("part", *layers.SILVER_BASE_COLUMNS), "cast", "cast_name")
        store.write_parts("credits", credits.select("part", *layers.SILVER_CAST_COLUMNS), "show_id", parts, sort_by="cast_name")
        changes = _category_changes(before, -1).union(_category_changes(after, 1))
        counts = store.read("categories", changes).union(changes).groupBy("category").agg(F.sum("titles").alias("titles"))
        store.write("categories", counts.where("titles != 0").coalesce(1))
        figures = title_moves(before, after)
    elif new.isEmpty():
        return store
    store.write("quarantine", layers.malformed_records(fresh), add=True)
    store.write("files", new.coalesce(1), add=True)
    store.commit(figures=figures)
    return store


def current_catalogue(store: PartStore) -> DataFrame:
    """The titles in the catalogue, without those taken down."""
    return store.read("titles").where("listed").select(*versions.CURRENT_COLUMNS)


def store_quarters(
    spark: SparkSession, records: DataFrame, drop_files: DataFrame, removals: DataFrame, folder: str, n_parts: int = 32
) -> DataFrame:
    """Keep the catalogue in one version per calendar quarter (UTC) in which records were received.

    A version is the catalogue as known at the quarter's end, from the records received and the
    notices given before it.  Stored quarters are never corrected: run this after a quarter has ended.
    ``PartStore(spark, folder, label="2022-04-01")`` opens the version of a quarter.

    Returns one row per stored quarter: its first day, its titles, and how many were added,
    changed (another version of the title) and removed since the version before.
    """
    store = PartStore(spark, folder, n_parts)
    day = utc_date("received_at")
    stored = {r.label: r.figures["titles"] for r in store.log().select("label", "figures").collect()}
    received = records.select(F.trunc(day, "quarter").alias("q"), F.add_months(F.trunc(day, "quarter"), 3).alias("end")).distinct()
    titles = stored.get(max(stored, default=None), 0)
    for quarter, end in sorted(tuple(r) for r in received.collect()):
        if str(quarter) <= max(stored, default=""):
            continue
        own = records.where((day >= F.lit(quarter)) & (day < F.lit(end)))
        taken = take_in(store, own, drop_files, removals.where(utc_date("removed_at") < F.lit(end)))
        moves = title_moves(*taken[1:]) if taken else dict.fromkeys(("added", "changed", "removed"), 0)
        titles += moves["added"] - moves["removed"]
        store.commit(str(quarter), moves | {"titles": titles})
    return store.log().select(
        F.col("label").cast("date").alias("quarter"), *[F.col("figures")[c].alias(c) for c in ("titles", "added", "changed", "removed")]
    )
