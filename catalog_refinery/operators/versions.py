"""Versioned view of the feed: deduplication, current catalogue, history and audits.

A *version* of a title is a clean record (release year absent or a strict
integer) with a show_id, delivered in a file listed in the drop manifest.  Its
*position* is ``(exported_at of its file, file_name, record_no)``; the version
with the greatest position is the title's current content, whatever order the
files were received in.  A takedown notice later than the current version's
export removes the title; a version exported after the notice re-adds it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_refinery.functions.parsing import is_malformed_year, utc_date
from catalog_refinery.operators import layers
from catalog_refinery.operators.sequences import neighbour_in_sequence
from catalog_refinery.plans.storage import shared_root
from catalog_refinery.sources.tables import CONTENT_FIELDS

POSITION = ["exported_at", "file_name", "record_no"]
CURRENT_COLUMNS = layers.SILVER_BASE_COLUMNS + ["last_exported_at", "versions"]


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per delivered record ``(file_name, record_no)``; copies stored twice collapse.

    Rows sharing the pair are identical, so which copy survives does not
    matter.  Records with equal text in different files are all kept.
    """
    return records.dropDuplicates(["file_name", "record_no"])


def _listed_files(drop_files: DataFrame) -> DataFrame:
    return drop_files.select("file_name", "exported_at")


def raw_versions(records: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Clean records with a show_id from listed files, raw text kept, plus their file's exported_at."""
    return clean_versions(records.where(F.col("show_id").isNotNull()), drop_files)


def clean_versions(records: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Clean records from listed files, also those without a show_id, plus their file's exported_at."""
    return layers.clean_records(records).join(_listed_files(drop_files), "file_name")


def silver_versions(records: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Versions typed as silver base rows, with position columns in front."""
    raw = raw_versions(records, drop_files)
    bronze = layers.bronze(raw, extra=POSITION)
    return layers.silver_base(bronze, extra=POSITION)


def latest_versions(versions: DataFrame, keep_position: bool = False) -> DataFrame:
    """Per show_id: the version with the greatest position and the number of distinct versions.

    Two aggregations joined on show_id, both partially aggregated before their
    shuffle: the winner is a ``max`` over (position, payload) structs, so a
    title re-sent in every file contributes one partial row per map task; the
    version count runs over the three narrow key columns only.  (A single
    aggregation mixing both would first shuffle every wide row by
    (show_id, file_name, record_no).)  With ``keep_position`` the winning
    version's file and record number are kept as ``_file`` and ``_rec``
    (needed to merge with later batches).
    """
    payload = [c for c in layers.SILVER_BASE_COLUMNS if c != "show_id"]
    best = versions.groupBy("show_id").agg(
        F.max(F.struct(*[F.col(c) for c in POSITION], *[F.col(c) for c in payload])).alias("_best")
    )
    counts = (
        versions.select("show_id", "file_name", "record_no")
        .distinct()
        .groupBy("show_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
    )
    return best.join(counts, "show_id").select(
        "show_id",
        *[F.col(f"_best.{c}").alias(c) for c in payload],
        F.col("_best.exported_at").alias("last_exported_at"),
        "versions",
        F.col("_best.file_name").alias("_file"),
        F.col("_best.record_no").alias("_rec"),
    ).select(*CURRENT_COLUMNS, *(["_file", "_rec"] if keep_position else []))


def merge_latest(state: DataFrame, batch_latest: DataFrame) -> DataFrame:
    """Combine two per-title latest-version tables (with ``_file``/``_rec``): greatest position wins, counts add."""
    cols = CURRENT_COLUMNS
    payload = [c for c in cols if c not in ("show_id", "versions")]

    def packed(df: DataFrame, side: str) -> DataFrame:
        pos = F.struct(F.col("last_exported_at"), F.col("_file"), F.col("_rec"))
        return df.select(
            "show_id",
            F.struct(pos.alias("pos"), *[F.col(c) for c in payload]).alias(f"_{side}"),
            F.col("versions").alias(f"_{side}_n"),
        )

    a = packed(state, "a")
    b = packed(batch_latest, "b")
    both = a.join(b, "show_id", "full_outer")
    best = F.greatest(F.col("_a"), F.col("_b"))
    merged = both.select(
        "show_id",
        F.coalesce(best, F.col("_a"), F.col("_b")).alias("_best"),
        (F.coalesce(F.col("_a_n"), F.lit(0)) + F.coalesce(F.col("_b_n"), F.lit(0))).cast("bigint").alias("versions"),
    )
    return merged.select(
        "show_id",
        *[F.col(f"_best.{c}").alias(c) for c in payload],
        "versions",
        F.col("_best.pos._file").alias("_file"),
        F.col("_best.pos._rec").alias("_rec"),
    ).select(*cols, "_file", "_rec")


def apply_takedowns(latest: DataFrame, removals: DataFrame) -> DataFrame:
    """The current catalogue's columns of the titles still listed."""
    return listed_titles(latest, removals).select(*[c for c in CURRENT_COLUMNS if c in latest.columns])


def listed_titles(latest: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop titles with a takedown notice later than their current version's export."""
    last_notice = removals.where(F.col("show_id").isNotNull()).groupBy("show_id").agg(
        F.max("removed_at").alias("_last_removed_at")
    )
    return latest.join(last_notice, "show_id", "left").where(
        F.col("_last_removed_at").isNull() | (F.col("_last_removed_at") <= F.col("last_exported_at"))
    ).drop("_last_removed_at")


def _latest_texts(records: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Each title's raw fields in its latest version, and when that was exported.

    Each field is an aggregate of its own, so that fields which nobody uses are neither read
    nor shuffled.
    """
    position = F.struct(*POSITION)
    return raw_versions(records, drop_files).groupBy("show_id").agg(
        F.max("exported_at").alias("last_exported_at"), *[F.max_by(c, position).alias(c) for c in CONTENT_FIELDS]
    )


def raw_catalogue(records: DataFrame, drop_files: DataFrame, removals: DataFrame) -> DataFrame:
    """The current catalogue with the twelve fields as they were delivered, all text."""
    return listed_titles(_latest_texts(records, drop_files), removals).select("show_id", *CONTENT_FIELDS)


def catalogue_view(records: DataFrame, drop_files: DataFrame, removals: DataFrame) -> DataFrame:
    """The current catalogue for reports: ``current_titles`` without the number of versions.

    Only the latest versions are parsed, and only the fields that a report uses are read.
    """
    extra = ["last_exported_at"]
    return apply_takedowns(layers.silver_base(layers.bronze(_latest_texts(records, drop_files), extra), extra), removals)


def current_titles(records: DataFrame, drop_files: DataFrame, removals: DataFrame) -> DataFrame:
    """The current catalogue: one row per title, latest exported version, takedowns applied."""
    return apply_takedowns(latest_versions(silver_versions(records, drop_files)), removals)


def catalog_as_of(
    records: DataFrame, drop_files: DataFrame, removals: DataFrame, as_of: dt.datetime | str
) -> DataFrame:
    """The current catalogue as known at ``as_of``: later exports and notices are ignored.

    The moment is compared as a timestamp; the filter on ``exported_at`` is
    applied to the manifest before the join, so only qualifying files' records
    are kept.
    """
    moment = _moment(as_of)
    files = drop_files.where(F.col("exported_at") <= moment)
    notices = removals.where(F.col("removed_at") <= moment)
    return current_titles(records, files, notices)


def _moment(as_of: dt.datetime | str) -> Column:
    """A timestamp literal; naive datetimes and offset-less text are read as UTC."""
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        text = as_of.isoformat()
    else:
        text = as_of if any(m in as_of[10:] for m in ("Z", "+", "-")) else as_of + "Z"
    return F.lit(text).cast("timestamp")


def withdrawn_titles(
    records: DataFrame, drop_files: DataFrame, removals: DataFrame, start: dt.datetime | str, end: dt.datetime | str
) -> DataFrame:
    """Titles whose current version came from a file exported in [start, end), and what they fall back to.

    Without those files a title shows its latest other version (``restored``), or leaves the
    catalogue where none is left or a takedown now applies (``dropped``).  Both versions come
    out of one aggregation over positions.
    """
    position = F.struct(*POSITION)
    kept = raw_versions(records, drop_files).groupBy("show_id").agg(
        F.max(position).alias("_now"), F.max(F.when(~exported_between(start, end), position)).alias("_then")
    )
    notices = removals.groupBy("show_id").agg(F.max("removed_at").alias("_removed_at"))

    def listed(version: str) -> Column:
        return F.col("_removed_at").isNull() | (F.col("_removed_at") <= F.col(f"{version}.exported_at"))

    faulty = kept.join(notices, "show_id", "left").withColumn("exported_at", F.col("_now.exported_at")).where(
        listed("_now") & exported_between(start, end)
    )
    restored = F.when(F.col("_then").isNotNull() & listed("_then"), F.col("_then"))
    return faulty.withColumn("_then", restored).select(
        "show_id",
        F.col("_now.file_name").alias("withdrawn_file"),
        F.col("_now.record_no").alias("withdrawn_record"),
        F.col("_then.file_name").alias("restored_file"),
        F.col("_then.record_no").alias("restored_record"),
        F.when(F.col("_then").isNull(), "dropped").otherwise("restored").alias("outcome"),
    )


def exported_between(start: dt.datetime | str, end: dt.datetime | str) -> Column:
    """Whether ``exported_at`` lies at or after ``start`` and before ``end``."""
    return (F.col("exported_at") >= _moment(start)) & (F.col("exported_at") < _moment(end))


def monthly_balance(records: DataFrame, drop_files: DataFrame, removals: DataFrame) -> DataFrame:
    """Titles in the catalogue at the start and end of each UTC month, and how many joined and departed.

    A title is in the catalogue when its latest export so far is not older than its latest
    takedown notice.  That can change only in months with an export or a notice of it, so one
    row per title and such month is enough.
    """
    exports = raw_versions(records, drop_files).select("show_id", F.col("exported_at").alias("_out"), F.lit(None).cast("timestamp").alias("_off"))
    notices = removals.select("show_id", F.lit(None).cast("timestamp").alias("_out"), F.col("removed_at").alias("_off"))
    month = F.trunc(utc_date(F.coalesce("_out", "_off")), "month")
    events = exports.unionAll(notices).groupBy("show_id", month.alias("month")).agg(F.max("_out").alias("_out"), F.max("_off").alias("_off"))
    by_month = Window.partitionBy("show_id").orderBy("month")
    out, off = F.max("_out").over(by_month), F.max("_off").over(by_month)
    live = events.withColumn("_live", out.isNotNull() & (off.isNull() | (off <= out)))
    moved = live.withColumn("_was", F.lag("_live", 1, False).over(by_month)).groupBy("month").agg(
        F.count_if(F.col("_live") & ~F.col("_was")).alias("joined"),
        F.count_if(~F.col("_live") & F.col("_was")).alias("departed"),
        F.max(F.col("_out").isNotNull()).alias("_exports"),
    )
    span = moved.agg(F.min(F.when(F.col("_exports"), F.col("month"))).alias("a"), F.max("month").alias("b")).where("a is not null")
    months = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    every = months.join(moved, "month", "left").select("month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("joined", "departed")])
    closing = F.sum(F.col("joined") - F.col("departed")).over(Window.orderBy("month"))  # one row per month
    return every.withColumn("closing", closing).select(
        "month", (F.col("closing") - F.col("joined") + F.col("departed")).alias("opening"), "joined", "departed", "closing"
    )


def title_history(records: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Change history: one row per version whose raw content differs from the previous version.

    Because a skipped version always equals the last kept one, comparing with
    the immediately preceding version is the same as comparing with the
    previous kept version.  Exact copies of a record compare equal and collapse.
    ``valid_to`` is the next kept version's export time (NULL for the current one).
    """
    # Only the narrow identity of each kept version is needed from here on; cutting
    # lineage here keeps the wide content comparison from being recomputed.
    shared_root(records.sparkSession)
    kept = changed_versions(records, drop_files).select("show_id", *POSITION).checkpoint(eager=True)
    with_next = neighbour_in_sequence(
        kept, "show_id", POSITION, utc_date("exported_at"), F.col("exported_at"), "valid_to", direction="next"
    )
    return with_next.select(
        "show_id",
        "file_name",
        "record_no",
        F.col("exported_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def changed_versions(records: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Versions that open a new content state, with the previous content as ``_prev``."""
    raw = raw_versions(records, drop_files).select(
        "show_id", *POSITION, F.struct(*[F.col(c) for c in CONTENT_FIELDS]).alias("_content")
    )
    with_prev = neighbour_in_sequence(
        raw, "show_id", POSITION, utc_date("exported_at"), F.col("_content"), "_prev", direction="previous"
    )
    # Exact copies share a position: one of them follows the other and compares equal.
    return with_prev.where(F.col("_prev").isNull() | ~F.col("_content").eqNullSafe(F.col("_prev")))


def title_field_changes(records: DataFrame, drop_files: DataFrame) -> DataFrame:
    """One row per changed raw field between consecutive kept versions of a title."""
    kept = changed_versions(records, drop_files).where(F.col("_prev").isNotNull())
    per_field = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("field"),
                    F.col(f"_prev.{c}").alias("old_value"),
                    F.col(f"_content.{c}").alias("new_value"),
                )
                for c in CONTENT_FIELDS
            ]
        )
    ).alias("_f")
    fields = kept.select("show_id", "file_name", "record_no", F.col("exported_at").alias("changed_at"), per_field)
    return fields.where(~F.col("_f.old_value").eqNullSafe(F.col("_f.new_value"))).select(
        "show_id",
        "file_name",
        "record_no",
        F.col("_f.field").alias("field"),
        "changed_at",
        F.col("_f.old_value").alias("old_value"),
        F.col("_f.new_value").alias("new_value"),
    )


def drop_manifest_check(records: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Compare received files with the manifest: unlisted, missing, undeclared, count mismatches."""
    received = records.groupBy("file_name").agg(F.count_distinct("record_no").cast("bigint").alias("received_records"))
    manifest = drop_files.select("file_name", "declared_records", F.lit(True).alias("_listed"))
    both = manifest.join(received, "file_name", "full_outer")
    n = F.coalesce(F.col("received_records"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(n == 0, F.lit("missing"))
        .when(F.col("declared_records").isNull(), F.lit("undeclared"))
        .when(F.col("declared_records") != n, F.lit("count_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return both.select("file_name", n.alias("received_records"), F.col("declared_records").cast("bigint"), status.alias("status"))


def late_files(drop_files: DataFrame) -> DataFrame:
    """Delivered files overtaken by a file exported later but delivered earlier.

    A file ``g`` overtakes ``f`` when ``exported_at(g) > exported_at(f)`` and
    ``delivered_at(g) < delivered_at(f)``.  Then the day spans between the two
    times of each file overlap, so the pairs are found by an equi-join on day:
    every file is expanded over the days of its own span, and a file
    delivered after its export (the normal case) needs only its export day on
    the overtaking side, since that day lies inside the overtaken file's span.
    Candidates are checked with the exact condition and counted once.
    """
    delivered = drop_files.where(F.col("delivered_at").isNotNull()).select("file_name", "exported_at", "delivered_at")
    first = F.least("exported_at", "delivered_at")
    last = F.greatest("exported_at", "delivered_at")
    waiting = delivered.select(
        F.col("file_name").alias("f"),
        F.col("exported_at").alias("f_exp"),
        F.col("delivered_at").alias("f_del"),
        F.explode(F.sequence(utc_date(first), utc_date(last))).alias("day"),
    )
    overtaking_days = F.when(
        F.col("delivered_at") >= F.col("exported_at"), F.array(utc_date("exported_at"))
    ).otherwise(F.sequence(utc_date(first), utc_date(last)))
    overtaking = delivered.select(
        F.col("file_name").alias("g"),
        F.col("exported_at").alias("g_exp"),
        F.col("delivered_at").alias("g_del"),
        F.explode(overtaking_days).alias("day"),
    )
    cond = (F.col("g_exp") > F.col("f_exp")) & (F.col("g_del") < F.col("f_del"))
    pairs = waiting.join(overtaking, "day").where(cond).select("f", "g").distinct()
    overtaken = pairs.groupBy("f").agg(F.count(F.lit(1)).alias("overtaken_by"))
    out = delivered.join(overtaken, delivered.file_name == overtaken.f)
    delay = (F.unix_micros("delivered_at") - F.unix_micros("exported_at")) / F.lit(3_600_000_000.0)
    return out.select(
        "file_name", "exported_at", "delivered_at", F.col("overtaken_by").cast("bigint"), delay.alias("delay_hours")
    )


def removal_reconciliation(records: DataFrame, drop_files: DataFrame, removals: DataFrame) -> DataFrame:
    """Classify each distinct takedown notice: unknown title, relisted after removal, or removed."""
    notices = removals.groupBy("show_id", "removed_at").agg(
        F.first("reason", ignorenulls=True).alias("reason"), F.count(F.lit(1)).cast("bigint").alias("copies")
    )
    known = records.where(F.col("show_id").isNotNull()).select("show_id").distinct().withColumn("_known", F.lit(True))
    latest_export = raw_versions(records, drop_files).groupBy("show_id").agg(F.max("exported_at").alias("_last_export"))
    joined = notices.join(known, "show_id", "left").join(latest_export, "show_id", "left")
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_title"))
        .when(F.col("_last_export") > F.col("removed_at"), F.lit("relisted"))
        .otherwise(F.lit("removed"))
    )
    return joined.select("show_id", "removed_at", "reason", "copies", status.alias("status"))


def record_outcomes(records: DataFrame, drop_files: DataFrame, removals: DataFrame) -> DataFrame:
    """What became of every delivered record, and which version of its title came after it.

    A title may be in a large share of all records: versions are ordered by day, and takedowns
    meet only the latest version of each title.
    """
    kept_fields = [F.first(c).alias(c) for c in ("show_id", "release_year")]
    delivered = records.groupBy("file_name", "record_no").agg(*kept_fields).join(_listed_files(drop_files), "file_name", "left")
    rejected = (
        F.when(is_malformed_year("release_year"), "malformed")
        .when(F.col("show_id").isNull(), "no_show_id")
        .when(F.col("exported_at").isNull(), "unlisted_file")
    )
    judged = delivered.withColumn("outcome", rejected).drop("release_year")
    kept = judged.where(F.col("outcome").isNull())
    followed = neighbour_in_sequence(
        kept, "show_id", POSITION, utc_date("exported_at"), F.struct("file_name", "record_no"), "_next", direction="next"
    )
    notices = removals.groupBy("show_id").agg(F.max("removed_at").alias("_removed_at"))
    latest = raw_versions(records, drop_files).groupBy("show_id").agg(F.max(F.struct(*POSITION)).alias("_last"))
    gone = latest.join(notices, "show_id").where(F.col("_removed_at") > F.col("_last.exported_at")).select(
        "_last.file_name", "_last.record_no", F.lit("taken_down").alias("_gone")
    )
    outcome = F.when(F.col("_next").isNotNull(), "superseded").otherwise(F.coalesce("_gone", F.lit("current")))
    ended = followed.join(gone, ["file_name", "record_no"], "left").withColumn("outcome", outcome)
    columns = ["file_name", "record_no", "show_id", "outcome"]
    return ended.select(*columns, F.col("_next.file_name").alias("next_file"), F.col("_next.record_no").alias("next_record")).unionByName(
        judged.where(F.col("outcome").isNotNull()).select(*columns), allowMissingColumns=True
    )


def listing_periods(records: DataFrame, drop_files: DataFrame, removals: DataFrame) -> DataFrame:
    """When each title was in the catalogue, which takedown ended the period, and how many versions it saw.

    A title is listed from an export until the first notice later than its latest export.
    Exports of days without a notice of the title count as one event, so that a title which is
    re-sent all the time has few events.
    """
    notices = removals.groupBy("show_id", F.col("removed_at").alias("_off")).agg(F.min("reason").alias("_reason"))
    notice_days = notices.select("show_id", utc_date("_off").alias("_day"), F.lit(True).alias("_busy")).distinct()
    exports = raw_versions(records, drop_files).select("show_id", *POSITION).distinct().withColumn("_day", utc_date("exported_at"))
    moment = F.when(F.col("_busy"), F.col("exported_at"))
    sent = exports.join(notice_days, ["show_id", "_day"], "left").groupBy("show_id", "_day", moment.alias("_moment")).agg(
        F.min("exported_at").alias("_at"), F.max("exported_at").alias("_out"), F.count(F.lit(1)).alias("_n")
    )
    events = sent.drop("_day", "_moment").unionByName(notices.withColumn("_at", F.col("_off")), allowMissingColumns=True)
    in_order = Window.partitionBy("show_id").orderBy("_at", F.col("_off").asc_nulls_first())
    # A notice counts unless it comes before any export or at the moment of the latest one.
    counts = F.coalesce(F.col("_off") > F.max("_out").over(in_order), F.lit(False))
    ruled = events.withColumn("_counts", counts)
    unlisted = F.lag("_counts", 1, False).over(in_order) | F.max("_out").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).isNull()
    marked = ruled.select(
        "*", (F.col("_out").isNotNull() & unlisted).cast("int").alias("_starts"), (F.col("_counts") & ~unlisted).alias("_ends")
    )
    periods = marked.withColumn("_period", F.sum("_starts").over(in_order)).where("_period > 0").groupBy("show_id", "_period")
    return periods.agg(
        F.min("_at").alias("listed_from"),
        F.max(F.when(F.col("_ends"), F.struct("_off", "_reason"))).alias("_end"),
        F.sum("_n").alias("versions"),
    ).select("show_id", "listed_from", F.col("_end._off").alias("listed_until"), F.col("_end._reason").alias("reason"), "versions")


def category_takedowns(records: DataFrame, drop_files: DataFrame, removals: DataFrame) -> DataFrame:
    """Per category of the titles' latest versions: how many titles are taken down right now.

    Uses the same latest versions and takedown rule as the current catalogue,
    before the removed titles are dropped; a title counts once per distinct
    category it lists.
    """
    latest = layers.bronze(_latest_texts(records, drop_files), ["last_exported_at"])
    last_notice = removals.where(F.col("show_id").isNotNull()).groupBy("show_id").agg(
        F.max("removed_at").alias("_last_removed_at")
    )
    flagged = latest.join(last_notice, "show_id", "left").select(
        F.explode(F.array_distinct("listed_in")).alias("category"),
        F.coalesce(F.col("_last_removed_at") > F.col("last_exported_at"), F.lit(False)).alias("_removed"),
    )
    counts = flagged.groupBy("category").agg(
        F.count(F.lit(1)).alias("titles"), F.count(F.when(F.col("_removed"), 1)).alias("removed")
    )
    return counts.select("category", "titles", "removed", (F.col("removed") / F.col("titles")).alias("removed_share"))
