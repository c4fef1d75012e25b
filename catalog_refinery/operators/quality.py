"""Data-quality reports on the loaded raw records and the parse rules' value dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_refinery.functions.parsing import (
    is_malformed_year,
    lenient_int,
    long_date,
    minutes_from_duration,
    parse_list,
    seasons_from_duration,
)
from catalog_refinery.operators.layers import clean_records
from catalog_refinery.sources.tables import LIST_FIELDS, RAW_FIELDS

# A value counts as padded when it starts or ends with a space, tab or line break.
_PADDED = r"^[ \t\n\r]|[ \t\n\r]\z"


def raw_field_profile(records: DataFrame) -> DataFrame:
    """Per raw field: rows, NULLs, distinct values, padded values and longest value (code points).

    The twelve fields are unpivoted into (field, value) pairs so one grouped
    aggregation computes every profile; distinct counting is partially
    aggregated on (field, value) before the shuffle.
    """
    pairs = records.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in RAW_FIELDS])).alias("p")
    ).select(F.col("p.field").alias("field"), F.col("p.value").alias("value"))
    return pairs.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count_distinct("value").alias("distinct_values"),
        F.count(F.when(F.col("value").rlike(_PADDED), 1)).alias("padded"),
        F.max(F.length("value")).cast("int").alias("max_chars"),
    )


def _unit_ints(text: str):
    """Minutes and seasons before narrowing (so a validation report never fails on overflow)."""
    t = F.col(text)
    minutes = F.when(t.rlike(r"[0-9] min\z"), lenient_int(F.regexp_replace(t, r" min\z", "")))
    seasons = F.when(t.rlike(r"[0-9] [Ss]easons*\z"), lenient_int(F.regexp_replace(t, r" [Ss]easons*\z", "")))
    return minutes, seasons


def invalid_value_report(records: DataFrame, rating_codes: DataFrame) -> DataFrame:
    """One row per delivered record and failed field check, with the offending raw text."""
    distinct_records = records.dropDuplicates(["file_name", "record_no"])
    codes = rating_codes.select(F.col("rating").alias("_code")).distinct()
    rows = distinct_records.join(codes, F.col("rating") == F.col("_code"), "left")
    minutes, seasons = _unit_ints("duration")
    checks = [
        ("missing_show_id", F.col("show_id").isNull(), F.lit(None).cast("string")),
        ("bad_type", F.col("type").isNotNull() & ~F.col("type").isin("Movie", "TV Show"), F.col("type")),
        ("bad_release_year", is_malformed_year("release_year"), F.col("release_year")),
        ("bad_date", F.col("date_added").isNotNull() & long_date("date_added").isNull(), F.col("date_added")),
        ("bad_duration", F.col("duration").isNotNull() & minutes.isNull() & seasons.isNull(), F.col("duration")),
        ("unknown_rating", F.col("rating").isNotNull() & F.col("_code").isNull(), F.col("rating")),
    ]
    failed = F.filter(
        F.array(*[F.struct(F.lit(n).alias("problem"), c.alias("failed"), v.alias("value")) for n, c, v in checks]),
        lambda s: s["failed"],
    )
    return rows.select("file_name", "record_no", "show_id", F.explode(failed).alias("c")).select(
        "file_name", "record_no", "show_id", F.col("c.problem").alias("problem"), F.col("c.value").alias("value")
    )


def date_added_parse_values(records: DataFrame) -> DataFrame:
    """Every distinct raw date text of clean records with its strict and trimmed parse."""
    texts = clean_records(records).select(F.col("date_added").alias("date_added_text")).where(
        F.col("date_added_text").isNotNull()
    ).distinct()
    return texts.select(
        "date_added_text",
        long_date("date_added_text").alias("strict"),
        long_date("date_added_text", trim=True).alias("trimmed"),
    )


def duration_parse_values(records: DataFrame) -> DataFrame:
    """Every distinct raw duration text of clean records with the minutes and seasons it yields."""
    texts = clean_records(records).select(F.col("duration").alias("duration_text")).where(
        F.col("duration_text").isNotNull()
    ).distinct()
    return texts.select(
        "duration_text",
        minutes_from_duration("duration_text").alias("minutes"),
        seasons_from_duration("duration_text").alias("seasons"),
    )


def list_parse_values(records: DataFrame) -> DataFrame:
    """Every distinct raw list text (any of the four list fields) with the array it parses to."""
    texts = clean_records(records).select(
        F.explode(F.array(*[F.col(c) for c in LIST_FIELDS])).alias("list_text")
    ).where(F.col("list_text").isNotNull()).distinct()
    return texts.select("list_text", parse_list("list_text").alias("items"))
