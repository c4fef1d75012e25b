"""Bronze, silver and gold layers of the title catalogue.

* bronze       - well-formed records with list fields as arrays and a parsed date
* silver base  - duration text split into film minutes and series season counts
* silver cast  - one row per cast credit, the member's name first
* gold         - distinct titles per category

Each function is a lazy ``DataFrame -> DataFrame`` step.  None of them shuffles
except the explicit sort of silver cast and the gold aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalog_refinery.functions.parsing import (
    INT_MAX,
    is_malformed_year,
    count_to_int,
    long_date,
    minutes_from_duration,
    parse_list,
    seasons_from_duration,
    strict_int,
    type_group,
)
from catalog_refinery.sources.tables import LIST_FIELDS

BRONZE_COLUMNS = [
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
]
SILVER_BASE_COLUMNS = BRONZE_COLUMNS[:10] + ["num_seasons"] + BRONZE_COLUMNS[10:]
SILVER_CAST_COLUMNS = ["cast_name"] + [c for c in SILVER_BASE_COLUMNS if c != "cast"]


def clean_records(raw: DataFrame) -> DataFrame:
    """Loaded raw records whose release_year is absent or a strict integer."""
    return raw.where(~is_malformed_year("release_year"))


def malformed_records(raw: DataFrame) -> DataFrame:
    """Loaded raw records that bronze rejects (release_year present but not an integer)."""
    return raw.where(is_malformed_year("release_year"))


def bronze_columns(df: DataFrame, release_year: Column, extra: list[str] | None = None) -> DataFrame:
    """Project well-formed records onto the bronze schema.

    ``release_year`` is the already-typed year expression; ``extra`` columns
    (for example load identifiers) are carried in front.
    """
    out = []
    for name in BRONZE_COLUMNS:
        if name in LIST_FIELDS:
            out.append(parse_list(name).alias(name))
        elif name == "date_added":
            out.append(long_date("date_added").alias(name))
        elif name == "release_year":
            out.append(release_year.alias(name))
        else:
            out.append(F.col(name))
    return df.select(*(extra or []), *out)


def bronze(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Bronze layer from loaded raw records (release_year still text).

    Drops malformed records, turns the four comma lists into arrays and parses
    ``date_added``.  Repeated rows and re-sent titles are kept.
    """
    return bronze_columns(clean_records(raw), strict_int("release_year"), extra)


def bronze_from_parsed(parsed: DataFrame, corrupt_column: str = "_corrupt_row") -> DataFrame:
    """Bronze layer from a typed CSV parse (release_year already INT, corrupt column present)."""
    clean = parsed.where(F.col(corrupt_column).isNull())
    return bronze_columns(clean, F.col("release_year"))


def silver_base(bronze_df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Silver base: replace duration text by ``duration`` (minutes) and ``num_seasons``.

    Both outputs are computed in one projection from the same text; at most one
    is non-NULL.  Row count is unchanged.
    """
    out = []
    for name in SILVER_BASE_COLUMNS:
        if name == "duration":
            out.append(minutes_from_duration("duration").alias("duration"))
        elif name == "num_seasons":
            out.append(seasons_from_duration("duration").alias("num_seasons"))
        else:
            out.append(F.col(name))
    return bronze_df.select(*(extra or []), *out)


def pack_texts(df: DataFrame, texts: Sequence[str], lists: Sequence[str] = ()) -> DataFrame:
    """``df`` with text columns and lists of texts put together as one JSON text, ``packed_texts``.

    One long text takes much less room in a shuffle or a sort than many short
    columns.  The texts must be valid UTF-8; ``unpack_texts`` gives them back unchanged.
    """
    packed = F.to_json(F.array(*[F.array(c) for c in texts], *lists))
    return df.withColumn("packed_texts", packed).drop(*texts, *lists)


def unpack_texts(df: DataFrame, texts: Sequence[str], lists: Sequence[str] = ()) -> DataFrame:
    """``df`` with the columns that ``pack_texts`` put together, named in the same order."""
    options = {"mode": "FAILFAST", "maxStringLen": str(INT_MAX)}
    df = df.withColumn("packed_texts", F.from_json("packed_texts", "array<array<string>>", options))
    columns = {c: F.col("packed_texts")[i] for i, c in enumerate([*texts, *lists])}
    return df.withColumns(columns | {c: columns[c][0] for c in texts}).drop("packed_texts")


def explode_members(df: DataFrame, array_col: str, name: str) -> DataFrame:
    """One row per element of ``array_col``, the element first as ``name``.

    NULL or empty arrays give no row; an element listed twice gives two rows.
    The source array column is dropped, every other column is repeated.
    """
    rest = [c for c in df.columns if c != array_col]
    return df.select(F.explode(array_col).alias(name), *rest)


def silver_cast(base: DataFrame) -> DataFrame:
    """Silver cast layer: one row per cast credit (not sorted; see ``sorted_silver_cast``)."""
    return explode_members(base.select(*SILVER_BASE_COLUMNS), "cast", "cast_name")


def sorted_silver_cast(base: DataFrame) -> DataFrame:
    """The rows of ``silver_cast`` by name, with further columns as tie-breaks.

    The tie-break columns let the range partitioner split a very frequent
    name over several tasks instead of sending all its credits to one.  A title's texts
    are repeated for each credit, so they stay packed until the rows are in order.
    """
    texts = ["title", "description", "type", "rating"]
    lists = [c for c in LIST_FIELDS if c != "cast"]
    packed = pack_texts(base.select(*SILVER_BASE_COLUMNS), texts, lists)
    in_order = explode_members(packed, "cast", "cast_name").sort("cast_name", "show_id", "release_year", "packed_texts")
    return unpack_texts(in_order, texts, lists).select(*SILVER_CAST_COLUMNS)


def count_by_member(df: DataFrame, array_col: str, id_col: str, member: str, count_name: str = "count") -> DataFrame:
    """Distinct non-null ids per array element, as INT.

    Planned as partial aggregation on (member, id) before the shuffle, so a
    heavily repeated title or category collapses map-side.
    """
    pairs = df.select(F.explode(array_col).alias(member), F.col(id_col)).where(F.col(id_col).isNotNull())
    return pairs.groupBy(member).agg(count_to_int(F.count_distinct(id_col)).alias(count_name))


def gold_category_counts(base: DataFrame) -> DataFrame:
    """Gold: number of distinct titles in each category of ``listed_in``."""
    return count_by_member(base, "listed_in", "show_id", "category", "count")


def rank_by_count(counts: DataFrame, count_col: str = "count") -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a strictly larger count; tied rows share a rank.

    Instead of ordering all rows in one task, the rank is computed from the histogram of count
    values: there are at most about sqrt(2 * total) of them.  The result is joined back on the count.
    """
    hist = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.orderBy(F.desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(count_col, (F.lit(1) + F.coalesce(F.sum("_n").over(larger), F.lit(0))).cast("int").alias("rank"))
    return counts.join(ranks, count_col)


def category_counts_by_type(base: DataFrame) -> DataFrame:
    """Distinct titles per (category, coarse type group)."""
    pairs = base.select(
        F.explode("listed_in").alias("category"), type_group("type").alias("type_group"), F.col("show_id")
    ).where(F.col("show_id").isNotNull())
    return pairs.groupBy("category", "type_group").agg(count_to_int(F.count_distinct("show_id")).alias("count"))
