"""Parsing rules for the raw catalogue text fields.

Every helper returns a Spark ``Column`` built from built-in expressions, so the
rules run inside whole-stage code generation (or, for the higher-order array
functions, in the JVM interpreter) and never in a Python worker.  The rules do
not depend on the session's ANSI setting: dirty text yields NULL through
``try_*`` functions, and only an out-of-range narrowing raises on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strictly written integer: optional sign, ASCII digits, nothing else.
_STRICT_INT = r"^[+-]?[0-9]+\z"

# "<Month> <d or dd>, <yyyy>": the only shape the long-form date rule accepts.
_LONG_DATE_SHAPE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z"
_LONG_DATE_FORMAT = "MMMM d, yyyy"

# Integer text as the duration rule reads it: surrounding white space, an
# optional sign, digits and an optional discarded decimal fraction.
_LENIENT_INT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*\z"

# Duration unit suffixes (case-sensitive, anchored at the very end of the text).
_MINUTES_SUFFIX = r" min\z"
_SEASONS_SUFFIX = r" [Ss]easons*\z"

INT_MAX = 2**31 - 1
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_list(c: Column | str, sep: str = ",") -> Column:
    """Delimited text -> array of trimmed, non-empty pieces.

    Splits at every ``sep`` (taken literally), strips U+0020 spaces at both
    ends of each piece (tabs and other characters are kept) and drops empty
    pieces.  Order, case and duplicates are kept; NULL stays NULL and text
    made only of separators and spaces gives an empty array.

    A one-character separator splits without a regular expression, and the
    per-piece trim runs as a higher-order function in the JVM; measured on
    the catalogue this is about twice as fast as rewriting the spaces around
    separators with regular expressions first.
    """
    pieces = F.split(_col(c), "\\Q" + sep + "\\E")
    trimmed = F.transform(pieces, lambda x: F.trim(x))
    return F.filter(trimmed, lambda x: x != F.lit(""))


def long_date(c: Column | str, trim: bool = False) -> Column:
    """Parse text like ``March 5, 2020`` into a DATE, NULL when it does not fit.

    Accepted: a full English month name in any case, one space, a one- or
    two-digit day, a comma, one space and a four-digit year naming a real day.
    With ``trim=True`` white space at both ends is removed first.
    """
    text = _col(c)
    if trim:
        text = F.regexp_replace(text, r"^\s+|\s+\z", "")
    return F.when(text.rlike(_LONG_DATE_SHAPE), F.try_to_date(text, _LONG_DATE_FORMAT))


def strict_int(c: Column | str) -> Column:
    """Text -> INT when it is an optionally signed decimal integer fitting 32 bits, else NULL."""
    text = _col(c)
    return F.when(text.rlike(_STRICT_INT), text.try_cast("int"))


def is_malformed_year(c: Column | str) -> Column:
    """True when a raw release year is present but not a strict 32-bit integer."""
    text = _col(c)
    return text.isNotNull() & strict_int(text).isNull()


def lenient_int(c: Column | str) -> Column:
    """Read integer text the way the duration rule does (fraction dropped), NULL otherwise."""
    return F.regexp_extract(_col(c), _LENIENT_INT, 1).try_cast("int")


def to_smallint_or_fail(c: Column, what: str) -> Column:
    """Narrow INT to SMALLINT; a value outside SMALLINT range fails the job."""
    return (
        F.when(c.isNull(), F.lit(None).cast("smallint"))
        .when(c.between(SMALLINT_MIN, SMALLINT_MAX), c.cast("smallint"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what} value out of SMALLINT range: "), c.cast("string"))).cast(
                "smallint"
            )
        )
    )


def count_to_int(c: Column) -> Column:
    """Narrow a count to INT; one beyond INT range fails the job."""
    return F.when(c <= INT_MAX, c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("count out of INT range: "), c.cast("string"))).cast("int")
    )


def _unit_value(c: Column | str, suffix: str, what: str) -> Column:
    text = _col(c)
    guarded = F.when(text.rlike("[0-9]" + suffix), lenient_int(F.regexp_replace(text, suffix, "")))
    return to_smallint_or_fail(guarded, what)


def minutes_from_duration(c: Column | str) -> Column:
    """``'90 min'`` -> 90 (SMALLINT); any other text -> NULL."""
    return _unit_value(c, _MINUTES_SUFFIX, "duration")


def seasons_from_duration(c: Column | str) -> Column:
    """``'2 Seasons'`` / ``'1 season'`` -> season count (SMALLINT); any other text -> NULL."""
    return _unit_value(c, _SEASONS_SUFFIX, "num_seasons")


def type_group(c: Column | str) -> Column:
    """Coarse title kind: 'Movie', 'TV Show' or 'other' from loosely written type text."""
    norm = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+\z", ""))
    return F.when(norm == "movie", F.lit("Movie")).when(norm == "tv show", F.lit("TV Show")).otherwise(F.lit("other"))


def utc_date(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def words(c: Column | str) -> Column:
    """Lower-cased words of a text: maximal runs of Unicode letters and digits."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(r"[\p{L}\p{Nd}]+"), 0), lambda word: F.lower(word))
