"""Column-level parsing helpers (pure ``Column -> Column`` functions)."""

from catalog_refinery.functions.parsing import (
    long_date,
    minutes_from_duration,
    parse_list,
    seasons_from_duration,
    strict_int,
    type_group,
    utc_date,
    words,
)

__all__ = [
    "long_date",
    "minutes_from_duration",
    "parse_list",
    "seasons_from_duration",
    "strict_int",
    "type_group",
    "utc_date",
    "words",
]
