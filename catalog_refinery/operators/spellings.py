"""Names that differ by a few letters: an exact edit-distance join without comparing all pairs.

Up to a fifth of the longer name's letters may differ.  Two names so many edits apart agree once
that many letters are left out of each, so names meet in an ordinary join on what remains of
them: nearly all that meet are alike, also where thousands share a first name.

Longer names would leave too many remainders.  They are cut into so few pieces that one must hold
at most one of the edits.  This piece then turns up in the other name with at most one edit: at
its start for the first piece, at its end for the last one, anywhere for others.  The distance
decides about each match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_refinery.operators.people import name_key

#: One letter in so many may differ.
LETTERS_PER_EDIT = 5
#: Names with more edits than this are cut into pieces.
WHOLE_EDITS = 3


def _pieces(length: int) -> list[tuple[str, int, int]]:
    """Place, start and end of the pieces of a long name; shorter names have none."""
    edits = length // LETTERS_PER_EDIT
    if edits <= WHOLE_EDITS:
        return []
    n = edits // 2 + 1
    places = ["first", *["inner"] * (n - 2), "last"]
    return [(place, length * i // n, length * (i + 1) // n) for i, place in enumerate(places)]


def _remainders(name: str) -> set[str]:
    """What stays of a name without up to a fifth of its letters; nothing for long names."""
    edits = len(name) // LETTERS_PER_EDIT
    if edits > WHOLE_EDITS:
        return set()
    return {"".join(kept) for n in range(edits + 1) for kept in combinations(name, len(name) - n)}


def _shortened(text: str) -> Iterator[str]:
    return (text[:i] + text[i + 1 :] for i in range(len(text)))


def _piece_keys(name: str) -> list[str]:
    """The name's own pieces, complete (``=``) and with one letter left out (``-``)."""
    found = set()
    for place, start, end in _pieces(len(name)):
        piece = name[start:end]
        found.add(f"{place}={piece}")
        found.update(f"{place}-{s}" for s in _shortened(piece))
    return list(found)


def _parts(name: str, place: str, size: int) -> list[str]:
    """What a piece of ``size`` letters at this place of another name can match."""
    if size > len(name) or size < 1:
        return []
    if place == "inner":
        return [name[i : i + size] for i in range(len(name) - size + 1)]
    return [name[:size] if place == "first" else name[-size:]]


def _search_keys(name: str) -> list[str]:
    """The keys under which pieces of equally long or longer names within reach are found."""
    longest = len(name) * LETTERS_PER_EDIT // (LETTERS_PER_EDIT - 1)
    sizes = {(place, end - start) for n in range(len(name), longest + 1) for place, start, end in _pieces(n)}
    found = set()
    for place, size in sizes:
        found.update(f"{place}={s}" for part in _parts(name, place, size + 1) for s in _shortened(part))
        found.update(f"{place}-{s}" for part in _parts(name, place, size) for s in _shortened(part))
        found.update(f"{place}-{part}" for part in _parts(name, place, size - 1))
    return list(found)


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names (``name``, ``titles``) at most a fifth of the longer one's letters apart.

    Names are compared as they are, blanks included; those under five letters are in no pair.
    """

    def keyed(keys: Callable[[str], Iterable[str]], least: int) -> DataFrame:
        @F.pandas_udf("array<string>")
        def found(texts: pd.Series) -> pd.Series:
            return texts.map(lambda name: list(keys(name)))

        hashes = F.transform(found("name"), lambda k: F.xxhash64(k))
        return names.where(F.length("name") >= least).select(F.explode(hashes).alias("key"), "name", "titles")

    def meeting(longer: DataFrame, shorter: DataFrame, once: Column) -> DataFrame:
        pairs = longer.toDF("key", "name_a", "titles_a").join(shorter.toDF("key", "name_b", "titles_b"), "key")
        near = edits * LETTERS_PER_EDIT <= F.greatest(F.length("name_a"), F.length("name_b"))
        return pairs.where(once & near).select("name_a", "name_b", "titles_a", "titles_b")

    edits, in_order = F.levenshtein("name_a", "name_b"), F.col("name_a") < F.col("name_b")
    whole = keyed(_remainders, LETTERS_PER_EDIT - 1)
    sides = [("name_a", "name_b"), ("name_b", "name_a"), ("titles_a", "titles_b"), ("titles_b", "titles_a")]
    from_length = (WHOLE_EDITS + 1) * LETTERS_PER_EDIT
    long = meeting(keyed(_piece_keys, from_length), keyed(_search_keys, from_length - WHOLE_EDITS - 1), F.col("name_a") != F.col("name_b"))
    turned = long.select(*[F.when(in_order, F.col(x)).otherwise(F.col(y)).alias(x) for x, y in sides])
    close = meeting(whole, whole, in_order).union(turned).distinct()
    return close.select("name_a", "name_b", edits.alias("edits"), "titles_a", "titles_b")


def cast_spellings(titles: DataFrame) -> DataFrame:
    """Each cast name in its plain form (see ``name_key``) and the number of titles that list it."""
    listed = titles.select("show_id", F.explode(F.array_distinct("cast")).alias("cast_name"))
    plain = listed.select("show_id", name_key("cast_name").alias("name")).distinct()
    return plain.groupBy("name").agg(F.count(F.lit(1)).alias("titles"))
