"""Close spellings equal a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from catalog_refinery.jobs import catalogue as jobs
from catalog_refinery.operators import spellings
from conftest import data_dir, rows_of_spark


def _all_pairs(names):
    a, b = (names.select(*[F.col(c).alias(f"{c}_{side}") for c in ("name", "titles")]) for side in "ab")
    edits = F.levenshtein("name_a", "name_b")
    near = edits * 5 <= F.greatest(F.length("name_a"), F.length("name_b"))
    pairs = a.crossJoin(b).where((F.col("name_a") < F.col("name_b")) & near)
    return pairs.select("name_a", "name_b", edits.alias("edits"), "titles_a", "titles_b")


def test_misspelt_names(spark):
    """Names made up for the test, of 1 to 60 letters, each with up to a quarter of its letters changed."""
    rng = random.Random(5)
    names = {"", "a", "ab", "abcd", "abcde", "abcdx", "bcde", "\U0001f600bcde", "aaaaa", "aaaaaa", "a" * 40, "a" * 48}
    for length in [*range(1, 41), 60] * 3:
        name = [rng.choice("abcé ") for _ in range(length)]
        names.add("".join(name))
        for _ in range(4):
            other = list(name)
            for _ in range(rng.randint(1, length // 4 + 1)):
                at = rng.randrange(len(other) + 1)
                other[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
            names.add("".join(other))
    table = spark.createDataFrame([(n, len(n)) for n in sorted(names)] + [(None, 1)], "name string, titles long")
    found, expected = rows_of_spark(spellings.similar_names(table)), rows_of_spark(_all_pairs(table))
    assert len(expected) > 300 and found == expected


def test_a_common_first_name_brings_few_pairs_together(spark):
    """Names made up for the test: 1,500 people called Marina, whose last names differ."""
    rng = random.Random(6)
    names = sorted({"marina " + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(1500)})
    compared = spark.sparkContext.accumulator(0)
    distance = F.levenshtein

    def counted(a, b):
        @F.udf("int")
        def one(n):
            compared.add(1)
            return n

        return one(distance(a, b))

    table = spark.createDataFrame([(n, 1) for n in names], "name string, titles long")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(F, "levenshtein", counted)
        found = spellings.similar_names(table).collect()
    assert compared.value < 50_000 and all(r.edits <= 2 for r in found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cast_names(spark, folder):
    names = spellings.cast_spellings(jobs._current(spark, data_dir(folder))).checkpoint()
    expected = rows_of_spark(_all_pairs(names))
    assert expected and rows_of_spark(jobs.similar_cast_names(spark, data_dir(folder))) == expected
