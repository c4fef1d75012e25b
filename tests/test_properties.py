"""Property checks: list parsing against a plain-Python rule, streak rules against literal models."""

from __future__ import annotations

import random
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from catalog_refinery.functions.parsing import parse_list
from catalog_refinery.operators.streaks import longest_runs, streak_keys

LIST_TEXT = st.text(alphabet=st.sampled_from(list("ab ,\tö")), max_size=12)


def _python_list(text):
    if text is None:
        return None
    return [p.strip(" ") for p in text.split(",") if p.strip(" ") != ""]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), LIST_TEXT), min_size=1, max_size=200))
def test_parse_list_matches_split_and_trim(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r[0]: r[1] for r in spark.createDataFrame(rows, "i int, t string").select("i", parse_list("t")).collect()}
    for i, t in rows:
        assert got[i] == _python_list(t), repr(t)
        if got[i]:
            assert all(x and x[0] != " " and x[-1] != " " for x in got[i])


def _as_written(years):
    """The literal rule: number rows by year (NULLs first), group on year - number, any group of >= 3 rows."""
    ordered = sorted(years, key=lambda y: (y is not None, y if y is not None else 0))
    runs = [None if y is None else y - (i + 1) for i, y in enumerate(ordered)]
    counts = {}
    for r in runs:
        counts[r] = counts.get(r, 0) + 1
    return any(c >= 3 for c in counts.values())


def _as_described(years):
    s = {y for y in years if y is not None}
    return any(y + 1 in s and y + 2 in s for y in s)


def _longest(years):
    s = sorted({y for y in years if y is not None})
    if not s:
        return None
    best = (0, None)
    for _, grp in groupby(enumerate(s), key=lambda t: t[1] - t[0]):
        g = [y for _, y in grp]
        if len(g) > best[0]:
            best = (len(g), g[0])
    return best


def test_streak_rules_against_literal_models(spark):
    rng = random.Random(11)
    rows = []
    for k in range(300):
        n = rng.randint(1, 9)
        base = rng.randint(1990, 2000)
        for _ in range(n):
            y = None if rng.random() < 0.12 else base + rng.randint(0, 5)
            rows.append((f"name{k}", y))
    # One very frequent name with many repeated years.
    rows += [("hot", 2000 + (i % 4)) for i in range(500)]
    df = spark.createDataFrame(rows, "cast_name string, release_year int")
    by_name = {}
    for n, y in rows:
        by_name.setdefault(n, []).append(y)
    written = {r[0] for r in streak_keys(df, "cast_name", "release_year", 3, distinct_periods_only=False).collect()}
    described = {r[0] for r in streak_keys(df, "cast_name", "release_year", 3).collect()}
    assert written == {n for n, ys in by_name.items() if _as_written(ys)}
    assert described == {n for n, ys in by_name.items() if _as_described(ys)}
    shuffled = spark.createDataFrame(rows[::-1] + rows[:50], "cast_name string, release_year int")
    assert {r[0] for r in streak_keys(shuffled, "cast_name", "release_year", 3).collect()} == described
    longest = {r[0]: (r[1], r[2]) for r in longest_runs(df, "cast_name", "release_year").collect()}
    assert longest == {n: _longest(ys) for n, ys in by_name.items() if _longest(ys)}
