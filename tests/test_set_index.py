"""The subset index finds the same closest sets as a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bramble.operators.set_index import closest_sets


def _closest(sets, n, score, sign):
    return sorted((a, rank, b, sign * s) for a, x in sets.items() for rank, (s, b) in enumerate(
        sorted((sign * score(len(x & y), len(x), len(y)), b) for b, y in sets.items() if b != a)[:n], start=1))


@pytest.mark.parametrize("longest", [10, 3, 0])
def test_equals_all_pairs(spark, longest):
    rng = random.Random(5)
    sets = {i: {"common"} | set(rng.sample("abcdefgh", rng.randrange(6))) for i in range(150)}
    sets |= {i: set() for i in range(150, 156)} | {i: {"a", "b"} for i in range(156, 170)} | {170: {"alone"}}
    df = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "id long, members array<string>")
    differing = closest_sets(df, 3, lambda shared, a, b: a + b - 2 * shared, False, longest)
    assert sorted(map(tuple, differing.collect())) == _closest(sets, 3, lambda d, a, b: a + b - 2 * d, 1)
    shared = closest_sets(df, 2, lambda shared, a, b: shared, True, longest)
    assert sorted(map(tuple, shared.collect())) == _closest(sets, 2, lambda d, a, b: d, -1)


def test_empty_and_single(spark):
    for rows in ([], [(1, ["a"])]):
        df = spark.createDataFrame(rows, "id long, members array<string>")
        assert closest_sets(df, 1, lambda shared, a, b: shared, True).count() == 0
