"""Level shifts against a search over every division, in exact fractions; all series are made up for the tests."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np

from waitlens.operators.levels import level_starts, wait_level_shifts


def cheapest_division(values: list[Fraction], shortest: int) -> list[int]:
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1))
    best = None
    for count in range(n // shortest):
        for cuts in combinations(range(1, n), count):
            edges = [0, *cuts, n]
            if min(b - a for a, b in zip(edges, edges[1:])) < shortest:
                continue
            levels = [values[a:b] for a, b in zip(edges, edges[1:])]
            spread = sum(sum((v - sum(level) / len(level)) ** 2 for v in level) for level in levels)
            cost = spread + Fraction(3 * math.log(n)) * noise * count
            if best is None or (cost, count, cuts) < best:
                best = (cost, count, cuts)
    return list(best[2])


def test_divisions_match_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(150):
        n = rng.randrange(6, 15)
        levels = [Fraction(rng.choice([2, 2, 3, 5])) for _ in range(4)]
        values = [levels[i * 4 // n] + Fraction(rng.choice([0, 0, 1, -1]), rng.choice([4, 10])) for i in range(n)]
        expected = cheapest_division(values, 3)
        assert level_starts(np.array([float(v) for v in values]), 3) == expected
        assert level_starts(np.array([float(v) * 37.5 for v in values]), 3) == expected


def test_constant_and_short_series_have_no_shift():
    assert level_starts(np.full(60, 2.1), 12) == [] and level_starts(np.array([1.0] * 11 + [9.0] * 12), 12) == []


def test_shifts_of_hospitals(spark):
    months = [f"{2020 + i // 12}{i % 12 + 1:02d}" for i in range(30)]
    rows = [("a", m, "WT_PHYS_ASSESS", 2.0 if i < 14 else 4.0) for i, m in enumerate(months) if i != 3]
    rows += [("a", months[3], "WT_PHYS_ASSESS", None), ("b", months[0], "WT_PHYS_ASSESS", 1.0), ("a", months[0], "LOS_ADMITTED", 70.0)]
    fact = spark.createDataFrame(rows, "hospital_key string, reporting_period string, indicator_code string, avg_hours double").repartition(3)
    assert [tuple(r) for r in wait_level_shifts(fact).collect()] == [("a", months[14], 2.0, 4.0)]
    assert wait_level_shifts(fact.limit(0)).isEmpty()
