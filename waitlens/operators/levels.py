"""Lasting changes of level in a hospital's wait, by exact search over all divisions of its series."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waitlens.operators.model import phys_rows

PENALTY = 3.0


def level_starts(values: np.ndarray, shortest: int, penalty: float = PENALTY) -> list[int]:
    """Where new levels begin in the cheapest division of a series into levels of at least `shortest` values.

    A division costs the squared distances of all values from their level's mean and,
    for each cut, `penalty` * ln(n) times the noise, half the mean squared difference of
    neighbours. Equal costs go to fewer cuts, then to earlier ones.

    `rest[i]` is the least cost of the values from i on with a given number of cuts. It is
    found for no cut, one cut and so on from the costs of all possible levels.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    steps = np.diff(values)
    noise = float(steps @ steps) / (2 * (n - 1))
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    first, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    size = np.maximum(end - first, 1)
    level = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / size
    level = np.where(end - first >= shortest, np.maximum(level, 0.0), np.inf)
    equal = 1e-9 * float(squares[-1])  # costs closer than this differ by rounding alone
    rest = level[:, n]
    best, cuts = float(rest[0]), []
    next_start: list[np.ndarray] = []
    for count in range(1, n // shortest):
        options = level + rest[None, :]
        rest = options.min(axis=1)
        next_start.append((options <= rest[:, None] + equal).argmax(axis=1))
        cost = float(rest[0]) + count * penalty * math.log(n) * noise
        if cost < best - equal:
            best, cuts, at = cost, [], 0
            for starts in reversed(next_start):
                at = int(starts[at])
                cuts.append(at)
    return cuts


def wait_level_shifts(fact: DataFrame, shortest: int = 12) -> DataFrame:
    """A row per cut in a hospital's wait to physician: its month and the means of the levels before and after.

    A hospital's series has one value per month at most, so a group is as long as the calendar.
    """

    def shifts(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("reporting_period")
        values = rows.column("avg_hours").to_numpy()
        starts = level_starts(values, shortest)
        edges = [0, *starts, len(values)]
        means = [float(values[a:b].mean()) for a, b in zip(edges, edges[1:])]
        found = rows.take(pa.array(starts, pa.int64()))
        columns = [found.column("hospital_key"), found.column("reporting_period"), pa.array(means[:-1], pa.float64()), pa.array(means[1:], pa.float64())]
        return pa.table(columns, names=["hospital_key", "shift_period", "level_before", "level_after"])

    series = phys_rows(fact).where("avg_hours is not null").select("hospital_key", "reporting_period", "avg_hours")
    schema = "hospital_key string, shift_period string, level_before double, level_after double"
    return series.groupBy("hospital_key").applyInArrow(shifts, schema)
