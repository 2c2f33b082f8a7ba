"""Levels of daily volumes against a search of all splits."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from newsfunnel import jobs
from newsfunnel.operators.levels import split_levels, volume_change_points


def cost_of(series: np.ndarray, levels: list[tuple[int, int]]) -> float:
    penalty = math.log(len(series)) * np.mean(np.diff(series) ** 2)
    return sum(((series[a:b + 1] - series[a:b + 1].mean()) ** 2).sum() + penalty for a, b in levels)


def least_cost(series: np.ndarray) -> float:
    """The cost of the best split, found by trying every one."""
    count = len(series)
    return min(cost_of(series, [(a, b - 1) for a, b in zip([0, *cuts], [*cuts, count], strict=True)])
               for mask in range(1 << (count - 1)) for cuts in [[i + 1 for i in range(count - 1) if mask >> i & 1]])


@pytest.mark.parametrize("seed", range(12))
def test_no_other_split_is_cheaper(seed):
    rng = np.random.default_rng(seed)
    series = np.concatenate([rng.poisson(level, 4) for level in rng.integers(0, 60, 3)]).astype(float)
    levels = split_levels(series)
    assert [a for a, _ in levels] == [0, *(b + 1 for _, b in levels[:-1])] and levels[-1][1] == len(series) - 1
    assert math.isclose(cost_of(series, levels), least_cost(series), rel_tol=1e-9) or not np.diff(series).any()


def test_constant_and_single_day_series_are_one_level():
    assert split_levels(np.array([7])) == [(0, 0)] and split_levels(np.full(50, 3)) == [(0, 49)]


def test_levels_of_projects(spark):
    day = lambda i: dt.datetime(2024, 1, 1) + dt.timedelta(days=i, hours=5)
    rows = [(1000 * i + k, 1, day(i)) for i in range(20) for k in range(40 if i < 12 else 3 + i % 2)]
    rows += [(90001, 2, day(18)), (90001, 2, day(18)), (90002, 2, None), (90003, 2, day(25)), (90004, 3, day(25))]
    stories = spark.createDataFrame(rows, "stories_id long, project_id long, processed_date timestamp_ntz")
    found = volume_change_points(stories, dt.date(2024, 1, 21)).orderBy("project_id", "from_day").collect()
    date = lambda i: day(i).date()
    assert [tuple(r) for r in found] == [(1, date(0), date(11), 40.0), (1, date(12), date(19), 3.5),
                                         (2, date(18), date(19), 0.5)]


def test_levels_cover_every_day(spark, sf001):
    rows = jobs.volume_change_points(spark, sf001).orderBy("project_id", "from_day").collect()
    for a, b in zip(rows, rows[1:], strict=False):
        assert a.to_day + dt.timedelta(days=1) == b.from_day if a.project_id == b.project_id else a.to_day == dt.date(2024, 1, 30)
