"""Days on which a project's daily number of stories moved to another level."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfunnel.functions.time import as_date


def split_levels(counts: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) place of each level of a series, whose total cost is the smallest possible.

    A level costs the squared differences from its mean plus a penalty, which
    grows with the series' length and with how much it jumps from one entry to
    the next.  The best split up to each place builds on the best ones before.
    A start that is already dearer than the best split, even without another
    penalty, can't win later and is dropped, so long series stay cheap.
    """
    values = np.asarray(counts, float)
    count, steps = len(values), np.diff(values)
    if not steps.any():
        return [(0, count - 1)] if count else []
    penalty = math.log(count) * float(np.mean(steps ** 2))
    values = values - values.mean()  # smaller sums, less rounding
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values ** 2))
    best, before = np.zeros(count + 1), np.zeros(count + 1, np.int64)
    starts = np.array([0])
    for end in range(1, count + 1):
        cost = best[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        at = int(np.argmin(cost))
        best[end], before[end] = cost[at] + penalty, starts[at]
        starts = np.append(starts[cost <= best[end] + 1e-9 * abs(best[end])], end)
    levels, end = [], count
    while end:
        levels.append((int(before[end]), end - 1))
        end = int(before[end])
    return levels[::-1]


def volume_change_points(stories: DataFrame, as_of=None) -> DataFrame:
    """(project_id, from_day, to_day, mean_stories): the levels of each project's daily number of processed stories.

    The series runs from a project's first day to the day before `as_of`, with
    zeros for days without stories; every from_day but the first is a change.
    Stories are counted by day first, so that a task only holds one row for
    each day of a project.
    """
    end = as_date(as_of)
    day = F.to_date("processed_date")
    days = stories.where(day < F.lit(end)).groupBy("project_id", day.alias("day")).agg(F.count_distinct("stories_id").alias("stories"))

    def split(table: pa.Table) -> pa.Table:
        numbers = np.array([d.toordinal() for d in table["day"].to_pylist()])
        first = int(numbers.min())
        series = np.zeros(end.toordinal() - first, np.int64)
        series[numbers - first] = table["stories"].to_numpy()
        levels = split_levels(series)
        date = lambda i: dt.date.fromordinal(first + i)
        return pa.table({"project_id": pa.array([table["project_id"][0].as_py()] * len(levels), pa.int64()),
                         "from_day": pa.array([date(a) for a, _ in levels], pa.date32()), "to_day": pa.array([date(b) for _, b in levels], pa.date32()),
                         "mean_stories": pa.array([float(series[a:b + 1].mean()) for a, b in levels], pa.float64())})

    return days.groupBy("project_id").applyInArrow(split, "project_id long, from_day date, to_day date, mean_stories double")
