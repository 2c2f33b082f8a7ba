"""Bursts of coverage on odd rows, and how often the articles are shuffled before they are stored."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from newsfunnel import jobs
from newsfunnel.operators import monitoring
from tests.test_plans import plan


def test_bursts_of_odd_rows(spark):
    # Made-up articles with NULLs and exact repeats; several come on one day, from one outlet, or exactly seven days apart.
    pick, start = random.Random(3), dt.datetime(2024, 1, 1, 23)
    articles = [(i if i % 9 else None, pick.choice([None, 1, 2, 3, 4]), pick.choice([None, "a", "A", "b"]),
                 pick.choice([None, *(start + dt.timedelta(hours=h) for h in (0, 2, 168, 170, 171, 500, 669, 1000, 1168))])) for i in range(60)] * 2
    events = [(1, 10), (2, None), (3, 10), (5, 10)]
    dated = defaultdict(set)
    for i, event, outlet, at in articles:
        if event is not None and at is not None:
            dated[event].add((at, i, outlet))
    expected = Counter()
    for event, project in events:
        bursts = []
        for row in sorted(dated[event], key=lambda r: r[0]):
            if not bursts or row[0] - bursts[-1][-1][0] > dt.timedelta(days=7):
                bursts.append([])
            bursts[-1].append(row)
        for n, rows in enumerate(bursts, 1):
            expected[event, project, n, rows[0][0], rows[-1][0], len({i for _, i, _ in rows} - {None}), len({o for *_, o in rows} - {None})] += 1
    frames = (spark.createDataFrame(events, "id long, project_id long"),
              spark.createDataFrame(articles, "id long, article_event_id long, media_name string, publish_date timestamp_ntz"))
    assert max(n for _, _, n, *_ in expected) > 1
    assert Counter(map(tuple, monitoring.coverage_bursts(*frames).collect())) == expected
    assert monitoring.coverage_bursts(frames[0], frames[1].limit(0)).count() == 0


def test_articles_are_shuffled_once_before_they_are_stored(spark, sf0001, monkeypatch):
    plans = []
    monkeypatch.setattr(monitoring, "stored", lambda df, name, keep=monitoring.stored: plans.append(plan(df)) or keep(df, name))
    jobs.coverage_bursts(spark, sf0001)
    assert [text.count("Arguments: hashpartitioning") for text in plans] == [1]
