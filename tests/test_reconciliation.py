"""Mismatches between posted stories and stored articles, on odd rows, and how often the stories are read for them."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from newsfunnel import jobs
from newsfunnel.operators import matching
from tests.test_plans import plan, scans


def mismatches(stories, links, articles) -> Counter:
    """The same list in plain Python: NULL never equals anything, and an id may stand for several different rows."""
    own = {(s, p, at is not None) for s, p, at in stories}
    known = set(articles)
    found = []
    for s, a in {(s, a) for a, s in links if s is not None}:
        for project, posted in [(p, x) for i, p, x in own if i == s] or [(None, None)]:
            found += [(s, a, project, posted, other) for other in [p for i, p in known if i == a and a is not None] or [None]]
    whole = [f for f in found if f[2] is not None and f[4] is not None]
    per_story, stored = Counter(f[0] for f in whole), {f[1] for f in whole}
    rows = [("not_stored", s, None, p) for s, p, posted in own if posted and s not in per_story]
    for a, p in known:
        if a not in stored:
            rows += [("no_story", s, a, q if q is not None else p)
                     for s, i, q, _, other in found if i == a and a is not None and other is not None] or [("no_story", None, a, p)]
    rows += [("no_article", s, a, p) for s, a, p, _, other in found if other is None]
    for s, a, p, posted, other in whole:
        rows += [(name, s, a, p) for name, holds in (("not_posted", not posted), ("other_project", p != other), ("stored_twice", per_story[s] > 1)) if holds]
    return Counter(rows)


def test_every_mismatch_of_odd_rows(spark):
    # Made-up rows with NULLs, exact repeats, and ids that come with different projects or posting times.
    pick, at = random.Random(5), dt.datetime(2024, 1, 5)
    some = lambda n: pick.choice([None, *range(n)])
    stories = [(some(60), some(3), pick.choice([None, at])) for _ in range(70)] * 2
    articles = [(some(60), some(3)) for _ in range(60)] * 2
    links = [(some(70), some(70)) for _ in range(90)] * 2
    frames = (spark.createDataFrame(stories, "stories_id long, project_id long, posted_date timestamp_ntz"),
              spark.createDataFrame(links, "article_id long, stories_id long"), spark.createDataFrame(articles, "id long, project_id long"))
    expected = mismatches(stories, links, articles)
    assert {name for name, *_ in expected} == {"not_stored", "no_story", "no_article", "not_posted", "other_project", "stored_twice"}
    assert Counter(map(tuple, matching.delivery_reconciliation(*frames).collect())) == expected
    assert matching.delivery_reconciliation(*(f.limit(0) for f in frames)).count() == 0


def test_stories_are_read_and_shuffled_once(spark, sf0001, monkeypatch):
    plans = []
    monkeypatch.setattr(matching, "stored", lambda df, name, keep=matching.stored: plans.append(plan(df)) or keep(df, name))
    assert scans(plan(jobs.delivery_reconciliation(spark, sf0001)), "stories") == 0
    assert sum(scans(text, "stories") for text in plans) == 1


def test_a_story_with_very_many_copies_is_divided(spark, monkeypatch):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before, joins = {k: spark.conf.get(k, None) for k in settings}, {}

    def watched(df, name, keep=matching.stored):
        df.collect()
        joins[name] = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        return keep(df, name)

    monkeypatch.setattr(matching, "stored", watched)
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        ids = spark.range(0, 40_000, 1, 12).selectExpr("if(id % 4 = 0, 7, id) as id")  # made-up ids, a quarter of them the same
        found = matching.delivery_reconciliation(
            ids.selectExpr("id as stories_id", "1L as project_id", "timestamp_ntz'2024-01-05 00:00:00' as posted_date"),
            ids.where("id < 100").selectExpr("id as article_id", "id as stories_id"), ids.where("id < 100").selectExpr("id", "1L as project_id"))
        assert found.where("issue = 'not_stored'").count() == found.count() == ids.distinct().where("id >= 100").count()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    assert "skew=true" in joins["linked_or_posted"]
