"""Events that report the same news, and calibrated scores, against brute-force versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from newsfunnel import schemas
from newsfunnel.operators import calibration, incidents

START = dt.datetime(2024, 1, 1, 20)


def hours(n):
    return None if n is None else START + dt.timedelta(hours=n)


def article_rows(rows):
    """Rows of (id, event, title, published after START, stored after START, outlet)."""
    return [(i, 9, title, "media-cloud", "u", outlet, event, hours(published), hours(created))
            for i, event, title, published, created, outlet in rows]


def brute_groups(events: dict, articles: list) -> dict:
    """{event: smallest event that it is connected with}, from all pairs of articles; `events` maps to areas."""
    root = {e: e for e in events}
    for _ in events:
        for a in articles:
            for b in articles:
                if a[6] in events and b[6] in events and events[a[6]] == events[b[6]] and a[2] and a[2] == b[2] and None not in (a[7], b[7]) \
                        and abs(a[7] - b[7]) <= dt.timedelta(hours=24):
                    root[a[6]] = root[b[6]] = min(root[a[6]], root[b[6]])
    return root


def test_titles_connect_events_up_to_a_day_apart(spark):
    articles = article_rows([
        (1, 1, "Flood in  town", 0, 0, "A"), (2, 2, "FLOOD-in_town", 24, 1, "B"),        # exactly a day apart
        (3, 3, "flood in town", 48.001, 2, "A"),                                         # just over a day after the last
        (4, 3, "other", 5, 2, "A"), (5, 4, "other", 5, 2, None),                         # another title of event 3
        (6, 5, None, 5, 2, "A"), (7, 6, None, 5, 2, "A"), (8, 5, "--", 5, 2, "A"), (9, 6, "_", 5, 2, "A"),
        (10, 7, "flood in town", None, 2, "A"), (11, 8, "flood in town", 1, 2, "A"),     # undated; another project
        (12, 99, "flood in town", 30, 2, "A"), (13, None, "flood in town", 30, 2, "A"),  # no such event
    ])
    events = [(1, 1, True), (2, 1, None), (3, 1, True), (4, 1, False), (5, 1, None), (6, 1, False), (7, 1, True), (8, 2, True), (10, 1, None)]
    found = incidents.duplicate_events(
        spark.createDataFrame(events, "id long, project_id long, is_relevant boolean"),
        spark.createDataFrame(articles + articles[:3], schemas.ARTICLES))
    alone = [(i, p, v, i, 1, v, False) for i, p, v in events if i > 4]
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, True, 1, 2, True, False), (2, 1, None, 1, 2, True, False),
        (3, 1, True, 3, 2, None, True), (4, 1, False, 3, 2, None, True), *alone]


@pytest.mark.parametrize("seed", range(3))
def test_groups_equal_a_search_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    events = {i: rng.choice(["MX", "AR", None]) for i in range(40)}
    rows = article_rows([(i, rng.randrange(45), rng.choice("ABCDEFGH"), rng.choice([None, *range(0, 900, 6)]), 0, "A") for i in range(110)])
    found = incidents.same_news(spark.createDataFrame(list(events.items()), "id long, country string"),
                                spark.createDataFrame(rows, schemas.ARTICLES), "country")
    roots = brute_groups(events, rows)
    shared = {i: r for i, r in roots.items() if list(roots.values()).count(r) > 1}
    assert shared and dict(map(tuple, found.collect())) == shared


def test_incidents_count_once_in_their_first_month(spark):
    articles = article_rows([(1, 1, "x", 0, 24 * 40, "A"), (2, 2, "x", 3, 1, "B"), (3, 2, "y", 3, 24 * 40, None),
                             (4, 3, "x", 3, 1, "A"), (5, 4, "z", 3, None, "A"), (6, 5, "x", 3, 1, "A"), (7, 6, "x", 3, 1, "A")])
    events = [(1, 1, True), (2, 2, True), (3, 3, True), (4, 1, True), (5, 1, False), (6, 77, True), (8, 1, True)]
    catalog = [(1, "MX"), (2, "MX"), (3, None)]
    found = incidents.monthly_incidents_by_country(
        spark.createDataFrame(events, "id long, project_id long, is_relevant boolean"),
        spark.createDataFrame(articles + articles[:2], schemas.ARTICLES), spark.createDataFrame(catalog, "id long, country string"))
    month = dt.date(2024, 1, 1)
    assert sorted(map(tuple, found.collect()), key=str) == [("MX", month, 1, 2, 3, 2), (None, month, 1, 1, 1, 1)]


def test_tables_without_rows(spark):
    events = spark.createDataFrame([], "id long, project_id long, is_relevant boolean")
    articles = spark.createDataFrame([], schemas.ARTICLES)
    assert incidents.duplicate_events(events, articles).count() == 0
    assert incidents.monthly_incidents_by_country(events, articles, spark.createDataFrame([], "id long, country string")).count() == 0


def rising_fit(points):
    """The least-squares rising fit at each point: the greatest start's least mean."""
    mean = lambda a, b: Fraction(sum(p[2] for p in points[a:b + 1]), sum(p[1] for p in points[a:b + 1]))
    return [max(min(mean(a, b) for b in range(i, len(points))) for a in range(i + 1)) for i in range(len(points))]


@pytest.mark.parametrize("seed", range(20))
def test_pooling_in_parts_gives_the_rising_fit(seed):
    rng = random.Random(seed)
    points = []
    for score in range(rng.randint(1, 25)):
        stories = rng.randint(1, 4)
        points.append((float(score), stories, sum(rng.random() < score / 25 for _ in range(stories))))
    cut = rng.randint(0, len(points))
    steps = calibration.pool(calibration.pool(points[:cut]) + calibration.pool(points[cut:]))
    value = lambda score: [Fraction(good, stories) for low, stories, good in steps if low <= score][-1]
    assert [value(p[0]) for p in points] == rising_fit(points)
    assert steps == calibration.pool(points)


def test_scores_between_and_outside_judged_ones(spark):
    # Made-up scores: model 7 serves two projects, model 8 has no verdicts, project 4 has no model, project 5 isn't in the catalog.
    scores = {1: (1, 0.2), 2: (2, 0.4), 3: (1, 0.4), 4: (2, 0.6), 5: (1, 0.1), 6: (1, 0.59), 7: (2, 1.5), 8: (1, -3.0),
              9: (3, 0.5), 10: (4, 0.5), 11: (5, 0.5), 12: (1, None), 13: (1, float("nan")), 14: (1, float("inf"))}
    stories = spark.createDataFrame([(i, *v) for i, v in scores.items()] * 2, "stories_id long, project_id long, model_score double")
    verdicts = {1: False, 2: True, 3: False, 4: True, 10: True, 11: True, 12: True}
    events = spark.createDataFrame(list(verdicts.items()), "id long, is_relevant boolean")
    articles = spark.createDataFrame([(i, i) for i in verdicts], "id long, article_event_id long")
    links = spark.createDataFrame([(i, i) for i in verdicts], "article_id long, stories_id long")
    catalog = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None)], "id long, language_model_id long")
    found = calibration.calibrate_scores(stories, links, articles, events, catalog).collect()
    assert {r.stories_id: r.p_relevant for r in found} == {
        1: 0.0, 2: 0.5, 3: 0.5, 4: 1.0, 5: 0.0, 6: 0.5, 7: 1.0, 8: 0.0, 9: None, 10: None, 14: 1.0}
    assert len(found) == 11
