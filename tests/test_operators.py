"""Operators on hand-built rows: windows, NULL handling, rounding, ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from newsfunnel.operators import articles as art
from newsfunnel.operators import daily, delivery, relevance, scope, scores
from tests import fixtures as fx

D = dt.date


def pairs(df):
    return [tuple(r) for r in df.collect()]


def test_posted_day_drops_null_dates(spark):
    assert pairs(daily.stories_by_posted_day(fx.stories(spark), fx.AS_OF, project_id=1)) == [(D(2024, 1, 30), 1)]


def test_processed_day_bound_is_inclusive_midnight(spark):
    got = pairs(daily.stories_by_processed_day(fx.stories(spark), fx.AS_OF, project_id=1))
    assert got == [(D(2024, 1, 30), 4), (D(2023, 11, 7), 1)]


def test_published_day_keeps_future_dates(spark):
    got = pairs(daily.stories_by_published_day(fx.stories(spark), fx.AS_OF, project_id=1))
    assert got == [(D(2024, 2, 5), 1), (D(2024, 1, 29), 3)]


def test_delivery_counts_and_ratio(spark):
    s = fx.stories(spark)
    assert pairs(delivery.delivery_counts(s, 1)) == [(1, 1, 3)]
    assert pairs(delivery.above_threshold_pct(s, 1)) == [(66.67,)]
    assert pairs(delivery.delivery_counts(s, 2)) == [(0, 1, 0)]
    assert pairs(delivery.above_threshold_pct(s, 2)) == [(100.0,)]
    assert pairs(delivery.delivery_counts(s, 3)) == [(0, 0, 0)]
    assert pairs(delivery.above_threshold_pct(s, 3)) == [(100.0,)]


def test_backlog_by_project_keeps_projects_without_verdicts(spark):
    s = fx.stories(spark)
    only_null = s.where("stories_id = 6").withColumn("project_id", s.project_id + 40)
    got = {r.project_id: tuple(r)[1:] for r in delivery.backlog_by_project(s.unionByName(only_null)).collect()}
    assert got[1] == (1, 1, 3, 66.67)
    assert got[41] == (0, 0, 0, 100.0)


def test_score_histogram_rounds_halves_away_from_zero(spark):
    got = pairs(scores.score_histogram(fx.stories(spark), 1))
    assert got == [(0.1, 1), (0.2, 1), (0.3, 1), (0.9, 1), (1.0, 1)]


def test_score_bin_grid_ties(spark):
    df = spark.createDataFrame([(x / 100.0,) for x in range(0, 101, 5)], "model_score double")
    got = [float(r[0]) for r in df.select(scores.score_bin()).collect()]
    expected = [round(x / 100.0 + 1e-9, 1) for x in range(0, 101, 5)]
    assert got == expected


def test_score_histogram_labeled_sorted_descending_as_text(spark):
    got = pairs(scores.score_histogram_labeled(fx.stories(spark), 1))
    assert [g[0] for g in got] == ["1.0", "0.9", "0.3", "0.2", "0.1"]


def test_unposted_stories_window(spark):
    s = fx.stories(spark)
    assert [r.stories_id for r in scope.unposted_stories(s, 1, fx.AS_OF).collect()] == [2]
    assert scope.unposted_stories(s, 1, fx.AS_OF, window_col="posted_date").count() == 0


def test_daily_by_platform_drops_unlisted_sources(spark):
    got = sorted(pairs(daily.daily_by_platform(fx.stories(spark), "processed_date", fx.AS_OF, project_id=1)))
    assert got == [
        (D(2023, 11, 7), "media-cloud", 1),
        (D(2024, 1, 30), "media-cloud", 1),
        (D(2024, 1, 30), "newscatcher", 1),
        (D(2024, 1, 30), "wayback-machine", 1),
    ]


def test_daily_by_threshold_null_is_neither_side(spark):
    got = sorted(pairs(daily.daily_by_threshold(fx.stories(spark), fx.AS_OF, project_id=1)))
    assert got == [(D(2023, 11, 7), "Below", 1), (D(2024, 1, 30), "Above", 2), (D(2024, 1, 30), "Below", 1)]


def test_dense_calendar_fills_zeros_to_as_of(spark):
    got = pairs(daily.extend_to_today(fx.stories(spark), fx.AS_OF, project_id=2))
    assert got[0] == (D(2024, 1, 15), 1)
    assert got[-1] == (D(2024, 1, 31), 0)
    assert len(got) == 17 and sum(n for _, n in got) == 1


def test_dense_calendar_empty_input_gives_no_rows(spark):
    assert daily.extend_to_today(fx.stories(spark), fx.AS_OF, project_id=99).count() == 0
    assert daily.daily_by_platform_dense(fx.stories(spark), as_of=fx.AS_OF, project_id=99).count() == 0


def test_events_by_creation_day_counts_zero_days(spark):
    got = pairs(daily.events_by_creation_day(fx.articles(spark), fx.AS_OF))
    assert got == [(D(2024, 1, 21), 0), (D(2024, 1, 20), 1), (D(2024, 1, 2), 1), (D(2023, 12, 17), 1)]


def test_articles_by_day_counts_each_article_once(spark):
    got = pairs(daily.articles_by_creation_day(fx.articles(spark), fx.AS_OF, project_id=1))
    assert got == [(D(2024, 1, 21), 1), (D(2024, 1, 20), 1), (D(2024, 1, 2), 2)]


def test_daily_rollup_sums_projects(spark):
    per_project = daily.articles_by_project_day(fx.articles(spark), "created_at", fx.AS_OF)
    got = pairs(daily.daily_rollup(per_project))
    assert got == [(D(2023, 12, 17), 1), (D(2024, 1, 2), 2), (D(2024, 1, 20), 1), (D(2024, 1, 21), 1)]


def test_recent_articles_bound_is_an_instant(spark):
    got = [r.id for r in art.recent_articles(fx.articles(spark), 1, now=fx.NOW).collect()]
    assert got == [3, 1]


def test_top_media_sources_keeps_null_group(spark):
    got = pairs(art.top_media_sources(fx.articles(spark), 1))
    assert got == [("A", 2), ("B", 1), (None, 1)]


def test_approx_top_media_sources_keeps_articles_without_project(spark):
    articles = fx.articles(spark)
    without = articles.where("project_id = 1").withColumn("project_id", F.lit(None).cast("int"))
    got = {tuple(r) for r in art.approx_top_media_sources(articles.unionByName(without)).collect()}
    assert {r[1:] for r in got if r[0] is None} == {r[1:] for r in got if r[0] == 1} != set()


def test_top_media_sources_by_project_matches_single(spark):
    a = fx.articles(spark)
    by = {(r.project_id, r.media_name): r.story_count for r in art.top_media_sources_by_project(a, 2).collect()}
    assert by == {(1, "A"): 2, (1, "B"): 1, (2, "B"): 1}


def test_article_count(spark):
    assert pairs(art.article_count(fx.articles(spark), 1)) == [(4,)]
    assert pairs(art.article_count(fx.articles(spark), 9)) == [(0,)]


def test_relevance_counts_and_share(spark):
    e = fx.events(spark)
    assert pairs(relevance.relevance_counts(e, fx.AS_OF, project_id=1)) == [(1, 0, 1)]
    share = {r.category: (r["count"], r.percentage) for r in relevance.relevance_share(e, fx.AS_OF, project_id=1)
             .collect()}
    assert share == {"TRUE": (1, 50.0), "FALSE": (0, 0.0), "NULL": (1, 50.0)}
    empty = {r.category: (r["count"], r.percentage) for r in relevance.relevance_share(e, fx.AS_OF, project_id=3)
             .collect()}
    assert empty == {"TRUE": (0, None), "FALSE": (0, None), "NULL": (0, None)}


def test_relevance_by_project_includes_catalog_projects(spark):
    catalog = spark.createDataFrame([(1,), (3,)], "id long")
    got = {r.project_id: tuple(r)[1:] for r in relevance.relevance_by_project(fx.events(spark), catalog, fx.AS_OF)
           .collect()}
    assert got[1] == (1, 0, 1, 50.0, 0.0, 50.0)
    assert got[2] == (0, 1, 0, 0.0, 100.0, 0.0)
    assert got[3] == (0, 0, 0, None, None, None)


def test_story_scope_filters(spark):
    s = fx.stories(spark)
    got = scope.story_scope(s, "processed_date", fx.AS_OF, 85, project_id=1, above_threshold=False, is_posted=False)
    assert sorted(r.stories_id for r in got.collect()) == [3, 5]
    got = scope.story_scope(s, "posted_date", fx.AS_OF, 85, platform="media-cloud")
    assert sorted(r.stories_id for r in got.collect()) == [1, 7]


def test_windowed_backlog(spark):
    s = fx.stories(spark)
    assert pairs(delivery.unposted_above_count(s, 1, days=85, as_of=fx.AS_OF)) == [(1,)]
    assert pairs(delivery.unposted_above_count(s, 1, days=85, as_of=fx.AS_OF, window_col="posted_date")) == [(0,)]
