"""Relations between jobs that must hold on any data."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsfunnel import jobs
from newsfunnel.operators import daily, delivery, scores
from newsfunnel.operators import articles as art
from newsfunnel.operators import relevance


def test_delivery_counts_add_up_to_all_stories(spark, sf001):
    stories = jobs._stories(spark, sf001)
    counts = delivery.delivery_counts(stories).first()
    null_verdicts = stories.where(F.col("above_threshold").isNull()).select("stories_id").distinct().count()
    total = stories.select("stories_id").distinct().count()
    assert counts.unposted_above + counts.posted_above + counts.below + null_verdicts == total


def test_histogram_sums_to_scored_stories(spark, sf001):
    stories = jobs._stories(spark, sf001)
    hist = scores.score_histogram(stories).agg(F.sum("frequency")).first()[0]
    assert hist == stories.where(F.col("model_score").isNotNull()).select("stories_id").distinct().count()


def test_platform_series_at_most_the_daily_total(spark, sf001):
    stories = jobs._stories(spark, sf001)
    per_day = {r.day: r.stories for r in daily.stories_by_processed_day(stories, jobs.DEFAULT_AS_OF).collect()}
    platforms = daily.daily_by_platform(stories, "processed_date", jobs.DEFAULT_AS_OF)
    for r in platforms.groupBy("day").agg(F.sum("stories").alias("n")).collect():
        assert r.n <= per_day[r.day]


def test_platform_threshold_sums_to_platform_counts(spark, sf001):
    stories = jobs._stories(spark, sf001)
    both = daily.platform_threshold_daily(stories, jobs.DEFAULT_AS_OF).groupBy("day", "platform").agg(
        F.sum("stories").alias("stories"))
    judged = stories.where(F.col("above_threshold").isNotNull())
    single = daily.daily_by_platform(judged, "processed_date", jobs.DEFAULT_AS_OF)
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, single.collect()))


def test_relevance_shares_sum_to_100(spark, sf001):
    events = jobs._events(spark, sf001)
    total = relevance.relevance_share(events, jobs.DEFAULT_AS_OF).agg(F.sum("percentage")).first()[0]
    assert abs(total - 100.0) < 1e-9


def test_dense_without_zeros_is_sparse(spark, sf001):
    stories = jobs._stories(spark, sf001)
    dense = daily.extend_to_today(stories, jobs.DEFAULT_AS_OF).where("stories > 0")
    sparse = daily.stories_by_processed_day(stories, jobs.DEFAULT_AS_OF)
    assert sorted(map(tuple, dense.collect())) == sorted(map(tuple, sparse.collect()))
    dense_p = daily.daily_by_platform_dense(stories, as_of=jobs.DEFAULT_AS_OF).where("stories > 0")
    sparse_p = daily.daily_by_platform(stories, as_of=jobs.DEFAULT_AS_OF)
    assert sorted(map(tuple, dense_p.collect())) == sorted(map(tuple, sparse_p.collect()))


def test_all_project_forms_match_single_project_forms(spark, sf001):
    stories = jobs._stories(spark, sf001)
    articles = jobs._articles(spark, sf001)
    pid = jobs.busiest_project(stories)
    backlog = delivery.backlog_by_project(stories).where(F.col("project_id") == pid).drop("project_id").first()
    single = delivery.delivery_counts(stories, pid).first()
    assert tuple(backlog)[:3] == tuple(single)
    assert backlog.above_threshold_pct == delivery.above_threshold_pct(stories, pid).first()[0]
    by = scores.score_histogram_by_project(stories).where(F.col("project_id") == pid).drop("project_id")
    assert sorted(map(tuple, by.collect())) == sorted(map(tuple, scores.score_histogram(stories, pid).collect()))
    ev = daily.events_by_creation_day(articles, jobs.DEFAULT_AS_OF, by_project=True).where(
        F.col("project_id") == pid).drop("project_id")
    assert sorted(map(tuple, ev.collect())) == sorted(
        map(tuple, daily.events_by_creation_day(articles, jobs.DEFAULT_AS_OF, project_id=pid).collect()))
    top = art.top_media_sources_by_project(articles).where(F.col("project_id") == pid).select("story_count")
    assert sorted(r[0] for r in top.collect()) == sorted(
        r.story_count for r in art.top_media_sources(articles, pid).collect())


def test_project_daily_panels_filtered_equal_project_report(spark, sf001):
    stories = jobs._stories(spark, sf001)
    panels = jobs.project_daily_panels(spark, sf001)
    report = jobs.project_report(spark, sf001)
    pid = jobs.busiest_project(stories, among=jobs.cat.current_catalog(jobs._fetches(spark, sf001)))
    mine = panels.where(F.col("project_id") == pid).drop("project_id")
    assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, report.collect()))


def test_daily_rollup_equals_unfiltered_daily_count(spark, sf001):
    articles = jobs._articles(spark, sf001)
    rolled = daily.daily_rollup(daily.articles_by_project_day(articles, "publish_date", jobs.DEFAULT_AS_OF))
    direct = daily.articles_by_publish_day(articles, jobs.DEFAULT_AS_OF)
    assert sorted(map(tuple, rolled.collect())) == sorted(map(tuple, direct.collect()))


def test_by_project_daily_forms_match_single_project(spark, sf001):
    stories = jobs._stories(spark, sf001)
    articles = jobs._articles(spark, sf001)
    pid = jobs.busiest_project(stories)
    by = daily.stories_by_day(stories, "posted_date", jobs.DEFAULT_AS_OF, by_project=True).where(
        F.col("project_id") == pid).drop("project_id")
    one = daily.stories_by_posted_day(stories, jobs.DEFAULT_AS_OF, project_id=pid)
    assert sorted(map(tuple, by.collect())) == sorted(map(tuple, one.collect()))
    by_a = daily.articles_by_day(articles, "created_at", jobs.DEFAULT_AS_OF, by_project=True).where(
        F.col("project_id") == pid).drop("project_id")
    one_a = daily.articles_by_creation_day(articles, jobs.DEFAULT_AS_OF, project_id=pid)
    assert sorted(map(tuple, by_a.collect())) == sorted(map(tuple, one_a.collect()))
    counts = {r.project_id: r.articles for r in art.article_count(articles, by_project=True).collect()}
    assert counts[pid] == art.article_count(articles, pid).first()[0]


def test_project_report_writes_side_outputs(spark, sf001, scratch):
    import os

    import pytest

    from newsfunnel.plans.project import UnknownProject

    out = os.path.join(scratch, "report")
    panels = jobs.project_report(spark, sf001, out_dir=out)
    assert panels.columns == ["panel", "day", "series", "value"]
    expected = {
        "panels": ["panel", "day", "series", "value"],
        "scorecard": ["id", "label", "title", "language_model_id", "language_model", "min_confidence", "language",
                      "country", "newscatcher_country", "media_collections", "search_terms", "rss_url",
                      "unposted_above", "posted_above", "below", "above_threshold_pct", "article_count"],
        "histogram": ["score_label", "frequency"],
        "above_sample": ["id", "headline", "model_score", "url", "source", "published_date"],
        "below_sample": ["id", "headline", "model_score", "url", "source", "published_date"],
        "recent_articles": ["id", "title", "source", "url", "publish_date"],
        "relevance": ["category", "count", "percentage"],
        "top_outlets": ["media_name", "story_count"],
    }
    for name, columns in expected.items():
        table = spark.read.parquet(os.path.join(out, name))
        assert table.columns == columns, name
    assert spark.read.parquet(os.path.join(out, "scorecard")).count() == 1
    assert spark.read.parquet(os.path.join(out, "relevance")).count() == 3
    assert spark.read.parquet(os.path.join(out, "above_sample")).count() <= 5
    with pytest.raises(UnknownProject):
        jobs.project_report(spark, sf001, project_id=999_999, out_dir=os.path.join(scratch, "none"))


def test_all_project_reports_filtered_equal_the_single_report(spark, sf001):
    from newsfunnel.plans.project import all_project_reports, project_report

    stories, articles, events = jobs._stories(spark, sf001), jobs._articles(spark, sf001), jobs._events(spark, sf001)
    catalog = jobs.cat.current_catalog(jobs._fetches(spark, sf001))
    pid = jobs.busiest_project(stories, among=catalog)
    every = all_project_reports(stories, articles, events, catalog, jobs.DEFAULT_AS_OF, jobs.DEFAULT_NOW, seed=5)
    one = project_report(stories, articles, events, catalog, pid, jobs.DEFAULT_AS_OF, jobs.DEFAULT_NOW, seed=5)
    for name in ("panels", "histogram", "recent_articles", "above_sample", "below_sample"):
        mine = every.tables()[name].where(F.col("project_id") == pid).drop("project_id")
        assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, one.tables()[name].collect())), name
    card = every.scorecard.where(F.col("id") == pid).collect()
    assert [tuple(r) for r in card] == [tuple(r) for r in one.scorecard.collect()]


def test_listings_of_all_project_reports_read_stored_samples(spark, sf0001):
    from newsfunnel.plans.project import all_project_reports

    report = all_project_reports(jobs._stories(spark, sf0001), jobs._articles(spark, sf0001), jobs._events(spark, sf0001),
                                 jobs.cat.current_catalog(jobs._fetches(spark, sf0001)), jobs.DEFAULT_AS_OF, jobs.DEFAULT_NOW, seed=5)
    for table in (report.above_sample, report.below_sample, report.recent_articles):
        assert table.inputFiles() == [] and table.count() > 0
    assert report.panels.inputFiles()


def test_all_project_reports_job_writes_every_table(spark, sf0001, scratch):
    import os

    out = os.path.join(scratch, "all")
    panels = jobs.all_project_reports(spark, sf0001, out_dir=out)
    assert panels.columns == ["project_id", "panel", "day", "series", "value"]
    for name in ("panels", "scorecard", "histogram", "above_sample", "below_sample", "recent_articles",
                 "relevance", "top_outlets"):
        table = spark.read.parquet(os.path.join(out, name))
        assert "project_id" in table.columns or name == "scorecard", name


def test_project_report_for_a_project_without_stories(spark, sf001, scratch):
    import os

    stories = jobs._stories(spark, sf001)
    catalog = jobs.cat.current_catalog(jobs._fetches(spark, sf001))
    idle = catalog.select("id").join(stories.select(F.col("project_id").alias("id")), "id", "left_anti").first()
    if idle is None:
        import pytest
        pytest.skip("every catalog project has stories here")
    out = os.path.join(scratch, "idle")
    panels = jobs.project_report(spark, sf001, project_id=idle.id, out_dir=out)
    assert panels.where(F.col("panel").isin("posted", "published", "processed", "threshold")).count() == 0
    card = spark.read.parquet(os.path.join(out, "scorecard")).first()
    assert (card.unposted_above, card.posted_above, card.below, card.above_threshold_pct) == (0, 0, 0, 100.0)
    assert spark.read.parquet(os.path.join(out, "above_sample")).count() == 0
    assert spark.read.parquet(os.path.join(out, "histogram")).count() == 0


def test_more_by_project_forms(spark, sf001):
    from newsfunnel.operators import relevance

    events = jobs._events(spark, sf001)
    by = {r.project_id: tuple(r)[1:] for r in relevance.relevance_counts(events, jobs.DEFAULT_AS_OF, by_project=True)
          .collect()}
    for pid in list(by)[:3]:
        assert by[pid] == tuple(relevance.relevance_counts(events, jobs.DEFAULT_AS_OF, project_id=pid).first())
    articles = jobs._articles(spark, sf001)
    approx = daily.approx_events_by_creation_day(articles, jobs.DEFAULT_AS_OF, by_project=True)
    exact = daily.events_by_creation_day(articles, jobs.DEFAULT_AS_OF, by_project=True)
    assert approx.select("project_id", "day").subtract(exact.select("project_id", "day")).count() == 0
    assert approx.count() == exact.count()
