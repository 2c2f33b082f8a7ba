"""Ready-to-run jobs: each takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` holds one `<name>.parquet` per table (stories, articles,
article_events, catalog_fetches).  The jobs apply the monitoring page
defaults: look-back windows of 85 days for stories, 45 for articles and
events, 80 for story samples and 30 days before `now` for the newest
articles.  The reporting date and instant default to DEFAULT_AS_OF and
DEFAULT_NOW (2024-01-31 and its noon); scheduled runs pass `as_of` and `now`,
for example today's date.

Jobs that need one project and are not given one report on the busiest
project (most story rows, or article rows for article jobs; ties to the
smaller id).  Jobs that write (ingest, export, streams) write under a new
folder in the cluster's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfunnel import schemas
from newsfunnel.functions.time import with_day_columns, without_day_columns
from newsfunnel.operators import articles as art
from newsfunnel.operators import calibration, daily, delivery, incidents, levels, listing, matching, monitoring, relevance, sampling, scope, scores
from newsfunnel.operators.relevance_model import relevance_title_model as _relevance_model
from newsfunnel.plans import overview, project
from newsfunnel.session import run_dir, shared_dir
from newsfunnel.sources import catalog as cat
from newsfunnel.sources import sinks
from newsfunnel.sources.tables import (
    read_article_events,
    read_article_stories,
    read_articles,
    read_catalog_fetches,
    read_stories,
    table_path,
)
from newsfunnel.streaming import alerts
from newsfunnel.streaming import jobs as streams

DEFAULT_AS_OF = dt.date(2024, 1, 31)
DEFAULT_NOW = dt.datetime(2024, 1, 31, 12, 0, 0)


def _stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stories(spark, table_path(tables_dir, "stories"))


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_articles(spark, table_path(tables_dir, "articles"))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_article_events(spark, table_path(tables_dir, "article_events"))


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_article_stories(spark, table_path(tables_dir, "article_stories"))


def _fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_catalog_fetches(spark, table_path(tables_dir, "catalog_fetches"))


def busiest_project(df: DataFrame, among: DataFrame | None = None) -> int:
    """The project with the most rows (ties: smaller id), optionally among catalog ids."""
    counts = df.groupBy("project_id").agg(F.count(F.lit(1)).alias("n"))
    if among is not None:
        counts = counts.join(among.select(F.col("id").alias("project_id")), "project_id", "left_semi")
    row = counts.orderBy(F.desc("n"), "project_id").select("project_id").first()
    if row is None:
        raise ValueError("no project has rows")
    return int(row["project_id"])


# ---------------------------------------------------------------- scopes

def story_scope(spark: SparkSession, tables_dir: str, date_col="processed_date", as_of=DEFAULT_AS_OF, days=85,
                **filters) -> DataFrame:
    """Stories whose date column is in the look-back window, with optional project, platform, threshold and
    posted filters; each story once.
    """
    return scope.story_scope(_stories(spark, tables_dir), date_col, as_of, days, **filters)


def article_scope(spark: SparkSession, tables_dir: str, date_col="created_at", as_of=DEFAULT_AS_OF, days=45,
                  project_id=None) -> DataFrame:
    """Articles whose publish or creation time is in the look-back window, optionally of one project; each
    article once.
    """
    return scope.article_scope(_articles(spark, tables_dir), date_col, as_of, days, project_id)


def project_stories(spark: SparkSession, tables_dir: str, project_id=None) -> DataFrame:
    """Every story of one project, all columns, no date limit; each story once."""
    stories = _stories(spark, tables_dir)
    pid = busiest_project(stories) if project_id is None else project_id
    return scope.project_stories(stories, pid)


def unposted_stories(spark: SparkSession, tables_dir: str, project_id=None, as_of=DEFAULT_AS_OF,
                     days=85) -> DataFrame:
    """Above-threshold stories of one project that were processed in the window but never posted."""
    stories = _stories(spark, tables_dir)
    pid = busiest_project(stories) if project_id is None else project_id
    return scope.unposted_stories(stories, pid, as_of, days)


def unposted_stories_by_project(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=85) -> DataFrame:
    """Above-threshold stories processed in the window but never posted, for every project."""
    return scope.unposted_stories(_stories(spark, tables_dir), None, as_of, days)


# ---------------------------------------------------------------- daily series

def stories_by_posted_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=85,
                          **filters) -> DataFrame:
    """Distinct stories per posting day in the look-back window, newest day first."""
    return daily.stories_by_posted_day(_stories(spark, tables_dir), as_of, days, **filters)


def stories_by_processed_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=85,
                             **filters) -> DataFrame:
    """Distinct stories per processing day in the look-back window, newest day first."""
    return daily.stories_by_processed_day(_stories(spark, tables_dir), as_of, days, **filters)


def stories_by_published_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=85,
                             **filters) -> DataFrame:
    """Distinct stories per guessed publication day in the look-back window, newest day first."""
    return daily.stories_by_published_day(_stories(spark, tables_dir), as_of, days, **filters)


def daily_by_platform(spark: SparkSession, tables_dir: str, date_col="posted_date", as_of=DEFAULT_AS_OF, days=85,
                      project_id=None, above_threshold=None) -> DataFrame:
    """Distinct stories per day and known platform on a chosen date column (posting day by default)."""
    return daily.daily_by_platform(_stories(spark, tables_dir), date_col, as_of, days, project_id, above_threshold)


def daily_by_platform_by_project(spark: SparkSession, tables_dir: str, date_col="posted_date",
                                 as_of=DEFAULT_AS_OF, days=85, above_threshold=None) -> DataFrame:
    """Distinct stories per project, day and known platform on a chosen date column, for every project at
    once.
    """
    return daily.daily_by_platform(_stories(spark, tables_dir), date_col, as_of, days, None, above_threshold,
                                   by_project=True)


def daily_by_threshold(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=85,
                       project_id=None) -> DataFrame:
    """Distinct processed stories per day above and below their project threshold."""
    return daily.daily_by_threshold(_stories(spark, tables_dir), as_of, days, project_id)


def platform_threshold_daily(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=85,
                             project_id=None) -> DataFrame:
    """Distinct processed stories per day, platform and threshold side, in one pass."""
    return daily.platform_threshold_daily(_stories(spark, tables_dir), as_of, days, project_id)


def extend_to_today(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=85,
                    project_id=None) -> DataFrame:
    """Daily processed-story counts on a gap-free calendar up to the reporting date, zeros included."""
    return daily.extend_to_today(_stories(spark, tables_dir), as_of, days, project_id)


def daily_by_platform_dense(spark: SparkSession, tables_dir: str, date_col="posted_date", as_of=DEFAULT_AS_OF, days=85,
                            project_id=None, above_threshold=None) -> DataFrame:
    """Daily platform counts on a gap-free calendar, every platform every day, zeros included."""
    return daily.daily_by_platform_dense(_stories(spark, tables_dir), date_col, as_of, days, project_id,
                                         above_threshold)


def daily_by_threshold_dense(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=85,
                             project_id=None) -> DataFrame:
    """Daily threshold-side counts on a gap-free calendar, both sides every day, zeros included."""
    return daily.daily_by_threshold_dense(_stories(spark, tables_dir), as_of, days, project_id)


def articles_by_publish_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=45,
                            project_id=None) -> DataFrame:
    """Distinct articles per publication day in the look-back window, newest day first."""
    return daily.articles_by_publish_day(_articles(spark, tables_dir), as_of, days, project_id)


def articles_by_creation_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=45,
                             project_id=None) -> DataFrame:
    """Distinct articles per creation day in the look-back window, newest day first."""
    return daily.articles_by_creation_day(_articles(spark, tables_dir), as_of, days, project_id)


def daily_rollup(spark: SparkSession, tables_dir: str, date_col="publish_date", as_of=DEFAULT_AS_OF,
                 days=45) -> DataFrame:
    """Per-project daily article counts summed into one total per day, oldest day first."""
    per_project = daily.articles_by_project_day(_articles(spark, tables_dir), date_col, as_of, days)
    return daily.daily_rollup(per_project)


def events_by_creation_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=45,
                           project_id=None) -> DataFrame:
    """Distinct article events among each day's new articles, newest day first; 0 for days without events."""
    return daily.events_by_creation_day(_articles(spark, tables_dir), as_of, days, project_id)


def events_by_creation_day_by_project(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                      days=45) -> DataFrame:
    """Distinct article events per project and creation day."""
    return daily.events_by_creation_day(_articles(spark, tables_dir), as_of, days, by_project=True)


def approx_events_by_creation_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=45,
                                  project_id=None) -> DataFrame:
    """Daily distinct article events estimated with HyperLogLog++ sketches, for large volumes."""
    return daily.approx_events_by_creation_day(_articles(spark, tables_dir), as_of, days, project_id)


# ---------------------------------------------------------------- delivery and scores

def unposted_above_count(spark: SparkSession, tables_dir: str, project_id=None) -> DataFrame:
    """Delivery backlog: above-threshold stories never posted (one row)."""
    return delivery.unposted_above_count(_stories(spark, tables_dir), project_id)


def posted_above_count(spark: SparkSession, tables_dir: str, project_id=None) -> DataFrame:
    """Above-threshold stories that were posted (one row)."""
    return delivery.posted_above_count(_stories(spark, tables_dir), project_id)


def below_count(spark: SparkSession, tables_dir: str, project_id=None) -> DataFrame:
    """Stories below their project threshold, posted or not (one row)."""
    return delivery.below_count(_stories(spark, tables_dir), project_id)


def above_threshold_pct(spark: SparkSession, tables_dir: str, project_id=None) -> DataFrame:
    """Above-threshold stories as a percentage of below-threshold ones, two decimals (one row)."""
    return delivery.above_threshold_pct(_stories(spark, tables_dir), project_id)


def backlog_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery counts and above-to-below ratio for every project with stories."""
    return delivery.backlog_by_project(_stories(spark, tables_dir))


def delivery_lag_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between classification and posting per project: median, 90th percentile, maximum and share over a
    day.
    """
    return delivery.delivery_lag_by_project(_stories(spark, tables_dir))


def score_histogram(spark: SparkSession, tables_dir: str, project_id=None) -> DataFrame:
    """Stories per one-decimal score bin, ascending."""
    return scores.score_histogram(_stories(spark, tables_dir), project_id)


def score_histogram_labeled(spark: SparkSession, tables_dir: str, project_id=None) -> DataFrame:
    """Score histogram with the bins as text labels, sorted descending as text, for charts."""
    return scores.score_histogram_labeled(_stories(spark, tables_dir), project_id)


def score_histogram_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-decimal score histograms of every project in one aggregate."""
    return scores.score_histogram_by_project(_stories(spark, tables_dir))


def threshold_disagreement_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current catalog project, stories whose stored above-threshold verdict disagrees with the current
    threshold."""
    return scores.threshold_disagreement_by_project(_stories(spark, tables_dir),
                                                    cat.current_catalog(_fetches(spark, tables_dir)))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of classifier scores per project."""
    return scores.approx_score_quantiles(_stories(spark, tables_dir))


# ---------------------------------------------------------------- articles and relevance

def article_count(spark: SparkSession, tables_dir: str, project_id=None) -> DataFrame:
    """Distinct alert-service articles, for one project or overall (one row)."""
    return art.article_count(_articles(spark, tables_dir), project_id)


def article_counts_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct articles for every current catalog project and every project with articles, zeros included."""
    return art.article_counts_by_project(_articles(spark, tables_dir), cat.current_catalog(_fetches(spark, tables_dir)))


def top_media_sources(spark: SparkSession, tables_dir: str, project_id=None, k=10) -> DataFrame:
    """The largest outlets by distinct articles, largest first."""
    return art.top_media_sources(_articles(spark, tables_dir), project_id, k)


def top_media_sources_by_project(spark: SparkSession, tables_dir: str, k=10) -> DataFrame:
    """The largest outlets by distinct articles of every project."""
    return art.top_media_sources_by_project(_articles(spark, tables_dir), k)


def approx_top_media_sources(spark: SparkSession, tables_dir: str, min_share=0.02) -> DataFrame:
    """Outlets holding at least 2% of their project's articles, per project."""
    return art.approx_top_media_sources(_articles(spark, tables_dir), min_share)


def recent_articles(spark: SparkSession, tables_dir: str, project_id=None, now=DEFAULT_NOW, k=100) -> DataFrame:
    """The newest articles of one project published within 30 days of now, newest first."""
    articles = _articles(spark, tables_dir)
    pid = busiest_project(articles) if project_id is None else project_id
    return art.recent_articles(articles, pid, now=now, k=k)


def recent_articles_by_project(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, k=100) -> DataFrame:
    """The newest articles within 30 days of now of every project."""
    return art.recent_articles(_articles(spark, tables_dir), None, now=now, k=k, by_project=True)


def relevance_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=45,
                     project_id=None) -> DataFrame:
    """Reviewed article events updated in the window: relevant, not relevant, not yet judged (one row)."""
    return relevance.relevance_counts(_events(spark, tables_dir), as_of, days, project_id)


def relevance_share(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=45,
                    project_id=None) -> DataFrame:
    """The relevance counts as three labelled rows with unrounded percentages."""
    return relevance.relevance_share(_events(spark, tables_dir), as_of, days, project_id)


def relevance_by_project(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=45) -> DataFrame:
    """Relevance counts and shares per project, for every current catalog project and every project with events."""
    return relevance.relevance_by_project(_events(spark, tables_dir), cat.current_catalog(_fetches(spark, tables_dir)),
                                          as_of, days)


def relevance_title_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every article event by how likely it is to be judged relevant, learned from its articles' titles."""
    return _relevance_model(_events(spark, tables_dir), _articles(spark, tables_dir))


# ---------------------------------------------------------------- samples and listings

def sample_recent_stories(spark: SparkSession, tables_dir: str, project_id=None, above_threshold=True, k=5,
                          as_of=DEFAULT_AS_OF, seed=None) -> DataFrame:
    """A uniform random sample of one project's recently published stories on one side of the threshold."""
    stories = _stories(spark, tables_dir)
    pid = busiest_project(stories) if project_id is None else project_id
    return sampling.sample_recent_stories(stories, pid, above_threshold, k, as_of, seed=seed)


def sample_recent_stories_by_project(spark: SparkSession, tables_dir: str, k=5, as_of=DEFAULT_AS_OF,
                                     seed=None) -> DataFrame:
    """Independent random samples of recent stories for every project and both threshold sides."""
    return sampling.sample_recent_stories_by_project(_stories(spark, tables_dir), k, as_of, seed=seed)


def story_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories for display: id, headline derived from the URL, score, URL, source, published date as text."""
    return listing.story_listing(_stories(spark, tables_dir))


def article_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles for display: id, title, source, URL, publish date as text."""
    return listing.article_listing(_articles(spark, tables_dir))


def normalize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article titles cleaned: separators to spaces, white space collapsed, each word capitalised."""
    return listing.normalize_titles(_articles(spark, tables_dir))


def url_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A readable headline derived from every story URL."""
    return listing.url_headlines(_stories(spark, tables_dir))


# ---------------------------------------------------------------- reports

def overview_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, target=None) -> DataFrame:
    """Write the overview of all projects as one table and return it: daily story panels by platform and
    threshold side, and daily distinct events.
    """
    panels = overview.overview_report(_stories(spark, tables_dir), _articles(spark, tables_dir), as_of)
    return sinks.write_table(panels, target or run_dir(spark, "overview_report"))


def project_daily_panels(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The seven daily panels of the project page for every project in one job."""
    return project.project_daily_panels(_stories(spark, tables_dir), _articles(spark, tables_dir), as_of)


def project_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current catalog project: label, attributes, delivery counts, ratio and article count."""
    return project.project_scorecard(_stories(spark, tables_dir), _articles(spark, tables_dir),
                                     cat.current_catalog(_fetches(spark, tables_dir)))


def project_report(spark: SparkSession, tables_dir: str, project_id=None, as_of=DEFAULT_AS_OF, now=DEFAULT_NOW,
                   out_dir=None) -> DataFrame:
    """The report of one current catalog project: writes every table of it and returns the daily panels.

    The side outputs (scorecard row, labelled histogram, listings of the two
    recent samples and of the newest articles, relevance share, top outlets)
    are written under `out_dir`, by default a new folder in the shared
    checkpoint folder.  The project's stories and articles are stored first,
    so that the source tables are read once.
    """
    stories = _stories(spark, tables_dir)
    catalog = cat.current_catalog(_fetches(spark, tables_dir))
    pid = busiest_project(stories, among=catalog) if project_id is None else project_id
    out_dir = out_dir or run_dir(spark, f"project_report_{pid}")
    project.check_project(catalog, pid)
    mine = sinks.write_table(scope.project_stories(stories, pid), f"{out_dir}/stories")
    articles = sinks.write_table(scope.project_articles(_articles(spark, tables_dir), pid), f"{out_dir}/articles")
    report = project.project_report(mine, articles, _events(spark, tables_dir), catalog, pid, as_of, now)
    return project.write_project_report(report, out_dir).panels


def all_project_reports(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, now=DEFAULT_NOW,
                        out_dir=None) -> DataFrame:
    """Every table of the project page for every project in one run: writes them all and returns the figures.

    The tables (panels, scorecard, labelled histograms, listings of both
    samples, newest articles, relevance shares, top outlets), each with
    project_id, are written under `out_dir`, by default a new folder in the
    shared checkpoint folder.
    """
    catalog = cat.current_catalog(_fetches(spark, tables_dir))
    report = project.all_project_reports(_stories(spark, tables_dir), _articles(spark, tables_dir),
                                         _events(spark, tables_dir), catalog, as_of, now)
    out_dir = out_dir or run_dir(spark, "all_project_reports")
    written = project.write_project_report(report, out_dir)
    return sinks.write_table(project.report_figures(written, catalog), f"{out_dir}/figures")


# ---------------------------------------------------------------- stories followed to articles and verdicts

def delivery_funnel_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and week, how many stories were scored, above threshold, posted, stored and judged relevant."""
    return matching.delivery_funnel_by_project(_stories(spark, tables_dir), _links(spark, tables_dir),
                                               _articles(spark, tables_dir), _events(spark, tables_dir))


def threshold_tradeoff_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of every possible threshold of a project, from the reviewers' verdicts."""
    return matching.threshold_tradeoff_by_project(_stories(spark, tables_dir), _links(spark, tables_dir),
                                                  _articles(spark, tables_dir), _events(spark, tables_dir))


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mismatch between the stories posted and the articles stored."""
    return matching.delivery_reconciliation(_stories(spark, tables_dir), _links(spark, tables_dir),
                                            _articles(spark, tables_dir))


def event_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per article event: its headline, articles, outlets, dates and verdict."""
    return monitoring.event_digest(_events(spark, tables_dir), _articles(spark, tables_dir))


def coverage_bursts(spark: SparkSession, tables_dir: str, quiet_days: int = 7) -> DataFrame:
    """When each article event was in the news: its bursts of coverage, parted by quiet weeks."""
    shared_dir(spark)
    return monitoring.coverage_bursts(_events(spark, tables_dir), _articles(spark, tables_dir), quiet_days)


def outlets_covering_together(spark: SparkSession, tables_dir: str, min_events: int = 3) -> DataFrame:
    """Pairs of outlets that cover the same events more often than chance."""
    shared_dir(spark)
    return monitoring.outlets_covering_together(_articles(spark, tables_dir), min_events)


def volume_change_points(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The levels of each project's daily number of stories, and so the days on which it changed."""
    return levels.volume_change_points(_stories(spark, tables_dir), as_of)


def relink_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every article whose story is unknown, the story it was probably stored from."""
    return matching.relink_articles(_articles(spark, tables_dir), _links(spark, tables_dir), _stories(spark, tables_dir))


def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article events of a project that report the same news, with the verdict they share or dispute."""
    return incidents.duplicate_events(_events(spark, tables_dir), _articles(spark, tables_dir))


def monthly_incidents_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevant incidents of each country and month, each counted once though several events or projects hold it."""
    return incidents.monthly_incidents_by_country(_events(spark, tables_dir), _articles(spark, tables_dir),
                                                  cat.current_catalog(_fetches(spark, tables_dir)))


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every story's chance of being found relevant, comparable between language models."""
    return calibration.calibrate_scores(_stories(spark, tables_dir), _links(spark, tables_dir), _articles(spark, tables_dir),
                                        _events(spark, tables_dir), cat.current_catalog(_fetches(spark, tables_dir)))


def feed_health(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Per current catalog project and platform, the last week's stories against the weeks before."""
    return monitoring.feed_health(_stories(spark, tables_dir), cat.current_catalog(_fetches(spark, tables_dir)), now)


def catalog_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the stories processed under each version of a project's settings yielded."""
    return monitoring.catalog_change_impact(_stories(spark, tables_dir),
                                            cat.merge_catalog_history(_fetches(spark, tables_dir)))


# ---------------------------------------------------------------- catalog

def load_project_catalog(spark: SparkSession, tables_dir: str, at=DEFAULT_NOW, target=None) -> DataFrame:
    """Validate the latest projects.json fetch, then replace the saved catalog table and return it.

    A rejected fetch raises CatalogError before anything is written.
    """
    projects = cat.load_project_catalog(_fetches(spark, tables_dir), at)
    target = target or run_dir(spark, "project_catalog")
    return cat.save_catalog_table(projects, target).select(*schemas.PROJECT_COLUMNS)


def load_language_models(spark: SparkSession, tables_dir: str, at=DEFAULT_NOW, target=None) -> DataFrame:
    """Validate the latest language_models.json fetch, then write the language-model table and return it."""
    models = cat.load_language_models(_fetches(spark, tables_dir), at)
    target = target or run_dir(spark, "language_models")
    return cat.save_catalog_table(models, target).select(*schemas.LANGUAGE_MODEL.fieldNames())


def catalog_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog fetch with whether it parses, how many objects it holds and whether it would be accepted."""
    return cat.audit_fetches(_fetches(spark, tables_dir))


def merge_catalog_history(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Apply the accepted catalog fetches to the versioned project table at `target` and return the table.

    A table that exists only takes in the fetches it has not seen.
    """
    return cat.update_catalog_history(_fetches(spark, tables_dir), target or run_dir(spark, "catalog_history"))


# ---------------------------------------------------------------- ingest and export

def _ordered(df: DataFrame, schema) -> DataFrame:
    """The schema's columns with their declared types (partition folders read back as int), then any others."""
    from newsfunnel.sources.tables import conform

    return conform(without_day_columns(df), schema, keep_extra=True)


def ingest_stories(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Write the deduplicated stories table, partitioned by project_id, and return it."""
    target = target or run_dir(spark, "stories")
    sinks.write_by_project(read_stories(spark, table_path(tables_dir, "stories"), keep_extra=True), target,
                           key="stories_id", sort_by="processed_date")
    return _ordered(spark.read.parquet(target), schemas.STORIES)


def ingest_articles(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Write the deduplicated articles table, partitioned by project_id, and return it."""
    target = target or run_dir(spark, "articles")
    sinks.write_by_project(read_articles(spark, table_path(tables_dir, "articles"), keep_extra=True), target, key="id",
                           sort_by="created_at")
    return _ordered(spark.read.parquet(target), schemas.ARTICLES)


def ingest_article_events(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Write the article_events table with its schema enforced and return it."""
    target = target or run_dir(spark, "article_events")
    events = with_day_columns(without_day_columns(_events(spark, tables_dir)))
    return without_day_columns(sinks.write_table(events.sortWithinPartitions("updated_at"), target))


def export_project_csv(spark: SparkSession, tables_dir: str, project_id=None, target=None) -> DataFrame:
    """Export one project's stories as CSV; returns the exported rows (empty for a project without stories)."""
    stories = _stories(spark, tables_dir)
    pid = busiest_project(stories) if project_id is None else project_id
    target = target or run_dir(spark, f"export_project_{pid}")
    written = sinks.export_project_csv(stories, pid, target)
    return written if written is not None else without_day_columns(stories).limit(0)


def export_all_projects_csv(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Export every project's stories as CSV, one folder per project; returns the exported rows."""
    stories = _stories(spark, tables_dir)
    target = target or run_dir(spark, "export_all_projects")
    sinks.export_all_projects_csv(stories, target)
    return scope.unique_rows(stories, "stories_id")


# ---------------------------------------------------------------- streams

def stream_daily_by_platform(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Running distinct stories per processing day and platform over the story stream; returns the result table."""
    return streams.daily_by_platform_stream(spark, tables_dir, out_dir or run_dir(spark, "stream_daily_by_platform"))


def stream_daily_by_threshold(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Running distinct stories per processing day and threshold side over the story stream."""
    return streams.daily_by_threshold_stream(spark, tables_dir, out_dir or run_dir(spark, "stream_daily_by_threshold"))


def stream_backlog_counts(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Running per-project delivery counts over the story stream."""
    return streams.backlog_counts_stream(spark, tables_dir, out_dir or run_dir(spark, "stream_backlog_counts"))


def stream_events_by_creation_day(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Running distinct article events per creation day over the article stream."""
    return streams.events_by_creation_day_stream(spark, tables_dir,
                                                 out_dir or run_dir(spark, "stream_events_by_creation_day"))


def stream_articles_by_creation_day(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Running distinct articles per project and creation day over the article stream."""
    return streams.articles_by_creation_day_stream(spark, tables_dir,
                                                   out_dir or run_dir(spark, "stream_articles_by_creation_day"))


def stream_top_media_sources(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Continuously maintained ten largest outlets per project over the article stream."""
    return streams.top_media_sources_stream(spark, tables_dir, out_dir or run_dir(spark, "stream_top_media_sources"))


def stream_relevance_counts(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Running relevance counts per project over the article-event stream."""
    return streams.relevance_counts_stream(spark, tables_dir, out_dir or run_dir(spark, "stream_relevance_counts"))


def stream_overview_report(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """The overview panels (stories by platform and threshold side, daily distinct events) kept current over
    the story and article streams, all days."""
    return streams.overview_stream(spark, tables_dir, out_dir or run_dir(spark, "stream_overview_report"))


def stream_story_dedupe(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Appends each story once to a clean stories table as exports stream in; returns that table."""
    return streams.story_dedupe_stream(spark, tables_dir, out_dir or run_dir(spark, "stream_story_dedupe"))


def stream_delivery_reconciliation(spark: SparkSession, tables_dir: str, out_dir=None, wait_hours: float = 24, now=DEFAULT_NOW) -> DataFrame:
    """Posted stories for which no article was stored in time, kept current over the story, link and article streams."""
    return alerts.delivery_reconciliation_stream(spark, tables_dir, out_dir or run_dir(spark, "stream_delivery_reconciliation"), wait_hours, now)


def stream_feed_alerts(spark: SparkSession, tables_dir: str, out_dir=None, silent_days: float = 3, now=DEFAULT_NOW) -> DataFrame:
    """Times without stories from a project's feed, kept current over the story stream."""
    return alerts.feed_alerts_stream(spark, tables_dir, out_dir or run_dir(spark, "stream_feed_alerts"), silent_days, now)
