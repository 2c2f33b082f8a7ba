"""Per-project report, the all-projects panels and the project scorecard."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfunnel.operators.articles import recent_articles, top_media_sources
from newsfunnel.operators.common import distinct_count
from newsfunnel.operators.delivery import CATEGORIES, backlog_by_project
from newsfunnel.operators.listing import article_listing, story_listing
from newsfunnel.operators.relevance import relevance_share
from newsfunnel.operators.sampling import sample_recent_stories
from newsfunnel.operators.scores import score_histogram_labeled
from newsfunnel.plans.panels import project_panels
from newsfunnel.session import shared_dir
from newsfunnel.sources.sinks import write_table


def project_scorecard(stories: DataFrame, articles: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per catalog project: label, attributes, delivery counts, ratio and article count.

    Counts are aggregated per project first and then joined to the catalog,
    so only one row per project meets the join.  A project without stories
    gets zeros and a ratio of 100.  Ordered by id, descending.
    """
    backlog = backlog_by_project(stories.where(F.col("above_threshold").isNotNull()))
    article_counts = distinct_count(articles, ["project_id"], "id", "article_count")
    card = (
        catalog.join(backlog.withColumnRenamed("project_id", "id"), "id", "left")
        .join(article_counts.withColumnRenamed("project_id", "id"), "id", "left")
    )
    return card.select(
        "id",
        F.concat_ws(" - ", F.col("id").cast("string"), F.col("title")).alias("label"),
        "title", "language_model_id", "language_model", "min_confidence", "language", "country",
        "newscatcher_country", "media_collections", "search_terms", "rss_url",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in CATEGORIES],
        F.coalesce("above_threshold_pct", F.lit(100.0)).alias("above_threshold_pct"),
        F.coalesce("article_count", F.lit(0)).cast("long").alias("article_count"),
    ).orderBy(F.desc("id"))


def project_daily_panels(stories: DataFrame, articles: DataFrame, as_of=None) -> DataFrame:
    """(project_id, panel, day, series, value): the seven panels for every project in one job."""
    return project_panels(stories, articles, as_of, by_project=True)


@dataclass
class ProjectReport:
    """The panels of one project page and its side outputs."""

    panels: DataFrame
    scorecard: DataFrame
    histogram: DataFrame
    above_sample: DataFrame
    below_sample: DataFrame
    recent_articles: DataFrame
    relevance: DataFrame
    top_outlets: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.__dataclass_fields__}


class UnknownProject(ValueError):
    """The requested project is not in the current catalog."""


def check_project(catalog: DataFrame, project_id: int) -> None:
    """Raise UnknownProject unless the catalog has the project."""
    if catalog.where(F.col("id") == F.lit(int(project_id))).select("id").isEmpty():
        raise UnknownProject(f"project {project_id} is not in the current catalog")


def project_report(stories: DataFrame, articles: DataFrame, events: DataFrame, catalog: DataFrame,
                   project_id: int, as_of=None, now=None, seed: int | None = None) -> ProjectReport:
    """Report for one project of the current catalog; raises UnknownProject otherwise."""
    pid = int(project_id)
    check_project(catalog, pid)
    mine = stories.where(F.col("project_id") == F.lit(pid))
    my_articles = articles.where(F.col("project_id") == F.lit(pid))
    return ProjectReport(
        panels=project_panels(mine, my_articles, as_of),
        scorecard=project_scorecard(mine, my_articles, catalog.where(F.col("id") == F.lit(pid))),
        histogram=score_histogram_labeled(mine),
        above_sample=story_listing(sample_recent_stories(mine, pid, True, as_of=as_of, seed=seed)),
        below_sample=story_listing(sample_recent_stories(mine, pid, False, as_of=as_of, seed=seed)),
        recent_articles=article_listing(recent_articles(my_articles, pid, now=now)),
        relevance=relevance_share(events, as_of=as_of, project_id=pid),
        top_outlets=top_media_sources(my_articles),
    )


def write_project_report(report: ProjectReport, path: str) -> ProjectReport:
    """Write every table of a report as Parquet under `path/<name>`; returns the written tables."""
    return ProjectReport(**{name: write_table(df, f"{path}/{name}") for name, df in report.tables().items()})


def report_figures(report: ProjectReport, catalog: DataFrame) -> DataFrame:
    """(project_id, panel, day, series, value): every figure of an all-projects report as one table.

    Covers the projects of `catalog`.  Besides the daily panels these are
    'delivery' (stories per delivery state), 'alerts' (articles), 'relevance'
    (events per verdict) and 'scores' (stories per score label), without a day;
    the first three also show zeros.
    """
    def stacked(table: DataFrame, key: str, panel: str, series: dict[str, str]) -> DataFrame:
        entries = [F.struct(F.lit(label).alias("series"), F.col(c).cast("long").alias("value")) for label, c in series.items()]
        return table.select(F.col(key).alias("project_id"), F.lit(panel).alias("panel"),
                            F.lit(None).cast("date").alias("day"), F.inline(F.array(*entries)))

    figures = [
        report.panels,
        stacked(report.scorecard, "id", "delivery", {c: c for c in CATEGORIES}),
        stacked(report.scorecard, "id", "alerts", {"articles": "article_count"}),
        stacked(report.relevance, "project_id", "relevance", {"TRUE": "yes_count", "FALSE": "no_count", "NULL": "null_count"}),
        report.histogram.select("project_id", F.lit("scores").alias("panel"), F.lit(None).cast("date").alias("day"),
                                F.col("score_label").alias("series"), F.col("frequency").alias("value")),
    ]
    ids = catalog.select(F.col("id").alias("project_id"))
    return reduce(DataFrame.unionByName, figures).join(ids, "project_id", "left_semi")


def all_project_reports(stories: DataFrame, articles: DataFrame, events: DataFrame, catalog: DataFrame,
                        as_of=None, now=None, seed: int | None = None) -> ProjectReport:
    """Every table of the project page for every project at once, each with project_id.

    The same tables as project_report, computed by the all-projects operators
    (one grouped job per table instead of one job per project): panels of
    every project, the scorecard of every catalog project, per-project
    labelled score histograms, story listings of both samples of every project, the newest
    articles of every project, relevance shares of every catalog project and
    the largest outlets of every project.
    """
    from newsfunnel.operators.articles import top_media_sources_by_project
    from newsfunnel.operators.relevance import relevance_by_project
    from newsfunnel.operators.sampling import sample_recent_stories_by_project
    from newsfunnel.operators.scores import score_histogram_by_project

    shared_dir(stories.sparkSession)
    # A few rows for each project, stored once: the listings below read them several times.
    samples = sample_recent_stories_by_project(stories, as_of=as_of, seed=seed).checkpoint()

    def listing(side: bool) -> DataFrame:
        chosen = samples.where(F.col("above_threshold") == F.lit(side))
        listed = story_listing(chosen)
        return listed.join(chosen.select(F.col("stories_id").alias("id"), "project_id"), "id").select(
            "project_id", *listed.columns)

    newest = recent_articles(articles, None, now=now, by_project=True).checkpoint()
    return ProjectReport(
        panels=project_daily_panels(stories, articles, as_of),
        scorecard=project_scorecard(stories, articles, catalog),
        histogram=score_histogram_by_project(stories).select(
            "project_id", F.col("value").cast("string").alias("score_label"), "frequency"),
        above_sample=listing(True),
        below_sample=listing(False),
        recent_articles=article_listing(newest).join(newest.select("id", "project_id"), "id").select(
            "project_id", "id", "title", "source", "url", "publish_date"),
        relevance=relevance_by_project(events, catalog, as_of=as_of),
        top_outlets=top_media_sources_by_project(articles),
    )
