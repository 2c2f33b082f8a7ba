"""Article volumes, top outlets and the newest articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfunnel.functions.time import instant_before, since
from newsfunnel.operators.common import distinct_count, project_filter, top_distinct

LISTING_COLUMNS = ("id", "title", "source", "url", "publish_date")


def article_count(articles: DataFrame, project_id: int | None = None, by_project: bool = False) -> DataFrame:
    """One row: distinct articles of a project (or overall), 0 when none.

    With by_project, (project_id, articles) for every project with articles.
    """
    if by_project:
        return distinct_count(project_filter(articles, project_id), ["project_id"], "id", "articles")
    return project_filter(articles, project_id).agg(F.count_distinct("id").alias("articles"))


def article_counts_by_project(articles: DataFrame, catalog: DataFrame) -> DataFrame:
    """(project_id, articles) for every catalog project and every project with articles."""
    counts = distinct_count(articles, ["project_id"], "id", "articles")
    ids = catalog.select(F.col("id").alias("project_id")).where(F.col("project_id").isNotNull()).distinct()
    joined = ids.join(counts, "project_id", "full")
    return joined.select("project_id", F.coalesce("articles", F.lit(0)).cast("long").alias("articles"))


def _outlet_counts(articles: DataFrame, by_project: bool) -> DataFrame:
    keys = (["project_id"] if by_project else []) + ["media_name"]
    return distinct_count(articles, keys, "id", "story_count")


def top_media_sources(articles: DataFrame, project_id: int | None = None, k: int = 10,
                      by_project: bool = False) -> DataFrame:
    """(media_name, story_count): the k largest outlets, largest first.

    Outlet names are grouped exactly as stored and NULL is its own group.
    Ties at the cut are broken by name, NULL last.  With by_project, the k
    largest of every project, with project_id added.
    """
    if by_project:
        return top_media_sources_by_project(project_filter(articles, project_id), k)
    counts = _outlet_counts(project_filter(articles, project_id), False)
    return counts.orderBy(F.desc("story_count"), F.asc_nulls_last("media_name")).limit(int(k))


def top_media_sources_by_project(articles: DataFrame, k: int = 10) -> DataFrame:
    """(project_id, media_name, story_count): the k largest outlets of every project."""
    from pyspark.sql import Window

    counts = _outlet_counts(articles, True)
    window = Window.partitionBy("project_id").orderBy(F.desc("story_count"), F.asc_nulls_last("media_name"))
    ranked = counts.withColumn("_rank", F.row_number().over(window))
    return ranked.where(F.col("_rank") <= F.lit(int(k))).drop("_rank")


def approx_top_media_sources(articles: DataFrame, min_share: float = 0.02) -> DataFrame:
    """(project_id, media_name, story_count): outlets holding at least `min_share` of a project's articles.

    The per-outlet counts are exact, so every heavy hitter is returned and no
    lighter outlet.  They are joined with the project totals rather than
    ranked in a window, which would gather all outlets of a project in one task.
    Articles without a project_id count as one project.
    """
    counts = _outlet_counts(articles, True)
    totals = counts.groupBy(F.col("project_id").alias("_project")).agg(F.sum("story_count").alias("_total"))
    return counts.join(totals, F.col("project_id").eqNullSafe(F.col("_project"))).where(
        F.col("story_count") >= F.lit(float(min_share)) * F.col("_total")).drop("_project", "_total")


def recent_articles(articles: DataFrame, project_id: int | None = None, now=None, days: int = 30,
                    k: int = 100, by_project: bool = False) -> DataFrame:
    """The k newest articles published at or after `now - days` (an instant), newest first.

    With by_project, the k newest of every project, with project_id added.
    Future-dated articles are eligible.  Each article id appears once.
    """
    eligible = project_filter(articles, project_id).where(
        since(articles, instant_before(now, days), "publish_date"))
    cols = (["project_id"] if by_project else []) + list(LISTING_COLUMNS)
    top = top_distinct(eligible.select(*cols), k, [F.desc("publish_date")], "id",
                       partition_by=["project_id"] if by_project else [], order_columns=["publish_date"])
    order = (["project_id"] if by_project else []) + [F.desc("publish_date"), F.col("id")]
    return top.orderBy(*order)
