"""Stories followed to the articles stored from them and to the reviewers' verdicts.

The links between the two databases are rows of (article_id, stories_id).  A
link is whole when both ids exist in their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsfunnel.session import shared_dir, stored


def reviewed_stories(links: DataFrame, articles: DataFrame, events: DataFrame) -> DataFrame:
    """(stories_id, judged, relevant) for every story stored as an article.

    `judged`: an event of one of its articles has a verdict; `relevant`: one
    of these verdicts is positive.
    """
    stored = articles.select(F.col("id").alias("article_id"), "article_event_id").distinct()
    verdicts = events.select(F.col("id").alias("article_event_id"), "is_relevant")
    pairs = links.where(F.col("stories_id").isNotNull()).select("stories_id", "article_id").distinct()
    return (pairs.join(stored, "article_id").join(verdicts, "article_event_id", "left").groupBy("stories_id")
            .agg(F.bool_or(F.col("is_relevant").isNotNull()).alias("judged"),
                 F.coalesce(F.bool_or("is_relevant"), F.lit(False)).alias("relevant")))


def delivery_funnel_by_project(stories: DataFrame, links: DataFrame, articles: DataFrame, events: DataFrame) -> DataFrame:
    """(project_id, week, scored, above, posted, stored, relevant): how far each week's stories came.

    A story counts once, in the week (from Monday) and project in which it was
    processed, and in each stage only if it passed the one before.  Stories
    without a processing time are left out.
    """
    unique = (stories.where(F.col("processed_date").isNotNull())
              .select("stories_id", "project_id", F.trunc(F.to_date("processed_date"), "week").alias("week"),
                      F.coalesce("above_threshold", F.lit(False)).alias("above"),
                      F.col("posted_date").isNotNull().alias("posted")).distinct())
    posted = F.col("above") & F.col("posted")
    stored = posted & F.col("relevant").isNotNull()
    stages = {"above": F.col("above"), "posted": posted, "stored": stored, "relevant": stored & F.col("relevant")}
    return (unique.join(reviewed_stories(links, articles, events), "stories_id", "left").groupBy("project_id", "week")
            .agg(F.count("*").alias("scored"), *[F.count_if(cond).alias(name) for name, cond in stages.items()]))


def threshold_tradeoff_by_project(stories: DataFrame, links: DataFrame, articles: DataFrame, events: DataFrame,
                                  step: int = 5) -> DataFrame:
    """(project_id, threshold_pct, passing, relevant_passing, precision, recall) for thresholds 0 to 100.

    Covers the scored stories whose articles have a reviewer's verdict.  All
    thresholds are counted in one aggregate, so no row is multiplied.
    """
    reviewed = reviewed_stories(links, articles, events).where("judged")
    scored = stories.where(F.col("model_score").isNotNull()).select("stories_id", "project_id", "model_score").distinct()
    steps = list(range(0, 101, step))
    passing = [F.col("model_score") >= F.lit(pct / 100) for pct in steps]
    counts = scored.join(reviewed, "stories_id").groupBy("project_id").agg(
        F.count_if("relevant").alias("all_relevant"),
        F.array(*[F.struct(F.lit(pct).alias("threshold_pct"), F.count_if(ok).alias("passing"),
                           F.count_if(ok & F.col("relevant")).alias("relevant_passing"))
                  for pct, ok in zip(steps, passing, strict=True)]).alias("steps"))
    return counts.select("project_id", "all_relevant", F.inline("steps")).select(
        "project_id", "threshold_pct", "passing", "relevant_passing",
        F.try_divide("relevant_passing", "passing").alias("precision"),
        F.try_divide("relevant_passing", "all_relevant").alias("recall"))


def delivery_reconciliation(stories: DataFrame, links: DataFrame, articles: DataFrame) -> DataFrame:
    """(issue, stories_id, article_id, project_id): every mismatch between posted stories and stored articles.

    'not_stored': posted, but without a whole link.  'no_story': an article
    without a whole link.  'no_article': a link to a missing article.  Whole
    links: 'not_posted', 'other_project' and, for stories with several of them,
    'stored_twice'.  project_id is the story's, or else the article's.

    Most stories are neither posted nor linked.  They are dropped in the first
    join, which shuffles the stories once; all that follows is as small as the
    links and the mismatches.
    """
    pairs = stored(links.where(F.col("stories_id").isNotNull()).select("stories_id", "article_id").distinct(), "links")
    known = stored(articles.select(F.col("id").alias("article_id"), F.col("project_id").alias("article_project")).distinct(), "linked_articles")
    # An id with very many repeated rows: Spark only divides its task in the join if both sides come straight from files.
    # So the linked ids are stored first, and repeated rows are dropped afterwards.
    linked = stored(pairs.select("stories_id").distinct().withColumn("linked", F.lit(True)), "linked_stories")
    own = stored(stories.select("stories_id", F.col("project_id").alias("story_project"), F.col("posted_date").isNotNull().alias("posted"))
                 .join(linked, "stories_id", "left").where("linked or posted"), "linked_or_posted")
    found = stored(pairs.join(own.where("linked").drop("linked").distinct(), "stories_id", "left").join(known, "article_id", "left"), "found_links")
    has_article = F.col("article_project").isNotNull()
    is_whole = F.col("story_project").isNotNull() & has_article
    whole = found.where(is_whole)
    per_story = stored(whole.groupBy("stories_id").agg(F.count("*").alias("links")), "links_of_stories")
    project = F.coalesce("story_project", "article_project").alias("project_id")

    def issue(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(name).alias("issue"), "stories_id", "article_id", project)

    no_article = F.lit(None).cast("long")
    # A story or article without a whole link can only have links that are not whole.
    broken = found.where(~is_whole)
    not_stored = own.where("posted and linked is null").select("stories_id", "story_project").distinct().unionByName(
        broken.where("posted").select("stories_id", "story_project").distinct().join(per_story, "stories_id", "left_anti"))
    unlinked = known.join(whole.select("article_id"), "article_id", "left_anti").join(
        broken.where(has_article).select("article_id", "stories_id", "story_project"), "article_id", "left")
    issues = [
        issue("not_stored", not_stored.withColumns({"article_id": no_article, "article_project": no_article})),
        issue("no_story", unlinked),
        issue("no_article", found.where(~has_article)),
        issue("not_posted", whole.where("not posted")),
        issue("other_project", whole.where("story_project <> article_project")),
        issue("stored_twice", whole.join(stored(per_story.where("links > 1"), "stories_stored_twice"), "stories_id")),
    ]
    result = issues[0]
    for rows in issues[1:]:
        result = result.unionByName(rows)
    return result


def relink_articles(articles: DataFrame, links: DataFrame, stories: DataFrame) -> DataFrame:
    """(id, project_id, created_at, stories_id, posted_date): for each article without a whole link, its likely story.

    That is the story of the same project, itself without a whole link, that
    was posted last before the article was created (ties: the largest id); NULL
    if there is none.  One story may be suggested for several articles.

    The search goes day by day: the last story of every earlier day is known
    from one row a day, and only articles and stories of one project and day
    have to be put in order together, however large a project is.
    """
    shared_dir(stories.sparkSession)
    whole = (links.where("stories_id is not null").select("article_id", "stories_id").distinct()
             .join(articles.select(F.col("id").alias("article_id")).distinct(), "article_id")
             .join(stories.select("stories_id").distinct(), "stories_id").checkpoint())
    open_articles = (articles.select("id", "project_id", "created_at").distinct()
                     .join(whole.select(F.col("article_id").alias("id")).distinct(), "id", "left_anti"))
    open_stories = (stories.where("posted_date is not null and project_id is not null").select("stories_id", "project_id", "posted_date").distinct()
                    .join(whole.select("stories_id").distinct(), "stories_id", "left_anti"))

    story = F.struct("posted_date", "stories_id")
    rows = open_articles.where("created_at is not null").select(
        "project_id", F.col("created_at").alias("at"), F.lit(1).alias("kind"), "id", F.lit(None).cast(
            "struct<posted_date:timestamp_ntz,stories_id:bigint>").alias("story")).unionByName(
        open_stories.select("project_id", F.col("posted_date").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("id"), story.alias("story")))
    rows = rows.withColumn("day", F.to_date("at")).checkpoint()

    days = rows.groupBy("project_id", "day").agg(F.max("story").alias("latest"))
    earlier = Window.partitionBy("project_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("project_id", "day", F.max("latest").over(earlier).alias("before")).where("before is not null")
    so_far = Window.partitionBy("project_id", "day").orderBy("at", "kind").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (rows.withColumn("same_day", F.max("story").over(so_far)).where("kind = 1").join(days, ["project_id", "day"], "left")
             .select("id", F.coalesce("same_day", "before").alias("story")))
    return open_articles.join(found, "id", "left").select("id", "project_id", "created_at", "story.stories_id", "story.posted_date")
