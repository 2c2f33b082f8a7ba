"""Small hand-built tables with the edge cases each operator must get right.

All rows are made up for the tests.  The clock is pinned: as_of 2024-01-31
and now 2024-01-31 12:00:00.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from newsfunnel import schemas

AS_OF = dt.date(2024, 1, 31)
NOW = dt.datetime(2024, 1, 31, 12, 0, 0)


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


STORY_ROWS = [
    # stories_id, project_id, source, url, model_score, above, published, processed, posted
    (1, 1, "media-cloud", "https://x.example/a/city-council_VOTES", 0.95, True,
     "2024-01-29 08:00:00", "2024-01-30 09:00:00", "2024-01-30 10:00:00"),
    (2, 1, "newscatcher", "https://x.example/caso--en-méxico/", 0.85, True,
     "2024-02-05 00:00:00", "2024-01-30 23:59:59", None),
    (3, 1, "media-cloud", "https://x.example/big-story.html?ref=Feed", 0.25, False,
     None, "2023-11-07 00:00:00", None),
    (4, 1, "newsdata.io", "https://x.example/o'neil-2nd-trial", 0.15, False,
     "2023-11-06 00:00:00", "2023-11-06 23:59:59", None),
    (5, 1, "google-alerts", "https://x.example/-one%20two-", 0.149, False,
     "2024-01-29 00:00:00", "2024-01-30 01:00:00", None),
    (6, 1, "wayback-machine", "https://x.example/", None, None,
     "2024-01-29 00:00:00", "2024-01-30 02:00:00", None),
    (7, 2, "media-cloud", "no-slash", 0.7, True,
     "2023-11-12 00:00:00", "2024-01-15 00:00:00", "2024-01-16 00:00:00"),
]
# A repeated copy of story 1, as the exports contain.
STORY_ROWS.append(STORY_ROWS[0])

ARTICLE_ROWS = [
    # id, project_id, title, source, url, media_name, article_event_id, publish_date, created_at
    (1, 1, "city-council_VOTES", "media-cloud", "https://a.example/1", "A", 10,
     "2024-01-01 12:00:00", "2024-01-02 08:00:00"),
    (2, 1, "  doubled  spaces ", "media-cloud", "https://a.example/2", "A", 10,
     "2024-01-01 11:59:59", "2024-01-02 09:00:00"),
    (3, 1, None, "newscatcher", "https://a.example/3", "B", 10,
     "2024-01-20 00:00:00", "2024-01-20 00:00:00"),
    (4, 1, "-_-", "newscatcher", "https://a.example/4", None, None,
     None, "2024-01-21 00:00:00"),
    (5, 2, "ÉL PAÍS", "newscatcher", "https://a.example/5", "B", 11,
     "2023-12-16 00:00:00", "2023-12-17 00:00:00"),
]
ARTICLE_ROWS.append(ARTICLE_ROWS[2])

EVENT_ROWS = [
    (10, 1, True, "2024-01-20 00:00:00"),
    (11, 2, False, "2023-12-17 00:00:00"),
    (12, 1, None, "2024-01-05 00:00:00"),
    (13, 1, True, None),
    (14, 1, False, "2023-12-16 23:59:59"),
]


def _frame(spark: SparkSession, rows, schema, time_positions) -> DataFrame:
    fixed = []
    for r in rows:
        r = list(r)
        for i in time_positions:
            r[i] = ts(r[i])
        fixed.append(tuple(r))
    return spark.createDataFrame(fixed, schema)


def stories(spark: SparkSession) -> DataFrame:
    return _frame(spark, STORY_ROWS, schemas.STORIES, (6, 7, 8))


def articles(spark: SparkSession) -> DataFrame:
    return _frame(spark, ARTICLE_ROWS, schemas.ARTICLES, (7, 8))


def events(spark: SparkSession) -> DataFrame:
    return _frame(spark, EVENT_ROWS, schemas.ARTICLE_EVENTS, (3,))
