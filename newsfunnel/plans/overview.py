"""The overview of all projects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsfunnel.plans.panels import overview_panels


def overview_report(stories: DataFrame, articles: DataFrame, as_of=None) -> DataFrame:
    """(panel, day, series, value) over all projects.

    Panels: 'posted' (above-threshold stories by posting day, per platform),
    'published' and 'processed' (per platform), 'threshold' (processed
    stories per side) and 'events' (distinct article events by creation day).
    Stories use an 85-day window, articles a 45-day one.
    """
    return overview_panels(stories, articles, as_of)
