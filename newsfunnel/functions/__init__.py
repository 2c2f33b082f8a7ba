"""Column expressions shared by the operators (all built-in Spark functions)."""

from newsfunnel.functions.text import clean_title, url_headline
from newsfunnel.functions.time import (
    as_date,
    day_of,
    in_window,
    instant_before,
    timestamp_text,
    window_start,
)
from newsfunnel.functions.ratio import half_even_percent, share_percent

__all__ = [
    "as_date",
    "clean_title",
    "day_of",
    "half_even_percent",
    "in_window",
    "instant_before",
    "share_percent",
    "timestamp_text",
    "url_headline",
    "window_start",
]
