"""Headline and title cleaning as native Spark string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators turned into a single space: '-', '_' and any Unicode white space,
# including the ASCII information separators that Python also treats as space.
# The zero-width space (U+200B) is not white space and is kept.
_SEPARATORS = r"(?U)[-_\s\x1c-\x1f]+"


def clean_title(col: str | Column) -> Column:
    """Separators to spaces, white space collapsed and trimmed, each word capitalised.

    `initcap` lower-cases the word and upper-cases its first character, with
    words delimited by single spaces, which the replacement guarantees.
    NULL stays NULL; a title made only of separators becomes ''.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(F.trim(F.regexp_replace(c, _SEPARATORS, " ")))


def url_headline(col: str | Column) -> Column:
    """Readable headline from the last path part of a URL.

    The URL is split on '/'; the last part is used, or the one before it when
    the last is empty (one trailing slash).  Extensions, query strings and
    percent-escapes are kept as they are.  An empty URL gives '' and NULL
    gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    last = F.split_part(c, F.lit("/"), F.lit(-1))
    before_last = F.split_part(c, F.lit("/"), F.lit(-2))
    part = F.when(last == "", before_last).otherwise(last)
    return clean_title(part)
