"""Time windows and timestamp formatting.

All event times are wall-clock `timestamp_ntz` values.  Window bounds are
built as `timestamp_ntz` literals so that they never pick up the session time
zone.

Spark does not skip Parquet row groups by zone-less timestamps, but it does by
dates.  Ingested tables therefore hold the date of each time in a column of
their own, which window filters test as well and which no result shows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = "dt.date | str"
TimestampLike = "dt.datetime | str"


def as_date(value: dt.date | str | None) -> dt.date:
    """Parse a reporting date; None means today on the driver's clock."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value: dt.datetime | str | None) -> dt.datetime:
    """Parse an instant; None means now on the driver's clock."""
    if value is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def ntz_literal(value: dt.datetime) -> Column:
    """A `timestamp_ntz` literal (a Python datetime passed to lit() is zoned)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def window_start(as_of: dt.date | str | None, days: int) -> dt.datetime:
    """Midnight of `as_of - days`: the inclusive lower bound of a look-back window."""
    return dt.datetime.combine(as_date(as_of) - dt.timedelta(days=int(days)), dt.time())


def instant_before(now: dt.datetime | str | None, days: int) -> dt.datetime:
    """The instant `now - days` (not rounded to midnight)."""
    return as_datetime(now) - dt.timedelta(days=int(days))


def _day_column(time_col: str) -> str:
    return f"_{time_col}_day"


def day_columns(df: DataFrame) -> list[str]:
    """The columns of `df` that hold the date of one of its times, for row-group skipping."""
    return [d for d in map(_day_column, df.columns) if d in df.columns]


def with_day_columns(df: DataFrame) -> DataFrame:
    """Add the date of every zone-less time, for window filters to skip row groups by."""
    times = [f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp_ntz"]
    return df.withColumns({_day_column(c): F.to_date(c) for c in times})


def without_day_columns(df: DataFrame) -> DataFrame:
    return df.drop(*day_columns(df))


def since(df: DataFrame, start: dt.datetime, *time_cols: str) -> Column:
    """Rows of `df` with one of these times at or after `start`; NULL times never match.

    Where the table holds the dates of these times, they are tested too.
    """
    late = reduce(or_, [F.col(c) >= ntz_literal(start) for c in time_cols])
    days = [_day_column(c) for c in time_cols]
    if set(days) <= set(df.columns):
        late = late & reduce(or_, [F.col(d) >= F.lit(start.date()) for d in days])
    return late


def in_window(df: DataFrame, col: str, as_of: dt.date | str | None, days: int) -> Column:
    """Rows whose time is at or after the window start; there is no upper bound.

    Future-dated rows are kept on purpose: the monitored systems guess
    publication dates and some guesses are ahead.
    """
    return since(df, window_start(as_of, days), col)


def day_of(col: str | Column) -> Column:
    """Calendar day of a wall-clock timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def timestamp_text(col: str | Column) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss`, plus `.ffffff` when the fraction is not zero.

    A plain cast trims trailing zeros of the fraction; padding the cast text
    back to six digits keeps the value zone-free (date_format would go through
    the session time zone).
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)
