"""Ratios that must round exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even_percent(numerator: str | Column, denominator: str | Column, empty: float = 100.0) -> Column:
    """100 * n / d rounded to two decimals with ties to even, for counts n >= 0, d >= 0.

    Floating point cannot represent most ties (2.675 is stored just below the
    tie), so the quotient is formed on integers: q = 10000 n div d, and the
    remainder decides the last digit.  `empty` is returned when d is 0.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    scaled = n * F.lit(10000)
    q = F.call_function("div", scaled, d)
    twice_r = (scaled % d) * F.lit(2)
    bump = F.when((twice_r > d) | ((twice_r == d) & (q % 2 == 1)), F.lit(1)).otherwise(F.lit(0))
    return F.when(d == 0, F.lit(float(empty))).otherwise((q + bump).cast("double") / F.lit(100.0))


def share_percent(part: str | Column, total: str | Column) -> Column:
    """Unrounded 100 * part / total; NULL when the total is 0."""
    p = _col(part)
    t = _col(total)
    return F.when(t != 0, F.lit(100.0) * p / t)
