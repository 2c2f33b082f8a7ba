"""Exact rounding rules checked against Python's decimal arithmetic on generated values."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from newsfunnel.functions import half_even_percent
from newsfunnel.operators.scores import score_bin


def expected_percent(a: int, b: int) -> float:
    if b == 0:
        return 100.0
    return float((Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def test_half_even_percent_matches_decimal(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(0, 10_000), rng.randint(0, 10_000)) for _ in range(400)]
    # Exact ties at the third decimal, both parities, and a zero denominator.
    pairs += [(25, 800), (75, 800), (107, 4000), (1, 8), (3, 8), (0, 0), (7, 0), (10**12, 3)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(half_even_percent("a", "b")).collect()]
    assert got == [expected_percent(a, b) for a, b in pairs]


def expected_bin(x: float) -> float:
    """Shortest decimal text of the double, cut to 15 significant digits, then half up to one decimal."""
    d = Decimal(repr(x))
    if d != 0:
        d = d.quantize(Decimal(1).scaleb(d.adjusted() - 14), rounding=ROUND_HALF_UP)
    return float(d.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def test_score_bin_matches_decimal_rule(spark):
    rng = random.Random(6)
    values = [rng.random() for _ in range(300)]
    values += [i / 100 for i in range(0, 101, 5)]
    values += [i / 100 + 1e-16 for i in range(5, 100, 10)] + [i / 100 - 1e-16 for i in range(5, 100, 10)]
    values += [0.04999999999999999, 0.9499999999999999, 0.35000000000000003, 1.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "model_score double")
    got = [float(r[0]) for r in df.select(score_bin()).collect()]
    assert got == [expected_bin(v) for v in values]
