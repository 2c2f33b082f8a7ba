"""Headlines from URLs, cleaned titles and timestamp text."""

from __future__ import annotations

import datetime as dt

import pytest

from newsfunnel.functions import clean_title, timestamp_text, url_headline
from newsfunnel.operators import listing
from tests import fixtures as fx

HEADLINES = [
    ("https://x.example/a/city-council_VOTES", "City Council Votes"),
    ("https://x.example/caso--en-méxico/", "Caso En México"),
    ("https://x.example/big-story.html?ref=Feed", "Big Story.html?ref=feed"),
    ("https://x.example/o'neil-2nd-trial", "O'neil 2nd Trial"),
    ("https://x.example/-one%20two-", "One%20two"),
    ("https://x.example/", "X.example"),
    ("no-slash", "No Slash"),
    ("https://x.example/a//", ""),
    ("", ""),
    (None, None),
]


@pytest.mark.parametrize("url,expected", HEADLINES)
def test_url_headline(spark, url, expected):
    df = spark.createDataFrame([(url,)], "url string")
    assert df.select(url_headline("url")).first()[0] == expected


def python_clean(title):
    """The reference rule written plainly in Python, for comparison."""
    if title is None:
        return None
    return " ".join(w[:1].upper() + w[1:].lower() for w in title.replace("-", " ").replace("_", " ").split())


TITLES = [
    "  Festival  de  Norte ",
    "ALL CAPS TITLE",
    "zero​width space",
    "tab\tand\nnewline",
    "no break　ideographic",
    "-_-",
    "mixed-Case_words here",
    "año nuevo en são paulo",
    "",
]


@pytest.mark.parametrize("title", TITLES)
def test_clean_title_matches_plain_rule(spark, title):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(clean_title("t")).first()[0] == python_clean(title)


def test_clean_title_is_idempotent(spark):
    df = spark.createDataFrame([(t,) for t in TITLES], "t string")
    once = df.select(clean_title("t").alias("t"))
    twice = once.select(clean_title("t").alias("t"))
    assert [r.t for r in once.collect()] == [r.t for r in twice.collect()]


def test_timestamp_text_pads_fraction(spark):
    rows = [(dt.datetime(2023, 7, 29, 19, 10, 55, 300000),), (dt.datetime(2023, 7, 29, 19, 10, 55),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(timestamp_text("t")).collect()]
    assert got == ["2023-07-29 19:10:55.300000", "2023-07-29 19:10:55", None]


def test_story_listing_one_row_per_story(spark):
    got = listing.story_listing(fx.stories(spark))
    assert got.columns == ["id", "headline", "model_score", "url", "source", "published_date"]
    rows = {r.id: r for r in got.collect()}
    assert len(rows) == 7
    assert rows[1].headline == "City Council Votes" and rows[1].published_date == "2024-01-29 08:00:00"
    assert rows[3].published_date is None


def test_normalize_titles(spark):
    got = {r.id: r.clean_title for r in listing.normalize_titles(fx.articles(spark)).collect()}
    assert got == {1: "City Council Votes", 2: "Doubled Spaces", 3: None, 4: "", 5: "Él País"}


def python_headline(url):
    """The headline rule written plainly in Python, for comparison."""
    if url is None:
        return None
    parts = url.split("/")
    part = parts[-1] if parts[-1] != "" else (parts[-2] if len(parts) > 1 else "")
    return python_clean(part)


# Characters for generated titles and URLs: letters with and without accents,
# digits, separators (ASCII and Unicode white space, a zero-width space that is
# not white space), slashes and punctuation.
ALPHABET = list("abcXYZ019áéíóúñçãõÁÉÑÇ") + [" ", "  ", "-", "_", "\t", "\n", "\xa0", "　", "​", "\x1f",
                                              "/", "//", ".", ",", "'", "%20", "?", "="]


def generated(n: int, seed: int) -> list[str]:
    import random

    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_clean_title_matches_plain_rule_on_generated_text(spark):
    texts = generated(600, 11)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clean_title("t")).collect()]
    assert got == [python_clean(t) for t in texts]


def test_url_headline_matches_plain_rule_on_generated_urls(spark):
    urls = ["https://x.example/" + t for t in generated(300, 12)] + generated(300, 13)
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(url_headline("u")).collect()]
    assert got == [python_headline(u) for u in urls]
