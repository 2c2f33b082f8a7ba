"""Operators against brute-force Python written straight from their definitions, on generated input."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from newsfunnel import schemas
from newsfunnel.operators.common import top_distinct
from newsfunnel.sources import catalog as cat

ATTRS = [c for c in schemas.PROJECT_COLUMNS if c != "id"]


def random_fetches(rng: random.Random, n: int):
    """Made-up catalog fetches: projects come and go, titles and thresholds change, some fetches fail."""
    state = {pid: {"title": f"P{pid}", "min_confidence": 0.5} for pid in range(1, 6)}
    rows = []
    for i in range(n):
        for pid in list(state):
            if rng.random() < 0.2:
                state[pid]["title"] = rng.choice(["A", "B", "C"])
            if rng.random() < 0.1:
                state[pid]["min_confidence"] = rng.choice([0.5, 0.6, None])
        present = [pid for pid in state if rng.random() < 0.8]
        objects = [{"id": pid, "language_model_id": 1, "rss_url": None, **state[pid]} for pid in present]
        kind = rng.random()
        if kind < 0.1:
            status, body = 502, "<html>bad gateway</html>"
        elif kind < 0.15:
            status, body = 200, "[]"
        elif kind < 0.2:
            status, body = 200, json.dumps(objects)[:-5]
        else:
            status, body = 200, json.dumps(objects)
        rows.append((100 + i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), "projects.json", status, body))
    return rows


def brute_history(rows):
    accepted = []
    for fetch_id, at, _, status, body in sorted(rows, key=lambda r: (r[1], r[0])):
        try:
            objects = json.loads(body)
        except ValueError:
            continue
        if status == 200 and isinstance(objects, list) and objects and all(
                isinstance(o, dict) and {"id", "language_model_id", "rss_url"} <= set(o) for o in objects):
            accepted.append((at, {o["id"]: tuple(o.get(a) for a in ATTRS) for o in objects}))
    versions = []
    open_runs = {}
    for i, (at, projects) in enumerate(accepted):
        for pid, (values, start) in list(open_runs.items()):
            if projects.get(pid) != values:
                versions.append((pid, values, start, at))
                del open_runs[pid]
        for pid, values in projects.items():
            if pid not in open_runs:
                open_runs[pid] = (values, at)
    versions += [(pid, values, start, None) for pid, (values, start) in open_runs.items()]
    return sorted(((pid, values[ATTRS.index("title")], values[ATTRS.index("min_confidence")], start, end)
                   for pid, values, start, end in versions), key=repr)


def test_catalog_history_matches_brute_force(spark):
    for seed in range(3):
        rows = random_fetches(random.Random(seed), 25)
        df = spark.createDataFrame(rows, schemas.CATALOG_FETCHES)
        got = sorted(((r.id, r.title, r.min_confidence, r.valid_from, r.valid_to)
                      for r in cat.merge_catalog_history(df).collect()), key=repr)
        assert got == brute_history(rows), seed


def test_top_distinct_matches_brute_force_with_hot_copies(spark):
    rng = random.Random(9)
    # Made-up rows: groups of very different sizes, ties in the order value,
    # and one key repeated many times as exact copies.
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, rng.randint(0, 20)) for i in range(400)]
    rows += [rows[0]] * 500
    df = spark.createDataFrame(rows, "g long, k long, v long").repartition(7)
    got = top_distinct(df, 5, [F.desc("v")], "k", partition_by=["g"], order_columns=["v"])
    expected = set()
    for g in {r[0] for r in rows}:
        unique = sorted({(k, v) for gg, k, v in rows if gg == g}, key=lambda kv: (-kv[1], kv[0]))
        expected |= {(g, k, v) for k, v in unique[:5]}
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def random_stories(rng: random.Random, n: int):
    """Made-up stories with NULLs, exact copies, unlisted sources, future and old dates."""
    sources = ["media-cloud", "newscatcher", "wayback-machine", "newsdata.io", "google-alerts", "newsdata", None]
    base = dt.datetime(2024, 1, 31)
    rows = []
    for i in range(n):
        def when():
            r = rng.random()
            if r < 0.1:
                return None
            return base + dt.timedelta(days=rng.randint(-120, 10), seconds=rng.randint(0, 86399))
        score = None if rng.random() < 0.1 else rng.choice([round(rng.random(), 4), rng.randint(0, 20) * 0.05])
        above = None if score is None or rng.random() < 0.05 else score >= 0.5
        rows.append((i, rng.randint(1, 4), rng.choice(sources), f"https://x.example/{i}", score, above,
                     when(), when(), when() if above else None))
    rows += rng.sample(rows, n // 10)
    return rows


AS_OF = dt.date(2024, 1, 31)
LO = dt.datetime(2023, 11, 7)
PLATFORMS = set(schemas.PLATFORMS)


def test_story_counters_match_brute_force(spark):
    from newsfunnel.operators import daily, delivery

    rows = random_stories(random.Random(21), 600)
    df = spark.createDataFrame(rows, schemas.STORIES).repartition(5)
    unique = {r[0]: r for r in rows}.values()

    got = sorted(map(tuple, daily.daily_by_platform(df, "posted_date", AS_OF).collect()))
    counts = {}
    for r in unique:
        if r[8] is not None and r[8] >= LO and r[2] in PLATFORMS:
            counts[(r[8].date(), r[2])] = counts.get((r[8].date(), r[2]), 0) + 1
    assert got == sorted((d, p, n) for (d, p), n in counts.items())

    got = sorted(map(tuple, daily.daily_by_threshold(df, AS_OF).collect()))
    counts = {}
    for r in unique:
        if r[7] is not None and r[7] >= LO and r[5] is not None:
            key = (r[7].date(), "Above" if r[5] else "Below")
            counts[key] = counts.get(key, 0) + 1
    assert got == sorted((d, t, n) for (d, t), n in counts.items())

    got = {r.project_id: tuple(r)[1:] for r in delivery.backlog_by_project(df).collect()}
    for pid in {r[1] for r in unique}:
        mine = [r for r in unique if r[1] == pid]
        a = sum(1 for r in mine if r[5] is True and r[8] is None)
        b = sum(1 for r in mine if r[5] is True and r[8] is not None)
        c = sum(1 for r in mine if r[5] is False)
        pct = 100.0 if c == 0 else float(
            (Decimal(100 * (a + b)) / Decimal(c)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
        assert got[pid] == (a, b, c, pct)

    dense = daily.extend_to_today(df, AS_OF).collect()
    per_day = {}
    for r in unique:
        if r[7] is not None and r[7] >= LO:
            per_day[r[7].date()] = per_day.get(r[7].date(), 0) + 1
    first, last = min(per_day), max(max(per_day), AS_OF)
    calendar = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    assert [tuple(r) for r in dense] == [(d, per_day.get(d, 0)) for d in calendar]


def random_articles(rng: random.Random, n: int):
    """Made-up articles: skewed outlets with spacing and case variants, NULL events and dates, copies."""
    outlets = ["Diario", "Diario ", "diario", "Eco", "Voz", None]
    base = dt.datetime(2024, 1, 31, 12)
    rows = []
    for i in range(n):
        def when():
            if rng.random() < 0.08:
                return None
            return base - dt.timedelta(days=rng.randint(-3, 70), hours=rng.randint(0, 23))
        event = None if rng.random() < 0.1 else rng.randint(1, 40)
        outlet = outlets[0] if rng.random() < 0.4 else rng.choice(outlets)
        rows.append((i, rng.randint(1, 3), f"T{i}", "media-cloud", f"u{i}", outlet, event, when(), when()))
    rows += rng.sample(rows, n // 8)
    return rows


def test_article_operators_match_brute_force(spark):
    from newsfunnel.operators import articles as art
    from newsfunnel.operators import daily

    rows = random_articles(random.Random(33), 500)
    df = spark.createDataFrame(rows, schemas.ARTICLES).repartition(4)
    unique = list({r[0]: r for r in rows}.values())
    lo45 = dt.datetime(2023, 12, 17)

    got = sorted(map(tuple, daily.events_by_creation_day(df, AS_OF).collect()))
    days = {}
    for r in unique:
        if r[8] is not None and r[8] >= lo45:
            days.setdefault(r[8].date(), set())
            if r[6] is not None:
                days[r[8].date()].add(r[6])
    assert got == sorted((d, len(e)) for d, e in days.items())

    got = {(r.project_id, r.media_name): r.story_count for r in art.top_media_sources_by_project(df, 3).collect()}
    for pid in {r[1] for r in unique}:
        counts = {}
        for r in unique:
            if r[1] == pid:
                counts[r[5]] = counts.get(r[5], 0) + 1
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:3]
        assert {m: n for (p, m), n in got.items() if p == pid} == dict(ranked)

    now = dt.datetime(2024, 1, 31, 12)
    got = [r.id for r in art.recent_articles(df, 2, now=now, k=7).collect()]
    eligible = sorted((r for r in unique if r[1] == 2 and r[7] is not None and r[7] >= now - dt.timedelta(days=30)),
                      key=lambda r: (-r[7].timestamp(), r[0]))
    assert got == [r[0] for r in eligible[:7]]


def test_relevance_share_matches_brute_force(spark):
    from newsfunnel.operators import relevance

    rng = random.Random(44)
    rows = [(i, rng.randint(1, 3), rng.choice([True, False, None]),
             None if rng.random() < 0.1 else dt.datetime(2024, 1, 31) - dt.timedelta(days=rng.randint(0, 90)))
            for i in range(300)]
    df = spark.createDataFrame(rows, schemas.ARTICLE_EVENTS)
    for pid in (None, 1, 2, 3):
        kept = [r for r in rows if r[3] is not None and r[3] >= dt.datetime(2023, 12, 17) and pid in (None, r[1])]
        counts = {"TRUE": sum(r[2] is True for r in kept), "FALSE": sum(r[2] is False for r in kept),
                  "NULL": sum(r[2] is None for r in kept)}
        total = sum(counts.values())
        got = {r.category: (r["count"], r.percentage)
               for r in relevance.relevance_share(df, AS_OF, project_id=pid).collect()}
        assert got == {c: (n, 100.0 * n / total if total else None) for c, n in counts.items()}


def test_score_histograms_match_brute_force(spark):
    from decimal import ROUND_HALF_UP

    from newsfunnel.operators import scores

    rows = random_stories(random.Random(55), 500)
    df = spark.createDataFrame(rows, schemas.STORIES).repartition(3)
    unique = {r[0]: r for r in rows}.values()

    def bin_of(x: float) -> float:
        d = Decimal(repr(x))
        if d != 0:
            d = d.quantize(Decimal(1).scaleb(d.adjusted() - 14), rounding=ROUND_HALF_UP)
        return float(d.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))

    expected = {}
    for r in unique:
        if r[4] is not None:
            key = (r[1], bin_of(r[4]))
            expected[key] = expected.get(key, 0) + 1
    got = {(r.project_id, r.value): r.frequency for r in scores.score_histogram_by_project(df).collect()}
    assert got == expected
