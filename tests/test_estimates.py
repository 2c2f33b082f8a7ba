"""Jobs whose result is a sample, an estimate or a model: checked against exact brute force."""

from __future__ import annotations

import os

import pytest

from newsfunnel import jobs, schemas
from newsfunnel.operators import sampling
from tests import fixtures as fx
from tests.compare import duck
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_sample_is_distinct_eligible_and_sized(spark, sf001):
    got = jobs.sample_recent_stories(spark, sf001, project_id=35, above_threshold=False, k=5, seed=7)
    rows = got.collect()
    ids = [r.stories_id for r in rows]
    assert len(ids) == len(set(ids)) == 5
    eligible = {r[0] for r in duck(sf001).execute(
        "SELECT stories_id FROM stories WHERE project_id = 35 AND NOT above_threshold "
        "AND published_date >= TIMESTAMP '2023-11-12 00:00:00'").fetchall()}
    assert set(ids) <= eligible


def test_sample_takes_all_when_few_and_collapses_copies(spark):
    got = sampling.sample_recent_stories(fx.stories(spark), 1, True, k=5, as_of=fx.AS_OF)
    assert sorted(r.stories_id for r in got.collect()) == [1, 2]
    got = sampling.sample_recent_stories(fx.stories(spark), 2, True, k=5, as_of=fx.AS_OF)
    assert [r.stories_id for r in got.collect()] == [7]


def test_sample_repeatable_with_seed_and_varies_without(spark, sf001):
    a = {r.stories_id for r in jobs.sample_recent_stories(spark, sf001, project_id=35, seed=3).collect()}
    b = {r.stories_id for r in jobs.sample_recent_stories(spark, sf001, project_id=35, seed=3).collect()}
    c = {r.stories_id for r in jobs.sample_recent_stories(spark, sf001, project_id=35, seed=4).collect()}
    assert a == b and a != c


def test_sample_is_roughly_uniform(spark):
    # 20 made-up eligible stories; over many seeds each is drawn about k/20 of the time.
    rows = [(i, 1, "media-cloud", None, 0.9, True, fx.ts("2024-01-20 00:00:00"), None, None) for i in range(20)]
    from newsfunnel import schemas
    df = spark.createDataFrame(rows, schemas.STORIES).cache()
    counts = dict.fromkeys(range(20), 0)
    for seed in range(60):
        for r in sampling.sample_recent_stories(df, 1, True, k=5, as_of=fx.AS_OF, seed=seed).collect():
            counts[r.stories_id] += 1
    assert sum(counts.values()) == 300
    assert min(counts.values()) >= 3 and max(counts.values()) <= 30


def test_samples_by_project_respect_k_per_side(spark, tables):
    got = jobs.sample_recent_stories_by_project(spark, tables, k=5, seed=1)
    assert got.columns == list(schemas.STORY_COLUMNS)
    per = {}
    for r in got.collect():
        per.setdefault((r.project_id, r.above_threshold), []).append(r.stories_id)
    eligible = dict(((p, a), n) for p, a, n in duck(tables).execute(
        "SELECT project_id, above_threshold, count(DISTINCT stories_id) FROM stories "
        "WHERE above_threshold IS NOT NULL AND published_date >= TIMESTAMP '2023-11-12 00:00:00' "
        "GROUP BY 1, 2").fetchall())
    assert set(per) == set(eligible)
    for key, ids in per.items():
        assert len(ids) == len(set(ids)) == min(5, eligible[key])


def test_approx_events_within_bounds(spark, tables):
    approx = {r.day: r.unique_event_count for r in jobs.approx_events_by_creation_day(spark, tables).collect()}
    exact = dict(duck(tables).execute(
        "SELECT CAST(created_at AS DATE), count(DISTINCT article_event_id) FROM articles "
        "WHERE created_at >= TIMESTAMP '2023-12-17 00:00:00' GROUP BY 1").fetchall())
    assert set(approx) == set(exact)
    good = sum(1 for d, n in exact.items() if abs(approx[d] - n) <= max(0.05 * n, 2 if n <= 40 else 0))
    assert good >= 0.95 * len(exact)
    assert all((approx[d] == 0) == (n == 0) for d, n in exact.items())


def test_approx_quantiles_rank_bounds(spark, tables):
    got = jobs.approx_score_quantiles(spark, tables).collect()
    con = duck(tables)
    scores = {}
    for p, _, s in con.execute("SELECT DISTINCT project_id, stories_id, model_score FROM stories "
                            "WHERE model_score IS NOT NULL").fetchall():
        scores.setdefault(p, []).append(s)
    assert {r.project_id for r in got} == set(scores)
    for r in got:
        values = scores[r.project_id]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_relevance_model_beats_chance_on_held_out_events(spark, tables):
    scored = jobs.relevance_title_model(spark, tables)
    rows = scored.collect()
    titled = {r[0] for r in duck(tables).execute(
        "SELECT DISTINCT e.id FROM article_events e JOIN articles a ON a.article_event_id = e.id "
        "WHERE a.title IS NOT NULL").fetchall()}
    assert {r.id for r in rows} == titled
    assert all(0.0 <= r.p_relevant <= 1.0 for r in rows)
    held = [(r.p_relevant, r.is_relevant) for r in rows if r.id % 5 == 0 and r.is_relevant is not None]
    pos = [p for p, y in held if y]
    neg = [p for p, y in held if not y]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.70, auc


def test_delivery_lag_against_brute_force(spark, tables):
    got = {r.project_id: r for r in jobs.delivery_lag_by_project(spark, tables).collect()}
    lags = {}
    for p, _, lag in duck(tables).execute(
            "SELECT DISTINCT project_id, stories_id, "
            "epoch_us(posted_date) - epoch_us(processed_date) FROM stories "
            "WHERE posted_date IS NOT NULL AND processed_date IS NOT NULL").fetchall():
        lags.setdefault(p, []).append(lag / 3_600_000_000.0)
    assert set(got) == set(lags)
    for p, values in lags.items():
        r = got[p]
        n = len(values)
        assert r.posted == n
        assert abs(r.lag_max_hours - max(values)) < 1e-9
        assert abs(r.late_share - sum(1 for v in values if v > 24) / n) < 1e-12
        for q, v in ((0.5, r.lag_p50_hours), (0.9, r.lag_p90_hours)):
            assert sum(1 for x in values if x < v) <= q * n + 0.01 * n
            assert sum(1 for x in values if x <= v) >= q * n - 0.01 * n
