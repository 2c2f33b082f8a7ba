"""The catalog: accepted and rejected fetches, loading and version history."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from newsfunnel import schemas
from newsfunnel.sources import catalog as cat
from newsfunnel.sources.versions import VersionedTable


def fetches(spark, rows):
    """Catalog fetch rows made up for the tests, one hour apart."""
    fixed = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), e, s, b) for i, (e, s, b) in enumerate(rows, 1)]
    return spark.createDataFrame(fixed, schemas.CATALOG_FETCHES)


def project(pid, title="T", **extra):
    obj = {"id": pid, "title": title, "language_model_id": 1, "rss_url": f"https://feeds.example/{pid}"}
    obj.update(extra)
    return obj


def test_audit_verdicts(spark):
    # Made-up bodies, some deliberately broken: empty, missing key, error page, truncated JSON.
    rows = [
        ("projects.json", 200, json.dumps([project(1)])),
        ("projects.json", 200, "[]"),
        ("projects.json", 200, json.dumps([{"id": 2, "language_model_id": 1}])),
        ("projects.json", 200, json.dumps([{"id": 3, "language_model_id": 1, "rss_url": None}])),
        ("projects.json", 502, "<html>bad gateway</html>"),
        ("projects.json", 200, json.dumps([project(1)])[:-3]),
        ("language_models.json", 200, "[]"),
        ("language_models.json", 200, "[1, 2]"),
    ]
    got = [(r.parses, r.object_count, r.accepted) for r in cat.audit_fetches(fetches(spark, rows)).orderBy("fetch_id")
           .collect()]
    assert got == [
        (True, 1, True), (True, 0, False), (True, 1, False), (True, 1, True),
        (False, None, False), (False, None, False), (True, 0, True), (True, 2, False),
    ]


def test_load_rejects_bad_latest_fetch(spark):
    df = fetches(spark, [("projects.json", 200, json.dumps([project(1)])), ("projects.json", 200, "[]")])
    with pytest.raises(cat.CatalogError):
        cat.load_project_catalog(df)
    # Earlier instant: the good fetch is the latest one.
    got = cat.load_project_catalog(df, at=dt.datetime(2024, 1, 1, 1))
    assert [r.id for r in got.collect()] == [1]


def test_load_decodes_escapes_and_missing_keys(spark):
    body = '[{"id": 1, "title": "S\\u00e3o Paulo", "language_model_id": 2, "rss_url": null, "extra": 5,' \
           ' "media_collections": [3, 4]}]'
    row = cat.load_project_catalog(fetches(spark, [("projects.json", 200, body)])).first()
    assert row.title == "São Paulo" and row.rss_url is None and row.media_collections == [3, 4]
    assert row.country is None


def test_current_catalog_skips_rejected_fetches(spark):
    df = fetches(spark, [("projects.json", 200, json.dumps([project(1), project(2)])),
                         ("projects.json", 502, "oops")])
    assert sorted(r.id for r in cat.current_catalog(df).collect()) == [1, 2]


def test_language_models(spark):
    body = json.dumps([{"id": 1, "name": "m", "language": "es", "kind": "logreg", "created": "2023-01-01", "x": 1}])
    df = fetches(spark, [("language_models.json", 200, body)])
    assert [tuple(r) for r in cat.load_language_models(df).collect()] == [(1, "m", "es", "logreg", "2023-01-01")]
    with pytest.raises(cat.CatalogError):
        cat.load_language_models(fetches(spark, [("language_models.json", 500, "x")]))


def test_history_versions(spark):
    rows = [
        ("projects.json", 200, json.dumps([project(1), project(2)])),
        ("projects.json", 200, json.dumps([project(1, title="New"), project(2)])),
        ("projects.json", 502, "bad"),
        ("projects.json", 200, json.dumps([project(1, title="New")])),
        ("projects.json", 200, json.dumps([project(1, title="New"), project(2)])),
    ]
    df = fetches(spark, rows)
    got = sorted((r.id, r.title, r.valid_from.hour, r.valid_to.hour if r.valid_to else None, r.is_current)
                 for r in cat.merge_catalog_history(df).collect())
    assert got == [
        (1, "New", 2, None, True),
        (1, "T", 1, 2, False),
        (2, "T", 1, 4, False),
        (2, "T", 5, None, True),
    ]


def test_catalog_file(spark, scratch):
    import os
    path = os.path.join(scratch, "projects.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump([project(1), project(2, title="Vigilância")], f, indent=2, ensure_ascii=False)
    assert sorted(r.title for r in cat.load_catalog_file(spark, path).collect()) == ["T", "Vigilância"]
    empty = os.path.join(scratch, "empty.json")
    with open(empty, "w", encoding="utf-8") as f:
        f.write("[]")
    with pytest.raises(cat.CatalogError):
        cat.load_catalog_file(spark, empty)


def test_rejected_fetch_leaves_saved_catalog(spark, scratch):
    import os
    from newsfunnel import jobs
    tables = os.path.join(scratch, "tables")
    good = fetches(spark, [("projects.json", 200, json.dumps([project(1)]))])
    good.write.parquet(os.path.join(tables, "catalog_fetches.parquet"))
    target = os.path.join(scratch, "catalog")
    assert [r.id for r in jobs.load_project_catalog(spark, tables, at=None, target=target).collect()] == [1]
    bad_tables = os.path.join(scratch, "bad")
    fetches(spark, [("projects.json", 200, json.dumps([project(1)])), ("projects.json", 200, "[]")]).write.parquet(
        os.path.join(bad_tables, "catalog_fetches.parquet"))
    with pytest.raises(cat.CatalogError):
        jobs.load_project_catalog(spark, bad_tables, at=None, target=target)
    assert [r.id for r in VersionedTable(spark, target).read().collect()] == [1]


def test_failed_write_leaves_saved_catalog(spark, scratch):
    import os
    from pyspark.sql import functions as F
    path = os.path.join(scratch, "catalog")
    rows = spark.range(100, numPartitions=4)
    assert cat.save_catalog_table(rows, path).count() == 100
    # Made up: the last row cannot be computed, after other tasks have written theirs.
    broken = rows.select(F.when(F.col("id") == 99, F.raise_error("broken").cast("long")).otherwise(F.col("id") + 1).alias("id"))
    with pytest.raises(Exception):
        cat.save_catalog_table(broken, path)
    assert VersionedTable(spark, path).read().agg(F.sum("id")).first()[0] == 4950
    assert cat.save_catalog_table(rows.limit(3), path).count() == 3


def test_history_taken_in_by_steps_equals_one_run(spark, sf001, scratch):
    import os
    from pyspark.sql import functions as F
    from newsfunnel.sources.tables import read_catalog_fetches
    fetches = read_catalog_fetches(spark, os.path.join(sf001, "catalog_fetches.parquet")).cache()
    ids = sorted(r.fetch_id for r in fetches.select("fetch_id").collect())
    path = os.path.join(scratch, "history")
    as_rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    for at in (len(ids) // 3, len(ids) // 2, len(ids)):
        got = as_rows(cat.update_catalog_history(fetches.where(F.col("fetch_id") <= ids[at - 1]), path))
        assert got == as_rows(cat.merge_catalog_history(fetches.where(F.col("fetch_id") <= ids[at - 1])))
    version = VersionedTable(spark, path).current()
    for repeated in (fetches, fetches.where(F.col("fetch_id") == ids[0])):
        assert as_rows(cat.update_catalog_history(repeated, path)) == got
    assert VersionedTable(spark, path).current() == version


def test_old_fetch_does_not_reopen_a_closed_project(spark, scratch):
    import os
    from pyspark.sql import functions as F
    all_fetches = fetches(spark, [("projects.json", 200, json.dumps(ps)) for ps in ([project(1), project(2)], [project(1)])])
    path = os.path.join(scratch, "history")
    cat.update_catalog_history(all_fetches, path)
    again = cat.update_catalog_history(all_fetches.where(F.col("fetch_id") == 1), path)
    assert sorted((r.id, r.is_current) for r in again.collect()) == [(1, True), (2, False)]


def test_language_model_file(spark, scratch):
    import os
    path = os.path.join(scratch, "language_models.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{"id": 1, "name": "m", "language": "pt", "kind": "logreg", "created": "2023-01-01"}], f)
    got = cat.load_catalog_file(spark, path, endpoint=schemas.LANGUAGE_MODELS_ENDPOINT)
    assert [tuple(r) for r in got.collect()] == [(1, "m", "pt", "logreg", "2023-01-01")]
    bad = os.path.join(scratch, "bad.json")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("[1, 2]")
    with pytest.raises(cat.CatalogError):
        cat.load_catalog_file(spark, bad, endpoint=schemas.LANGUAGE_MODELS_ENDPOINT)


# Bodies made up for the test: one good array, then texts that only look like one.
@pytest.mark.parametrize("body,parses,accepted", [
    ('[{"id": 1, "name": "a"}]', True, True),
    ("[]", True, True),
    ('[{"id": 1}] <html>error</html>', False, False),
    ('[{"id": 1}] [{"id": 2}]', False, False),
    ('[{"id": 1}], [{"id": 2}]', False, False),
    ("[{'id': 1}]", False, False),
    ('[{"id": 1}] }', False, False),
    ('[{"id": 1}]]', False, False),
    ("[null]", True, False),
    ("[1, 2]", True, False),
    (None, False, False),
])
def test_only_whole_json_arrays_of_objects_pass(spark, body, parses, accepted):
    fetch = spark.createDataFrame([(1, "language_models.json", 200, body)], "fetch_id long, endpoint string, status int, body string")
    row = cat.audit_fetches(fetch.selectExpr("*", "timestamp_ntz'2024-01-01' as fetched_at")).first()
    assert (row.parses, row.accepted) == (parses, accepted)
