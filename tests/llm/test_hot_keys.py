"""One key that holds much of a table: its join is divided among tasks, and results stay the same."""

from __future__ import annotations

import re

import pytest

from newsfunnel.llm import copies, repeats, warc
from newsfunnel.operators import components
from newsfunnel.session import stored
from tests.llm.cases import documents, frame, prose

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000", "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1"}


@pytest.fixture()
def divided(spark):
    """Sessions that divide even small hot keys and never broadcast."""
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def joins(df) -> list[str]:
    """The joins of the plan that `df` was last run with."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return re.findall(r"SortMergeJoin[^\n]*", plan)


def test_a_hot_passage_is_divided(spark, divided):
    passage = prose(1, 40)
    rows = [(i, f"own{i} {passage} end{i}", "en", "s", 0) for i in range(3000)]
    found = repeats.remove_repeats(frame(spark, rows).repartition(12))
    assert any("skew=true" in j and "window" in j for j in joins(found))
    assert {r.n_removed for r in found.where("doc_id > 0").collect()} == {40}


def test_a_hot_payload_is_divided(spark, divided):
    rows = [(i, "http://a", "<p>" + "x" * 200 if i % 2 else f"<p>{i}" * 40) for i in range(3000)]
    found = warc.mark_revisits(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(12))
    assert any("skew=true" in j for j in joins(found))
    assert found.where("refers_to = 1").count() == 1499


def test_hot_shingles_and_nodes_are_divided(spark, divided, monkeypatch):
    plans: dict[str, list[str]] = {}

    def watched(df, name):
        plans.setdefault(name, []).extend(joins(df))
        return stored(df.repartition(12), name)

    monkeypatch.setattr(copies, "stored", watched)
    monkeypatch.setattr(components, "stored", watched)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[:i % 90], f"own{i}", *base[i % 90 + 1:]]), "en", "s", 0) for i in range(1500)]
    found = copies.link_near_copies(frame(spark, [*rows, (5000, " ".join(base), "en", "s", 0)]), 4, 85).collect()
    assert {r.component_id for r in found} == {0}
    for name in ("prefix_entries", "wide_links"):
        assert any("skew=true" in j for j in plans[name]), name


def test_tiny_sketches_change_no_result(spark):
    docs = frame(spark)
    columns = ["doc_id", "n_words", "n_removed", "kept_text"]
    assert (sorted(map(str, repeats.remove_repeats(docs, sketch_bytes=2).select(columns).collect()))
            == sorted(map(str, repeats.remove_repeats(docs).select(columns).collect())))
    assert (sorted(map(str, copies.link_near_copies(docs, sketch_bytes=2).drop("component").collect()))
            == sorted(map(str, copies.link_near_copies(docs).drop("component").collect())))
    assert len(documents()) == docs.count()
