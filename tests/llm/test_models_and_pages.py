"""Trained operators on held-out rows, vectors against brute force, archives by round trip, and the pipeline."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from newsfunnel.llm import language, neighbours, toxicity, warc
from newsfunnel.llm.common import fold
from tests.llm.cases import documents, folder, frame, prose

STOCK = {"en": "river stone maple quiet engine paper", "de": "fluss stein ahorn ruhig maschine papier",
         "es": "arroyo piedra arce tranquilo motor papel"}


def test_languages_of_held_out_texts(spark):
    rows = [(i, prose(i, 40, STOCK[lang]), lang, "s", 0) for i in range(240) for lang in [list(STOCK)[i % 3]]]
    odd = [(900, None, "en", "s", 0), (901, "12 !!", "en", "s", 0), (902, "", None, "s", 0)]
    docs = frame(spark, rows + odd)
    model = language.CompressionClassifier.train(language.sample_texts(docs.where(fold("doc_id", 4) != 2)))
    found = docs.where((fold("doc_id", 4) == 2) | (docs.doc_id >= 900)).select("doc_id", "lang", language.guesses(spark, model).alias("g")).collect()
    real = [r for r in found if r.doc_id < 900]
    assert len(real) > 30 and np.mean([r.g.lang_pred == r.lang for r in real]) > 0.95
    assert all(0 <= r.g.score <= 1 for r in found)
    assert {(r.g.lang_pred, r.g.accepted) for r in found if r.doc_id >= 900} == {("und", False)}


def test_a_label_with_one_short_text_leaves_the_other_languages_their_dictionaries():
    texts = {lang: [prose(i, 40, stock) for i in range(80)] for lang, stock in STOCK.items()}
    full = language.CompressionClassifier.train(texts)
    model = language.CompressionClassifier.train({**texts, "fi": ["joki kivi vaahtera hiljainen kone paperi"]})
    assert all(len(model.dictionaries[lang]) == len(full.dictionaries[lang]) for lang in texts)
    found = [(lang, model.classify(prose(500 + i, 40, stock))) for lang, stock in STOCK.items() for i in range(40)]
    assert np.mean([guess[0] == lang and guess[3] for lang, guess in found]) > 0.95
    assert model.classify("hiljainen kone joki kivi vaahtera paperi")[0] == "fi"


def test_texts_without_letters_have_no_language():
    model = language.CompressionClassifier.train({lang: [prose(i, 40, stock) for i in range(40)] for lang, stock in STOCK.items()})
    for text in ("½", "²", "①", "Ⅳ", "12 Ⅳ ½!", "7", "_ - _", "\u0301", " \n", ""):
        assert model.classify(text) == ("und", 0.0, 0.0, False), text
    assert model.classify("½ river")[0] == "en"


@pytest.mark.parametrize("words", [12, 60, 400])
def test_mixed_languages_and_letter_junk_are_refused(words):
    model = language.CompressionClassifier.train({lang: [prose(i, 60, stock) for i in range(80)] for lang, stock in STOCK.items()})
    clean = [prose(500 + i, words, stock) for stock in STOCK.values() for i in range(30)]
    mixed = [" ".join(w for pair in zip(prose(600 + i, words // 2, STOCK["de"]).split(), prose(700 + i, words // 2, STOCK["es"]).split(), strict=True)
                      for w in pair) for i in range(60)]
    # Random letters, made up for this test.
    pick = np.random.default_rng(3)
    junk = ["".join(pick.choice(list("bcdfghjklmnpqrstvwxz  "), 6 * words)) for _ in range(60)]
    kept = [np.mean([model.classify(t)[3] for t in texts]) for texts in (clean, mixed, junk)]
    assert kept[0] > 0.9 and kept[1] < 0.5 and kept[2] < 0.1, kept


def test_toxicity_of_held_out_texts(spark):
    # "vilewort" is an insult made up for this test.
    rows = [(i, prose(i, 50) + (" vilewort" if i % 5 == 0 else ""), "en", "s", 0) for i in range(400)]
    docs = frame(spark, [*rows, (None, "vilewort", None, None, None), (1000, None, None, None, None)])
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)] + [(3, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    index = toxicity.fit(docs, labels)
    found = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.scores(spark, index).alias("s")).collect()}
    assert all((found[i].score >= 0.7) == (i % 5 == 0) for i in range(300, 400))
    assert found[300].evidence and all(i % 5 == 0 for i in found[300].evidence)
    assert found[1000].score < 0.1


def test_index_finds_the_exact_nearest_examples():
    rng = np.random.default_rng(5)
    idf = {f"t{i}": 1 + i / 7 for i in range(30)}
    maker = toxicity.ToxicityIndex(idf, np.empty(0, int), np.empty(0), [], 7, 0.1)
    vectors = [maker.vector({f"t{t}": int(rng.integers(1, 5)) for t in rng.integers(0, 30, 4)}) for _ in range(500)]
    index = toxicity.ToxicityIndex(idf, np.arange(500), np.zeros(500), vectors, 7, 0.1)
    for query in vectors[:40]:
        cosines = np.array([sum(w * v.get(t, 0) for t, w in query.items()) for v in vectors]).round(12)
        expected = [i for i in np.lexsort((np.arange(500), -cosines))[:7] if cosines[i] > 0]
        assert index.nearest(query)[0].tolist() == expected


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)).astype(np.float32)
    vectors[1000:1400] = vectors[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist()), (None, vectors[6].tolist()), (9000, None),
            (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0, 2.0]), (9005, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, table.where("vec_id % 100 = 0 or vec_id > 8999"), 10, block_rows=1000).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        hits += len(set(best.tolist()) & {i for i, _ in near})
        assert len(near) == 10 and all(abs(distance[i] - s) < 1e-12 for i, s in near)
    assert hits >= 0.9 * 10 * len(found)
    assert [i for i, _ in found[1100]] == list(range(1000, 1010))


def test_archives_give_back_every_page(spark, tmp_path):
    long, short = "<p>" + "é" * 200, "<p>short"
    rows = [(3, "http://a/3", long), (1, "http://a/1", long), (2, None, short), (4, "http://a/4", short), (5, "http://a/\r\n5", None),
            (1, "http://a/1", long), (None, "http://a/x", long), *((i, f"http://b/{i}", f"<p>{i}" * 60) for i in range(10, 60))]
    pages = warc.mark_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    digests = []
    for run in ("one", "two"):
        where = str(tmp_path / run)
        manifest = warc.write_archives(pages, where, roll_bytes=1000)
        assert sorted(os.listdir(where)) == sorted(r.path for r in manifest.collect())
        digests.append(sorted((r.path, r.sha256) for r in manifest.collect()))
    assert digests[0] == digests[1] and len(digests[0]) > 4
    found = sorted(((r.page_id or 0, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to, r.html)
                    for r in warc.read_archives(manifest, where).collect()), key=str)
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        again = html == long and page_id == 3
        expected.append((page_id or 0, hashlib.sha256(data).hexdigest(), len(data), "revisit" if again else "response",
                         1 if again else None, None if again else html or ""))
    assert found == sorted(expected, key=str)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    # "vilewort" is an insult made up for this test.
    toxic = [(1000 + i, prose(500 + i, 50) + " vilewort vilewort", "en", "s", 0) for i in range(40)]
    docs = frame(spark, documents() + toxic).selectExpr(
        "*", "doc_id as place", "doc_id as _id", "1 as _version", "2 as n_words", "3 as n_removed", "'x' as kept_text", "4 as component", "5 as row")
    labels = spark.createDataFrame([(i, 1, int(i >= 1000)) for i in [*range(24), *range(1000, 1030)]], "doc_id long, quality int, toxic int")
    where = folder(spark, str(tmp_path), documents=docs, labels=labels)
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, where)
        assert kept.columns == docs.columns, name
        assert kept.where("_version <> 1 or n_words <> 2 or n_removed <> 3 or kept_text <> 'x' or not _id <=> place").isEmpty(), name
        kept.write.parquet(f"{where}/{name}")
        docs = spark.read.parquet(f"{where}/{name}")
    ids = [r.doc_id for r in docs.collect()]
    assert {i for i in range(24)} - set(ids) == set() and not [i for i in ids if i and i >= 1000]
    assert ids.count(2) == 1 and not {35, 36, 37, 38} & set(ids) and 39 in ids
    assert pipeline.run(spark, where).count() >= len(ids)
