"""Jobs over filled tables: held-out rows teach nothing, and searches ask for the right rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from newsfunnel.llm import queries
from tests.llm.cases import folder


def in_fold(doc_id: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_held_out_labels_teach_nothing(spark, sf0001, scratch):
    read = lambda name: spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
    docs, labels = read("documents"), read("labels")
    fold = lambda folds: F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    # Made-up labels and languages for the held-out rows only.
    changed = folder(spark, scratch + "/changed", documents=docs.withColumn("lang", F.when(fold(4) == 2, F.lit("xx")).otherwise(F.col("lang"))),
                     labels=labels.withColumn("toxic", F.when(fold(3) == 1, 1 - F.col("toxic")).otherwise(F.col("toxic"))))
    for job, folds, held, column in ((queries.score_toxicity, 3, 1, "score"), (queries.identify_languages, 4, 2, "lang_pred")):
        rows = {r.doc_id: r for r in job(spark, sf0001).collect()}
        assert len(rows) == docs.count()
        assert all(r.held_out == in_fold(i, folds, held) for i, r in rows.items())
        assert {r.doc_id: r[column] for r in job(spark, changed).collect()} == {i: r[column] for i, r in rows.items()}


def test_every_hundredth_vector_is_asked_for(spark, scratch):
    vectors = np.random.default_rng(3).standard_normal((301, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = queries.nearest_vectors(spark, folder(spark, scratch, embeddings=table)).collect()
    assert sorted((r.query_id, r["rank"]) for r in rows) == [(q, n) for q in (0, 100, 200, 300) for n in range(1, 11)]
    for r in rows:
        assert abs(r.score - np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id])) < 1e-12
