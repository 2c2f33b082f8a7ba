"""Clean a corpus and pack it for training, stage by stage.

Each stage takes `(spark, docs, tables_dir)`, works on all documents that the
stage before it kept, and returns documents with the same columns; the last one
returns where each piece of a document lies in the training sequences.  The
first stage also lowers the session's number of rows in an Arrow batch, which
keeps the memory of Python workers small in all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsfunnel.llm import copies, language, queries, repeats, toxicity
from newsfunnel.llm.common import read_texts_in_small_batches
from newsfunnel.session import stored

TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose chance of being toxic, judged by the labelled ones, is below TOXIC_SCORE.

    NULL and empty texts hold no toxic terms: they stay unless most labelled texts are toxic.
    """
    read_texts_in_small_batches(spark)
    index = toxicity.fit(docs, queries.read(spark, tables_dir, "labels"))
    return docs.where(toxicity.scores(spark, index)["score"] < TOXIC_SCORE)


def drop_unclear_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a language: those without letters, or between two languages, go."""
    model = language.CompressionClassifier.train(language.sample_texts(docs))
    return docs.where(language.guesses(spark, model)["accepted"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Texts without words are no copies of each other and stay.
    """
    found = copies.link_near_copies(docs)
    first = Window.partitionBy("component").orderBy(F.col("doc_id").asc_nulls_last(), "version")
    chosen = (found.where("component is not null").withColumn("_n", F.row_number().over(first)).where("_n = 1")
              .unionByName(found.where("component is null").withColumn("_n", F.lit(1))).select("doc_id", "version").distinct())
    chosen = stored(chosen.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")), "chosen")
    kept = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_id"]) & (F.hash(docs["text"]) == chosen["_version"]), "left_semi")
    # Exact repeats of a chosen row are left; whole rows are only shuffled again where there are some.
    repeated = found.join(chosen, found["doc_id"].eqNullSafe(chosen["_id"]) & (found["version"] == chosen["_version"]), "left_semi")
    repeated = repeated.where("component is not null").groupBy("doc_id", "version").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, without the passages that a document with a smaller doc_id holds too.

    Texts that hold none stay as they are, NULL and empty ones included.
    """
    cut = repeats.cut_passages(docs, keep_layout=True)
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return cut.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences.

    NULL and empty texts take one token, the one that ends every document.
    """
    return queries.pack_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unclear_language),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage reads what the one before it has written."""
    docs = queries.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
