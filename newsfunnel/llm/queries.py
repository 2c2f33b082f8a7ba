"""One ready-to-run job per text operator, over the tables of a folder.

Every job takes `(spark, tables_dir)` and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfunnel.llm import bpe, copies, fingerprints, language, neighbours, packing, quality, repeats, sharding, toxicity, warc
from newsfunnel.llm.common import fold
from newsfunnel.session import run_dir, stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The nearest other vectors of every hundredth vector."""
    vectors = read(spark, tables_dir, "embeddings")
    found = neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and of a half-replaced copy, and how alike they are."""
    return fingerprints.compare_with_edits(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def score_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Probability that each document is toxic, learned from two of three folds of the labels."""
    docs = read(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    index = toxicity.fit(docs.where(~held_out), read(spark, tables_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.scores(spark, index).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= threshold).cast("int").alias("predicted"), "found.evidence")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of each document, digested, and a digest of the text they decode to."""
    automaton = bpe.compile_file(tokenizer_file("byte_bpe_50k.json", tokenizers))
    return bpe.encode_texts(read(spark, tables_dir, "documents"), automaton).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_table(read(spark, tables_dir, "documents"), tokenizers)


def pack_table(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    with open(tokenizer_file("word_bpe_49k.json", tokenizers), encoding="utf-8") as file:
        pieces = packing.tokenized_pieces(docs, file.read(), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three of four folds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.CompressionClassifier.train(language.sample_texts(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), language.guesses(spark, model).alias("guess")).select(
        "doc_id", "held_out", "guess.*")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of each document: shards of nearly equal bytes, copies of a text side by side."""
    return sharding.shard(read(spark, tables_dir, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the pages as WARC archives under `folder` (default: a new shared folder) and read them back."""
    folder = folder or run_dir(spark, "warc")
    pages = stored(warc.mark_revisits(read(spark, tables_dir, "pages")), "pages")
    return warc.read_archives(warc.write_archives(pages, folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the 13-word passages that a document with a smaller id holds too."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def link_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies each document belongs to: sets of 4-word runs that overlap by 85 percent."""
    return copies.link_near_copies(read(spark, tables_dir, "documents"), shingle_words=4, percent=85)


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document, and whether it lies within the limits of its language and source."""
    return quality.apply_rules(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule")
