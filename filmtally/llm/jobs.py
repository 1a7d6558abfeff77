"""The text operators with production parameters, over the tables of a dataset folder.

Every function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``pages.parquet``, and returns the
operator's whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.llm import compression, decontamination, language, lines, main_text, near_duplicates, packing, sharding, similarity_search, toxicity
from filmtally.llm.text import fold


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 1024-token sequences."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by compression bands fitted to the quality labels."""
    docs = read(spark, folder, "documents")
    return compression.judge(docs, compression.learn_bands(docs, read(spark, folder, "labels")))


TOXIC_FROM = 0.3


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model that has not seen the held-out quarter of the documents."""
    return toxicity.learn(docs, labels.where(fold(F.col("doc_id"), 4) != 2))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a quarter of the documents is held out from learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(spark, docs, toxicity_model(docs, read(spark, folder, "labels")), "score")
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.col("score_spans").alias("spans"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, none above 128 MB of text."""
    return sharding.assign_shards(read(spark, folder, "documents"), keep=["doc_id"])


def documents_without_spread_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat across sources."""
    return lines.remove_spread_lines(read(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.find_items(spark, read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by models of the corpus; a fifth of the documents is held out from them."""
    return language.score_texts(read(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 1)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates.group_near_duplicates(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_text(spark, read(spark, folder, "pages"), main_text.learn(main_text.example_pages()))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner products for every twentieth one."""
    return similarity_search.nearest_vectors(read(spark, folder, "embeddings"), "vec_id % 20 = 0")
