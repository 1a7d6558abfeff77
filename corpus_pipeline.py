"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents and the dataset folder, and works
on what the stage before kept.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.llm import decontamination, jobs, lines, near_duplicates, packing, toxicity
from filmtally.llm.storage import stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(jobs.read(spark, folder, "documents"), jobs.read(spark, folder, "labels"))
    scored = toxicity.score_documents(spark, docs, model, "_toxicity")
    return scored.where(F.col("_toxicity") < jobs.TOXIC_FROM).select(docs.columns)


def without_spread_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat across sources; those with nothing else go."""
    cut = lines.remove_spread_lines(docs, "_removed").where((F.col("_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("_removed") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates.  Of rows that repeat an id and its text one stays; rows without an id stay."""
    groups = near_duplicates.group_near_duplicates(docs)
    gone = groups.where("not kept").select("doc_id").distinct()
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    left = docs.join(gone, "doc_id", "left_anti")
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.remove_contaminated(spark, docs, jobs.read(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of 1024-token sequences, with their token ids."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_spread_lines),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written to the shared folder and read again."""
    docs = jobs.read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
