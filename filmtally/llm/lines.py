"""Removal of lines that repeat across sites.

Menus, licences and other boilerplate stand on many sites; text of its own
stands on one.  Every distinct line gets a HyperLogLog sketch of the sites that
carry it, merged by aggregation.  Where the estimate is near the threshold, the
sites are counted exactly.  A spread line stays in the document with the
smallest id and goes from all others, so no text is lost to the corpus.

Chance repeats short lines but hardly ever a long one, so the threshold is
lower from ``long_words`` on, and a line of at least ``passage_words`` words is
a copy as soon as two documents have it.  Lines of under ``short_words`` words,
such as menu entries, need more sites than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 10  # standard error 3.3%
SPACE = " \t\n\x0b\f\r"
# Scripts without spaces have about two characters a word (Chinese, Japanese) or four (Thai, Lao, Burmese, Khmer); 20 others at most count as one.
TWO, FOUR = r"\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff", r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
OTHER = r"!-\u0dff\x00-\x08\x0e-\x1f\u0f00-\u0fff\u10a0-\u177f\u1800-\u303f\u3100-\u33ff\ua000-\uf8ff\ufb00-\x{10ffff}"  # all else but white space
WORD = rf"[{OTHER}]{{1,20}}+|[{TWO}]{{1,2}}|[{FOUR}]{{1,4}}"


def line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(SPACE)))


def document_lines(docs: DataFrame, site: str) -> DataFrame:
    """Every line that is not blank: its document (_doc), site (_site), hash (_line) and number of words (_n)."""
    return (
        docs.select(F.col("doc_id").alias("_doc"), F.col(site).alias("_site"), F.explode(F.split("text", "\n")).alias("_text"))
        .withColumn("_text", F.btrim("_text", F.lit(SPACE)))
        .where("_text <> ''")
        .select("_doc", "_site", F.xxhash64("_text").alias("_line"), F.regexp_count("_text", F.lit(WORD)).alias("_n"))
    )


def spread_lines(
    docs: DataFrame,
    site: str = "source",
    short_words: int = 3,
    short_sites: int = 20,
    min_sites: int = 10,
    long_words: int = 20,
    long_sites: int = 2,
    passage_words: int = 50,
) -> DataFrame:
    """Hashes of the lines to remove (_line) and the document that keeps each (_keeper)."""
    lines = document_lines(docs, site)
    needed = F.when(F.col("_n") >= long_words, long_sites).when(F.col("_n") < short_words, short_sites).otherwise(min_sites)
    found = lines.groupBy("_line").agg(
        F.first("_n").alias("_n"),
        F.min("_doc").alias("_keeper"),
        F.max("_doc").alias("_last"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("_site").cast("string"), F.lit(SKETCH_BITS))).alias("_sites"),
    )
    found = found.where(F.col("_keeper") < F.col("_last")).withColumns(
        {"_needed": needed, "_sure": F.col("_n") >= passage_words}
    )
    margin = F.greatest(F.lit(1.0), 0.15 * F.col("_needed"))
    near = ~F.col("_sure") & (F.abs(F.col("_sites") - F.col("_needed")) <= margin)
    clear = found.where(F.col("_sure") | (~near & (F.col("_sites") >= F.col("_needed"))))
    exact = (
        lines.select("_line", "_site")
        .join(found.where(near).select("_line", "_keeper", "_needed"), "_line")
        .where("_site is not null")
        .groupBy("_line", "_keeper", "_needed", "_site")
        .agg(F.lit(1).alias("_one"))
        .groupBy("_line", "_keeper", "_needed")
        .agg(F.count("_one").alias("_sites"))
        .where("_sites >= _needed")
    )
    return clear.select("_line", "_keeper").unionByName(exact.select("_line", "_keeper"))


def remove_spread_lines(docs: DataFrame, removed: str = "removed_lines", site: str = "source", **limits) -> DataFrame:
    """``docs`` without the lines of :func:`spread_lines`, and the number of lines removed in column ``removed``.

    Null and empty texts stay as they are.  Rows without an id lose nothing,
    and rows that share an id are treated alike.  Blank lines always stay.
    """
    docs = docs.drop(removed)
    gone = (
        document_lines(docs, site)
        .select("_doc", "_line")
        .join(spread_lines(docs, site, **limits), "_line")
        .where("_doc <> _keeper")
        .groupBy("_doc")
        .agg(F.collect_set("_line").alias("_gone"))
    )
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_doc")).join(gone, "_doc", "left")
    parts = F.split("_row.text", "\n")
    kept = F.filter(parts, lambda x: ~F.array_contains("_gone", line_key(x)))
    rows = rows.withColumn("_kept", F.when(F.col("_gone").isNotNull(), kept))
    text = F.when(F.col("_kept").isNull(), F.col("_row.text")).otherwise(F.array_join("_kept", "\n")).alias("text")
    count = F.when(F.col("_kept").isNull(), 0).otherwise(F.size(parts) - F.size("_kept")).alias(removed)
    return rows.select(*(text if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns), count)
