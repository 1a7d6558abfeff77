"""Quality rules from compression ratios.

Repetitive text compresses far better than prose, and random strings far
worse.  Every document gets its zstandard ratio (bytes in / bytes out), and
the highest and lowest ratio of its fixed-size chunks, which show a bad part
inside a good document.  How well prose compresses depends on its length, so
the limits are kept per band of document length.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmtally.llm.text import map_slices

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
RATIOS = ("ratio", "chunk_high", "chunk_low")


class Band(NamedTuple):
    """Limits for documents below ``below`` bytes: the band rejects ratios outside them."""

    below: float
    ratio_high: float
    ratio_low: float
    chunk_high: float
    chunk_low: float


def repeated_words(words: Sequence[bytes]) -> int:
    """Words that lie in a 3-word window occurring at least twice in the text."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    with np.errstate(over="ignore"):
        window = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    covered = np.zeros(len(words), bool)
    for starts in (order[1:][same], order[:-1][same]):
        for k in range(3):
            covered[starts + k] = True
    return int(covered.sum())


def text_counts(text: str, data: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    words = data.split()
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            repeated += line in seen
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        repeated,
        repeated_words(words),
    )


def ratios(data: bytes, compress, chunk: int) -> tuple[float, float, float]:
    """Ratio of the whole text, then the highest and lowest of its chunks.

    A last chunk of under half the size joins the one before.
    """
    if not data:
        return 1.0, 1.0, 1.0
    ends = [*range(chunk, len(data) - chunk // 2 + 1, chunk)]
    if len(data) - (ends[-1] if ends else 0) >= chunk // 2 or not ends:
        ends.append(len(data))
    else:
        ends[-1] = len(data)
    whole = len(data) / len(compress(data))
    if len(ends) == 1:
        return whole, whole, whole
    each = [(e - s) / len(compress(data[s:e])) for s, e in zip([0, *ends], ends)]
    return whole, max(each), min(each)


def measure(docs: DataFrame, chunk_bytes: int = 2048, level: int = 3, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, the counts of :func:`text_counts`, n_bytes and the ratios of every whole text; ``keep`` names columns to carry."""
    carried = [docs.schema[c] for c in ("doc_id", *keep)]
    schema = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in carried)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes")
    schema += ", " + ", ".join(f"{c} long" for c in counts) + ", " + ", ".join(f"{c} double" for c in RATIOS)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        import zstandard

        compress = zstandard.ZstdCompressor(level=level).compress
        rows = []
        for text in part.column("text").to_pylist():
            text = text or ""
            data = text.encode("utf-8", "replace")
            rows.append((*text_counts(text, data), len(data), *ratios(data, compress, chunk_bytes)))
        columns = [pa.array(c) for c in zip(*rows)]
        names = [c.name for c in carried]
        return pa.RecordBatch.from_arrays([part.column(c) for c in names] + columns, [*names, *counts, *RATIOS])

    return map_slices(docs.select("doc_id", "text", *keep), "text", run, schema)


def best_limit(values: np.ndarray, bad: np.ndarray) -> float:
    """The limit above which rejecting makes the fewest errors; infinity if none helps."""
    order = np.argsort(values)
    v, b = values[order], bad[order]
    errors = np.concatenate([[0], np.cumsum(np.where(b, 1, -1))])  # keep the first k, reject the rest
    cut = np.flatnonzero(np.concatenate([[False], v[1:] > v[:-1], [True]]))
    k = cut[::-1][np.argmin(errors[cut][::-1])]  # of equally good limits, the highest
    return float("inf") if k == len(v) else float(v[k - 1] + v[k]) / 2


def fit_bands(n_bytes: np.ndarray, measured: np.ndarray, bad: np.ndarray, per_band: int = 400) -> list[Band]:
    """Limits for bands of equally many labelled documents, at least ``per_band`` each if there are as many."""
    order = np.argsort(n_bytes, kind="stable")
    bands = []
    for own in np.array_split(order, max(1, min(32, len(order) // per_band))):
        limits, left = [], own
        for column, sign in ((0, 1), (0, -1), (1, 1), (2, -1)):
            limit = best_limit(sign * measured[left, column], bad[left]) if len(left) else float("inf")
            left = left[sign * measured[left, column] <= limit]
            limits.append(sign * limit)
        bands.append(Band(float(n_bytes[own].max()) + 1 if len(own) else 0, *limits))
    bands[-1] = bands[-1]._replace(below=float("inf"))
    return bands


def learn_bands(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, **measures) -> list[Band]:
    """Bands fitted to at most ``max_rows`` documents with a 0/1 ``quality`` label, drawn by the hash of their id."""
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_good"))
        .orderBy(F.xxhash64("_id"), "_id", "_good")
        .limit(max_rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    rows = measure(found, keep=["_good"], **measures).where(~base_failed()).select("n_bytes", *RATIOS, "_good").toPandas()
    return fit_bands(rows["n_bytes"].to_numpy(), rows[list(RATIOS)].to_numpy(), rows["_good"].to_numpy() == 0)


def base_failed():
    """Under 50 words, or more than half of the words in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def within(bands: Sequence[Band]):
    """Whether the ratios lie within the limits of the band of their length."""
    verdict = F.lit(True)
    for b in reversed(bands):
        ok = (
            (F.col("ratio") <= b.ratio_high)
            & (F.col("ratio") >= b.ratio_low)
            & (F.col("chunk_high") <= b.chunk_high)
            & (F.col("chunk_low") >= b.chunk_low)
        )
        verdict = ok if b.below == float("inf") else F.when(F.col("n_bytes") < b.below, ok).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, bands: Sequence[Band], **measures) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and the ratios behind it.

    Null and empty texts have no words and so fail the base rules.  Repeated
    rows and null ids each get their own row.
    """
    return (
        measure(docs, **measures)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & within(bands))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_bytes", *RATIOS
        )
    )
