"""Scores of texts under models of the corpus.

Each text gets its probability under the byte model of
:mod:`filmtally.llm.context_tree`, and as a baseline the one under word
frequencies with half a count added to every word.

The most frequent words and byte runs are sent to every task; their number is
bounded, and they make up most of any text.  All others are looked up with a join.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmtally.llm import context_tree
from filmtally.llm.storage import stored
from filmtally.llm.text import lower_bytes, map_slices

END = b" "  # stands for the end of a text; no word holds a space


def hashed(words) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


class Lookup:
    """Where keys stand in a sorted array.  Most are found at once, in the slot of their hash; the search among all keys is for the rest."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self.bits = keys, max(1, (2 * len(keys)).bit_length())
        self.at = np.zeros(1 << self.bits, np.int32)
        slots = self.slots(keys)
        self.at[slots] = np.arange(len(keys))
        self.others = np.flatnonzero(self.at[slots] != np.arange(len(keys)))  # another key took their slot
        self.rest = keys[self.others]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key, and whether it is there at all."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        place = self.at[self.slots(keys)]
        known = self.keys[place] == keys
        if len(self.others):
            left = np.flatnonzero(~known)
            near = np.minimum(np.searchsorted(self.rest, keys[left]), len(self.rest) - 1)
            hit = self.rest[near] == keys[left]
            place[left[hit]], known[left[hit]] = self.others[near[hit]], True
        return place, known


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (by hash) and the end of a text occur in ``docs``."""

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        seen: Counter[bytes] = Counter()
        for text in part.column("text").to_pylist():
            seen.update(lower_bytes(text).split())
        seen[END] = part.num_rows
        return pa.RecordBatch.from_arrays([pa.array(hashed(list(seen))), pa.array(list(seen.values()), pa.int64())], ["_word", "_n"])

    return map_slices(docs.select("text"), "text", run, "_word long, _n long").groupBy("_word").agg(F.sum("_n").alias("_n"))


def score_texts(
    docs: DataFrame, held_out: Column, frequent_words: int = 1 << 18, depth: int = 5, frequent_runs: int = 1 << 20
) -> DataFrame:
    """Token counts and log10 probabilities of every text, by models of the rows that are not ``held_out``.

    Null and empty texts have one token, their end.  Repeated rows and null ids
    get a row each.  ``frequent_words`` and ``frequent_runs`` bound what is sent
    to every task; they do not change the scores.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("_held"))
    training = docs.where("not _held")
    spark = docs.sparkSession
    counts = stored(word_counts(training))
    total, distinct = (x or 0 for x in counts.agg(F.sum("_n"), F.count("*")).first())
    top = counts.orderBy(F.desc("_n"), "_word").limit(frequent_words).toArrow().sort_by("_word")
    model = context_tree.learn(docs, depth)
    usual = model.orderBy(F.desc("_n"), "_run").limit(frequent_runs).select("_run", "_log10").toArrow().sort_by("_run")
    shared = spark.sparkContext.broadcast(tuple(t[c].to_numpy() for t, c in ((top, "_word"), (top, "_n"), (usual, "_run"), (usual, "_log10"))))
    state = [0]
    lookups: list[Lookup] = []

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        known, times, usual_runs, log10 = shared.value
        if not lookups:
            lookups.append(Lookup(usual_runs))
        texts = [lower_bytes(t) for t in part.column("text").to_pylist()]
        tokens = [[*t.split(), END] for t in texts]
        words = list(set().union(*tokens))
        number = dict(zip(words, range(len(words))))
        hashes = hashed(words)
        at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
        frequent = known[at] == hashes if len(known) else np.zeros(len(words), bool)
        value = np.where(frequent, np.log10((times[at] if len(times) else 0) + 0.5), 0.0)
        sizes = np.array([len(t) for t in tokens])
        starts = np.cumsum(sizes) - sizes
        each = np.fromiter((number[w] for t in tokens for w in t), np.int64, int(sizes.sum()))
        rare = ~frequent[each]
        offsets = np.append(0, np.cumsum(np.add.reduceat(rare.astype(np.int64), starts)))
        codes, begins = context_tree.run_codes(texts, depth)
        codes = codes.view(np.int64)
        place, usual = lookups[0].find(codes)
        other = ~usual
        ends = np.append(0, np.cumsum(np.add.reduceat(other.astype(np.int64), begins)))
        first = (TaskContext.get().partitionId() << 40) + state[0]
        state[0] += len(texts)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(first, first + len(texts))),
                part.column("doc_id"),
                part.column("_held"),
                pa.array(sizes),
                pa.array(sizes - np.diff(offsets)),
                pa.array(np.add.reduceat(value[each], starts)),
                pa.array(np.add.reduceat(np.where(other, 0.0, log10[place].astype(float)), begins)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[each[rare]])),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes[other])),
            ],
            ["_row", "doc_id", "held_out", "n_tokens", "_known", "_sum", "_score", "_rare", "_runs"],
        )

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(
        map_slices(
            docs,
            "text",
            run,
            f"_row long, doc_id {doc_type}, held_out boolean, n_tokens long, _known long, _sum double, _score double, _rare array<long>, _runs array<long>",
        )
    )
    others = (
        scored.select("_row", F.explode("_rare").alias("_word"))
        .groupBy("_row", "_word")
        .agg(F.count("*").alias("_times"))
        .join(counts, "_word", "left")
        .groupBy(F.col("_row").alias("_of"))
        .agg(
            F.sum(F.when(F.col("_n").isNotNull(), F.col("_times"))).alias("_more"),
            F.sum(F.col("_times") * F.log10(F.coalesce("_n", F.lit(0)) + 0.5)).alias("_other"),
        )
    )
    rest = (
        scored.select("_row", F.explode("_runs").alias("_run"))
        .join(model, "_run")
        .groupBy(F.col("_row").alias("_in"))
        .agg(F.sum("_log10").alias("_left"))
    )
    scale = float(np.log10(total + 0.5 * (distinct + 1)))
    both = scored.join(others, F.col("_row") == F.col("_of"), "left").join(rest, F.col("_row") == F.col("_in"), "left")
    return both.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_sum") + F.coalesce("_other", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("_score") + F.coalesce("_left", F.lit(0.0))).alias("score"),
    )
