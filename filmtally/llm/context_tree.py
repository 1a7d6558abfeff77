"""A byte-level language model by context-tree weighting.

A byte is eight binary decisions.  Each decision has, for every context (the
bytes before it), a Krichevsky-Trofimov estimate from the zeros and ones seen
there.  Contexts of all lengths up to ``depth`` form a tree, and weighting
mixes their estimates: the weight of a context against its extensions follows
from how well each would have coded the training text.

A context is a node of a decision's tree as soon as the decision was seen there
twice, so the tree grows with the corpus.  What single contexts saw is pooled
in the context they extend, and speaks for contexts that are new.

No task holds the whole tree.  Contexts that share their last ``TOP + 1`` bytes
lie in one part; every part is mixed by itself, and the few contexts of up to
``TOP`` bytes join the parts.  The result is a table with the probability of
every byte run of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmtally.llm.storage import stored
from filmtally.llm.text import lower_bytes, map_slices

EDGE = 0xFF  # no byte of UTF-8: stands before and after each text
TOP = 2  # there are at most 256 ** TOP contexts of this length, however large the corpus
PART_RUNS = 1 << 20  # byte runs mixed at a time


def stream(texts: Sequence[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end, each after ``depth`` edge bytes and before one; and where each one's first byte is."""
    edge = bytes([EDGE])
    sizes = np.array([len(t) + 1 + depth for t in texts])
    data = np.frombuffer(b"".join(edge * depth + t + edge for t in texts), np.uint8)
    return data, np.cumsum(sizes) - sizes + depth


def run_codes(texts: Sequence[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and their ends, it and the ``depth`` bytes before as an integer, last byte lowest; and where each text starts."""
    data, starts = stream(texts, depth)
    code = np.zeros(len(data) - depth, np.uint64)
    for k in range(depth + 1):
        code |= data[depth - k : len(data) - k].astype(np.uint64) << np.uint64(8 * k)
    scored = np.ones(len(data), bool)
    scored[(starts[:, None] - 1 - np.arange(depth)).ravel()] = False
    return code[scored[depth:]], starts - depth * np.arange(1, len(starts) + 1)


def runs(texts: Sequence[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``depth`` bytes and the byte after, and their counts."""
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.unique(run_codes(texts, depth)[0], return_counts=True)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved up by 6 so that it is exact enough from 0.5 on."""
    low = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    z = x + 6
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) - low


def code_length(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that Krichevsky and Trofimov's estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)


class Level(NamedTuple):
    """Contexts of one length at one or more decisions, in the order of their keys.

    A key is the bits of the byte known so far, after a leading one, and then
    the context from its last byte back; without its lowest byte it is the key
    of the context that this one extends.
    """

    key: np.ndarray
    seen: np.ndarray  # zeros and ones
    claimed: np.ndarray  # those that longer contexts have as nodes
    below: np.ndarray  # log probability that those nodes give to them


def merged(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys of sorted ones, and the sums of the values (last axis) at each."""
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
    return key[starts], *(np.add.reduceat(v, starts, axis=-1) if len(key) else v for v in values)


def weigh(level: Level) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which contexts are nodes, the weight of each one's own estimate, and the log probability it gives to what it saw."""
    inner = level.claimed.sum(axis=0) > 0
    own, below = code_length(*level.seen), code_length(*(level.seen - level.claimed)) + level.below
    stop = np.where(inner, 1 / (1 + np.exp(np.clip(below - own, -700, 700))), 1.0)
    return level.seen.sum(axis=0) > 1, stop, np.where(inner, np.logaddexp(own, below) - np.log(2), own)


def shorter(level: Level) -> Level:
    """The contexts that those of ``level`` extend."""
    node, _, mixed = weigh(level)
    return Level(*merged(level.key >> np.uint64(8), level.seen, level.seen * node, mixed * node))


def descend(levels: Sequence[Level], above: np.ndarray) -> np.ndarray:
    """Follow ``levels`` from short to long contexts.

    ``above`` and the result have for each context: the probability of a one
    mixed so far, the weight left for longer contexts, and the estimate that
    speaks for new ones.  ``above`` belongs to the contexts before the first level.
    """
    before = None
    for level in levels:
        if before is not None:
            above = above[:, np.searchsorted(before, level.key >> np.uint64(8))]
        node, stop, _ = weigh(level)
        (zeros, ones), (z, o) = level.seen, level.seen - level.claimed
        mix, left, _ = above
        here = np.stack([mix + left * stop * (ones + 0.5) / (zeros + ones + 1), left * (1 - stop), (o + 0.5) / (z + o + 1)])
        above, before = np.where(node, here, above), level.key
    return above


def decision(code: np.ndarray, n: np.ndarray, depth: int, bit: int) -> tuple[Level, np.ndarray, np.ndarray]:
    """The longest contexts at the decision after ``bit`` known bits, the one of each run, and whether the run has a one there."""
    byte = code & np.uint64(255)
    key = np.uint64(1 << bit) | byte >> np.uint64(8 - bit)
    for k in range(1, depth + 1):
        key = key << np.uint64(8) | code >> np.uint64(8 * k) & np.uint64(255)
    one = (byte >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
    keys, at = np.unique(key, return_inverse=True)
    seen = np.stack([np.bincount(at, n * ~one, len(keys)), np.bincount(at, n * one, len(keys))])
    return Level(keys, seen, np.zeros_like(seen), np.zeros(len(keys))), at, one


def climb(level: Level, steps: int) -> list[Level]:
    """``level`` and the ``steps`` levels of shorter contexts, shortest first."""
    levels = [level]
    for _ in range(steps):
        levels.insert(0, shorter(levels[0]))
    return levels


def summary(code: np.ndarray, n: np.ndarray, depth: int) -> Level:
    """What a part of the runs tells the contexts of ``TOP`` bytes."""
    found = [climb(decision(code, n, depth, bit)[0], depth - TOP)[0] for bit in range(8)]
    return Level(*(np.concatenate(x, axis=-1) for x in zip(*found)))


def join_parts(level: Level) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the contexts of ``TOP`` bytes, and what :func:`descend` finds there."""
    order = np.argsort(level.key)
    level = Level(*merged(*(x[..., order] for x in level)))
    levels = climb(level, TOP)
    return level.key, descend(levels, np.stack([np.zeros(len(levels[0].key)), np.ones(len(levels[0].key)), np.full(len(levels[0].key), 0.5)]))


def log_probabilities(code: np.ndarray, n: np.ndarray, depth: int, top: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log10 probability of the last byte of each run after the bytes before it; ``n`` counts the runs in training."""
    out = np.zeros(len(code))
    for bit in range(8):
        longest, at, one = decision(code, n, depth, bit)
        levels = climb(longest, depth - TOP - 1)
        mix, left, new = descend(levels, top[1][:, np.searchsorted(top[0], levels[0].key >> np.uint64(8))])
        p = np.clip(mix + left * new, 1e-12, 1 - 1e-12)[at]
        out += np.log10(np.where(one, p, 1 - p))
    return out


def count_runs(docs: DataFrame, depth: int) -> DataFrame:
    """The byte runs (_run) of all texts, A-Z lower-cased, and how often those that are not ``_held`` have them (_n)."""

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        texts, held = part.column("text").to_pylist(), part.column("_held").to_pylist()
        seen, n = runs([lower_bytes(t) for t, h in zip(texts, held) if not h], depth)
        asked, _ = runs([lower_bytes(t) for t, h in zip(texts, held) if h], depth)
        asked = np.setdiff1d(asked, seen, assume_unique=True)
        found, times = np.concatenate([seen, asked]), np.append(n, np.zeros(len(asked), np.int64))
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["_run", "_n"])

    found = map_slices(docs.select("_held", "text"), "text", run, "_run long, _n long", 8 << 20)
    return found.groupBy("_run").agg(F.sum("_n").alias("_n"))


def run_scores(counted: DataFrame, depth: int) -> DataFrame:
    """``counted`` (_run, _n) with the log10 probability (_log10) of the last byte of every run."""
    last = F.shiftrightunsigned("_run", 8).bitwiseAND((1 << 8 * (TOP + 1)) - 1)
    parts = 1 + counted.count() // PART_RUNS
    dealt = counted.repartition(parts, last)

    def whole(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        both = [(b.column("_run").to_numpy(), b.column("_n").to_numpy()) for b in batches]
        code, n = (np.concatenate(x) for x in zip(*both)) if both else (np.zeros(0, np.int64),) * 2
        return code.view(np.uint64), n

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, n = whole(batches)
        if len(code):
            key, seen, claimed, below = summary(code, n, depth)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key.view(np.int64), *seen, *claimed, below)], names)

    names = ["key", "zeros", "ones", "claimed_zeros", "claimed_ones", "below"]
    sums = dealt.mapInArrow(summarize, "key long, " + ", ".join(f"{x} double" for x in names[1:]))
    rows = sums.groupBy("key").agg(*(F.sum(x).alias(x) for x in names[1:])).toArrow()
    key, *values = (rows[x].to_numpy() for x in names)
    top = join_parts(Level(key.view(np.uint64), np.stack(values[:2]), np.stack(values[2:4]), values[4]))
    shared = counted.sparkSession.sparkContext.broadcast(top)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, n = whole(batches)
        if len(code):
            found = log_probabilities(code, n, depth, shared.value).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n), pa.array(found)], ["_run", "_n", "_log10"])

    return dealt.mapInArrow(finish, "_run long, _n long, _log10 float")


def learn(docs: DataFrame, depth: int = 5) -> DataFrame:
    """The byte runs of all texts with their probabilities, by a model of those that are not ``_held``; null texts count as empty."""
    return stored(run_scores(stored(count_runs(docs, depth)), depth))
