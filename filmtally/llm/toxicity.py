"""Toxic spans from a linear-chain conditional random field.

Document labels are turned into token labels first: in a toxic document, the
tokens with a cue (a word, or its first letters) that is tied to toxic
documents beyond chance.  The field then learns weights for all cues and for
the step from token to token.  Forward-backward marginals give every token's
probability of being toxic; together they give the document's score, and the
tokens at even odds or more are its spans.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmtally.llm.text import lower_bytes, map_slices

EDGES = b".,;:!?\"'()[]{}*_-"
PREFIXES = (3, 4, 5, 6, 8)
CACHED_WORDS = 300_000
NO_EVIDENCE = 1e-3


class Model(NamedTuple):
    """Weights of cues, the bias of a toxic token, the step weights (from, to) and the score's line."""

    cues: dict[str, float]
    bias: float
    steps: np.ndarray
    slope: float
    level: float


def cues(word: bytes) -> list[str]:
    """The word without punctuation at its ends, and its first letters."""
    w = word.strip(EDGES).decode("utf-8", "replace")
    return [w, *(w[:k] + "*" for k in PREFIXES if len(w) > k)]


def messages(weight: np.ndarray, first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Forward messages (tokens, 2) of chains laid end to end.

    ``weight`` is the toxic state's weight of each token, ``steps`` the 2 x 2
    weights of a step; ``first`` is true where a chain starts.  The tokens are
    cut into lanes that run side by side from either start state, and are then
    joined by the state that the lane before ended in.
    """
    n = len(weight)
    length = max(1, int(np.sqrt(n)))
    lanes = -(-n // length)
    pad = lanes * length - n
    w = np.concatenate([weight, np.ones(pad)]).reshape(lanes, length).T.copy()
    free = np.concatenate([first, np.ones(pad, bool)]).reshape(lanes, length).T
    step = [[np.where(free, 1.0, steps[i, j]) for j in (0, 1)] for i in (0, 1)]
    out = np.empty((length, 2, 2, lanes))  # state, start state
    clean, toxic = (np.repeat(x[:, None], lanes, axis=1) for x in np.eye(2))
    for t in range(length):
        clean, toxic = clean * step[0][0][t] + toxic * step[1][0][t], (clean * step[0][1][t] + toxic * step[1][1][t]) * w[t]
        if t % 16 == 15:  # keeps the numbers in range
            size = (clean + toxic).sum(axis=0)
            clean, toxic = clean / size, toxic / size
        out[t, 0], out[t, 1] = clean, toxic
    start = np.empty((2, lanes))
    v = np.array([0.5, 0.5])
    for lane, end in enumerate(out[-1].transpose(2, 0, 1)):
        start[:, lane] = v
        v = end @ v
        v = v / v.sum()
    joined = (out[:, :, 0] * start[0] + out[:, :, 1] * start[1]).transpose(2, 0, 1).reshape(-1, 2)[:n]
    return joined / joined.sum(axis=1, keepdims=True)


def marginals(energy: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability of being toxic, and the expected number of steps (from, to).

    ``energy``: log weight of the toxic state; ``first``: true where a document starts.
    """
    if not len(energy):
        return np.zeros(0), np.zeros((2, 2))
    weight, step = np.exp(np.clip(energy, -15, 15)), np.exp(steps)
    ahead = messages(weight, first, step)
    back = messages(weight[::-1], np.append(first[1:], True)[::-1], step.T)[::-1]
    toxic = ahead[:, 1] * back[:, 1] / weight
    toxic /= toxic + ahead[:, 0] * back[:, 0]
    within = np.flatnonzero(~first[1:])
    pair = [[ahead[within, i] * step[i, j] * back[within + 1, j] for j in (0, 1)] for i in (0, 1)]
    total = sum(map(sum, pair))
    return toxic, np.array([[(x / total).sum() for x in row] for row in pair])


def document_evidence(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log odds, in each document, that some token is toxic; tokens below one in twenty don't add up to that."""
    doubt = np.where(toxic >= 0.05, -np.log1p(-np.clip(toxic, 0, 1 - 1e-9)), 0)
    return np.log(np.expm1(np.minimum(np.add.reduceat(doubt, np.flatnonzero(first)), 30)) + NO_EVIDENCE)


def unlike(texts: list[bytes]) -> list[int]:
    """Positions of texts that are no near copy of an earlier one, going by four minima of their hashed word triples."""
    seen: set[tuple[int, int]] = set()
    out = []
    for i, text in enumerate(texts):
        words = text.split()
        h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        with np.errstate(over="ignore"):
            h = (h[:-2] * np.uint64(3) + h[1:-1]) * np.uint64(5) + h[2:] if len(h) > 2 else h
            minima = {(k, int((h * np.uint64(m)).min())) for k, m in enumerate((1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))} if len(h) else {(0, 0)}
        if not minima & seen:
            out.append(i)
        seen |= minima
    return out


def fit(texts: list[bytes], labels: list[int], rounds: int = 50) -> Model:
    """The field for lower-case texts with 0/1 labels.  Copies count once, or their words would look telling."""
    own = unlike(texts)
    texts, label = [texts[i] for i in own], np.array([labels[i] for i in own], bool)
    ids: dict[bytes, int] = {}
    docs = [np.fromiter((ids.setdefault(w, len(ids)) for w in t.split()), np.int64) for t in texts]
    cue_ids: dict[str, int] = {}
    of_word = [[cue_ids.setdefault(c, len(cue_ids)) for c in cues(w)] for w in ids]
    wide = np.full((len(ids) + 1, len(PREFIXES) + 1), len(cue_ids))
    for i, own in enumerate(of_word):
        wide[i, : len(own)] = own

    # Documents with each cue, by label; a cue is telling if its tie to toxic documents is beyond chance.
    seen = np.zeros((2, len(cue_ids) + 1))
    for d, toxic in zip(docs, label):
        seen[int(toxic), np.unique(wide[np.unique(d)])] += 1
    base = min(0.5, max(label.mean() if len(label) else 0, 1e-3))
    total = seen.sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = sum(np.where(k > 0, k * np.log(k / (total * p)), 0) for k, p in ((seen[1], base), (seen[0], 1 - base)))
    telling = (seen[1] >= 0.7 * total) & (gain > np.log(len(cue_ids) + 1) + 2)
    telling[-1] = False
    word_telling = telling[wide].any(axis=1)

    # All toxic documents and as many others train the weights; the rest set the score's line with them.
    rank = np.arange(len(docs))
    used = np.flatnonzero(label | (np.cumsum(~label) <= max(200, label.sum())))
    used = [i for i in used if len(docs[i])]
    weights, bias, steps = np.zeros(len(cue_ids) + 1), -6.0, np.zeros((2, 2))
    kept = np.flatnonzero(total >= 2)
    if used and telling.any():
        tokens = np.concatenate([docs[i] for i in used])
        first = np.zeros(len(tokens), bool)
        first[np.cumsum([0, *(len(docs[i]) for i in used[:-1])])] = True
        target = word_telling[tokens] & np.repeat(label[used], [len(docs[i]) for i in used])
        follows = ~first[1:]
        seen_steps = np.zeros((2, 2))
        np.add.at(seen_steps, (target[:-1][follows].astype(int), target[1:][follows].astype(int)), 1)
        n_words = len(ids) + 1
        seen_words = np.bincount(tokens[target], minlength=n_words)
        of_cue = np.repeat(np.arange(n_words), wide.shape[1])
        speed = {k: 0.0 for k in ("cues", "bias", "steps")}
        for _ in range(rounds):
            p, pairs = marginals((weights[wide].sum(axis=1) + bias)[tokens], first, steps)
            by_word = seen_words - np.bincount(tokens, p, minlength=n_words)
            slope = {
                "cues": np.bincount(wide.ravel(), by_word[of_cue], minlength=len(weights)) - 0.1 * weights,
                "bias": by_word.sum(),
                "steps": seen_steps - pairs - 0.1 * steps,
            }
            change = {}
            for k, g in slope.items():  # each weight moves at a rate set by its own past slopes
                speed[k] = speed[k] + g * g
                change[k] = 0.5 * g / (np.sqrt(speed[k]) + 1e-6)
            weights[kept] += change["cues"][kept]
            bias += change["bias"]
            steps = steps + change["steps"]
    learned = {c: float(weights[i]) for c, i in cue_ids.items() if abs(weights[i]) > 0.05}

    energy = np.append(weights[:-1], 0.0)[wide].sum(axis=1) + bias
    evidence = np.full(len(docs), np.log(NO_EVIDENCE))
    for chunk in np.array_split(rank, max(1, sum(map(len, docs)) // 500_000)):
        own = [i for i in chunk if len(docs[i])]
        if own:
            first = np.zeros(sum(len(docs[i]) for i in own), bool)
            first[np.cumsum([0, *(len(docs[i]) for i in own[:-1])])] = True
            evidence[own] = document_evidence(marginals(energy[np.concatenate([docs[i] for i in own])], first, steps)[0], first)
    return Model(learned, float(bias), steps, *score_line(evidence, label))


def score_line(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic line from evidence to label, by Newton steps with a weak prior."""
    line = np.array([1.0, 0.0])
    x = np.column_stack([evidence, np.ones(len(evidence))])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (label - p) - 0.05 * (line - [1.0, 0.0])
        line = line + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), slope)
        line = np.clip(line, [0.05, -20], [5, 20])
    return float(line[0]), float(line[1])


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> Model:
    """A model from at most ``max_rows`` documents with a 0/1 ``toxic`` label, drawn by the hash of their id.

    One task fits it, so that neither the texts nor the fit take the driver's memory.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("_id"), "_id", "_toxic")
        .limit(max_rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            rows = pa.Table.from_batches(parts).sort_by([("_id", "ascending"), ("text", "ascending"), ("_toxic", "ascending")])
            rows = rows.take(pa.array(np.random.default_rng(0).permutation(rows.num_rows)))
            model = fit([lower_bytes(t) for t in rows["text"].to_pylist()], rows["_toxic"].to_pylist())
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    fitted = found.select("_id", "text", "_toxic").repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit([], [])


class Scorer:
    """A model applied to texts; the energies of words are kept for their next use."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.energy: dict[bytes, float] = {}

    def score(self, texts: list[str | None]) -> tuple[list[float], list[list[dict[str, int]]]]:
        """For each text its score, and its toxic spans as code point offsets (start, end)."""
        docs = [lower_bytes(t).split() for t in texts]
        if len(self.energy) > CACHED_WORDS:
            self.energy.clear()
        get = self.model.cues.get
        for w in set().union(*docs).difference(self.energy):
            self.energy[w] = self.model.bias + sum(get(c, 0.0) for c in cues(w))
        sizes = np.array([len(d) for d in docs])
        full = np.flatnonzero(sizes)
        energy = np.fromiter((self.energy[w] for d in docs for w in d), float, int(sizes.sum()))
        first = np.zeros(len(energy), bool)
        starts = np.cumsum(np.append(0, sizes))[:-1]
        first[starts[full]] = True
        toxic, _ = marginals(energy, first, self.model.steps)
        evidence = np.full(len(docs), np.log(NO_EVIDENCE))
        if len(full):
            evidence[full] = document_evidence(toxic, first)
        scores = 1 / (1 + np.exp(-np.clip(self.model.slope * evidence + self.model.level, -30, 30)))
        spans: list[list[dict[str, int]]] = [[] for _ in docs]
        hits = np.flatnonzero(toxic >= 0.5)
        owner = np.searchsorted(starts[full], hits, side="right") - 1
        for i in np.unique(owner):
            d = full[i]
            own = set((hits[owner == i] - starts[d]).tolist())
            found = re.finditer(r"[^\x20\x09-\x0D]+", texts[d])
            spans[d] = [{"start": m.start(), "end": m.end()} for k, m in enumerate(found) if k in own]
        return scores.tolist(), spans


def score_documents(spark: SparkSession, docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """``docs`` with their score in ``column`` and the toxic spans in ``column_spans``.

    Every row keeps its columns; columns of these two names are replaced.  A
    null or empty text has no evidence and gets the lowest score.
    """
    docs = docs.drop(column, f"{column}_spans")
    shared = spark.sparkContext.broadcast(model)
    added = StructType.fromDDL(f"`{column}` double, `{column}_spans` array<struct<start:long,end:long>>")
    schema = StructType(docs.schema.fields + added.fields)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    scorers: list[Scorer] = []

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        if not scorers:
            scorers.append(Scorer(shared.value))
        scores, spans = scorers[0].score(part.column("text").to_pylist())
        names = [*part.schema.names, column, f"{column}_spans"]
        return pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64()), pa.array(spans, spans_type)], names)

    return map_slices(docs, "text", run, schema)
