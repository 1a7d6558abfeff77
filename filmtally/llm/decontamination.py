"""Finding benchmark items in documents.

The test items form a BM25 inverted index; every passage of every document is a
query.  An item's score is divided by the score it gives itself, so one
threshold holds for all items.  Block-max WAND visits only items whose upper
bound can reach the threshold, and finds all of them.  Each hit is then
verified: the passage must hold most word triples of the item's question and
of its answer.

An item of few words says too little for shares: its words must stand in the
document one after another, all of them.  In scripts without spaces every
character counts as a word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from itertools import chain, repeat
from math import inf, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmtally.llm.storage import stored
from filmtally.llm.text import lower_bytes, map_slices

PUNCTUATION = b".,;:!?\"'()[]{}*_-"
K1, B = 1.2, 0.75
NEIGHBOURS = 1  # items in a block
MAX_BOUNDS = 4_000_000  # bounds held at a time
ITEMS, WORDS = b"", b" "  # among the counts of words, those of items and of all their words
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
WIDE_PUNCTUATION = re.compile("[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case, without punctuation; each character of a script without spaces is one."""
    if text and not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", WIDE_PUNCTUATION.sub(" ", text))
    return lower_bytes(text).translate(None, PUNCTUATION).split()


class Postings(NamedTuple):
    """Items with one term, in order, the term's share of each item's own score, and block bounds."""

    items: list[int]
    shares: list[float]
    top: float
    block_tops: list[float]


class Item(NamedTuple):
    item_id: int
    question: frozenset[tuple[int, ...]]
    answer: frozenset[tuple[int, ...]]


def runs(terms: list[int], n: int) -> set[tuple[int, ...]]:
    """Runs of ``n`` neighbouring terms."""
    return set(zip(*(terms[k:] for k in range(n))))


def triples(terms: list[int]) -> frozenset[tuple[int, ...]]:
    """Runs of three terms, or the whole of a shorter text."""
    return frozenset(runs(terms, min(3, len(terms)))) if terms else frozenset()


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence is the answer; of a single sentence, its last quarter."""
    sentences = [s for s in re.split(r"(?<=[.!?])\s+|\n+", text) if s.strip()]
    if len(sentences) > 1:
        return " ".join(sentences[:-1]), sentences[-1]
    words = text.split()
    cut = max(1, len(words) * 3 // 4)
    return " ".join(words[:cut]), " ".join(words[cut:])


class Index:
    """Items of similar length; passages of twice the longest one, half overlapping, hold each item whole."""

    def __init__(self, items: list[tuple[int, str]], threshold: float, min_overlap: float, counts: dict[bytes, int] | None = None, block: int = 32) -> None:
        self.threshold, self.min_overlap, self.block = threshold, min_overlap, block
        self.terms: dict[bytes, int] = {}
        self.items: list[Item] = []
        texts = []
        for item_id, text in sorted(items):
            texts.append(self._learn(text))
            question, answer = map(self._learn, question_and_answer(text))
            self.items.append(Item(item_id, triples(question), triples(answer)))
        self.stride = max(map(len, texts))
        found: dict[int, list[tuple[int, float]]] = {}
        df = Counter(t for words in texts for t in set(words))
        total, mean = len(texts), sum(map(len, texts)) / len(texts)
        if counts:  # these items are a part of more
            df = {self.terms[w]: n for w, n in counts.items() if w in self.terms}
            total, mean = counts[ITEMS], counts[WORDS] / counts[ITEMS]
        for i, words in enumerate(texts):
            share = {
                t: log(1 + (total - df[t] + 0.5) / (df[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
                for t, n in Counter(words).items()
            }
            own = sum(share.values())
            for t, s in share.items():
                found.setdefault(t, []).append((i, s / own))
        self.postings = {}
        for t, pairs in found.items():
            at, shares = map(list, zip(*pairs))
            self.postings[t] = Postings(at, shares, max(shares), [max(shares[k : k + block]) for k in range(0, len(at), block)])
        self._bound_blocks(len(texts))

    def _bound_blocks(self, n_items: int) -> None:
        """Bounds for blocks of neighbouring items: what common terms may add, and the most each other term adds."""
        common = np.zeros(n_items)
        entries: list[tuple[int, int, float]] = []
        for t in sorted(self.postings, key=lambda t: (-len(self.postings[t].items), t)):
            p = self.postings[t]
            with_t = common.copy()
            with_t[p.items] += p.shares
            if not entries and with_t.max() <= 0.7 * self.threshold:
                common = with_t
            else:
                tops: dict[int, float] = {}
                for i, s in zip(p.items, p.shares):
                    tops[i // NEIGHBOURS] = max(tops.get(i // NEIGHBOURS, 0.0), s)
                entries += [(t, k, s) for k, s in tops.items()]
        entries.sort()
        self.common = np.maximum.reduceat(common, np.arange(0, n_items, NEIGHBOURS))
        of_term, self.entry_block, self.entry_top = (np.array(c) for c in zip(*entries)) if entries else (np.zeros(0, int),) * 3
        self.entries = np.bincount(of_term, minlength=len(self.terms) + 1)
        self.first_entry = np.cumsum(self.entries) - self.entries

    def _promising(self, terms: np.ndarray, whole: bool = False) -> Iterable[int]:
        """Passages (pairs of neighbouring strides, or ``whole``: all terms) whose bound reaches the threshold for some block."""
        n_blocks, stride = len(self.common), max(1, len(terms)) if whole else self.stride
        passages = -(-len(terms) // stride)
        step = max(1, MAX_BOUNDS // n_blocks)
        for start in range(0, passages, step):
            own = terms[start * stride : (start + step + 1) * stride]
            at = np.flatnonzero(self.entries[own])
            half, term = np.divmod(np.unique(at // stride * len(self.entries) + own[at]), len(self.entries))
            n = self.entries[term]
            entry = np.repeat(self.first_entry[term] - np.cumsum(n) + n, n) + np.arange(n.sum())
            halves = min(step, passages - start) + 1
            key = np.repeat(half, n) * n_blocks + self.entry_block[entry]
            sums = np.bincount(key, self.entry_top[entry], minlength=halves * n_blocks).reshape(halves, n_blocks)
            both = sums[:-1] + sums[1:]
            yield from (start + np.flatnonzero((both + self.common >= self.threshold - 1e-9).any(axis=1))).tolist()

    def _learn(self, text: str) -> list[int]:
        return [self.terms.setdefault(w, len(self.terms)) for w in plain_words(text)]

    def _above(self, query: Iterable[int]) -> list[tuple[int, float]]:
        """Items with a score of at least the threshold, by block-max WAND."""
        lists = [self.postings[t] for t in query if t in self.postings]
        at, out = [0] * len(lists), []
        least, block = self.threshold - 1e-9, self.block
        now = [p.items[0] for p in lists]
        while True:
            order = sorted((k for k in range(len(lists)) if now[k] < inf), key=now.__getitem__)
            bound, pivot = 0.0, -1
            for n, k in enumerate(order):
                bound += lists[k].top
                if bound >= least:
                    pivot = n
                    break
            if pivot < 0:
                return out
            item = now[order[pivot]]
            while pivot + 1 < len(order) and now[order[pivot + 1]] == item:
                pivot += 1
            bound, after = 0.0, inf if pivot + 1 == len(order) else now[order[pivot + 1]]
            for k in order[: pivot + 1]:
                p, i = lists[k], bisect_left(lists[k].items, item, at[k])
                if i < len(p.items):
                    bound += p.block_tops[i // block]
                    end = (i // block + 1) * block
                    after = min(after, p.items[end] if end < len(p.items) else inf)
            if bound >= least:
                score, after = 0.0, item + 1
                for k in order[: pivot + 1]:
                    p, i = lists[k], bisect_left(lists[k].items, item, at[k])
                    if i < len(p.items) and p.items[i] == item:
                        score += p.shares[i]
                if score >= least:
                    out.append((item, score))
            after = max(after, item + 1)
            for k in order[: pivot + 1]:  # nothing before ``after`` can reach the threshold
                p = lists[k]
                at[k] = bisect_left(p.items, after, at[k])
                now[k] = p.items[at[k]] if at[k] < len(p.items) else inf

    def _terms(self, texts: list[list[bytes]]) -> np.ndarray:
        """Term numbers of all texts end to end, each filled up to whole strides."""
        get, none = self.terms.get, repeat(len(self.terms))
        fill = [len(self.terms)] * self.stride
        return np.fromiter(
            chain.from_iterable(chain(map(get, words, none), fill[: -len(words) % self.stride]) for words in texts), np.int64
        )

    def search(self, texts: list[list[bytes]]) -> list[dict[int, tuple[float, float, float]]]:
        """For each text the items in it: their best score, and the shares of question and answer found."""
        terms = self._terms(texts)
        ends = np.cumsum([-(-len(words) // self.stride) for words in texts])
        found: list[dict[int, tuple[float, float, float]]] = [{} for _ in texts]
        for k in self._promising(terms):
            text = int(np.searchsorted(ends, k, side="right"))
            end = min(k + 2, int(ends[text]))
            passage = terms[k * self.stride : end * self.stride].tolist()
            own = np.unique(passage)
            if not any(True for _ in self._promising(own, whole=True)):
                continue
            hits = self._above(own.tolist())
            if not hits:
                continue
            grams = runs(passage, 1) | runs(passage, 2) | runs(passage, 3)
            best = found[text]
            for i, score in hits:
                item = self.items[i]
                question, answer = (len(x & grams) / len(x) if x else 1.0 for x in (item.question, item.answer))
                if min(question, answer) >= self.min_overlap:
                    best[item.item_id] = max(best.get(item.item_id, (0.0, 0.0, 0.0)), (score, question, answer))
        return found


class ShortItems:
    """Items that are found only as one exact run of words."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items: dict[tuple[bytes, ...], list[int]] = {}
        self.lengths: dict[bytes, set[int]] = {}  # of the items that start with a word
        for item_id, text in items:
            words = tuple(plain_words(text))
            self.items.setdefault(words, []).append(item_id)
            self.lengths.setdefault(words[0], set()).add(len(words))

    def search(self, texts: list[list[bytes]]) -> list[dict[int, tuple[float, float, float]]]:
        """As :meth:`Index.search`; what is found is found whole."""
        get, lengths = self.items.get, self.lengths
        return [
            {i: (1.0, 1.0, 1.0) for k, w in enumerate(words) if w in lengths for n in lengths[w] for i in get(tuple(words[k : k + n]), ())}
            for words in texts
        ]


def length_class(n: int) -> int:
    return max(6, (n - 1).bit_length())


def word_counts(items: DataFrame) -> DataFrame:
    """In how many items of each length class (_class) each word (_word) is (_n), and the counts of items and of all words."""

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        seen: Counter[tuple[int, bytes]] = Counter()
        for words in map(plain_words, part.column("text").to_pylist()):
            own = length_class(len(words))
            seen.update((own, w) for w in {*words, ITEMS})
            seen[own, WORDS] += len(words)
        classes, words = zip(*seen)
        return pa.RecordBatch.from_arrays([pa.array(classes, pa.int32()), pa.array(words, pa.binary()), pa.array(seen.values(), pa.int64())], ["_class", "_word", "_n"])

    return map_slices(items.select("text"), "text", run, "_class int, _word binary, _n long").groupBy("_class", "_word").agg(F.sum("_n").alias("_n"))


def indexes(
    items: list[tuple[int, str]], counts: dict[int, dict[bytes, int]], threshold: float, min_overlap: float, min_words: int, least_words: int
) -> list[Index | ShortItems]:
    """One index for each doubling of the items' length, and one for those of under ``min_words`` but at least ``least_words`` words."""
    by_length: dict[int, list[tuple[int, str]]] = {}
    short = []
    for item_id, text in items:
        n = len(plain_words(text))
        if n >= min_words:
            by_length.setdefault(length_class(n), []).append((item_id, text))
        elif n >= max(1, least_words):
            short.append((item_id, text))
    return [*(Index(own, threshold, min_overlap, counts.get(k)) for k, own in sorted(by_length.items())), *([ShortItems(short)] if short else [])]


def benchmark_parts(benchmark: DataFrame, max_bytes: int) -> list[Column]:
    """Conditions that cut the items into parts of about ``max_bytes`` of text, one if they all fit."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // max_bytes
    return [F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k for k in range(parts)]


def _search(docs: DataFrame, benchmark: DataFrame, spark: SparkSession, mark: str | None, options: dict) -> list[DataFrame]:
    """For each part of the benchmark the hits in ``docs``, or with ``mark`` the rows of ``docs`` without any."""
    out = []
    settings = {"threshold": 0.5, "min_overlap": 0.6, "min_words": 8, "least_words": 5 if mark else 1} | {k: v for k, v in options.items() if k != "max_bytes"}
    item_type, doc_type = benchmark.schema["item_id"].dataType, docs.schema["doc_id"].dataType
    schema = StructType.fromDDL("doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    schema["doc_id"].dataType, schema["item_id"].dataType = doc_type, item_type
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    parts = benchmark_parts(benchmark, options.get("max_bytes", 32 << 20))
    every = stored(word_counts(items)) if len(parts) > 1 else None
    for own in parts:
        rows = items.where(own).collect()
        counts: dict[int, dict[bytes, int]] = {}
        if every is not None:
            for r in every.join(word_counts(items.where(own)).select("_class", "_word"), ["_class", "_word"]).collect():
                counts.setdefault(r._class, {})[bytes(r._word)] = r._n
        shared = spark.sparkContext.broadcast(([tuple(r) for r in rows], counts))
        built: list[list[Index | ShortItems]] = []

        def run(part: pa.RecordBatch, shared=shared, built=built) -> pa.RecordBatch:
            if not built:
                built.append(indexes(*shared.value, **settings))
            texts = [plain_words(t) for t in part.column("text").to_pylist()]
            found: list[dict] = [{} for _ in texts]
            for index in built[0]:
                for x, more in zip(found, index.search(texts)):
                    x.update(more)
            if mark:
                return part.filter(pa.array([not x for x in found]))
            hits = [(i, k, *v) for i, x in enumerate(found) for k, v in sorted(x.items())]
            at, *columns = [list(c) for c in zip(*hits)] or [[]] * 5
            arrays = [part.column("doc_id").take(pa.array(at, pa.int64())), pa.array(columns[0])]
            if not at:
                return None
            return pa.RecordBatch.from_arrays(arrays + [pa.array(c, pa.float64()) for c in columns[1:]], schema.names)

        if mark:
            docs = map_slices(docs, "text", run, docs.schema)
            out = [docs]
        else:
            out.append(map_slices(docs.select("doc_id", "text"), "text", run, schema))
    return out


def find_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per document and benchmark item it contains, with the score and overlaps.

    Options: ``threshold`` (share of an item's own BM25 score), ``min_overlap``
    (share of word triples of question and answer), ``min_words`` (shorter
    items must be in the text as one exact run of words) and ``max_bytes`` (item
    text held by a task at a time; a larger benchmark takes several passes).
    Null texts and items match nothing; repeated documents each get their rows.
    """
    first, *more = _search(docs, benchmark, spark, None, options)
    for part in more:
        first = first.unionByName(part)
    return first


def remove_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents in which :func:`find_items` finds an item of at least ``least_words`` words (default 5).

    A shorter one, such as a name, says nothing about where a text comes from.
    """
    return _search(docs, benchmark, spark, "clean", options)[-1]
