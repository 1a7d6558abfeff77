"""Exact search for the vectors with the largest inner products.

A table holds the distance of every vector to a number of pivots.  By the
triangle inequality, the difference between a query's and a vector's distance to
a pivot is a lower bound of the distance between the two.  The largest one over
all pivots bounds their inner product from above, as
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``.  Vectors are evaluated in the order of
their bounds, and a search ends once no bound reaches the k-th best score.

Queries and vectors meet in blocks.  Every query visits each group of blocks
once and takes its best scores along, so later blocks have fewer vectors left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmtally.llm.storage import stored

VECTORS = 16_384  # in a block
QUERIES = 512
STEP = 2048  # vectors evaluated before the next look at the bounds
BLOCK = "_block long, _ids binary, _vectors binary, _table binary"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id and floor(scale * component) of each vector without null or non-finite components, once per id."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform(x.cast("array<double>"), lambda c: F.floor(c * scale).cast("double"))
    return rows.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select("vec_id", scaled.alias("_x")).groupBy("vec_id").agg(F.min("_x").alias("_x"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones padded with zeros."""
    values, lengths = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0)).astype(np.float32)


def choose_pivots(vectors: DataFrame, width: int, count: int, sample: int) -> np.ndarray:
    """Vectors far from each other, out of the ``sample`` that a hash puts first.  They decide the speed, not the result."""
    drawn = vectors.orderBy(F.xxhash64("vec_id")).limit(sample).toArrow()
    x = matrix(drawn.column("_x").combine_chunks(), width)
    chosen, nearest = [], np.full(len(x), np.inf)
    while len(chosen) < min(count, len(x)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(x, x[chosen[-1:]])[:, 0])
    return x[chosen]


def blocks(vectors: DataFrame, pivots: np.ndarray, width: int, rows: int) -> DataFrame:
    """``vectors`` in blocks of up to ``rows``, with their table of distances to the pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held = [], [], 0

        def packed() -> pa.RecordBatch:
            keys, x = np.concatenate(ids), np.concatenate(parts)
            row = [[int(keys[0])], [keys.tobytes()], [x.tobytes()], [distances(x, pivots).tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(row[0], pa.int64()), *(pa.array(c, pa.binary()) for c in row[1:])], ["_block", "_ids", "_vectors", "_table"])

        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                if held and held + part.num_rows > rows:
                    yield packed()
                    ids, parts, held = [], [], 0
                ids.append(part.column("vec_id").to_numpy())
                parts.append(matrix(part.column("_x"), width))
                held += part.num_rows
        if held:
            yield packed()

    return vectors.mapInArrow(run, BLOCK)


class Search:
    """The best ``k`` vectors so far of each query in a block."""

    def __init__(self, ids: bytes, vectors: bytes, table: bytes, k: int) -> None:
        self.ids, self.k = np.frombuffer(ids, np.int64), k
        self.x = np.frombuffer(vectors).reshape(len(self.ids), -1)
        self.table = np.frombuffer(table, np.float32).reshape(len(self.ids), -1)
        self.least = np.full(len(self.ids), -np.inf)  # the k-th best score, once there are k
        self.rows, self.found, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def bounds(self, x: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Upper bounds of all inner products with ``x``, with room for rounding."""
        apart = np.zeros((len(self.ids), len(x)), np.float32)
        for q, t in zip(self.table.T, np.ascontiguousarray(table.T)):
            np.maximum(apart, np.abs(q[:, None] - t), out=apart)
        lengths = ((self.x**2).sum(1)[:, None] + (x**2).sum(1)).astype(np.float32)
        return (lengths - apart * apart) / 2 + (1e-5 * lengths + 1)

    def visit(self, ids: bytes, vectors: bytes, table: bytes) -> None:
        """Looks through a block of vectors, those with the highest bounds first."""
        keys = np.frombuffer(ids, np.int64)
        x = np.frombuffer(vectors).reshape(len(keys), -1)
        bounds = self.bounds(x, np.frombuffer(table, np.float32).reshape(len(keys), -1))
        highest = bounds.max(0)
        order = np.argsort(-highest)
        for start in range(0, len(order), STEP):
            part = order[start : start + STEP]
            if highest[part[0]] < self.least.min():
                break
            live = np.flatnonzero((bounds[:, part] >= self.least[:, None]).any(1))
            scores = self.x[live] @ x[part].T
            scores[self.ids[live, None] == keys[part]] = -np.inf
            self.add(live, keys[part], scores)

    def add(self, live: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        enough = self.least[live]
        if len(keys) > self.k:
            enough = np.maximum(enough, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, at = np.nonzero((scores >= enough[:, None]) & (scores > -np.inf))
        rows = np.concatenate([self.rows, live[row]])
        found, best = np.concatenate([self.found, keys[at]]), np.concatenate([self.scores, scores[row, at]])
        order = np.lexsort((found, -best, rows))
        rows, found, best = rows[order], found[order], best[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        self.least[rows[rank == self.k - 1]] = best[rank == self.k - 1]
        self.rows, self.found, self.scores = (c[rank < self.k] for c in (rows, found, best))

    def result(self) -> pa.RecordBatch:
        columns = [self.ids[self.rows], self.found, self.scores.astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def nearest_vectors(rows: DataFrame, queries: str, k: int = 20, scale: int = 64, pivots: int = 32, sample: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query: query_id, rank, vec_id, score.

    ``rows`` has vec_id and embedding; ``queries`` is a condition on vec_id.
    Components become floor(scale * x), so scores are whole numbers, exact up
    to 2^53.  Ties go to the smaller vec_id, and no query finds itself.
    Null vectors, vectors with null or non-finite components and rows without
    an id take no part.  Of rows that share an id one vector counts, the first
    in order.  Vectors of unequal length are compared as if padded with zeros.
    ``sample`` bounds the vectors among which the pivots are looked for.
    """
    spark = rows.sparkSession
    vectors = stored(whole_vectors(rows, scale))
    width = vectors.agg(F.max(F.size("_x"))).first()[0] or 0
    table = choose_pivots(vectors, width, pivots, sample)
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64("_block"), F.lit(groups)).cast("int")
    held = blocks(vectors, table, width, VECTORS).withColumn("_group", group)
    asked = blocks(vectors.where(queries), table, width, QUERIES).select(
        F.col("_block").alias("_query"), *(F.col(c).alias(f"_q{c}") for c in ("_ids", "_vectors", "_table")), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_group")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, search = None, None
        for batch in batches:
            for query, *block in zip(*(batch.column(c) for c in ("_query", "_q_ids", "_q_vectors", "_q_table", "_ids", "_vectors", "_table"))):
                block = [b.as_py() for b in block]
                if query.as_py() != current:
                    if search:
                        yield search.result()
                    current, search = query.as_py(), Search(*block[:3], k)
                search.visit(*block[3:])
        if search:
            yield search.result()

    best = asked.join(held.hint("merge"), "_group").drop("_group", "_block").mapInArrow(run, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
