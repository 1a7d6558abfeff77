"""Bounded-memory estimates over ratings.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each sketch has
  a fixed size set by ``lg_k`` whatever the number of distinct values, and
  sketches merge across tasks, so partial aggregation applies.
* Heavy hitters use Spark's frequent-items summary (Karp, Schenker and
  Papadimitriou) to find at most ``1/support`` candidate movies with a fixed
  number of counters per task, then count exactly those candidates.  The
  candidate list is broadcast: its size is bounded by ``1/support``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.sources.tables import read_ratings


def approx_distinct_counts(ratings: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users, movies and (user, movie) pairs.

    ``lg_k = 16`` gives a relative standard error of about 0.4%.  A pair is
    sketched as its 64-bit hash: no string is built per row, and hash
    collisions (about n^2 / 2^65) are negligible next to the sketch error.
    """
    pair = F.xxhash64("userId", "movieId")
    return ratings.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).cast("double").alias("users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("movieId", lg_k)).cast("double").alias("movies"),
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_k)).cast("double").alias("pairs"),
    )


def approx_distinct_raters_per_movie(ratings: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct raters per movie from one fixed-size sketch per movie.

    ``lg_k = 12`` gives about 1.6% relative error; small sets are counted
    exactly by the sketch's list mode.
    """
    return ratings.groupBy("movieId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).cast("double").alias("raters")
    )


def approx_heavy_hitter_movies(ratings: DataFrame, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Movies holding at least ``share`` of all ratings rows, with their row counts.

    Every movie at or above ``support`` of the rows is among the candidates, so
    with ``support <= share`` none is missed.  Candidates are then counted
    exactly and kept when their count reaches ``share`` of all rows.
    """
    if not 0 < support <= share:
        raise ValueError("need 0 < support <= share")
    ids = ratings.select("movieId")
    candidates = ids.stat.freqItems(["movieId"], support).select(F.explode("movieId_freqItems").alias("movieId"))
    total = ids.agg(F.count(F.lit(1))).scalar()
    counts = (
        ids.join(F.broadcast(candidates), "movieId")
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    heavy = counts.where(F.col("n") >= total * F.lit(share))
    return heavy.select("movieId", F.col("n").cast("double").alias("watches"))


# Dataset-folder forms.


def approx_distinct_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_counts(read_ratings(spark, folder))


def approx_distinct_raters_per_movie_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_raters_per_movie(read_ratings(spark, folder))


def approx_heavy_hitter_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_hitter_movies(read_ratings(spark, folder))
