"""Estimates against exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from filmtally.plans import sketches
from filmtally.sources.tables import read_ratings


@pytest.fixture(scope="module")
def ratings(spark, data_dir):
    return read_ratings(spark, os.path.join(data_dir, "sf0.01"))


def test_distinct_counts_within_3_percent(ratings):
    est = sketches.approx_distinct_counts(ratings).collect()[0]
    exact = ratings.agg(
        F.count_distinct("userId").alias("users"),
        F.count_distinct("movieId").alias("movies"),
        F.count_distinct("userId", "movieId").alias("pairs"),
    ).collect()[0]
    for k in ("users", "movies", "pairs"):
        assert abs(est[k] - exact[k]) <= 0.03 * exact[k], k


def test_raters_per_movie_within_10_percent(ratings):
    est = sketches.approx_distinct_raters_per_movie(ratings)
    exact = ratings.groupBy("movieId").agg(F.count_distinct("userId").alias("exact"))
    rows = est.join(exact, "movieId", "full").collect()
    assert rows
    assert all(r["raters"] is not None and abs(r["raters"] - r["exact"]) <= 0.1 * r["exact"] for r in rows)


def test_heavy_hitters(ratings):
    total = ratings.count()
    exact = {r["movieId"]: r["n"] for r in ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["movieId"]: r["watches"] for r in sketches.approx_heavy_hitter_movies(ratings).collect()}
    assert {m for m, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[m] >= 0.005 * total for m in got)
    assert all(abs(w - exact[m]) <= 0.1 * exact[m] for m, w in got.items())
