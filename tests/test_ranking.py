"""Top rows beyond the size of one limit, and means of any score text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filmtally.operators.aggregates import mean_rating, watch_stats
from filmtally.operators.ranking import top_n


@pytest.mark.parametrize("n", [11, 50, 99, 100, 101, 2**40])
def test_top_n_beyond_one_limit(spark, n):
    df = spark.range(100).repartition(7)
    got = [r.id for r in top_n(df, n, [F.col("id").desc()], largest_limit=10).collect()]
    assert got == list(range(99, -1, -1))[:n]


@pytest.mark.parametrize(
    "scores, mean",
    [(["1.0", "1.39"], 1.2), (["-1.0", "-1.39"], -1.2), (["4", None], 4.0), ([None, "oops"], None), (["0.5", "0.5", "1.0"], 0.67)],
)
def test_means_are_exact(spark, scores, mean):
    df = spark.createDataFrame([(1, s) for s in scores], "movieId bigint, rating string")
    assert watch_stats(df).select(mean_rating()).first()[0] == mean


@pytest.mark.parametrize(
    "scores, mean",
    [
        (["0.0049999"], 0.0),
        (["-0.0049999"], 0.0),
        (["0.00" + "49" * 20], 0.0),
        (["0.005"], 0.01),
        (["-0.005", None], -0.01),
        (["1234567890123.005"], 1234567890123.01),
        (["2.345678", "2.344322"], 2.35),
        (["2.345678", "2.344321"], 2.34),
        (["1" + "0" * 20, "0"], 5e19),
    ],
)
def test_means_of_long_scores(spark, scores, mean):
    df = spark.createDataFrame([(1, s) for s in scores], "movieId bigint, rating string")
    assert watch_stats(df).select(mean_rating()).first()[0] == mean
