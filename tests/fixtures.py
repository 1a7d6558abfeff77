"""A tiny hand-built catalogue with the awkward cases in it (all made up).

Repeated and orphan ratings, null and malformed scores, labels differing only
in case, a title without a year, a year at the start of a title, null genres,
quotes and commas in text, and users whose tags are all null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmtally.sources.tables import Catalogue

MOVIES = [
    (2, "Ring, The (1995)", "Horror|Drama"),
    (10, "Spring Fair (1995)", "Comedy|Drama"),
    (12, "Harbour (2001)", "Comedy"),
    (20, "Unrated Ring (1995)", "comedy"),
    (30, 'The "Blank" RING', "(no genres listed)"),
    (40, "1995 Reasons (2010)", None),
]

RATINGS = [
    (1, 2, "4.0", 100),
    (1, 10, "3.0", 101),
    (1, 10, "3.0", 102),
    (1, 99, "5.0", 103),
    (2, 10, "2.0", 104),
    (2, 12, "4.5", 105),
    (2, 30, None, 106),
    (3, 12, "2.0", 107),
    (4, 40, "1.0", 108),
    (5, 12, "1.5", 109),
    (6, 12, "oops", 110),
]

TAGS = [
    (2, 10, "witty", 200),
    (2, 12, "slow", 201),
    (2, 10, "slow", 202),
    (7, 2, "dark, tense", 203),
    (7, 2, None, 204),
    (8, 2, None, 205),
]


def movies(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MOVIES, "movieId bigint, title string, genres string")


def ratings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RATINGS, "userId bigint, movieId bigint, rating string, timestamp bigint")


def tags(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TAGS, "userId bigint, movieId bigint, tag string, timestamp bigint")


def catalogue(spark: SparkSession) -> Catalogue:
    return Catalogue(ratings(spark), movies(spark), tags(spark))
