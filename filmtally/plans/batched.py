"""Whole request queues answered in one job per option.

Instead of one plan per request, the valid requests of an option are turned
into a small table of (request, argument) rows and joined to the data once.
The request side is small, so the joins to ratings are broadcast joins
decided by Spark's size checks, and each ratings row is read once for all
requests of the queue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmtally.functions.text import BIGINT_MAX, integer_items_col
from filmtally.operators.aggregates import mean_rating
from filmtally.operators.catalog import movie_labels, movie_titles, titled_labels
from filmtally.operators.ranking import numbered
from filmtally.plans.ratings import titled_movie_stats
from filmtally.plans.requests import valid_requests
from filmtally.plans.tags import tag_texts
from filmtally.sources.tables import Catalogue, read_requests


def _request_ids(requests: DataFrame, option: str, name: str) -> DataFrame:
    items = valid_requests(requests, option).select("request_id", integer_items_col("value").alias("ids"))
    return items.select("request_id", F.explode("ids").alias(name)).distinct()


def user_activity_by_request(requests: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`~filmtally.plans.users.user_activity` for every valid ``-search-user-id`` request.

    Columns ``request_id, userId, numOfMovies, numOfGenres``.
    """
    wanted = _request_ids(requests, "-search-user-id", "userId")
    pairs = (
        ratings.select("userId", "movieId")
        .join(wanted, "userId")
        .groupBy("request_id", "userId", "movieId")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    movies_count = pairs.groupBy("request_id", "userId").agg(F.sum("n").alias("numOfMovies"))
    labels = pairs.join(movie_labels(movies), "movieId").select("request_id", "userId", "genre").distinct()
    genres_count = labels.groupBy("request_id", "userId").agg(F.count(F.lit(1)).alias("numOfGenres"))
    joined = movies_count.join(genres_count, ["request_id", "userId"])
    return joined.select("request_id", "userId", "numOfMovies", "numOfGenres")


def movie_stats_by_request(requests: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`~filmtally.plans.ratings.movie_stats_by_id` for every valid ``-search-movie-id`` request.

    Ratings are reduced to one row per movie before any join.  Columns
    ``request_id, movieId, title, avgRating, numWatched``.
    """
    return stats_of_requested_ids(requests, titled_movie_stats(ratings, movies))


def _answered_stats(rows: DataFrame) -> DataFrame:
    return rows.select("request_id", "movieId", "title", mean_rating().alias("avgRating"), "numWatched")


def stats_of_requested_ids(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """:func:`movie_stats_by_request` from per-movie statistics with titles."""
    return _answered_stats(_request_ids(requests, "-search-movie-id", "movieId").join(stats, "movieId"))


def _each_request(requests: DataFrame, option: str, **columns: Column) -> Column:
    """All valid requests of an option as one array, to be tested against every row of a table."""
    rows = valid_requests(requests, option).select(F.struct("request_id", *(c.alias(name) for name, c in columns.items())).alias("asked"))
    return rows.agg(F.collect_list("asked")).scalar()


def stats_of_requested_titles(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """:func:`~filmtally.plans.ratings.movie_stats_by_title` for every ``-search-movie-title`` request.

    Takes per-movie statistics with titles.  Columns ``request_id, movieId,
    title, avgRating, numWatched``.
    """
    text = F.replace(F.lower("value"), F.lit("\\"), F.lit("\\\\"))
    asked = _each_request(requests, "-search-movie-title", pattern=F.concat(F.lit("%"), text, F.lit("%")))
    rows = stats.select("*", F.explode(asked).alias("asked")).where(F.like(F.lower("title"), F.col("asked.pattern")))
    return _answered_stats(rows.select("*", "asked.request_id"))


def top_by_request(requests: DataFrame, stats: DataFrame, option: str, measure: str) -> DataFrame:
    """The movies with the largest ``measure`` for every valid request of a ranking option.

    The movies are ranked once; each request takes the places below its
    number.  Adds ``request_id`` and ``place`` to the columns of ``stats``.
    """
    limit = F.coalesce(integer_items_col("value")[0], F.lit(BIGINT_MAX))
    asked = _each_request(requests, option, limit=limit)
    ranked = numbered(stats, [F.col(measure).desc_nulls_last(), F.col("movieId"), F.col("title")])
    return ranked.select("*", F.explode(asked).alias("asked")).where("place < asked.limit").select("*", "asked.request_id").drop("asked")


def movies_by_year_by_request(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`~filmtally.plans.catalog.movies_by_year` for every valid ``-search-year`` request: ``request_id, movieId, title``."""
    years = F.array_distinct(F.regexp_extract_all("title", F.lit(r"\(([0-9]{4})\)"), F.lit(1)))
    titles = movie_titles(movies).select("movieId", "title", F.explode(years).alias("value"))
    return titles.join(valid_requests(requests, "-search-year"), "value").select("request_id", "movieId", "title")


def compare_tastes_by_request(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """:func:`~filmtally.plans.tags.compare_tastes` for every valid ``-compare-movie-tastes`` request.

    Requests that name a user without tags have no rows.  Columns
    ``request_id, pos, userId, movieTastes``.
    """
    asked = valid_requests(requests, "-compare-movie-tastes")
    users = asked.select("request_id", F.posexplode(integer_items_col("value")).alias("pos", "userId"))
    texts = tag_texts(tags.join(users.select("userId").distinct(), "userId", "left_semi"))
    found = users.join(texts, "userId").withColumn("found", F.count(F.lit(1)).over(Window.partitionBy("request_id")))
    return found.where("found = 2").select("request_id", "pos", "userId", "movieTastes")


def movies_by_genre_by_request(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`~filmtally.plans.catalog.movies_by_genre` for every valid ``-search-genre`` request.

    Arguments are split on commas, not trimmed, and matched whole ignoring
    case; an argument given twice in one request matches once.  Columns
    ``request_id, genre, movieId, title``.
    """
    args = valid_requests(requests, "-search-genre").select(
        "request_id", F.explode(F.split("value", ",", -1)).alias("arg")
    )
    wanted = args.select("request_id", F.lower("arg").alias("key")).distinct()
    labels = titled_labels(movies).withColumn("key", F.lower("genre"))
    return labels.join(wanted, "key").select("request_id", "genre", "movieId", "title")


# Dataset-folder forms.


def user_activity_by_request_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return user_activity_by_request(read_requests(spark, folder), t.ratings, t.movies)


def movie_stats_by_request_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return movie_stats_by_request(read_requests(spark, folder), t.ratings, t.movies)


def movies_by_genre_by_request_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return movies_by_genre_by_request(read_requests(spark, folder), t.movies)
