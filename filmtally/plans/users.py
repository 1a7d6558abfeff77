"""User queries: activity, genre profiles and favourite genres.

Genre profiles join the ratings of users to the movie-to-genre bridge.  Ratings
are first reduced to distinct (userId, movieId) pairs, which both implements
"a movie counts once however often it was rated" and shrinks the fact side
before the join.  The remaining hot key is a movie rated by very many users;
adaptive execution splits that join partition (skew join) at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.functions.text import bigint_ids, integer_items_col
from filmtally.operators.catalog import genre_bridge, label_sets
from filmtally.operators.ranking import rows_at_max
from filmtally.operators.skew import hot_key_values, salted_join
from filmtally.sources.sinks import stored_rows
from filmtally.sources.tables import Catalogue, read_requests


def _user_ids(users) -> list[int]:
    users = list(users)
    if not users:
        raise ValueError("at least one user id is required")
    return bigint_ids(users)


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """``userId, movieId, n``: ratings rows per (user, movie)."""
    return ratings.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("n"))


def activity_from_pairs(pairs: DataFrame, movies: DataFrame, hot: list | None = None) -> DataFrame:
    """Rows and distinct labels per user from (userId, movieId, n) counts.

    Each pair is joined to its movie's label set (a left join, so ratings of
    unknown movies still count as rows), salted on the ``hot`` movies.
    Exploding the set gives one row per (pair, label); only a pair's first row
    carries its row count, so the totals are not multiplied.  Two hash
    aggregations follow: per (user, label), which also removes repeated
    labels, then per user.  All aggregates are fixed-width, so both stay
    hash-based and partially aggregated.
    """
    rows = salted_join(pairs, label_sets(movies), "movieId", "left", hot=hot or []).select(
        "userId", "n", F.posexplode_outer("labels").alias("pos", "genre")
    )
    carried = F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, F.col("n"))
    per_label = rows.groupBy("userId", "genre").agg(F.sum(carried).alias("n"))
    per_user = per_label.groupBy("userId").agg(
        F.sum("n").alias("numOfMovies"), F.count("genre").alias("numOfGenres")
    )
    return per_user.where(F.col("numOfGenres") > 0)


def user_activity(ratings: DataFrame, movies: DataFrame, users) -> DataFrame:
    """For each listed user: ratings rows and distinct labels of rated catalogue movies.

    Users without ratings or without any label get no row.  Ordered by userId.
    The user filter reaches the Parquet scan.  A listed user's pairs are spread
    over movies, so no salting is needed here.
    """
    ids = _user_ids(users)
    return activity_from_pairs(rated_pairs(ratings.where(F.col("userId").isin(ids))), movies).orderBy("userId")


def user_activity_from_pairs(pairs: DataFrame, movies: DataFrame, users) -> DataFrame:
    """:func:`user_activity` answered from :func:`rated_pairs` counts."""
    ids = _user_ids(users)
    return activity_from_pairs(pairs.where(F.col("userId").isin(ids)), movies).orderBy("userId")


def user_activity_all(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`user_activity` for every user in ratings; hot movies are salted."""
    return activity_from_pairs(rated_pairs(ratings), movies, hot=hot_key_values(ratings, "movieId"))


def user_genre_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (userId, genre): label occurrences over the distinct catalogue movies rated.

    The pairs-to-bridge join is salted on hot movies (found in the raw ratings).
    """
    pairs = ratings.select("userId", "movieId").distinct()
    rated = salted_join(pairs, genre_bridge(movies), "movieId", hot=hot_key_values(ratings, "movieId"))
    return rated.groupBy("userId", "genre").agg(F.count(F.lit(1)).alias("count"))


def favourite_genres(ratings: DataFrame, movies: DataFrame, users) -> DataFrame:
    """The most frequent labels among movies rated by the pooled ``users`` (ties kept).

    A movie counts once however many members rated it.  Empty when the users
    rated no catalogue movie.  Columns ``genres, count``, ordered by label.
    """
    ids = _user_ids(users)
    return _favourites(ratings.where(F.col("userId").isin(ids)).select("movieId"), movies)


def favourite_genres_from_pairs(pairs: DataFrame, movies: DataFrame, users) -> DataFrame:
    """:func:`favourite_genres` answered from :func:`rated_pairs` counts."""
    ids = _user_ids(users)
    return _favourites(pairs.where(F.col("userId").isin(ids)).select("movieId"), movies)


def _favourites(rated_movies: DataFrame, movies: DataFrame) -> DataFrame:
    rated = rated_movies.distinct()
    counts = (
        genre_bridge(movies)
        .join(rated, "movieId", "left_semi")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return rows_at_max(counts, "count").select(F.col("genre").alias("genres"), "count").orderBy("genres")


def favourite_genres_per_user(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`favourite_genres` for every user on their own."""
    counts = user_genre_counts(ratings, movies)
    return rows_at_max(counts, "count", ["userId"]).select("userId", F.col("genre").alias("genres"), "count")


FAVOURITE_OPTION = "-find-favourite-genre"


def favourite_genres_by_request(requests: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Answer every valid favourite-genre request in one job.

    Requests are exploded to (request_id, userId); the group of a request is
    pooled, so its movies are de-duplicated per request before counting labels.
    """
    wanted = (
        requests.where(F.col("option") == FAVOURITE_OPTION)
        .select("request_id", integer_items_col("value").alias("users"))
        .where(F.col("users").isNotNull())
        .select("request_id", F.explode("users").alias("userId"))
        .distinct()
    )
    rated = ratings.select("userId", "movieId").join(wanted, "userId").select("request_id", "movieId").distinct()
    # A movie occurs at most once per request here, so no movie can dominate
    # the join to the bridge: no salting is needed.
    counts = (
        rated.join(genre_bridge(movies), "movieId")
        .groupBy("request_id", "genre")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    best = rows_at_max(counts, "count", ["request_id"])
    return best.select("request_id", F.col("genre").alias("genres"), "count")


# Dataset-folder forms.


def user_activity_job(spark: SparkSession, folder: str, users=(1, 2, 4), out: str | None = None) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return stored_rows(user_activity(t.ratings, t.movies, users), "-search-user-id", ",".join(map(str, users)), out)


def user_activity_all_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return user_activity_all(t.ratings, t.movies)


def user_genre_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return user_genre_counts(t.ratings, t.movies)


def favourite_genres_job(spark: SparkSession, folder: str, users=(1, 2, 3), out: str | None = None) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return stored_rows(favourite_genres(t.ratings, t.movies, users), "-find-favourite-genre", ",".join(map(str, users)), out)


def favourite_genres_per_user_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return favourite_genres_per_user(t.ratings, t.movies)


def favourite_genres_by_request_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return favourite_genres_by_request(read_requests(spark, folder), t.ratings, t.movies)
