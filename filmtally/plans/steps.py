"""The relational steps the queries are built from, each runnable on its own.

Every step reads whole tables of a dataset folder and uses the same helper as
the queries do, so a step can be inspected, tested and timed in isolation:
projections and filters, the joins between ratings, catalogue and labels,
the aggregates, the orderings and the scalar functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.functions.labels import explode_labels, lower_labels_match
from filmtally.functions.scores import parse_score
from filmtally.functions.text import bigint_ids
from filmtally.functions.titles import holds_year
from filmtally.operators.aggregates import mean_rating, watch_stats
from filmtally.operators.catalog import genre_bridge, movie_labels, movie_titles
from filmtally.operators.ranking import rows_at_max, top_n
from filmtally.plans import ratings as rating_plans
from filmtally.plans import tags as tag_plans
from filmtally.plans.ratings import _like_literal
from filmtally.sources.tables import Catalogue, read_movies, read_ratings, read_tags

# Projections, renames and filters.


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings reduced to the columns activity reports use: ``userId, movieId``."""
    return read_ratings(spark, folder).select("userId", "movieId")


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows per user, the computed count named ``numOfMovies``."""
    counts = read_ratings(spark, folder).groupBy("userId").count()
    return counts.withColumnRenamed("count", "numOfMovies")


def filter_equals(spark: SparkSession, folder: str, movie_id: int = 12) -> DataFrame:
    """Ratings rows of one movie; the equality reaches the Parquet scan."""
    return read_ratings(spark, folder).where(F.col("movieId") == movie_id)


def filter_users(spark: SparkSession, folder: str, users=(1, 2, 4)) -> DataFrame:
    """Ratings rows of the listed users; the list reaches the Parquet scan."""
    return read_ratings(spark, folder).where(F.col("userId").isin(bigint_ids(users)))


def filter_title(spark: SparkSession, folder: str, text: str = "ring") -> DataFrame:
    """Catalogue rows whose lower-case title is LIKE ``%text%`` (wildcards kept)."""
    return read_movies(spark, folder).where(F.lower("title").like(_like_literal(text)))


def filter_genres(spark: SparkSession, folder: str, genres=("adventure", "Romance", "comedy")) -> DataFrame:
    """Bridge rows whose label equals one of ``genres`` ignoring case."""
    return genre_bridge(read_movies(spark, folder)).where(lower_labels_match("genre", list(genres)))


def filter_year(spark: SparkSession, folder: str, year: str = "1995") -> DataFrame:
    """Catalogue rows whose title contains ``(year)``."""
    return read_movies(spark, folder).where(holds_year("title", year))


def require_both_tagged(spark: SparkSession, folder: str, a: int = 1, b: int = 2) -> DataFrame:
    """Tags rows of users ``a`` and ``b``, or no rows unless both have tags."""
    rows = read_tags(spark, folder).where(F.col("userId").isin(int(a), int(b)))
    users_found = rows.agg(F.count_distinct("userId")).scalar()
    wanted = 1 if int(a) == int(b) else 2
    return rows.where(users_found == wanted)


# Joins.


def join_ratings_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Every ratings row with its title (inner join; one row per distinct title)."""
    t = Catalogue.load(spark, folder)
    return t.ratings.join(movie_titles(t.movies), "movieId")


def join_ratings_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, movie) pairs with each label occurrence of the movie."""
    t = Catalogue.load(spark, folder)
    pairs = t.ratings.select("userId", "movieId").distinct()
    return pairs.join(genre_bridge(t.movies), "movieId")


def join_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user row counts joined to per-user distinct label counts (inner)."""
    rows = read_ratings(spark, folder).groupBy("userId").agg(F.count(F.lit(1)).alias("numOfMovies"))
    return rows.join(count_distinct_genres(spark, folder), "userId")


def join_totals_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie totals (watches, scores, score sum) with titles."""
    t = Catalogue.load(spark, folder)
    return rating_plans.titled_movie_stats(t.ratings, t.movies).drop("exactSum")


def semi_join_watched(spark: SparkSession, folder: str, users=(1, 2, 3)) -> DataFrame:
    """Bridge rows of the catalogue movies any listed user rated."""
    t = Catalogue.load(spark, folder)
    rated = t.ratings.where(F.col("userId").isin(bigint_ids(users))).select("movieId")
    return genre_bridge(t.movies).join(rated.distinct(), "movieId", "left_semi")


# Aggregates.


def count_rows_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows per movieId (catalogue or not)."""
    return read_ratings(spark, folder).groupBy("movieId").agg(F.count(F.lit(1)).alias("count"))


def count_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null scores per movieId."""
    return watch_stats(read_ratings(spark, folder)).select("movieId", "numWatched")


def avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Exact (unrounded) mean score per movieId; null when no score."""
    scored = read_ratings(spark, folder).select("movieId", parse_score("rating").alias("score"))
    return scored.groupBy("movieId").agg(F.avg("score").alias("avgRating"))


def sum_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Score total per movieId; null when no score."""
    return watch_stats(read_ratings(spark, folder)).select("movieId", "sumRating")


def count_distinct_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labels (exact text) over the catalogue movies each user rated."""
    t = Catalogue.load(spark, folder)
    pairs = t.ratings.select("userId", "movieId").distinct()
    # The bridge is not aggregated after its shuffle, so adaptive execution can split a hot movie here.
    labels = pairs.join(genre_bridge(t.movies), "movieId").select("userId", "genre").distinct()
    return labels.groupBy("userId").agg(F.count(F.lit(1)).alias("numOfGenres"))


def distinct_genres(spark: SparkSession, folder: str, genres=("adventure", "Romance", "comedy")) -> DataFrame:
    """The stored labels that match one of ``genres`` ignoring case."""
    return filter_genres(spark, folder, genres).select("genre").distinct()


def count_user_tags(spark: SparkSession, folder: str, a: int = 1, b: int = 2) -> DataFrame:
    """Tags rows of users ``a`` and ``b``, zero included, in argument order."""
    return tag_plans.compare_tastes_counts(spark, read_tags(spark, folder), a, b)


def collect_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every tagging user's non-null tags as a sorted array, repeats kept."""
    tags = read_tags(spark, folder)
    return tags.groupBy("userId").agg(F.sort_array(F.collect_list("tag")).alias("tags"))


# Orderings and top-k.


def sort_id_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalogue (movieId, title) ordered by id as a number."""
    return movie_titles(read_movies(spark, folder)).orderBy("movieId", "title")


def sort_id_text(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalogue (movieId, title) ordered by id as text (10 before 2)."""
    return movie_titles(read_movies(spark, folder)).orderBy(F.col("movieId").cast("string"), "title")


def top_n_movies(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` movieIds with most ratings rows (ties by id), catalogue or not."""
    counts = count_rows_by_key(spark, folder)
    return top_n(counts, n, [F.col("count").desc(), F.col("movieId")])


def top_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """The labels carried by the most catalogue movies, ties kept."""
    counts = movie_labels(read_movies(spark, folder)).groupBy("genre").agg(F.count(F.lit(1)).alias("numMovies"))
    return rows_at_max(counts, "numMovies").orderBy("genre")


# Set operations.


def union_all(spark: SparkSession, folder: str, a: int = 1, b: int = 2) -> DataFrame:
    """Tags rows of ``a`` followed by those of ``b``, duplicates kept."""
    tags = read_tags(spark, folder)
    return tags.where(F.col("userId") == int(a)).union(tags.where(F.col("userId") == int(b)))


# Scalar and generator functions.


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every ratings row with its parsed score (null for malformed text)."""
    r = read_ratings(spark, folder)
    return r.select("userId", "movieId", parse_score("rating").alias("score"), "timestamp")


def lower_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue row with its lower-cased title."""
    return read_movies(spark, folder).select("movieId", F.lower("title").alias("title"))


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalogue row and label occurrence; null genres give none."""
    return read_movies(spark, folder).select("movieId", explode_labels("genres").alias("genre"))


def concat_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every tagging user's tags joined with ``", "`` in code-point order."""
    return tag_plans.user_tag_summary(read_tags(spark, folder))


def round_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per movieId rounded to two places, halves away from zero."""
    return watch_stats(read_ratings(spark, folder)).select("movieId", mean_rating().alias("avgRating"))
