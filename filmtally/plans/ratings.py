"""Rating queries: per-movie statistics, rankings and rating-table summaries.

The shape of every plan that joins ratings to the catalogue is the same:
ratings are reduced to one row per movie first (partial aggregation on the map
side absorbs hot movies), and only then joined to titles, labels or years.
Movies missing from the catalogue drop out at that join, after aggregation,
so they never take a place in a ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmtally.functions.scores import parse_score
from filmtally.functions.text import bigint_ids
from filmtally.operators.aggregates import exact_sum, mean_rating, merged_stats, watch_stats, with_score
from filmtally.operators.catalog import catalogue_ids, movie_labels, movie_titles, movie_years, titled_labels
from filmtally.operators.ranking import top_n, top_n_per_group
from filmtally.operators.skew import hot_key_values, salted_join
from filmtally.sources.sinks import stored_rows, write_table
from filmtally.sources.tables import Catalogue, read_ratings


def _titled_stats(stats: DataFrame, movies: DataFrame) -> DataFrame:
    return stats.join(movie_titles(movies), "movieId")


def _like_literal(text: str) -> str:
    """A LIKE pattern matching ``text`` anywhere; ``%`` and ``_`` stay wildcards.

    A backslash is taken literally (Spark would otherwise read it as an escape).
    """
    return "%" + text.lower().replace("\\", "\\\\") + "%"


def titled_movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per rated catalogue (movieId, title): ``watches, numWatched, sumRating``.

    Every per-movie report (statistics by id or title, rankings by total or
    by watches) is a selection from this table, so a batch of such reports
    can share one aggregation of the ratings.
    """
    return _titled_stats(watch_stats(ratings), movies)


def _with_mean(stats: DataFrame) -> DataFrame:
    return stats.select("movieId", "title", mean_rating().alias("avgRating"), "numWatched")


def stats_for_ids(stats: DataFrame, movie_ids: list[int]) -> DataFrame:
    """:func:`movie_stats_by_ids` answered from :func:`titled_movie_stats`."""
    ids = bigint_ids(movie_ids)
    return _with_mean(stats.where(F.col("movieId").isin(ids))).orderBy("movieId", "title")


def stats_for_title(stats: DataFrame, text: str) -> DataFrame:
    """:func:`movie_stats_by_title` answered from :func:`titled_movie_stats`."""
    return _with_mean(stats.where(F.lower("title").like(_like_literal(text)))).orderBy("movieId", "title")


def top_sum_from(stats: DataFrame, n: int) -> DataFrame:
    """:func:`top_by_rating_sum` answered from per-movie statistics with titles."""
    ranked = top_n(stats, n, [F.col("sumRating").desc_nulls_last(), F.col("movieId"), F.col("title")])
    return ranked.select("title", "sumRating")


def top_watches_from(stats: DataFrame, n: int) -> DataFrame:
    """:func:`top_by_watches` answered from per-movie watch counts with titles."""
    ranked = top_n(stats, n, [F.col("watches").desc(), F.col("movieId"), F.col("title")])
    return ranked.select("title", F.col("watches").alias("count"))


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rated catalogue movie: ``avgRating, numWatched, sumRating, watches``."""
    return titled_movie_stats(ratings, movies).select(
        "movieId",
        "title",
        mean_rating().alias("avgRating"),
        "numWatched",
        "sumRating",
        "watches",
    )


def write_movie_rating_stats(ratings: DataFrame, movies: DataFrame, path: str) -> str:
    """Store :func:`movie_rating_stats` as a Parquet table at the new folder ``path``."""
    return write_table(movie_rating_stats(ratings, movies), path)


def movie_stats_by_ids(ratings: DataFrame, movies: DataFrame, movie_ids: list[int]) -> DataFrame:
    """Mean score (two places) and non-null score count for the listed movies.

    The id filter reaches the Parquet scan of both tables.  One row per
    distinct (movieId, title) with at least one ratings row.
    """
    ids = bigint_ids(movie_ids)
    r = ratings.where(F.col("movieId").isin(ids))
    m = movies.where(F.col("movieId").isin(ids))
    return stats_for_ids(titled_movie_stats(r, m), ids)


def movie_stats_by_id(ratings: DataFrame, movies: DataFrame, movie_id: int) -> DataFrame:
    """:func:`movie_stats_by_ids` for one movie."""
    return movie_stats_by_ids(ratings, movies, [movie_id])


def movie_stats_by_title(ratings: DataFrame, movies: DataFrame, text: str) -> DataFrame:
    """Statistics of every rated movie whose lower-case title is LIKE ``%text%``.

    Ratings are reduced to one row per movie before they meet the titles, so a
    movie with a large share of them fills no task.
    """
    return stats_for_title(titled_movie_stats(ratings, movies), text)


def top_by_rating_sum(ratings: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """The ``n`` catalogue movies with the largest total score (nulls last; ties by id, title)."""
    return top_sum_from(titled_movie_stats(ratings, movies), n)


def top_by_watches(ratings: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """The ``n`` catalogue movies with the most ratings rows (ties by id, title)."""
    counts = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("watches"))
    return top_watches_from(_titled_stats(counts, movies), n)


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per label: mean score, score count and watches over ratings of catalogue movies.

    A ratings row counts once for every distinct label of its movie.
    """
    per_genre = merged_stats(watch_stats(ratings).join(movie_labels(movies), "movieId"), ["genre"])
    return per_genre.select("genre", mean_rating().alias("avgRating"), "numWatched", "watches")


def year_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release year (null included): mean score, score count and watches."""
    years = movie_years(movies).select("movieId", "year").distinct()
    per_year = merged_stats(watch_stats(ratings).join(years, "movieId"), ["year"])
    return per_year.select("year", mean_rating().alias("avgRating"), "numWatched", "watches")


def _watch_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("watches"))


def top_per_genre_by_watches(ratings: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """For every label, its ``n`` most-watched catalogue movies, ranked 1..n."""
    rows = _watch_counts(ratings).join(titled_labels(movies).distinct(), "movieId")
    ranked = top_n_per_group(rows, ["genre"], [F.col("watches").desc(), "movieId", "title"], n)
    return ranked.select("genre", "rank", "movieId", "title", "watches")


def top_per_year_by_watches(ratings: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """For every release year (null its own group), its ``n`` most-watched movies."""
    rows = _watch_counts(ratings).join(movie_years(movies), "movieId")
    ranked = top_n_per_group(rows, ["year"], [F.col("watches").desc(), "movieId", "title"], n)
    return ranked.select("year", "rank", "movieId", "title", "watches")


def trending_movies(ratings: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """For every month, the ``n`` catalogue movies whose watches rose most over the month before, ranked 1..n.

    Months are UTC calendar months.  A month without rows of the movie counts as
    0 watches; only movies with more watches than before take part.  The
    earliest month of the ratings has no rows, as nothing precedes it.  Columns
    ``month, rank, movieId, title, watches, rise``, the month as its first day.
    """
    month = F.trunc(utc_day(), "month")
    counts = ratings.groupBy("movieId", month.alias("month")).agg(F.count(F.lit(1)).alias("watches"))
    months = Window.partitionBy("movieId").orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    earlier = F.when(follows, F.lag("watches").over(months)).otherwise(0)
    first = ratings.agg(F.min(month)).scalar()
    rising = counts.withColumn("rise", F.col("watches") - earlier).where((F.col("rise") > 0) & (F.col("month") > first))
    ranked = top_n_per_group(_titled_stats(rising, movies), ["month"], [F.desc("rise"), "movieId", "title"], n)
    return ranked.select("month", "rank", "movieId", "title", "watches", "rise")


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogue (movieId, title) rows whose movie has no ratings row at all."""
    rated = ratings.select("movieId").distinct()
    return movie_titles(movies).join(rated, "movieId", "left_anti")


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalogue, with ``numRows`` and ``numUsers``.

    The missing ids come from counts per movie; only their ratings are then
    reduced to (movieId, userId) counts.
    """
    missing = _watch_counts(ratings).join(catalogue_ids(movies), "movieId", "left_anti").select("movieId")
    hot = hot_key_values(ratings, "movieId")
    orphans = salted_join(ratings.select("movieId", "userId"), missing, "movieId", "left_semi", hot=hot)
    pairs = orphans.groupBy("movieId", "userId").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("movieId").agg(
        F.sum("n").alias("numRows"), F.count(F.lit(1)).alias("numUsers")
    )


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """(userId, movieId) pairs with two or more rows, their distinct scores and time span."""
    per_score = with_score(ratings).groupBy("userId", "movieId", "score").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("firstAt"),
        F.max("timestamp").alias("lastAt"),
    )
    pairs = per_score.groupBy("userId", "movieId").agg(
        F.sum("n").alias("numRows"),
        F.count("score").alias("numScores"),
        F.min("firstAt").alias("firstAt"),
        F.max("lastAt").alias("lastAt"),
    )
    return pairs.where(F.col("numRows") > 1)


def utc_day(epoch_seconds: str = "timestamp"):
    """The UTC calendar day of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(epoch_seconds) / 86400).cast("int"))


def watches_per_day(ratings: DataFrame) -> DataFrame:
    """Ratings rows and distinct raters per UTC day."""
    per_user = ratings.groupBy(utc_day().alias("day"), "userId").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day").agg(F.sum("n").alias("watches"), F.count(F.lit(1)).alias("raters"))


def watches_per_hour(ratings: DataFrame) -> DataFrame:
    """Ratings rows per UTC hour of day (0-23) and ISO weekday (1 Monday .. 7 Sunday).

    Computed from epoch seconds with integer arithmetic, so the result does not
    depend on the session time zone; 1970-01-01 was a Thursday.
    """
    ts = F.col("timestamp")
    hour = F.pmod(ts, F.lit(86400)).cast("bigint") / 3600
    day = F.floor(ts / 86400)
    weekday = F.pmod(day + 3, F.lit(7)) + 1
    return ratings.groupBy(
        F.floor(hour).cast("int").alias("hour"), weekday.cast("int").alias("weekday")
    ).agg(F.count(F.lit(1)).alias("watches"))


def rating_value_counts(ratings: DataFrame) -> DataFrame:
    """Rows per parsed score; one row with a null score for null or malformed text."""
    return (
        ratings.select(parse_score("rating").alias("score"))
        .groupBy("score")
        .agg(F.count(F.lit(1)).alias("numRows"))
    )


def user_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per user: rows, scores, mean score, distinct movies and first/last rating time."""
    per_movie = with_score(ratings).groupBy("userId", "movieId").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("score").alias("numScores"),
        F.sum("score").alias("sumScore"),
        exact_sum().alias("exactSum"),
        F.min("timestamp").alias("firstAt"),
        F.max("timestamp").alias("lastAt"),
    )
    per_user = per_movie.groupBy("userId").agg(
        F.sum("n").alias("numRows"),
        F.sum("numScores").alias("numScores"),
        F.sum("sumScore").alias("sumScore"),
        exact_sum("exactSum").alias("exactSum"),
        F.count(F.lit(1)).alias("distinctMovies"),
        F.min("firstAt").alias("firstAt"),
        F.max("lastAt").alias("lastAt"),
    )
    return per_user.select(
        "userId",
        "numRows",
        "numScores",
        mean_rating("sumScore", "numScores").alias("avgRating"),
        "distinctMovies",
        F.timestamp_seconds("firstAt").alias("firstAt"),
        F.timestamp_seconds("lastAt").alias("lastAt"),
    )


# Dataset-folder forms.


def movie_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return movie_rating_stats(t.ratings, t.movies)


def movie_stats_by_id_job(spark: SparkSession, folder: str, movie_id: int = 1, out: str | None = None) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return stored_rows(movie_stats_by_id(t.ratings, t.movies, movie_id), "-search-movie-id", str(movie_id), out)


def movie_stats_by_ids_job(spark: SparkSession, folder: str, movie_ids=(1, 2, 3, 12, 999999)) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return movie_stats_by_ids(t.ratings, t.movies, list(movie_ids))


def movie_stats_by_title_job(spark: SparkSession, folder: str, text: str = "ring", out: str | None = None) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return stored_rows(movie_stats_by_title(t.ratings, t.movies, text), "-search-movie-title", text, out)


def top_by_rating_sum_job(spark: SparkSession, folder: str, n: int = 10, out: str | None = None) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return stored_rows(top_by_rating_sum(t.ratings, t.movies, n), "-list-rating", str(n), out)


def top_by_watches_job(spark: SparkSession, folder: str, n: int = 10, out: str | None = None) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return stored_rows(top_by_watches(t.ratings, t.movies, n), "-list-watches", str(n), out)


def genre_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return genre_rating_stats(t.ratings, t.movies)


def year_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return year_rating_stats(t.ratings, t.movies)


def top_per_genre_by_watches_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return top_per_genre_by_watches(t.ratings, t.movies, n)


def top_per_year_by_watches_job(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return top_per_year_by_watches(t.ratings, t.movies, n)


def trending_movies_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return trending_movies(t.ratings, t.movies, n)


def unrated_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return unrated_movies(t.ratings, t.movies)


def orphan_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return orphan_ratings(t.ratings, t.movies)


def rerated_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return rerated_pairs(read_ratings(spark, folder))


def watches_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return watches_per_day(read_ratings(spark, folder))


def watches_per_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return watches_per_hour(read_ratings(spark, folder))


def rating_value_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_value_counts(read_ratings(spark, folder))


def user_rating_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_rating_summary(read_ratings(spark, folder))
