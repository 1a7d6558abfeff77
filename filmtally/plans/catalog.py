"""Catalogue queries: search by genre and year, label and year summaries.

These read only ``movies``.  Each query has a pure form taking DataFrames and
a ``*_job(spark, folder, ...)`` form that binds the tables of a dataset folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.functions.labels import label_array, lower_labels_match
from filmtally.functions.titles import holds_year, is_year_argument
from filmtally.operators.catalog import (
    genre_bridge,
    movie_genres,
    movie_labels,
    movie_titles,
    movie_years,
    titled_labels,
)
from filmtally.sources.sinks import stored_rows, write_table
from filmtally.sources.tables import read_movies


def movies_by_genre(movies: DataFrame, genres: list[str]) -> DataFrame:
    """Movies carrying any of ``genres`` (whole label, case ignored, untrimmed).

    ``genre`` is the label as stored, so ``Comedy`` and ``comedy`` stay apart.
    Columns ``genre, movieId, title``, ordered by genre then movieId.
    """
    rows = titled_labels(movies).where(lower_labels_match("genre", genres))
    return rows.select("genre", "movieId", "title").orderBy("genre", "movieId", "title")


def movies_by_year(movies: DataFrame, year: str) -> DataFrame:
    """Movies whose title contains ``(year)`` anywhere, ordered by id as text.

    ``year`` must be four ASCII digits; anything else raises ``ValueError``.
    """
    if not is_year_argument(year):
        raise ValueError(f"year must be four digits, got {year!r}")
    rows = movie_titles(movies).where(holds_year("title", year))
    return rows.orderBy(F.col("movieId").cast("string"), "title")


def movies_by_genre_year(movies: DataFrame, genre: str, year: str) -> DataFrame:
    """Movies carrying ``genre`` (as in :func:`movies_by_genre`) whose title holds ``(year)``."""
    if not is_year_argument(year):
        raise ValueError(f"year must be four digits, got {year!r}")
    rows = (
        movies.where(holds_year("title", year))
        .transform(titled_labels)
        .where(lower_labels_match("genre", [genre]))
    )
    return rows.select("genre", "movieId", "title").orderBy("genre", "movieId", "title")


def genre_catalog(movies: DataFrame) -> DataFrame:
    """Every distinct stored label with ``numMovies`` carrying it."""
    return movie_labels(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("numMovies"))


def movies_per_year(movies: DataFrame) -> DataFrame:
    """Distinct movies per release year; a null year collects titles without one."""
    ids = movie_years(movies).select("year", "movieId").distinct()
    return ids.groupBy("year").agg(F.count(F.lit(1)).alias("numMovies"))


def genre_year_counts(movies: DataFrame) -> DataFrame:
    """Distinct movies per (label, release year), null year included."""
    years = movie_years(movies).select("movieId", "year").distinct()
    pairs = movie_labels(movies).join(years, "movieId").select("genre", "year", "movieId").distinct()
    return pairs.groupBy("genre", "year").agg(F.count(F.lit(1)).alias("numMovies"))


def repeated_titles(movies: DataFrame) -> DataFrame:
    """Titles (compared exactly) held by two or more movie ids."""
    counts = movie_titles(movies).groupBy("title").agg(F.count(F.lit(1)).alias("numIds"))
    return counts.where(F.col("numIds") > 1)


def genre_pairs(movies: DataFrame) -> DataFrame:
    """Movies per unordered pair of different labels that stand in one genres text.

    Labels of two rows of one movie id are not carried together.

    Pairs are built inside each genres text with array functions, so no self
    join or shuffle is needed to form them; a label repeated in one text pairs
    with nothing extra.  ``genre_a`` is the smaller label in binary order.
    """
    labels = F.array_sort(F.array_distinct(label_array("genres")))
    n = F.size(labels)
    pairs = F.flatten(
        F.transform(
            labels,
            lambda a, i: F.transform(
                F.slice(labels, i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    exploded = movie_genres(movies).select("movieId", F.explode(pairs).alias("p"))
    distinct = exploded.select("movieId", "p.genre_a", "p.genre_b").distinct()
    return distinct.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("numMovies"))


def genre_bridge_table(movies: DataFrame) -> DataFrame:
    """The bridge as a table: ``movieId, genre``, one row per label occurrence."""
    return genre_bridge(movies)


def write_genre_bridge(movies: DataFrame, path: str) -> str:
    """Store the bridge as a Parquet table at the new folder ``path``."""
    return write_table(genre_bridge_table(movies), path)


def movie_years_table(movies: DataFrame) -> DataFrame:
    """``movieId, title, year`` for every distinct (movieId, title)."""
    return movie_years(movies)


# Dataset-folder forms.


def movies_by_genre_job(spark: SparkSession, folder: str, genres=("adventure", "Romance", "comedy"), out: str | None = None) -> DataFrame:
    return stored_rows(movies_by_genre(read_movies(spark, folder), list(genres)), "-search-genre", ",".join(genres), out, by_genre=True)


def movies_by_year_job(spark: SparkSession, folder: str, year: str = "1995", out: str | None = None) -> DataFrame:
    return stored_rows(movies_by_year(read_movies(spark, folder), year), "-search-year", year, out)


def movies_by_genre_year_job(spark: SparkSession, folder: str, genre: str = "drama", year: str = "2019") -> DataFrame:
    return movies_by_genre_year(read_movies(spark, folder), genre, year)


def genre_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_catalog(read_movies(spark, folder))


def movies_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return movies_per_year(read_movies(spark, folder))


def genre_year_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_year_counts(read_movies(spark, folder))


def repeated_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_titles(read_movies(spark, folder))


def genre_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_pairs(read_movies(spark, folder))


def genre_bridge_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_bridge_table(read_movies(spark, folder))


def movie_years_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_years_table(read_movies(spark, folder))
