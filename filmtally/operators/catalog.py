"""Views of the movie catalogue.

The catalogue is not clean: a movieId may repeat, as an exact copy or with a
different title.  Every view here therefore de-duplicates on exactly the
columns it exposes, so repeated rows count once while a movieId listed under
two titles yields one row per title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmtally.functions.labels import explode_labels, label_array
from filmtally.functions.titles import release_year


def catalogue_ids(movies: DataFrame) -> DataFrame:
    """Distinct ``movieId`` of the catalogue."""
    return movies.select("movieId").distinct()


def movie_titles(movies: DataFrame) -> DataFrame:
    """Distinct ``movieId, title``."""
    return movies.select("movieId", "title").distinct()


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct ``movieId, genres`` with non-null genres."""
    return movies.select("movieId", "genres").where(F.col("genres").isNotNull()).distinct()


def genre_bridge(movies: DataFrame) -> DataFrame:
    """Movie-to-genre bridge: ``movieId, genre``, one row per label occurrence.

    Rows repeating a ``(movieId, genres)`` pair count once; a label written twice
    in one genres text (``Drama|Comedy|Drama``) gives two rows.
    """
    return movie_genres(movies).select("movieId", explode_labels("genres").alias("genre"))


def label_sets(movies: DataFrame) -> DataFrame:
    """``movieId, labels``: the set of labels each movie carries, in one aggregation.

    The distinct genres texts of a movie are collected (a handful per movie),
    then split and merged in place, so the whole set costs one shuffle.
    """
    texts = movies.where(F.col("genres").isNotNull()).groupBy("movieId").agg(F.collect_set("genres").alias("texts"))
    merged = F.array_distinct(F.flatten(F.transform("texts", lambda g: label_array(g))))
    return texts.select("movieId", merged.alias("labels"))


def movie_labels(movies: DataFrame) -> DataFrame:
    """Distinct ``movieId, genre``: which labels a movie carries at all."""
    return label_sets(movies).select("movieId", F.explode("labels").alias("genre"))


def titled_labels(movies: DataFrame) -> DataFrame:
    """``movieId, title, genre`` for every distinct movies row and label occurrence."""
    rows = movies.select("movieId", "title", "genres").where(F.col("genres").isNotNull()).distinct()
    return rows.select("movieId", "title", explode_labels("genres").alias("genre"))


def movie_years(movies: DataFrame) -> DataFrame:
    """Distinct ``movieId, title`` with the release ``year`` of the title (or null)."""
    return movie_titles(movies).withColumn("year", release_year("title"))
