"""Whole datasets: cutting a small one for development, and moving stored tables from one release to the next."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.operators.catalog import catalogue_ids
from filmtally.operators.skew import hot_key_values, salted_join
from filmtally.plans.ratings import movie_rating_stats
from filmtally.session import work_dir
from filmtally.sources.sinks import is_complete, numbered_folders, write_csv, write_table
from filmtally.sources.tables import TABLE_COLUMNS, Catalogue

TABLES = ("movies", "ratings", "tags")


# Small datasets.


def is_picked(user: str, share: float, seed: int) -> Column:
    """True for a random ``share`` of all ids: those whose hash with ``seed`` falls into that share of its range."""
    if not 0 <= share <= 1:
        raise ValueError(f"the share must be between 0 and 1, got {share}")
    steps = 2**52
    return F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col(user)), F.lit(steps)) < F.lit(round(share * steps))


def write_small_dataset(tables: Catalogue, share: float, seed: int, path: str) -> str:
    """Cut a random ``share`` of the users out of a dataset and store it as CSV in the new folder ``path``.

    ``ratings.csv`` and ``tags.csv`` hold all rows of the picked users,
    ``movies.csv`` all rows of the movies these refer to, each unchanged.  The
    same tables, share and seed pick the same users whatever the order of the
    rows, as an id's own hash decides; so each table is cut while it is read.
    """
    ratings = tables.ratings.where(is_picked("userId", share, seed))
    tags = tables.tags.where(is_picked("userId", share, seed))
    used = ratings.select("movieId").union(tags.select("movieId")).distinct()
    write_csv(ratings, os.path.join(path, "ratings.csv"))
    write_csv(tags, os.path.join(path, "tags.csv"))
    write_csv(tables.movies.join(used, "movieId", "left_semi"), os.path.join(path, "movies.csv"))
    return path


def dataset_users(tables: Catalogue) -> DataFrame:
    """Every user of a dataset: ``userId, numRatings, numTags, numMovies``.

    The first two count all rows, repeated ones included; ``numMovies`` counts
    the different catalogue movies among them.
    """
    rated = tables.ratings.select("userId", "movieId", F.lit(1).alias("rating"), F.lit(0).alias("tag"))
    tagged = tables.tags.select("userId", "movieId", F.lit(0).alias("rating"), F.lit(1).alias("tag"))
    pairs = rated.union(tagged).groupBy("userId", "movieId").agg(F.sum("rating").alias("ratings"), F.sum("tag").alias("tags"))
    known = catalogue_ids(tables.movies).withColumn("known", F.lit(1))
    joined = salted_join(pairs, known, "movieId", "left", hot=hot_key_values(tables.ratings, "movieId"))
    return joined.groupBy("userId").agg(
        F.sum("ratings").alias("numRatings"), F.sum("tags").alias("numTags"), F.count("known").alias("numMovies")
    )


# Releases.  A store keeps one folder for each release; the newest complete one counts.

STATS = "movie_rating_stats"  # written last, so its presence tells that the release is complete


def release_folder(store: str, number: int) -> str:
    return os.path.join(store, f"release={number}")


def current_release(spark: SparkSession, store: str) -> int | None:
    """Number of the newest complete release of ``store``; None if it has none."""
    numbers = numbered_folders(spark, store, "release=")
    return next((n for n in numbers if is_complete(spark, os.path.join(release_folder(store, n), STATS))), None)


def stored_release(spark: SparkSession, store: str) -> Catalogue:
    """The tables of the current release, empty ones if there is none."""
    number = current_release(spark, store)
    if number is not None:
        return Catalogue.load(spark, release_folder(store, number))
    empty = {t: spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in TABLE_COLUMNS[t])) for t in TABLES}
    return Catalogue(**empty)


def stored_stats(spark: SparkSession, store: str) -> DataFrame:
    """The rating statistics of all movies, as stored with the current release."""
    number = current_release(spark, store)
    if number is None:
        raise ValueError(f"{store} holds no complete release")
    return spark.read.parquet(os.path.join(release_folder(store, number), STATS))


def changed_rows(old: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """``movieId, <name>Added, <name>Removed``: rows that one table has more often than the other, all columns compared.

    Both tables meet in one aggregation by whole rows, so a movie with a large
    share of them fills no task, and equal nulls count as equal.
    """
    both = old.select(*new.columns, F.lit(-1).alias("__n")).union(new.select("*", F.lit(1).alias("__n")))
    more = both.groupBy(*new.columns).agg(F.sum("__n").alias("__n")).where(F.col("__n") != 0)
    return more.groupBy("movieId").agg(
        F.sum(F.greatest(F.col("__n"), F.lit(0))).alias(f"{name}Added"),
        F.sum(F.greatest(-F.col("__n"), F.lit(0))).alias(f"{name}Removed"),
    )


def release_changes(old: Catalogue, new: Catalogue) -> DataFrame:
    """One row for each movie with rows added or removed between two releases, counted by table.

    A changed row counts as one removed and one added.
    """
    pairs = {"movies": (old.movies, new.movies), "ratings": (old.ratings, new.ratings), "tags": (old.tags, new.tags)}
    found = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), [changed_rows(o, n, name) for name, (o, n) in pairs.items()]
    )
    counts = [c for c in found.columns if c != "movieId"]
    return found.groupBy("movieId").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def load_release(spark: SparkSession, store: str, new: Catalogue) -> DataFrame:
    """Bring ``store`` to the release ``new`` and return :func:`release_changes` from the one before.

    Tables and statistics go to a folder of their own, which counts once it is
    complete: until then readers see the earlier release, and a load that
    stopped is completed by running it again.  Loading the current release
    again finds no change and stores nothing.  One load at a time.
    """
    number = current_release(spark, store)
    folder = release_folder(store, 0 if number is None else number + 1)
    changes = write_table(release_changes(stored_release(spark, store), new), os.path.join(folder, "changes"), mode="overwrite")
    found = spark.read.parquet(changes)
    if number is not None and found.isEmpty():
        return found
    for name, table in (("movies", new.movies), ("ratings", new.ratings), ("tags", new.tags)):
        write_table(table, os.path.join(folder, f"{name}.parquet"), mode="overwrite")
    stored = Catalogue.load(spark, folder)
    write_table(movie_rating_stats(stored.ratings, stored.movies), os.path.join(folder, STATS), mode="overwrite")
    return found


# Dataset-folder forms.


def small_dataset_job(spark: SparkSession, folder: str, share: float = 0.1, seed: int = 1, out: str | None = None) -> DataFrame:
    """Store a small dataset in ``out``, or else a new folder under the session's shared folder, and return its users."""
    path = out or os.path.join(work_dir(spark), f"small-dataset-{uuid.uuid4().hex}")
    return dataset_users(Catalogue.load(spark, write_small_dataset(Catalogue.load(spark, folder), share, seed, path)))
