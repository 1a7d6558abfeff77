"""Data-quality jobs: validation, de-duplication and keyed merges of ratings.

All of them group by full keys, so partial aggregation absorbs hot keys, and
none of them needs an ordering of the input: "latest" is decided by the
timestamp (then the rating text), never by file order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.functions.labels import NO_GENRES, label_array
from filmtally.functions.scores import is_number_text, on_scale, parse_score
from filmtally.functions.titles import has_any_year
from filmtally.operators.catalog import catalogue_ids
from filmtally.operators.skew import hot_key_values, salted_join
from filmtally.sources.sinks import write_table
from filmtally.sources.tables import Catalogue, read_movies, read_ratings
from filmtally.streaming.tables import BATCH_COLUMN, compact, last_batch, read_log, write_batch

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]

# Quarantine reasons, in the order they are checked.
REASONS = ("repeat", "no_score", "not_a_number", "off_scale", "unknown_movie")


def classify_rows(ratings: DataFrame, movies: DataFrame, hot: list | None = None) -> DataFrame:
    """Distinct rating rows with ``copies`` and the first non-repeat ``reason`` (or null).

    Rows are grouped on all four columns (nulls group together), so the check of
    each distinct row runs once however many copies arrived.  The lookup of
    the movie in the catalogue is salted on ``hot`` movies (found in the
    ratings when not given).
    """
    distinct = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known = catalogue_ids(movies).withColumn("known", F.lit(True))
    if hot is None:
        hot = hot_key_values(ratings, "movieId")
    flagged = salted_join(distinct, known, "movieId", "left", hot=hot)
    score = parse_score("rating")
    reason = (
        F.when(F.col("rating").isNull(), "no_score")
        .when(~is_number_text("rating"), "not_a_number")
        .when(~on_scale(score), "off_scale")
        .when(F.col("known").isNull(), "unknown_movie")
    )
    return flagged.select(*RATING_COLUMNS, "copies", reason.alias("reason"))


def _quarantined(c: DataFrame) -> DataFrame:
    repeats = F.array_repeat(F.lit("repeat"), (F.col("copies") - 1).cast("int"))
    first = F.when(F.col("reason").isNotNull(), F.array(F.col("reason"))).otherwise(F.array().cast("array<string>"))
    return c.select(*RATING_COLUMNS, F.explode(F.concat(repeats, first)).alias("reason"))


def _clean(c: DataFrame) -> DataFrame:
    kept = c.where(F.col("reason").isNull())
    return kept.select("userId", "movieId", parse_score("rating").alias("rating"), "timestamp")


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Quarantined ratings rows with the first reason that applies.

    Of each set of identical rows, all copies but one are ``repeat``; the kept
    copy is then checked for a missing, malformed or off-scale score and for
    an unknown movie.  Each distinct row is classified once and expanded to its
    quarantined copies in the same pass.
    """
    return _quarantined(classify_rows(ratings, movies))


def clean_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows that pass every check, one per distinct row, with the score as a number."""
    return _clean(classify_rows(ratings, movies))


def run_validation(ratings: DataFrame, movies: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean rows and quarantined rows to two new tables; return rows per reason.

    Rows are classified once; the classification is kept (memory, then local
    disk) for the two writes and released afterwards.  A lost block is
    recomputed from its lineage.  The report, one row per reason in check
    order with zero counts included, is read from the written quarantine.
    """
    c = classify_rows(ratings, movies).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(_clean(c), clean_path)
        write_table(_quarantined(c), quarantine_path)
    finally:
        c.unpersist()
    spark = ratings.sparkSession
    counts = spark.read.parquet(quarantine_path).groupBy("reason").agg(F.count(F.lit(1)).alias("numRows"))
    reasons = spark.createDataFrame([(i, r) for i, r in enumerate(REASONS)], "pos int, reason string")
    report = reasons.join(counts, "reason", "left").orderBy("pos")
    return report.select("reason", F.coalesce("numRows", F.lit(0)).alias("numRows"))


def validate_movies(movies: DataFrame) -> DataFrame:
    """Distinct movies rows with each data-quality issue they have (one row per issue)."""
    rows = movies.groupBy("movieId", "title", "genres").agg(F.count(F.lit(1)).alias("copies"))
    per_id = rows.groupBy("movieId").agg(F.count(F.lit(1)).alias("variants"))
    rows = rows.join(per_id, "movieId")
    labels = label_array("genres")
    issues: list[tuple[str, Column]] = [
        ("repeated_row", F.col("copies") > 1),
        ("repeated_id", F.col("variants") > 1),
        ("no_year", ~has_any_year("title")),
        ("untrimmed_title", F.col("title").startswith(" ") | F.col("title").endswith(" ")),
        ("no_genres", F.col("genres").isNull() | (F.col("genres") == NO_GENRES)),
        ("repeated_label", F.coalesce(F.size(labels) > F.size(F.array_distinct(labels)), F.lit(False))),
    ]
    found = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in issues]),
        lambda x: x.isNotNull(),
    )
    return rows.select("movieId", "title", "genres", F.explode(found).alias("issue"))


def write_movie_issues(movies: DataFrame, path: str) -> str:
    """Store :func:`validate_movies` as a Parquet table at the new folder ``path``."""
    return write_table(validate_movies(movies), path)


def _latest_key() -> Column:
    """Ordering of competing rows of one key: timestamp, then rating text (null lowest)."""
    return F.struct("timestamp", "rating")


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """One row per (userId, movieId): the greatest (timestamp, rating text).

    ``max`` over a struct is partially aggregated, so a pair rated many times
    costs one partial row per task.  Struct ordering puts null fields first, so a
    null rating loses a timestamp tie.
    """
    best = rows.groupBy("userId", "movieId").agg(F.max(_latest_key()).alias("best"))
    return best.select("userId", "movieId", "best.rating", "best.timestamp")


def dedupe_ratings_latest(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie, raw text kept."""
    return latest_per_pair(ratings.select(*RATING_COLUMNS))


RATINGS_SCHEMA = "userId bigint, movieId bigint, rating string, timestamp bigint"


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The keyed ratings table at ``target``: the latest row per key over all merged batches (empty if none yet).

    A batch counts once its write has completed, so readers never see half of one.
    """
    newest = last_batch(spark, target)
    if newest is None:
        return spark.createDataFrame([], RATINGS_SCHEMA)
    log = read_log(spark, target, RATINGS_SCHEMA)
    return latest_per_pair(log.where(F.col(BATCH_COLUMN) <= newest))


def merge_batch(spark: SparkSession, target: str, batch: DataFrame) -> int:
    """Merge one batch into the keyed table at ``target``; returns its number.

    Only the batch itself is written, reduced to its latest row per key; which
    row of a key stands is decided on reading.  The cost of a merge therefore
    follows the batch, not the table, and merging a batch again changes
    nothing.  One writer at a time.
    """
    newest = last_batch(spark, target)
    number = 0 if newest is None else newest + 1
    write_batch(latest_per_pair(batch.select(*RATING_COLUMNS)), target, number)
    return number


def compact_target(spark: SparkSession, target: str) -> int | None:
    """Merge the batches stored so far into one folder, so that reading the table stays cheap; its rows stay the same."""
    return compact(spark, target, RATINGS_SCHEMA, latest_per_pair)


def upsert_ratings(spark: SparkSession, batches: list[DataFrame], target: str) -> DataFrame:
    """Merge ``batches`` in order into the keyed table at ``target`` and return it."""
    for batch in batches:
        merge_batch(spark, target, batch)
    return read_target(spark, target)


# Dataset-folder forms.


def validate_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Catalogue.load(spark, folder)
    return validate_ratings(t.ratings, t.movies)


def validate_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_movies(read_movies(spark, folder))


def dedupe_ratings_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_ratings_latest(read_ratings(spark, folder))
