"""Validation, de-duplication and the keyed merge."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from filmtally.plans import quality
from tests import fixtures
from tests.conftest import same_bag

# Made-up ratings rows covering every quarantine reason.
ROWS = [
    (1, 2, "4.0", 10),
    (1, 2, "4.0", 10),
    (1, 2, "4.0", 10),
    (1, 3, None, 11),
    (1, 10, "oops", 12),
    (2, 10, "5.5", 13),
    (2, 10, "4", 14),
    (2, 99, "3.0", 15),
    (3, 12, "2.5", 16),
    (3, 12, "3.0", 17),
]


def ratings(spark):
    return spark.createDataFrame(ROWS, "userId bigint, movieId bigint, rating string, timestamp bigint")


def test_validate_ratings_reasons(spark):
    got = quality.validate_ratings(ratings(spark), fixtures.movies(spark)).collect()
    assert same_bag(
        got,
        [
            (1, 2, "4.0", 10, "repeat"),
            (1, 2, "4.0", 10, "repeat"),
            (1, 3, None, 11, "no_score"),
            (1, 10, "oops", 12, "not_a_number"),
            (2, 10, "5.5", 13, "off_scale"),
            (2, 99, "3.0", 15, "unknown_movie"),
        ],
    )


def test_run_validation_writes_both_tables(spark, scratch):
    counts = quality.run_validation(
        ratings(spark), fixtures.movies(spark), os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    )
    assert [tuple(r) for r in counts.collect()] == [
        ("repeat", 2),
        ("no_score", 1),
        ("not_a_number", 1),
        ("off_scale", 1),
        ("unknown_movie", 1),
    ]
    clean = spark.read.parquet(os.path.join(scratch, "clean")).collect()
    assert same_bag(clean, [(1, 2, 4.0, 10), (2, 10, 4.0, 14), (3, 12, 2.5, 16), (3, 12, 3.0, 17)])


def test_validate_movies(spark):
    rows = [
        (1, "Heat (1995)", "Crime|Drama"),
        (1, "Heat (1995)", "Crime|Drama"),
        (1, "HEAT (1995) ", "Crime|Drama"),
        (2, "No Year", None),
        (3, "Loop (2001)", "Drama|Comedy|Drama"),
        (4, "Fine (2002)", "Drama"),
    ]
    movies = spark.createDataFrame(rows, "movieId bigint, title string, genres string")
    got = quality.validate_movies(movies).collect()
    assert same_bag(
        got,
        [
            (1, "Heat (1995)", "Crime|Drama", "repeated_row"),
            (1, "Heat (1995)", "Crime|Drama", "repeated_id"),
            (1, "HEAT (1995) ", "Crime|Drama", "repeated_id"),
            (1, "HEAT (1995) ", "Crime|Drama", "untrimmed_title"),
            (2, "No Year", None, "no_year"),
            (2, "No Year", None, "no_genres"),
            (3, "Loop (2001)", "Drama|Comedy|Drama", "repeated_label"),
        ],
    )


def test_latest_rating_breaks_ties_by_text(spark):
    rows = [(1, 1, "3.0", 5), (1, 1, "4.0", 5), (1, 1, None, 5), (1, 1, "5.0", 4), (2, 1, None, 1)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating string, timestamp bigint")
    assert same_bag(quality.dedupe_ratings_latest(df).collect(), [(1, 1, "4.0", 5), (2, 1, None, 1)])


def files_under(folder):
    """Every stored file with the time it was written."""
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_upsert_appends_and_compacts(spark, scratch):
    """A merge leaves earlier files alone; repeated batches, a stopped write and compaction change no row."""
    df = ratings(spark)
    batches = [df.where(F.col("timestamp") < 13), df.where(F.col("timestamp") >= 13)]
    target = os.path.join(scratch, "latest")
    assert quality.read_target(spark, target).count() == 0
    assert quality.compact_target(spark, target) is None
    out = quality.upsert_ratings(spark, batches, target).collect()
    assert same_bag(out, quality.dedupe_ratings_latest(df).collect())

    before = files_under(target)
    for batch in reversed(batches):
        quality.merge_batch(spark, target, batch)
        assert same_bag(quality.read_target(spark, target).collect(), out)
    assert before.items() <= files_under(target).items()

    assert quality.compact_target(spark, target) == 3
    before = files_under(target)
    assert quality.compact_target(spark, target) == 3 and files_under(target) == before
    assert same_bag(quality.read_target(spark, target).collect(), out)

    later = spark.createDataFrame([(1, 2, "1.0", 99), (9, 9, None, 1)], df.schema)
    later.write.parquet(os.path.join(target, "batch_id=4"))
    os.remove(os.path.join(target, "batch_id=4", "_SUCCESS"))  # as if its write had stopped
    assert same_bag(quality.read_target(spark, target).collect(), out)
    assert quality.merge_batch(spark, target, later) == 4
    expected = quality.dedupe_ratings_latest(df.union(later)).collect()
    assert same_bag(quality.read_target(spark, target).collect(), expected)
    assert quality.compact_target(spark, target) == 4
    assert same_bag(quality.read_target(spark, target).collect(), expected)
