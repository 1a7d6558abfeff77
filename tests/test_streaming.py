"""Streaming jobs: results after a stop and restart equal the batch queries.

Input files are delivered in two phases; each phase runs the job to the end
of the available input on the same checkpoint, as a restarted job would.
"""

from __future__ import annotations

import os

import pytest

from filmtally.plans import quality, ratings as rating_plans, tags as tag_plans, users
from filmtally.streaming import jobs
from filmtally.streaming.tables import read_log, write_batch
from tests import fixtures
from tests.conftest import same_bag

# Made-up ratings arriving in three files: late rows, repeats across files,
# null and malformed scores, an unknown movie.
CHUNKS = [
    [(1, 2, "4.0", 86400 * 3 + 5), (1, 10, "3.0", 86400 * 3 + 9), (2, 12, "4.5", 86400 * 4), (6, 12, "oops", 86400 * 4)],
    [(1, 10, "3.0", 86400 * 3 + 9), (2, 30, None, 86400 * 5), (1, 99, "5.0", 86400 * 2), (3, 12, "2.0", 86400 * 5)],
    [(2, 10, "2.0", 86400 * 1), (4, 40, "1.0", 86400 * 6), (5, 12, "1.5", 86400 * 6), (1, 2, "5.0", 86400 * 3 + 5)],
]
TAG_CHUNKS = [
    [(2, 10, "Witty", 1), (2, 12, " slow", 2)],
    [(7, 2, "café", 3), (8, 2, None, 4), (2, 10, "SLOW", 5)],
    [(7, 2, "café", 6), (2, 10, "Witty", 7), (3, 1, "   ", 8)],
]


def all_rows(spark, chunks=CHUNKS, schema=jobs.RATINGS_SCHEMA):
    return spark.createDataFrame([r for c in chunks for r in c], schema)


def run_two_phases(spark, root, start, chunks=CHUNKS, schema=jobs.RATINGS_SCHEMA):
    source, checkpoint, out = (os.path.join(root, x) for x in ("source", "checkpoint", "out"))
    for phase in (chunks[:2], chunks[2:]):
        for c in phase:
            spark.createDataFrame(c, schema).coalesce(1).write.mode("append").parquet(source)
        stream = jobs.read_stream(spark, source, schema, max_files_per_trigger=1)
        start(stream, out, checkpoint).awaitTermination()
    return out


def test_ingest(spark, scratch):
    out = run_two_phases(spark, scratch, jobs.start_ingest_ratings)
    got = jobs.read_ingested(spark, out).collect()
    assert len(got) == 12
    assert sum(1 for r in got if r["rating"] is None) == 2


def test_dedupe(spark, scratch):
    out = run_two_phases(spark, scratch, jobs.start_dedupe_ratings)
    assert same_bag(jobs.read_deduped(spark, out).collect(), all_rows(spark).distinct().collect())


def test_dedupe_holds_no_rows_between_batches(spark, scratch):
    source = os.path.join(scratch, "source")
    all_rows(spark).write.parquet(source)
    stream = jobs.read_stream(spark, source, jobs.RATINGS_SCHEMA)
    query = jobs.start_dedupe_ratings(stream, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []


@pytest.mark.parametrize("span_days", [1, 30])
def test_dedupe_drops_copies_of_rows_with_nulls_and_old_times(spark, scratch, span_days):
    # Made-up rows: copies with a null score, without a time, and from before 1970.
    rows = [(1, 2, None, 5), (1, 2, "3.0", None), (1, 2, "3.0", -86400 * 40)]
    out = run_two_phases(
        spark, scratch, lambda s, o, c: jobs.start_dedupe_ratings(s, o, c, span_days=span_days), [rows, rows + [(9, 9, "1.0", 5)], rows]
    )
    assert same_bag(jobs.read_deduped(spark, out).collect(), [*rows, (9, 9, "1.0", 5)])


def test_daily_watches_counts_late_rows(spark, scratch):
    out = run_two_phases(spark, scratch, jobs.start_daily_watches)
    got = {r["windowStart"].date(): r["watches"] for r in jobs.read_daily_watches(spark, out).collect()}
    expected = {r["day"]: r["watches"] for r in rating_plans.watches_per_day(all_rows(spark)).collect()}
    assert got == expected
    assert len(got) == 6


def test_movie_stats(spark, scratch):
    movies = fixtures.movies(spark)
    out = run_two_phases(spark, scratch, lambda s, o, c: jobs.start_movie_stats(s, movies, o, c))
    expected = rating_plans.movie_rating_stats(all_rows(spark), movies).collect()
    assert same_bag(jobs.read_movie_stats(spark, out).collect(), expected)


@pytest.mark.parametrize("n", [0, 2, 10])
def test_top_by_watches(spark, scratch, n):
    movies = fixtures.movies(spark)
    out = run_two_phases(spark, scratch, lambda s, o, c: jobs.start_top_by_watches(s, movies, n, o, c))
    expected = rating_plans.top_by_watches(all_rows(spark), movies, n).collect()
    assert [tuple(r) for r in jobs.read_top_by_watches(spark, out).collect()] == [tuple(r) for r in expected]


def test_user_activity(spark, scratch):
    movies = fixtures.movies(spark)
    out = run_two_phases(spark, scratch, lambda s, o, c: jobs.start_user_activity(s, movies, o, c))
    expected = users.user_activity_all(all_rows(spark), movies).collect()
    assert same_bag(jobs.read_user_activity(spark, out).collect(), expected)


def test_upsert_latest(spark, scratch):
    out = run_two_phases(spark, scratch, jobs.start_upsert_latest)
    expected = quality.dedupe_ratings_latest(all_rows(spark)).collect()
    assert same_bag(jobs.read_upserted(spark, out).collect(), expected)


def test_validate(spark, scratch):
    movies = fixtures.movies(spark)
    out = run_two_phases(spark, scratch, lambda s, o, c: jobs.start_validate_ratings(s, movies, o, c))
    expected = quality.validate_ratings(all_rows(spark), movies).collect()
    assert same_bag(jobs.read_quarantine(spark, out).collect(), expected)
    clean = quality.clean_ratings(all_rows(spark), movies).collect()
    assert same_bag(jobs.read_clean(spark, out).collect(), clean)


def test_tag_counts(spark, scratch):
    out = run_two_phases(spark, scratch, jobs.start_tag_counts, TAG_CHUNKS, jobs.TAGS_SCHEMA)
    expected = tag_plans.tag_counts(all_rows(spark, TAG_CHUNKS, jobs.TAGS_SCHEMA)).collect()
    assert same_bag(jobs.read_tag_counts(spark, out).collect(), expected)


def test_replayed_batch_overwrites_itself(spark, scratch):
    table = os.path.join(scratch, "log")
    df = spark.createDataFrame([(1, 2)], "a bigint, b bigint")
    write_batch(df, table, 0)
    write_batch(df, table, 0)
    assert read_log(spark, table, "a bigint, b bigint").collect() == [(1, 2, 0)]


COMPACTED_JOBS = {
    "daily_watches": (lambda s, m, o, c: jobs.start_daily_watches(s, o, c), jobs.read_daily_watches, jobs.compact_daily_watches),
    "movie_stats": (jobs.start_movie_stats, jobs.read_movie_stats, jobs.compact_movie_stats),
    "user_activity": (jobs.start_user_activity, jobs.read_user_activity, jobs.compact_user_activity),
    "upserted": (lambda s, m, o, c: jobs.start_upsert_latest(s, o, c), jobs.read_upserted, jobs.compact_upserted),
}


@pytest.mark.parametrize("name", sorted(COMPACTED_JOBS))
def test_compaction_between_batches_changes_no_result(spark, scratch, name):
    """The job goes on after its output was compacted, and ends with the result of a job that never was."""
    start, read, compact = COMPACTED_JOBS[name]
    movies = fixtures.movies(spark)

    def compacted_first(stream, out, checkpoint):
        if os.path.exists(out):
            earlier = read(spark, out).collect()
            assert compact(spark, out) == 1
            assert same_bag(read(spark, out).collect(), earlier)
        return start(stream, movies, out, checkpoint)

    plain = run_two_phases(spark, os.path.join(scratch, "plain"), lambda s, o, c: start(s, movies, o, c))
    out = run_two_phases(spark, os.path.join(scratch, "compacted"), compacted_first)
    assert same_bag(read(spark, out).collect(), read(spark, plain).collect())


def test_compacted_tag_counts(spark, scratch):
    out = run_two_phases(spark, scratch, jobs.start_tag_counts, TAG_CHUNKS, jobs.TAGS_SCHEMA)
    before = jobs.read_tag_counts(spark, out).collect()
    assert jobs.compact_tag_counts(spark, out) == 2
    assert same_bag(jobs.read_tag_counts(spark, out).collect(), before)


def test_validation_reads_only_the_days_of_a_batch(spark, scratch):
    """Folders of other days can go without harm to a later batch."""
    movies = fixtures.movies(spark)

    def start(stream, out, checkpoint):
        days = os.path.join(out, "judged", "batch_id=0")
        if os.path.exists(days):
            assert {"span=3", "span=4"} <= set(os.listdir(days))
            for name in os.listdir(os.path.join(days, "span=4")):  # no row of the last file is of day 4
                with open(os.path.join(days, "span=4", name), "wb") as broken:
                    broken.write(b"unreadable")
        return jobs.start_validate_ratings(stream, movies, out, checkpoint)

    out = run_two_phases(spark, scratch, start)
    expected = quality.validate_ratings(all_rows(spark), movies).collect()
    assert same_bag(jobs.read_quarantine(spark, out).collect(), expected)
