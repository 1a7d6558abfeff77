"""Streaming results do not depend on where micro-batches or restarts fall."""

from __future__ import annotations

import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from filmtally.plans import quality, ratings as rating_plans
from filmtally.streaming import jobs
from tests import fixtures
from tests.conftest import same_bag
from tests.test_streaming import CHUNKS

# The made-up rows of the streaming tests, in arrival order.
ROWS = [r for c in CHUNKS for r in c]

cuts = st.lists(st.integers(1, len(ROWS) - 1), max_size=4, unique=True).map(sorted)


def deliver_and_run(spark, root, start, cut_points, per_trigger, restart_after):
    pieces, prev = [], 0
    for c in cut_points + [len(ROWS)]:
        pieces.append(ROWS[prev:c])
        prev = c
    source, checkpoint, out = (os.path.join(root, x) for x in ("source", "checkpoint", "out"))
    restart_after = min(restart_after, len(pieces))
    for phase in (pieces[:restart_after], pieces[restart_after:]):
        if not phase:
            continue
        for p in phase:
            spark.createDataFrame(p, jobs.RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = jobs.read_stream(spark, source, jobs.RATINGS_SCHEMA, max_files_per_trigger=per_trigger)
        start(stream, out, checkpoint).awaitTermination()
    return out


SETTINGS = settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(cuts, st.integers(1, 3), st.integers(1, 3))
def test_movie_stats_any_boundaries(spark, tmp_path_factory, cut_points, per_trigger, restart_after):
    movies = fixtures.movies(spark)
    root = str(tmp_path_factory.mktemp("stats-" + uuid.uuid4().hex[:6]))
    out = deliver_and_run(
        spark, root, lambda s, o, c: jobs.start_movie_stats(s, movies, o, c), cut_points, per_trigger, restart_after
    )
    expected = rating_plans.movie_rating_stats(spark.createDataFrame(ROWS, jobs.RATINGS_SCHEMA), movies)
    assert same_bag(jobs.read_movie_stats(spark, out).collect(), expected.collect())


@SETTINGS
@given(cuts, st.integers(1, 3), st.integers(1, 3))
def test_validation_any_boundaries(spark, tmp_path_factory, cut_points, per_trigger, restart_after):
    movies = fixtures.movies(spark)
    root = str(tmp_path_factory.mktemp("valid-" + uuid.uuid4().hex[:6]))
    out = deliver_and_run(
        spark, root, lambda s, o, c: jobs.start_validate_ratings(s, movies, o, c), cut_points, per_trigger, restart_after
    )
    expected = quality.validate_ratings(spark.createDataFrame(ROWS, jobs.RATINGS_SCHEMA), movies)
    assert same_bag(jobs.read_quarantine(spark, out).collect(), expected.collect())


@SETTINGS
@given(cuts, st.integers(1, 3), st.integers(1, 3))
def test_upsert_any_boundaries(spark, tmp_path_factory, cut_points, per_trigger, restart_after):
    root = str(tmp_path_factory.mktemp("upsert-" + uuid.uuid4().hex[:6]))
    out = deliver_and_run(spark, root, jobs.start_upsert_latest, cut_points, per_trigger, restart_after)
    expected = quality.dedupe_ratings_latest(spark.createDataFrame(ROWS, jobs.RATINGS_SCHEMA))
    assert same_bag(jobs.read_upserted(spark, out).collect(), expected.collect())
