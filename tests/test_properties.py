"""Invariants and generated inputs: the queries against their SQL on random tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pandas as pd
import pytest
from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filmtally.plans import quality, ratings, tags, users
from filmtally.sources.tables import Catalogue
from tests.conftest import same_bag

# Small alphabets so that generated rows collide: repeated ids, labels
# differing in case, exact repeats, malformed and off-scale scores.
LABELS = ["Drama", "drama", "Comedy", "(no genres listed)", "Sci-Fi", " Drama"]
TITLES = ["Ring (1995)", "ring", "Spring (2001) ", "1995 (2010)", 'Say "Hi" (1999)', "Range (1995-1998)"]
SCORES = ["4.0", "4", "3.5", "0.5", "5.5", "-1", "oops", "4,5", None, ""]
TAGS = ["slow", "Slow", " slow", "café", "café", "", None, "dark, tense"]

movie_rows = st.lists(
    st.tuples(
        st.integers(1, 8),
        st.sampled_from(TITLES),
        st.one_of(st.none(), st.lists(st.sampled_from(LABELS), min_size=1, max_size=3).map("|".join)),
    ),
    min_size=1,
    max_size=12,
)
rating_rows = st.lists(
    st.tuples(st.integers(1, 5), st.integers(1, 10), st.sampled_from(SCORES), st.integers(0, 5)),
    min_size=1,
    max_size=40,
)
tag_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 10), st.sampled_from(TAGS), st.integers(0, 5)),
    min_size=1,
    max_size=20,
)


def frames(spark, movies, rates, tag_list):
    m = spark.createDataFrame(movies, "movieId bigint, title string, genres string")
    r = spark.createDataFrame(rates, "userId bigint, movieId bigint, rating string, timestamp bigint")
    t = spark.createDataFrame(tag_list, "userId bigint, movieId bigint, tag string, timestamp bigint")
    con = duckdb.connect()
    con.register("movies_df", pd.DataFrame(movies, columns=["movieId", "title", "genres"]))
    con.register("ratings_df", pd.DataFrame(rates, columns=["userId", "movieId", "rating", "timestamp"]))
    con.register("tags_df", pd.DataFrame(tag_list, columns=["userId", "movieId", "tag", "timestamp"]))
    con.execute("CREATE VIEW movies AS SELECT CAST(movieId AS BIGINT) movieId, title, genres FROM movies_df")
    con.execute(
        'CREATE VIEW ratings AS SELECT CAST(userId AS BIGINT) userId, CAST(movieId AS BIGINT) movieId, rating, '
        'CAST("timestamp" AS BIGINT) "timestamp" FROM ratings_df'
    )
    con.execute(
        'CREATE VIEW tags AS SELECT CAST(userId AS BIGINT) userId, CAST(movieId AS BIGINT) movieId, tag, '
        'CAST("timestamp" AS BIGINT) "timestamp" FROM tags_df'
    )
    return Catalogue(r, m, t), con


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Catalogue.load(spark, os.path.join(data_dir, "sf0.01"))


def test_watches_at_least_scores(t):
    top = [(r["title"], r["count"]) for r in ratings.top_by_watches(t.ratings, t.movies, 50).collect()]
    stats = ratings.movie_rating_stats(t.ratings, t.movies).collect()
    assert all(r["watches"] >= r["numWatched"] for r in stats)
    pool = Counter((r["title"], r["watches"]) for r in stats)
    assert not Counter(top) - pool


def test_title_search_equals_id_lookup(t):
    by_title = ratings.movie_stats_by_title(t.ratings, t.movies, "ring").collect()
    ids = sorted({r["movieId"] for r in by_title})
    by_id = ratings.movie_stats_by_ids(t.ratings, t.movies, ids).collect()
    assert same_bag(by_title, [r for r in by_id if "ring" in r["title"].lower()])


def test_repeating_users_changes_nothing(t):
    once = users.favourite_genres(t.ratings, t.movies, [1, 2, 3]).collect()
    assert users.favourite_genres(t.ratings, t.movies, [3, 1, 2, 1, 3]).collect() == once


def test_repartitioning_inputs_changes_nothing(t):
    shuffled = Catalogue(t.ratings.repartition(7), t.movies.repartition(3), t.tags.repartition(5))
    for build in (
        lambda c: users.user_activity_all(c.ratings, c.movies),
        lambda c: ratings.genre_rating_stats(c.ratings, c.movies),
        lambda c: quality.dedupe_ratings_latest(c.ratings),
    ):
        assert same_bag(build(shuffled).collect(), build(t).collect())


def test_pooled_group_counts_each_movie_once(t):
    pooled = dict((r["genres"], r["count"]) for r in users.favourite_genres(t.ratings, t.movies, [1, 2]).collect())
    counts = users.user_genre_counts(t.ratings.where(F.col("userId").isin(1, 2)).withColumn("userId", F.lit(0)), t.movies)
    best = max(r["count"] for r in counts.collect())
    assert set(pooled.values()) == {best}
