"""Physical plans: pushdown, pre-aggregation, top-k and no Python in the hot path."""

from __future__ import annotations

import os

import pytest

from filmtally.plans import catalog, ratings, tags, users
from filmtally.sources.tables import Catalogue


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Catalogue.load(spark, os.path.join(data_dir, "sf0.01"))


def test_id_filter_reaches_scan(t):
    p = plan(ratings.movie_stats_by_id(t.ratings, t.movies, 12))
    assert "PushedFilters: [IsNotNull(movieId), EqualTo(movieId,12)]" in p


def test_user_filter_reaches_scan(t):
    p = plan(users.user_activity(t.ratings, t.movies, [1, 2]))
    assert "In(userId, [1,2])" in p


def test_scan_reads_only_needed_columns(t):
    p = plan(ratings.top_by_watches(t.ratings, t.movies, 10))
    assert "ReadSchema: struct<movieId:bigint>" in p
    assert "ReadSchema: struct<movieId:bigint,title:string>" in p


def test_top_n_is_fused(t):
    assert "TakeOrderedAndProject" in plan(ratings.top_by_rating_sum(t.ratings, t.movies, 10))


def test_ratings_aggregated_before_join(t):
    p = plan(ratings.top_by_watches(t.ratings, t.movies, 10))
    assert p.index("partial_count") > p.index("Join")


def test_group_limit_before_shuffle(t):
    p = plan(ratings.top_per_genre_by_watches(t.ratings, t.movies, 5))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize(
    "build",
    [
        lambda t: ratings.movie_rating_stats(t.ratings, t.movies),
        lambda t: users.user_activity_all(t.ratings, t.movies),
        lambda t: catalog.genre_pairs(t.movies),
        lambda t: catalog.movie_years_table(t.movies),
        lambda t: ratings.rating_value_counts(t.ratings),
    ],
)
def test_no_python_in_hot_path(t, build):
    p = plan(build(t))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def _all_jobs():
    from filmtally.plans import batched, catalog, quality, ratings, requests, sketches, steps, tags, users

    jobs = []
    for module in (batched, catalog, quality, ratings, requests, sketches, tags, users):
        jobs += [getattr(module, n) for n in dir(module) if n.endswith("_job")]
    jobs += [
        f
        for n, f in vars(steps).items()
        if not n.startswith("_") and callable(f) and getattr(f, "__module__", "") == steps.__name__
    ]
    return jobs


def test_no_cross_joins(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in _all_jobs():
        p = plan(job(spark, folder))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, job.__name__


def test_no_cross_joins_in_stored_queries(spark, t):
    """Queries that store their rows return them from storage, so their own plans are looked at here."""
    plans = [
        users.user_activity(t.ratings, t.movies, [1, 2]),
        users.favourite_genres(t.ratings, t.movies, [1, 2]),
        ratings.movie_stats_by_id(t.ratings, t.movies, 1),
        ratings.movie_stats_by_title(t.ratings, t.movies, "ring"),
        ratings.top_by_rating_sum(t.ratings, t.movies, 3),
        ratings.top_by_watches(t.ratings, t.movies, 3),
        tags.compare_tastes(spark, t.tags, 1, 2),
    ]
    for p in map(plan, plans):
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_hot_movies_are_salted(t):
    assert "__salt" in plan(users.user_activity_all(t.ratings, t.movies))
