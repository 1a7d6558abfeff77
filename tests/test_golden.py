"""Exact rows, including order, on the hand-built catalogue."""

from __future__ import annotations

import pytest

from filmtally.plans import catalog, ratings, tags, users
from tests import fixtures


@pytest.fixture(scope="module")
def t(spark):
    return fixtures.catalogue(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_user_activity(t):
    assert rows(users.user_activity(t.ratings, t.movies, [1, 2, 4])) == [(1, 4, 3), (2, 3, 3)]


def test_user_activity_repeated_and_unknown_users(t):
    assert rows(users.user_activity(t.ratings, t.movies, [2, 2, 77])) == [(2, 3, 3)]


def test_movie_stats_by_id(t):
    assert rows(ratings.movie_stats_by_id(t.ratings, t.movies, 12)) == [(12, "Harbour (2001)", 2.67, 3)]


def test_movie_stats_by_id_unrated_or_orphan(t):
    assert rows(ratings.movie_stats_by_id(t.ratings, t.movies, 20)) == []
    assert rows(ratings.movie_stats_by_id(t.ratings, t.movies, 99)) == []


def test_movie_stats_by_title(t):
    assert rows(ratings.movie_stats_by_title(t.ratings, t.movies, "ring")) == [
        (2, "Ring, The (1995)", 4.0, 1),
        (10, "Spring Fair (1995)", 2.67, 3),
        (30, 'The "Blank" RING', None, 0),
    ]


def test_movie_stats_by_title_wildcards(t):
    assert rows(ratings.movie_stats_by_title(t.ratings, t.movies, "r_ng")) == rows(
        ratings.movie_stats_by_title(t.ratings, t.movies, "ring")
    )
    assert len(rows(ratings.movie_stats_by_title(t.ratings, t.movies, ""))) == 5


def test_movies_by_genre(t):
    assert rows(catalog.movies_by_genre(t.movies, ["adventure", "Romance", "comedy"])) == [
        ("Comedy", 10, "Spring Fair (1995)"),
        ("Comedy", 12, "Harbour (2001)"),
        ("comedy", 20, "Unrated Ring (1995)"),
    ]
    assert rows(catalog.movies_by_genre(t.movies, ["com"])) == []


def test_movies_by_year_orders_ids_as_text(t):
    assert rows(catalog.movies_by_year(t.movies, "1995")) == [
        (10, "Spring Fair (1995)"),
        (2, "Ring, The (1995)"),
        (20, "Unrated Ring (1995)"),
    ]
    with pytest.raises(ValueError):
        catalog.movies_by_year(t.movies, "95")


def test_top_by_rating_sum(t):
    assert rows(ratings.top_by_rating_sum(t.ratings, t.movies, 10)) == [
        ("Spring Fair (1995)", 8.0),
        ("Harbour (2001)", 8.0),
        ("Ring, The (1995)", 4.0),
        ("1995 Reasons (2010)", 1.0),
        ('The "Blank" RING', None),
    ]
    assert rows(ratings.top_by_rating_sum(t.ratings, t.movies, 3))[-1] == ("Ring, The (1995)", 4.0)
    assert rows(ratings.top_by_rating_sum(t.ratings, t.movies, 0)) == []
    with pytest.raises(ValueError):
        ratings.top_by_rating_sum(t.ratings, t.movies, -1)


def test_top_by_watches(t):
    assert rows(ratings.top_by_watches(t.ratings, t.movies, 10)) == [
        ("Harbour (2001)", 4),
        ("Spring Fair (1995)", 3),
        ("Ring, The (1995)", 1),
        ('The "Blank" RING', 1),
        ("1995 Reasons (2010)", 1),
    ]
    assert rows(ratings.top_by_watches(t.ratings, t.movies, 3))[-1] == ("Ring, The (1995)", 1)


def test_favourite_genres(t):
    assert rows(users.favourite_genres(t.ratings, t.movies, [1, 2])) == [("Comedy", 2), ("Drama", 2)]
    assert rows(users.favourite_genres(t.ratings, t.movies, [1, 1, 2])) == [("Comedy", 2), ("Drama", 2)]
    assert rows(users.favourite_genres(t.ratings, t.movies, [77])) == []


def test_compare_tastes(spark, t):
    assert rows(tags.compare_tastes(spark, t.tags, 7, 2)) == [(7, "dark, tense"), (2, "slow, slow, witty")]
    assert rows(tags.compare_tastes(spark, t.tags, 2, 2)) == [(2, "slow, slow, witty")] * 2
    assert rows(tags.compare_tastes(spark, t.tags, 2, 9)) == []
    assert rows(tags.compare_tastes(spark, t.tags, 2, 8)) == [(2, "slow, slow, witty"), (8, "")]


def test_compare_tastes_counts(spark, t):
    assert rows(tags.compare_tastes_counts(spark, t.tags, 2, 9)) == [(2, 3), (9, 0)]
    assert rows(tags.compare_tastes_counts(spark, t.tags, 8, 8)) == [(8, 1), (8, 1)]


def test_watches_cover_scores(t):
    """A movie's watches are never fewer than its counted scores."""
    stats = ratings.movie_rating_stats(t.ratings, t.movies).collect()
    assert all(r["watches"] >= r["numWatched"] for r in stats)


def test_ids_beyond_bigint_match_nothing(t):
    huge = 99999999999999999999999
    assert rows(users.user_activity(t.ratings, t.movies, [1, huge])) == [(1, 4, 3)]
    assert rows(users.favourite_genres(t.ratings, t.movies, [huge])) == []
    assert rows(ratings.movie_stats_by_ids(t.ratings, t.movies, [12, huge])) == [(12, "Harbour (2001)", 2.67, 3)]


def test_compare_tastes_of_an_id_beyond_bigint(spark, t):
    assert rows(tags.compare_tastes(spark, t.tags, 2, 10**30)) == []
