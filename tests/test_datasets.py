"""Small datasets and releases against plain loops.  All rows are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmtally.plans import datasets, ratings as rating_plans
from filmtally.sources.tables import Catalogue
from tests import fixtures
from tests.conftest import same_bag


def picked(spark, share, seed, users=4000):
    return {r.id for r in spark.range(users).where(datasets.is_picked("id", share, seed)).collect()}


def test_random_share_of_users(spark):
    one = picked(spark, 0.1, 1)
    assert one == picked(spark, 0.1, 1) and one != picked(spark, 0.1, 2)
    for share, seed in ((0.1, 1), (0.1, 2), (0.5, 3)):
        assert abs(len(picked(spark, share, seed)) - 4000 * share) < 5 * (4000 * share * (1 - share)) ** 0.5
    assert len(picked(spark, 1, 1)) == 4000 and not picked(spark, 0, 1)
    with pytest.raises(ValueError):
        datasets.is_picked("id", 1.5, 1)


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_small_dataset_keeps_whole_users(spark, scratch, share):
    t = Catalogue(fixtures.ratings(spark), fixtures.movies(spark).union(fixtures.movies(spark).limit(2)), fixtures.tags(spark))
    path = os.path.join(scratch, "small")
    small = Catalogue.load(spark, datasets.write_small_dataset(t, share, 7, path))
    users = {r.userId for r in t.ratings.select("userId").union(t.tags.select("userId")).where(datasets.is_picked("userId", share, 7)).collect()}
    rated = [r for r in fixtures.RATINGS if r[0] in users]
    tagged = [r for r in fixtures.TAGS if r[0] in users]
    used = {r[1] for r in rated + tagged}
    assert same_bag(small.ratings.collect(), rated)
    assert same_bag(small.tags.collect(), tagged)
    assert same_bag(small.movies.collect(), [r for r in map(tuple, t.movies.collect()) if r[0] in used])
    known = {m for m, *_ in fixtures.MOVIES}
    expected = [
        (u, sum(r[0] == u for r in rated), sum(r[0] == u for r in tagged), len({r[1] for r in rated + tagged if r[0] == u} & known))
        for u in users
    ]
    assert same_bag(datasets.dataset_users(small).collect(), expected)


def counted(old, new):
    """Rows added and removed for each movie, from counters."""
    out = {}
    for i, (a, b) in enumerate(zip(old, new)):
        a, b = Counter(map(tuple, a.collect())), Counter(map(tuple, b.collect()))
        at = 0 if i == 0 else 1
        for side, more in ((0, b - a), (1, a - b)):
            for row, n in more.items():
                out.setdefault(row[at], [0] * 6)[2 * i + side] += n
    return [(movie, *counts) for movie, counts in out.items()]


def tables_of(t):
    return t.movies, t.ratings, t.tags


def test_releases(spark, scratch):
    """Loading, loading again, a load that stopped, and going back."""
    old = fixtures.catalogue(spark)
    rated = old.ratings.where("userId <> 2")
    new = Catalogue(
        rated.union(rated.where("movieId = 10")),
        old.movies.where("movieId <> 20").withColumn("genres", F.when(F.col("movieId") != 2, F.col("genres"))),
        old.tags.where("tag IS NOT NULL").union(old.tags.where("userId = 8")),
    )
    store = os.path.join(scratch, "store")
    first = datasets.load_release(spark, store, old).collect()
    assert {r.movieId for r in first} == {m for m, *_ in fixtures.MOVIES} | {99}

    there, back = counted(tables_of(old), tables_of(new)), counted(tables_of(new), tables_of(old))
    assert same_bag(datasets.release_changes(old, new).collect(), there)
    datasets.write_table(new.movies, os.path.join(store, "release=1", "movies.parquet"))  # as if a load had stopped
    assert datasets.current_release(spark, store) == 0
    assert same_bag(datasets.load_release(spark, store, new).collect(), there)
    for table, stored in zip(tables_of(new), tables_of(datasets.stored_release(spark, store))):
        assert same_bag(stored.collect(), table.collect())
    stats = rating_plans.movie_rating_stats(new.ratings, new.movies).collect()
    assert same_bag(datasets.stored_stats(spark, store).collect(), stats)

    assert datasets.load_release(spark, store, new).count() == 0
    assert datasets.current_release(spark, store) == 1
    assert same_bag(datasets.load_release(spark, store, old).collect(), back)
