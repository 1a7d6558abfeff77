"""CSV readers and result writers: exact round trips of awkward text."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from filmtally.plans import catalog, ratings, tags
from filmtally.sources import csv as csv_source
from filmtally.sources import sinks
from filmtally.sources.tables import Catalogue
from tests import fixtures
from tests.conftest import same_bag

# Made-up titles with commas, doubled quotes, line breaks, spaces and scripts.
AWKWARD_MOVIES = [
    (1, "Harbor, The (1990)", "Drama|Comedy"),
    (2, 'Say "Hello" (2001)', None),
    (3, "Line\nbreak (2003)", "Sci-Fi"),
    (4, "  padded title (2004)  ", " Drama |Drama"),
    (5, "東京物語 (1953)", "(no genres listed)"),
    (5, "東京物語 (1953)", "(no genres listed)"),
]


def test_scan_movies_binds_by_header_and_keeps_text(spark, scratch):
    df = spark.createDataFrame(AWKWARD_MOVIES, "movieId bigint, title string, genres string")
    path = sinks.write_csv(df.select("genres", "title", "movieId"), os.path.join(scratch, "movies"))
    back = csv_source.scan_movies(spark, path)
    assert back.columns == ["movieId", "title", "genres"]
    assert same_bag(back.collect(), AWKWARD_MOVIES)


def test_scan_ratings_parses_scores(spark, scratch):
    rows = [(1, 2, "4.0", 100), (1, 3, "oops", 101), (2, 3, None, 102), (2, 4, "4", 103), (3, 4, "4,5", 104)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating string, timestamp bigint")
    from pyspark.sql import functions as F

    src = df.select("timestamp", "rating", "movieId", "userId", F.lit("x, \"y\"").alias("source"))
    path = sinks.write_csv(src, os.path.join(scratch, "ratings"))
    back = csv_source.scan_ratings(spark, path).collect()
    assert same_bag(back, [(1, 2, 4.0, 100), (1, 3, None, 101), (2, 3, None, 102), (2, 4, 4.0, 103), (3, 4, None, 104)])


def test_scan_tags_empty_is_null(spark, scratch):
    rows = [(1, 2, "dark, tense", 1), (1, 2, "", 2), (1, 2, None, 3), (1, 2, ' say "hi" ', 4)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, tag string, timestamp bigint")
    path = sinks.write_csv(df.select("tag", "timestamp", "userId", "movieId"), os.path.join(scratch, "tags"))
    back = csv_source.scan_tags(spark, path).collect()
    assert same_bag(back, [(1, 2, "dark, tense", 1), (1, 2, None, 2), (1, 2, None, 3), (1, 2, ' say "hi" ', 4)])


def test_scan_reports_missing_columns(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "movieId bigint, title string")
    path = sinks.write_csv(df, os.path.join(scratch, "short"))
    with pytest.raises(ValueError):
        csv_source.scan_movies(spark, path)


def test_write_result_round_trip_and_no_overwrite(spark, scratch):
    df = spark.createDataFrame(AWKWARD_MOVIES, "movieId bigint, title string, genres string")
    when = dt.datetime(2025, 1, 3, 1, 22, 7, tzinfo=dt.timezone.utc)
    folder = sinks.write_result(df, scratch, when, "-search-movie-title", "r_ng")
    back = sinks.read_result(spark, folder, "movieId bigint, title string, genres string")
    assert same_bag(back.collect(), AWKWARD_MOVIES)
    before = sorted(os.listdir(folder))
    with pytest.raises(Exception):
        sinks.write_result(df.limit(1), scratch, when, "-search-movie-title", "r_ng")
    assert sorted(os.listdir(folder)) == before


def test_write_by_genre_one_folder_per_label(spark, scratch):
    movies = spark.createDataFrame(
        fixtures.MOVIES + [(50, "Odd (1999)", "Sci-Fi|Film-Noir"), (51, "Odd Two (1999)", "comedy")],
        "movieId bigint, title string, genres string",
    )
    rows = catalog.movies_by_genre(movies, ["comedy", "sci-fi"])
    path = sinks.write_by_genre(rows, os.path.join(scratch, "by-genre"))
    folders = sorted(d for d in os.listdir(path) if d.startswith("genre="))
    assert folders == ["genre=Comedy", "genre=Sci-Fi", "genre=comedy"]
    assert same_bag(sinks.read_by_genre(spark, path).collect(), rows.collect())


def test_scan_rejects_files_with_other_column_order(spark, scratch):
    a = spark.createDataFrame([(1, "A (2000)", "Drama")], "movieId bigint, title string, genres string")
    folder = os.path.join(scratch, "mixed")
    sinks.write_csv(a.select("movieId", "title", "genres").coalesce(1), folder)
    sinks.write_csv(a.select("genres", "title", "movieId").coalesce(1), os.path.join(scratch, "other"))
    other = [f for f in os.listdir(os.path.join(scratch, "other")) if f.startswith("part-")][0]
    os.rename(os.path.join(scratch, "other", other), os.path.join(folder, "part-99999-other.csv"))
    with pytest.raises(Exception):
        csv_source.scan_movies(spark, folder).collect()


def test_scan_reads_many_files(spark, scratch):
    df = spark.createDataFrame(AWKWARD_MOVIES * 20, "movieId bigint, title string, genres string").repartition(4)
    path = sinks.write_csv(df.select("title", "genres", "movieId"), os.path.join(scratch, "many"))
    assert same_bag(csv_source.scan_movies(spark, path).collect(), AWKWARD_MOVIES * 20)


def test_awkward_labels_round_trip_through_folders(spark, scratch):
    # Made-up labels with spaces, a slash, brackets, an equals sign and an empty label.
    rows = [(" Drama", 1, "a"), ("A/B", 2, "b"), ("(no genres listed)", 3, "c"), ("", 4, "d"), ("x=y %", 5, "e")]
    df = spark.createDataFrame(rows, "genre string, movieId bigint, title string")
    path = sinks.write_by_genre(df, os.path.join(scratch, "labels"))
    assert same_bag(sinks.read_by_genre(spark, path).collect(), rows)


def test_empty_text_stays_apart_from_null(spark, scratch):
    rows = [(1, "", None), (2, None, ""), (3, "a", "Drama")]
    df = spark.createDataFrame(rows, "movieId bigint, title string, genres string")
    path = sinks.write_csv(df, os.path.join(scratch, "movies.csv"))
    assert same_bag(csv_source.scan_movies(spark, path).collect(), rows)
    assert same_bag(Catalogue.load(spark, scratch).movies.collect(), rows)


def test_queries_store_their_rows(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    rows = ratings.top_by_watches_job(spark, folder, 5, out=os.path.join(scratch, "top")).collect()
    (stored,) = [d for d in os.listdir(os.path.join(scratch, "top")) if d.endswith("-list-watches-5")]
    back = sinks.read_result(spark, os.path.join(scratch, "top", stored), "title string, count bigint").collect()
    assert back == rows and len(rows) == 5

    found = catalog.movies_by_genre_job(spark, folder, out=os.path.join(scratch, "genres"))
    (stored,) = [d for d in os.listdir(os.path.join(scratch, "genres")) if not d.startswith("_")]
    labels = {f"genre={r.genre}" for r in found.select("genre").distinct().collect()}
    assert labels == {d for d in os.listdir(os.path.join(scratch, "genres", stored)) if d.startswith("genre=")}

    assert tags.compare_tastes_job(spark, folder, 1, -1, out=os.path.join(scratch, "tastes")).isEmpty()
    assert os.listdir(os.path.join(scratch, "tastes")) == ["_rows"]


def test_large_csv_is_stored_as_several_files(spark, scratch):
    folder = sinks.write_csv(spark.range(0, 500_001, 1, 1), os.path.join(scratch, "numbers"))
    sizes = spark.read.options(header="true").csv(folder).groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in sizes) == [1, 500_000]
