"""The batch entry point: validation, one folder per result, safe reruns."""

from __future__ import annotations

import datetime as dt
import os

from filmtally.plans.reports import report_batch, report_batch_summary
from filmtally.plans.requests import request_checks
from tests import fixtures

WHEN = dt.datetime(2025, 1, 3, 1, 22, 7, tzinfo=dt.timezone.utc)

# Made-up request queue: valid and malformed values of every option.
REQUESTS = [
    (1, "-search-user-id", "1,2,4"),
    (2, "-search-user-id", "7,x"),
    (3, "-search-movie-id", "12"),
    (4, "-search-movie-id", "twelve"),
    (5, "-search-movie-title", "r_ng"),
    (6, "-search-genre", "adventure,Romance,comedy"),
    (7, "-search-genre", "Nonexistent"),
    (8, "-search-year", "1995"),
    (9, "-search-year", "95"),
    (10, "-list-rating", "3"),
    (11, "-list-rating", "-3"),
    (12, "-list-watches", " 10 "),
    (13, "-find-favourite-genre", "1,2"),
    (14, "-find-favourite-genre", ""),
    (15, "-compare-movie-tastes", "7,2"),
    (16, "-compare-movie-tastes", "2,9"),
    (17, "-compare-movie-tastes", "2"),
    (18, "-search-rating", "5"),
    (19, "-list-watches", "-0"),
]


def requests_df(spark):
    rows = [(i, o, v, WHEN + dt.timedelta(minutes=i)) for i, o, v in REQUESTS]
    return spark.createDataFrame(rows, "request_id bigint, option string, value string, submitted_at timestamp")


def test_request_checks(spark):
    got = {r["request_id"]: (r["valid"], r["query"]) for r in request_checks(requests_df(spark)).collect()}
    invalid = {2, 4, 9, 11, 14, 17, 18}
    assert {k for k, (ok, _) in got.items() if not ok} == invalid
    assert all(q is None for k, (ok, q) in got.items() if not ok)
    assert got[12] == (True, "top_by_watches")
    assert got[19] == (True, "top_by_watches")
    assert got[6] == (True, "movies_by_genre")


def test_report_batch_writes_each_valid_result_once(spark, scratch):
    t = fixtures.catalogue(spark)
    report = {r["request_id"]: (r["valid"], r["rows"]) for r in report_batch(spark, t, requests_df(spark), scratch).collect()}
    assert report[1] == (True, 2)
    assert report[3] == (True, 1)
    assert report[5] == (True, 3)
    assert report[6] == (True, 3)
    assert report[7] == (True, 0)
    assert report[8] == (True, 3)
    assert report[10] == (True, 3)
    assert report[12] == (True, 5)
    assert report[13] == (True, 2)
    assert report[15] == (True, 2)
    assert report[16] == (True, 0)
    assert report[19] == (True, 0)
    assert all(report[i] == (False, None) for i in (2, 4, 9, 11, 14, 17, 18))

    folders = sorted(d for d in os.listdir(scratch) if not d.startswith("_"))
    # Twelve valid requests; compare-movie-tastes 2,9 stores nothing (user 9 has no tags).
    assert not any("compare-movie-tastes-2_9" in d for d in folders)
    assert len(folders) == 11
    genre_folder = [d for d in folders if "search-genre-adventure" in d][0]
    assert sorted(x for x in os.listdir(os.path.join(scratch, genre_folder)) if x.startswith("genre=")) == [
        "genre=Comedy",
        "genre=comedy",
    ]
    assert folders[0].startswith("20250103T012307Z-search-user-id-")

    stamps = {d: os.path.getmtime(os.path.join(scratch, d)) for d in folders}
    again = {r["request_id"]: (r["valid"], r["rows"]) for r in report_batch(spark, t, requests_df(spark), scratch).collect()}
    assert again == report
    assert {d: os.path.getmtime(os.path.join(scratch, d)) for d in folders} == stamps


def test_identical_requests_share_one_folder(spark, scratch):
    t = fixtures.catalogue(spark)
    rows = [(1, "-list-watches", "3", WHEN), (2, "-list-watches", "3", WHEN)]
    reqs = spark.createDataFrame(rows, "request_id bigint, option string, value string, submitted_at timestamp")
    report = sorted(tuple(r) for r in report_batch(spark, t, reqs, scratch).collect())
    assert report == [(1, True, 3), (2, True, 3)]
    assert [d for d in os.listdir(scratch) if not d.startswith("_")] == ["20250103T012207Z-list-watches-3"]


def test_report_rows_equal_direct_queries(spark, data_dir, scratch):
    """Each stored result has as many rows as its query run on its own."""
    from filmtally.functions.text import integer_items
    from filmtally.plans import catalog as catalog_plans
    from filmtally.plans import ratings as rating_plans
    from filmtally.plans import tags as tag_plans
    from filmtally.plans import users as user_plans
    from filmtally.sources.tables import Catalogue, read_requests

    folder = os.path.join(data_dir, "sf0.001")
    t = Catalogue.load(spark, folder)
    requests = read_requests(spark, folder)
    report = {r["request_id"]: r for r in report_batch(spark, t, requests, scratch).collect()}
    checks = {r["request_id"]: r for r in request_checks(requests).collect()}
    direct = {
        "user_activity": lambda v: user_plans.user_activity(t.ratings, t.movies, integer_items(v)),
        "favourite_genres": lambda v: user_plans.favourite_genres(t.ratings, t.movies, integer_items(v)),
        "movie_stats_by_id": lambda v: rating_plans.movie_stats_by_id(t.ratings, t.movies, integer_items(v)[0]),
        "movie_stats_by_title": lambda v: rating_plans.movie_stats_by_title(t.ratings, t.movies, v),
        "top_by_rating_sum": lambda v: rating_plans.top_by_rating_sum(t.ratings, t.movies, integer_items(v)[0]),
        "top_by_watches": lambda v: rating_plans.top_by_watches(t.ratings, t.movies, integer_items(v)[0]),
        "movies_by_year": lambda v: catalog_plans.movies_by_year(t.movies, v),
        "movies_by_genre": lambda v: catalog_plans.movies_by_genre(t.movies, v.split(",")),
        "compare_tastes": lambda v: tag_plans.compare_tastes(spark, t.tags, *integer_items(v)),
    }
    for r in requests.collect():
        rid = r["request_id"]
        assert report[rid]["valid"] == checks[rid]["valid"]
        if not checks[rid]["valid"]:
            assert report[rid]["rows"] is None
            continue
        assert report[rid]["rows"] == direct[checks[rid]["query"]](r["value"]).count(), r


def test_odd_values_stop_no_batch(spark, scratch):
    """Numbers beyond any id match nothing, and as a limit they keep all rows."""
    t = fixtures.catalogue(spark)
    huge = "9" * 5000
    asked = [
        ("-search-user-id", huge),
        ("-search-user-id", f"1,{huge}"),
        ("-search-movie-id", huge),
        ("-find-favourite-genre", f"-{huge}"),
        ("-compare-movie-tastes", f"2,{huge}"),
        ("-compare-movie-tastes", " 2,+2"),
        ("-list-watches", huge),
        ("-search-movie-title", "\\"),
        ("-search-movie-title", ""),
        ("-search-genre", ""),
    ]
    rows = [(i, o, v, WHEN) for i, (o, v) in enumerate(asked)]
    reqs = spark.createDataFrame(rows, "request_id bigint, option string, value string, submitted_at timestamp")
    report = {r["request_id"]: r["rows"] for r in report_batch(spark, t, reqs, scratch).collect()}
    assert [report[i] for i in range(len(asked))] == [0, 1, 0, 0, 0, 2, 5, 0, 5, 0]


def test_jobs_do_not_grow_with_the_queue(spark, scratch):
    t = fixtures.catalogue(spark)
    tracker = spark.sparkContext.statusTracker()

    def jobs(n):
        """Runs n requests of one option and counts their Spark jobs."""
        rows = [(i, "-search-movie-title", "ring" + "%" * i, WHEN) for i in range(n)]
        reqs = spark.createDataFrame(rows, "request_id bigint, option string, value string, submitted_at timestamp")
        before = max(tracker.getJobIdsForGroup(None) or [0])
        report_batch(spark, t, reqs, os.path.join(scratch, str(n)), parallelism=1).collect()
        return max(tracker.getJobIdsForGroup(None)) - before

    assert jobs(30) <= jobs(2) + 2


def test_stored_order_and_header(spark, scratch):
    """Files hold the rows in the order of the query, under its header, also without rows."""
    t = fixtures.catalogue(spark)
    rows = [(1, "-search-year", "1995", WHEN), (2, "-search-year", "1111", WHEN), (3, "-list-watches", "2", WHEN)]
    reqs = spark.createDataFrame(rows, "request_id bigint, option string, value string, submitted_at timestamp")
    report_batch(spark, t, reqs, scratch).collect()

    def text(folder):
        path = os.path.join(scratch, folder)
        return "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.startswith("part"))

    assert text("20250103T012207Z-search-year-1995") == 'movieId,title\n10,Spring Fair (1995)\n2,"Ring, The (1995)"\n20,Unrated Ring (1995)\n'
    assert text("20250103T012207Z-search-year-1111") == "movieId,title\n"
    assert text("20250103T012207Z-list-watches-2") == "title,count\nHarbour (2001),4\nSpring Fair (1995),3\n"


def test_summary_counts_every_request(spark, scratch):
    t = fixtures.catalogue(spark)
    for _ in range(2):  # a rerun finds the results stored
        rows = {r.option: tuple(r)[1:] for r in report_batch_summary(spark, t, requests_df(spark), scratch).collect()}
        assert rows["-search-genre"] == (2, 0, 3)
        assert rows["-list-watches"] == (2, 0, 5)
        assert rows["-search-rating"] == (0, 1, 0)
        assert sum(valid + invalid for valid, invalid, _ in rows.values()) == len(REQUESTS)
