"""Batch entry point: run a queue of report requests and store every result.

1. All requests are validated first, in one Spark pass (:mod:`requests`).
2. All requests of an option are answered and written by one job, each to its
   own partition folder, so the number of jobs depends on the options and not
   on the length of the queue.  Statistics per movie are shared by the options
   that need them.
3. Each result folder is named by the request's UTC submit stamp, its option
   and a path-safe form of its value.  Results are written under a staging name
   and renamed into place once their job committed, so a result folder is
   either complete or absent.  Existing ones are never replaced: a rerun after
   a stop writes only the missing ones.
4. The report has one row per request: whether it was valid and how many rows
   its result has, as counted in the stored files.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.plans import batched
from filmtally.plans.ratings import titled_movie_stats
from filmtally.plans.requests import request_checks
from filmtally.plans.users import favourite_genres_by_request
from filmtally.sources.csv import CSV_READ_OPTIONS
from filmtally.sources.sinks import CSV_WRITE_OPTIONS, path_exists, result_folder_name, write_table
from filmtally.sources.tables import Catalogue, read_requests


@dataclass(frozen=True)
class Report:
    """How the requests of one option are answered: ``answer(requests, tables, stats)`` gives a request_id and the result's columns."""

    answer: Callable[[DataFrame, Catalogue, DataFrame | None], DataFrame]
    columns: str
    order: tuple[str, ...]
    by: tuple[str, ...] = ()  # columns that name folders within the result
    needs_stats: bool = False
    keeps_empty: bool = True


STATS_COLUMNS = "movieId bigint, title string, avgRating double, numWatched bigint"

REPORTS = {
    "user_activity": Report(
        lambda asked, t, _: batched.user_activity_by_request(asked, t.ratings, t.movies),
        "userId bigint, numOfMovies bigint, numOfGenres bigint",
        ("userId",),
    ),
    "favourite_genres": Report(
        lambda asked, t, _: favourite_genres_by_request(asked, t.ratings, t.movies), "genres string, count bigint", ("genres",)
    ),
    "compare_tastes": Report(
        lambda asked, t, _: batched.compare_tastes_by_request(asked, t.tags),
        "userId bigint, movieTastes string",
        ("pos",),
        keeps_empty=False,
    ),
    "movie_stats_by_id": Report(
        lambda asked, t, stats: batched.stats_of_requested_ids(asked, stats), STATS_COLUMNS, ("movieId", "title"), needs_stats=True
    ),
    "movie_stats_by_title": Report(
        lambda asked, t, stats: batched.stats_of_requested_titles(asked, stats), STATS_COLUMNS, ("movieId", "title"), needs_stats=True
    ),
    "top_by_rating_sum": Report(
        lambda asked, t, stats: batched.top_by_request(asked, stats, "-list-rating", "sumRating"),
        "title string, sumRating double",
        ("place",),
        needs_stats=True,
    ),
    "top_by_watches": Report(
        lambda asked, t, stats: batched.top_by_request(asked, stats, "-list-watches", "watches").withColumnRenamed("watches", "count"),
        "title string, count bigint",
        ("place",),
        needs_stats=True,
    ),
    "movies_by_year": Report(
        lambda asked, t, _: batched.movies_by_year_by_request(asked, t.movies).withColumn("id", F.col("movieId").cast("string")),
        "movieId bigint, title string",
        ("id", "title"),
    ),
    "movies_by_genre": Report(
        lambda asked, t, _: batched.movies_by_genre_by_request(asked, t.movies),
        "movieId bigint, title string",
        ("genre", "movieId", "title"),
        by=("genre",),
    ),
}


def stored_columns(query: str) -> list[str]:
    """The header of the stored files of a query."""
    return [c.split()[0] for c in REPORTS[query].columns.split(", ")]


class Folders:
    """The file system that holds the result folders."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, folder: str) -> set[str]:
        """Names in ``folder``; none if it does not exist."""
        path = self.path(folder)
        return {entry.getPath().getName() for entry in self.fs.listStatus(path)} if self.fs.exists(path) else set()

    def write_header(self, folder: str, columns: list[str]) -> None:
        """A result without rows: a file with only the header, or only a folder if the files would lie deeper."""
        self.fs.mkdirs(self.path(folder))
        if columns:
            out = self.fs.create(self.path(os.path.join(folder, "part-00000.csv")))
            out.write(bytearray((",".join(columns) + "\n").encode()))
            out.close()

    def move(self, source: str, target: str) -> None:
        """Renames a folder, unless another run has just stored the same result there."""
        target_path = self.path(target)
        if not self.fs.exists(target_path) and not self.fs.rename(self.path(source), target_path) and not self.fs.exists(target_path):
            raise OSError(f"could not move {source} to {target}")

    def remove_own(self, folder: str) -> None:
        """Deletes a folder that this run made."""
        self.fs.delete(self.path(folder), True)


def store_answers(
    spark: SparkSession, query: str, asked: DataFrame, folders: dict[int, str], t: Catalogue, stats: DataFrame | None, root: str, staging: str
) -> None:
    """Answers all requests ``asked`` of a query in one job and stores each result in its folder."""
    report = REPORTS[query]
    rows = report.answer(asked, t, stats)
    order = ("request_id", *report.order)
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(*stored_columns(query), *report.by, "request_id")
    rows.write.options(**CSV_WRITE_OPTIONS).partitionBy("request_id", *report.by).csv(staging)
    files = Folders(spark, root)
    there = files.names(staging)
    for request_id, folder in folders.items():
        part = f"request_id={request_id}"
        if part not in there:
            if not report.keeps_empty:
                continue
            files.write_header(os.path.join(staging, part), [] if report.by else stored_columns(query))
        files.move(os.path.join(staging, part), os.path.join(root, folder))


def count_stored(spark: SparkSession, query: str, folders: list[str], root: str) -> dict[str, int]:
    """Rows in each of the stored results of a query; folders without rows are left out."""
    options = dict(CSV_READ_OPTIONS, recursiveFileLookup="true")
    rows = spark.read.options(**options).schema(REPORTS[query].columns).csv([os.path.join(root, f) for f in folders])
    folder = F.regexp_extract("_metadata.file_path", r".*/([0-9]{8}T[0-9]{6}Z-[^/]+)/", 1)
    return {r["folder"]: r["count"] for r in rows.select(folder.alias("folder")).groupBy("folder").count().collect()}


def report_batch(
    spark: SparkSession,
    t: Catalogue,
    requests: DataFrame,
    output_root: str,
    parallelism: int = 4,
) -> DataFrame:
    """Run every valid request, store each result, and report ``request_id, valid, rows``.

    ``parallelism`` is the number of options answered at the same time.
    """
    # Submit times travel as epoch seconds: a collected timestamp would be
    # converted to the local time zone of the Python process.
    checked = request_checks(requests).join(
        requests.select("request_id", "option", "value", F.unix_timestamp("submitted_at").alias("submitted")), "request_id"
    )
    rows = checked.collect()
    folder_of = {r["request_id"]: result_folder_name(_utc(r["submitted"]), r["option"], r["value"]) for r in rows if r["valid"]}
    there = Folders(spark, output_root).names(output_root)
    missing: dict[str, dict[str, tuple]] = {}  # by query and folder; identical requests share one
    for r in rows:
        if r["valid"] and folder_of[r["request_id"]] not in there:
            missing.setdefault(r["query"], {})[folder_of[r["request_id"]]] = (r["request_id"], r["option"], r["value"])

    run = os.path.join(output_root, "_run", uuid.uuid4().hex)
    stats = None
    try:
        if any(REPORTS[query].needs_stats for query in missing):
            write_table(titled_movie_stats(t.ratings, t.movies), os.path.join(run, "stats"))
            stats = spark.read.parquet(os.path.join(run, "stats"))

        def answer(query: str) -> None:
            asked = spark.createDataFrame(list(missing[query].values()), "request_id bigint, option string, value string")
            folders = {r[0]: folder for folder, r in missing[query].items()}
            store_answers(spark, query, asked, folders, t, stats, output_root, os.path.join(run, query))

        with ThreadPoolExecutor(max(1, parallelism)) as pool:
            list(pool.map(answer, missing))
            stored = Folders(spark, output_root).names(output_root)
            folders = {q: sorted({folder_of[r["request_id"]] for r in rows if r["query"] == q} & stored) for q in REPORTS}
            counted = pool.map(lambda q: count_stored(spark, q, folders[q], output_root), [q for q in REPORTS if folders[q]])
            counts = {folder: n for found in counted for folder, n in found.items()}
    finally:
        if path_exists(spark, run):
            Folders(spark, run).remove_own(run)
    report = [(r["request_id"], bool(r["valid"]), counts.get(folder_of[r["request_id"]], 0) if r["valid"] else None) for r in rows]
    return spark.createDataFrame(report, "request_id bigint, valid boolean, rows bigint").orderBy("request_id")


def _utc(epoch_seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(epoch_seconds, tz=dt.timezone.utc)


def report_batch_job(spark: SparkSession, folder: str, output_root: str) -> DataFrame:
    return report_batch(spark, Catalogue.load(spark, folder), read_requests(spark, folder), output_root)


def report_batch_summary(spark: SparkSession, t: Catalogue, requests: DataFrame, output_root: str) -> DataFrame:
    """Runs the batch and sums it up: ``option, validRequests, invalidRequests, storedRows``, one row per option text."""
    done = report_batch(spark, t, requests, output_root).join(requests.select("request_id", "option"), "request_id")
    return done.groupBy("option").agg(
        F.count_if("valid").alias("validRequests"),
        F.count_if(~F.col("valid")).alias("invalidRequests"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("storedRows"),
    )
