"""Typed access to the catalogue tables.

Every table is bound by column name, never by position, and projected to the
columns the library works with.  Parquet gives column pruning and filter
pushdown for free, so the queries below only ever read the columns they use.

Canonical shapes:

* ratings: ``userId BIGINT, movieId BIGINT, rating STRING, timestamp BIGINT``
  (``rating`` stays the raw text; :func:`filmtally.functions.parse_score`
  turns it into a score where a query needs one)
* movies: ``movieId BIGINT, title STRING, genres STRING``
* tags: ``userId BIGINT, movieId BIGINT, tag STRING, timestamp BIGINT``
* report_requests: ``request_id BIGINT, option STRING, value STRING, submitted_at TIMESTAMP``
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.sources.csv import read_csv_by_header
from filmtally.sources.sinks import path_exists

# Column names and Spark types of each table, in canonical order.
RATINGS_COLUMNS = (("userId", "bigint"), ("movieId", "bigint"), ("rating", "string"), ("timestamp", "bigint"))
MOVIES_COLUMNS = (("movieId", "bigint"), ("title", "string"), ("genres", "string"))
TAGS_COLUMNS = (("userId", "bigint"), ("movieId", "bigint"), ("tag", "string"), ("timestamp", "bigint"))
REQUESTS_COLUMNS = (
    ("request_id", "bigint"),
    ("option", "string"),
    ("value", "string"),
    ("submitted_at", "timestamp"),
)

TABLE_COLUMNS = {
    "ratings": RATINGS_COLUMNS,
    "movies": MOVIES_COLUMNS,
    "tags": TAGS_COLUMNS,
    "report_requests": REQUESTS_COLUMNS,
}


def conform(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` by name, casting each to its type when it differs."""
    types = dict(df.dtypes)
    out = []
    for name, kind in columns:
        c = F.col(name)
        out.append(c if types.get(name) == kind else c.cast(kind).alias(name))
    return df.select(*out)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, conformed to its shape: ``<name>.parquet``, or else ``<name>.csv`` with a header."""
    path = os.path.join(folder, f"{name}.parquet")
    text = os.path.join(folder, f"{name}.csv")
    if not path_exists(spark, path) and path_exists(spark, text):
        return read_csv_by_header(spark, text, dict(TABLE_COLUMNS[name]))
    return conform(spark.read.parquet(path), TABLE_COLUMNS[name])


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def read_tags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tags")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_requests")


class Catalogue:
    """The three data tables of one dataset.

    Built from DataFrames, or with :meth:`load` from a dataset folder, in which
    case each table is bound on first use only: binding reads the file
    footers for the schema, which a query that never touches a table should
    not pay for.
    """

    def __init__(
        self,
        ratings: DataFrame | None = None,
        movies: DataFrame | None = None,
        tags: DataFrame | None = None,
        spark: SparkSession | None = None,
        folder: str | None = None,
    ) -> None:
        self._frames = {"ratings": ratings, "movies": movies, "tags": tags}
        self._spark = spark
        self._folder = folder

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Catalogue":
        return cls(spark=spark, folder=folder)

    def _table(self, name: str) -> DataFrame:
        if self._frames[name] is None:
            if self._spark is None or self._folder is None:
                raise ValueError(f"no {name} table given")
            self._frames[name] = read_table(self._spark, self._folder, name)
        return self._frames[name]

    @property
    def ratings(self) -> DataFrame:
        return self._table("ratings")

    @property
    def movies(self) -> DataFrame:
        return self._table("movies")

    @property
    def tags(self) -> DataFrame:
        return self._table("tags")
