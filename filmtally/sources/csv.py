"""Comma-separated inputs, bound by header name.

Spark binds a user schema to CSV columns by *position*.  Files exported from
different tools order their columns differently or carry extra columns, so the
reader first takes the header of the input, then builds a schema in file order:
known columns get their type, unknown ones are read as text and dropped.
Typed columns keep filter pushdown into the scan.

Quoting follows RFC 4180: fields holding commas, quotes or line breaks are
quoted with ``"`` and inner quotes are doubled.  Text is never trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.functions.scores import parse_score

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    # No field holds this character, so a quoted empty text stays apart from null.
    "nullValue": "\x01",
    # Check every file's header against the schema built from the first one,
    # so a file with another column order fails instead of binding by position.
    "enforceSchema": "false",
}


def header_columns(spark: SparkSession, path: str, options: dict | None = None) -> list[str]:
    """Column names of the CSV input at ``path``, in file order."""
    opts = dict(CSV_READ_OPTIONS, **(options or {}))
    return spark.read.options(**opts).csv(path).columns


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    columns: dict[str, str],
    options: dict | None = None,
) -> DataFrame:
    """Read CSV at ``path`` and return exactly ``columns`` (name -> Spark type).

    Missing columns raise ``ValueError``; columns the file has but ``columns``
    does not name are ignored.
    """
    opts = dict(CSV_READ_OPTIONS, **(options or {}))
    names = header_columns(spark, path, opts)
    missing = [c for c in columns if c not in names]
    if missing:
        raise ValueError(f"CSV input {path} lacks columns {missing}; header is {names}")
    ddl = ", ".join("`{}` {}".format(n.replace("`", "``"), columns.get(n, "string")) for n in names)
    df = spark.read.options(**opts).schema(ddl).csv(path)
    return df.select(*columns.keys())


def scan_ratings(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Ratings CSV to ``userId, movieId, rating DOUBLE, timestamp``.

    The score text is parsed, not cast: malformed scores become null instead of
    failing the read.
    """
    raw = read_csv_by_header(
        spark,
        path,
        {"userId": "bigint", "movieId": "bigint", "rating": "string", "timestamp": "bigint"},
        options,
    )
    return raw.select("userId", "movieId", parse_score("rating").alias("rating"), "timestamp")


def scan_ratings_text(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Ratings CSV in the canonical shape, keeping the raw rating text."""
    return read_csv_by_header(
        spark,
        path,
        {"userId": "bigint", "movieId": "bigint", "rating": "string", "timestamp": "bigint"},
        options,
    )


def scan_movies(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Movies CSV to ``movieId, title, genres``, text exactly as written."""
    return read_csv_by_header(
        spark, path, {"movieId": "bigint", "title": "string", "genres": "string"}, options
    )


def scan_tags(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Tags CSV to ``userId, movieId, tag, timestamp``; an empty tag reads as null."""
    raw = read_csv_by_header(
        spark,
        path,
        {"userId": "bigint", "movieId": "bigint", "tag": "string", "timestamp": "bigint"},
        options,
    )
    return raw.select("userId", "movieId", F.nullif(F.col("tag"), F.lit("")).alias("tag"), "timestamp")
