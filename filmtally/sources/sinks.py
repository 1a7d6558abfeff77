"""Result folders and tables.

Results are stored as CSV with a header in a new folder per result.  Folder
names sort by time: ``<UTC stamp>-<option>-<path-safe value>``.  Writing never
replaces an existing folder (``errorifexists``), so a rerun of a batch only adds
what is missing.

The CSV writer trims whitespace by default; that is turned off so text round
trips exactly.  Null is written as an empty field and the empty string as
``""``, so the two stay distinct.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.functions.text import path_safe
from filmtally.session import work_dir
from filmtally.sources.csv import CSV_READ_OPTIONS

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # A file whose fields may hold line breaks is read by one task, so a large result is stored as several.
    "maxRecordsPerFile": "500000",
}

# Sortable UTC stamp used at the start of result folder names.
STAMP_FORMAT = "%Y%m%dT%H%M%SZ"


def result_folder_name(submitted_at: dt.datetime, option: str, value: str) -> str:
    """``20250103T012207Z-search-user-id-1`` for a request submitted then."""
    if submitted_at.tzinfo is not None:
        submitted_at = submitted_at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    stamp = submitted_at.strftime(STAMP_FORMAT)
    return f"{stamp}-{path_safe(option.lstrip('-'))}-{path_safe(value)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def numbered_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """The numbers n of all folders ``<prefix><n>`` in ``root``, newest first; none if ``root`` is missing."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    tails = [name[len(prefix):] for name in names if name.startswith(prefix)]
    return sorted((int(t) for t in tails if t.isdigit()), reverse=True)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as CSV with a header to the new folder ``path``; fail if it exists."""
    writer = df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_result(df: DataFrame, root: str, submitted_at: dt.datetime, option: str, value: str) -> str:
    """Store a result in its own new folder under ``root``; returns the folder."""
    return write_csv(df, os.path.join(root, result_folder_name(submitted_at, option, value)))


def stored_rows(
    df: DataFrame, option: str, value: str, root: str | None = None, by_genre: bool = False, keep_empty: bool = True
) -> DataFrame:
    """Store a result as CSV in its own new folder, and return its rows in their order.

    The result is computed once, into a table that both the CSV files and the
    returned rows come from.  Without ``root`` the folder is made under the
    session's shared folder.  ``by_genre`` gives every label its own folder;
    without ``keep_empty`` an empty result leaves no folder.
    """
    spark = df.sparkSession
    root = root or os.path.join(work_dir(spark), f"results-{uuid.uuid4().hex}")
    table = os.path.join(root, "_rows", uuid.uuid4().hex)
    write_table(df.withColumn("__row", F.monotonically_increasing_id()), table)
    rows = spark.read.parquet(table).orderBy("__row").drop("__row")
    if keep_empty or not rows.isEmpty():
        folder = os.path.join(root, result_folder_name(dt.datetime.now(dt.timezone.utc), option, value))
        write_by_genre(rows, folder) if by_genre else write_csv(rows, folder)
    return rows


def write_by_genre(df: DataFrame, path: str) -> str:
    """Store a ``genre, movieId, title`` result as one folder per stored label.

    One pass: Spark's partitioned writer routes each row to ``genre=<label>``;
    the label is in the folder name, not in the files.
    """
    return write_csv(df.select("movieId", "title", "genre"), path, partition_by=["genre"])


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stored CSV result back with a typed schema (columns in file order)."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def read_by_genre(spark: SparkSession, path: str) -> DataFrame:
    """Read a :func:`write_by_genre` folder back as ``genre, movieId, title``.

    The explicit schema keeps labels such as ``1995`` as text instead of letting
    partition discovery infer numbers.  Spark stores an empty partition value
    in its default (null) folder; a stored label is never null (labels come
    from splitting non-null text), so that folder reads back as the empty label.
    """
    df = (
        spark.read.options(**CSV_READ_OPTIONS)
        .schema("movieId bigint, title string, genre string")
        .csv(path)
    )
    return df.select(F.coalesce("genre", F.lit("")).alias("genre"), "movieId", "title")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Store an intermediate or final table as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
