"""Storage layouts for streaming outputs.

Micro-batch outputs are written with ``foreachBatch`` into folders keyed by the
batch id (``<table>/batch_id=<n>``), overwriting that one folder.  When a
query restarts, Spark replays the last uncommitted batch with the same id, so
the replay rewrites the same folder with the same rows: the output is
exactly-once although ``foreachBatch`` itself is at-least-once.

Two read patterns sit on top:

* a *changelog* holds, per batch, the new values of the keys that changed;
  the current table is the row of each key from its latest batch;
* a *delta log* holds, per batch, partial aggregates of that batch alone; the
  current table merges all batches (sums add, distinct sets union).

No batch rewrites an earlier one.  So that reading does not slow down with the
number of batches, :func:`compact` merges them from time to time into one folder
under ``<table>/_compacted``, which readers take instead of the batches it
covers.  Folders of covered batches are not read again and may expire.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.sources.sinks import is_complete, numbered_folders, path_exists, write_table

BATCH_COLUMN = "batch_id"
COMPACTED = "_compacted"  # Spark skips folders that begin with "_" when it lists a table


def batch_folder(table: str, batch_id: int) -> str:
    return os.path.join(table, f"{BATCH_COLUMN}={batch_id}")


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Store one micro-batch's rows under its batch id (replays overwrite it)."""
    write_table(df, batch_folder(table, batch_id), mode="overwrite", partition_by=partition_by)


def read_batch(spark: SparkSession, table: str, schema: str, batch_id: int) -> DataFrame:
    """The rows stored for one batch."""
    return spark.read.schema(schema).parquet(batch_folder(table, batch_id))


def read_log(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches of a log table, with ``batch_id``; empty with ``schema`` if none yet.

    Compacted batches come as one, under the id of the last of them.
    """
    if not path_exists(spark, table):
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")
    log = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(table)
    merged = os.path.join(table, COMPACTED)
    done = last_batch(spark, merged)
    if done is None:
        return log
    earlier = read_batch(spark, merged, schema, done).withColumn(BATCH_COLUMN, F.lit(done).cast("bigint"))
    return log.where(F.col(BATCH_COLUMN) > done).unionByName(earlier)


def compact(spark: SparkSession, table: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> int | None:
    """Merge the complete batches of a log into one folder; returns the last id covered (None without batches).

    ``merge`` takes the log's rows with their ``batch_id`` and returns rows of
    ``schema`` that read the same.  The log can be read and appended to
    meanwhile; a run that stops halfway leaves it as it was.
    """
    merged = os.path.join(table, COMPACTED)
    newest, done = last_batch(spark, table), last_batch(spark, merged)
    if newest is None or (done is not None and done >= newest):
        return done
    rows = merge(read_log(spark, table, schema).where(F.col(BATCH_COLUMN) <= newest))
    write_batch(rows, merged, newest)
    return newest


def read_changelog(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    """Current rows of a changelog: per key, the row of the latest batch."""
    return latest_values(read_log(spark, table, schema), keys)


def latest_values(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of its latest batch."""
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
    return latest.select(*keys, *[F.col("v." + c).alias(c) for c in values])


def last_batch(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """Id of the newest batch of ``table`` (below ``before``) whose write completed."""
    ids = numbered_folders(spark, table, BATCH_COLUMN + "=")
    return next((i for i in ids if (before is None or i < before) and is_complete(spark, batch_folder(table, i))), None)


def read_snapshot(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete batch folder of a snapshot table (ids below ``before``).

    Only that one folder is read; earlier snapshots stay as history.  Empty,
    with ``schema``, when there is none yet.
    """
    newest = last_batch(spark, table, before)
    if newest is None:
        return spark.createDataFrame([], schema)
    return read_batch(spark, table, schema, newest)


def previous_batches(log: DataFrame, batch_id: int) -> DataFrame:
    """Rows of batches before ``batch_id`` (a replayed batch never sees itself)."""
    return log.where(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)
