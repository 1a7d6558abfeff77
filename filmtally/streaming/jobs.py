"""Incremental forms of the rating and tag queries.

Each job reads its input with Structured Streaming, so progress (which input
files were consumed) is saved in the query's checkpoint with every committed
micro-batch.  A stopped job restarted with the same checkpoint continues where
it stopped; no row is lost or counted twice.  No watermark is set: rows may be
late by any amount and none is dropped, so state is kept per key (movie, day,
user) for good.

Each ``start_*`` function returns the running ``StreamingQuery``; each
``read_*`` function returns the current result from the stored output.  The
``compact_*`` functions merge the output of many micro-batches into one folder;
run them now and then, also while the job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmtally.functions.scores import parse_score
from filmtally.functions.text import with_normalised_tag
from filmtally.operators.aggregates import mean_rating, watch_stats
from filmtally.operators.catalog import movie_labels, movie_titles
from filmtally.operators.ranking import top_n
from filmtally.plans.quality import (
    RATING_COLUMNS,
    RATINGS_SCHEMA,
    classify_rows,
    compact_target,
    latest_per_pair,
    read_target,
)
from filmtally.streaming.tables import (
    BATCH_COLUMN,
    compact,
    latest_values,
    previous_batches,
    read_batch,
    read_changelog,
    read_log,
    read_snapshot,
    write_batch,
)

TAGS_SCHEMA = "userId bigint, movieId bigint, tag string, timestamp bigint"


def read_stream(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream, files taken in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Ingest: typed append-only table.


def typed_ratings(stream: DataFrame) -> DataFrame:
    return stream.select(
        "userId",
        "movieId",
        parse_score("rating").alias("rating"),
        F.col("rating").alias("ratingText"),
        F.timestamp_seconds("timestamp").alias("ratedAt"),
    )


def start_ingest_ratings(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every row, typed, to a Parquet table (the file sink commits exactly once)."""
    writer = typed_ratings(stream).writeStream.format("parquet").outputMode("append").option("path", table)
    return _start(writer, checkpoint, available_now)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


# De-duplication: first copies only.

FIRSTS_SCHEMA = f"{RATINGS_SCHEMA}, span bigint"


def event_span(span_days: int) -> Column:
    """The number of a row's span of ``span_days`` days, by event time; rows without a time are in span 0."""
    return F.coalesce(F.floor(F.col("timestamp") / (86400 * span_days)), F.lit(0)).alias("span")


def start_dedupe_ratings(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, span_days: int = 1
) -> StreamingQuery:
    """Append the first copy of every distinct row; later copies are dropped.

    The first copies are stored in folders by event time of ``span_days`` days
    each.  Identical rows have the same time, so a batch looks for earlier
    copies only in the folders of the days it brings rows for, and no row is
    held in memory between batches.
    """
    spark = stream.sparkSession
    span = event_span(span_days)

    def store(df: DataFrame, batch_id: int) -> None:
        # At most one value for each span of the calendar.
        spans = [r["span"] for r in df.select(span).distinct().collect()]
        log = previous_batches(read_log(spark, table, FIRSTS_SCHEMA), batch_id).where(F.col("span").isin(spans))
        rows = df.withColumn("seen", F.lit(False)).unionByName(log.select(*RATING_COLUMNS, F.lit(True).alias("seen")))
        firsts = rows.groupBy(*RATING_COLUMNS).agg(F.bool_or("seen").alias("seen")).where(~F.col("seen"))
        write_batch(firsts.select(*RATING_COLUMNS, span).hint("rebalance", "span"), table, batch_id, partition_by=["span"])

    writer = stream.select(*RATING_COLUMNS).writeStream.foreachBatch(store)
    return _start(writer, checkpoint, available_now)


def read_deduped(spark: SparkSession, table: str) -> DataFrame:
    return read_log(spark, table, FIRSTS_SCHEMA).select(*RATING_COLUMNS)


# Daily watches: tumbling one-day windows by event time.

DAILY_SCHEMA = "windowStart timestamp, windowEnd timestamp, watches bigint"


def start_daily_watches(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Rows per UTC day; changed days are re-emitted after each batch, late rows included."""
    counts = stream.groupBy(F.window(F.timestamp_seconds("timestamp"), "1 day")).agg(
        F.count(F.lit(1)).alias("watches")
    )
    out = counts.select(
        F.col("window.start").alias("windowStart"), F.col("window.end").alias("windowEnd"), "watches"
    )
    writer = out.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, table, bid))
    return _start(writer, checkpoint, available_now)


def read_daily_watches(spark: SparkSession, table: str) -> DataFrame:
    return read_changelog(spark, table, DAILY_SCHEMA, ["windowStart"]).select("windowStart", "windowEnd", "watches")


def compact_daily_watches(spark: SparkSession, table: str) -> int | None:
    return compact(spark, table, DAILY_SCHEMA, lambda log: latest_values(log, ["windowStart"]))


# Movie statistics: state per movie, titles joined per batch.

MOVIE_STATS_SCHEMA = (
    "movieId bigint, title string, avgRating double, numWatched bigint, sumRating double, watches bigint"
)


def start_movie_stats(
    stream: DataFrame, movies: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-movie counts and score sums kept in state; changed movies stored after each batch."""
    stats = watch_stats(stream.select("movieId", "rating"))
    titles = movie_titles(movies)

    def store(df: DataFrame, batch_id: int) -> None:
        rows = df.join(titles, "movieId").select(
            "movieId", "title", mean_rating().alias("avgRating"), "numWatched", "sumRating", "watches"
        )
        write_batch(rows, table, batch_id)

    writer = stats.writeStream.outputMode("update").foreachBatch(store)
    return _start(writer, checkpoint, available_now)


def read_movie_stats(spark: SparkSession, table: str) -> DataFrame:
    return read_changelog(spark, table, MOVIE_STATS_SCHEMA, ["movieId", "title"])


def compact_movie_stats(spark: SparkSession, table: str) -> int | None:
    return compact(spark, table, MOVIE_STATS_SCHEMA, lambda log: latest_values(log, ["movieId", "title"]))


# Top movies by watches: the ranking is refreshed from the changed movies only.

TOP_SCHEMA = "movieId bigint, title string, count bigint"


def start_top_by_watches(
    stream: DataFrame, movies: DataFrame, n: int, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the ``n`` most-watched catalogue movies after every batch.

    Each batch first stores the new counts of the movies it changed
    (``<table>/counts``, a changelog of all current counts).  Counts only grow,
    so a movie outside the previous top ``n`` whose count did not change cannot
    enter it: the new ranking (``<table>/top``) is the top ``n`` of the
    previous ranking together with the changed movies.  No batch reads the
    counts of all movies.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    counts = stream.groupBy("movieId").agg(F.count(F.lit(1)).alias("count"))
    titles = movie_titles(movies)
    spark = stream.sparkSession
    counts_table = os.path.join(table, "counts")
    top_table = os.path.join(table, "top")

    def store(df: DataFrame, batch_id: int) -> None:
        write_batch(df.join(titles, "movieId").select("movieId", "title", "count"), counts_table, batch_id)
        changed = read_batch(spark, counts_table, TOP_SCHEMA, batch_id)
        prior = read_snapshot(spark, top_table, TOP_SCHEMA, before=batch_id)
        pool = prior.unionByName(changed).groupBy("movieId", "title").agg(F.max("count").alias("count"))
        ranked = top_n(pool, n, [F.col("count").desc(), F.col("movieId"), F.col("title")])
        write_batch(ranked, top_table, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(store)
    return _start(writer, checkpoint, available_now)


def read_top_by_watches(spark: SparkSession, table: str) -> DataFrame:
    snap = read_snapshot(spark, os.path.join(table, "top"), TOP_SCHEMA)
    return snap.orderBy(F.col("count").desc(), "movieId", "title").select("title", "count")


# User activity: per-batch partial counts and label pairs, merged on read.

WATCHED_SCHEMA = "userId bigint, movieId bigint, rows bigint"
ROWS_SCHEMA = "userId bigint, rows bigint"
LABELS_SCHEMA = "userId bigint, genre string"


def start_user_activity(
    stream: DataFrame, movies: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Store each batch's rows per user and distinct (user, label) pairs.

    Both come from the batch's rows per user and movie, which are stored first.
    """
    spark = stream.sparkSession
    labels = movie_labels(movies)
    watched_table = os.path.join(table, "watched")

    def store(df: DataFrame, batch_id: int) -> None:
        write_batch(df.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("rows")), watched_table, batch_id)
        watched = read_batch(spark, watched_table, WATCHED_SCHEMA, batch_id)
        write_batch(_rows_per_user(watched), os.path.join(table, "rows"), batch_id)
        pairs = watched.join(labels, "movieId").select("userId", "genre").distinct()
        write_batch(pairs, os.path.join(table, "labels"), batch_id)

    writer = stream.select("userId", "movieId").writeStream.foreachBatch(store)
    return _start(writer, checkpoint, available_now)


def _rows_per_user(rows: DataFrame) -> DataFrame:
    return rows.groupBy("userId").agg(F.sum("rows").alias("rows"))


def read_user_activity(spark: SparkSession, table: str) -> DataFrame:
    rows = read_log(spark, os.path.join(table, "rows"), ROWS_SCHEMA)
    pairs = read_log(spark, os.path.join(table, "labels"), LABELS_SCHEMA)
    genres_count = (
        pairs.select("userId", "genre").distinct().groupBy("userId").agg(F.count(F.lit(1)).alias("numOfGenres"))
    )
    counts = _rows_per_user(rows).withColumnRenamed("rows", "numOfMovies")
    return counts.join(genres_count, "userId").select("userId", "numOfMovies", "numOfGenres")


def compact_user_activity(spark: SparkSession, table: str) -> int | None:
    compact(spark, os.path.join(table, "rows"), ROWS_SCHEMA, _rows_per_user)
    return compact(
        spark, os.path.join(table, "labels"), LABELS_SCHEMA, lambda log: log.select("userId", "genre").distinct()
    )


# Tag counts: per-batch partial counts and distinct sets, merged on read.

TAG_LOG_SCHEMA = "tag string, userId bigint, movieId bigint, n bigint"


def start_tag_counts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store each batch's (tag, userId, movieId) row counts after normalising tags."""

    def store(df: DataFrame, batch_id: int) -> None:
        norm = with_normalised_tag(df.select("tag", "userId", "movieId")).where(F.col("tag").isNotNull())
        write_batch(norm.groupBy("tag", "userId", "movieId").agg(F.count(F.lit(1)).alias("n")), table, batch_id)

    writer = stream.writeStream.foreachBatch(store)
    return _start(writer, checkpoint, available_now)


def read_tag_counts(spark: SparkSession, table: str) -> DataFrame:
    log = read_log(spark, table, TAG_LOG_SCHEMA)
    return log.groupBy("tag").agg(
        F.sum("n").alias("numRows"),
        F.count_distinct("userId").alias("numUsers"),
        F.count_distinct("movieId").alias("numMovies"),
    )


def compact_tag_counts(spark: SparkSession, table: str) -> int | None:
    return compact(
        spark, table, TAG_LOG_SCHEMA, lambda log: log.groupBy("tag", "userId", "movieId").agg(F.sum("n").alias("n"))
    )


# Latest rating per (user, movie): a keyed merge per batch.


def start_upsert_latest(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch into the keyed table by appending its latest row per key.

    No batch reads or rewrites earlier ones; which row of a key stands is
    decided on reading.  A replayed batch overwrites itself with the same rows.
    """

    def store(df: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_pair(df), table, batch_id)

    writer = stream.select(*RATING_COLUMNS).writeStream.foreachBatch(store)
    return _start(writer, checkpoint, available_now)


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    return read_target(spark, table)


def compact_upserted(spark: SparkSession, table: str) -> int | None:
    return compact_target(spark, table)


# Validation: clean and quarantined rows appended per batch.

QUARANTINE_SCHEMA = "userId bigint, movieId bigint, rating string, timestamp bigint, reason string"
CLEAN_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"
JUDGED_SCHEMA = f"{RATINGS_SCHEMA}, copies bigint, reason string, seen boolean, span bigint"


def start_validate_ratings(
    stream: DataFrame,
    movies: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    span_days: int = 1,
) -> StreamingQuery:
    """Route each batch's rows to ``clean`` or ``quarantine`` tables.

    A row is a repeat when an identical row arrived earlier in the stream or
    earlier in the same batch.  The distinct rows of each batch are stored with
    their judgement, in folders by event time of ``span_days`` days each.
    Identical rows have the same time, so a batch looks for earlier copies only
    in the folders of the days it brings rows for, however long the stream runs.
    """
    spark = stream.sparkSession
    judged_table = os.path.join(table, "judged")
    span = event_span(span_days)

    def store(df: DataFrame, batch_id: int) -> None:
        # At most one value for each span of the calendar.
        spans = [r["span"] for r in df.select(span).distinct().collect()]
        log = previous_batches(read_log(spark, judged_table, JUDGED_SCHEMA), batch_id)
        earlier = log.where(F.col("span").isin(spans) & ~F.col("seen")).select(*RATING_COLUMNS, F.lit(True).alias("seen"))
        # A micro-batch is bounded by the trigger size, so no key in it can
        # outgrow one task; the catalogue lookup is not salted here.
        rows, firsts = classify_rows(df, movies, hot=[]).alias("c"), earlier.alias("s")
        same = F.lit(True)
        for col in RATING_COLUMNS:
            same = same & F.col("c." + col).eqNullSafe(F.col("s." + col))
        judged = rows.join(firsts, same, "left").select("c.*", F.col("s.seen").isNotNull().alias("seen"))
        by_span = judged.select("*", span).hint("rebalance", "span")
        write_batch(by_span, judged_table, batch_id, partition_by=["span"])

        stored = read_batch(spark, judged_table, JUDGED_SCHEMA, batch_id)
        write_batch(_quarantined(stored), os.path.join(table, "quarantine"), batch_id)
        clean = stored.where(~F.col("seen") & F.col("reason").isNull())
        clean = clean.select("userId", "movieId", parse_score("rating").alias("rating"), "timestamp")
        write_batch(clean, os.path.join(table, "clean"), batch_id)

    writer = stream.select(*RATING_COLUMNS).writeStream.foreachBatch(store)
    return _start(writer, checkpoint, available_now)


def _quarantined(judged: DataFrame) -> DataFrame:
    """Every copy of a row seen before is a repeat; otherwise all copies but one are, and that one has its own reason, if any."""
    kept = F.when(F.col("seen"), F.lit(0)).otherwise(F.lit(1))
    repeats = F.array_repeat(F.lit("repeat"), (F.col("copies") - kept).cast("int"))
    own = F.when(~F.col("seen") & F.col("reason").isNotNull(), F.array(F.col("reason"))).otherwise(
        F.array().cast("array<string>")
    )
    return judged.select(*RATING_COLUMNS, F.explode(F.concat(repeats, own)).alias("reason"))


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    return read_log(spark, os.path.join(table, "quarantine"), QUARANTINE_SCHEMA).drop(BATCH_COLUMN)


def read_clean(spark: SparkSession, table: str) -> DataFrame:
    return read_log(spark, os.path.join(table, "clean"), CLEAN_SCHEMA).drop(BATCH_COLUMN)
