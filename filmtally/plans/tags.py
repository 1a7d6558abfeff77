"""Tag queries: side-by-side tag summaries of users and tag usage counts.

"Tastes" of a user are the user's tags.  A user's summary is all non-null tags,
repeats kept, sorted by code point and joined with ``", "``.  Tags are first
counted per (userId, tag), so a heavy tagger's repeated tags travel as one
row with a count; the text itself is rebuilt from the sorted counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.functions.text import bigint_ids, with_normalised_tag
from filmtally.operators.overlap import pair_counts
from filmtally.operators.skew import salted_join
from filmtally.sources.sinks import stored_rows
from filmtally.sources.tables import read_tags

SEPARATOR = ", "


def _pair(spark: SparkSession, a: int, b: int) -> DataFrame:
    """The two requested users with their position: a fixed two-row frame."""
    return spark.createDataFrame([(0, _user(a)), (1, _user(b))], "pos int, userId bigint")


def _user(u) -> int:
    """A user id as an int; ids must fit a BIGINT to be named in a result row."""
    if len(bigint_ids([u])) != 1:
        raise ValueError(f"user id {u} does not fit a BIGINT")
    return int(u)


def tag_texts(tags: DataFrame) -> DataFrame:
    """Per user: ``movieTastes`` and ``numTags`` (all rows, null tags included)."""
    per_text = tags.groupBy("userId", "tag").agg(F.count(F.lit(1)).alias("n"))
    entries = F.sort_array(F.collect_list(F.when(F.col("tag").isNotNull(), F.struct("tag", "n"))))
    repeated = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["tag"], e["n"].cast("int"))))
    return per_text.groupBy("userId").agg(
        F.array_join(repeated, SEPARATOR).alias("movieTastes"),
        F.sum("n").alias("numTags"),
    )


def user_tag_summary(tags: DataFrame) -> DataFrame:
    """Every tagging user's tags joined in one text."""
    return tag_texts(tags).select("userId", "movieTastes")


def compare_tastes(spark: SparkSession, tags: DataFrame, a: int, b: int) -> DataFrame:
    """The tags of users ``a`` and ``b``, one row each, ``a`` first.

    Empty when either user has no tags rows at all; two identical rows when
    ``a == b``.  Only the two users' rows are read (the filter reaches the scan).
    An id beyond BIGINT belongs to a user without tags.
    """
    if len(bigint_ids([a, b])) < len({int(a), int(b)}):
        return tag_texts(tags.limit(0)).select("userId", "movieTastes")
    texts = tag_texts(tags.where(F.col("userId").isin(_user(a), _user(b))))
    rows = _pair(spark, a, b).join(texts, "userId")
    found = rows.agg(F.count(F.lit(1))).scalar()
    return rows.where(found == 2).orderBy("pos").select("userId", "movieTastes")


def compare_tastes_counts(spark: SparkSession, tags: DataFrame, a: int, b: int) -> DataFrame:
    """Tags rows of ``a`` and ``b`` (null tags and repeats included; 0 when none)."""
    counts = (
        tags.where(F.col("userId").isin(_user(a), _user(b)))
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("numTags"))
    )
    rows = _pair(spark, a, b).join(counts, "userId", "left")
    return rows.orderBy("pos").select("userId", F.coalesce("numTags", F.lit(0)).alias("numTags"))


def user_tag_counts(tags: DataFrame) -> DataFrame:
    """Per user: tags rows and distinct movies tagged."""
    per_movie = tags.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("n"))
    return per_movie.groupBy("userId").agg(F.sum("n").alias("numTags"), F.count(F.lit(1)).alias("numMovies"))


def shared_tags_pair(tags: DataFrame, a: int, b: int) -> DataFrame:
    """Tag texts both ``a`` and ``b`` used, with each user's row count."""
    if _user(a) == _user(b):
        raise ValueError("shared tags need two different users")
    rows = tags.where(F.col("userId").isin(_user(a), _user(b)) & F.col("tag").isNotNull())
    counts = rows.groupBy("tag").agg(
        F.count_if(F.col("userId") == int(a)).alias("countA"),
        F.count_if(F.col("userId") == int(b)).alias("countB"),
    )
    return counts.where((F.col("countA") > 0) & (F.col("countB") > 0))


def tag_counts(tags: DataFrame) -> DataFrame:
    """Per normalised tag: rows, distinct users and distinct movies."""
    norm = with_normalised_tag(tags.select("tag", "userId", "movieId")).where(F.col("tag").isNotNull())
    return norm.groupBy("tag").agg(
        F.count(F.lit(1)).alias("numRows"),
        F.count_distinct("userId").alias("numUsers"),
        F.count_distinct("movieId").alias("numMovies"),
    )


def tagged_movies(tags: DataFrame) -> DataFrame:
    """Distinct ``movieId, tag, userId`` with normalised, non-empty tags."""
    return with_normalised_tag(tags.select("movieId", "tag", "userId")).where(F.col("tag").isNotNull()).distinct()


def tag_cooccurrence(tags: DataFrame) -> DataFrame:
    """``tag_a, tag_b, numMovies``: for every two normalised tags used on the same movie, the movies that received both."""
    pairs = pair_counts(tagged_movies(tags), "movieId", "tag")
    return pairs.select(F.least("a", "b").alias("tag_a"), F.greatest("a", "b").alias("tag_b"), F.col("shared").alias("numMovies"))


def movie_tag_relevance(tags: DataFrame) -> DataFrame:
    """How strongly each normalised tag characterises each movie: ``movieId, tag, taggers, relevance``.

    The share of the movie's taggers who gave it this tag, times the logarithm
    of how rare the tag is among tagged movies; 0 for a tag that all have.
    """
    rows = tagged_movies(tags)
    given = rows.groupBy("movieId", "tag").agg(F.count(F.lit(1)).alias("taggers"))
    people = rows.groupBy("movieId").agg(F.count_distinct("userId").alias("movieTaggers"))
    spread = given.groupBy("tag").agg(F.count(F.lit(1)).alias("tagMovies"))
    both = salted_join(salted_join(given, people, "movieId"), spread, "tag")
    rarity = F.log(people.agg(F.count(F.lit(1))).scalar() / F.col("tagMovies"))
    return both.select("movieId", "tag", "taggers", (F.col("taggers") / F.col("movieTaggers") * rarity).alias("relevance"))


def movie_tag_counts(tags: DataFrame) -> DataFrame:
    """Per tagged movie (catalogue or not): rows, distinct taggers, distinct texts."""
    return tags.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("numTags"),
        F.count_distinct("userId").alias("numTaggers"),
        F.count_distinct("tag").alias("numTexts"),
    )


# Dataset-folder forms.


def compare_tastes_job(spark: SparkSession, folder: str, a: int = 1, b: int = 2, out: str | None = None) -> DataFrame:
    return stored_rows(compare_tastes(spark, read_tags(spark, folder), a, b), "-compare-movie-tastes", f"{a},{b}", out, keep_empty=False)


def compare_tastes_counts_job(spark: SparkSession, folder: str, a: int = 1, b: int = 2) -> DataFrame:
    return compare_tastes_counts(spark, read_tags(spark, folder), a, b)


def user_tag_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_tag_summary(read_tags(spark, folder))


def user_tag_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_tag_counts(read_tags(spark, folder))


def shared_tags_pair_job(spark: SparkSession, folder: str, a: int = 1, b: int = 2) -> DataFrame:
    return shared_tags_pair(read_tags(spark, folder), a, b)


def tag_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_counts(read_tags(spark, folder))


def movie_tag_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_tag_counts(read_tags(spark, folder))


def tag_cooccurrence_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_cooccurrence(read_tags(spark, folder))


def movie_tag_relevance_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_tag_relevance(read_tags(spark, folder))
