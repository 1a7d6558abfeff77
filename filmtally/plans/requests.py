"""Validation of report requests.

A request is an ``option`` naming a query and the raw ``value`` of its
argument.  Validation is a Spark projection over the request table, so a
queue of any length is checked in one pass before anything is run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.functions.text import INTEGER_ITEM_PATTERN
from filmtally.sources.tables import read_requests

# Entry-point options and the query each one runs.
OPTION_QUERIES = {
    "-search-user-id": "user_activity",
    "-find-favourite-genre": "favourite_genres",
    "-compare-movie-tastes": "compare_tastes",
    "-search-movie-id": "movie_stats_by_id",
    "-list-rating": "top_by_rating_sum",
    "-list-watches": "top_by_watches",
    "-search-year": "movies_by_year",
    "-search-movie-title": "movie_stats_by_title",
    "-search-genre": "movies_by_genre",
}


def _items() -> Column:
    return F.split(F.col("value"), ",", -1)


def _all_integers() -> Column:
    return F.forall(_items(), lambda i: i.rlike(INTEGER_ITEM_PATTERN))


def _one_integer() -> Column:
    return F.col("value").rlike(INTEGER_ITEM_PATTERN)


def _not_negative() -> Column:
    # "-0" is zero; a sign followed only by zeros is not negative.
    v = F.btrim(F.col("value"), F.lit(" "))
    return ~v.startswith("-") | v.rlike(r"^-0+$")


def _is_valid() -> Column:
    option = F.col("option")
    value = F.col("value")
    return (
        F.when(option.isin("-search-user-id", "-find-favourite-genre"), _all_integers())
        .when(option == "-compare-movie-tastes", (F.size(_items()) == 2) & _all_integers())
        .when(option == "-search-movie-id", _one_integer())
        .when(option.isin("-list-rating", "-list-watches"), _one_integer() & _not_negative())
        .when(option == "-search-year", value.rlike(r"^[0-9]{4}\z"))
        .when(option.isin("-search-movie-title", "-search-genre"), value.isNotNull())
        .otherwise(F.lit(False))
    )


def request_checks(requests: DataFrame) -> DataFrame:
    """``request_id, valid, query``: whether each request can run, and what it runs."""
    mapping = F.create_map(*[F.lit(x) for kv in OPTION_QUERIES.items() for x in kv])
    valid = F.coalesce(_is_valid(), F.lit(False))
    return requests.select(
        "request_id",
        valid.alias("valid"),
        F.when(valid, mapping[F.col("option")]).alias("query"),
    )


def request_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_checks(read_requests(spark, folder))


def valid_requests(requests: DataFrame, option: str) -> DataFrame:
    """Valid requests of one option: ``request_id, value``."""
    return requests.where((F.col("option") == option) & _is_valid()).select("request_id", "value")
