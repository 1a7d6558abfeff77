"""Pre-aggregated rating statistics.

Ratings are the fact table and are skewed: one movie may hold a large share of
all rows.  Every statistic that is later joined to the catalogue is therefore
reduced to one row per movie *before* the join.  Counts and sums are partially
aggregated on the map side, so a hot movie costs one small partial row per
task instead of a hot shuffle partition; and a join then moves one row per
movie, never one row per rating.

Means are derived from sums and counts, which merge exactly across any
grouping (per movie, then per genre or per year).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmtally.functions.scores import exact_score, parse_score, round_half_away


def with_score(ratings: DataFrame) -> DataFrame:
    """Add ``score``, the parsed rating text, and ``exactScore``, the same as a decimal."""
    return ratings.withColumns({"score": parse_score("rating"), "exactScore": exact_score("rating")})


def exact_sum(scores: str = "exactScore") -> Column:
    """The exact total of the non-null scores; null if it has over 21 whole digits."""
    return F.try_sum(scores)


def watch_stats(ratings: DataFrame, keys: tuple[str, ...] = ("movieId",)) -> DataFrame:
    """Per key: ``watches`` (all rows), ``numWatched`` (non-null scores), ``sumRating``, ``exactSum``."""
    return (
        with_score(ratings)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("watches"),
            F.count("score").alias("numWatched"),
            F.sum("score").alias("sumRating"),
            exact_sum().alias("exactSum"),
        )
    )


def merged_stats(stats: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Re-aggregate per-movie statistics under coarser keys (genre, year, ...)."""
    return stats.groupBy(*keys).agg(
        F.sum("watches").alias("watches"),
        F.sum("numWatched").alias("numWatched"),
        F.sum("sumRating").alias("sumRating"),
        exact_sum("exactSum").alias("exactSum"),
    )


def mean_rating(sum_col: str = "sumRating", count_col: str = "numWatched", exact_col: str = "exactSum") -> Column:
    """Mean score to two places, halves away from zero; null when no score.

    The mean comes from whole-number division of the exact total.  Totals of
    10^15 or more are divided as doubles.
    """
    total, count = f"try_cast(abs({exact_col}) AS decimal(32, 17))", f"nullif(cast({count_col} AS decimal(15)), 0)"
    hundredths = F.expr(f"(200 * {total} + {count}) div (2 * {count})")
    return F.coalesce(F.signum(sum_col) * hundredths / 100, round_half_away(F.col(sum_col) / F.col(count_col), 2))
