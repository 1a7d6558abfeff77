"""Top-k and arg-max operators.

* :func:`top_n` is a sort followed by a limit, which Spark plans as
  ``TakeOrderedAndProject``: every task keeps only its best n rows, so the
  final merge sees n rows per task regardless of the input size.
* :func:`top_n_per_group` ranks within groups with ``row_number``; Spark plans
  a ``WindowGroupLimit`` before the shuffle, so a hot group contributes at most
  n rows per task.
* :func:`rows_at_max` keeps every row tied for the maximum.  The global form
  compares with a scalar subquery (a one-row aggregate), so no window runs
  in a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmtally.session import work_dir


LARGEST_LIMIT = 2**31 - 1  # of Spark's own limit


def top_n(df: DataFrame, n: int, order: list[Column], largest_limit: int = LARGEST_LIMIT) -> DataFrame:
    """The first ``n`` rows of ``df`` under ``order``; ``n`` must be >= 0.

    Beyond ``largest_limit`` the sorted rows are stored with their place in
    their partition, and the rows before each partition are counted.
    """
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    if n <= largest_limit:
        return df.orderBy(*order).limit(n)
    work_dir(df.sparkSession)
    rows = df.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__place", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    before, kept = 0, F.lit(False)
    for size in sizes:
        if before + size["n"] > n:  # the one partition that is cut
            within = F.col("__place").bitwiseAND(F.lit(2**33 - 1))
            kept = (part < size["part"]) | ((part == size["part"]) & (within < n - before))
            break
        before += size["n"]
    else:
        kept = F.lit(True)
    return rows.where(kept).orderBy("__place").drop("__place")


def numbered(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` with ``place``, its row number under ``order`` from 0 on, without gathering the rows in one task.

    The sorted rows are stored with their place in their partition; how many
    rows earlier partitions have follows from one small row for each.
    """
    work_dir(df.sparkSession)
    rows = df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()).withColumn("__part", F.shiftright("__at", 33)).checkpoint()
    parts = rows.groupBy("__part").agg(F.count(F.lit(1)).alias("n"), F.min("__at").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = parts.select("__part", (before - F.col("first")).alias("__shift"))
    return rows.join(begins, "__part").withColumn("place", F.col("__at") + F.col("__shift")).drop("__at", "__part", "__shift")


def top_n_per_group(
    df: DataFrame, groups: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n (without gaps) within each group of ``groups``."""
    if n < 1:
        raise ValueError(f"n must be positive, got {n}")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rows_at_max(df: DataFrame, measure: str, groups: list[str] | None = None) -> DataFrame:
    """Rows whose ``measure`` equals the maximum of their group (ties kept).

    Without groups, the maximum is a scalar subquery: one value computed once
    and used by every task.  With groups, the input is expected to be
    aggregated already (a few rows per group), so a window over each group is
    cheap and needs only the shuffle by group.
    """
    if not groups:
        return df.where(F.col(measure) == df.agg(F.max(measure)).scalar())
    w = Window.partitionBy(*groups)
    best = "__max_" + measure
    return df.withColumn(best, F.max(measure).over(w)).where(F.col(measure) == F.col(best)).drop(best)
