"""Filtering captures by URL lists that change over time.

A list is a log of dated entries: a pattern (a host such as ``shop.example``,
or a host with a path prefix such as ``shop.example/ads``) is added or removed.
The log becomes intervals in which each pattern is active, and every capture is
joined to the intervals that hold its time of fetching, so a page is judged by
the list as it was on that day, not as it is now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def intervals(entries: DataFrame) -> DataFrame:
    """Active times (_from, _to), open-ended as null, of each list and pattern.

    ``entries`` has list, pattern, action (``add`` or ``remove``) and at.  If a
    pattern is added and removed at one time, it is active.  Rows with a null
    pattern or time, or another action, are ignored.
    """
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), r"/+$", "")
    log = (
        entries.where("pattern is not null and at is not null and action in ('add', 'remove')")
        .groupBy(F.col("list").alias("_list"), pattern.alias("_pattern"), F.col("at").cast("timestamp").alias("_from"))
        .agg(F.max(F.col("action") == "add").alias("_active"))
    )
    own = Window.partitionBy("_list", "_pattern").orderBy("_from")
    return log.withColumn("_to", F.lead("_from").over(own)).where("_active").drop("_active")


def patterns_of(url: Column, deepest: int) -> Column:
    """All patterns that cover a URL: its host and parent domains, and the host with each path prefix of up to ``deepest`` parts."""
    rest = F.regexp_replace(F.lower(F.trim(url)), r"^([a-z][a-z0-9+.-]*:)?//([^/?#]*@)?", "")
    rest = F.regexp_replace(rest, r"[?#].*$", "")
    host = F.regexp_replace(F.split(rest, "/")[0], r"(:\d*)?\.?$", "")
    labels, parts = F.split(host, r"\."), F.slice(F.filter(F.split(rest, "/"), lambda x: x != ""), 2, deepest)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(
        F.when(F.size(parts) > 0, F.sequence(F.lit(1), F.size(parts))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i), "/")),
    )
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked``, the ``lists`` that cover them and the most specific ``pattern``.

    Captures of one URL at one time are judged once and joined back, which
    keeps a busy host from filling one task.  A null URL or time matches
    nothing, and repeated captures stay.  Columns with the names added are replaced.
    """
    captures = captures.drop("blocked", "lists", "pattern")
    own = captures.select(F.col(url).alias("_url"), F.col(fetched).cast("timestamp").alias("_at")).dropna().distinct()
    active = intervals(entries)
    deepest = active.agg(F.max(F.size(F.split("_pattern", "/")) - 1)).first()[0] or 0
    hits = (
        own.select("_url", "_at", F.explode(patterns_of(F.col("_url"), deepest)).alias("_pattern"))
        .join(active, "_pattern")
        .where("_from <= _at and (_to is null or _at < _to)")
        .groupBy("_url", "_at")
        .agg(
            F.array_sort(F.collect_set("_list")).alias("lists"),
            F.max(F.struct(F.length("_pattern"), F.col("_pattern"))).getField("_pattern").alias("pattern"),
        )
    )
    asked = captures.select(F.struct("*").alias("_capture"), F.col(url).alias("_url"), F.col(fetched).cast("timestamp").alias("_at"))
    return asked.join(hits, ["_url", "_at"], "left").select(
        "_capture.*",
        F.col("pattern").isNotNull().alias("blocked"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        "pattern",
    )
