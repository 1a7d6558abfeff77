"""Shards of bounded size by extendible hashing.

A directory is indexed by the first bits of each row's key hash.  It starts as
one bucket; a bucket over the byte limit, and only that one, splits on its next
bit, until every bucket fits.  What is still too large when the bits run out is
measured and split again by the bits of another hash.  Rows of one key share
every hash of the key, so a key that alone exceeds the limit is split by a hash
of its rows, and copies of one row by their place in the input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmtally.llm.storage import stored

SPARE_BITS = 4  # an even hash needs log2(bytes / limit) bits; uneven buckets may split on these further


def bits_for(total: int, limit_bytes: int) -> int:
    return math.ceil(math.log2(total / limit_bytes)) + SPARE_BITS if total > limit_bytes else 0


def directory(rows: DataFrame, bits: int, limit_bytes: int) -> DataFrame:
    """For each bucket and cell of ``rows`` (_bucket, _cell) the depth in bits of its new bucket (_depth), and its bytes (_total).

    Where these are over the limit, _next says what tells the rows apart: their
    keys (0), their content (1) or their place (2).  It is null for all others.
    """
    spread = {"_low": F.min, "_high": F.max}
    sizes = rows.groupBy("_bucket", "_cell").agg(
        F.sum("n_bytes").alias("_bytes"), F.count("*").alias("_rows"), *(f(c).alias(c + n) for c in ("_key", "_row") for n, f in spread.items())
    )
    paths = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("_depth")).withColumn(
        "_prefix", F.expr(f"_cell div cast(pow(2, {bits} - _depth) as bigint)")
    )
    buckets = paths.groupBy("_bucket", "_depth", "_prefix").agg(
        F.sum("_bytes").alias("_total"), F.sum("_rows").alias("_all"), *(f(c + n).alias(c + n) for c in ("_key", "_row") for n, f in spread.items())
    )
    apart = F.when(F.col("_key_low") < F.col("_key_high"), 0).when(F.col("_row_low") < F.col("_row_high"), 1).when(F.col("_all") > 1, 2)
    fits = buckets.where((F.col("_total") <= limit_bytes) | (F.col("_depth") == bits)).select(
        "_bucket", "_depth", "_prefix", "_total", F.when(F.col("_total") > limit_bytes, apart).alias("_next")
    )
    return (
        paths.select("_bucket", "_cell", "_depth", "_prefix")
        .join(fits, ["_bucket", "_depth", "_prefix"])
        .groupBy("_bucket", "_cell")
        .agg(F.min_by(F.struct("_depth", "_total", "_next"), "_depth").alias("_found"))
        .select("_bucket", "_cell", "_found.*")
    )


def assign_shards(
    rows: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text", limit_bytes: int = 128 << 20, keep: Sequence[str] | None = None
) -> DataFrame:
    """``rows`` (or its columns ``keep``) with ``n_bytes`` of their text and the name of their ``shard``.

    A shard is named by its hash bits (``all`` for none), those of each hash
    after a dash.  Null texts have no bytes, null keys hash like any value, and
    repeated rows stay.  Columns called n_bytes or shard are replaced.  Only a
    single text above the limit makes its shard exceed it.  Copies of one row
    are split by the order of the input, which must come from storage to be the
    same when a task runs again.
    """
    rows = rows.drop("n_bytes", "shard") if keep is None else rows.select(*dict.fromkeys([*keep, *keys, text]))
    columns = rows.columns if keep is None else list(keep)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    content = ["doc_id"] if "doc_id" in rows.columns else []
    most = rows.agg(F.sum(size)).first()[0] or 0
    placed = rows.select(
        F.struct(*columns).alias("_columns"),
        size.alias("n_bytes"),
        F.xxhash64(*keys).alias("_key"),
        F.xxhash64(*content, *keys, text).alias("_row"),
        F.monotonically_increasing_id().alias("_place"),
        F.lit("").alias("_bucket"),
        F.lit(0).alias("_by"),
    )
    turn = 0
    while True:
        bits = bits_for(most, limit_bytes)
        value = F.when(F.col("_by") == 0, F.col("_key")).when(F.col("_by") == 1, F.col("_row")).when(F.col("_by") == 2, F.col("_place"))
        mixed = F.when(value.isNotNull(), F.xxhash64(value, F.lit(turn)) if turn else value)
        placed = placed.withColumn("_cell", F.shiftrightunsigned(mixed, 64 - bits) if bits else F.lit(0).cast("long"))
        found = directory(placed.where("_cell is not null"), bits, limit_bytes)
        found = stored(found) if bits else found
        name = F.expr(f"substring(lpad(bin(_cell), {max(bits, 1)}, '0'), 1, _depth)")
        name = F.when(F.col("_depth").isNull(), F.col("_bucket")).when(F.col("_depth") == 0, F.lit("all")).otherwise(
            F.concat("_bucket", F.lit("-" if turn else ""), name)
        )
        placed = placed.join(found, ["_bucket", "_cell"], "left" if turn else "inner").select(
            "_columns", "n_bytes", "_key", "_row", "_place", name.alias("_bucket"), F.col("_next").alias("_by")
        )
        most = found.where("_next is not null").agg(F.max("_total")).first()[0] if bits else None
        if most is None:
            return placed.select("_columns.*", "n_bytes", F.col("_bucket").alias("shard"))
        turn += 1


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as one Parquet folder ``shard=...`` for each shard."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
