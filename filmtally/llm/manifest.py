"""A Merkle manifest of a dataset: one root hash, and for each document a proof that it belongs to it.

The documents of each group (a language) are the leaves of a tree in which
every eight neighbours share a parent; the groups' roots form a tree of the same
kind.  A document's rank, written in digits to the base eight, is its path.
Within blocks of 8^4 nodes those digits are grouped away one after the other:
each grouping nests the children in their parent, until one row holds the block.
The blocks' own hashes are the nodes of the next blocks, so no row grows with
the data.  The proofs come out on the way back: each level is unfolded by a
transform and an explode, which hand every child the hashes of its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmtally.llm.storage import stored

FAN = 8
LEVELS = 4  # nested in one row, which then holds up to 4096 nodes
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: string, right: string>>"


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length in bytes in front, so that no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with the rank of each in its _tree, and the tree's _size.

    A range partitioning sorts them over many tasks; the sizes of the parts
    then tell the rank at which each part begins.
    """
    placed = stored(
        nodes.repartitionByRange("_tree", *order)
        .sortWithinPartitions("_tree", *order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", 33))  # those bits number the parts
    )
    tree = Window.partitionBy("_tree")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")
    begins = stored(parts.select("_tree", "_part", shift.alias("_shift"), F.sum("_n").over(tree).alias("_size")))
    return placed.join(begins, ["_tree", "_part"]).withColumn("_rank", F.col("_at") + F.col("_shift"))


def nested(nodes: DataFrame) -> DataFrame:
    """The blocks of ``nodes`` (_tree, _rank, _size, _hash, _item), each nested in one row.

    The row has the block's own place and hash, and in _kids its children,
    theirs and so on down to the nodes.
    """
    digits = [F.shiftright("_rank", 3 * k).bitwiseAND(FAN - 1).alias(f"_d{k}") for k in range(LEVELS)]
    block = F.shiftright("_rank", 3 * LEVELS).alias("_block")
    rows = nodes.select("_tree", "_size", block, *digits, "_hash", "_item").repartition("_tree", "_block")
    below = "_item"
    for k in range(LEVELS):
        upper = [f"_d{i}" for i in range(k + 1, LEVELS)]
        kids = F.sort_array(F.collect_list(F.struct(f"_d{k}", "_hash", below)))
        rows = rows.groupBy("_tree", "_size", "_block", *upper).agg(kids.alias("_kids"))
        joint = F.sha2(F.array_join(F.col("_kids._hash"), ""), 256)
        rows = rows.withColumn("_hash", F.when(F.col("_size") > FAN**k, joint).otherwise(F.col("_kids")[0]["_hash"]))
        below = "_kids"
    return rows.withColumnRenamed("_block", "_rank").withColumnRenamed("_size", "_nodes")


def grown(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of nodes, blocks of those blocks and so on, until each tree has one."""
    levels = []
    while True:
        levels.append(stored(nested(nodes)))
        size = F.ceil(F.col("_nodes") / FAN**LEVELS)
        nodes = levels[-1].select("_tree", "_rank", size.alias("_size"), "_hash", F.struct("_rank").alias("_item"))
        if (nodes.agg(F.max("_size")).first()[0] or 1) == 1:
            return levels


def child_of(level: int) -> Callable[[Column, Column], Column]:
    """Makes a child in _kids a row of its own, with its neighbours in front of its parent's _path."""
    below = "_kids" if level else "_item"

    def child(kid: Column, i: Column) -> Column:
        hashes = F.col("_kids._hash")
        left, right = F.slice(hashes, F.lit(1), i), F.slice(hashes, i + 2, F.lit(FAN))
        step = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
        path = F.when(F.col("_nodes") > FAN**level, F.concat(F.array(step), F.col("_path"))).otherwise(F.col("_path"))
        return F.struct(kid["_hash"].alias("_hash"), kid[below].alias(below), path.alias("_path"))

    return child


def unfolded(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every node's _tree, _hash, _item and _path to the top, with the other columns of ``tops`` (_tree, _path)."""
    carried = [c for c in tops.columns if c != "_path"]
    rows = tops.withColumn("_item", F.struct(F.lit(0).cast("long").alias("_rank")))
    for blocks in reversed(levels):
        rows = rows.withColumn("_rank", F.col("_item._rank")).drop("_item", "_hash", "_nodes").join(blocks, ["_tree", "_rank"])
        for k in reversed(range(LEVELS)):
            rows = rows.select(*carried, "_nodes", F.explode(F.transform("_kids", child_of(k))).alias("_kid")).select(*carried, "_nodes", "_kid.*")
    return rows.drop("_nodes")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its neighbours on the way up lead to."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def build_manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, path, folded_root and verified.

    The leaves are hashes of doc_id, source, lang, n_chars and text; other
    columns are ignored.  Each lang has a tree (null one of its own), in order
    of doc_id, and ``subroot`` is its root; rows that share an id are ordered
    by their hash.  ``path`` holds, from the leaf up, the joined hashes of the
    neighbours to the left and to the right.

    ``received`` names the column with the text as it arrived elsewhere.  It is
    hashed in place of the text and folded along the path: ``verified`` tells
    whether that gives the root.  An empty table gives no rows.
    """
    tree = F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), F.col("lang")))  # sorts null first
    leaf = leaf_hash(*map(F.col, FIELDS))
    arrived = leaf if received == "text" else leaf_hash(*(F.col(c) for c in FIELDS[:-1]), F.col(received))
    leaves = stored(docs.select(tree.alias("_tree"), "doc_id", leaf.alias("_hash"), arrived.alias("_arrived"), F.monotonically_increasing_id().alias("_row")))
    groups = grown(ranked(leaves, "doc_id", "_hash", "_row").withColumn("_item", F.struct("doc_id", "_arrived")))

    subroots = groups[-1].select(F.lit("").alias("_tree"), F.col("_tree").alias("_group"), "_hash")
    whole = grown(ranked(subroots, "_group").withColumn("_item", F.struct("_group")))
    top = whole[-1].select("_tree", F.col("_hash").alias("root"), F.array().cast(PATH).alias("_path"))
    tops = unfolded(whole, top).select(F.col("_item._group").alias("_tree"), F.col("_hash").alias("subroot"), "root", "_path")

    proofs = unfolded(groups, tops).select(
        "_item.doc_id", F.col("_hash").alias("leaf"), "subroot", "root", F.col("_path").alias("path"), folded(F.col("_item._arrived"), F.col("_path")).alias("folded_root")
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
