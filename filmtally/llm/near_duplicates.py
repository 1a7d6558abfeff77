"""Groups of near-duplicate documents.

Two documents are linked if the Jaccard similarity of their sets of word
shingles is at least three quarters.  The way to all links:

1. Texts with equal sets form a class, which one of them stands for.
2. One hash function gives each class a bottom-k sketch, its k smallest
   shingle hashes.  Inverted lists of the hashes that two classes or more retain
   show how much of a class others can share; a class that shares too little
   has no link.  The rest is indexed under its rarest shared hashes only, few
   enough that any linked pair meets in some list.
3. In every list, each class is compared with a few hubs first, which joins a
   large family of copies without forming its pairs.  Only classes that are
   still apart are then compared with each other.
4. There, a small bitmap of each full set shows how many shingles two sets at
   least do not share, at the cost of a few machine instructions a pair.  The
   full sets confirm what is left.  A link joins its groups at once, so a family
   of n classes gives fewer than n links, however many of its pairs are similar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmtally.llm.storage import stored
from filmtally.llm.text import lower_bytes, map_slices

CACHED_WORDS = 300_000
KEPT = 160  # hashes in a sketch
SCREENED = 32  # of them, those that classes without links are found by
DEVIATIONS = 5  # a sketch that underestimates an overlap by more happens once in three million pairs
HUBS = 3  # that a class is compared with
MAP_WORDS = 16  # 64-bit words of the parity map of a set of up to MAPPED shingles
MAPPED = 800
WIDEST = 4 * MAP_WORDS
TOGETHER = 10_000  # classes of one list that are compared in one task
ELEMENTS = 1 << 24  # shingles that their sets have in sum
BITMAP = 1 << 15  # bits of one of Spark's bitmaps


class Shingler:
    """Sets of hashed word shingles; the hashes of words are kept for their next use."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.words: dict[bytes, int] = {}

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        """The sorted, distinct 63-bit shingle hashes of each text; a text with fewer words is one shingle."""
        from xxhash import xxh64_intdigest

        docs = [lower_bytes(t).split() for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list(set().union(*docs).difference(self.words))
        self.words.update(zip(new, map(xxh64_intdigest, new)))
        out = []
        for words in docs:
            h = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
            size = min(self.size, len(h))
            with np.errstate(over="ignore"):
                s = np.full(len(h) - size + 1 if size else 0, size, np.uint64)
                for k in range(size):
                    s = (s ^ h[k : k + len(s)]) * np.uint64(0x9E3779B97F4A7C15)
                    s ^= s >> np.uint64(29)
                s *= np.uint64(0xBF58476D1CE4E5B9)
            out.append(np.unique((s ^ (s >> np.uint64(32))) >> np.uint64(1)).view(np.int64))
        return out


def fingerprint(s: np.ndarray) -> tuple[int, int]:
    """Two order-free sums that tell sets apart."""
    with np.errstate(over="ignore"):
        u = s.view(np.uint64)
        return int(u.sum(dtype=np.uint64).view(np.int64)), int((u * u * np.uint64(0xC2B2AE3D27D4EB4F) ^ (u >> np.uint64(31))).sum(dtype=np.uint64).view(np.int64))


def shingled(docs: DataFrame, size: int, kept: int | None) -> DataFrame:
    """doc_id, the set's size and fingerprint, and its ``kept`` smallest hashes (None: all)."""
    makers: list[Shingler] = []

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        if not makers:
            makers.append(Shingler(size))
        sets = makers[0].sets(part.column("text").to_pylist())
        prints = [fingerprint(s) for s in sets]
        own = [s[:kept] for s in sets]
        offsets = pa.array(np.cumsum([0, *map(len, own)]), pa.int32())
        columns = [pa.array([len(s) for s in sets], pa.int64()), *(pa.array(c, pa.int64()) for c in zip(*prints))]
        hashes = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(own)))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, hashes], ["doc_id", "_n", "_f", "_g", "_hashes"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), "text", run, f"doc_id {doc_type}, _n long, _f long, _g long, _hashes array<long>")


def rows_of(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is in ``keys``, a stored table of one column that ``rows`` has too.

    Bitmaps of hashed keys, at 16 bits a key, reach every task and keep nearly
    all other rows, with their texts or hashes, out of the shuffle of the join.
    """
    (key,) = keys.columns
    maps = keys.count() * 16 // BITMAP + 1
    place = F.pmod(F.xxhash64(key, F.lit(maps)), F.lit(maps * BITMAP))
    map_of, bit = F.shiftright(place, 15), (place % BITMAP).cast("int")
    bitmaps = keys.groupBy(map_of.alias("_map")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    likely = rows.withColumn("_map", map_of).join(F.broadcast(bitmaps), "_map").where(F.getbit(byte, bit % 8) == 1)
    # Spark would move a semi join ahead of the bitmaps.
    return likely.select(rows.columns).join(keys.distinct(), key).select(rows.columns)


def needed_overlap(n: Column, kept: int) -> Column:
    """Fewest of its ``kept`` smallest hashes that a set of size ``n`` shares with the sketch of any set linked with it."""
    union = n * 4 / 3
    sampled = 0.75 * kept - DEVIATIONS * F.sqrt(0.1875 * kept * F.greatest(F.lit(0.0), 1 - kept / union))
    return F.when(union <= kept, F.ceil(0.75 * n)).otherwise(F.least(F.ceil(0.75 * n), F.floor(sampled)))


def shared_hashes(sketches: DataFrame, kept: int) -> DataFrame:
    """For each class (_node) those of its ``kept`` smallest hashes that another class has too, with their frequency (_df).

    ``sketches`` may repeat a class for each of its copies, so hashes that occur
    once go first, and then those that only copies of one class have.
    """
    entries = sketches.select("_node", F.explode(F.slice("_hashes", 1, kept)).alias("_hash"))
    seen = entries.groupBy("_hash").agg(F.count("*").alias("_df")).where("_df > 1")
    repeated = entries.join(seen, "_hash").distinct()
    common = repeated.groupBy("_hash").agg(F.min("_node").alias("_l"), F.max("_node").alias("_h")).where("_l < _h").select("_hash")
    return repeated.join(common, "_hash", "left_semi")


def inverted_lists(sketches: DataFrame, sizes: DataFrame) -> DataFrame:
    """Entries (_hash; _node, _n, _shared) that bring every linked pair together in some list.

    A look at the first hashes of each sketch leaves out most classes without links.
    """
    hopeful = (
        shared_hashes(sketches, SCREENED)
        .groupBy("_node")
        .agg(F.count("*").alias("_shared"))
        .join(sizes, "_node")
        .where(F.col("_shared") >= needed_overlap(F.col("_n"), SCREENED))
        .select("_node")
    )
    own = (
        shared_hashes(rows_of(sketches, stored(hopeful)), KEPT)
        .groupBy("_node")
        .agg(F.sort_array(F.collect_list(F.struct("_df", "_hash"))).alias("_own"))
        .join(sizes, "_node")
        .withColumn("_shared", F.size("_own"))
        .withColumn("_spare", (F.col("_shared") - needed_overlap(F.col("_n"), KEPT)).cast("int"))
        .where("_spare >= 0")
    )
    return own.select("_node", "_n", "_shared", F.explode(F.slice("_own", F.lit(1), F.col("_spare") + 1)).alias("_e")).select(
        F.col("_e._hash").alias("_hash"), "_node", "_n", "_shared"
    )


def may_link(a: str, b: str) -> Column:
    """Whether sizes, and for sets retained whole also their shared hashes, allow a link."""
    n, m, s, t = F.col(f"{a}._n"), F.col(f"{b}._n"), F.col(f"{a}._shared"), F.col(f"{b}._shared")
    whole = F.greatest(n, m) <= KEPT
    return (4 * F.least(n, m) >= 3 * F.greatest(n, m)) & (~whole | (7 * F.least(s, t) >= 3 * (n + m)))


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets have a similarity of at least 3/4."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 4 * both >= 3 * (len(x) + len(y) - both)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (_a, _b) whose full sets (_node, _hashes) have a similarity of at least 3/4."""

    def run(batches):
        for part in batches:
            ok = [similar(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(part.column("_x"), part.column("_y"))]
            yield part.select(["_a", "_b"]).filter(pa.array(ok, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("_node").alias("_a"), F.col("_hashes").alias("_x")), "_a")
        .join(sets.select(F.col("_node").alias("_b"), F.col("_hashes").alias("_y")), "_b")
        .select("_a", "_b", "_x", "_y")
        .mapInArrow(run, "_a long, _b long")
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest node (_root) reachable from each linked node (_node).

    Each turn points the larger neighbours of every node to its smallest one,
    then the smaller ones, until each node points to one that points to no other.
    """
    edges = links.select(F.greatest("_a", "_b").alias("_u"), F.least("_a", "_b").alias("_v")).where("_u <> _v").distinct()
    while True:
        both = edges.union(edges.select("_v", "_u"))
        least = both.groupBy("_u").agg(F.min("_v").alias("_m")).select("_u", F.least("_u", "_m").alias("_m"))
        large = both.join(least, "_u").where("_v > _u").select(F.col("_v").alias("_u"), F.col("_m").alias("_v"))
        least = large.groupBy("_u").agg(F.min("_v").alias("_m"))
        small = large.join(least, "_u").select(F.col("_v").alias("_u"), F.col("_m").alias("_v")).where("_u <> _v")
        edges = small.union(least.select("_u", F.col("_m").alias("_v"))).distinct().checkpoint()
        ends = edges.select("_u", F.lit(1).alias("_up"), F.lit(0).alias("_down")).union(edges.select("_v", F.lit(0), F.lit(1)))
        ups = ends.groupBy("_u").agg(F.sum("_up").alias("_up"), F.max("_down").alias("_down"))
        if ups.where("_up > 1 OR _up = 1 AND _down = 1").isEmpty():
            return edges.select(F.col("_u").alias("_node"), F.col("_v").alias("_root")).union(
                edges.select(F.col("_v").alias("_node"), F.col("_v").alias("_root")).distinct()
            )


def still_apart(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """The entries of lists whose classes have several roots, with their _root.

    The lists of a family have much the same classes.  Those with the same
    smallest root therefore become one, which has each class once; that root
    takes the place of its _hash.
    """
    placed = entries.join(roots, "_node", "left").withColumn("_root", F.coalesce("_root", "_node"))
    split = placed.groupBy("_hash").agg(F.min("_root").alias("_l"), F.max("_root").alias("_h")).where("_l < _h").select("_hash", "_l")
    return stored(placed.join(split, "_hash").select(F.col("_l").alias("_hash"), "_node", "_n", "_shared", "_root").distinct())


def hub_pairs(entries: DataFrame) -> DataFrame:
    """Pairs (_a, _b) of each class with the hubs that it meets in most lists; a hub shares nearly all it has."""
    rank = F.struct(F.round(F.col("_shared") / F.least("_n", F.lit(KEPT)), 1), F.xxhash64("_node", F.lit(0)))
    hubs = entries.groupBy("_hash").agg(F.max_by(F.struct("_node", "_n", "_shared"), rank).alias("_hub")).select("_hash", "_hub.*")
    met = (
        entries.alias("x")
        .join(hubs.alias("y"), "_hash")
        .where((F.col("x._node") != F.col("y._node")) & may_link("x", "y"))
        .groupBy(F.col("x._node").alias("_x"), F.col("y._node").alias("_y"))
        .agg(F.count("*").alias("_lists"))
    )
    most = F.slice(F.sort_array(F.collect_list(F.struct("_lists", "_y")), asc=False), 1, HUBS)
    chosen = met.groupBy("_x").agg(most.alias("_hubs")).select("_x", F.explode("_hubs._y").alias("_y"))
    return chosen.select(F.least("_x", "_y").alias("_a"), F.greatest("_x", "_y").alias("_b")).distinct()


def parity_map(hashes: np.ndarray) -> bytes:
    """A bitmap whose bit i tells whether an odd number of the hashes falls there; larger sets have wider maps.

    Shared hashes cancel out, so two maps differ in no more bits than their sets do in elements.
    """
    words = MAP_WORDS
    while words < WIDEST and len(hashes) * MAP_WORDS > MAPPED * words:
        words *= 2
    return np.packbits(np.bincount(hashes % (64 * words), minlength=64 * words) % 2 == 1).tobytes()


def folded_maps(maps: list[bytes]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The words of each map, and for each width all maps that are as wide or wider, folded to it."""
    width = np.array([len(m) // 8 for m in maps])
    folded = {int(w): np.zeros((len(maps), w), np.uint64) for w in np.unique(width)}
    for wide in folded:
        at = np.flatnonzero(width == wide)
        own = np.frombuffer(b"".join(maps[i] for i in at), np.uint64)
        for w in folded:
            if w <= wide:
                folded[w][at] = np.bitwise_xor.reduce(own.reshape(len(at), wide // w, w), axis=1)
    return width, folded


def most_differing(both: np.ndarray, words: int) -> np.ndarray:
    """In how many bits the maps of two linked sets with ``both`` elements in sum may differ; full maps differ in fewer."""
    bits, apart = 64 * words, both / 7  # as a similarity of 3/4 allows
    odd = -np.expm1(-2 * apart / bits) / 2
    return np.minimum(apart, bits * odd + DEVIATIONS * np.sqrt(bits * odd * (1 - odd)))


def joining_links(part: pa.Table) -> pa.RecordBatch:
    """Links (_a, _b) that join all classes of the same cell that links join at all; ``part`` is sorted by _cell.

    Classes with one _root are joined already, and every link found gives its two groups one root.
    """
    cell, node, root, n, shared, block = (part.column(c).to_numpy() for c in ["_cell", "_node", "_root", "_n", "_shared", "_block"])
    sets = [x.values.to_numpy() for x in part.column("_hashes")]
    width, folded = folded_maps([parity_map(s) for s in sets])
    root, end = root.copy(), np.searchsorted(cell, cell, "right")
    found = []
    i, step = np.arange(len(cell)), 0
    while len(i):
        step += 1
        i = i[end[i] > i + step]
        a = i[root[i] != root[i + step]]
        b = a + step
        both = n[a] + n[b]
        may = ((block[a] < 0) | (block[a] != block[b])) & (4 * np.minimum(n[a], n[b]) >= 3 * np.maximum(n[a], n[b]))
        may &= (np.maximum(n[a], n[b]) > KEPT) | (7 * np.minimum(shared[a], shared[b]) >= 3 * both)
        for words, maps in folded.items():
            at = np.flatnonzero(may & (np.minimum(width[a], width[b]) == words))
            apart = np.bitwise_count(maps[a[at]] ^ maps[b[at]]).sum(axis=1, dtype=np.int64)
            for x in a[at[apart <= most_differing(both[at], words)]]:
                y = x + step
                if root[x] != root[y] and similar(sets[x], sets[y]):
                    found.append(sorted((node[x], node[y])))
                    root[root == root[y]] = root[x]
    links = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["_a", "_b"])


def listed_pairs(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Linked pairs (_a, _b) that join all classes of a list that its links join; classes with one _root count as joined.

    A list of over ``TOGETHER`` classes or ``ELEMENTS`` shingles is dealt into
    blocks, and every two blocks meet in a cell of their own.
    """
    blocks = F.ceil(F.greatest(F.count("*") / TOGETHER, F.sum("_n") / ELEMENTS)).cast("int")
    dealt = placed.join(placed.groupBy("_hash").agg(blocks.alias("_blocks")), "_hash")
    own = F.pmod(F.xxhash64("_node", "_hash"), "_blocks").cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.struct(F.least("_own", other).alias("i"), F.greatest("_own", other).alias("j")))
    rows = (
        dealt.withColumn("_own", own)
        .select("_node", "_root", "_n", "_shared", "_hash", "_own", F.explode(cells).alias("_c"))
        .withColumn("_block", F.when(F.col("_c.i") == F.col("_c.j"), -1).otherwise(F.col("_own")))
        .withColumn("_cell", F.xxhash64("_hash", "_c.i", "_c.j"))
        .join(sets.select("_node", "_hashes"), "_node")
        .select("_cell", "_node", "_root", "_n", "_shared", "_block", "_hashes")
    )

    def run(batches):
        left = None  # the cell that the next batch may go on with
        for part in batches:
            part = pa.Table.from_batches([part])
            part = part if left is None else pa.concat_tables([left, part])
            cell = part.column("_cell").to_numpy()
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if whole:
                yield joining_links(part.slice(0, whole))
            left = part.slice(whole)
        if left is not None and len(left):
            yield joining_links(left)

    return rows.repartition("_cell").sortWithinPartitions("_cell", "_node").mapInArrow(run, "_a long, _b long").distinct()


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id that links lead to.  Texts without
    words, null texts and rows without an id are linked with nothing; the
    latter have no component_id and are kept.  Repeated rows each get a row.
    """
    node = F.xxhash64("_n", "_f", "_g")
    prints = stored(shingled(docs, shingle_words, KEPT).withColumn("_node", node).drop("_f", "_g"))
    with_words = prints.where("_n > 0 and doc_id is not null")
    classes = with_words.groupBy("_node", "_n").agg(F.min("doc_id").alias("_id"))
    entries = stored(inverted_lists(with_words, classes.select("_node", "_n")))

    indexed = stored(classes.join(entries.select("_node").distinct(), "_node", "left_semi").select("_node", F.col("_id").alias("doc_id")))
    texts = rows_of(docs.select("doc_id", "text"), indexed.select("doc_id"))
    full = shingled(texts, shingle_words, None).withColumn("_node", node)
    sets = stored(full.join(indexed.select("_node"), "_node", "left_semi").select("_node", "_hashes").dropDuplicates(["_node"]))

    links = confirmed(hub_pairs(entries), sets).checkpoint()
    joined = components(links)
    placed = still_apart(entries, joined)
    further = listed_pairs(placed, sets).checkpoint()
    roots = components(joined.select(F.col("_node").alias("_a"), F.col("_root").alias("_b")).union(further))

    members = classes.join(roots, "_node")
    smallest = members.groupBy("_root").agg(F.min("_id").alias("_smallest"))
    groups = classes.join(members.join(smallest, "_root").select("_node", "_smallest"), "_node", "left").select(
        "_node", F.coalesce("_smallest", "_id").alias("_group")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.when(F.col("_n") > 0, F.col("_group")).otherwise(F.col("doc_id")))
    return prints.select("doc_id", "_n", "_node").join(groups, "_node", "left").select(
        "doc_id", F.col("_n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
