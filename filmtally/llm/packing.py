"""Packing documents into fixed-length token sequences.

Best-fit decreasing: a document longer than the window is first cut into full
windows; the remainders are placed longest first, each into the open window
with the least room that still holds it.  A segment tree over the remaining
capacities finds that window in ``log2(window)`` steps.

Every task packs the documents of its own input split, so no token is
shuffled, and a task that runs again after a lost executor packs them alike.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmtally.llm.text import slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # of byte-level BPE
ROWS_OUT = 1024


def token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary with its tokens as bytes.

    Such files show printable bytes as themselves and the others, in order, as characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()}


@cache
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids (unsigned 32-bit) of a whole text by the byte-level BPE in a tokenizers file."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = token_bytes({t: i for t, i in content["model"]["vocab"].items() if t not in special})
    fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # over a million white-space characters in a row
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


class OpenWindows:
    """Windows with room left, found by the least room that holds a piece."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)  # windows below each node, by remaining capacity
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, window_id: int, room: int) -> None:
        self.at[room].append(window_id)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The tightest window with room for ``length``, and its room; it is no longer open."""
        tree, node = self.tree, length + self.leaves
        while not tree[node]:
            while node & 1:  # a right child: go up until there is a subtree to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.at[room].pop(), room


def best_fit_decreasing(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """For each piece its window and offset there.  Equal lengths keep their order."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    windows, used = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = windows.take(lengths[i])
        if found is None:
            found = used, window
            used += 1
        window_id, room = found
        placed[i] = window_id, window - room
        if room > lengths[i]:
            windows.put(window_id, room - lengths[i])
    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    group_tokens: int = 1 << 23,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document, with its place in a token sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty and still gives one piece, its ``end_id``; repeated
    rows and null ids are packed like any other row.  ``sequence_id`` is unique
    over the result but has gaps between tasks.  ``group_tokens`` bounds the
    tokens a task holds at a time; a larger split is packed in several groups.
    ``with_ids`` adds the token ids of each piece.
    """
    columns = "doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset"
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long, "
        "doc_tokens long, sequence_id long, offset long" + ", ids binary" * with_ids
    )
    names = columns.split(", ") + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        next_id = TaskContext.get().partitionId() << 40
        pieces: list[list] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id, held
            placed = best_fit_decreasing([p[2] for p in pieces], window)
            for start in range(0, len(pieces), ROWS_OUT):
                own = zip(pieces[start : start + ROWS_OUT], placed[start : start + ROWS_OUT])
                out = list(zip(*([*p[:5], next_id + w, o, *p[5:]] for p, (w, o) in own)))
                arrays = [pa.array(out[0], id_type), *(pa.array(c, pa.int64()) for c in out[1:7])]
                yield pa.RecordBatch.from_arrays(arrays + [pa.array(c, pa.binary()) for c in out[7:]], names)
            next_id += 1 + max((w for w, _ in placed), default=-1)
            pieces.clear()
            held = 0

        id_type = pa.int64()
        for part in slices(batches, "text"):
            id_type = part.column("doc_id").type
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), window):
                    own = ids[start : start + window].tobytes()
                    pieces.append([doc_id, start, len(own) // 4, zlib.crc32(own), len(ids), *[own] * with_ids])
                held += len(ids)
                if held >= group_tokens:
                    yield from packed()
        yield from packed()

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
