"""Words, hashes and Arrow plumbing shared by the text operators.

A word is a maximal run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``).  ``bytes.split`` cuts UTF-8 text exactly there,
unlike ``str.split``, which also cuts at Unicode spaces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def lower_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text with A-Z lower-cased; null gives no bytes."""
    return (text or "").encode("utf-8", "replace").translate(UPPER_TO_LOWER)


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: crc32 of the key written as text, modulo ``folds``; null keys fall into fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the texts of one slice hold about ``max_bytes``; one longer text stands alone."""
    for batch in batches:
        start = size = 0
        for i, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if i > start and size + (length or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += length or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def map_slices(
    df: DataFrame, column: str, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType, max_bytes: int = 1 << 20
) -> DataFrame:
    """``function`` applied to every slice of ``df``; it may return None for no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column, max_bytes):
            out = function(part)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)
