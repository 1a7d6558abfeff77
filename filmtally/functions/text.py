"""Text helpers: tag normalisation, argument items and path-safe names."""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each text; Spark has no built-in normaliser.

    Arrow-batched, so the cost is one vectorised pass per batch rather than a
    Python call per row.  Null stays null.
    """
    return text.str.normalize("NFC")


def _trim_lower(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" "))
    return F.when(trimmed != "", F.lower(trimmed))


def normalise_tag(tag: Column | str) -> Column:
    """NFC form, U+0020 spaces removed at both ends, then lower case.

    ``Slow``, `` slow`` and ``SLOW`` become ``slow``; composed and decomposed
    ``café`` become one text.  A tag that is empty after trimming becomes null.
    """
    return _trim_lower(nfc(_col(tag)))


# Text made only of ASCII characters is already in NFC form.
NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def with_normalised_tag(df: DataFrame, tag: str = "tag", out: str = "tag") -> DataFrame:
    """``df`` with ``out`` = :func:`normalise_tag` of ``tag``, null tags dropped.

    Only rows holding non-ASCII text go through the Python normaliser; ASCII
    rows are normalised by built-in expressions alone.  Python UDFs are
    evaluated for every row that reaches them, so the split is made on rows,
    not inside one expression.
    """
    present = df.where(F.col(tag).isNotNull())
    non_ascii = F.col(tag).rlike(NON_ASCII_PATTERN)
    plain = present.where(~non_ascii).withColumn(out, _trim_lower(F.col(tag)))
    other = present.where(non_ascii).withColumn(out, normalise_tag(tag))
    return plain.unionByName(other)


# One integer argument item: optional spaces, optional sign, ASCII digits, optional spaces.
INTEGER_ITEM_BODY = r" *[+-]?[0-9]+ *"
# The same as a whole-text Java pattern for Spark (``\z``: no trailing newline allowed).
INTEGER_ITEM_PATTERN = "^" + INTEGER_ITEM_BODY + r"\z"
_INTEGER_ITEM = re.compile(INTEGER_ITEM_BODY)


def is_integer_item(item: str) -> bool:
    """``01`` and `` 10 `` pass; ``x``, ``1.5`` and the empty text fail."""
    return _INTEGER_ITEM.fullmatch(item) is not None


def integer_item(item: str) -> int:
    """The integer of an item; one of over 19 digits becomes the first beyond BIGINT, which equals no id."""
    digits = item.strip(" +-").lstrip("0")
    size = int(digits or 0) if len(digits) <= 19 else BIGINT_MAX + 2
    return -size if "-" in item else size


def integer_items(value: str) -> list[int] | None:
    """Comma-separated integers, or None when any item is not an integer."""
    items = value.split(",")
    if not all(is_integer_item(i) for i in items):
        return None
    return [integer_item(i) for i in items]


BIGINT_MIN, BIGINT_MAX = -(2**63), 2**63 - 1


def bigint_ids(values) -> list[int]:
    """Distinct ids that fit a BIGINT, sorted; larger values can match no id and are dropped."""
    return sorted({int(v) for v in values if BIGINT_MIN <= int(v) <= BIGINT_MAX})


def integer_items_col(value: Column | str) -> Column:
    """Spark form of :func:`integer_items`: an array of longs, or null if any item fails."""
    items = F.split(_col(value), ",", -1)
    ok = F.forall(items, lambda i: i.rlike(INTEGER_ITEM_PATTERN))
    return F.when(ok, F.transform(items, lambda i: F.btrim(i, F.lit(" ")).try_cast("bigint")))


_UNSAFE = re.compile(r"[^A-Za-z0-9._-]+")


def path_safe(value: str, limit: int = 38) -> str:
    """A folder-name form of free text.

    Characters outside ``[A-Za-z0-9._-]`` become ``_``.  When that changes the
    text, or it has to be shortened, the digest of the original is appended
    so different values never share a folder (``r_ng`` and ``r?ng``).
    """
    safe = _UNSAFE.sub("_", value).strip("._") or "empty"
    if safe != value or len(safe) > limit:
        digest = hashlib.sha1(value.encode("utf-8")).hexdigest()
        safe = f"{safe[:limit]}-{digest}"
    return safe
