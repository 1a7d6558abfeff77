"""Genre labels.

A movie's ``genres`` is pipe-delimited text.  Labels are kept exactly as
written: case-sensitive and untrimmed, with ``(no genres listed)`` an ordinary
label.  Null genres carry no labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The label separator inside ``genres``, as a regular expression.
LABEL_SEPARATOR = r"\|"

# The catalogue's placeholder for a movie without genres.
NO_GENRES = "(no genres listed)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_array(genres: Column | str) -> Column:
    """Genres text to an array of labels; null stays null (and explodes to nothing)."""
    g = _col(genres)
    return F.split(g, LABEL_SEPARATOR, -1)


def explode_labels(genres: Column | str) -> Column:
    """One output row per label occurrence; a repeated label repeats the row."""
    return F.explode(label_array(genres))


def distinct_labels(genres: Column | str) -> Column:
    """The set of labels of one genres text, as an array."""
    return F.array_distinct(label_array(genres))


def lower_labels_match(label: Column | str, wanted: list[str]) -> Column:
    """True when the label equals one of ``wanted`` ignoring case.

    Arguments are not trimmed; ``com`` does not match ``Comedy``.
    """
    lowered = sorted({w.lower() for w in wanted})
    if not lowered:
        return F.lit(False)
    return F.lower(_col(label)).isin(lowered)
