"""Release years inside titles.

The catalogue has no year column: a title usually ends with ``(YYYY)``.  The
year of a movie is the number inside the *last* ``(`` four digits ``)`` of its
title, so ``1995 Reasons (2010)`` is 2010, ``Foo (a.k.a. Bar) (1999)`` is 1999
and a range such as ``(1995-1998)`` gives no year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last bracketed four-digit year: the greedy prefix skips earlier ones.
LAST_YEAR_PATTERN = r"(?s).*\(([0-9]{4})\)"

# Any bracketed four-digit year.
ANY_YEAR_PATTERN = r"\([0-9]{4}\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title: Column | str) -> Column:
    """The last bracketed four-digit year of a title as an int, else null."""
    t = _col(title)
    found = F.regexp_extract(t, LAST_YEAR_PATTERN, 1)
    return F.when(found != "", found.cast("int"))


def has_any_year(title: Column | str) -> Column:
    """True when the title holds any bracketed four-digit year."""
    return _col(title).rlike(ANY_YEAR_PATTERN)


def holds_year(title: Column | str, year: str) -> Column:
    """True when ``(year)`` occurs anywhere in the title (a plain substring test)."""
    return F.instr(_col(title), f"({year})") > 0


def is_year_argument(value: str) -> bool:
    """A year argument is exactly four ASCII digits."""
    return len(value) == 4 and all("0" <= ch <= "9" for ch in value)
