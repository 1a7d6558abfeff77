"""Score parsing and rounding.

Ratings arrive as raw text.  A score is that text read as a number only when it
is an optional sign, ASCII digits and an optional fractional part; anything else
(``oops``, ``4,5``, ``n/a``, empty) is a null score.  Numbers outside the usual
0.5..5 scale are kept: filtering them is a data-quality decision, not parsing.

Everything here is a Catalyst expression, so parsing stays inside whole-stage
codegen and never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of a score: optional sign, digits, optional "." and digits.
# ``\z`` anchors at the very end (``$`` would also accept a trailing newline).
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# The rating scale: 0.5 to 5.0 in steps of 0.5.
SCALE_MIN = 0.5
SCALE_MAX = 5.0
SCALE_STEP = 0.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(text: Column | str) -> Column:
    """True when the text has the shape of a number; null text gives null."""
    return _col(text).rlike(NUMBER_PATTERN)


def parse_score(text: Column | str) -> Column:
    """Rating text to a double, or null when it is not a plain number."""
    t = _col(text)
    return F.when(is_number_text(t), t.try_cast("double"))


def exact_score(text: Column | str) -> Column:
    """The score as a decimal, cut off after 17 decimals; one too large for that becomes the largest there is."""
    t = _col(text)
    point = F.instr(t, ".")
    cut = F.when(point > 0, F.left(t, point + 17)).otherwise(t)
    return F.when(is_number_text(t), F.coalesce(cut.try_cast("decimal(38,17)"), F.lit("9" * 21).cast("decimal(38,17)")))


def on_scale(score: Column | str) -> Column:
    """True when the score is one of 0.5, 1.0, ..., 5.0."""
    s = _col(score)
    return (s >= SCALE_MIN) & (s <= SCALE_MAX) & ((s / SCALE_STEP) == F.floor(s / SCALE_STEP))


def round_half_away(value: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    Spark's ``round`` rounds the shortest decimal form of the double with
    HALF_UP, so a mean such as 2.175 becomes 2.18 and -2.175 becomes -2.18.
    For scores in half steps the distance of a mean from a tie is at least
    1/(200 * count), far above double precision, so the result equals the
    exact rational mean rounded.
    """
    return F.round(_col(value), places)
