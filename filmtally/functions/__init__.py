"""Column expressions shared by the queries: scores, labels, years and text."""

from filmtally.functions.labels import (
    NO_GENRES,
    distinct_labels,
    explode_labels,
    label_array,
    lower_labels_match,
)
from filmtally.functions.scores import (
    exact_score,
    is_number_text,
    on_scale,
    parse_score,
    round_half_away,
)
from filmtally.functions.text import (
    integer_items,
    integer_items_col,
    is_integer_item,
    nfc,
    normalise_tag,
    path_safe,
    with_normalised_tag,
)
from filmtally.functions.titles import (
    has_any_year,
    holds_year,
    is_year_argument,
    release_year,
)

__all__ = [
    "NO_GENRES",
    "distinct_labels",
    "exact_score",
    "explode_labels",
    "has_any_year",
    "holds_year",
    "integer_items",
    "integer_items_col",
    "is_integer_item",
    "is_number_text",
    "is_year_argument",
    "label_array",
    "lower_labels_match",
    "nfc",
    "normalise_tag",
    "on_scale",
    "parse_score",
    "path_safe",
    "release_year",
    "round_half_away",
    "with_normalised_tag",
]
