"""Reusable relational steps: catalogue views, pre-aggregated statistics, ranking."""

from filmtally.operators.aggregates import mean_rating, merged_stats, watch_stats, with_score
from filmtally.operators.catalog import (
    catalogue_ids,
    genre_bridge,
    label_sets,
    movie_genres,
    movie_labels,
    movie_titles,
    movie_years,
    titled_labels,
)
from filmtally.operators.ranking import rows_at_max, top_n, top_n_per_group

__all__ = [
    "catalogue_ids",
    "genre_bridge",
    "label_sets",
    "mean_rating",
    "merged_stats",
    "movie_genres",
    "movie_labels",
    "movie_titles",
    "movie_years",
    "rows_at_max",
    "titled_labels",
    "top_n",
    "top_n_per_group",
    "watch_stats",
    "with_score",
]
