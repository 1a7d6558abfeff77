"""Sources and sinks: typed Parquet tables, header-bound CSV readers, result writers."""

from filmtally.sources.csv import (
    read_csv_by_header,
    scan_movies,
    scan_ratings,
    scan_ratings_text,
    scan_tags,
)
from filmtally.sources.sinks import (
    is_complete,
    path_exists,
    read_by_genre,
    read_result,
    result_folder_name,
    write_by_genre,
    write_csv,
    write_result,
    write_table,
)
from filmtally.sources.tables import (
    Catalogue,
    conform,
    read_movies,
    read_ratings,
    read_requests,
    read_table,
    read_tags,
)

__all__ = [
    "Catalogue",
    "conform",
    "is_complete",
    "path_exists",
    "read_by_genre",
    "read_csv_by_header",
    "read_movies",
    "read_ratings",
    "read_requests",
    "read_result",
    "read_table",
    "read_tags",
    "result_folder_name",
    "scan_movies",
    "scan_ratings",
    "scan_ratings_text",
    "scan_tags",
    "write_by_genre",
    "write_csv",
    "write_result",
    "write_table",
]
