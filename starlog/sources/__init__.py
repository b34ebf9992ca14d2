"""Sources: Parquet tables, ``::`` text exports, line parsers and log cleaning."""

from starlog.sources.clean import clean_ratings, quarantined_ratings, validate_ratings
from starlog.sources.lines import parse_movie_lines, parse_rating_lines
from starlog.sources.tables import (
    read_movie_lines,
    read_movies_table,
    read_rating_lines,
    read_ratings_table,
    read_table,
)
from starlog.sources.text import read_items, read_ratings, write_items_text, write_ratings_text

__all__ = [
    "clean_ratings",
    "parse_movie_lines",
    "parse_rating_lines",
    "quarantined_ratings",
    "read_items",
    "read_movie_lines",
    "read_movies_table",
    "read_rating_lines",
    "read_ratings",
    "read_ratings_table",
    "read_table",
    "validate_ratings",
    "write_items_text",
    "write_ratings_text",
]
