"""Validation of a typed rating log.

A rating is valid when it names a movie, carries a score among 0.5 to 5 in
halves and a time from 1 to 9999999999 epoch seconds.  Valid rows are kept
once each (exact repeats collapse, re-ratings with a new score or time stay);
invalid rows go to a quarantine with the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.functions.validity import is_valid_score, is_valid_ts

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def rejection_reason(user_id="user_id", movie_id="movie_id", rating="rating", ts="ts"):
    """The first broken rule of a rating row, or null for a valid row."""
    u, m, r, t = (F.col(c) if isinstance(c, str) else c for c in (user_id, movie_id, rating, ts))
    return (
        F.when(u.isNull() | m.isNull() | r.isNull() | t.isNull(), F.lit("missing_field"))
        .when(~is_valid_score(r), F.lit("off_scale"))
        .when(~is_valid_ts(t), F.lit("bad_time"))
    )


def is_valid_rating(user_id="user_id", movie_id="movie_id", rating="rating", ts="ts"):
    """The validity rules as one conjunction of simple predicates.

    Null tests, ``IN`` and ranges on plain columns reach the Parquet reader as
    pushed filters, so row groups holding no valid row are skipped.
    """
    u, m, r, t = (F.col(c) if isinstance(c, str) else c for c in (user_id, movie_id, rating, ts))
    return (
        u.isNotNull() & m.isNotNull() & r.isNotNull() & t.isNotNull() & is_valid_score(r) & is_valid_ts(t)
    )


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Every row of the log with a ``reason`` column, null when valid."""
    return ratings.select(*RATING_COLUMNS, rejection_reason().alias("reason"))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rows of the log, each distinct row once.

    Deduplication hashes on all four columns, so a movie holding a large share
    of the log is spread over many tasks; map-side partial aggregation drops
    most repeats before the shuffle.
    """
    return ratings.filter(is_valid_rating()).select(*RATING_COLUMNS).dropDuplicates(RATING_COLUMNS)


def quarantined_ratings(ratings: DataFrame) -> DataFrame:
    """Invalid rows of the log with the first rule they break."""
    return validate_ratings(ratings).filter(F.col("reason").isNotNull())
