"""Parsing of raw ``::``-separated export lines, with a quarantine.

Each parser returns every line exactly once: either as a typed row or as a
reject carrying the first rule it failed.  Parsing is a per-row projection, so
it runs in one map stage with no shuffle and scales with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlog.functions.validity import (
    is_decimal_text,
    is_integer_text,
    is_valid_score,
    is_valid_ts,
    to_long,
)

SEPARATOR = "::"
# Characters stripped from both ends of a rating line: blanks, tabs, CR, LF.
RATING_LINE_BLANKS = " \t\r\n"


def _parsed_rating_lines(lines: DataFrame) -> DataFrame:
    body = F.trim(F.col("line"), F.lit(RATING_LINE_BLANKS))
    fields = F.split(body, SEPARATOR, -1)
    f = [F.get(F.col("_f"), i) for i in range(4)]
    user_id, movie_id, ts = to_long(f[0]), to_long(f[1]), to_long(f[3])
    rating = F.when(is_decimal_text(f[2]), f[2].try_cast("double"))
    well_formed = (
        user_id.isNotNull() & movie_id.isNotNull() & rating.isNotNull() & F.coalesce(is_integer_text(f[3]), F.lit(False))
    )
    reason = (
        F.when(F.col("_body") == "", F.lit("empty"))
        .when(F.size("_f") != 4, F.lit("field_count"))
        .when(~well_formed, F.lit("bad_number"))
        # A time too large for 64 bits is a number all the same.
        .when(~(is_valid_score(rating) & F.coalesce(is_valid_ts(ts), F.lit(False))), F.lit("out_of_range"))
    )
    return (
        lines.withColumn("_body", body)
        .withColumn("_f", fields)
        .select(
            "line_no",
            "line",
            user_id.alias("user_id"),
            movie_id.alias("movie_id"),
            rating.alias("rating"),
            ts.alias("ts"),
            reason.alias("reason"),
        )
    )


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(line_no, line)`` rows into typed ratings and rejects.

    A line is valid when, stripped of surrounding white space, it has exactly
    four ``::`` fields: integer user and movie ids that fit 64 bits, a decimal
    score among 0.5 to 5 in halves and an integer time from 1 to 9999999999.
    Rejects carry the first failing check: ``empty``, ``field_count``,
    ``bad_number`` or ``out_of_range``.
    """
    parsed = _parsed_rating_lines(lines)
    good = parsed.filter(F.col("reason").isNull()).select(
        "line_no", "user_id", "movie_id", "rating", "ts"
    )
    bad = parsed.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return good, bad


def drop_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return, if it ends in one."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _parsed_movie_lines(lines: DataFrame) -> DataFrame:
    body = drop_one_cr(F.col("line"))
    fields = F.split(body, SEPARATOR, 3)
    id_text = F.get(F.col("_f"), 0)
    movie_id = to_long(id_text)
    reason = F.when(F.col("_body") == "", F.lit("empty")).when(
        movie_id.isNull(), F.lit("bad_id")
    )
    return (
        lines.withColumn("_body", body)
        .withColumn("_f", fields)
        .select(
            "line_no",
            "line",
            movie_id.alias("movie_id"),
            F.coalesce(F.get(F.col("_f"), 1), F.lit("")).alias("title"),
            F.coalesce(F.get(F.col("_f"), 2), F.lit("")).alias("genres"),
            reason.alias("reason"),
        )
    )


def parse_movie_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split catalogue lines into ``(line_no, movie_id, title, genres)`` and rejects.

    One trailing carriage return is dropped, then the line is cut at its first
    two ``::``; further separators stay inside ``genres`` and missing fields
    become empty strings.  Title and genres are kept exactly as written.
    Rejects are ``empty`` lines and lines whose id is not a 64-bit integer
    (``bad_id``).
    """
    parsed = _parsed_movie_lines(lines)
    good = parsed.filter(F.col("reason").isNull()).select(
        "line_no", "movie_id", "title", "genres"
    )
    bad = parsed.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return good, bad


__all__ = ["parse_movie_lines", "parse_rating_lines", "is_integer_text"]
