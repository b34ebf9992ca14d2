"""Readers for headerless ``::``-separated text exports.

``read_ratings`` reads ``user::movie::rating::ts`` files with the CSV reader
and a fixed schema (no inference pass).  ``read_items`` reads the catalogue
as lines and cuts each at its first two separators, because the CSV reader
would drop the text after a third one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.functions.validity import to_long
from starlog.sources.lines import SEPARATOR
from starlog.sources.tables import RATINGS_SCHEMA


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Typed ``(user_id, movie_id, rating, ts)`` rows from ``::`` text files.

    Fields that do not parse become null (the reader's permissive mode), so
    the result can go straight into :func:`starlog.sources.clean.clean_ratings`.
    """
    return (
        spark.read.schema(RATINGS_SCHEMA)
        .option("sep", SEPARATOR)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """``(movie_id, title, genres)`` rows from ``::`` catalogue text files.

    Extra separators stay inside ``genres``; missing fields become empty
    strings; an id that is not an integer becomes null.
    """
    body = F.when(
        F.col("value").endswith("\r"), F.expr("substring(value, 1, length(value) - 1)")
    ).otherwise(F.col("value"))
    f = F.split(body, SEPARATOR, 3)
    id_text = F.get(f, 0)
    return spark.read.text(path).select(
        to_long(id_text).alias("movie_id"),
        F.coalesce(F.get(f, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(f, 2), F.lit("")).alias("genres"),
    )


def write_ratings_text(df: DataFrame, path: str) -> None:
    """Write ``(user_id, movie_id, rating, ts)`` rows as ``::`` text files."""
    df.select(
        F.concat_ws(
            SEPARATOR,
            F.col("user_id").cast("string"),
            F.col("movie_id").cast("string"),
            F.col("rating").cast("string"),
            F.col("ts").cast("string"),
        ).alias("value")
    ).write.mode("errorifexists").text(path)


def write_items_text(df: DataFrame, path: str) -> None:
    """Write ``(movie_id, title, genres)`` rows as ``::`` text files."""
    df.select(
        F.concat_ws(
            SEPARATOR,
            F.col("movie_id").cast("string"),
            F.coalesce(F.col("title"), F.lit("")),
            F.coalesce(F.col("genres"), F.lit("")),
        ).alias("value")
    ).write.mode("errorifexists").text(path)
