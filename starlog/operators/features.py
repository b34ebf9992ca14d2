"""Enrichment and time features of ratings.

The user's first rating time is a per-user minimum joined back to the rows
(an aggregate and a lookup), rather than a window over all rows of a user:
the aggregate is combined map-side and the join splits heavy users, while a
window would put every row of the busiest user in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlog.functions import item_age, rated_at, release_year, tenure_years
from starlog.operators.joins import lookup
from starlog.session import cut_lineage

ENRICHED_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres"]
FEATURE_COLUMNS = ENRICHED_COLUMNS + [
    "rated_at",
    "release_year",
    "item_age",
    "first_rated_at",
    "first_year",
    "tenure",
]


def attach_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join title and genres by ``movie_id``; unknown movies keep nulls.

    ``movies`` must be unique on ``movie_id``; title and genres are copied as
    they are.
    """
    catalogue = movies.select("movie_id", "title", "genres")
    return lookup(ratings, catalogue, "movie_id", "left").select(
        *[c for c in ratings.columns], "title", "genres"
    )


def attach_aged_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """As :func:`with_item_age` over :func:`attach_movies`, reading each title once instead of once per rating."""
    catalogue = movies.select("movie_id", "title", "genres", release_year("title").alias("release_year"))
    rows = lookup(ratings, catalogue, "movie_id").withColumn("rated_at", rated_at("ts"))
    rows = rows.withColumn("item_age", item_age("ts", "release_year"))
    return rows.select(*ratings.columns, "title", "genres", "rated_at", "release_year", "item_age")


def first_activity(ratings: DataFrame) -> DataFrame:
    """Per user: earliest rating time, its calendar year, and the number of ratings ``n``."""
    return (
        ratings.groupBy("user_id")
        .agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n"))
        .select(
            "user_id",
            rated_at("first_ts").alias("first_rated_at"),
            F.year(rated_at("first_ts")).alias("first_year"),
            "first_ts",
            "n",
        )
    )


def first_activity_table(ratings: DataFrame) -> DataFrame:
    """:func:`first_activity` with the output columns only."""
    return first_activity(ratings).select("user_id", "first_rated_at", "first_year")


def with_item_age(df: DataFrame) -> DataFrame:
    """Add ``rated_at``, ``release_year`` and ``item_age`` from ``ts`` and ``title``."""
    return (
        df.withColumn("rated_at", rated_at("ts"))
        .withColumn("release_year", release_year("title"))
        .withColumn("item_age", item_age("ts", "release_year"))
    )


def with_tenure(df: DataFrame, first: DataFrame) -> DataFrame:
    """Add ``first_rated_at``, ``first_year`` and ``tenure`` from a first-activity table.

    ``first`` is the output of :func:`first_activity` over whichever rows
    define a user's start.  Users missing from it get null tenure; users whose
    start lies after a row get negative tenure.
    """
    # Saved once, so measuring it for the join and joining it read the
    # per-user table instead of aggregating the rating rows twice.
    # Users with very many ratings in it are taken to have many in the rows.
    firsts = cut_lineage(first.select("user_id", "first_rated_at", "first_year", "first_ts", F.col("n").alias("_rated")))
    joined = lookup(df, firsts, "user_id", counts="_rated")
    return joined.withColumn(
        "tenure",
        F.when(F.col("first_ts").isNotNull(), tenure_years("ts", "first_ts")),
    ).drop("first_ts")


def rating_features(enriched: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Enriched ratings with rating time, release year, movie age and tenure.

    By default a user's first rating is taken over ``enriched`` itself.
    """
    first = first if first is not None else first_activity(enriched)
    out = with_tenure(with_item_age(enriched), first)
    return out.select(*FEATURE_COLUMNS)


def log_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`rating_features` of ratings without titles, which join after the rows have met their users.

    ``ratings`` are read several times, so they should be saved.
    """
    return attach_aged_movies(with_tenure(ratings, first_activity(ratings)), movies).select(*FEATURE_COLUMNS)


def training_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Genres, movie age and tenure of ratings that lie by user.

    A user's ratings are in one task already, so their first time is found there
    and no table of users is saved and joined.
    """
    first = F.min("ts").over(Window.partitionBy("user_id"))
    catalogue = movies.select("movie_id", "genres", release_year("title").alias("release_year"))
    rows = lookup(ratings.withColumn("tenure", tenure_years("ts", first)), catalogue, "movie_id")
    return rows.withColumn("item_age", item_age("ts", "release_year")).drop("release_year")


def score_features(rows: DataFrame, movies: DataFrame, first: DataFrame) -> DataFrame:
    """Features of new rows: title from ``movies``, ages, tenure against ``first``."""
    enriched = attach_movies(rows, movies)
    return with_tenure(with_item_age(enriched), first)
