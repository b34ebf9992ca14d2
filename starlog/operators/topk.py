"""Ordered previews and top-k reports.

Each sort ends in unique keys so results do not depend on row order, and
``orderBy(...).limit(k)`` plans as a bounded ``TakeOrderedAndProject``: every
task keeps its own k best rows and only those are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def preview_rows(df: DataFrame, order_by: Sequence[str | Column], n: int = 6) -> DataFrame:
    """The first ``n`` rows in the given order."""
    return df.orderBy(*order_by).limit(n)


def _with_titles(chosen: DataFrame, titles: DataFrame, key: str) -> DataFrame:
    """Left-join titles onto a top-k result, reading only the chosen keys' titles."""
    wanted = F.broadcast(chosen.select(key).distinct())
    picked = titles.select(key, "title").join(wanted, key, "left_semi")
    return chosen.join(picked, key, "left")


def _numbered(top: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    # ``top`` holds at most k rows, so one ordered window over it is cheap.
    return top.withColumn(pos, F.row_number().over(Window.orderBy(*order)))


def top_groups(df: DataFrame, keys: Sequence[str], k: int, tie_keys: Sequence[str]) -> DataFrame:
    """The ``k`` groups with most rows, ordered by count, then ``tie_keys``; adds ``pos``."""
    order = [F.desc("n")] + [F.asc(c) for c in tie_keys]
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return _numbered(counted.orderBy(*order).limit(k), order)


def top_late_rated(features: DataFrame, older_than: int = 25, k: int = 20) -> DataFrame:
    """Most-rated ``(movie, title, age)`` groups among ratings older than ``older_than``."""
    late = features.filter(F.col("item_age") > older_than)
    top = top_groups(late, ["movie_id", "title", "item_age"], k, ["movie_id", "item_age"])
    return top.select("pos", "movie_id", "title", "item_age", "n")


def tail_support(features: DataFrame, key: str = "item_age", k: int = 20) -> DataFrame:
    """Row counts of the ``k`` largest non-null key values."""
    counted = (
        features.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.orderBy(F.desc(key)).limit(k).select(key, "n")


def extreme_effects(
    effects: DataFrame, titles: DataFrame, value: str = "b_item", key: str = "movie_id", k: int = 10
) -> DataFrame:
    """The ``k`` highest (``best``) and lowest (``worst``) effects with titles.

    Ties go to the smaller key.  Both lists are bounded top-k sorts; only the
    2k chosen rows are joined to the titles.
    """
    best_order = [F.desc(value), F.asc(key)]
    worst_order = [F.asc(value), F.asc(key)]
    best = _numbered(effects.orderBy(*best_order).limit(k), best_order).withColumn(
        "side", F.lit("best")
    )
    worst = _numbered(effects.orderBy(*worst_order).limit(k), worst_order).withColumn(
        "side", F.lit("worst")
    )
    with_titles = _with_titles(best.unionByName(worst), titles, key)
    return with_titles.select("side", F.col("pos").cast("int").alias("pos"), key, "title", value, "n")


def largest_residuals(scored: DataFrame, titles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` scored rows with the largest absolute residual, with titles."""
    order = [F.abs("residual").desc(), F.asc("user_id"), F.asc("movie_id"), F.asc("line_no")]
    top = _numbered(
        scored.filter(F.col("prediction").isNotNull()).orderBy(*order).limit(k), order
    )
    top = _with_titles(top, titles, "movie_id")
    return top.select(
        F.col("pos").cast("int").alias("pos"),
        "line_no",
        "user_id",
        "movie_id",
        "title",
        "rating",
        "prediction",
        "residual",
    )
