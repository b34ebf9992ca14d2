"""Additive rating effects: the global mean and per-key shrunk deviations.

Every effect is one aggregate of the current residual by its key,
``sum(residual) / (n + lam)`` with ``n`` the key's row count; ``lam = 0``
gives the plain mean.  Sums and counts combine map-side, so a key with a
large share of the rows is never gathered in one task.  Earlier effects are
attached to the training rows by :func:`starlog.operators.joins.lookup`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlog.functions import genre_labels
from starlog.operators.joins import lookup


def global_mean(train: DataFrame, value: str = "rating") -> DataFrame:
    """One row: ``mu``, the mean training rating, and ``n``, the training rows."""
    return train.agg(F.avg(value).alias("mu"), F.count(F.lit(1)).alias("n"))


def _number(mean: float | None) -> float:
    return math.nan if mean is None else float(mean)


def mean_value(train: DataFrame, value: str = "rating") -> float:
    """The training mean as a number, for use as a literal in later plans; NaN without rows."""
    return _number(train.agg(F.avg(value)).first()[0])


def key_totals(train: DataFrame, key: str = "movie_id") -> DataFrame:
    """Per key: ``total``, the sum of its ratings, and ``n``.

    Scores are multiples of a half, so the sum is exact in any order, and equal
    effects stay equal however the rows are partitioned.  The global mean and
    every effect of the key follow from this table without the rows.
    """
    return train.groupBy(key).agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))


def totals_mean(totals: DataFrame) -> float:
    """The mean rating of all rows behind a totals table; NaN without rows."""
    return _number(totals.agg(F.sum("total") / F.sum("n")).first()[0])


def residual_stats(totals: DataFrame, mu: float, key: str = "movie_id") -> DataFrame:
    """Per key: ``sum_resid = sum(rating - mu)`` and ``n``."""
    return totals.select(key, (F.col("total") - F.col("n") * F.lit(mu)).alias("sum_resid"), "n")


def shrunk_mean(mu: float, lam: float = 0.0) -> Column:
    """``sum(rating - mu) / (n + lam)`` over a totals table.

    Without a penalty it is taken as the mean less ``mu``, so keys with equal
    means have equal effects whatever their counts.
    """
    if not lam:
        return F.col("total") / F.col("n") - F.lit(mu)
    return (F.col("total") - F.col("n") * F.lit(mu)) / (F.col("n") + F.lit(float(lam)))


def movie_effect(totals: DataFrame, mu: float, lam: float = 0.0) -> DataFrame:
    """Per movie: ``sum(rating - mu) / (n + lam)`` as ``b_item``, and ``n``."""
    return totals.select("movie_id", shrunk_mean(mu, lam).alias("b_item"), "n")


def group_effect(df: DataFrame, key: str, residual: Column, name: str, lam: float = 0.0) -> DataFrame:
    """Per key: ``sum(residual) / (n + lam)`` as ``name``, and ``n``."""
    return df.groupBy(key).agg(
        (F.sum(residual) / (F.count(F.lit(1)) + F.lit(float(lam)))).alias(name),
        F.count(F.lit(1)).alias("n"),
    )


def attach(df: DataFrame, effect: DataFrame, key: str, name: str) -> DataFrame:
    """Left-join one effect column onto rows by its key."""
    return lookup(df, effect.select(key, name), key, "left")


def residual(mu: float, *effects: str) -> Column:
    """``rating - mu - effect_1 - ...``; null when any effect is missing."""
    r = F.col("rating") - F.lit(mu)
    for e in effects:
        r = r - F.col(e)
    return r


def user_effect(train: DataFrame, mu: float, b_item: DataFrame, lam: float = 0.0) -> DataFrame:
    """Per user: ``sum(rating - mu - b_item) / (n + lam)`` as ``b_user``, and ``n``."""
    rows = attach(train, b_item, "movie_id", "b_item")
    return group_effect(rows, "user_id", residual(mu, "b_item"), "b_user", lam)


def movie_age_effect(train: DataFrame, mu: float, b_item: DataFrame, b_user: DataFrame) -> DataFrame:
    """Per movie age (null as one group): mean of ``rating - mu - b_item - b_user``."""
    rows = lookup(train, b_item.select("movie_id", "b_item", "n"), "movie_id", counts="n")
    rows = lookup(rows, b_user.select("user_id", "b_user", "n"), "user_id", counts="n")
    return group_effect(rows, "item_age", residual(mu, "b_item", "b_user"), "b_age")


def null_safe_attach(df: DataFrame, effect: DataFrame, key: str, name: str) -> DataFrame:
    """Attach an effect whose key may be null, null matching the null group.

    Such effects are keyed by movie age or tenure in years, whose number of
    values is bounded by the calendar, not by the data, so they are broadcast
    and matched with null-safe equality.
    """
    e = F.broadcast(effect.select(F.col(key).alias("_k"), F.col(name)))
    return df.join(e, df[key].eqNullSafe(e["_k"]), "left").drop("_k")


def trim_effect(effect: DataFrame, key: str, below: float) -> DataFrame:
    """Rows with a non-null key below ``below``: the thinly supported end dropped."""
    return effect.filter(F.col(key).isNotNull() & (F.col(key) < below))


def label_effect(
    scored: DataFrame, key: str = "user_id", genres: str = "genres", prediction: str = "prediction"
) -> DataFrame:
    """Per ``key`` and single genre label: mean of ``rating - prediction`` and ``n``.

    Each scored row counts once for every distinct label of its genres
    string (:func:`starlog.functions.genre_labels`); rows with a null genres
    string or no label fall in the null label, and unscored rows are left
    out.  The aggregate is partial before the shuffle, so a key with a large
    share of the rows is spread over many tasks.
    """
    labels = genre_labels(genres)
    rows = scored.filter(F.col(prediction).isNotNull()).select(
        key,
        (F.col("rating") - F.col(prediction)).alias("_r"),
        F.explode_outer(F.when(F.size(labels) > 0, labels)).alias("genre"),
    )
    return rows.groupBy(key, "genre").agg(
        F.avg("_r").alias("b_label"), F.count(F.lit(1)).alias("n")
    )
