"""How far the values of new rows have moved away from those of old ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlog.session import cut_lineage


def _counted(rows: DataFrame, features: Mapping[str, Column], name: str) -> DataFrame:
    values = F.array(*[F.struct(F.lit(f).alias("feature"), c.cast("string").alias("value")) for f, c in features.items()])
    return rows.select(F.inline(values)).groupBy("feature", "value").agg(F.count("*").alias(name))


def value_drift(old: DataFrame, new: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Compare how often each value of each feature occurs in ``old`` and in ``new`` rows.

    Returns per feature and value on either side (null as one value): ``n_log``
    and ``n_new``, their shares of all rows, ``z``, the new share's departure in
    standard errors (null where the old share is 0 or 1), and the feature's
    ``distance``, half the sum of all departures.  If a side has no rows, its
    share, ``z`` and ``distance`` are null.
    """
    both = _counted(old, features, "n_log").unionByName(_counted(new, features, "n_new"), allowMissingColumns=True)
    both = both.groupBy("feature", "value").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_log", "n_new")])
    both = cut_lineage(both)
    # Every row has one value of each feature, so a feature's counts add up to all rows.
    totals = both.groupBy("feature").agg(F.sum("n_log").alias("log"), F.sum("n_new").alias("new"))
    shares = both.join(F.broadcast(totals), "feature")  # one row per feature
    share = lambda n, total: (F.col(n) / F.nullif(F.col(total), F.lit(0))).alias(f"share_{total}")
    shares = shares.select("feature", "value", "n_log", "n_new", "new", share("n_log", "log"), share("n_new", "new"))
    moved = F.col("share_new") - F.col("share_log")
    distance = shares.groupBy("feature").agg((F.sum(F.abs(moved)) / 2).alias("distance"))
    spread = F.sqrt(F.col("share_log") * (1 - F.col("share_log")) / F.nullif(F.col("new"), F.lit(0)))
    shares = shares.withColumn("z", moved / F.nullif(spread, F.lit(0.0))).join(F.broadcast(distance), "feature")
    return shares.select("feature", "value", "n_log", "n_new", "share_log", "share_new", "z", "distance")
