"""Profiling and summaries of a rating table.

All of these are one or two aggregates; Spark combines them map-side, so a
key that holds a large share of the rows costs one partial row per task.
Statistics that a later step needs for every row (a range, a group count)
are scalar subqueries, evaluated once and broadcast by the planner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlog.functions import genre_labels, nearest_week
from starlog.operators.joins import lookup


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type and the table's row count."""
    fields = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(F.array(*fields)), "n_rows").select(
        "position", "column_name", "data_type", "n_rows"
    )


def count_missing(df: DataFrame) -> DataFrame:
    """Total missing cells over all columns, NaN included for floating columns."""
    terms = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(f.name)
        terms.append(F.count_if(missing))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return df.agg(total.cast("bigint").alias("n_missing"), F.count(F.lit(1)).alias("n_rows"))


def _null_as_value(c: str) -> Column:
    # Wrapping in a struct makes null a value of its own for count_distinct.
    return F.struct(F.col(c))


def distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Exact distinct counts, null counted as one value; ``{output: column}``."""
    return df.agg(
        *[F.count_distinct(_null_as_value(c)).alias(name) for name, c in columns.items()]
    )


def approx_distinct_counts(df: DataFrame, columns: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct counts, null counted as one value.

    The sketch is merged across tasks, so memory stays constant however large
    the log grows; ``rsd`` is the relative standard deviation.
    """
    exprs = []
    for name, c in columns.items():
        has_null = F.max(F.col(c).isNull().cast("int"))
        exprs.append((F.approx_count_distinct(c, rsd) + has_null).cast("bigint").alias(name))
    return df.agg(*exprs)


def activity_counts(df: DataFrame, key) -> DataFrame:
    """Number of rows per key value (null is a group of its own)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def mean_rating_by(df: DataFrame, key, value: str = "rating") -> DataFrame:
    """Per key: ``n`` and ``mean_rating``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_rating")
    )


def filter_by_support(groups: DataFrame, min_n: int, n_col: str = "n", strict: bool = False) -> DataFrame:
    """Keep groups with at least ``min_n`` rows (more than, when ``strict``)."""
    c = F.col(n_col)
    return groups.filter(c > min_n if strict else c >= min_n)


def gate_by_group_count(groups: DataFrame, min_groups: int = 100) -> DataFrame:
    """All rows when ``groups`` has at least ``min_groups`` rows, otherwise none.

    The groups are counted once, up front, so the plan that follows holds a
    constant instead of a subquery.  That count is a pass of its own, so pass
    a saved table when ``groups`` is expensive to compute.
    """
    return groups if groups.count() >= min_groups else groups.filter(F.lit(False))


def _bin_columns(x: Column, w: Column) -> tuple[Column, Column]:
    b = F.ceil(x / w - 0.5).cast("bigint")
    return b, b * w


def histogram_by_width(
    df: DataFrame, col: str, width: float, limits: tuple[float, float] | None = None
) -> DataFrame:
    """Counts per bin of fixed width, bins closed on the right and centred on
    multiples of the width: ``bin = ceil(x / w - 0.5)``.  Values outside
    ``limits`` are dropped first.  Only non-empty bins are returned.
    """
    x = F.col(col).cast("double")
    src = df.filter(F.col(col).isNotNull())
    if limits is not None:
        src = src.filter(x.between(limits[0], limits[1]))
    b, center = _bin_columns(x, F.lit(float(width)))
    return (
        src.select(b.alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("bin", (F.col("bin") * F.lit(float(width))).alias("center"), "n")
    )


def histogram_by_bins(
    df: DataFrame, col: str, bins: int, limits: tuple[float, float] | None = None
) -> DataFrame:
    """As :func:`histogram_by_width`, with ``w = (hi - lo) / (bins - 1)``.

    ``lo`` and ``hi`` are the limits if given, else the range of the values;
    a constant or empty column uses ``w = 0.1``.  Without limits the range is
    a pass of its own, so pass a saved table when ``df`` is expensive.
    """
    x = F.col(col).cast("double")
    src = df.filter(F.col(col).isNotNull())
    if limits is not None:
        src = src.filter(x.between(limits[0], limits[1]))
        w = F.lit((float(limits[1]) - float(limits[0])) / (bins - 1))
    else:
        # One aggregate gives the range; the width then enters the plan as a constant.
        rng = src.agg(F.max(x) - F.min(x)).first()[0]
        w = F.lit(float(rng) / (bins - 1) if rng else 0.1)
    b, center = _bin_columns(x, w)
    return (
        src.select(b.alias("bin"), w.alias("_w"))
        .groupBy("bin")
        .agg(F.first("_w").alias("_w"), F.count(F.lit(1)).alias("n"))
        .select("bin", (F.col("bin") * F.col("_w")).alias("center"), "n")
    )


def group_size_summary(sizes: DataFrame, n_col: str = "n") -> DataFrame:
    """Mean, exact median (midpoint of the two middle values), min and max of sizes."""
    return sizes.agg(
        F.avg(n_col).alias("mean_n"),
        F.median(n_col).cast("double").alias("median_n"),
        F.min(n_col).cast("bigint").alias("min_n"),
        F.max(n_col).cast("bigint").alias("max_n"),
    )


def mean_with_error_band(df: DataFrame, key: str, value: str = "rating") -> DataFrame:
    """Per group: n, mean, ``se = sd / sqrt(n)`` (null for one row) and mean ± 2 se."""
    g = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean_rating"),
        F.stddev_samp(value).alias("_sd"),
    )
    se = F.col("_sd") / F.sqrt("n")
    return g.select(
        key,
        "n",
        "mean_rating",
        se.alias("se"),
        (F.col("mean_rating") - 2 * se).alias("lower"),
        (F.col("mean_rating") + 2 * se).alias("upper"),
    )


def rank_by_mean(groups: DataFrame, key: str, mean_col: str = "mean_rating") -> DataFrame:
    """Add ``rank``: 1 for the lowest mean, ties by key with null first.

    Runs over an already aggregated, support-filtered table of groups, whose
    size is bounded by the number of categories, not by the number of rows.
    """
    w = Window.orderBy(F.col(mean_col).asc(), F.col(key).asc_nulls_first())
    return groups.withColumn("rank", F.row_number().over(w))


def weekly_trend(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Mean rating per nearest Sunday 00:00 UTC."""
    return mean_rating_by(df.withColumn("week", nearest_week(ts)), "week").select(
        "week", "n", "mean_rating"
    )


def activity_quantiles(
    sizes: DataFrame, n_col: str, probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of a size column, one row per probability.

    ``percentile_approx`` keeps a mergeable sketch whose rank error is about
    ``1 / accuracy`` of the count, and always returns an observed value.
    """
    probs = [float(p) for p in probs]
    q = F.percentile_approx(n_col, probs, accuracy)
    return sizes.agg(q.alias("_v")).select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in probs]).alias("q"),
                F.col("_v").alias("value"),
            )
        )
    ).select("q", F.col("value").cast("bigint").alias("value"))


def label_activity(ratings: DataFrame, movies: DataFrame, genres: str = "genres") -> DataFrame:
    """Per single genre label: ratings ``n``, movies ``n_movies`` and ``mean_rating``.

    Ratings are first summed per movie, so a movie holding a large share of
    the log adds one partial row per task, and only the per-movie table is
    joined to the catalogue and split into labels (:func:`genre_labels`).  A
    movie counts once per distinct label.  Ratings of movies with a null
    genres string, no catalogue row or no non-empty label fall in the null
    label.  Every rating is a multiple of a half, so the sums are exact and
    the means do not depend on the order rows are added in.
    """
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_total")
    )
    catalogued = lookup(per_movie, movies.select("movie_id", genres), "movie_id")
    labels = genre_labels(genres)
    one_each = F.when(F.size(labels) > 0, labels)
    split = catalogued.select("_n", "_total", F.explode_outer(one_each).alias("genre"))
    return split.groupBy("genre").agg(
        F.sum("_n").alias("n"),
        F.count(F.lit(1)).alias("n_movies"),
        (F.sum("_total") / F.sum("_n")).alias("mean_rating"),
    )
