"""How a model fitted on the past scores later years.

Every year but the first is a cutoff: the movie and user effects are fitted on
all earlier ratings and score the ratings from that year on.  A rating meets its
movie's sums per year, and then the other ratings of its user in the order of
their years, so that one pass fits and scores all cutoffs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.operators.joins import by_user
from starlog.session import cut_lineage

# Ratings times cutoffs that a task holds at once.
_CELLS_PER_CHUNK = 200_000


def _past_errors(years: Sequence[int], mu: np.ndarray, lam: float):
    """The per-partition pass of the backtest (for ``mapInArrow``).

    Rows lie by user and year, so when a rating is scored for a cutoff, all
    ratings behind that cutoff's user effect have been read: only the sums of
    the last user are carried on, however many ratings that user has.  Emits
    per year and cutoff the ratings, those that can be scored and their squared errors.
    """
    first = np.array(years)
    cutoffs = np.arange(1, len(years))

    def run(batches):
        n, scored, sse = np.zeros(len(years)), np.zeros((len(years), len(cutoffs))), np.zeros((len(years), len(cutoffs)))
        last, carried = None, (0.0, 0.0)
        step = max(1, _CELLS_PER_CHUNK // len(cutoffs))
        for part in (batch.slice(lo, step) for batch in batches for lo in range(0, batch.num_rows, step)):
            user = part["user_id"].to_numpy(zero_copy_only=False)
            rating = part["rating"].to_numpy(zero_copy_only=False)[:, None]
            year = np.searchsorted(first, part["year"].to_numpy(zero_copy_only=False))
            # Sums of the movie's ratings before each cutoff.
            total, count = (np.cumsum(part[c].flatten().to_numpy().reshape(len(user), -1)[:, :-1], axis=1) for c in ("total", "n"))
            starts = np.flatnonzero(np.r_[True, user[1:] != user[:-1]])
            group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(user)]))
            past = (year[:, None] < cutoffs) & (count > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                left = np.add.reduceat(np.where(past, rating - total / count, 0.0), starts, axis=0)
                behind = np.add.reduceat(past.astype(float), starts, axis=0)
                if user[0] == last:
                    left[0] += carried[0]
                    behind[0] += carried[1]
                last, carried = user[-1], (left[-1], behind[-1])
                error = rating - mu - (total - count * mu) / (count + lam) - (left / behind)[group]
            known = (year[:, None] >= cutoffs) & (count > 0) & (behind[group] > 0)
            of_year = (np.arange(len(years))[:, None] == year).astype(float)
            n += of_year.sum(axis=1)
            scored += of_year @ known
            sse += of_year @ np.where(known, error * error, 0.0)
        at, cutoff = np.nonzero(np.arange(len(years))[:, None] >= cutoffs)
        columns = {"cutoff": first[1:][cutoff], "year": first[at], "n": n[at].astype("int64"), "scored": scored[at, cutoff].astype("int64"), "sse": sse[at, cutoff]}
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if k < 2 else None) for k, c in enumerate(columns.values())], names=list(columns))

    return run


def yearly_backtest(ratings: DataFrame, lam: float) -> DataFrame:
    """Per cutoff and later year: ``n``, ``n_cold`` and ``rmse``.

    ``ratings`` holds ``user_id, movie_id, rating, year``.  ``n_cold`` counts
    ratings whose user or movie has none before the cutoff; ``rmse`` is taken
    over the others and is null if there are none.
    """
    totals = cut_lineage(ratings.groupBy("movie_id", "year").agg(F.sum("rating").alias("total"), F.count("*").alias("n")))
    per_year = totals.groupBy("year").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("year").collect()  # bounded by the calendar
    years = [r["year"] for r in per_year]
    if len(years) < 2:
        return ratings.sparkSession.createDataFrame([], "cutoff int, year int, n bigint, n_cold bigint, rmse double")
    mu = np.cumsum([r["total"] for r in per_year])[:-1] / np.cumsum([r["n"] for r in per_year])[:-1]

    found = F.map_from_entries(F.collect_list(F.struct("year", F.struct("total", F.col("n").cast("double").alias("n")))))
    movies = totals.groupBy("movie_id").agg(found.alias("found"), F.sum("n").alias("_rows"))
    every = F.array(*map(F.lit, years)).cast("array<int>")

    def by_year(name: str):
        return F.transform(every, lambda y: F.coalesce(F.try_element_at("found", y)[name], F.lit(0.0))).alias(name)

    movies = cut_lineage(movies.select("movie_id", by_year("total"), by_year("n"), "_rows"))
    rows = by_user(ratings.select("user_id", "movie_id", "rating", "year"), movies, counts="_rows").sortWithinPartitions("user_id", "year")
    # A rating without a movie has no earlier ones.
    sums = [F.coalesce(name, F.array_repeat(F.lit(0.0), len(years))).alias(name) for name in ("total", "n")]
    parts = rows.select("user_id", "rating", "year", *sums).mapInArrow(_past_errors(years, mu, lam), "cutoff int, year int, n bigint, scored bigint, sse double")
    n, scored = F.sum("n"), F.sum("scored")
    rmse = F.when(scored > 0, F.sqrt(F.sum("sse") / scored))
    return parts.groupBy("cutoff", "year").agg(n.alias("n"), (n - scored).alias("n_cold"), rmse.alias("rmse"))
