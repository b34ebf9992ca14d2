"""Joint effects against a dense solution, components of taste against a dense decomposition."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from starlog.operators.joins import laid_by_user
from starlog.operators.least_squares import joint_effects
from starlog.plans import jobs
from starlog.plans.base import RatingData

CELLS = "user_id long, movie_id long, d double"
ROWS = "user_id long, movie_id long, residual double"


def dense_effects(rows: pd.DataFrame, lam: float) -> tuple[pd.Series, pd.Series]:
    movie, movies = pd.factorize(rows.movie_id, sort=True)
    user, users = pd.factorize(rows.user_id, sort=True)
    design = np.zeros((len(rows), len(movies) + len(users)))
    design[np.arange(len(rows)), movie] = 1
    design[np.arange(len(rows)), len(movies) + user] = 1
    both = np.linalg.solve(design.T @ design + lam * np.eye(design.shape[1]), design.T @ rows.residual.to_numpy())
    return pd.Series(both[: len(movies)], movies), pd.Series(both[len(movies) :], users)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_effects_fitted_together_are_the_minimum(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = jobs.least_squares_effects(spark, data).toPandas()
    train = RatingData(spark, data).clean().select("user_id", "movie_id", "rating").toPandas()
    b_item, b_user = dense_effects(train.assign(residual=train.rating - train.rating.mean()), 2.2)
    for side, key, expected in (("movie", "movie_id", b_item), ("user", "user_id", b_user)):
        mine = got[got.side == side].set_index("id").sort_index()
        assert list(mine.index) == list(expected.index)
        assert (mine.n == train.groupby(key).size()).all()
        assert np.abs(mine.effect - expected).max() < 1e-6


def test_joint_effects_of_repeated_rows_and_of_none(spark):
    rows = [(1, 1 << 40, 1.0), (1, 1 << 40, 0.5), (1, 7, -1.0), (2, 7, 0.0), (3, 8, 2.0)]
    movies, users = joint_effects(spark.createDataFrame(rows, ROWS), 0.01)
    b_item, b_user = dense_effects(pd.DataFrame(rows, columns=["user_id", "movie_id", "residual"]), 0.01)
    assert {r.movie_id: r.b_item for r in movies.collect()} == pytest.approx(b_item.to_dict(), abs=1e-6)
    assert {r.user_id: r.b_user for r in users.collect()} == pytest.approx(b_user.to_dict(), abs=1e-6)
    assert [t.count() for t in joint_effects(spark.createDataFrame([], ROWS), 1.0)] == [0, 0]
    with pytest.raises(ValueError):
        joint_effects(movies, 0.0)


def assert_components(got: pd.DataFrame, cells: pd.DataFrame, k: int) -> None:
    """Orthonormal weights, each with nearly the most variance that the earlier ones leave."""
    grid = cells.pivot(index="user_id", columns="movie_id", values="d").fillna(0)
    centred = (grid - grid.mean()).to_numpy()
    weights = got.pivot(index="component", columns="movie_id", values="weight")[grid.columns].to_numpy()
    total = (centred**2).sum()
    assert len(weights) == min(k, np.linalg.matrix_rank(centred, tol=1e-6))
    assert np.allclose(weights @ weights.T, np.eye(len(weights)), atol=1e-6)
    left = centred
    for place, own in enumerate(weights):
        most = np.linalg.svd(left, compute_uv=False)[0] ** 2
        variance = ((centred @ own) ** 2).sum()
        assert variance >= 0.999 * most
        assert got.share[got.component == place + 1].to_numpy() == pytest.approx(variance / total, rel=1e-6)
        assert own[np.abs(own).argmax()] > 0
        left = left - np.outer(left @ own, own)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_components_of_taste_capture_the_most_variance(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = jobs.taste_components(spark, data).toPandas()
    train = RatingData(spark, data).clean().select("user_id", "movie_id", "rating").toPandas()
    off = train.rating - train.rating.mean()
    off = off - off.groupby(train.movie_id).transform("mean")
    train["d"] = off - off.groupby(train.user_id).transform("mean")
    # A movie rated twice has the mean of both.
    assert_components(got, train.groupby(["user_id", "movie_id"]).d.mean().reset_index(), 5)
    titles = spark.read.parquet(f"{data}/movies.parquet").toPandas().drop_duplicates("movie_id").set_index("movie_id").title
    assert [t or None for t in got.title] == [t if isinstance(t, str) and t else None for t in titles.reindex(got.movie_id)]


def test_sums_by_user_shuffle_nothing_once_laid_out(spark):
    rows = spark.createDataFrame([(u, m, 1.0) for u in range(9) for m in range(4)], CELLS)
    laid = laid_by_user(rows, 10).sortWithinPartitions("user_id").persist()
    movies = F.broadcast(rows.select("movie_id").distinct())
    met = laid.join(movies, "movie_id").select("user_id", F.sum("d").over(Window.partitionBy("user_id")).alias("total"))
    assert {(r.user_id, r.total) for r in met.collect()} == {(u, 4.0) for u in range(9)}
    plan = met._jdf.queryExecution().executedPlan().toString()
    own = [line for line in plan.split("InMemoryRelation")[0].splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert "InMemoryRelation" in plan and not own
    laid.unpersist()
