"""Jobs that fit a model on a rating log without rows."""

from __future__ import annotations

import pytest

from starlog.plans import jobs


@pytest.fixture(scope="module")
def empty_log(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-log"))
    for name in ("ratings", "movies", "rating_lines", "movie_lines"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.limit(0) if name == "ratings" else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", ["movie_effect", "least_squares_effects", "latent_factor_model", "taste_components", "retraining_backtest"])
def test_no_effects_without_ratings(spark, empty_log, name):
    assert getattr(jobs, name)(spark, empty_log).count() == 0


def test_nothing_is_predicted_or_validated_without_ratings(spark, empty_log):
    assert jobs.best_joint_penalty(spark, empty_log).first().asDict() | {"n": 0, "n_unscored": 0} == {"lam": 2.2, "mean_rmse": None, "n": 0, "n_unscored": 0, "rmse": None, "rmse_scored": None}
    row = jobs.validate_final_model(spark, empty_log).first()
    assert (row["lam"], row["n_validation"], row["rmse"]) == (2.2, 0, None)
