"""The validation jobs' errors, rebuilt in pandas from the split each run wrote."""

from __future__ import annotations

import glob

import numpy as np
import pytest

import test_model_brute as brute
from starlog.plans import jobs
from starlog.session import OUTPUT_CONF


@pytest.fixture()
def tables_dir(spark, scratch_dir):
    before = spark.conf.get(OUTPUT_CONF)
    spark.conf.set(OUTPUT_CONF, scratch_dir)
    yield scratch_dir
    spark.conf.set(OUTPUT_CONF, before)


def _predictions(spark, data_dir, tables_dir, lam, monkeypatch):
    """Split rows with both models' predictions, and the fitted effects."""
    monkeypatch.setattr(brute, "LAM", lam)
    [path] = glob.glob(f"{tables_dir}/*/*/split")
    movies = spark.read.parquet(f"{data_dir}/movies.parquet").toPandas()
    rows = spark.read.parquet(path).toPandas().merge(movies, on="movie_id", how="left")
    first = rows[rows["split"] != "validation"].groupby("user_id")["ts"].min()
    rows["item_age"] = brute._year_month(rows["ts"])[0] - brute._release_year(rows["title"])
    rows["tenure"] = brute._tenure(rows["ts"], rows["user_id"].map(first))
    train = rows[rows["split"] == "train"]
    fit = brute._ladder(train)
    t = brute._terms(rows, fit)
    age = rows["item_age"].fillna(-(10**9))
    start = fit["mu"] + t["b_shr"] + t["b_user"]
    left = train["rating"] - (start + t["b_age"])[train.index] - train["tenure"].map(fit["b_ten"])
    genre = rows["genres"].fillna("\0").map(left.groupby(train["genres"].fillna("\0")).mean())
    rows["coded"] = start + t["b_age"] + t["b_ten_smooth"] + t["b_last"]
    rows["stated"] = start + t["b_age_smooth"].where(rows["item_age"].notna(), age.map(fit["b_age"])) + t["b_ten_smooth"] + genre
    return rows


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_errors_for_a_given_penalty(spark, request, tables_dir, monkeypatch, folder):
    data_dir = request.getfixturevalue(folder)
    got = jobs.validate_given_penalty(spark, data_dir, lam=3.5).toPandas()
    rows = _predictions(spark, data_dir, tables_dir, 3.5, monkeypatch)
    assert sorted(zip(got["split"], got["model"])) == [(s, m) for s in ("test", "validation") for m in ("coded", "stated")]
    for r in got.itertuples():
        part = rows[rows["split"] == r.split]
        assert (r.lam, r.n, r.n_unscored) == (3.5, len(part), part[r.model].isna().sum()) and r.n > 0
        assert np.isclose(r.rmse_scored, np.sqrt(((part[r.model] - part["rating"]) ** 2).mean()), rtol=1e-9)
        assert np.isnan(r.rmse) if r.n_unscored else r.rmse == r.rmse_scored


def test_error_with_the_tuned_penalty(spark, sf0001, tables_dir, monkeypatch):
    r = jobs.validate_final_model(spark, sf0001).first()
    rows = _predictions(spark, sf0001, tables_dir, r["lam"], monkeypatch)
    part = rows[rows["split"] == "validation"]
    assert (r["n_validation"], r["n_unscored"]) == (len(part), part["coded"].isna().sum())
    assert np.isclose(r["rmse_scored"], np.sqrt(((part["coded"] - part["rating"]) ** 2).mean()), rtol=1e-9)
