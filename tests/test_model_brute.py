"""The final model and the ladder, rebuilt row by row in pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from starlog.plans import jobs
from test_small_cases import brute_loess

LAM = 2.2


def _release_year(titles: pd.Series) -> pd.Series:
    return pd.to_numeric(titles.str.extract(r"\((\d{4})\)", expand=False), errors="coerce")


def _year_month(ts: pd.Series) -> tuple[pd.Series, pd.Series]:
    t = pd.to_datetime(ts, unit="s", utc=True)
    return t.dt.year, t.dt.month


def _tenure(ts: pd.Series, first_ts: pd.Series) -> pd.Series:
    y, m = _year_month(ts)
    y0, m0 = _year_month(first_ts)
    return np.ceil((12 * (y - y0) + (m - m0)) / 12)


def _ladder(train: pd.DataFrame) -> dict:
    mu = train["rating"].mean()
    g = train.groupby("movie_id")["rating"]
    b_raw = (g.sum() - g.size() * mu) / g.size()
    b_shr = (g.sum() - g.size() * mu) / (g.size() + LAM)
    r = train["rating"] - mu - train["movie_id"].map(b_raw)
    b_user = r.groupby(train["user_id"]).mean()
    r_shr = train["rating"] - mu - train["movie_id"].map(b_shr)
    b_user_shr = r_shr.groupby(train["user_id"]).sum() / (r_shr.groupby(train["user_id"]).size() + LAM)
    age_key = train["item_age"].fillna(-10**9)
    r3 = r_shr - train["user_id"].map(b_user)
    b_age = r3.groupby(age_key).mean()
    r4 = r3 - age_key.map(b_age)
    b_ten = r4.groupby(train["tenure"]).mean()
    r5 = r4 - train["tenure"].map(b_ten)
    b_last = r5.groupby(train["user_id"]).mean()
    ages = b_age[(b_age.index > -10**9) & (b_age.index < 87)]
    return dict(mu=mu, b_raw=b_raw, b_shr=b_shr, b_user=b_user, b_user_shr=b_user_shr, b_age=b_age,
                b_ten=b_ten, b_last=b_last, ages=ages)


def _smooth(series: pd.Series, at: pd.Series, span: float) -> pd.Series:
    px, py = series.index.to_numpy(float), series.to_numpy(float)
    vals = {x: brute_loess(px, py, float(x), span) for x in at.dropna().unique()}
    return at.map(vals)


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model_case(spark, data_dir):
    train = jobs.rating_features(spark, data_dir).toPandas()
    new = jobs.ingest_rating_lines(spark, data_dir).toPandas()
    movies = spark.read.parquet(f"{data_dir}/movies.parquet").toPandas()
    fit = _ladder(train)
    first = train.groupby("user_id")["ts"].min()
    new = new.merge(movies[["movie_id", "title"]], on="movie_id", how="left")
    y, _ = _year_month(new["ts"])
    new["item_age"] = y - _release_year(new["title"])
    new["tenure"] = _tenure(new["ts"], new["user_id"].map(first))
    return new, fit


def _terms(new: pd.DataFrame, fit: dict) -> dict:
    age_key = new["item_age"].fillna(-10**9)
    return dict(
        b_raw=new["movie_id"].map(fit["b_raw"]),
        b_shr=new["movie_id"].map(fit["b_shr"]),
        b_user=new["user_id"].map(fit["b_user"]),
        b_user_shr=new["user_id"].map(fit["b_user_shr"]),
        b_age=age_key.map(fit["b_age"]),
        b_age_smooth=_smooth(fit["ages"], new["item_age"], 0.2),
        b_ten_smooth=_smooth(fit["b_ten"], new["tenure"], 0.5),
        b_last=new["user_id"].map(fit["b_last"]),
    )


def test_predictions_equal_a_pandas_rebuild(spark, data_dir, model_case):
    new, fit = model_case
    t = _terms(new, fit)
    want = fit["mu"] + t["b_shr"] + t["b_user"] + t["b_age"] + t["b_ten_smooth"] + t["b_last"]
    got = jobs.predict_ratings(spark, data_dir).toPandas().set_index("line_no")["prediction"]
    want.index = new["line_no"]
    assert got.isna().sum() == want.isna().sum()
    both = pd.concat([got.rename("got"), want.rename("want")], axis=1).dropna()
    assert np.allclose(both["got"], both["want"], rtol=1e-9, atol=1e-9)


def test_model_ladder_errors_equal_a_pandas_rebuild(spark, data_dir, model_case):
    new, fit = model_case
    t, mu = _terms(new, fit), fit["mu"]
    m4 = mu + t["b_shr"] + t["b_user"]
    m6 = m4 + t["b_age"] + t["b_ten_smooth"]
    preds = {
        "m0": pd.Series(mu, index=new.index),
        "m1": mu + t["b_raw"],
        "m2": mu + t["b_raw"] + t["b_user"],
        "m3": mu + t["b_shr"],
        "m4": m4,
        "m4_joint": mu + t["b_shr"] + t["b_user_shr"],
        "m5": m4 + t["b_age_smooth"],
        "m6": m6,
        "m7": m6 + t["b_last"],
    }
    got = jobs.compare_models(spark, data_dir).toPandas().set_index("model")
    assert set(got.index) == set(preds)
    for model, p in preds.items():
        err = (p - new["rating"]) ** 2
        assert got.loc[model, "n_unscored"] == p.isna().sum(), model
        assert got.loc[model, "rmse_scored"] == pytest.approx(math.sqrt(err.dropna().mean()), rel=1e-9), model
        if p.isna().any():
            assert pd.isna(got.loc[model, "rmse"]), model
        else:
            assert got.loc[model, "rmse"] == pytest.approx(math.sqrt(err.mean()), rel=1e-9), model


@pytest.fixture(scope="module")
def train_case(spark, data_dir):
    """Training rows with the final model's prediction, rebuilt in pandas."""
    train = jobs.rating_features(spark, data_dir).toPandas()
    fit = _ladder(train)
    t = _terms(train, fit)
    train["want"] = fit["mu"] + t["b_shr"] + t["b_user"] + t["b_age"] + t["b_ten_smooth"] + t["b_last"]
    return train


def _labels(genres) -> list:
    if genres is None or (isinstance(genres, float) and math.isnan(genres)):
        return [None]
    out = []
    for piece in genres.split("|"):
        label = piece.strip(" ").lower()
        if label and label not in out:
            out.append(label)
    return out or [None]


def test_drift_by_year_equals_a_pandas_rebuild(spark, data_dir, train_case):
    t = train_case
    t["year"] = pd.to_datetime(t["ts"], unit="s", utc=True).dt.year
    t["resid"] = t["rating"] - t["want"]
    got = jobs.rating_drift_by_year(spark, data_dir).toPandas().set_index("year")
    assert sorted(got.index) == sorted(t["year"].unique())
    for year, g in t.groupby("year"):
        row = got.loc[year]
        assert row["n"] == len(g) and row["n_unscored"] == g["want"].isna().sum()
        r = g["resid"].dropna()
        assert row["mean_residual"] == pytest.approx(r.mean(), rel=1e-9, abs=1e-12)
        assert row["rmse"] == pytest.approx(math.sqrt((r**2).mean()), rel=1e-9)


def test_user_genre_effect_equals_a_pandas_rebuild(spark, data_dir, train_case):
    t = train_case[train_case["want"].notna()].copy()
    t["resid"] = t["rating"] - t["want"]
    t["genre"] = t["genres"].map(_labels)
    long = t[["user_id", "genre", "resid"]].explode("genre")
    long["genre"] = long["genre"].fillna("<null>")
    want = long.groupby(["user_id", "genre"])["resid"].agg(["mean", "size"])
    got = jobs.user_genre_effect(spark, data_dir).toPandas()
    got["genre"] = got["genre"].fillna("<null>")
    got = got.set_index(["user_id", "genre"]).sort_index()
    assert len(got) == len(want)
    both = got.join(want, how="inner")
    assert len(both) == len(want)
    assert (both["n"] == both["size"]).all()
    assert np.allclose(both["b_user_genre"], both["mean"], rtol=1e-9, atol=1e-9)
