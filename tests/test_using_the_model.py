"""Recommendations, retraining and the yearly backtest, rebuilt in pandas."""

from __future__ import annotations

import glob

import numpy as np
import pandas as pd
import pytest

import test_model_brute as brute
from starlog.operators.backtest import yearly_backtest
from starlog.plans import jobs
from starlog.session import OUTPUT_CONF, checkpoint_dir, cut_lineage, frees_tables


def _featured(log: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
    rows = log.merge(movies, on="movie_id", how="left")
    rows["item_age"] = brute._year_month(rows["ts"])[0] - brute._release_year(rows["title"])
    rows["tenure"] = brute._tenure(rows["ts"], rows.groupby("user_id")["ts"].transform("min"))
    return rows


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_recommendations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = jobs.recommend_movies(spark, data_dir).toPandas()
    log = jobs.clean_ratings(spark, data_dir).toPandas()
    movies = spark.read.parquet(f"{data_dir}/movies.parquet").toPandas()
    train = _featured(log, movies)
    fit, now = brute._ladder(train), train["ts"].max()
    movies = movies[movies["movie_id"].isin(train["movie_id"])].copy()
    age = brute._year_month(pd.Series([now]))[0][0] - brute._release_year(movies["title"])
    movies["score"] = movies["movie_id"].map(fit["b_shr"]) + age.fillna(-(10**9)).map(fit["b_age"])
    movies = movies.dropna(subset="score").assign(rounded=lambda m: m["score"].round(9)).sort_values(["rounded", "movie_id"], ascending=[False, True])
    first, seen = train.groupby("user_id")["ts"].min(), train.groupby("user_id")["movie_id"].agg(set)
    tenure = brute._tenure(pd.Series(now, first.index), first)
    user = fit["mu"] + fit["b_user"] + brute._smooth(fit["b_ten"], tenure, 0.5) + fit["b_last"]
    ids, scores = movies["movie_id"].to_numpy(), movies["score"].to_numpy()
    assert set(got["user_id"]) == set(first.index)
    for u, rows in got.sort_values("pos").groupby("user_id"):
        left = [k for k in range(len(ids)) if ids[k] not in seen[u]][:10]
        assert rows["pos"].tolist() == list(range(1, len(left) + 1))
        assert rows["movie_id"].tolist() == ids[left].tolist()
        assert np.allclose(rows["prediction"], scores[left] + user[u], atol=1e-8)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_places_of_hidden_movies(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = jobs.validate_recommendations(spark, data_dir).toPandas()
    log = jobs.clean_ratings(spark, data_dir).toPandas()
    movies = spark.read.parquet(f"{data_dir}/movies.parquet").toPandas()
    last = log.sort_values(["ts", "movie_id", "rating"]).groupby("user_id").tail(1).set_index("user_id")
    last = last[log.groupby("user_id")["movie_id"].nunique().loc[last.index] > 1]
    train = log[log["movie_id"] != log["user_id"].map(last["movie_id"])]
    train = _featured(train, movies)
    fit, seen, n = brute._ladder(train), train.groupby("user_id")["movie_id"].agg(set), train.groupby("movie_id").size()
    movies = movies[movies["movie_id"].isin(n.index)]
    orders, rows = {}, []
    for user, held in last.iterrows():
        year = brute._year_month(pd.Series([held["ts"]]))[0][0]
        if year not in orders:
            age = (year - brute._release_year(movies["title"])).fillna(-(10**9)).map(fit["b_age"])
            all_ = movies.assign(model=(movies["movie_id"].map(fit["b_shr"]) + age).round(9), popular=movies["movie_id"].map(n)).dropna(subset="model")
            orders[year] = {r: all_.sort_values([r, "movie_id"], ascending=[False, True])["movie_id"].tolist() for r in ("model", "popular")}
        for ranker, order in orders[year].items():
            left = [m for m in order if m not in seen[user]]
            rows.append((ranker, held["rating"], left.index(held["movie_id"]) + 1 if held["movie_id"] in left else None))
    places = pd.DataFrame(rows, columns=["ranker", "rating", "place"]).astype({"place": float}).groupby(["ranker", "rating"])["place"]
    want = pd.DataFrame({"n": places.size(), "n_unranked": places.size() - places.count(), "hits": places.agg(lambda p: (p <= 10).sum()), "mean_place": places.mean()})
    got = got.set_index(["ranker", "rating"]).sort_index()
    assert got.index.equals(want.index) and (got[["n", "n_unranked"]] == want[["n", "n_unranked"]]).all(axis=None)
    assert (got["hits"] == want["hits"]).all() and np.allclose(got["mean_place"], want["mean_place"], equal_nan=True)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_yearly_backtest(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = jobs.retraining_backtest(spark, data_dir).toPandas().set_index(["cutoff", "year"]).sort_index()
    log = jobs.clean_ratings(spark, data_dir).toPandas()
    log["year"] = brute._year_month(log["ts"])[0]
    expected = {}
    for cutoff in sorted(log["year"].unique())[1:]:
        past, rest = log[log["year"] < cutoff], log[log["year"] >= cutoff]
        off = past["rating"] - past["rating"].mean()
        movie = off.groupby(past["movie_id"])
        user = (off - past["movie_id"].map(movie.mean())).groupby(past["user_id"]).mean()
        error = rest["rating"] - past["rating"].mean() - rest["movie_id"].map(movie.sum() / (movie.size() + 2.2)) - rest["user_id"].map(user)
        for year, e in error.groupby(rest["year"]):
            expected[cutoff, year] = (len(e), e.isna().sum(), np.sqrt((e**2).mean()))
    assert set(got.index) == set(expected)
    want = np.array([expected[k] for k in got.index])
    assert np.allclose(got.to_numpy(float), want, equal_nan=True)


def test_backtest_of_no_ratings(spark):
    assert yearly_backtest(spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double, year int"), 2.2).count() == 0


def test_backtest_reads_users_in_parts(spark, sf0001, monkeypatch):
    """Cutting a user's ratings anywhere changes nothing, and no rating is repeated for each cutoff."""
    rows = jobs.clean_ratings(spark, sf0001).selectExpr("user_id % 7 as user_id", "movie_id", "rating", "year(timestamp_seconds(ts)) as year")
    whole = yearly_backtest(rows, 2.2)
    assert "Generate" not in whole._jdf.queryExecution().toString()
    monkeypatch.setattr("starlog.operators.backtest._CELLS_PER_CHUNK", 500)
    parts = yearly_backtest(rows, 2.2).toPandas().set_index(["cutoff", "year"]).sort_index()
    assert np.allclose(parts.to_numpy(float), whole.toPandas().set_index(["cutoff", "year"]).sort_index().to_numpy(float), equal_nan=True)


def test_retraining(spark, sf0001, scratch_dir):
    before = spark.conf.get(OUTPUT_CONF)
    spark.conf.set(OUTPUT_CONF, scratch_dir)
    got = jobs.retrain_final_model(spark, sf0001).toPandas()
    spark.conf.set(OUTPUT_CONF, before)
    [out] = glob.glob(f"{scratch_dir}/retrain_final_model/*")
    log, movies = (spark.read.parquet(f"{out}/{name}").toPandas() for name in ("ratings", "movies"))
    old, new = (f(spark, sf0001).toPandas() for f in (jobs.clean_ratings, jobs.ingest_rating_lines))
    columns = ["user_id", "movie_id", "rating", "ts"]
    both = pd.concat([old[columns], new[columns]]).drop_duplicates()
    assert len(log) == len(both) == len(log.merge(both, on=columns))

    lines = jobs.ingest_movie_lines(spark, sf0001).toPandas().sort_values("line_no")
    for name in ("title", "genres"):
        want = spark.read.parquet(f"{sf0001}/movies.parquet").toPandas().set_index("movie_id")[name].to_dict()
        want = dict.fromkeys(lines["movie_id"]) | want | {m: v for m, v in zip(lines["movie_id"], lines[name]) if v}
        assert movies.set_index("movie_id")[name].to_dict() == want

    train = _featured(log, movies)
    fit = brute._ladder(train)
    assert got["term"].value_counts()["mu"] == 1 and np.isclose(got.loc[got["term"] == "mu", "value"].iloc[0], fit["mu"])
    smooth = pd.Series(fit["b_ten"].index, fit["b_ten"].index)
    terms = {"movie": ("movie_id", fit["b_shr"]), "user": ("user_id", fit["b_user"]), "age": ("item_age", fit["b_age"]), "tenure": ("tenure", fit["b_ten"]),
             "tenure_smooth": ("tenure", brute._smooth(fit["b_ten"], smooth, 0.5)), "last": ("user_id", fit["b_last"])}
    for term, (key, want) in terms.items():
        rows = got[got["term"] == term].assign(key=lambda r: r["key"].astype("float").fillna(-(10**9))).set_index("key").sort_index()
        want = want.sort_index()
        assert rows.index.tolist() == want.index.tolist()
        assert np.allclose(rows["value"], want, atol=1e-9)
        assert rows["n"].tolist() == train.groupby(train[key].fillna(-(10**9))).size().sort_index().tolist()


def test_a_job_leaves_only_the_tables_its_result_reads(spark):
    saved = f"{checkpoint_dir(spark).removeprefix('file:')}/starlog-saved/*"
    before = set(glob.glob(saved))

    @frees_tables
    def inner(spark):
        return cut_lineage(cut_lineage(spark.range(5)).where("id > 1"))

    @frees_tables
    def outer(spark):
        return cut_lineage(inner(spark).join(cut_lineage(spark.range(4)), "id")).where("id < 3")

    result = outer(spark)
    assert len(set(glob.glob(saved)) - before) == 1
    assert [r.id for r in result.collect()] == [2]
