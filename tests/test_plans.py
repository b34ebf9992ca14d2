"""Physical plans: filters reach the scan, columns are pruned, the work stays
in the JVM, and no subquery makes a job rescan the ratings."""

from __future__ import annotations

import contextlib
import io

import pytest

from starlog.operators import model
from starlog.operators.joins import BROADCAST_CONF
from starlog.plans import base, jobs, retraining, validation
from starlog.plans.base import RatingData


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_validity_rules_reach_the_parquet_scan(spark, sf0001):
    plan = _plan(jobs.user_activity(spark, sf0001))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id), IsNotNull(rating), IsNotNull(ts), In(rating" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double,ts:bigint>" in plan


def test_catalogue_scan_reads_only_the_columns_used(spark, sf0001):
    assert "ReadSchema: struct<movie_id:bigint,title:string>" in _plan(jobs.movie_titles(spark, sf0001))
    assert "ReadSchema: struct<movie_id:bigint,genres:string>" in _plan(jobs.genre_label_activity(spark, sf0001))


@pytest.mark.parametrize(
    "name",
    ["user_activity", "weekly_trend", "genre_label_activity", "movie_effect", "rating_features", "stratified_holdout"],
)
def test_no_python_in_the_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("name", ["stratified_holdout", "movie_mean_hist", "movie_effect_hist", "cv_item_penalty"])
def test_no_subquery_rescans_the_input(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "Subquery:" not in plan
    # Each scan node is printed twice (tree and details).
    assert plan.count("Scan ") // 2 <= 4


def test_only_the_stages_read_are_fitted(spark, sf0001):
    train = RatingData(spark, sf0001).train()
    assert not {"title", "first_rated_at"} & set(train.columns)
    fit = model.fit_ladder(train)
    fitted = lambda: {"user", "user_shrunk", "age", "tenure", "last", "genre"} & set(vars(fit))
    assert fitted() == set()
    model.smoothed_age(fit, train.select("item_age"))
    assert fitted() == {"user", "age"}
    model.attach_terms(train, fit, ["m6"])
    assert fitted() == {"user", "age", "tenure"}


def test_the_age_effect_cleans_the_log_once(spark, sf0001, monkeypatch):
    seen = []
    effect = jobs.fx.movie_age_effect
    monkeypatch.setattr(jobs.fx, "movie_age_effect", lambda rows, *rest: seen.append(_plan(rows)) or effect(rows, *rest))
    assert jobs.movie_age_effect(spark, sf0001).count() > 0
    assert "starlog-saved" in seen[0] and "In(rating" not in seen[0]


def test_folds_are_ranked_once(spark, sf0001, monkeypatch):
    """The marking of warm rows reads the folds several times, so it is given saved ones."""
    seen = []
    warm = jobs.sp.warm_fold_rows
    monkeypatch.setattr(jobs.sp, "warm_fold_rows", lambda folded: seen.append(_plan(folded)) or warm(folded))
    assert jobs.cv_joint_penalty(spark, sf0001).count() == 510
    assert "starlog-saved" in seen[0] and "Window" not in seen[0]


def test_validation_features_meet_their_users_without_titles(spark, sf0001, monkeypatch):
    d, seen = RatingData(spark, sf0001), []
    tenure = validation.with_tenure
    monkeypatch.setattr(validation, "with_tenure", lambda rows, first: seen.append(rows.columns) or tenure(rows, first))
    feats = validation._features(d.clean().selectExpr("*", "'train' as split"), d.movies())
    assert seen and "title" not in seen[0] and feats.where("item_age is not null").count() > 0


def test_effect_curves_fit_one_model(spark, sf0001, monkeypatch):
    cleaned = []
    clean = base.clean_ratings
    monkeypatch.setattr(base, "clean_ratings", lambda rows: cleaned.append(1) or clean(rows))
    assert jobs.effect_curves(spark, sf0001).count() == 240 and len(cleaned) == 1


def test_saved_ratings_lie_by_user(spark, sf0001):
    """Sums by user, and a join with a large user table, leave the saved ratings where they are."""
    d = RatingData(spark, sf0001)
    for rows in (d.saved_clean(), d.train()):
        sums = rows.groupBy("user_id").count()
        assert "Exchange" not in _plan(sums) and sums.count() == d.ratings().where("user_id is not null").join(rows, "user_id", "left_semi").select("user_id").distinct().count()
    assert d.saved_clean().count() == base.clean_ratings(d.ratings()).count() == d.train().count()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("starlog_")]


def test_training_rows_are_scored_without_a_shuffle(spark, sf0001):
    d = RatingData(spark, sf0001)
    fit = model.fit_ladder(d.train())
    spark.conf.set(BROADCAST_CONF, "30000")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = [p for p in _plan(model.predict(d.train(), fit, "m4")).split("\n\n") if "Exchange\n" in p and "rating" in p]
    finally:
        spark.conf.unset(BROADCAST_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not shuffled


def _lies_by_user(rows) -> bool:
    return "hashpartitioning" not in _plan(rows.groupBy("user_id").count())


def test_the_age_effect_reads_ratings_by_user(spark, sf0001, monkeypatch):
    """The ratings that meet the user effects are not shuffled for it."""
    seen = []
    effect = jobs.fx.movie_age_effect
    monkeypatch.setattr(jobs.fx, "movie_age_effect", lambda rows, *rest: seen.append(_lies_by_user(rows)) or effect(rows, *rest))
    assert jobs.trimmed_age_effect(spark, sf0001).count() > 0 and seen == [True]


def test_retraining_lays_the_merged_log_by_user(spark, sf0001, monkeypatch):
    seen = []
    fit = retraining.md.fit_ladder
    monkeypatch.setattr(retraining.md, "fit_ladder", lambda train, *rest: seen.append(_lies_by_user(train)) or fit(train, *rest))
    assert jobs.retrain_final_model(spark, sf0001).count() > 0 and seen == [True]


def test_validation_features_lie_by_user(spark, sf0001):
    d = RatingData(spark, sf0001)
    assert _lies_by_user(validation._features(d.clean().selectExpr("*", "'train' as split"), d.movies()))


@pytest.mark.parametrize("last_key", ["user_id", "genres"])
def test_the_ladder_saves_nothing_per_rating(spark, sf001, monkeypatch, last_key):
    saved, cut = [], model.cut_lineage
    monkeypatch.setattr(model, "cut_lineage", lambda df: saved.append(cut(df)) or saved[-1])
    train = RatingData(spark, sf001).train()
    fit = model.fit_ladder(train, last_key=last_key)
    assert fit.last.agg({"n": "sum"}).first()[0] == train.count()
    assert saved and not [table.columns for table in saved if table.count() > 0.7 * train.count()]


def test_training_rows_are_saved_once(spark, sf0001, monkeypatch):
    """Their features are found on the way to the one saved table."""
    saved, save = [], base.save_by_key
    monkeypatch.setattr(base, "save_by_key", lambda df, *rest: saved.append(df.columns) or save(df, *rest))
    d = RatingData(spark, sf0001)
    names = ["user_id", "movie_id", "rating", "ts", "genres", "item_age", "tenure"]
    assert sorted(map(tuple, d.train().fillna(-999).fillna("").collect())) == sorted(map(tuple, RatingData(spark, sf0001).features().select(names).fillna(-999).fillna("").collect()))
    assert saved[0] == names


def test_scored_rows_meet_one_table_of_users(spark, sf0001, monkeypatch):
    met, one = [], model._one_table
    monkeypatch.setattr(model, "_one_table", lambda tables, key: met.append((key, len(tables))) or one(tables, key))
    train = RatingData(spark, sf0001).train()
    assert model.predict(train, model.fit_ladder(train)).where("prediction is null").isEmpty()
    assert met == [("movie_id", 1), ("user_id", 1)]


def test_validation_lays_rows_by_user_before_they_have_features(spark, sf0001, monkeypatch):
    seen, tenure = [], validation.with_tenure
    monkeypatch.setattr(validation, "with_tenure", lambda rows, first: seen.append(_plan(rows)) or tenure(rows, first))
    d = RatingData(spark, sf0001)
    assert validation._features(d.clean().selectExpr("*", "'train' as split"), d.movies()).count() > 0
    assert "hashpartitioning(user_id" in seen[0]


def test_smoothed_effects_do_not_search_the_ratings(spark, sf001, monkeypatch):
    """Ages and tenures that occur are found once for all four smoothed tables of a validation."""
    targets, loess = [], model.loess_at
    monkeypatch.setattr(model, "loess_at", lambda x, y, z, at, *rest: targets.append(at) or loess(x, y, z, at, *rest))
    assert jobs.validate_given_penalty.__wrapped__(spark, sf001).count() == 4
    assert len(targets) == 4 and max(at.count() for at in targets) < 0.1 * RatingData(spark, sf001).clean().count()
