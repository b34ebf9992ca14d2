"""End-to-end validation of the final model.

1. Split the clean ratings into train, test and validation, with no
   cold-start rows in test or validation; write the split table.
2. Tune the movie penalty by ten-fold cross-validation on the train rows;
   write the penalty grid, its curve and the chosen penalty.
3. Derive features for every row, with each user's first rating taken from
   the train and test rows only, so validation tenure may be negative.
4. Fit the ladder on the train rows with the chosen penalty; write each
   effect table.
5. Score the validation rows with the final model; write the predictions and
   return the error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.functions import rating_date, release_year
from starlog.operators import effects as fx
from starlog.operators import model as md
from starlog.operators import sampling as sp
from starlog.operators import tuning as tu
from starlog.operators.features import attach_aged_movies, first_activity, with_tenure
from starlog.operators.joins import lookup
from starlog.operators.recommend import latest_ratings, places_of_hidden
from starlog.plans.base import TRAIN_COLUMNS, RatingData, by_user_tasks
from starlog.session import cut_lineage, new_run_dir, publish, save_by_key

RATING_COLS = ["user_id", "movie_id", "rating", "ts"]


def _split(d: RatingData, out: str) -> DataFrame:
    """Write and return the rating columns with their split."""
    return publish(sp.train_test_validation(d.saved_clean(), materialise=d.by_user), f"{out}/split")


def _features(split: DataFrame, movies: DataFrame) -> DataFrame:
    """Features of every split row; tenure counts from the first rating in train or test.

    Rows are laid by user first and titles join last, so that no feature is shuffled.
    """
    tasks = by_user_tasks(split)
    first = first_activity(split.filter(F.col("split").isin("train", "test")))
    rows = attach_aged_movies(with_tenure(split.repartition(tasks, "user_id"), first), movies)
    return save_by_key(rows.select(*TRAIN_COLUMNS, "split"), "user_id", tasks)


def _rows_of(feats: DataFrame, split: str) -> DataFrame:
    return feats.filter(F.col("split") == split).drop("split")


def _write_effects(fit: md.LadderFit, at: DataFrame, out: str) -> None:
    """Write every fitted effect table, and the smoothed tenure effect at the tenures of ``at``."""
    for name in ("movie_shrunk", "user", "age", "tenure", "last"):
        publish(getattr(fit, name), f"{out}/effects/{name}")
    publish(md.smoothed_tenure(fit, at.select("tenure")), f"{out}/effects/tenure_smoothed")


def validate_model(d: RatingData, last_key: str = "user_id", job: str = "validate_final_model") -> DataFrame:
    """One row: ``lam, n_validation, n_unscored, rmse, rmse_scored``."""
    spark = d.spark
    out = new_run_dir(spark, job)
    split = _split(d, out)

    train_rows = split.filter(F.col("split") == "train")
    folded = d.by_user(sp.stratified_folds(cut_lineage(train_rows.select(*RATING_COLS)), 10, 87))
    warm = cut_lineage(sp.warm_fold_rows(folded))
    grid = publish(tu.cv_item_penalty(warm), f"{out}/penalty_grid")
    curve = tu.cv_curve(grid)
    chosen = publish(tu.best_penalty(curve), f"{out}/chosen_penalty")
    lam, _ = tu.chosen_or(chosen, md.DEFAULT_LAM)

    feats = _features(split, d.movies())
    fit = md.fit_ladder(_rows_of(feats, "train"), lam, last_key=last_key)
    _write_effects(fit, feats, out)

    scored = md.predict(_rows_of(feats, "validation"), fit, "m7")
    preds = publish(scored.select(*RATING_COLS, "prediction"), f"{out}/validation_predictions")
    return md.rmse(preds).select(
        F.lit(lam).alias("lam"),
        F.col("n").alias("n_validation"),
        "n_unscored",
        "rmse",
        "rmse_scored",
    )


def validate_given_penalty(d: RatingData, lam: float = md.DEFAULT_LAM) -> DataFrame:
    """Test and validation error of two final models fitted once with a given penalty.

    ``coded`` ends in a second user effect; ``stated`` smooths the age effect
    and ends in a genre effect.  Both score the same rows with the same fitted
    tables.  One row per split and model:
    ``split, model, lam, n, n_unscored, rmse, rmse_scored``.
    """
    out = new_run_dir(d.spark, "validate_given_penalty")
    feats = _features(_split(d, out), d.movies())
    fit = md.fit_ladder(_rows_of(feats, "train"), lam, with_genres=True)
    # The calendar bounds how many there are; every smoothed effect is read at them.
    at = cut_lineage(feats.select("item_age", "tenure").distinct())
    _write_effects(fit, at, out)
    publish(fit.genre, f"{out}/effects/genre")
    publish(md.smoothed_age(fit, at.select("item_age")), f"{out}/effects/age_smoothed")

    scored = md.attach_terms(feats.filter(F.col("split") != "train"), fit, ["m7", "genre"], at)
    both = [F.struct(F.lit(name).alias("model"), md.prediction(fit, m).alias("prediction")) for name, m in (("coded", "m7"), ("stated", "genre"))]
    preds = scored.select("split", *RATING_COLS, F.inline(F.array(*both)))
    errors = md.rmse(publish(preds, f"{out}/predictions").groupBy("split", "model"))
    return errors.select("split", "model", F.lit(float(lam)).alias("lam"), "n", "n_unscored", "rmse", "rmse_scored")


def validate_recommendations(d: RatingData, lam: float, k: int = 10) -> DataFrame:
    """Hide each user's latest movie, fit on the rest, and see where the model and plain popularity rank it.

    One row per ``ranker`` and score of the hidden rating: ``n`` users,
    ``n_unranked`` whose movie the catalogue or the other ratings lack,
    ``hits`` within the first ``k`` places and ``mean_place``.
    """
    hidden = latest_ratings(d.saved_clean()).select("user_id", "movie_id", "rating", F.year(rating_date("ts")).alias("year"), "n_rated")
    hidden = d.by_user(hidden)
    rows = lookup(d.aged().select("user_id", "movie_id", "rating", "item_age"), hidden.select("user_id", F.col("movie_id").alias("_hidden"), "n_rated"), "user_id", counts="n_rated")
    train = d.by_user(rows.where("_hidden is null or movie_id <> _hidden").drop("_hidden"))

    totals = cut_lineage(fx.key_totals(train))
    mu = fx.totals_mean(totals)
    b_item = fx.movie_effect(totals, mu, lam)
    b_user = cut_lineage(fx.user_effect(train, mu, fx.movie_effect(totals, mu)))
    b_age = cut_lineage(fx.movie_age_effect(train, mu, b_item, b_user))

    years = [r["year"] for r in hidden.select("year").distinct().collect()]  # bounded by the calendar
    movies = lookup(d.movies().select("movie_id", release_year("title").alias("release_year")), b_item, "movie_id", "inner")
    movies = cut_lineage(movies)

    def candidates(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("item_age", (F.col("year") - F.col("release_year")).cast("int"))
        return fx.null_safe_attach(rows, b_age, "item_age", "b_age").where("b_age is not null")

    in_years = candidates(movies.withColumn("year", F.explode(F.array(*map(F.lit, years)).cast("array<int>"))))
    rated = lookup(train.select("user_id", "movie_id").distinct(), hidden.select("user_id", "year", "n_rated"), "user_id", "inner", counts="n_rated")
    rated = candidates(lookup(rated, movies, "movie_id", "inner"))
    rankings = {"model": F.round(F.col("b_item") + F.col("b_age"), 9), "popular": F.col("n")}
    places = places_of_hidden(hidden, in_years, rated, rankings)
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("ranker"), F.col(name).alias("place")) for name in rankings])).alias("r")
    found = places.select("rating", each).select("r.ranker", "rating", "r.place").groupBy("ranker", "rating")
    return found.agg(F.count("*").alias("n"), F.count_if(F.col("place").isNull()).alias("n_unranked"), F.count_if(F.col("place") <= k).alias("hits"), F.avg("place").alias("mean_place"))
