"""Named jobs over a rating data folder.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the
``ratings``, ``movies``, ``rating_lines`` and ``movie_lines`` Parquet tables,
and returns a DataFrame.  Jobs that publish a table write it under a fresh
folder of :func:`starlog.session.output_root` and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.operators import effects as fx
from starlog.operators import explore as ex
from starlog.operators import model as md
from starlog.operators import sampling as sp
from starlog.operators import topk as tk
from starlog.operators import tuning as tu
from starlog.functions import rated_at, rating_date
from starlog.operators.backtest import yearly_backtest
from starlog.operators.drift import value_drift
from starlog.operators.features import first_activity_table, with_item_age, with_tenure
from starlog.operators.features import first_activity as user_starts
from starlog.operators.joins import keep_known, rows_not_in
from starlog.operators.recommend import best_unrated
from starlog.operators.smoothing import trend_curve
from starlog.plans.base import RatingData
from starlog.plans import tastes
from starlog.plans.retraining import retrain
from starlog.plans.validation import validate_recommendations as recommendation_places
from starlog.session import cut_lineage, frees_tables, new_run_dir, publish
from starlog.sources.clean import clean_ratings as clean_rows
from starlog.sources.clean import quarantined_ratings
from starlog.sources.lines import parse_movie_lines, parse_rating_lines
from starlog.sources.tables import read_movie_lines, read_rating_lines, table_path

LAM = 2.2
RATING_COLS = ["user_id", "movie_id", "rating", "ts"]
NEW_ROW_COLS = ["line_no", "user_id", "movie_id", "rating", "ts"]


# ---------------------------------------------------------------- ingestion


@frees_tables
def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rating log; write clean rows and a quarantine of bad ones.

    Writes ``clean`` (valid rows, exact repeats once) and ``quarantine`` (every
    invalid row with the first rule it breaks); returns the clean table.
    """
    d = RatingData(spark, data_dir)
    out = new_run_dir(spark, "clean_ratings")
    publish(quarantined_ratings(d.ratings()), f"{out}/quarantine")
    return publish(clean_rows(d.ratings()), f"{out}/clean")


@frees_tables
def ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw rating export; write typed rows and a quarantine of rejects."""
    out = new_run_dir(spark, "ingest_rating_lines")
    good, bad = parse_rating_lines(read_rating_lines(spark, data_dir))
    publish(bad, f"{out}/quarantine")
    return publish(good, f"{out}/ratings")


@frees_tables
def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the raw rating export that do not parse, with the first reason."""
    return parse_rating_lines(read_rating_lines(spark, data_dir))[1]


@frees_tables
def ingest_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw catalogue export; write parsed rows and a quarantine."""
    out = new_run_dir(spark, "ingest_movie_lines")
    good, bad = parse_movie_lines(read_movie_lines(spark, data_dir))
    publish(bad, f"{out}/quarantine")
    return publish(good, f"{out}/movies")


@frees_tables
def movie_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue export lines that do not parse: empty lines and bad ids."""
    return parse_movie_lines(read_movie_lines(spark, data_dir))[1]


@frees_tables
def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with their movie's title and genres; writes the table."""
    d = RatingData(spark, data_dir)
    return publish(d.enriched(), f"{new_run_dir(spark, 'enrich_ratings')}/enriched")


@frees_tables
def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched ratings with rating time, release year, movie age and tenure."""
    return RatingData(spark, data_dir).features()


# ---------------------------------------------------------------- profiling


@frees_tables
def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the stored rating log, with its row count."""
    return ex.profile_table(spark.read.parquet(table_path(data_dir, "ratings")))


@frees_tables
def count_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells of the stored log joined to the catalogue."""
    d = RatingData(spark, data_dir)
    from starlog.operators.features import attach_movies

    joined = attach_movies(d.ratings(), d.movies())
    return ex.count_missing(joined.select("user_id", "movie_id", "rating", "ts", "title", "genres"))


@frees_tables
def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six enriched ratings by user, movie, time and score."""
    d = RatingData(spark, data_dir)
    return tk.preview_rows(d.enriched(), ["user_id", "movie_id", "ts", "rating"], 6)


@frees_tables
def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, movies and genre combinations of the enriched ratings."""
    d = RatingData(spark, data_dir)
    return ex.distinct_counts(
        d.enriched(), {"n_users": "user_id", "n_movies": "movie_id", "n_genres": "genres"}
    )


@frees_tables
def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of the distinct users, movies and genre combinations."""
    d = RatingData(spark, data_dir)
    return ex.approx_distinct_counts(
        d.enriched(), {"n_users": "user_id", "n_movies": "movie_id", "n_genres": "genres"}
    )


@frees_tables
def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated movie once, with its title."""
    d = RatingData(spark, data_dir)
    from starlog.operators.joins import lookup

    rated = d.clean().select("movie_id").distinct()
    return lookup(rated, d.movies().select("movie_id", "title"), "movie_id")


@frees_tables
def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per user."""
    return ex.activity_counts(RatingData(spark, data_dir).clean(), "user_id")


@frees_tables
def movie_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per movie, catalogued or not."""
    return ex.activity_counts(RatingData(spark, data_dir).clean(), "movie_id")


@frees_tables
def genre_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched ratings per exact genres string, null as one group."""
    return ex.activity_counts(RatingData(spark, data_dir).enriched(), "genres")


@frees_tables
def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of ratings per user and per movie."""
    clean = RatingData(spark, data_dir).clean()
    parts = []
    for entity, key in (("user", "user_id"), ("movie", "movie_id")):
        q = ex.activity_quantiles(ex.activity_counts(clean, key), "n")
        parts.append(q.select(F.lit(entity).alias("entity"), "q", "value"))
    return parts[0].unionByName(parts[1])


@frees_tables
def user_activity_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of ratings per user: width 25 on [0, 1250]."""
    counts = ex.activity_counts(RatingData(spark, data_dir).clean(), "user_id")
    return ex.histogram_by_width(counts, "n", 25, (0, 1250))


@frees_tables
def movie_activity_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of ratings per movie: width 50 on [0, 5000]."""
    counts = ex.activity_counts(RatingData(spark, data_dir).clean(), "movie_id")
    return ex.histogram_by_width(counts, "n", 50, (0, 5000))


def _mean_hist(spark, data_dir, key):
    # Saved once: the gate counts the groups and the bins need their range,
    # and both then read the small per-key table instead of the rating log.
    means = cut_lineage(ex.mean_rating_by(RatingData(spark, data_dir).clean(), key))
    return ex.histogram_by_bins(ex.gate_by_group_count(means, 100), "mean_rating", 30)


@frees_tables
def movie_mean_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of mean rating per movie in 30 bins, if there are 100+ movies."""
    return _mean_hist(spark, data_dir, "movie_id")


@frees_tables
def user_mean_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of mean rating per user in 30 bins, if there are 100+ users."""
    return _mean_hist(spark, data_dir, "user_id")


@frees_tables
def genre_size_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of ratings per genre combination: 100 bins over [-1000, 50000]."""
    counts = ex.activity_counts(RatingData(spark, data_dir).enriched(), "genres")
    return ex.histogram_by_bins(counts, "n", 100, (-1000, 50000))


@frees_tables
def genre_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, smallest and largest number of ratings per genre combination."""
    counts = ex.activity_counts(RatingData(spark, data_dir).enriched(), "genres")
    return ex.group_size_summary(counts)


@frees_tables
def genre_error_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating ± 2 standard errors for genre combinations with 1000+ ratings."""
    bands = ex.mean_with_error_band(RatingData(spark, data_dir).enriched(), "genres")
    kept = ex.filter_by_support(bands, 1000)
    return ex.rank_by_mean(kept, "genres").select(
        "genres", "n", "mean_rating", "se", "lower", "upper", F.col("rank").cast("int")
    )


@frees_tables
def frequent_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of users with more than 100 clean ratings."""
    means = ex.mean_rating_by(RatingData(spark, data_dir).clean(), "user_id")
    return ex.filter_by_support(means, 100, strict=True).select("user_id", "n", "mean_rating")


@frees_tables
def frequent_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of movies with more than 100 clean ratings."""
    means = ex.mean_rating_by(RatingData(spark, data_dir).clean(), "movie_id")
    return ex.filter_by_support(means, 100, strict=True).select("movie_id", "n", "mean_rating")


@frees_tables
def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per nearest Sunday 00:00 UTC."""
    return ex.weekly_trend(RatingData(spark, data_dir).clean())


@frees_tables
def rating_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and count per movie age at rating, null age as one group."""
    f = RatingData(spark, data_dir).aged()
    return ex.mean_rating_by(f, "item_age").select("item_age", "n", "mean_rating")


@frees_tables
def rating_by_tenure(spark: SparkSession, data_dir: str, limits=(0, 10)) -> DataFrame:
    """Mean rating per user tenure, for tenures within ``limits``."""
    f = RatingData(spark, data_dir).features()
    kept = f.filter(F.col("tenure").between(limits[0], limits[1]))
    return ex.mean_rating_by(kept, "tenure").select("tenure", "n", "mean_rating")


@frees_tables
def first_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first rating time and its year."""
    return first_activity_table(RatingData(spark, data_dir).enriched())


@frees_tables
def top_late_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most-rated (movie, age) pairs among ratings 25+ years after release."""
    return tk.top_late_rated(RatingData(spark, data_dir).aged(), 25, 20)


@frees_tables
def age_tail_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the 20 largest movie ages."""
    return tk.tail_support(RatingData(spark, data_dir).aged(), "item_age", 20)


@frees_tables
def genre_label_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, movies and mean rating per single genre label.

    The genres strings are split at ``|`` into trimmed, lower-cased labels,
    so this shows which labels, rather than which combinations, carry the
    ratings.
    """
    d = RatingData(spark, data_dir)
    return ex.label_activity(d.clean(), d.movies()).select("genre", "n", "n_movies", "mean_rating")


# ---------------------------------------------------------------- curves


@frees_tables
def weekly_trend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS curve (span 0.75) through weekly means, as 80 points."""
    w = ex.weekly_trend(RatingData(spark, data_dir).clean())
    pts = cut_lineage(w.select(F.unix_seconds("week").alias("x"), F.col("mean_rating").alias("y")))
    return trend_curve(pts, "x", "y", 0.75, 80)


@frees_tables
def movie_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS curve (span 0.75) of mean rating against movie age, as 80 points."""
    f = RatingData(spark, data_dir).aged()
    pts = ex.mean_rating_by(f.filter(F.col("item_age").isNotNull()), "item_age")
    return trend_curve(cut_lineage(pts), "item_age", "mean_rating", 0.75, 80)


@frees_tables
def tenure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS curve (span 0.75) of mean rating against tenure 0 to 10, as 80 points."""
    f = RatingData(spark, data_dir).features()
    pts = ex.mean_rating_by(f.filter(F.col("tenure").between(0, 10)), "tenure")
    return trend_curve(cut_lineage(pts), "tenure", "mean_rating", 0.75, 80)


# ---------------------------------------------------------------- effects


@frees_tables
def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean training rating and the number of training rows."""
    return fx.global_mean(RatingData(spark, data_dir).clean())


@frees_tables
def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: sum of rating minus the global mean, and count."""
    totals = RatingData(spark, data_dir).movie_totals()
    return fx.residual_stats(totals, fx.totals_mean(totals))


@frees_tables
def movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshrunk movie effect."""
    return shrunk_movie_effect(spark, data_dir, 0.0)


@frees_tables
def shrunk_movie_effect(spark: SparkSession, data_dir: str, lam: float = LAM) -> DataFrame:
    """Movie effect shrunk by ``lam``."""
    totals = RatingData(spark, data_dir).movie_totals()
    return fx.movie_effect(totals, fx.totals_mean(totals), lam)


@frees_tables
def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """User effect after the unshrunk movie effect."""
    return shrunk_user_effect(spark, data_dir, 0.0)


@frees_tables
def shrunk_user_effect(spark: SparkSession, data_dir: str, lam: float = LAM) -> DataFrame:
    """User effect shrunk by ``lam``, after the movie effect shrunk by the same."""
    d = RatingData(spark, data_dir)
    totals = d.movie_totals()
    mu = fx.totals_mean(totals)
    return fx.user_effect(d.clean(), mu, fx.movie_effect(totals, mu, lam), lam)


def _ladder(d: RatingData, last_key: str = "user_id") -> md.LadderFit:
    return md.fit_ladder(d.train(), LAM, last_key=last_key)


@frees_tables
def movie_age_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per movie age after the shrunk movie and the user effect."""
    d = RatingData(spark, data_dir)
    clean, totals = d.saved_clean(), d.movie_totals()
    mu = fx.totals_mean(totals)
    b_user = cut_lineage(fx.user_effect(clean, mu, fx.movie_effect(totals, mu)))
    return fx.movie_age_effect(d.aged(), mu, fx.movie_effect(totals, mu, LAM), b_user)


@frees_tables
def tenure_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per tenure after movie, user and raw age effects."""
    return _ladder(RatingData(spark, data_dir)).tenure


@frees_tables
def second_user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final stage: mean residual per user after every earlier effect."""
    return _ladder(RatingData(spark, data_dir)).last


@frees_tables
def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final stage keyed by genre combination instead of user."""
    fit = _ladder(RatingData(spark, data_dir), last_key="genres")
    return fit.last.select("genres", F.col("b_last").alias("b_genre"), "n")


@frees_tables
def trimmed_age_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie age effect without null ages and ages of 87 or more."""
    return fx.trim_effect(movie_age_effect(spark, data_dir), "item_age", 87)


@frees_tables
def smoothed_age_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS (span 0.2) of the trimmed age effect at every age in the ratings."""
    d = RatingData(spark, data_dir)
    fit = _ladder(d)
    return md.smoothed_age(fit, d.train().select("item_age"))


@frees_tables
def smoothed_tenure_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS (span 0.5) of the tenure effect at every tenure in the ratings."""
    d = RatingData(spark, data_dir)
    fit = _ladder(d)
    return md.smoothed_tenure(fit, d.train().select("tenure"))


@frees_tables
def movie_effect_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the unshrunk movie effects in 10 bins."""
    return ex.histogram_by_bins(cut_lineage(movie_effect(spark, data_dir)), "b_item", 10)


@frees_tables
def extreme_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best and worst movies by unshrunk effect."""
    return extreme_movies_shrunk(spark, data_dir, 0.0)


@frees_tables
def extreme_movies_shrunk(spark: SparkSession, data_dir: str, lam: float = LAM) -> DataFrame:
    """The ten best and worst movies by effect shrunk with ``lam``."""
    return tk.extreme_effects(shrunk_movie_effect(spark, data_dir, lam), RatingData(spark, data_dir).movies())


@frees_tables
def effect_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS curves through the age, trimmed age and tenure effects, as 80 points each.

    They show the effects' shape, and where thinly supported ages bend them.
    """
    fit = _ladder(RatingData(spark, data_dir))
    age = fit.age.where("item_age is not null")
    curves = [
        ("age", trend_curve(age, "item_age", "b_age", 0.2, 80)),
        ("age_trimmed", trend_curve(fx.trim_effect(age, "item_age", 87), "item_age", "b_age", 0.2, 80)),
        ("tenure", trend_curve(fit.tenure, "tenure", "b_tenure", 0.5, 80)),
    ]
    named = [c.select(F.lit(name).alias("curve"), "pos", "x", "fit") for name, c in curves]
    return named[0].unionByName(named[1]).unionByName(named[2])


# ---------------------------------------------------------------- scoring


@frees_tables
def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model predictions for the valid lines of the new rating export."""
    d = RatingData(spark, data_dir)
    scored = md.predict(d.new_features(), _ladder(d), "m7")
    return scored.select("line_no", "user_id", "movie_id", "rating", "prediction")


@frees_tables
def new_ratings_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the final model on the new rating export, with unscored rows counted."""
    return md.rmse(predict_ratings(spark, data_dir))


@frees_tables
def largest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 new ratings worst predicted by the movie-effect model."""
    d = RatingData(spark, data_dir)
    totals = d.movie_totals()
    mu = fx.totals_mean(totals)
    scored = fx.attach(d.new_rows(), fx.movie_effect(totals, mu), "movie_id", "b_item")
    scored = scored.withColumn("prediction", F.lit(mu) + F.col("b_item"))
    return tk.largest_residuals(scored.withColumn("residual", F.col("rating") - F.col("prediction")), d.movies(), 100)


@frees_tables
def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of every model of the ladder on the new rating export."""
    d = RatingData(spark, data_dir)
    fit = _ladder(d)
    return md.compare_models(d.new_features(), fit)


def _final_on_train(d: RatingData) -> DataFrame:
    """Training rows with the final model's prediction."""
    return md.predict(d.train(), _ladder(d), "m7")


@frees_tables
def rating_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC calendar year of rating: the final model's mean residual and RMSE.

    A mean residual that moves with the year shows a time trend the model's
    effects do not capture.
    """
    scored = _final_on_train(RatingData(spark, data_dir))
    by_year = scored.withColumn("year", F.year(rating_date("ts")).cast("int"))
    return md.error_by(by_year, "year").select("year", "n", "n_unscored", "mean_residual", "rmse")


@frees_tables
def user_genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and single genre label: the mean residual after the final model.

    The next stage an additive model could add: how much a user's taste for
    one label departs from everything the final model already explains.
    """
    scored = _final_on_train(RatingData(spark, data_dir))
    eff = fx.label_effect(scored, "user_id")
    return eff.select("user_id", "genre", F.col("b_label").alias("b_user_genre"), "n")


# ---------------------------------------------------------------- cold start


@frees_tables
def keep_known_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """New rows whose user and movie both occur in the clean rating log."""
    d = RatingData(spark, data_dir)
    return keep_known(d.new_rows(), d.clean()).select(*NEW_ROW_COLS)


@frees_tables
def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """New rows that no kept row equals: an unseen user or movie."""
    d = RatingData(spark, data_dir)
    kept = keep_known(d.new_rows(), d.clean())
    return rows_not_in(d.new_rows(), kept, RATING_COLS).select(*NEW_ROW_COLS)


@frees_tables
def repaired_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean log rows plus the returned cold-start rows, duplicates kept."""
    d = RatingData(spark, data_dir)
    kept = keep_known(d.new_rows(), d.clean())
    cold = rows_not_in(d.new_rows(), kept, RATING_COLS)
    log = d.clean().select(*RATING_COLS, F.lit("log").alias("source"))
    back = cold.select(*RATING_COLS, F.lit("returned").alias("source"))
    return log.unionByName(back)


# ---------------------------------------------------------------- splits and tuning


@frees_tables
def stratified_holdout(spark: SparkSession, data_dir: str, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Seeded holdout of ``p`` of the enriched ratings within rating strata."""
    d = RatingData(spark, data_dir)
    base = cut_lineage(d.clean().select(*RATING_COLS))
    return sp.stratified_holdout(base, p, seed).select(*RATING_COLS, "stratum", "held")


@frees_tables
def train_test_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, test and validation labels with no cold-start rows; writes the table."""
    d = RatingData(spark, data_dir)
    base = cut_lineage(d.clean().select(*RATING_COLS))
    split = sp.train_test_validation(base, materialise=cut_lineage)
    return publish(split.select(*RATING_COLS, "split"), f"{new_run_dir(spark, 'train_test_validation')}/split")


@frees_tables
def stratified_folds(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 87) -> DataFrame:
    """One of ``k`` folds per featured rating, balanced within rating strata."""
    d = RatingData(spark, data_dir)
    base = cut_lineage(d.clean().select(*RATING_COLS))
    return sp.stratified_folds(base, k, seed).select(*RATING_COLS, "fold")


def _warm(d: RatingData, seed: int) -> DataFrame:
    folded = d.by_user(sp.stratified_folds(d.saved_clean(), 10, seed))
    return cut_lineage(sp.warm_fold_rows(folded))


@frees_tables
def warm_fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold rows marked warm when their user and movie occur in another fold."""
    return _warm(RatingData(spark, data_dir), 87).select(*RATING_COLS, "fold", "is_warm")


@frees_tables
def cv_item_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold RMSE of the shrunk movie-effect model for 51 penalties."""
    return tu.cv_item_penalty(_warm(RatingData(spark, data_dir), 87))


@frees_tables
def cv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold RMSE per penalty."""
    return tu.cv_curve(cv_item_penalty(spark, data_dir))


@frees_tables
def best_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalty with the least mean fold RMSE."""
    return tu.best_penalty(cv_curve(spark, data_dir))


@frees_tables
def cv_joint_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold RMSE with shrunk movie and user effects, fitted without leakage."""
    return tu.cv_joint_penalty(_warm(RatingData(spark, data_dir), 107), fit_on="fold")


@frees_tables
def cv_joint_penalty_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joint search with effects fitted on all rows, held-out ones included."""
    return tu.cv_joint_penalty(_warm(RatingData(spark, data_dir), 107), fit_on="all")


@frees_tables
def best_joint_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joint penalty with the least mean fold RMSE, and its model's error on new ratings.

    Writes the mean error of every penalty and both refitted effect tables.
    """
    d = RatingData(spark, data_dir)
    out = new_run_dir(spark, "best_joint_penalty")
    curve = publish(tu.cv_curve(cv_joint_penalty(spark, data_dir)), f"{out}/curve")
    lam, mean_rmse = tu.chosen_or(tu.best_penalty(curve), LAM)
    totals = d.movie_totals()
    mu = fx.totals_mean(totals)
    b_item = publish(fx.movie_effect(totals, mu, lam), f"{out}/effects/movie")
    b_user = publish(fx.user_effect(d.clean(), mu, b_item, lam), f"{out}/effects/user")
    scored = fx.attach(fx.attach(d.new_rows(), b_item, "movie_id", "b_item"), b_user, "user_id", "b_user")
    error = md.rmse(scored.withColumn("prediction", F.lit(mu) + F.col("b_item") + F.col("b_user")))
    return error.select(F.lit(lam).alias("lam"), F.lit(mean_rmse).cast("double").alias("mean_rmse"), "n", "n_unscored", "rmse", "rmse_scored")


@frees_tables
def validate_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, tune the movie penalty on train, fit the final model, score validation."""
    from starlog.plans.validation import validate_model

    return validate_model(RatingData(spark, data_dir), last_key="user_id", job="validate_final_model")


@frees_tables
def validate_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`validate_final_model`, with the last stage keyed by genres."""
    from starlog.plans.validation import validate_model

    return validate_model(RatingData(spark, data_dir), last_key="genres", job="validate_genre_model")


@frees_tables
def validate_given_penalty(spark: SparkSession, data_dir: str, lam: float = LAM) -> DataFrame:
    """Fit once with penalty ``lam``; test and validation error of the final model and its genre variant."""
    from starlog.plans import validation

    return validation.validate_given_penalty(RatingData(spark, data_dir), lam)


# ---------------------------------------------------------------- using the model


@frees_tables
def recommend_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Write the ``k`` unrated movies that the final model scores highest for each user.

    Scores are those of a rating made at the time of the latest one in the log.
    """
    d = RatingData(spark, data_dir)
    train, fit = d.train(), _ladder(d)
    now = F.lit(train.agg(F.max("ts")).first()[0]).cast("long")
    users = with_tenure(fit.user.join(fit.last.select("user_id", "b_last"), "user_id").withColumn("ts", now), user_starts(train))
    users = users.join(F.broadcast(md.smoothed_tenure(fit, users.select("tenure"))), "tenure")
    users = users.select("user_id", (F.lit(fit.mu) + F.col("b_user") + F.col("b_tenure_smooth") + F.col("b_last")).alias("user_score"))
    movies = with_item_age(d.movies().join(fit.movie_shrunk, "movie_id").withColumn("ts", now))
    movies = fx.null_safe_attach(movies, fit.age, "item_age", "b_age")
    movies = movies.select("movie_id", "title", (F.col("b_item") + F.col("b_age")).alias("movie_score"))
    return publish(best_unrated(cut_lineage(users), movies, train, k), f"{new_run_dir(spark, 'recommend_movies')}/recommendations")


@frees_tables
def retrain_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new exports into the log and the catalogue, and refit the final model."""
    return retrain(RatingData(spark, data_dir), LAM)


@frees_tables
def retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error in every later year of the model fitted on the ratings before each year."""
    rows = RatingData(spark, data_dir).clean().select("user_id", "movie_id", "rating", F.year(rated_at("ts")).alias("year"))
    return yearly_backtest(cut_lineage(rows), LAM)


@frees_tables
def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the new export has moved from the log in ratings, ages, tenures, genres and movies, to decide whether to retrain."""
    d = RatingData(spark, data_dir)
    whole = {name: F.col(name).cast("long") for name in ("item_age", "tenure", "movie_id")}
    return value_drift(d.train(), d.new_features(), {"rating": F.col("rating"), "genres": F.col("genres"), **whole})


# ---------------------------------------------------------------- tastes


@frees_tables
def latent_factor_model(spark: SparkSession, data_dir: str, lam: float = LAM) -> DataFrame:
    """Eight factors per user and movie that explain what their shrunk effects leave over.

    Writes the factors and the errors with and without them, on the log and on the new export.
    """
    return tastes.factor_model(RatingData(spark, data_dir), lam)


@frees_tables
def least_squares_effects(spark: SparkSession, data_dir: str, lam: float = LAM) -> DataFrame:
    """Movie and user effects fitted together instead of one after the other.

    Writes the effects and the errors of both ways on the new export.
    """
    return tastes.least_squares_effects(RatingData(spark, data_dir), lam)


@frees_tables
def taste_components(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` hidden tastes that explain most of what the effects leave over, and the movies that mark them."""
    return tastes.taste_components(RatingData(spark, data_dir), k)


@frees_tables
def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each movie, the ``k`` others that the same users like and dislike with it."""
    return tastes.similar_movies(RatingData(spark, data_dir), k)


@frees_tables
def neighbour_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the new ratings from how the same user rated similar movies.

    Writes the predictions and the errors with and without the similar movies.
    """
    return tastes.neighbour_predictions(RatingData(spark, data_dir))


@frees_tables
def validate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether recommendations find what users rate next, beside plain popularity."""
    return recommendation_places(RatingData(spark, data_dir), LAM)
