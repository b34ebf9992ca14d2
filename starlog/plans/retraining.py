"""Take in new exports and refit the final model on everything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.operators import model as md
from starlog.operators.features import training_features
from starlog.plans.base import TRAIN_COLUMNS, RatingData
from starlog.session import new_run_dir, publish
from starlog.sources.clean import RATING_COLUMNS, is_valid_rating, quarantined_ratings
from starlog.sources.lines import parse_movie_lines, parse_rating_lines
from starlog.sources.tables import read_movie_lines


def updated_catalogue(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """``movies`` with the new movies of parsed catalogue ``lines``.

    Title and genres each take the movie's last non-empty value in the lines,
    else the one the catalogue has.
    """

    def last(name: str):
        return F.max_by(name, F.when(F.col(name) != "", F.col("line_no"))).alias(f"_{name}")

    new = lines.groupBy("movie_id").agg(last("title"), last("genres"))
    both = movies.select("movie_id", "title", "genres").join(new, "movie_id", "full")
    return both.select("movie_id", F.coalesce("_title", "title").alias("title"), F.coalesce("_genres", "genres").alias("genres"))


def model_table(fit: md.LadderFit, train: DataFrame) -> DataFrame:
    """All effects of the final model as ``term, key, value, n``."""
    mean = train.agg(F.count("*").alias("n")).select(F.lit("mu").alias("term"), F.lit(None).cast("long").alias("key"), F.lit(fit.mu).alias("value"), "n")
    smooth = md.smoothed_tenure(fit, fit.tenure.select("tenure")).join(fit.tenure.select("tenure", "n"), "tenure")
    tables = [
        ("movie", fit.movie_shrunk, "movie_id", "b_item"),
        ("user", fit.user, "user_id", "b_user"),
        ("age", fit.age, "item_age", "b_age"),
        ("tenure", fit.tenure, "tenure", "b_tenure"),
        ("tenure_smooth", smooth, "tenure", "b_tenure_smooth"),
        ("last", fit.last, "user_id", "b_last"),
    ]
    for term, table, key, value in tables:
        mean = mean.unionByName(table.select(F.lit(term).alias("term"), F.col(key).cast("long").alias("key"), F.col(value).alias("value"), "n"))
    return mean


def retrain(d: RatingData, lam: float = md.DEFAULT_LAM) -> DataFrame:
    """Write the quarantines, the updated catalogue, the merged log and the model; return the model.

    Equal ratings count once, so taking in the same exports again changes nothing.
    """
    out = new_run_dir(d.spark, "retrain_final_model")
    new, bad_lines = parse_rating_lines(d.rating_lines())
    new_movies, bad_movies = parse_movie_lines(read_movie_lines(d.spark, d.folder))
    publish(quarantined_ratings(d.ratings()), f"{out}/quarantine/ratings")
    publish(bad_lines, f"{out}/quarantine/rating_lines")
    publish(bad_movies, f"{out}/quarantine/movie_lines")
    movies = publish(updated_catalogue(d.movies(), new_movies), f"{out}/movies")
    # Equal ratings have the same user, so they meet in the one shuffle that lays the log by user.
    log = d.ratings().filter(is_valid_rating()).select(*RATING_COLUMNS).unionByName(new.select(*RATING_COLUMNS))
    log = d.by_user(log.repartition(d.tasks(), "user_id").dropDuplicates(RATING_COLUMNS))
    publish(log, f"{out}/ratings")
    train = d.by_user(training_features(log, movies).select(*TRAIN_COLUMNS))
    fit = md.fit_ladder(train, lam)
    return publish(model_table(fit, train), f"{out}/model")
