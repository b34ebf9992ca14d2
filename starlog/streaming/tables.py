"""The streaming jobs over the stored tables of a data folder.

Each function takes ``(spark, data_dir)``, streams the files of a stored table
straight from where they lie, waits until all are processed and returns the
accumulated result, which equals that of the batch job of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlog.session import new_run_dir, use_utc
from starlog.sources.clean import RATING_COLUMNS
from starlog.streaming import jobs as sj


def _stored(data_dir: str, table: str) -> str:
    """A pattern that matches the table, be it one file or a folder of files.

    A stream takes a plain path for a folder, so a single file must be matched.
    """
    return f"{data_dir.rstrip('/')}/{{{table}}}.parquet"


def clean_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings appended as they arrive; invalid rows go to a quarantine table."""
    use_utc(spark)
    run = new_run_dir(spark, "clean_ratings_stream")
    ratings = sj.rating_stream(spark, _stored(data_dir, "ratings"))
    sj.wait_all(sj.start_clean_ratings(ratings, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out/clean")


def rating_lines_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines parsed as they arrive; rejects go to a quarantine table."""
    use_utc(spark)
    run = new_run_dir(spark, "rating_lines_stream_ingest")
    lines = sj.line_stream(spark, _stored(data_dir, "rating_lines"))
    sj.wait_all(sj.start_rating_line_ingest(lines, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out/ratings")


def _running(spark: SparkSession, data_dir: str, job: str, aggregate, key: str, columns: list[str] = RATING_COLUMNS) -> DataFrame:
    use_utc(spark)
    run = new_run_dir(spark, job)
    ratings = sj.rating_stream(spark, _stored(data_dir, "ratings"))
    sj.wait_all([sj.start_running_aggregate(ratings, aggregate, f"{run}/out", f"{run}/checkpoint", job, columns)])
    return sj.current_state(spark, f"{run}/out", [key])


def weekly_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating per week, kept up to date as ratings arrive."""
    return _running(spark, data_dir, "weekly_trend_stream", sj.weekly_counts, "week")


def user_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per user, kept up to date as ratings arrive."""
    return _running(spark, data_dir, "user_activity_stream", lambda c: sj.activity_counts(c, "user_id"), "user_id")


def movie_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie, kept up to date as ratings arrive."""
    return _running(spark, data_dir, "movie_activity_stream", lambda c: sj.activity_counts(c, "movie_id"), "movie_id")


def first_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first rating time, kept up to date as ratings arrive."""
    times = _running(spark, data_dir, "first_activity_stream", sj.first_times, "user_id", ["user_id", "ts"])
    return sj.first_activity_view(times)
