"""Streams end equal to their batch jobs, also across a stop and restart."""

from __future__ import annotations

import pytest

from frames import assert_same_rows
from starlog.plans import jobs
from starlog.sources.clean import is_valid_rating
from starlog.sources.tables import RATINGS_SCHEMA, read_table
from starlog.streaming import jobs as sj
from starlog.streaming import tables

PAIRS = {
    "clean": (tables.clean_ratings_stream, jobs.clean_ratings),
    "lines": (tables.rating_lines_stream_ingest, jobs.ingest_rating_lines),
    "weeks": (tables.weekly_trend_stream, jobs.weekly_trend),
    "users": (tables.user_activity_stream, jobs.user_activity),
    "first": (tables.first_activity_stream, jobs.first_activity),
    "movies": (tables.movie_activity_stream, jobs.movie_activity),
}


@pytest.mark.parametrize("name", PAIRS)
def test_stream_equals_batch(spark, sf0001, odd_dir, name):
    stream, batch = PAIRS[name]
    for folder in (sf0001, odd_dir):
        assert_same_rows(stream(spark, folder).toPandas(), batch(spark, folder).toPandas())


def test_restart_neither_loses_nor_repeats_rows(spark, sf0001, scratch_dir):
    """The second half arrives after a stop, cut into files that are batches of their own."""
    halves = read_table(spark, sf0001, "ratings").randomSplit([0.5, 0.5], seed=3)
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    for half in halves:
        half.repartition(3).write.mode("append").parquet(landing)
        arriving = sj.rating_stream(spark, landing, bytes_per_batch=1)
        sj.wait_all(sj.start_clean_ratings(arriving, f"{out}/rows", f"{out}/rows_checkpoint"))
        count = lambda c: sj.activity_counts(c, "movie_id")
        sj.wait_all([sj.start_running_aggregate(arriving, count, f"{out}/counts", f"{out}/counts_checkpoint", "movies")])
    assert_same_rows(spark.read.parquet(f"{out}/rows/clean").toPandas(), jobs.clean_ratings(spark, sf0001).toPandas())
    assert_same_rows(sj.current_state(spark, f"{out}/counts", ["movie_id"]).toPandas(), jobs.movie_activity(spark, sf0001).toPandas())


def test_each_rating_is_looked_up_once_in_the_state(spark, sf0001, scratch_dir):
    ratings = sj.rating_stream(spark, tables._stored(sf0001, "ratings"))
    query = sj.start_running_aggregate(ratings, lambda c: sj.activity_counts(c, "user_id"), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", "users")
    sj.wait_all([query])
    seen = next(o for p in query.recentProgress for o in p["stateOperators"] if o["operatorName"] == "dedupe")
    valid = read_table(spark, sf0001, "ratings").where(is_valid_rating()).count()
    assert seen["customMetrics"]["rocksdbGetCount"] == valid > 0


def test_first_times_keep_users_and_times_only(spark, scratch_dir, monkeypatch):
    """Neither movies nor scores are shuffled or kept, though they decide which ratings are valid."""
    seen, first = [], sj.first_times
    monkeypatch.setattr(sj, "first_times", lambda clean: seen.append(clean.columns) or first(clean))
    rows = [(1, 5, 4.0, 90), (1, 5, 4.0, 90), (1, 6, 3.0, 90), (1, 7, 9.0, 10), (1, None, 3.0, 20), (1, 6, None, 30), (1, 8, 3.0, 70), (2, 5, 4.0, None), (3, 5, 0.5, 50)]
    spark.createDataFrame(rows, RATINGS_SCHEMA).write.parquet(f"{scratch_dir}/ratings.parquet")
    got = tables.first_activity_stream(spark, scratch_dir).selectExpr("user_id", "unix_timestamp(first_rated_at)", "first_year")
    assert sorted(map(tuple, got.collect())) == [(1, 70, 1970), (3, 50, 1970)]
    assert seen == [["user_id", "ts"]]
