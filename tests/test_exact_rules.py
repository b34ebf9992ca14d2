"""Rules that only show on rare rows: ties, far extrapolation, huge numbers, new columns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from starlog.operators.smoothing import loess_values
from starlog.plans import jobs
from starlog.sources.lines import parse_rating_lines


@pytest.fixture(scope="module")
def tied(spark, tmp_path_factory):
    """Made-up ratings: movies 976 to 999 have only fives, in different numbers."""
    folder = str(tmp_path_factory.mktemp("tied"))
    rows = [(u, m, 5.0, 10**9 + u) for m in range(976, 1000) for u in range(m % 7 + 1)]
    rows += [(u, 1, 1.5 + u % 3, 10**9 + u) for u in range(11)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
    ratings.withColumn("device", F.lit("phone")).write.parquet(f"{folder}/ratings.parquet")
    movies = [(m, f"Movie {m} (1990)", "Drama") for m in [1, *range(976, 1000)]]
    spark.createDataFrame(movies, "movie_id bigint, title string, genres string").write.parquet(f"{folder}/movies.parquet")
    lines = [(k, f"{k % 3}::{999 - k}::1::1000000000") for k in range(20)]
    spark.createDataFrame(lines, "line_no bigint, line string").write.parquet(f"{folder}/rating_lines.parquet")
    return folder


def test_equal_means_are_ordered_by_movie(spark, tied):
    best = jobs.extreme_movies(spark, tied).where("side = 'best'").orderBy("pos").collect()
    assert [r.movie_id for r in best] == list(range(976, 986))


def test_equal_residuals_are_ordered_by_user_and_movie(spark, tied):
    worst = jobs.largest_residuals(spark, tied).orderBy("pos").collect()
    assert [(r.user_id, r.movie_id) for r in worst] == sorted((k % 3, 999 - k) for k in range(20))
    assert all(r.residual == pytest.approx(-4.0) for r in worst)


def test_profile_lists_stored_columns(spark, tied):
    assert [r.column_name for r in jobs.profile_ratings(spark, tied).orderBy("position").collect()][-1] == "device"


def test_movie_effect_writes_no_rating_rows(spark, tied):
    effect = jobs.movie_effect(spark, tied)
    assert effect.count() == 25
    saved = [f for f in effect.inputFiles() if "starlog-saved" in f]
    assert saved and spark.read.parquet(*saved).count() == 25


def test_a_time_beyond_64_bits_is_out_of_range(spark):
    lines = spark.createDataFrame([(1, "7::42::3.5::12345678901234567890"), (2, "7::42::3.5::x"), (3, "12345678901234567890::42::3.5::5")], "line_no bigint, line string")
    _, bad = parse_rating_lines(lines)
    assert {r.line_no: r.reason for r in bad.collect()} == {1: "out_of_range", 2: "bad_number", 3: "bad_number"}


@pytest.mark.parametrize("at", [-7900.0, 3.0, 150.0, 1000.0])
def test_smoothing_continues_a_parabola_exactly(at):
    x = np.arange(87.0)
    y = 0.5 - 0.01 * x + 0.0002 * x**2
    assert loess_values(x, y, np.array([at]), 17)[0] == pytest.approx(0.5 - 0.01 * at + 0.0002 * at**2, rel=1e-8)
