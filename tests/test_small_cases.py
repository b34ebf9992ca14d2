"""Small exact cases and brute-force checks of the non-SQL operators."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starlog.functions.time import nearest_week
from starlog.operators import effects as fx
from starlog.operators.smoothing import loess_at, trend_curve
from starlog.plans import jobs
from starlog.sources.lines import parse_movie_lines, parse_rating_lines


def brute_loess(px, py, x0, span):
    """Direct local quadratic fit by weighted least squares, one target at a time."""
    n = len(px)
    q = math.floor(n * span + 1e-5)
    d = np.abs(px - x0)
    h = np.sort(d)[q - 1]
    u = (px - x0) / h if h > 0 else np.zeros(n)
    inside = np.abs(u) < 1 if h > 0 else d == 0
    w = np.where(inside, (1 - np.abs(u) ** 3) ** 3, 0.0)
    keep = w > 0
    deg = 2 if keep.sum() >= 3 else (1 if keep.sum() == 2 else 0)
    X = np.vander(u[keep], deg + 1, increasing=True)
    sw = np.sqrt(w[keep])
    coef, *_ = np.linalg.lstsq(X * sw[:, None], py[keep] * sw, rcond=None)
    return coef[0]


def test_genre_labels_split_trim_and_fold_case(spark):
    from starlog.functions import genre_labels

    rows = [("Comedy | comedy|Drama",), ("Drama|",), ("",), (None,), ("(no genres listed)",)]
    df = spark.createDataFrame(rows, "genres string")
    got = [r[0] for r in df.select(genre_labels("genres")).collect()]
    assert got == [["comedy", "drama"], ["drama"], [], None, ["(no genres listed)"]]


def test_nearest_week_rounds_half_week_up(spark):
    df = spark.createDataFrame([(947073599,), (947073600,)], "ts bigint")
    got = [r[0].strftime("%Y-%m-%d") for r in df.select(nearest_week("ts")).collect()]
    assert got == ["2000-01-02", "2000-01-09"]


def test_rating_lines_parse_or_reject_each_line_once(spark):
    # Made-up export lines covering the odd cases of a rating export.
    lines = [
        (1, "7::42::3.5::947073600"),
        (2, "8::42::4::947073600\r"),
        (3, "  9::43::5::947073601 "),
        (4, ""),
        (5, "7::42::n/a::947073600"),
        (6, "7\t42\t3\t947073600"),
        (7, "7::42::3::947073600::"),
        (8, "7::42::7::947073600"),
        (9, "7::42::3::947073600000"),
        (10, "7::42::3"),
        (11, "7::42::3.0::947073600"),
        (12, "7::42::4.25::947073600"),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    good, bad = parse_rating_lines(df)
    g = {r["line_no"]: (r["user_id"], r["movie_id"], r["rating"], r["ts"]) for r in good.collect()}
    b = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert g == {
        1: (7, 42, 3.5, 947073600),
        2: (8, 42, 4.0, 947073600),
        3: (9, 43, 5.0, 947073601),
        11: (7, 42, 3.0, 947073600),
    }
    assert b == {
        4: "empty",
        5: "bad_number",
        6: "field_count",
        7: "field_count",
        8: "out_of_range",
        9: "out_of_range",
        10: "field_count",
        12: "out_of_range",
    }


def test_movie_lines_keep_extra_separators_in_genres(spark):
    # Made-up catalogue lines with the odd cases of a catalogue export.
    lines = [
        (1, "42::Quiet Harbour (1987)::Drama"),
        (2, "43::Night Train (1999)::Comedy|Drama::extra"),
        (3, "44::No Genres (2001)"),
        (4, "45::Empty Genres (2002)::"),
        (5, "46::Carriage (2003)::Drama\r"),
        (6, ""),
        (7, "movie47::Bad Id (2004)::Drama"),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    good, bad = parse_movie_lines(df)
    g = {r["line_no"]: (r["movie_id"], r["title"], r["genres"]) for r in good.collect()}
    assert g == {
        1: (42, "Quiet Harbour (1987)", "Drama"),
        2: (43, "Night Train (1999)", "Comedy|Drama::extra"),
        3: (44, "No Genres (2001)", ""),
        4: (45, "Empty Genres (2002)", ""),
        5: (46, "Carriage (2003)", "Drama"),
    }
    assert {r["line_no"]: r["reason"] for r in bad.collect()} == {6: "empty", 7: "bad_id"}


def test_loess_matches_a_direct_weighted_fit(spark):
    rng = np.random.default_rng(5)
    px = np.sort(rng.uniform(0, 40, 60))
    py = np.sin(px / 6) + rng.normal(0, 0.2, 60)
    pts = spark.createDataFrame(pd.DataFrame({"x": px, "y": py}))
    targets = spark.createDataFrame(pd.DataFrame({"t": np.linspace(-5, 45, 23)}))
    for span in (0.2, 0.5, 0.75):
        got = {r["t"]: r["fit"] for r in loess_at(pts, "x", "y", targets, "t", span).collect()}
        for t, v in got.items():
            assert v == pytest.approx(brute_loess(px, py, t, span), rel=1e-8, abs=1e-8)


def test_loess_reproduces_a_quadratic(spark):
    px = np.arange(0.0, 30.0)
    py = 2.0 - 0.5 * px + 0.03 * px**2
    pts = spark.createDataFrame(pd.DataFrame({"x": px, "y": py}))
    curve = trend_curve(pts, "x", "y", 0.5, 80).toPandas().sort_values("pos")
    assert list(curve["pos"]) == list(range(80))
    expect = 2.0 - 0.5 * curve["x"] + 0.03 * curve["x"] ** 2
    assert np.allclose(curve["fit"], expect, atol=1e-9)


@pytest.fixture(scope="module")
def featured(spark, sf0001):
    return jobs.rating_features(spark, sf0001).select("user_id", "movie_id", "rating", "ts").cache()


def _warm_brute(f: pd.DataFrame) -> pd.Series:
    u = f.groupby("user_id")["fold"].nunique()
    m = f.groupby("movie_id")["fold"].nunique()
    return (f["user_id"].map(u) > 1) & (f["movie_id"].map(m) > 1)


def test_zero_penalty_equals_unshrunk_and_effects_shrink(featured):
    mu = fx.mean_value(featured)
    raw = featured.toPandas().groupby("movie_id")["rating"].mean() - mu
    totals = fx.key_totals(featured)
    zero = fx.movie_effect(totals, mu).toPandas().set_index("movie_id")["b_item"]
    five = fx.movie_effect(totals, mu, 5.0).toPandas().set_index("movie_id")["b_item"]
    assert np.allclose(raw.sort_index(), zero.sort_index(), rtol=0, atol=1e-12)
    assert (five.abs() <= zero.abs() + 1e-15).all()


def test_text_exports_round_trip(spark, sf0001, scratch_dir):
    from starlog.sources.text import read_items, read_ratings, write_items_text, write_ratings_text

    clean = jobs.clean_ratings(spark, sf0001)
    write_ratings_text(clean, f"{scratch_dir}/ratings")
    back = read_ratings(spark, f"{scratch_dir}/ratings")
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0

    movies = spark.read.parquet(f"{sf0001}/movies.parquet").filter(
        F.col("title").isNotNull() & F.col("genres").isNotNull() & ~F.col("title").contains("::")
    )
    write_items_text(movies, f"{scratch_dir}/movies")
    items = read_items(spark, f"{scratch_dir}/movies")
    assert items.exceptAll(movies).count() == 0 and movies.exceptAll(items).count() == 0
