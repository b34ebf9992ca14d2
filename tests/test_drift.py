"""Drift between the log and the new export against pandas counts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starlog.operators.drift import value_drift
from starlog.plans import jobs
from starlog.plans.base import RatingData


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_drift_equals_plain_counts(spark, request, folder):
    data = request.getfixturevalue(folder)
    d = RatingData(spark, data)
    names = ["rating", "item_age", "tenure", "genres", "movie_id"]
    old, new = ([tuple(r) for r in rows.select(*names).collect()] for rows in (d.features(), d.new_features()))
    text = lambda k, v: None if v is None else str(float(v)) if k == 0 else v if k == 3 else str(int(v))
    counts = {}
    for side, rows in enumerate((old, new)):
        for row in rows:
            for k, v in enumerate(row):
                counts.setdefault((names[k], text(k, v)), [0, 0])[side] += 1
    got = {(r.feature, r.value): r for r in jobs.export_drift(spark, data).collect()}
    assert {k: [r.n_log, r.n_new] for k, r in got.items()} == counts
    for (feature, _), r in got.items():
        p, q = r.n_log / len(old), r.n_new / len(new)
        assert math.isclose(r.share_log, p) and math.isclose(r.share_new, q)
        assert r.z is None if p in (0, 1) else math.isclose(r.z, (q - p) / math.sqrt(p * (1 - p) / len(new)), abs_tol=1e-9)
        expected = sum(abs(a / len(old) - b / len(new)) for (f, _), (a, b) in counts.items() if f == feature) / 2
        assert math.isclose(r.distance, expected, abs_tol=1e-9)


def test_drift_without_new_rows(spark):
    old = spark.createDataFrame([(1,), (None,)], "x int")
    got = value_drift(old, old.limit(0), {"x": F.col("x")}).collect()
    assert {(r.value, r.n_log, r.n_new, r.share_log, r.share_new, r.z, r.distance) for r in got} == {("1", 1, 0, 0.5, None, None, None), (None, 1, 0, 0.5, None, None, None)}
