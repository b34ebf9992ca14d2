"""Local quadratic regression (LOESS) over small effect or trend tables.

The smoother runs on aggregated points (one per movie age, tenure year or
week), whose number is bounded by the calendar rather than by the data.  It
is evaluated once per distinct target value, spread over tasks, and the
results are joined back by key, never once per rating.

For a target ``x0`` over ``n`` points with span ``s``: ``q = floor(n*s + 1e-5)``,
``h`` is the ``q``-th smallest ``|x - x0|``, weights are tricube
``(1 - |u|^3)^3`` for ``u = (x - x0)/h`` inside ``(-1, 1)``, and the fit is
the weighted least-squares quadratic's value at ``x0``, solved in closed form
with NumPy inside each task.  With fewer than three positive weights it
falls back to a weighted line, then a weighted mean, then null.  Targets
outside the points' range are extrapolated by the same local fit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of target-point distances held in memory at once by a task.
_CELLS_PER_CHUNK = 4_000_000


def loess_values(px: np.ndarray, py: np.ndarray, x0: np.ndarray, q: int) -> np.ndarray:
    """Local quadratic fits of ``py`` on ``px`` at every ``x0``; NaN where none.

    ``q`` is the number of nearest points that sets each bandwidth.
    """
    out = np.full(len(x0), np.nan)
    n = len(px)
    if n == 0 or q < 1 or len(x0) == 0:
        return out
    k = min(q, n)
    step = max(1, _CELLS_PER_CHUNK // n)
    for lo in range(0, len(x0), step):
        t = x0[lo : lo + step, None]
        dx = px[None, :] - t
        d = np.abs(dx)
        h = np.partition(d, k - 1, axis=1)[:, k - 1 : k]
        pos_h = h > 0
        u = np.where(pos_h, d / np.where(pos_h, h, 1.0), 0.0)
        inside = np.where(pos_h, u < 1, d == 0)
        w = np.where(inside, (1 - u**3) ** 3, 0.0)
        npos = np.sum(w > 0, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            # Solved around the points' weighted mean and in units of their
            # spread, then read off at the target, which may lie far outside.
            s0 = np.sum(w, axis=1, keepdims=True)
            mean_x, mean_y = np.sum(w * dx, axis=1, keepdims=True) / s0, np.sum(w * py, axis=1, keepdims=True) / s0
            v, r = dx - mean_x, py[None, :] - mean_y
            spread = np.sqrt(np.sum(w * v * v, axis=1, keepdims=True) / s0)
            v, at = v / spread, (-mean_x / spread)[:, 0]
            share = w / s0
            m3, m4 = np.sum(share * v**3, axis=1), np.sum(share * v**4, axis=1)
            t1, t2 = np.sum(share * v * r, axis=1), np.sum(share * v * v * r, axis=1)
            den = m4 - m3 * m3 - 1
            curve = (t2 - m3 * t1) / den
            quadratic = at * (t1 - m3 * curve) + (at * at - 1) * curve
            straight = at * t1
            fit = np.where((npos >= 3) & (den > 1e-14), quadratic, np.where((npos >= 2) & (spread[:, 0] > 0), straight, 0.0))
            fit = np.where(npos >= 1, mean_y[:, 0] + fit, np.nan)
        out[lo : lo + step] = fit
    return out


def loess_at(
    points: DataFrame,
    x: str,
    y: str,
    targets: DataFrame,
    at: str,
    span: float,
    out: str = "fit",
) -> DataFrame:
    """LOESS of ``y`` on ``x`` over ``points``, evaluated at ``targets[at]``.

    Returns one row per distinct non-null target: ``at`` and ``out``.  Points
    are not weighted by any count column.  The targets stay distributed: each
    task fits its own share against the broadcast points.
    """
    spark = points.sparkSession
    pts = points.select(F.col(x).cast("double").alias("_px"), F.col(y).cast("double").alias("_py"))
    pts = pts.filter(F.col("_px").isNotNull() & F.col("_py").isNotNull())
    # One point per week, movie age or tenure year: valid times span 317 years,
    # so there are at most about 16,500 of them, however many ratings.
    rows = pts.collect()
    n = len(rows)
    q = int(math.floor(n * span + 1e-5))
    shipped = spark.sparkContext.broadcast(
        (np.array([r[0] for r in rows], dtype=float), np.array([r[1] for r in rows], dtype=float))
    )
    tg = targets.select(F.col(at)).filter(F.col(at).isNotNull()).distinct()
    schema = T.StructType([tg.schema[at], T.StructField(out, T.DoubleType())])

    def fit(batches):
        px, py = shipped.value
        for pdf in batches:
            vals = loess_values(px, py, pdf[at].to_numpy(dtype=float), q)
            yield pd.DataFrame({at: pdf[at], out: pd.Series(vals).where(~np.isnan(vals), None)})

    return tg.mapInPandas(fit, schema)


def even_grid(points: DataFrame, x: str, size: int = 80, out: str = "x") -> DataFrame:
    """``size`` evenly spaced values from the smallest to the largest ``x``.

    Rows ``(pos, x)`` with ``x_i = min + i * (max - min) / (size - 1)``.
    """
    rng = points.agg(F.min(F.col(x).cast("double")).alias("_lo"), F.max(F.col(x).cast("double")).alias("_hi"))
    return rng.filter(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("pos"), "_lo", "_hi"
    ).select(
        F.col("pos").cast("int").alias("pos"),
        (F.col("_lo") + F.col("pos") * (F.col("_hi") - F.col("_lo")) / F.lit(size - 1)).alias(out),
    )


def trend_curve(points: DataFrame, x: str, y: str, span: float = 0.75, size: int = 80) -> DataFrame:
    """A smooth curve through ``(x, y)`` points as ``size`` rows of ``(pos, x, fit)``."""
    grid = even_grid(points, x, size, "x")
    fitted = loess_at(points, x, y, grid, "x", span, "fit")
    return grid.join(fitted, "x", "left").select("pos", "x", "fit")
