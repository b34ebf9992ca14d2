"""Movie and user effects that together leave the least squared error.

Fitting one after the other gives each movie credit for the users it happened
to meet.  Here both sides are solved at once.  The user effects follow from the
movie effects, so only an equation per movie is left, which conjugate gradients
solve: each step carries one number per movie to its users and back, in one
pass over the ratings, and never forms the matrix.  The ratings are laid out by
user once, so a step shuffles one row per movie and task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlog.operators.joins import laid_by_user, lookup
from starlog.session import cut_lineage

#: Largest distance of any effect from its value at the minimum.
TOLERANCE = 1e-7
MOST_STEPS = 500
ROWS_PER_TASK = 1 << 22


def joint_effects(rows: DataFrame, lam: float, tolerance: float = TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """``movie_id, n, b_item`` and ``user_id, n, b_user`` that minimise the penalised squared error.

    ``rows(user_id, movie_id, residual)`` may repeat users and movies; each row
    counts.  ``lam``, the weight of the squared effects, must be above 0, or
    the minimum is not unique.  Without rows both tables are empty.

    The search stops once every effect is within ``tolerance`` of the minimum.
    A movie's equation outweighs its ties to all others by ``margin``, so no
    effect is further off than the largest remainder over its margin.
    """
    if lam <= 0:
        raise ValueError("lam must be above 0")
    cells = cut_lineage(rows.groupBy("user_id", "movie_id").agg(F.count("*").alias("n"), F.sum("residual").alias("total")))
    cells = laid_by_user(cells, ROWS_PER_TASK).sortWithinPartitions("user_id").persist(StorageLevel.DISK_ONLY)
    try:
        return _solved(cells, lam, tolerance)
    finally:
        cells.unpersist()


def _solved(cells: DataFrame, lam: float, tolerance: float) -> tuple[DataFrame, DataFrame]:
    user = Window.partitionBy("user_id")

    def share(value: Column) -> Column:
        return F.sum(value).over(user) / (F.sum("n").over(user) + lam)

    # What is left for the movies once every user has taken their share.
    shares = cells.select("movie_id", "n", "total", share(F.col("total")).alias("taken"), share(F.col("n")).alias("tied"))
    left = F.sum("total") - F.sum(F.col("n") * F.col("taken")), F.sum("n") + lam - F.sum(F.col("n") * F.col("tied"))
    state = shares.groupBy("movie_id").agg(F.sum("n").alias("n"), left[0].alias("rest"), left[1].alias("margin"))
    state = cut_lineage(state.withColumn("b_item", F.lit(0.0)).withColumn("step", F.col("rest") / (F.col("n") + lam)))

    weight = F.sum(F.col("rest") * F.col("rest") / (F.col("n") + lam))
    off = F.max(F.abs("rest") / F.col("margin"))
    size, error = state.agg(weight, off).first()
    for _ in range(MOST_STEPS):
        if error is None or error <= tolerance:
            break
        state = cut_lineage(state)
        met = lookup(cells, state.select("movie_id", "step"), "movie_id").select("movie_id", "n", share(F.col("n") * F.col("step")).alias("met"))
        back = met.groupBy("movie_id").agg(F.sum(F.col("n") * F.col("met")).alias("back"))
        state = state.join(back, "movie_id").withColumn("change", (F.col("n") + lam) * F.col("step") - F.col("back"))
        state = cut_lineage(state.drop("back"))
        length = size / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = state.withColumn("b_item", F.col("b_item") + length * F.col("step")).withColumn("rest", F.col("rest") - length * F.col("change"))
        before, (size, error) = size, state.agg(weight, off).first()
        state = state.withColumn("step", F.col("rest") / (F.col("n") + lam) + size / before * F.col("step")).drop("change")
    else:
        raise RuntimeError(f"effects are still up to {error} off after {MOST_STEPS} steps")

    movies = cut_lineage(state.select("movie_id", "n", "b_item"))
    own = (F.sum("total") - F.sum(F.col("n") * F.col("b_item"))) / (F.sum("n") + lam)
    users = lookup(cells, movies.select("movie_id", "b_item"), "movie_id").groupBy("user_id")
    return movies, cut_lineage(users.agg(F.sum("n").alias("n"), own.alias("b_user")))
