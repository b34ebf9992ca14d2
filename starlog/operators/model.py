"""The additive model ladder: fit once, score new rows, measure RMSE.

Models, from the baseline to the final one (``lam`` shrinks movie effects):

====================  ================================================
``m0``                mu
``m1``                mu + movie effect
``m2``                mu + movie effect + user effect
``m3``                mu + shrunk movie effect
``m4``                mu + shrunk movie effect + user effect
``m4_joint``          mu + shrunk movie effect + shrunk user effect
``m5``                ``m4`` + smoothed movie-age effect
``m6``                ``m4`` + raw movie-age effect + smoothed tenure effect
``m7``                ``m6`` + last effect (per user, or per genres)
``genre``             ``m5`` + smoothed tenure effect + genre effect
====================  ================================================

The user effect is fitted against the unshrunk movie effect and then paired
with the shrunk one; later effects are fitted against raw, not smoothed,
earlier ones.  Every effect table is saved once fitted, so the plan of
each later stage starts from saved tables instead of the whole chain before it.
A missing term gives a null prediction; predictions are not clamped.
In ``genre`` a row of unknown age takes the unsmoothed effect of that group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlog.operators import effects as fx
from starlog.operators.joins import lookup
from starlog.operators.smoothing import loess_at
from starlog.session import cut_lineage

MODELS = ("m0", "m1", "m2", "m3", "m4", "m4_joint", "m5", "m6", "m7")
DEFAULT_LAM = 2.2
AGE_BELOW = 87
AGE_SPAN = 0.2
TENURE_SPAN = 0.5


@dataclass(frozen=True)
class LadderFit:
    """Effect tables of every model in the ladder, each fitted when first read.

    The training rows meet the user effects once, to sum what the movie and
    user effects leave of the ratings per movie age and tenure (and genres).
    The age, tenure and genre effects follow from these sums, of which there
    are few, so that nothing is saved per rating.  Rows that lie by user are
    not shuffled for any effect.
    """

    mu: float
    lam: float
    totals: DataFrame  # movie_id, total, n
    rows: DataFrame  # training rows with both movie effects, _b_raw and b_item
    last_key: str
    age_below: float
    age_span: float
    tenure_span: float

    @cached_property
    def movie(self) -> DataFrame:
        """``movie_id, b_item, n``, unshrunk."""
        return fx.movie_effect(self.totals, self.mu)

    @cached_property
    def movie_shrunk(self) -> DataFrame:
        """``movie_id, b_item, n``, shrunk by ``lam``."""
        return fx.movie_effect(self.totals, self.mu, self.lam)

    @cached_property
    def user(self) -> DataFrame:
        """``user_id, b_user, n``, against the unshrunk movie effect."""
        return self._effect(self.rows, "user_id", "b_user", "_b_raw")

    @cached_property
    def user_shrunk(self) -> DataFrame:
        """``user_id, b_user, n``, shrunk and against the shrunk movie effect."""
        return self._effect(self.rows, "user_id", "b_user", "b_item", lam=self.lam)

    @cached_property
    def age(self) -> DataFrame:
        """``item_age, b_age, n``."""
        return self._later_effect(self._left_over, "item_age", "b_age")

    @cached_property
    def age_points(self) -> DataFrame:
        """The trimmed age effect, the points of its smoother."""
        return fx.trim_effect(self.age, "item_age", self.age_below)

    @cached_property
    def tenure(self) -> DataFrame:
        """``tenure, b_tenure, n``."""
        return self._later_effect(self._with_age, "tenure", "b_tenure", "b_age")

    @cached_property
    def last(self) -> DataFrame:
        """``last_key, b_last, n``."""
        if self.last_key == "user_id":
            return self.user_terms.select("user_id", "b_last", "n")
        return self._later_effect(self._with_tenure, self.last_key, "b_last", "b_age", "b_tenure")

    @cached_property
    def user_terms(self) -> DataFrame:
        """``user_id, b_user, b_last, n``: both user effects of the final model, for a ladder that ends in one.

        The user effect leaves a mean of zero beside the unshrunk movie effect,
        so the mean that the last stage finds is that of the other effects'
        difference from it.
        """
        rows = fx.null_safe_attach(self.rows, self.age, "item_age", "b_age")
        rows = fx.null_safe_attach(rows, self.tenure, "tenure", "b_tenure")
        moved = F.col("_b_raw") - F.col("b_item") - F.col("b_age") - F.col("b_tenure")
        means = [F.avg(fx.residual(self.mu, "_b_raw")).alias("b_user"), F.avg(moved).alias("b_last")]
        return cut_lineage(rows.groupBy("user_id").agg(*means, F.count(F.lit(1)).alias("n")))

    @cached_property
    def genre(self) -> DataFrame:
        """``genres, b_genre, n``; the ladder must have been given the genres."""
        return self._later_effect(self._with_tenure, "genres", "b_genre", "b_age", "b_tenure")

    def _effect(self, rows: DataFrame, key: str, name: str, *earlier: str, lam: float = 0.0) -> DataFrame:
        return cut_lineage(fx.group_effect(rows, key, fx.residual(self.mu, *earlier), name, lam))

    def _later_effect(self, sums: DataFrame, key: str, name: str, *earlier: str) -> DataFrame:
        left = reduce(lambda r, e: r - F.col("n") * F.col(e), earlier, F.col("left"))
        return cut_lineage(sums.groupBy(key).agg((F.sum(left) / F.sum("n")).alias(name), F.sum("n").alias("n")))

    @cached_property
    def _left_over(self) -> DataFrame:
        """Per movie age and tenure, and genres if they are kept: the sum ``left`` over by the movie and user effects, and ``n``."""
        rows = lookup(self.rows.drop("_b_raw"), self.user.select("user_id", "b_user", "n"), "user_id", counts="n")
        keys = [k for k in ("item_age", "tenure", "genres") if k in rows.columns]
        left = F.sum(fx.residual(self.mu, "b_item", "b_user")).alias("left")
        return cut_lineage(rows.groupBy(*keys).agg(left, F.count(F.lit(1)).alias("n")))

    @cached_property
    def _with_age(self) -> DataFrame:
        return fx.null_safe_attach(self._left_over, self.age, "item_age", "b_age")

    @cached_property
    def _with_tenure(self) -> DataFrame:
        return fx.null_safe_attach(self._with_age, self.tenure, "tenure", "b_tenure")


def fit_ladder(
    train: DataFrame,
    lam: float = DEFAULT_LAM,
    last_key: str = "user_id",
    with_genres: bool = False,
    age_below: float = AGE_BELOW,
    age_span: float = AGE_SPAN,
    tenure_span: float = TENURE_SPAN,
) -> LadderFit:
    """The ladder over ``train`` (rows of rating features); ``with_genres`` keeps the column that ``genre`` needs."""
    mu = fx.mean_value(train)
    totals = cut_lineage(fx.key_totals(train))
    both = totals.select("movie_id", fx.shrunk_mean(mu).alias("_b_raw"), fx.shrunk_mean(mu, lam).alias("b_item"), "n")
    keep = ["user_id", "movie_id", "rating", "item_age", "tenure"]
    keep += [k for k in [last_key, *(["genres"] if with_genres else [])] if k not in keep]
    rows = lookup(train.select(*dict.fromkeys(keep)), both, "movie_id", counts="n")
    return LadderFit(mu, lam, totals, rows, last_key, age_below, age_span, tenure_span)


def smoothed_age(fit: LadderFit, at: DataFrame) -> DataFrame:
    """Smoothed movie-age effect at the distinct ages of ``at``: ``item_age, b_age_smooth``."""
    return loess_at(fit.age_points, "item_age", "b_age", at, "item_age", fit.age_span, "b_age_smooth")


def smoothed_tenure(fit: LadderFit, at: DataFrame) -> DataFrame:
    """Smoothed tenure effect at the distinct tenures of ``at``: ``tenure, b_tenure_smooth``."""
    return loess_at(fit.tenure, "tenure", "b_tenure", at, "tenure", fit.tenure_span, "b_tenure_smooth")


def _nullable_lookup(df: DataFrame, table: DataFrame, key: str, name: str) -> DataFrame:
    # A key that may be null is split into (is null, value) so that the null
    # group matches as an ordinary equi-join key.
    k_null, k_val = f"_{key}_null", f"_{key}_val"
    t = table.select(
        F.col(key).isNull().alias(k_null), F.coalesce(F.col(key).cast("string"), F.lit("")).alias(k_val), name
    )
    d = df.withColumn(k_null, F.col(key).isNull()).withColumn(
        k_val, F.coalesce(F.col(key).cast("string"), F.lit(""))
    )
    return lookup(d, t, [k_null, k_val], "left").drop(k_null, k_val)


def _one_table(tables: list[DataFrame], key: str) -> DataFrame:
    """Several effect tables of one key as one, so that the rows to score are joined to it once; only the first keeps ``n``."""
    tables = [tables[0], *[t.drop("n") for t in tables[1:]]]
    if len(tables) == 1:
        return tables[0]
    return cut_lineage(reduce(lambda a, b: a.join(b, key, "full"), tables))


def attach_terms(rows: DataFrame, fit: LadderFit, models=MODELS, at: DataFrame | None = None) -> DataFrame:
    """Attach every effect column the given models need to the rows to score.

    All movie effects arrive in one join, and all user effects in another.
    ``at`` may hold every ``item_age`` and ``tenure`` of the rows, which are
    then not searched for them.
    """
    at = rows if at is None else at
    need = set(models)
    movie, user = [], []
    if need & {"m1", "m2"}:
        movie.append(fit.movie.select("movie_id", F.col("b_item").alias("t_item"), "n"))
    if need & {"m3", "m4", "m4_joint", "m5", "m6", "m7", "genre"}:
        movie.append(fit.movie_shrunk.select("movie_id", F.col("b_item").alias("t_item_s"), "n"))
    ends_in_user = "m7" in need and fit.last_key == "user_id"
    if ends_in_user:
        user.append(fit.user_terms.select("user_id", F.col("b_user").alias("t_user"), F.col("b_last").alias("t_last"), "n"))
    elif need & {"m2", "m4", "m5", "m6", "m7", "genre"}:
        user.append(fit.user.select("user_id", F.col("b_user").alias("t_user"), "n"))
    if "m4_joint" in need:
        user.append(fit.user_shrunk.select("user_id", F.col("b_user").alias("t_user_s"), "n"))
    out = rows
    for key, tables in (("movie_id", movie), ("user_id", user)):
        if tables:
            # Keys with very many training rows are taken to have many in the rows to score.
            out = lookup(out, _one_table(tables, key), key, counts="n")
    if "m7" in need and not ends_in_user:
        out = _nullable_lookup(out, fit.last.select(fit.last_key, F.col("b_last").alias("t_last")), fit.last_key, "t_last")
    if "genre" in need:
        out = _nullable_lookup(out, fit.genre.select("genres", F.col("b_genre").alias("t_genre")), "genres", "t_genre")
    if need & {"m6", "m7", "genre"}:
        out = _nullable_lookup(out, fit.age.withColumnRenamed("b_age", "t_age"), "item_age", "t_age")
        sm = smoothed_tenure(fit, at.select("tenure")).withColumnRenamed("b_tenure_smooth", "t_tenure_sm")
        out = out.join(F.broadcast(sm), "tenure", "left")
    if need & {"m5", "genre"}:
        sm = smoothed_age(fit, at.select("item_age")).withColumnRenamed("b_age_smooth", "t_age_sm")
        out = out.join(F.broadcast(sm), "item_age", "left")
    if "genre" in need:
        out = out.withColumn("t_age_known", F.when(F.col("item_age").isNull(), F.col("t_age")).otherwise(F.col("t_age_sm")))
    return out


def prediction(fit: LadderFit, model: str) -> Column:
    """The prediction column of ``model`` over rows from :func:`attach_terms`."""
    mu = F.lit(fit.mu)
    terms = {
        "m0": [],
        "m1": ["t_item"],
        "m2": ["t_item", "t_user"],
        "m3": ["t_item_s"],
        "m4": ["t_item_s", "t_user"],
        "m4_joint": ["t_item_s", "t_user_s"],
        "m5": ["t_item_s", "t_user", "t_age_sm"],
        "m6": ["t_item_s", "t_user", "t_age", "t_tenure_sm"],
        "m7": ["t_item_s", "t_user", "t_age", "t_tenure_sm", "t_last"],
        "genre": ["t_item_s", "t_user", "t_age_known", "t_tenure_sm", "t_genre"],
    }[model]
    p = mu
    for t in terms:
        p = p + F.col(t)
    return p


def predict(rows: DataFrame, fit: LadderFit, model: str = "m7") -> DataFrame:
    """``rows`` with a ``prediction`` column from ``model``."""
    scored = attach_terms(rows, fit, [model])
    return scored.withColumn("prediction", prediction(fit, model))


def rmse(scored: DataFrame, prediction: str = "prediction", label: str = "rating") -> DataFrame:
    """One row: ``n``, ``n_unscored``, ``rmse`` (null if any prediction is
    null) and ``rmse_scored`` over the predicted rows."""
    err2 = F.pow(F.col(prediction) - F.col(label), 2)
    n_unscored = F.count_if(F.col(prediction).isNull())
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        n_unscored.alias("n_unscored"),
        F.when(n_unscored == 0, F.sqrt(F.avg(err2))).alias("rmse"),
        F.sqrt(F.avg(err2)).alias("rmse_scored"),
    )


def compare_models(rows: DataFrame, fit: LadderFit, models=MODELS) -> DataFrame:
    """Per model: ``n_unscored``, ``rmse`` and ``rmse_scored`` over ``rows``.

    All effects are attached in one pass and every model is scored by the
    same aggregate, then unpivoted to one row per model.
    """
    scored = attach_terms(rows, fit, models)
    aggs = []
    for m in models:
        p = prediction(fit, m)
        err2 = F.pow(p - F.col("rating"), 2)
        nu = F.count_if(p.isNull())
        aggs.append(
            F.struct(
                F.lit(m).alias("model"),
                nu.alias("n_unscored"),
                F.when(nu == 0, F.sqrt(F.avg(err2))).alias("rmse"),
                F.sqrt(F.avg(err2)).alias("rmse_scored"),
            ).alias(m)
        )
    wide = scored.agg(*aggs)
    return wide.select(F.inline(F.array(*[F.col(m) for m in models])))


def error_by(scored: DataFrame, *keys: str, prediction: str = "prediction", label: str = "rating") -> DataFrame:
    """Per key: ``n``, ``n_unscored``, ``mean_residual`` and ``rmse``.

    The residual is ``label - prediction``; its mean and the RMSE are taken
    over the predicted rows.  Sums combine map-side, so a key holding most
    rows is never gathered in one task.
    """
    resid = F.col(label) - F.col(prediction)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(prediction).isNull()).alias("n_unscored"),
        F.avg(resid).alias("mean_residual"),
        F.sqrt(F.avg(resid * resid)).alias("rmse"),
    )
