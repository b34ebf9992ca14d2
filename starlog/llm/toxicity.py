"""Toxicity scores from confirmed toxic texts and unlabelled text.

A linear classifier over the words of a text is trained with a non-negative
risk estimator: unlabelled text stands for clean text after the share that the
class prior expects to be toxic is taken off, and that difference is not
allowed to fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text import NON_LETTERS, slices, words

BUCKETS = 1 << 20
#: Bounds of the training sample.
MAX_TOXIC_TEXTS, MAX_UNLABELLED_TEXTS = 5_000, 15_000
#: Least likelihood ratio statistic of a word that is weighed; chance rarely gives as much to any of a million words.
LEAST_CONTRAST = 25.0


def _distinct(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice: its first row, and the (row, word bucket) pairs, each once."""
    for first, data, rows in slices(column):
        hashes, bounds = words(data, rows, NON_LETTERS)
        owner = np.repeat(np.arange(len(rows) - 1), np.diff(bounds))
        yield first, owner, (hashes >> np.uint64(44)).astype(np.int64)


def _present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, owner, bucket in _distinct(batch.column(1)):
            pairs = np.unique(owner * BUCKETS + bucket)
            rows = first + pairs // BUCKETS
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), batch.column(2).take(pa.array(rows)), pa.array(pairs % BUCKETS)], ["doc", "toxic", "bucket"])


#: Number of texts, and the text and word of every pair of the two that occurs.
Present = tuple[int, np.ndarray, np.ndarray]


def fit_non_negative(toxic: Present, unlabelled: Present, width: int, prior: float, steps: int = 400, decay: float = 2e-4) -> tuple[np.ndarray, float]:
    """Weights of ``width`` words and bias of a logistic classifier that minimise
    ``prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic))``."""
    w = np.zeros(width + 1)
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    sums = lambda x: np.bincount(x[1], w[x[2]], x[0]) + w[-1]
    mean_slope = lambda x, slopes: np.append(np.bincount(x[2], slopes[x[1]], width), slopes.sum()) / x[0]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        at_p, at_u = sums(toxic), sums(unlabelled)
        negative = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        slope_negative = mean_slope(unlabelled, sigmoid(at_u)) - prior * mean_slope(toxic, sigmoid(at_p))
        slope = prior * mean_slope(toxic, sigmoid(at_p) - 1) + slope_negative if negative >= 0 else -slope_negative
        slope[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, toxic: DataFrame, prior: float, id_col: str, text_col: str, seed: int = 5) -> tuple[np.ndarray, float]:
    """Fit word weights on a bounded sample; see ``score_toxicity``."""
    order = F.xxhash64(F.lit(seed), "doc")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")).where("doc is not null")
    known = toxic.select(F.col(id_col).alias("doc")).where("doc is not null").distinct().orderBy(order, "doc").limit(MAX_TOXIC_TEXTS).withColumn("toxic", F.lit(True))
    others = texts.select("doc").orderBy(order, "doc").limit(MAX_UNLABELLED_TEXTS).distinct().withColumn("toxic", F.lit(False))
    sample = texts.join(F.broadcast(known.unionByName(others)), "doc").select("doc", "text", "toxic")
    kind = sample.schema["doc"].dataType.simpleString()
    pairs = cut_lineage(sample.mapInArrow(_present, f"doc {kind}, toxic boolean, bucket long"))
    sizes = dict(pairs.groupBy("toxic").agg(F.count_distinct("doc")).collect())
    if not sizes.get(True) or not sizes.get(False):
        return np.zeros(BUCKETS, np.float32), -30.0
    shares = pairs.groupBy("bucket").agg(*[(F.count_if(F.col("toxic") == F.lit(x)) / sizes[x]).alias(n) for x, n in ((True, "p"), (False, "u"))])
    # How surprising a word's share of the toxic texts is, given its share of the others.
    usual = F.greatest("u", F.lit(0.5 / sizes[False]))
    contrast = 2 * sizes[True] * (F.col("p") * F.log(F.col("p") / usual) - F.col("p") + usual)
    telling = cut_lineage(shares.where("p > u").where(contrast >= LEAST_CONTRAST).select("bucket"))
    best = np.sort(telling.toArrow()["bucket"].to_numpy())  # at most BUCKETS
    if not len(best):
        return np.zeros(BUCKETS, np.float32), float(np.log(max(prior, 1e-9) / max(1 - prior, 1e-9)))
    rows = pairs.join(F.broadcast(telling), "bucket").groupBy("toxic", "doc").agg(F.array_sort(F.collect_set("bucket")).alias("buckets"))
    rows = rows.orderBy("toxic", "doc").select("toxic", "buckets").toArrow()  # at most as many rows as the sample has

    def present(kind: bool) -> Present:
        buckets = rows.filter(pc.equal(rows["toxic"], kind))["buckets"].combine_chunks()
        return sizes[kind], np.repeat(np.arange(len(buckets)), buckets.value_lengths()), np.searchsorted(best, buckets.flatten())

    weights = np.zeros(BUCKETS, np.float32)
    weights[best], bias = fit_non_negative(present(True), present(False), len(best), prior)
    return weights, bias


def score_toxicity(docs: DataFrame, toxic: DataFrame, prior: float, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3, train_on: DataFrame | None = None) -> DataFrame:
    """Score every document's whole text from 0 to 1.

    ``toxic`` holds the ids of confirmed toxic texts, ``prior`` the share of all
    texts that are toxic.  ``train_on`` limits the texts used for training (by
    default all of ``docs``).  Returns the input columns with ``score`` and
    ``predicted`` (1 from ``threshold`` up), which replace columns of these names.

    A null text scores as an empty one, by the bias alone.  Without toxic
    examples every score is near 0.
    """
    weights, bias = fit(docs if train_on is None else train_on, toxic, prior, id_col, text_col)
    used = np.flatnonzero(weights)
    model = docs.sparkSession.sparkContext.broadcast((used, weights[used], bias))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        used, values, bias = model.value
        weights = np.zeros(BUCKETS, np.float32)
        weights[used] = values
        sums = np.full(len(texts), bias)
        for first, owner, bucket in _distinct(texts):
            weighed = weights[bucket] != 0
            pairs = np.unique(owner[weighed] * BUCKETS + bucket[weighed])
            sums[first:] += np.bincount(pairs // BUCKETS, weights[pairs % BUCKETS], len(texts) - first)
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    scored = docs.drop("score", "predicted").withColumn("score", score(F.col(text_col).cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
