"""Importance resampling of raw text towards a quality target.

Two generative models count hashed n-grams: one over texts marked good, one
over all texts.  A document's log-ratio under the two models says how much more
likely it is as good text.  Adding Gumbel noise and keeping the k largest sums
draws k documents without replacement, in proportion to their likelihood ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text import mix, running_hash, slices, words

#: Hash buckets of the byte n-grams; one more holds words that repeat the word before them, and one all other words.
BUCKETS = 1 << 16
NGRAM = 4
#: Occurrences that each n-gram is taken to have in both models beforehand.
PRIOR = 50.0
#: N-grams that every text's log-ratio is scaled to: else the longest texts always come first or last.
LENGTH = 100
#: Log-ratio that speaks against a text. Above it, ratios differ by topic and language more than by quality.
LEAST_RATIO = -10.0
#: Most texts that the target model is fitted on, chosen by a seeded hash of their id.
MAX_TARGET_TEXTS = 20_000


def _features(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of some texts, and the text that each stands in."""
    total, factor = running_hash(data)
    owner = np.repeat(np.arange(len(rows) - 1, dtype=np.int32), np.diff(rows))
    ends = np.minimum(np.arange(len(data)) + NGRAM, rows[1:][owner]) if len(data) else np.zeros(0, np.int64)
    grams = mix((total[ends] - total[: len(data)]) * factor[: len(data)]) >> np.uint64(48)
    hashes, bounds = words(data, rows)
    repeats = np.zeros(len(hashes), np.int64)
    repeats[1:] = hashes[1:] == hashes[:-1]
    repeats[bounds[:-1][bounds[:-1] < len(hashes)]] = 0
    word_owner = np.repeat(np.arange(len(rows) - 1, dtype=np.int32), np.diff(bounds))
    return np.concatenate([grams.astype(np.int64), BUCKETS + repeats]), np.concatenate([owner, word_owner])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS + 2), np.int64)
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False)
        for first, data, rows in slices(batch.column(0)):
            grams, owner = _features(data, rows)
            counts[0] += np.bincount(grams, minlength=BUCKETS + 2)
            counts[1] += np.bincount(grams[good[first + owner]], minlength=BUCKETS + 2)
    seen = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], ["bucket", "raw", "target"])


def fit_log_ratios(texts: DataFrame) -> np.ndarray:
    """Log-ratio of the target model to the raw model per bucket, from
    ``texts(text, good)``; zero everywhere without target texts."""
    rows = texts.mapInArrow(_count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    raw, target = np.zeros(BUCKETS + 2), np.zeros(BUCKETS + 2)
    for bucket, n, m in rows:  # at most one row per bucket
        raw[bucket], target[bucket] = n, m
    if not target.sum():
        return np.zeros(BUCKETS + 2)
    ratio = np.zeros(BUCKETS + 2)
    for part in (slice(0, BUCKETS), slice(BUCKETS, None)):
        share = raw[part] / max(raw[part].sum(), 1)
        # Both counts are shrunk towards each other, so a rare n-gram says little either way.
        ratio[part] = np.log((target[part] + PRIOR) / (target[part].sum() * share + PRIOR))
    return ratio


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, by repeated histograms of 4096 bins;
    minus infinity if there are no more than k rows."""
    low, high, total = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if total <= k:
        return float("-inf")
    if k <= 0:
        return float("inf")
    while low < high:
        width = (high - low) / 4096
        bin_ = F.least(F.floor((F.col(column) - low) / width), F.lit(4095))
        inside = rows.where(F.col(column).between(low, high))
        bins = inside.groupBy(bin_.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for row in sorted(bins, key=lambda r: -r.bin):
            if row.n >= k:
                break
            k -= row.n
        low, high = row.low, row.high
    return low


def resample(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int | None = None, seed: int = 11) -> DataFrame:
    """Draw ``k`` documents in proportion to how likely they are as good text.

    ``good`` holds the ids of texts that are known to be good.  Without ``k``,
    as many documents are drawn as have a log-ratio of ``LEAST_RATIO`` or more.  Returns the drawn rows with all their columns, and
    ``log_ratio`` and ``draw_key`` (the sum with the noise; input columns of
    these names are replaced).

    Null and empty texts have ratio 0.  Repeated rows get equal keys and are
    drawn together, as are ties at the cut.  Without good texts all ratios are
    0: then nothing speaks against any document and all are drawn unless ``k``
    is given.
    """
    chosen = good.select(F.col(id_col).alias("_good")).where("_good is not null").distinct()
    chosen = chosen.orderBy(F.xxhash64(F.lit(seed), "_good"), "_good").limit(MAX_TARGET_TEXTS)
    docs = docs.drop("log_ratio", "draw_key")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    marked = texts.join(F.broadcast(chosen), F.col("_id") == F.col("_good"), "left")
    ratios = docs.sparkSession.sparkContext.broadcast(fit_log_ratios(marked.select("_text", F.col("_good").isNotNull().alias("good"))))


    @F.arrow_udf("double")
    def log_ratio(column: pa.Array) -> pa.Array:
        sums = np.zeros(len(column))
        for first, data, rows in slices(column):
            grams, owner = _features(data, rows)
            total, count = np.bincount(owner, ratios.value[grams], len(rows) - 1), np.bincount(owner, minlength=len(rows) - 1)
            sums[first : first + len(rows) - 1] = LENGTH * total / (count + LENGTH / 2)
        return pa.array(sums)

    uniform = (F.pmod(F.xxhash64(F.lit(seed), id_col, text_col), F.lit(1 << 40)) + F.lit(0.5)) / F.lit(float(1 << 40))
    scored = docs.withColumn("log_ratio", log_ratio(F.col(text_col).cast("string"))).withColumn("draw_key", F.col("log_ratio") - F.log(-F.log(uniform)))
    # Only the keys are saved to find the cut; the texts are scored again on their way out, which moves none of them.
    keys = cut_lineage(scored.select("log_ratio", "draw_key"))
    if k is None:
        k = keys.where(F.col("log_ratio") >= LEAST_RATIO).count()
    return scored.where(F.col("draw_key") >= F.lit(kth_largest(keys, "draw_key", k)))
