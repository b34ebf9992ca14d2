"""Centroid clustering of integer vectors by scalar lookup tables.

Vectors are rounded down to integers once.  Each round tabulates, for every
dimension, the squared difference of each occurring value from every
centroid.  A vector's distances are then sums of table entries, one gather
per dimension.  Tasks return only their clusters' sums and counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Integers from here on are left out: sums of their squared differences may not fit 64 bits.
TOO_LARGE = 1 << 27
#: Vectors whose distances are summed at once.
ROWS = 8192


def table_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all points (rows) to all centroids (columns)."""
    total = np.zeros((len(points), len(centroids)), np.int64)
    for d in range(points.shape[1]):
        values, place = np.unique(points[:, d], return_inverse=True)
        table = (values[:, None] - centroids[None, :, d]) ** 2
        total += table[place]
    return total


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            yield part, part.column("_point").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _sums(centroids: np.ndarray):
    """Per task and cluster: the number of its vectors and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, points in _blocks(batches, centroids.shape[1]):
            nearest = table_distances(points, centroids).argmin(axis=1)  # the first of equal ones
            count += np.bincount(nearest, minlength=len(centroids))
            np.add.at(total, nearest, points)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids), dtype=np.int32), "count": count, "total": total.tolist()})

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, points in _blocks(batches, centroids.shape[1]):
            distances = table_distances(points, centroids)
            nearest = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("_id"), pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(points)), nearest])],
                ["_id", "cluster", "distance"],
            )

    return run


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; a centroid without vectors stays."""
    sums = points.mapInArrow(_sums(centroids), "cluster int, count long, total array<long>").where("count > 0")
    sums = sums.select("cluster", "count", F.posexplode("total").alias("dimension", "total"))
    sums = sums.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
    moved = centroids.copy()
    for r in sums.collect():  # one row per centroid and dimension
        moved[r["cluster"], r["dimension"]] = r["total"] // r["count"]
    return moved


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = 64, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds.

    A component x counts as the integer ``floor(scale * x)``.  The centroids
    start as the vectors with the smallest hashes of ``seed`` and their id (null
    ids last, equal ids by their vectors), and a vector as near to several
    centroids goes to the first.  Left out are null vectors, those of another
    length, those holding null or non-finite components, and those whose
    integers reach ``TOO_LARGE``.  With fewer vectors than ``clusters`` there are
    fewer centroids, and an empty table gives an empty result.  Repeated rows
    count each.

    Returns per vector: the id, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all; null if beyond 64 bits) and ``centroid_sha256`` (of the centroid's
    integers, joined by commas).
    """
    x = F.col("_vector")
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double") * scale) >= TOO_LARGE))
    known = vectors.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector"))
    known = known.where((F.size("_vector") == dimensions) & ~odd)
    points = cut_lineage(known.select("_id", scaled.cast("array<bigint>").alias("_point")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_id").cast("string")), 256)
    first = points.orderBy(F.asc_nulls_last(order), "_point").limit(clusters).collect()
    if not first:
        first = [(None, [0] * dimensions)]
    centroids = np.array([r[1] for r in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    kind = vectors.schema[id_col].dataType.simpleString()
    placed = cut_lineage(points.mapInArrow(_assigned(centroids), f"_id {kind}, cluster int, distance long"))
    inertia = placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own"))
    inertia = {r["cluster"]: int(r["own"]) for r in inertia.collect()}  # one row per centroid
    fits = lambda n: n if n < 1 << 63 else None
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(k, fits(inertia.get(k, 0)), fits(sum(inertia.values())), name) for k, name in enumerate(names)]
    about = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    out = placed.join(F.broadcast(about), "cluster")
    return out.select(F.col("_id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
