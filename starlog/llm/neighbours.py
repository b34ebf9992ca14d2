"""Approximate nearest neighbours by inner product over sharded graphs.

Vectors are dealt into shards.  In each shard a directed graph is built: a
greedy search proposes neighbours for every vector, and robust pruning keeps an
edge only if no kept neighbour is much nearer to its end.  Queries run a beam
search through every shard's graph, in blocks, and the shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

DEGREE, BEAM, ALPHA = 32, 96, 1.2
#: Distinct vectors of a shard, and query vectors searched together.
SHARD, BLOCK = 8192, 8192
_EXPAND = 4


def beam_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int, offset: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search for many queries at once; the ``beam`` vectors found with
    the largest ``query . x + offset``, best first (-1 where there are fewer)."""
    count, offset = len(x), np.zeros(len(x), np.float32) if offset is None else offset
    found, scores = np.full((len(queries), beam), -1), np.full((len(queries), beam), -np.inf, np.float32)
    for first in range(0, len(queries), 1024):
        q = queries[first : first + 1024]
        entry = np.arange(min(beam, count))
        ids = np.full((len(q), beam), -1)
        near = np.full((len(q), beam), -np.inf, np.float32)
        ids[:, : len(entry)], near[:, : len(entry)] = entry, q @ x[entry].T + offset[entry]
        done = ids < 0
        seen = np.zeros((len(q), count), bool)
        seen[:, entry] = True
        order = np.argsort(-near, axis=1, kind="stable")
        ids, near, done = (np.take_along_axis(a, order, 1) for a in (ids, near, done))
        live = np.arange(len(q))
        while len(live):
            waiting = ~done[live]
            live = live[waiting.any(axis=1)]
            if not len(live):
                break
            waiting = ~done[live]
            pick = np.argsort(~waiting, axis=1, kind="stable")[:, :_EXPAND]
            chosen = np.where(np.take_along_axis(waiting, pick, 1), np.take_along_axis(ids[live], pick, 1), -1)
            done[live[:, None], pick] = True
            more = np.where(chosen[:, :, None] >= 0, graph[chosen], -1).reshape(len(live), -1)
            more.sort(axis=1)
            fresh = more >= 0
            fresh[:, 1:] &= more[:, 1:] != more[:, :-1]
            fresh &= ~seen[live[:, None], more]
            row, column = np.nonzero(fresh)
            node = more[row, column]
            seen[live[row], node] = True
            score = np.full(more.shape, -np.inf, np.float32)
            score[row, column] = np.einsum("ij,ij->i", x[node], q[live[row]]) + offset[node]
            ids_all = np.hstack([ids[live], more])
            near_all = np.hstack([near[live], score])
            done_all = np.hstack([done[live], ~fresh])
            best = np.argsort(-near_all, axis=1, kind="stable")[:, :beam]
            ids[live], near[live], done[live] = (np.take_along_axis(a, best, 1) for a in (ids_all, near_all, done_all))
        found[first : first + 1024], scores[first : first + 1024] = np.where(np.isfinite(near), ids, -1), near
    return found, scores


def robust_prune(x: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each node, from its candidates."""
    out = np.full((len(nodes), degree), -1)
    for first in range(0, len(nodes), 256):
        own, cand = nodes[first : first + 256], np.sort(candidates[first : first + 256], axis=1)
        v = x[cand]
        far = np.square(v - x[own][:, None]).sum(axis=2)
        far[(cand < 0) | (cand == own[:, None])] = np.inf
        far[:, 1:][cand[:, 1:] == cand[:, :-1]] = np.inf
        order = np.argsort(far, axis=1, kind="stable")
        cand, far, v = np.take_along_axis(cand, order, 1), np.take_along_axis(far, order, 1), np.take_along_axis(v, order[:, :, None], 1)
        length = np.square(v).sum(axis=2)
        between = length[:, :, None] + length[:, None] - 2 * np.matmul(v, v.transpose(0, 2, 1))
        alive, row = np.isfinite(far), np.arange(len(own))
        for k in range(degree):
            if not alive.any():
                break
            pick = alive.argmax(axis=1)
            out[first : first + 256, k] = np.where(alive[row, pick], cand[row, pick], -1)
            alive &= alpha * between[row, pick] > far
            alive[row, pick] = False
    return out


def build_graph(x: np.ndarray, degree: int = DEGREE, beam: int = BEAM, alpha: float = ALPHA) -> np.ndarray:
    """Neighbours of every row of ``x`` (-1 where there are fewer)."""
    graph = np.full((len(x), degree), -1)
    half = -0.5 * np.square(x).sum(axis=1)
    start = min(len(x), 2 * beam)
    graph[:start] = robust_prune(x, np.arange(start), np.tile(np.arange(start), (start, 1)), degree, alpha)
    rounds, at = [], start
    while at < len(x):
        rounds.append(np.arange(at, min(len(x), at + at // 2)))
        at = rounds[-1][-1] + 1
    for nodes in [*rounds, np.arange(len(x))] if rounds else []:
        known = len(x) if len(nodes) == len(x) else nodes[0]
        proposed, _ = beam_search(x[:known], graph[:known], x[nodes], beam // 2, half[:known])
        graph[nodes] = robust_prune(x, nodes, np.hstack([proposed, graph[nodes]]), degree, alpha)
        source, target = np.repeat(nodes, degree), graph[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.square(x[source] - x[target]).sum(axis=1)
        order = np.lexsort((near, target))
        source, target = source[order], target[order]
        heads = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]]))
        place = np.arange(len(target)) - np.repeat(heads, np.diff(np.append(heads, len(target))))
        back = np.full((len(heads), degree), -1)
        kept = place < degree
        back[np.searchsorted(target[heads], target[kept]), place[kept]] = source[kept]
        ends = target[heads]
        graph[ends] = robust_prune(x, ends, np.hstack([graph[ends], back]), degree, alpha)
    return graph


def _matrix(column: pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    ``queries`` is a subset of the rows of ``vectors``; a row is never its own
    neighbour.  Returns (query_id, rank from 1, ``id_col``, score), ties by the
    smaller id, and all candidates if there are fewer than ``k``.

    Vectors that are null, zero, of another length than most, or hold null, NaN
    or infinite components take no part, nor do null ids.  Equal vectors are
    indexed once and all found together.  Repeated ids count once.
    """

    def usable(rows: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        rows = rows.select(F.col(id_col).alias("id"), v.alias("v")).where("id is not null and v is not null")
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(fine & F.exists("v", lambda x: x != 0)).withColumn("v", F.transform("v", lambda x: x + F.lit(0.0)))

    spark = vectors.sparkSession
    rows = usable(vectors)
    kind = rows.schema["id"].dataType.simpleString()
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
    alike = F.size("v") == lengths.n
    # Of equal vectors only the k + 1 smallest ids can ever be among the nearest.
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    points = rows.where(alike).distinct().withColumn("n", first).where(F.col("n") <= k + 1).groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    points = cut_lineage(points)
    asked = cut_lineage(usable(queries).where(alike).distinct())
    shards = max(1, -(-points.count() // SHARD))
    blocks = max(1, -(-asked.count() // BLOCK))

    def index(table: pa.Table) -> pa.Table:
        x = _matrix(table.column("v"))
        length = np.square(x).sum(axis=1)
        # One more component makes the nearest by distance the nearest by inner product.
        lifted = np.hstack([x, np.sqrt(length.max() - length)[:, None]]).astype(np.float32)
        graph = pa.array(build_graph(lifted).astype(np.int32).tolist(), pa.list_(pa.int32()))
        return pa.table({"shard": table.column("shard"), "at": pa.array(np.arange(len(x), dtype=np.int32)), "v": table.column("v"), "ids": table.column("ids"), "next": graph})

    sharded = points.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int"))
    indexed = cut_lineage(sharded.groupBy("shard").applyInArrow(index, f"shard int, at int, v array<double>, ids array<{kind}>, next array<int>"))

    def search(one: pa.Table, two: pa.Table) -> pa.Table:
        fields = pa.schema([("q", pa.list_(pa.float64())), ("id", two.schema.field("kind").type), ("score", pa.float64())])
        if not len(one) or not len(two):
            return fields.empty_table()
        one = one.sort_by("at")
        x, q, ids = _matrix(one.column("v")), _matrix(two.column("q")), one.column("ids").to_pylist()
        found, _ = beam_search(x.astype(np.float32), _matrix(one.column("next"), np.int64), q.astype(np.float32), BEAM)
        at, who, score = [], [], []
        for row, nodes in enumerate(found):
            nodes = nodes[nodes >= 0]
            exact = x[nodes] @ q[row]
            best = sorted((-s, i) for s, n in zip(exact.tolist(), nodes.tolist(), strict=True) for i in ids[n])[: k + 1]
            at += [row] * len(best)
            who += [i for _, i in best]
            score += [-s for s, _ in best]
        return pa.table([two.column("q").take(pa.array(at, pa.int64())).cast(fields.field("q").type), pa.array(who, fields.field("id").type), pa.array(score, pa.float64())], schema=fields)

    all_blocks, all_shards = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, shards))
    left = indexed.withColumn("block", all_blocks)
    wanted = asked.select(F.col("v").alias("q")).distinct().withColumn("block", F.pmod(F.xxhash64("q"), F.lit(blocks)).cast("int"))
    wanted = wanted.withColumn("shard", all_shards).withColumn("kind", F.lit(None).cast(kind))
    hits = left.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block")).applyInArrow(search, f"q array<double>, id {kind}, score double")
    order = [F.desc("score"), F.col("id")]
    top = hits.withColumn("n", F.row_number().over(Window.partitionBy("q").orderBy(*order))).where(F.col("n") <= k + 1)
    top = top.groupBy("q").agg(F.collect_list(F.struct("id", "score")).alias("near"))  # k + 1 at most
    each = asked.withColumnRenamed("id", "query_id").join(top, F.col("v") == F.col("q")).select("query_id", F.inline("near")).where("id <> query_id")
    ranked = each.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
