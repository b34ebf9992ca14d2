"""Mix overlapping sources to target weights by min-cost flow.

Documents that belong to the same set of sources form one pattern.  Words flow
from patterns to the quotas of their sources; each further repetition of a
pattern costs more, so fresh text is used up before any is repeated.  The flow
over patterns is solved on the driver (one node per pattern and per source,
never per document), then documents are selected in Spark.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Documents of a pattern that are selected together in one task.
BLOCK = 4096
#: Documents next to each other by size whose order the seed decides.
LIKE_SIZE = 16


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; what a
    full source can't take is shared among the others by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = total
    while open_:
        per = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if per * weights[k] > most * sizes[k]}
        for k in full or open_:
            targets[k] = most * sizes[k] if full else per * weights[k]
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_ -= full
    return targets


def route(capacity: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], repeats: int) -> np.ndarray:
    """Words that each pattern gives to each source, by successive shortest paths.

    A pattern gives up to ``capacity`` words once at cost 1, again at cost 2,
    and so on up to ``repeats`` times.  All quotas are filled as far as possible
    at the least total cost.
    """
    flow = np.zeros((len(capacity), len(quotas)), dtype=object)
    used, left = [0] * len(capacity), list(quotas)
    users: list[set[int]] = [set() for _ in quotas]  # patterns that give words to a source
    fresh = [(1, p) for p in range(len(capacity)) if capacity[p] > 0 and members[p]]
    heapq.heapify(fresh)
    while fresh:
        cost, start = heapq.heappop(fresh)
        room = cost * capacity[start] - used[start]
        while room > 0:
            # A path of reroutings from this pattern to a source with quota left.
            came: dict[tuple[str, int], tuple[str, int] | None] = {("p", start): None}
            queue, end = [("p", start)], None
            for node in queue:
                kind, k = node
                if kind == "s" and left[k] > 0:
                    end = node
                    break
                for x in (("s", s) for s in members[k]) if kind == "p" else (("p", p) for p in sorted(users[k])):
                    if x not in came:
                        came[x] = node
                        queue.append(x)
            if end is None:
                break
            path = [end]
            while came[path[-1]]:
                path.append(came[path[-1]])
            path.reverse()
            amount = min([room, left[end[1]], *(flow[path[k + 1][1], path[k][1]] for k in range(1, len(path) - 1, 2))])
            for (kind, a), (_, b) in zip(path[:-1], path[1:], strict=True):
                p, s = (a, b) if kind == "p" else (b, a)
                flow[p, s] += amount if kind == "p" else -amount
                (users[s].add if flow[p, s] else users[s].discard)(p)
            used[start] += amount
            left[end[1]] -= amount
            room -= amount
        if room == 0 and cost < repeats:
            heapq.heappush(fresh, (cost + 1, start))
    return flow


def _select(rows: pd.DataFrame) -> pd.DataFrame:
    """Draw documents whose sizes add up to the wanted share of the block.

    Every document is drawn with about the same chance, whatever its size:
    evenly spaced places are taken from a seeded order that keeps documents of
    like size together.  Documents are then added or removed in seeded order
    while that does not overshoot, so the error ends below a short document.
    """
    rows = rows.sort_values(["_size", "_draw"], kind="stable")
    size, draw, share = rows["_size"].to_numpy(np.float64), rows["_draw"].to_numpy(), float(rows["_share"].iloc[0])
    order = np.lexsort((draw, np.arange(len(rows)) // LIKE_SIZE))
    start = (int(np.bitwise_xor.reduce(draw)) & 0xFFFFFFFF) / 2**32
    taken = np.zeros(len(rows), bool)
    taken[order] = np.diff(np.floor(start + share * np.arange(len(rows) + 1))) > 0
    missing = share * size.sum() - size[taken].sum()
    for k in np.argsort(draw, kind="stable"):
        if taken[k] == (missing < 0) and size[k] <= abs(missing):
            missing += size[k] if taken[k] else -size[k]
            taken[k] = not taken[k]
    left = np.flatnonzero(taken == (missing < 0))
    if len(left):
        last = left[np.argmin(np.abs(size[left] - abs(missing)))]
        taken[last] ^= abs(size[last] - abs(missing)) < abs(missing)
    return rows.assign(_more=taken)[["_key", "_more"]]


def mix_sources(docs: DataFrame, quotas: dict[str | None, int], sources_col: str, size_col: str, id_col: str = "doc_id", repeats: int = 2, seed: int = 3) -> DataFrame:
    """Decide how often each document is used, so that every source gives about
    its quota of words.

    ``sources_col`` is an array of the sources that a document belongs to.
    Returns the input with ``copies`` (0 to ``repeats``), which replaces a column
    of that name.  The choice depends on ids, sizes and the seed alone.

    A document without sources or of size 0 or null is used 0 times, as is any
    of a source without quota.  Repeated rows (equal id, size and sources)
    are used equally often.
    """
    spark = docs.sparkSession
    docs = docs.drop("copies").withColumn("_pattern", F.array_sort(F.array_distinct(sources_col))).withColumn("_size", F.coalesce(F.col(size_col).cast("long"), F.lit(0)))
    patterns = docs.groupBy("_pattern").agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).collect()  # one row per combination of sources
    patterns = sorted(patterns, key=lambda r: [(x is None, x or "") for x in r["_pattern"] or []])
    names = sorted(quotas, key=lambda x: (x is None, x or ""))
    place = {x: k for k, x in enumerate(names)}
    flow = route([r["size"] for r in patterns], [[place[x] for x in r["_pattern"] or [] if x in place] for r in patterns], [int(quotas[x]) for x in names], repeats)
    plan = []
    for r, used in zip(patterns, flow.sum(axis=1) if len(patterns) and len(names) else [0] * len(patterns), strict=True):
        whole = int(used // r["size"]) if r["size"] else 0
        plan.append((r["_pattern"], whole, float(used - whole * r["size"]) / r["size"] if r["size"] else 0.0, -(-r["rows"] // BLOCK)))
    kind = docs.schema["_pattern"].dataType.simpleString()
    planned = F.broadcast(spark.createDataFrame(plan, f"_of {kind}, _whole int, _share double, _blocks long"))
    # Rows with equal ids and sizes share a key; each block is chosen from on its own.
    docs = docs.withColumn("_key", F.xxhash64(F.lit(seed), id_col, "_size", "_pattern"))
    docs = docs.join(planned, F.col("_pattern").eqNullSafe(F.col("_of"))).drop("_of")
    open_ = docs.where("_share > 0 and _size > 0").select("_key", "_size", "_share", "_pattern", F.pmod("_key", "_blocks").alias("_block"))
    open_ = open_.dropDuplicates(["_key"]).withColumn("_draw", F.xxhash64("_key"))
    chosen = cut_lineage(open_.groupBy("_pattern", "_block").applyInPandas(_select, "_key long, _more boolean"))
    mixed = docs.join(chosen.where("_more"), "_key", "left")
    copies = F.when(F.col("_size") > 0, F.col("_whole") + F.coalesce(F.col("_more"), F.lit(False)).cast("int")).otherwise(0)
    return mixed.withColumn("copies", copies).drop("_pattern", "_size", "_key", "_whole", "_share", "_blocks", "_more")
