"""Even shards by a minimax contiguous partition.

Groups that must stay together are put in a fixed order.  The smallest capacity
for which a greedy pass fits all groups into the wanted number of shards is
found by binary search, and the order is cut there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Atomic units: groups whose hash starts with the same bits. The driver holds one row for each.
UNITS = 1 << 16
#: Rows of a unit that are numbered in one task; larger units are dealt over several.
BLOCK = 100_000


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each size, in order, such that the largest sum is smallest."""
    total = np.cumsum(sizes, dtype=np.int64)

    def cuts(capacity: int) -> list[int]:
        ends, done = [], 0
        while len(ends) <= shards and (not ends or ends[-1] < len(sizes)):
            ends.append(int(np.searchsorted(total, done + capacity, "right")))
            done = int(total[ends[-1] - 1])
        return ends

    if not len(sizes):
        return np.zeros(0, np.int64)
    low, high = int(max(sizes.max(), -(-int(total[-1]) // shards))), int(total[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(cuts(middle)) <= shards else (middle + 1, high)
    return np.searchsorted(np.array(cuts(low)), np.arange(len(sizes)), "right")


def even_shards(docs: DataFrame, shards: int, group_col: str = "text", size_col: str = "size", order_by: str = "doc_id") -> DataFrame:
    """Put every row into one of ``shards`` shards with near-equal sums of
    ``size_col``; rows with equal ``group_col`` stay in one shard.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, without
    gaps, from 0), which replace columns of these names.  Null groups form one
    group, null sizes count as 0.  Repeated rows get different slots.  An empty
    table gives an empty result; with fewer groups than shards, the last shards
    stay empty.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.drop("shard", "slot").withColumn("_order", F.xxhash64(group_col))
    docs = docs.withColumn("_unit", F.shiftrightunsigned("_order", 48).cast("int")).withColumn("_part", F.xxhash64("_order", order_by))
    units = docs.groupBy("_unit").agg(F.sum(F.coalesce(size_col, F.lit(0))).alias("size"), F.count("*").alias("rows")).orderBy("_unit").collect()
    shard = minimax_cuts(np.array([u["size"] for u in units], np.int64), shards)
    plan = [(u["_unit"], int(s), -(-u["rows"] // BLOCK)) for u, s in zip(units, shard, strict=True)]
    planned = F.broadcast(spark.createDataFrame(plan, "_unit int, shard int, _blocks long"))  # at most UNITS rows
    docs = docs.join(planned, "_unit").withColumn("_block", F.pmod("_part", "_blocks").cast("int"))
    blocks = cut_lineage(docs.groupBy("shard", "_unit", "_block").agg(F.count("*").alias("_rows")))
    before = "sum(_rows) over (partition by shard order by _unit, _block rows between unbounded preceding and 1 preceding)"
    blocks = blocks.select("_unit", "_block", F.coalesce(F.expr(before), F.lit(0)).alias("_before"))
    place = F.expr(f"row_number() over (partition by _unit, _block order by _order, {order_by})")
    numbered = docs.withColumn("_place", place).join(blocks, ["_unit", "_block"])
    return numbered.withColumn("slot", F.col("_before") + F.col("_place") - 1).drop("_unit", "_order", "_part", "_blocks", "_block", "_place", "_before")
