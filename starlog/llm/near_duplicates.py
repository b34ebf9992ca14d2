"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

1. **Sketch.** A text's set of word runs is hashed to positions of a fixed
   universe and permuted once.  A second permutation, shifted circularly by
   0, 1, 2, ..., gives all signature coordinates: one contiguous read per run.
2. **Classes.** Texts with equal sets form one class, found by a partially
   aggregated group-by, so exact copies cost one row each from here on.
3. **Clusters.** Classes that agree in a band of coordinates meet in a bucket.
   Bucket members are compared with a few leaders on their signatures; the
   margins are wide enough that linked texts end in the same cluster.
4. **Links.** Each cluster's full sets are compared exactly.  Only links that
   join two components matter, so a text is compared with no more texts once
   its component is known.  Very large clusters are dealt over pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .graph import components
from .text import mix, shingles, slices, words

BANDS, ROWS = 32, 5
COORDINATES = BANDS * ROWS
UNIVERSE = 1 << 20
#: Classes compared in one task, of a bucket and of a cluster.
BLOCK = 8192
#: Signatures compared at once.
STEP = 1 << 16
#: Rows of ids that are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

_rng = np.random.default_rng(7)
_second = _rng.permutation(UNIVERSE).astype(np.int32)
_shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([_second, _second[:COORDINATES]]), COORDINATES)
_odd = _rng.integers(1, 2**62, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(runs: np.ndarray) -> np.ndarray:
    """All coordinates of one set: the least value of the shifted permutation."""
    first = ((runs >> np.uint64(44)) * np.uint64(0x9E375) + np.uint64(0x5F356)) & np.uint64(UNIVERSE - 1)
    least = np.full(COORDINATES, UNIVERSE, np.int32)
    for k in range(0, len(first), 4096):
        least = np.minimum(least, _shifted[first[k : k + 4096].astype(np.int64)].min(axis=0))
    return least


def set_key(runs: np.ndarray) -> bytes:
    """128 bits that depend on the whole set and not on its order."""
    sums = [mix(runs + np.uint64(7)).sum(dtype=np.uint64), mix(runs ^ np.uint64(0x1234567)).sum(dtype=np.uint64)]
    return np.array(sums, np.uint64).tobytes()


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, data, rows in slices(column):
        hashes, bounds = words(data, rows)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield shingles(hashes[a:b], size)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signs = [], [], []
            for runs in _sets(batch.column(1), size):
                counts.append(len(runs))
                keys.append(set_key(runs) if len(runs) else None)
                signs.append(signature(runs))
            signs = np.array(signs, np.int32).reshape(-1, COORDINATES)
            bands = mix((signs.reshape(-1, BANDS, ROWS).astype(np.uint64) * _odd).sum(axis=2, dtype=np.uint64)).view(np.int64)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)), pa.array(bands.ravel()))
            marks = [x.tobytes() for x in signs.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), bands, pa.array(marks, pa.binary())],
                ["id", "row", "n_shingles", "key", "bands", "mark"],
            )

    return run


def _lead(close: float, near: float):
    """Compare each bucket's members with its leaders, all buckets at once.

    The first member left in a bucket leads: members whose signatures agree in
    a share ``near`` of coordinates are linked to it, and those that agree in
    ``close`` need no further comparison.
    """

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            other = (batch.column(0).to_numpy() != batch.column(0)[len(batch) - 1].as_py())[::-1] if len(batch) else np.zeros(0, bool)
            cut = len(batch) - int(np.argmax(other)) if other.any() else 0
            if cut:
                yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
                rest = []
            if len(batch) > cut:
                rest.append(batch.slice(cut))
        if rest:
            yield pa.Table.from_batches(rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            table = table.combine_chunks()
            bucket = table.column(0).to_numpy()
            keys = np.array(table.column(1).to_pylist(), dtype=object)
            marks = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint8).reshape(-1, COORDINATES)
            split = table.column(3).to_numpy()
            left, joined, a, b = np.arange(len(bucket)), np.arange(len(bucket)), [], []
            while len(left):
                head = np.concatenate([[True], bucket[left][1:] != bucket[left][:-1]])
                leader = left[np.flatnonzero(head)[np.cumsum(head) - 1]]
                alike = np.concatenate([(marks[left[k : k + STEP]] == marks[leader[k : k + STEP]]).mean(axis=1) for k in range(0, len(left), STEP)])
                # One edge for each group of members that the leader newly joins.
                new = np.flatnonzero((alike >= near) & (joined[left] != joined[leader]))
                new = new[np.unique(joined[left[new]], return_index=True)[1]]
                alone = np.flatnonzero(head & split[left])
                for rows in (new, alone):
                    a.append(keys[left[rows]])
                    b.append(keys[leader[rows]])
                name = np.arange(len(bucket))
                name[joined[left[new]]] = joined[leader[new]]
                joined = name[joined]
                left = left[alike < close]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a).tolist(), pa.binary()), pa.array(np.concatenate(b).tolist(), pa.binary())], ["a", "b"])

    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component, where sets are linked if
    their intersection is at least ``percent`` hundredths of their union."""
    sizes = np.array([len(x) for x in sets])
    root = np.full(len(sets), -1)
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    width, bounds = int(columns.max()) + 1, np.concatenate([[0], np.cumsum(sizes)])
    open_, flat = np.arange(len(sets)), columns
    starts = bounds[:-1]
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], queue = first, [first]
        while queue and len(open_):
            member = queue.pop()
            mark = np.zeros(width, bool)
            mark[columns[bounds[member] : bounds[member + 1]]] = True
            common = np.add.reduceat(mark[flat], starts, dtype=np.int64)
            linked = (100 * common >= percent * (sizes[open_] + sizes[member] - common)) & (root[open_] < 0)
            found = open_[linked]
            root[found] = first
            queue.extend(found.tolist())
            done = root[open_] >= 0
            if done.sum() > len(open_) // 4:  # leave out those whose component is known
                flat = flat[np.repeat(~done, sizes[open_])]
                open_ = open_[~done]
                starts = np.concatenate([[0], np.cumsum(sizes[open_])])[:-1]
    return root


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Find the near-duplicate component of every document.

    Texts are compared as sets of runs of ``words_per_shingle`` words, A-Z
    lower-cased.  Two texts are linked if their intersection is at least
    ``percent`` hundredths of their union.  A text with fewer words is one run;
    null, empty and blank texts have no run and are linked with nothing.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, null ids last) and ``kept`` (the row's id
    is that smallest id).  Repeated rows get equal results.
    """
    spark = docs.sparkSession
    size = words_per_shingle
    # Shares of agreeing coordinates: "close" texts stand for each other, and any text linked to one is "near" the other.
    close = 0.9
    near = percent / 100 - (1 - close) - 0.1
    # Ids may be null or repeated, so a text is known by the hash of both.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(id_col, text_col).alias("row"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = cut_lineage(texts.mapInArrow(_sketch(size), f"id {kind}, row long, n_shingles long, key binary, bands array<long>, mark binary"))
    classes = cut_lineage(sketches.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.min("row").alias("row"), F.first("bands").alias("bands"), F.first("mark").alias("mark")))

    members = classes.select("key", F.posexplode("bands").alias("band", "hash")).select("key", F.xxhash64("band", "hash").alias("bucket"))
    crowds = members.groupBy("bucket").count().where("count > 1")
    met = members.join(crowds, "bucket").withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    met = met.select("key", F.xxhash64("bucket", F.pmod(F.xxhash64("key"), "blocks")).alias("at"), "bucket", (F.col("blocks") > 1).alias("split"))
    met = cut_lineage(met.join(classes.select("key", "mark"), "key").select("at", "key", "mark", "split", "bucket"))

    def led(rows: DataFrame, share: float) -> DataFrame:
        rows = rows.repartition("at").sortWithinPartitions("at", F.xxhash64("at", "key"))
        return rows.select("at", "key", "mark", "split").mapInArrow(_lead(close, share), "a binary, b binary")

    edges = cut_lineage(led(met, near).distinct())
    leaders = edges.select(F.col("b").alias("key")).distinct()
    across = met.where("split").join(leaders, "key", "left_semi").select(F.col("bucket").alias("at"), "key", "mark", F.lit(False).alias("split"))
    edges = edges.unionByName(led(across, near - (1 - close)))

    clusters = cut_lineage(components(edges))
    crowd = clusters.groupBy("root").count()
    cells = clusters.join(crowd, "root").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    cells = cells.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    chosen = cut_lineage(cells.join(classes.select(F.col("key").alias("node"), "row"), "node").select("row", "node", "root", "block", "blocks"))
    rows = F.broadcast(chosen) if chosen.count() <= BROADCAST_IDS else chosen
    wanted = texts.join(rows, "row").select("node", "text", "root", "block", "blocks")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[bytes] = set()  # repeated rows, such as copies without an id, leave a task once
        for batch in batches:
            sets = list(_sets(batch.column(1), size))
            own = []
            for x, k in zip(sets, batch.column(0).to_pylist(), strict=True):
                own.append(k not in sent and len(x) > 0 and set_key(x) == k)
                if own[-1]:
                    sent.add(k)
            own = pa.array(own, pa.bool_())
            packed = pa.array([x.tobytes() for x in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed, *batch.columns[2:]], ["node", "runs", "root", "block", "blocks"]).filter(own)

    full = wanted.mapInArrow(load, "node binary, runs binary, root binary, block int, blocks int")
    cell = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least("block", j).alias("i"), F.greatest("block", j).alias("j"))))
    full = full.select("node", "runs", "root", cell.alias("cell")).select("node", "runs", "root", "cell.i", "cell.j")

    def link(table: pa.Table) -> pa.Table:
        nodes, runs = table.column("node").to_pylist(), table.column("runs").to_pylist()
        once = dict(zip(nodes, runs, strict=True))
        nodes = sorted(once)
        root = linked_sets([np.frombuffer(once[x], np.uint64) for x in nodes], percent)
        return pa.table({"a": pa.array(nodes, pa.binary()), "b": pa.array([nodes[k] for k in root], pa.binary())})

    links = full.groupBy("root", "i", "j").applyInArrow(link, "a binary, b binary")
    roots = cut_lineage(components(links))
    named = classes.select("key", "id").join(roots.withColumnRenamed("node", "key"), "key", "left")
    named = named.select("key", "id", F.coalesce("root", "key").alias("root"))
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    named = named.join(least, "root").select("key", "component_id")
    out = sketches.select("id", "n_shingles", "key").join(named, "key", "left")
    out = out.select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
