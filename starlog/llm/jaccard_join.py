"""Exact Jaccard similarity join by adaptive multi-match prefixes.

Every text is a set of word runs, sorted by how many texts hold them, rare
ones first.  Two sets that are alike enough share at least ``k`` runs within
their ``k``-prefixes, for every ``k``.  Longer prefixes cost more lookups but
ask for more shared runs, so each text takes the ``k`` of the least estimated
cost, and a pair is held to the smaller ``k`` of its two texts.

1. **Sets.** Texts with equal sets form one class.  Sets take more room than
   texts, so they are not saved but hashed anew where they are needed.
2. **Counts.** Holders of each run are counted over all texts in a fixed number
   of hashed counters.  They set the order and the costs, never the result.
3. **Families.** Each class joins the family of the first holder of most of its
   runs, if they share enough.  Its members are compared in one task, or in one for every two of its
   blocks, so that a large group of near copies makes no rows of pairs.
4. **Pairs.** Classes of different families are paired within the runs they
   share, counted per pair and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import lookup
from ..session import cut_lineage
from .graph import components
from .text import mix, shingles, slices, words

#: Hashed counters, and how many are summed as one row.
COUNTERS, STRIPE = 1 << 20, 1 << 16
#: Longest prefix extension that is considered.
MOST_MATCHES = 8
#: Estimated cost of comparing two sets, in looked-up runs.
COMPARISON = 4.0
#: Holders of one run that are paired in one task; more are dealt over blocks.
BLOCK = 2048
#: Runs of a family's sets that are compared in one task; larger families are dealt over blocks.
FAMILY_RUNS = 1 << 20


def _set_key(runs: np.ndarray) -> bytes:
    """128 bits that depend on the whole set."""
    return np.array([mix(runs.view(np.uint64) ^ np.uint64(k)).sum(dtype=np.uint64) for k in (0x51ED27, 0xC2B2AE3D)], np.uint64).tobytes()


def _with_runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches whose first column is a text, in slices, with the texts' sets."""
    for batch in batches:
        for start, data, rows in slices(batch.column(0)):
            hashes, bounds = words(data, rows)
            yield batch.slice(start, len(rows) - 1), [shingles(hashes[a:b], size).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _keys(size: int):
    """Each text's set size and key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _with_runs(batches, size):
            keys = pa.array([_set_key(x) if len(x) else None for x in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array([len(x) for x in sets], pa.int64()), keys], ["id", "row", "n_shingles", "key"])

    return run


def _sets(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The sets, as ``runs``, of the ``wanted(key, row, ...)`` classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _with_runs(batches, size):
            own = [_set_key(x) == k for x, k in zip(sets, part.column("key").to_pylist(), strict=True)]  # another text may have the row's hash
            runs = pa.array(sets, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*part.columns[1:], runs], [*part.schema.names[1:], "runs"]).filter(pa.array(own, pa.bool_()))

    found = lookup(texts.select("text", "row"), wanted, "row", "inner").select("text", *[c for c in wanted.columns if c != "row"])
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in found.schema.fields[1:]]
    return found.mapInArrow(run, ", ".join([*kinds, "runs array<bigint>"]))


def _counter(runs: np.ndarray) -> np.ndarray:
    return (runs.view(np.uint64) & np.uint64(COUNTERS - 1)).astype(np.int64)


def _count(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for _, sets in _with_runs(batches, size):
            total += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
        stripes = [x.astype(np.int32).tobytes() for x in total.reshape(-1, STRIPE)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(stripes)), pa.int32()), pa.array(stripes, pa.binary())], ["stripe", "counts"])

    return run


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            total[stripe] = total.get(stripe, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([_levels(x).tobytes() for x in total.values()], pa.binary())], ["stripe", "counts"])


def _levels(counts: np.ndarray) -> np.ndarray:
    """Counts in one byte each: eight steps for every doubling."""
    return np.minimum(8 * np.log2(counts + 1.0), 255).astype(np.uint8)


def count_holders(texts: DataFrame, size: int) -> np.ndarray:
    """Holders of the runs of each hashed counter, over all ``texts(text)``, as levels."""
    parts = texts.select("text").mapInArrow(_count(size), "stripe int, counts binary")
    stripes = parts.repartition("stripe").mapInArrow(_add, "stripe int, counts binary").collect()  # COUNTERS bytes in all
    levels = np.zeros((COUNTERS // STRIPE, STRIPE), np.uint8)
    for r in stripes:
        levels[r["stripe"]] = np.frombuffer(r["counts"], np.uint8)
    return levels.ravel()


def choose_matches(holders: np.ndarray, least: int) -> int:
    """How many shared runs to ask for, given the estimated holders of a set's runs in order.

    A ``k``-prefix looks up its runs' holders, and at most a ``k``-th of those
    are texts met ``k`` times, which must be compared.
    """
    most = min(MOST_MATCHES, least)
    looked_up = np.cumsum(holders)[len(holders) - least :][:most]
    return int(np.argmin(looked_up * (1 + COMPARISON / np.arange(1, most + 1)))) + 1


def least_common(size, percent: int):
    """Least number of common runs that a set of ``size`` needs for a link."""
    return (percent * size + 99) // 100


def prefix_of(runs: np.ndarray, levels: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A set's prefix, the shortest ``k``-prefix that each of its runs belongs to, and the ``k`` it takes."""
    level = levels[_counter(runs)]
    order = np.lexsort((runs, level))
    least = int(least_common(len(runs), percent))
    matches = choose_matches(np.maximum(2.0 ** (level[order] / 8) - usual, 1), least)
    prefix = runs[order[: len(runs) - least + matches]]
    return prefix, np.maximum(np.arange(1, len(prefix) + 1) - (len(runs) - least), 1).astype(np.int32), matches


def _usual(levels: np.ndarray) -> float:
    """Runs that only happen to share a counter."""
    return 2.0 ** (levels.mean() / 8)


def _prefixes(levels: np.ndarray, percent: int, size: int):
    usual = _usual(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _with_runs(batches, size):
            some = [k for k, x in enumerate(sets) if len(x)]
            for start in range(0, len(some), 256):
                at = some[start : start + 256]
                found = [prefix_of(sets[k], levels, usual, percent) for k in at]
                times = [len(x[0]) for x in found]
                repeat = lambda values: pa.array(np.repeat(np.array(values, np.int32), times))
                rows = part.column(1).take(pa.array(np.repeat(at, times)))
                columns = [pa.array(np.concatenate([x[0] for x in found])), rows, repeat([len(sets[k]) for k in at]), repeat([x[2] for x in found]), pa.array(np.concatenate([x[1] for x in found]))]
                yield pa.RecordBatch.from_arrays(columns, ["run", "row", "size", "matches", "match"])

    return run


def linked_members(sets: list[np.ndarray], levels: np.ndarray, usual: float, percent: int) -> np.ndarray:
    """For each set a set of its component, all being compared that share as many prefix runs as they must."""
    found = [prefix_of(x, levels, usual, percent) for x in sets]
    matches, bounds = np.array([x[2] for x in found]), np.cumsum([0, *(len(x[0]) for x in found)])
    _, run = np.unique(np.concatenate([x[0] for x in found]), return_inverse=True)
    match, owner = np.concatenate([x[1] for x in found]), np.repeat(np.arange(len(sets)), np.diff(bounds))
    held = np.argsort(run, kind="stable")  # the holders of each run, in order
    starts = np.searchsorted(run[held], np.arange(run.max() + 2))
    place = np.empty(len(held), np.int64)
    place[held] = np.arange(len(held))

    sizes = np.array([len(x) for x in sets])
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    columns = np.split(columns, np.cumsum(sizes)[:-1])
    mark, root = np.zeros(sizes.sum(), bool), np.arange(len(sets))
    for a in range(len(sets)):
        own = slice(bounds[a], bounds[a + 1])
        first, last = place[own] + 1, starts[run[own] + 1]  # holders after this set
        many = last - first
        at = held[np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())]
        asked = np.minimum(matches[a], matches[owner[at]])
        met = owner[at[np.maximum(np.repeat(match[own], many), match[at]) <= asked]]
        count = np.bincount(met, minlength=len(sets))
        others = np.flatnonzero((count >= np.minimum(matches[a], matches)) & (root != root[a]))
        if not len(others):
            continue
        mark[columns[a]] = True
        common = np.add.reduceat(mark[np.concatenate([columns[b] for b in others])], np.cumsum([0, *sizes[others][:-1]]), dtype=np.int64)
        mark[columns[a]] = False
        joined = root[others[100 * common >= percent * (sizes[a] + sizes[others] - common)]]
        root[np.isin(root, joined)] = root[a]
    return root


def _families(shared: DataFrame) -> DataFrame:
    """``node, root`` of the classes that share as many prefix runs as they ask for with the first holder of most of them."""
    first = cut_lineage(shared.groupBy("run").agg(F.min("key").alias("first")))
    met = lookup(shared, first, "run").where("first < key").groupBy("key", "first").agg(F.count("*").alias("count"), F.first("matches").alias("matches"))
    most = met.groupBy("key", "matches").agg(F.max(F.struct("count", "first")).alias("most"))
    kin = most.where("most.count >= matches")
    return cut_lineage(components(kin.select(F.col("most.first").alias("a"), F.col("key").alias("b"))))


def _within(families: DataFrame, texts: DataFrame, classes: DataFrame, levels: np.ndarray, percent: int, size: int) -> DataFrame:
    """Links between members of one family."""
    usual = _usual(levels)
    members = cut_lineage(lookup(families.withColumnRenamed("node", "key"), classes.select("key", "row", "size"), "key"))
    blocks = members.groupBy("root").agg(F.ceil(F.sum("size") / FAMILY_RUNS).cast("int").alias("blocks"))
    members = lookup(members, cut_lineage(blocks), "root").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    # Every two blocks meet in one task.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    cells = F.explode(F.transform(others, lambda k: F.struct(F.least("block", k).alias("i"), F.greatest("block", k).alias("j"))))
    members = cut_lineage(members.select("key", "row", "root", "blocks", "block"))
    full = _sets(texts, members, size).select("key", "runs", "root", cells.alias("cell")).select("key", "runs", "root", "cell.i", "cell.j")

    def link(table: pa.Table) -> pa.Table:
        keys = table.column("key").combine_chunks()
        root = linked_members([x.values.to_numpy() for x in table.column("runs")], levels, usual, percent)
        return pa.table({"a": keys, "b": keys.take(pa.array(root))})

    return cut_lineage(full.groupBy("root", "i", "j").applyInArrow(link, "a binary, b binary").where("a <> b"))


def _with_set(pairs: DataFrame, texts: DataFrame, classes: DataFrame, side: str, size: int) -> DataFrame:
    """Add the set of one side; a set with many partners is repeated once per block of them."""
    other = "b" if side == "a" else "a"
    wanted = pairs.groupBy(F.col(side).alias("key")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    wanted = cut_lineage(lookup(wanted, classes.select("key", "row"), "key"))
    busy = cut_lineage(wanted.where("blocks > 1").select(F.col("key").alias(side), "blocks"))
    left = lookup(pairs, busy, side).withColumn("block", F.pmod(F.xxhash64(other), F.coalesce("blocks", F.lit(1))).cast("int")).drop("blocks")
    right = _sets(texts, wanted, size).select(F.col("key").alias(side), F.col("runs").alias(f"{side}_runs"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return left.join(right, [side, "block"]).drop("block")


def _linked(pairs: DataFrame, texts: DataFrame, classes: DataFrame, percent: int, size: int) -> DataFrame:
    """Those ``pairs(a, b)`` whose full sets are alike enough."""
    both = _with_set(_with_set(cut_lineage(pairs), texts, classes, "a", size), texts, classes, "b", size)
    common = F.size(F.array_intersect("a_runs", "b_runs"))
    return cut_lineage(both.where(100 * common >= percent * (F.size("a_runs") + F.size("b_runs") - common)).select("a", "b"))


def _apart(shared: DataFrame, families: DataFrame) -> DataFrame:
    """The runs that classes of different families share, with their holders.

    A run's largest family need not be paired with itself: every pair has a
    member outside of it.
    """
    rows = lookup(shared, families.withColumnsRenamed({"node": "key", "root": "family"}), "key")
    rows = cut_lineage(rows.withColumn("family", F.coalesce("family", "key")))
    largest = rows.groupBy("run", "family").count().groupBy("run")
    largest = largest.agg(F.max_by("family", F.struct("count", "family")).alias("largest"), F.max("count").alias("inside"), F.sum("count").alias("held"))
    return cut_lineage(lookup(rows, cut_lineage(largest.where("inside < held")), "run", "inner"))


def _pairs(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes of different families that share as many prefix runs as they must."""
    blocks = F.ceil(F.col("held") / BLOCK).cast("int")
    all_ = apart.withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("int"))
    few = apart.where("family <> largest").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    a, b = few.alias("a"), all_.alias("b")
    once = (F.col("b.family") == F.col("b.largest")) | (F.col("a.key") < F.col("b.key"))
    alike = 100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")
    asked = F.least("a.matches", "b.matches")
    met = (F.col("a.run") == F.col("b.run")) & (F.col("a.block") == F.col("b.block")) & (F.col("a.family") != F.col("b.family"))
    pairs = a.join(b, met & once & alike & (F.greatest("a.match", "b.match") <= asked))
    pairs = pairs.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b"), asked.alias("asked"))
    return pairs.groupBy("a", "b", "asked").count().where("count >= asked").select("a", "b")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Find the groups of texts that are linked by Jaccard similarity.

    Texts are compared as sets of runs of ``words_per_shingle`` words, A-Z
    lower-cased.  Two texts are linked if their intersection is at least
    ``percent`` hundredths of their union.  A text with fewer words is one run;
    null, empty and blank texts have no run and are linked with nothing.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``,
    the smallest id reachable by links (null only if all ids there are null).
    Repeated rows get equal results; an empty table gives an empty result.
    """
    kind, size = docs.schema[id_col].dataType.simpleString(), words_per_shingle
    # Ids may be null or repeated, so a text is known by the hash of both.
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"))
    hashed = cut_lineage(texts.mapInArrow(_keys(size), f"id {kind}, row long, n_shingles long, key binary"))
    classes = hashed.where("key is not null").groupBy("key").agg(F.min("id").alias("least"), F.min("row").alias("row"), F.first("n_shingles").alias("size"))
    classes = cut_lineage(classes)

    levels = count_holders(texts, size)
    prefixes = texts.select("text", "row").mapInArrow(_prefixes(levels, percent, size), "run long, row long, size int, matches int, match int")
    prefixes = cut_lineage(lookup(prefixes, classes.select("row"), "row", "left_semi"))  # each class once
    held = cut_lineage(prefixes.groupBy("run").count().where("count > 1").select("run"))
    shared = lookup(lookup(prefixes, held, "run", "left_semi").distinct(), classes.select("row", "key"), "row", "inner")
    shared = cut_lineage(shared.drop("row"))

    families = _families(shared)
    links = _within(families, texts, classes, levels, percent, size)
    links = links.unionByName(_linked(_pairs(_apart(shared, families), percent), texts, classes, percent, size))

    roots = cut_lineage(components(links)).withColumnRenamed("node", "key")
    named = cut_lineage(lookup(classes.select("key", "least"), roots, "key").withColumn("root", F.coalesce("root", "key")))
    least = cut_lineage(named.groupBy("root").agg(F.min("least").alias("component_id")))
    named = cut_lineage(lookup(named, least, "root").select("key", "component_id"))
    out = lookup(hashed.select("id", "n_shingles", "key"), named, "key")
    return out.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
