"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with its component's smallest node.

    Alternates two star operations (each node's larger, then its smaller
    neighbours are linked to its smallest neighbour) until the edges are stars,
    which takes about log(diameter) passes.  A node's neighbours are never
    gathered: their minimum is a partially aggregated sum, joined back.
    Returns (node, root); empty for no edges.  Edges from a node to itself and
    null nodes are left out.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = cut_lineage(large.where("a <> b").distinct())
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(root, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
        small = cut_lineage(small.where("a <> b").distinct())
        inner = small.select("a").intersect(small.select("b")).limit(1).count()
        doubled = small.groupBy("a").count().where("count > 1").limit(1).count()
        if not inner and not doubled:
            return small.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(small.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        edges = small
