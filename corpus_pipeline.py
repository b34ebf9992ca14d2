"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix, shard.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``
and returns the documents it keeps; ``run`` writes every stage's result as
Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.decontamination import find_leaks
from starlog.llm.mixing import mix_sources
from starlog.llm.near_duplicates import BROADCAST_IDS, near_duplicates
from starlog.llm.quality import resample
from starlog.llm.queries import SHARDS, word_count
from starlog.llm.shards import even_shards
from starlog.session import cut_lineage, frees_tables

#: No source gets fewer words in the mix than this share of an even split, as far as two uses of its documents go.
EVEN_SHARE = 1.0


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_row``, by which the stages decide: ids may be null or repeated.  It sorts by id, null ids last."""
    return docs.withColumn("_row", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("text")))


def _few(ids: DataFrame) -> DataFrame:
    """Have a saved table of keys broadcast if it is small, so that no text is moved."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(_few(ids), "_row", "left_anti").select(docs.columns)


@frees_tables
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality models reject."""
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id")
    return resample(docs, good).select(docs.columns)


@frees_tables
def drop_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id."""
    docs = _keyed(docs)
    ids = near_duplicates(docs.select("_row", "text"), "_row").groupBy("_row").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    ids = cut_lineage(ids.where("not kept or rows > 1"))
    once = _without(docs, ids)
    repeated = docs.join(_few(ids.where("kept")), "_row", "left_semi").dropDuplicates(["_row"])
    return once.unionByName(repeated.select(docs.columns)).drop("_row")


@frees_tables
def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    docs = _keyed(docs)
    leaks = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), "_row")
    return _without(docs, cut_lineage(leaks.select("_row").distinct())).drop("_row")


@frees_tables
def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources; every document stays at least once."""
    docs = _keyed(docs)
    sized = cut_lineage(docs.select("_row", "source", word_count("text").alias("size")).withColumn("sources", F.array("source")))
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}  # one row per source
    even = EVEN_SHARE * sum(sizes.values()) / max(len(sizes), 1)
    mixed = mix_sources(sized, {s: int(min(2 * n, max(n, even))) for s, n in sizes.items()}, "sources", "size", "_row")
    twice = _few(cut_lineage(mixed.where("copies = 2").select("_row").distinct())).withColumn("_twice", F.lit(2))
    again = F.sequence(F.lit(1), F.coalesce("_twice", F.lit(1)))
    return docs.join(twice, "_row", "left").withColumn("_copy", F.explode(again)).select(docs.columns).drop("_row")


@frees_tables
def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's shard of near-equal bytes, and its place there."""
    return even_shards(docs.withColumn("_size", F.octet_length(F.coalesce("text", F.lit(""))).cast("long")), SHARDS, size_col="_size").drop("_size")


STAGES = [
    ("quality classifier", keep_good),
    ("MinHash near-dedup", drop_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


@frees_tables
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
