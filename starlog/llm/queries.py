"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, frees_tables
from . import personal_data, secrets
from .centroids import cluster_vectors
from .decontamination import find_leaks
from .fill_in_middle import fill_in_middle, restored
from .jaccard_join import similar_groups
from .mixing import capped_targets, mix_sources
from .near_duplicates import near_duplicates
from .neighbours import nearest
from .quality import resample
from .shards import even_shards
from .toxicity import score_toxicity

SHARDS = 40
WORD = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def held_out(doc_id: str) -> Column:
    """A fixed quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


@frees_tables
def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, sources weighing 3, 1, 2 by turns."""
    docs = cut_lineage(_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()  # one row per source
    sizes = sorted(((r["source"], r["size"]) for r in sizes), key=lambda r: (r[0] is None, r[0] or ""))
    targets = capped_targets([n for _, n in sizes], [(3, 1, 2)[k % 3] for k in range(len(sizes))], 1.5 * sum(n for _, n in sizes))
    quotas = {name: int(target) for (name, _), target in zip(sizes, targets, strict=True)}
    plan = F.broadcast(spark.createDataFrame([(s, n, t) for (s, n), t in zip(sizes, targets, strict=True)], "_source string, source_size long, target double"))
    mixed = mix_sources(docs.withColumn("sources", F.array("source")), quotas, "sources", "size")
    mixed = mixed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


@frees_tables
def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn as good text, with their log-ratio."""
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return resample(_table(spark, data_dir, "documents").select("doc_id", "text"), good).select("doc_id", "log_ratio", "draw_key")


@frees_tables
def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the rules find, and all spans."""
    found = _table(spark, data_dir, "documents").select("doc_id", personal_data.find_personal_data(F.col("text")).alias("found"))
    show = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    ruled = F.filter("found", lambda s: s["by_rule"])
    count = lambda kind: F.size(F.filter("ruled", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = found.withColumn("ruled", ruled)
    digest = F.sha2(F.array_join(F.transform("ruled", show), ","), 256)
    return found.select("doc_id", *map(count, personal_data.KINDS), digest.alias("base_sha256"), F.array_join(F.transform("found", show), ",").alias("spans"))


@frees_tables
def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out("doc_id"))
    labels = _table(spark, data_dir, "labels").where(~held_out("doc_id") & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    scored = score_toxicity(docs, labels.where("toxic = 1"), float(prior), train_on=docs.where("not held_out"))
    return scored.select("doc_id", "held_out", "score", "predicted")


@frees_tables
def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


@frees_tables
def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, by runs of three words at 85 %."""
    return near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"), words_per_shingle=3, percent=85)


@frees_tables
def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, and the items they hold."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


@frees_tables
def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text, F.octet_length(text)).alias("group"))
    placed = even_shards(cut_lineage(docs), SHARDS, group_col="group")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


@frees_tables
def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of what the rules find, and all spans."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, secrets.KINDS))
    show = lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])
    found = found.select("doc_id", "secrets", F.filter("secrets", lambda s: s["by_rule"]).alias("ruled"))
    count = lambda k: F.size(F.filter("ruled", lambda s: s["kind"] == k)).cast("long").alias(f"n_{secrets.KINDS[k]}")
    digest = F.sha2(F.array_join(F.transform("ruled", show), ","), 256)
    return found.select("doc_id", *map(count, range(3)), digest.alias("base_sha256"), F.array_join(F.transform("secrets", show), ",").alias("spans"))


@frees_tables
def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster after ten rounds over eight centroids."""
    return cluster_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


@frees_tables
def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by runs of five words at 80 %."""
    return similar_groups(_table(spark, data_dir, "documents").select("doc_id", "text"))


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle examples: how each was cut, and digests of the example and of the text read back."""
    examples = fill_in_middle(_table(spark, data_dir, "documents").select("doc_id", "text"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
