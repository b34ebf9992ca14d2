"""Structured Streaming versions of the cleaning, parsing and activity jobs.

Each job reads Parquet files as they land in a folder, keeps its progress in
a checkpoint folder and writes to sinks that survive a stop and restart
without loss or duplicates:

* ``clean`` and ``quarantine`` of the rating stream, and the parsed rows and
  rejects of the line stream, are file sinks in append mode, whose commit
  log makes each micro-batch land exactly once.
* The running aggregates (weekly means, per-user and per-movie counts, first
  activity) are written in update mode as a change log: every micro-batch
  writes the groups it changed into a folder named after its batch id,
  replacing that folder if the batch is replayed.  The current value of a
  group is its row from the latest batch, see :func:`current_state`.

Exact repeats are dropped by a streaming deduplication on all four columns
with no watermark, so a repeat that arrives weeks later still counts once.
First activity reads users and times only, so only these are compared.
Its state grows with the number of distinct ratings; it lives in the RocksDB
state store, on local disk with snapshots in the checkpoint, not in memory.
Aggregations run a partial aggregate inside each task before the shuffle, so
a movie holding a tenth of the rows adds one row per task per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlog.functions.time import nearest_week
from starlog.sources.clean import RATING_COLUMNS, is_valid_rating, validate_ratings
from starlog.sources.lines import parse_rating_lines
from starlog.sources.tables import LINES_SCHEMA, RATINGS_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: File bytes taken into one micro-batch; a larger file is a batch of its own.
BATCH_BYTES = 64 << 30
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
COUNT_STATE_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which spills to disk, for new queries.

    Its rows are not counted for the progress reports (``numRowsTotal`` is 0),
    as that looks up every key once more before it is written.
    """
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    spark.conf.set(COUNT_STATE_CONF, "false")


def _file_stream(spark: SparkSession, path: str, schema, bytes_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def rating_stream(spark: SparkSession, path: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Ratings read as Parquet files land in ``path`` (a folder or a pattern), oldest first."""
    return _file_stream(spark, path, RATINGS_SCHEMA, bytes_per_batch)


def line_stream(spark: SparkSession, path: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """``(line_no, line)`` rows read as Parquet files land in ``path``, oldest first."""
    return _file_stream(spark, path, LINES_SCHEMA, bytes_per_batch)


def clean_stream(stream: DataFrame, columns: list[str] = RATING_COLUMNS) -> DataFrame:
    """``columns`` of a stream's valid ratings, each distinct row of them once across all batches."""
    valid = stream.filter(is_valid_rating()).select(*columns)
    return valid.dropDuplicates(columns)


def _append_files(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .queryName(name)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _change_log_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _update_change_log(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(_change_log_writer(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_clean_ratings(stream: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    """Append clean rows to ``out/clean`` and invalid rows to ``out/quarantine``."""
    use_disk_state(stream.sparkSession)
    bad = validate_ratings(stream).filter(F.col("reason").isNotNull())
    return [
        _append_files(clean_stream(stream), f"{out}/clean", f"{checkpoint}/clean", "clean_ratings"),
        _append_files(bad, f"{out}/quarantine", f"{checkpoint}/quarantine", "rating_quarantine"),
    ]


def start_rating_line_ingest(stream: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    """Append parsed lines to ``out/ratings`` and rejects to ``out/quarantine``."""
    good, bad = parse_rating_lines(stream)
    return [
        _append_files(good, f"{out}/ratings", f"{checkpoint}/ratings", "rating_lines"),
        _append_files(bad, f"{out}/quarantine", f"{checkpoint}/quarantine", "rating_line_rejects"),
    ]


def weekly_counts(clean: DataFrame) -> DataFrame:
    """Running count and mean rating per nearest Sunday 00:00 UTC."""
    return clean.groupBy(nearest_week("ts").alias("week")).agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating")
    )


def activity_counts(clean: DataFrame, key: str) -> DataFrame:
    """Running count of ratings per ``key``."""
    return clean.groupBy(key).agg(F.count("*").alias("n"))


def first_times(clean: DataFrame) -> DataFrame:
    """Running earliest rating time per user, in epoch seconds."""
    return clean.groupBy("user_id").agg(F.min("ts").alias("first_ts"))


def start_running_aggregate(
    stream: DataFrame, aggregate, out: str, checkpoint: str, name: str, columns: list[str] = RATING_COLUMNS
) -> StreamingQuery:
    """Clean and deduplicate ``stream``, aggregate it and log changed groups.

    An aggregate that repeats do not change, such as a minimum, needs only the
    ``columns`` that it reads; a count needs them all.  A stream that goes on
    from a checkpoint must keep the columns that it began with.
    """
    use_disk_state(stream.sparkSession)
    return _update_change_log(aggregate(clean_stream(stream, columns)), out, checkpoint, name)


def current_state(spark: SparkSession, change_log: str, keys: list[str]) -> DataFrame:
    """The latest row of every group in a change log written by a running aggregate."""
    log = spark.read.parquet(change_log)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def first_activity_view(state: DataFrame) -> DataFrame:
    """First rating time as a UTC timestamp and its year, from the running minimum."""
    at = F.timestamp_seconds("first_ts")
    return state.select("user_id", at.alias("first_rated_at"), F.year(at).alias("first_year"))


def wait_all(queries: list[StreamingQuery]) -> None:
    """Block until every query has processed what was available, and check errors."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"stream {q.name} failed: {err}")
