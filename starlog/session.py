"""Session settings and storage locations shared by the jobs.

Jobs cut long lineages by saving tables as Parquet under the folder the
cluster names in ``spark.checkpoint.dir`` and write their published tables
under an output root.  On a
cluster both must be shared storage, so they are read from the session; only
a local-mode session with neither set gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.starlog.output.dir"
#: Folders that the running job has saved tables in; None outside a job.
_saved: ContextVar[list[str] | None] = ContextVar("saved", default=None)


def use_utc(spark: SparkSession) -> None:
    """Rating times are UTC epoch seconds; show timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, applying ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="starlog-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.starlog.output.dir`` wins; otherwise the tables go next to the
    checkpoints, which are shared storage on a cluster.
    """
    try:
        root = spark.conf.get(OUTPUT_CONF)
    except Exception:
        root = None
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/starlog-tables"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a table that a job publishes and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save ``df`` as Parquet in a new folder under the checkpoint folder and
    read it back.

    Later stages then plan against the saved rows instead of re-deriving the
    whole chain, and a lost executor costs only a re-read of saved files.
    Writing a table computes it once; a reliable ``checkpoint()`` would
    compute its last stage a second time to save it, and store rows
    uncompressed.  The schema is passed back to the reader, so an empty
    table keeps its columns.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/starlog-saved/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if _saved.get() is not None:
        _saved.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def save_by_key(df: DataFrame, key: str, tasks: int) -> DataFrame:
    """As :func:`cut_lineage`, with the rows laid by ``key`` in ``tasks`` buckets.

    Sums and joins by the key then read the rows where they lie instead of
    shuffling them again.  All rows of a key value are in one bucket.
    """
    spark = df.sparkSession
    name = uuid.uuid4().hex
    path = f"{checkpoint_dir(spark).rstrip('/')}/starlog-saved/{name}"
    # Only a catalogue entry tells the reader of the buckets; the rows stay when it is dropped.
    table = f"starlog_{name}"
    df.repartition(tasks, key).write.bucketBy(tasks, key).format("parquet").option("path", path).saveAsTable(table)
    if _saved.get() is not None:
        _saved.get().append(path)
    saved = spark.table(table).select("*")
    spark.sql(f"DROP TABLE {table}")
    return saved


def free_tables(spark: SparkSession, folders: list[str], result: DataFrame | None = None) -> list[str]:
    """Delete saved tables that ``result`` does not read; return the folders left."""
    if not folders:
        return []
    read = {file.rsplit("/", 2)[-2] for file in result.inputFiles()} if result is not None else set()
    left = []
    for folder in folders:
        if folder.rsplit("/", 1)[-1] in read:
            left.append(folder)
            continue
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return left


def frees_tables(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have a job delete the tables it saved on its way, once it returns.

    Those that its result still reads stay.  They are deleted by the job that
    called this one, if any, when it no longer needs them; else they are the
    caller's, who may delete ``starlog-saved`` under the checkpoint folder once
    no result is in use.
    """

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        outer, mine = _saved.get(), []
        token, result = _saved.set(mine), None
        try:
            result = job(spark, *args, **kwargs)
        finally:
            _saved.reset(token)
            left = free_tables(spark, mine, result)
        if outer is not None:
            outer.extend(left)
        return result

    return run
