"""Joins of the large rating table against per-key lookup tables.

Rating logs are skewed: one movie can hold a tenth or more of all rows.  A
plain shuffle join on ``movie_id`` would send all of those rows to one task.
:func:`lookup` therefore

1. broadcasts the lookup side when its measured size in bytes proves it
   small, so the rating rows never move; otherwise
2. finds the hottest keys of the fact side (a bounded top-k of a partially
   aggregated count), joins their rows against a broadcast of just those
   lookup rows, once those are measured small too, and shuffle-joins only
   the remaining, evenly spread keys.

Adaptive execution (``spark.sql.adaptive.skewJoin.enabled``) stays on as a
second line of defence for skew the top-k did not catch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlog.session import cut_lineage

# Lookup tables whose rows take at most this many bytes are broadcast whole.
# The session setting ``spark.starlog.broadcast.maxBytes`` overrides it.
BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST_CONF = "spark.starlog.broadcast.maxBytes"
# Bytes a broadcast hash table spends per row besides the row itself.
HASH_ENTRY_BYTES = 16
# How many of the most frequent fact keys are joined by broadcast when the
# lookup side is too large to broadcast whole.
HOT_KEYS = 1024
# Tasks that the rows of one hot key, or of null keys, are dealt over.
SALTS = 64
# A key with more rows than this is spread over several groups by a salt.
ROWS_PER_GROUP = 1_000_000

_HOT = "_starlog_hot"


def _keys(on) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _words(n: Column) -> Column:
    """``n`` bytes rounded up to whole 8-byte words."""
    return F.ceil(n / 8) * 8


def _variable_width(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.BinaryType, T.StructType, T.ArrayType, T.MapType))


def _outside_slot(c: Column, dt: T.DataType) -> Column | None:
    """Bytes a value of ``dt`` keeps outside its fixed 8-byte slot in a binary row.

    ``None`` for fixed-width types, which fit in the slot.
    """
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return _words(F.coalesce(F.octet_length(c), F.lit(0)))
    if isinstance(dt, T.StructType):
        return F.when(c.isNotNull(), struct_bytes(c, dt)).otherwise(F.lit(0))
    if isinstance(dt, T.ArrayType):
        return F.when(c.isNotNull(), _array_bytes(c, dt.elementType)).otherwise(F.lit(0))
    if isinstance(dt, T.MapType):
        inner = _array_bytes(F.map_keys(c), dt.keyType) + _array_bytes(F.map_values(c), dt.valueType)
        return F.when(c.isNotNull(), F.lit(8) + inner).otherwise(F.lit(0))
    return None


def _array_bytes(c: Column, element: T.DataType) -> Column:
    # A count word, a null bit per element, an 8-byte slot per element (an
    # upper bound for every fixed width) and the elements' own variable parts.
    n = F.size(c)
    out = F.lit(8) + F.ceil(n / 64) * 8 + n * 8
    if _variable_width(element):
        parts = F.transform(c, lambda x: _outside_slot(x, element).cast("long"))
        out = out + F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a + b)
    return out


def struct_bytes(c: Column | None, schema: T.StructType) -> Column:
    """Size of one row of ``schema`` in Spark's binary row format.

    A null bit per field, an 8-byte slot per field, and the variable-length
    data of strings, arrays, maps and nested rows in whole words.  ``c`` is a
    struct column, or ``None`` for the top-level columns of a table.
    """
    n = len(schema.fields)
    total = F.lit((n + 63) // 64 * 8 + 8 * n)
    for f in schema.fields:
        field = F.col(f.name) if c is None else c.getField(f.name)
        extra = _outside_slot(field, f.dataType)
        if extra is not None:
            total = total + extra
    return total.cast("long")


def table_bytes(table: DataFrame) -> int:
    """Measured size of ``table`` as a broadcast hash table, in bytes.

    One aggregate over the table's actual values, so the bound holds however
    long its strings or arrays are.
    """
    row = struct_bytes(None, table.schema) + F.lit(HASH_ENTRY_BYTES)
    total = table.agg(F.sum(row)).first()[0]
    return int(total or 0)


def broadcast_limit(spark) -> int:
    """Largest lookup table, in bytes, that is broadcast whole."""
    try:
        configured = spark.conf.get(BROADCAST_CONF)
    except Exception:
        configured = None
    return int(configured) if configured else BROADCAST_BYTES


def hot_keys(fact: DataFrame, on, k: int = HOT_KEYS) -> DataFrame:
    """The ``k`` most frequent key values of ``fact`` (at most ``k`` rows).

    The count is partially aggregated on the map side, so a hot key costs one
    row per task in the shuffle, and the top-k is a bounded ``TakeOrdered``.
    """
    keys = _keys(on)
    return (
        fact.groupBy(*keys)
        .count()
        .orderBy(F.desc("count"), *keys)
        .limit(k)
        .select(*keys)
    )


def lookup(
    fact: DataFrame,
    table: DataFrame,
    on,
    how: str = "left",
    hot: DataFrame | None = None,
    broadcast_bytes: int | None = None,
    counts: str | None = None,
) -> DataFrame:
    """Join ``table`` (unique on ``on``) onto ``fact`` without skewed tasks.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.  ``hot``
    optionally gives the hot key values; by default they are found from
    ``fact`` when needed.  The lookup side should be materialised (cached,
    saved or read from storage), because its size is measured with
    one aggregate before the join is planned.  ``broadcast_bytes`` defaults
    to :func:`broadcast_limit`.

    ``counts`` names a column of ``table`` with the number of ``fact`` rows of
    each key, for tables aggregated from ``fact``; it is not joined.  Large keys
    are then read from it instead of counting ``fact``, and without any the
    join is a plain one.
    """
    keys = _keys(on)
    limit = broadcast_limit(fact.sparkSession) if broadcast_bytes is None else broadcast_bytes
    counted, table = table, table.drop(counts) if counts else table
    if table_bytes(table) <= limit:
        return fact.join(F.broadcast(table), keys, how)
    if counts and hot is None:
        hot = counted.filter(F.col(counts) > ROWS_PER_GROUP).orderBy(F.desc(counts), *keys).limit(HOT_KEYS).select(*keys)
        if hot.isEmpty():
            return fact.join(table, keys, how)
    # Rows of hot and null keys are dealt over SALTS tasks, and only the hot
    # keys' lookup rows (at most HOT_KEYS) are repeated to meet them there.
    hot = cut_lineage((hot if hot is not None else hot_keys(fact, keys)).select(*keys).distinct())
    hot = F.broadcast(hot.withColumn(_HOT, F.lit(True)))
    unkeyed = F.lit(False)
    for k in keys:
        unkeyed = unkeyed | F.col(k).isNull()
    hashed = [f.name for f in fact.schema.fields if not isinstance(f.dataType, T.MapType)]
    salt = F.when(F.col(_HOT) | unkeyed, F.pmod(F.xxhash64(*hashed), F.lit(SALTS))).otherwise(F.lit(0))
    left = fact.join(hot, keys, "left").withColumn(_HOT, salt.cast("int"))
    copies = F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    right = table.join(hot, keys, "left").withColumn(_HOT, F.explode(copies))
    return left.join(right, [*keys, _HOT], how).drop(_HOT)


SALT = "_salt"


def salt_large_keys(
    df: DataFrame, key: str, hash_columns: Sequence[str], rows_per_group: int = ROWS_PER_GROUP
) -> DataFrame:
    """Add ``_salt`` so that no ``(key, _salt)`` group holds much more than
    ``rows_per_group`` rows.

    A key with ``n > rows_per_group`` rows gets ``ceil(n / rows_per_group)``
    salt values from 1 up, chosen by a hash of ``hash_columns``; every other
    key gets salt 0, so salt 0 marks a key whose rows are all in one group.  The per-key counts are aggregated map-side, and only the keys
    that need a salt are joined back.  Partitioning by ``(key, _salt)`` then
    puts most keys whole into one task, where they can be aggregated before
    any shuffle, without sending a key that holds a large share of the rows
    to a single task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    large = cut_lineage(
        counts.filter(F.col("_n") > rows_per_group).select(
            key, F.ceil(F.col("_n") / F.lit(rows_per_group)).cast("long").alias("_parts")
        )
    )
    tagged = lookup(df, large, key, "left")
    h = F.xxhash64(*[F.col(c) for c in hash_columns])
    salt = F.when(F.col("_parts").isNull(), F.lit(0)).otherwise(F.pmod(h, F.col("_parts")) + 1)
    return tagged.withColumn(SALT, salt.cast("int")).drop("_parts")


def laid_by_user(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """``rows`` dealt by user, one shuffle for all later sums by user; persist them to keep that.

    For tables with a user and a movie once at most: no user has more rows than there are movies.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // rows_per_task + 1)
    return rows.repartition(tasks, "user_id")


def by_user(rows: DataFrame, movies: DataFrame, *also: str, counts: str | None = None) -> DataFrame:
    """Rows with their movie's columns, partitioned by user and the columns ``also``.

    A small movie table is broadcast to rows that lie with their user already,
    so the shuffle doesn't carry its columns; a large one has to meet the rows
    by movie first.  ``counts`` is that of :func:`lookup`.
    """
    joined = movies.drop(counts) if counts else movies
    if table_bytes(joined) <= broadcast_limit(rows.sparkSession):
        return rows.repartition("user_id", *also).join(F.broadcast(joined), "movie_id", "left")
    return lookup(rows, movies, "movie_id", counts=counts).repartition("user_id", *also)


def null_safe_equal(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition equal on every column, with null equal to null."""
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def keep_known(holdout: DataFrame, train: DataFrame, keys=("movie_id", "user_id")) -> DataFrame:
    """Holdout rows whose every key value also occurs somewhere in ``train``.

    One semi join per key, against the distinct values of that key in train,
    saved once so that measuring and joining them reads train only once.
    Repeated holdout rows stay.
    """
    out = holdout
    for key in keys:
        seen = cut_lineage(train.select(key).distinct())
        out = lookup(out, seen, key, "left_semi")
    return out


def rows_not_in(holdout: DataFrame, kept: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``holdout`` equal to no row of ``kept`` on ``columns``.

    Equality is null safe, so a row with a null field is never reported both
    as kept and as rejected.
    """
    k = kept.select(*columns).distinct()
    cond = null_safe_equal(holdout, k, columns)
    return holdout.join(k, cond, "left_anti")
