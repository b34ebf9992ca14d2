"""Size measurement of lookup tables and the skew-splitting lookup join."""

from __future__ import annotations

import pytest

from frames import assert_same_rows
from starlog.operators.joins import lookup, table_bytes


def test_large_lookups_join_once(spark):
    fact = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0)], "k bigint, v bigint")
    table = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (4, "four")], "k bigint, name string")
    assert table_bytes(table) == 192
    chained = lookup(fact, table, "k", broadcast_bytes=100)
    for name in ("b", "c"):
        chained = lookup(chained, table.withColumnRenamed("name", name), "k", broadcast_bytes=100)
    plan = _plan(chained)
    assert "Union" not in plan
    assert plan.count("Scan ExistingRDD[k#") == 4  # the rows once, and one table for each lookup


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_table_bytes_counts_the_binary_row_layout(spark):
    df = spark.createDataFrame(
        [(1, "abc", [1.0, 2.0], {1: "xy"}), (2, None, None, None)],
        "k bigint, s string, a array<double>, m map<int, string>",
    )
    # Per row: 8 bytes of null bits, four 8-byte slots and 16 bytes of hash
    # entry.  Row one adds "abc" (one word), the array (count, null bits, two
    # slots) and the map (a word, then key and value arrays, "xy" one word).
    row_one = 8 + 32 + 16 + 8 + (8 + 8 + 16) + (8 + (8 + 8 + 8) + (8 + 8 + 8 + 8))
    row_two = 8 + 32 + 16
    assert table_bytes(df) == row_one + row_two
    assert table_bytes(df.limit(0)) == 0


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_hot_key_split_equals_a_plain_join(spark, how):
    # Key 1 holds most fact rows; key 5 has no lookup row; null never matches.
    fact = spark.createDataFrame(
        [(1, i) for i in range(200)] + [(2, 0), (3, 0), (5, 0), (None, 0), (2, 1)],
        "k bigint, v bigint",
    )
    table = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (4, "four")], "k bigint, name string")
    want = fact.join(table, "k", how).toPandas()
    # 100 bytes: the four lookup rows (192 bytes) are not broadcast, the
    # hottest key's row (48 bytes) is, so the rows take the hot/cold split.
    forced = lookup(fact, table, "k", how, broadcast_bytes=100)
    hot = spark.createDataFrame([(1,), (5,)], "k bigint")
    given = lookup(fact, table, "k", how, hot=hot, broadcast_bytes=100)
    # 0 bytes: even the hot rows are too large, so a plain shuffle join.
    plain = lookup(fact, table, "k", how, broadcast_bytes=0)
    assert_same_rows(forced.toPandas(), want)
    assert_same_rows(given.toPandas(), want)
    assert_same_rows(plain.toPandas(), want)


def test_salt_splits_only_keys_above_the_limit(spark):
    from starlog.operators.joins import SALT, salt_large_keys

    rows = [(1, i) for i in range(40)] + [(2, i) for i in range(3)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    salted = salt_large_keys(df, "k", ["k", "v"], rows_per_group=10).toPandas()
    assert len(salted) == len(rows)
    assert set(salted.loc[salted["k"] == 2, SALT]) == {0}
    big = set(salted.loc[salted["k"] == 1, SALT])
    assert big <= {1, 2, 3, 4} and len(big) > 1
    again = salt_large_keys(df, "k", ["k", "v"], rows_per_group=10).toPandas()
    assert salted.sort_values(["k", "v"]).reset_index(drop=True).equals(
        again.sort_values(["k", "v"]).reset_index(drop=True)
    )


def test_keys_counted_before_are_not_counted_again(spark, monkeypatch):
    from starlog.operators import joins

    fact = spark.createDataFrame([(1, i) for i in range(9)] + [(2, 0), (None, 1)], "k bigint, v bigint")
    table = spark.createDataFrame([(1, "one", 9), (2, "two", 1), (None, "none", 1)], "k bigint, name string, n bigint")
    want = sorted(fact.join(table.drop("n"), "k", "left").collect(), key=str)
    monkeypatch.setattr(joins, "hot_keys", lambda *_: pytest.fail("counted the rows"))
    assert sorted(lookup(fact, table, "k", broadcast_bytes=1, counts="n").collect(), key=str) == want
    monkeypatch.setattr(joins, "ROWS_PER_GROUP", 5)
    spread = lookup(fact, table, "k", broadcast_bytes=1, counts="n")
    assert "_starlog_hot" in _plan(spread) and sorted(spread.collect(), key=str) == want
