"""Sums, 32-bit wrap-around and hot keys on rows built by the tests."""

from pyspark.sql import functions as F

from tallyloom.functions.numbers import wrap_int32
from tallyloom.operators.aggregate import dedup_copies, detect_hot_keys, sum_by_key


def kv(spark, rows):
    return spark.createDataFrame(rows, "pair_id bigint, key string, value int")


def test_hot_key_threshold_is_strict_and_counts_rows(spark):
    rows = [("edge", 1)] * 10000 + [("hot", 1)] * 10001 + [("heavy", 50000)] + [("wide", 2147483647)] * 2
    rows += [("nulls", None), ("nulls", None), ("", 3), ("Hot", 1), ("hot ", 1)]
    df = kv(spark, [(i, k, v) for i, (k, v) in enumerate(rows)])
    got = {r["key"]: (r["total"], r["n_values"], r["is_hot"]) for r in detect_hot_keys(df, "key").collect()}
    assert got["edge"] == (10000, 10000, False)
    assert got["hot"] == (10001, 10001, True)
    assert got["heavy"] == (50000, 1, False)
    assert got["wide"] == (4294967294, 2, False)
    assert got["nulls"] == (None, 2, False)
    assert got[""] == (3, 1, False)
    assert got["Hot"] == (1, 1, False) and got["hot "] == (1, 1, False)


def test_wrap_int32_matches_java_int_overflow(spark):
    values = [4294967294, -2147483649, 2147483648, 0, -1, 2**40 + 5, -(2**40) - 5]
    df = spark.createDataFrame([(v,) for v in values], "t bigint")
    got = [r["w"] for r in df.select(wrap_int32(F.col("t")).alias("w")).collect()]
    expected = [((v + 2**31) % 2**32) - 2**31 for v in values]
    assert got == expected
    assert got[0] == -2


def test_sum_by_key_never_wraps(spark):
    df = kv(spark, [(1, "k", 2147483647), (2, "k", 2147483647), (3, "k", 2147483647)])
    assert sum_by_key(df, "key").first()["total"] == 3 * 2147483647


def test_dedup_copies_counts_copies(spark):
    df = kv(spark, [(1, "a", 1), (1, "a", 1), (2, "b", None), (3, "a", 1)])
    got = sorted(tuple(r) for r in dedup_copies(df, "pair_id").select("pair_id", "key", "value", "n_copies").collect())
    assert got == [(1, "a", 1, 2), (2, "b", None, 1), (3, "a", 1, 1)]
