"""Range, hash and dictionary layout checked against brute force."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import layout
from tallyloom.operators.layout import (
    dictionary_bucket,
    exact_split_points,
    range_bucket,
    sample_split_points,
    sort_total_order,
)
from tallyloom.sources.ordered import read_with_positions


def test_range_bucket_puts_split_points_in_upper_range(spark):
    df = spark.createDataFrame([(k,) for k in [-5, 0, 1, 149, 150, 151, None]], "k int")
    got = [r["b"] for r in df.select(range_bucket(F.col("k"), [0, 150]).alias("b")).collect()]
    assert got == [0, 1, 1, 1, 2, 2, 0]


def brute_sample_splits(rows, n, fraction, max_samples):
    hashed = []
    for rid, key in rows:
        h = hashlib.md5(str(rid).encode()).hexdigest()
        if int(h[:8], 16) < fraction * 2**32:
            hashed.append((h, key))
    keys = sorted(k for _, k in sorted(hashed)[:max_samples])
    m = len(keys)
    if m == 0:
        return []
    return sorted({keys[min(m - 1, (2 * i * m + n) // (2 * n))] for i in range(1, n)})


@pytest.mark.parametrize("n", [2, 3, 5])
def test_sample_split_points_match_brute_force(spark, n):
    rows = [(i, (i * 37) % 101 - 50) for i in range(3000)] + [(7, 13)] * 3
    df = spark.createDataFrame(rows, "id bigint, k int").repartition(4)
    assert sample_split_points(df, "k", "id", n=n, fraction=0.3, max_samples=500) == brute_sample_splits(
        rows, n, 0.3, 500
    )


def test_sample_split_points_empty(spark):
    df = spark.createDataFrame([], "id bigint, k int")
    assert sample_split_points(df, "k", "id") == []


def test_exact_split_points_match_ranks(spark):
    keys = [(i * 7919) % 53 for i in range(1000)] + [10] * 400
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    ordered = sorted(keys)
    m = len(ordered)
    expected = sorted({ordered[math.ceil(i * m / 3) - 1] for i in (1, 2)})
    assert exact_split_points(df, "k", 3) == expected
    assert exact_split_points(df.where("k < 0"), "k", 3) == []


def check_total_order(rows, key_of):
    seq = sorted(rows, key=lambda r: r["pos"])
    assert [r["pos"] for r in seq] == list(range(1, len(seq) + 1))
    assert [key_of(r) for r in seq] == sorted(key_of(r) for r in seq)
    files = [r["file"] for r in seq]
    assert files == sorted(files)
    assert sorted(set(files)) == list(range(len(set(files))))


def test_sort_total_order_is_one_run_and_invariant(spark):
    rows = [(i, f"k{(i * 31) % 17:02d}", (i * 13) % 5 if i % 11 else None) for i in range(500)] + [(3, "k03", 2)] * 2
    base = spark.createDataFrame(rows, "id bigint, key string, value int")
    results = []
    for parts in (1, 7):
        laid = sort_total_order(
            base.repartition(parts),
            order=[F.asc("key"), F.asc_nulls_first("value"), F.asc("id")],
            range_key=F.col("key"),
            n=3,
            sample_id="id",
            fraction=0.5,
        ).collect()
        check_total_order(laid, lambda r: (r["key"], r["value"] is not None, r["value"] or 0, r["id"]))
        file_of = {}
        for r in laid:
            assert file_of.setdefault(r["key"], r["file"]) == r["file"]
        results.append(sorted((r["id"], r["key"], r["value"], r["pos"]) for r in laid))
    assert results[0] == results[1]


def test_sort_total_order_with_given_splits_and_one_key(spark):
    df = spark.createDataFrame([(i, 5) for i in range(50)], "id bigint, key int")
    laid = sort_total_order(df, [F.asc("key"), F.asc("id")], F.col("key"), n=3, splits=[0, 10]).collect()
    assert {r["file"] for r in laid} == {0}
    check_total_order(laid, lambda r: (r["key"], r["id"]))
    empty = sort_total_order(df.where("key < 0"), [F.asc("key")], F.col("key"), n=3, splits=[0, 10])
    assert empty.count() == 0


def test_dictionary_bucket_default_and_strict(spark):
    mapping = spark.createDataFrame([("Dear", 0), ("Bear", 1), ("River", 2), ("Car", 3)], "word string, bucket int")
    words = spark.createDataFrame([("Dear",), ("Car",), ("Deer",), ("",)], "word string")
    got = {r["word"]: r["bucket"] for r in dictionary_bucket(words, "word", mapping, default=4).collect()}
    assert got == {"Dear": 0, "Car": 3, "Deer": 4, "": 4}
    with pytest.raises(Exception, match="no bucket for word 'Deer'|no bucket for word ''"):
        dictionary_bucket(words, "word", mapping).collect()


def test_hot_tie_group_is_cut_across_outputs(spark):
    # a third of all rows share one (salary, age); the id breaks the tie
    rows = [(i, 5000, 30) for i in range(1000)] + [(1000 + i, 500 * (i % 40), 18 + i % 50) for i in range(2000)]
    df = spark.createDataFrame(rows, "line_id bigint, salary int, age int").repartition(4)
    key = F.struct((-F.col("salary").cast("bigint")).alias("s"), F.col("age").alias("a"), F.col("line_id").alias("i"))
    order = [F.desc("salary"), F.asc("age"), F.asc("line_id")]
    laid = sort_total_order(df, order, key, n=8, sample_id="line_id", fraction=1.0).collect()
    hot_files = {r["file"] for r in laid if (r["salary"], r["age"]) == (5000, 30)}
    assert len(hot_files) >= 2
    check_total_order(laid, lambda r: (-r["salary"], r["age"], r["line_id"]))
    sizes = [sum(1 for r in laid if r["file"] == f) for f in {r["file"] for r in laid}]
    assert max(sizes) < 1000


def test_unseeded_split_points_are_near_the_ranks(spark):
    from tallyloom.operators.layout import unseeded_split_points

    keys = [(i * 7) % 1000 for i in range(30000)]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    splits = unseeded_split_points(df, "k", n=3, fraction=0.1, max_samples=10000)
    assert splits == sorted(set(splits)) and 1 <= len(splits) <= 2
    m = len(keys)
    for i, s in enumerate(splits, start=1):
        below = sum(1 for k in keys if k < s) / m
        at_or_below = sum(1 for k in keys if k <= s) / m
        assert below <= i / 3 + 0.03 and at_or_below >= i / 3 - 0.03


def test_hash_outputs_split_over_several_tasks(spark):
    from tallyloom.operators.layout import sort_within_hash_partitions

    # a third of all rows share one (salary, age)
    rows = [(i, 5000, 30) for i in range(900)] + [(900 + i, 500 * (i % 37), 18 + i % 50) for i in range(1800)]
    df = spark.createDataFrame(rows, "line_id bigint, salary int, age int").repartition(3)
    order = [F.desc("salary"), F.asc("age"), F.asc("line_id")]
    laid = sort_within_hash_partitions(df, ["salary", "age"], order, n=2, tasks_per_output=4)
    out = laid.withColumn("task", F.spark_partition_id()).collect()
    assert len(out) == 2700
    file_of = {}
    for r in out:
        assert file_of.setdefault((r["salary"], r["age"]), r["file"]) == r["file"]
    run = [r["task"] for r in sorted(out, key=lambda r: (r["file"], r["pos"]))]
    assert run == sorted(run) and len(set(run)) >= 6
    hot_tasks = {r["task"] for r in out if (r["salary"], r["age"]) == (5000, 30)}
    assert len(hot_tasks) >= 2
    for f in {r["file"] for r in out}:
        seq = sorted((r for r in out if r["file"] == f), key=lambda r: r["pos"])
        assert [r["pos"] for r in seq] == list(range(1, len(seq) + 1))
        assert [(-r["salary"], r["age"], r["line_id"]) for r in seq] == sorted((-r["salary"], r["age"], r["line_id"]) for r in seq)
        tasks = [r["task"] for r in seq]
        assert tasks == sorted(tasks)


def test_total_order_with_several_tasks_per_output(spark, tmp_dir):
    import os

    from tallyloom.sources.paths import data_files

    # one key holds a third of all rows
    rows = [(i, "hot", i % 7) for i in range(1200)] + [(1200 + i, f"k{(i * 13) % 97:03d}", i % 5) for i in range(2400)]
    df = spark.createDataFrame(rows, "id bigint, key string, value int").repartition(4)
    order = [F.asc("key"), F.asc("value"), F.asc("id")]
    options = dict(n=3, sample_id="id", fraction=1.0, max_samples=100000, tasks_per_output=4)
    laid = sort_total_order(df, order, F.col("key"), **options).withColumn("task", F.spark_partition_id()).collect()
    check_total_order(laid, lambda r: (r["key"], r["value"], r["id"]))
    file_of = {}
    for r in laid:
        assert file_of.setdefault(r["key"], r["file"]) == r["file"]
    assert len({r["task"] for r in laid if r["key"] == "hot"}) >= 2
    written = sort_total_order(df, order, F.col("key"), positions=None, **options)
    written.select("file", F.format_string("%s,%d,%d", "key", "value", "id").alias("value")).write.partitionBy(
        "file"
    ).text(tmp_dir + "/out")
    run = []
    for name in sorted(os.listdir(tmp_dir + "/out")):
        if name.startswith("file="):
            for f in data_files(spark, os.path.join(tmp_dir, "out", name)):
                run += [r["value"] for r in spark.read.text(f).collect()]
    parsed = [(k, int(v), int(i)) for k, v, i in (x.split(",") for x in run)]
    assert parsed == sorted(parsed) and len(parsed) == 3600


def test_rows_are_placed_once_and_written_as_numbered(spark, tmp_dir):
    rows = [(i, f"k{(i * 7) % 11:02d}", i % 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, key string, value int").repartition(4)
    order = [F.asc("key"), F.asc("value"), F.asc("id")]
    options = dict(n=3, sample_id="id", fraction=1.0, tasks_per_output=4)
    plan = sort_total_order(df, order, F.col("key"), positions=None, **options)._jdf.queryExecution().toString()
    assert plan.split("== Physical Plan ==")[1].count("Exchange rangepartitioning") == 1
    laid = sort_total_order(df, order, F.col("key"), **options)
    assert "Exchange rangepartitioning" not in laid._jdf.queryExecution().toString()
    check_total_order(laid.collect(), lambda r: (r["key"], r["value"], r["id"]))
    laid.write.partitionBy("file").parquet(f"{tmp_dir}/out")
    back = read_with_positions(spark, f"{tmp_dir}/out", folders="file").select("id", "file", "pos")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, laid.select("id", "file", "pos").collect()))


def test_unseeded_split_points_of_a_large_ordered_table(spark):
    from tallyloom.operators.layout import unseeded_split_points

    m = 1_000_000
    splits = unseeded_split_points(spark.range(m), "id", n=3, fraction=0.1, max_samples=10000)
    assert [abs(s / m - i / 3) < 0.03 for i, s in enumerate(splits, start=1)] == [True, True]


def test_file_is_the_output_that_holds_the_row(spark, tmp_dir):
    df = spark.createDataFrame([(0,)] * 60 + [(k,) for k in range(1, 41)], "k int")
    laid = sort_total_order(df, [F.asc("k")], F.col("k"), n=3, splits=[0, 20])
    laid.write.parquet(f"{tmp_dir}/out")
    part = F.regexp_extract(F.col("_metadata.file_name"), "part-([0-9]+)", 1).cast("int")
    rows = spark.read.parquet(f"{tmp_dir}/out").select("k", "file", part.alias("part")).collect()
    assert len(rows) == 100 and all(r.file == r.part for r in rows)


def test_range_bucket_with_very_many_split_points(spark):
    splits = list(range(0, 3000, 3))
    rows = spark.range(-5, 3010).select("id", range_bucket(F.col("id"), splits).alias("b")).collect()
    assert all(r.b == sum(s <= r.id for s in splits) for r in rows)


def test_a_thousand_outputs_are_even(spark):
    df = spark.range(100_000).select((F.col("id") * 7919 % 100_003).alias("k"), "id").repartition(4)
    sizes = sort_total_order(df, [F.asc("k")], F.col("k"), n=1000, sample_id="id", positions=None).groupBy("file").count().collect()
    assert len(sizes) > 950 and max(r["count"] for r in sizes) < 200


def test_rows_that_reach_the_merging_task_do_not_grow_with_the_partitions(spark, monkeypatch):
    seen = []
    pick = layout._pick_ranked
    monkeypatch.setattr(layout, "_pick_ranked", lambda sampled, n: (seen.append(sampled.count()), pick(sampled, n))[1])
    for parts in (2, 64):
        layout.sample_split_points(spark.range(0, 50_000, 1, parts), "id", "id", n=3, fraction=1.0, max_samples=100)
    assert seen == [100, 100]
    # A key that a third of the rows have counts as often as it occurs.
    hot = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"))
    assert layout.sample_split_points(hot, "k", "k", n=3, fraction=1.0, max_samples=20_000)[0] >= 7
