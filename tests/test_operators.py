"""Routing and range operators place bucket b in partition b, sorted."""

from pyspark.sql import functions as F

from tallyloom.operators.layout import partition_by_dictionary, partition_by_range, sort_composite_key
from tallyloom.sources.weather import filter_valid_readings, flag_readings


def partitions(df):
    return [list(p) for p in df.rdd.glom().collect()]


def test_partition_by_dictionary_places_and_sorts(spark):
    mapping = spark.createDataFrame([("the", 0), ("of", 1), ("and", 2), ("de", 3)], "word string, bucket int")
    words = ["of", "zeta", "the", "alpha", "and", "de", "", "Zeta", "of"]
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n int").repartition(3)
    laid = partition_by_dictionary(df, "word", mapping, default=4)
    parts = partitions(laid.withColumn("pid", F.spark_partition_id()))
    assert len(parts) == 5
    for pid, rows in enumerate(parts):
        assert all(r["bucket"] == pid == r["pid"] for r in rows)
        keys = [r["word"].encode("utf-8") for r in rows]
        assert keys == sorted(keys)
    assert sorted(r["word"] for r in parts[4]) == sorted(["zeta", "alpha", "", "Zeta"])


def test_partition_by_range(spark):
    df = spark.createDataFrame([(t,) for t in [150, -3, 0, 149, 500, -400, 0]], "t int").repartition(2)
    parts = partitions(partition_by_range(df, "t", [0, 150]))
    assert [[r["t"] for r in p] for p in parts] == [[-400, -3], [0, 0, 149], [150, 500]]


def test_sort_composite_key(spark):
    df = spark.createDataFrame([("a", 30, 5000), ("b", 25, 5000), ("c", 40, 9000)], "name string, age int, salary int")
    got = [r["name"] for r in sort_composite_key(df, [F.desc("salary"), F.asc("age")]).collect()]
    assert got == ["c", "b", "a"]


def test_flags_and_valid_pairs(spark):
    def record(temp, quality):
        """A made-up fixed-width weather line."""
        head = "0000" + "029070" + "99999" + "190101010600"
        return head + "0" * (87 - len(head)) + temp + quality

    lines = [record("+0022", "1"), record("+9999", "1"), record("?0022", "1"), record("-9999", "4"), record("+0022", "8")]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    flags = [(r["is_malformed"], r["is_missing"], r["is_valid"]) for r in flag_readings(df).collect()]
    assert flags == [(False, False, True), (False, True, False), (True, False, False), (False, False, True), (False, False, False)]
    assert sorted(r["key"] for r in filter_valid_readings(df).collect()) == [-9999, 22]


def test_routing_with_a_plain_dict(spark):
    # a four-word routing dictionary: Dear, Bear, River and Car to outputs 0-3
    mapping = {"Dear": 0, "Bear": 1, "River": 2, "Car": 3}
    words = ["Dear", "Bear", "River", "Car", "Car", "River", "Dear", "Car", "Bear"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    parts = partitions(partition_by_dictionary(df.groupBy("word").count(), "word", mapping))
    assert [[(r["word"], r["count"]) for r in p] for p in parts] == [
        [("Dear", 2)],
        [("Bear", 2)],
        [("River", 2)],
        [("Car", 3)],
    ]
