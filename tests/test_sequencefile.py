"""SequenceFile round trips, headers and export."""

import os

import pytest
from pyspark.sql import functions as F

from tallyloom.sources.paths import data_files
from tallyloom.sources.sequencefile import (
    changed_records,
    scan_mixed_sequencefiles,
    scan_ordered_sequencefile,
    scan_sequencefile,
    sequencefile_header,
    sink_sequencefile,
)

ROWS = [(-72, "line a"), (-17, "line b"), (-33, "line c\r"), (0, ""), (-72, "line a"), (480, "é ü")]


def pairs(spark, rows=ROWS):
    return spark.createDataFrame(rows, "key int, value string")


@pytest.mark.parametrize("codec", ["zlib", "gzip", "snappy"])
def test_round_trip_and_header(spark, tmp_dir, codec):
    dst = os.path.join(tmp_dir, codec)
    sink_sequencefile(pairs(spark).repartition(2), dst, codec=codec)
    back = scan_sequencefile(spark, dst)
    assert dict(back.dtypes) == {"key": "int", "value": "string"}
    assert sorted(map(tuple, back.collect())) == sorted(ROWS)
    header = sequencefile_header(spark, data_files(spark, dst)[0])
    assert header["key_class"] == "org.apache.hadoop.io.IntWritable"
    assert header["value_class"] == "org.apache.hadoop.io.Text"
    assert header["compressed"] and header["block_compressed"]
    assert header["codec"].endswith({"zlib": "DefaultCodec", "gzip": "GzipCodec", "snappy": "SnappyCodec"}[codec])
    raw = open(data_files(spark, dst)[0].replace("file:", ""), "rb").read(200)
    assert raw.startswith(b"SEQ\x06") and b"\x01\x01" in raw


def test_existing_destination_is_refused(spark, tmp_dir):
    dst = os.path.join(tmp_dir, "out")
    sink_sequencefile(pairs(spark), dst)
    with pytest.raises(FileExistsError):
        sink_sequencefile(pairs(spark), dst)
    with pytest.raises(ValueError):
        sink_sequencefile(pairs(spark), dst + "x", mode="append")
    with pytest.raises(ValueError):
        sink_sequencefile(pairs(spark), os.path.join(dst, "inside"), sources=(dst,))


def test_schema_override_and_empty_folder(spark, tmp_dir):
    dst = os.path.join(tmp_dir, "seq")
    sink_sequencefile(pairs(spark), dst)
    wide = scan_sequencefile(spark, dst, schema="key BIGINT, value STRING")
    assert dict(wide.dtypes) == {"key": "bigint", "value": "string"}
    assert sorted(map(tuple, wide.collect())) == sorted(ROWS)
    os.makedirs(os.path.join(tmp_dir, "empty"))
    assert scan_sequencefile(spark, os.path.join(tmp_dir, "empty")).count() == 0


def test_overwrite_replaces_all_files_and_keeps_the_old_ones_aside(spark, tmp_dir):
    dst = os.path.join(tmp_dir, "out")
    sink_sequencefile(pairs(spark).repartition(5), dst)
    # The new rows come from the files that they replace.
    sink_sequencefile(scan_sequencefile(spark, dst).where("key > 0").coalesce(1), dst, mode="overwrite")
    assert sorted(map(tuple, scan_sequencefile(spark, dst).collect())) == sorted(r for r in ROWS if r[0] > 0)
    (aside,) = [d for d in os.listdir(tmp_dir) if d.startswith("out-replaced-")]
    assert scan_sequencefile(spark, os.path.join(tmp_dir, aside)).count() == len(ROWS)
    with pytest.raises(Exception, match="stop here"):
        failing = pairs(spark).select(F.raise_error(F.lit("stop here")).cast("int").alias("key"), "value")
        sink_sequencefile(failing, dst, mode="overwrite")
    assert sorted(map(tuple, scan_sequencefile(spark, dst).collect())) == sorted(r for r in ROWS if r[0] > 0)


def test_positions_of_ordered_files(spark, tmp_dir):
    dst = os.path.join(tmp_dir, "out")
    rows = [(i, f"v{i}") for i in range(50)]
    ordered = spark.createDataFrame(rows, "key int, value string").repartitionByRange(3, "key").sortWithinPartitions("key")
    sink_sequencefile(ordered, dst)
    assert sorted((r.pos, r.key) for r in scan_ordered_sequencefile(spark, dst).collect()) == [(i + 1, i) for i in range(50)]


def test_small_numbers_stay_64_bit(spark, tmp_dir):
    rows = [("a", 12), ("b", -1), ("", 2**40), ("é", -(2**63))]
    for codec in ("zlib", "none"):
        path = os.path.join(tmp_dir, codec)
        sink_sequencefile(spark.createDataFrame(rows, "key string, value long").repartition(2), path, codec=codec)
        back = scan_sequencefile(spark, path)
        assert dict(back.dtypes) == {"key": "string", "value": "bigint"}
        assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_odd_folder_names_and_files_of_several_types(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "a, b {c,d} [e]")
    sink_sequencefile(spark.createDataFrame([(1, "x")], "key int, value string").coalesce(1), folder)
    assert [tuple(r) for r in scan_sequencefile(spark, folder).collect()] == [(1, "x")]
    other = os.path.join(tmp_dir, "other")
    sink_sequencefile(spark.createDataFrame([("w", 5)], "key string, value long").coalesce(1), other)
    (name,) = [f for f in os.listdir(other) if f.startswith("part")]
    os.rename(os.path.join(other, name), os.path.join(folder, "words"))
    with pytest.raises(ValueError, match="different types.*words"):
        scan_sequencefile(spark, folder)
    got = sorted(map(tuple, scan_mixed_sequencefiles(spark, folder).collect()))
    assert got == [("int", "string", "1", "x"), ("string", "bigint", "w", "5")]


def test_changed_records_count_copies(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None)], "key int, value string")
    new = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "key int, value string")
    got = {tuple(r) for r in changed_records(old, new).collect()}
    assert got == {(1, "a", 2, 1), (3, None, 1, 0), (3, "c", 0, 1)}
    assert {(k, v, m, n) for k, v, n, m in map(tuple, changed_records(new, old).collect())} == got
    assert changed_records(old, old).count() == 0
