"""The four jobs, files in and files out."""

import os

import pytest

from tallyloom.plans import jobs
from tallyloom.sources.paths import data_files
from tallyloom.sources.sequencefile import scan_sequencefile, sequencefile_header


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.mark.parametrize("extra", ["Deer\n", "\n"])
def test_word_count_strict_fails_without_output(spark, tmp_dir, extra):
    src = os.path.join(tmp_dir, "in")
    write(os.path.join(src, "a.txt"), "Dear Bear River\n" + extra)
    mapping = spark.createDataFrame([("Dear", 0), ("Bear", 1), ("River", 2), ("Car", 3)], "word string, bucket int")
    dst = os.path.join(tmp_dir, "out")
    with pytest.raises(ValueError, match="no bucket for word"):
        jobs.job_word_count(spark, src, dst, mapping)
    assert not os.path.exists(dst)


def record(when, temp, quality="1"):
    """A made-up fixed-width weather line with the fields at their offsets."""
    head = "0000" + "029070" + "99999" + when
    return head + "0" * (87 - len(head)) + temp + quality + "ADD"


def test_weather_clean_then_sort(spark, tmp_dir):
    temps = ["-0072", "-0017", "-0033", "+0022", "+9999", "?0000", "+0010", "-0072", "+0300", "+0150"]
    lines = [record("190203310600", t) for t in temps] + ["short", record("190202300600", "+0005", "2")]
    src = os.path.join(tmp_dir, "raw")
    write(os.path.join(src, "1902"), "\n".join(lines) + "\n")
    clean = os.path.join(tmp_dir, "clean")
    jobs.job_weather_clean(spark, src, clean, quarantine=os.path.join(tmp_dir, "bad"))
    got = sorted(k for k, _ in scan_sequencefile(spark, clean).collect())
    assert got == sorted([-72, -17, -33, 22, 10, -72, 300, 150])
    sorted_dir = os.path.join(tmp_dir, "sorted")
    laid = jobs.job_weather_sort(spark, clean, sorted_dir, n=3).collect()
    files = data_files(spark, sorted_dir)
    assert 1 <= len(files) <= 3
    run = [k for f in files for k, _ in scan_sequencefile(spark, f).collect()]
    assert run == sorted(got)
    assert sorted((r["pos"], r["key"]) for r in laid) == list(enumerate(sorted(got), start=1))
    header = sequencefile_header(spark, files[0])
    assert header["block_compressed"] and header["key_class"].endswith("IntWritable")
    with pytest.raises(FileExistsError):
        jobs.job_weather_sort(spark, clean, sorted_dir)


def test_bad_lines_without_a_quarantine_stop_the_job(spark, tmp_dir):
    staff = spark.createDataFrame([(1, "ann\t30\t5000"), (2, "bob\t31")], "line_id bigint, line string")
    with pytest.raises(Exception, match="bad line: bob"):
        jobs.secondary_sort(staff, f"{tmp_dir}/failed").collect()
    kept = jobs.secondary_sort(staff, f"{tmp_dir}/dropped", on_error="drop").collect()
    assert [r["name"] for r in kept] == ["ann"]
    with pytest.raises(Exception, match="bad line: short"):
        jobs.weather_clean(spark.createDataFrame([("short",)], "line string"), f"{tmp_dir}/clean")


def test_archive_update_replaces_readings_and_may_be_repeated(spark, tmp_dir):
    old = [record("190203310600", "-0072"), record("190203310600", "+0010"), record("190204010600", "+0022")]
    new = [record("190203310600", "+0300"), record("190203310600", "+0300"), record("190205010600", "+0001")]
    invalid = record("190204010600", "+9999")
    lines = lambda texts: spark.createDataFrame([(t,) for t in texts], "line string")
    archive = f"{tmp_dir}/archive"
    jobs.weather_clean_sort(lines(old), archive)
    for _ in range(2):
        jobs.update_archive(lines([*new, invalid]), archive)
        rows = scan_sequencefile(spark, archive, with_file=True).collect()
        assert [r.key for r in sorted(rows, key=lambda r: r.file)] == [1, 22, 300, 300]
    with pytest.raises(Exception, match="bad line: short"):
        jobs.update_archive(lines([*old, "short"]), archive)
    assert scan_sequencefile(spark, archive).count() == 4
