"""Keeping stored data in order: updating an archive, loading a time-series
store, and what each policy for bad lines leaves behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tallyloom.functions.weather import is_bad
from tallyloom.operators.layout import SAMPLES_PER_OUTPUT, range_bucket, sample_split_points, spread, without_empty_first_range
from tallyloom.plans import jobs
from tallyloom.plans.persons import staff
from tallyloom.plans.weather import EPOCH, VALID_SQL, ncdc, valid
from tallyloom.session import fresh_dir, tasks_for
from tallyloom.sources.ordered import read_with_positions
from tallyloom.sources.paths import data_files, exists
from tallyloom.sources.sequencefile import scan_ordered_sequencefile, scan_sequencefile
from tallyloom.sources.staff import decode_staff
from tallyloom.sources.text import scan_text_lines
from tallyloom.sources.weather import quarantine_weather

WEATHER_ARCHIVE_UPDATE_SQL = f"""
WITH v AS (SELECT temperature AS key, line AS value, substr(line, 5, 23) AS reading,
                  coalesce(source_file LIKE '%-resent', false) AS resent FROM ({VALID_SQL})),
m AS (SELECT key, value FROM v
      WHERE resent OR reading NOT IN (SELECT reading FROM v WHERE resent))
SELECT key, value, row_number() OVER (ORDER BY key, encode(value)) AS pos FROM m
"""


def weather_archive_update(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Build an archive ordered by temperature from the first deliveries, merge
    the re-sent files into it, and read it back with each record's position."""
    work = fresh_dir(spark, "weather_archive_update")
    resent = F.coalesce(F.col("source_file").endswith("-resent"), F.lit(False))
    jobs.weather_clean_sort(ncdc(spark, base).where(~resent), f"{work}/archive", n=n, quarantine=f"{work}/bad")
    jobs.update_archive(ncdc(spark, base).where(resent), f"{work}/archive", n=n, quarantine=f"{work}/bad-resent")
    return scan_ordered_sequencefile(spark, f"{work}/archive").select("key", "value", "pos")


def weather_archive_index(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Sort all valid readings into an archive of n files and return its index:
    for each temperature the number of readings, where they start and in which
    file they are."""
    work = fresh_dir(spark, "weather_archive_index")
    jobs.indexed_archive(ncdc(spark, base), f"{work}/archive", n, quarantine=f"{work}/bad")
    return spark.read.parquet(f"{work}/archive/index")


WEATHER_STATION_TIME_ORDER_SQL = f"""
SELECT line_id, station_id, obs_ts, temperature,
       row_number() OVER (ORDER BY encode(station_id), obs_ts NULLS FIRST, line_id) AS pos
FROM ({VALID_SQL})
"""


def weather_station_time_order(spark: SparkSession, base: str, n: int = 20, samples: int = 10_000) -> DataFrame:
    """Valid readings in one order by station and time over n outputs of similar
    size, so that a hot station is cut by time, as a time-series store loads
    them.  Output i is the Parquet folder ``file=<i>/``; bad lines are set aside.
    """
    work = fresh_dir(spark, "weather_station_time_order")
    quarantine_weather(ncdc(spark, base)).write.parquet(f"{work}/quarantine")
    rows = valid(spark, base).select("line_id", "station_id", "obs_ts", "temperature")
    minute = F.timestamp_diff("MINUTE", F.lit(EPOCH).cast("timestamp_ntz"), F.col("obs_ts"))
    key = F.struct(F.col("station_id").alias("s"), minute.alias("t"))
    splits = without_empty_first_range(rows, key, sample_split_points(rows, key, "line_id", n, 1.0, max(samples, SAMPLES_PER_OUTPUT * n)))
    output = range_bucket(key, splits, rows.select(key.alias("k")).schema["k"].dataType)
    order = [F.asc("station_id"), F.asc_nulls_first("obs_ts"), F.asc("line_id")]
    spread(rows, output, max(n, tasks_for(rows)), order).write.partitionBy("file").parquet(f"{work}/out")
    back = read_with_positions(spark, f"{work}/out", folders="file", schema=StructType(rows.schema.fields).add("file", IntegerType()))
    return back.select("line_id", "station_id", "obs_ts", "temperature", F.col("file").cast("int"), "pos")


BAD_LINE_POLICIES_SQL = f"""
WITH p AS (SELECT salary, age, f, nf >= 3 AND age IS NOT NULL AND salary IS NOT NULL AS good FROM (
       SELECT f, len(f) AS nf, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INT) END AS age,
              CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INT) END AS salary
       FROM (SELECT string_split(line, chr(9)) AS f FROM staff_lines))),
n AS (SELECT 'person_sort' AS job, count(DISTINCT (salary, age)) FILTER (WHERE good) AS written,
             count(*) FILTER (WHERE NOT good) AS bad FROM p
      UNION ALL
      SELECT 'weather_clean', (SELECT count(*) FROM ({VALID_SQL})), count(*) FILTER (WHERE length(line) < 93
             OR (substr(line, 88, 1) IN ('+', '-') AND NOT regexp_full_match(substr(line, 89, 4), '[0-9]{{4}}')))
      FROM ncdc_lines),
r AS (SELECT *, policy = 'fail' AND input = 'all' AND bad > 0 AS failed
      FROM n, (VALUES ('all'), ('good')) i(input), (VALUES ('fail'), ('quarantine')) q(policy))
SELECT job, input, policy, failed, CASE WHEN failed THEN 0 ELSE written END AS n_written,
       CASE WHEN policy = 'quarantine' AND input = 'all' THEN bad ELSE 0 END AS n_quarantined
FROM r
"""


def bad_line_policies(spark: SparkSession, base: str) -> DataFrame:
    """Run the person sort and the weather cleaning on all lines and on the good
    ones, once stopping on bad lines and once setting them aside, and report
    what each run left."""
    people, weather = staff(spark, base), ncdc(spark, base)
    good_people = decode_staff(people).where("reason is null").select(people.columns)
    runs = [
        ("person_sort", jobs.secondary_sort, {"all": people, "good": good_people}, lambda out: scan_text_lines(spark, out, line_sep="\n")),
        ("weather_clean", jobs.weather_clean, {"all": weather, "good": weather.where(~is_bad(F.col("line")))}, lambda out: scan_sequencefile(spark, out)),
    ]
    report = []
    for job, run, inputs, read in runs:
        for name, lines in inputs.items():
            for policy in ("fail", "quarantine"):
                work = fresh_dir(spark, f"bad_line_policies-{job}")
                aside = f"{work}/quarantine" if policy == "quarantine" else None
                failed = False
                try:
                    run(lines, f"{work}/out", quarantine=aside)
                except Exception as error:
                    if "bad line: " not in str(error):
                        raise
                    failed = True
                written = read(f"{work}/out").count() if exists(spark, f"{work}/out") and data_files(spark, f"{work}/out") else 0
                report.append((job, name, policy, failed, written, spark.read.parquet(aside).count() if aside else 0))
    return spark.createDataFrame(report, "job string, input string, policy string, failed boolean, n_written long, n_quarantined long")
