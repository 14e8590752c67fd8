"""Weather observations: decoding, quarantine, cleaning, global sorting and
per-station statistics.

A *valid reading* is a line that is not bad (long enough, four digits after
a sign), has a ``+``/``-`` sign, is not the +9999 sentinel and carries
quality code 0, 1, 4, 5 or 9.  Its key is the signed temperature in tenths
of a degree.  Repeated rows (same ``line_id``) count again unless a report
says they count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions import weather as W
from tallyloom.operators.aggregate import dedup_copies
from tallyloom.operators.joins import join_small, materialize
from tallyloom.operators.layout import (
    exact_split_points,
    range_bucket,
    sample_split_points,
    splits_frame,
    spread,
    unseeded_split_points,
)
from tallyloom.operators.sketches import approx_quantiles, distinct_estimate
from tallyloom.operators.timeseries import consecutive_gaps, level_runs, seasonal_fit, zscore_outliers
from tallyloom.operators.topk import top_k
from tallyloom.plans import jobs
from tallyloom.session import fresh_dir, tasks_for
from tallyloom.sources.sequencefile import export_sequencefile_text, scan_sequencefile, sink_sequencefile
from tallyloom.sources.tables import read_table
from tallyloom.sources.ordered import read_with_positions
from tallyloom.sources.text import scan_text_lines
from tallyloom.sources.weather import quarantine_weather, scan_weather_records

# Valid readings in DuckDB, with the fields the reports use.
VALID_SQL = """
SELECT line_id, source_file, line,
       CAST(substr(line, 88, 5) AS INTEGER) AS temperature,
       substr(line, 5, 6) || '-' || substr(line, 11, 5) AS station_id,
       CASE WHEN regexp_full_match(substr(line, 16, 4), '[0-9]{4}') THEN CAST(substr(line, 16, 4) AS INTEGER) END
           AS year,
       CASE WHEN regexp_full_match(substr(line, 16, 12), '[0-9]{12}')
            THEN try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') END AS obs_ts
FROM ncdc_lines
WHERE length(line) >= 93 AND substr(line, 88, 1) IN ('+', '-') AND regexp_full_match(substr(line, 89, 4), '[0-9]{4}')
  AND substr(line, 88, 5) <> '+9999' AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9')
"""

DATED_SQL = f"SELECT * FROM ({VALID_SQL}) WHERE obs_ts IS NOT NULL"

# Zone-free origin for arrival-time arithmetic.
EPOCH = "1970-01-01 00:00:00"


def ncdc(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ncdc_lines")


def ncdc_path(base: str) -> str:
    return f"{base.rstrip('/')}/ncdc_lines.parquet"


def decoded(spark: SparkSession, base: str) -> DataFrame:
    """Decoded rows of every line that is not bad."""
    return scan_weather_records(ncdc(spark, base))


def valid(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings with the decoded fields."""
    return decoded(spark, base).where(F.col("is_valid"))


def dated(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings with a real observation time."""
    return valid(spark, base).where(F.col("obs_ts").isNotNull())


def valid_once(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings with a real time, each line id once.  Copies are
    collapsed on the id (not skewed) before any per-station work."""
    cols = ["line_id", "station_id", "obs_ts", "year", "temperature"]
    return dedup_copies(dated(spark, base).select(*cols), "line_id", None)


# ------------------------------------------------------------ decode, clean

WEATHER_DECODE_SQL = """
SELECT line_id,
       substr(line, 5, 6) || '-' || substr(line, 11, 5) AS station_id,
       CASE WHEN regexp_full_match(substr(line, 16, 12), '[0-9]{12}')
            THEN try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') END AS obs_ts,
       substr(line, 16, 4) AS year_text,
       CASE WHEN regexp_full_match(substr(line, 16, 4), '[0-9]{4}') THEN CAST(substr(line, 16, 4) AS INTEGER) END
           AS year,
       CASE substr(line, 88, 1) WHEN '+' THEN substr(line, 89, 4) WHEN '-' THEN substr(line, 88, 5) END
           AS temperature_text,
       CASE WHEN substr(line, 88, 1) IN ('+', '-') THEN CAST(substr(line, 88, 5) AS INTEGER) END AS temperature,
       substr(line, 93, 1) AS quality,
       substr(line, 88, 1) NOT IN ('+', '-') AS is_malformed,
       substr(line, 88, 5) = '+9999' AS is_missing,
       substr(line, 88, 1) IN ('+', '-') AND substr(line, 88, 5) <> '+9999'
           AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9') AS is_valid,
       line
FROM ncdc_lines
WHERE length(line) >= 93
  AND NOT (substr(line, 88, 1) IN ('+', '-') AND NOT regexp_full_match(substr(line, 89, 4), '[0-9]{4}'))
"""


def weather_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every decodable line as a typed row with its flags; the lines that
    cannot be decoded are written to a quarantine table (id, file, text,
    reason) in a fresh folder."""
    quarantine_weather(ncdc(spark, base)).select("line_id", "source_file", "line", "reason").write.parquet(
        fresh_dir(spark, "weather_decode_quarantine")
    )
    return decoded(spark, base).select(
        "line_id",
        "station_id",
        "obs_ts",
        "year_text",
        "year",
        "temperature_text",
        "temperature",
        "quality",
        "is_malformed",
        "is_missing",
        "is_valid",
        "line",
    )


WEATHER_QUARANTINE_SQL = """
SELECT line_id, source_file, line,
       CASE WHEN length(line) < 93 THEN 'short' ELSE 'bad_temperature' END AS reason
FROM ncdc_lines
WHERE length(line) < 93
   OR (substr(line, 88, 1) IN ('+', '-') AND NOT regexp_full_match(substr(line, 89, 4), '[0-9]{4}'))
"""


def weather_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines that cannot be decoded, with the reason."""
    return quarantine_weather(ncdc(spark, base)).select("line_id", "source_file", "line", "reason")


WEATHER_QUALITY_SUMMARY_SQL = """
WITH f AS (
  SELECT source_file, line,
         length(line) < 93
           OR (substr(line, 88, 1) IN ('+', '-') AND NOT regexp_full_match(substr(line, 89, 4), '[0-9]{4}'))
           AS bad,
         substr(line, 88, 1) NOT IN ('+', '-') AS malformed,
         substr(line, 88, 5) = '+9999' AS missing,
         substr(line, 93, 1) NOT IN ('0', '1', '4', '5', '9') AS low_quality,
         NOT (regexp_full_match(substr(line, 16, 12), '[0-9]{12}')
              AND try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') IS NOT NULL) AS bad_date
  FROM ncdc_lines)
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE bad) AS n_bad,
       count(*) FILTER (WHERE NOT bad AND malformed) AS n_malformed,
       count(*) FILTER (WHERE NOT bad AND NOT malformed AND missing) AS n_missing,
       count(*) FILTER (WHERE NOT bad AND NOT malformed AND NOT missing AND low_quality) AS n_rejected,
       count(*) FILTER (WHERE NOT bad AND NOT malformed AND NOT missing AND NOT low_quality) AS n_valid,
       count(*) FILTER (WHERE NOT bad AND bad_date) AS n_bad_date
FROM f GROUP BY source_file
"""


def weather_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per source file, lines by decoding outcome; the five outcomes add up
    to the row count, and impossible dates are counted among decodable
    lines.  One aggregation, combined map-side."""
    line = F.col("line")
    bad = W.is_bad(line)
    malformed = ~bad & W.is_malformed(line)
    missing = ~bad & ~W.is_malformed(line) & W.is_missing(line)
    rejected = ~bad & ~W.is_malformed(line) & ~W.is_missing(line) & ~W.quality(line).isin(*W.VALID_QUALITY_CODES)
    is_valid = ~bad & W.is_valid(line)
    bad_date = ~bad & W.obs_ts(line).isNull()

    def n(cond):
        return F.count(F.when(cond, 1))

    return ncdc(spark, base).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(bad).alias("n_bad"),
        n(malformed).alias("n_malformed"),
        n(missing).alias("n_missing"),
        n(rejected).alias("n_rejected"),
        n(is_valid).alias("n_valid"),
        n(bad_date).alias("n_bad_date"),
    )


WEATHER_CLEAN_SQL = f"SELECT temperature AS key, line AS value FROM ({VALID_SQL})"


def weather_clean(spark: SparkSession, base: str) -> DataFrame:
    """Run the cleaning job into a fresh folder (SequenceFiles plus a
    quarantine) and read the (key, value) records back."""
    work = fresh_dir(spark, "weather_clean")
    jobs.weather_clean(ncdc(spark, base), f"{work}/clean", quarantine=f"{work}/quarantine", sources=(ncdc_path(base),))
    return scan_sequencefile(spark, f"{work}/clean")


WEATHER_TOTAL_SORT_SQL = f"""
SELECT key, value, row_number() OVER (ORDER BY key, encode(value)) AS pos FROM ({WEATHER_CLEAN_SQL})
"""


def weather_total_sort(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Clean into SequenceFiles, then sort those into n globally ordered
    SequenceFiles; rows carry their output number and global position."""
    work = fresh_dir(spark, "weather_total_sort")
    jobs.weather_clean(ncdc(spark, base), f"{work}/clean", sources=(ncdc_path(base),), on_error="drop")
    laid = jobs.job_weather_sort(spark, f"{work}/clean", f"{work}/sorted", n=n)
    return laid.select("key", "value", "file", "pos")


def weather_clean_sort(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Raw lines straight to n globally ordered SequenceFiles."""
    work = fresh_dir(spark, "weather_clean_sort")
    laid = jobs.weather_clean_sort(
        ncdc(spark, base), f"{work}/sorted", n=n, quarantine=f"{work}/quarantine", sources=(ncdc_path(base),)
    )
    return laid.select("key", "value", "file", "pos")


WEATHER_DEDUP_LINES_SQL = """
SELECT line_id, any_value(source_file) AS source_file, any_value(arrived_at) AS arrived_at,
       any_value(line) AS line, count(*) AS n_copies
FROM ncdc_lines GROUP BY line_id
"""


def weather_dedup_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per line id with its copy count, written as a table."""
    out = fresh_dir(spark, "weather_dedup_lines")
    dedup_copies(ncdc(spark, base), "line_id", "n_copies").write.parquet(out)
    return spark.read.parquet(out).select("line_id", "source_file", "arrived_at", "line", "n_copies")


def weather_late_arrivals(spark: SparkSession, base: str, max_lag_days: float = 7.0) -> DataFrame:
    """How late each delivered file's lines arrived.

    A year's delivery is anchored at the approximate median arrival time of
    its main file (``<year>``; re-sent lines come in ``<year>-resent``).  A
    line is late when it arrived more than ``max_lag_days`` after that
    anchor.  One row per source file: rows, late rows, their share, and the
    largest delay in days - what an event-time watermark must tolerate to
    keep them.  The anchors are one row per year, broadcast back after a
    size check.
    """
    lines = ncdc(spark, base).select(
        "source_file",
        F.split_part(F.col("source_file"), F.lit("-"), F.lit(1)).alias("year_file"),
        F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("arrived_at")).alias("at"),
    )
    anchors = (
        lines.where(~F.col("source_file").contains("-"))
        .groupBy("year_file")
        .agg(F.percentile_approx("at", 0.5, 10000).alias("anchor"))
    )
    delay_days = (F.col("at") - F.col("anchor")) / F.lit(86400 * 10**6)
    joined = join_small(lines, anchors, "year_file", how="left")
    return joined.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay_days > F.lit(max_lag_days), 1)).alias("n_late"),
        (F.count(F.when(delay_days > F.lit(max_lag_days), 1)) / F.count(F.lit(1))).alias("late_share"),
        F.max(delay_days).alias("max_delay_days"),
    )


# ------------------------------------------------------------ split points


WEATHER_SPLIT_POINTS_SQL = f"""
WITH s AS (SELECT temperature, md5(CAST(line_id AS VARCHAR)) AS h, line FROM ({VALID_SQL})),
k AS (SELECT temperature FROM s WHERE CAST(('0x' || substr(h, 1, 8)) AS UBIGINT) < 0.1 * 4294967296
      ORDER BY h, line LIMIT 10000),
r AS (SELECT temperature, row_number() OVER (ORDER BY temperature) - 1 AS r, count(*) OVER () AS m FROM k)
SELECT CAST(row_number() OVER (ORDER BY split) AS INT) AS idx, split
FROM (SELECT DISTINCT temperature AS split FROM r
      WHERE r = least(m - 1, (2 * 1 * m + 3) // 6) OR r = least(m - 1, (2 * 2 * m + 3) // 6))
"""


def weather_split_points(
    spark: SparkSession, base: str, n: int = 3, fraction: float = 0.1, max_samples: int = 10000
) -> DataFrame:
    """Split temperatures from a repeatable md5-of-id sample of valid readings."""
    rows = valid(spark, base)
    splits = sample_split_points(rows, "temperature", "line_id", n, fraction, max_samples, tiebreak="line")
    return splits_frame(spark, splits)


def weather_sampled_splits(
    spark: SparkSession, base: str, n: int = 3, fraction: float = 0.1, max_samples: int = 10000
) -> DataFrame:
    """Split temperatures from an unseeded sample, as a sampling range
    partitioner draws them; they vary between runs."""
    splits = unseeded_split_points(valid(spark, base), "temperature", n, fraction, max_samples)
    return splits_frame(spark, splits)


WEATHER_BALANCED_SPLITS_SQL = f"""
WITH s AS (SELECT temperature, row_number() OVER (ORDER BY temperature) AS r, count(*) OVER () AS m
           FROM ({VALID_SQL}))
SELECT CAST(row_number() OVER (ORDER BY split) AS INT) AS idx, split
FROM (SELECT DISTINCT temperature AS split FROM s WHERE r = ceil(m / 3) OR r = ceil(2 * m / 3))
"""


def weather_balanced_splits(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Exact split temperatures at ranks ceil(i*m/n), from the temperature
    histogram (at most 19,999 distinct values)."""
    return splits_frame(spark, exact_split_points(valid(spark, base), "temperature", n))


def weather_range_balance(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """How evenly split points cut the valid readings: for the repeatable
    sample and for the exact ranks, rows, key range and share per output.
    One aggregation per method over the readings; the split points are
    literals."""
    rows = valid(spark, base).select("temperature", "line_id")
    methods = {
        "sample": sample_split_points(rows, "temperature", "line_id", n=n, tiebreak=F.lit(0)),
        "exact": exact_split_points(rows, "temperature", n),
    }
    total = F.sum("n").over(Window.partitionBy("method"))
    out = None
    for method, splits in methods.items():
        per_range = rows.groupBy(range_bucket(F.col("temperature"), splits).alias("file")).agg(
            F.count(F.lit(1)).alias("n"), F.min("temperature").alias("min_key"), F.max("temperature").alias("max_key")
        ).withColumn("method", F.lit(method))
        out = per_range if out is None else out.unionByName(per_range)
    return out.select("method", "file", "n", "min_key", "max_key", (F.col("n") / total).alias("share"))


WEATHER_RANGE_BUCKETS_SQL = f"""
SELECT line_id, temperature, CASE WHEN temperature >= 150 THEN 2 WHEN temperature >= 0 THEN 1 ELSE 0 END
       AS bucket
FROM ({VALID_SQL})
"""


def weather_range_buckets(spark: SparkSession, base: str, splits: tuple[int, ...] = (0, 150)) -> DataFrame:
    """Valid readings placed in ascending temperature ranges, one output per
    range ordered by temperature then line, written as one Parquet folder
    ``bucket=<i>/`` per range that several tasks fill."""
    rows = valid(spark, base).select("line_id", "temperature", "line")
    bucket = range_bucket(F.col("temperature"), list(splits))
    laid = spread(rows, bucket, tasks_for(rows), [F.asc("temperature"), F.asc("line")]).withColumnRenamed("file", "bucket")
    dst = fresh_dir(spark, "weather_range_buckets")
    laid.write.partitionBy("bucket").parquet(dst)
    return spark.read.schema(laid.schema).parquet(dst).select("line_id", "temperature", "bucket")


# --------------------------------------------------------- approximations


def weather_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per year the exact count and approximate 50th, 90th and 99th
    percentile temperatures (rank error at most n/accuracy)."""
    return approx_quantiles(
        valid(spark, base), ["year"], "temperature", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy
    )


WEATHER_STATION_COUNT_EXACT_SQL = f"""
SELECT year, count(DISTINCT station_id) AS n_stations_est FROM ({VALID_SQL}) GROUP BY year
"""


def weather_station_count_approx(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Per year an HLL sketch estimate of distinct reporting stations
    (relative standard error about 0.8% at the default)."""
    return valid(spark, base).groupBy("year").agg(distinct_estimate(F.col("station_id"), lg_k).alias("n_stations_est"))


# ------------------------------------------------------------- statistics

WEATHER_STATION_DAILY_EXTREMES_SQL = f"""
SELECT station_id, CAST(obs_ts AS DATE) AS obs_date, count(*) AS n, min(temperature) AS min_t,
       max(temperature) AS max_t
FROM ({DATED_SQL}) GROUP BY ALL
"""


def weather_station_daily_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Per station and calendar day: readings, lowest and highest temperature."""
    return dated(spark, base).groupBy("station_id", F.to_date("obs_ts").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("n"), F.min("temperature").alias("min_t"), F.max("temperature").alias("max_t")
    )


def weather_by_year_layout(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings written as one Parquet folder per year, each ordered
    by temperature then line when its files are read in name order, and
    read back with their position within the year's folder.

    Tasks share one run ordered by (year, key, value) evenly, so a large year
    is spread over several files.
    """
    pairs = valid(spark, base).select("year", F.col("temperature").alias("key"), F.col("line").alias("value"))
    order = ["year", "key", "value"]
    dst = fresh_dir(spark, "weather_by_year")
    pairs.repartitionByRange(tasks_for(pairs), *order).sortWithinPartitions(*order).write.partitionBy("year").parquet(dst)
    back = read_with_positions(spark, dst, by=["year"], schema=pairs.schema)
    return back.select(F.col("year").cast("int").alias("year"), "key", "value", "pos")


WEATHER_MAX_BY_YEAR_SQL = f"""
SELECT year, max(temperature) AS max_temperature, count(*) AS n_valid FROM ({VALID_SQL}) GROUP BY year
"""


def weather_max_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Highest valid temperature and number of valid readings per year."""
    return valid(spark, base).groupBy("year").agg(
        F.max("temperature").alias("max_temperature"), F.count(F.lit(1)).alias("n_valid")
    )


WEATHER_STATION_YEAR_STATS_SQL = f"""
SELECT station_id, year, count(*) AS n, min(temperature) AS min_t, max(temperature) AS max_t,
       avg(temperature) AS mean_t
FROM ({VALID_SQL}) GROUP BY ALL
"""


def weather_station_year_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per station and year: readings, lowest, highest and mean temperature."""
    return valid(spark, base).groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("temperature").alias("min_t"),
        F.max("temperature").alias("max_t"),
        F.avg("temperature").alias("mean_t"),
    )


STATION_HOT_SPLIT_PLAN_SQL = f"""
WITH s AS (SELECT station_id, count(*) AS n_readings FROM ({VALID_SQL}) GROUP BY station_id),
c AS (SELECT *, CAST(sum(n_readings) OVER (ORDER BY encode(station_id)) AS BIGINT) AS upto,
             CAST(sum(n_readings) OVER () AS BIGINT) AS m FROM s),
o AS (SELECT *, CAST((upto - n_readings) * 20 // m AS INT) AS first_output, CAST((upto - 1) * 20 // m AS INT) AS last_output
      FROM c)
SELECT station_id, n_readings, n_readings * 20 / m AS load, first_output, last_output,
       CAST(least(last_output - first_output + 1, n_readings) AS INT) AS n_outputs
FROM o
"""


def station_hot_split_plan(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Which of ``n`` equal outputs each station would fill in a total order by
    station and time.  Only one row per station enters the running total."""
    stations = valid(spark, base).groupBy("station_id").agg(F.count("*").alias("n_readings"))
    upto = F.sum("n_readings").over(Window.orderBy("station_id").rowsBetween(Window.unboundedPreceding, 0))
    placed = stations.select("*", upto.alias("upto"), F.sum("n_readings").over(Window.partitionBy()).alias("m"))
    placed = placed.select(
        "station_id",
        "n_readings",
        (F.col("n_readings") * n / F.col("m")).alias("load"),
        F.expr(f"int((upto - n_readings) * {n} div m)").alias("first_output"),
        F.expr(f"int((upto - 1) * {n} div m)").alias("last_output"),
    )
    return placed.withColumn("n_outputs", F.expr("int(least(last_output - first_output + 1, n_readings))"))


WEATHER_STATION_SKEW_SQL = """
WITH r AS (
  SELECT substr(line, 5, 6) || '-' || substr(line, 11, 5) AS station_id,
         length(line) >= 93 AND substr(line, 88, 1) IN ('+', '-')
           AND regexp_full_match(substr(line, 89, 4), '[0-9]{4}') AND substr(line, 88, 5) <> '+9999'
           AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9') AS is_valid
  FROM ncdc_lines WHERE length(line) >= 15)
SELECT station_id, count(*) AS n_rows, count(*) FILTER (WHERE is_valid) AS n_valid,
       count(*) / (SELECT count(*) FROM r) AS share, count(*) > 10000 AS is_hot
FROM r GROUP BY station_id
"""


def weather_station_skew(spark: SparkSession, base: str, threshold: int = 10000) -> DataFrame:
    """Rows, valid readings and share of all rows per station, flagging
    stations above the threshold: the keys that overload one range or
    worker."""
    line = F.col("line")
    rows = ncdc(spark, base).where(F.length(line) >= 15)
    per_station = rows.groupBy(W.station_id(line).alias("station_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(~W.is_bad(line) & W.is_valid(line), 1)).alias("n_valid")
    )
    # One row per station, read twice (total, then shares): stored once.
    per_station = materialize(per_station)
    total = per_station.agg(F.sum("n_rows").alias("t")).first()["t"] or 0
    return per_station.select(
        "station_id",
        "n_rows",
        "n_valid",
        (F.col("n_rows") / F.lit(max(total, 1))).alias("share"),
        (F.col("n_rows") > F.lit(threshold)).alias("is_hot"),
    )


WEATHER_TEMPERATURE_HISTOGRAM_SQL = f"SELECT temperature, count(*) AS n FROM ({VALID_SQL}) GROUP BY temperature"


def weather_temperature_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings at each temperature value."""
    return valid(spark, base).groupBy("temperature").agg(F.count(F.lit(1)).alias("n"))


WEATHER_TOP_HOTTEST_SQL = f"""
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY temperature DESC, line_id) AS INT) AS rank,
       line_id, station_id, temperature
FROM (SELECT DISTINCT line_id, year, station_id, temperature FROM ({VALID_SQL})) QUALIFY rank <= 10
"""


def weather_top_hottest(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k hottest valid readings of each year, each line id once.  Each
    partition forwards at most k readings per year to the final ranking."""
    rows = valid(spark, base).select("year", "line_id", "station_id", "temperature")
    best = top_k(rows, [F.desc("temperature"), F.asc("line_id")], k, by=["year"], copies_of="line_id")
    return best.select("year", "rank", "line_id", "station_id", "temperature")


WEATHER_STATION_COVERAGE_SQL = f"""
SELECT station_id, min(obs_ts) AS first_ts, max(obs_ts) AS last_ts, count(*) AS n_valid
FROM ({VALID_SQL}) GROUP BY station_id
"""


def weather_station_coverage(spark: SparkSession, base: str) -> DataFrame:
    """First and last valid observation time and valid readings per station."""
    return valid(spark, base).groupBy("station_id").agg(
        F.min("obs_ts").alias("first_ts"), F.max("obs_ts").alias("last_ts"), F.count(F.lit(1)).alias("n_valid")
    )


WEATHER_STATION_GAPS_SQL = f"""
SELECT station_id, gap_start, gap_end, CAST(floor(epoch(gap_end - gap_start) / 60) AS BIGINT) AS gap_minutes
FROM (SELECT station_id, lag(obs_ts) OVER (PARTITION BY station_id ORDER BY obs_ts) AS gap_start,
             obs_ts AS gap_end
      FROM (SELECT DISTINCT station_id, obs_ts FROM ({DATED_SQL})))
WHERE gap_end - gap_start > INTERVAL 30 DAY
"""


def weather_station_gaps(spark: SparkSession, base: str, min_gap_days: int = 30) -> DataFrame:
    """Periods longer than ``min_gap_days`` in which a station reported no
    valid reading."""
    return consecutive_gaps(dated(spark, base), "station_id", "obs_ts", min_gap_days * 86400)


WEATHER_MONTHLY_MEANS_SQL = f"""
SELECT station_id, CAST(year(obs_ts) AS INT) AS year, CAST(month(obs_ts) AS INT) AS month, count(*) AS n,
       avg(temperature) AS mean_t
FROM ({DATED_SQL}) GROUP BY ALL
"""


def weather_monthly_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean valid temperature per station, year and month."""
    return dated(spark, base).groupBy(
        "station_id", F.year("obs_ts").alias("year"), F.month("obs_ts").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("mean_t"))


WEATHER_TEMPERATURE_INDEX_SQL = f"""
WITH r AS (SELECT DISTINCT line_id, station_id, obs_ts, temperature FROM ({DATED_SQL})),
m AS (SELECT station_id, CAST(year(obs_ts) AS INT) AS year, month(obs_ts) AS month, avg(temperature) AS mean_t
      FROM r GROUP BY ALL),
n AS (SELECT station_id, month, avg(mean_t) AS normal FROM m GROUP BY ALL HAVING count(*) > 1)
SELECT year, count(*) AS n_series, avg(mean_t - normal) AS departure
FROM m JOIN n USING (station_id, month) GROUP BY year
"""


def weather_temperature_index(spark: SparkSession, base: str) -> DataFrame:
    """Mean departure of each year's monthly means from the long-run normal of
    their station and month.  Each series weighs the same, so a year is not
    warm because warm stations reported."""
    month = [F.year("obs_ts").alias("year"), F.month("obs_ts").alias("month")]
    means = materialize(valid_once(spark, base).groupBy("station_id", *month).agg(F.avg("temperature").alias("mean_t")))
    normal = means.groupBy("station_id", "month").agg(F.avg("mean_t").alias("normal"), F.count("*").alias("years"))
    series = join_small(means, normal.where("years > 1"), on=["station_id", "month"])
    return series.groupBy("year").agg(
        F.count("*").alias("n_series"), F.avg(F.col("mean_t") - F.col("normal")).alias("departure")
    )


WEATHER_ANOMALIES_SQL = f"""
WITH r AS (SELECT DISTINCT line_id, station_id, CAST(month(obs_ts) AS INT) AS month, temperature FROM ({DATED_SQL})),
s AS (SELECT station_id, month, avg(temperature) AS mean_t, stddev_pop(temperature) AS std_t FROM r GROUP BY ALL)
SELECT line_id, station_id, month, temperature, mean_t, std_t, (temperature - mean_t) / std_t AS z
FROM r JOIN s USING (station_id, month)
WHERE std_t > 0 AND abs(temperature - mean_t) > 3 * std_t
"""


def weather_anomalies(spark: SparkSession, base: str, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` standard deviations from their
    station's mean for that calendar month (over all years)."""
    # Read twice (statistics, then the flagged rows), so the de-duplicated
    # narrow rows are stored once in the shared folder.
    readings = valid_once(spark, base)
    rows = materialize(readings.select("line_id", "station_id", F.month("obs_ts").alias("month"), "temperature"))
    out = zscore_outliers(rows, ["station_id", "month"], "temperature", threshold)
    return out.select("line_id", "station_id", "month", "temperature", "mean_t", "std_t", "z")


def station_seasonal_fit(spark: SparkSession, base: str, min_n: int = 24) -> DataFrame:
    """Least-squares annual cycle ``a + b cos(w) + c sin(w)`` per station
    with at least ``min_n`` readings, and the fit's RMSE."""
    return seasonal_fit(valid_once(spark, base), "station_id", "obs_ts", "temperature", min_n=min_n)


def station_profile_clusters(spark: SparkSession, base: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Stations grouped by the shape of their monthly temperature profile.

    Profile = mean temperature per calendar month minus the station's own
    mean (so clusters reflect the seasonal shape, not the climate level);
    months without readings count as the station mean.  Stations are
    clustered with Spark ML's k-means.
    """
    from tallyloom.operators.clustering import profile_clusters

    return profile_clusters(valid_once(spark, base), "station_id", "obs_ts", "temperature", k=k, seed=seed)


# ------------------------------------------------------------- SequenceFiles

SEQFILE_ROUNDTRIP_SQL = f"""
SELECT codec, temperature AS key, line AS value
FROM ({VALID_SQL}), (VALUES ('zlib'), ('gzip'), ('snappy')) c(codec)
"""


def seqfile_roundtrip(
    spark: SparkSession, base: str, codecs: tuple[str, ...] = ("zlib", "gzip", "snappy")
) -> DataFrame:
    """Write the valid readings as block-compressed SequenceFiles with each
    codec and read them back, typed by the file headers."""
    work = fresh_dir(spark, "seqfile_roundtrip")
    pairs = jobs.weather_pairs(ncdc(spark, base))
    out = None
    for codec in codecs:
        sink_sequencefile(pairs, f"{work}/{codec}", codec=codec)
        back = scan_sequencefile(spark, f"{work}/{codec}").select(F.lit(codec).alias("codec"), "key", "value")
        out = back if out is None else out.unionByName(back)
    return out


SEQFILE_TEXT_EXPORT_SQL = f"SELECT CAST(key AS VARCHAR) || chr(9) || value AS line FROM ({WEATHER_CLEAN_SQL})"


def seqfile_text_export(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Clean and globally sort the readings into SequenceFiles, then export
    those as ``key<TAB>value`` text, one text file per input file."""
    work = fresh_dir(spark, "seqfile_text_export")
    jobs.weather_clean(ncdc(spark, base), f"{work}/clean", sources=(ncdc_path(base),), on_error="drop")
    jobs.job_weather_sort(spark, f"{work}/clean", f"{work}/sorted", n=n)
    export_sequencefile_text(spark, f"{work}/sorted", f"{work}/text")
    return scan_text_lines(spark, f"{work}/text", line_sep="\n")


def station_break_points(spark: SparkSession, base: str, min_n: int = 24) -> DataFrame:
    """Months at which a station's temperature level shifts, as after a move or
    with a new instrument, and the level between shifts.

    Levels are those of monthly means without the usual course of the year."""
    means = valid_once(spark, base).groupBy("station_id", F.trunc("obs_ts", "month").alias("month")).agg(F.avg("temperature").alias("mean"))
    same = Window.partitionBy("station_id", F.month("month"))
    usual = means.select("station_id", "month", F.round(F.col("mean") - F.avg("mean").over(same), 6).alias("x"), F.count("*").over(same).alias("years"))
    runs = level_runs(usual.where("years > 1"), "station_id", "month", "x", min_n)
    return runs.select(
        "station_id", "run", F.col("first").alias("first_month"), F.col("last").alias("last_month"), F.col("n").alias("n_months"), F.round("level", 4).alias("level")
    )
