"""Streaming jobs run over a whole table: the table is streamed, the query
runs until everything available is processed, and the reconciled output is
returned.  Each call starts from a fresh checkpoint; to resume a running
job, start it again on the same checkpoint (``python -m tallyloom stream``
or :mod:`tallyloom.streaming.jobs`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import fresh_dir
from tallyloom.streaming import jobs as S
from tallyloom.streaming.sources import stream_table


# Final results in DuckDB: the streams end where the batch reports do.
WORD_HOT_STREAM_SQL = """
SELECT word, count(*) AS n_values
FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
      FROM corpus_lines WHERE line = '' OR rtrim(line, ' ') <> '')
GROUP BY word HAVING count(*) > 10000
"""

KEY_SUM_STREAM_SQL = """
SELECT key, CAST(sum(value) AS BIGINT) AS total, count(*) AS n_values FROM key_values GROUP BY key
"""

WEATHER_DEDUP_STREAM_SQL = """
SELECT line_id, any_value(source_file) AS source_file, any_value(arrived_at) AS arrived_at,
       any_value(line) AS line
FROM ncdc_lines GROUP BY line_id
"""


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running word counts over the corpus read as a stream."""
    work = fresh_dir(spark, "word_count_stream")
    _run(S.word_count_stream(stream_table(spark, base, "corpus_lines"), f"{work}/out", f"{work}/checkpoint"))
    return S.read_latest(spark, f"{work}/out", ["word"])


def word_hot_stream(spark: SparkSession, base: str, threshold: int = 10000) -> DataFrame:
    """Words whose running count exceeds the threshold."""
    work = fresh_dir(spark, "word_hot_stream")
    _run(S.hot_word_stream(stream_table(spark, base, "corpus_lines"), f"{work}/out", f"{work}/checkpoint", threshold))
    return S.read_latest(spark, f"{work}/out", ["word"]).select("word", "n_values")


def key_sum_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running per-key sums and row counts over streamed keyed integers."""
    work = fresh_dir(spark, "key_sum_stream")
    _run(S.key_sum_stream(stream_table(spark, base, "key_values"), f"{work}/out", f"{work}/checkpoint"))
    return S.read_latest(spark, f"{work}/out", ["key"])


def weather_clean_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streamed cleaning; returns the (key, value) records appended."""
    work = fresh_dir(spark, "weather_clean_stream")
    lines = stream_table(spark, base, "ncdc_lines")
    _run(S.weather_clean_stream(lines, f"{work}/out", f"{work}/quarantine", f"{work}/checkpoint"))
    return S.read_batches(spark, f"{work}/out")


def weather_dedup_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streamed de-duplication of re-delivered lines."""
    work = fresh_dir(spark, "weather_dedup_stream")
    _run(S.weather_dedup_stream(stream_table(spark, base, "ncdc_lines"), f"{work}/out", f"{work}/checkpoint"))
    return S.read_batches(spark, f"{work}/out")


def weather_daily_max_stream(spark: SparkSession, base: str, watermark: str = "30 days") -> DataFrame:
    """Per station and day the highest valid temperature from a stream with
    an event-time watermark."""
    work = fresh_dir(spark, "weather_daily_max_stream")
    lines = stream_table(spark, base, "ncdc_lines")
    _run(S.weather_daily_max_stream(lines, f"{work}/out", f"{work}/checkpoint", watermark=watermark))
    return S.read_latest(spark, f"{work}/out", ["station_id", "obs_date"])
