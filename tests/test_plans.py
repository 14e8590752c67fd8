"""Physical plans: no Python UDFs on the hot paths, no shuffle where none is
needed, pruned scans, map-side limits and broadcasts."""

import os

from pyspark.sql import functions as F

from tallyloom.operators.aggregate import tokenize, word_count
from tallyloom.operators.topk import top_k
from tallyloom.plans import weather, words
from tallyloom.sources.staff import scan_tsv_records
from tallyloom.sources.tables import read_table, spread_small
from tallyloom.sources.weather import scan_weather_records


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_and_tokenize_are_narrow(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for df in (
        scan_weather_records(read_table(spark, base, "ncdc_lines", spread=False)),
        tokenize(read_table(spark, base, "corpus_lines", spread=False)),
        scan_tsv_records(read_table(spark, base, "staff_lines", spread=False)),
    ):
        text = plan(df)
        assert "Exchange" not in text
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_small_tables_are_spread_and_large_ones_are_not(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    spread = read_table(spark, base, "ncdc_lines")
    assert spread.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    many = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism + 3)
    assert spread_small(many) is many


def test_word_count_combines_before_the_shuffle(spark, data_dir):
    text = plan(word_count(read_table(spark, os.path.join(data_dir, "sf0.001"), "corpus_lines")))
    assert text.count("HashAggregate") >= 2 and "partial_count" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = weather.weather_max_by_year(spark, os.path.join(data_dir, "sf0.001"))
    text = plan(df)
    assert "ReadSchema: struct<line:string>" in text


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    counts = words.word_count_query(spark, os.path.join(data_dir, "sf0.001"))
    text = plan(top_k(counts, [F.desc("cnt"), F.asc("word")], 5))
    assert "TakeOrderedAndProject(limit=5" in text or ("WindowGroupLimit" in text and "Partial" in text)
    per_group = top_k(counts.withColumn("g", F.length("word")), [F.desc("cnt"), F.asc("word")], 5, by=["g"])
    text = plan(per_group)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_dictionary_is_broadcast(spark, data_dir):
    df = words.word_bucket_totals(spark, os.path.join(data_dir, "sf0.001"))
    assert "BroadcastHashJoin" in plan(df) or "BroadcastExchange" in plan(df)
