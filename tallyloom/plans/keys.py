"""Sums over keyed integers and the skew report.

Keys compare by their exact characters: case variants, trailing blanks and
the empty string are distinct keys.  Sums are 64-bit and never wrap; a key
whose values are all NULL has a NULL total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import wrap_int32
from tallyloom.operators.aggregate import dedup_copies, detect_hot_keys, sum_by_key
from tallyloom.operators.layout import sort_total_order
from tallyloom.operators.topk import top_k
from tallyloom.functions.records import kv_line
from tallyloom.session import tasks_for, fresh_dir
from tallyloom.sources.tables import read_table
from tallyloom.sources.text import write_lines


def key_values(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "key_values")


KEY_SUM_SQL = "SELECT key, CAST(sum(value) AS BIGINT) AS total FROM key_values GROUP BY key"


def key_sum(spark: SparkSession, base: str) -> DataFrame:
    """64-bit sum of the values of each key."""
    return sum_by_key(key_values(spark, base), "key", "value")


KEY_SUM_INT32_WRAP_SQL = f"""
SELECT key, total, CAST(((total + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INT)
       AS wrapped
FROM ({KEY_SUM_SQL}) WHERE total NOT BETWEEN -2147483648 AND 2147483647
"""


def key_sum_int32_wrap(spark: SparkSession, base: str) -> DataFrame:
    """Keys whose sum overflows a 32-bit integer, with the true and the
    wrapped total that a Java ``int`` accumulator would report."""
    sums = key_sum(spark, base).where(F.col("total").isNotNull())
    with_wrap = sums.withColumn("wrapped", wrap_int32(F.col("total")))
    return with_wrap.where(F.col("total") != F.col("wrapped").cast("bigint"))


KEY_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, encode(key)) AS INT) AS rank, key, total
FROM ({KEY_SUM_SQL}) WHERE total IS NOT NULL QUALIFY rank <= 20
"""


def key_top_k(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k keys with the largest sums (ties by key)."""
    sums = key_sum(spark, base).where(F.col("total").isNotNull())
    return top_k(sums, [F.desc("total"), F.asc("key")], k).select("rank", "key", "total")


KEY_VALUES_DEDUP_SQL = """
SELECT pair_id, any_value(key) AS key, any_value(value) AS value, count(*) AS n_copies
FROM key_values GROUP BY pair_id
"""


def key_values_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per pair id with the number of delivered copies."""
    return dedup_copies(key_values(spark, base), "pair_id", "n_copies").select(
        "pair_id", "key", "value", "n_copies"
    )


KEY_SUM_DEDUP_SQL = """
SELECT key, CAST(sum(value) AS BIGINT) AS total, count(*) AS n_pairs
FROM (SELECT DISTINCT pair_id, key, value FROM key_values) GROUP BY key
"""


def key_sum_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Per key the 64-bit sum and the number of distinct pairs after
    re-delivered copies are removed.  Copies are collapsed on the pair id
    (never skewed), then summed with map-side combining."""
    pairs = dedup_copies(key_values(spark, base), "pair_id", None)
    return pairs.groupBy("key").agg(
        F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n_pairs")
    )


KEY_SKEW_REPORT_SQL = """
SELECT key, CAST(sum(value) AS BIGINT) AS total, count(*) AS n_values, count(*) > 10000 AS is_hot
FROM key_values GROUP BY key
"""


def key_skew_report(spark: SparkSession, base: str, threshold: int = 10000) -> DataFrame:
    """Per key the sum, the row count and whether the count exceeds the
    threshold: the keys that would overload one reducer."""
    return detect_hot_keys(key_values(spark, base), "key", "value", threshold=threshold)


KEY_VALUES_TOTAL_ORDER_SQL = """
SELECT pair_id, key, value, row_number() OVER (ORDER BY encode(key), value NULLS FIRST, pair_id) AS pos
FROM key_values
"""


def key_values_total_order(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """All rows sorted by key into n outputs that together form one ordered
    run (equal keys share an output), written as ``key<TAB>value`` text; the
    rows carry their output number and global position.

    Each output is a folder ``file=<i>/`` written by several tasks over
    ascending sub-ranges of (key, value, pair id), so a key holding a large
    share of the rows is sorted and written by several tasks.
    """
    rows = key_values(spark, base)
    order = [F.asc("key"), F.asc_nulls_first("value"), F.asc("pair_id")]
    m = -(-tasks_for(rows) // n)
    laid = sort_total_order(rows, order, F.col("key"), n=n, sample_id="pair_id", tasks_per_output=m)
    write_lines(laid, fresh_dir(spark, "key_values_total_order"), kv_line(F.col("key"), F.col("value")), partition_by="file")
    return laid.select("pair_id", "key", "value", "file", "pos")
