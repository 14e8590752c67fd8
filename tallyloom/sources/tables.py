"""Explicit schemas of the input tables and a reader that applies them.

Schemas are given, never inferred, so a file with a drifted type fails at
read time instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import estimated_bytes

SCHEMAS = {
    "ncdc_lines": "line_id BIGINT, source_file STRING, arrived_at TIMESTAMP_NTZ, line STRING",
    "corpus_lines": "line_id BIGINT, source_file STRING, line_no INT, line STRING",
    "staff_lines": "line_id BIGINT, source_file STRING, line STRING",
    "key_values": "pair_id BIGINT, key STRING, value INT",
    "word_buckets": "word STRING, bucket INT",
}


def read_table(spark: SparkSession, base: str, name: str, spread: bool = True) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema.

    With ``spread``, a table stored in fewer row groups than the cluster has
    cores (a small table, where one task per row group would leave cores
    idle) is dealt round-robin over ``defaultParallelism`` partitions.  A
    table of over a gigabyte is left alone, so this never adds a shuffle where
    it would cost.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")
    return spread_small(df) if spread else df


def spread_small(df: DataFrame, max_bytes: int = 1 << 30) -> DataFrame:
    """Repartition round-robin to ``defaultParallelism`` when the frame has
    fewer partitions than that and by Spark's estimate at most ``max_bytes``;
    otherwise return it unchanged."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) <= max_bytes and df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
