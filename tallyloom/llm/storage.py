"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import fresh_dir


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Later steps then neither repeat the work nor depend on the executors that
    did it, and Spark knows the size of what it joins.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
