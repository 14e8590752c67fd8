"""Reading ordered Parquet outputs back with their positions.

A sorted layout is written as part files whose name order is the row order.
Parquet exposes each row's file and index within it, so the position of a
row in its folder is the number of rows in earlier files of that folder plus
its index: no single-task ordering pass is needed to recover it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.joins import join_small


def read_with_positions(
    spark: SparkSession, folder: str, by: Sequence[str] = (), folders: str | None = None, schema: StructType | None = None
) -> DataFrame:
    """Rows of a written Parquet layout plus ``pos``: the 1-based position in
    the row's ``by`` folder (or the whole output) when files are read in
    name order.  Per-file counts, one row per file, are joined back by the
    file's path, so rows whose ``by`` value is null come back too.  ``folders``
    names the column that numbers the folders, if they follow one another.
    ``schema`` has all columns, those of the folders too; without it an output
    that has no rows can't be read."""
    reader = spark.read.schema(schema) if schema else spark.read
    rows = reader.parquet(folder).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index")
    )
    lead = [folders] if folders else []
    sizes = rows.groupBy(*by, *lead, "_file").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy(*lead, "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = join_small(rows, offsets, on="_file")
    return joined.withColumn("pos", F.col("_offset") + F.col("_index") + 1).drop("_file", "_index", "_offset")
