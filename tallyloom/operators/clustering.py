"""Clustering series by the shape of their seasonal profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import materialize

MONTHS = list(range(1, 13))


def profile_clusters(
    df: DataFrame, series: str, ts: str, value: str, k: int = 6, seed: int = 7, min_n: int = 12
) -> DataFrame:
    """``[series, cluster, n, mean_t, m01..m12]``: each series' monthly mean
    anomaly profile and its k-means cluster.

    Monthly means come from one aggregation on (series, month), combined
    map-side; the pivot to 12 columns and k-means then work on one row per
    series.
    """
    monthly = df.groupBy(series, F.month(ts).alias("month")).agg(
        F.sum(F.col(value).cast("double")).alias("s"), F.count(F.lit(1)).alias("c")
    )
    wide = monthly.groupBy(series).pivot("month", MONTHS).agg(F.first("s").alias("s"), F.first("c").alias("c"))
    total_s = sum(F.coalesce(F.col(f"{m}_s"), F.lit(0.0)) for m in MONTHS)
    total_c = sum(F.coalesce(F.col(f"{m}_c"), F.lit(0)) for m in MONTHS)
    wide = wide.withColumn("n", total_c.cast("bigint")).withColumn("mean_t", total_s / total_c)
    profile = [
        F.coalesce(F.col(f"{m}_s") / F.col(f"{m}_c") - F.col("mean_t"), F.lit(0.0)).alias(f"m{m:02d}") for m in MONTHS
    ]
    features = wide.where(F.col("n") >= F.lit(min_n)).select(series, "n", "mean_t", *profile)
    assembled = VectorAssembler(inputCols=[f"m{m:02d}" for m in MONTHS], outputCol="features").transform(features)
    # k-means passes over the profiles many times; store them once so that
    # no pass re-reads the readings.
    assembled = materialize(assembled)
    columns = [series, "n", "mean_t", *[f"m{m:02d}" for m in MONTHS]]
    n_series = assembled.count()
    if n_series < 2:
        # Nothing to separate: every series (if any) is its own cluster 0.
        return assembled.select(series, F.lit(0).alias("cluster"), *columns[1:])
    # k-means needs at least as many points as clusters.
    model = KMeans(k=min(k, n_series), seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    return model.transform(assembled).select(series, F.col("cluster").cast("int").alias("cluster"), *columns[1:])
