"""Approximate aggregates with stated error bounds.

* quantiles - Spark's ``percentile_approx`` (a Greenwald-Khanna summary per
  group, merged map-side); with accuracy A the rank error is at most n/A.
* distinct  - Spark's ``approx_count_distinct`` (HyperLogLog++), merged
  map-side; ``rsd`` is the relative standard deviation.
* heavy hitters - a Misra-Gries summary of at most ``capacity`` counters per
  partition, merged across partitions.  Every item with true count c is
  estimated within ``[c - N/(capacity+1), c]``, so memory stays bounded no
  matter how many distinct items there are.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import materialize

# Ship this module's per-partition code to executors by value, so they do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_QUANTILE_ACCURACY = 10000


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = DEFAULT_QUANTILE_ACCURACY,
    count_col: str | None = "n",
) -> DataFrame:
    """Per group, values present in the data whose rank is within n/accuracy
    of each requested quantile, plus the exact row count."""
    q = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    aggs = [q.alias("_q")]
    if count_col:
        aggs.insert(0, F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*by).agg(*aggs)
    cols = [F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    return out.select(*by, *([count_col] if count_col else []), *cols)


def approx_distinct(col: Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct values of ``col``."""
    return F.approx_count_distinct(col, rsd)


def distinct_estimate(col: Column, lg_k: int = 14) -> Column:
    """Distinct values of ``col`` from an HLL sketch with 2**lg_k buckets
    (relative standard error about 1.04/sqrt(2**lg_k)).  The sketch is a
    compact binary buffer merged map-side, so high precision stays cheap.
    Values are counted as strings behind a fixed character, because the sketch
    would leave out an empty one."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), col.cast("string")), lg_k))


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Summarize one partition's items in at most ``capacity`` counters.

    Each Arrow batch is counted with pandas, merged into the running
    summary, and the summary is cut back: the (capacity+1)-th largest count
    is subtracted from every counter and counters that fall to zero or below
    are dropped.  Memory is bounded by capacity plus one batch.  A last row
    of kind 1 carries the partition's item count.
    """
    summary = pd.Series(dtype="int64")
    total = 0
    for batch in batches:
        total += len(batch)
        counts = batch["item"].value_counts(dropna=False)
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > capacity:
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pd.DataFrame(
        {
            "kind": [0] * len(summary) + [1],
            "item": list(summary.index.astype(object)) + [None],
            "cnt": list(summary.values.astype("int64")) + [total],
        }
    )


def heavy_hitters(
    items: DataFrame,
    item: str,
    support: float,
    error: float,
) -> DataFrame:
    """Items (strings) whose share of all rows is at least ``support``, with
    counts that are at most ``error * N`` too low.

    Guarantees, with N the number of rows: every item with count >=
    support*N is reported, no item with count < (support - error)*N is, and
    ``cnt_est`` is within error*N of the true count.  Partitions are
    summarized independently (only their summaries and item counts are
    shuffled), then the summaries are added and cut once more, which keeps
    the bound.  The merged summaries are stored once in the shared folder;
    N and the cut reach the driver as two numbers.
    """
    capacity = int(math.ceil(1 / error))
    summaries = items.select(F.col(item).cast("string").alias("item")).mapInPandas(
        lambda it: _misra_gries(it, capacity), "kind int, item string, cnt long"
    )
    merged = materialize(summaries.groupBy("kind", "item").agg(F.sum("cnt").alias("cnt")))
    total = merged.where(F.col("kind") == 1).agg(F.sum("cnt").alias("n")).first()["n"] or 0
    counters = merged.where(F.col("kind") == 0)
    top = counters.orderBy(F.desc("cnt")).limit(capacity + 1)
    edge = top.agg(F.min("cnt").alias("c"), F.count(F.lit(1)).alias("k")).first()
    cut = edge["c"] if edge["k"] == capacity + 1 else 0
    est = F.col("cnt") - F.lit(cut)
    return counters.select(F.col("item").alias(item), est.alias("cnt_est")).where(
        (F.col("cnt_est") > F.lit(0)) & (F.col("cnt_est") >= F.lit((support - error) * total))
    )
