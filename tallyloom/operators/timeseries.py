"""Per-series statistics over timestamped readings: gaps, seasonal fits and
anomalies, written so that one series holding a third of all rows is still
spread over many tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_small


# Relative size below which a pivot of the normal equations is rounding noise.
RANK_TOLERANCE = 1e-10


def consecutive_gaps(
    df: DataFrame,
    series: str,
    ts: str,
    min_gap_seconds: int,
    bucket: Column | None = None,
) -> DataFrame:
    """Pairs of consecutive distinct times of a series more than
    ``min_gap_seconds`` apart: ``[series, gap_start, gap_end, gap_minutes]``.

    A window over a whole series would put a hot series in one task.  Times
    are therefore cut into ``bucket``s (calendar months by default): pairs
    inside a bucket come from a window over (series, bucket), and pairs that
    cross buckets join the last time of one non-empty bucket to the first
    time of the next, over a table of one row per (series, bucket).
    """
    bucket = bucket if bucket is not None else F.date_trunc("month", F.col(ts))
    times = (
        df.select(F.col(series), F.col(ts), bucket.alias("_b"))
        .where(F.col(ts).isNotNull())
        .repartition(series, "_b")
        .dropDuplicates([series, "_b", ts])
    )
    within = Window.partitionBy(series, "_b").orderBy(ts)
    inner = times.select(
        F.col(series), F.lag(ts).over(within).alias("gap_start"), F.col(ts).alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    edges = times.groupBy(series, "_b").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    across = Window.partitionBy(series).orderBy("_b")
    cross = edges.select(
        F.col(series), F.lag("_last").over(across).alias("gap_start"), F.col("_first").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    # Computed on the zone-free values, so the session time zone (and its
    # daylight-saving jumps) never changes a gap.
    seconds = F.timestamp_diff("SECOND", F.col("gap_start"), F.col("gap_end"))
    return (
        inner.unionByName(cross)
        .where(seconds > F.lit(min_gap_seconds))
        .select(series, "gap_start", "gap_end", F.floor(seconds / 60).cast("bigint").alias("gap_minutes"))
    )


def seasonal_fit(
    df: DataFrame,
    series: str,
    ts: str,
    value: str,
    min_n: int = 24,
    period_days: float = 365.25,
) -> DataFrame:
    """Least-squares fit of ``value ~ a + b*cos(w) + c*sin(w)`` per series,
    with ``w = 2*pi*(day_of_year - 1)/period_days``.

    One aggregation collects the sums of the normal equations per series
    (partial sums are combined map-side, so a hot series costs nothing
    extra); the system is then solved in closed form.  If all readings of a
    series fall on one or two days of the year, many fits are equally good and
    the one with the smallest b and c is returned.
    ``rmse`` comes from the same sums: SSE = sum(y^2) - beta . X'y.
    """
    w = F.lit(2 * math.pi / period_days) * (F.dayofyear(F.col(ts)) - 1)
    x1, x2, y = F.cos(w), F.sin(w), F.col(value).cast("double")
    sums = df.groupBy(series).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x1).alias("s1"),
        F.sum(x2).alias("s2"),
        F.sum(x1 * x1).alias("s11"),
        F.sum(x1 * x2).alias("s12"),
        F.sum(x2 * x2).alias("s22"),
        F.sum(y).alias("sy"),
        F.sum(x1 * y).alias("s1y"),
        F.sum(x2 * y).alias("s2y"),
        F.sum(y * y).alias("syy"),
    ).where(F.col("n") >= F.lit(min_n))
    n, s1, s2, sy = F.col("n").cast("double"), F.col("s1"), F.col("s2"), F.col("sy")
    # Covariances of the centred columns leave a 2x2 system for b and c.
    c11, c12, c22 = F.col("s11") - s1 * s1 / n, F.col("s12") - s1 * s2 / n, F.col("s22") - s2 * s2 / n
    c1y, c2y = F.col("s1y") - s1 * sy / n, F.col("s2y") - s2 * sy / n
    det, trace = c11 * c22 - c12 * c12, c11 + c22

    def solved(regular, one_direction):
        """The solution, or the smallest one if the days don't determine it."""
        return (
            F.when(trace <= RANK_TOLERANCE * n, F.lit(0.0))
            .when(det <= RANK_TOLERANCE * trace * trace, one_direction / trace)
            .otherwise(regular / det)
        )

    b, c = solved(c1y * c22 - c2y * c12, c1y), solved(c2y * c11 - c1y * c12, c2y)
    a = (sy - b * s1 - c * s2) / n
    fitted = sums.select(series, "n", a.alias("a"), b.alias("b"), c.alias("c"), "sy", "s1y", "s2y", "syy")
    sse = F.col("syy") - (F.col("a") * F.col("sy") + F.col("b") * F.col("s1y") + F.col("c") * F.col("s2y"))
    return fitted.select(
        series,
        "n",
        "a",
        "b",
        "c",
        F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("n")).alias("rmse"),
    )


def zscore_outliers(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    threshold: float = 3.0,
) -> DataFrame:
    """Rows whose ``value`` lies more than ``threshold`` population standard
    deviations from the mean of their group; adds ``mean_t``, ``std_t``, ``z``.

    Group statistics are one aggregation (combined map-side); the readings
    are then joined to them, broadcasting the statistics when they are small.
    """
    stats = df.groupBy(*groups).agg(
        F.avg(F.col(value).cast("double")).alias("mean_t"),
        F.stddev_pop(F.col(value).cast("double")).alias("std_t"),
    ).where(F.col("std_t") > F.lit(0.0))
    joined = join_small(df, stats, on=list(groups))
    z = (F.col(value) - F.col("mean_t")) / F.col("std_t")
    return joined.withColumn("z", z).where(F.abs(F.col(value) - F.col("mean_t")) > F.lit(threshold) * F.col("std_t"))


def best_cuts(x: np.ndarray, penalty: float) -> list[int]:
    """Starts of the runs that ``x`` is cut into so that the squared deviations
    from the runs' means and ``penalty`` for each run add up to the least.

    Of equally good ways it is the one with the fewest runs, then with the
    earliest cuts.  Found from the end: the best way to cut what follows place i
    is a run from i to some j and the best way from j on.
    """
    n = len(x)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    cost, runs, end = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    tolerance = 1e-9 * (1.0 + squares[-1])
    for i in range(n - 1, -1, -1):
        j = np.arange(i + 1, n + 1)
        deviation = squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)
        total = np.maximum(deviation, 0.0) + penalty + cost[j]
        good = j[total <= total.min() + tolerance]
        end[i] = good[np.argmin(runs[good])]
        cost[i], runs[i] = total[end[i] - i - 1], runs[end[i]] + 1
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(end[at])
    return starts


def level_runs(df: DataFrame, series: str, at: str, value: str, min_n: int = 24) -> DataFrame:
    """``[series, run, first, last, n, level]``: the stretches of each series
    between shifts of its level.

    A shift has to be worth three times the noise, measured by the differences
    of successive values, times the logarithm of their number.  Series of fewer
    than ``min_n`` values are left out.  ``df`` should hold one row for each
    series and period (a month, say), so that a series fits into one task.
    """
    kinds = dict(df.dtypes)
    schema = f"`{series}` {kinds[series]}, run int, first {kinds[at]}, last {kinds[at]}, n bigint, level double"

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(at)
        x = rows[value].to_numpy(float)
        if len(x) < min_n:
            return pd.DataFrame(columns=[series, "run", "first", "last", "n", "level"])
        noise = float(np.mean(np.diff(x) ** 2)) / 2
        starts = best_cuts(x, 3 * noise * math.log(len(x)))
        ends = [*starts[1:], len(x)]
        when = rows[at].to_numpy()
        return pd.DataFrame(
            {
                series: rows[series].iloc[0],
                "run": range(1, len(starts) + 1),
                "first": when[starts],
                "last": when[np.array(ends) - 1],
                "n": np.array(ends) - np.array(starts),
                "level": [x[i:j].mean() for i, j in zip(starts, ends, strict=True)],
            }
        )

    return df.select(series, at, value).groupBy(series).applyInPandas(cut, schema)
