"""Counting, summing, hot-key detection and de-duplication.

Every aggregation here is a plain ``groupBy().agg()``: Spark combines rows
map-side (the partial aggregate) before the shuffle, so a key that holds a
third of all rows costs one partial row per input partition, not a third of
the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import has_tokens


def tokenize(df: DataFrame, col: str = "line", keep: Sequence[str] = (), pos: bool = False) -> DataFrame:
    """One row per token of ``col``, with the columns in ``keep``.

    With ``pos=True`` a 1-based ``pos`` column gives the token's position in
    its line.  A narrow operator: no shuffle.
    """
    line = F.col(col)
    parts = F.split(F.rtrim(line), " ")
    rows = df.where(has_tokens(line))
    if pos:
        exploded = F.posexplode(parts).alias("pos0", "word")
        return rows.select(*keep, exploded).select(*keep, (F.col("pos0") + 1).alias("pos"), "word")
    return rows.select(*keep, F.explode(parts).alias("word"))


def tokenize_words(df: DataFrame, col: str = "line", keep: Sequence[str] = (), pos: bool = False) -> DataFrame:
    """One row per space-separated word of ``col``; see :func:`tokenize`."""
    return tokenize(df, col, keep=keep, pos=pos)


def word_count(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``[*by, word, cnt]``: occurrences of every token, optionally per group."""
    return tokenize(df, col, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def sum_by_key(df: DataFrame, keys: Sequence[str] | str, value: str = "value") -> DataFrame:
    """``[*keys, total]``: 64-bit sum of the non-NULL values per key, NULL
    when a key has only NULL values.  Sums never wrap."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias("total"))


def detect_hot_keys(
    df: DataFrame,
    keys: Sequence[str] | str,
    value: str | None = "value",
    threshold: int = 10000,
) -> DataFrame:
    """``[*keys, total, n_values, is_hot]`` for every key.

    ``n_values`` counts input rows (NULL values and repeats included) and
    ``is_hot`` is ``n_values > threshold``.  Counting rows rather than the
    values that reach one reducer keeps the report independent of map-side
    combining.  Without ``value`` the total is the row count.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    n_values = F.count(F.lit(1))
    total = F.sum(F.col(value).cast("bigint")) if value else n_values
    return (
        df.groupBy(*keys)
        .agg(total.alias("total"), n_values.alias("n_values"))
        .withColumn("is_hot", F.col("n_values") > F.lit(threshold))
    )


def dedup_copies(df: DataFrame, id_col: str, count_col: str | None = "n_copies") -> DataFrame:
    """One row per ``id_col`` when rows with equal ids are identical copies.

    Because copies are identical, grouping on every column yields one row
    per id; ``count_col`` (unless None) is the number of copies.  Grouping
    keys of any type keep the aggregation hash-based, copies in one input
    partition are merged before the shuffle, and the shuffle key contains
    the id, so it is never skewed.
    """
    keys = [id_col] + [c for c in df.columns if c != id_col]
    if count_col:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return df.select(*keys).distinct()


def dedup_by_sort_key(
    df: DataFrame,
    keys: Sequence[str],
    tiebreak: str,
    count_col: str | None = "n_rows",
) -> DataFrame:
    """Keep one row per ``keys``: the one with the smallest ``tiebreak``
    (UTF-8 byte order for strings).  ``count_col`` counts the rows that
    collapsed into it."""
    aggs = [F.min(tiebreak).alias(tiebreak)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)

