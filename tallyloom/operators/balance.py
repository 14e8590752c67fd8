"""Dealing words to outputs so that each gets the same number of tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_small
from tallyloom.operators.layout import spread
from tallyloom.session import default_tasks


def equal_shares(loads: list[int], size: int, count: int) -> list[int]:
    """How many of ``count`` equal items each bucket gets if every item goes to
    the one that is emptiest by then; ``loads`` is what they hold already."""
    taken = lambda level: [max(0, -((load - level) // size)) for load in loads]
    low, high = min(loads), min(loads) + size * count + 1
    while low + 1 < high:  # the highest level that all buckets can reach
        middle = (low + high) // 2
        low, high = (middle, high) if sum(taken(middle)) <= count else (low, middle)
    shares = taken(low)
    rest = count - sum(shares)
    for i, load in enumerate(loads):
        if rest and load + shares[i] * size == low:
            shares[i] += 1
            rest -= 1
    return shares


def balanced_buckets(counts: DataFrame, n: int) -> DataFrame:
    """``word, cnt, bucket``: each word in one of n buckets of even load.

    From the most frequent word down, each goes to the bucket that is emptiest
    by then.  So a bucket's load without its rarest word is at most that of the
    emptiest bucket.  Words of equal count are interchangeable: what reaches the
    driver is the number of words for each count, at most about the root of
    twice the number of tokens.  Words are numbered in that order over all tasks,
    and the numbers are dealt to the buckets in runs.
    """
    loads, runs, placed = [0] * n, [], 0
    for row in counts.groupBy("cnt").count().orderBy(F.desc("cnt")).toLocalIterator():
        ends = []
        for bucket, share in enumerate(equal_shares(loads, row["cnt"], row["count"])):
            loads[bucket] += share * row["cnt"]
            placed += share
            ends.append((placed, bucket))
        runs.append((row["cnt"], ends))
    plan = counts.sparkSession.createDataFrame(runs, "cnt long, ends array<struct<last: long, bucket: int>>")
    ordered = spread(counts, F.lit(0), default_tasks(counts.sparkSession), [F.desc("cnt"), F.asc("word")], positions="global")
    own = F.filter("ends", lambda end: F.col("pos") <= end["last"])[0]
    return join_small(ordered, plan, "cnt").select("word", "cnt", own["bucket"].alias("bucket"))
