"""Words one edit apart: rare spellings and the frequent words they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletions(word: Column) -> Column:
    """Hashes of a word and of all that is left of it without one character.

    Two words that are one edit apart have one of them in common.
    """
    shorter = lambda i: F.xxhash64(F.concat(F.left(word, i - 1), F.substr(word, i + 1)))
    return F.array_distinct(F.concat(F.array(F.xxhash64(word)), F.transform(F.sequence(F.lit(1), F.length(word)), shorter)))


def intended_words(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, cnt, intended, intended_cnt``: for each word the most frequent
    one that is an inserted, deleted or replaced character away and occurs at
    least ``ratio`` times as often (ties: the smallest).

    ``counts`` has different non-empty words and their ``cnt``.  Words meet on
    what a deletion leaves of them, never all with all.  Only those that occur
    ``ratio`` times can be meant by another, which keeps one side small.
    """
    top = counts.agg(F.max("cnt")).first()[0] or 0
    meant = counts.where(F.col("cnt") >= ratio).select(F.col("word").alias("intended"), F.col("cnt").alias("intended_cnt"))
    meant = meant.select("*", F.explode(deletions(F.col("intended"))).alias("part"))
    rare = counts.where(F.col("cnt") * ratio <= top).select("word", "cnt", F.explode(deletions(F.col("word"))).alias("part"))
    one_edit = F.levenshtein("word", "intended", 1) == 1
    pairs = rare.join(meant, "part").where((F.col("intended_cnt") >= F.col("cnt") * ratio) & one_edit)
    best = pairs.groupBy("word", "cnt").agg(F.min(F.struct((-F.col("intended_cnt")).alias("order"), "intended")).alias("best"))
    return best.select("word", "cnt", F.col("best.intended").alias("intended"), (-F.col("best.order")).alias("intended_cnt"))
