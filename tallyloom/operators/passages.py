"""Passages that stand in several files, at their full length.

Every run of ``min_words`` words gets a digest, and from then on a file is the
sequence of those of its digests that another file has as well.  Runs of 1, 2,
4, ... digests are named by prefix doubling: a run's name is the digest of the
names of its halves.  The longest shared run at a place is then put together
from these names, the longest first, as a number is from powers of two.

Places are joined and counted by digests; places of equal text are never paired
with each other, and no file or text is held by one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyloom.operators.joins import materialize

# Lines whose words are counted together, and words that are kept in one row.
LINES = 4096
BLOCK = 4096


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def word_blocks(lines: DataFrame, overlap: int) -> DataFrame:
    """(file, block, words): the words of each file, ``BLOCK`` to a row, each row
    with the first ``overlap`` words of what follows.

    ``lines`` has (file, line_no, line_id, line), each line once.
    """
    words = F.filter(F.split("line", " "), lambda w: w != "")
    rows = lines.select("file", "line_no", "line_id", words.alias("words")).where(F.size("words") > 0)
    rows = rows.withColumn("part", F.floor(F.col("line_no") / LINES))
    parts = rows.groupBy("file", "part").agg(F.sum(F.size("words")).alias("own"))
    earlier = F.sum("own").over(Window.partitionBy("file").orderBy("part")) - F.col("own")
    inside = F.sum(F.size("words")).over(Window.partitionBy("file", "part").orderBy("line_no", "line_id")) - F.size("words")
    rows = rows.withColumn("inside", inside).join(parts.select("file", "part", earlier.alias("earlier")), ["file", "part"])
    rows = rows.select("file", "words", (F.col("earlier") + F.col("inside")).alias("at"))
    first = F.floor(F.greatest(F.col("at") - overlap, F.lit(0)) / BLOCK)
    last = F.floor((F.col("at") + F.size("words") - 1) / BLOCK)
    rows = rows.select("*", F.explode(F.sequence(first, last)).alias("block"))
    # The part of the line that lies in the block or its overlap.
    start = F.greatest(F.col("block") * BLOCK - F.col("at"), F.lit(0)).cast("int")
    end = F.least((F.col("block") + 1) * BLOCK + overlap - F.col("at"), F.size("words")).cast("int")
    rows = rows.select("file", "block", F.struct("at", F.slice("words", start + 1, end - start).alias("words")).alias("piece"))
    pieces = F.array_sort(F.collect_list("piece"))
    return rows.groupBy("file", "block").agg(F.flatten(F.transform(pieces, lambda p: p["words"])).alias("words"))


def _in_several_files(rows: DataFrame, key: str = "id") -> DataFrame:
    """Keys of rows that stand in two files or more."""
    return rows.groupBy(key).agg(F.min("file").alias("a"), F.max("file").alias("b")).where("a != b").select(key)


def shared_runs(blocks: DataFrame, min_words: int) -> list[DataFrame]:
    """For k = 0, 1, ... the places (file, at, id, head) of all runs of 2**k digests
    that stand in several files; ``head`` is the name of the first half."""
    starts = F.sequence(F.lit(1), F.least(F.size("words") - min_words + 1, F.lit(BLOCK)))
    names = F.transform(starts, lambda i: _digest(F.array_join(F.slice("words", i, min_words), " ")))
    runs = blocks.where(F.size("words") >= min_words).select("file", "block", F.posexplode(names).alias("i", "id"))
    runs = runs.select("file", (F.col("block") * BLOCK + F.col("i")).alias("at"), "id", F.lit(None).cast("binary").alias("head"))
    levels = []
    while True:
        runs = materialize(runs)
        runs = materialize(runs.join(_in_several_files(runs), "id", "left_semi"))
        if runs.isEmpty():
            return levels
        levels.append(runs)
        half = 1 << (len(levels) - 1)
        second = runs.select("file", (F.col("at") - half).alias("at"), F.col("id").alias("next"))
        runs = runs.join(second, ["file", "at"]).select("file", "at", _digest(F.col("id"), F.col("next")).alias("id"), F.col("id").alias("head"))


def longest_runs(levels: list[DataFrame]) -> DataFrame:
    """(file, at, size): how many digests the longest shared run at each place has.

    From the longest names down, each place tries to go on by a run of 2**k
    digests.  It can if several files have the longer run.  Places that went
    further together are more than one, so one ``guide`` for each text that they
    have in common stays behind, and only where other places remain to be compared.
    """
    found = None
    for k in reversed(range(len(levels))):
        level, steps = levels[k], []
        if found is not None:
            onward = level.select("file", F.col("at").alias("to"), F.col("id").alias("next"))
            tried = found.withColumn("to", F.col("at") + F.col("size")).join(onward, ["file", "to"], "left")
            tried = materialize(tried.select("file", "at", "size", "id", "guide", _digest(F.col("id"), F.col("next")).alias("longer")))
            several = tried.where("longer is not null").groupBy("longer")
            several = several.agg(F.min("file").alias("a"), F.max("file").alias("b"), F.max("guide").alias("known")).where("known or a != b")
            tried = materialize(tried.join(several.select("longer", F.lit(True).alias("goes")), "longer", "left"))
            gone = tried.where("goes").select("file", "at", (F.col("size") + (1 << k)).alias("size"), F.col("longer").alias("id"), "guide")
            stay = tried.where("goes is null").select("file", "at", "size", "id", "guide")
            behind = tried.where("goes").dropDuplicates(["longer"]).select("file", "at", "size", "id", F.lit(True).alias("guide"))
            steps = [gone.where("not guide"), stay, _where_needed(gone.where("guide"), gone), _where_needed(behind, stay)]
        size = F.lit(1 << k).cast("long").alias("size")
        if k + 1 < len(levels):
            ending = level.join(levels[k + 1], ["file", "at"], "left_anti")
            guides = levels[k + 1].dropDuplicates(["id"]).select("file", "at", size, F.col("head").alias("id"), F.lit(True).alias("guide"))
        else:
            ending, guides = level, None
        ending = ending.select("file", "at", size, "id", F.lit(False).alias("guide"))
        steps += [ending] + ([_where_needed(guides, ending)] if guides is not None else [])
        found = materialize(reduce(DataFrame.union, steps))
    return found.where("not guide").select("file", "at", "size")


def _where_needed(guides: DataFrame, places: DataFrame) -> DataFrame:
    """The guides that have the same text so far as some place of its own."""
    return guides.join(places.where("not guide").select("id").distinct(), "id", "left_semi").select(guides.columns)


def count_files(passages: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``passages`` (file, at, size) with ``n_files``, the files that have their text.

    A text is told by its size and by two runs of 2**k digests that cover it, the
    first and the last.  Every place of such a first run is looked at once for each
    size that some passage has there.
    """
    runs = reduce(DataFrame.union, (level.select(F.lit(k).alias("k"), "file", "at", "id") for k, level in enumerate(levels)))
    k = F.length(F.bin("size")) - 1
    last = runs.select("k", "file", F.col("at").alias("to"), F.col("id").alias("last"))
    to = F.col("at") + F.col("size") - F.pow(F.lit(2), "k").cast("long")
    texts = passages.withColumn("k", k).join(runs.withColumnRenamed("id", "first"), ["k", "file", "at"])
    texts = materialize(texts.withColumn("to", to).join(last, ["k", "file", "to"]).drop("to"))
    sizes = texts.select("k", "first", "size").distinct()
    places = runs.withColumnRenamed("id", "first").join(sizes, ["k", "first"]).withColumn("to", to).join(last, ["k", "file", "to"])
    text = ["size", "first", "last"]
    files = places.join(texts.select(text).distinct(), text, "left_semi").select(*text, "file").distinct()
    return texts.join(files.groupBy(text).agg(F.count("*").alias("n_files")), text).select(*passages.columns, "n_files")


def shared_passages(lines: DataFrame, min_words: int = 8) -> DataFrame:
    """(file, start_word, n_words, passage, n_files) of each passage of at least
    ``min_words`` words that another file has too and that is not part of a longer
    one in its file.

    ``lines`` has (file, line_no, line_id, line), each line once; its words are what
    stands between spaces, and passages run on over line ends.  ``start_word``
    counts from 1.  One file alone, or none, gives no rows.
    """
    blocks = materialize(word_blocks(lines, min_words - 1))
    levels = shared_runs(blocks, min_words)
    if not levels:
        return lines.sparkSession.createDataFrame([], "file string, start_word long, n_words long, passage string, n_files long")
    longest = longest_runs(levels)
    before = longest.select("file", (F.col("at") + 1).alias("at"), F.col("size").alias("before"))
    whole = longest.join(before, ["file", "at"], "left").where("before is null or before <= size").drop("before")
    counted = count_files(materialize(whole), levels).withColumn("n_words", F.col("size") + min_words - 1)
    # Put the texts together from the blocks they lie in.
    first, last = F.floor(F.col("at") / BLOCK), F.floor((F.col("at") + F.col("n_words") - 1) / BLOCK)
    parts = counted.select("*", F.explode(F.sequence(first, last)).alias("block")).join(blocks, ["file", "block"])
    start = F.greatest(F.col("at") - F.col("block") * BLOCK, F.lit(0)).cast("int")
    end = F.least(F.col("at") + F.col("n_words") - F.col("block") * BLOCK, F.lit(BLOCK)).cast("int")
    part = F.struct("block", F.array_join(F.slice("words", start + 1, end - start), " ").alias("text"))
    texts = parts.groupBy("file", "at", "n_words", "n_files").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    passage = F.array_join(F.transform("parts", lambda p: p["text"]), " ")
    return texts.select("file", (F.col("at") + 1).alias("start_word"), "n_words", passage.alias("passage"), "n_files")
