"""Benchmark items that leaked into documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.storage import stored

SHINGLE = 5
LEAST = 0.8
# Two texts of that similarity differ in 10 of 64 SimHash bits on average;
# fewer than one pair in a thousand differs in more than this.
RADIUS = 20
# Shingles of items that are broadcast at once, 16 bytes each.
BROADCAST_ROWS = 2_000_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column, every: int = 1) -> Column:
    """Hashes of all runs of five words, or of those at each n-th word."""
    at = F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1), F.lit(every))
    return F.when(F.size(words) >= SHINGLE, F.transform(at, lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))).otherwise(F.array().cast("array<bigint>"))


def simhash_of(shingles: Column) -> Column:
    """64 bits, each set if over half of the hashes have it."""
    ones = lambda b: F.aggregate(shingles, F.lit(0), lambda n, h: n + F.call_function("shiftright", h, b).bitwiseAND(F.lit(1)).cast("int"))
    bit = lambda b: F.when(2 * ones(b) > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_, b: all_.bitwiseOR(bit(b)))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard: shared shingles over all, each as often as it occurs."""
    times = lambda all_, x: F.size(F.filter(all_, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def least_hits(size: int, step: int) -> int:
    """How many of an item's ``size`` shingles are met at least in a window with
    a similarity of 0.8 if only each ``step``-th place of the text is looked at.

    A window of m shingles has at most (5m - 4 size) / 9 that the item lacks.
    """
    return min(m // step - (5 * m - 4 * size) // 9 for m in range(-(-4 * size // 5), size + 1))


def item_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, length, shingles): the places of ``docs``
    that may hold an item, as windows of the item's length.

    Documents are searched for shingles of items at each n-th word, with the
    widest step that no match can slip through.  Around the hits, a window is
    placed at every start that has as many hits as a match must have, so the
    parts of an item may stand in any order.  The items' shingles are broadcast
    in parts of a fixed size.
    """
    seeds = stored(items.select("length", F.explode("shingles").alias("seed")).distinct(), "item-shingles")
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())
    sizes = [length - SHINGLE + 1 for length in lengths]
    step = max(s for s in range(1, 9) if s == 1 or all(least_hits(n, s) > 0 for n in sizes))
    enough = F.coalesce(*(F.when(F.col("length") == length, least_hits(n, step)) for length, n in zip(lengths, sizes)), F.lit(1))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    placed = texts.select("*", F.posexplode(shingles_of(F.col("words"), step)).alias("turn", "seed"))

    # The starts of all windows over a hit lie in one or two cells of an item's length.
    length, at, size = F.col("length"), F.col("turn") * step, F.col("length") - (SHINGLE - 1)
    cells = F.sequence(F.floor(F.greatest(at - size + 1, F.lit(0)) / length).cast("int"), F.floor(at / length).cast("int"))
    parts = max(1, -(-seeds.count() // BROADCAST_ROWS))
    found = None
    for part in range(parts):
        own = seeds.where(F.pmod("seed", F.lit(parts)) == part)
        hits = placed.join(F.broadcast(own), "seed").select("doc_id", "text_hash", "words", "length", at.alias("at"), F.explode(cells).alias("cell"))
        last = F.greatest(F.size("words") - length, F.lit(0))
        hits = hits.select("doc_id", "text_hash", "length", "cell", "at", last.alias("last"), F.slice("words", F.col("cell") * length + 1, 2 * length).alias("stretch"))
        found = hits if found is None else found.union(hits)
    first = F.col("cell") * length
    stretches = found.where(first <= F.col("last")).groupBy("doc_id", "text_hash", "length", "cell", "last")
    stretches = stretches.agg(F.first("stretch").alias("stretch"), F.collect_set("at").alias("hits"))
    met = lambda start: F.size(F.filter("hits", lambda hit: (hit >= start) & (hit < start + size)))
    starts = F.filter(F.sequence(first, F.least(first + length - 1, F.col("last"))), lambda start: met(start) >= enough)
    stretches = stretches.select("doc_id", "text_hash", "length", first.alias("first"), shingles_of(F.col("stretch")).alias("all"), starts.alias("starts"))
    windows = stretches.select("doc_id", "text_hash", "length", "first", "all", F.explode("starts").alias("start"))
    return windows.select("doc_id", "text_hash", "start", "length", F.slice("all", F.col("start") - F.col("first") + 1, size).alias("shingles"))


def close_fingerprints(windows: DataFrame, items: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(length, fp, item_fp) of equal length and at most ``radius`` bits apart.

    The 64 bits are cut into radius + 1 blocks; any such pair has at least one
    block in common, so rows meet on their blocks and are then compared.
    """
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        bits = [F.shiftrightunsigned(name, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(cuts, cuts[1:])]
        return rows.select("length", name).distinct().select("length", name, F.posexplode(F.array(*bits)).alias("block", "bits"))

    met = blocks(windows, "fp").join(blocks(items, "item_fp"), ["length", "block", "bits"])
    return met.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= radius).select("length", "fp", "item_fp").distinct()


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item_id, start, similarity): documents that hold an
    item of ``benchmark`` (item_id, text), with the word where it starts.

    A window of an item's length counts if its five-word shingles have a
    weighted similarity of at least 0.8 with the item's; the best window of
    each document and item is returned.  Items of fewer than five words can't
    be told from ordinary text and are left out, as are null texts.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE)
    items = items.select("item_id", F.size("words").alias("length"), shingles_of(F.col("words")).alias("shingles"))
    items = stored(items.withColumn("item_fp", simhash_of(F.col("shingles"))), "items")
    windows = item_windows(docs.where("text is not null"), items)
    windows = stored(windows, "windows").withColumn("fp", simhash_of(F.col("shingles")))
    windows = stored(windows, "window-fingerprints")
    near = stored(close_fingerprints(windows, items), "close-fingerprints")
    pairs = windows.join(near, ["length", "fp"]).join(items.withColumnRenamed("shingles", "item_shingles"), ["length", "item_fp"])
    pairs = pairs.select("doc_id", "text_hash", "item_id", "start", similarity(F.col("shingles"), F.col("item_shingles")).alias("similarity"))
    best = pairs.where(F.col("similarity") >= LEAST).groupBy("doc_id", "text_hash", "item_id")
    return best.agg(F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("start"), F.max("similarity").alias("similarity"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no item of ``benchmark``."""
    leaked = stored(leaked_items(docs, benchmark).select(F.col("text_hash").alias("_hash")).distinct(), "leaked-texts")
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["_hash"], "left_anti")
