"""Shards whose rows lie close together in several columns at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.storage import stored


def _rotated(value: Column, by: Column, bits: int) -> Column:
    """``value`` turned left by ``by`` within its lowest ``bits`` bits."""
    turned = F.call_function("shiftleft", value, by).bitwiseOR(F.call_function("shiftright", value, bits - by))
    return turned.bitwiseAND(F.lit((1 << bits) - 1))


def hilbert_index(columns: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point with ``bits`` bits in each column.

    From the highest bit down, each step finds the sub-cube that the point is
    in, numbers it along the curve (a Gray code), and notes where the curve
    enters that sub-cube and in which direction it leaves.
    """
    n = len(columns)
    cubes = range(1 << n)
    gray = [i ^ (i >> 1) for i in cubes]
    order = F.array(*(F.lit(gray.index(i)) for i in cubes))
    entry = F.array(*(F.lit(0 if i == 0 else gray[2 * ((i - 1) // 2)]) for i in cubes))
    trailing = lambda i: (i ^ (i + 1)).bit_length() - 1
    leave = F.array(*(F.lit(0 if i == 0 else trailing(i if i % 2 else i - 1) % n) for i in cubes))

    def step(state: Column, level: Column) -> Column:
        bit = lambda c: F.call_function("shiftright", c.cast("int"), level).bitwiseAND(F.lit(1))
        corner = sum((bit(c) * (1 << i) for i, c in enumerate(columns)), F.lit(0))
        local = _rotated(corner.bitwiseXOR(state["enter"]), n - 1 - state["turn"], n)
        place = F.get(order, local)
        return F.struct(
            state["enter"].bitwiseXOR(_rotated(F.get(entry, place), (state["turn"] + 1) % n, n)).alias("enter"),
            ((state["turn"] + F.get(leave, place) + 1) % n).alias("turn"),
            (state["index"] * (1 << n) + place).alias("index"),
        )

    start = F.struct(F.lit(0).alias("enter"), F.lit(0).alias("turn"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, step, lambda state: state["index"])


def shard_by_curve(docs: DataFrame, shards: int = 40, bits: int = 6, overhead: int = 16) -> DataFrame:
    """Deal all documents into ``shards`` runs of nearly equal bytes.

    Returns (doc_id, size, text_crc32, curve, shard, slot).  Language, source
    and length (by its logarithm) are the dimensions of a Hilbert curve; rows
    are ordered along it and cut by running size, so that each shard spans a
    small range of every column and readers can skip most shards.  ``size`` is
    the text's UTF-8 bytes plus ``overhead``, ``slot`` counts from 0 in each
    shard.  Equal texts of one language and source lie side by side.  Null
    columns count as a value of their own, a null text as empty.
    """
    steps = 1 << bits
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + overhead
    keys = docs.select(F.col("doc_id").cast("long"), size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "lang", "source")
    length = F.least(F.floor(F.log2("size") * 2), F.lit(steps - 1)).cast("int")
    spread = lambda name: F.pmod(F.xxhash64(name), F.lit(steps)).cast("int")
    keys = keys.withColumn("curve", hilbert_index([length, spread("lang"), spread("source")], bits))
    order = ["curve", "text_crc32", "doc_id", "size"]
    placed = stored(keys.select(*order).repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "curve-order")

    # Totals per sorted partition give each its start; only those few rows meet.
    each = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = each.select("part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "n")), F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = placed.join(F.broadcast(stored(starts, "curve-starts")), "part")
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    rows = rows.select(*order, F.floor(middle * shards / F.col("all_bytes")).cast("int").alias("shard"), (F.col("n_before") + F.count("*").over(inside)).alias("place"))
    rows = stored(rows, "curve-places")
    first = rows.groupBy("shard").agg(F.min("place").alias("first"))
    return rows.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "curve", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write whole documents as one folder for each shard, in curve order."""
    same = ["doc_id", "text_crc32", "copy"]
    number = lambda *order: F.row_number().over(Window.partitionBy(*same[:2]).orderBy(*order)).alias("copy")
    plan = shard_by_curve(docs, shards).select("doc_id", "text_crc32", "shard", "slot", number("slot"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    rows = rows.select("row", *same[:2], number(F.lit(0)))
    whole = rows.join(plan, [rows[c].eqNullSafe(plan[c]) for c in same]).select("row", "shard", "slot")
    order = whole.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    order.select("shard", *(F.col("row")[c].alias(c) for c in docs.columns if c != "shard")).write.partitionBy("shard").parquet(path)
