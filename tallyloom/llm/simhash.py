"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.components import connected_components
from tallyloom.llm.storage import stored

HASH_SEED = 42
# Fingerprints in one block up to which all of them are compared with each other.
CROWD = 64


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the hashes of all word shingles, repeats included.

    A-Z count as lower case and words end at ASCII white space.  A text of
    fewer words than a shingle is one shingle, and a text without words has
    the fingerprint zero.  A bit is set if over half of the hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = iter([b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255 * 64):
        bits = np.unpackbits(hashes[start : start + 255 * 64].view(np.uint8)).reshape(-1, 64)
        whole = len(bits) // 255 * 255
        # Sums of 255 bits fit one byte each, which keeps the additions narrow.
        ones += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        ones += bits[whole:].sum(0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > len(hashes)).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t or b"", shingle_words) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fp": pa.array(fps, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def close_pairs(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits``.

    The 64 bits are cut into ``max_bits`` + 2 blocks, of which two at least
    are equal in any close pair; so rows meet on pairs of blocks and are then
    compared bit by bit.  A pair of blocks that very many fingerprints share
    would need all pairs of them; there, two fingerprints meet at the value
    half-way between them instead, which gives the same components from a
    number of rows that grows in proportion.
    """
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    mask = [((1 << (high - low)) - 1) << low for low, high in zip(cuts, cuts[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [
        F.struct(F.lit(i * blocks + j).alias("blocks"), F.col("fp").bitwiseAND(F.lit(signed(mask[i] | mask[j]))).alias("bits"))
        for i in range(blocks)
        for j in range(i)
    ]
    rows = fps.select("fp", F.explode(F.array(*keys)).alias("key")).select("fp", "key.*")
    size = rows.groupBy("blocks", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(rows.join(size, ["blocks", "bits"]), "blocks")
    few = shared.where(F.col("n") <= CROWD)
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    near = few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), ["blocks", "bits"])
    near = near.where((F.col("a") < F.col("b")) & (distance <= max_bits)).select("a", "b")
    return near.union(_meeting_points(shared.where(F.col("n") > CROWD).select("fp").distinct(), max_bits))


def _meeting_points(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints at most ``max_bits`` (1 or 2) apart.

    Both ends of such a pair are at most one bit away from a common value, and
    any two fingerprints that near to one value are a close pair.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    flips = [0, *((1 << i) - (1 << 64) * (i == 63) for i in range(64))] if max_bits == 2 else None
    if flips is None:  # one bit apart: the value with that bit cleared is one of the two
        step = F.expr("transform(sequence(0, 63), i -> fp & ~shiftleft(1L, i))")
        at = fps.select("fp", F.explode(F.array_distinct(F.concat(F.array("fp"), step))).alias("value"))
    else:
        at = fps.select("fp", F.explode(F.array(*(F.lit(x) for x in flips))).alias("flip"))
        at = at.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    first = at.groupBy("value").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    return at.join(first, "value").where("fp != b").select(F.col("fp").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that links reach, the document's
    own included.  Equal fingerprints are merged before anything is compared.
    Rows with a null id take part and never name a component, unless all its
    ids are null.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(close_pairs(distinct, max_bits))
    member = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    member = stored(member.select("fp", "first", F.coalesce("component", "fp").alias("component")), "members")
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(member.join(least, "component").select("fp", "component_id"), "named")
    return rows.join(named, "fp").select("doc_id", "fp", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the
    smallest id stays, and of repeated rows one.  Rows with a null id can't be
    told apart and all stay."""
    groups = stored(near_duplicates(docs, shingle_words, max_bits).select("doc_id", "component_id").where("doc_id is not null"), "groups")
    spare = groups.where("doc_id != component_id").select("doc_id").distinct()
    again = stored(groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    kept = docs.join(stored(spare, "spare-ids"), "doc_id", "left_anti")
    once = kept.join(again, "doc_id", "left_anti")
    return once.union(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)
