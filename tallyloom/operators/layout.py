"""Laying rows out over numbered outputs.

* dictionary routing - each key goes to the output a lookup table names;
* hash layout        - keys spread over n outputs, each sorted;
* range layout       - ascending key ranges, so outputs read in order form
                       one sorted run (a total order);
* split points       - where to cut the key range, from a repeatable sample,
                       an unseeded sample, or exactly from a histogram.

An output is one Spark partition and one file, or, if it is large, a folder
that several tasks fill.  Rows are placed once: where their positions matter
the placed rows are stored, and files, counts and positions all come from that
copy.  Only split points between outputs reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, materialize
from tallyloom.session import MAX_TASKS

# Size of the space of the first 8 hex digits of an md5 hash; a row is
# sampled when its prefix is below fraction times this.
MD5_PREFIX_SPACE = 2**32

# Sampled keys for each output of a total order, and in all at least.
SAMPLES_PER_OUTPUT = 100
LEAST_SAMPLES = 10_000

# Split points that a key is compared with one after another.
LONG_SPLITS = 64


def _lit(value, data_type=None) -> Column:
    if isinstance(value, (tuple, list)) or hasattr(value, "asDict"):
        lit = F.struct(*[F.lit(v) for v in value])
    else:
        lit = F.lit(value)
    return lit.cast(data_type) if data_type is not None else lit


def range_bucket(key: Column, splits: Sequence, data_type=None) -> Column:
    """Number of split points that are <= key: ranges are [s_i, s_(i+1)),
    so a key equal to a split point goes to the upper range.  ``data_type``
    is the key's type, which the literal split points are cast to."""
    if not splits:
        return F.lit(0)
    upto = lambda points: F.size(F.filter(points, lambda s: s <= key))
    points = F.array(*[_lit(s, data_type) for s in splits])
    if len(splits) <= LONG_SPLITS:
        return upto(points)
    # Every w-th split point first, then only those up to the next of them.
    w = math.isqrt(len(splits))
    block = upto(F.array(*[_lit(s, data_type) for s in splits[w - 1 :: w]])) * w
    return block + upto(F.slice(points, block + 1, w))


# ---------------------------------------------------------------- dictionary


def dictionary_bucket(
    df: DataFrame,
    key: str,
    mapping: DataFrame | dict,
    mapping_key: str = "word",
    mapping_bucket: str = "bucket",
    default: int | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``bucket`` = the mapping's bucket for the exactly equal key.

    Keys without an entry get ``default``.  With ``default=None`` such a key
    fails the job with an error that names it.  The mapping is broadcast
    when it has at most ``max_rows`` rows, so ``df`` is not shuffled.  It may
    be a table or a Python dict of key to bucket.
    """
    mapping = as_mapping(df.sparkSession, mapping, mapping_key, mapping_bucket)
    lookup = mapping.select(F.col(mapping_key).alias("_mkey"), F.col(mapping_bucket).alias("_mbucket"))
    joined = df.join(broadcast_if_small(lookup, max_rows), F.col(key) == F.col("_mkey"), "left")
    if default is None:
        unknown = F.when(
            F.col("_mbucket").isNull(),
            F.raise_error(F.concat(F.lit("no bucket for word '"), F.col(key), F.lit("'"))),
        ).otherwise(F.lit(True))
        joined = joined.where(unknown)
        bucket = F.col("_mbucket")
    else:
        bucket = F.coalesce(F.col("_mbucket"), F.lit(default))
    return joined.withColumn("bucket", bucket.cast("int")).drop("_mkey", "_mbucket")


def partition_by_dictionary(
    df: DataFrame,
    key: str,
    mapping: DataFrame | dict,
    default: int | None = None,
    mapping_key: str = "word",
    mapping_bucket: str = "bucket",
    positions: str | None = None,
) -> DataFrame:
    """Route every row to the output its key's dictionary bucket names:
    adds ``bucket``, places bucket b in partition b (so written files are
    numbered by bucket) and sorts each partition by ``key``.  Without a
    ``default`` a key missing from the dictionary fails the job, naming it.
    ``positions='local'`` adds each row's 1-based ``pos`` in its output."""
    mapping = as_mapping(df.sparkSession, mapping, mapping_key, mapping_bucket)
    routed = dictionary_bucket(df, key, mapping, mapping_key, mapping_bucket, default=default)
    n = bucket_count(mapping, mapping_bucket, default=default)
    return place(routed, F.col("bucket"), n, [F.col(key)], positions=positions).drop("file")


def as_mapping(
    spark, mapping: DataFrame | dict, mapping_key: str = "word", mapping_bucket: str = "bucket"
) -> DataFrame:
    """A routing dictionary as a table; a Python dict becomes a small one."""
    if isinstance(mapping, dict):
        rows = [(k, int(b)) for k, b in mapping.items()]
        return spark.createDataFrame(rows, f"{mapping_key} string, {mapping_bucket} int")
    return mapping


def bucket_count(mapping: DataFrame, bucket: str = "bucket", default: int | None = None) -> int:
    """Number of outputs a dictionary needs: highest bucket + 1."""
    row = mapping.agg(F.max(bucket).alias("hi"), F.min(bucket).alias("lo")).first()
    hi = row["hi"] if row["hi"] is not None else -1
    if row["lo"] is not None and row["lo"] < 0:
        raise ValueError("dictionary buckets must not be negative")
    if default is not None:
        if default < 0:
            raise ValueError("default bucket must not be negative")
        hi = max(hi, default)
    return hi + 1


# ------------------------------------------------------------ split points


def sample_split_points(
    df: DataFrame,
    key: Column | str,
    sample_id: Column | str,
    n: int = 3,
    fraction: float = 0.1,
    max_samples: int = 10000,
    tiebreak: Column | str | None = None,
) -> list:
    """The n-1 keys that cut ``df`` into n ranges of similar size, estimated
    from a repeatable sample.

    A row is sampled when the first 8 hex digits of ``md5(sample_id)`` are
    below ``fraction * 2**32``; of those the ``max_samples`` with the
    smallest hash are kept.  With m sampled keys in order, split i is the
    one at 0-based rank ``min(m-1, (2*i*m + n) // (2*n))``; repeated splits
    are dropped.  Only m and the splits reach the driver.
    """
    key = F.col(key) if isinstance(key, str) else key
    sid = F.col(sample_id) if isinstance(sample_id, str) else sample_id
    tie = F.col(tiebreak) if isinstance(tiebreak, str) else (tiebreak if tiebreak is not None else F.lit(0))
    if n < 2:
        return []
    h = F.md5(sid.cast("string"))
    prefix = F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint")
    rows = df.select(key.alias("k"), h.alias("h"), tie.alias("t"), prefix.alias("p"))
    rows = rows.where(F.col("p").cast("double") < F.lit(float(fraction * MD5_PREFIX_SPACE)))
    # Only about as many rows as needed go on: those below the least power of
    # two that enough hashes are below.
    size = F.length(F.bin("p"))
    below, counts = 0, {r[0]: r[1] for r in rows.groupBy(size).count().collect()}
    for bits in sorted(counts):
        below += counts[bits]
        if below >= max_samples:
            rows = rows.where(F.col("p") < F.lit(2**bits))
            break
    # Equal rows go on as one with its number of copies.
    alike = rows.groupBy("h", "t", "k").agg(F.count("*").alias("c"))
    upto = F.sum("c").over(Window.orderBy("h", "t", "k").rowsBetween(Window.unboundedPreceding, 0))
    taken = alike.select("k", F.least("c", F.lit(max_samples) - upto + F.col("c")).alias("c")).where("c > 0")
    return _pick_ranked(taken, n)


def unseeded_split_points(
    df: DataFrame, key: Column | str, n: int = 3, fraction: float = 0.1, max_samples: int = 10000
) -> list:
    """Split points from an unseeded Bernoulli sample, of which at most
    ``max_samples`` random keys are used; results differ between runs."""
    key = F.col(key) if isinstance(key, str) else key
    rows = df.select(key.alias("k"))
    # No more are drawn than it takes to have enough in all but one of very many runs.
    share = min(fraction, 2 * max_samples / max(rows.count(), 1))
    sampled = rows.sample(fraction=share).orderBy(F.rand()).limit(max_samples)
    return _pick_ranked(sampled.groupBy("k").agg(F.count("*").alias("c")), n)


def _pick_ranked(sampled: DataFrame, n: int) -> list:
    """The split points of at most ``max_samples`` keys ``k`` that occur ``c``
    times; their number is bounded, so one ordered window over them is cheap."""
    if n < 2:
        return []
    keys = sampled.groupBy("k").agg(F.sum("c").alias("c"))
    ranked = keys.select("k", "c", F.sum("c").over(Window.orderBy("k")).alias("upto"), F.sum("c").over(Window.partitionBy()).alias("m"))
    rank = f"least(m - 1, (2 * i * m + {n}) div {2 * n})"
    pick = F.expr(f"exists(sequence(1, {n - 1}), i -> upto > {rank} AND upto - c <= {rank})")
    return [r["k"] for r in ranked.where(pick).select("k").orderBy("k").collect()]


def without_empty_first_range(df: DataFrame, key: Column | str, splits: list) -> list:
    """``splits`` without the first one if no key is below it.

    Sampled split points are keys of the table, so only the first range can be
    empty, namely if very many rows have the lowest key.  The search ends at
    the first lower key that it finds.
    """
    key = F.col(key) if isinstance(key, str) else key
    if splits and df.where(key < _lit(splits[0], df.select(key.alias("k")).schema["k"].dataType)).isEmpty():
        return splits[1:]
    return splits


def without_empty_ranges(df: DataFrame, key: Column, splits: Sequence) -> list:
    """``splits`` without those that leave a range of ``df`` empty."""
    key_type = df.select(key.alias("k")).schema["k"].dataType
    used = sorted(r[0] for r in df.select(range_bucket(key, splits, key_type)).distinct().collect())
    return [splits[i - 1] for i in used[1:]]


def exact_split_points(df: DataFrame, key: Column | str, n: int = 3) -> list:
    """Exact split points: for i in 1..n-1 the key at 1-based rank
    ``ceil(i*m/n)`` of the m sorted keys; repeated splits dropped.

    Works on the histogram of distinct keys, so it suits keys with a bounded
    domain (such as temperatures); the table itself is only aggregated.
    """
    if n < 2:
        return []
    key = F.col(key) if isinstance(key, str) else key
    hist = df.groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("c"))
    cum = hist.select(
        "k",
        "c",
        F.sum("c").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("c").over(Window.partitionBy()).alias("m"),
    )
    hit = F.expr(
        f"exists(sequence(1, {n - 1}), i -> cum >= ceil(i * m / {n}) AND cum - c < ceil(i * m / {n}))"
    )
    rows = cum.where(hit).select("k").orderBy("k").collect()
    return [r["k"] for r in rows]


def splits_frame(spark, splits: Sequence, type_name: str = "int") -> DataFrame:
    """Split points as rows ``idx`` (from 1), ``split``."""
    rows = [(i + 1, s) for i, s in enumerate(splits)]
    return spark.createDataFrame(rows, f"idx int, split {type_name}")


# ------------------------------------------------------------------ layout


def place(df: DataFrame, output: Column, n: int, order: Sequence[Column], positions: str | None = None) -> DataFrame:
    """Put each row in output ``output`` (0..n-1) and sort every output.

    Partition i is output i, and so is the written file of that number.  Adds
    ``file`` (the output) and, if ``positions`` is given, ``pos``; see
    :func:`with_positions`.
    """
    laid = df.withColumn("file", output.cast("int")).repartitionById(n, "file").sortWithinPartitions(*order)
    return with_positions(laid, positions) if positions else laid


def spread(df: DataFrame, output: Column, tasks: int, order: Sequence[Column], positions: str | None = None) -> DataFrame:
    """Like :func:`place`, with each output sorted and written by several tasks.

    All rows form one run ordered by output and ``order``, which ``tasks`` tasks
    share evenly.  Write it with ``partitionBy("file")``: each output is then a
    folder whose files, in name order, are in order.  End ``order`` with a
    unique column to have even a group of ties cut across tasks.
    """
    tasks = min(tasks, MAX_TASKS)
    run = [F.asc("file"), *order]
    laid = df.withColumn("file", output.cast("int")).repartitionByRange(tasks, *run).sortWithinPartitions(*run)
    return with_positions(laid, positions) if positions else laid


def with_positions(laid: DataFrame, positions: str = "global") -> DataFrame:
    """Add ``pos``, the 1-based position of each row of sorted partitions: in
    all of them (``'global'``) or in the row's ``file`` (``'local'``).

    The placed rows are stored once.  Whoever writes the result and whoever
    reads it then sees the same rows in the same partitions and order, without
    another pass over the input.  Only one count per partition and output is
    brought together.
    """
    if positions not in ("global", "local"):
        raise ValueError(f"positions must be None, 'local' or 'global', not {positions!r}")
    rows = materialize(laid).withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    runs = rows.groupBy("file", "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    upto = Window.orderBy("file", "_part") if positions == "global" else Window.partitionBy("file").orderBy("_part")
    shift = F.sum("_n").over(upto) - F.col("_n") - F.col("_first") + 1
    shifts = materialize(runs.select("file", "_part", shift.alias("_shift")))
    placed = rows.join(F.broadcast(shifts), ["file", "_part"])
    return placed.select(*laid.columns, (F.col("_at") + F.col("_shift")).alias("pos"))


def sort_total_order(
    df: DataFrame,
    order: Sequence[Column],
    range_key: Column,
    n: int = 3,
    splits: Sequence | None = None,
    sample_id: Column | str | None = None,
    fraction: float = 1.0,
    max_samples: int | None = None,
    positions: str | None = "global",
    tasks_per_output: int = 1,
) -> DataFrame:
    """Sort into at most n outputs that, read in order, form one sorted run.

    ``range_key`` (ascending, consistent with ``order``) decides the ranges:
    equal range keys share an output.  Without ``splits`` they are sampled
    repeatably with ``sample_id`` (see :func:`sample_split_points`), by default
    with more keys the more outputs there are.  Adds
    ``file``, which numbers the outputs from 0, and, unless ``positions`` is
    None, the global ``pos``.  With several tasks per output an output is a
    folder; see :func:`spread`.
    """
    if splits is None:
        if sample_id is None:
            raise ValueError("give either splits or sample_id")
        samples = max_samples or max(LEAST_SAMPLES, SAMPLES_PER_OUTPUT * n)
        splits = sample_split_points(df, range_key, sample_id, n, fraction, samples)
        splits = without_empty_first_range(df, range_key, splits)
    elif len(splits) >= n:
        raise ValueError(f"{len(splits)} split points need more than {n} outputs")
    else:
        splits = without_empty_ranges(df, range_key, list(splits))
    key_type = df.select(range_key.alias("_k")).schema["_k"].dataType
    output = range_bucket(range_key, splits, key_type)
    if tasks_per_output > 1:
        return spread(df, output, n * tasks_per_output, order, positions)
    return place(df, output, n, order, positions)


def partition_by_range(
    df: DataFrame, key: Column | str, splits: Sequence, order: Sequence[Column] | None = None
) -> DataFrame:
    """Add ``bucket`` = the ascending key range of each row (a key equal to a
    split point goes to the upper range), place range b in partition b and
    sort each partition by ``order`` (default: the key)."""
    key = F.col(key) if isinstance(key, str) else key
    key_type = df.select(key.alias("_k")).schema["_k"].dataType
    bucket = range_bucket(key, list(splits), key_type)
    laid = place(df, bucket, len(splits) + 1, list(order) if order else [key])
    return laid.withColumnRenamed("file", "bucket")


def sort_composite_key(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Total order on several columns in mixed directions, e.g.
    ``[F.desc("salary"), F.asc("age")]`` (Spark samples the range bounds)."""
    return df.orderBy(*order)


def sort_within_hash_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int = 2,
    tasks_per_output: int = 1,
    positions: str | None = "local",
) -> DataFrame:
    """Spread rows over n outputs by a hash of ``keys`` (equal keys share an
    output) and sort each output by ``order``; there is no order between
    outputs.  Adds ``file`` (the output) and ``pos`` within it.  With several
    tasks per output an output is a folder; see :func:`spread`."""
    output = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n)).cast("int")
    if tasks_per_output > 1:
        return spread(df, output, n * tasks_per_output, order, positions)
    return place(df, output, n, order, positions)
