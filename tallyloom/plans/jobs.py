"""The four batch jobs, files in and files out.

* routed word count  - text to ``word<TAB>count`` lines, one output folder
  per dictionary bucket, each sorted by word;
* secondary sort     - person lines to two text files of rendered records,
  de-duplicated on (salary, age) and ordered by salary descending, age
  ascending;
* weather clean      - raw weather lines to block-compressed SequenceFiles of
  (temperature, line) for the valid readings;
* weather sort       - those SequenceFiles to n files that together form one
  run ordered by temperature.

Each job exists in a DataFrame form (taking the input rows) and a path form
(taking a source folder).  Outputs refuse an existing destination except the
secondary sort, which replaces it; no job accepts a destination equal to or
inside its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.records import person_record
from tallyloom.functions.weather import is_bad
from tallyloom.operators.aggregate import dedup_by_sort_key, word_count
from tallyloom.operators.joins import broadcast_if_small, join_small, materialize
from tallyloom.operators.layout import (
    dictionary_bucket,
    place,
    sort_total_order,
    sort_within_hash_partitions,
    spread,
)
from tallyloom.session import default_tasks
from tallyloom.sources.paths import check_destination, check_mode, data_files, exists
from tallyloom.sources.sequencefile import scan_sequencefile, sink_sequencefile
from tallyloom.sources.staff import decode_staff
from tallyloom.sources.text import scan_text_lines, split_kv_line, write_lines
from tallyloom.sources.weather import filter_valid_readings, quarantine_weather


def person_order() -> list:
    """Salary descending, then age ascending."""
    return [F.desc("salary"), F.asc("age")]


def _check_new(spark: SparkSession, dst: str, sources: tuple[str, ...]) -> None:
    check_destination(spark, dst, sources)
    if exists(spark, dst):
        raise FileExistsError(f"destination {dst!r} already exists")


# ------------------------------------------------------------- word count


def routed_word_count(
    lines: DataFrame,
    mapping: DataFrame,
    dst: str,
    default: int | None = None,
    line: str = "line",
    sources: tuple[str, ...] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Count words and write one output folder per bucket, ``bucket=<b>/``,
    of ``word<TAB>cnt`` lines sorted by word across its files in name order.

    The counts are materialized once (they are the vocabulary, far smaller
    than the corpus).  Without a ``default`` bucket a word missing from the
    dictionary stops the job before anything is written, with the word in
    the error.  The rows are range-placed on (bucket, word) over ``tasks``
    tasks (default: the shuffle partitions), so the default bucket, which
    usually holds most of the vocabulary, is sorted and written by several
    tasks, each filling a contiguous run of its folder.  Returns the routed
    counts.
    """
    _check_new(lines.sparkSession, dst, sources)
    return route_counts(materialize(word_count(lines, line)), mapping, dst, default, tasks)


def route_counts(counts: DataFrame, mapping: DataFrame, dst: str, default: int | None = None, tasks: int | None = None) -> DataFrame:
    """Write stored word counts as :func:`routed_word_count` does."""
    spark = counts.sparkSession
    _check_new(spark, dst, ())
    if default is None:
        words = broadcast_if_small(mapping.select(F.col("word").alias("_w")))
        missing = counts.join(words, F.col("word") == F.col("_w"), "left_anti").select("word").first()
        if missing is not None:
            raise ValueError(f"no bucket for word {missing['word']!r}; the dictionary must cover every word")
    routed = dictionary_bucket(counts, "word", mapping, default=default)
    tasks = tasks or default_tasks(spark)
    laid = spread(routed, F.col("bucket"), tasks, [F.asc("word")]).drop("bucket").withColumnRenamed("file", "bucket")
    write_lines(
        laid.select("bucket", F.concat(F.col("word"), F.lit("\t"), F.col("cnt").cast("string")).alias("line")),
        dst,
        "line",
        partition_by="bucket",
    )
    return routed


def read_routed_output(spark: SparkSession, dst: str) -> DataFrame:
    """Read a routed word count back: ``word, cnt, bucket`` where bucket is
    the output folder the line was found in."""
    lines = spark.read.format("text").option("lineSep", "\n").load(dst)
    if "bucket" not in lines.columns:  # no word, so no folder
        lines = lines.withColumn("bucket", F.lit(None))
    word, cnt = split_kv_line(F.col("value"))
    return lines.select(word.alias("word"), cnt.cast("bigint").alias("cnt"), F.col("bucket").cast("int"))


def job_word_count(
    spark: SparkSession, src: str, dst: str, mapping: DataFrame, default: int | None = None
) -> DataFrame:
    """Text files under ``src`` to routed word counts under ``dst``."""
    return routed_word_count(scan_text_lines(spark, src), mapping, dst, default=default, sources=(src,))


def only_good(rows: DataFrame, good: Column, line: Column, on_error: str) -> DataFrame:
    """The rows for which ``good`` holds.  With ``on_error='fail'`` any other
    row stops the job with an error that quotes its line; with ``'drop'`` such
    rows are left out."""
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    if on_error == "drop":
        return rows.where(good)
    message = F.concat(F.lit("bad line: "), F.coalesce(F.substring(line, 1, 200), F.lit("null")))
    return rows.where(F.when(good, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


# ---------------------------------------------------------- secondary sort


def secondary_sort(
    lines: DataFrame,
    dst: str,
    n: int = 2,
    dedup: bool = True,
    quarantine: str | None = None,
    mode: str = "overwrite",
    sources: tuple[str, ...] = (),
    tasks_per_output: int = 1,
    on_error: str = "fail",
) -> DataFrame:
    """Parse person lines, keep one person per (salary, age) - the smallest
    name - and write n text outputs of ``Person{...}`` records, each ordered
    by salary descending then age ascending.

    With ``tasks_per_output=1`` output i is the file ``part-0000i``; with
    more, it is the folder ``file=<i>/`` written by that many tasks over
    ascending sub-ranges (worth it when ``dedup=False`` keeps every row).
    Bad lines go to ``quarantine`` (Parquet: line_id, line, reason) when
    given; else they stop the job, or are dropped with ``on_error='drop'``.
    Returns the written rows with ``file`` and ``pos`` in the output.
    """
    spark = lines.sparkSession
    mode = check_mode(mode)
    check_destination(spark, dst, sources)
    decoded = decode_staff(lines)
    if quarantine:
        check_destination(spark, quarantine, sources)
        decoded.where(F.col("reason").isNotNull()).drop("name", "age", "salary").write.mode(mode).parquet(
            quarantine
        )
    good = only_good(decoded, F.col("reason").isNull(), F.col("line"), "drop" if quarantine else on_error)
    persons = (
        dedup_by_sort_key(good, ["salary", "age"], "name", count_col=None)
        if dedup
        else good.select("name", "age", "salary")
    )
    laid = sort_within_hash_partitions(
        persons, ["salary", "age"], [*person_order(), F.asc("name")], n=n, tasks_per_output=tasks_per_output
    )
    record = person_record(F.col("name"), F.col("age"), F.col("salary"))
    write_lines(laid, dst, record, mode=mode, partition_by="file" if tasks_per_output > 1 else None)
    return laid


def job_secondary_sort(
    spark: SparkSession,
    src: str,
    dst: str,
    n: int = 2,
    dedup: bool = True,
    quarantine: str | None = None,
    tasks_per_output: int = 1,
    on_error: str = "fail",
) -> DataFrame:
    """Tab-separated files under ``src`` to n sorted record outputs under
    ``dst``, replacing an existing output."""
    lines = scan_text_lines(spark, src, line_sep="\n").withColumn("line_id", F.monotonically_increasing_id())
    return secondary_sort(
        lines,
        dst,
        n=n,
        dedup=dedup,
        quarantine=quarantine,
        sources=(src,),
        tasks_per_output=tasks_per_output,
        on_error=on_error,
    )


# ------------------------------------------------------------------ weather


def weather_pairs(lines: DataFrame, line: str = "line") -> DataFrame:
    """``key`` = temperature, ``value`` = untouched line, for valid readings."""
    return filter_valid_readings(lines, line)


def weather_clean(
    lines: DataFrame,
    dst: str,
    quarantine: str | None = None,
    codec: str = "zlib",
    sources: tuple[str, ...] = (),
    on_error: str = "fail",
) -> None:
    """Write the valid readings as block-compressed SequenceFiles of
    (int temperature, text line); a map-only job, no shuffle.  Bad lines go
    to ``quarantine`` (Parquet) when given; else they stop the job, or are
    dropped with ``on_error='drop'``."""
    spark = lines.sparkSession
    _check_new(spark, dst, sources)
    if quarantine:
        _check_new(spark, quarantine, sources)
        quarantine_weather(lines).write.mode("error").parquet(quarantine)
    lines = only_good(lines, ~is_bad(F.col("line")), F.col("line"), "drop" if quarantine else on_error)
    sink_sequencefile(weather_pairs(lines), dst, codec=codec)


def job_weather_clean(
    spark: SparkSession, src: str, dst: str, quarantine: str | None = None, codec: str = "zlib", on_error: str = "fail"
) -> None:
    """Raw weather text under ``src`` to cleaned SequenceFiles under ``dst``."""
    lines = scan_text_lines(spark, src)
    weather_clean(lines, dst, quarantine=quarantine, codec=codec, sources=(src,), on_error=on_error)


def weather_sort(
    pairs: DataFrame,
    dst: str,
    n: int = 3,
    splits: list | None = None,
    codec: str = "zlib",
    sources: tuple[str, ...] = (),
    mode: str = "error",
) -> DataFrame:
    """Write (key, value) pairs as n block-compressed SequenceFiles that,
    read in name order, form one run ordered by key.

    Split points are sampled repeatably (md5 of the value) unless given.  The
    placed rows are stored once; the files are written from that copy, which is
    also returned, with ``file`` and the global ``pos`` of every row.  With
    ``mode='overwrite'`` the files replace those of ``dst``, which ``pairs`` may
    come from.
    """
    if mode == "error":
        _check_new(pairs.sparkSession, dst, sources)
    laid = sort_total_order(pairs, [F.asc("key"), F.asc("value")], F.col("key"), n=n, splits=splits, sample_id="value")
    sink_sequencefile(laid, dst, codec=codec, mode=mode, sources=sources)
    return laid


def job_weather_sort(
    spark: SparkSession, src: str, dst: str, n: int = 3, splits: list | None = None, codec: str = "zlib"
) -> DataFrame:
    """Cleaned SequenceFiles under ``src`` to n globally ordered ones under
    ``dst``.  The input passes through Python once; the copy used for
    sampling, counting and writing is materialized in the shared folder."""
    pairs = materialize(scan_sequencefile(spark, src))
    return weather_sort(pairs, dst, n=n, splits=splits, sources=(src,), codec=codec)


def weather_clean_sort(
    lines: DataFrame,
    dst: str,
    n: int = 3,
    quarantine: str | None = None,
    codec: str = "zlib",
    sources: tuple[str, ...] = (),
    on_error: str = "fail",
) -> DataFrame:
    """Raw weather lines straight to n globally ordered SequenceFiles, with
    no intermediate dataset: decode, filter and range-place in one plan."""
    spark = lines.sparkSession
    _check_new(spark, dst, sources)
    if quarantine:
        _check_new(spark, quarantine, sources)
        quarantine_weather(lines).write.mode("error").parquet(quarantine)
    lines = only_good(lines, ~is_bad(F.col("line")), F.col("line"), "drop" if quarantine else on_error)
    return weather_sort(weather_pairs(lines), dst, n=n, codec=codec)


def update_archive(
    lines: DataFrame, archive: str, n: int = 3, quarantine: str | None = None, codec: str = "zlib", on_error: str = "fail"
) -> DataFrame:
    """Merge newly delivered weather lines into an ordered archive of
    SequenceFiles, as written by :func:`weather_clean_sort`.

    Each valid reading enters the archive and replaces all archived readings of
    the same station and time (the exact characters); delivered readings do not
    replace each other, so a second run with the same lines changes nothing.
    The new files take the archive's place once all are written.  Bad lines go
    to ``quarantine`` when given, else see ``on_error``.  Returns the new
    records with ``file`` and ``pos``.
    """
    spark = lines.sparkSession
    if quarantine:
        _check_new(spark, quarantine, (archive,))
        quarantine_weather(lines).write.mode("error").parquet(quarantine)
    new = weather_pairs(only_good(lines, ~is_bad(F.col("line")), F.col("line"), "drop" if quarantine else on_error))
    reading = F.substring("value", 5, 23)
    replaced = new.select(reading.alias("reading")).distinct()
    kept = scan_sequencefile(spark, archive).join(replaced, reading == F.col("reading"), "left_anti")
    return weather_sort(materialize(kept.unionByName(new)), archive, n=n, codec=codec, mode="overwrite")


def indexed_archive(
    lines: DataFrame,
    dst: str,
    n: int = 100,
    quarantine: str | None = None,
    codec: str = "zlib",
    sources: tuple[str, ...] = (),
    on_error: str = "fail",
) -> DataFrame:
    """Sort the valid readings of weather lines into at most n SequenceFiles
    under ``dst/data`` and write an index of their temperatures to ``dst/index``.

    The index (Parquet: key, n_records, first_pos, file) comes from the exact
    number of readings at each temperature, of which there are at most 19,999.
    So no file holds more than an n-th of all readings and one temperature
    besides, whatever n.  Returns the index; see :func:`archived_readings`.
    """
    spark = lines.sparkSession
    _check_new(spark, dst, sources)
    if quarantine:
        _check_new(spark, quarantine, sources)
        quarantine_weather(lines).write.mode("error").parquet(quarantine)
    pairs = weather_pairs(only_good(lines, ~is_bad(F.col("line")), F.col("line"), "drop" if quarantine else on_error))
    keys = pairs.groupBy("key").agg(F.count("*").alias("n_records"))
    before = F.sum("n_records").over(Window.orderBy("key")) - F.col("n_records")
    keys = keys.select("key", "n_records", (before + 1).alias("first_pos"), F.sum("n_records").over(Window.partitionBy()).alias("m"))
    share = F.floor((F.col("first_pos") - 1) * n / F.col("m"))
    index = keys.select("key", "n_records", "first_pos", (F.dense_rank().over(Window.orderBy(share)) - 1).alias("file"))
    index = materialize(index)
    files = (index.agg(F.max("file")).first()[0] or 0) + 1
    laid = place(join_small(pairs, index.select("key", "file"), "key"), F.col("file"), files, [F.asc("key"), F.asc("value")])
    sink_sequencefile(laid, f"{dst}/data", codec=codec)
    index.write.mode("error").parquet(f"{dst}/index")
    return index


def archived_readings(spark: SparkSession, archive: str, temperature: int) -> DataFrame:
    """``key, value`` of the readings at one temperature; opens the one file that
    has them."""
    found = spark.read.parquet(f"{archive}/index").where(F.col("key") == temperature).first()
    files = data_files(spark, f"{archive}/data")
    return scan_sequencefile(spark, files[found["file"] if found else 0]).where(F.col("key") == temperature)
