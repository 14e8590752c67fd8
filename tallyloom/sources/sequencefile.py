"""Hadoop SequenceFiles of (key, value) records.

Spark has no DataFrame source for SequenceFiles, so this is the one place
where rows cross into Python RDDs: each record is converted to and from
Hadoop Writables by PySpark's converters.  Prefer Parquet between steps of
your own; use these functions at the boundary with Hadoop tools.

Writing uses block compression with the chosen codec.  Reading takes the key
and value types from the file header.
"""

from __future__ import annotations

import pickle
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import RDD
from pyspark.serializers import AutoBatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.sources.paths import check_destination, check_mode, data_files, exists, is_file, put_in_place
from tallyloom.sources.text import write_lines

# Compression codecs by short name; zlib is Hadoop's default codec.
CODECS = {
    "zlib": "org.apache.hadoop.io.compress.DefaultCodec",
    "default": "org.apache.hadoop.io.compress.DefaultCodec",
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
}

# Writable classes for the Spark types a record field may have.
WRITABLE_FOR_TYPE = {
    T.IntegerType(): "org.apache.hadoop.io.IntWritable",
    T.LongType(): "org.apache.hadoop.io.LongWritable",
    T.StringType(): "org.apache.hadoop.io.Text",
    T.BooleanType(): "org.apache.hadoop.io.BooleanWritable",
    T.DoubleType(): "org.apache.hadoop.io.DoubleWritable",
}
TYPE_FOR_WRITABLE = {cls: typ for typ, cls in WRITABLE_FOR_TYPE.items()}

OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
INPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"


class RecordSerializer(CPickleSerializer):
    """Pickles (key, value) records so that 64-bit columns stay 64-bit.

    Python's pickle writes any number that fits into 32 bits as one of 32 bits,
    and the JVM would then make an IntWritable of it.
    """

    def __init__(self, *wide: bool) -> None:
        self.wide = wide

    def __eq__(self, other: object) -> bool:  # so that Spark doesn't pickle the records anew
        return isinstance(other, CPickleSerializer)

    def dumps(self, records: list[tuple]) -> bytes:
        # The opcodes of a list of pairs, a 64-bit number as LONG1.
        whole = lambda x: b"\x8a\x08" + x.to_bytes(8, "little", signed=True)
        part = lambda x, wide: whole(x) if wide and x is not None else pickle.dumps(x, 2)[2:-1]
        pairs = (part(key, self.wide[0]) + part(value, self.wide[1]) + b"\x86" for key, value in records)
        return b"\x80\x02](" + b"".join(pairs) + b"e."


def sink_sequencefile(
    df: DataFrame,
    path: str,
    key: str = "key",
    value: str = "value",
    codec: str = "zlib",
    mode: str = "error",
    sources: tuple[str, ...] = (),
) -> None:
    """Write block-compressed SequenceFiles, one part file per partition in
    partition order, so sorted partitions give sorted files.  With the codec
    ``'none'`` they are not compressed.

    An existing destination is refused, or with ``mode='overwrite'`` replaced
    once all new files are written; the old folder then stays beside it under
    the name ``<path>-replaced-<id>``.  A run that fails changes nothing, so
    ``df`` may be read from ``path`` itself.
    """
    mode = check_mode(mode)
    spark = df.sparkSession
    check_destination(spark, path, sources)
    if mode == "error" and exists(spark, path):
        raise FileExistsError(f"destination {path!r} already exists")
    fields = {f.name: f.dataType for f in df.schema.fields}
    key_class = WRITABLE_FOR_TYPE[fields[key]]
    value_class = WRITABLE_FOR_TYPE[fields[value]]
    conf = {"mapreduce.output.fileoutputformat.compress": "false"}
    if codec != "none":
        conf = {
            "mapreduce.output.fileoutputformat.compress": "true",
            "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
            "mapreduce.output.fileoutputformat.compress.codec": CODECS[codec],
        }
    rdd = df.select(key, value).rdd.map(tuple)
    wide = [fields[name] == T.LongType() for name in (key, value)]
    if any(wide):
        rdd._jrdd_deserializer = AutoBatchedSerializer(RecordSerializer(*wide))
    target = path if mode == "error" else f"{path.rstrip('/')}-new-{uuid.uuid4().hex}"
    rdd.saveAsNewAPIHadoopFile(target, OUTPUT_FORMAT, key_class, value_class, conf=conf)
    if target != path:
        put_in_place(spark, target, path)


def sequencefile_header(spark: SparkSession, file: str) -> dict:
    """Key and value classes, compression flags and codec of one file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(file)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.io.SequenceFile.Reader.Option, 1)
    options[0] = jvm.org.apache.hadoop.io.SequenceFile.Reader.file(hpath)
    reader = jvm.org.apache.hadoop.io.SequenceFile.Reader(conf, options)
    try:
        codec = reader.getCompressionCodec()
        return {
            "key_class": reader.getKeyClassName(),
            "value_class": reader.getValueClassName(),
            "compressed": bool(reader.isCompressed()),
            "block_compressed": bool(reader.isBlockCompressed()),
            "codec": codec.getClass().getName() if codec is not None else None,
        }
    finally:
        reader.close()


def files_by_type(spark: SparkSession, files: Sequence[str]) -> dict[tuple[str, str], list[str]]:
    """The files for each pair of key and value classes, as their headers say.

    Only headers are read, several at a time."""
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: sequencefile_header(spark, file), files))
    found: dict[tuple[str, str], list[str]] = {}
    for file, header in zip(files, headers, strict=True):
        found.setdefault((header["key_class"], header["value_class"]), []).append(file)
    return found


def _read_records(spark: SparkSession, files: Sequence[str], classes: tuple[str, str], whole_files: bool = False) -> RDD:
    """Records of files of the same types, whatever signs their names have."""
    exact = [re.sub(r"([\\*?\[\]{}])", r"\\\1", file) for file in files]
    conf = {
        "mapreduce.input.fileinputformat.inputdir": ",".join(re.sub(r"([\\,])", r"\\\1", file) for file in exact),
        "mapreduce.input.fileinputformat.split.minsize": str(2**63 - 1 if whole_files else 1),
    }
    return spark.sparkContext.newAPIHadoopRDD(INPUT_FORMAT, *classes, conf=conf)


def _types(classes: tuple[str, str]) -> list[T.StructField]:
    return [T.StructField(name, TYPE_FOR_WRITABLE[cls]) for name, cls in zip(("key", "value"), classes, strict=True)]


def scan_sequencefile(
    spark: SparkSession, path: str, with_file: bool = False, schema: str | None = None
) -> DataFrame:
    """Read every visible SequenceFile of a folder (or one file) as
    ``key, value`` with the types that the headers name.

    Files of different types are refused with the names of two of them; see
    :func:`scan_mixed_sequencefiles`.  Large files are read by several tasks.
    With ``with_file=True`` they are
    not split and are read in name order, so partition i holds file i in its
    stored record order, and ``file`` is that number.  ``schema`` (e.g. ``"key BIGINT, value STRING"``)
    casts the two columns to other types after reading.
    """
    override = schema
    files = [path] if is_file(spark, path) else data_files(spark, path)
    kinds = files_by_type(spark, files)
    if len(kinds) > 1:
        (one, (first, *_)), (other, (second, *_)) = list(kinds.items())[:2]
        raise ValueError(f"files of different types: {first!r} has {one}, {second!r} has {other}")
    classes = next(iter(kinds), (WRITABLE_FOR_TYPE[T.IntegerType()], WRITABLE_FOR_TYPE[T.StringType()]))
    schema = T.StructType([*([T.StructField("file", T.IntegerType())] if with_file else []), *_types(classes)])
    if not files:
        empty = spark.createDataFrame([], schema)
        return _cast_to(empty, override) if override else empty
    rdd = _read_records(spark, files, classes, whole_files=with_file)
    if with_file:
        rdd = rdd.mapPartitionsWithIndex(lambda i, rows: ((i, k, v) for k, v in rows))
    # The header fixed the types, so per-row verification would only cost time.
    df = spark.createDataFrame(rdd, schema, verifySchema=False)
    return _cast_to(df, override) if override else df


def scan_mixed_sequencefiles(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder whose SequenceFiles have different types as one table.

    Each file is read with the types of its own header.  Keys and values come
    as text, beside the names of their types: ``key_type, value_type, key, value``.
    """
    out = spark.createDataFrame([], "key_type string, value_type string, key string, value string")
    for classes, files in files_by_type(spark, data_files(spark, path)).items():
        fields = _types(classes)
        rows = spark.createDataFrame(_read_records(spark, files, classes), T.StructType(fields), verifySchema=False)
        names = [F.lit(f.dataType.simpleString()).alias(f"{f.name}_type") for f in fields]
        out = out.union(rows.select(*names, F.col("key").cast("string"), F.col("value").cast("string")))
    return out


def changed_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """``key, value, n_old, n_new`` of each record that two datasets hold in
    different numbers; 0 where one has none.  Order and files don't matter."""
    sides = old.select("key", "value", F.lit(1).alias("o"), F.lit(0).alias("n")).union(new.select("key", "value", F.lit(0), F.lit(1)))
    counts = sides.groupBy("key", "value").agg(F.sum("o").alias("n_old"), F.sum("n").alias("n_new"))
    return counts.where("n_old != n_new")


def scan_ordered_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """``file, key, value`` and ``pos``, each record's 1-based place when the
    files are read in name order."""
    rows = scan_sequencefile(spark, path, with_file=True).withColumn("at", F.monotonically_increasing_id())
    sizes = rows.groupBy("file").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    earlier = F.sum("n").over(Window.orderBy("file")) - F.col("n")
    starts = sizes.select("file", (earlier - F.col("first") + 1).alias("shift"))
    return rows.join(F.broadcast(starts), "file").select("file", "key", "value", (F.col("at") + F.col("shift")).alias("pos"))


def _cast_to(df: DataFrame, ddl: str) -> DataFrame:
    wanted = T.StructType.fromDDL(ddl)
    return df.select(
        *[c for c in df.columns if c == "file"],
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted.fields],
    )


def export_sequencefile_text(spark: SparkSession, src: str, dst: str, mode: str = "error") -> DataFrame:
    """Turn SequenceFiles into readable ``key<TAB>value`` text.

    Each input file becomes one text file with its records in stored order.
    Returns the exported lines with the number of the file they came from.
    """
    records = scan_sequencefile(spark, src, with_file=True)
    lines = records.select(
        "file", F.concat(F.col("key").cast("string"), F.lit("\t"), F.col("value").cast("string")).alias("line")
    )
    write_lines(lines, dst, "line", mode=mode, sources=(src,))
    return lines
