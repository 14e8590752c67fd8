"""File-system helpers that go through Hadoop's FileSystem API, so that the
same code works on local disks, HDFS and object stores."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, e.g. ``file:/data/x`` or ``hdfs://nn/x``."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.isFile(hpath))


def is_hidden(name: str) -> bool:
    """Names that Hadoop and Spark readers skip: ``_SUCCESS``, ``.crc`` files."""
    return name.startswith("_") or name.startswith(".")


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Visible files of a folder in name order (metadata only)."""
    fs, hpath = _fs_and_path(spark, folder)
    statuses = fs.listStatus(hpath)
    files = [s.getPath() for s in statuses if s.isFile() and not is_hidden(s.getPath().getName())]
    return [p.toString() for p in sorted(files, key=lambda p: p.getName())]


def check_destination(spark: SparkSession, dst: str, sources: list[str] | tuple[str, ...] = ()) -> None:
    """Refuse a destination that equals, lies inside or contains a source.

    Writing there would destroy the input (an overwrite replaces the whole
    destination) or feed the output back into a later read of the source.
    """
    target = qualified(spark, dst)
    for src in sources:
        origin = qualified(spark, src)
        if target == origin or target.startswith(origin + "/"):
            raise ValueError(f"destination {dst!r} equals or lies inside source {src!r}")
        if origin.startswith(target + "/"):
            raise ValueError(f"destination {dst!r} contains source {src!r}")


def check_mode(mode: str) -> str:
    if mode not in ("error", "errorifexists", "overwrite"):
        raise ValueError(f"unsupported save mode {mode!r}; use 'error' or 'overwrite'")
    return "error" if mode == "errorifexists" else mode


def put_in_place(spark: SparkSession, new: str, dst: str) -> str | None:
    """Give the finished folder ``new`` the name ``dst``.

    A folder that has the name already is moved aside, not deleted, and comes
    back if the new one can't take its place.  Returns where the old one is,
    or None if there was none.
    """
    fs, target = _fs_and_path(spark, dst.rstrip("/"))
    path = _jvm(spark).org.apache.hadoop.fs.Path
    aside = f"{dst.rstrip('/')}-replaced-{uuid.uuid4().hex}" if fs.exists(target) else None
    if aside and not fs.rename(target, path(aside)):
        raise OSError(f"cannot move {dst!r} aside")
    if not fs.rename(path(new), target):
        if aside:
            fs.rename(path(aside), target)
        raise OSError(f"cannot move {new!r} to {dst!r}")
    return aside
