"""Small file-system helpers over the Hadoop FileSystem API, so that the same code works on a
local disk, HDFS or an object store. Only metadata files go through here; rows always move
through Spark readers and writers."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _resolve(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _resolve(spark, path)
    fs.mkdirs(p)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _resolve(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished file or folder to a path that doesn't exist yet."""
    fs, p = _resolve(spark, source)
    _, q = _resolve(spark, target)
    fs.mkdirs(q.getParent())
    if fs.exists(q) or not fs.rename(p, q):
        raise OSError(f"could not publish {target}")


def _versions(spark: SparkSession, folder: str, name: str) -> list[int]:
    found = (re.fullmatch(rf"{re.escape(name)}\.(\d+)\.json", n) for n in list_names(spark, folder))
    return sorted(int(m[1]) for m in found if m)


def publish(spark: SparkSession, folder: str, name: str, text: str, after: int = 0) -> None:
    """Make ``text`` the newest version of ``name`` in ``folder``, with a number above ``after``.

    Each version is a file of its own that appears under its number only when it is complete;
    earlier ones stay. A job stopped at any point so leaves the last version readable."""
    fs, _ = _resolve(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    side = f"{folder}/.{name}.{uuid.uuid4().hex}"
    out = fs.create(path(side), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename(spark, side, f"{folder}/{name}.{max([after, *_versions(spark, folder, name)]) + 1:08d}.json")


def newest_version(spark: SparkSession, folder: str, name: str) -> int:
    """The number of the newest version of ``name`` in ``folder``, 0 if there is none."""
    return max(_versions(spark, folder, name), default=0)


def newest(spark: SparkSession, folder: str, name: str) -> str | None:
    """The newest version of ``name`` in ``folder``, or None."""
    version = newest_version(spark, folder, name)
    return read_text(spark, f"{folder}/{name}.{version:08d}.json") if version else None


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _resolve(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _resolve(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the current run (never an input path)."""
    fs, p = _resolve(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
