"""Small text files and folder listings on whatever storage Spark uses (local, HDFS, object stores)."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def exists(spark: SparkSession, path: str) -> bool:
    fs, located = _locate(spark, path)
    return fs.exists(located)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what a folder holds, sorted; none if there is no folder."""
    fs, located = _locate(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(located)) if fs.exists(located) else []


def below(spark: SparkSession, folder: str, ending: str) -> list[str]:
    """Paths of all files under a folder whose names end so."""
    fs, located = _locate(spark, folder)
    found, listed = [], fs.listFiles(located, True) if fs.exists(located) else None
    while listed and listed.hasNext():
        path = listed.next().getPath()
        if path.getName().endswith(ending):
            found.append(path.toString())
    return found


def plain(path: str) -> str:
    """A path without its ``file:`` prefix, which some listings leave out."""
    return re.sub("^file:/+", "/", path)


def read_text(spark: SparkSession, path: str) -> str:
    """The file's text; empty if there is none."""
    fs, located = _locate(spark, path)
    if not fs.exists(located):
        return ""
    stream = fs.open(located)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Writes a file at once. Without ``replace``, an existing file is an error."""
    fs, located = _locate(spark, path)
    stream = fs.create(located, replace)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Changes when any of the files or folders is replaced, grows or shrinks."""
    seen = hashlib.sha256()
    for path in sorted(paths):
        fs, located = _locate(spark, path)
        content, status = fs.getContentSummary(located), fs.getFileStatus(located)
        seen.update(f"{path} {content.getFileCount()} {content.getLength()} {status.getModificationTime()}\n".encode())
    return seen.hexdigest()
