"""File-system helpers over Hadoop's FileSystem, so they work on any cluster store."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_file_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Base names of the files in ``folder`` matching the glob ``pattern`` (metadata only)."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    statuses = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}"))
    if statuses is None:
        return []
    return sorted(s.getPath().getName() for s in statuses if s.isFile())


def list_partition_values(spark: SparkSession, folder: str, columns: list[str]) -> list[tuple[str, ...]]:
    """Values of the partition columns of every leaf folder ``c1=v1/c2=v2/...`` (metadata only).

    Folder names carry the values escaped as Spark writes them; they are
    unescaped here. The cost follows the number of partitions, not of rows.
    """
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    pattern = "/".join(f"{c}=*" for c in columns)
    statuses = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}"))
    if statuses is None:
        return []
    found = []
    for status in statuses:
        if not status.isDirectory():
            continue
        parts, path = [], status.getPath()
        for _ in columns:
            parts.append(unquote(path.getName().split("=", 1)[1]))
            path = path.getParent()
        found.append(tuple(reversed(parts)))
    return sorted(found)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that this package created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (progress records, commit markers).

    It is written under another name and renamed over the old file, so a crash leaves either the old
    text or the new one, never a part.
    """
    folder, name = path.rsplit("/", 1)
    fs, draft = _fs_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex[:8]}")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    sc = spark.sparkContext
    options = getattr(sc._jvm.org.apache.hadoop.fs, "Options$Rename")
    overwrite = sc._gateway.new_array(options, 1)
    overwrite[0] = options.OVERWRITE
    target = fs.makeQualified(sc._jvm.org.apache.hadoop.fs.Path(path))
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), sc._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(draft), target, overwrite)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file (without its line break), or None for an empty file.

    Only the start of the file is read, straight from the file system, so a
    header check costs one small read per file and no Spark job.
    """
    fs, hpath = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))
