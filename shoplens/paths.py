"""Small file-system checks through Spark's Hadoop client, so they work on
any store the session can read (local disk, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the calling job created in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None where there is none."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: readers find the old text or the new one."""
    jvm = spark.sparkContext._jvm
    fs, part = _fs_path(spark, f"{path}-{uuid.uuid4().hex[:12]}")
    out = fs.create(part, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename(spark, part, jvm.org.apache.hadoop.fs.Path(path))


def rename(spark: SparkSession, source, target) -> None:
    """Move a file onto another, replacing it."""
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = jvm.org.apache.hadoop.fs.Options.Rename
    replace = spark.sparkContext._gateway.new_array(options, 1)
    replace[0] = options.OVERWRITE
    context.rename(source, target, replace)
