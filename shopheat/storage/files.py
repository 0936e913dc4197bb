"""Hadoop FileSystem helpers for small files on HDFS, object stores or local disk."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class Size(NamedTuple):
    files: int
    bytes: int


def join(*segments: str) -> str:
    """Join path segments, skipping empty ones."""
    return "/".join(filter(None, segments))


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths matching a glob pattern."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def size(spark: SparkSession, pattern: str) -> Size:
    """Return the count and total size in bytes of the files matching a glob pattern."""
    file_sizes = [status.getLen() for status in _glob_status(spark, pattern)]
    return Size(len(file_sizes), sum(file_sizes))


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, overwriting any existing file. Atomic where supported."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.exists(target_path) and fs.rename(source_path, target_path):
        return
    # FileContext is the only Hadoop API that can rename with overwrite on every file system.
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(source_path, target_path, options)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text to a hidden temp file, then rename it so readers never see a partial write."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.draft"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_or_create(spark: SparkSession, path: str, text: str) -> str:
    """Return a file's contents, creating it with `text` if it does not exist."""
    if exists(spark, path):
        return read_text(spark, path)
    write_text(spark, path, text)
    return text
