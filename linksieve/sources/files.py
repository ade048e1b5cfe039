"""File utilities built on the Hadoop FileSystem API, so they work with any URI scheme Spark can read."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linksieve.errors import InputError


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = hadoop_path(spark, location)
    return fs.exists(path)


def require_exists(spark: SparkSession, location: str) -> None:
    """Raise :class:`InputError` if the file or folder does not exist."""
    if not exists(spark, location):
        raise InputError(f"Input not found: {location}")


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    fs, path = hadoop_path(spark, location)
    fs.createNewFile(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, fetched from the JVM in one batch; empty if it does not exist."""
    fs, path = hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\0")
    )
    return [
        location.rpartition("/")[2] for location in joined_paths.split("\0") if location
    ]


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, path = hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def read_last_bytes(spark: SparkSession, location: str, num_bytes: int) -> bytes:
    """Read the last ``num_bytes`` bytes of a file, or the whole file if it is shorter."""
    fs, path = hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        stream.seek(max(fs.getFileStatus(path).getLen() - num_bytes, 0))
        return bytes(stream.readNBytes(num_bytes))


def top_level_entry_name(spark: SparkSession, folder: str, file_path: Column) -> Column:
    """Extract the first path component below ``folder`` from a fully qualified file path."""
    fs, path = hadoop_path(spark, folder)
    prefix = fs.makeQualified(path).toString().rstrip("/")
    return F.substring_index(F.substr(file_path, F.lit(len(prefix) + 2)), "/", 1)


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def stem(location: str) -> str:
    """Return the last path component without its ``.csv`` or ``.parquet`` extension."""
    return (
        location.rstrip("/")
        .rpartition("/")[2]
        .removesuffix(".csv")
        .removesuffix(".parquet")
    )


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
