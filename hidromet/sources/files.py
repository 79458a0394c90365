"""File-system steps of publishing, through Hadoop's FileSystem API.

These work on any file system the cluster mounts (HDFS, object stores, local
disk), because they go through the same client Spark itself writes with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of files under ``path`` and a hash of their paths, sizes and times; no content is read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return tuple(found.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))).first())


def create(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file, failing if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text, "utf-8"))
    out.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging or a failed build)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
