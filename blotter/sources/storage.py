"""Versioned Parquet tables on any Hadoop-compatible file system.

A versioned table is a folder of complete snapshots named v00000001,
v00000002, ...  A snapshot counts once Spark has committed it (its
_SUCCESS marker exists), so a write that dies part way is never read, and
readers always see one whole version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v"
COMMIT_MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    fs, hpath = _fs_and_path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted((int(n[1:]), f"{table_dir.rstrip('/')}/{n}") for n in names
                  if n.startswith(VERSION_PREFIX) and n[1:].isdigit())


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed snapshot, or None for a new table."""
    for _, path in reversed(_versions(spark, table_dir)):
        fs, marker = _fs_and_path(spark, f"{path}/{COMMIT_MARKER}")
        if fs.exists(marker):
            return path
    return None


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def next_version_path(spark: SparkSession, table_dir: str) -> str:
    versions = _versions(spark, table_dir)
    number = versions[-1][0] + 1 if versions else 1
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{number:08d}"


def read_latest(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame | None:
    path = latest_version(spark, table_dir)
    return None if path is None else spark.read.schema(schema).parquet(path)


def merge_into_versioned(spark: SparkSession, table_dir: str, updates: DataFrame,
                         key: str | list[str], schema: StructType) -> str:
    """Merge `updates` (one row per key) into the table by `key` and commit
    the result as a new snapshot; return its path.

    Rows whose key is in `updates` are replaced, new keys are inserted and
    no row is deleted, so merging the same updates twice changes nothing.
    Keys compare null-safely, so a null key is a key like any other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    current = read_latest(spark, table_dir, schema)
    if current is None:
        merged = updates.select(*schema.fieldNames())
    else:
        incoming = updates.select(*keys).alias("_incoming")
        same = reduce(lambda a, b: a & b,
                      [current[k].eqNullSafe(incoming[k]) for k in keys])
        kept = current.join(incoming, same, "left_anti")
        merged = kept.unionByName(updates.select(*schema.fieldNames()))
    target = next_version_path(spark, table_dir)
    merged.write.mode("errorifexists").parquet(target)
    return target
