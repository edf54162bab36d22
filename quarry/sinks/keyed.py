"""A keyed table kept as numbered Parquet versions.

Each merge writes a complete new version ``v=<n>`` next to the old ones and
commits it with Spark's ``_SUCCESS`` marker; readers take the newest
committed version.  A merge never reads and overwrites the same files, a
failed merge leaves the previous version current, and old versions stay for
the caller's retention policy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    jvm, hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    versions = committed_versions(spark, path)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{path}/v={versions[-1]:06d}")


def merge_into(
    spark: SparkSession,
    path: str,
    schema: str,
    updates: DataFrame,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> int:
    """Write ``merge(current, updates)`` as the next version; returns it."""
    versions = committed_versions(spark, path)
    current = read_current(spark, path, schema)
    nxt = (versions[-1] + 1) if versions else 1
    merge(current, updates).write.mode("overwrite").parquet(f"{path}/v={nxt:06d}")
    return nxt
