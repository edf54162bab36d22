"""Intermediate tables in the shared folder, and row numbers within keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared folder and go on from the files.

    Later steps, and tasks repeated after an executor is lost, read the files
    instead of computing the result again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, key: str, order: list[str], number: str, parts: int = 256) -> DataFrame:
    """Add `number`: 0, 1, 2, ... without gaps within each `key`.

    Rows of a key are spread over `parts` sorted runs, which are numbered one
    after the other, so that no task holds a frequent key alone.
    """
    run = df.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = run.groupBy(key, "_run").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(key).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(key, "_run", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(key, "_run").orderBy(*order))
    return (
        run.withColumn("_within", within)
        .join(sizes, [key, "_run"])
        .withColumn(number, F.col("_before") + F.col("_within") - 1)
        .drop("_run", "_within", "_before")
    )


def utf8_size(text: Column) -> Column:
    """Bytes of a text in UTF-8; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def without(df: DataFrame, keys: DataFrame, key: str, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Rows of `df` whose `key` is not among `keys`.

    Up to `broadcast_rows` keys are sent to every task, which leaves the rows
    where they are; more are joined by a shuffle.
    """
    keys = stored(keys.select(key), "keys")
    return df.join(F.broadcast(keys) if keys.count() <= broadcast_rows else keys, key, "left_anti")
