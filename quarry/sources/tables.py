"""Parquet tables, one ``<name>.parquet`` per dataset under a root folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str | Callable[[str], DataFrame], name: str) -> DataFrame:
    """Read a dataset with its declared schema, so column pruning and filter
    pushdown reach the Parquet scan and no footer sampling is needed.

    ``root`` may also be a function that gives the dataset of a name.
    """
    if callable(root):
        return root(name)
    schema = schemas.BY_NAME.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
