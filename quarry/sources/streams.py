"""Streaming sources.  A folder of Parquet files is a replayable source, so a
query restarted from its checkpoint resumes without loss; a socket is not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import schemas


def table_stream(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of dataset ``name`` under ``root`` as they arrive.

    ``<name>.parquet`` and ``<name>-*.parquet`` may be files or folders of
    part files; new ones are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schemas.BY_NAME[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}{{,-*}}.parquet")


def line_stream(spark: SparkSession, fmt: str = "text", path: str | None = None, **options) -> DataFrame:
    """A stream of text lines in a ``value`` column.

    ``fmt="text"`` watches a folder; ``fmt="socket"`` with ``host`` and
    ``port`` options reads a line server (not replayable on restart).
    """
    reader = spark.readStream.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path) if path else reader.load()
