"""Batch file sinks.  Each overwrites its output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _files(df: DataFrame, n_files: int | None) -> DataFrame:
    """Fix the file count only when asked, without narrowing the work before it."""
    return df.repartition(n_files) if n_files else df


def write_delimited(df: DataFrame, path: str, sep: str = ",", n_files: int | None = None, header: bool = False) -> None:
    """Comma-separated lines with real CSV quoting, no header by default."""
    _files(df, n_files).write.mode("overwrite").option("sep", sep).option("header", header).csv(path)


def write_lines(df: DataFrame, path: str, column: str = "line", n_files: int | None = None) -> None:
    """One text line per row from a single string column."""
    _files(df.select(column), n_files).write.mode("overwrite").text(path)


def write_tuple_lines(df: DataFrame, path: str, n_files: int | None = None) -> None:
    """Rows as tuple-shaped text lines: ``('a', 'b', ...)``."""
    quoted = [F.concat(F.lit("'"), F.col(c).cast("string"), F.lit("'")) for c in df.columns]
    line = F.concat(F.lit("("), F.concat_ws(", ", *quoted), F.lit(")")).alias("line")
    write_lines(df.select(line), path, n_files=n_files)


def write_json_lines(df: DataFrame, path: str, n_files: int | None = None) -> None:
    """One JSON record per line."""
    _files(df, n_files).write.mode("overwrite").json(path)


def write_table(df: DataFrame, path: str) -> None:
    """A Parquet table, overwriting."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, *columns: str) -> None:
    """A Parquet table partitioned by ``columns``.  Rows are dealt by these
    columns first, so each partition has few files; large ones are split."""
    df.hint("rebalance", *columns).write.mode("overwrite").partitionBy(*columns).parquet(path)


def preview(df: DataFrame, n: int = 20, truncate: bool | int = False) -> None:
    """Print the first ``n`` rows of a result on the console."""
    df.show(n, truncate=truncate)
