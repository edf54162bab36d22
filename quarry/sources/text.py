"""Raw text inputs: exchange quote lines, tab-separated company lists, header
CSVs, multiline quoted CSV exports and JSON-lines chat records.

Each reader declares its schema; numeric fields are converted with
``try_cast`` so that a malformed value becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.predicates import has_field_count, is_numeric_id, project_fields
from quarry.sources import schemas


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of a text file or folder."""
    return spark.read.text(path)


def split_fields(value: Column, sep: str, n: int) -> list[Column]:
    """The first ``n`` fields of a delimited line, null past the end."""
    parts = F.split(value, sep)
    return [F.get(parts, i) for i in range(n)]


def typed_fields(lines: DataFrame, sep: str, schema: T.StructType) -> DataFrame:
    """Keep lines with exactly ``len(schema)`` fields and type them by position."""
    n = len(schema.fields)
    fields = split_fields(F.col("value"), sep, n)
    cols = []
    for field, raw in zip(schema.fields, fields):
        if isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
        else:
            cols.append(raw.try_cast(field.dataType).alias(field.name))
    return lines.filter(has_field_count("value", sep, n)).select(*cols)


def rejected_lines(lines: DataFrame, sep: str, n: int) -> DataFrame:
    """Lines that do not have exactly ``n`` fields, with a ``reason``."""
    return lines.where(~has_field_count("value", sep, n)).select("value", F.lit("field_count").alias("reason"))


def read_quote_lines(spark: SparkSession, path: str) -> DataFrame:
    """Exchange quote lines: nine unquoted comma fields per line."""
    return typed_fields(read_lines(spark, path), ",", schemas.QUOTES)


def read_company_lines(spark: SparkSession, path: str) -> DataFrame:
    """Company list: five tab-separated fields per line; other lines dropped."""
    return typed_fields(read_lines(spark, path), "\t", schemas.COMPANIES)


def read_header_csv(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ","
) -> DataFrame:
    """A CSV file with a header row, read with a declared schema.

    Times may be written as timestamps or as whole seconds since 1970.
    """
    times = [f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)]
    as_read = T.StructType([T.StructField(f.name, T.StringType() if f.name in times else f.dataType) for f in schema.fields])
    rows = spark.read.schema(as_read).option("header", True).option("sep", sep).option("mode", "PERMISSIVE").csv(path)
    seconds = {name: F.when(F.col(name).rlike(r"^-?[0-9]+\z"), F.timestamp_seconds(F.col(name).try_cast("bigint"))) for name in times}
    return rows.withColumns({name: F.coalesce(value, F.when(value.isNull(), F.col(name).try_cast("timestamp"))) for name, value in seconds.items()})


def read_multiline_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A quoted CSV export whose cells may hold newlines and doubled quotes.

    Such a file cannot be split between tasks, so land it as Parquet once and
    run the jobs on the Parquet copy.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_chat_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Chat training records, one JSON object per line."""
    return spark.read.schema(schemas.CHAT_EXAMPLES).json(path)


def parse_tweet_lines(lines: DataFrame) -> DataFrame:
    """Tweet feed lines: id, time and likes are the first three comma fields.

    The text after them may hold commas; lines whose first field is not all
    digits (continuation lines of multi-line tweets, headers) are dropped.
    """
    fields = project_fields(lines, "value", ",", [(0, "id"), (1, "created_at"), (2, "likes")])
    return (
        fields.filter(is_numeric_id("id"))
        .select(
            F.col("id").try_cast("bigint").alias("tweet_id"),
            "created_at",
            F.col("likes").try_cast("bigint").alias("likes"),
        )
    )


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """Post feed lines ``id,content``; the content keeps every later comma."""
    parts = F.split(F.col("value"), ",", 2)
    return lines.select(F.get(parts, 0).alias("post_id"), F.get(parts, 1).alias("content"))
