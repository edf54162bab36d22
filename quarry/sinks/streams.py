"""Micro-batch writers for ``foreachBatch``.

Structured Streaming may hand the same batch id to the writer again after a
failure, so every writer here is idempotent per batch id.  Errors are not
caught: a failed write fails the batch and the query, which then restarts
from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BatchWriter = Callable[[DataFrame, int], None]


def snapshot_writer(base_path: str, fmt: str = "parquet", n_files: int | None = 1) -> BatchWriter:
    """Write each micro-batch's whole DataFrame to ``<base>/batch_<id>``,
    overwriting, e.g. the full result so far of a complete-mode aggregate."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = df.repartition(n_files) if n_files else df
        writer = out.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", False)
        writer.save(f"{base_path}/batch_{batch_id}")

    return write


def keyed_log_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchWriter:
    """Append a batch's rows to a Parquet log partitioned by ``batch_id``.

    The batch's partition is overwritten, so a replayed batch replaces its own
    rows; other batches are untouched.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform else df
        (
            out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def first_arrivals(write: BatchWriter, seen_path: str, key: str, time: str) -> BatchWriter:
    """Hand on each row the first time its ``key`` arrives, however late.

    Copies of a row share its ``time``, so a batch is compared only with the
    keys that earlier batches stored for the days it holds itself.  Keys are
    stored by day and batch id; a replayed batch ignores and rewrites its own.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates([key]).withColumn("_day", F.coalesce(F.to_date(time), F.lit("1970-01-01").cast("date"))).persist()
        try:
            days = [r["_day"] for r in rows.select("_day").distinct().collect()]
            kind = batch.schema[key].dataType.simpleString()
            keys = rows.select(key, "_day", F.lit(batch_id).cast("bigint").alias("_batch"))
            keys.limit(0).write.mode("append").partitionBy("_day", "_batch").parquet(seen_path)
            seen = spark.read.schema(f"{key} {kind}, _day date, _batch bigint").parquet(seen_path)
            earlier = seen.where(F.col("_day").isin(days) & (F.col("_batch") < batch_id)) if days else seen.limit(0)
            write(rows.join(earlier.select(key), key, "left_anti").select(*batch.columns), batch_id)
            keys.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_day", "_batch").parquet(seen_path)
        finally:
            rows.unpersist()

    return run


def jdbc_batch_writer(
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> BatchWriter:
    """Append a batch's rows to a database table with a ``batch_id`` column.

    Before appending, the rows a previous attempt of the same batch left are
    deleted with one statement, so a replay replaces them.  The endpoint and
    credentials come from the caller.
    """
    props = dict(properties or {})

    def write(df: DataFrame, batch_id: int) -> None:
        out = (transform(df) if transform else df).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        _delete_batch(df.sparkSession, url, table, props, batch_id)
        out.write.mode("append").jdbc(url, table, properties=props)

    return write


def _delete_batch(spark, url: str, table: str, props: dict[str, str], batch_id: int) -> None:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for key, value in props.items():
        if key != "driver":
            jprops.setProperty(key, value)
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        meta = conn.getMetaData()
        found = meta.getTables(None, None, table.upper(), None).next() or meta.getTables(None, None, table, None).next()
        if found:
            # The writer creates quoted column names, so quote the same way.
            q = meta.getIdentifierQuoteString().strip()
            stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {q}batch_id{q} = ?")
            stmt.setLong(1, batch_id)
            stmt.executeUpdate()
            stmt.close()
    finally:
        conn.close()
