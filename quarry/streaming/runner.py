"""Starting, running and stopping streaming queries.

Every query gets a checkpoint location, so a stopped or failed query resumes
from its last committed batch without losing or double-counting rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    df: DataFrame,
    checkpoint: str,
    *,
    writer: Callable[[DataFrame, int], None] | None = None,
    fmt: str | None = None,
    path: str | None = None,
    output_mode: str = "append",
    processing_time: str | None = None,
    available_now: bool = False,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``df`` into a ``foreachBatch`` writer or a file/memory sink.

    ``processing_time`` such as ``"10 seconds"`` fires on a timer;
    ``available_now`` processes what is there and stops.  ``fmt="console"``
    prints each micro-batch.

    ``state_partitions`` sets how many partitions the query's stateful
    operators use; it is read when a query first starts and then kept in its
    checkpoint.  The default is one per core of the cluster
    (``defaultParallelism``), not the batch shuffle setting.
    """
    spark = df.sparkSession
    if state_partitions is None:
        state_partitions = spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return _start(df, checkpoint, writer, fmt, path, output_mode, processing_time, available_now, name)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _start(df, checkpoint, writer, fmt, path, output_mode, processing_time, available_now, name) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    if writer is not None:
        w = w.foreachBatch(writer)
    elif fmt is not None:
        w = w.format(fmt)
        if path is not None:
            w = w.option("path", path)
    return w.start()


def run_for(query: StreamingQuery, seconds: float | None = None) -> None:
    """Run a query for ``seconds`` (or until it ends) and stop it."""
    try:
        if seconds is None:
            query.awaitTermination()
        else:
            query.awaitTermination(seconds)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_all(spark, queries: list[StreamingQuery], seconds: float | None = None) -> None:
    """Run several queries side by side for ``seconds`` (or until one ends),
    then stop them all; a failure in any of them is raised."""
    try:
        if seconds is None:
            spark.streams.awaitAnyTermination()
        else:
            spark.streams.awaitAnyTermination(seconds)
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
