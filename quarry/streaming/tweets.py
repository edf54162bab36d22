"""Streaming tweet jobs.

Each ``start_*`` function starts a checkpointed streaming query over a
stream of tweet rows and returns it; each ``*_final`` function runs the same
query over everything currently in a folder (``availableNow``) and returns
the final result as a DataFrame read back from the query's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import tweets as plans
from quarry.session import scratch_path
from quarry.sinks.streams import first_arrivals, keyed_log_writer, snapshot_writer
from quarry.sources.streams import table_stream
from quarry.sources.text import parse_tweet_lines
from quarry.streaming.runner import run_available, start


def tweet_rows_from_lines(lines: DataFrame) -> DataFrame:
    """Rows of a raw line feed: only lines whose first field is all digits."""
    return parse_tweet_lines(lines)


class SnapshotRun:
    """Complete-mode aggregate whose every batch rewrites ``batch_<id>``."""

    def __init__(self, out_dir: str, n_files: int | None = 1):
        self.out_dir = out_dir
        self.batches: list[int] = []
        self._write = snapshot_writer(out_dir, n_files=n_files)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self._write(df, batch_id)
        self.batches.append(batch_id)

    def latest(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out_dir}/batch_{max(self.batches)}")


def start_snapshots(
    result: DataFrame,
    out_dir: str,
    checkpoint: str,
    processing_time: str | None = None,
    available_now: bool = False,
    n_files: int | None = 1,
) -> tuple[StreamingQuery, SnapshotRun]:
    """Run a windowed aggregate in complete mode: a late row always updates
    its window, and each batch writes the whole result so far."""
    sink = SnapshotRun(out_dir, n_files)
    query = start(
        result,
        checkpoint,
        writer=sink,
        output_mode="complete",
        processing_time=processing_time,
        available_now=available_now,
    )
    return query, sink


def _final_snapshot(spark: SparkSession, result: DataFrame, name: str) -> DataFrame:
    base = scratch_path(spark, name)
    query, sink = start_snapshots(result, f"{base}/out", f"{base}/checkpoint", available_now=True)
    run_available(query)
    return sink.latest(spark)


def likes_per_minute_final(spark: SparkSession, root: str) -> DataFrame:
    """Tweets and likes per event-time minute over the whole feed."""
    stream = table_stream(spark, root, "tweets")
    return _final_snapshot(spark, plans.likes_per_window(stream, "60 seconds"), "likes_per_minute")


def sentiment_per_minute_final(spark: SparkSession, root: str) -> DataFrame:
    stream = table_stream(spark, root, "tweets")
    return _final_snapshot(spark, plans.sentiment_per_window(stream, "60 seconds"), "sentiment_per_minute")


def likes_per_sliding_window_final(spark: SparkSession, root: str) -> DataFrame:
    stream = table_stream(spark, root, "tweets")
    return _final_snapshot(spark, plans.likes_per_sliding_window(stream), "likes_per_sliding_window")


def start_watermarked(
    stream: DataFrame, out_dir: str, checkpoint: str, delay: str = "10 minutes", **trigger
) -> StreamingQuery:
    """Append each final window once to a Parquet table (exactly once via
    the file sink's own commit log)."""
    result = plans.likes_per_window_watermarked(stream, "60 seconds", delay)
    return start(result, checkpoint, fmt="parquet", path=out_dir, output_mode="append", **trigger)


def likes_per_window_watermarked_final(spark: SparkSession, root: str, delay: str = "10 minutes") -> DataFrame:
    base = scratch_path(spark, "likes_watermarked")
    query = start_watermarked(table_stream(spark, root, "tweets"), f"{base}/out", f"{base}/checkpoint", delay, available_now=True)
    run_available(query)
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, n_tweets bigint, total_likes bigint, avg_likes double"
    ).parquet(f"{base}/out")


def start_ingest(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, **trigger
) -> tuple[StreamingQuery, StreamingQuery]:
    """Land the feed: distinct tweets to ``<out>/tweets``, rows whose time does
    not parse to ``<out>/quarantine``.

    A tweet lands the first time its id arrives, however late.  Batches are
    keyed by their id and overwritten on replay, so each row lands exactly once.
    """
    typed = plans.typed_tweets(stream)
    good = typed.filter(F.col("created_ts").isNotNull()).select(*plans.TYPED_COLUMNS)
    land = first_arrivals(keyed_log_writer(f"{out_dir}/tweets"), f"{checkpoint_dir}/seen", "tweet_id", "created_ts")
    bad = typed.filter(F.col("created_ts").isNull()).select(*[c for c in stream.columns])
    q1 = start(good, f"{checkpoint_dir}/tweets", writer=land, **trigger)
    q2 = start(bad, f"{checkpoint_dir}/quarantine", fmt="parquet", path=f"{out_dir}/quarantine", **trigger)
    return q1, q2


def start_bursts(stream: DataFrame, out_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Watch the feed for surges.

    Each batch adds the hourly counts of its new tweets to ``<out>/hours`` and
    writes all surges as of then to ``<out>/bursts/batch_<id>``.  Late tweets
    change the counts of past hours, so they can start, change or undo a surge.
    """
    spark = stream.sparkSession
    count = first_arrivals(keyed_log_writer(f"{out_dir}/hours", plans.tweets_per_hour), f"{checkpoint_dir}/seen", "tweet_id", "ts")
    snapshot = snapshot_writer(f"{out_dir}/bursts")

    def write(batch: DataFrame, batch_id: int) -> None:
        count(batch, batch_id)
        snapshot(current_bursts(spark, out_dir), batch_id)

    return start(plans.timed(stream), f"{checkpoint_dir}/bursts", writer=write, **trigger)


def current_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The surges by all tweets that ``start_bursts`` has counted."""
    counted = spark.read.schema("hour_start timestamp, n_tweets bigint, batch_id bigint").parquet(f"{out_dir}/hours")
    return plans.bursts(counted.groupBy("hour_start").agg(F.sum("n_tweets").alias("n_tweets")))


def tweet_bursts_final(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "tweet_bursts")
    run_available(start_bursts(table_stream(spark, root, "tweets"), f"{base}/out", f"{base}/checkpoint", available_now=True))
    return current_bursts(spark, f"{base}/out")


def ingest_tweets_final(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "ingest_tweets")
    q1, q2 = start_ingest(table_stream(spark, root, "tweets"), f"{base}/out", f"{base}/checkpoint", available_now=True)
    run_available(q1)
    run_available(q2)
    landed = spark.read.schema(
        "tweet_id bigint, created_ts timestamp, likes bigint, source string, tweet string, sentiment string, batch_id bigint"
    ).parquet(f"{base}/out/tweets")
    return landed.drop("batch_id")
