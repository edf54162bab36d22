"""Streaming mention jobs over a feed of forum posts.

Each post counts the first time its ``post_id`` arrives, however late, and each
micro-batch is handed to ``foreachBatch``, where the batch extractor runs as
an ordinary Spark job.  Everything a batch writes is keyed by its batch id
and overwritten on replay, so a restarted query neither loses nor repeats
rows.  Write errors are not caught: they fail the batch.

* ``start_mention_log``: the append-only mention log ``post_id, position, game``.
* ``start_hourly_counts``: per-batch partial counts per (hour, game); the
  running result is their sum, so late posts still update their hour.
* ``start_top_mentions``: a Misra-Gries summary of at most ``capacity``
  counters, merged batch by batch; estimates overshoot the true count by at
  most ``N / (capacity + 1)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.matching import DictionaryExtractor
from quarry.plans import model as model_plans
from quarry.plans.mentions import mention_rows
from quarry.session import scratch_path
from quarry.sinks.streams import BatchWriter, first_arrivals, keyed_log_writer
from quarry.sources.streams import table_stream
from quarry.sources.tables import read_table
from quarry.streaming.runner import run_available, start


def posts_with_content(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("content").isNotNull() & (F.col("content") != ""))


def each_post_once(write: BatchWriter, checkpoint: str) -> BatchWriter:
    return first_arrivals(write, f"{checkpoint}-seen", "post_id", "created_at")


def start_mention_log(
    posts: DataFrame,
    extractor: DictionaryExtractor,
    log_path: str | None,
    checkpoint: str,
    sink: Callable[..., BatchWriter] | None = None,
    processing_time: str | None = "10 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Append each batch's mentions to the log under ``batch_id=<id>``, or to
    the writer that ``sink`` makes of the extraction."""

    def extract(batch: DataFrame) -> DataFrame:
        return mention_rows(batch, extractor).select("post_id", "position", "game")

    writer = sink(transform=extract) if sink else keyed_log_writer(log_path, extract)
    return start(
        posts_with_content(posts),
        checkpoint,
        writer=each_post_once(writer, checkpoint),
        processing_time=None if available_now else processing_time,
        available_now=available_now,
    )


def read_mention_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema("post_id string, position int, game string, batch_id bigint").parquet(log_path)


def stream_game_mentions_final(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "mention_log")
    extractor = DictionaryExtractor(read_table(spark, root, "game_aliases"))
    q = start_mention_log(table_stream(spark, root, "posts"), extractor, f"{base}/log", f"{base}/ckpt", available_now=True)
    run_available(q)
    return read_mention_log(spark, f"{base}/log").select("post_id", "position", "game")


def start_model_mention_log(
    posts: DataFrame,
    client_factory,
    log_path: str,
    checkpoint: str,
    processing_time: str | None = "10 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Model extraction per micro-batch: replies land in
    ``<log>/replies/batch_id=<id>`` before parsing, so a replayed batch reuses
    nothing half-done and a retried task cannot double-insert."""
    spark = posts.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return  # an empty batch makes no model call
        prompts = model_plans.mention_prompts(batch)
        replies = model_plans.call_model(prompts, client_factory)
        keyed_log_writer(f"{log_path}/replies")(replies, batch_id)
        stored = (
            spark.read.schema(model_plans.REPLY_SCHEMA + ", batch_id bigint")
            .parquet(f"{log_path}/replies")
            .filter(F.col("batch_id") == batch_id)
            .drop("batch_id")
        )
        keyed_log_writer(f"{log_path}/mentions")(model_plans.parse_replies(stored), batch_id)

    return start(
        posts_with_content(posts),
        checkpoint,
        writer=each_post_once(write, checkpoint),
        processing_time=None if available_now else processing_time,
        available_now=available_now,
    )


def stream_game_mentions_model_final(spark: SparkSession, root: str, client_factory) -> DataFrame:
    base = scratch_path(spark, "model_mention_log")
    q = start_model_mention_log(
        table_stream(spark, root, "posts"), client_factory, f"{base}/log", f"{base}/ckpt", available_now=True
    )
    run_available(q)
    return spark.read.schema(
        "post_id string, position int, game string, error string, batch_id bigint"
    ).parquet(f"{base}/log/mentions").drop("batch_id")


# --- hourly counts ------------------------------------------------------------

def hourly_partials(batch: DataFrame, extractor: DictionaryExtractor) -> DataFrame:
    m = mention_rows(batch, extractor, carry=("created_at",))
    return m.groupBy(F.window("created_at", "1 hour").alias("w"), "game").agg(
        F.count("*").alias("n_mentions"), F.count_distinct("post_id").alias("n_posts")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "game", "n_mentions", "n_posts")


def start_hourly_counts(
    posts: DataFrame,
    extractor: DictionaryExtractor,
    partials_path: str,
    checkpoint: str,
    processing_time: str | None = "10 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    writer = keyed_log_writer(partials_path, lambda batch: hourly_partials(batch, extractor))
    return start(
        posts_with_content(posts),
        checkpoint,
        writer=each_post_once(writer, checkpoint),
        processing_time=None if available_now else processing_time,
        available_now=available_now,
    )


def hourly_counts(spark: SparkSession, partials_path: str) -> DataFrame:
    """The running result: partial counts summed per (hour, game).  Each post
    is counted in one batch only, so distinct-post counts add up."""
    parts = spark.read.schema(
        "window_start timestamp, window_end timestamp, game string, n_mentions bigint, n_posts bigint, batch_id bigint"
    ).parquet(partials_path)
    return parts.groupBy("window_start", "window_end", "game").agg(
        F.sum("n_mentions").cast("bigint").alias("n_mentions"), F.sum("n_posts").cast("bigint").alias("n_posts")
    )


def mention_counts_per_hour_final(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "hourly_mentions")
    extractor = DictionaryExtractor(read_table(spark, root, "game_aliases"))
    q = start_hourly_counts(table_stream(spark, root, "posts"), extractor, f"{base}/partials", f"{base}/ckpt", available_now=True)
    run_available(q)
    return hourly_counts(spark, f"{base}/partials")


# --- small-memory top list ---------------------------------------------------

SUMMARY_SCHEMA = "game string, cnt bigint, delta bigint, total bigint"


def _committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a completed summary under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("batch_") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[len("batch_"):]))
    return sorted(ids)


def merge_summary(previous: DataFrame | None, counts: DataFrame, capacity: int) -> DataFrame:
    """Merge per-game counts into a Misra-Gries summary of ``capacity``
    counters.  The summary keeps ``delta``, the total decrement applied to
    every counter, and ``total``, the mentions seen, on a row with a null
    game; a counter is a lower bound and counter + delta an upper bound."""
    spark = counts.sparkSession
    if previous is None:
        previous = spark.createDataFrame([], SUMMARY_SCHEMA)
    meta = previous.filter(F.col("game").isNull()).agg(
        F.coalesce(F.max("delta"), F.lit(0)).alias("delta"), F.coalesce(F.max("total"), F.lit(0)).alias("total")
    ).first()
    batch_total = counts.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
    merged = (
        previous.filter(F.col("game").isNotNull()).select("game", "cnt")
        .unionByName(counts.select("game", "cnt"))
        .groupBy("game")
        .agg(F.sum("cnt").alias("cnt"))
    )
    # The (capacity + 1)-th largest counter is subtracted from all counters;
    # only the top capacity + 1 values are needed to find it.
    cut_rows = merged.orderBy(F.col("cnt").desc()).limit(capacity + 1).collect()
    cut = cut_rows[capacity]["cnt"] if len(cut_rows) > capacity else 0
    kept = merged.select("game", (F.col("cnt") - F.lit(cut)).alias("cnt")).filter(F.col("cnt") > 0)
    delta, total = meta["delta"] + cut, meta["total"] + batch_total
    meta_row = spark.createDataFrame([(None, None, delta, total)], SUMMARY_SCHEMA)
    return kept.select("game", "cnt", F.lit(delta).alias("delta"), F.lit(total).alias("total")).unionByName(meta_row)


def start_top_mentions(
    posts: DataFrame,
    extractor: DictionaryExtractor,
    summary_path: str,
    checkpoint: str,
    capacity: int = 1000,
    processing_time: str | None = "10 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the running summary as ``<summary>/batch_<id>``; a batch reads the
    newest summary of an earlier batch, so a replay recomputes the same one."""
    spark = posts.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return  # nothing to merge; the newest summary stays current
        earlier = [b for b in _committed_batches(spark, summary_path) if b < batch_id]
        previous = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{summary_path}/batch_{earlier[-1]}") if earlier else None
        # The batch's per-game counts are small and used by several steps of
        # the merge, so they are cached for the length of this batch only.
        counts = mention_rows(batch, extractor).groupBy("game").agg(F.count("*").alias("cnt")).cache()
        try:
            summary = merge_summary(previous, counts, capacity)
            summary.repartition(1).write.mode("overwrite").parquet(f"{summary_path}/batch_{batch_id}")
        finally:
            counts.unpersist()

    return start(
        posts_with_content(posts),
        checkpoint,
        writer=each_post_once(write, checkpoint),
        processing_time=None if available_now else processing_time,
        available_now=available_now,
    )


def top_from_summary(summary: DataFrame, k: int = 20, min_share: float = 0.005) -> DataFrame:
    """At most ``k`` games by estimate (counter + delta), listing only games
    whose lower bound reaches ``min_share`` of all mentions."""
    meta = summary.filter(F.col("game").isNull())
    delta = meta.agg(F.max("delta")).scalar()
    total = meta.agg(F.max("total")).scalar()
    games = summary.filter(F.col("game").isNotNull())
    listed = games.filter(F.col("cnt") >= total * F.lit(min_share)).select(
        "game", (F.col("cnt") + delta).cast("bigint").alias("n_mentions_est")
    )
    return listed.orderBy(F.col("n_mentions_est").desc(), F.col("game")).limit(k)


def approx_top_mentions_final(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "top_mentions")
    extractor = DictionaryExtractor(read_table(spark, root, "game_aliases"))
    q = start_top_mentions(table_stream(spark, root, "posts"), extractor, f"{base}/summary", f"{base}/ckpt", available_now=True)
    run_available(q)
    last = _committed_batches(spark, f"{base}/summary")
    if not last:
        return spark.createDataFrame([], "game string, n_mentions_est bigint")
    return top_from_summary(spark.read.schema(SUMMARY_SCHEMA).parquet(f"{base}/summary/batch_{last[-1]}"))
