"""Streams of user events and of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import events as plans
from quarry.plans.films import join_sessions, rating_sessions, single_sessions
from quarry.session import scratch_path
from quarry.sinks.streams import keyed_log_writer
from quarry.sources.streams import table_stream
from quarry.streaming.runner import run_available, start


def start_purchases_after_views(stream: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append each match of a purchase with an earlier view once to a Parquet table."""
    return start(plans.purchases_after_views(stream), checkpoint, fmt="parquet", path=out_dir, **trigger)


def purchases_after_views_final(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "purchases_after_views")
    query = start_purchases_after_views(table_stream(spark, root, "events"), f"{base}/out", f"{base}/checkpoint", available_now=True)
    run_available(query)
    columns = "user_id bigint, view_id bigint, view_ts timestamp, purchase_id bigint, purchase_ts timestamp"
    return spark.read.schema(columns).parquet(f"{base}/out")


def start_rating_sessions(stream: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Add the sittings within each batch of ratings to a Parquet log.

    A rating counts however late it comes, so no sitting is ever final.  They
    are joined when the log is read, and none is held in memory meanwhile.
    """
    partitions = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = keyed_log_writer(out_dir, lambda batch: join_sessions(single_sessions(batch)))
    return start(stream, checkpoint, writer=writer, state_partitions=partitions, **trigger)


def current_rating_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sittings by all ratings that ``start_rating_sessions`` has logged."""
    columns = "user_id bigint, session_start timestamp, session_end timestamp, n_ratings bigint, total_rating double, batch_id bigint"
    return rating_sessions(spark.read.schema(columns).parquet(out_dir))


def rating_sessions_final(spark: SparkSession, root: str) -> DataFrame:
    """The sittings in which users rate films, however late the ratings arrive."""
    base = scratch_path(spark, "rating_sessions")
    run_available(start_rating_sessions(table_stream(spark, root, "ratings"), f"{base}/out", f"{base}/checkpoint", available_now=True))
    return current_rating_sessions(spark, f"{base}/out")
