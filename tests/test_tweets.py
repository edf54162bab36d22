"""Tweet feed jobs, batch and streaming, checked against DuckDB SQL, the
batch form of each stream, and the error bounds of approximate results."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry import queries
from quarry.plans import sentiment, tweets
from quarry.sources import schemas
from quarry.sources.streams import table_stream
from quarry.streaming import tweets as stream_tweets
from quarry.streaming.runner import run_available
from tests.oracle import assert_matches_sql, duck, rows_of

CASES = [
    ("likes_per_minute_stream", tweets.LIKES_PER_MINUTE_SQL),
    ("sentiment_per_minute", tweets.SENTIMENT_PER_MINUTE_SQL),
    ("likes_per_sliding_window", tweets.LIKES_PER_SLIDING_WINDOW_SQL),
    ("ingest_tweets_stream", tweets.INGEST_TWEETS_SQL),
    ("tweets_per_source", tweets.TWEETS_PER_SOURCE_SQL),
    ("hashtag_counts_per_hour", tweets.HASHTAG_COUNTS_PER_HOUR_SQL),
    ("top_hashtags", tweets.TOP_HASHTAGS_SQL),
    ("tweet_bursts_stream", tweets.TWEET_BURSTS_SQL),
    ("tweets_in_bursts", tweets.TWEETS_IN_BURSTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(queries, name)(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf", "odd", "sf_large"])
def test_approx_distinct_tweets_within_error(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.hour_start: r for r in queries.approx_distinct_tweets_per_hour(spark, root).collect()}
    exact = duck(root).sql(
        "SELECT date_trunc('hour', ts)::TIMESTAMP, COUNT(*), COUNT(DISTINCT tweet_id) FROM "
        "(SELECT *, try_strptime(created_at, '%Y-%m-%d %H:%M:%S%z') AS ts FROM tweets) WHERE ts IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for hour, n, d in exact:
        assert got[hour].n_rows == n
        assert abs(got[hour].n_tweets - d) <= 0.02 * d


def test_classifier_accuracy_on_held_out(spark, sf):
    rows = queries.tweet_sentiment_classifier(spark, sf)
    truth = spark.read.parquet(f"{sf}/tweets.parquet").select("tweet_id", "sentiment").distinct()
    scored = rows.join(truth, "tweet_id")
    n = scored.count()
    assert n == rows.count() == truth.filter(F.col("tweet_id") % 5 == 0).count()
    acc = scored.filter(F.col("predicted") == F.col("sentiment")).count() / n
    assert acc >= 0.6, acc


def test_saved_model_scores_new_rows(spark, sf, tmp_out):
    rows = sentiment.distinct_tweets(spark.read.parquet(f"{sf}/tweets.parquet"))
    model = sentiment.fit_sentiment_model(sentiment.training(rows))
    path = os.path.join(tmp_out, "model")
    sentiment.save_model(model, path)
    # made-up tweets for the test
    fresh = spark.createDataFrame([(1, "best match ever #win"), (2, None)], "tweet_id bigint, tweet string")
    out = sentiment.predict(sentiment.load_model(path), fresh).collect()
    assert len(out) == 2 and all(r.predicted in tweets.SENTIMENTS for r in out)


def test_stream_restart_resumes_without_double_counting(spark, sf):
    """Feed the table as two files, stop after the first, restart from the
    checkpoint, and compare with the batch result."""
    import pyarrow.parquet as pq

    src = tempfile.mkdtemp(prefix="quarry-feed-")
    table = pq.read_table(f"{sf}/tweets.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{src}/tweets-0.parquet")
    base = tempfile.mkdtemp(prefix="quarry-run-")
    result = tweets.likes_per_window(table_stream(spark, src, "tweets", max_files_per_trigger=1))
    q, sink = stream_tweets.start_snapshots(result, f"{base}/out", f"{base}/ckpt", available_now=True)
    run_available(q)
    pq.write_table(table.slice(half), f"{src}/tweets-1.parquet")
    result = tweets.likes_per_window(table_stream(spark, src, "tweets", max_files_per_trigger=1))
    q, sink2 = stream_tweets.start_snapshots(result, f"{base}/out", f"{base}/ckpt", available_now=True)
    run_available(q)
    assert sink2.batches and min(sink2.batches) > max(sink.batches)
    got = sorted(rows_of(sink2.latest(spark)), key=str)
    batch = sorted(rows_of(tweets.likes_per_window(spark.read.parquet(f"{sf}/tweets.parquet"))), key=str)
    assert got == batch


def test_raw_line_feed_keeps_numeric_ids(spark):
    # made-up feed lines for the test, including a continuation line
    lines = spark.createDataFrame(
        [("1,2024-01-01 00:00:00+00:00,4,web,\"hello, world\",neutral",), ("second line\",positive",),
         ("3,2024-01-01 00:01:00+00:00,oops,web,x,neutral",)],
        "value string",
    )
    rows = stream_tweets.tweet_rows_from_lines(lines).collect()
    assert [(r.tweet_id, r.likes) for r in rows] == [(1, 4), (3, None)]


def test_watermarked_windows_are_final_and_once(spark, sf):
    """Each emitted window equals its batch value and appears once; windows
    still inside the watermark delay of the newest tweet may be missing."""
    got = [tuple(r) for r in queries.likes_per_window_watermarked(spark, sf).collect()]
    assert len(got) == len({r[0] for r in got})
    batch = {r[0]: tuple(r) for r in tweets.likes_per_window(spark.read.parquet(f"{sf}/tweets.parquet")).collect()}
    for row in got:
        exp = batch[row[0]]
        assert row[:4] == exp[:4] and (row[4] is None) == (exp[4] is None)


def test_watermark_drops_rows_later_than_the_delay(spark):
    """Across two micro-batches a row older than the watermark is dropped and
    its window is not re-emitted."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    src = tempfile.mkdtemp(prefix="quarry-feed-")
    base = tempfile.mkdtemp(prefix="quarry-run-")
    # made-up tweets for the test: an on-time minute, then a jump of an hour,
    # then a row for the first minute that arrives far too late
    def put(i, rows):
        cols = list(zip(*rows))
        table = pa.table({
            "tweet_id": pa.array(cols[0], pa.int64()), "created_at": pa.array(cols[1]),
            "likes": pa.array(cols[2], pa.int64()), "source": pa.array(["web"] * len(rows)),
            "tweet": pa.array(["x"] * len(rows)), "sentiment": pa.array(["neutral"] * len(rows)),
        })
        pq.write_table(table, f"{src}/tweets-{i}.parquet")

    feed = [
        [(1, "2024-01-01 00:00:10+00:00", 1), (2, "2024-01-01 00:00:20+00:00", 2)],
        [(3, "2024-01-01 01:00:00+00:00", 5)],
        [(4, "2024-01-01 00:00:30+00:00", 100), (5, "2024-01-01 02:00:00+00:00", 1)],
    ]
    for i, rows in enumerate(feed):
        put(i, rows)
        q = stream_tweets.start_watermarked(
            table_stream(spark, src, "tweets"), f"{base}/out", f"{base}/ckpt", "10 minutes", available_now=True
        )
        run_available(q)
    rows = {str(r.window_start): (r.n_tweets, r.total_likes) for r in spark.read.parquet(f"{base}/out").collect()}
    assert rows["2024-01-01 00:00:00"] == (2, 3)


def test_late_tweets_undo_a_burst_and_a_restart_goes_on(spark, tmp_path):
    # made-up tweets for the test: two an hour, then a surge; later files bring copies and late tweets
    feed, out, day = str(tmp_path / "feed"), str(tmp_path / "out"), pd.Timestamp("2022-11-20", tz="UTC")

    def arrive(name, rows):
        times = [(i, str(day + pd.Timedelta(hours=h))) for i, h in rows]
        frame = spark.createDataFrame([(i, at, 1, "web", "x", "neutral") for i, at in times], schemas.TWEETS)
        frame.coalesce(1).write.parquet(f"{feed}/tweets-{name}.parquet")

    def run():
        stream = table_stream(spark, feed, "tweets")
        run_available(stream_tweets.start_bursts(stream, out, str(tmp_path / "checkpoint"), available_now=True))
        return [(r.burst_start.hour, r.n_tweets, r.peak_tweets) for r in stream_tweets.current_bursts(spark, out).collect()]

    steady = [(100 * h + n, h) for h in range(25) for n in range(2)]
    arrive("a", [*steady, (9001, 25), (9002, 25), (9003, 25), (9004, 25), (9005, 25)])
    assert run() == [(1, 5, 5)]
    arrive("b", [(9001, 25), (9002, 25)])
    assert run() == [(1, 5, 5)]
    arrive("c", [(9100 + n, 20) for n in range(20)])
    assert run() == []
    latest = max(tmp_path.glob("out/bursts/batch_*"), key=lambda p: int(p.name[6:]))
    assert spark.read.schema("n_tweets bigint").parquet(str(latest)).count() == 0
