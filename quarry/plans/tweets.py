"""Match-day tweet feed jobs, batch and streaming.

The transforms here take a DataFrame of tweet rows and work the same on a
static table and on a stream; ``quarry.streaming.tweets`` runs them as
streaming queries.  ``created_at`` text such as ``2022-11-20 00:00:03+00:00``
is parsed with its offset; rows whose time does not parse are dropped.
Event-time windows are aligned to the epoch, i.e. whole UTC minutes and hours.

Replayed copies share a ``tweet_id``.  Jobs that count tweets once fold
copies with a ``(key, tweet_id)`` aggregate, which collapses copies map-side
and never shuffles the tweet text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import hashtags
from quarry.functions.time import parse_offset_timestamp, utc_hour_start

SENTIMENTS = ["positive", "neutral", "negative"]


def timed(tweets: DataFrame, name: str = "ts") -> DataFrame:
    """Tweets with a parsed event time ``name``; unparseable times dropped."""
    return tweets.withColumn(name, parse_offset_timestamp("created_at")).filter(F.col(name).isNotNull())


def likes_per_window(tweets: DataFrame, duration: str = "60 seconds", slide: str | None = None) -> DataFrame:
    """Tweets, total and mean likes per event-time window."""
    win = F.window("ts", duration, slide) if slide else F.window("ts", duration)
    return (
        timed(tweets)
        .groupBy(win.alias("w"))
        .agg(F.count("*").alias("n_tweets"), F.sum("likes").alias("total_likes"), F.avg("likes").alias("avg_likes"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_tweets",
            "total_likes",
            "avg_likes",
        )
    )


def likes_per_sliding_window(tweets: DataFrame, duration: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Tweets, total and peak likes per sliding event-time window."""
    return (
        timed(tweets)
        .groupBy(F.window("ts", duration, slide).alias("w"))
        .agg(F.count("*").alias("n_tweets"), F.sum("likes").alias("total_likes"), F.max("likes").alias("max_likes"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_tweets",
            "total_likes",
            "max_likes",
        )
    )


def sentiment_per_window(tweets: DataFrame, duration: str = "60 seconds") -> DataFrame:
    """Tweets per sentiment label and event-time window."""
    return (
        timed(tweets)
        .groupBy(F.window("ts", duration).alias("w"), "sentiment")
        .agg(F.count("*").alias("n_tweets"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "sentiment",
            "n_tweets",
        )
    )


def likes_per_window_watermarked(tweets: DataFrame, duration: str = "60 seconds", delay: str = "10 minutes") -> DataFrame:
    """Likes per window under a watermark: in append mode each window is
    emitted once, when the watermark passes its end, and rows older than the
    watermark are dropped, so state stays bounded."""
    return (
        timed(tweets)
        .withWatermark("ts", delay)
        .groupBy(F.window("ts", duration).alias("w"))
        .agg(F.count("*").alias("n_tweets"), F.sum("likes").alias("total_likes"), F.avg("likes").alias("avg_likes"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_tweets",
            "total_likes",
            "avg_likes",
        )
    )


def typed_tweets(tweets: DataFrame) -> DataFrame:
    """Tweets with ``created_ts`` parsed; rows that do not parse are kept
    with a null ``created_ts`` for the caller to quarantine."""
    return tweets.select(
        "tweet_id",
        parse_offset_timestamp("created_at").alias("created_ts"),
        "likes",
        "source",
        "tweet",
        "sentiment",
        "created_at",
    )


TYPED_COLUMNS = ["tweet_id", "created_ts", "likes", "source", "tweet", "sentiment"]


def ingest_tweets(tweets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch form of the ingest: distinct tweets with a parsed time, and the
    rows whose time does not parse."""
    typed = typed_tweets(tweets)
    good = typed.filter(F.col("created_ts").isNotNull()).dropDuplicates(["tweet_id"]).select(*TYPED_COLUMNS)
    bad = typed.filter(F.col("created_ts").isNull()).select(*tweets.columns)
    return good, bad


def tweets_per_source(tweets: DataFrame) -> DataFrame:
    """Distinct tweets, likes and sentiment mix per client."""
    once = tweets.groupBy("tweet_id").agg(
        F.first("source").alias("source"), F.first("likes").alias("likes"), F.first("sentiment").alias("sentiment")
    )
    return once.groupBy("source").agg(
        F.count("*").alias("n_tweets"),
        F.sum("likes").alias("total_likes"),
        *[F.count(F.when(F.col("sentiment") == s, 1)).alias(f"n_{s}") for s in SENTIMENTS],
    )


def _tags(tweets: DataFrame) -> DataFrame:
    return tweets.select("tweet_id", "created_at", "likes", F.explode(hashtags("tweet")).alias("hashtag"))


def hashtag_counts_per_hour(tweets: DataFrame) -> DataFrame:
    """Distinct tweets per hashtag and UTC hour."""
    rows = _tags(timed(tweets)).withColumn("hour_start", utc_hour_start(parse_offset_timestamp("created_at")))
    return rows.groupBy("hour_start", "hashtag").agg(F.count_distinct("tweet_id").alias("n_tweets"))


def top_hashtags(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hashtags on the most distinct tweets, with their likes.

    The global top-k is a ``TakeOrderedAndProject``: each task keeps its own
    ``k`` best and only those reach the final merge.
    """
    per_tweet = _tags(tweets).groupBy("hashtag", "tweet_id").agg(F.first("likes").alias("likes"))
    per_tag = per_tweet.groupBy("hashtag").agg(
        F.count("*").alias("n_tweets"), F.sum("likes").alias("total_likes")
    )
    top = per_tag.orderBy(F.col("n_tweets").desc(), F.col("hashtag")).limit(k)
    w = Window.orderBy(F.col("n_tweets").desc(), F.col("hashtag"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hashtag", "n_tweets", "total_likes")


def approx_distinct_tweets_per_hour(tweets: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Rows and approximate distinct tweet ids per UTC hour.

    An HLL sketch per hour (``2**lg_config_k`` buckets, about 0.4% standard
    error at 16; small hours stay in the sketch's exact sparse modes) is
    merged across tasks, so replays and hot hours are summarised map-side.
    """
    return (
        timed(tweets)
        .groupBy(utc_hour_start("ts").alias("hour_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("tweet_id", lg_config_k)).alias("n_tweets"),
        )
    )


HOUR_SECONDS = 3600


def tweets_per_hour(tweets: DataFrame) -> DataFrame:
    """``hour_start, n_tweets``: distinct tweets of each whole UTC hour that has any."""
    return timed(tweets).groupBy(utc_hour_start("ts").alias("hour_start")).agg(F.count_distinct("tweet_id").alias("n_tweets"))


def bursting_hours(hours: DataFrame, before: int = 24, factor: float = 2.0) -> DataFrame:
    """``hour_start, burst_start, burst_end, n_tweets`` for each hour in which the feed surges.

    An hour bursts if its tweets exceed ``factor`` times the mean of the
    ``before`` hours ahead of it, missing hours counting as 0; the first
    ``before`` hours of the feed never do.  Adjacent bursting hours are one
    burst.  The input has one row an hour, so its windows stay small however
    many tweets there are.
    """
    number = (F.unix_seconds("hour_start") / HOUR_SECONDS).cast("long")
    earlier = Window.orderBy("_hour").rangeBetween(-before, -1)
    first = Window.orderBy("_hour").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = hours.select("hour_start", "n_tweets", number.alias("_hour")).withColumns(
        {"_before": F.coalesce(F.sum("n_tweets").over(earlier), F.lit(0)), "_first": F.min("_hour").over(first)}
    )
    surge = (F.col("n_tweets") * before > F.col("_before") * factor) & (F.col("_hour") - F.col("_first") >= before)
    # Hours of one burst differ from their row number by the same amount.
    runs = seen.where(surge).withColumn("_run", F.col("_hour") - F.row_number().over(Window.orderBy("_hour")))
    run = Window.partitionBy("_run")
    end = F.timestamp_seconds((F.max("_hour").over(run) + 1) * HOUR_SECONDS)
    return runs.select("hour_start", F.min("hour_start").over(run).alias("burst_start"), end.alias("burst_end"), "n_tweets")


def bursts(hours: DataFrame) -> DataFrame:
    """One row per surge of the feed: its period, its tweets and its largest hourly count."""
    return bursting_hours(hours).groupBy("burst_start", "burst_end").agg(
        F.sum("n_tweets").alias("n_tweets"), F.max("n_tweets").alias("peak_tweets")
    )


def tweets_in_bursts(tweets: DataFrame) -> DataFrame:
    """Each tweet posted while the feed surged, with its surge.

    A surge is a set of whole hours, so tweets meet it by their hour and only
    those that fall into one are compared for copies.
    """
    hours = bursting_hours(tweets_per_hour(tweets)).select("hour_start", "burst_start", "burst_end")
    inside = timed(tweets, "created_ts").withColumn("hour_start", utc_hour_start("created_ts")).join(hours, "hour_start")
    return inside.dropDuplicates(["tweet_id"]).select("burst_start", "burst_end", "tweet_id", "created_ts", "likes", "tweet")


# ---------------------------------------------------------------------------
# DuckDB SQL stating what each job returns, used by the tests.

# Parsed with the offset, then expressed as a UTC wall-clock timestamp.
_TS = "(try_strptime(created_at, '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC')"

LIKES_PER_MINUTE_SQL = f"""
WITH t AS (SELECT *, {_TS} AS ts FROM tweets)
SELECT time_bucket(INTERVAL 60 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 60 SECOND, ts) + INTERVAL 60 SECOND AS window_end,
       COUNT(*) AS n_tweets, SUM(likes) AS total_likes, AVG(likes) AS avg_likes
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""

SENTIMENT_PER_MINUTE_SQL = f"""
WITH t AS (SELECT *, {_TS} AS ts FROM tweets)
SELECT time_bucket(INTERVAL 60 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 60 SECOND, ts) + INTERVAL 60 SECOND AS window_end,
       sentiment, COUNT(*) AS n_tweets
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

LIKES_PER_SLIDING_WINDOW_SQL = f"""
WITH t AS (SELECT *, {_TS} AS ts FROM tweets WHERE {_TS} IS NOT NULL),
w AS (SELECT t.*, time_bucket(INTERVAL 60 SECOND, ts) - k * INTERVAL 60 SECOND AS window_start
      FROM t, range(5) r(k))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       COUNT(*) AS n_tweets, SUM(likes) AS total_likes, MAX(likes) AS max_likes
FROM w GROUP BY 1, 2
"""

INGEST_TWEETS_SQL = f"""
SELECT DISTINCT ON (tweet_id) tweet_id, {_TS} AS created_ts, likes, source, tweet, sentiment
FROM tweets WHERE {_TS} IS NOT NULL
"""

TWEETS_PER_SOURCE_SQL = """
WITH t AS (SELECT DISTINCT ON (tweet_id) * FROM tweets)
SELECT source, COUNT(*) AS n_tweets, SUM(likes) AS total_likes,
  COUNT(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
  COUNT(*) FILTER (WHERE sentiment = 'neutral') AS n_neutral,
  COUNT(*) FILTER (WHERE sentiment = 'negative') AS n_negative
FROM t GROUP BY source
"""

_HASHTAGS = "list_distinct(list_transform(regexp_extract_all(tweet, '#[\\p{L}\\p{N}_]+'), lambda x: lower(x)))"

HASHTAG_COUNTS_PER_HOUR_SQL = f"""
WITH t AS (SELECT DISTINCT ON (tweet_id) *, {_TS} AS ts FROM tweets WHERE {_TS} IS NOT NULL)
SELECT date_trunc('hour', ts) AS hour_start, tag AS hashtag, COUNT(*) AS n_tweets
FROM (SELECT ts, unnest({_HASHTAGS}) AS tag FROM t) GROUP BY 1, 2
"""

TOP_HASHTAGS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (tweet_id) * FROM tweets),
h AS (SELECT tag AS hashtag, COUNT(*) AS n_tweets, SUM(likes) AS total_likes
      FROM (SELECT likes, unnest({_HASHTAGS}) AS tag FROM t) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_tweets DESC, hashtag) AS INTEGER) AS rank, hashtag, n_tweets, total_likes
FROM h ORDER BY n_tweets DESC, hashtag LIMIT 10
"""

_BURSTS = f"""
t AS (SELECT DISTINCT ON (tweet_id) *, {_TS} AS ts FROM tweets WHERE {_TS} IS NOT NULL),
per AS (SELECT date_trunc('hour', ts) AS h, COUNT(*) AS n FROM t GROUP BY 1),
hours AS (
  SELECT h, COALESCE(n, 0) AS n FROM (SELECT unnest(generate_series(MIN(h), MAX(h), INTERVAL 1 HOUR)) AS h FROM per) LEFT JOIN per USING (h)),
surges AS (
  SELECT h, n FROM (SELECT *, AVG(n) OVER w AS mean, COUNT(*) OVER w AS known FROM hours WINDOW w AS (ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
  WHERE known = 24 AND n > 2 * mean),
runs AS (SELECT *, h - row_number() OVER (ORDER BY h) * INTERVAL 1 HOUR AS run FROM surges),
b AS (
  SELECT MIN(h) AS burst_start, MAX(h) + INTERVAL 1 HOUR AS burst_end, CAST(SUM(n) AS BIGINT) AS n_tweets, MAX(n) AS peak_tweets
  FROM runs GROUP BY run)"""

TWEET_BURSTS_SQL = f"WITH {_BURSTS} SELECT * FROM b"

TWEETS_IN_BURSTS_SQL = f"""
WITH {_BURSTS}
SELECT burst_start, burst_end, tweet_id, ts AS created_ts, likes, tweet FROM t JOIN b ON ts >= burst_start AND ts < burst_end
"""
