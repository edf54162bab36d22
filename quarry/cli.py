"""Command line: run one job from input paths to an output folder.

    python -m quarry JOB --input DIR --output OUT
    python -m quarry JOB --raw quotes=lines.csv --raw companies=list.tsv --output OUT
    python -m quarry likes_per_minute_stream --input DIR --output OUT --run-seconds 100
    python -m quarry stream_game_mentions --input DIR --output OUT --available-now   (catch up, then stop)
    python -m quarry ratings_latest_upsert --input DIR --output TABLE     (merges into TABLE)
    python -m quarry tweet_sentiment_classifier --input DIR --output OUT  (OUT/model, OUT/predictions)
    python -m quarry score_tweets --input DIR --model OUT/model --output SCORED

``--input`` is a folder of ``<table>.parquet`` files.  ``--raw NAME=PATH``
reads a table from its raw export instead: quote lines (nine comma fields),
the tab-separated company list, header CSVs for movies and ratings, the
multiline quoted CSV game export and JSON-lines chat records.  Each job
writes in its own format (see ``SINKS``), overwriting the output folder.
Streaming jobs watch the input folder for new files, checkpoint under the
output folder and stop after ``--run-seconds`` (or run until stopped).
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import queries
from quarry.operators.matching import DictionaryExtractor
from quarry.plans import films as film_plans
from quarry.plans import games as game_plans
from quarry.plans import sentiment
from quarry.plans import markets as market_plans
from quarry.session import build_session
from quarry.sinks import files
from quarry.plans.model import HttpChatClient, model_mentions
from quarry.sinks.streams import jdbc_batch_writer
from quarry.sources import schemas, text
from quarry.sources.streams import line_stream, table_stream
from quarry.sources.tables import read_table
from quarry.streaming import mentions as stream_mentions
from quarry.streaming import tweets as stream_tweets
from quarry.streaming.runner import run_all, run_available

RAW_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "quotes": text.read_quote_lines,
    "companies": text.read_company_lines,
    "movies": lambda s, p: text.read_header_csv(s, p, schemas.MOVIES),
    "ratings": lambda s, p: text.read_header_csv(s, p, schemas.RATINGS),
    "games": lambda s, p: text.read_multiline_csv(s, p, schemas.GAMES),
    "chat_examples": text.read_chat_jsonl,
}


def _delimited(df: DataFrame, out: str) -> None:
    files.write_delimited(df, out)


def _lines(df: DataFrame, out: str) -> None:
    files.write_lines(df, out)


def _json(df: DataFrame, out: str) -> None:
    files.write_json_lines(df, out)


SINKS: dict[str, Callable[[DataFrame, str], None]] = {
    "top_sector_per_year": _delimited,
    "genre_rating_summary": _delimited,
    "top_game_per_genre": _delimited,
    "top_game_per_team": _delimited,
    "genre_review_summary": _delimited,
    "growth_report_lines": _lines,
    "build_chat_examples": _json,
}


class _Tables:
    """Reads tables from a Parquet folder or from raw exports."""

    def __init__(self, spark: SparkSession, root: str | None, raw: dict[str, str]):
        self.spark, self.root, self.raw = spark, root, raw

    def __call__(self, name: str) -> DataFrame:
        if name in self.raw:
            return RAW_READERS[name](self.spark, self.raw[name])
        if self.root is None:
            raise SystemExit(f"no input for table {name}: give --input or --raw {name}=PATH")
        return read_table(self.spark, self.root, name)


def run_batch(spark: SparkSession, job: str, tables: _Tables, out: str, model_path: str | None = None) -> None:
    if job == "ingest_quotes":
        typed, rejects = market_plans.ingest_quotes(tables("quotes"))
        files.write_partitioned(typed, os.path.join(out, "quotes"), "year")
        files.write_table(rejects, os.path.join(out, "quarantine"))
        if "quotes" in tables.raw:
            short = text.rejected_lines(text.read_lines(spark, tables.raw["quotes"]), ",", len(schemas.QUOTES.fields))
            files.write_table(short, os.path.join(out, "quarantine_lines"))
        return
    if job == "ingest_games":
        typed, rejects = game_plans.ingest_games(tables("games"))
        files.write_table(typed, os.path.join(out, "games"))
        files.write_table(rejects, os.path.join(out, "quarantine"))
        return
    if job == "ratings_latest_upsert":
        film_plans.upsert_latest_ratings(out, tables("ratings"))
        return
    if job == "tweet_sentiment_classifier":
        rows = sentiment.distinct_tweets(tables("tweets"))
        model = sentiment.fit_sentiment_model(sentiment.training(rows))
        sentiment.save_model(model, os.path.join(out, "model"))
        files.write_table(sentiment.predict(model, sentiment.held_out(rows)), os.path.join(out, "predictions"))
        return
    if job == "score_tweets":
        if not model_path:
            raise SystemExit("score_tweets needs --model PATH of a saved model")
        scored = sentiment.predict(sentiment.load_model(model_path), tables("tweets"))
        files.write_table(scored, out)
        return
    if job == "growth_report_lines":
        df = market_plans.growth_report_lines(tables("quotes"), tables("companies"))
        files.write_lines(df, out)
        return
    df = getattr(queries, job)(spark, tables)
    SINKS.get(job, files.write_table)(df, out)


#: Streaming jobs that can also read raw feed lines.
LINE_JOBS = {
    "likes_per_minute_stream",
    "likes_per_sliding_window",
    "likes_per_window_watermarked",
    "stream_game_mentions",
    "approx_top_mentioned_games_stream",
}

STREAM_JOBS = {
    "likes_per_minute_stream",
    "sentiment_per_minute",
    "likes_per_sliding_window",
    "likes_per_window_watermarked",
    "ingest_tweets_stream",
    "stream_game_mentions",
    "mention_counts_per_hour_stream",
    "approx_top_mentioned_games_stream",
}


def run_stream(
    spark: SparkSession,
    job: str,
    root: str,
    out: str,
    seconds: float | None,
    trigger: str | None,
    lines: bool = False,
    available_now: bool = False,
    tables: str | None = None,
    jdbc: tuple[str, str] | None = None,
) -> None:
    if lines and job not in LINE_JOBS:
        raise SystemExit(f"{job} needs columns that feed lines do not have; give Parquet tables")
    ckpt = os.path.join(out, "_checkpoints")
    if available_now:
        trig = {"available_now": True}
    else:
        trig = {"processing_time": trigger} if trigger else {}
    if job.startswith(("likes", "sentiment", "ingest_tweets")):
        if lines:
            # Raw feed lines: id, time and likes are the first three fields.
            stream = stream_tweets.tweet_rows_from_lines(line_stream(spark, "text", path=root))
        else:
            stream = table_stream(spark, root, "tweets")
        if job == "likes_per_window_watermarked":
            queries_ = [stream_tweets.start_watermarked(stream, os.path.join(out, "windows"), ckpt, **trig)]
        elif job == "ingest_tweets_stream":
            queries_ = list(stream_tweets.start_ingest(stream, out, ckpt, **trig))
        else:
            from quarry.plans import tweets as tweet_plans

            result = {
                "likes_per_minute_stream": lambda s: tweet_plans.likes_per_window(s, "60 seconds"),
                "sentiment_per_minute": tweet_plans.sentiment_per_window,
                "likes_per_sliding_window": tweet_plans.likes_per_sliding_window,
            }[job](stream)
            q, _ = stream_tweets.start_snapshots(result, os.path.join(out, "snapshots"), ckpt, **trig)
            queries_ = [q]
    else:
        extractor = DictionaryExtractor(read_table(spark, tables or root, "game_aliases"))
        if lines:
            posts = text.parse_post_lines(line_stream(spark, "text", path=root)).withColumn("created_at", F.lit(None).cast("timestamp"))
        else:
            posts = table_stream(spark, root, "posts")
        kw = {"available_now": True} if available_now else {"processing_time": trigger or "10 seconds"}
        if job == "stream_game_mentions" and jdbc:
            queries_ = [stream_mentions.start_mention_log(posts, extractor, None, ckpt, sink=partial(jdbc_batch_writer, *jdbc), **kw)]
        elif job == "stream_game_mentions":
            queries_ = [stream_mentions.start_mention_log(posts, extractor, os.path.join(out, "mentions"), ckpt, **kw)]
        elif job == "mention_counts_per_hour_stream":
            queries_ = [stream_mentions.start_hourly_counts(posts, extractor, os.path.join(out, "partials"), ckpt, **kw)]
        else:
            queries_ = [stream_mentions.start_top_mentions(posts, extractor, os.path.join(out, "summary"), ckpt, **kw)]
    if available_now:
        for q in queries_:
            run_available(q)
    else:
        run_all(spark, queries_, seconds)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("--input", help="folder of <table>.parquet files")
    parser.add_argument("--raw", action="append", default=[], help="NAME=PATH of a raw export")
    parser.add_argument("--output", required=True)
    parser.add_argument("--master")
    parser.add_argument("--run-seconds", type=float)
    parser.add_argument("--trigger", help='processing-time trigger such as "10 seconds"')
    parser.add_argument("--model", help="saved sentiment model for score_tweets")
    parser.add_argument("--lines", action="store_true", help="the feed folder holds raw text lines")
    parser.add_argument("--tables", help="folder of the other tables a stream needs, if not --input")
    parser.add_argument("--jdbc", nargs=2, metavar=("URL", "TABLE"), help="append stream_game_mentions to a database table")
    parser.add_argument("--chat", nargs=2, metavar=("URL", "MODEL"), help="chat endpoint for extract_game_mentions_model; CHAT_API_KEY may hold its key")
    parser.add_argument("--available-now", action="store_true", help="process what the folder holds, then stop")
    args = parser.parse_args(argv)
    spark = build_session(f"quarry-{args.job}", args.master)
    raw = dict(item.split("=", 1) for item in args.raw)
    if args.job in STREAM_JOBS:
        if not args.input:
            raise SystemExit("streaming jobs watch --input")
        run_stream(
            spark, args.job, args.input, args.output, args.run_seconds, args.trigger, args.lines, args.available_now, args.tables, args.jdbc
        )
    elif args.job == "extract_game_mentions_model":
        if not args.chat:
            raise SystemExit("extract_game_mentions_model needs --chat URL MODEL")
        client = partial(HttpChatClient, *args.chat, api_key=os.environ.get("CHAT_API_KEY"))
        files.write_table(model_mentions(_Tables(spark, args.input, raw)("posts"), client), args.output)
    else:
        run_batch(spark, args.job, _Tables(spark, args.input, raw), args.output, args.model)


if __name__ == "__main__":
    main()
