"""Streams read tables stored as folders, count rows that come days late once,
and parsers hold to the end of the text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry import queries
from quarry.functions.parsing import compact_number, iso_date, parse_list_literal
from quarry.operators.graph import connected_components
from quarry.sources import schemas
from quarry.sources.text import read_header_csv

STREAMS = [
    "likes_per_minute_stream",
    "sentiment_per_minute",
    "likes_per_sliding_window",
    "ingest_tweets_stream",
    "stream_game_mentions",
    "mention_counts_per_hour_stream",
]


@pytest.fixture(scope="module")
def folder_tables(spark, sf_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("tweets", "posts"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        table.where(F.pmod(F.hash(table.columns[0]), F.lit(4)) > 0).repartition(3).write.parquet(f"{root}/{name}.parquet")
        table.where(F.pmod(F.hash(table.columns[0]), F.lit(4)) == 0).write.parquet(f"{root}/{name}-more.parquet")
        table.limit(5).write.parquet(f"{root}/{name}_old.parquet")
    spark.read.parquet(f"{sf_small}/game_aliases.parquet").write.parquet(f"{root}/game_aliases.parquet")
    return root


@pytest.mark.parametrize("name", STREAMS)
def test_folder_gives_the_same_as_a_file(spark, sf_small, folder_tables, name):
    job = getattr(queries, name)
    from_file, from_folder = (sorted(map(repr, job(spark, root).collect())) for root in (sf_small, folder_tables))
    assert from_file and from_file == from_folder


def test_post_days_late_counts_once(spark, tmp_path):
    # made-up posts for the test: one arrives two days after a later one, one is a copy in a later file
    root, day = str(tmp_path), dt.datetime(2023, 5, 10, 12)
    spark.createDataFrame([("ember", "ember")], "alias string, game string").write.parquet(f"{root}/game_aliases.parquet")
    rows = [("a", day, "r", "ember"), ("late", day - dt.timedelta(days=2), "r", "ember ember"), ("a", day, "r", "ember")]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], "post_id string, created_at timestamp, subreddit string, content string").write.parquet(f"{root}/posts-{i}.parquet")
    got = {r["window_start"].day: (r["n_mentions"], r["n_posts"]) for r in queries.mention_counts_per_hour_stream(spark, root).collect()}
    assert got == {10: (1, 1), 8: (2, 1)}


def test_long_chain_is_one_component(spark):
    names = ["t0000", *(f"t{i:04}" for i in range(319, 0, -1))]
    edges = spark.createDataFrame(list(zip(names[:-1], names[1:], strict=True)), "src string, dst string")
    got = connected_components(spark.createDataFrame([("alone",)], "vertex string"), edges).collect()
    assert {(r["vertex"], r["component"]) for r in got} == {*((n, "t0000") for n in names), ("alone", "alone")}


def test_parsers_reach_the_end_of_the_text(spark):
    # made-up cells for the test
    row = spark.createDataFrame([("3.8K\n", "2004-02-03\n", r"['a\xa0b', 'c​d', 'e\101\'f\\n', '\U0001F600', '\n']")], "n string, d string, l string")
    got = row.select(compact_number("n").alias("n"), iso_date("d").alias("d"), parse_list_literal("l")["items"].alias("l")).first()
    assert (got["n"], got["d"]) == (None, None)
    assert got["l"] == ["a\xa0b", "c​d", "eA'f\\n", "\U0001F600", "\n"]


def test_times_in_seconds(spark, tmp_path):
    (tmp_path / "r.csv").write_text("userId,movieId,rating,timestamp\n1,2,3.5,1147880044\n1,3,4.0,2006-05-17 15:34:04\n1,4,4.0,soon\n")
    rows = read_header_csv(spark, str(tmp_path / "r.csv"), schemas.RATINGS).orderBy("movie_id").collect()
    assert [r["rated_at"] for r in rows] == [dt.datetime(2006, 5, 17, 15, 34, 4)] * 2 + [None]
