"""The command line end to end: raw exports and Parquet give the same output,
and a stream over raw feed lines runs for a set time and stops."""

import os
import tempfile

import pandas as pd
import pytest

from quarry.cli import main


def _write_raw_quotes(root, out_dir):
    q = pd.read_parquet(f"{root}/quotes.parquet")
    with open(f"{out_dir}/quotes.csv", "w") as f:
        for row in q.itertuples(index=False):
            vals = ["" if pd.isna(v) else (str(int(v)) if k == "volume" else str(v)) for k, v in zip(q.columns, row)]
            f.write(",".join(vals) + "\n")
    c = pd.read_parquet(f"{root}/companies.parquet")
    with open(f"{out_dir}/companies.tsv", "w") as f:
        f.write("Symbol\tName\tIPOyear\tSector\tindustry\n")
        for row in c.itertuples(index=False):
            f.write("\t".join("" if v is None else str(v) for v in row) + "\n")


def _lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as f:
                out += f.read().splitlines()
    return sorted(out)


def test_raw_and_parquet_inputs_agree(spark, sf):
    work = tempfile.mkdtemp(prefix="quarry-cli-")
    _write_raw_quotes(sf, work)
    main(["top_sector_per_year", "--raw", f"quotes={work}/quotes.csv", "--raw", f"companies={work}/companies.tsv",
          "--output", f"{work}/a"])
    main(["top_sector_per_year", "--input", sf, "--output", f"{work}/b"])
    assert _lines(f"{work}/a") == _lines(f"{work}/b") and _lines(f"{work}/a")


def test_timed_stream_stops(spark, sf):
    work = tempfile.mkdtemp(prefix="quarry-cli-")
    main(["ingest_tweets_stream", "--input", sf, "--output", f"{work}/out", "--run-seconds", "5"])
    assert not spark.streams.active


def test_line_feed_stream_catches_up_and_stops(spark, sf):
    work = tempfile.mkdtemp(prefix="quarry-cli-")
    feed = f"{work}/feed"
    os.makedirs(feed)
    # made-up feed lines for the test, one of them a continuation line
    with open(f"{feed}/part-0.txt", "w") as f:
        f.write("1,2024-01-01 00:00:00+00:00,4,web,\"hello, world\",neutral\n")
        f.write("2,2024-01-01 00:00:59+00:00,2,web,\"first line\n")
        f.write("second line\",positive\n")
        f.write("3,2024-01-01 00:01:00+00:00,oops,web,x,neutral\n")
    main(["likes_per_minute_stream", "--input", feed, "--lines", "--output", f"{work}/out", "--available-now"])
    snaps = sorted(os.listdir(f"{work}/out/snapshots"))
    last = spark.read.parquet(f"{work}/out/snapshots/{snaps[-1]}")
    rows = sorted((str(r.window_start), r.n_tweets, r.total_likes) for r in last.collect())
    assert rows == [("2024-01-01 00:00:00", 2, 6), ("2024-01-01 00:01:00", 1, None)]


def _rows(spark, path, schema):
    rows = spark.read.schema(schema).option("multiLine", True).option("escape", '"').csv(path).collect()
    return sorted((tuple(r) for r in rows), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_multiline_game_export_matches_parquet(spark, sf):
    work = tempfile.mkdtemp(prefix="quarry-cli-")
    pd.read_parquet(f"{sf}/games.parquet").to_csv(f"{work}/games.csv", index=False)
    main(["genre_review_summary", "--raw", f"games={work}/games.csv", "--output", f"{work}/a"])
    main(["genre_review_summary", "--input", sf, "--output", f"{work}/b"])
    schema = "genre string, avg_rating double, avg_review_length double"
    a, b = _rows(spark, f"{work}/a", schema), _rows(spark, f"{work}/b", schema)
    assert a and len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[1:] == pytest.approx(y[1:], nan_ok=True)


def test_header_csvs_match_parquet(spark, sf):
    work = tempfile.mkdtemp(prefix="quarry-cli-")
    pd.read_parquet(f"{sf}/movies.parquet").to_csv(f"{work}/movies.csv", index=False)
    r = pd.read_parquet(f"{sf}/ratings.parquet")
    r["rated_at"] = r["rated_at"].dt.strftime("%Y-%m-%dT%H:%M:%SZ")
    r.to_csv(f"{work}/ratings.csv", index=False)
    main(["genre_rating_summary", "--raw", f"movies={work}/movies.csv", "--raw", f"ratings={work}/ratings.csv",
          "--output", f"{work}/a"])
    main(["genre_rating_summary", "--input", sf, "--output", f"{work}/b"])
    schema = "genre string, avg_rating double, n_movies bigint"
    a, b = _rows(spark, f"{work}/a", schema), _rows(spark, f"{work}/b", schema)
    assert a and [(x[0], x[2]) for x in a] == [(y[0], y[2]) for y in b]
    assert [x[1] for x in a] == pytest.approx([y[1] for y in b], nan_ok=True)


def test_chat_jsonl_loads(spark, sf):
    work = tempfile.mkdtemp(prefix="quarry-cli-")
    pd.read_parquet(f"{sf}/chat_examples.parquet").to_json(f"{work}/chat.jsonl", orient="records", lines=True)
    main(["load_chat_messages", "--raw", f"chat_examples={work}/chat.jsonl", "--output", f"{work}/a"])
    main(["load_chat_messages", "--input", sf, "--output", f"{work}/b"])
    a = sorted(tuple(x) for x in spark.read.parquet(f"{work}/a").collect())
    b = sorted(tuple(x) for x in spark.read.parquet(f"{work}/b").collect())
    assert a and a == b
