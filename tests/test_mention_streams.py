"""Streaming mention jobs and the model path: streams equal their batch
form, replays do not duplicate rows, and model failures become data."""

import collections
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from quarry import queries
from quarry.operators.matching import DictionaryExtractor
from quarry.plans import model
from quarry.sources.streams import table_stream
from quarry.streaming import mentions as sm
from quarry.streaming.runner import run_available
from tests import mentionref
from tests.responder import dictionary_responder_factory


def _found(root):
    posts = pd.read_parquet(f"{root}/posts.parquet").drop_duplicates("post_id")
    aliases = pd.read_parquet(f"{root}/game_aliases.parquet")
    table = mentionref.dictionary(zip(aliases.alias, aliases.game))
    return posts, {p: mentionref.extract(c, table) for p, c in zip(posts.post_id, posts.content) if not mentionref.blank(c)}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stream_log_equals_batch(spark, request, which):
    root = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in queries.stream_game_mentions(spark, root).collect())
    exp = sorted(tuple(r) for r in queries.extract_game_mentions(spark, root).collect())
    assert got == exp


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_hourly_counts_equal_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    posts, found = _found(root)
    when = dict(zip(posts.post_id, posts.created_at))
    n, ps = collections.Counter(), collections.defaultdict(set)
    for pid, hits in found.items():
        hour = pd.Timestamp(when[pid]).tz_convert("UTC").floor("h").tz_localize(None).to_pydatetime()
        for _, g in hits:
            n[(hour, g)] += 1
            ps[(hour, g)].add(pid)
    got = {(r.window_start, r.game): (r.n_mentions, r.n_posts) for r in queries.mention_counts_per_hour_stream(spark, root).collect()}
    assert got == {k: (n[k], len(ps[k])) for k in n}


@pytest.mark.parametrize("which", ["sf", "odd", "sf_large"])
def test_top_mentions_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    _, found = _found(root)
    true = collections.Counter(g for hits in found.values() for _, g in hits)
    total = sum(true.values())
    rows = queries.approx_top_mentioned_games_stream(spark, root).collect()
    assert len(rows) <= 20
    listed = {r.game: r.n_mentions_est for r in rows}
    for g, est in listed.items():
        assert true[g] <= est <= true[g] + 0.005 * total
        assert true[g] >= 0.005 * total
    for g, c in true.items():
        if c >= 0.05 * total:
            assert g in listed


def test_summary_merge_bounds_with_small_capacity(spark):
    # made-up counts for the test: five games, room for two counters
    counts = spark.createDataFrame([("a", 50), ("b", 30), ("c", 10), ("d", 6), ("e", 4)], "game string, cnt bigint")
    s = sm.merge_summary(None, counts, capacity=2)
    more = spark.createDataFrame([("a", 5), ("e", 40)], "game string, cnt bigint")
    s = sm.merge_summary(s, more, capacity=2)
    rows = {r.game: r for r in s.collect()}
    meta = rows.pop(None)
    assert meta.total == 145
    true = {"a": 55, "b": 30, "c": 10, "d": 6, "e": 44}
    for g, r in rows.items():
        assert r.cnt <= true[g] <= r.cnt + meta.delta
    assert meta.delta <= 145 / 3


def test_mention_log_restart_replays_nothing_twice(spark, sf):
    src = tempfile.mkdtemp(prefix="quarry-posts-")
    table = pq.read_table(f"{sf}/posts.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{src}/posts-0.parquet")
    pq.write_table(pq.read_table(f"{sf}/game_aliases.parquet"), f"{src}/game_aliases.parquet")
    base = tempfile.mkdtemp(prefix="quarry-log-")
    extractor = DictionaryExtractor(spark.read.parquet(f"{src}/game_aliases.parquet"))
    q = sm.start_mention_log(table_stream(spark, src, "posts", 1), extractor, f"{base}/log", f"{base}/ckpt", available_now=True)
    run_available(q)
    # the second file repeats the last rows of the first, as a replayed feed would
    pq.write_table(table.slice(half - 50), f"{src}/posts-1.parquet")
    q = sm.start_mention_log(table_stream(spark, src, "posts", 1), extractor, f"{base}/log", f"{base}/ckpt", available_now=True)
    run_available(q)
    got = sorted(tuple(r)[:3] for r in sm.read_mention_log(spark, f"{base}/log").collect())
    exp = sorted(tuple(r) for r in queries.extract_game_mentions(spark, sf).collect())
    assert got == exp


class _FlakyClient:
    """A fake model client for the test: good, empty, malformed and failing replies."""

    def complete(self, system, user):
        user = user.split("Input text:", 1)[1]
        if "boom" in user:
            raise TimeoutError("no answer")
        if "junk" in user:
            return "I think it is Star Miner"
        if "none" in user:
            return "[]"
        return "['star miner', \"kid's lab\"]"


def test_model_path_keeps_failures(spark):
    # made-up posts for the test
    posts = spark.createDataFrame(
        [("a", "ok post"), ("b", "boom"), ("c", "junk"), ("d", "none"), ("e", ""), ("a", "ok post")],
        "post_id string, content string",
    )
    rows = {(r.post_id, r.position, r.game, r.error is not None) for r in model.model_mentions(posts, _FlakyClient).collect()}
    assert rows == {("a", 0, "star miner", False), ("a", 1, "kid's lab", False), ("b", None, None, True), ("c", None, None, True)}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_offline_model_agrees_with_dictionary(spark, request, which):
    root = request.getfixturevalue(which)
    factory = dictionary_responder_factory(spark.read.parquet(f"{root}/game_aliases.parquet"))
    got = {(r.post_id, r.position, r.game) for r in model.model_mentions(spark.read.parquet(f"{root}/posts.parquet"), factory).collect() if r.error is None}
    exp = {tuple(r) for r in queries.extract_game_mentions(spark, root).collect()}
    assert got == exp
    streamed = {(r.post_id, r.position, r.game) for r in sm.stream_game_mentions_model_final(spark, root, factory).collect() if r.error is None}
    assert streamed == exp
