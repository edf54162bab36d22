"""Mention jobs checked against a brute-force Python extraction."""

import collections
import datetime

import pandas as pd
import pytest

from quarry import queries
from quarry.operators.matching import DictionaryExtractor
from tests import listlit, mentionref


def _load(root):
    posts = pd.read_parquet(f"{root}/posts.parquet")
    aliases = pd.read_parquet(f"{root}/game_aliases.parquet")
    table = mentionref.dictionary(zip(aliases.alias, aliases.game))
    first = posts.drop_duplicates("post_id")
    found = {}
    for pid, content in zip(first.post_id, first.content):
        if not mentionref.blank(content):
            found[pid] = mentionref.extract(content, table)
    return posts, first, table, found


@pytest.fixture(scope="module", params=["sf", "odd"])
def case(request):
    root = request.getfixturevalue(request.param)
    return root, _load(root)


def test_extract_game_mentions(spark, case):
    root, (_, _, _, found) = case
    got = sorted((r.post_id, r.position, r.game) for r in queries.extract_game_mentions(spark, root).collect())
    exp = sorted((p, i, g) for p, hits in found.items() for i, (_, g) in enumerate(hits))
    assert got == exp


def test_most_mentioned_games(spark, case):
    root, (_, _, _, found) = case
    counts = collections.Counter(g for hits in found.values() for _, g in hits)
    exp = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.game, r.n_mentions) for r in queries.most_mentioned_games(spark, root).orderBy("rank").collect()]
    assert got == [(i + 1, g, n) for i, (g, n) in enumerate(exp)]


def test_mentions_per_subreddit(spark, case):
    root, (_, first, _, found) = case
    sub = dict(zip(first.post_id, first.subreddit))
    n, posts = collections.Counter(), collections.defaultdict(set)
    for pid, hits in found.items():
        for _, g in hits:
            n[(sub[pid], g)] += 1
            posts[(sub[pid], g)].add(pid)
    got = {(r.subreddit, r.game): (r.n_mentions, r.n_posts) for r in queries.mentions_per_subreddit(spark, root).collect()}
    assert got == {k: (n[k], len(posts[k])) for k in n}


def test_subreddit_game_share_per_week(spark, case):
    root, (_, first, _, found) = case
    n, total = collections.Counter(), collections.Counter()
    for pid, at, sub in zip(first.post_id, first.created_at, first.subreddit):
        week = (at - datetime.timedelta(days=at.weekday())).date()
        for _, game in found.get(pid, []):
            n[(week, sub, game)] += 1
            total[(week, sub)] += 1
    got = {(r.week_start, r.subreddit, r.game): (r.n_mentions, round(r.share, 9)) for r in queries.subreddit_game_share_per_week(spark, root).collect()}
    assert got == {k: (n[k], round(n[k] / total[k[:2]], 9)) for k in n}


def test_alias_match_counts(spark, case):
    root, (_, _, _, found) = case
    exp = collections.Counter(hit for hits in found.values() for hit in hits)
    got = {(r.alias, r.game): r.n_matches for r in queries.alias_match_counts(spark, root).collect()}
    assert got == dict(exp)


def test_posts_without_mentions(spark, case):
    root, (_, first, _, found) = case
    exp = {
        (p, s, len(c))
        for p, s, c in zip(first.post_id, first.subreddit, first.content)
        if c is not None and c != "" and not found.get(p)
    }
    got = {(r.post_id, r.subreddit, r.n_chars) for r in queries.posts_without_mentions(spark, root).collect()}
    assert got == exp


def test_game_co_mentions(spark, case):
    root, (_, _, _, found) = case
    exp = collections.Counter()
    for hits in found.values():
        games = sorted({g for _, g in hits})
        for i, a in enumerate(games):
            for b in games[i + 1:]:
                exp[(a, b)] += 1
    got = {(r.game_a, r.game_b): r.n_posts for r in queries.game_co_mentions(spark, root).collect()}
    assert got == dict(exp)


def test_game_co_mention_components(spark, case):
    root, (_, _, _, found) = case
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for hits in found.values():
        games = sorted({g for _, g in hits})
        for g in games:
            parent.setdefault(g, g)
        for g in games[1:]:
            a, b = find(games[0]), find(g)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for g in parent:
        groups[find(g)].append(g)
    exp = {g: (min(m), len(m)) for m in groups.values() for g in m}
    got = {r.game: (r.component, r.n_games) for r in queries.game_co_mention_components(spark, root).collect()}
    assert got == exp


def test_mentioned_games_catalog_stats(spark, case):
    root, (_, _, _, found) = case
    games = pd.read_parquet(f"{root}/games.parquet")
    counts = collections.Counter(g for hits in found.values() for _, g in hits)
    got = {r.game: r for r in queries.mentioned_games_catalog_stats(spark, root).collect()}
    assert set(got) == set(counts)
    norm = games.title.map(lambda t: " ".join(t.lower().split()) if isinstance(t, str) else None)
    for g, n in counts.items():
        rows = games[norm == g]
        r = got[g]
        assert r.n_mentions == n and r.n_catalog_rows == len(rows)
        ratings = rows.rating.dropna()
        assert (r.avg_rating is None) == ratings.empty
        if not ratings.empty:
            assert abs(r.avg_rating - ratings.mean()) < 1e-9


def test_build_chat_examples(spark, case, tmp_out):
    root, (_, first, _, found) = case
    df = queries.build_chat_examples(spark, root)
    df.write.mode("overwrite").json(tmp_out)
    got = {r.example_id: [(m.role, m.content) for m in r.messages] for r in df.collect()}
    usable = {p: c for p, c in zip(first.post_id, first.content) if not mentionref.blank(c)}
    assert set(got) == set(usable)
    for pid, msgs in got.items():
        assert [m[0] for m in msgs] == ["system", "user", "assistant"]
        assert msgs[1][1].endswith(" " + usable[pid])
        assert listlit.parse(msgs[2][1]) == [g for _, g in found[pid]]
    lines = spark.read.text(tmp_out).count()
    assert lines == len(got)


def test_mention_prompts_keep_whole_text(spark, case):
    root, (_, first, _, _) = case
    got = {r.post_id: r.prompt for r in queries.mention_prompts(spark, root).collect()}
    exp = {p: c for p, c in zip(first.post_id, first.content) if c is not None and c != ""}
    assert set(got) == set(exp)
    for p, c in exp.items():
        assert got[p].endswith(" " + c) and got[p].startswith("The text below")


def _chat(root):
    return pd.read_parquet(f"{root}/chat_examples.parquet")


def test_load_chat_messages(spark, case):
    root, _ = case
    exp = set()
    for eid, msgs in zip(*(_chat(root)[c] for c in ("example_id", "messages"))):
        if msgs is None or len(msgs) == 0:
            continue
        valid = [m["role"] for m in msgs] == ["system", "user", "assistant"]
        for i, m in enumerate(msgs):
            exp.add((eid, i, m["role"], m["content"], valid))
    got = {(r.example_id, r.position, r.role, r.content, r.valid) for r in queries.load_chat_messages(spark, root).collect()}
    assert got == exp


def _answers(root):
    out = {}
    for eid, msgs in zip(*(_chat(root)[c] for c in ("example_id", "messages"))):
        msgs = [] if msgs is None else list(msgs)
        assistants = [m["content"] for m in msgs if m["role"] == "assistant"]
        items = listlit.parse(assistants[0]) if len(assistants) == 1 else None
        users = [m["content"] for m in msgs if m["role"] == "user"]
        out[eid] = (items, users[0] if users else None)
    return out


def test_parse_chat_answers(spark, case):
    root, _ = case
    exp = set()
    for eid, (items, _) in _answers(root).items():
        if items is None:
            exp.add((eid, None, None, True))
        else:
            exp |= {(eid, i, g, False) for i, g in enumerate(items)}
    got = {(r.example_id, r.position, r.game, r.error) for r in queries.parse_chat_answers(spark, root).collect()}
    assert got == exp


def test_mention_extractor_evaluation(spark, case):
    root, (_, _, table, _) = case
    n = errors = exact = matched = n_pred = n_exp = 0
    for items, user in _answers(root).values():
        if items is None or user is None:
            errors += 1
            continue
        text = user.split("Input text:", 1)[1] if "Input text:" in user else user
        pred = [g for _, g in mentionref.extract(text, table)]
        n += 1
        exact += pred == items
        cp, ce = collections.Counter(pred), collections.Counter(items)
        matched += sum(min(cp[k], ce[k]) for k in ce)
        n_pred += len(pred)
        n_exp += len(items)
    (r,) = queries.mention_extractor_evaluation(spark, root).collect()
    assert (r.n_examples, r.n_errors, r.n_exact) == (n, errors, exact)
    assert r.precision == (pytest.approx(matched / n_pred) if n_pred else None)
    assert r.recall == (pytest.approx(matched / n_exp) if n_exp else None)


def test_hand_rows_longest_match_and_repeats(spark):
    # made-up posts and aliases for the test
    aliases = spark.createDataFrame(
        [("star miner", "star miner"), ("sm", "star miner"), ("kart", "kart"), ("kart rally", "kart rally"),
         ("ember", "ember"), ("ember protocol", "ember protocol")],
        "alias string, game string",
    )
    posts = spark.createDataFrame(
        [("p1", "Star  Miner is great, and SM beats KART-rally!"), ("p1", "Star  Miner is great, and SM beats KART-rally!"),
         ("p2", "a small console"), ("p3", ""), ("p4", None), ("p5", "   "), ("p6", "ember ember protocol kart")],
        "post_id string, content string",
    )
    got = DictionaryExtractor(aliases).mentions(posts).select("post_id", "position", "game").collect()
    assert sorted(tuple(r) for r in got) == [
        ("p1", 0, "star miner"), ("p1", 1, "star miner"), ("p1", 2, "kart rally"),
        ("p6", 0, "ember"), ("p6", 1, "ember protocol"), ("p6", 2, "kart"),
    ]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_prompt_and_message_sql(spark, request, which):
    from quarry.plans import mentions
    from tests.oracle import assert_matches_sql

    root = request.getfixturevalue(which)
    assert_matches_sql(queries.mention_prompts(spark, root), root, mentions.MENTION_PROMPTS_SQL)
    assert_matches_sql(queries.load_chat_messages(spark, root), root, mentions.LOAD_CHAT_MESSAGES_SQL)


def test_long_post_across_scan_chunks(spark):
    """A long made-up post with hundreds of overlapping candidates, so the
    scan crosses many chunk boundaries, matches the brute-force scan."""
    import random

    # made-up aliases and post text for the test
    aliases = [("ember", "ember"), ("ember protocol", "ember protocol"), ("protocol x", "protocol x"),
               ("kart", "kart"), ("kart rally 2", "kart rally 2"), ("rally", "rally"), ("x", "x")]
    rng = random.Random(7)
    vocab = ["ember", "protocol", "x", "kart", "rally", "2", "the", "of"]
    text = " ".join(rng.choice(vocab) for _ in range(3000))
    table = mentionref.dictionary(aliases)
    exp = [(i, g) for i, (_, g) in enumerate(mentionref.extract(text, table))]
    posts = spark.createDataFrame([("long", text)], "post_id string, content string")
    ex = DictionaryExtractor(spark.createDataFrame(aliases, "alias string, game string"))
    got = sorted((r.position, r.game) for r in ex.mentions(posts).collect())
    assert len(exp) > 300 and got == exp


def test_extraction_matches_brute_force_at_larger_scale(spark, sf_large):
    _, _, _, found = _load(sf_large)
    got = sorted((r.post_id, r.position, r.game) for r in queries.extract_game_mentions(spark, sf_large).collect())
    exp = sorted((p, i, g) for p, hits in found.items() for i, (_, g) in enumerate(hits))
    assert got == exp
