"""Prompt packing checked against a sequential Python packer, including
small limits and many partitions so groups carry across partitions."""

import pandas as pd
import pytest

from quarry import queries
from quarry.plans import mentions


def sequential(pairs, limit):
    groups, cur = [], None
    for pid, text in pairs:
        if cur is not None and cur[0] + 1 + len(text) <= limit:
            cur = (cur[0] + 1 + len(text), cur[1] + [(pid, text)])
        else:
            if cur is not None:
                groups.append(cur[1])
            cur = (len(text), [(pid, text)])
    if cur is not None:
        groups.append(cur[1])
    return [
        (i, len(g), g[0][0], g[-1][0], "\n".join(t for _, t in g)) for i, g in enumerate(groups)
    ]


def _pairs(root):
    posts = pd.read_parquet(f"{root}/posts.parquet")
    posts = posts[posts.content.notna() & (posts.content != "")].drop_duplicates("post_id")
    return sorted(zip(posts.post_id, posts.content), key=lambda p: p[0].encode("utf-8"))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_default_limit_matches_sequential(spark, request, which):
    root = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in queries.prompt_packing(spark, root).collect())
    assert got == sequential(_pairs(root), 4000)


@pytest.mark.parametrize("limit,parts", [(60, 7), (300, 16), (1, 3), (100000, 5)])
def test_small_limits_and_many_partitions(spark, sf, limit, parts):
    posts = spark.read.parquet(f"{sf}/posts.parquet")
    got = sorted(tuple(r) for r in mentions.prompt_packing(posts, limit, parts).collect())
    assert got == sequential(_pairs(sf), limit)


def test_hand_rows(spark):
    # made-up posts for the test, one longer than the limit
    rows = [("a", "xx"), ("b", "yyy"), ("c", "z" * 20), ("d", "w"), ("e", "v"), ("f", "")]
    posts = spark.createDataFrame(rows, "post_id string, content string")
    got = sorted(tuple(r) for r in mentions.prompt_packing(posts, 8, 3).collect())
    assert got == [(0, 2, "a", "b", "xx\nyyy"), (1, 1, "c", "c", "z" * 20), (2, 2, "d", "e", "w\nv")]
