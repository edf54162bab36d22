"""Game catalog jobs checked against DuckDB SQL and brute-force Python."""

import pandas as pd
import pytest

from quarry import queries
from quarry.functions.parsing import parse_list_literal
from quarry.plans import games
from tests import listlit
from tests.oracle import assert_matches_sql

CASES = [
    ("top_game_per_genre", games.TOP_GAME_PER_GENRE_SQL),
    ("top_game_per_team", games.TOP_GAME_PER_TEAM_SQL),
    ("top_games_per_genre_with_ties", games.TOP_GAMES_PER_GENRE_WITH_TIES_SQL),
    ("genre_review_summary", games.GENRE_REVIEW_SUMMARY_SQL),
    ("team_summary", games.TEAM_SUMMARY_SQL),
    ("game_genre_counts", games.GAME_GENRE_COUNTS_SQL),
    ("duplicate_game_titles", games.DUPLICATE_GAME_TITLES_SQL),
    ("genre_review_keywords", games.GENRE_REVIEW_KEYWORDS_SQL),
    ("game_release_year_summary", games.GAME_RELEASE_YEAR_SUMMARY_SQL),
    ("game_popularity_parsed", games.GAME_POPULARITY_PARSED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(queries, name)(spark, root), root, sql)


HAND_CELLS = [
    "['RPG', 'Indie']",
    '["Kid\'s Lab"]',
    "[]",
    "  [ 'a' ,\"b, Inc.\" ]  ",
    "['x\\'y', 'line\\nbreak', 'back\\\\slash']",
    "nope",
    "'abc'",
    "['a', 'b",
    "['a',]",
    "[1, 2]",
    "['a'] trailing",
    "['a' 'b']",
    None,
    "['" + "word " * 20000 + "']",
]


def test_list_literal_parser_matches_scanner(spark):
    df = spark.createDataFrame(pd.DataFrame({"c": HAND_CELLS}))
    got = df.select(parse_list_literal("c").alias("p")).collect()
    for cell, row in zip(HAND_CELLS, got):
        expected = listlit.parse(cell)
        if cell is None:
            assert row.p["items"] is None and row.p["ok"]
        elif expected is None:
            assert row.p["items"] is None and not row.p["ok"], cell
        else:
            assert row.p["ok"] and list(row.p["items"]) == expected, cell


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_ingest_games_lists_match_scanner(spark, request, which):
    root = request.getfixturevalue(which)
    raw = pd.read_parquet(f"{root}/games.parquet").set_index("game_id")
    typed = queries.ingest_games(spark, root).toPandas().set_index("game_id")
    assert len(typed) == len(raw)
    for gid, row in typed.iterrows():
        errors = False
        for src, dst in (("team", "teams"), ("genres", "genres"), ("reviews", "reviews")):
            cell = raw.at[gid, src]
            cell = None if pd.isna(cell) else cell
            exp = listlit.parse(cell)
            got = row[dst]
            if cell is not None and exp is None:
                errors = True
                assert got is None
            elif exp is None:
                assert got is None
            else:
                assert list(got) == exp
        assert bool(row["parse_error"]) == errors


def _components_brute(cells):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cell in cells:
        teams = listlit.parse(cell) if cell is not None else None
        if not teams:
            continue
        for t in teams:
            parent.setdefault(t, t)
        for t in teams[1:]:
            a, b = find(teams[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    out = {}
    for members in groups.values():
        for t in members:
            out[t] = (min(members), len(members))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_team_components_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    cells = [None if pd.isna(c) else c for c in pd.read_parquet(f"{root}/games.parquet")["team"]]
    got = {r.team: (r.component, r.n_teams) for r in queries.team_collaboration_components(spark, root).collect()}
    assert got == _components_brute(cells)
