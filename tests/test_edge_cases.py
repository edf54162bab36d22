"""Hand-written edge cases: small made-up rows with headers, zero opens,
64-bit volumes, ties, unlisted symbols, short lines, orphans, empty and null
lists and compact counts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.functions.predicates import has_year_prefix, is_numeric_id
from quarry.plans import films, games, markets
from quarry.sinks.files import preview
from quarry.sources.text import read_company_lines, read_quote_lines

# made-up exchange lines for the test: a header, a zero open, a 64-bit volume,
# a flat year, a tie, an unlisted symbol and a short line
QUOTE_LINES = """f0,symbol,date,open,f4,f5,close,volume,f8
X,AAA,2001-12-28,14,0,0,15,200,0
X,AAA,2001-01-02,10,0,0,11,100,0
X,BBB,2001-03-01,4,0,0,8,50,0
X,CCC,2001-03-01,0,0,0,5,3000000000,0
X,DDD,2002-06-03,9,0,0,9,70,0
X,AAA,2002-06-03,8,0,0,10,70,0
X,ZZZ,2002-06-03,1,0,0,9,999,0
X,AAA,2002-06-04,1,2
"""
COMPANY_LINES = "AAA\tA\t2000\tTech\tx\nBBB\tB\tn/a\tTech\tx\nCCC\tC\t1999\tn/a\tx\nDDD\tD\t1998\tEnergy\tx\nshort\tline\n"


@pytest.fixture()
def market(spark):
    d = tempfile.mkdtemp(prefix="quarry-edge-")
    with open(os.path.join(d, "q.csv"), "w") as f:
        f.write(QUOTE_LINES)
    with open(os.path.join(d, "c.tsv"), "w") as f:
        f.write(COMPANY_LINES)
    return read_quote_lines(spark, os.path.join(d, "q.csv")), read_company_lines(spark, os.path.join(d, "c.tsv"))


def test_top_sector_per_year(market):
    quotes, companies = market
    got = sorted(tuple(r) for r in markets.top_sector_per_year(quotes, companies).collect())
    assert got == [(2001, "n/a", 3000000000), (2002, "Energy", 70)]


def test_top_growth_per_sector_year(market):
    quotes, companies = market
    got = [tuple(r) for r in markets.top_growth_per_sector_year(quotes, companies).collect()]
    assert got == [("Tech", 2001, "BBB", 100.0), ("Tech", 2002, "AAA", 25.0)]


def test_growth_report_lines(market):
    quotes, companies = market
    got = [r.line for r in markets.growth_report_lines(quotes, companies).collect()]
    assert got == ["('Tech', '2001', 'BBB', '100.0%')", "('Tech', '2002', 'AAA', '25.0%')"]


def test_company_lines_keep_five_fields(market):
    _, companies = market
    assert companies.count() == 4


def test_mean_of_means_and_unrated(spark):
    # made-up films and ratings for the test, with an orphan rating
    movies = spark.createDataFrame([(1, "One (2001)", "A|B"), (2, "Two", "A"), (3, "Three (1999)", "A|C")],
                                   "movie_id bigint, title string, genres string")
    ratings = spark.createDataFrame([(1, 1, 5.0), (2, 1, 5.0), (3, 1, 5.0), (1, 2, 1.0), (1, 9, 2.0)],
                                    "user_id bigint, movie_id bigint, rating double")
    got = {r.genre: (r.avg_rating, r.n_movies) for r in films.genre_rating_summary(movies, ratings).collect()}
    assert got == {"A": (3.0, 3), "B": (5.0, 1), "C": (None, 1)}


GAME_ROWS = [
    ("Alpha", "['North', 'South, Inc.']", 4.0, "['RPG', 'Indie']", "['good']", "3.8K"),
    ("Beta", "['North']", 3.0, "['RPG']", "['ok', 'bad']", "3.8K"),
    ("Gamma", '["Kid\'s Lab"]', None, "[]", "[]", "18"),
    ("Delta", None, 2.0, "['Quiz']", "['a\nb']", None),
]


@pytest.fixture()
def catalog(spark):
    # made-up catalog rows for the test
    return spark.createDataFrame(
        GAME_ROWS, "title string, team string, rating double, genres string, reviews string, playing string"
    )


def test_top_game_per_genre(catalog):
    got = sorted(tuple(r) for r in games.top_game_per_genre(catalog).collect())
    assert got == [("Alpha", "Indie", 3800.0), ("Alpha", "RPG", 3800.0), ("Gamma", "", 18.0)]


def test_top_game_per_team(catalog):
    got = sorted(tuple(r) for r in games.top_game_per_team(catalog).collect())
    assert got == [
        ("Alpha", "Inc.", 3800.0), ("Alpha", "North", 3800.0), ("Alpha", "South", 3800.0), ("Gamma", '"Kids Lab"', 18.0)
    ]


def test_genre_review_summary(catalog):
    got = {r.genre: (r.avg_rating, r.avg_review_length) for r in games.genre_review_summary(catalog).collect()}
    assert got == {"RPG": (3.5, 5.5), "Indie": (4.0, 4.0), "": (None, 0.0), "Quiz": (2.0, 3.0)}


def test_a_value_listed_twice_counts_once(spark):
    # made-up films for the test
    catalog = spark.createDataFrame([(1, "One (2001)", "A|A|B"), (2, "Two (2001)\n", "B")], "movie_id long, title string, genres string")
    stars = spark.createDataFrame([(u, 1, 4.0, None) for u in range(60)] + [(u, 2, 2.0, None) for u in range(60)], "user_id long, movie_id long, rating double, rated_at timestamp")
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(films.movies_per_genre(catalog)) == [("A", 1), ("B", 2)]
    assert rows(films.genre_rating_summary(catalog, stars)) == [("A", 4.0, 1), ("B", 3.0, 2)]
    assert rows(films.genre_weighted_rating(catalog, stars)) == [("A", 60, 4.0), ("B", 120, 3.0)]
    assert [r.n_ratings for r in films.genre_rating_by_year(catalog, stars.withColumn("rated_at", F.timestamp_seconds(F.lit(0)))).orderBy("genre").collect()] == [60, 120]
    assert rows(films.approx_distinct_raters_per_genre(catalog, stars)) == [("A", 60, 60), ("B", 120, 60)]
    assert rows(films.approx_rating_quantiles_per_genre(catalog, stars)) == [("A", 60, 4.0, 4.0, 4.0), ("B", 120, 2.0, 2.0, 4.0)]
    assert [(r.genre, r.rank, r.movie_id) for r in films.top_rated_movies_per_genre(catalog, stars).collect()] == [("A", 1, 1), ("B", 1, 1), ("B", 2, 2)]


def test_a_studio_listed_twice_makes_one_game(spark):
    # made-up game for the test: both names end in "Inc." once split
    rows = spark.createDataFrame([("['Aba, Inc.', 'Cad, Inc.']", 4.0, "3")], "team string, rating double, playing string")
    assert sorted(tuple(r) for r in games.team_summary(rows).collect()) == [("Aba", 1, 4.0, 3.0), ("Cad", 1, 4.0, 3.0), ("Inc.", 1, 4.0, 3.0)]


def test_patterns_hold_to_the_very_end(spark):
    row = spark.createDataFrame([("12\n", "Mar 4, 1983\n", "12", "2004 x")], "id string, date string, plain string, line string")
    assert tuple(row.select(is_numeric_id("id"), is_numeric_id("plain"), has_year_prefix("line"), has_year_prefix("date")).first()) == (False, True, True, False)
    listed = spark.createDataFrame([("A", "a", "2004\n", "s", "i"), ("B", "b", "2004", "s", "i")], "symbol string, name string, ipo_year string, sector string, industry string")
    assert sorted((r.symbol, r.ipo_year) for r in markets.ingest_companies(listed).collect()) == [("A", None), ("B", 2004)]
    fields = {c: "x" for c in games.NON_ID_COLUMNS} | {"rating": 1.0}
    dated = spark.createDataFrame([{**fields, "release_date": d} for d in ("Mar 4, 1983\n", "Mar 5, 1983")])
    assert [tuple(r) for r in games.game_release_year_summary(dated).collect()] == [(1983, 1, 1.0)]


def test_preview_prints_the_first_rows(spark, capfd):
    preview(spark.range(5).orderBy("id"), 2)
    assert "only showing top 2 rows" in capfd.readouterr().out
