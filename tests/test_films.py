"""Film and rating jobs checked against DuckDB SQL, brute force and the
allowed error of the approximate ones."""

import math

import pytest

from quarry import queries
from quarry.plans import films
from tests.oracle import assert_matches_sql, duck

CASES = [
    ("genre_rating_summary", films.GENRE_RATING_SUMMARY_SQL),
    ("genre_weighted_rating", films.GENRE_WEIGHTED_RATING_SQL),
    ("genre_rating_trend_per_user_cohort", films.GENRE_RATING_TREND_PER_USER_COHORT_SQL),
    ("genre_rating_by_year", films.GENRE_RATING_BY_YEAR_SQL),
    ("movie_rating_stats", films.MOVIE_RATING_STATS_SQL),
    ("unrated_movies", films.UNRATED_MOVIES_SQL),
    ("movies_per_genre", films.MOVIES_PER_GENRE_SQL),
    ("top_rated_movies_per_genre", films.TOP_RATED_MOVIES_PER_GENRE_SQL),
    ("user_activity_summary", films.USER_ACTIVITY_SUMMARY_SQL),
    ("rating_distribution", films.RATING_DISTRIBUTION_SQL),
    ("monthly_rating_volume", films.MONTHLY_RATING_VOLUME_SQL),
    ("movie_year_summary", films.MOVIE_YEAR_SUMMARY_SQL),
    ("genre_cooccurrence", films.GENRE_COOCCURRENCE_SQL),
    ("rating_sessions_stream", films.RATING_SESSIONS_SQL),
    ("ratings_latest_upsert", films.RATINGS_LATEST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(queries, name)(spark, root), root, sql)


GENRE_ROWS_SQL = """
SELECT genre, rating, user_id FROM ratings r
JOIN (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) g USING (movie_id)
WHERE rating IS NOT NULL
"""


@pytest.mark.parametrize("which", ["sf", "odd", "sf_large"])
def test_approx_distinct_raters_within_error(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.genre: r for r in queries.approx_distinct_raters_per_genre(spark, root).collect()}
    exact = duck(root).sql(
        f"SELECT genre, COUNT(*), COUNT(DISTINCT user_id) FROM ({GENRE_ROWS_SQL}) GROUP BY genre"
    ).fetchall()
    assert set(got) == {g for g, _, _ in exact}
    for genre, n, d in exact:
        assert got[genre].n_ratings == n
        assert abs(got[genre].n_raters - d) <= 0.05 * d


@pytest.mark.parametrize("which", ["sf", "odd", "sf_large"])
def test_approx_quantiles_within_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.genre: r for r in queries.approx_rating_quantiles_per_genre(spark, root).collect()}
    con = duck(root)
    values = {}
    for genre, rating in con.sql(f"SELECT genre, rating FROM ({GENRE_ROWS_SQL})").fetchall():
        values.setdefault(genre, []).append(rating)
    assert set(got) == set(values)
    for genre, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[genre].n_ratings == n
        for q, v in ((0.25, got[genre].p25), (0.5, got[genre].p50), (0.75, got[genre].p75)):
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_merge_latest_ratings_is_idempotent(spark):
    from datetime import datetime, timezone

    def t(h):
        return datetime(2020, 1, 1, h, tzinfo=timezone.utc)

    first = spark.createDataFrame(
        [(1, 10, 3.0, t(1)), (1, 10, 4.0, t(2)), (2, 10, None, t(3)), (1, 11, 2.0, t(1)), (1, 11, 5.0, t(1))],
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
    )
    later = spark.createDataFrame(
        [(1, 10, 1.0, t(0)), (1, 10, 2.5, t(5)), (3, 12, 4.5, t(1))],
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
    )
    once = films.merge_latest_ratings(None, first)
    assert sorted((r.user_id, r.movie_id, r.rating) for r in once.collect()) == [(1, 10, 4.0), (1, 11, 5.0)]
    merged = films.merge_latest_ratings(once, later)
    again = films.merge_latest_ratings(merged, later)
    expect = [(1, 10, 2.5), (1, 11, 5.0), (3, 12, 4.5)]
    assert sorted((r.user_id, r.movie_id, r.rating) for r in merged.collect()) == expect
    assert sorted((r.user_id, r.movie_id, r.rating) for r in again.collect()) == expect


def test_upsert_into_keyed_table_is_idempotent(spark, sf, tmp_out):
    from quarry.sinks.keyed import read_current

    ratings = spark.read.parquet(f"{sf}/ratings.parquet")
    path = f"{tmp_out}/latest"
    early, late = ratings.filter("user_id % 2 = 0"), ratings
    assert films.upsert_latest_ratings(path, early) == 1
    assert films.upsert_latest_ratings(path, late) == 2
    assert films.upsert_latest_ratings(path, late) == 3
    got = sorted(tuple(r) for r in read_current(spark, path, films.LATEST_RATINGS_SCHEMA).collect())
    exp = sorted(tuple(r) for r in films.latest_ratings(ratings).collect())
    assert got == exp
