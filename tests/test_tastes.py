"""Recommendations against all predictions of the model, and similar films against DuckDB SQL."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry import queries
from quarry.operators.numbering import dense_numbers
from quarry.plans import tastes
from tests.oracle import assert_matches_sql

PAIRS = "user_id long, movie_id long, rating double"


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_similar_movies_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(queries.similar_movies(spark, root), root, tastes.SIMILAR_MOVIES_SQL)


def test_very_active_users_are_cut_into_chunks(spark, sf):
    tables = [spark.read.parquet(f"{sf}/{name}.parquet") for name in ("movies", "ratings")]
    whole, cut = (sorted(map(tuple, tastes.similar_movies(*tables, chunk=n).collect())) for n in (1000, 3))
    assert whole == cut and whole


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_held_out_ratings_are_predicted(spark, request, which):
    root = request.getfixturevalue(which)
    rated = tastes.current_ratings(*(spark.read.parquet(f"{root}/{name}.parquet") for name in ("movies", "ratings"))).toPandas()
    held_out = (rated.user_id + rated.movie_id) % 5 == 0
    truth, mean = rated[held_out], rated[~held_out].rating.mean()
    found = truth.merge(queries.recommend_movies(spark, root).toPandas(), on=["user_id", "movie_id"], how="outer")
    assert len(found) == len(truth) and found.predicted.notna().all()
    error = lambda guess: float(np.sqrt(np.mean((truth.rating - guess) ** 2)))
    assert np.sqrt(np.mean((found.rating - found.predicted) ** 2)) <= 1.05 * error(mean)


@pytest.fixture(scope="module")
def liking(spark):
    """Made-up ratings: even users love even films and dislike odd ones, odd users the other way round."""
    rng = np.random.default_rng(1)
    rows = [(u << 40, f, 5.0 if (u + f) % 2 == 0 else 1.0) for u in range(40) for f in range(50) if rng.random() < (0.9 if u == 3 else 0.4)]
    return spark.createDataFrame(rows, PAIRS), rows


def test_recommends_the_best_films_not_yet_rated(spark, liking, tmp_path):
    rated, rows = liking
    tastes.fit_tastes(rated).save(str(tmp_path / "model"))
    model = tastes.load_tastes(spark, str(tmp_path / "model"))
    newcomer = spark.createDataFrame([(999, 7, 4.0)], PAIRS)
    everyone = rated.unionByName(newcomer)
    got = {}
    for r in tastes.recommend_films(model, everyone, 5).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.movie_id, round(r.predicted, 4)))
    pairs = everyone.select("user_id").distinct().crossJoin(rated.select("movie_id").distinct())
    seen = {(u, f) for u, f, _ in [*rows, (999, 7, 4.0)]}
    every = {}
    for r in tastes.predict_ratings(model, pairs).collect():
        if (r.user_id, r.movie_id) not in seen:
            every.setdefault(r.user_id, []).append((r.movie_id, round(r.predicted, 4)))
    assert set(got) == set(every) and 999 in got
    for user, films in every.items():
        best = sorted((p for _, p in films), reverse=True)[:5]
        assert [p for _, p in got[user]] == pytest.approx(best, abs=2e-4)
        assert set(got[user]) <= set(films)
        if user != 999:
            assert all(p > 3 for f, p in films if (f + (user >> 40)) % 2 == 0)


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000).select((F.col("id") % 700 * 10**12).alias("x")).repartition(7)
    got = dense_numbers(rows.unionByName(spark.createDataFrame([(None,)], "x long")), "x")
    assert sorted(r.number for r in got.collect()) == list(range(1, 701))
    assert dense_numbers(rows.limit(0), "x").collect() == []
