"""Joins of events by time against DuckDB SQL, and streams of them across a restart."""

import datetime as dt

import pytest

from quarry import queries
from quarry.plans import events
from quarry.sources import schemas
from quarry.sources.streams import table_stream
from quarry.streaming.events import current_rating_sessions, start_purchases_after_views, start_rating_sessions
from quarry.streaming.runner import run_available
from tests.oracle import assert_matches_sql

CASES = [
    ("last_click_before_error", events.LAST_CLICK_BEFORE_ERROR_SQL),
    ("purchases_after_views_stream", events.PURCHASES_AFTER_VIEWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(queries, name)(spark, root), root, sql)


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def frame(spark, rows):
    return spark.createDataFrame([(i, ts, user, kind, 1.0, "{}") for i, ts, user, kind in rows], schemas.EVENTS)


def test_clicks_at_the_time_of_the_error_do_not_count(spark):
    # made-up events for the test
    rows = [(1, at(0), 7, "click"), (2, at(0), 7, "click"), (3, at(90), 7, "error"), (4, at(90), 7, "click"), (5, at(91), 7, "error"),
            (5, at(91), 7, "error"), (6, at(5), 8, "error"), (7, None, 8, "click"), (8, at(1), None, "click"), (9, at(300), 7, "error")]
    got = sorted((r.error_id, r.click_id) for r in events.last_click_before_error(frame(spark, rows)).collect())
    assert got == [(3, 2), (5, 4), (6, None), (9, 4)]
    assert events.last_click_before_error(frame(spark, [])).collect() == []


def test_matches_once_whichever_side_arrives_first(spark, tmp_path):
    # made-up events for the test: a purchase arrives before its view, and both arrive again after a restart
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    batches = [[(1, at(60), 7, "purchase"), (2, at(0), 7, "view")], [(3, at(59), 7, "view"), (4, at(60), 7, "view")], [(1, at(60), 7, "purchase"), (3, at(59), 7, "view"), (5, at(61), 7, "purchase")]]
    for i, rows in enumerate(batches):
        frame(spark, rows).coalesce(1).write.parquet(f"{feed}/events-{i}.parquet")
        stream = table_stream(spark, feed, "events")
        run_available(start_purchases_after_views(stream, out, str(tmp_path / "checkpoint"), available_now=True))
    got = sorted((r.view_id, r.purchase_id) for r in spark.read.parquet(out).collect())
    assert got == [(2, 1), (3, 1), (3, 5), (4, 5)]


def test_late_ratings_join_sittings_without_state_in_memory(spark, tmp_path):
    # made-up ratings for the test: the second batch comes after a restart and holds a rating between two earlier ones
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    batches = [[(1, 1, 2.0, at(0)), (1, 2, 3.0, at(40)), (1, 3, 5.0, at(70)), (2, 1, None, at(0))], [(1, 4, 4.0, at(20)), (2, 2, 1.0, at(5))]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.RATINGS).coalesce(1).write.parquet(f"{feed}/ratings-{i}.parquet")
        query = start_rating_sessions(table_stream(spark, feed, "ratings"), out, str(tmp_path / "checkpoint"), available_now=True)
        run_available(query)
        assert not query.lastProgress["stateOperators"]
    got = sorted((r.user_id, r.session_start.minute, r.session_end.minute, r.n_ratings, r.mean_rating) for r in current_rating_sessions(spark, out).collect())
    assert got == [(1, 0, 40, 3, 3.0), (1, 10, 10, 1, 5.0), (2, 5, 5, 1, 1.0)]
