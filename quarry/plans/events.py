"""Joins of user events by time: what a user did before an error or a purchase.

Rows without a user or a time are skipped, and repeated rows are one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.time import utc_hour_start


def events_of(events: DataFrame, *kinds: str) -> DataFrame:
    """``event_id, user_id, ts, event_type`` of the given types."""
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    return events.where(known & F.col("event_type").isin(*kinds)).select("event_id", "user_id", "ts", "event_type")


def last_click_before_error(events: DataFrame) -> DataFrame:
    """Each error with the user's latest click strictly before it, nulls if there is none.

    Of several clicks at that time the one with the largest id counts.  A
    user's events are ordered within each hour, and the last clicks of earlier
    hours come from a second, much smaller window; so a user with a large part
    of all events is spread over the hours.
    """
    rows = events_of(events, "click", "error").distinct().withColumns({"_hour": utc_hour_start("ts"), "_at": F.unix_micros("ts")})
    click = F.max(F.when(F.col("event_type") == "click", F.struct("ts", "event_id")))
    earlier = Window.partitionBy("user_id", "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    errors = rows.withColumn("_within", click.over(earlier)).where("event_type = 'error'")
    hours = rows.groupBy("user_id", "_hour").agg(click.alias("_last"), F.max(F.col("event_type") == "error").alias("_errors"))
    past = Window.partitionBy("user_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.withColumn("_before", F.max("_last").over(past)).where("_errors").select("user_id", "_hour", "_before")
    found = errors.join(before, ["user_id", "_hour"]).withColumn("_click", F.coalesce("_within", "_before"))
    return found.select(
        F.col("event_id").alias("error_id"),
        "user_id",
        F.col("ts").alias("error_ts"),
        F.col("_click.event_id").alias("click_id"),
        F.col("_click.ts").alias("click_ts"),
    )


def purchases_after_views(events: DataFrame, delay: str = "30 days") -> DataFrame:
    """Each purchase with every view by the same user in the hour before it, on a stream.

    Either side may come first.  Rows up to ``delay`` behind the newest time
    still match; older state is dropped, so it stays bounded in event time.
    """

    def side(kind: str) -> DataFrame:
        names = [f"{kind}_id", f"{kind}_user", f"{kind}_ts"]
        rows = events_of(events, kind).select("event_id", "user_id", "ts").toDF(*names)
        return rows.withWatermark(f"{kind}_ts", delay).dropDuplicates(names)

    same = F.col("view_user") == F.col("purchase_user")
    within = (F.col("purchase_ts") > F.col("view_ts")) & (F.col("purchase_ts") <= F.col("view_ts") + F.expr("INTERVAL 60 MINUTES"))
    return side("view").join(side("purchase"), same & within).select(F.col("view_user").alias("user_id"), "view_id", "view_ts", "purchase_id", "purchase_ts")


# ---------------------------------------------------------------------------
# DuckDB SQL stating what each job returns, used by the tests.

LAST_CLICK_BEFORE_ERROR_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT a.event_id AS error_id, a.user_id, a.ts AS error_ts, arg_max(c.event_id, (c.ts, c.event_id)) AS click_id, MAX(c.ts) AS click_ts
FROM (SELECT * FROM e WHERE event_type = 'error') a
LEFT JOIN (SELECT * FROM e WHERE event_type = 'click') c ON c.user_id = a.user_id AND c.ts < a.ts
GROUP BY ALL
"""

PURCHASES_AFTER_VIEWS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ts, event_type FROM events)
SELECT v.user_id, v.event_id AS view_id, v.ts AS view_ts, p.event_id AS purchase_id, p.ts AS purchase_ts
FROM e v JOIN e p ON v.user_id = p.user_id AND p.ts > v.ts AND p.ts <= v.ts + INTERVAL 60 MINUTE
WHERE v.event_type = 'view' AND p.event_type = 'purchase'
"""
