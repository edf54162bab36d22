"""First and last values of a daily series per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_endpoints(
    df: DataFrame,
    keys: Sequence[str],
    date: str = "trade_date",
    open_: str = "open",
    close: str = "close",
) -> DataFrame:
    """Per group: earliest and latest date, the lowest open on the earliest
    date and the highest close on the latest date, and the distinct days.

    Both endpoints are ``min``/``max`` of a (date, price) struct, so the job is
    one partially aggregated shuffle; no series is ever gathered in a task.
    """
    return df.groupBy(*keys).agg(
        F.min(F.struct(F.col(date).alias("d"), F.col(open_).alias("p"))).alias("_first"),
        F.max(F.struct(F.col(date).alias("d"), F.col(close).alias("p"))).alias("_last"),
        F.count_distinct(date).alias("n_days"),
    ).select(
        *keys,
        F.col("_first.d").alias("first_date"),
        F.col("_last.d").alias("last_date"),
        F.col("_first.p").alias("first_open"),
        F.col("_last.p").alias("last_close"),
        "n_days",
    )
