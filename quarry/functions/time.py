"""Time helpers that give UTC calendar values whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSET_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_offset_timestamp(c: Column | str) -> Column:
    """``2022-11-20 00:00:03+00:00`` as a timestamp; null if it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(OFFSET_TIMESTAMP_FORMAT))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def utc_year(c: Column | str) -> Column:
    return F.year(utc_date(c))


def utc_month_start(c: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(c), "month")


def utc_hour_start(c: Column | str) -> Column:
    """The whole UTC hour of a timestamp."""
    seconds = F.unix_seconds(_col(c))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
