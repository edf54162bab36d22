"""Row predicates and positional projections for raw delimited lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_field_count(value: Column | str, sep: str, n: int) -> Column:
    """True when a line splits into exactly ``n`` fields on ``sep`` (a regex)."""
    return F.size(F.split(_col(value), sep)) == n


def has_year_prefix(c: Column | str) -> Column:
    """True when the first four characters read as an integer year."""
    return F.substring(_col(c), 1, 4).try_cast("int").isNotNull()


def is_numeric_id(c: Column | str) -> Column:
    """True when the text is all digits (drops continuation lines and headers)."""
    return _col(c).rlike(r"^[0-9]+\z")


def is_non_empty(c: Column | str) -> Column:
    """Not null and not empty; blank text passes."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def is_gain(open_: Column | str, close: Column | str) -> Column:
    """A period that opened above zero and closed higher."""
    o, c = _col(open_), _col(close)
    return (o > 0) & (o < c)


def project_fields(df: DataFrame, value: str, sep: str, fields: Sequence[tuple[int, str]]) -> DataFrame:
    """Pick fields of a delimited line by position: ``[(0, "id"), (2, "likes")]``.
    Works the same on a stream; a missing field is null."""
    parts = F.split(F.col(value), sep)
    return df.select(*[F.get(parts, i).alias(name) for i, name in fields])
