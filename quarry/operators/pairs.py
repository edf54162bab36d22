"""Unordered pairs of distinct values listed on the same row.

Pairs are formed inside one row from that row's own list, so no shuffle or
self-join is involved.  The list sizes this is used with are bounded: the
genres of one film, or the distinct games (from a fixed dictionary) of one
post.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_distinct(values: Column) -> Column:
    """Distinct non-null values in ascending order."""
    return F.array_sort(F.array_distinct(F.filter(values, lambda v: v.isNotNull())))


def in_row_pairs(distinct: Column) -> Column:
    """``array<struct<a, b>>`` of the pairs ``a < b`` of a sorted array of
    distinct values (see ``sorted_distinct``).  Pass a column reference, not
    an expression, so the array is not recomputed inside the lambdas."""
    nested = F.transform(
        distinct,
        lambda a, i: F.transform(
            F.slice(distinct, i + 2, F.greatest(F.size(distinct) - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias("a"), b.alias("b")),
        ),
    )
    return F.flatten(nested)
