"""Top rows per group, planned so that a hot group never lands whole in one task.

* ``first_row_per_group`` is an aggregate (``min`` of an ordering struct), so
  partial aggregation collapses every group map-side before the shuffle.
* ``top_k_per_group`` and ``rows_at_group_max`` are ranking windows over a
  ``<= k`` filter; Spark inserts a ``WindowGroupLimit`` below the shuffle, so
  each map task forwards at most ``k`` rows (plus ties) per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row bound under which a dimension table may be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, known_rows: int | None = None
) -> DataFrame:
    """Hint ``df`` for broadcast only after counting it (or given its row
    count): a side over ``max_rows`` rows is left to the planner's shuffle
    join."""
    n = df.count() if known_rows is None else known_rows
    return F.broadcast(df) if n <= max_rows else df


def first_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    fields: Sequence[str],
) -> DataFrame:
    """The first row of each group under ``order`` (ascending struct order).

    ``order`` must make rows unique within a group for a deterministic result;
    put the tie-break columns last.  Rows with a null in ``order`` should be
    removed by the caller.
    """
    names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order, names)], *[F.col(f) for f in fields])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[f].alias(f) for f in fields])


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Up to ``k`` rows per group numbered from 1 in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def rows_at_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Every row whose non-null ``value`` equals its group's maximum (ties kept)."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (
        df.filter(F.col(value).isNotNull())
        .withColumn("_rk", F.rank().over(w))
        .filter(F.col("_rk") == 1)
        .drop("_rk")
    )
