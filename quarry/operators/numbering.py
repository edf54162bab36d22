"""Dense integer numbers for the values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_spark_checkpoint_dir


def dense_numbers(df: DataFrame, column: str, first: int = 1) -> DataFrame:
    """``column, number``: each distinct non-null value with a number from ``first`` on, without gaps.

    Values are numbered within their partitions and then shifted by the sizes
    of the partitions before, so no task sees them all.  The values are
    checkpointed first, which keeps their places if an executor is lost.
    """
    ensure_spark_checkpoint_dir(df.sparkSession)
    at = F.monotonically_increasing_id()
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    placed = values.select(column, F.shiftright(at, 33).alias("_part"), at.bitwiseAND(F.lit((1 << 33) - 1)).alias("_at")).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    shifts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return placed.join(shifts, "_part").select(column, (F.col("_before") + F.col("_at") + first).alias("number"))
