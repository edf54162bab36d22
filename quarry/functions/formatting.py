"""Output formatting: tuple-shaped report lines and list literals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def format_double_plain(values: pd.Series) -> pd.Series:
    """The shortest decimal that reads back as the same double, in plain
    notation with at least one digit after the point (``100.0``, ``1e-05`` as
    ``0.00001``).  The JVM's ``Double.toString`` is not always shortest, so
    this small formatter runs vectorised in Python on report rows only."""

    def fmt(x: float) -> str | None:
        if x is None or pd.isna(x):
            return None
        text = np.format_float_positional(float(x), unique=True, trim="-")
        return text if "." in text else text + ".0"

    return values.map(fmt)


def quote_literal(c: Column) -> Column:
    """A string in single quotes, or in double quotes if it holds an apostrophe."""
    return F.when(F.instr(c, "'") > 0, F.concat(F.lit('"'), c, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), c, F.lit("'"))
    )


def list_literal(items: Column) -> Column:
    """``['a', "b's"]`` for an array of names; ``[]`` when empty."""
    return F.concat(F.lit("["), F.array_join(F.transform(items, quote_literal), ", "), F.lit("]"))


def tuple_line(*values: Column) -> Column:
    """``('v1', 'v2', ...)``: each value in single quotes, comma-space joined."""
    quoted = [F.concat(F.lit("'"), v, F.lit("'")) for v in values]
    return F.concat(F.lit("("), F.concat_ws(", ", *quoted), F.lit(")"))
