"""Column functions shared by the jobs.  All are built-in Spark expressions
(JVM-side, whole-stage codegen) except ``format_double_plain``."""

from quarry.functions.parsing import (
    compact_number,
    iso_date,
    parse_list_literal,
    split_pipe,
    split_stripped_list,
    strip_list_chars,
)
from quarry.functions.text import hashtags, words
from quarry.functions.time import parse_offset_timestamp, utc_date, utc_hour_start, utc_month_start, utc_year
from quarry.functions.formatting import format_double_plain, list_literal, tuple_line

__all__ = [
    "compact_number",
    "format_double_plain",
    "hashtags",
    "iso_date",
    "list_literal",
    "parse_list_literal",
    "parse_offset_timestamp",
    "split_pipe",
    "split_stripped_list",
    "strip_list_chars",
    "tuple_line",
    "utc_date",
    "utc_hour_start",
    "utc_month_start",
    "utc_year",
    "words",
]
