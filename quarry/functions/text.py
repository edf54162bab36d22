"""Word and hashtag extraction, JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"
# A hashtag is '#' and a maximal run of Unicode letters, digits and underscores.
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"


def words(c: Column | str) -> Column:
    """Lower-cased words of a text, in order; empty for null or blank text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        F.regexp_extract_all(F.lower(c), F.lit(WORD_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def hashtags(c: Column | str) -> Column:
    """Distinct lower-cased hashtags of a text, each with its ``#``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_distinct(
        F.transform(F.regexp_extract_all(c, F.lit(HASHTAG_PATTERN), 0), lambda h: F.lower(h))
    )
