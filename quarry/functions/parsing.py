"""Parsing of messy text cells into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?K?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """A date written exactly ``YYYY-MM-DD`` that exists on the calendar, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def compact_number(c: Column | str) -> Column:
    """Counts such as ``18``, ``3.8K`` or ``21K`` as exact doubles.

    Digits with an optional decimal part, times 1000 when followed by an
    upper-case ``K``; the multiplication is done in decimal so that ``3.8K``
    is exactly 3800.0.  Any other form (spaces, a lower-case ``k``) is null.
    """
    c = _col(c)
    digits = F.regexp_replace(c, r"K\z", "").try_cast("decimal(38,9)")
    scaled = F.when(c.endswith("K"), digits * F.lit(1000)).otherwise(digits)
    return F.when(c.rlike(COMPACT_NUMBER_PATTERN), scaled.cast("double"))


def strip_list_chars(c: Column | str) -> Column:
    """Delete every ``[``, ``]`` and apostrophe, as the catalog jobs do."""
    return F.regexp_replace(_col(c), r"[\[\]']", "")


def split_stripped_list(c: Column | str) -> Column:
    """Strip list punctuation, split on comma-space and keep each item once.

    ``[]`` gives one empty-string item, a null cell gives null, and an item
    holding a comma is cut in two.
    """
    return F.array_distinct(F.split(strip_list_chars(c), ", "))


def split_pipe(c: Column | str) -> Column:
    """The distinct values of a pipe-separated list such as ``Drama|Horror``."""
    return F.array_distinct(F.split(_col(c), r"\|"))


# One string literal in single or double quotes, backslash escapes allowed.
# Possessive quantifiers keep the JVM regex engine from recursing per
# character on very long cells.
_ITEM = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
LIST_LITERAL_PATTERN = r"(?s)^\s*+\[\s*+(?:" + _ITEM + r"\s*+(?:,\s*+" + _ITEM + r"\s*+)*+)?\]\s*+\z"
LIST_ITEM_PATTERN = "(?s)" + _ITEM


# Plain characters, or one backslash escape.
_PIECE = r"(?s)[^\\]++|\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[0-7]{1,3}|.)"
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "a": "\a", "b": "\b", "f": "\f", "v": "\v", "\n": ""}


def _resolve(piece: Column) -> Column:
    """The text that a piece of a string literal stands for."""
    rest = F.substring(piece, 2, 10)
    hex_digits = F.when(rest.rlike(r"^(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8})\z"), F.substring(rest, 2, 8))
    code = F.coalesce(F.conv(hex_digits, 16, 10), F.when(rest.rlike(r"^[0-7]{1,3}\z"), F.conv(rest, 8, 10))).cast("bigint")
    is_char = (code < 0xD800) | code.between(0xE000, 0x10FFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(F.when(is_char, code)), 8, "0")), "UTF-32")
    named = F.create_map(*[F.lit(x) for pair in _ESCAPES.items() for x in pair])
    return F.when(~piece.startswith("\\"), piece).when(code.isNotNull(), F.coalesce(char, F.lit("\ufffd"))).otherwise(
        F.coalesce(F.try_element_at(named, rest), rest)
    )


def _unescape(item: Column) -> Column:
    """Drop the quotes around a literal and resolve its backslash escapes."""
    body = F.regexp_extract(item, r"(?s)^.(.*).\z", 1)
    pieces = F.transform(F.regexp_extract_all(body, F.lit(_PIECE), 0), _resolve)
    return F.when(body.contains("\\"), F.array_join(pieces, "")).otherwise(body)


def parse_list_literal(c: Column | str) -> Column:
    """Read a list literal of quoted strings, e.g. ``['RPG', "Kid's Lab"]``.

    Returns ``struct<items: array<string>, ok: boolean>``: a null cell gives
    null items with ok true; a cell that is not such a list gives null items
    with ok false.
    """
    c = _col(c)
    valid = c.rlike(LIST_LITERAL_PATTERN)
    raw_items = F.regexp_extract_all(c, F.lit(LIST_ITEM_PATTERN), 0)
    items = F.transform(raw_items, _unescape)
    return F.struct(
        F.when(valid, items).alias("items"),
        (c.isNull() | valid).alias("ok"),
    )
