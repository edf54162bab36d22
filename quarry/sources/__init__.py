"""Readers for the job inputs: Parquet tables, raw delimited text, multiline
CSV exports, JSON-lines chat records, and streams of the same."""

from quarry.sources.tables import read_table, table_path
from quarry.sources.text import (
    read_chat_jsonl,
    read_company_lines,
    read_header_csv,
    read_lines,
    read_multiline_csv,
    read_quote_lines,
)
from quarry.sources.streams import line_stream, table_stream

__all__ = [
    "line_stream",
    "read_chat_jsonl",
    "read_company_lines",
    "read_header_csv",
    "read_lines",
    "read_multiline_csv",
    "read_quote_lines",
    "read_table",
    "table_path",
    "table_stream",
]
