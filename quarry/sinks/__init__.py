"""Batch and streaming sinks.

Batch writers always overwrite their target folder, so a re-run replaces
its own output.  Micro-batch writers key what they write by the batch id, so
a batch replayed after a failure replaces its own rows instead of adding
copies.
"""

from quarry.sinks.files import (
    preview,
    write_delimited,
    write_json_lines,
    write_lines,
    write_partitioned,
    write_table,
    write_tuple_lines,
)
from quarry.sinks.streams import jdbc_batch_writer, keyed_log_writer, snapshot_writer

__all__ = [
    "jdbc_batch_writer",
    "keyed_log_writer",
    "preview",
    "snapshot_writer",
    "write_delimited",
    "write_json_lines",
    "write_lines",
    "write_partitioned",
    "write_table",
    "write_tuple_lines",
]
