"""Web pages in WARC archives with a two-level index of captures.

Every record is a gzip member of its own, so it can be read without the rest
of its archive.  The index lists captures in order of their reversed-host URL
key, thousands of lines to a compressed block; a sparse directory holds the
first and last key of each block and where it lies.  Looking up a URL takes a
binary search in the directory, one block and one range read.

Archives and index blocks are written by the tasks themselves, under a name
of their own for every attempt.  Only files named by a stored table count, so
what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.session import scratch_path

CAPTURES = "key string, archive string, offset long, length long"
DIRECTORY = "first_key string, last_key string, file string, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
LINES_PER_BLOCK = 3000
READ_BYTES = 4 << 20
GZIP = 31
UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def url_key(url: str | None) -> str:
    """The URL with its host reversed, such as `org,example,www)/path?query`; captures of a host sort together."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return UNSAFE.sub("", url or "").lower()
    return UNSAFE.sub("", f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""))


def gzip_member(data: bytes, level: int) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def record(page: int | None, url: str | None, html: bytes, digest: str, original: int | None, written: str) -> bytes:
    """One WARC record; a revisit names the page it repeats and keeps only the HTTP header."""
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + (html if original is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: {name(page)}",
        f"WARC-Date: {written}",
        f"WARC-Target-URI: {UNSAFE.sub(lambda m: f'%{ord(m[0]):02X}', url or '')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        lines[5:5] = [f"WARC-Refers-To: {name(original)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[int | None, int, str, str, int | None, bytes]:
    """Page, payload size and SHA-1, record type, page referred to and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "<urn:page:>")[len("<urn:page:") : -1]) else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(re.search(rb"Content-Length: ([0-9]+)", http)[1])
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return number("WARC-Record-ID"), size, digest, fields["WARC-Type"], number("WARC-Refers-To"), payload


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path, recursive=True)
    return store, path


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """`page_id, url, html, digest, original`: the largest page with the same payload, null for that page itself and for small payloads."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("digest"))
    large = pages.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    newest = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("_pages")).where("_pages > 1")
    repeats = large.join(newest, "digest").where("page_id != original").select("page_id", "digest", "original").distinct()
    # One page may stand there with several payloads, of which only some are repeats.
    return pages.join(repeats, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "original")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, archive_bytes: int = 1 << 30, level: int = 4) -> DataFrame:
    """Write a record for every page and return where each lies: `key, archive, offset, length`.

    Of pages with equal payloads of at least `least_bytes`, the one with the
    largest `page_id` is stored and the others become revisits of it.
    """
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page, url, html, digest, original in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "digest", "original")), strict=True):
                if out is None or offset >= archive_bytes:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                data = gzip_member(record(page, url, html, digest, original, written), level)
                out.write(data)
                rows.append((url_key(url), name, offset, len(data)))
                offset += len(data)
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["key", "archive", "offset", "length"])
        if out is not None:
            out.close()

    return stored(with_originals(pages, least_bytes).mapInArrow(write, CAPTURES), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write sorted index blocks and return their directory: `first_key, last_key, file, offset, length`."""
    order = ["key", "archive", "offset"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, offset, out = f"{uuid.uuid4().hex}.cdx.gz", 0, None
        for batch in batches:
            for at in range(0, len(batch), LINES_PER_BLOCK):
                rows = batch.slice(at, LINES_PER_BLOCK).to_pylist()
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                data = gzip_member("".join(f"{r['key']} {json.dumps([r['archive'], r['offset'], r['length']])}\n" for r in rows).encode(), 6)
                out.write(data)
                yield pa.RecordBatch.from_pylist(
                    [{"first_key": rows[0]["key"], "last_key": rows[-1]["key"], "file": name, "offset": offset, "length": len(data)}]
                )
                offset += len(data)
        if out is not None:
            out.close()

    return stored(captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, DIRECTORY), "directory")


def read_block(store: fs.FileSystem, path: str, offset: int, length: int) -> list[tuple[str, str, int, int]]:
    with store.open_input_file(path) as file:
        lines = zlib.decompress(file.read_at(length, offset), GZIP).decode().split("\n")[:-1]
    return [(key, *json.loads(place)) for key, place in (line.split(" ", 1) for line in lines)]


def read_captures(directory: DataFrame, folder: str) -> DataFrame:
    """All captures that the index lists."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                columns = zip(*read_block(store, f"{path}/{row['file']}", row["offset"], row["length"]), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "archive", "offset", "length"])

    return directory.mapInArrow(read, CAPTURES)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records of some captures, read archive by archive and checked against their digests."""
    order = ["archive", "offset"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, file, start, data = None, None, 0, b""
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch[c].to_pylist() for c in (*order, "length")), strict=True):
                if archive != name:
                    if file is not None:
                        file.close()
                    name, file, start, data = archive, store.open_input_file(f"{path}/{archive}"), 0, b""
                if not start <= offset <= offset + length <= start + len(data):
                    start, data = offset, file.read_at(max(length, READ_BYTES), offset)
                rows.append(parse_record(zlib.decompress(data[offset - start : offset - start + length], GZIP))[:5])
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names)
        if file is not None:
            file.close()

    return captures.repartitionByRange(*order).sortWithinPartitions(*order).select(*order, "length").mapInArrow(read, RECORDS)


def look_up(directory: DataFrame, folder: str, url: str) -> list[bytes]:
    """Payloads of all captures of a URL, found through the directory; a revisit's is empty."""
    key = url_key(url)
    store, path = open_folder(folder)
    found = []
    for block in directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).orderBy("first_key", "file", "offset").toLocalIterator():
        lines = read_block(store, f"{path}/{block['file']}", block["offset"], block["length"])
        at = bisect_left(lines, key, key=lambda line: line[0])
        while at < len(lines) and lines[at][0] == key:
            _, archive, offset, length = lines[at]
            with store.open_input_file(f"{path}/{archive}") as file:
                found.append(parse_record(zlib.decompress(file.read_at(length, offset), GZIP))[5])
            at += 1
    return found


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write pages to archives with their index, then read every record back through the index.

    Returns `page_id, payload_bytes, payload_digest, record_type, refers_to`.
    The folder may be on any store that pyarrow can write to and all
    executors share; by default it is a new one in the shared folder.  A null
    html is an empty payload.  Rows that repeat a page are records of their own.
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    directory = write_index(write_archives(pages, folder), folder)
    return read_records(read_captures(directory, folder), folder)
