"""Long passages that stand more than once in a corpus, and texts without them.

Suffixes are sorted into subtrees of the corpus' suffix tree by their first
words.  The prefix that decides is one word where few suffixes begin with it
and grows to more words where many do, so every subtree fits in a task's
memory.  Inside a subtree, suffixes that meet in a node at least `window` words
deep are a repeat; all that a suffix needs to carry for this is the hash of
its first `window` words.  Runs of neighbouring repeats make up the longest
repeated passages.

Segments of documents send their suffixes to the subtrees in bulk and get back
those that are repeated elsewhere.  A segment sends equal suffixes once, so a
passage takes one entry for each segment however often it is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words
from quarry.llm.tables import utf8_size

SEGMENT_BYTES = 8 << 20
SUFFIXES_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 256
#: Prefix lengths to try; suffixes whose longest prefix is still too common are parted by their whole window.
PREFIXES = (1, 4, 16)
PARCEL = "bucket int, segment long, kind string, data binary"
CLEANED = "doc_id long, n_words long, n_removed long, passages array<struct<start:long,size:long>>, kept string"


def parcels(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.string(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["bucket", "segment", "kind", "data"])


def prefix_sizes(window: int) -> list[int]:
    return [size for size in PREFIXES if size < window]


def suffix_prefixes(cut: words.Words, window: int, bins: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each suffix of at least `window` words: its first words' hash, and the bin of its prefix of each length."""
    hashes, starts = words.windows(cut, window)
    found = []
    for size in prefix_sizes(window):
        every = cut.hashes if size == 1 else words.runs_of(cut, size)
        found.append((words.mix(every[starts]) % np.uint64(bins)).astype(np.int64) if len(starts) else np.zeros(0, dtype=np.int64))
    return hashes, found


def common_prefixes(documents: DataFrame, window: int, bins: int, most: int) -> list[np.ndarray]:
    """For each prefix length, which bins hold more than `most` suffixes of the whole corpus."""

    levels = len(prefix_sizes(window))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((levels, bins), dtype=np.int64)
        for batch in batches:
            for some in words.slices(batch, "text"):
                _, prefixes = suffix_prefixes(words.split(some["text"], words.PLAIN_WORDS), window, bins)
                for level, which in enumerate(prefixes):
                    counts[level] += np.bincount(which, minlength=bins)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts.ravel()[cells])], ["cell", "suffixes"])

    counts = documents.select("text").mapInArrow(tally, "cell long, suffixes long").groupBy("cell").agg(F.sum("suffixes").alias("suffixes"))
    common = np.zeros(levels * bins, dtype=bool)
    # No more than levels * suffixes / most cells can be so common.
    common[[r["cell"] for r in counts.where(F.col("suffixes") > most).select("cell").collect()]] = True
    return list(common.reshape(levels, bins))


def subtree_of(hashes: np.ndarray, prefixes: list[np.ndarray], common: list[np.ndarray], bins: int) -> np.ndarray:
    """The subtree of each suffix: that of its shortest prefix that is not too common."""
    tree = len(prefixes) * bins + (words.mix(hashes) % np.uint64(bins)).astype(np.int64)
    for level in range(len(prefixes) - 1, -1, -1):
        which = prefixes[level]
        tree = np.where(common[level][which], tree, level * bins + which)
    return tree


def packed(table: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(table)
    return sink.getvalue().to_pybytes()


def repeated_here(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and whether each occurs more than once."""
    ranked = np.sort(hashes)
    begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, dtype=np.int64)
    return ranked[begins], np.diff(begins, append=len(ranked)) > 1


def send_suffixes(documents: DataFrame, window: int, buckets: int, common: list[np.ndarray], bins: int) -> DataFrame:
    """Parcels of suffixes for the subtrees, and one with each segment's own texts."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = TaskContext.get().partitionId()
        number = own << 32
        for batch in batches:
            for segment in words.slices(batch, "text", SEGMENT_BYTES):
                found, homes = [], []
                for some in words.slices(segment, "text"):
                    hashes, prefixes = suffix_prefixes(words.split(some["text"], words.PLAIN_WORDS), window, bins)
                    found.append(hashes)
                    homes.append((subtree_of(hashes, prefixes, shared.value, bins) % buckets).astype(np.int32))
                hashes, home = np.concatenate(found), np.concatenate(homes)
                order = np.argsort(hashes)
                hashes, home = hashes[order], home[order]
                begins = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, dtype=np.int64)
                again = np.diff(begins, append=len(hashes)) > 1
                # The last bit tells that the suffix is repeated within the segment.
                marked, home = hashes[begins] & ~np.uint64(1) | again.astype(np.uint64), home[begins]
                order = np.argsort(home, kind="stable")
                edges = np.searchsorted(home[order], np.arange(buckets + 1))
                rows = [(own % buckets, number, "texts", packed(segment))]
                rows += [(b, number, "suffixes", marked[order[edges[b] : edges[b + 1]]].tobytes()) for b in range(buckets) if edges[b + 1] > edges[b]]
                yield parcels(rows)
                number, own = number + 1, own + 1

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(send, PARCEL)


def return_repeats(table: pa.Table) -> pa.Table:
    """For the subtrees of one bucket: to every segment, its suffixes that meet another segment's `window` words deep."""
    asked = table.filter(pc.equal(table["kind"], "suffixes"))
    kept = table.filter(pc.equal(table["kind"], "texts"))
    if not len(asked):
        return kept
    parts = [np.frombuffer(x, dtype=np.uint64) for x in asked["data"].to_pylist()]
    every = np.concatenate(parts) & ~np.uint64(1)
    distinct, meets = repeated_here(every)
    repeated = distinct[meets]
    rows = []
    for segment, part in zip(asked["segment"].to_pylist(), parts, strict=True):
        values = part & ~np.uint64(1)
        at = np.minimum(np.searchsorted(repeated, values), max(0, len(repeated) - 1))
        mine = values[repeated[at] == values] if len(repeated) else values[:0]
        if len(mine):
            rows.append((0, segment, "repeats", mine.tobytes()))
    return pa.concat_tables([kept, pa.Table.from_batches([parcels(rows)]).cast(kept.schema)])


def without_repeats(texts: pa.Array, repeated: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, list, list[bytes]]:
    """Word count, removed words, repeated passages and what is left of each text."""
    cut = words.split(texts, words.PLAIN_WORDS)
    hashes, starts = words.windows(cut, window)
    values = hashes & ~np.uint64(1)
    at = np.minimum(np.searchsorted(repeated, values), max(0, len(repeated) - 1))
    hit = starts[repeated[at] == values] if len(repeated) else starts[:0]
    change = np.zeros(len(cut.hashes) + 1, dtype=np.int64)
    np.add.at(change, hit, 1)
    np.add.at(change, hit + window, -1)
    removed = np.cumsum(change[:-1]) > 0
    total = np.concatenate([[0], np.cumsum(removed)])
    # Passages: removed words in a row within one text.
    edge = np.zeros(len(removed) + 1, dtype=bool)
    edge[cut.first] = True
    before = np.concatenate([[False], removed[:-1]]) if len(removed) else removed
    after = np.concatenate([removed[1:], [False]]) if len(removed) else removed
    begin = np.flatnonzero(removed & (~before | edge[:-1]))
    end = np.flatnonzero(removed & (~after | edge[1:])) + 1
    text = np.searchsorted(cut.first, begin, side="right") - 1
    passages: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
    for t, a, b in zip(text.tolist(), (begin - cut.first[text]).tolist(), (end - begin).tolist(), strict=True):
        passages[t].append({"start": a, "size": b})
    # Kept words with one space after each but a text's last.
    kept = np.flatnonzero(~removed)
    owner = np.searchsorted(cut.first, kept, side="right") - 1
    inner = np.concatenate([owner[1:] == owner[:-1], [False]]) if len(kept) else np.zeros(0, dtype=bool)
    data = np.append(cut.data, np.uint8(0x20))
    data[cut.ends[kept[inner]]] = 0x20
    use = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(use, cut.starts[kept], 1)
    np.add.at(use, cut.ends[kept] + inner, -1)
    left = data[np.cumsum(use[:-1], dtype=np.int8) > 0].tobytes()
    sizes = np.concatenate([[0], np.cumsum(cut.ends[kept] - cut.starts[kept] + inner)])
    bounds = sizes[np.searchsorted(owner, np.arange(len(texts) + 1))].tolist()
    return cut.counts, total[cut.first[1:]] - total[cut.first[:-1]], passages, [left[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def clean_segment(window: int):
    def clean(table: pa.Table) -> pa.Table:
        (texts,) = table.filter(pc.equal(table["kind"], "texts"))["data"].to_pylist()
        segment = pa.ipc.open_stream(texts).read_all().combine_chunks().to_batches()
        repeated = [np.frombuffer(x, dtype=np.uint64) for x in table.filter(pc.equal(table["kind"], "repeats"))["data"].to_pylist()]
        parts = [some for batch in segment for some in words.slices(batch, "text")]
        own = [words.windows(words.split(some["text"], words.PLAIN_WORDS), window)[0] & ~np.uint64(1) for some in parts]
        distinct, again = repeated_here(np.concatenate([np.zeros(0, dtype=np.uint64), *own]))
        every = np.unique(np.concatenate([distinct[again], *repeated]))
        done = []
        for some in parts:
            n, removed, passages, kept = without_repeats(some["text"], every, window)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())]))
            columns = [some["doc_id"], pa.array(n), pa.array(removed), pa.array(passages, kind), pa.array(kept, pa.binary()).cast(pa.string())]
            done.append(pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "passages", "kept"]))
        return pa.Table.from_batches(done)

    return clean


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """`doc_id, n_words, n_removed, passages, kept`: every document without its repeated passages.

    Words are runs without white space, as they are.  Each run of `window`
    words that also starts anywhere else, in the same document or another, is
    removed, at every place where it stands; `passages` are the removed runs in
    words and `kept` holds the other words with one space between.  Null texts
    have no words.  Rows that repeat a text repeat all its passages.
    """
    total = documents.agg(F.sum(utf8_size(F.col("text")))).first()[0] or 0
    suffixes = total // 6 + 1
    buckets = int(max(LEAST_BUCKETS, suffixes // SUFFIXES_PER_BUCKET))
    bins = 16 * buckets
    common = common_prefixes(documents, window, bins, max(1, suffixes // (4 * buckets)))
    returned = send_suffixes(documents, window, buckets, common, bins).groupBy("bucket").applyInArrow(return_repeats, PARCEL)
    return returned.groupBy("segment").applyInArrow(clean_segment(window), CLEANED)
