"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

A grouped prefix join.  Shingles are put in one order for the whole corpus,
rarest first.  Two similar sets must share a shingle among the first few of
both, so only documents with a repeated shingle in that prefix can have a
partner at all.  Documents with the same prefix and size form one group; pairs
of groups are filtered by size and shared prefix shingles and only then
expanded to members, whose sets are compared.

Which shingles are repeated is found by exchanging hashes in bulk: segments of
documents send theirs, sorted and packed, to buckets by hash, and get back the
repeated ones with the number of documents that hold each.  A shingle takes
one entry for each segment, however many documents share it.

Groups of many near copies are not expanded to all pairs.  Members are first
compared with a few leaders; what is linked through them is one component, and
only documents of different components are compared any further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import words
from quarry.llm.tables import stored, utf8_size
from quarry.operators.graph import connected_components
from quarry.session import bound_batches

SEGMENT_BYTES = 4 << 20
SEGMENT_ROWS = 60_000
ENTRIES_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 256
#: An entry holds 48 bits of a shingle's hash and 16 bits for the document within its segment.
HASH_BITS = np.uint64(0xFFFF_FFFF_FFFF_0000)
MANY = np.uint64(0xFFFF)
#: Members of a component that a document apart from it meets before it meets all within reach.
HOSTS = 64
PARCEL = "bucket int, segment long, kind string, entries binary, counts binary"
SETS = "doc_id long, n_shingles long, shingles array<long>, prefix array<long>, parity array<long>"
#: 64-bit words of a set's parity sketch.
SKETCH_WORDS = 16


def parcels(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.string(), pa.binary(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["bucket", "segment", "kind", "entries", "counts"])


def segment_entries(segment: pa.RecordBatch, size: int) -> np.ndarray:
    """Sorted entries of all shingles of a segment, each once for a document."""
    found, base = [], 0
    for some in words.slices(segment, "text"):
        cut = words.split(some["text"], words.LOWER_WORDS)
        hashes, starts = words.windows(cut, size)
        doc = np.searchsorted(cut.first[1:], starts, side="right")
        short = np.flatnonzero((cut.counts > 0) & (cut.counts < size))
        hashes = np.concatenate([hashes, words.sequence_hashes(cut)[short]])
        found.append(hashes & HASH_BITS | (np.concatenate([doc, short]) + base).astype(np.uint64))
        base += len(some)
    return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.uint64)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each run of equal values."""
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return begins, np.diff(begins, append=len(keys))


def send_shingles(documents: DataFrame, size: int, buckets: int) -> DataFrame:
    """Parcels of entries for the buckets, and one parcel with each segment's own data."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = TaskContext.get().partitionId()
        number = own << 32
        for batch in batches:
            for at in range(0, len(batch), SEGMENT_ROWS):
                for some in words.slices(batch.slice(at, SEGMENT_ROWS), "text", SEGMENT_BYTES):
                    entries = segment_entries(some, size)
                    counts = np.bincount((entries & MANY).astype(np.int64), minlength=len(some))
                    begins, lengths = runs(entries & HASH_BITS)
                    shared = np.repeat(lengths > 1, lengths)
                    docs = np.concatenate([some["doc_id"].to_numpy(), counts]).astype("<i8")
                    rows = [(own % buckets, number, "documents", docs.tobytes(), None), (own % buckets, number, "shared", entries[shared].tobytes(), None)]
                    once = np.where(lengths > 1, entries[begins] | MANY, entries[begins])
                    edges = np.searchsorted(once, (np.arange(1, buckets) * ((1 << 64) // buckets)).astype(np.uint64))
                    for bucket, (a, b) in enumerate(zip([0, *edges], [*edges, len(once)], strict=True)):
                        if b > a:
                            many = lengths[a:b][lengths[a:b] > 1].astype("<u4")
                            rows.append((bucket, number, "entries", once[a:b].tobytes(), many.tobytes()))
                    yield parcels(rows)
                    number, own = number + 1, own + 1

    bound_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(send, PARCEL)


def return_repeated(table: pa.Table) -> pa.Table:
    """For one bucket: to every segment, its entries whose shingle is in two documents or more, with their number."""
    kind = table["kind"]
    asked = table.filter(pc.equal(kind, "entries"))
    parts = [np.frombuffer(x, dtype=np.uint64) for x in asked["entries"].to_pylist()]
    kept = table.filter(pc.not_equal(kind, "entries")).combine_chunks()
    if not parts:
        return kept
    entries = np.concatenate(parts)
    counts = np.ones(len(entries), dtype=np.uint32)
    counts[(entries & MANY) == MANY] = np.concatenate([np.frombuffer(x, dtype="<u4") for x in asked["counts"].to_pylist()])
    origin = np.repeat(np.arange(len(parts), dtype=np.int32), [len(x) for x in parts])
    order = np.argsort(entries & HASH_BITS, kind="stable")
    begins, lengths = runs((entries & HASH_BITS)[order])
    total = np.zeros(len(entries), dtype=np.uint32)
    total[order] = np.repeat(np.add.reduceat(counts[order], begins), lengths)
    rows = []
    segments = asked["segment"].to_pylist()
    repeated = np.flatnonzero(total > 1)
    edges = np.searchsorted(origin[repeated], np.arange(len(parts) + 1))
    for i, segment in enumerate(segments):
        mine = repeated[edges[i] : edges[i + 1]]
        if len(mine):
            rows.append((0, segment, "repeated", entries[mine].tobytes(), total[mine].astype("<u4").tobytes()))
    return pa.concat_tables([kept, pa.Table.from_batches([parcels(rows)]).cast(kept.schema)])


def prefix_size(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of n ordered shingles must hold one shared with any similar set."""
    return n + (-percent * n) // 100 + 1


def ordered_sets(percent: int):
    """For one segment: every document's repeated shingles and those of them in its prefix."""

    def build(table: pa.Table) -> pa.Table:
        of = {kind: table.filter(pc.equal(table["kind"], kind)) for kind in ("documents", "shared", "repeated")}
        docs, n = np.frombuffer(of["documents"]["entries"][0].as_py(), dtype="<i8").reshape(2, -1)
        join = lambda column, kind: np.concatenate([np.zeros(0, dtype=kind), *(np.frombuffer(x, dtype=kind) for x in column.to_pylist())])
        entries, holders = join(of["repeated"]["entries"], np.uint64), join(of["repeated"]["counts"], "<u4")
        many = (entries & MANY) == MANY
        hashes, held = entries[many] & HASH_BITS, holders[many]
        order = np.argsort(hashes)
        shared = join(of["shared"]["entries"], np.uint64)
        place = order[np.searchsorted(hashes[order], shared & HASH_BITS)] if len(shared) else np.zeros(0, dtype=np.int64)
        entries = np.concatenate([entries[~many], shared])
        holders = np.concatenate([holders[~many], held[place]])
        doc = (entries & MANY).astype(np.int64)
        order = np.lexsort((entries, holders, doc))
        entries, doc = (entries[order] >> np.uint64(16)).astype(np.int64), doc[order]
        first = np.searchsorted(doc, np.arange(len(docs) + 1))
        repeated = np.diff(first)
        # Shingles found nowhere else come first in the order and match nothing.
        prefix = np.clip(prefix_size(n, percent) - (n - repeated), 0, repeated)
        paired = (prefix > 0) & (n > 0)
        use = np.repeat(paired, repeated)
        head = use & (np.arange(len(doc)) - np.repeat(first[:-1], repeated) < np.repeat(prefix, repeated))
        lists = []
        for chosen, sizes in ((use, np.where(paired, repeated, 0)), (head, np.where(paired, prefix, 0))):
            lists.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(entries[chosen])))
        parity = np.zeros((len(docs), SKETCH_WORDS), dtype=np.int64)
        np.bitwise_xor.at(parity, (doc[use], entries[use] // 64 % SKETCH_WORDS), np.int64(1) << entries[use] % 64)
        sketches = pa.ListArray.from_arrays(pa.array(np.arange(len(docs) + 1, dtype=np.int32) * SKETCH_WORDS), pa.array(parity.ravel()))
        return pa.table([pa.array(docs), pa.array(n), *lists, sketches], names=["doc_id", "n_shingles", "shingles", "prefix", "parity"])

    return build


def shingle_sets(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """`doc_id, n_shingles, shingles, prefix`: repeated shingles only, and none for documents that cannot have a partner."""
    total = documents.agg(F.sum(utf8_size(F.col("text")))).first()[0] or 0
    buckets = int(max(LEAST_BUCKETS, total // 6 // ENTRIES_PER_BUCKET))
    returned = send_shingles(documents, size, buckets).groupBy("bucket").applyInArrow(return_repeated, PARCEL)
    return stored(returned.groupBy("segment").applyInArrow(ordered_sets(percent), SETS), "shingles")


def reach(percent: int) -> Column:
    """The most shingles that a similar document can have.

    Only repeated shingles can be shared, so a document with many of its own
    reaches only smaller ones.  Of two similar documents each reaches the
    other, and the smaller one reaches its own size.
    """
    return F.floor(((100 + percent) * F.size("shingles") - percent * F.col("n_shingles")) / percent)


def may_link(percent: int) -> Column:
    """Whether sizes and parity sketches allow a link between a guest and a host.

    A bit of a sketch tells whether an odd number of the set's shingles fall on
    it, so two sets differ in at least as many shingles as bits.
    """
    differing = sum(F.bit_count(F.get("_parity", i).bitwiseXOR(F.get("_other_parity", i))) for i in range(SKETCH_WORDS))
    most_shared_twice = F.col("_repeated") + F.col("_other_repeated") - differing
    return most_shared_twice * (100 + percent) >= 2 * percent * (F.col("_n") + F.col("_m"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (src, dst) whose sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("src"), F.col("n_shingles").alias("_n"), F.col("shingles").alias("_s"))
    other = sets.select(F.col("doc_id").alias("dst"), F.col("n_shingles").alias("_m"), F.col("shingles").alias("_t"))
    common = F.size(F.array_intersect("_s", "_t"))
    near = pairs.join(one, "src").join(other, "dst").where(F.greatest("_n", "_m") * percent <= F.least("_n", "_m") * 100)
    return near.where(common * 100 >= (F.col("_n") + F.col("_m") - common) * percent).select("src", "dst")


def drawn_by_hash(column: str, times: int) -> list[Column]:
    """Aggregates that each draw one value, the same for groups with much the same values."""
    return [F.min(F.struct(F.xxhash64(column, F.lit(i)), column))[column] for i in range(times)]


def first_common(heads: DataFrame) -> DataFrame:
    """A row for each `token` of the prefixes, without those that bring no new pairs.

    Where all groups with a shingle also have the same one before it, as in a
    passage that many documents share, they already meet at that one.
    """
    before = F.transform("prefix", lambda x, i: F.struct(x.alias("token"), F.when(i > 0, F.get("prefix", i - 1)).alias("before")))
    rows = stored(heads.select("group", "_rare", F.explode(before).alias("_t")).select("group", "_rare", "_t.*"), "ordered")
    same = (F.count("before") == F.count("*")) & (F.min("before") == F.max("before"))
    needed = rows.groupBy("token").agg(same.alias("_same"), F.count("*").alias("_rows")).where("_rows > 1 and not coalesce(_same, false)")
    return rows.join(needed.select("token"), "token").drop("before")


def mixed_components(members: DataFrame, tokens: DataFrame, components: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with the component they are `at`, and the shingles that groups of several components share.

    The latter have a row for up to `HOSTS` documents (`doc`) of each group's part of a component, with the furthest
    `reach` of those that it stands for.  Documents of one group share its prefix, so a group counts as a shingle too.
    """
    joined = stored(components.withColumnRenamed("vertex", "doc_id"), "joined")
    sizes = joined.groupBy("component").agg(F.count("*").alias("_size"))
    placed = stored(members.join(joined, "doc_id").join(sizes, "component"), "placed")
    parts = placed.groupBy("group", "n_shingles", F.struct("_size", "component").alias("at"), F.pmod(F.xxhash64("doc_id"), F.lit(HOSTS))).agg(F.max("reach").alias("reach"), F.min("doc_id").alias("doc"))
    own = members.where("doc_id != group").select("group", (-1 - F.col("group")).alias("token")).distinct()
    where = tokens.select("group", "token").unionByName(own).join(parts.select("group", "n_shingles", "at", "reach", "doc"), "group")
    mixed = where.groupBy("token").agg(F.min("at").alias("_low"), F.max("at").alias("_high")).where("_low != _high").select("token")
    return placed, stored(where.join(mixed, "token"), "mixed")


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id, n_shingles, component_id` of every document.

    Words are runs without white space, A-Z in lower case.  A document's set
    holds its runs of `size` words, or all its words as one if they are fewer.
    Documents link when 100 * shared >= `percent` * united shingles;
    `component_id` is the smallest `doc_id` reachable through links.  Null
    and empty texts link with nothing.  `doc_id` names a document: rows that
    repeat it are taken as one document's versions and share its component.
    """
    every = shingle_sets(documents, size, percent)
    paired = every.where(F.size("shingles") > 0)
    # Equal sets are wholly repeated: one of them stands for all.
    alone = F.when(F.size("shingles") < F.col("n_shingles"), F.col("doc_id"))
    sorted_set = F.array_sort("shingles")
    keyed = paired.select("doc_id", F.struct("n_shingles", F.xxhash64(sorted_set), F.hash(sorted_set), alone).alias("_set"))
    first = keyed.groupBy("_set").agg(F.min("doc_id").alias("dst"))
    copies = stored(keyed.join(first, "_set").select(F.col("doc_id").alias("src"), "dst"), "copies")
    sets = stored(paired.join(copies.where("src = dst").select(F.col("src").alias("doc_id")).distinct(), "doc_id"), "sets")

    # Documents with the same prefix and size are one group, named by its smallest document.
    prefix = F.struct("n_shingles", F.xxhash64("prefix"), F.hash("prefix"))
    named = sets.groupBy(prefix.alias("_prefix")).agg(F.min("doc_id").alias("group"))
    sized = sets.select("doc_id", "n_shingles", F.size("shingles").alias("repeated"), "parity", reach(percent).alias("reach"), prefix.alias("_prefix"))
    members = stored(sized.join(named, "_prefix").drop("_prefix"), "groups")
    rare = (F.col("n_shingles") - F.size("shingles")) / F.col("n_shingles")
    heads = sets.join(members.where("doc_id = group").select("doc_id"), "doc_id")
    tokens = stored(first_common(heads.select(F.col("doc_id").alias("group"), rare.alias("_rare"), "prefix")), "prefixes")

    # Leaders of a shingle: the document with fewest shingles of its own, and three drawn by hash.
    leaders = tokens.groupBy("token").agg(F.array_distinct(F.array(F.min(F.struct("_rare", "group"))["group"], *drawn_by_hash("group", 3))).alias("_leaders"), F.count("*").alias("_rows"))
    led = tokens.join(leaders.where("_rows > 1"), "token").select(F.col("group").alias("src"), "_leaders").distinct()
    stars = led.select("src", F.explode("_leaders").alias("dst")).where("src != dst").distinct()
    inside = members.where("doc_id != group").select(F.col("doc_id").alias("src"), F.col("group").alias("dst"))
    links = stored(verified(stars.unionByName(inside), sets, percent), "links")

    # Documents still apart meet more members of the largest component that shares a shingle with them.
    names = sets.select(F.col("doc_id").alias("vertex"))
    placed, where = mixed_components(members, tokens, connected_components(names, links))
    largest = where.groupBy("token").agg(F.max("at").alias("_largest"))
    drawn = where.join(largest, "token").where("at = _largest").groupBy("token", F.pmod(F.xxhash64("doc"), F.lit(HOSTS))).agg(F.min("doc").alias("_host"))
    hosts = drawn.groupBy("token").agg(F.sort_array(F.collect_list("_host")).alias("_leaders"))
    guests = where.join(largest, "token").where("at != _largest").select("token", "doc").join(hosts, "token")
    stars = guests.select(F.col("doc").alias("src"), "_leaders").distinct().select("src", F.explode("_leaders").alias("dst")).distinct()
    links = stored(links.unionByName(verified(stars, sets, percent)), "links")

    # What is apart after that: documents against the members of other components within reach.
    # The smaller of two similar documents reaches its own size, so components without such a document need no visits
    # but from those that have one; two documents that both do not are never compared.
    placed, where = mixed_components(members, tokens, connected_components(names, links))
    full = F.col("reach") >= F.col("n_shingles")
    others = where.groupBy("token", F.col("at").alias("other")).agg(F.min("n_shingles").alias("_least"), F.max("reach").alias("_most"), F.max(full).alias("_full"))
    near = (F.col("at") != F.col("other")) & (F.col("reach") >= F.col("_least")) & (F.col("n_shingles") <= F.col("_most"))
    once = ~full | (F.col("at") < F.col("other"))
    visits = where.join(others.where("_full").drop("_full"), "token").where(near & once).select("group", "at", "other").distinct()
    visitors = placed.select("group", F.struct("_size", "component").alias("at"), F.col("doc_id").alias("src"), F.col("n_shingles").alias("_n"), F.col("reach").alias("_to"), F.col("repeated").alias("_repeated"), F.col("parity").alias("_parity"))
    hosts = placed.select(F.col("doc_id").alias("dst"), F.col("n_shingles").alias("_m"), F.col("reach").alias("_back"), F.col("component").alias("_host"), F.col("repeated").alias("_other_repeated"), F.col("parity").alias("_other_parity"))
    guests = visitors.join(visits, ["group", "at"]).select("src", "_n", "_to", "_repeated", "_parity", F.col("other.component").alias("_guest_of")).distinct()
    within = (F.col("_to") >= F.col("_m")) & (F.col("_back") >= F.col("_n")) & may_link(percent)
    pairs = guests.join(hosts, (F.col("_guest_of") == F.col("_host")) & within).select("src", "dst")
    more = stored(verified(pairs, sets, percent), "links")

    linked = links.unionByName(more).unionByName(copies.where("src != dst"))
    components = connected_components(names, linked).withColumnRenamed("vertex", "doc_id")
    return every.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
