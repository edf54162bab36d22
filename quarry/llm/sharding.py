"""Sharding of documents into shards of nearly equal size, equal texts together.

Groups of equal texts cannot be split, so their sizes are balanced by
Karmarkar-Karp differencing: every item starts as a partition of its own into
one filled and otherwise empty shards, and the two partitions whose shards
differ most are combined, the fullest of one with the emptiest of the other,
until one is left.  Groups too small to matter alone are bundled by hash
first, which bounds the number of items whatever the number of documents.
"""

from __future__ import annotations

import heapq
from itertools import count
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import numbered, stored, utf8_size

BUNDLES = 16_384
#: A group is an item of its own from this share of a shard's mean size.
LARGE = 1 / 1000


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by repeated combination of the partitions with the largest spread."""
    if not sizes:
        return []
    order = count()
    # A partition lists its filled shards, fullest first, each as (size, tree of items).
    heap = [(-size, next(order), [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        free = shards - len(one)
        both = one + other[:free]
        for i, (size, items) in enumerate(other[free:]):
            at = len(one) - 1 - i
            both[at] = (one[at][0] + size, (one[at][1], items))
        both.sort(key=itemgetter(0), reverse=True)
        spread = both[0][0] - (both[-1][0] if len(both) == shards else 0)
        heapq.heappush(heap, (-spread, next(order), both))
    shard_of = [0] * len(sizes)
    for shard, (_, tree) in enumerate(heap[0][2]):
        trees = [tree]
        while trees:
            node = trees.pop()
            if isinstance(node, tuple):
                trees.extend(node)
            else:
                shard_of[node] = shard
    return shard_of


def shard_documents(documents: DataFrame, shards: int = 40, row_overhead: int = 16) -> DataFrame:
    """`doc_id, size, text_crc32, shard, slot`: shards near equal in total size, slots without gaps.

    A document's size is its text's UTF-8 bytes plus `row_overhead`.  Documents
    with equal texts share a shard; a null text counts as empty.  Repeated
    rows each get a slot; other columns are ignored.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    sized = stored(
        documents.select(
            "doc_id",
            (utf8_size(F.col("text")) + row_overhead).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.md5(text.cast("binary"))).alias("_group"),
        ),
        "sized",
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    # At most shards / LARGE groups can be this large, which bounds the broadcast.
    large = (
        sized.groupBy("_group").agg(F.sum("size").alias("_total")).where(F.col("_total") > total / shards * LARGE).select("_group", F.hex("_group").alias("_item"))
    )
    bundle = F.pmod(F.xxhash64("_group"), F.lit(BUNDLES)).cast("string")
    dealt = sized.join(F.broadcast(large), "_group", "left").withColumn("_item", F.coalesce("_item", bundle))
    items = dealt.groupBy("_item").agg(F.sum("size").alias("size")).orderBy("_item").collect()
    placed = difference([x["size"] for x in items], shards)
    places = spark.createDataFrame([(x["_item"], s) for x, s in zip(items, placed, strict=True)], "_item string, shard int")
    return numbered(dealt.join(F.broadcast(places), "_item").drop("_item", "_group"), "shard", ["doc_id", "text_crc32"], "slot")
