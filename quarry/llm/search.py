"""Exact top-k search by inner product, skipping blocks of vectors that cannot matter.

Vectors are sorted so that similar ones are neighbours and cut into blocks of
consecutive rows.  A block keeps its vectors as one matrix (its forward index)
and the largest and smallest value of every component.  For a query the sum of
its components times the matching extreme bounds every score in the block, so
blocks are scored from the highest bound down and the rest are skipped once
the bound falls below the k-th best score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

BLOCKS = "first_id long, size int, width int, ids binary, matrix binary, high binary, low binary"
HITS = "query_id long, vec_id long, score long"
NEIGHBOUR_BITS = 12


def integer_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """`vec_id, vector` with components floor(scale * x); vectors that are null or hold null, NaN or infinity are left out."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).select("vec_id", whole.alias("vector"))


def matrix_of(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors count as zero beyond their end."""
    sizes = np.diff(np.asarray(vectors.offsets))
    matrix = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix[row, place] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def build_blocks(vectors: DataFrame, width: int, block_rows: int = 256) -> DataFrame:
    """Blocks of similar vectors with their forward index and component extremes."""
    # Neighbours agree in the signs of their first components.
    signs = [F.when(F.try_element_at("vector", F.lit(i + 1)) > 0, 1 << i).otherwise(0) for i in range(NEIGHBOUR_BITS)]
    order = ["_near", "vec_id"]
    spread = vectors.withColumn("_near", sum(signs[1:], signs[0])).repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                some = batch.slice(at, block_rows)
                ids, matrix = some["vec_id"].to_numpy().astype(np.int64), matrix_of(some["vector"], width)
                row = (int(ids.min()), len(ids), width, ids.tobytes(), matrix.tobytes(), matrix.max(axis=0).tobytes(), matrix.min(axis=0).tobytes())
                kinds = [pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], ["first_id", "size", "width", "ids", "matrix", "high", "low"])

    return stored(spread.select("vec_id", "vector").mapInArrow(cut, BLOCKS), "blocks")


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        bar = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= bar)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def search_blocks(blocks: DataFrame, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> DataFrame:
    """The k best vectors for every query within each task's blocks, none scoring below the query's `floor`."""
    shared = blocks.sparkSession.sparkContext.broadcast((query_ids, queries, floor))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, points, floors = shared.value
        rows = [r for batch in batches for r in batch.to_pylist()]
        if not rows:
            return
        high, low = (np.stack([np.frombuffer(r[c]) for r in rows]) for c in ("high", "low"))
        bounds = np.maximum(points, 0) @ high.T + np.minimum(points, 0) @ low.T
        ids = [np.frombuffer(r["ids"], dtype=np.int64) for r in rows]
        matrices = [np.frombuffer(r["matrix"]).reshape(r["size"], r["width"]) for r in rows]
        for name, point, least, bound in zip(names.tolist(), points, floors.tolist(), bounds, strict=True):
            kept_ids, kept = np.zeros(0, dtype=np.int64), np.zeros(0)
            for at in np.argsort(-bound, kind="stable").tolist():
                if bound[at] < least:
                    break
                some, scores = ids[at], matrices[at] @ point
                use = (scores >= least) & (some != name)
                kept_ids, kept = np.concatenate([kept_ids, some[use]]), np.concatenate([kept, scores[use]])
                top = best(kept, kept_ids, k)
                kept_ids, kept = kept_ids[top], kept[top]
                if len(kept) == k:
                    least = max(least, kept[-1])
            if len(kept):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(kept), name)), pa.array(kept_ids), pa.array(kept.astype(np.int64))], ["query_id", "vec_id", "score"]
                )

    return blocks.mapInArrow(scan, HITS)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, queries_at_once: int = 20_000) -> DataFrame:
    """`query_id, rank, vec_id, score` of each query's k highest inner products, ties to the smaller `vec_id`.

    Both tables have `vec_id` and an integer `vector`; a query never finds its
    own id.  Queries are read in runs of `queries_at_once`, which bounds what
    is broadcast; every run is searched over all blocks.  Scores are exact
    while they stay below 2**53.  Without vectors the result is empty.  Rows
    that repeat a `vec_id` count as one vector, the smallest of theirs in array
    order; rows without an id take no part.
    """
    spark = vectors.sparkSession
    vectors, queries = (rows.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")) for rows in (vectors, queries))
    width = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    blocks = build_blocks(vectors, width)
    # Scores within a few blocks are a floor for the k-th best score of all.
    first = blocks.where(F.pmod(F.xxhash64("first_id"), F.lit(16)) == 0)
    found = []

    def search(run: list) -> None:
        names = np.array([r["vec_id"] for r in run], dtype=np.int64)
        points = np.zeros((len(run), width))
        for i, r in enumerate(run):
            points[i, : len(r["vector"])] = r["vector"]
        floor = np.full(len(run), -np.inf)
        lowest = search_blocks(first, names, points, floor, k).groupBy("query_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("s"))
        known = {r["query_id"]: r["s"][k - 1] for r in lowest.where(F.size("s") >= k).collect()}
        floor = np.array([known.get(n, -np.inf) for n in names.tolist()])
        found.append(stored(search_blocks(blocks, names, points, floor, k), "hits"))

    run: list = []
    for row in queries.select("vec_id", "vector").toLocalIterator():
        run.append(row)
        if len(run) == queries_at_once:
            search(run)
            run = []
    if run or not found:
        search(run)
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
