"""How quality filters act on each other when they run in any order.

Documents that fail the same filters are alike to every order, so a corpus is
first counted by part, failed filters and labels.  The rest is small: for each
set of failed filters and each order, the removing step is the smallest
position of a failed filter, a min-plus product of the mask matrix (0 where a
filter fails, infinity elsewhere) with the matrix of positions, the inverse
permutations.  Counts scattered to these steps give all figures of the report.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
NAMES = "ABCDE"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> list[Column]:
    """What a text fails by itself: too short, repetitive, in capitals, or with unusual signs."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """`part, mask, good, toxic, documents`: documents by source, failed filters (a bit each, A lowest) and labels.

    A document also fails if a smaller `doc_id` has the same text.
    """
    text = F.coalesce("text", F.lit(""))
    masks = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text))]
    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text.cast("binary"), 256).alias("_text"), sum(masks).alias("mask"))
    first = rows.groupBy("_text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "_text", F.lit(True).alias("_first"))
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copied = F.when(F.col("_first").isNull() & F.col("doc_id").isNotNull(), 1 << 4).otherwise(0)
    joined = rows.join(marked, "doc_id", "left").join(first, ["doc_id", "_text"], "left")
    found = joined.select("part", (F.col("mask") + copied).alias("mask"), *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    return found.groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("documents"))


def removal_steps(masks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each mask and order, the step that removes; one after the last if none does."""
    return np.minimum((masks[:, None, :] + positions[None, :, :]).min(axis=2), masks.shape[1] + 1).astype(np.int64)


def audit(weights: np.ndarray, names: str = NAMES) -> dict[str, np.ndarray]:
    """Figures for each order and step, from the number of all, good and toxic documents of each mask."""
    size = len(names)
    orders = np.array(list(permutations(range(size))))
    fails = (np.arange(1 << size)[:, None] >> np.arange(size)) & 1
    steps = removal_steps(np.where(fails, 0.0, np.inf), np.argsort(orders, axis=1) + 1)
    # Documents removed at each step of each order, the last column holding those that stay.
    removed = np.zeros((3, len(orders), size + 2), dtype=np.int64)
    for kind, counts in enumerate(weights):
        np.add.at(removed[kind], (np.arange(len(orders))[None, :], steps), counts[:, None])
    removed = removed[:, :, 1:-1]
    failing, only = weights[0] @ fails, weights[0][1 << np.arange(size)]
    passed = np.cumsum(removed[0], axis=1)
    share = np.bincount(orders.ravel(), removed[0].ravel(), size).astype(np.int64)
    return {
        "filter_order": np.repeat(["".join(names[i] for i in order) for order in orders], size),
        "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
        "kept": (weights[0].sum() - passed).ravel(),
        "removed": removed[0].ravel(),
        "redundant": (failing[orders] - removed[0]).ravel(),
        "unique_fails": only[orders].ravel(),
        "good_lost": removed[1].ravel(),
        "toxic_lost": removed[2].ravel(),
        "shapley": share[orders].ravel(),
    }


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes at each step of each of their 120 orders, by source.

    Takes `doc_id, text, source` and `doc_id, quality, toxic`.  For every
    source (null: an empty string): `kept` after the step, `removed` by it,
    `redundant` failures that an earlier step removed, `unique_fails` of this
    filter alone, removed documents of good quality and toxic ones, and
    `shapley`, the filter's removals summed over all orders.  A null text
    counts as empty; rows without labels are neither good nor toxic; a row
    without `doc_id` copies no other.  Repeated rows count each.  An empty
    table gives no rows.
    """
    one = F.struct("mask", "good", "toxic", "documents")
    parts = failures(documents, labels).groupBy("part").agg(F.collect_list(one).alias("counts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                weights = np.zeros((3, 1 << len(NAMES)), dtype=np.int64)
                for found in row["counts"]:
                    weights[:, found["mask"]] += found["documents"] * np.array([1, found["good"], found["toxic"]])
                figures = audit(weights)
                yield pa.RecordBatch.from_pydict({"part": [row["part"]] * len(figures["step"])} | figures)

    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS))
