"""The items with the highest inner product for every user.

Users are dealt to strips.  A strip's task holds its users and reads all items
from the longest vector down: a user is passed over once no vector as short
as the next ones can reach the user's best items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Users whose best items one task looks for.
USERS_PER_STRIP = 16_384
#: Scores that a task holds at a time.
SCORES_AT_ONCE = 4_000_000
#: Single precision may put a score this much, relative to the vectors' lengths, above its bound.
ROUNDING = 1e-5
BEST = "user_id long, item_id long, score float"


class Users:
    """A strip's users with their best new items so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, sizes: np.ndarray, known: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.linalg.norm(vectors, axis=1) * (1 + ROUNDING)
        order = np.argsort(known, kind="stable")
        self.known, self.knowers = known[order], np.repeat(np.arange(len(ids)), sizes)[order]
        self.bar = np.full(len(ids), -np.inf, np.float32)
        self.found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)]

    def meet(self, ids: np.ndarray, vectors: np.ndarray, numbers: np.ndarray) -> None:
        """Score further items; users never get those whose numbers they know."""
        open_to = np.flatnonzero(self.lengths * np.linalg.norm(vectors, axis=1).max() >= self.bar)
        if not len(open_to):
            return
        first, last = (np.searchsorted(self.known, numbers, side=s) for s in ("left", "right"))
        many = last - first
        places = np.arange(many.sum()) + np.repeat(first - (np.cumsum(many) - many), many)
        knower, column = self.knowers[places], np.repeat(np.arange(len(ids)), many)
        order = np.argsort(knower, kind="stable")
        knower, column = knower[order], column[order]
        step, row_of = max(1, SCORES_AT_ONCE // len(ids)), np.full(len(self.ids), -1)
        more = []
        for at in range(0, len(open_to), step):
            some = open_to[at : at + step]
            scores = self.vectors[some] @ vectors.T
            row_of[some] = np.arange(len(some))
            a, b = np.searchsorted(knower, some[0]), np.searchsorted(knower, some[-1], side="right")
            row = row_of[knower[a:b]]
            scores[row[row >= 0], column[a:b][row >= 0]] = -np.inf
            bar = self.bar[some]
            hits = (scores >= bar[:, None]) & (scores > -np.inf)
            if np.count_nonzero(hits) > 4 * self.k * len(some) and len(ids) > self.k:
                bar = np.maximum(bar, np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
                hits = (scores >= bar[:, None]) & (scores > -np.inf)
            user, item = np.nonzero(hits)
            more.append((some[user], ids[item], scores[user, item]))
        self.keep(more)

    def keep(self, more: list[tuple[np.ndarray, ...]]) -> None:
        user, item, score = (np.concatenate(x) for x in zip(self.found, *more, strict=True))
        order = np.lexsort((item, -score, user))
        user, item, score = user[order], item[order], score[order]
        rank = np.arange(len(user)) - np.searchsorted(user, user)
        last = rank == self.k - 1
        self.bar[user[last]] = score[last]
        self.found = [x[rank < self.k] for x in (user, item, score)]

    def result(self) -> pa.RecordBatch:
        user, item, score = self.found
        return pa.RecordBatch.from_arrays([pa.array(self.ids[user]), pa.array(item), pa.array(score)], ["user_id", "item_id", "score"])


def _columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors, and the sizes and values of the lists of numbers."""
    ids = np.concatenate([b["id"].to_numpy() for b in batches])
    vectors = np.concatenate([b["vector"].flatten().to_numpy() for b in batches]).reshape(len(ids), -1)
    sizes = np.concatenate([np.diff(b["numbers"].offsets.to_numpy()) for b in batches])
    return ids, vectors, sizes, np.concatenate([b["numbers"].flatten().to_numpy() for b in batches])


def best_new_items(users: DataFrame, items: DataFrame, k: int, users_per_strip: int = USERS_PER_STRIP) -> DataFrame:
    """``user_id, item_id, score``: each user's ``k`` items with the highest inner product, ties to the smaller id.

    ``users`` has ``id long, vector array<float>, numbers array<int>``, the
    numbers of the items that the user knows already, which are left out.
    ``items`` has ``id, vector, number``.  Ids are unique.
    """
    strips = max(users.sparkSession.sparkContext.defaultParallelism, -(-users.count() // users_per_strip))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    home = F.pmod(F.xxhash64("id"), F.lit(strips)).cast("int")
    dealt = users.select("id", "vector", "numbers", home.alias("_strip"), F.lit(float("-inf")).alias("_at"))
    every = items.select("id", "vector", F.array(F.col("number").cast("int")).alias("numbers"), F.explode(F.sequence(F.lit(0), F.lit(strips - 1))).alias("_strip"), (-length).alias("_at"))
    ordered = dealt.unionByName(every).repartitionById(strips, "_strip").sortWithinPartitions("_at")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, strip = [], None
        for batch in batches:
            n_users = int(np.count_nonzero(np.isneginf(batch["_at"].to_numpy())))
            if n_users:
                own.append(batch.slice(0, n_users))
            if n_users == len(batch):
                continue
            if not own:
                return
            strip = strip or Users(*_columns(own), k)
            ids, vectors, _, numbers = _columns([batch.slice(n_users)])
            strip.meet(ids, vectors, numbers)
        if strip:
            yield strip.result()

    return ordered.select("id", "vector", "numbers", "_at").mapInArrow(search, BEST)
