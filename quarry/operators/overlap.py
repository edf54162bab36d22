"""The sets that share most members with each set.

Sets are dealt to strips.  A strip's task keeps the members of its own sets
and reads all sets one after the other, so shared members are counted where
they are needed: pairs of sets are never shuffled, only each set's best ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sets for which one task counts shared members.
SETS_PER_STRIP = 16_384
#: Counters, and members looked up, that a task holds at a time.
AT_ONCE = 4_000_000
OVERLAPS = "id long, other long, similarity double, n_both long"


class Strip:
    """A strip's own sets, listed by member, and the best matches found for them so far."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, members: np.ndarray, k: int, least_both: int):
        self.ids, self.sizes, self.k, self.least_both = ids, sizes, k, least_both
        order = np.argsort(members, kind="stable")
        self.sets = np.repeat(np.arange(len(ids)), sizes)[order]
        counts = np.bincount(members)
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        self.bar = np.zeros(len(ids))
        self.found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]

    def meet(self, ids: np.ndarray, sizes: np.ndarray, members: np.ndarray) -> None:
        """Compare further sets, given by their members one set after the other, with the own ones."""
        ends, width = np.cumsum(sizes), len(self.ids)
        step = max(1, AT_ONCE // width)
        for a in range(0, len(ids), step):
            b = min(a + step, len(ids))
            some = members[ends[a] - sizes[a] : ends[b - 1]]
            row = np.repeat(np.arange(b - a) * width, sizes[a:b])
            known = some < len(self.starts)
            some, row = some[known], row[known]
            both = self.count(row, self.starts[some], self.ends[some], (b - a) * width)
            at = np.flatnonzero(both >= self.least_both)
            other, own, both = a + at // width, at % width, both[at]
            similarity = both / (self.sizes[own] + sizes[other] - both)
            use = (ids[other] != self.ids[own]) & (similarity >= self.bar[own])
            self.keep(own[use], ids[other[use]], similarity[use], both[use])

    def count(self, row: np.ndarray, starts: np.ndarray, ends: np.ndarray, cells: int) -> np.ndarray:
        """Members shared by each further set (a row of cells) and each own set (a cell)."""
        total = np.zeros(cells, np.int64)
        lengths = ends - starts
        sums = np.cumsum(lengths)
        a = 0
        while a < len(row):
            done = sums[a] - lengths[a]
            b = max(a + 1, int(np.searchsorted(sums, done + AT_ONCE, side="right")))
            some = lengths[a:b]
            places = np.arange(sums[b - 1] - done) + np.repeat(starts[a:b] - (sums[a:b] - some - done), some)
            total += np.bincount(np.repeat(row[a:b], some) + self.sets[places], minlength=cells)
            a = b
        return total

    def keep(self, *more: np.ndarray) -> None:
        own, other, similarity, both = (np.concatenate(x) for x in zip(self.found, more, strict=True))
        order = np.lexsort((other, -similarity, own))
        own = own[order]
        rank = np.arange(len(own)) - np.searchsorted(own, own)
        best = order[rank < self.k]
        last = rank == self.k - 1
        self.bar[own[last]] = similarity[order[last]]
        self.found = [own[rank < self.k], other[best], similarity[best], both[best]]

    def result(self) -> pa.RecordBatch:
        own, *rest = self.found
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[own], *rest)], ["id", "other", "similarity", "n_both"])


def _columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, sizes and members of sets."""
    ids = np.concatenate([b["id"].to_numpy() for b in batches])
    sizes = np.concatenate([np.diff(b["members"].offsets.to_numpy()) for b in batches]).astype(np.int64)
    return ids, sizes, np.concatenate([b["members"].flatten().to_numpy() for b in batches])


def most_overlapping(sets: DataFrame, k: int, least_both: int, sets_per_strip: int = SETS_PER_STRIP) -> DataFrame:
    """``id, other, similarity, n_both``: the ``k`` most similar other sets of each set, ties to the smaller id.

    ``sets`` has a unique ``id long`` and distinct ``members array<int>``, small
    numbers from 0 on; it is read twice.  Similarity is the number of shared
    members over that of all members of the two; pairs that share fewer than
    ``least_both`` are left out.
    """
    strips = max(sets.sparkSession.sparkContext.defaultParallelism, -(-sets.count() // sets_per_strip))
    home = F.pmod(F.xxhash64("id"), F.lit(strips)).cast("int")
    dealt = sets.select("id", "members", home.alias("_home"), F.explode(F.sequence(F.lit(0), F.lit(strips - 1))).alias("_strip"))
    # A strip's own sets come first.
    ordered = dealt.select("id", "members", "_strip", (F.col("_home") != F.col("_strip")).alias("foreign")).repartitionById(strips, "_strip").sortWithinPartitions("foreign")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, strip = [], None
        for batch in batches:
            n_own = len(batch) - int(np.count_nonzero(batch["foreign"].to_numpy(zero_copy_only=False)))
            if n_own:
                own.append(batch.slice(0, n_own))
            if n_own == len(batch):
                continue
            if not own:
                return
            if strip is None:
                mine = _columns(own)
                strip = Strip(*mine, k, least_both)
                strip.meet(*mine)
            strip.meet(*_columns([batch.slice(n_own)]))
        if own and strip is None:
            mine = _columns(own)
            strip = Strip(*mine, k, least_both)
            strip.meet(*mine)
        if strip:
            yield strip.result()

    return ordered.select("id", "members", "foreign").mapInArrow(compare, OVERLAPS)
