"""Benchmark phrases in a corpus, found with a positional inverted index.

The index is kept by segments of documents.  A segment numbers the words of
its documents in a row and lists, for every word, the places where it stands.
Phrases are found by taking the places of each one's rarest word, moving them
back by the word's offset in the phrase, and keeping those that the other
words' lists hold at their own offsets; all phrases are looked up together.
Segments are searched on their own: no word's list ever spans the corpus and
nothing is shuffled by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words
from quarry.llm.tables import stored
from quarry.session import bound_batches

SEGMENT_BYTES = 4 << 20
#: Places of rarest words that are compared with their phrases at a time.
PLACES_AT_ONCE = 500_000


def build_index(documents: DataFrame) -> DataFrame:
    """Segments with `docs, first` (ids and where their words begin) and `terms, begins, places`.

    Places of a word ascend within its list and are stored as steps, which compress well.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in words.slices(batch, "text", SEGMENT_BYTES):
                hashes, first = [], [0]
                for part in words.slices(some, "text"):
                    cut = words.split(part["text"], words.ALPHANUMERIC_WORDS)
                    hashes.append(cut.hashes)
                    first.extend((cut.first[1:] + first[-1]).tolist())
                hashes, first = np.concatenate(hashes), np.array(first)
                order = np.argsort(hashes, kind="stable")
                ranked = hashes[order]
                begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, dtype=np.int64)
                steps = np.diff(order, prepend=0)
                steps[begins] = order[begins]
                row = [some["doc_id"].to_numpy().astype("<i8"), first.astype("<i4"), ranked[begins], begins.astype("<i4"), steps.astype("<i4")]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in row], ["docs", "first", "terms", "begins", "places"])

    bound_batches(documents.sparkSession)
    schema = "docs binary, first binary, terms binary, begins binary, places binary"
    return stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, schema), "postings")


@dataclass
class Segment:
    """Positional index of some documents: the places of each word, and which document they lie in."""

    docs: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    begins: np.ndarray
    places: np.ndarray

    @classmethod
    def read(cls, row: dict[str, bytes]) -> Segment:
        kinds = {"docs": "<i8", "first": "<i4", "terms": np.uint64, "begins": "<i4", "places": "<i4"}
        got = {name: np.frombuffer(row[name], dtype=kind) for name, kind in kinds.items()}
        steps, begins = got["places"].astype(np.int64), got["begins"].astype(np.int64)
        # Steps of a list start from zero: take back what the running sum brings along.
        sums = np.cumsum(steps)
        if len(begins):
            before = np.concatenate([[0], sums])[begins]
            sums -= np.repeat(before, np.diff(begins, append=len(steps)))
        return cls(got["docs"], got["first"].astype(np.int64), got["terms"], np.append(begins, len(steps)), sums)

    def lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each word's places; equal where the word is absent."""
        if not len(self.terms):
            return np.zeros(len(terms), dtype=np.int64), np.zeros(len(terms), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        there = self.terms[at] == terms
        return np.where(there, self.begins[at], 0), np.where(there, self.begins[at + 1], 0)

    @cached_property
    def word_at(self) -> np.ndarray:
        """Number of the word at each place, which tells whether a word's list holds a place."""
        found = np.empty(len(self.places), dtype=np.int32)
        found[self.places] = np.repeat(np.arange(len(self.terms), dtype=np.int32), np.diff(self.begins))
        return found

    def phrases(self, terms: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Items and places where `window` consecutive words of an item start, in order and each once.

        The words of item i are `terms[first[i] : first[i + 1]]`; an item of fewer than `window` is one phrase.
        """
        begins, ends = self.lists(terms)
        counts, number = ends - begins, np.searchsorted(self.terms, terms)
        lengths = np.diff(first)
        several = np.maximum(lengths - window, 0) + 1
        item = np.repeat(np.arange(len(lengths)), several)
        start = np.arange(len(item)) - np.repeat(np.cumsum(several) - several, several) + first[item]
        size = np.minimum(lengths, window)[item]
        fewest, rarest = counts[start], np.zeros(len(start), dtype=np.int64)
        for offset in range(1, window):
            count = counts[np.minimum(start + offset, len(terms) - 1)]
            rarer = (offset < size) & (count < fewest)
            fewest, rarest = np.where(rarer, count, fewest), np.where(rarer, offset, rarest)
        there = np.flatnonzero(fewest)
        load = np.cumsum(fewest[there])
        items, places = [], []
        for part in np.split(there, np.flatnonzero(np.diff(load // PLACES_AT_ONCE)) + 1):
            times = fewest[part]
            phrase = np.repeat(part, times)
            step = np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times, times)
            place = self.places[begins[start[phrase] + rarest[phrase]] + step] - rarest[phrase]
            inside = (place >= 0) & (place + size[phrase] <= len(self.places))
            phrase, place = phrase[inside], place[inside]
            for offset in range(window):
                at = np.minimum(offset, size[phrase] - 1)
                same = self.word_at[place + at] == number[start[phrase] + at]
                phrase, place = phrase[same], place[same]
            whole = place + size[phrase] <= self.first[np.searchsorted(self.first, place, side="right")]
            items.append(item[phrase[whole]])
            places.append(place[whole])
        return np.divmod(np.unique(np.concatenate(items) * (len(self.places) + 1) + np.concatenate(places)), len(self.places) + 1)

    def near(self, begins: np.ndarray, ends: np.ndarray, within: int) -> np.ndarray:
        """First places of runs of at most `within` words of one document that hold all the words, in any order."""
        if not (ends > begins).all():
            return np.zeros(0, dtype=np.int64)
        lists = [self.places[a:b] for a, b in zip(begins, ends, strict=True)]
        starts = np.unique(np.concatenate(lists))
        last = starts.copy()
        for places in lists:
            at = np.searchsorted(places, starts)
            last = np.maximum(last, np.where(at < len(places), places[np.minimum(at, len(places) - 1)], np.iinfo(np.int64).max))
        doc = np.searchsorted(self.first, starts, side="right")
        return starts[(last - starts < within) & (last < self.first[np.minimum(doc, len(self.first) - 1)])]


def item_words(items: DataFrame, words_at_once: int) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Ids of items with any word, the hashes of their words and where each item's begin; about so many words at a time."""
    names, hashes, first = [], [], [0]
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        found = words.split(pa.array([row["text"]], pa.string()), words.ALPHANUMERIC_WORDS).hashes
        if len(found):
            names.append(row["item_id"])
            hashes.append(found)
            first.append(first[-1] + len(found))
        if first[-1] >= words_at_once:
            yield names, np.concatenate(hashes), np.array(first)
            names, hashes, first = [], [], [0]
    if names:
        yield names, np.concatenate(hashes), np.array(first)


MATCHES = "doc_id long, item_id string, size int, starts array<long>"


def search_index(
    index: DataFrame, items: DataFrame, look: Callable[[Segment, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]], words_at_once: int
) -> DataFrame:
    """`doc_id, item_id, size, starts` of what `look` finds in each segment: items in order, places in order, sizes by item.

    Items are broadcast about `words_at_once` words at a time, and every run of them is looked up in all segments.
    """
    result = index.sparkSession.createDataFrame([], MATCHES)
    for run in item_words(items, words_at_once):
        shared = index.sparkSession.sparkContext.broadcast(run)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, terms, first = shared.value
            for batch in batches:
                for i in range(len(batch)):
                    segment = Segment.read(batch.slice(i, 1).to_pylist()[0])
                    item, places, sizes = look(segment, terms, first)
                    doc = np.searchsorted(segment.first, places, side="right") - 1
                    new = np.flatnonzero((np.diff(item, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
                    starts = pa.ListArray.from_arrays(pa.array(np.append(new, len(item)).astype(np.int32)), pa.array(places - segment.first[doc]))
                    columns = [pa.array(segment.docs[doc[new]]), pa.array([names[k] for k in item[new]], pa.string()), pa.array(sizes[item[new]].astype(np.int32)), starts]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "size", "starts"])

        result = result.unionByName(index.mapInArrow(search, MATCHES))
    return result


def find_overlaps(index: DataFrame, items: DataFrame, window: int = 13, words_at_once: int = 1_000_000) -> DataFrame:
    """`doc_id, item_id, size, starts`: where `window` consecutive words of an item stand in a document.

    `starts` counts words of the document from 0; `size` words from each are
    shared.  An item of fewer words than `window` is looked up whole; one
    without words is never found.
    """

    def look(segment: Segment, terms: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return *segment.phrases(terms, first, window), np.minimum(np.diff(first), window)

    return search_index(index, items, look, words_at_once)


def find_near(index: DataFrame, items: DataFrame, within: int, words_at_once: int = 1_000_000) -> DataFrame:
    """`doc_id, item_id, size, starts`: where all words of an item stand within so many words of a document, in any order.

    A start is the first of these words, counted from 0, and `size` is
    `within`.  A word that an item repeats needs to stand there only once.
    """

    def look(segment: Segment, terms: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        begins, ends = segment.lists(terms)
        found = [segment.near(begins[a:b], ends[a:b], within) for a, b in zip(first[:-1], first[1:], strict=True)]
        return np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found), np.full(len(found), within)

    return search_index(index, items, look, words_at_once)


def document_sizes(index: DataFrame) -> DataFrame:
    """`doc_id, n_words` of every document in the index."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, first in zip(batch["docs"].to_pylist(), batch["first"].to_pylist(), strict=True):
                counts = np.diff(np.frombuffer(first, dtype="<i4")).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(docs, dtype="<i8")), pa.array(counts)], ["doc_id", "n_words"])

    return index.select("docs", "first").mapInArrow(sizes, "doc_id long, n_words long")


def contamination(documents: DataFrame, items: DataFrame, window: int = 13, least_share: float = 0.05) -> DataFrame:
    """`doc_id, n_words, n_hit, items, contaminated` for every document.

    `n_hit` counts the document's words inside any passage that it shares with
    an item, `items` are the ids of these items, sorted as strings.  A
    document is contaminated if at least `least_share` of its words are hit.
    Null texts have no words.  Items are known by `item_id`; equal ids count once.
    `doc_id` names a document: rows that repeat it share their hits.
    """
    index = build_index(documents)
    words_hit = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("size") - 1)))
    hits = (
        find_overlaps(index, items, window)
        .select("doc_id", "item_id", F.array_distinct(words_hit).alias("hit"))
        .groupBy("doc_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return document_sizes(index).join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * least_share)).alias("contaminated"),
    )
