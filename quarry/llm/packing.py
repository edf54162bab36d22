"""Packing of documents into sequences of bounded length with as few sequences as possible.

Documents are turned into token ids and cut into pieces of at most one
sequence.  How many pieces have each length is all that the packing depends
on, so a configuration linear program is solved over that histogram: a
configuration is a set of lengths that fits one sequence, and the program asks
how often to use each.  Multiplicative weights give every length a price that
falls as the length is served; a knapsack dynamic program finds the
configurations worth most at these prices.  The fractional solution is rounded
to whole sequences and what is left is placed by best fit.  The plan's size is
bounded by the number of lengths, whatever the number of documents, and the
documents are then dealt to the planned places by their rank within a length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import words
from quarry.llm.tables import numbered, stored
from quarry.session import bound_batches

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
WORDS = words.Splitter(words.WHITE_SPACE, lower=True, cut_before_punctuation=True)
CASED_WORDS = words.Splitter(words.WHITE_SPACE, lower=False, cut_before_punctuation=True)
#: Between words that are tokenized together; it is a token of its own.
MARK = "\x01"


class WordTokenizer:
    """Token ids of texts from a tokenizer that drops white space and case.

    Such a tokenizer cuts at white space and between a letter and punctuation,
    so the ids of a text are those of its words in a row.  Each word is
    tokenized once and then found by its hash.
    """

    def __init__(self, path: str, max_words: int = 3_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        (self.mark,) = self.ids([MARK])[0]
        # Strings that the tokenizer finds before it cuts a text into words.
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int64)
        self.tokens = np.zeros(0, dtype=np.uint32)

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype=np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Tokenize new words and keep their ids in order of hash."""
        tokens: list[np.ndarray] = []
        size = np.zeros(len(texts), dtype=np.int64)
        # Plain lower-case words stay as they are until the tokenizer's model, which can be asked at once.
        plain = np.array([x.isascii() and x.isalpha() and x.islower() for x in texts], dtype=bool)
        flat: list[int] = []
        for i in np.flatnonzero(plain).tolist():
            ids = [x.id for x in self.tokenizer.model.tokenize(texts[i])]
            size[i] = len(ids)
            flat += ids
        tokens.append(np.array(flat, dtype=np.uint32))
        others = np.flatnonzero(~plain)
        for some in np.array_split(others, len(others) // 2000 + 1):
            ids = self.ids([f" {MARK} ".join(texts[i] for i in some)])[0]
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(some) - 1:
                size[some] = np.diff(marks, prepend=-1, append=len(ids)) - 1
                tokens.append(ids[ids != self.mark])
            else:
                each = self.ids([texts[i] for i in some])
                size[some] = [len(x) for x in each]
                tokens += each
        order = np.concatenate([np.flatnonzero(plain), others])
        at = np.zeros(len(texts), dtype=np.int64)
        at[order] = len(self.tokens) + np.cumsum(size[order]) - size[order]
        self.tokens = np.concatenate([self.tokens, *tokens])
        where = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, where, hashes)
        self.at = np.insert(self.at, where, at)
        self.size = np.insert(self.size, where, size)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        data, _ = words.buffers(texts)
        # Before a combining mark, upper and lower case can differ in more than case.
        cut = words.split(texts, CASED_WORDS if np.any((data == 0xCC) | (data == 0xCD)) else WORDS)
        distinct, first, which = np.unique(cut.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.max_words:
            self.clear()
        if len(distinct):
            there = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), dtype=bool)
            if len(self.known):
                new = self.known[np.minimum(there, len(self.known) - 1)] != distinct
            if new.any():
                raw = cut.data.tobytes()
                spans = zip(cut.starts[first[new]].tolist(), cut.ends[first[new]].tolist(), strict=True)
                self.learn(distinct[new], [raw[a:b].decode() for a, b in spans])
        place = np.searchsorted(self.known, distinct)[which]
        size = self.size[place]
        total = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(self.at[place] - total[:-1], size) + np.arange(total[-1])
        found, begins = self.tokens[source], total[cut.first].tolist()
        ids = [found[a:b] for a, b in zip(begins[:-1], begins[1:], strict=True)]
        for token in self.added:
            for i in np.flatnonzero(pc.match_substring(pc.fill_null(texts, ""), token).to_numpy(zero_copy_only=False)):
                ids[i] = self.ids([texts[i].as_py()])[0]
        return ids


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, limit: int, end_id: int) -> DataFrame:
    """`doc_id, piece, start, length, ids_crc32` of every document's ids plus `end_id`, cut at `limit`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = word_tokenizer(tokenizer_path)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for some in words.slices(batch, "text"):
                rows = []
                for doc, ids in zip(some["doc_id"].to_pylist(), tokenize(some["text"]), strict=True):
                    raw, n = ids.astype("<u4", copy=False), len(ids) + 1
                    for piece, start in enumerate(range(0, n, limit)):
                        stop = min(n, start + limit)
                        crc = zlib.crc32(raw[start:stop])
                        rows.append((doc, piece, start, stop - start, zlib.crc32(end, crc) if stop == n else crc))
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    bound_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def price_configurations(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> list[np.ndarray]:
    """The most valuable set of lengths that fits `capacity`, one for each row.

    `lengths` and `prices` have a row for each knapsack; a length may be taken
    again and again.  All knapsacks are solved by one dynamic program.
    """
    rows, width = lengths.shape
    best = np.full((rows, 2 * capacity + 1), -1.0)
    best[:, capacity] = 0.0
    choice = np.full((rows, capacity + 1), -1, dtype=np.int32)
    flat, base = best.reshape(-1), np.arange(rows)[:, None] * (2 * capacity + 1) + capacity - lengths
    each = np.arange(rows)
    for room in range(1, capacity + 1):
        value = flat[base + room] + prices
        top = value.argmax(axis=1)
        got = value[each, top]
        better = got > best[:, capacity + room - 1]
        best[:, capacity + room] = np.where(better, got, best[:, capacity + room - 1])
        choice[:, room] = np.where(better, top, -1)
    found = []
    for row in range(rows):
        taken, room = [], capacity
        while room > 0:
            if choice[row, room] < 0:
                room -= 1
                continue
            taken.append(int(lengths[row, choice[row, room]]))
            room -= taken[-1]
        found.append(np.array(taken, dtype=np.int64))
    return found


def price_all(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable set of any of the lengths that fits `capacity`, each taken as often as it pays."""
    worth = np.ceil(prices * (1 << 40)).astype(np.int64)  # whole numbers, so that sums can be traced back exactly
    value = np.zeros(capacity + 1, dtype=np.int64)
    for length, gain in zip(lengths.tolist(), worth.tolist(), strict=True):
        while length <= capacity:
            np.maximum(value[length:], value[:-length] + gain, out=value[length:])
            length, gain = 2 * length, 2 * gain
    taken, room = [], capacity
    while value[room] > 0:
        fitting = lengths <= room
        at = np.flatnonzero(value[room - lengths[fitting]] + worth[fitting] == value[room])[0]
        taken.append(lengths[fitting][at])
        room -= taken[-1]
    return np.array(taken, dtype=np.int64)


def solve_configurations(
    counts: np.ndarray,
    capacity: int,
    step: float = 0.75,
    decay: float = 1.0,
    width: int = 16,
    slack: float = 0.002,
    least: float = 0.03,
    least_alone: float = 0.002,
) -> dict[tuple[int, ...], float]:
    """How often to use each configuration, as fractions, by multiplicative weights.

    `counts[l]` pieces have length l.  In each round the lengths are dealt at
    random to knapsacks of `width` lengths; every knapsack finds its most
    valuable configuration, which takes the share `step` of what its scarcest
    length has left.  A length's price is its size, times exp(-`decay`) for
    the share of it that has been served.  These rounds only use
    configurations that fill all but `slack` of a sequence, and end when one
    serves less than the share `least` of what is left.

    Where few lengths dominate, no set of them may fill a sequence so well.
    So the rounds after these price all lengths in one knapsack and use its
    best configuration, whatever room it leaves, until one serves less than
    the share `least_alone` of all there was.  The rest is for rounding to place.
    """
    rng = np.random.default_rng(0)
    left = counts.astype(float)
    use: dict[tuple[int, ...], float] = {}
    sizes = np.arange(len(counts))

    def price(lengths: np.ndarray) -> np.ndarray:
        return sizes[lengths] / capacity * np.exp(-decay * (1 - left[lengths] / counts[lengths]))

    def take(chosen: np.ndarray) -> None:
        kinds, times = np.unique(chosen, return_counts=True)
        most = float((left[kinds] / times).min())
        amount = most if most <= 1 else max(1.0, most * step)
        if amount > 0:
            key = tuple(sorted(chosen.tolist(), reverse=True))
            use[key] = use.get(key, 0.0) + amount
            left[kinds] -= amount * times

    while len(open_ := np.flatnonzero(left >= 0.5)):
        deal = rng.permutation(open_)
        grid = np.resize(deal, (-(-len(deal) // width), width))
        before = left @ sizes
        for chosen in price_configurations(grid, price(grid), capacity):
            if chosen.sum() >= capacity * (1 - slack):
                take(chosen)
        if before - left @ sizes < least * before:
            break
    while len(open_ := np.flatnonzero(left >= 0.5)):
        before = left @ sizes
        take(price_all(open_, price(open_), capacity))
        if before - left @ sizes < least_alone * (counts @ sizes):
            break
    return use


def best_fit(counts: np.ndarray, capacity: int) -> Counter[tuple[int, ...]]:
    """Place pieces longest first, each where it leaves least room; equal sequences are handled together."""
    rooms: dict[int, Counter[tuple[int, ...]]] = {}
    sorted_rooms: list[int] = []

    def put(config: tuple[int, ...], times: int) -> None:
        room = capacity - sum(config)
        if room not in rooms:
            rooms[room] = Counter()
            sorted_rooms.insert(int(np.searchsorted(sorted_rooms, room)), room)
        rooms[room][config] += times

    for length in np.flatnonzero(counts)[::-1].tolist():
        todo = int(counts[length])
        while todo:
            at = int(np.searchsorted(sorted_rooms, length))
            if at == len(sorted_rooms):
                fits = capacity // length
                if todo >= fits:
                    put((length,) * fits, todo // fits)
                if todo % fits:
                    put((length,) * (todo % fits), 1)
                break
            room = sorted_rooms[at]
            config, times = next(iter(rooms[room].items()))
            fits = room // length
            whole = min(times, todo // fits)
            used, each = (whole, fits) if whole else (1, todo)
            rooms[room][config] -= used
            if not rooms[room][config]:
                del rooms[room][config]
            if not rooms[room]:
                del rooms[room]
                sorted_rooms.pop(at)
            put(config + (length,) * each, used)
            todo -= used * each
    return sum(rooms.values(), Counter())


def rounded(solution: dict[tuple[int, ...], float], counts: np.ndarray, capacity: int, spare: int) -> Counter[tuple[int, ...]]:
    """Whole numbers of configurations, each `spare` below its amount rounded up, and what is left placed by best fit."""
    left, plan = counts.copy(), Counter()
    for config, amount in sorted(solution.items(), key=lambda x: (-x[1], x[0])):
        kinds, times = np.unique(config, return_counts=True)
        whole = int(min(np.ceil(amount - 1e-9) - spare, (left[kinds] // times).min()))
        if whole > 0:
            plan[config] += whole
            left[kinds] -= whole * times
    return plan + best_fit(left, capacity)


def plan_sequences(counts: np.ndarray, capacity: int) -> Counter[tuple[int, ...]]:
    """Whole numbers of configurations that together hold exactly the pieces counted."""
    left = counts.astype(np.int64)
    full = Counter({(capacity,): int(left[capacity])})
    left[capacity] = 0
    solution = solve_configurations(left, capacity)
    # Rounding down leaves best fit pieces of every kind; rounding up suits small numbers.
    plans = [rounded(solution, left, capacity, 1), rounded(solution, left, capacity, 0), best_fit(left, capacity)]
    return +(full + min(plans, key=lambda plan: plan.total()))


def places(plan: Counter[tuple[int, ...]]) -> pd.DataFrame:
    """For each length, runs of ranks and where their pieces go: `length, rank, sequence_id, offset`.

    The piece of rank `rank + i` goes to sequence `sequence_id + i`.
    """
    rows, sequence = [], 0
    for config, times in plan.items():
        offset = 0
        for length in config:
            rows.append((length, times, sequence, offset))
            offset += length
        sequence += times
    table = pd.DataFrame(rows, columns=["length", "times", "sequence_id", "offset"], dtype="int64").sort_values(["length", "sequence_id", "offset"])
    table["rank"] = table.groupby("length")["times"].cumsum() - table["times"]
    return table[["length", "rank", "sequence_id", "offset"]].reset_index(drop=True)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces of `length` 1 to `capacity`."""
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    table = places(plan_sequences(counts, capacity))
    shared = spark.sparkContext.broadcast(table.to_numpy(dtype=np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, sequence, offset = shared.value.T
        span = int(counts.max()) + 1
        key = length * span + rank
        for batch in batches:
            size, number = (batch[c].to_numpy() for c in ("length", "_rank"))
            at = np.searchsorted(key, size * span + number, side="right") - 1
            more = [pa.array(sequence[at] + number - rank[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["_rank"]).columns, *more], [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = numbered(pieces, "length", ["doc_id", "piece"], "_rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.select(*pieces.columns, "_rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_path: str, limit: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most `limit` token ids.

    A document's ids end with `end_id`; only documents longer than `limit` are
    cut.  Null texts count as empty and take one place.  Repeated rows are
    packed as often as they occur; other columns are ignored.
    """
    return pack(stored(token_pieces(documents, tokenizer_path, limit, end_id), "pieces"), limit)
