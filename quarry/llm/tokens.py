"""Token ids of whole texts by byte-level byte-pair encoding, and texts of ids.

The merges of a vocabulary act as a transducer from bytes to ids.  Read
byte by byte, a word has several open readings: which token came last, and
which bytes of the next one have been seen.  Two neighbouring tokens can only
stand in the encoding of a word if the merges leave just these two of their
joined bytes, so every prefix of a word has exactly one reading that ends with
it.  Sets of open readings are the states of the deterministic transducer,
made when a text first needs them.  Ids are emitted once all open readings
agree on them; each begins less than the longest token's bytes ago.

Decoding takes ids in runs of any length and keeps the bytes of an unfinished
character until the rest arrives.
"""

from __future__ import annotations

import base64
import codecs
import gc
import math
import re
import struct
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.session import bound_batches

#: Cuts texts into the words that are encoded one by one; goes with the vocabularies' rank files.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: No word reaches over a place where white space follows something else.
BETWEEN_WORDS = regex.compile(r"(?<=\S)(?=\s)")
PIECE = 1 << 18
MOST_STATES = 400_000
LONGEST_WAIT = 1 << 12
BITS = 32
BEGINNING = (1 << BITS) - 1
MOST_WORDS = 200_000
LONG_WORD = 64
IDS = np.dtype("<u4")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(1)
def plain_words() -> re.Pattern[str]:
    """`WORDS` for texts without characters beyond U+FFFF, in less than half the time.

    Python's own expressions are faster but know no `\\p{L}`, so the characters are listed.
    """
    known = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    letters, digits, space = (
        "".join(f"{run[0]}-{run[-1]}" for run in regex.findall(f"{kind}+", known)) for kind in (r"\p{L}", r"\p{N}", r"\s")
    )
    return re.compile(
        f" [{letters}]+|[{letters}]+| ?[{digits}]+|'(?:[stmd]|re|ve|ll)"
        f"| ?[^{space}{letters}{digits}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


def words_of(text: str) -> list[str]:
    """The words that are encoded one by one, as `WORDS` finds them."""
    plain = len(text.encode("utf-16-le")) == 2 * len(text)
    return (plain_words() if plain else WORDS).findall(text)


class Arcs(dict):
    """The state after a state and a byte, worked out when it is first asked for."""

    def __init__(self, follow: Callable[[int], int]):
        super().__init__()
        self.follow = follow

    def __missing__(self, arc: int) -> int:
        self[arc] = to = self.follow(arc)
        return to


class Transducer(dict):
    """Encodes words; as a dictionary it holds the ids of words met before, as bytes.

    Once it is full, its words become the older ones and it starts anew.  Older
    words return when they are met again, so that frequent ones are always held.

    Beginnings of tokens are numbered; a reading is the last token's id (one
    more, 0 for none) and the number of the next one's beginning, in one
    integer.  A state keeps its readings as bytes, which take a third of the
    memory of single integers.  Numbers of states are multiples of 256, so that
    adding a byte gives the number of an arc.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.size = {rank: len(token) for token, rank in ranks.items()}
        self.older: dict[str, bytes] = {}
        beginnings = {b"": 0}
        for token in ranks:
            for n in range(1, len(token) + 1):
                beginnings.setdefault(token[:n], len(beginnings))
        self.longer = {beginnings[x[:-1]] << 8 | x[-1]: number for x, number in beginnings.items() if x}
        self.length = {number: len(x) for x, number in beginnings.items()}
        self.ends = {beginnings[token]: rank for token, rank in ranks.items()}
        self.edge = lru_cache(None)(self._edge)
        self.apart = lru_cache(1 << 16)(self._apart)
        self.restart()

    def restart(self) -> None:
        beginning = array("Q", [0]).tobytes()
        self.readings = [beginning]
        self.last = [0]
        self.numbers = {beginning: 0}
        self.arcs = Arcs(self.follow)

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens that are merged last to give a longer one."""
        parts = [bytes([b]) for b in token]
        while len(parts) > 2:
            pairs = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, rank: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at one side of a token while it is merged, with the rank of the merge that ends it."""
        edge = [(self.token[rank], math.inf)]
        while len(edge[-1][0]) > 1:
            whole = edge[-1][0]
            edge.append((self.halves(whole)[side], self.ranks[whole]))
        return edge[::-1]

    def _apart(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart: none of the pieces that meet between them merges before it grows."""
        before, after = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            rank = self.ranks.get(a + b)
            if rank is not None and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def follow(self, arc: int) -> int:
        """The state to which an arc leads."""
        byte, found, ended = arc & 0xFF, [], 0
        for reading in array("Q", self.readings[arc >> 8]):
            grown = self.longer.get((reading & BEGINNING) << 8 | byte)
            if grown is not None:
                last = reading >> BITS
                found.append(last << BITS | grown)
                token = self.ends.get(grown)
                if token is not None and (not last or self.apart(last - 1, token)):
                    ended = token
        found.append(ended + 1 << BITS)
        key = array("Q", found).tobytes()
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.readings) << 8
            self.readings.append(key)
            self.last.append(ended)
        return number

    def emit(self, passed: list[int], to: int) -> list[int]:
        """Ids of the tokens that lead to a place, back from the one that ends there."""
        ids, last, size = [], self.last, self.size
        while to:
            rank = last[passed[to - 1] >> 8]
            ids.append(rank)
            to -= size[rank]
        return ids[::-1]

    def agreed(self, passed: list[int]) -> int:
        """The last place between tokens that all open readings passed."""
        lengths = [self.length[reading & BEGINNING] for reading in array("Q", self.readings[passed[-1] >> 8])]
        places = {len(passed) - n for n in lengths}
        while len(places) > 1:
            last = max(places)
            places = places - {last} | {last - self.size[self.last[passed[last - 1] >> 8]]}
        return places.pop()

    def encode(self, word: bytes) -> list[int]:
        """Ids of a word; in a long one they are emitted as soon as all open readings agree on them."""
        if word in self.ranks:
            return [self.ranks[word]]
        if len(self.readings) > MOST_STATES:
            self.restart()
        state, passed, ids, arcs = 0, [], [], self.arcs
        for at in range(0, len(word), LONGEST_WAIT):
            if at:
                settled = self.agreed(passed)
                ids += self.emit(passed, settled)
                del passed[:settled]
            passed += [state := arcs[state + byte] for byte in word[at : at + LONGEST_WAIT]]
        return ids + self.emit(passed, len(passed))

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            found = self.encode(word.encode())
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= LONG_WORD:
            if len(self) >= MOST_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode_text(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        found, at = [], 0
        while at < len(text):
            cut = BETWEEN_WORDS.search(text, at + PIECE) if len(text) - at > PIECE else None
            to = cut.start() if cut else len(text)
            found.append(b"".join(map(self.__getitem__, words_of(text[at:to]))))
            at = to
        return b"".join(found)


#: The transducer that a worker used last.
kept: list[Transducer] = []


def transducer(ranks: dict[bytes, int]) -> Transducer:
    """The transducer of a vocabulary, kept for all tasks of a worker, also those of later queries.

    A worker holds one at a time: that of another vocabulary is given up first.
    """
    if kept and kept[0].ranks != ranks:
        kept.clear()
        gc.collect()  # It and its tables refer to each other, so nothing else frees them.
    if not kept:
        kept.append(Transducer(ranks))
    return kept[0]


def decode_runs(vocabulary: list[bytes], runs: Iterable[np.ndarray]) -> Iterator[str]:
    """Text of runs of ids, as far as it is complete after each; bytes that are no UTF-8 give U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in runs:
        yield decoder.decode(b"".join(map(vocabulary.__getitem__, ids.tolist())))
    yield decoder.decode(b"", final=True)


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`doc_id, ids`: the ids of every text, as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text.  Null and empty texts have no ids;
    repeated rows are encoded each; an empty table gives no rows.
    """
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = transducer(shared.value)
        # The encoder's tables are large and without cycles; looking for some takes a third of the time.
        gc.disable()
        try:
            for batch in batches:
                for some in slices(batch, "text"):
                    ids = [encoder.encode_text(text.as_py() or "") for text in some["text"]]
                    yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])
        finally:
            gc.enable()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `text`, which the `ids` of each row stand for; null ids give an empty text, unknown ones an error."""
    bound_batches(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            vocabulary[rank] = token
        for some in (some for batch in batches for some in slices(batch, "ids")):
            texts = []
            for row in some["ids"]:
                ids = np.frombuffer(row.as_py() or b"", dtype=IDS)
                texts.append("".join(decode_runs(vocabulary, (ids[i : i + PIECE] for i in range(0, len(ids), PIECE)))))
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], [*some.schema.names, "text"])

    kept = encoded.drop("text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, text string")


def digests(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number and hash of every document's ids, and the hash of what they decode to."""
    return decode(encode(documents, ranks), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
