"""Words and word windows of many texts at once, as 64-bit hashes in numpy.

Texts are read as UTF-8 bytes straight from Arrow buffers.  A word is a run of
bytes that are not separators; its hash is a polynomial over its bytes, taken
from running sums, so the cost for a byte is the same whatever the words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
ASCII_PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
PUNCTUATION = ~ALPHANUMERIC
PUNCTUATION[[*range(0x21), *range(0x7F, 0x100)]] = False


@dataclass(frozen=True)
class Splitter:
    """How texts are cut into words.

    `separators` are the bytes between words; with `lower`, A-Z count as a-z
    before the separators are applied; with `cut_before_punctuation`, ASCII
    punctuation right after an ASCII letter or digit begins a new word.
    """

    separators: bytes
    lower: bool
    cut_before_punctuation: bool = False

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """For each byte: is it part of a word, and its value in hashes."""
        value = np.arange(256, dtype=np.uint64) + np.uint64(1)
        inside = np.ones(256, dtype=bool)
        inside[list(self.separators)] = False
        if self.lower:
            value[0x41:0x5B] = value[0x61:0x7B]
            inside[0x41:0x5B] = inside[0x61:0x7B]
        return inside, value


PLAIN_WORDS = Splitter(WHITE_SPACE, lower=False)
LOWER_WORDS = Splitter(WHITE_SPACE, lower=True)
ALPHANUMERIC_WORDS = Splitter(ASCII_PUNCTUATION, lower=True)


@dataclass
class Words:
    """Words of a run of texts: `first[i]:first[i + 1]` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


#: Tables of powers up to this many bits are kept by a worker; longer ones are only for single long texts.
KEPT_BITS = 18


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(base, -1, 1 << 64)
    with np.errstate(over="ignore"):
        both = [np.cumprod(np.full(1 << bits, x, dtype=np.uint64)) for x in (base, inverse)]
    return both[0], both[1]


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair, independent of where the run stands."""
    bits = max(16, int(len(values)).bit_length())
    up, down = (_powers if bits <= KEPT_BITS else _powers.__wrapped__)(base, bits)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def split(texts: pa.Array, splitter: Splitter) -> Words:
    inside, value = splitter.tables()
    data, offsets = buffers(texts)
    word = np.zeros(len(data) + 1, dtype=bool)
    word[:-1] = inside[data]
    begins = np.ones(len(data) + 1, dtype=bool)
    begins[1:-1] = ~word[:-2]
    if splitter.cut_before_punctuation:
        begins[1:-1] |= PUNCTUATION[data[1:]] & ALPHANUMERIC[data[:-1]]
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1] & word[:-1])
    ends = np.flatnonzero(word[:-1] & (begins[1:] | ~word[1:])) + 1
    hashes = _runs(value[data], starts, ends, BYTE_BASE)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `size` words within one text, and the word at which it starts."""
    starts = np.arange(max(0, len(words.hashes) - size + 1))
    ends = words.first[1:]
    text = np.searchsorted(ends, starts, side="right")
    starts = starts[starts + size <= ends[text]] if len(starts) else starts
    return _runs(words.hashes, starts, starts + size, WORD_BASE), starts


def runs_of(words: Words, size: int) -> np.ndarray:
    """Hash of `size` words from each word on, also over the end of a text; fewer at the very end."""
    starts = np.arange(len(words.hashes))
    return _runs(words.hashes, starts, np.minimum(starts + size, len(starts)), WORD_BASE)


def sequence_hashes(words: Words) -> np.ndarray:
    """Hash of all words of each text, in order."""
    return _runs(words.hashes, words.first[:-1], words.first[1:], WORD_BASE)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = (1 << 18) - 1) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about max_bytes of text at a time; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = int(total[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to
