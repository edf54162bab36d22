"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words
from quarry.session import bound_batches

UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space where it is no letter."""
    table = np.full(0x110000, 0x20, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            small = char.lower()
            table[code] = ord(small) if len(small) == 1 else code
    return table


def hashed_ngrams(texts: list[str], sizes: tuple[int, ...], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket of every n-gram in the texts, and where each text's begin.

    Letters count in lower case, anything else as a space; n-grams of spaces
    alone are left out.  Each text is read with so many spaces on either side
    that no n-gram holds letters of two texts.
    """
    pad = " " * (max(sizes) - 1)
    joined = "".join(f"{pad}{t}{pad}" for t in texts)
    codes = letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)].astype(np.uint64)
    begins = np.concatenate([[0], np.cumsum([len(t) + 2 * len(pad) for t in texts])])
    filled = np.concatenate([[0], np.cumsum(codes != 0x20)])
    for size in sizes:
        n = max(0, len(codes) - size + 1)
        mixed = np.full(n, size, dtype=np.uint64)
        for k in range(size):
            mixed = mixed * np.uint64(0x100000001B3) + codes[k : n + k]
        at = np.flatnonzero(filled[size : n + size] > filled[:n])
        yield (words.mix(mixed[at]) % np.uint64(buckets)).astype(np.int64), np.searchsorted(at, begins)


#: N-grams whose log-probabilities are summed at a time, however long a text is.
GRAMS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram buckets (rows) under each language (columns)."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray
    sizes: tuple[int, ...]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its posterior probability for each text; `und` and 0 without any letter."""
        total = np.tile(self.prior, (len(texts), 1))
        seen = np.zeros(len(texts), dtype=np.int64)
        for grams, begins in hashed_ngrams(texts, self.sizes, len(self.weights)):
            for at in range(0, len(grams), GRAMS_AT_ONCE):
                some = grams[at : at + GRAMS_AT_ONCE]
                sums = np.zeros((len(some) + 1, len(self.languages)))
                np.cumsum(self.weights[some], axis=0, out=sums[1:])
                edges = np.clip(begins - at, 0, len(some))
                total += sums[edges[1:]] - sums[edges[:-1]]
            seen += np.diff(begins)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        known = seen > 0
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, score, 0.0)


def train(labelled: DataFrame, rows_per_language: int = 2000, sizes: tuple[int, ...] = (2, 3), buckets: int = 1 << 16) -> LanguageModel:
    """Learn from `text` and `lang` of rows where both are set.

    About `rows_per_language` rows of each language are used, chosen by a hash
    of their text, so that the same table always gives the same model.  The
    prior is the same for all languages.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((buckets, 0)), np.zeros(0), sizes)
    spark = labelled.sparkSession
    shares = spark.createDataFrame([(x, min(1.0, rows_per_language / counts[x]), i) for i, x in enumerate(languages)], "lang string, _share double, _index int")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.join(F.broadcast(shares), "lang").where(draw < F.col("_share")).select("_index", "text").repartition(8)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(languages), buckets))
        for batch in batches:
            for some in words.slices(batch, "text"):
                which = some["_index"].to_numpy()
                for grams, begins in hashed_ngrams(some["text"].to_pylist(), sizes, buckets):
                    cell = np.repeat(which, np.diff(begins)) * buckets + grams
                    table += np.bincount(cell, minlength=table.size).reshape(table.shape)
        yield pa.RecordBatch.from_pydict({"counts": [table.tobytes()]})

    total = np.ones((len(languages), buckets))
    for row in sample.mapInArrow(tally, "counts binary").toLocalIterator():
        total += np.frombuffer(row["counts"]).reshape(total.shape)
    weights = np.log(total / total.sum(axis=1, keepdims=True)).T
    return LanguageModel(languages, np.ascontiguousarray(weights), np.zeros(len(languages)), sizes)


def identify(documents: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language of each whole text and its probability.

    A text that is null or has no letter gets `und` and 0.  Columns of the
    same names are replaced, others kept.
    """
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in (language, score)]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in words.slices(batch, "text"):
                found, scores = shared.value.predict([t or "" for t in some["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([*(some[c] for c in kept), pa.array(found, pa.string()), pa.array(scores)], [*kept, language, score])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema.fields)
    return documents.select(*kept).mapInArrow(predict, f"{schema}, `{language}` string, `{score}` double")
