"""Dictionary extraction of entity mentions from free text.

Text and aliases are lower-cased and cut into words (maximal runs of Unicode
letters and digits).  Scanning a text's words from the left, where the word
sequences of one or more aliases start the longest is taken, its entity is
emitted and the scan resumes after it; otherwise the scan moves one word on.

Plan, all in built-in expressions:

1. In each row, every word position becomes a ``(pos, next)`` struct where
   ``next`` holds the word and the few words after it (up to the longest
   alias length), and these are exploded (no shuffle).
2. They are equi-joined on the first word to the alias dictionary,
   broadcast after a size check, and an alias survives only if its remaining
   words equal the following words.
3. The surviving candidates are gathered per document with ``collect_set``
   (partial aggregation folds repeated copies of a document map-side; a group
   holds at most one candidate per word of a single document).
4. The left-to-right longest-match scan runs over the sorted candidate array
   in chunks (``aggregate`` carries the next free word position from chunk to
   chunk, then each chunk is scanned on its own), so its cost grows linearly
   with a document's candidates; ``posexplode`` numbers the mentions from 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import words
from quarry.operators.ranking import broadcast_if_small

MENTION_STRUCT = "array<struct<start:int,entity:string,alias:string>>"


def alias_dictionary(aliases: DataFrame, alias_col: str = "alias", entity_col: str = "game") -> DataFrame:
    """``first, rest, n_words, alias, entity``: an alias's first word, its
    other words and their count.  Aliases that reduce to the same words keep
    the smallest alias."""
    return (
        aliases.select(words(alias_col).alias("toks"), F.col(alias_col).alias("alias"), F.col(entity_col).alias("entity"))
        .filter(F.size("toks") > 0)
        .groupBy("toks")
        .agg(F.min(F.struct("alias", "entity")).alias("_m"))
        .select(
            F.col("toks")[0].alias("first"),
            F.slice("toks", 2, F.size("toks")).alias("rest"),
            F.size("toks").alias("n_words"),
            "_m.alias",
            "_m.entity",
        )
    )


def word_windows(tokens: Column, max_n: int) -> Column:
    """``array<struct<pos, next>>``: each word position with the words from
    it on, at most ``max_n`` of them.  ``tokens`` must be a column reference
    so it is not recomputed per position."""
    return F.transform(
        tokens, lambda w, i: F.struct(i.alias("pos"), F.slice(tokens, i + 1, max_n).alias("next"))
    )


# Candidates are scanned in chunks: an outer pass carries only the next free
# word position from chunk to chunk, and each chunk is then scanned on its
# own, so the work grows with k * CHUNK rather than k * k.
CHUNK = 64


def _scan_chunk(chunk: Column, start: Column) -> Column:
    """Greedy scan of one chunk from word position ``start``."""
    init = F.struct(start.alias("next"), F.array().cast(MENTION_STRUCT).alias("out"))

    def step(acc: Column, c: Column) -> Column:
        take = F.struct(
            (c["pos"] - c["neg_n"]).alias("next"),
            F.array_append(
                acc["out"],
                F.struct(c["pos"].alias("start"), c["entity"].alias("entity"), c["alias"].alias("alias")),
            ).alias("out"),
        )
        return F.when(c["pos"] >= acc["next"], take).otherwise(acc)

    return F.aggregate(chunk, init, step)


def _chunks(ordered: Column) -> Column:
    """The sorted candidates cut into arrays of ``CHUNK``; ``ordered`` must be
    a column reference so it is not recomputed per chunk."""
    n_chunks = F.ceil(F.size(ordered) / F.lit(CHUNK)).cast("int")
    return F.transform(
        F.sequence(F.lit(0), F.greatest(n_chunks - 1, F.lit(0))),
        lambda i: F.slice(ordered, i * CHUNK + 1, CHUNK),
    )


def _chunk_entries(chunks: Column) -> Column:
    """The next free word position on entering each chunk."""

    def carry(acc: Column, chunk: Column) -> Column:
        end = F.aggregate(
            chunk, acc["next"], lambda nxt, c: F.when(c["pos"] >= nxt, c["pos"] - c["neg_n"]).otherwise(nxt)
        )
        return F.struct(end.alias("next"), F.array_append(acc["starts"], acc["next"]).alias("starts"))

    init = F.struct(F.lit(0).alias("next"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(chunks, init, carry)["starts"]


def longest_from_left(df: DataFrame, candidates: str, out: str) -> DataFrame:
    """Add ``out``: the greedy scan of ``candidates`` (pos asc, length desc),
    taking a candidate if it starts at or after the end of the last one taken.

    Up to ``CHUNK`` candidates are scanned directly; longer arrays are scanned
    chunk by chunk from entry positions carried by an outer pass.  Each step
    is its own projection so that no array is recomputed inside a lambda.
    """
    direct = _scan_chunk(F.col("_ord"), F.lit(0))["out"]
    chunked = F.flatten(
        F.transform("_ch", lambda chunk, i: _scan_chunk(chunk, F.element_at(F.col("_en"), i + 1))["out"])
    )
    long_ = F.size("_ord") > CHUNK
    return (
        df.withColumn("_ord", F.array_sort(candidates))
        .withColumn("_ch", F.when(long_, _chunks(F.col("_ord"))))
        .withColumn("_en", F.when(long_, _chunk_entries(F.col("_ch"))))
        .withColumn(out, F.when(long_, chunked).otherwise(direct))
        .drop("_ord", "_ch", "_en")
    )


class DictionaryExtractor:
    """Reusable extractor over one alias dictionary.

    The dictionary is prepared once (word keys, size-checked broadcast and the
    longest alias length), so a streaming job can apply it to every
    micro-batch without re-planning it.
    """

    def __init__(self, aliases: DataFrame, alias_col: str = "alias", entity_col: str = "game"):
        prepared = alias_dictionary(aliases, alias_col, entity_col).cache()
        stats = prepared.agg(F.count("*").alias("n"), F.max("n_words").alias("longest")).first()
        self.max_n = stats["longest"] or 0
        self.dictionary = broadcast_if_small(prepared, known_rows=stats["n"])

    def candidates(self, docs: DataFrame, id_col: str, text_col: str, carry: Sequence[str] = ()) -> DataFrame:
        """Every alias occurrence: ``id, carry..., pos, n, alias, entity``."""
        # The words are materialised as a column first: referenced from inside
        # the per-position lambda, an expression would be re-evaluated each time.
        tokenised = docs.filter(F.col(text_col).isNotNull()).select(
            id_col, *carry, words(text_col).alias("_words")
        )
        exploded = tokenised.select(id_col, *carry, F.explode(word_windows(F.col("_words"), max(self.max_n, 1))).alias("g"))
        at = exploded.select(id_col, *carry, F.col("g.pos").alias("pos"), F.col("g.next").alias("next"))
        joined = at.join(self.dictionary, at["next"][0] == self.dictionary["first"])
        matched = joined.filter(F.slice("next", 2, F.col("n_words") - 1) == F.col("rest"))
        return matched.select(id_col, *carry, "pos", F.col("n_words").alias("n"), "alias", "entity")

    def mentions(
        self,
        docs: DataFrame,
        id_col: str = "post_id",
        text_col: str = "content",
        carry: Sequence[str] = (),
        entity_name: str = "game",
    ) -> DataFrame:
        """One row per mention: ``id, carry..., position, <entity_name>, alias``.

        Rows sharing ``id`` must be copies of one document; they yield its
        mentions once.  ``carry`` columns are taken from the document.
        """
        cands = self.candidates(docs, id_col, text_col, carry)
        packed = F.struct(
            F.col("pos").alias("pos"),
            (-F.col("n")).alias("neg_n"),
            F.col("entity").alias("entity"),
            F.col("alias").alias("alias"),
        )
        per_doc = cands.groupBy(id_col).agg(
            F.collect_set(packed).alias("_c"), *[F.min(c).alias(c) for c in carry]
        )
        chosen = longest_from_left(per_doc, "_c", "_m").select(id_col, *carry, "_m")
        return chosen.select(
            id_col,
            *carry,
            F.posexplode("_m").alias("position", "_x"),
        ).select(
            id_col,
            *carry,
            F.col("position").cast("int").alias("position"),
            F.col("_x.entity").alias(entity_name),
            F.col("_x.alias").alias("alias"),
        )
