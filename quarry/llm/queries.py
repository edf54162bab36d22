"""Each operator applied to whole tables, with its results in flat columns.

Every function takes (spark, root); `root` holds `<table>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import archives, decontamination, filters, languages, licences, near_duplicates, packing, pii, repeats, search, sharding, tokens
from quarry.sources.tables import read_table


def word_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 token ids."""
    return packing.pack_documents(read_table(spark, root, "documents"), word_tokenizer_file())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them, by hash of the id, is held out of training."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = languages.train(docs.where(~held_out))
    return languages.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size."""
    sharded = sharding.shard_documents(read_table(spark, root, "documents"), 40)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, plain and disguised."""
    return pii.find_personal_data(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others, on integer components."""
    vectors = search.integer_vectors(read_table(spark, root, "embeddings"))
    return search.top_k(vectors, vectors.where(F.pmod("vec_id", F.lit(100)) == 0), 10)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document shares with benchmark items in runs of 13."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component of near duplicates that every document belongs to."""
    return near_duplicates.similar_documents(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of 35 words that also stand elsewhere."""
    cleaned = repeats.remove_repeats(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back through their index."""
    return archives.archive_pages(read_table(spark, root, "pages"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and hash of every document's byte-level token ids, and the hash of their decoded text."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return tokens.digests(read_table(spark, root, "documents"), ranks)


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove in every order, by source."""
    return filters.filter_interactions(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
