"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and, but for the
last, returns documents with the same columns.  Between stages the documents
are written to the shared folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, languages, near_duplicates, packing, pii
from quarry.llm.tables import stored, without
from quarry.session import bound_batches
from quarry.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; texts that are null or without letters go."""
    found = languages.identify(docs, languages.train(docs), "_language", "_language_score")
    return found.where((F.col("_language") != languages.UNKNOWN) & (F.col("_language_score") >= 0.5)).select(*docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add `_row`, which names each row even where ids repeat or are null, in order of `doc_id`."""
    unclear = stored(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "repeated")
    if unclear.isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    # The second sort column spreads the rows of a frequent id over many tasks.
    ordered = docs.withColumn("_at", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "_at")
    return stored(ordered.withColumn("_row", F.monotonically_increasing_id()).drop("_at"), "keyed")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; different texts with equal ids all stay."""
    keyed = with_row_keys(docs)
    groups = near_duplicates.similar_documents(keyed.select(F.col("_row").alias("doc_id"), "text"))
    copies = groups.where("doc_id != component_id").withColumnRenamed("doc_id", "_row")
    return without(keyed, copies, "_row").select(*docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    keyed = with_row_keys(docs)
    found = decontamination.contamination(keyed.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return without(keyed, found.where("contaminated").withColumnRenamed("doc_id", "_row"), "_row").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, such as [EMAIL], and count the characters anew."""
    bound_batches(spark)
    redacted = docs.withColumn("text", pii.redact(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 4096."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmarks", clean_of_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
