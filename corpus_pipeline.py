"""Cleans a document table and packs it for training, stage by stage.

Each stage works on all that the one before kept; between stages the documents
are written to the session's shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import stored
from ledgerlens.llm.credentials import fit_credential_model, redacted_text
from ledgerlens.llm.decontamination import phrase_matches, text_key
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality_classifier import fit_quality_model, quality_scores
from ledgerlens.llm.queries import tokenizer_path
from ledgerlens.llm.words import free_name
from ledgerlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained classifier does not reject; all if there is nothing to learn from."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    quality = free_name(docs, "quality")
    scored = docs.withColumn(quality, quality_scores(model))
    return scored.where(F.coalesce(F.col(quality)["score"], F.lit(1.0)) >= 0.5).drop(quality)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; a repeated row stays once."""
    # Rows without an id come last.  The text tells rows with the same id apart.
    row: Column = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_key("doc_id").alias("text_key"))
    groups = near_duplicate_groups(docs.select(row.alias("row"), "text"), id_column="row", shingle_words=4, max_bits=4)
    key = free_name(docs, "row_key")
    first = stored(groups.where("row = component_id").select(F.xxhash64("row").alias(key)).distinct())
    return docs.withColumn(key, F.xxhash64(row)).join(first, key, "left_semi").dropDuplicates([key]).drop(key)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    found, _ = phrase_matches(docs, read_table(spark, sf_dir, "benchmark"), window=10)
    key = free_name(docs, "row_key")
    leaks = stored(found.where("exact").select(F.col("text_key").alias(key)).distinct())
    return docs.withColumn(key, text_key("doc_id")).join(leaks, key, "left_anti").drop(key)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and ``n_chars`` brought up to date."""
    kind = docs.schema["n_chars"].dataType
    clean = docs.withColumn("text", redacted_text(fit_credential_model(docs)))
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast(kind)))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1024 tokens, one row per piece of a document."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("credentials", redact_credentials),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
