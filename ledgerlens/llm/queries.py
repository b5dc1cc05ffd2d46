"""The text operators over the tables in a folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.archives import capture_history, read_captures, write_archives
from ledgerlens.llm.credentials import credential_spans, fit_credential_model
from ledgerlens.llm.decontamination import contamination
from ledgerlens.llm.language_id import fit_language_model, language
from ledgerlens.llm.language_model import score_texts
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality_classifier import fit_quality_model, quality_scores
from ledgerlens.llm.text_rules import judge_texts
from ledgerlens.llm.unwanted_hosts import names_unwanted_site
from ledgerlens.llm.url_filter import HostRule, judge_urls
from ledgerlens.llm.vector_blocks import integer_vectors
from ledgerlens.llm.vector_search import nearest_by_product
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import read_table


# Hosts whose pages are wanted or not whatever a list says.
HOST_RULES = [
    HostRule("allow", "org"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
]


def tokenizer_path(name: str) -> str:
    """A public vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_bucket(count: int):
    """CRC-32 of the document id as text, modulo ``count``: the folds used to hold rows out."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % count


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Training sequences of at most 1024 tokens over all documents, one row per piece."""
    pieces = pack_documents(read_table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, four bits."""
    groups = near_duplicate_groups(read_table(spark, base, "documents"), shingle_words=4, max_bits=4)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The co-trained quality score of every document, and whether it is kept."""
    docs = read_table(spark, base, "documents")
    model = fit_quality_model(docs, read_table(spark, base, "labels"))
    return docs.select("doc_id", quality_scores(model).alias("q")).select(
        "doc_id", "q.*", (F.coalesce("q.score", F.lit(1.0)) >= 0.5).alias("kept")
    )


def document_language(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, base, "documents")
    held_out = id_bucket(4) == 2
    model = fit_language_model(docs.where(~held_out).select("doc_id", "text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), language(model).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.doubtful"
    )


def document_credentials(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: how many of each kind, and where."""
    docs = read_table(spark, base, "documents")
    spans = docs.select("doc_id", credential_spans(fit_credential_model(docs)).alias("spans"))

    def listed(kept):
        text = F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(text, ",")

    def of_kind(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "format")
    return spans.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
        of_kind("format").alias("n_format"),
    )


def written_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts of signs, repeats and tokens in every document, and whether it is kept."""
    # The usual fence for outliers: at three interquartile ranges most junk would pass.
    judged = judge_texts(read_table(spark, base, "documents"), tokenizer_path("piece_bpe_32k.model"), width=1.5)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to web archives, read back and put in order of address and time."""
    pages = read_table(spark, base, "pages")
    folder = scratch_path(spark, "archives")
    write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return capture_history(read_captures(spark, folder)).select(
        F.col("record_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
        "url_key",
        "captured_at",
        "range",
        "position",
    )


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed: by host rules, else by the pages on hosts that name an unwanted site."""
    pages = read_table(spark, base, "pages")
    return judge_urls(pages, pages.select("url").where(names_unwanted_site(F.col("url"))), HOST_RULES)


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    scored = score_texts(read_table(spark, base, "documents"), id_bucket(5) != 1)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings, by inner product, of every one whose id is divisible by 100."""
    rows = integer_vectors(read_table(spark, base, "embeddings"), "vec_id", "embedding", 1024)
    found = nearest_by_product(rows.where("id % 100 = 0"), rows, 10)
    return found.withColumnRenamed("id", "vec_id")
