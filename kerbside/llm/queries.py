"""The corpus operators applied to a folder of tables: documents, pages, labels and benchmark."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import new_run_dir, read_input
from kerbside.llm import (
    bpe,
    decontamination,
    filter_audit,
    language_id,
    license_scan,
    merkle,
    quality,
    secret_scan,
    simhash,
    token_counts,
    token_files,
    url_filter,
    vector_dedup,
)
from kerbside.llm.tokenizer_file import default_folder

# Host, path prefix and verdict of the sites that crawled pages are judged by.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Longest document, in tokens, that fits a training sequence.
SEQUENCE_TOKENS = 512


def _byte_bpe() -> str:
    return os.path.join(default_folder(), "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    docs = read_input(spark, data_dir, "documents")
    found = token_counts.token_counts(docs, _byte_bpe(), new_run_dir(spark, "token-count-cache"))
    return found.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which."""
    found = decontamination.contamination(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark")
    )
    return found.drop("text_sha256")


def _held_out(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_input(spark, data_dir, "documents")
    held_out = F.coalesce(_held_out(F.col("doc_id")), F.lit(False))
    fitted = language_id.fit(docs.filter(~held_out))
    found = language_id.with_language(docs.select("doc_id", "text"), fitted)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages may be used, by their addresses.

    Where no site rule fits, addresses that ever returned a page without any letter are blocked.
    """
    pages = read_input(spark, data_dir, "pages")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    text = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?s)<(?:script|style)\b.*?</(?:script|style)>|<[^>]*+>|&\w++;", "")
    empty = pages.filter(~text.rlike(r"\p{L}")).select("url", F.lit("block").alias("verdict"))
    return url_filter.url_verdicts(pages, rules, empty)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, with their places."""
    return secret_scan.scan_secrets(read_input(spark, data_dir, "documents"))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(read_input(spark, data_dir, "documents"), _byte_bpe())


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read_input(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of every document and whether it is good enough to train on."""
    return quality.quality(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with their places and how complete they are."""
    return license_scan.scan_licenses(read_input(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to indexed binary files and read them back."""
    folder = new_run_dir(spark, "token-files")
    path = os.path.join(default_folder(), "word_bpe_49k.json")
    token_files.write_token_files(read_input(spark, data_dir, "documents"), path, folder, end_id=1)
    return token_files.stored_documents(spark, folder).withColumnRenamed("key", "doc_id")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document, and whether it exposes a text that was put into lower case.

    One document in five, chosen by its id, is presented with such a text; its proof
    must then lead to another root.
    """
    docs = read_input(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    digest = merkle.row_digest("doc_id", "source", "lang", "n_chars", "text")
    rows = docs.select(
        "doc_id", "source", digest.alias("leaf"), "lang", "n_chars", F.when(altered, lower).alias("text"), altered.alias("altered")
    ).select("doc_id", "source", "leaf", F.when(F.col("altered"), digest).otherwise(F.col("leaf")).alias("presented"))
    found = merkle.with_proofs(rows, "source", "doc_id")
    return found.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        merkle.folded_root(F.col("presented"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, alone and in all their orders."""
    return filter_audit.audit_text_filters(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near duplicates and its group; the first of each group is kept."""
    found = vector_dedup.near_vectors(read_input(spark, data_dir, "embeddings"), least_cosine=0.95)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
