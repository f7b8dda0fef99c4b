"""From crawled documents to token ids for training a language model.

Each stage takes all documents that the one before it kept, as stored Parquet, and
returns documents with the same columns; the last returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import new_run_dir, read_input
from kerbside.llm import bpe, decontamination, language_id, secret_scan, simhash
from kerbside.llm.tokenizer_file import default_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts without letters or in no such language go."""
    fitted = language_id.fit(docs)
    rows = docs.select(F.struct("*").alias("row"))
    return language_id.with_language(rows, fitted, text_col="row.text").filter("language.accepted").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no notable part of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return secret_scan.redact_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id, source, language and token ids."""
    encoded = bpe.encode(docs, os.path.join(default_folder(), "byte_bpe_50k.json"))
    return encoded.select("doc_id", "source", "lang", "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each stored in the shared folder and read again."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
