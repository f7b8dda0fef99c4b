"""Token counts through a stored cache, so that no content is encoded twice.

The cache is a Parquet folder of (tokenizer version, content digest, count). A
run finds the distinct contents that the cache lacks, encodes those, appends
their counts, and joins counts to documents by digest. Text is shuffled only
for contents that are missing from the cache, after equal texts have been
collapsed inside each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import new_run_dir
from kerbside.llm.tokenizer_file import TokenizerFile, added_tokens, kept_by_worker, load_library, word_encoder
from kerbside.llm.words import TextValues

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def content(text: Column) -> Column:
    """The normalised content that is counted: a missing text is an empty one."""
    return F.coalesce(text, F.lit(""))


def _lengths(tokenizer_text: str) -> TextValues:
    library = load_library(tokenizer_text)
    word_ids = word_encoder(library)
    return TextValues(
        lambda text: len(library.encode_batch_fast([text], add_special_tokens=False)[0]),
        sum,
        added_tokens(tokenizer_text),
        word=lambda word: len(word_ids(word)),
        limit=1_500_000,
    )


def _counter(tokenizer: TokenizerFile):
    shared = tokenizer.shared

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = kept_by_worker(shared, _lengths)
        for batch in batches:
            yield pa.array([tokens(t.as_py()) for t in batch], pa.int64())

    return count


def token_counts(
    docs: DataFrame, tokenizer_path: str, cache_dir: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, n_bytes (UTF-8) and n_tokens of its whole text.

    Works for byte-level tokenizers in the ``tokenizers`` library's JSON format;
    counts hold no begin or end tokens. ``cache_dir`` is created when missing and
    must lie in storage that all executors share. Null and empty texts have 0
    bytes and 0 tokens; repeated rows and null ids are kept as they are; an empty
    table gives no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile(spark, tokenizer_path)
    text = content(F.col(text_col))
    texts = docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    cached = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).filter(F.col("tokenizer") == tokenizer.version)
    missing = texts.groupBy("digest").agg(F.any_value("text").alias("text")).join(cached, "digest", "left_anti")
    missing.select(
        F.lit(tokenizer.version).alias("tokenizer"), "digest", _counter(tokenizer)("text").alias("n_tokens")
    ).write.mode("append").parquet(cache_dir)

    # Counts of this corpus as a stored table with one row per digest: a plain
    # join with it can split a digest that very many documents share.
    cached = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).filter(F.col("tokenizer") == tokenizer.version)
    found = new_run_dir(spark, "token-counts")
    cached.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")).join(
        texts.select("digest"), "digest", "left_semi"
    ).write.parquet(found)
    rows = docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    return rows.join(spark.read.parquet(found), "digest").select(id_col, "n_bytes", "n_tokens")
