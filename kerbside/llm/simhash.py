"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit for each of 64 positions, set if most of the text's word
shingles have it set in their hash. Two fingerprints that differ in few bits differ
in even fewer within one of their segments, so every fingerprint looks up all
values near its own (a small Hamming ball) in a table of each segment, and whole
distances are checked only for what it finds there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import new_run_dir
from kerbside.llm.components import components


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint as a signed integer; 0 for a text without words."""
    import xxhash

    words = (text or "").encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    shingles = map(b" ".join, runs) if len(words) >= shingle_words else [b" ".join(words)]
    total, n = np.zeros(64, np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8")
    for start in range(0, len(hashes), 65_536):
        block = hashes[start : start + 65_536]
        total += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        n += len(block)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, shingle_words: int, text_col: str, name: str) -> DataFrame:
    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(t.as_py(), shingle_words) for t in batch], pa.int64())

    return docs.withColumn(name, prints(text_col))


def near_pairs(fingerprints: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """(a, b) for all distinct values of ``fingerprint`` that differ in 1 to ``max_bits`` bits."""
    width, radius = 64 // segments, max_bits // segments
    balls = []
    for s in range(segments):
        bits = range(s * width, 64 if s == segments - 1 else (s + 1) * width)
        own = sum(1 << b for b in bits)
        for size in range(radius + 1):
            for flips in combinations(bits, size):
                # Of two values that differ in these bits, the one without the first flips them.
                balls.append((s, own, sum(1 << b for b in flips), 1 << flips[0] if flips else 0))
    def entries(chosen: list[tuple]) -> Column:
        """Each row once per entry: a list of fixed length, whatever the data."""
        signed = [(s, *(x - (1 << 64) if x >> 63 else x for x in rest)) for s, *rest in chosen]
        names = ("segment", "own", "flips", "first")
        return F.explode(F.array(*(F.struct(*(F.lit(x).alias(n) for n, x in zip(names, e, strict=True))) for e in signed)))

    own = F.col("fingerprint").bitwiseAND(F.col("e.own"))
    probes = (
        fingerprints.select("fingerprint", entries(balls).alias("e"))
        .filter(F.col("fingerprint").bitwiseAND(F.col("e.first")) == 0)
        .select(
            "e.segment", own.bitwiseXOR(F.col("e.flips")).alias("value"), F.col("fingerprint").alias("a"),
            (F.col("e.flips") == 0).alias("same"),
        )
    )
    table = fingerprints.select("fingerprint", entries([b for b in balls if not b[2]]).alias("e")).select(
        "e.segment", own.alias("value"), F.col("fingerprint").alias("b")
    )
    return (
        # Spark expects no more rows than fingerprints here, and would broadcast far too many.
        probes.hint("merge").join(table, ["segment", "value"])
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .filter("not same or a < b")
        .select("a", "b")
    )


def _grouped(rows: DataFrame, max_bits: int) -> DataFrame:
    """From stored rows (row_key, id, fingerprint): fingerprint to its group's first row (id, row_key)."""
    spark = rows.sparkSession
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key")).alias("first")
    nodes = rows.groupBy("fingerprint").agg(first)
    path = new_run_dir(spark, "fingerprints")
    nodes.write.parquet(path)
    nodes = spark.read.parquet(path)
    roots = components(near_pairs(nodes.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = nodes.join(nodes.groupBy("root").agg(F.min("first").alias("least")), "root")
    # Stored, so that the join with documents is a plain one and can split a frequent fingerprint.
    path = new_run_dir(spark, "groups")
    groups.select("fingerprint", "least.id", "least.row_key").write.parquet(path)
    return spark.read.parquet(path)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, fingerprint (long) and component_id.

    component_id is the least id among the documents reachable over links of at
    most ``max_bits`` differing bits, itself included. Texts without words (null
    and empty ones) have fingerprint 0 and link like others. Null ids are kept as
    rows and never name a group unless it has no other id; then component_id is
    null. Repeated rows are kept.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "simhash")
    rows = with_fingerprint(docs.select(F.col(id_col).alias("id"), text_col), shingle_words, text_col, "fingerprint")
    rows.select("id", "fingerprint", F.monotonically_increasing_id().alias("row_key")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = _grouped(rows, max_bits).select("fingerprint", F.col("id").alias("component_id"))
    return rows.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the least id.

    Of repeated ids one row stays; a row with a null id stays only where its group
    has no other. All columns are kept, whatever their names.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "simhash")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = with_fingerprint(rows, shingle_words, "text", "fingerprint").drop("text")
    rows.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    kept = _grouped(rows.select("id", "fingerprint", "row_key"), max_bits).select("row_key").distinct()
    return rows.join(kept, "row_key", "left_semi").select("row.*")
