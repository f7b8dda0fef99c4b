"""Documents that contain passages of benchmark items, found with DataFrame functions only.

Every window of an item's consecutive words is a set that a document must contain
whole, so it must contain the window's rarest shingle: that one shingle is a
sufficient prefix to join on. Shingles are ordered by how often they occur in the
documents. The offset of the shingle in its window tells where the window would
start; starts and ends outside the document are ruled out, and what remains is
compared word by word.

A document's words stay in one row throughout. They are exploded, met with the
broadcast windows, and compared within one stage, so that only true occurrences
and one summary row per document are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.config import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Most windows that are broadcast at once; more are matched in several passes.
WINDOWS_PER_PASS = 500_000


def item_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _windows(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(item, window): the distinct runs of ``width`` words, or all words of a shorter item."""
    words = items.select(F.col(id_col).cast("string").alias("item"), item_words(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - width + 1))
    return (
        words.filter(F.size("words") > 0)
        .select("item", "words", F.explode(starts).alias("start"))
        .select("item", F.slice("words", F.col("start"), width).alias("window"))
        .distinct()
    )


def _rarest(windows: DataFrame, exploded: DataFrame) -> DataFrame:
    """Each window with its rarest word over the documents and that word's place in it."""
    places = windows.select("item", "window", F.posexplode("window").alias("offset", "word"))
    wanted = places.select("word").distinct()
    counts = exploded.join(F.broadcast(wanted), "word").groupBy("word").count()
    return (
        places.join(counts, "word", "left")
        .groupBy("item", "window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "offset")).alias("least"))
        .filter("least.n > 0")
        .select("item", "window", "least.word", "least.offset")
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 13,
    words_per_hit: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """One row per input row of ``docs`` with what it shares with ``items``.

    ``id_col``, text_sha256 (binary digest of the text, null for null), n_words,
    n_hit (words inside an occurrence of a window), n_items, items_sha256 (hex
    digest of the comma-joined sorted ids of items found) and contaminated: at
    least one word is hit, and one in every ``words_per_hit`` words or more. Null and
    empty texts have no words; items without words match nothing; items with
    equal texts are all reported; repeated rows are judged one by one; without
    items nothing is contaminated.
    """
    spark = docs.sparkSession
    stored = new_run_dir(spark, "item-windows")
    _windows(items, item_id_col, item_text_col, window_words).write.parquet(stored)
    windows = spark.read.parquet(stored)
    passes = max(1, -(-windows.count() // windows_per_pass))

    rows = docs.select(
        F.monotonically_increasing_id().alias("row_key"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    if passes > 1:  # every pass must see the same row keys
        path = new_run_dir(spark, "keyed-documents")
        rows.write.parquet(path)
        rows = spark.read.parquet(path)
    # The last word is empty, as no real word is: it meets the empty window below once.
    words = F.array_append(item_words(F.col("text")), F.lit(""))
    exploded = rows.select("*", words.alias("words")).select("*", F.posexplode("words").alias("place", "word"))

    once = spark.range(1).select(
        F.lit(None).cast("string").alias("item"), F.array().cast("array<string>").alias("window"),
        F.lit("").alias("word"), F.lit(0).alias("offset"),
    )
    found = []
    for i in range(passes):
        chosen = windows.filter(F.pmod(F.xxhash64("window"), F.lit(passes)) == i)
        path = new_run_dir(spark, "rarest-words")
        _rarest(chosen, exploded).write.parquet(path)
        chosen = spark.read.parquet(path)
        found.append(_occurrences(exploded, chosen if i else chosen.union(once)))
    return _judged(reduce(DataFrame.union, found), id_col, words_per_hit)


def _occurrences(exploded: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur; the empty window gives each document's own row, with ``doc`` set."""
    start, size = F.col("place") - F.col("offset"), F.size("window")
    doc = F.struct("id", F.unhex(F.sha2(F.col("text"), 256)).alias("digest"), F.col("place").cast("long").alias("n_words"))
    return (
        exploded.join(F.broadcast(windows), "word")
        .filter((start >= 0) & (start + size < F.size("words")))
        .filter(F.slice("words", start + 1, size) == F.col("window"))
        .select(
            "row_key", "item", start.alias("start"), (start + size).alias("end"),
            F.when(F.col("item").isNull(), doc).alias("doc"),
        )
    )


def _judged(found: DataFrame, id_col: str, words_per_hit: int) -> DataFrame:
    """Sum up each document's occurrences; overlapping ones count their words once."""
    before = Window.partitionBy("row_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(before), F.lit(0))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest(F.col("start"), covered))
    return (
        found.withColumn("fresh", fresh)
        .groupBy("row_key")
        .agg(F.max("doc").alias("doc"), F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
        .select(
            F.col("doc.id").alias(id_col), F.col("doc.digest").alias("text_sha256"), "doc.n_words", "n_hit",
            F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (words_per_hit * F.col("n_hit") >= F.col("doc.n_words"))).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without those that ``contamination`` flags; all columns and repeated rows are kept."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "contaminated")
    flagged = contamination(docs, items, text_col=text_col, **options).filter("contaminated")
    flagged.select("text_sha256").distinct().write.parquet(path)
    # Equal texts are judged alike, so the digest names them all.
    flagged = spark.read.parquet(path)
    digest = F.unhex(F.sha2(F.col(text_col), 256))
    return docs.join(flagged, digest == flagged["text_sha256"], "left_anti")
