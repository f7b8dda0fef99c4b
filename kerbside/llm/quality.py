"""Quality rules: plain counts of a text's defects, and a likelihood ratio of its words.

Two multinomials over hashed word n-grams are counted, one over texts that are
known to be good and one over the whole corpus. A text's score is the mean log
ratio of its n-grams' probabilities under the two, so that long and short texts
compare; every text is held against the same threshold, set by labelled texts that
were not counted as good. Everything is made of DataFrame functions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"


def text_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _let(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a run of ``width`` words that occurs more than once in ``words``.

    Runs are told apart by a 64-bit hash. They are sorted with their places; a run
    equal to a neighbour in that order is repeated, and the places of repeated runs,
    in order, tell which words they cover.
    """

    def same(runs: Column, i: Column, j: Column) -> Column:
        return F.coalesce(F.get(runs, i)["run"] == F.get(runs, j)["run"], F.lit(False))

    def covered(runs: Column) -> Column:
        repeated = F.filter(runs, lambda _, i: same(runs, i, i - 1) | same(runs, i, i + 1))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda r: r["place"])),
            F.struct(F.lit(0).alias("total"), F.lit(-width).alias("last")),
            lambda s, place: F.struct(
                (s["total"] + F.least(F.lit(width), place - s["last"])).alias("total"), place.alias("last")
            ),
            lambda s: s["total"],
        )

    def count(words: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - width + 1))
        runs = F.transform(places, lambda i: F.struct(F.xxhash64(F.slice(words, i, width)).alias("run"), i.alias("place")))
        return _let(F.sort_array(runs), covered)

    return _let(words, count)


def _buckets(words: Column, word: Column, place: Column, buckets: int) -> tuple[Column, Column]:
    """The hash buckets of a word and of the pair that it forms with the next one."""
    pair = F.xxhash64(word, F.coalesce(F.get(words, place + 1), F.lit("")))
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int"), F.pmod(pair, F.lit(buckets)).cast("int")


def total_weight(words: Column, table: Column, buckets: int) -> Column:
    """The sum of the weights of all single words and all pairs of neighbours."""

    def total(words: Column) -> Column:
        both = F.transform(words, lambda w, i: F.array(*_buckets(words, w, i, buckets)))
        return F.aggregate(
            both, F.lit(0.0), lambda sum_, b: sum_ + F.get(table, F.get(b, F.lit(0))) + F.get(table, F.get(b, F.lit(1)))
        )

    return _let(words, total)


def split_labels(labels: DataFrame, most: int, id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Ids of good texts to count, and ids of other labelled texts to set the threshold by.

    The first has the column id, the second id and good (1 or 0). Of the good texts one
    in five, and one at least where there are two, is in the second; bad texts all are.
    Both kinds are bounded by ``most``, the same ids each time, spread evenly by hash.
    """
    ids = labels.filter(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull())
    ids = ids.groupBy(F.col(id_col).alias("id")).agg(F.max("quality").alias("good")).withColumn("place", F.xxhash64("id"))
    good, bad = ids.filter("good = 1"), ids.filter("good = 0").orderBy("place", "id").limit(most)
    places = sorted(r.place for r in good.select("place").orderBy("place").limit(most).collect())
    if len(places) < 2:
        return good.select("id"), bad.select("id", "good")
    first_held = places[-max(1, len(places) // 5)]
    held = good.filter(F.col("place").between(first_held, places[-1]))
    return good.filter(F.col("place") < first_held).select("id"), held.union(bad).select("id", "good")


def bucket_count(chars: int) -> int:
    """Hash buckets for a corpus of ``chars`` characters: a power of two.

    The number of different words grows about with the square root of a corpus, so that
    as many of them share a bucket in a large corpus as in a small one.
    """
    return 1 << max(12, math.ceil(math.log2(2 * math.sqrt(max(chars, 1)))))


def best_threshold(good: list[float], bad: list[float]) -> float:
    """The least ratio to keep: where the shares of good texts kept and bad texts dropped sum to most.

    It lies halfway between the last text dropped and the first one kept. Without good
    texts there is no threshold.
    """
    if not good:
        return -math.inf
    good_, bad_ = np.sort(good), np.sort(bad)
    kept = 1 - np.searchsorted(good_, good_) / len(good_)
    dropped = np.searchsorted(bad_, good_) / max(1, len(bad_))
    first = good_[int(np.argmax(kept + dropped))]
    below = [x for x in (*good, *bad) if x < first]
    return float((first + max(below, default=first)) / 2)


def ratio_weights(
    docs: DataFrame, trusted: DataFrame, buckets: int, id_col: str = "doc_id", text_col: str = "text"
) -> list[float]:
    """log(p(bucket | trusted) / p(bucket | corpus)) of each bucket, counted over every document.

    ``trusted`` is a bounded list of ids (column id). Counts are smoothed by one.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_words(F.col(text_col)).alias("words"))
    rows = rows.join(F.broadcast(trusted.withColumn("good", F.lit(1))), "id", "left")
    counts = (
        rows.select("good", "words", F.posexplode("words").alias("place", "word"))
        .select("good", F.explode(F.array(*_buckets(F.col("words"), F.col("word"), F.col("place"), buckets))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count("good").alias("n_good"))
        .collect()  # one row per bucket
    )
    total, total_good = sum(c.n for c in counts) + buckets, sum(c.n_good for c in counts) + buckets
    weights = [math.log(total / total_good)] * buckets
    for c in counts:
        weights[c.bucket] = math.log((c.n_good + 1) / total_good * total / (c.n + 1))
    return weights


def _measured(docs: DataFrame, weights: list[float], text_col: str, *kept: Column) -> DataFrame:
    """The columns ``kept`` of ``docs`` with the rule counts, ratio and base_failed of each text."""
    # One literal, read once when the plan is made, however many buckets there are.
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    words = F.col("words")
    total = total_weight(words, table, len(weights))
    n_words = F.size(words).cast("long")
    return (
        docs.select(F.struct(*kept).alias("kept"), text.alias("text"), text_words(text).alias("words"), lines.alias("lines"))
        .select(
            "kept.*", n_words.alias("n_words"), F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.coalesce(F.try_divide(total, 2 * n_words), F.lit(0.0)).alias("ratio"),
        )
        .withColumn("base_failed", (F.col("n_words") < 50) | (2 * F.col("n_repeat_words") > F.col("n_words")))
    )


def quality(
    docs: DataFrame, labels: DataFrame, most_labelled: int = 50_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, the rule counts of its whole text, and the verdict.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (words in repeated runs of
    three), base_failed (under 50 words, or over half of them repeated), ratio (mean
    log-likelihood ratio of the text's word n-grams) and kept. ``labels`` names good
    texts by quality = 1 and bad ones by 0; at most ``most_labelled`` of each are used,
    while the corpus side of the ratio counts every document. The least ratio that is
    kept is the one that best parts labelled texts that were not counted as good. Null
    and empty texts have no words, ratio 0 and fail; repeated rows and null ids are
    judged like others; with fewer than two good texts only the counts decide.
    """
    trusted, held = split_labels(labels, most_labelled, id_col)
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    weights = ratio_weights(docs, trusted, bucket_count(chars), id_col, text_col)
    judged = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(held), "id")
    # Filtered here: Spark would apply the filter before the join, to all documents.
    rows = _measured(judged, weights, "text", F.col("good")).select("good", "ratio", "base_failed").collect()
    good, bad = ([r.ratio for r in rows if r.good == kind and not r.base_failed] for kind in (1, 0))
    least = best_threshold(good, bad)
    return _measured(docs, weights, text_col, F.col(id_col).alias("id")).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.col("ratio") >= least)).alias("kept"), "ratio",
    )
