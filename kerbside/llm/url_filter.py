"""Verdicts on page addresses by a list of sites with path prefixes and a list of single addresses.

An address can only match sites whose host is its own or one of its parent domains and
whose path is its own path cut to a listed length; these and its canonical form are its
keys. Only domains of as many labels as some listed host has are built. A blocked Bloom filter of the list, of
bounded size, passes few keys that are not listed, and an exact hash join removes
those. So a long list costs a join of few rows, not of all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import cut_lineage
from kerbside.llm.decontamination import LOWER, UPPER

_PROBES = 6


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, query or fragment, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to the query or fragment; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page: host, path and query; null without a host.

    Scheme, user, default port, a leading www, the fragment and a slash at the path's end
    don't count, nor does the case of the host.
    """
    host = F.regexp_replace(url_host(url), r"^[^@]*+@|:(?:80|443)?$|\.$", "")
    host = F.regexp_replace(host, r"^www\.", "")
    path = F.regexp_replace(url_path(url), r"(?<!/)/+$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1)
    return F.when(host != "", F.concat(host, path, query))


def key_hash(host: Column, path: Column) -> Column:
    return F.xxhash64(host, path)


def _block(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's 64-bit block and its bits in it."""
    h = hashes.astype(np.uint64)
    bits = np.zeros(len(h), np.uint64)
    for i in range(_PROBES):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * i)) & np.uint64(63))
    return ((h >> np.uint64(36)) % np.uint64(n_blocks)).astype(np.int64), bits


def bloom_filter(hashes: DataFrame, most_blocks: int = 4_000_000) -> np.ndarray:
    """Blocks that hold the bits of all values of the column ``hash``.

    Tasks make partial blocks; at most ``most_blocks`` of 8 bytes reach the driver,
    however long the list is.
    """
    n_blocks = min(most_blocks, max(1, hashes.count() // 4))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _block(batch.column(0).to_numpy(zero_copy_only=False), n_blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], names=["block", "bits"])

    merged = hashes.mapInArrow(partial, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    found = merged.toArrow()
    blocks = np.zeros(n_blocks, np.uint64)
    blocks[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return blocks


def may_hold(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that the filter surely lacks."""
    block, bits = _block(hashes, len(blocks))
    return blocks[block] & bits == bits


def url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    addresses: DataFrame | None = None,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per input row: ``id_col``, host, path, rule and verdict.

    ``rules`` has host (lower case), path (a prefix of the paths meant, with its
    slash) and verdict. A rule holds for its host and all subdomains; the longest
    fitting one decides, of equals the one with the longer host. ``rule`` is its host
    followed by its path, and null where none fits. There the verdict is that of
    ``addresses`` (url, verdict) for the same canonical address, "block" winning over
    "allow", or else the ``default``. Null addresses and those without :// have an
    empty host and path and fit no rule; repeated rows are judged one by one; an empty
    list leaves every page its default.
    """
    spark = pages.sparkSession
    rules = rules.select("host", "path", "verdict").distinct()
    # How many labels listed hosts have and how long listed paths are: few numbers, as both are short.
    n_labels = [r[0] for r in rules.select(F.size(F.split("host", r"\.")).alias("n")).distinct().collect()]
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    listed = rules.select(
        F.struct("host", "path").alias("key"),
        F.struct(
            (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
            F.concat("host", "path").alias("rule"), "verdict",
        ).alias("fit"),
    )
    if addresses is not None:
        # A single address is a key without a host, and ranks below every rule.
        single = addresses.select(canonical_url(F.col("url")).alias("path"), "verdict").filter("path IS NOT NULL")
        listed = listed.unionByName(
            single.groupBy("path").agg(F.max("verdict").alias("verdict")).select(
                F.struct(F.lit("").alias("host"), "path").alias("key"),
                F.struct(F.lit(-1).alias("size"), F.lit(0).alias("host_size"), F.lit(None).cast("string").alias("rule"), "verdict").alias("fit"),
            )
        )
    # Both lists may come from costly jobs, and are read three times.
    listed = cut_lineage(spark, listed)
    bloom = spark.sparkContext.broadcast(bloom_filter(listed.select(key_hash(F.col("key.host"), F.col("key.path")).alias("hash"))))

    @F.arrow_udf("boolean")
    def may_be_listed(hashes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in hashes:
            yield pa.array(may_hold(bloom.value, batch.fill_null(0).to_numpy(zero_copy_only=False)))

    rows = pages.select(
        F.monotonically_increasing_id().alias("row_key"), F.col(id_col).alias("id"),
        url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
        canonical_url(F.col(url_col)).alias("canonical"),
    )
    # A host of fewer labels gives itself each time.
    parents = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in n_labels)).cast("array<string>"))
    cuts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(
        F.transform(parents, lambda h: F.transform(cuts, lambda n: F.struct(h.alias("host"), F.substring("path", F.lit(1), n).alias("path"))))
    )
    address = F.when(F.col("canonical").isNotNull(), F.struct(F.lit("").alias("host"), F.col("canonical").alias("path")))
    # The null key keeps every page, whether or not another key of it may be listed.
    keyed = rows.select("row_key", "id", "host", "path", F.explode(F.concat(keys, F.array_distinct(F.array(address, F.lit(None))))).alias("key"))
    possible = keyed.filter(F.col("key").isNull() | may_be_listed(key_hash(F.col("key.host"), F.col("key.path"))))
    return (
        possible.join(listed, "key", "left")
        .groupBy("row_key")
        .agg(*(F.any_value(c).alias(c) for c in ("id", "host", "path")), F.max("fit").alias("fit"))
        .select(
            F.col("id").alias(id_col), "host", "path", "fit.rule", F.coalesce("fit.verdict", F.lit(default)).alias("verdict")
        )
    )
