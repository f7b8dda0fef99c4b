"""Placing rows on partitions before a write: by key, by computed bucket, or evenly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distribute(df: DataFrame, n: int, keys: list[str] | None = None) -> DataFrame:
    """``n`` partitions; with ``keys`` equal keys share a partition, else rows go round robin."""
    if keys:
        return df.repartition(n, *keys)
    return df.repartition(n)


def deal(df: DataFrame, n: int) -> DataFrame:
    """``n`` partitions of equally many rows, dealt out one by one in the order they are read.

    Rows stay in their stored order, so they need no sort and compress well. Only for rows
    that come in the same order whenever they are read, as those of stored files do.
    """
    place = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(n)).cast("int")
    return df.withColumn("_place", place).repartitionById(n, F.col("_place")).drop("_place")


# Most rows, about, that one task sorts or writes when a table is dealt out by its size.
TASK_ROWS = 1_000_000


def tasks_for(df: DataFrame, task_rows: int | None = None) -> int:
    """Number of partitions that hold about ``task_rows`` rows of ``df`` each, and use all cores."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // (task_rows or TASK_ROWS)))


def route(df: DataFrame, n: int, buckets: Column, name: str = "bucket") -> DataFrame:
    """Send each row to every partition its bucket array names, one copy per bucket.

    Partition i receives exactly the rows whose array holds i; buckets must lie
    in [0, n).
    """
    return df.withColumn(name, F.explode(F.array_distinct(buckets))).repartitionById(n, F.col(name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's parallelism if it arrives in fewer partitions.

    For a costly per-row stage (parsing, Python functions) read from a few
    unsplittable files. Inputs already split into enough partitions, as large
    inputs are, pass through without a shuffle.
    """
    wanted = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df
