"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.config import cut_lineage


def _to_least(pairs: DataFrame) -> DataFrame:
    """Rows (a, b): each b together with the least of a and all b that a is paired with."""
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return pairs.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the least node that it reaches.

    Each round links larger neighbours, then smaller ones, to the least neighbour,
    until every component is a star; the number of rounds grows with the logarithm
    of a component's size. No node's neighbours are gathered in memory. Links of a
    node to itself and repeated links are allowed; no links give no rows.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    links = cut_lineage(spark, links)
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        state = found
        both = links.union(links.select("b", "a"))
        larger = _to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _to_least(larger)
        smaller = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smaller.select("a", "least"))
        links = cut_lineage(spark, smaller.filter("a <> b").distinct())
