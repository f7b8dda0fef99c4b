"""A Merkle tree over a dataset: one digest for all rows, and a proof for each row.

Within its part (such as a source) each row's digest is a leaf, in key order. Every run
of consecutive nodes is hashed into a parent until one node is left, the part's subroot;
the subroots, in the order of their parts, are hashed in the same way into the root.

A level is a table of nodes with their positions. Columns of fixed lag and lead, masked
by the node's slot and its run's length, give each node its siblings; the first child of
each run hashes the parent, so a level has one row for each run of the level below.
Nodes are placed by run, so a part of any size is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.config import new_run_dir

# Consecutive nodes that share a parent.
ARITY = 16
_STEPS = "array<struct<left: string, right: string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256, as lowercase hex, of the columns' values.

    A value is written as its length in UTF-8 bytes, a colon and its text; a null as
    ``-``. So no two different rows are written alike.
    """
    texts = [F.col(c).cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their position in their part, from 0, and the part's size."""
    ranges = nodes.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    rows = _stored(ranges.withColumn("at", F.monotonically_increasing_id()), "merkle-ordered")
    rows = rows.withColumn("range", F.shiftright("at", 33))
    # A part has as many rows here as there are ranges that hold some of it.
    pieces = rows.groupBy("part", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    part = Window.partitionBy("part")
    pieces = pieces.select(
        "part", "range", (F.sum("n").over(part.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(part).alias("size"),
    )
    return rows.join(pieces, ["part", "range"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _with_siblings(level: DataFrame, arity: int) -> DataFrame:
    """``level`` with the parent's position and the digests left and right of each node in its run."""
    run = Window.partitionBy("part", "parent").orderBy("position")
    slot = F.col("position") % arity
    length = F.least(F.lit(arity), F.col("size") - F.col("position") + slot)
    left = [F.when(slot >= k, F.lag("digest", k).over(run)) for k in range(arity - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(run)) for k in range(1, arity)]
    return level.withColumn("parent", F.expr(f"position div {arity}")).select(
        "*", F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right")
    )


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """From numbered ``leaves`` up to one node for each part. A part's last node is handed up as it is."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        first = _with_siblings(levels[-1], arity).filter(F.col("position") % arity == 0)
        made = F.when(F.col("size") > 1, F.sha2(F.concat("digest", "right"), 256)).otherwise(F.col("digest"))
        level = first.select(
            "part", F.col("parent").alias("position"), F.ceil(F.col("size") / arity).alias("size"), made.alias("digest")
        )
        levels.append(_stored(level, "merkle-level"))
        most = -(-most // arity)
    return levels


def _proved(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The leaves, each with its siblings up to its part's top, and then the proof that ``tops`` has for that."""
    above = tops
    for level in reversed(levels[:-1]):
        own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(_STEPS))
        above = above.withColumnRenamed("position", "parent")
        above = (
            _with_siblings(level, arity).join(above, ["part", "parent"])
            .withColumn("proof", F.concat(own, "proof")).drop("parent", "size", "left", "right")
        )
        if level is not levels[0]:
            above = above.drop("digest")
    return above if len(levels) > 1 else levels[0].drop("size").join(above, ["part", "position"])


def with_proofs(rows: DataFrame, part_col: str, key_col: str, leaf_col: str = "leaf", arity: int = ARITY) -> DataFrame:
    """``rows`` with subroot, root and proof (columns of these names are replaced).

    ``leaf_col`` holds each row's digest. proof lists the siblings of every level from
    the row to the root: those left and right of the path, joined. Parts are ordered by
    their text, keys by their own order, nulls first in both; rows of equal keys by their
    digest. A part with one row has that row's digest as its subroot, and a dataset of one
    part has its subroot as its root. Repeated rows are separate leaves. No rows give none.
    """
    part = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit(""))
    leaves = rows.select(part.alias("part"), F.col(key_col).alias("key"), F.col(leaf_col).alias("digest"), F.struct("*").alias("row"))
    levels = _levels(_numbered(_stored(leaves, "merkle-leaves"), "key", "digest"), arity)
    subroots = levels[-1].select(F.lit("").alias("part"), F.col("part").alias("name"), "digest")
    upper = _levels(_numbered(subroots, "name"), arity)
    root = upper[-1].select("part", "position", F.col("digest").alias("root"), F.array().cast(_STEPS).alias("proof"))
    tops = _proved(upper, root, arity).select(
        F.col("name").alias("part"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "proof"
    )
    made = ("subroot", "root", "proof")
    return _proved(levels, tops, arity).select(*(F.col("row")[c].alias(c) for c in rows.columns if c not in made), *made)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to: equal to the dataset's root only for the leaf that the proof was made for."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the row to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
