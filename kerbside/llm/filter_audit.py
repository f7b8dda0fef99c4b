"""How text filters interact: what each removes, in every order in which they could run.

Which filters a document fails is a mask. For each part of the corpus, the counts of its
masks form a decision diagram: a node asks one filter, and holds how many documents reach
it. The path on which documents pass everything then shows what each filter removes in
this order. Swapping two neighbouring levels changes only the nodes of these two, and a
fixed sequence of such swaps goes through all orders.

Spark reduces a part to one count for each mask, so the diagrams are small whatever the
number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import new_run_dir

Counts = tuple[int, int, int]  # documents, good ones, toxic ones


class Node:
    """A point that documents reach, and where those that pass and fail its filter go on."""

    __slots__ = ("counts", "passed", "failed")

    def __init__(self, counts: Counts, passed: Node | None = None, failed: Node | None = None):
        self.counts, self.passed, self.failed = counts, passed, failed


def _node(level: dict[tuple[int, int], Node], passed: Node, failed: Node) -> Node:
    """The level's node with these branches; equal ones are shared."""
    key = id(passed), id(failed)
    if key not in level:
        level[key] = Node(tuple(a + b for a, b in zip(passed.counts, failed.counts, strict=True)), passed, failed)
    return level[key]


class Diagram:
    """Counts of failure masks, asked one filter after the other in ``order``."""

    def __init__(self, counts: dict[int, Counts], filters: int):
        self.order = list(range(filters))
        ends: dict[Counts, Node] = {}
        found = [counts.get(mask, (0, 0, 0)) for mask in range(1 << filters)]
        nodes = [ends.setdefault(c, Node(c)) for c in found]
        self.levels: list[list[Node]] = []
        for _ in self.order:
            level: dict[tuple[int, int], Node] = {}
            half = len(nodes) // 2  # masks with the highest remaining bit are in the second half
            nodes = [_node(level, *pair) for pair in zip(nodes[:half], nodes[half:], strict=True)]
            self.levels.insert(0, list(level.values()))

    def swap(self, depth: int) -> None:
        """Exchange the filters at ``depth`` and below it; no other level changes."""
        level: dict[tuple[int, int], Node] = {}
        for node in self.levels[depth]:
            a, b = node.passed, node.failed
            node.passed, node.failed = _node(level, a.passed, b.passed), _node(level, a.failed, b.failed)
        self.levels[depth + 1] = list(level.values())
        self.order[depth : depth + 2] = self.order[depth + 1], self.order[depth]

    def steps(self) -> Iterator[tuple[int, Counts, Counts]]:
        """Each filter in order, with the counts that it keeps and removes."""
        node = self.levels[0][0]
        for asked in self.order:
            yield asked, node.passed.counts, node.failed.counts
            node = node.passed


def adjacent_swaps(n: int) -> list[int]:
    """Depths to swap, one after the other, to go through all orders of n filters."""
    if n < 2:
        return []
    up, down = list(range(n - 2, -1, -1)), list(range(n - 1))
    found = up
    for turn, depth in enumerate(adjacent_swaps(n - 1)):
        # The last filter moves through the others, which then change places once.
        found = found + ([depth, *up] if turn % 2 else [depth + 1, *down])
    return found


FIELDS = ("filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_TYPES = [pa.string(), pa.int32(), *[pa.int64()] * 7]


def audit(counts: dict[int, Counts], names: str) -> list[tuple]:
    """Rows of ``FIELDS`` for every order of the filters ``names``, a letter each."""
    diagram = Diagram(counts, len(names))
    orders = [(list(diagram.order), list(diagram.steps()))]
    for depth in adjacent_swaps(len(names)):
        diagram.swap(depth)
        orders.append((list(diagram.order), list(diagram.steps())))
    fails, alone, total = {}, {}, dict.fromkeys(range(len(names)), 0)
    for _, steps in orders:
        fails[steps[0][0]], alone[steps[-1][0]] = steps[0][2][0], steps[-1][2][0]
        for asked, _, removed in steps:
            total[asked] += removed[0]
    return [
        ("".join(names[i] for i in order), at, kept[0], gone[0], fails[asked] - gone[0], alone[asked], *gone[1:], total[asked])
        for order, steps in orders
        for at, (asked, kept, gone) in enumerate(steps, 1)
    ]


def audit_masks(masks: DataFrame, names: str, part_col: str = "part") -> DataFrame:
    """One row per part, order of filters and step, from ``masks`` (``part_col``, fails, good, toxic).

    fails has bit i set for documents that fail filter i of ``names``. filter_order is a
    permutation of ``names``, applied from left to right; step counts from 1. kept, removed:
    documents left after this step and removed by it; redundant: those that fail its filter
    but were removed earlier; unique_fails: those that fail no other; good_lost, toxic_lost:
    removed ones with ``good`` or ``toxic`` true; shapley: what its filter removes, summed
    over all orders. Steps that remove nothing have their row. There are as many orders as
    the factorial of the number of filters. Null parts form a part; no rows give none.
    """
    counts = masks.groupBy(F.col(part_col).alias("part"), "fails").agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("masks"))
    kind = ", ".join(f"{f}: {t}" for f, t in zip(FIELDS, ["string", "int", *["long"] * 7], strict=True))

    @F.arrow_udf(f"array<struct<{kind}>>")
    def steps(found: pa.Array) -> pa.Array:
        rows, ends = [], [0]
        for part in found.to_pylist():
            rows += audit({m["fails"]: (m["docs"], m["good"], m["toxic"]) for m in part}, names)
            ends.append(len(rows))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)] if rows else [pa.array([], t) for t in _TYPES]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, FIELDS))

    return parts.select(F.col("part").alias(part_col), F.inline(steps("masks")))


# The filters of ``text_filters``, a letter each.
TEXT_FILTERS = "ABCDE"


def _text_failures(text: Column) -> Column:
    """Bits 0 to 3: few words, much repetition, many capitals, symbols of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n = F.size(words)
    rules = [
        n < 50,
        100 * F.size(F.array_distinct(words)) < 65 * n,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    bits = [F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules)]
    return sum(bits[1:], bits[0])


def text_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(id, part, fails) of every row: which of five filters its whole text fails.

    A: under 50 words. B: fewer than 65 % of the words are distinct. C: over 5 % of the
    characters are capitals A-Z. D: any of ``#$%&*|``. E: the text equals that of a row
    with a smaller id, in any part. Null texts count as empty. Rows with a null id come
    last: they fail E where any other id has their text. Repeated rows are kept; those
    with the least id all pass E.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(part_col).alias("part"), text.alias("text"))
    path = new_run_dir(docs.sparkSession, "filter-masks")
    rows.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), _text_failures(F.col("text")).alias("fails")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    # Joined by text and id, so that the copies of a frequent text are dealt to all tasks.
    first = rows.groupBy("digest").agg(F.min("id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    found = rows.join(first, (F.col("digest") == F.col("first_digest")) & F.col("id").eqNullSafe(F.col("first_id")), "left")
    fails = F.col("fails") + F.when(F.col("first_digest").isNull(), 16).otherwise(0)
    return found.select("id", "part", fails.alias("fails"))


def audit_text_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """``audit_masks`` of ``text_filters``; ``labels`` (``id_col``, quality, toxic) tell good and toxic documents.

    Quality 1 is good, toxic 1 is toxic; of repeated labels the greater counts. Documents
    without a label are neither. Null parts count as the part with the empty name.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    masks = text_filters(docs, id_col, text_col, part_col).join(known, "id", "left")
    return audit_masks(masks.withColumn("part", F.coalesce(F.col("part").cast("string"), F.lit(""))), TEXT_FILTERS)
