"""Aggregations shaped so that every shuffle carries partial results.

``count_by_outcome`` is the warehouse's headline pattern: join entities to their
records, keep one outcome, count joined rows per entity attribute. Counting the
records per key *before* the join means a key holding a large share of the
records becomes one pre-counted row, so the join and the final grouping never
see the skew.

``latest_per_key`` picks one row per key by an ordering, using ``max`` of a
struct. It is a partial aggregation too, so a hot key is reduced inside every
task instead of being gathered whole into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.distribute import distribute, tasks_for


def count_by_outcome(
    entities: DataFrame,
    records: DataFrame,
    on: str,
    where: Column,
    by: str,
    count_name: str = "count",
) -> DataFrame:
    """Count joined (entity, record) rows per ``by``, keeping records matching ``where``.

    Inner-join semantics: entities without a kept record and records without an
    entity drop out; repeated rows on either side count each time; a null ``by``
    value is one group. Sorted by the count, ties by ``by`` with nulls first.
    """
    per_key = records.filter(where).groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    joined = entities.select(on, by).join(per_key, on, "inner")
    return (
        joined.groupBy(by)
        .agg(F.sum("_n").cast("bigint").alias(count_name))
        .orderBy(F.col(count_name).asc(), F.col(by).asc_nulls_first())
    )


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (nulls lowest).

    Returns the key columns, the ``order`` columns and the ``keep`` columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = list(dict.fromkeys(order + keep))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def distinct_rows(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Collapse rows that repeat a key whose rows are known to be identical.

    Repeats are few, so rows are placed by key first, in tasks of bounded size, and
    collapsed there. Collapsing them where they are read would sort whole file splits.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return distribute(df, tasks_for(df), keys).dropDuplicates(keys)


# Groups are counted by this many hash values first, to find the few that may be large.
HASH_VALUES = 8192


def large_groups(df: DataFrame, keys: list[str], least_rows: int = 1, least_share: float = 0.0) -> DataFrame:
    """Groups of ``keys`` with at least ``least_rows`` rows and ``least_share`` of all rows, and their number ``n``.

    Rows are counted by a hash of the keys, and only groups whose hash value has enough
    rows are counted by themselves. So no task holds a count for every group.
    """
    hashed = F.pmod(F.xxhash64(*keys), F.lit(HASH_VALUES))
    counts = df.groupBy(hashed.alias("hashed")).agg(F.count("*").alias("n")).collect()
    least = max(least_rows, int(sum(r.n for r in counts) * least_share))
    candidates = df.filter(hashed.isin([r.hashed for r in counts if r.n >= least]))
    return candidates.groupBy(*keys).agg(F.count("*").alias("n")).filter(F.col("n") >= least)
