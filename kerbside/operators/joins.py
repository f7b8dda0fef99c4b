"""Joins: user-chosen strategies, size-checked broadcasts and salted skew joins.

A broadcast copies one side to every executor, so it is only safe for a side
whose size is known to be small. ``checked_broadcast`` counts the side first
(stopping at the limit) and falls back to a shuffled join beyond it.
``salted_join`` spreads the rows of very frequent keys over several tasks,
so one hot key cannot pin a large share of the input on a single task.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.aggregates import large_groups

log = logging.getLogger(__name__)

# Largest side, in rows, that is ever copied to every executor.
BROADCAST_ROW_LIMIT = 2_000_000

# Join strategies a user may ask for, and the Spark hint that selects each.
STRATEGY_HINTS = {
    "broadcast": "broadcast",
    "shuffle_hash": "shuffle_hash",
    "sort_merge": "merge",
}


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if its size is within the limit, else leave it to shuffle."""
    if fits_broadcast(df, max_rows):
        return F.broadcast(df)
    log.warning("side has over %d rows; joining it by shuffle instead of broadcast", max_rows)
    return df


def join(
    left: DataFrame,
    right: DataFrame,
    on,
    how: str = "inner",
    strategy: str | None = None,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``left`` to ``right`` with an optional strategy for the right side.

    ``strategy`` is None (Spark chooses), 'broadcast', 'shuffle_hash' or
    'sort_merge'. To broadcast a right side of over ``max_broadcast_rows`` rows, both
    sides are cut into slices by a hash of the key columns ``on``, and each slice is
    joined by broadcast; the right side must hold few rows per key.
    """
    if strategy is None:
        return left.join(right, on, how)
    if strategy not in STRATEGY_HINTS:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {sorted(STRATEGY_HINTS)}")
    if strategy == "broadcast" and not fits_broadcast(right, max_broadcast_rows):
        keys = [on] if isinstance(on, str) else list(on)
        slices = -(-2 * right.count() // max_broadcast_rows)  # half full on average, as hashes are uneven
        place = F.pmod(F.xxhash64(*keys), F.lit(slices))
        parts = [left.filter(place == i).join(F.broadcast(right.filter(place == i)), on, how) for i in range(slices)]
        return reduce(DataFrame.union, parts)
    return left.join(right.hint(STRATEGY_HINTS[strategy]), on, how)


def hot_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Keys holding at least ``min_share`` of the rows of ``df``.

    At most ``1 / min_share`` keys can qualify, so the list has a proven bound.
    """
    return [row[0] for row in large_groups(df, [key], least_share=min_share).select(key).collect()]


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    min_share: float = 0.001,
    salts: int = 64,
) -> DataFrame:
    """Equi-join on ``key`` where ``big`` may hold very frequent keys.

    ``small`` must hold few rows per key. Rows of ``big`` whose key is hot are
    spread over ``salts`` sub-keys by a hash of the whole row (deterministic, so
    a recomputed task gives the same split); the matching rows of ``small`` are
    copied once per sub-key. ``how`` is 'inner', 'left' (``big`` preserved) or
    'left_anti' (rows of ``big`` without a match).
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError("salted_join supports 'inner', 'left' and 'left_anti'")
    hot = hot_keys(big, key, min_share)
    if not hot:
        return big.join(small, key, how)
    is_hot_big = F.col(key).isin(hot)
    salt_col = "_kerbside_salt"
    big_salted = big.withColumn(
        salt_col,
        F.when(is_hot_big, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)))
        .otherwise(F.lit(0))
        .cast("int"),
    )
    small_salted = small.withColumn(
        salt_col,
        F.explode(
            F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
                F.array(F.lit(0))
            )
        ),
    )
    return big_salted.join(small_salted, [key, salt_col], how).drop(salt_col)


def in_values(cols: list[Column], rows: list[tuple]) -> Column:
    """True when the tuple of ``cols`` equals one of ``rows``; nulls never match."""
    if not rows:
        return F.lit(False)
    cond = None
    for row in rows:
        term = None
        for c, v in zip(cols, row):
            part = c == F.lit(v) if v is not None else F.lit(None).cast("boolean")
            term = part if term is None else (term & part)
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))
