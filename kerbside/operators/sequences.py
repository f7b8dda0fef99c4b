"""Prefix aggregates along each key's ordered rows, without one task per key.

"The previous test of this vehicle", "failures so far", "latest failure before
this retest" are all aggregates over the rows strictly before a row in its
key's order: the previous row is the *max* of the preceding (order, payload)
structs, a running count is a *sum*. Computing them with one window per key
would put a key's whole history on one task, and one vehicle may hold a large
share of all tests.

``prefix_before`` splits each key's sequence by a coarse column that the order
starts with (a date, and pieces of a busy day). A window per (key, split) handles rows inside a split; a
second window runs over one summary row per (key, split) for everything in
earlier splits; the two are joined and combined. The first window's groups
are a key's rows of one day; the second's are bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.aggregates import large_groups
from kerbside.operators.distribute import distribute, tasks_for

AGGREGATES = {"max": F.max, "sum": F.sum}


def prefix_before(
    df: DataFrame,
    key: str,
    order: list[str],
    outputs: dict[str, tuple[str, Column]],
    split: list[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add, per row, aggregates over the rows of its ``key`` strictly before it in ``order``.

    ``outputs`` maps a new column name to ``(kind, expression)`` with kind 'max'
    or 'sum'. ``order`` must be unique within a key. ``split``, the columns that
    divide a key's rows, defaults to all of ``order`` but its last column. A 'max' with no earlier rows is null; a 'sum' is 0.
    The rows are combined in ``tasks`` tasks; without it, ``df`` is counted to find a fitting number.
    """
    split = split or order[:-1]
    tasks = tasks or tasks_for(df)
    if not split or order[: len(split)] != split:
        raise ValueError("the order must start with the split columns")
    inner = Window.partitionBy(key, *split).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    tmp = {name: f"_pb_{i}" for i, name in enumerate(outputs)}
    staged = df.select(
        "*",
        *[expr.alias(f"{tmp[name]}_v") for name, (_, expr) in outputs.items()],
    )
    within = staged.select(
        "*",
        *[AGGREGATES[kind](F.col(f"{tmp[name]}_v")).over(inner).alias(f"{tmp[name]}_in") for name, (kind, _) in outputs.items()],
    )
    # Each split's total is read off its last row (value so far plus its own),
    # so the summary is computed from the windowed rows, which are already
    # partitioned by (key, split): the big input is shuffled once.
    last = F.struct(*[F.col(c) for c in order])
    totals = []
    for name, (kind, _) in outputs.items():
        before, own = F.col(f"{tmp[name]}_in"), F.col(f"{tmp[name]}_v")
        through = F.greatest(before, own) if kind == "max" else F.coalesce(before, F.lit(0)) + F.coalesce(own, F.lit(0))
        totals.append(F.max_by(through, last).alias(f"{tmp[name]}_g"))
    groups = distribute(within.groupBy(key, *split).agg(*totals), tasks, [key])
    outer = Window.partitionBy(key).orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    earlier = groups.select(
        key, *split,
        *[AGGREGATES[kind](F.col(f"{tmp[name]}_g")).over(outer).alias(f"{tmp[name]}_out") for name, (kind, _) in outputs.items()],
    )
    # Null keys keep their prefixes, and both branches read the same input plan,
    # so its shuffle is shared.
    joined = join_groups(within, earlier, [key, *split], tasks)
    combined = []
    for name, (kind, _) in outputs.items():
        a, b = F.col(f"{tmp[name]}_in"), F.col(f"{tmp[name]}_out")
        if kind == "max":
            combined.append(F.greatest(a, b).alias(name))
        else:
            combined.append((F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).alias(name))
    drop = [c for c in joined.columns if c.startswith("_pb_")]
    return joined.select(*[c for c in joined.columns if c not in drop], *combined)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """Add to each row the other columns of its group; ``keys`` match if equal, nulls included.

    Both sides are placed on ``tasks`` tasks by the keys as one struct. Structs with nulls in
    the same fields are equal, so the join needs no other placement.
    """
    at = F.struct(*[F.col(c) for c in keys])
    left, right = (distribute(df.withColumn("_at", at), tasks, ["_at"]) for df in (rows, groups))
    return left.join(right.drop(*keys), "_at", "left").drop("_at")


def with_pieces(df: DataFrame, group: list[str], order: str, most_rows: int, name: str = "piece") -> DataFrame:
    """Number pieces of about ``most_rows`` rows within each group of more rows, along ``order``.

    Pieces are ranges of ``order``, so a value's copies share one. Smaller groups are
    piece 0. Without groups above the limit, ``df`` comes back without the column.
    There are at most ``rows / most_rows`` such groups, and about as many pieces.
    """
    if df.count() <= most_rows:
        return df
    sizes = large_groups(df, group, most_rows + 1)
    largest = sizes.agg(F.max("n")).first()[0]
    if largest is None:
        return df
    pieces = -(-largest // most_rows)
    large = df.join(F.broadcast(sizes.select(*group)), group, "left_semi")
    ends = F.percentile_approx(order, [i / pieces for i in range(1, pieces)], 100 * pieces)
    bounds = large.groupBy(*group).agg(ends.alias("_ends"))
    place = F.coalesce(F.size(F.filter("_ends", lambda end: end < F.col(order))), F.lit(0))
    found = df.join(F.broadcast(bounds), group, "left").withColumn(name, F.when(F.col("_ends").isNull(), 0).otherwise(place))
    return found.select(*df.columns, name)


def previous_row(
    df: DataFrame, key: str, order: list[str], carry: list[str], name: str = "prev", tasks: int | None = None
) -> DataFrame:
    """Add ``name``: a struct of the ``order`` and ``carry`` columns of the preceding row of the key."""
    fields = list(dict.fromkeys(order + carry))
    return prefix_before(df, key, order, {name: ("max", F.struct(*[F.col(c) for c in fields]))}, tasks=tasks)


def next_by_time(
    df: DataFrame, key: str, ts: str, carry: list[str], name: str = "next", tasks: int | None = None
) -> DataFrame:
    """Add ``name``: the ``ts`` and ``carry`` columns of the key's next row in time order.

    ``ts`` is a timestamp, unique within a key; a null ``ts`` sorts first. The
    next row is the previous one in reversed time, so this is ``previous_row``
    over negated time, split by negated day.
    """
    first = F.lit(2**62)
    rev_day = F.coalesce(-F.unix_date(F.to_date(F.col(ts))), first)
    # From the clock fields, so that the session's time zone cannot reorder a zone-free time.
    micros = (
        (F.hour(ts) * 60 + F.minute(ts)).cast("bigint") * 60_000_000
        + (F.extract(F.lit("SECOND"), F.col(ts)) * 1_000_000).cast("bigint")
        + F.unix_date(F.to_date(F.col(ts))).cast("bigint") * 86_400_000_000
    )
    rev_time = F.coalesce(-micros, first)
    staged = df.withColumn("_rev_day", rev_day).withColumn("_rev_time", rev_time)
    payload = F.struct(F.col("_rev_day"), F.col("_rev_time"), *[F.col(c) for c in [ts] + carry])
    out = prefix_before(staged, key, ["_rev_day", "_rev_time"], {name: ("max", payload)}, tasks=tasks)
    return out.drop("_rev_day", "_rev_time")


def state_at(moments: DataFrame, changes: DataFrame, key: str, at: str, change: str) -> DataFrame:
    """For each distinct (``key``, ``at``) of ``moments``, the latest change up to then.

    ``changes`` holds ``key``, ``at`` and a struct ``change``, of which the greatest of a
    moment wins; null if there is none yet. Both tables become one stream of a row per key
    and moment, over which the greatest struct is carried forward. So ``change`` must
    start with its time, and ``at`` should be coarse, such as a day: a key then has few
    rows, however many changes or uses it has.
    """
    kind = changes.schema[change].dataType
    # Grouping changes where they are read would sort whole file splits in one task.
    changes = distribute(changes, tasks_for(changes), [key, at])
    asked = moments.select(key, at, F.lit(None).cast(kind).alias(change), F.lit(True).alias("_asked")).distinct()
    stream = asked.unionByName(changes.select(key, at, change, F.lit(False).alias("_asked")))
    steps = stream.groupBy(key, at).agg(F.max(change).alias(change), F.max("_asked").alias("_asked"))
    so_far = Window.partitionBy(key).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    return steps.withColumn(change, F.max(change).over(so_far)).filter("_asked").drop("_asked")
