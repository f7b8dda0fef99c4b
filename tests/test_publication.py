"""Publishing tables together: readers, failures and runs stopped at any catalog step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kerbside.config import new_database
from kerbside.warehouse import tables


class Stopped(BaseException):
    """Stands for a job killed between two catalog steps."""


def _numbers(spark, version, n=20):
    """Rows that tell which version they belong to; stored by month in one of the tables."""
    return spark.range(n).select("id", F.lit(version).alias("version"), (F.col("id") % 3).cast("string").alias("month"))


def _state(spark, db, names):
    return {n: sorted(map(tuple, spark.table(f"{db}.{n}").collect())) for n in names if spark.catalog.tableExists(f"{db}.{n}")}


def _publish(spark, db, version, names=("a", "b", "c")):
    frames = {n: _numbers(spark, version, 20 + 5 * version) for n in names}
    tables.publish_tables(spark, db, frames, {"b": ["month"]})


def _steps(spark, monkeypatch, act):
    """Call ``act(statement)`` before every catalog change."""
    plain = type(spark).sql

    def sql(self, text, *args, **kwargs):
        if text.startswith(("ALTER", "DROP")):
            act(text)
        return plain(self, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", sql)


def test_readers_find_whole_tables_at_every_step(spark, monkeypatch):
    db = new_database(spark, "t_readers")
    _publish(spark, db, 1)
    old = _state(spark, db, "abc")
    seen = []
    with monkeypatch.context() as patch:
        _steps(spark, patch, lambda _: seen.append(_state(spark, db, "abc")))
        _publish(spark, db, 2)
    new = _state(spark, db, "abc")
    assert all(len(state) == 3 and all(state[n] in (old[n], new[n]) for n in "abc") for state in seen)
    assert old in seen and len(new["a"]) == 30 and seen[-1] == new
    assert [t.name for t in spark.catalog.listTables(db)] == ["a", "b", "c"]
    assert spark.table(f"{db}.b").filter("month = '1'").count() == 10


def test_a_stopped_publication_is_ended_or_undone(spark, monkeypatch):
    """Stopped before any of its steps, it leaves all old tables or, once complete, all new ones."""
    stops, outcomes = 0, set()
    while True:
        db = new_database(spark, "t_stopped")
        _publish(spark, db, 1, ("a", "b"))
        old, left = _state(spark, db, "abc"), [stops]

        def stop(_, left=left):
            left[0] -= 1
            if left[0] < 0:
                raise Stopped

        with monkeypatch.context() as patch:
            _steps(spark, patch, stop)
            try:
                _publish(spark, db, 2)
                break
            except Stopped:
                pass
        tables.remove_leftovers(spark, db)
        now = _state(spark, db, "abc")
        outcomes.add(len(now))
        assert now == old or (len(now) == 3 and all(rows[0][1] == 2 and len(rows) == 30 for rows in now.values()))
        assert not [t.name for t in spark.catalog.listTables(db) if tables.STAGING_MARK in t.name]
        _publish(spark, db, 3)
        assert {rows[0][1] for rows in _state(spark, db, "abc").values()} == {3}
        stops += 1
    assert outcomes == {2, 3} and stops > 6


def test_a_failed_table_leaves_all_as_they_were(spark):
    db = new_database(spark, "t_failed")
    _publish(spark, db, 1)
    old = _state(spark, db, "abc")
    broken = _numbers(spark, 2).withColumn("version", F.raise_error(F.lit("stopped on purpose")).cast("int"))
    with pytest.raises(Exception, match="stopped on purpose"):
        tables.publish_tables(spark, db, {"a": _numbers(spark, 2), "b": broken, "c": _numbers(spark, 2)})
    assert _state(spark, db, "abc") == old
    assert [t.name for t in spark.catalog.listTables(db)] == ["a", "b", "c"]


def test_changed_columns_and_self_reads(spark):
    db = new_database(spark, "t_columns")
    _publish(spark, db, 1)
    tables.replace_table(spark, spark.table(f"{db}.a").withColumn("added", F.lit("x")), f"{db}.a")
    assert spark.table(f"{db}.a").columns == ["id", "version", "month", "added"] and spark.table(f"{db}.a").count() == 25
    tables.replace_table(spark, spark.table(f"{db}.c").filter("id < 5"), f"{db}.c")
    assert spark.table(f"{db}.c").count() == 5
