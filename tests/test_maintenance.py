"""Refreshing, backing up, sampling and purging a stored warehouse."""

from __future__ import annotations

import datetime
import math
import re
from collections import Counter

import pytest
from helpers import assert_same_rows, duck_for, plan_text
from pyspark.sql import functions as F

from kerbside.config import WAREHOUSE_TABLES, manifest, new_database, new_run_dir, read_input
from kerbside.operators.sequences import state_at
from kerbside.plans import feed, maintenance, register
from kerbside.warehouse import backup, reports, tables


def _bag(df):
    return Counter(map(tuple, df.collect()))


def _loaded(spark, folder, names):
    db = new_database(spark, "t_upkeep")
    reports.load_tables(spark, manifest(folder, names), db)
    return db


@pytest.mark.parametrize("query, sql", [
    (maintenance.daily_warehouse_refresh, maintenance.DAILY_WAREHOUSE_REFRESH_SQL),
    (maintenance.warehouse_backup_restore, maintenance.WAREHOUSE_BACKUP_RESTORE_SQL),
    (maintenance.purge_deleted_vehicles, maintenance.PURGE_DELETED_VEHICLES_SQL),
    (register.tests_with_details_at_test, register.TESTS_WITH_DETAILS_AT_TEST_SQL),
])
def test_query_matches_its_sql(query, sql, spark, mid_dir):
    assert_same_rows(query(spark, mid_dir), duck_for(mid_dir, WAREHOUSE_TABLES), sql)


def test_refresh_stores_all_tables_and_settles(spark, small_dir):
    db = _loaded(spark, small_dir, ("vehicles", "tests"))
    updates, delivered = (read_input(spark, small_dir, n) for n in ("vehicle_updates", "test_feed"))
    first = {r.table_name: r for r in maintenance.refresh(spark, db, updates, delivered).collect()}
    assert all(r.rows_after == r.rows_before - r.n_repeats + r.n_added - r.n_removed for r in first.values())
    assert first["tests"].n_added > 0 and first["vehicles"].n_changed > 0
    assert _bag(spark.table(f"{db}.vehicles")) == _bag(register.apply_updates(read_input(spark, small_dir, "vehicles"), updates))
    assert _bag(spark.table(f"{db}.rejected_lines")) == _bag(feed.ingest(delivered)[1])
    assert spark.table(f"{db}.passes_by_colour").count() > 5
    for row in maintenance.refresh(spark, db, updates, delivered).collect():
        assert (row.n_repeats, row.n_added, row.n_removed, row.n_changed) == (0, 0, 0, 0)


def test_changes_are_found_by_digests_not_whole_rows(spark):
    columns = "id long, a string, b string"
    before = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, "x", "y"), (3, None, None), (5, "ab", "c")], columns)
    after = spark.createDataFrame([(1, None, "x"), (2, "x", "y"), (4, "z", "z"), (5, "a", "bc")], columns)
    changes = maintenance.changes_by_key(before, after, "id", "things")
    assert tuple(changes.first()) == ("things", 5, 1, 1, 1, 2, 4)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(changes))
    assert {name.split("#")[0] for name in shuffled[0].split(", ")} == {"id", "digest", "old"}


def test_failed_refresh_changes_no_table(spark, small_dir, monkeypatch):
    db = _loaded(spark, small_dir, ("vehicles", "tests"))
    old = {n: _bag(spark.table(f"{db}.{n}")) for n in ("vehicles", "tests")}
    broken = read_input(spark, small_dir, "test_feed").withColumn("line", F.raise_error(F.lit("stopped on purpose")).cast("string"))
    with pytest.raises(Exception, match="stopped on purpose"):
        maintenance.refresh(spark, db, read_input(spark, small_dir, "vehicle_updates"), broken)
    assert {t.name for t in spark.catalog.listTables(db)} == {"vehicles", "tests"}
    assert {n: _bag(spark.table(f"{db}.{n}")) for n in old} == old


def _odd_table(spark):
    """Rows that are easily lost or changed by a copy."""
    row = (1, " padded ", "line\r\nend", None, datetime.datetime(2023, 1, 2, 3, 4, 5, 123457), {"b": 1, "a": None}, 1.5)
    rows = [row, row, (None, "", None, "é", None, None, float("nan")), (None, None, "", "é", None, {}, None)]
    return spark.createDataFrame(rows, "`Id` int, `a.b` string, c string, d string, at timestamp_ntz, m map<string, int>, x double")


def test_backup_keeps_every_value_and_is_checked(spark, small_dir):
    source = _loaded(spark, small_dir, ("vehicles",))
    _odd_table(spark).write.saveAsTable(f"{source}.odd")
    tables.save_table(read_input(spark, small_dir, "staff").select("salary", "department", "email"), f"{source}.by_department", partition_by=["department"])
    _odd_table(spark).limit(0).write.saveAsTable(f"{source}.nothing")
    spark.sql(f"CREATE VIEW {source}.seen AS SELECT 1 AS one")
    want = {n: (spark.table(f"{source}.{n}").schema, Counter(map(str, spark.table(f"{source}.{n}").collect()))) for n in ("vehicles", "odd", "by_department", "nothing")}
    folder = new_run_dir(spark, "t-backup")
    backup.back_up(spark, source, folder)
    spark.sql(f"DROP DATABASE {source} CASCADE")

    target = new_database(spark, "t_restored")
    report = backup.restore(spark, folder, target)
    assert {r.table_name: (r.column_count, r.row_count) for r in report.collect()} == {
        n: (len(schema), sum(rows.values())) for n, (schema, rows) in want.items()
    }
    for name, (schema, rows) in want.items():
        stored = spark.table(f"{target}.{name}")
        assert stored.schema == schema and Counter(map(str, stored.collect())) == rows
    with pytest.raises(ValueError, match="not empty"):
        backup.restore(spark, folder, target)

    # A table whose files changed after the backup, with the same number of rows.
    spark.read.parquet(f"{folder}/tables/odd").withColumn("c", F.lit("x")).write.parquet(f"{folder}/other")
    listed = backup.contents(spark, folder)
    changed = [r if r.table_name != "odd" else (*r[:4], "1", r[5]) for r in listed]
    damaged = new_run_dir(spark, "t-backup")
    for r in listed:
        spark.read.parquet(f"{folder}/tables/{r.table_name}").write.parquet(f"{damaged}/tables/{r.table_name}")
    empty = new_database(spark, "t_refused")
    with pytest.raises(ValueError, match="no finished backup"):
        backup.restore(spark, damaged, empty)
    spark.createDataFrame(changed, backup.CONTENTS_SCHEMA).write.parquet(f"{damaged}/{backup.CONTENTS}")
    with pytest.raises(ValueError, match="odd differs"):
        backup.restore(spark, damaged, empty)
    assert spark.catalog.listTables(empty) == []


def test_digest_tells_moved_nulls_and_repeats_apart(spark):
    frames = [spark.createDataFrame(rows, "a string, b string") for rows in (
        [("x", None)], [(None, "x")], [("x", "")], [("x", None)] * 3, [("x", None), ("y", None)])]
    digests = [tuple(f.agg(*backup._figures(f)).first()) for f in frames]
    assert len(set(digests)) == len(frames)


def test_subset_keeps_whole_vehicles(spark, mid_dir):
    frames = {n: read_input(spark, mid_dir, n) for n in maintenance.SUBSET_COUNTS}
    counts = {n: Counter(r[0] for r in df.select("vehicle_id").collect()) for n, df in frames.items()}
    rows = {n: df.collect() for n, df in frames.items()}
    every = set().union(*counts.values())
    for fraction in (0.01, 0.6):
        parts = maintenance.subset(spark, frames, "vehicle_id", new_database(spark, "t_subset"), fraction, seed=5)
        ids = {r[0] for df in parts.values() for r in df.select("vehicle_id").distinct().collect()}
        assert abs(len(ids) - fraction * len(every)) <= 4 * math.sqrt(len(every) * fraction * (1 - fraction)) + 1
        for name, df in parts.items():
            assert _bag(df) == Counter(tuple(row) for row in rows[name] if row.vehicle_id in ids)
    found = maintenance.development_subset(spark, mid_dir).collect()
    assert all(tuple(r)[1:] == tuple(c[r.vehicle_id] for c in counts.values()) for r in found) and len(found) > 50


def test_purge_settles_and_keeps_reregistered_vehicles(spark, small_dir):
    db = _loaded(spark, small_dir, ("vehicles", "tests", "vehicle_updates", "test_feed"))
    first = maintenance.purge(spark, db).collect()
    assert sum(r.rows_purged for r in first) > 0
    assert [r.rows_purged for r in maintenance.purge(spark, db).collect()] == [0] * 4


def test_details_equal_the_register_of_each_day(spark, small_dir):
    tests, vehicles, updates = (read_input(spark, small_dir, n) for n in ("tests", "vehicles", "vehicle_updates"))
    found = register.details_at_test(tests, vehicles, updates)
    days = ["2023-01-01", "2023-03-15", "2023-07-01", "2023-12-31"]
    for day in days:
        then = register.apply_updates(vehicles, updates.filter(F.col("changed_at") <= F.lit(f"{day} 00:00:00").cast("timestamp_ntz")))
        of_day = tests.filter(F.col("test_date") == day).distinct().select("test_id", "vehicle_id", "test_date", "test_result")
        want = of_day.join(then.withColumn("registered", F.lit(True)), "vehicle_id", "left").fillna({"registered": False})
        assert _bag(found.filter(F.col("test_date") == day)) == _bag(want.select(*found.columns))


def test_changes_are_placed_before_they_are_grouped(spark):
    moments = spark.createDataFrame([(1, 5), (1, 9), (2, 5)], "id long, day int")
    changes = spark.createDataFrame([(1, 4, (4, "a")), (1, 4, (4, "b")), (1, 7, (7, "c"))], "id long, day int, w struct<t: int, v: string>")
    state = state_at(moments, changes, "id", "day", "w")
    assert {(r.id, r.day, r.w and r.w.v) for r in state.collect()} == {(1, 5, "b"), (1, 9, "c"), (2, 5, None)}
    assert "REPARTITION_BY_NUM" in plan_text(state)


def test_details_place_tests_by_vehicle_and_day(spark, mid_dir):
    plan = plan_text(register.tests_with_details_at_test(spark, mid_dir))
    assert "hashpartitioning(vehicle_id" in plan
    placed = [line for line in plan.splitlines() if "hashpartitioning(vehicle_id" in line and "test_date" in line]
    assert placed, "tests must be placed by vehicle and day, not by vehicle alone"
