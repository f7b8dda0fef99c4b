"""Loading, inspecting and changing stored tables."""

from __future__ import annotations

import os
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from helpers import plan_text
from pyspark.sql import functions as F

from kerbside.config import WAREHOUSE_TABLES, manifest, new_database, read_input, table_path
from kerbside.operators import distribute
from kerbside.plans import warehouse_jobs
from kerbside.sources.catalog import read_bare, read_table
from kerbside.sources.declared import VEHICLES_DECLARED, conform
from kerbside.warehouse import reports, tables


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_twice_gives_source_rows(spark, small_dir):
    db = new_database(spark, "t_load")
    first = dict(map(tuple, reports.load_tables(spark, manifest(small_dir), db).collect()))
    second = dict(map(tuple, reports.load_tables(spark, manifest(small_dir), db).collect()))
    assert first == second
    for name in WAREHOUSE_TABLES:
        stored = spark.table(f"{db}.{name}")
        source = read_input(spark, small_dir, name)
        assert stored.schema.simpleString() == source.schema.simpleString()
        assert _bag(stored) == _bag(source)
        assert first[name] == source.count()
    left = [t.name for t in spark.catalog.listTables(db) if tables.STAGING_MARK in t.name]
    assert left == []


def test_bad_source_fails_before_any_replace(spark, small_dir):
    db = new_database(spark, "t_bad")
    reports.load_tables(spark, manifest(small_dir, ("staff",)), db)
    before = _bag(spark.table(f"{db}.staff"))
    bad = {"staff": table_path(small_dir, "vehicles"), "missing": "/nonexistent/x.parquet"}
    with pytest.raises(Exception):
        reports.load_tables(spark, bad, db)
    assert _bag(spark.table(f"{db}.staff")) == before


def test_restart_removes_leftovers(spark, small_dir):
    db = new_database(spark, "t_restart")
    reports.load_tables(spark, manifest(small_dir, ("staff",)), db)
    tables.save_table(read_input(spark, small_dir, "tests").limit(5), f"{db}.tests{tables.STAGING_MARK}new_x")
    tables.save_table(read_input(spark, small_dir, "vehicles"), f"{db}.vehicles{tables.STAGING_MARK}old_y")
    out = dict(map(tuple, reports.load_tables(spark, manifest(small_dir), db).collect()))
    names = sorted(t.name for t in spark.catalog.listTables(db))
    assert names == sorted(WAREHOUSE_TABLES)
    assert out["tests"] == read_input(spark, small_dir, "tests").count()


def test_reports_and_inventory(spark, small_dir):
    db = new_database(spark, "t_reports")
    reports.load_tables(spark, manifest(small_dir), db)
    rep = reports.table_report(spark, f"{db}.TESTS", sample_rows=0).collect()
    assert [r.column_name for r in rep][0] == "test_id" and rep[-1].column_name == "postcode_area"
    assert {r.row_count for r in rep} == {read_input(spark, small_dir, "tests").count()}
    assert rep[2].data_type == "date"
    wh = {r.table_name: r for r in reports.warehouse_report(spark, db, WAREHOUSE_TABLES + ("nope",)).collect()}
    assert wh["nope"].error and wh["nope"].row_count is None
    assert all(wh[n].error is None for n in WAREHOUSE_TABLES)
    api = reports.inventory(spark, database=db.upper())
    sql = reports.inventory_sql(spark, db)
    assert _bag(api) == _bag(sql)
    assert {r.table_name for r in api.collect() if not r.is_temporary} == set(WAREHOUSE_TABLES)
    with pytest.raises(Exception):
        reports.inventory(spark, database="no_such_database_here")


def test_unreadable_table_gets_an_error_row(spark, small_dir):
    db = new_database(spark, "t_broken")
    reports.load_tables(spark, manifest(small_dir, ("staff", "tests")), db)
    location = spark.sql(f"DESCRIBE FORMATTED {db}.staff").filter("col_name = 'Location'").collect()[0][1]
    # Break the stored files of one table: overwrite them with a text file.
    path = location.replace("file:", "")
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            with open(os.path.join(path, name), "w") as fh:
                fh.write("not parquet")
    spark.catalog.refreshTable(f"{db}.staff")
    rows = {r.table_name: r for r in reports.warehouse_report(spark, db).collect()}
    assert rows["staff"].error and rows["tests"].error is None


def test_qualified_and_bare_reads_agree(spark, small_dir):
    db = new_database(spark, "t_qual")
    reports.load_tables(spark, manifest(small_dir, ("tests",)), db)
    current = spark.catalog.currentDatabase()
    a = read_table(spark, "Tests", database=db.upper())
    b = read_bare(spark, "tests", database=db)
    assert spark.catalog.currentDatabase() == current
    assert _bag(a) == _bag(b)
    spark.range(3).createOrReplaceTempView("tests")
    try:
        assert read_table(spark, "tests", database=db).count() == a.count()
    finally:
        spark.catalog.dropTempView("tests")
    with pytest.raises(Exception):
        read_table(spark, "tests", database="no_such_db")


def test_drop_tables(spark, small_dir):
    db = new_database(spark, "t_drop")
    reports.load_tables(spark, manifest(small_dir, ("vehicles", "tests")), db)
    spark.range(1).createOrReplaceTempView("vehicles")
    try:
        got = dict(map(tuple, tables.drop_tables(spark, db, ["VEHICLES", "tests", "ghost", "Tests"]).collect()))
        assert got == {"vehicles": True, "tests": True, "ghost": False}
        assert [t.name for t in spark.catalog.listTables(db) if not t.isTemporary] == []
        assert spark.table("vehicles").count() == 1
    finally:
        spark.catalog.dropTempView("vehicles")


def test_create_fails_when_name_taken(spark, small_dir):
    db = new_database(spark, "t_create")
    df = read_input(spark, small_dir, "tests").groupBy("vehicle_id").count()
    tables.create_table_as(spark, f"{db}.counts", df)
    before = spark.table(f"{db}.counts").count()
    with pytest.raises(ValueError):
        tables.create_table_as(spark, f"{db}.counts", df.limit(1))
    assert spark.table(f"{db}.counts").count() == before


def test_failed_update_leaves_table(spark, small_dir):
    db = new_database(spark, "t_update")
    target = f"{db}.vehicles"
    tables.save_table(read_input(spark, small_dir, "vehicles"), target)
    before = _bag(spark.table(target))
    failing = F.raise_error(F.lit("stopped on purpose"))
    with pytest.raises(Exception):
        tables.update_table(spark, target, {"colour": failing.cast("string")}, F.lit(True))
    assert _bag(spark.table(target)) == before
    assert [t.name for t in spark.catalog.listTables(db) if tables.STAGING_MARK in t.name] == []


def test_month_partition_pruning(spark, small_dir):
    df = warehouse_jobs.write_tests_by_month(spark, small_dir)
    one = df.filter(F.col("test_month") == "2023-03")
    plan = plan_text(one)
    assert "PartitionFilters" in plan and "2023-03" in plan
    assert one.count() == read_input(spark, small_dir, "tests").filter(F.month("test_date") == 3).count()


def test_a_task_writes_a_bounded_part_of_a_month(spark, small_dir, monkeypatch):
    monkeypatch.setattr(distribute, "TASK_ROWS", 100)
    stored = warehouse_jobs.write_tests_by_month(spark, small_dir)
    files = stored.groupBy(F.col("_metadata.file_path")).count()
    assert files.agg(F.max("count")).first()[0] < 300 < stored.count() / 13


def test_declared_schema_read(spark):
    # Register rows made up for the test: a null id, a bad capacity, an undeclared column.
    df = spark.createDataFrame(
        [("1", "A", "m", "RED", "PE", "998", "2010-01-01", "x"),
         (None, "B", "m", "RED", "PE", "998", "2010-01-01", "x"),
         ("3", "C", "m", "RED", "PE", "big", "2010-01-01", "x"),
         ("4", " d ", None, None, None, "0", None, "x")],
        "VEHICLE_ID string, Make string, model string, colour string, fuel_type string, "
        "cylinder_capacity string, first_use_date string, extra string",
    )
    good, bad = conform(df, VEHICLES_DECLARED)
    assert good.columns == [f.name for f in VEHICLES_DECLARED.fields]
    assert [tuple(r) for r in good.orderBy("vehicle_id").collect()] == [
        (1, "A", "m", "RED", "PE", 998, "2010-01-01"), (4, " d ", None, None, None, 0, None)]
    assert bad.count() == 2
    with pytest.raises(ValueError):
        conform(df.drop("model"), VEHICLES_DECLARED)


def test_inventory_fails_for_a_database_unknown_to_another_catalog():
    # A made-up session with two catalogs, of which only one is current.
    session = MagicMock()
    session.catalog.currentCatalog.return_value = "main"
    session.catalog.listCatalogs.return_value = [SimpleNamespace(name="main"), SimpleNamespace(name="lake")]
    session.sql.return_value.collect.return_value = [("sales",)]
    with pytest.raises(ValueError, match="unknown database staff"):
        reports.inventory(session, catalog="lake", database="staff")
