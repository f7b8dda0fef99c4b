"""Promises of single jobs that their ordinary inputs do not put to the test."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from kerbside.config import new_database, new_run_dir
from kerbside.functions import feed
from kerbside.operators.sequences import next_by_time
from kerbside.plans import flagship, warehouse_jobs
from kerbside.warehouse import reports, tables


def test_a_line_of_many_quotes_is_judged(spark):
    # A deliberately broken line, made up for the test.
    line = '1,2,2023-01-02,4,NT,P,"' + '""' * 20_000 + '",PD'
    rows = spark.createDataFrame([("f", 2, line), ("f", 3, line[:30])], "file_name string, line_no long, line string")
    assert [r.kind for r in feed.classify(rows).collect()] == ["invalid", "invalid"]


def test_next_event_ignores_the_session_time_zone(spark):
    times = [datetime.datetime(2023, 3, 26, 1, 30), datetime.datetime(2023, 3, 26, 2, 10, 0, 5), datetime.datetime(2023, 3, 26, 3, 0)]
    events = spark.createDataFrame([(1, t) for t in times], "k long, at timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        found = {r["at"]: r.next and r.next["at"] for r in next_by_time(events, "k", "at", []).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {times[0]: times[1], times[1]: times[2], times[2]: None}


def test_unmapped_alias_fails_even_if_a_temporary_view_has_its_name(spark):
    db = new_database(spark, "aliases")
    tables.save_table(spark.range(3), f"{db}.three")
    spark.range(9).createOrReplaceTempView("unmapped")
    try:
        with pytest.raises(Exception, match="unmapped"):
            flagship.bind_tables(spark, "SELECT * FROM unmapped", {"t": f"{db}.three"}).collect()
        text = "\nWITH\nx AS (SELECT * FROM t)\nSELECT * FROM x"
        assert flagship.bind_tables(spark, text, {"t": f"{db}.three"}).count() == 3
    finally:
        spark.catalog.dropTempView("unmapped")


def test_listed_file_without_rows_is_reported(spark):
    path = new_run_dir(spark, "files")
    rows = spark.range(4).select(F.col("id").alias("test_id")).coalesce(1)
    rows.write.parquet(f"{path}/full")
    rows.filter("test_id < 0").write.parquet(f"{path}/empty")
    files = [f for part in ("full", "empty") for f in spark.read.parquet(f"{path}/{part}").inputFiles()]
    found = warehouse_jobs.file_list_summary(spark, files + files[:1]).collect()
    assert sorted(r.row_count for r in found) == [0, 4]


def test_error_text_is_kept_whole(spark):
    db = new_database(spark, "report")
    tables.save_table(spark.range(1), f"{db}.ok")
    missing = "m" * 600
    rows = {r.table_name: r for r in reports.warehouse_report(spark, db, ["ok", missing]).collect()}
    assert rows["ok"].error is None and missing in rows[missing].error
