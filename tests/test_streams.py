"""Streaming jobs, stopped and restarted, end equal to their batch counterparts."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from kerbside.config import new_database, read_input
from kerbside.functions import feed as rules
from kerbside.plans import feed, flagship, register
from kerbside.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((x is None, str(x)) for x in row))


def _arrive(df, folder, pieces, first, last):
    """Write pieces first..last-1 of ``df`` (split by a row hash) one after another."""
    keyed = df.withColumn("_piece", F.pmod(F.xxhash64(*df.columns), F.lit(pieces)))
    for i in range(first, last):
        keyed.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder)


def test_passes_by_colour_survives_restart(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    tests = read_input(spark, small_dir, "tests")
    vehicles = read_input(spark, small_dir, "vehicles")
    result = f"{new_database(spark, 'stream')}.passes_by_colour"
    _arrive(tests, f"{base}/in", 4, 0, 2)
    jobs.stream_passes_by_colour(spark, f"{base}/in", vehicles, f"{base}/work", result)
    # the same input again after a stop: nothing is counted twice
    jobs.stream_passes_by_colour(spark, f"{base}/in", vehicles, f"{base}/work", result)
    _arrive(tests, f"{base}/in", 4, 2, 4)
    got = jobs.stream_passes_by_colour(spark, f"{base}/in", vehicles, f"{base}/work", result)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in flagship.passes_by_colour(spark, small_dir).collect()]
    assert spark.table(result).count() == got.count()
    assert len(os.listdir(f"{base}/work/totals")) <= jobs.KEPT_VERSIONS + 2  # those of earlier runs stay


def test_feed_stream_equals_batch_ingest(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    raw = read_input(spark, small_dir, "test_feed")
    names = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    for name in names[:1]:
        raw.filter(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(f"{base}/in")
    jobs.stream_ingest_feed(spark, f"{base}/in", f"{base}/work")
    for name in names[1:]:
        raw.filter(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(f"{base}/in")
    got = jobs.stream_ingest_feed(spark, f"{base}/in", f"{base}/work")
    valid, rejected = feed.ingest(raw)
    assert _rows(got) == _rows(valid)
    assert _rows(jobs.quarantined_so_far(spark, f"{base}/work")) == _rows(rejected)
    assert got.columns == rules.VALID_COLUMNS


def test_daily_counts_keep_late_rows(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    tests = read_input(spark, small_dir, "tests")
    # a tenth of the rows arrive 55 days late; the rest arrive in date order, month by month
    late = F.pmod(F.xxhash64("test_id"), F.lit(10)) == 0
    arrival = F.when(late, F.date_add("test_date", 55)).otherwise(F.col("test_date"))
    staged = tests.withColumn("_m", F.month(arrival) + 12 * (F.year(arrival) - 2023))
    months = sorted(r[0] for r in staged.select("_m").distinct().collect())
    for chunk in (months[:3], months[3:6], months[6:9], months[9:]):
        staged.filter(F.col("_m").isin(chunk)).drop("_m").coalesce(1).write.mode("append").parquet(f"{base}/in")
        got = jobs.stream_daily_area_counts(spark, f"{base}/in", f"{base}/work")
    want = tests.groupBy(F.col("test_date").alias("day"), "postcode_area").agg(F.count(F.lit(1)).alias("n_tests"))
    assert _rows(got) == _rows(want)
    final = jobs.final_daily_counts(spark, f"{base}/work")
    newest = tests.agg(F.max("test_date")).collect()[0][0]
    assert final.count() > 0 and all((newest - r.day).days > jobs.LATENESS_DAYS for r in final.collect())


def test_final_days_are_emitted_once_and_corrected(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    first = datetime.date(2023, 1, 1)
    # days after the first, per arriving file; None is a test without a date
    files = [[0, 0, 1], [60], [61, None], [0, 62], [0]]
    for days in files:
        rows = [(None if d is None else first + datetime.timedelta(d), "EX") for d in days]
        spark.createDataFrame(rows, "test_date date, postcode_area string").coalesce(1).write.mode("append").parquet(f"{base}/in")
        jobs.stream_daily_area_counts(spark, f"{base}/in", f"{base}/work")
    emitted = [((r.day - first).days, r.n_tests, r.is_correction) for r in
               jobs.emitted_daily_counts(spark, f"{base}/work").orderBy("batch_id", "day").collect()]
    assert emitted == [(0, 2, False), (0, 3, True), (1, 1, False), (0, 4, True)]
    assert [(r.day - first).days for r in jobs.final_daily_counts(spark, f"{base}/work").orderBy("day").collect()] == [0, 1]
    so_far = jobs.daily_counts_so_far(spark, f"{base}/work")
    assert so_far.agg(F.sum("n_tests")).first()[0] == sum(map(len, files))


def test_register_stream_equals_batch_apply(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    updates = read_input(spark, small_dir, "vehicle_updates")
    vehicles = read_input(spark, small_dir, "vehicles")
    # newest events first, so every older event arrives late
    late_first = updates.withColumn("_q", F.quarter("changed_at"))
    for q in (4, 3, 2, 1):
        late_first.filter(F.col("_q") == q).drop("_q").coalesce(1).write.mode("append").parquet(f"{base}/in")
        got = jobs.stream_apply_vehicle_updates(spark, f"{base}/in", vehicles, f"{base}/work")
    assert _rows(got) == _rows(register.apply_updates(vehicles, updates))


def test_waiting_feed_files_share_a_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    line = "1,2,2023-01-02,4,NT,P,100,EX"  # a made-up test
    for i in range(5):
        rows = [(f"f{i}.csv", 1, "header"), (f"f{i}.csv", 2, line)]
        spark.createDataFrame(rows, jobs.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
    assert jobs.stream_ingest_feed(spark, f"{base}/in", f"{base}/work").count() == 5
    assert [d for d in os.listdir(f"{base}/work/valid") if d.startswith("batch_id=")] == ["batch_id=0"]
