"""The split prefix operator equals a plain window over each key's whole history."""

from __future__ import annotations

import datetime
import random
import re
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbside.config import new_run_dir, read_input
from kerbside.operators import distribute
from kerbside.operators.sequences import prefix_before, previous_row
from kerbside.plans import histories
from helpers import plan_text


def _frame(spark):
    rnd = random.Random(7)
    rows = []
    tid = 0
    for day in range(40):
        d = datetime.date(2023, 1, 1) + datetime.timedelta(days=day)
        # key 1 is hot: many rows every day; other keys are sparse
        for _ in range(rnd.randint(5, 15)):
            tid += 1
            rows.append((1, d, tid, rnd.choice(["P", "F", None]), rnd.randint(0, 9)))
        for k in range(2, 6):
            if rnd.random() < 0.3:
                tid += 1
                rows.append((k, d, tid, rnd.choice(["P", "F"]), rnd.randint(0, 9)))
    return spark.createDataFrame(rows, "k bigint, d date, id bigint, r string, x int")


def test_previous_row_equals_lag(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("d", "id")
    want = df.select("id", F.lag("id").over(w).alias("pid"), F.lag("x").over(w).alias("px"))
    got = previous_row(df, "k", ["d", "id"], ["x"]).select("id", F.col("prev.id").alias("pid"), F.col("prev.x").alias("px"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_prefix_sum_and_last_match(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("d", "id").rowsBetween(Window.unboundedPreceding, -1)
    fail = F.when(F.col("r") == "F", F.struct("d", "id"))
    want = df.select(
        "id",
        F.coalesce(F.sum("x").over(w), F.lit(0)).alias("s"),
        F.max(fail).over(w).alias("lf"),
    )
    got = prefix_before(df, "k", ["d", "id"], {"s": ("sum", F.col("x")), "lf": ("max", fail)}).select("id", "s", "lf")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_next_by_time_equals_lead(spark):
    rnd = random.Random(3)
    rows = []
    for k in range(1, 5):
        rows.append((k, None, -1))
        for i in range(rnd.randint(0, 30) if k > 1 else 300):
            ts = datetime.datetime(2023, 1, 1) + datetime.timedelta(minutes=rnd.randint(0, 60 * 24 * 90))
            rows.append((k, ts, i))
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, v int").dropDuplicates(["k", "ts"])
    w = Window.partitionBy("k").orderBy(F.col("ts").asc_nulls_first())
    want = df.select("k", "ts", F.lead("ts").over(w).alias("n"), F.lead("v").over(w).alias("nv"))
    from kerbside.operators.sequences import next_by_time

    got = next_by_time(df, "k", "ts", ["v"]).select("k", "ts", F.col("next.ts").alias("n"), F.col("next.v").alias("nv"))
    assert sorted(map(_text, got.collect())) == sorted(map(_text, want.collect()))


def _text(row):
    return tuple(str(x) for x in row)


def test_busy_days_are_divided_and_change_no_result(spark, small_dir, monkeypatch):
    """A vehicle with half of all tests on one day gets several tasks, and the same rows as before."""
    tests = read_input(spark, small_dir, "tests")
    busy = F.col("test_id") % 2 == 0
    tests = tests.withColumn("vehicle_id", F.when(busy, 7).otherwise(F.col("vehicle_id")))
    tests = tests.withColumn("test_date", F.when(busy, F.lit("2023-05-05").cast("date")).otherwise(F.col("test_date")))
    folder = new_run_dir(spark, "t-busy")
    tests.write.parquet(f"{folder}/tests.parquet")
    queries = [
        histories.mileage_between_tests, histories.odometer_rollback, histories.test_episodes,
        histories.retest_after_failure_asof, histories.retest_chain_resolution, histories.area_retest_rate,
    ]
    whole = [Counter(map(tuple, q(spark, folder).collect())) for q in queries]
    monkeypatch.setattr(histories, "DAY_ROWS", 400)
    sizes = histories.by_vehicle_day(spark.read.parquet(f"{folder}/tests.parquet")).groupBy("vehicle_id", "test_date", "piece").count()
    assert sizes.filter("vehicle_id = 7").count() > 5 and sizes.agg(F.max("count")).first()[0] <= 440
    assert [Counter(map(tuple, q(spark, folder).collect())) for q in queries] == whole


def test_more_tests_are_placed_on_more_tasks(spark, small_dir, monkeypatch):
    tests = read_input(spark, small_dir, "tests")
    monkeypatch.setattr(distribute, "TASK_ROWS", 100)
    assert histories.by_vehicle_day(tests).rdd.getNumPartitions() == -(-tests.count() // 100)


def test_a_prefix_is_combined_in_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    """Neither the window over days nor the join back to the rows falls back to the session's number of partitions."""
    df = _frame(spark)
    monkeypatch.setattr(distribute, "TASK_ROWS", 30)
    tasks = -(-df.count() // 30)
    assert tasks > 8
    placed = distribute.distribute(df, tasks, ["k", "d"])
    plan = plan_text(previous_row(placed, "k", ["d", "id"], ["x"]))
    counts = set(re.findall(r"hashpartitioning\([^\n]*, (\d+)\)", plan))
    assert counts == {str(tasks)}


def test_null_keys_keep_their_prefixes(spark):
    rows = [(None, None, 1), (None, None, 2), (None, datetime.date(2023, 1, 1), 3), (1, None, 4), (1, None, 5)]
    df = spark.createDataFrame(rows, "k bigint, d date, id bigint")
    got = previous_row(df, "k", ["d", "id"], []).select("id", "prev.id")
    assert sorted(map(tuple, got.collect())) == [(1, None), (2, 1), (3, 2), (4, None), (5, 4)]
