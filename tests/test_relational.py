"""Edge cases of the relational building blocks, on small frames with nulls and ties."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.config import new_database
from kerbside.operators import distribute
from kerbside.operators.aggregates import distinct_rows, large_groups
from kerbside.operators.joins import hot_keys, in_values, join, salted_join
from kerbside.plans import test_reports, vehicle_tests
from kerbside.warehouse import tables
from helpers import plan_text


def test_in_values_never_matches_null(spark):
    df = spark.createDataFrame([("A", "x"), ("A", None), (None, "x"), ("B", "y")], "make string, model string")
    got = df.filter(in_values([F.col("make"), F.col("model")], [("A", "x"), ("A", None), ("B", "y")]))
    assert sorted(map(tuple, got.collect())) == [("A", "x"), ("B", "y")]


def test_bag_difference_matches_multiset_difference(spark, small_dir):
    from kerbside.config import read_input

    rows = {r.test_id: r.asDict() for r in read_input(spark, small_dir, "tests").collect()}.values()
    a = Counter(r["vehicle_id"] for r in rows if r["test_result"] == "F")
    b = Counter(r["vehicle_id"] for r in rows if r["test_result"] in ("P", "PRS"))
    got = {r.vehicle_id: r.n_unmatched for r in vehicle_tests.unmatched_failures(spark, small_dir).collect()}
    assert got == dict(a - b)


def test_set_and_bag_operations(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    b = spark.createDataFrame([(1,), (None,), (3,)], "k bigint")
    assert sorted(r.k or 0 for r in a.intersect(b).collect()) == [0, 1]
    assert sorted(r.k or 0 for r in a.intersectAll(b).collect()) == [0, 1]
    assert sorted(r.k or 0 for r in a.subtract(b).collect()) == [2]
    assert sorted(r.k or 0 for r in a.exceptAll(b).collect()) == [1, 2]
    assert a.union(b).count() == 7 and a.union(b).distinct().count() == 4


def test_grouping_levels_and_empty_input(spark):
    df = spark.createDataFrame([("NT", "P"), ("NT", None), ("RT", "P")], "test_type string, test_result string")
    got = df.cube("test_type", "test_result").agg(F.grouping_id().alias("g"), F.count(F.lit(1)).alias("n"))
    rows = {(r.test_type, r.test_result, r.g): r.n for r in got.collect()}
    assert rows[("NT", None, 0)] == 1  # a real null value, grouped
    assert rows[("NT", None, 1)] == 2  # the subtotal of NT
    assert rows[(None, None, 3)] == 3
    empty = df.limit(0).cube("test_type", "test_result").agg(F.count(F.lit(1)))
    assert empty.count() == 0


def test_page_numbers_rows_in_order(spark):
    rows = [(i, 10 if i % 3 else None) for i in range(1, 31)]
    df = spark.createDataFrame(rows, "test_id bigint, test_mileage int")
    order = [F.col("test_mileage").desc_nulls_last(), F.col("test_id").asc()]
    got = test_reports.page(df, order, 5, 4).collect()
    full = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r.position, r.test_id) for r in got] == [(i + 6, full[i + 5][0]) for i in range(4)]


def test_strategy_join_and_salted_join_keep_rows(spark):
    big = spark.createDataFrame([(1, i) for i in range(200)] + [(2, 0), (3, 1)], "k bigint, v int")
    small = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, name string")
    want = sorted(map(tuple, big.join(small, "k", "left").collect()), key=str)
    assert sorted(map(tuple, salted_join(big, small, "k", "left", min_share=0.1, salts=8).collect()), key=str) == want
    for strategy in ("broadcast", "shuffle_hash", "sort_merge"):
        got = join(big, small, "k", "left", strategy)
        assert sorted(map(tuple, got.collect()), key=str) == want


def test_create_table_from_schema(spark):
    db = new_database(spark, "t_schema")
    schema = T.StructType([T.StructField("vehicle_id", T.LongType()), T.StructField("note", T.StringType())])
    created = tables.create_table(spark, f"{db}.notes", schema)
    assert created.count() == 0 and created.schema.simpleString() == schema.simpleString()
    tables.save_table(spark.createDataFrame([(1, "x")], schema), f"{db}.notes", mode="append")
    assert spark.table(f"{db}.notes").count() == 1


def test_broadcast_only_within_checked_size(spark):
    from helpers import plan_text

    from kerbside.operators.joins import checked_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(50).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in plan_text(big.join(checked_broadcast(small, max_rows=100), "k"))
        assert "BroadcastHashJoin" not in plan_text(big.join(checked_broadcast(small, max_rows=10), "k"))
        sliced = join(big, small, "k", "inner", "broadcast", max_broadcast_rows=10)
        assert "SortMergeJoin" not in plan_text(sliced) and "BroadcastHashJoin" in plan_text(sliced)
        assert sliced.count() == 50
        assert join(big, small, "k", "left_anti", "broadcast", max_broadcast_rows=10).count() == 950
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_anti_join_spreads_a_hot_key(spark):
    big = spark.createDataFrame([(1, i) for i in range(50)] + [(2, i) for i in range(50)] + [(3, 0), (None, 0)], "k int, x int")
    small = spark.createDataFrame([(1,), (1,), (4,)], "k int")
    got = salted_join(big, small, "k", "left_anti", min_share=0.1, salts=8)
    assert sorted(map(str, got.collect())) == sorted(map(str, big.join(small, "k", "left_anti").collect()))
    assert "_kerbside_salt" in plan_text(got)


def test_repeats_are_collapsed_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(distribute, "TASK_ROWS", 100)
    ids = spark.range(1000).withColumn("text", F.col("id").cast("string"))
    found = distinct_rows(ids.union(ids), "id")
    assert found.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, found.collect())) == [(i, str(i)) for i in range(1000)]


def test_large_groups_are_found_without_counting_every_group(spark):
    rows = [(i % 50, None) for i in range(100)] + [(7, "x")] * 30 + [(None, None)] * 20
    df = spark.createDataFrame(rows, "a int, b string")
    assert sorted(map(tuple, large_groups(df, ["a", "b"], 20).collect()), key=str) == [(7, "x", 30), (None, None, 20)]
    assert [tuple(r) for r in large_groups(df, ["a"], least_share=0.2).collect()] == [(7, 32)]
    assert large_groups(df, ["a", "b"], 1000).collect() == large_groups(df.limit(0), ["a"]).collect() == []
    assert hot_keys(df, "a", 0.2) == [7]


def test_rows_are_dealt_evenly_in_their_stored_order(spark, tmp_path):
    spark.range(0, 1000, 1, 3).write.parquet(str(tmp_path / "ids"))
    stored = spark.read.parquet(str(tmp_path / "ids"))
    place = {r.id: i for i, r in enumerate(stored.collect())}
    parts = distribute.deal(stored, 8).rdd.glom().collect()
    # Each of the three files adds at most one row of difference.
    assert len(parts) == 8 and max(map(len, parts)) - min(map(len, parts)) <= 3
    assert sorted(r.id for p in parts for r in p) == list(range(1000))
    # Each stored file's rows are still in order.
    assert all(sum(place[a.id] > place[b.id] for a, b in zip(p, p[1:])) <= 2 for p in parts)


def test_pass_rates_are_counted_in_as_many_tasks_as_the_tests_need(spark, small_dir, monkeypatch):
    """No step over tests or vehicles falls back to the session's number of partitions."""
    monkeypatch.setattr(distribute, "TASK_ROWS", 100)
    plan = plan_text(vehicle_tests.first_time_pass_rate_by_make_age(spark, small_dir))
    counts = set(re.findall(r"hashpartitioning\(vehicle_id[^\n]*, (\d+)\)", plan))
    assert counts and min(map(int, counts)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
