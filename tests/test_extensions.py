"""User-defined source, sink and operators, and the placement of rows on partitions."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside.config import read_input, table_path
from kerbside.plans import warehouse_jobs
from kerbside.sources import feed_source
from kerbside.sources.feed_source import read_feed_files
from kerbside.warehouse import custom_sink


def test_custom_source_one_partition_per_file(spark, small_dir):
    raw = read_input(spark, small_dir, "test_feed")
    names = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    df = read_feed_files(spark, table_path(small_dir, "test_feed"), names + ["no_such_file.csv"])
    assert df.rdd.getNumPartitions() == len(names) + 1
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, raw.collect()))
    per_partition = df.withColumn("p", F.spark_partition_id()).groupBy("p").agg(F.count_distinct("file_name")).collect()
    assert all(r[1] == 1 for r in per_partition)
    only = read_feed_files(spark, table_path(small_dir, "test_feed"), [names[0]])
    assert only.count() == raw.filter(F.col("file_name") == names[0]).count()


def test_source_opens_only_the_row_groups_of_a_file(spark, tmp_path):
    lines = [(f"f{i}.csv", j, f"{i},{j}") for i in range(5) for j in range(4)]
    table = pa.table(dict(zip(("file_name", "line_no", "line"), map(list, zip(*lines)))))
    for name, part in (("a", table.slice(0, 10)), ("b", table.slice(10))):
        pq.write_table(part, tmp_path / f"{name}.parquet", row_group_size=4)
    reader = feed_source.FeedReader({"path": str(tmp_path), "files": '["f2.csv", "f4.csv", "none.csv"]'})
    groups = {p.file_name: {Path(f).stem: g for f, g in p.row_groups.items()} for p in reader.partitions()}
    assert groups == {"f2.csv": {"a": [2], "b": [0]}, "f4.csv": {"b": [1, 2]}, "none.csv": {}}
    df = read_feed_files(spark, str(tmp_path))
    for chosen, n in (("file_name = 'f2.csv'", 1), ("file_name in ('f1.csv', 'f3.csv', 'x')", 2), ("file_name = 'x'", 1)):
        one = df.filter(chosen).filter("line_no > 1")
        assert one.rdd.getNumPartitions() == n
        assert sorted(map(tuple, one.collect())) == [r for r in lines if r[1] > 1 and f"'{r[0]}'" in chosen]


def test_sink_commits_all_or_nothing(spark, small_dir):
    target = tempfile.mkdtemp(prefix="sink-", dir="/tmp")
    tests = read_input(spark, small_dir, "tests")
    schema = warehouse_jobs.TESTS_SCHEMA
    with pytest.raises(Exception):
        custom_sink.write_atomic(tests.repartition(4), target, fail_task="2")
    assert custom_sink.read_committed(spark, target, schema).count() == 0
    custom_sink.write_atomic(tests.repartition(4), target)
    back = custom_sink.read_committed(spark, target, schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, tests.collect()))
    custom_sink.write_atomic(tests.limit(0), target)
    custom_sink.write_atomic(tests.limit(3), target)
    assert custom_sink.read_committed(spark, target, schema).count() == tests.count() + 3


def test_routing_puts_each_bucket_on_its_partition(spark, small_dir):
    routed = warehouse_jobs.routed_tests(read_input(spark, small_dir, "tests"))
    assert routed.rdd.getNumPartitions() == 9
    check = routed.select("bucket", F.spark_partition_id().alias("p")).distinct().collect()
    assert all(r.bucket == r.p for r in check)
    fails = read_input(spark, small_dir, "tests").filter("test_result = 'F'").count()
    assert routed.filter("bucket = 8").count() == fails


def test_even_split_and_buckets(spark, mid_dir):
    total = read_input(spark, mid_dir, "tests").count()
    split = warehouse_jobs.tests_even_split(spark, mid_dir).collect()
    assert len(split) == 8 and sum(r.n_rows for r in split) == total
    assert all(abs(r.n_rows - total / 8) <= 0.1 * total / 8 for r in split)
    buckets = warehouse_jobs.tests_bucketed_by_vehicle(spark, mid_dir)
    assert buckets.agg(F.max("n_files")).collect()[0][0] == 1
    assert buckets.agg(F.sum("n_tests")).collect()[0][0] == total


def test_readers_see_only_listed_pieces(spark, tmp_path):
    writer = custom_sink.ListedWriter({"path": str(tmp_path), "job_id": "j1"}, overwrite=False)
    first, again = (writer.write(iter([pa.record_batch({"x": [1, 2]})])) for _ in range(2))  # a repeated attempt
    before = {p: p.stat().st_ino for p in tmp_path.rglob("*.parquet")}
    assert custom_sink.read_committed(spark, str(tmp_path), "x long").count() == 0
    writer.commit([again, custom_sink.PieceWritten("", 0)])
    assert {p: p.stat().st_ino for p in tmp_path.rglob("*.parquet")} == before and len(before) == 2
    assert custom_sink.read_committed(spark, str(tmp_path), "x long").count() == 2
    (tmp_path / "lists" / "j2.txt").write_text(first.piece)  # a list cut off before its end
    assert custom_sink.read_committed(spark, str(tmp_path), "x long").count() == 2
