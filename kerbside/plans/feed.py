"""Raw delivered test files: ingestion, quarantine, profiling and merging.

The feed table holds one row per physical line of each delivered CSV file.
Valid lines become typed test rows; every other data line is quarantined with
the first rule it breaks. Headers and empty lines are neither.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.config import cut_lineage, new_database, read_input
from kerbside.functions import feed as rules
from kerbside.operators.aggregates import distinct_rows, latest_per_key
from kerbside.operators.custom import map_table
from kerbside.warehouse import tables

TEST_COLUMNS = list(rules.FEED_COLUMNS)

_VALID_COLUMNS_SQL = ", ".join(rules.VALID_COLUMNS)
_TEST_COLUMNS_SQL = ", ".join(rules.FEED_COLUMNS)

INGEST_TEST_FEED_SQL = rules.FEED_RULES_SQL + f"SELECT {_VALID_COLUMNS_SQL} FROM judged WHERE reason IS NULL"
TEST_FEED_QUARANTINE_SQL = rules.FEED_RULES_SQL + "SELECT file_name, line_no, line, reason FROM judged WHERE reason IS NOT NULL"
FEED_FILE_PROFILE_SQL = rules.FEED_RULES_SQL + """
SELECT d.file_name, count(*) AS n_lines, count(*) FILTER (WHERE d.skipped) AS n_skipped,
       count(*) FILTER (WHERE NOT d.skipped AND j.reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE NOT d.skipped AND j.reason IS NOT NULL) AS n_invalid
FROM data d LEFT JOIN judged j ON d.file_name = j.file_name AND d.line_no = j.line_no
GROUP BY d.file_name
"""
FEED_REPEATED_LINES_SQL = rules.FEED_RULES_SQL + """
SELECT file_name, line, count(*) AS n_times, list(line_no ORDER BY line_no) AS line_nos
FROM data WHERE NOT skipped GROUP BY file_name, line HAVING count(*) >= 2
"""
FEED_RESENT_CONFLICTS_SQL = rules.FEED_RULES_SQL + """,
v AS (SELECT * FROM judged WHERE reason IS NULL),
t AS (SELECT DISTINCT * FROM tests)
SELECT * FROM (
  SELECT v.test_id, v.file_name, v.line_no, list_filter([
      CASE WHEN v.vehicle_id IS DISTINCT FROM t.vehicle_id THEN 'vehicle_id' END,
      CASE WHEN v.test_date IS DISTINCT FROM t.test_date THEN 'test_date' END,
      CASE WHEN v.test_class IS DISTINCT FROM t.test_class THEN 'test_class' END,
      CASE WHEN v.test_type IS DISTINCT FROM t.test_type THEN 'test_type' END,
      CASE WHEN v.test_result IS DISTINCT FROM t.test_result THEN 'test_result' END,
      CASE WHEN v.test_mileage IS DISTINCT FROM t.test_mileage THEN 'test_mileage' END,
      CASE WHEN v.postcode_area IS DISTINCT FROM t.postcode_area THEN 'postcode_area' END],
      lambda x: x IS NOT NULL) AS differing
  FROM v JOIN t ON v.test_id = t.test_id)
WHERE len(differing) > 0
"""
UPSERT_TESTS_FROM_FEED_SQL = rules.FEED_RULES_SQL + f""",
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY file_name DESC, line_no DESC) AS rn
                     FROM judged WHERE reason IS NULL) WHERE rn = 1)
SELECT {_TEST_COLUMNS_SQL} FROM w
UNION ALL
SELECT DISTINCT {_TEST_COLUMNS_SQL} FROM tests WHERE test_id NOT IN (SELECT test_id FROM w)
"""
APPEND_FEED_FILES_SQL = rules.FEED_RULES_SQL + f"""
SELECT {_TEST_COLUMNS_SQL} FROM tests
UNION ALL
SELECT {_TEST_COLUMNS_SQL} FROM judged WHERE reason IS NULL
"""


def ingest(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, rejected lines with reasons) of a feed frame."""
    classified = rules.classify(feed)
    return rules.valid_rows(classified), rules.rejected_rows(classified)


def ingest_test_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed; store valid rows and the quarantine as tables; return the valid rows.

    The lines are classified once and kept (memory, spilling to disk) for the
    two writes; the answer is read back from the stored table.
    """
    classified = rules.classify(read_input(spark, data_dir, "test_feed")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        db = new_database(spark, "ingest")
        tables.save_table(rules.valid_rows(classified), f"{db}.feed_tests")
        tables.save_table(rules.rejected_rows(classified), f"{db}.feed_quarantine")
    finally:
        classified.unpersist()
    return spark.table(f"{db}.feed_tests")


def test_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(read_input(spark, data_dir, "test_feed"))[1]


def _count_kinds(batches):
    """Per Arrow batch, count each file's lines by kind (a partial aggregate)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        grouped = pa.Table.from_batches([batch]).group_by(["file_name", "kind"]).aggregate([([], "count_all")])
        grouped = grouped.combine_chunks()
        files = grouped.column("file_name").chunk(0)
        kinds = grouped.column("kind").chunk(0)
        counts = grouped.column("count_all").chunk(0).cast(pa.int64())
        zero = pa.scalar(0, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                files,
                counts,
                pa.compute.if_else(pa.compute.equal(kinds, "skip"), counts, zero),
                pa.compute.if_else(pa.compute.equal(kinds, "valid"), counts, zero),
                pa.compute.if_else(pa.compute.equal(kinds, "invalid"), counts, zero),
            ],
            names=["file_name", "n_lines", "n_skipped", "n_valid", "n_invalid"],
        )


PROFILE_SCHEMA = "file_name string, n_lines bigint, n_skipped bigint, n_valid bigint, n_invalid bigint"


def feed_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per file by outcome, counted by a user-defined Arrow operator.

    The operator pre-counts each batch it sees, so no file is gathered whole;
    Spark then sums the partial counts per file.
    """
    classified = rules.classify(read_input(spark, data_dir, "test_feed")).select("file_name", "kind")
    partial = map_table(classified, _count_kinds, PROFILE_SCHEMA)
    return partial.groupBy("file_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_lines", "n_skipped", "n_valid", "n_invalid")]
    )


def repeated_lines(feed: DataFrame) -> DataFrame:
    """Data lines whose exact text occurs at least twice in one file."""
    text = rules.strip_carriage_return(F.col("line"))
    headers = feed.filter(F.col("line_no") == 1).select(
        F.col("file_name").alias("_f"), rules.strip_carriage_return(F.col("line")).alias("_header")
    )
    data = (
        feed.join(headers, feed["file_name"] == F.col("_f"), "left")
        .filter((F.col("line_no") != 1) & (text != "") & ~F.coalesce(text == F.col("_header"), F.lit(False)))
    )
    return (
        data.groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("n_times"), F.array_sort(F.collect_list("line_no")).alias("line_nos"))
        .filter(F.col("n_times") >= 2)
    )


def feed_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_lines(read_input(spark, data_dir, "test_feed"))


COMPARED = ["vehicle_id", "test_date", "test_class", "test_type", "test_result", "test_mileage", "postcode_area"]


def resent_conflicts(valid: DataFrame, tests: DataFrame) -> DataFrame:
    """Valid feed rows re-sending a stored test with other values, and which columns differ."""
    stored = distinct_rows(tests, "test_id").select("test_id", *[F.col(c).alias(f"_s_{c}") for c in COMPARED])
    joined = valid.join(stored, "test_id", "inner")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in COMPARED])
    )
    return joined.select("test_id", "file_name", "line_no", differing.alias("differing")).filter(
        F.size("differing") > 0
    )


def feed_resent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = ingest(read_input(spark, data_dir, "test_feed"))
    return resent_conflicts(valid, read_input(spark, data_dir, "tests"))


def upsert(tests: DataFrame, valid: DataFrame) -> DataFrame:
    """Tests merged with feed rows by test_id; the greatest (file_name, line_no) wins."""
    winners = latest_per_key(valid, "test_id", ["file_name", "line_no"], TEST_COLUMNS[1:]).select(*TEST_COLUMNS)
    kept = distinct_rows(tests, "test_id").join(winners.select("test_id"), "test_id", "left_anti")
    return kept.select(*TEST_COLUMNS).unionByName(winners)


def upsert_tests_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid feed into a stored copy of tests and return the stored result."""
    db = new_database(spark, "upsert")
    target = f"{db}.tests"
    tables.save_table(read_input(spark, data_dir, "tests"), target)
    valid, _ = ingest(read_input(spark, data_dir, "test_feed"))
    tables.replace_table(spark, upsert(spark.table(target), valid), target)
    return spark.table(target)


FEED_FILE_COLUMN = "feed_file"
STARTING_ROWS = "(starting rows)"


def appended_files_table(target: str) -> str:
    """Name of the table that lists the feed files already appended to ``target``."""
    return f"{target}_appended_files"


def append_files(spark: SparkSession, target: str, feed: DataFrame, files: DataFrame) -> DataFrame:
    """Append the valid tests of the feed files in ``files.file_name`` to ``target`` exactly once.

    A stored list of appended files, matched by joins, tells which are new. ``target`` is
    partitioned by ``feed_file`` (``STARTING_ROWS`` for rows that did not come from the
    feed), and each new file overwrites its own partition before it is listed. A run
    stopped in between repeats that file, and nothing is doubled.
    """
    appended = appended_files_table(target)
    names = files.select("file_name").distinct().join(spark.table(appended), "file_name", "left_anti")
    new = cut_lineage(spark, names)
    valid, _ = ingest(feed.join(new, "file_name", "left_semi"))
    rows = valid.withColumn(FEED_FILE_COLUMN, F.col("file_name")).select(*spark.table(target).columns)
    with tables.session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.mode("overwrite").insertInto(target)
    new.write.mode("append").insertInto(appended)
    return spark.table(target).select(*TEST_COLUMNS)


def stored_tests_for_append(spark: SparkSession, tests: DataFrame, target: str) -> None:
    """Create the appendable tests table from a starting copy of tests."""
    tests.select(*TEST_COLUMNS).withColumn(FEED_FILE_COLUMN, F.lit(STARTING_ROWS)).write.format("parquet").partitionBy(
        FEED_FILE_COLUMN
    ).saveAsTable(target)
    tables.create_table(spark, appended_files_table(target), T.StructType().add("file_name", "string"))


def append_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append some feed files to a stored copy of tests, then all of them, each named twice."""
    db = new_database(spark, "append")
    target = f"{db}.tests"
    stored_tests_for_append(spark, read_input(spark, data_dir, "tests"), target)
    feed = read_input(spark, data_dir, "test_feed")
    files = feed.select("file_name").distinct()
    append_files(spark, target, feed, files.filter(F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0))
    return append_files(spark, target, feed, files.unionAll(files))
