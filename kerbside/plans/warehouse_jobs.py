"""Warehouse jobs: load, inspect, create, update, drop, and lay out stored tables.

Each job works in a database of its own, made for the run, so runs never
disturb each other or tables they did not create.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import WAREHOUSE_TABLES, manifest, new_database, new_run_dir, read_input, table_path
from kerbside.functions import dates
from kerbside.functions.text import clean_code
from kerbside.operators.distribute import deal, distribute, route, tasks_for
from kerbside.sources.declared import VEHICLES_DECLARED, conform
from kerbside.sources.catalog import read_table
from kerbside.sources.feed_source import read_feed_files
from kerbside.warehouse import custom_sink, reports, tables

TESTS_SCHEMA = (
    "test_id bigint, vehicle_id bigint, test_date date, test_class int, test_type string, "
    "test_result string, test_mileage int, postcode_area string"
)


# Row counts of the five warehouse tables, as DuckDB SQL.
WAREHOUSE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in WAREHOUSE_TABLES
)
PARQUET_CHECK_SQL = " UNION ALL ".join(f"SELECT '{t}' AS name, count(*) AS row_count FROM {t}" for t in WAREHOUSE_TABLES)
STORED_TESTS_SQL = "SELECT * FROM tests"
FEED_LINES_SQL = "SELECT file_name, line_no, line FROM test_feed"
DECLARED_VEHICLES_SQL = "SELECT * FROM vehicles WHERE vehicle_id IS NOT NULL AND cylinder_capacity IS NOT NULL"


TESTS_BUCKETED_BY_VEHICLE_SQL = "SELECT vehicle_id, count(*) AS n_tests, 1 AS n_files FROM tests GROUP BY vehicle_id"

DROP_TABLES_SQL = "SELECT * FROM (VALUES ('vehicles', true), ('tests', true), ('no_such_table', false)) t(table_name, existed)"

# Column types of the tests table as stored, in order.
TESTS_COLUMN_TYPES = [
    ("test_id", "bigint"), ("vehicle_id", "bigint"), ("test_date", "date"), ("test_class", "int"),
    ("test_type", "string"), ("test_result", "string"), ("test_mileage", "int"), ("postcode_area", "string"),
]

TABLE_REPORT_SQL = "SELECT c.*, (SELECT count(*) FROM tests) AS row_count FROM (VALUES " + ", ".join(
    f"({i + 1}, '{name}', '{kind}', true)" for i, (name, kind) in enumerate(TESTS_COLUMN_TYPES)
) + ") c(position, column_name, data_type, nullable)"

WAREHOUSE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM information_schema.columns "
    f"WHERE table_name = '{t}')::INTEGER AS column_count, count(*) AS row_count, NULL AS error FROM {t}"
    for t in WAREHOUSE_TABLES
)


def null_profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """DuckDB SQL of ``null_profile`` for a table with the given (name, type) columns."""
    parts = []
    for name, kind in columns:
        text = kind == "string"
        empty = f"count(*) FILTER (WHERE {name} = '')" if text else "NULL::BIGINT"
        padded = (f"count(*) FILTER (WHERE {name} <> '' AND ({name} LIKE ' %' OR {name} LIKE '% '))"
                  if text else "NULL::BIGINT")
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, "
            f"count(*) - count({name}) AS n_null, (count(*) - count({name}))::DOUBLE / count(*) AS null_fraction, "
            f"{empty} AS n_empty, {padded} AS n_padded FROM {table}"
        )
    return " UNION ALL ".join(parts)


# Columns of the five warehouse tables, as delivered.
WAREHOUSE_COLUMNS = {
    "vehicles": [("vehicle_id", "bigint"), ("make", "string"), ("model", "string"), ("colour", "string"),
                 ("fuel_type", "string"), ("cylinder_capacity", "int"), ("first_use_date", "string")],
    "tests": TESTS_COLUMN_TYPES,
    "vehicle_updates": [("vehicle_id", "bigint"), ("change_type", "string"), ("changed_at", "timestamp_ntz"),
                        ("make", "string"), ("model", "string"), ("colour", "string"), ("fuel_type", "string"),
                        ("cylinder_capacity", "int"), ("first_use_date", "string")],
    "test_feed": [("file_name", "string"), ("line_no", "bigint"), ("line", "string")],
    "staff": [("employee_id", "bigint"), ("full_name", "string"), ("department", "string"),
              ("job_title", "string"), ("salary", "int"), ("hire_date", "date"), ("manager_id", "bigint"),
              ("email", "string")],
}

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(null_profile_sql(t, cols) for t, cols in WAREHOUSE_COLUMNS.items())


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five warehouse tables into a new database and report stored row counts."""
    db = new_database(spark, "warehouse")
    return reports.load_tables(spark, manifest(data_dir), db)


def _loaded(spark: SparkSession, data_dir: str, names=WAREHOUSE_TABLES) -> str:
    db = new_database(spark, "warehouse")
    reports.load_tables(spark, manifest(data_dir, names), db)
    return db


def table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    db = _loaded(spark, data_dir, ("tests",))
    return reports.table_report(spark, f"{db}.tests")


def warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.warehouse_report(spark, _loaded(spark, data_dir))


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog listing narrowed to a freshly loaded warehouse database."""
    return reports.inventory(spark, database=_loaded(spark, data_dir))


def parquet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.check_files(spark, manifest(data_dir))


COLUMN_NULL_PROFILE_TABLES = WAREHOUSE_TABLES


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [reports.null_profile(read_input(spark, data_dir, n), n) for n in COLUMN_NULL_PROFILE_TABLES]
    return reduce(DataFrame.unionByName, frames)


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop stored vehicles and tests plus a name that does not exist."""
    db = _loaded(spark, data_dir, ("vehicles", "tests"))
    return tables.drop_tables(spark, db, ["Vehicles", "tests", "no_such_table"])


CREATE_TABLE_FROM_QUERY_SQL = """
SELECT vehicle_id, count(*) AS n_tests, max(test_date) AS last_test_date FROM tests GROUP BY vehicle_id
"""


def create_table_from_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tests = read_input(spark, data_dir, "tests")
    query = tests.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_tests"), F.max("test_date").alias("last_test_date")
    )
    db = new_database(spark, "created")
    return tables.create_table_as(spark, f"{db}.vehicle_test_counts", query)


NORMALIZE_COLOUR_UPDATE_SQL = """
SELECT vehicle_id, make, model,
       CASE WHEN colour IS NOT NULL THEN upper(trim(colour)) END AS colour,
       fuel_type, cylinder_capacity, first_use_date
FROM vehicles
"""


def normalize_colour_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean colour in place on a stored copy of the register."""
    db = new_database(spark, "update")
    target = f"{db}.vehicles"
    tables.save_table(read_input(spark, data_dir, "vehicles"), target)
    clean = clean_code(F.col("colour"))
    return tables.update_table(
        spark, target, {"colour": clean}, F.col("colour").isNotNull() & (F.col("colour") != clean)
    )


def qualified_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tests read by catalog.database.table."""
    db = _loaded(spark, data_dir, ("tests",))
    return read_table(spark, "TESTS", database=db.upper())


WRITE_TESTS_BY_MONTH_SQL = "SELECT *, strftime(test_date, '%Y-%m') AS test_month FROM tests"


def write_tests_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store tests partitioned by month; writing again replaces the table.

    Writing sorts a task's rows by month, so tests are first cut into ranges of dates of
    bounded size. A month then has a few files, not one from every task.
    """
    db = new_database(spark, "monthly")
    target = f"{db}.tests_by_month"
    tests = read_input(spark, data_dir, "tests")
    ranges = tests.repartitionByRange(tasks_for(tests), "test_date", "test_id")
    rows = ranges.withColumn("test_month", dates.month_label(F.col("test_date")))
    tables.replace_table(spark, rows, target, partition_by=["test_month"])
    return spark.table(target)


def tests_even_split(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    """Write tests as exactly ``files`` Parquet files, round robin, and count rows per file."""
    path = new_run_dir(spark, "even")
    deal(read_input(spark, data_dir, "tests"), files).write.parquet(path)
    back = spark.read.parquet(path).select(F.col("_metadata.file_name").alias("f"))
    per_file = back.groupBy("f").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_file.select(
        (F.dense_rank().over(_by("f")) - 1).cast("int").alias("file_index"), "n_rows"
    )


def _by(col: str):
    from pyspark.sql import Window

    return Window.orderBy(col)


def tests_bucketed_by_vehicle(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Write tests into at most ``buckets`` files keyed by vehicle; report files per vehicle."""
    path = new_run_dir(spark, "bucketed")
    distribute(read_input(spark, data_dir, "tests"), buckets, ["vehicle_id"]).write.parquet(path)
    back = spark.read.parquet(path).select("vehicle_id", F.col("_metadata.file_name").alias("f"))
    return back.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_tests"), F.count_distinct("f").cast("int").alias("n_files")
    )


ROUTE_BUCKETS = 8
FAILED_BUCKET = 8

TESTS_ROUTED_BY_AREA_SQL = """
WITH b AS (
  SELECT test_result,
         CASE WHEN postcode_area IS NULL OR upper(trim(postcode_area)) = '' THEN 0
              ELSE unicode(upper(trim(postcode_area))) % 8 END AS first_bucket
  FROM tests)
SELECT bucket, count(*) AS n_rows FROM (
  SELECT first_bucket AS bucket FROM b UNION ALL SELECT 8 FROM b WHERE test_result = 'F')
GROUP BY bucket
"""


def area_bucket(area) -> F.Column:
    key = clean_code(area)
    code_point = F.ascii(key)
    return F.when(key.isNull() | (key == ""), F.lit(0)).otherwise(F.pmod(code_point, F.lit(ROUTE_BUCKETS)))


def routed_tests(tests: DataFrame) -> DataFrame:
    """Tests placed on partition = bucket; failed tests also on the extra bucket."""
    first = area_bucket(F.col("postcode_area"))
    buckets = F.when(F.col("test_result") == "F", F.array(first, F.lit(FAILED_BUCKET))).otherwise(F.array(first))
    return route(tests, ROUTE_BUCKETS + 1, buckets)


def tests_routed_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = routed_tests(read_input(spark, data_dir, "tests"))
    return routed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_rows"))


def declared_schema_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register under its declared schema; rows that break it are stored as a quarantine table."""
    good, rejected = conform(read_input(spark, data_dir, "vehicles"), VEHICLES_DECLARED)
    tables.save_table(rejected, f"{new_database(spark, 'declared')}.vehicles_quarantine")
    return good


def feed_custom_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_files(spark, table_path(data_dir, "test_feed"))


def custom_sink_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tests through the all-or-nothing sink and read the committed rows back."""
    target = new_run_dir(spark, "sink")
    custom_sink.write_atomic(read_input(spark, data_dir, "tests"), target)
    return custom_sink.read_committed(spark, target, TESTS_SCHEMA)


def file_list_summary(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows, least and greatest test id per listed Parquet file of tests."""
    from kerbside.sources.files import read_files, summarise_files

    found = summarise_files(read_files(spark, paths), "test_id")
    # Local files are written file:///x in lists and file:/x in the metadata.
    files = [(re.sub("^file:/+", "file:/", f),) for f in spark.read.parquet(*set(paths)).inputFiles()]
    listed = spark.createDataFrame(files, "file_path string")
    # A listed file without rows still has its row.
    return listed.join(found, "file_path", "left").fillna(0, "row_count")
