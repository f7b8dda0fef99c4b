"""Jobs that keep a stored warehouse: its daily refresh, backups, subsets and deletions.

Each changes several tables together: all of them get their new contents, or none does.
The queries work on a database of their own, filled with the given tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import WAREHOUSE_TABLES, manifest, new_database, new_run_dir, read_input
from kerbside.functions import feed as rules
from kerbside.operators.distribute import distribute, tasks_for
from kerbside.plans import feed, register
from kerbside.plans.flagship import passes_by_colour_of
from kerbside.warehouse import backup, reports, tables


def _loaded(spark: SparkSession, data_dir: str, names) -> str:
    database = new_database(spark, "upkeep")
    reports.load_tables(spark, manifest(data_dir, names), database)
    return database


def changes_by_key(before: DataFrame, after: DataFrame, key: str, name: str) -> DataFrame:
    """One row of counts: how the rows of table ``name`` changed, matched by ``key``.

    Rows of ``before`` that repeat a key must be copies. Each row travels as its key and a
    64-bit digest of its values, however wide the tables are: a key changed if its digests differ.
    """
    columns = after.columns
    both = before.select(*columns, F.lit(1).alias("_old")).union(after.select(*columns, F.lit(0).alias("_old")))
    # The hash passes over nulls, so which values are null is hashed too.
    digest = F.xxhash64(*columns, *(F.isnull(c) for c in columns))
    rows = both.select(key, digest.alias("digest"), F.col("_old").alias("old"))
    keys = distribute(rows, tasks_for(rows), [key]).groupBy(key).agg(
        F.sum("old").alias("old"), F.sum(1 - F.col("old")).alias("new"), F.min("digest").alias("least"), F.max("digest").alias("most")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    in_both = (F.col("old") > 0) & (F.col("new") > 0)
    return keys.agg(
        F.lit(name).alias("table_name"),
        total("old").alias("rows_before"),
        total(F.greatest(F.col("old") - 1, F.lit(0))).alias("n_repeats"),
        F.count_if(F.col("old") == 0).alias("n_added"),
        F.count_if(F.col("new") == 0).alias("n_removed"),
        F.count_if(in_both & (F.col("least") != F.col("most"))).alias("n_changed"),
        total("new").alias("rows_after"),
    )


def refresh(spark: SparkSession, database: str, updates: DataFrame, delivered: DataFrame) -> DataFrame:
    """Bring ``vehicles``, ``tests`` and the tables made from them up to date; report the changes.

    Applies the change feed to the register, merges valid ``delivered`` lines into the
    tests, counts passes per colour and stores rejected lines, then publishes all four
    tables. The passes are counted from the stored new tables, so nothing is done twice.
    """
    old = {name: spark.table(f"{database}.{name}") for name in ("vehicles", "tests")}
    valid, rejected = feed.ingest(delivered)
    with tables.publication(spark, database) as stage:
        vehicles = stage("vehicles", register.apply_updates(old["vehicles"], updates))
        tests = stage("tests", feed.upsert(old["tests"], valid))
        stage("passes_by_colour", passes_by_colour_of(vehicles, tests))
        stage("rejected_lines", rejected)
        found = changes_by_key(old["vehicles"], vehicles, "vehicle_id", "vehicles").union(
            changes_by_key(old["tests"], tests, "test_id", "tests")
        )
        # Two rows, taken before the old tables go.
        report = spark.createDataFrame(found.collect(), found.schema)
    return report


DAILY_WAREHOUSE_REFRESH_SQL = f"""
WITH new_vehicles AS ({register.APPLY_VEHICLE_UPDATES_SQL}),
old_vehicles AS (SELECT DISTINCT * FROM vehicles),
new_tests AS ({feed.UPSERT_TESTS_FROM_FEED_SQL}),
old_tests AS (SELECT DISTINCT * FROM tests)
""" + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM old_{table}) AS n_repeats,
       (SELECT count(*) FROM new_{table} WHERE {key} NOT IN (SELECT {key} FROM old_{table})) AS n_added,
       (SELECT count(*) FROM old_{table} WHERE {key} NOT IN (SELECT {key} FROM new_{table})) AS n_removed,
       (SELECT count(*) FROM new_{table} n JOIN old_{table} o ON n.{key} = o.{key}
        WHERE {" OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in columns)}) AS n_changed,
       (SELECT count(*) FROM new_{table}) AS rows_after"""
    for table, key, columns in (("vehicles", "vehicle_id", register.ATTRIBUTES), ("tests", "test_id", feed.COMPARED))
)


def daily_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    database = _loaded(spark, data_dir, ("vehicles", "tests"))
    return refresh(spark, database, read_input(spark, data_dir, "vehicle_updates"), read_input(spark, data_dir, "test_feed"))


WAREHOUSE_BACKUP_RESTORE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*)::INTEGER FROM (DESCRIBE {t})) AS column_count, count(*) AS row_count FROM {t}"
    for t in WAREHOUSE_TABLES
)


def warehouse_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up a loaded warehouse, then restore it into an empty database."""
    folder = new_run_dir(spark, "backup")
    backup.back_up(spark, _loaded(spark, data_dir, WAREHOUSE_TABLES), folder)
    return backup.restore(spark, folder, new_database(spark, "restored"))


def chosen(key: Column, fraction: float, seed: int) -> Column:
    """True for about ``fraction`` of all keys, the same ones in every table and every run."""
    return F.xxhash64(F.lit(seed), key) < F.lit(min(int((fraction - 0.5) * 2**64), 2**63 - 1))


def subset(
    spark: SparkSession, frames: dict[str, DataFrame], key: str, database: str, fraction: float = 0.01, seed: int = 1
) -> dict[str, DataFrame]:
    """Store all rows of a random ``fraction`` of the keys, for every table of ``frames``.

    A key is chosen by a hash of itself, so each table is filtered while it is read,
    without a join, and the subsets join with each other as the whole tables do.
    """
    parts = {name: df.filter(chosen(F.col(key), fraction, seed)) for name, df in frames.items()}
    tables.publish_tables(spark, database, parts)
    return {name: spark.table(f"{database}.{name}") for name in frames}


# Column of the report that counts the rows of each table.
SUBSET_COUNTS = {"vehicles": "n_register_rows", "tests": "n_tests", "vehicle_updates": "n_updates"}


def development_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hundredth of all vehicles with all their rows, and how many each has in each table."""
    frames = {name: read_input(spark, data_dir, name) for name in SUBSET_COUNTS}
    stored = subset(spark, frames, "vehicle_id", new_database(spark, "development"))
    marked = [df.select("vehicle_id", F.lit(name).alias("table")) for name, df in stored.items()]
    return reduce(DataFrame.union, marked).groupBy("vehicle_id").agg(
        *(F.count_if(F.col("table") == name).alias(column) for name, column in SUBSET_COUNTS.items())
    )


def purge(spark: SparkSession, database: str) -> DataFrame:
    """Remove vehicles deleted from the register from the four stored tables that name them.

    A vehicle goes if its latest event is a deletion. Lines of ``test_feed`` go if their
    vehicle field names it, valid or not. Returns rows before, purged and after by table.
    """
    stored = {name: spark.table(f"{database}.{name}") for name in ("vehicles", "tests", "vehicle_updates", "test_feed")}
    gone = register.winning_events(stored["vehicle_updates"]).filter(F.col("w.prio") == register.CHANGE_PRIORITY["D"])
    gone = gone.select(F.col("vehicle_id").alias("gone_id"))
    report = []
    with tables.publication(spark, database) as stage:
        for name, df in stored.items():
            rows = df
            if name == "test_feed":
                rows = rules.parse(df.withColumn("text", rules.strip_carriage_return(F.col("line"))))
            kept = stage(name, rows.join(gone, F.col("vehicle_id") == F.col("gone_id"), "left_anti").select(*df.columns))
            before, after = df.count(), kept.count()
            report.append((name, before, before - after, after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_purged bigint, rows_after bigint")


PURGE_DELETED_VEHICLES_SQL = rules.FEED_RULES_SQL.replace("WHERE NOT skipped", "") + f""",
gone AS (SELECT vehicle_id FROM ({register.winning_event_sql()}) WHERE change_type = 'D'),
counts AS (
""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n, count(*) FILTER (WHERE vehicle_id IN (SELECT vehicle_id FROM gone)) AS purged FROM {source}"
    for t, source in (("vehicles", "vehicles"), ("tests", "tests"), ("vehicle_updates", "vehicle_updates"), ("test_feed", "typed"))
) + ") SELECT table_name, n AS rows_before, purged AS rows_purged, n - purged AS rows_after FROM counts"


def purge_deleted_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return purge(spark, _loaded(spark, data_dir, ("vehicles", "tests", "vehicle_updates", "test_feed")))
