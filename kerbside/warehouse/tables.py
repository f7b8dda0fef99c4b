"""Managed Parquet tables: publish, append, create, update, drop, saved queries.

A table is never emptied before its new contents exist. ``publish_tables`` first
writes the new rows of all its tables to staging tables, then marks them complete in
the database's properties, and only then points each table at its new folder, a
single catalog step. A run stopped before the mark changes nothing; one stopped
after it is finished by the next ``remove_leftovers``. Staging names carry the marker
``__kerbside_`` so they can never be confused with user tables.
"""

from __future__ import annotations

import contextlib
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import new_database

STAGING_MARK = "__kerbside_"
# Database property naming the last publication whose new tables were all complete.
_COMPLETE = "kerbside.complete"
# Property of a staging table: the folder that its table leaves.
_LEAVES = "kerbside.leaves"


def quote_name(name: str) -> str:
    """Quote a possibly qualified table name part by part."""
    parts = [p.strip("`") for p in name.split(".")]
    return ".".join(f"`{p}`" for p in parts)


def quote_column(name: str) -> str:
    """Quote a column name as a whole, dots and back quotes included."""
    return "`" + name.replace("`", "``") + "`"


def split_name(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    return (".".join(parts[:-1]) or None, parts[-1])


def table_exists(spark: SparkSession, name: str) -> bool:
    """True for a permanent table or view of that (qualified) name; temp views do not count."""
    db, table = split_name(name)
    if db is None:
        db = spark.catalog.currentDatabase()
    return spark.catalog.tableExists(f"{quote_name(db)}.{quote_name(table)}")


def save_table(df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a managed Parquet table.

    Partitions are found by their folders, not listed in the catalog, so pointing the
    table at another folder changes all of them in one step.
    """
    writer = df.write.format("parquet").mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with session_conf(df.sparkSession, "spark.sql.hive.manageFilesourcePartitions", "false"):
        writer.saveAsTable(name)


def described(spark: SparkSession, table: str) -> dict:
    """What the catalog holds about ``table`` (quoted): location, columns, properties."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


def replace_table(
    spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None
) -> None:
    """Replace table ``name`` with ``df``, keeping the old table until the new one is complete."""
    database, table = split_name(name)
    publish_tables(spark, database or spark.catalog.currentDatabase(), {table: df}, {table: partition_by or []})


def publish_tables(
    spark: SparkSession,
    database: str,
    frames: dict[str, DataFrame],
    partition_by: dict[str, list[str]] | None = None,
) -> None:
    """Replace or create the tables ``frames`` of ``database``, all or none.

    All contents are written before any table changes, so ``frames`` may read the tables
    that they replace, and a failure leaves every table as it was. A reader finds each
    table's old or new contents at any time, unless its columns change: then the table is
    missing between two renames. Queries that still read old files when they are removed
    must be run again.
    """
    with publication(spark, database) as stage:
        for table, df in frames.items():
            stage(table, df, (partition_by or {}).get(table))


@contextlib.contextmanager
def publication(spark: SparkSession, database: str):
    """Publish the tables that the block stages, all at its end, or none if it fails.

    The block's value is a function of (table, df, partition_by=None). It stores ``df`` as
    the table's new contents and returns them, so later tables can be made from them.
    """
    run, staging = uuid.uuid4().hex[:10], {}

    def stage(table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        staging[table] = f"{table}{STAGING_MARK}new_{run}"
        target = f"{quote_name(database)}.`{staging[table]}`"
        save_table(df, target, "errorifexists", partition_by)
        return spark.table(target)

    try:
        yield stage
    except Exception:
        for name in staging.values():
            spark.sql(f"DROP TABLE IF EXISTS {quote_name(database)}.`{name}` PURGE")
        raise
    publish_staged(spark, database, staging)


def publish_staged(spark: SparkSession, database: str, staging: dict[str, str]) -> None:
    """Put complete staging tables in place of their tables. If stopped, ``remove_leftovers`` ends it."""
    for name in list(staging.values())[:1]:
        run = name.rpartition("_")[2]
        spark.sql(f"ALTER DATABASE {quote_name(database)} SET DBPROPERTIES ('{_COMPLETE}' = '{run}')")
    for table, name in staging.items():
        _put_in_place(spark, quote_name(database), table, name)


def _put_in_place(spark: SparkSession, database: str, table: str, staging: str) -> None:
    target, new = f"{database}.`{table}`", f"{database}.`{staging}`"
    if not spark.catalog.tableExists(target):
        spark.sql(f"ALTER TABLE {new} RENAME TO {target}")
        return
    old, made = described(spark, target), described(spark, new)
    alike = all(old.get(k) == made.get(k) for k in ("columns", "partition_columns", "partition_provider", "type"))
    # A stopped run may have pointed the table at the new folder already, or the staging table at the old one.
    swapped = made["location"] in (old["location"], made.get("table_properties", {}).get(_LEAVES))
    if alike and not swapped:
        _set(spark, new, f"TBLPROPERTIES ('{_LEAVES}' = {_text(old['location'])})")
        _set(spark, target, f"LOCATION {_text(made['location'])}")
    elif not swapped:
        retired = f"{database}.`{staging.replace(STAGING_MARK + 'new_', STAGING_MARK + 'old_')}`"
        spark.sql(f"ALTER TABLE {target} RENAME TO {retired}")
        spark.sql(f"ALTER TABLE {new} RENAME TO {target}")
        new = retired
    _drop_staging(spark, new, target)


def _set(spark: SparkSession, table: str, what: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET {what}")


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _drop_staging(spark: SparkSession, staging: str, target: str) -> None:
    """Drop a staging table with its files; if ``target`` uses these, with the files that it left."""
    made = described(spark, staging)
    if spark.catalog.tableExists(target) and described(spark, target).get("location") == made["location"]:
        _set(spark, staging, f"LOCATION {_text(made['table_properties'][_LEAVES])}")
    spark.sql(f"DROP TABLE IF EXISTS {staging} PURGE")


def remove_leftovers(spark: SparkSession, database: str) -> list[str]:
    """End the publications that a stopped run left in ``database``; return the staging tables found.

    Staging tables of a publication that was complete are put in place; others are
    dropped. A retired copy whose table is missing gets its name back.
    """
    found = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary and STAGING_MARK in t.name)
    if not found:
        return []
    quoted = quote_name(database)
    properties = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED {quoted}").collect()}.get("Properties", "")
    for name in found:  # new tables come before old ones
        table, _, kind = name.partition(STAGING_MARK)
        target = f"{quoted}.`{table}`"
        if kind.startswith("new_") and f"({_COMPLETE},{kind[4:]})" in properties:
            _put_in_place(spark, quoted, table, name)
        elif kind.startswith("old_") and not spark.catalog.tableExists(target):
            spark.sql(f"ALTER TABLE {quoted}.`{name}` RENAME TO {target}")
        else:
            _drop_staging(spark, f"{quoted}.`{name}`", target)
    return found


def create_table(spark: SparkSession, name: str, schema) -> DataFrame:
    """Create an empty managed Parquet table from a schema; fails if the name is taken."""
    if table_exists(spark, name):
        raise ValueError(f"table {name} already exists")
    spark.catalog.createTable(name, source="parquet", schema=schema)
    return spark.table(name)


def create_table_as(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Create a new stored table from a query; fails if the name is taken."""
    if table_exists(spark, name):
        raise ValueError(f"table {name} already exists")
    save_table(df, name, mode="errorifexists")
    return spark.table(name)


def update_table(
    spark: SparkSession, name: str, assignments: dict[str, Column], where: Column
) -> DataFrame:
    """Set columns on rows matching ``where``; other rows and columns stay as they are.

    Every assignment is evaluated against the old row. The new contents are
    written in full before they replace the table, so a failed update leaves
    the table as it was.
    """
    old = spark.table(name)
    hit = F.coalesce(where, F.lit(False))
    new = old.select(
        *[
            (F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in old.columns
        ]
    )
    replace_table(spark, new, name)
    return spark.table(name)


def drop_tables(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Drop permanent tables with their files; absent names are ignored.

    Temporary views of the same names are untouched, because every drop names
    the database. Returns one row per distinct name: table_name, existed.
    """
    seen = list(dict.fromkeys(n.lower() for n in names))
    report = []
    for n in seen:
        existed = spark.catalog.tableExists(f"`{database}`.`{n}`")
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{n}` PURGE")
        report.append((n, existed))
    return spark.createDataFrame(report, "table_name string, existed boolean")


def save_query(spark: SparkSession, name: str, sql_text: str, database: str | None = None) -> None:
    """Store a query in the catalog by name, replacing an earlier one of that name.

    Unqualified table names in the text resolve in ``database`` (default: the
    current one) whenever the query runs. Text that fails analysis raises and
    leaves any earlier query of that name in place.
    """
    target = f"{quote_name(database)}.{quote_name(name)}" if database else quote_name(name)
    with current_database(spark, database):
        spark.sql(f"CREATE OR REPLACE VIEW {target} AS {sql_text}")


def run_query(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Run a saved query against the tables as they are now."""
    target = f"{quote_name(database)}.{quote_name(name)}" if database else quote_name(name)
    return spark.table(target)


@contextlib.contextmanager
def current_database(spark: SparkSession, database: str | None):
    """Make ``database`` current for the block, then restore the earlier one."""
    before = spark.catalog.currentDatabase()
    if database:
        spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(before)


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session configuration for the block, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextlib.contextmanager
def temp_views(spark: SparkSession, frames: dict[str, DataFrame]):
    """Register ``frames`` as temporary views for the block only.

    Plans analysed inside the block keep working afterwards. Views of the same
    names that existed before are put back; others are removed on exit.
    """
    earlier = {}
    for name in frames:
        if spark.catalog.tableExists(name) and any(
            t.isTemporary and t.name.lower() == name.lower() for t in spark.catalog.listTables()
        ):
            earlier[name] = spark.table(name)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in frames:
            if name in earlier:
                earlier[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


@contextlib.contextmanager
def empty_current_database(spark: SparkSession):
    """Make a new, empty database current for the block."""
    db = new_database(spark, "scope")
    with current_database(spark, db):
        yield db
