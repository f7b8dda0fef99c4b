"""Backing up all tables of a database to a folder, and restoring them from it.

Every table is copied as Parquet. A list of the tables, with their schemas, row counts
and digests, is written last and ends the backup: a folder without it is refused. The
restore compares each table that it wrote with these figures before any becomes visible.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.warehouse import tables

CONTENTS = "contents"
CONTENTS_SCHEMA = "table_name string, schema string, partition_by array<string>, row_count bigint, digest string, tables int"
RESTORE_SCHEMA = "table_name string, column_count int, row_count bigint"


def _figures(df: DataFrame) -> list:
    """Row count and a digest of the rows that does not depend on their order.

    Hashes are added up, so repeated rows count each time. Hashing skips nulls, so each
    value is hashed with whether it is null; maps, which cannot be hashed, as JSON.
    """
    values = []
    for field in df.schema:
        column = F.col(tables.quote_column(field.name))
        if "map<" in field.dataType.simpleString():
            column = F.to_json(F.struct(column))
        values += [column.isNull(), column]
    total = F.sum(F.xxhash64(*values).cast("decimal(38, 0)"))
    return [F.count("*").alias("row_count"), F.coalesce(total.cast("string"), F.lit("0")).alias("digest")]


def _copy(df: DataFrame, write) -> dict:
    """Write ``df`` and return the figures of what was written, from the same pass."""
    seen = Observation()
    write(df.observe(seen, *_figures(df)))
    return seen.get


def back_up(spark: SparkSession, database: str, folder: str) -> DataFrame:
    """Copy every table of ``database`` to ``folder``, which must be new; return its contents list.

    Views are left out. A table that cannot be read fails the backup.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary and t.tableType != "VIEW")
    rows = []
    for name in names:
        source = f"{tables.quote_name(database)}.`{name}`"
        df = spark.table(source)
        found = _copy(df, lambda rows, name=name: rows.write.mode("errorifexists").parquet(f"{folder}/tables/{name.lower()}"))
        partition_by = tables.described(spark, source).get("partition_columns", [])
        rows.append((name.lower(), df.schema.json(), partition_by, found["row_count"], found["digest"], len(names)))
    spark.createDataFrame(rows, CONTENTS_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{CONTENTS}")
    return spark.read.schema(CONTENTS_SCHEMA).parquet(f"{folder}/{CONTENTS}")


def contents(spark: SparkSession, folder: str) -> list:
    """The tables of the backup in ``folder``; fails if it was not finished."""
    try:
        rows = spark.read.schema(CONTENTS_SCHEMA).parquet(f"{folder}/{CONTENTS}").collect()
    except Exception as error:
        raise ValueError(f"{folder} holds no finished backup") from error
    if any(r.tables != len(rows) for r in rows):
        raise ValueError(f"the contents list of {folder} is not complete")
    return rows


def restore(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Restore all tables of a backup into the empty ``database``, or none.

    Returns table_name, column_count and row_count of each restored table. Fails, with
    the database still empty, if a table's rows are not those that were backed up.
    """
    listed = contents(spark, folder)
    if any(not t.isTemporary for t in spark.catalog.listTables(database)):
        raise ValueError(f"database {database} is not empty")
    report = []
    with tables.publication(spark, database) as stage:
        for entry in listed:
            schema = T.StructType.fromJson(json.loads(entry.schema))
            stored = stage(entry.table_name, spark.read.schema(schema).parquet(f"{folder}/tables/{entry.table_name}"), entry.partition_by)
            # Stored partition columns come last; the figures are of the columns in their first order.
            stored = stored.select(*map(tables.quote_column, schema.names))
            found = stored.agg(*_figures(stored)).first()
            if (found.row_count, found.digest) != (entry.row_count, entry.digest):
                raise ValueError(f"table {entry.table_name} differs from what was backed up")
            report.append((entry.table_name, len(stored.columns), found.row_count))
    return spark.createDataFrame(report, RESTORE_SCHEMA)
