"""Loading the warehouse and reporting on what it holds.

Reports come back as DataFrames, so they can be joined, filtered and checked.
Row counts are aggregations run by Spark; only catalog metadata (names and
schemas) is handled on the driver.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.warehouse import tables

log = logging.getLogger(__name__)

LOAD_REPORT_SCHEMA = "table_name string, row_count bigint"


def _union_all(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else empty


def row_counts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """``table_name, row_count`` for each label → stored table name."""
    frames = [
        spark.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count"
        )
        for label, t in names.items()
    ]
    return _union_all(frames, spark.createDataFrame([], LOAD_REPORT_SCHEMA))


def load_tables(
    spark: SparkSession, sources: dict[str, str], database: str, preview_rows: int = 0
) -> DataFrame:
    """Load each ``name → Parquet path`` into a managed table of ``database``.

    Every source is opened before any table is replaced, so a missing or
    unreadable file fails the job with all tables untouched. Each table is then
    replaced as a whole (see ``tables.replace_table``). Leftovers of a stopped
    earlier run are removed first. The report counts the stored tables.
    """
    opened = {name.lower(): spark.read.parquet(path) for name, path in sources.items()}
    tables.remove_leftovers(spark, database)
    for name, df in opened.items():
        target = f"{database}.{name}"
        tables.replace_table(spark, df, target)
        if preview_rows:
            spark.table(target).show(preview_rows, truncate=False)
    return row_counts(spark, {name: f"`{database}`.`{name}`" for name in opened})


def _simple_type(dt: T.DataType) -> str:
    return dt.simpleString()


def table_report(spark: SparkSession, name: str, sample_rows: int = 10) -> DataFrame:
    """Schema of one stored table, one row per column, with its exact row count.

    Prints a sample of ``sample_rows`` rows. An unknown table fails.
    """
    df = spark.table(tables.quote_name(name))
    if sample_rows:
        df.show(sample_rows, truncate=False)
    schema_rows = [
        (i + 1, f.name, _simple_type(f.dataType), f.nullable) for i, f in enumerate(df.schema.fields)
    ]
    columns = spark.createDataFrame(
        schema_rows, "position int, column_name string, data_type string, nullable boolean"
    )
    count = df.agg(F.count(F.lit(1)).alias("row_count"))
    return columns.crossJoin(count).orderBy("position")


def warehouse_report(spark: SparkSession, database: str, names: list[str] | None = None) -> DataFrame:
    """Column count and exact row count of each table of ``database``.

    Default: every permanent table (temporary views left out). A table that
    cannot be read, or a listed name that does not exist, gets an error row;
    the others are still reported.
    """
    if names is None:
        names = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]
    frames = []
    errors = []
    for n in dict.fromkeys(x.lower() for x in names):
        try:
            df = spark.table(f"`{database}`.`{n}`")
            count = df.agg(F.count(F.lit(1)).alias("row_count"))
            # Run the count now, so an unreadable table is caught here.
            rows = count.collect()[0][0]
            frames.append((n, len(df.columns), rows, None))
        except Exception as exc:  # any read failure becomes a report row
            errors.append((n, None, None, str(exc).strip() or type(exc).__name__))
    return spark.createDataFrame(
        frames + errors, "table_name string, column_count int, row_count bigint, error string"
    )


INVENTORY_SCHEMA = "catalog string, database string, table_name string, is_temporary boolean"


def inventory(spark: SparkSession, catalog: str | None = None, database: str | None = None) -> DataFrame:
    """Catalogs, databases and tables visible to the session.

    Narrow to one catalog and/or one database (case-insensitive); a
    database that none of the catalogs has fails. Temporary views are listed once, with a null database.
    """
    current_catalog = spark.catalog.currentCatalog()
    catalogs = [c.name for c in spark.catalog.listCatalogs()]
    if catalog is not None:
        wanted = [c for c in catalogs if c.lower() == catalog.lower()]
        if not wanted:
            raise ValueError(f"unknown catalog {catalog}")
        catalogs = wanted
    rows = set()
    temps = set()
    found = database is None
    for cat in catalogs:
        if cat != current_catalog:
            spaces = [r[0] for r in spark.sql(f"SHOW NAMESPACES IN `{cat}`").collect()]
            for space in spaces:
                if database is None or space.lower() == database.lower():
                    found = True
                    shown = spark.sql(f"SHOW TABLES IN `{cat}`.{space}").collect()
                    rows |= {(cat, space, t.tableName.lower(), False) for t in shown if not t.isTemporary}
            continue
        dbs = [d.name for d in spark.catalog.listDatabases()]
        if database is not None:
            dbs = [d for d in dbs if d.lower() == database.lower()]
            found = found or bool(dbs)
        for db in dbs:
            for t in spark.catalog.listTables(db):
                if t.isTemporary:
                    temps.add(t.name.lower())
                else:
                    rows.add((cat, db, t.name.lower(), False))
    if not found:
        raise ValueError(f"unknown database {database}")
    for name in temps:
        rows.add((current_catalog, None, name, True))
    return spark.createDataFrame(sorted(rows, key=lambda r: (r[0], r[1] or "", r[2])), INVENTORY_SCHEMA)


def inventory_sql(spark: SparkSession, database: str) -> DataFrame:
    """The same listing through ``SHOW TABLES``, for one database."""
    shown = spark.sql(f"SHOW TABLES IN `{database}`")
    return shown.select(
        F.lit(spark.catalog.currentCatalog()).alias("catalog"),
        F.when(F.col("isTemporary"), F.lit(None).cast("string")).otherwise(F.col("namespace")).alias("database"),
        F.lower("tableName").alias("table_name"),
        F.col("isTemporary").alias("is_temporary"),
    )


def check_files(spark: SparkSession, sources: dict[str, str], preview_rows: int = 5) -> DataFrame:
    """Row count of each raw Parquet file, without loading it into the catalog.

    Prints ``preview_rows`` rows of each. A missing path fails.
    """
    frames = []
    for name, path in sources.items():
        df = spark.read.parquet(path)
        if preview_rows:
            df.show(preview_rows, truncate=False)
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("name"), "row_count"))
    return _union_all(frames, spark.createDataFrame([], "name string, row_count bigint"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, null fraction, and for text empty and padded values.

    One aggregation pass over the table computes every measure; the single
    result row is then turned into one row per column.
    """
    measures = [F.count(F.lit(1)).alias("n_rows")]
    string_cols = set()
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        measures.append(F.count_if(c.isNull()).alias(f"null__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            string_cols.add(f.name)
            measures.append(F.count_if(c == "").alias(f"empty__{f.name}"))
            measures.append(F.count_if((c != "") & (c.startswith(" ") | c.endswith(" "))).alias(f"padded__{f.name}"))
    wide = df.agg(*measures)
    entries = []
    for f in df.schema.fields:
        is_text = f.name in string_cols
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"`null__{f.name}`").alias("n_null"),
                (F.col(f"`empty__{f.name}`") if is_text else F.lit(None).cast("bigint")).alias("n_empty"),
                (F.col(f"`padded__{f.name}`") if is_text else F.lit(None).cast("bigint")).alias("n_padded"),
            )
        )
    return wide.select("n_rows", F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("n_rows"),
        F.col("e.n_null").alias("n_null"),
        F.when(F.col("n_rows") > 0, F.col("e.n_null") / F.col("n_rows")).alias("null_fraction"),
        F.col("e.n_empty").alias("n_empty"),
        F.col("e.n_padded").alias("n_padded"),
    )
