"""Reading stored tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.warehouse.tables import current_database, quote_name


def read_table(
    spark: SparkSession, name: str, database: str = "default", catalog: str | None = None
) -> DataFrame:
    """Read ``catalog.database.name`` (catalog defaults to the session's current one).

    The name is fully qualified, so a temporary view with the same bare name
    is never read instead. Unknown databases or tables fail.
    """
    catalog = catalog or spark.catalog.currentCatalog()
    return spark.table(f"{quote_name(catalog)}.{quote_name(database)}.{quote_name(name)}")


def read_bare(spark: SparkSession, name: str, database: str = "default") -> DataFrame:
    """Read a bare table name after choosing ``database`` as the default one.

    The session's current database is restored afterwards. As in SQL, a
    temporary view of that name takes precedence over the stored table.
    """
    with current_database(spark, database):
        return spark.table(quote_name(name))
