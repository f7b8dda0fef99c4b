"""Where jobs keep the files they write, and the table inputs they read.

Stored tables live in databases under the session's warehouse folder. Jobs that
write files of their own (streaming checkpoints, sink targets) use the shared
folder the cluster names in ``spark.checkpoint.dir``, or the warehouse folder
when that is unset. Each run takes a fresh sub-folder or database, so runs never
overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables of the vehicle-test warehouse, in load order.
WAREHOUSE_TABLES = ("vehicles", "tests", "vehicle_updates", "test_feed", "staff")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.conf.get("spark.sql.warehouse.dir")
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A path no earlier run used, below the shared folder."""
    return f"{shared_dir(spark)}/kerbside/{label}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str) -> str:
    """Create an empty database with a name no earlier run used."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE `{name}`")
    return name


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def manifest(data_dir: str, names=WAREHOUSE_TABLES) -> dict[str, str]:
    """Name-to-path manifest of input tables under ``data_dir``."""
    return {name: table_path(data_dir, name) for name in names}


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and return a frame reading it back.

    Iterative jobs call this once per round so plans stay short and a lost
    executor recomputes at most one round. Uses Spark's checkpoint when
    ``spark.checkpoint.dir`` is set, else a Parquet copy under the shared folder.
    """
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = new_run_dir(spark, "round")
    df.write.parquet(path)
    return spark.read.parquet(path)
