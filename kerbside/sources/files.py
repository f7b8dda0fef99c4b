"""File sources: Parquet, headed CSV and explicit file lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def read_csv(spark: SparkSession, path: str, sep: str = ",", infer: bool = False) -> DataFrame:
    """Read delimited text with a header line.

    Without ``infer`` every column is a string, so values are kept exactly as
    delivered (no trimming). With ``infer`` Spark makes one extra pass over the
    files to choose column types; avoid it on large inputs.
    """
    return spark.read.csv(
        path,
        sep=sep,
        header=True,
        inferSchema=infer,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=False,
    )


def read_files(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Read an explicit list of files, each row tagged with the file it came from.

    A path listed twice is read once; a missing path fails the read. Adds
    ``file_path``, ``file_block_start`` and ``file_block_length`` from the
    reader's file metadata.
    """
    unique = list(dict.fromkeys(paths))
    df = spark.read.format(fmt).load(unique)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("file_block_start"),
        F.col("_metadata.file_block_length").alias("file_block_length"),
    )


def summarise_files(tagged: DataFrame, key: str) -> DataFrame:
    """Rows per source file with the least and greatest ``key`` of each."""
    return tagged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(key).alias(f"min_{key}"),
        F.max(key).alias(f"max_{key}"),
    )


def values(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of literal rows, such as a lookup to join against."""
    return spark.createDataFrame(rows, schema)
