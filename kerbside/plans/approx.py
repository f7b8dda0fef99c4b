"""Approximate answers in one bounded-memory pass.

Distinct counts use Spark's HyperLogLog++ sketch, quantiles its Greenwald-Khanna
summary, heavy vehicles its frequent-items sketch; all merge partial sketches
across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import read_input
from kerbside.functions.text import with_make_key
from kerbside.operators.aggregates import distinct_rows
from kerbside.operators.joins import salted_join
from kerbside.plans.vehicle_tests import register

# Relative standard deviation asked of the distinct-count sketch. Errors beyond
# five standard deviations do not occur in practice, so 1% keeps estimates within 5%.
DISTINCT_RSD = 0.01


def approx_distinct_vehicles_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_input(spark, data_dir, "tests")
    return t.groupBy("postcode_area").agg(
        F.approx_count_distinct("vehicle_id", DISTINCT_RSD).alias("approx_vehicles"),
        F.count(F.lit(1)).alias("n_tests"),
    )


# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_mileage_quantiles_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    vehicles = with_make_key(register(read_input(spark, data_dir, "vehicles")).select("vehicle_id", "make"), "UNKNOWN")
    tests = distinct_rows(read_input(spark, data_dir, "tests").filter(F.col("test_mileage").isNotNull()), "test_id")
    readings = tests.select("vehicle_id", "test_mileage")
    expanded = salted_join(readings, vehicles.select("vehicle_id", "make_key"), "vehicle_id", "inner")
    q = F.percentile_approx("test_mileage", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return expanded.groupBy("make_key").agg(q.alias("q"), F.count(F.lit(1)).alias("n")).select(
        "make_key", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def heavy_vehicles(tests: DataFrame, min_share: float = 0.002, tracked: int = 10_000) -> DataFrame:
    """Vehicles holding at least ``min_share`` of the rows, with their approximate counts.

    One aggregation tracks up to ``tracked`` vehicles per task and counts all rows;
    at most 1 / ``min_share`` vehicles can qualify.
    """
    top = F.expr(f"approx_top_k(vehicle_id, {round(1 / min_share)}, {tracked})")
    found = tests.agg(top.alias("top"), F.count("*").alias("n_rows"))
    return found.select("n_rows", F.inline("top")).filter(F.col("count") >= F.col("n_rows") * min_share).select(
        F.col("item").alias("vehicle_id"), F.col("count").alias("approx_count")
    )


def approx_heavy_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_vehicles(read_input(spark, data_dir, "tests"))
