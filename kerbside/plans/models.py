"""Learned and forecast answers: failure risk of a test, and future test volume.

The failure model is a Spark ML logistic regression on features known when a
test is booked: the vehicle's register details, its age at the test, the
recorded mileage and the test class. Training and scoring are distributed
Spark jobs; only the model's few coefficients live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import new_run_dir, read_input
from kerbside.functions import dates
from kerbside.operators.aggregates import distinct_rows
from kerbside.operators.joins import salted_join
from kerbside.functions.text import area_key
from kerbside.plans.vehicle_tests import register, with_first_use

CUTOFF = "2023-10-01"


def failure_examples(vehicles: DataFrame, tests: DataFrame) -> DataFrame:
    """Normal tests with a pass/fail outcome, joined to their registered vehicle, with features."""
    reg = with_first_use(register(vehicles)).select("vehicle_id", "fuel_type", "cylinder_capacity", "first_use")
    t = distinct_rows(
        tests.filter((F.col("test_type") == "NT") & F.col("test_result").isin("P", "F", "PRS")), "test_id"
    )
    joined = salted_join(
        t.select("test_id", "vehicle_id", "test_date", "test_class", "test_mileage", "test_result"),
        reg, "vehicle_id", "inner",
    )
    age = dates.age_years(F.col("test_date"), F.col("first_use"))
    mileage = F.col("test_mileage")
    usable_mileage = mileage.isNotNull() & ~mileage.isin(0, 999999)
    return joined.select(
        "test_id", "test_date",
        F.when(F.col("test_result") == "F", 1.0).otherwise(0.0).alias("label"),
        F.coalesce(age, F.lit(0.0)).alias("age"),
        F.coalesce(age * age / 10.0, F.lit(0.0)).alias("age_sq"),
        age.isNull().cast("double").alias("age_missing"),
        F.when(usable_mileage, mileage / 100000.0).otherwise(0.0).alias("mileage"),
        (~usable_mileage).cast("double").alias("mileage_missing"),
        (F.coalesce(F.col("cylinder_capacity"), F.lit(0)) / 1000.0).alias("engine"),
        F.coalesce(F.col("fuel_type"), F.lit("NONE")).alias("fuel"),
        F.col("test_class").cast("string").alias("klass"),
    )


def failure_pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ("fuel", "klass")
    ]
    encoder = OneHotEncoder(inputCols=["fuel_ix", "klass_ix"], outputCols=["fuel_oh", "klass_oh"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["age", "age_sq", "age_missing", "mileage", "mileage_missing", "engine", "fuel_oh", "klass_oh"],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def predict_failures(vehicles: DataFrame, tests: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Train on examples dated before ``cutoff``; score those on or after it.

    The examples are stored first: training reads them many times, and joins them once.
    """
    spark = vehicles.sparkSession
    stored = new_run_dir(spark, "failure_examples")
    failure_examples(vehicles, tests).write.parquet(stored)
    examples = spark.read.parquet(stored)
    day = F.lit(cutoff).cast("date")
    fitted = failure_pipeline().fit(examples.filter(F.col("test_date") < day))
    scored = fitted.transform(examples.filter(F.col("test_date") >= day))
    return scored.select("test_id", vector_to_array("probability")[1].alias("p_fail"))


def predict_test_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_failures(read_input(spark, data_dir, "vehicles"), read_input(spark, data_dir, "tests"))


def forecast_volume(tests: DataFrame, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Expected daily tests per area for ``horizon_days`` after the last test date.

    Seasonal-naive by weekday: an area's forecast for a Monday is its mean
    Monday count over the last ``history_weeks`` weeks (days without tests
    count as zero). Work is one aggregation over (area, weekday); the future
    calendar is generated per area.
    """
    t = tests.select(area_key(F.col("postcode_area")).alias("postcode_area"), "test_date")
    last = t.agg(F.max("test_date")).scalar()
    window_start = F.date_sub(last, history_weeks * 7 - 1)
    recent = t.filter(F.col("test_date") >= window_start)
    per_weekday = recent.groupBy("postcode_area", dates.iso_day_of_week(F.col("test_date")).alias("dow")).agg(
        (F.count(F.lit(1)) / F.lit(float(history_weeks))).alias("expected_tests")
    )
    areas = t.select("postcode_area").distinct()
    future = areas.select(
        "postcode_area",
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("forecast_date"),
    ).withColumn("dow", dates.iso_day_of_week(F.col("forecast_date")))
    return future.join(per_weekday, ["postcode_area", "dow"], "left").select(
        "postcode_area", "forecast_date", F.coalesce("expected_tests", F.lit(0.0)).alias("expected_tests")
    )


def test_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_volume(distinct_rows(read_input(spark, data_dir, "tests"), "test_id"))
